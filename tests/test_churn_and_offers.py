"""Churn history, churn drivers, arrears and plan offers over small made-up tables, by hand and by brute force."""

import datetime as dt
import math
import os
import random
from collections import Counter
from decimal import Decimal

import pytest

from telcoscope import jobs, schemas
from telcoscope.plans.churn_drivers import churn_driver_ranking, churn_factors
from telcoscope.plans.churn_history import churn_survival_curve, monthly_churn_trend
from telcoscope.plans.churn_snapshots import churn_feature_snapshots
from telcoscope.plans.plan_offers import best_plan_offers
from tests.fixture_tables import edge_tables, rows


def day(text):
    return dt.date.fromisoformat(text)


def customers_of(spark, people):
    """``(id, plan, joined, churned)`` as full customer rows."""
    return spark.createDataFrame([(i, 30, "Gauteng", plan, 5, joined, 100, churned, "Prepaid") for i, plan, joined, churned in people], schemas.CUSTOMERS)


def test_survival_reaches_zero_where_everybody_leaves_in_one_month(spark):
    customers = customers_of(spark, [("a", "P", day("2023-01-01"), 1), ("b", "P", day("2023-01-01"), 1),
                                     ("c", "Q", day("2023-01-01"), 1), ("d", "Q", day("2023-01-01"), 0),
                                     ("e", "Q", day("2023-01-01"), 1), ("f", "Q", day("2023-04-01"), 1)])
    dates = spark.createDataFrame([("a", day("2023-02-10")), ("b", day("2023-02-05")), ("c", day("2023-01-02")), ("e", None),
                                   ("f", day("2023-03-01")), ("zz", day("2023-03-15"))], schemas.CHURN_DATES)
    assert rows(churn_survival_curve(customers, dates)) == [
        ("P", 0, 2, 0, 100.0), ("P", 1, 2, 2, 0.0),
        ("Q", 0, 2, 1, 50.0), ("Q", 1, 1, 0, 50.0), ("Q", 2, 1, 0, 50.0), ("Q", 3, 1, 0, 50.0)]
    # Seen from February 1, nobody of P has left yet.
    assert rows(churn_survival_curve(customers, dates, day("2023-02-01")).where("plan_name = 'P'")) == [("P", 0, 2, 0, 100.0), ("P", 1, 2, 0, 100.0)]


def test_survival_curve_equals_brute_force(spark):
    draw = random.Random(3)
    people = [(f"c{i}", draw.choice("PQR"), day("2022-01-01") + dt.timedelta(draw.randrange(500)), int(draw.random() < 0.5)) for i in range(400)]
    dates = {i: joined + dt.timedelta(draw.randrange(-20, 400)) if draw.random() < 0.9 else None for i, _, joined, churned in people if churned}
    last = max([joined for _, _, joined, _ in people] + [d for d in dates.values() if d])
    want = []
    for plan in "PQR":
        spans = [(((dates[i] if churned else last) - joined).days, churned) for i, own, joined, churned in people if own == plan and not (churned and not dates[i])]
        months = [(days // 30, churned) for days, churned in spans if days >= 0]
        left = 1.0
        for m in range(max(months)[0] + 1):
            at_risk, churned = sum(x >= m for x, _ in months), months.count((m, 1))
            left *= 1 - churned / at_risk
            want.append((plan, m, at_risk, churned, pytest.approx(100 * left)))
    got = rows(churn_survival_curve(customers_of(spark, people), spark.createDataFrame(list(dates.items()), schemas.CHURN_DATES)))
    assert got == want


def test_monthly_churn_counts_every_churned_customer(spark):
    customers = customers_of(spark, [("a", "P", day("2022-12-31"), 1), ("b", "P", day("2023-01-01"), 0), ("c", "P", day("2023-02-10"), 1),
                                     ("d", "P", day("2022-05-05"), 1), ("e", "P", day("2022-05-05"), 1)])
    dates = spark.createDataFrame([("a", day("2023-01-01")), ("c", day("2023-02-20")), ("d", None), ("b", day("2023-02-01")), ("x", day("2023-03-01"))], schemas.CHURN_DATES)
    assert rows(monthly_churn_trend(customers, dates)) == [("2023-01", 1, 1, 100.0), ("2023-02", 1, 1, 100.0), (None, 2, None, None)]


def test_no_customers_have_no_churn_history(spark):
    none, dates = customers_of(spark, []), spark.createDataFrame([], schemas.CHURN_DATES)
    assert rows(churn_survival_curve(none, dates)) == rows(monthly_churn_trend(none, dates)) == []


def test_offers_cover_all_three_peaks(spark):
    customers = customers_of(spark, [("a", "p", day("2023-01-01"), 0), ("b", "p", day("2023-01-01"), 0), ("c", "p", day("2023-01-01"), 1), ("d", "p", day("2023-01-01"), 0)])
    use = lambda i, who, date, data, calls, sms: (f"U{i}", who, day(date), None if data is None else Decimal(data), calls, sms, 0, "4G", dt.datetime(2023, 9, 1))
    usage = [use(1, "a", "2023-01-05", "2.00", 10, 0), use(1, "a", "2023-01-05", "2.00", 10, 0), use(2, "a", "2023-01-30", "1.00", 0, 0),
             use(3, "a", "2023-02-01", None, 90, 5), use(4, "b", "2023-02-01", "99.00", 1, 1), use(5, "c", "2023-02-01", "1.00", 1, 1)]
    plans = spark.createDataFrame([("Small", 50, 2, 500, 50), ("Zebra", 80, 3, 90, 5), ("Apple", 80, 3, 90, 5), ("Big", 200, 50, 900, 900)], schemas.PLANS)
    got = best_plan_offers(customers, spark.createDataFrame(usage, schemas.USAGE), plans)
    assert sorted(rows(got)) == [("a", "p", 3.0, 90, 5, "Apple", -20), ("b", "p", 99.0, 1, 1, None, None)]


def test_information_about_churn_equals_a_direct_calculation(spark, data_root):
    for tables in (edge_tables(spark, repeat_deliveries=True), None):
        if tables is None:
            path = os.path.join(data_root, "sf0.001")
            parts, got = jobs._all_tables(spark, path), rows(jobs.churn_driver_ranking(spark, path))
        else:
            parts = tables.customers, tables.usage, tables.billing, tables.complaints
            got = rows(churn_driver_ranking(*parts))
        people = [row.asDict() for row in churn_factors(*parts).collect()]
        want = {}
        for factor in people[0].keys() - {"customer_id", "churned"}:
            pairs = Counter((p[factor], p["churned"]) for p in people)
            values, churn = Counter(p[factor] for p in people), Counter(p["churned"] for p in people)
            bits = sum(n / len(people) * math.log2(n * len(people) / (values[v] * churn[c])) for (v, c), n in pairs.items())
            want[factor] = (len(values), pytest.approx(bits, abs=1e-9))
        assert len(got) == 8 and {name: (n, bits) for name, n, bits in got} == want
        assert [bits for *_, bits in got] == sorted((bits for *_, bits in got), reverse=True)


def test_snapshots_know_only_what_was_known_by_then(spark):
    customers = customers_of(spark, [("a", "P", day("2023-01-10"), 1), ("b", "P", day("2023-02-15"), 0), ("c", "P", day("2022-01-01"), 1)])
    dates = spark.createDataFrame([("a", day("2023-03-15")), ("c", None), ("x", day("2023-05-30"))], schemas.CHURN_DATES)
    use = lambda i, who, date, arrived: (f"U{i}", who, day(date), Decimal("1.25"), 1, 1, 0, "4G", dt.datetime.fromisoformat(arrived))
    usage = [use(1, "a", "2023-01-31", "2023-01-31 23:59:59"), use(1, "a", "2023-01-31", "2023-01-31 23:59:59"), use(2, "a", "2023-01-31", "2023-02-01 00:00:00"),
             use(3, None, "2023-02-03", "2023-02-03 01:00:00"), use(4, "b", "2023-03-31", "2023-03-31 05:00:00")]
    billing = [("B1", "a", day("2023-01-20"), 0, Decimal(0), Decimal(1), 1, 11.0), ("B2", "a", day("2023-01-20"), 0, Decimal(0), Decimal(1), 1, 12.0),
               ("B3", "a", day("2023-02-28"), 0, Decimal(0), Decimal(1), 0, None)]
    complaints = [("C1", "a", day("2023-01-31"), "SIM Problem", "Pending", None, None, None), ("C2", "a", day("2023-02-01"), "SIM Problem", "Pending", None, None, None)]
    snapshots = lambda n_bills, n_complaints: sorted(rows(churn_feature_snapshots(
        customers, dates, spark.createDataFrame(usage, schemas.USAGE), spark.createDataFrame(billing[:n_bills], schemas.RAW_BILLING),
        spark.createDataFrame(complaints[:n_complaints], schemas.RAW_COMPLAINTS))))
    january = ("a", day("2023-01-31"), 21, 1, 1.25, 1, 1, 1)
    assert snapshots(3, 2) == [january, ("a", day("2023-02-28"), 49, 0, 0.0, 2, 1, 1), ("b", day("2023-02-28"), 13, 0, 0.0, 0, 0, 0),
                               ("b", day("2023-03-31"), 44, 1, 1.25, 0, 0, None)]
    assert snapshots(2, 1)[0] == january
