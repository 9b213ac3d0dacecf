"""Evidence for billing complaints, what follows complaints, and revenue findings, on small made-up tables."""

import datetime as dt
from decimal import Decimal

import pytest

from telcoscope import schemas
from telcoscope.plans.complaint_follow_up import billing_complaint_evidence, complaint_aftermath
from telcoscope.plans.revenue_assurance import revenue_assurance_run, revenue_findings
from tests.fixture_tables import rows


def day(text):
    return dt.date.fromisoformat(text)


@pytest.fixture(scope="module")
def customers(spark):
    people = [("a", 100, 0), ("b", 50, 1), ("c", 50, 1)]
    return spark.createDataFrame([(i, 30, "Gauteng", "P", 5, day("2022-01-01"), fee, churned, "Prepaid") for i, fee, churned in people], schemas.CUSTOMERS)


@pytest.fixture(scope="module")
def churn_dates(spark):
    return spark.createDataFrame([("a", day("2023-01-02")), ("b", day("2023-03-10")), ("c", None)], schemas.CHURN_DATES)


def bill(i, customer, date, fee, over, total, paid=1):
    return i, customer, day(date), fee, Decimal(over), Decimal(total), paid, None


def complaint(i, customer, date, kind="Billing Error", resolution="Resolved"):
    return i, customer, day(date), kind, resolution, None, 3, None


def test_evidence_is_the_latest_bill_by_then(spark, customers):
    billing = spark.createDataFrame([
        bill("B1", "a", "2023-01-01", 100, "0", "100.00"), bill("B2", "a", "2023-02-01", 100, "1.01", "101.01"), bill("B2", "a", "2023-02-01", 100, "1.01", "101.01"),
        bill("B3", "a", "2023-02-01", 90, "5", "95.00"), bill("B4", "a", "2023-03-01", 100, "900", "1000.00"), bill("B5", "x", "2023-01-05", 10, "0", "10.00"),
        bill("B6", None, "2023-01-05", 10, "0", "10.00")], schemas.RAW_BILLING)
    complaints = spark.createDataFrame([
        complaint("C1", "a", "2023-02-01"), complaint("C2", "a", "2023-02-20", "Wrong Charge"), complaint("C3", "a", "2022-12-31"),
        complaint("C4", "x", "2023-02-01"), complaint("C5", "a", "2023-02-01", "SIM Problem")], schemas.RAW_COMPLAINTS)
    got = {row[0]: row[3:] for row in rows(billing_complaint_evidence(complaints, billing, customers))}
    of_a = ("B3", day("2023-02-01"), Decimal("95.00"), Decimal("5.00"), -10, 2, 100.51)
    assert got == {"C1": of_a, "C2": of_a, "C3": (None, None, None, None, None, 0, None),
                   "C4": ("B5", day("2023-01-05"), Decimal("10.00"), Decimal("0.00"), None, 0, None)}


def test_what_follows_complaints(spark, customers, churn_dates):
    complaints = spark.createDataFrame([
        complaint("C1", "a", "2023-01-01"), complaint("C2", "a", "2023-01-01"), complaint("C3", "a", "2023-04-01"),  # 90 days later
        complaint("C4", "b", "2023-01-05"), complaint("C5", "b", "2023-03-10"), complaint("C6", "c", "2023-01-05"), complaint("C7", "x", "2023-01-05"),
        complaint("C8", "a", "2023-12-31", "SIM Problem")], schemas.RAW_COMPLAINTS)
    billing = spark.createDataFrame([bill("B1", "a", "2023-01-01", 1, "0", "1", 0), bill("B2", "a", "2023-04-02", 1, "0", "1", 0), bill("B3", "b", "2023-02-01", 1, "0", "1", 0)],
                                    schemas.RAW_BILLING)
    assert rows(complaint_aftermath(complaints, customers, churn_dates, billing)) == [("Billing Error", "Resolved", 4, 3, 2, 1)]
    assert rows(complaint_aftermath(complaints, customers, churn_dates, billing, follow_days=1)) == [("Billing Error", "Resolved", 4, 0, 1, 0)]


def test_revenue_findings_by_check_and_month(spark, customers, churn_dates, scratch):
    billing = spark.createDataFrame([
        bill("B1", None, "2023-01-05", 10, "1.00", "12.00"), bill("B2", "a", "2023-01-05", 90, "0", "90.00"), bill("B3", "b", "2023-04-01", 50, "2.50", "50.00")], schemas.RAW_BILLING)
    use = lambda i, who, date: (i, who, day(date), None, 1, 1, 0, "4G", dt.datetime(2023, 9, 1))
    usage = spark.createDataFrame([use("U1", "a", "2023-01-20"), use("U2", "a", "2023-02-20"), use("U3", "a", "2023-02-21"), use("U4", "b", "2023-03-10"),
                                   use("U5", "b", "2023-05-01"), use("U6", "x", "2023-05-01"), use("U7", None, "2023-05-01")], schemas.USAGE)
    run = lambda: rows(revenue_assurance_run(spark, customers, churn_dates, usage, billing, scratch))
    assert run() == run() == [
        ("after_churn", "2023-04", 1, 50.0), ("unbilled_month", "2023-02", 1, -100.0), ("unbilled_month", "2023-03", 1, -50.0),
        ("wrong_fee", "2023-01", 1, -10.0), ("wrong_total", "2023-01", 1, 1.0), ("wrong_total", "2023-04", 1, -2.5)]
    assert revenue_findings(customers, churn_dates, usage, billing).where("bill_id = 'B3'").count() == 2
