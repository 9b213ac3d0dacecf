"""Reports over the hand-made edge-case tables, checked row by row and in order."""

import pytest
from telcoscope.plans import customer_reports as cu
from telcoscope.plans import usage_reports as ur
from tests.fixture_tables import edge_tables, rows


@pytest.fixture(scope="module", params=[False, True], ids=["once", "repeated"])
def t(spark, request):
    return edge_tables(spark, repeat_deliveries=request.param)


def test_customer_base_overview(t):
    assert rows(cu.customer_base_overview(t.customers)) == [
        ("Business Pro", 2, 0, 499.0, 998, 18.0, 0.0),
        ("Smart 199", 2, 1, 199.0, 398, 21.5, 50.0),
        ("Basic Prepaid", 1, 1, 0.0, 0, 6.0, 100.0),
    ]


def test_province_churn(t):
    assert rows(cu.province_churn(t.customers)) == [
        ("Limpopo", 1, 1, 100.0, 0.0),
        ("Gauteng", 2, 1, 50.0, 199.0),
        ("Western Cape", 2, 0, 0.0, 499.0),
    ]


def test_network_usage_profile(t):
    assert rows(ur.network_usage_profile(t.usage)) == [
        ("5G", 1, 18.25, 480.0, 18.25, 1),
        ("3G", 1, 3.0, 20.0, 3.0, 0),
        ("4G", 2, 3.0, 75.5, 6.0, 1),
    ]


def test_churn_revenue_split(t):
    assert rows(cu.churn_revenue_split(t.customers)) == [
        ("Smart 199", 199, 199, 50.0),
        ("Basic Prepaid", 0, 0, None),
        ("Business Pro", 0, 998, 0.0),
    ]


def test_lost_revenue_share(t):
    assert rows(cu.lost_revenue_share(t.customers)) == [
        ("Smart 199", 199, 100.0), ("Basic Prepaid", 0, 0.0), ("Business Pro", 0, 0.0)]


def test_churn_band_edges(spark):
    from telcoscope import schemas
    base = ("Gauteng", "P", 1, None, 50)

    def cust(plan, n, churned):
        return [(f"{plan}{i}", 30, base[0], plan, 1, None, 50, int(i < churned), None) for i in range(n)]

    df = spark.createDataFrame(cust("A", 5, 1) + cust("B", 10, 3) + cust("C", 10, 1), schemas.CUSTOMERS)
    bands = {r[0]: r[2] for r in rows(cu.churn_bands(df))}
    assert bands == {"A": "amber", "B": "red", "C": "green"}
