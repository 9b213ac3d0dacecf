"""Small hand-made subscriber tables covering the edge cases of the reports.

The rows are invented for the tests: a customer with three complaints and one unpaid
bill, a free plan, a customer with no facts, an orphan bill, an all-paid and an
all-unpaid month, an all-NULL mean, sort ties and both resolution band edges.
"""

import datetime as dt
from decimal import Decimal

from telcoscope import schemas
from telcoscope.sources.tables import Tables


def d(s):
    return dt.date.fromisoformat(s)


def m(s):
    return Decimal(s)


CUSTOMERS = [
    ("CUS0001", 30, "Gauteng", "Smart 199", 3, d("2022-01-10"), 199, 0, "Month-to-Month"),
    ("CUS0002", 45, "Gauteng", "Smart 199", 40, d("2020-05-01"), 199, 1, "24-Month Contract"),
    ("CUS0003", 22, "Limpopo", "Basic Prepaid", 6, d("2021-07-15"), 0, 1, "Prepaid"),
    ("CUS0004", 58, "Western Cape", "Business Pro", 24, d("2020-11-30"), 499, 0, "24-Month Contract"),
    ("CUS0005", 36, "Western Cape", "Business Pro", 12, d("2022-03-03"), 499, 0, "Prepaid"),
]

USAGE = [
    ("USG00000", "CUS0001", d("2023-01-01"), m("2.0"), 100, 10, 0, "4G",
     dt.datetime(2023, 1, 1, 5, 0, 0)),
    ("USG00001", "CUS0001", d("2023-01-01"), m("4.0"), 51, 0, 1, "4G",
     dt.datetime(2023, 1, 1, 6, 0, 0)),
    ("USG00002", "CUS0002", d("2023-06-15"), m("3.0"), 20, 5, 0, "3G",
     dt.datetime(2023, 6, 20, 1, 0, 0)),
    ("USG00003", "CUS0004", d("2023-12-31"), m("18.25"), 480, 33, 1, "5G",
     dt.datetime(2023, 12, 31, 23, 0, 0)),
]

BILLING = [
    ("BIL00000", "CUS0001", d("2023-01-05"), 199, m("1.0"), m("200.0"), 1, 12.0),
    ("BIL00001", "CUS0001", d("2023-01-31"), 199, m("11.5"), m("210.5"), 0, None),
    ("BIL00002", "CUS0002", d("2023-02-01"), 199, m("0.0"), m("199.0"), 0, None),
    ("BIL00003", "CUS0002", d("2023-02-28"), 199, m("12.5"), m("211.5"), 0, None),
    ("BIL00004", "CUS0004", d("2023-03-10"), 499, m("1.25"), m("500.25"), 1, 3.0),
    ("BIL00005", "CUS9999", d("2023-03-11"), 50, m("0.0"), m("50.0"), 1, 30.0),
    ("BIL00006", "CUS0003", d("2023-01-20"), 0, m("7.25"), m("7.25"), 0, None),
]

COMPLAINTS = [
    ("CMP0000", "CUS0001", d("2023-01-06"), "Billing Error", "Resolved", 10.0, 4, None),
    ("CMP0001", "CUS0001", d("2023-02-06"), "Billing Error", "Pending", None, 1, None),
    ("CMP0002", "CUS0001", d("2023-03-06"), "Network Coverage", "Escalated", 15.0, 2, None),
    ("CMP0003", "CUS0002", d("2023-02-10"), "SIM Problem", "Pending", None, 3, None),
    ("CMP0004", "CUS0002", d("2023-02-11"), "Roaming Issue", "Closed - No Action", 16.0, 2, None),
    ("CMP0005", "CUS0003", d("2023-04-01"), "Roaming Issue", "Resolved", 20.0, 5, None),
    ("CMP0006", "CUS0004", d("2023-05-01"), "Network Coverage", "Resolved", 14.0, 5, None),
    ("CMP0007", "CUS0004", d("2023-05-02"), "Network Coverage", "Pending", 16.0, 3, None),
]


def edge_tables(spark, repeat_deliveries: bool = False) -> Tables:
    """The edge-case tables; ``repeat_deliveries`` adds exact copies of some facts."""
    usage, billing = list(USAGE), list(BILLING)
    if repeat_deliveries:
        usage += [USAGE[0], USAGE[3], USAGE[3]]
        billing += [BILLING[1], BILLING[4]]
    return Tables(customers=spark.createDataFrame(CUSTOMERS, schemas.CUSTOMERS),
                  usage=spark.createDataFrame(usage, schemas.USAGE),
                  billing=spark.createDataFrame(billing, schemas.RAW_BILLING),
                  complaints=spark.createDataFrame(COMPLAINTS, schemas.RAW_COMPLAINTS))


def rows(df):
    return [tuple(r) for r in df.collect()]
