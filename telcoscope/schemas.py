"""Declared schemas of the subscriber tables.

``RAW`` schemas are the tables as delivered (day counts are floats such as ``12.0``).
``TYPED`` schemas are what the loaders produce: day counts become integers.
"""

from pyspark.sql import types as T

S, I, D, DT, TS, DBL = (T.StringType(), T.IntegerType(), T.DecimalType(12, 2), T.DateType(),
                        T.TimestampType(), T.DoubleType())


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PLANS = _struct(("plan_name", S), ("monthly_fee", I), ("data_gb", I), ("calls_min", I), ("sms", I))

CUSTOMERS = _struct(("customer_id", S), ("age", I), ("province", S), ("plan_name", S),
                    ("tenure_months", I), ("join_date", DT), ("monthly_fee", I), ("churned", I),
                    ("contract_type", S))

USAGE = _struct(("usage_id", S), ("customer_id", S), ("date", DT), ("data_used_gb", D),
                ("calls_minutes", I), ("sms_sent", I), ("roaming", I), ("network_type", S),
                ("recorded_at", TS))

_BILLING_HEAD = (("bill_id", S), ("customer_id", S), ("bill_date", DT), ("base_fee", I),
                 ("overuse_charges", D), ("total_amount", D), ("paid", I))
RAW_BILLING = _struct(*_BILLING_HEAD, ("days_to_pay", DBL))
BILLING = _struct(*_BILLING_HEAD, ("days_to_pay", I))

_COMPLAINT_HEAD = (("complaint_id", S), ("customer_id", S), ("date_raised", DT),
                   ("complaint_type", S), ("resolution", S))
RAW_COMPLAINTS = _struct(*_COMPLAINT_HEAD, ("days_to_resolve", DBL), ("satisfaction", I), ("notes", S))
COMPLAINTS = _struct(*_COMPLAINT_HEAD, ("days_to_resolve", I), ("satisfaction", I), ("notes", S))

CHURN_DATES = _struct(("customer_id", S), ("churn_date", DT))

# Stored table name -> schema as delivered.
RAW = {
    "plans": PLANS,
    "churn_dates": CHURN_DATES,
    "customers": CUSTOMERS,
    "usage_sessions": USAGE,
    "billing": RAW_BILLING,
    "complaints": RAW_COMPLAINTS,
}

# Stored table name -> schema after typing.
TYPED = {
    "plans": PLANS,
    "customers": CUSTOMERS,
    "usage_sessions": USAGE,
    "billing": BILLING,
    "complaints": COMPLAINTS,
}

# Columns holding whole day counts delivered as floats.
DAY_COUNT_COLUMNS = {"billing": "days_to_pay", "complaints": "days_to_resolve"}

# Record key of each fact table; repeated deliveries share it.
RECORD_KEYS = {"usage_sessions": "usage_id", "billing": "bill_id", "complaints": "complaint_id"}
