"""Data-quality checks for raw loads: column profiles, repeated deliveries, orphan facts
and non-canonical category spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcoscope.functions import domains
from telcoscope.functions.domains import normalized
from telcoscope.operators.dedup import one_per_key


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column of ``df``: rows, NULL count and exact distinct non-NULL values.

    Each column is read and counted by value on its own, so a column of few values shuffles
    only those, and no row is copied for the sake of other columns.
    """
    def profile(position: int, name: str) -> DataFrame:
        values = df.groupBy(F.col(name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        total = lambda n: F.coalesce(F.sum(n), F.lit(0)).cast("bigint")
        return values.agg(F.lit(table_name).alias("table_name"), F.lit(name).alias("column_name"), F.lit(position).alias("position"),
                          total("n").alias("rows"), total(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"),
                          F.count("value").alias("distinct_values"))
    return union_all([profile(i, name) for i, name in enumerate(df.columns)])


def data_quality_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Profile of every column of every table in ``tables`` (stored name -> DataFrame)."""
    profiles = union_all([column_profile(df, name) for name, df in tables.items()])
    return profiles.orderBy("table_name", "position").drop("position")


def delivery_counts(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Rows, distinct ids, ids seen more than once and extra copies of one table."""
    per_id = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    rows = F.coalesce(F.sum("n"), F.lit(0)).cast("bigint")
    return per_id.agg(F.lit(table_name).alias("table_name"), rows.alias("rows"),
                      F.count(key).alias("distinct_ids"),
                      F.count_if((F.col("n") > 1) & F.col(key).isNotNull()).alias("repeated_ids"),
                      (rows - F.count(key)).alias("extra_copies"))


def duplicate_delivery_report(usage: DataFrame, billing: DataFrame) -> DataFrame:
    """Repeated deliveries of usage records (by usage_id) and bills (by bill_id)."""
    return union_all([delivery_counts(usage, "usage_sessions", "usage_id"),
                      delivery_counts(billing, "billing", "bill_id")])


def orphan_records(facts: DataFrame, key: str, table_name: str, customers: DataFrame) -> DataFrame:
    """Records (one per id) whose customer id is NULL or names no customer."""
    records = one_per_key(facts, key, "customer_id")
    known = customers.select("customer_id")
    return (records.join(known, "customer_id", "left_anti")
            .select(F.lit(table_name).alias("table_name"), F.col(key).alias("record_id"), "customer_id"))


def orphan_counts(facts: DataFrame, key: str, table_name: str, customers: DataFrame,
                  ids_unique: bool = False) -> DataFrame:
    """Records, NULL-customer records, unknown-customer records and distinct unknown ids.

    Records are reduced to one row per customer id before the lookup, so the join sees
    each customer once however many records it has.
    """
    records = facts.select(key, "customer_id") if ids_unique else one_per_key(facts, key, "customer_id")
    per_customer = records.groupBy("customer_id").agg(F.count(F.lit(1)).alias("records"))
    known = customers.select("customer_id", F.lit(True).alias("known"))
    cid = F.col("customer_id")
    unknown = cid.isNotNull() & F.col("known").isNull()
    zero = F.lit(0)
    return (per_customer.join(known, "customer_id", "left")
            .agg(F.lit(table_name).alias("table_name"),
                 F.coalesce(F.sum("records"), zero).cast("bigint").alias("records"),
                 F.coalesce(F.sum(F.when(cid.isNull(), F.col("records"))), zero).cast("bigint")
                 .alias("null_customer"),
                 F.coalesce(F.sum(F.when(unknown, F.col("records"))), zero).cast("bigint")
                 .alias("unknown_customer"),
                 F.count_if(unknown).alias("unknown_customer_ids")))


FACT_KEYS = {"usage_sessions": "usage_id", "billing": "bill_id", "complaints": "complaint_id"}


def orphan_fact_report(customers: DataFrame, facts: dict[str, DataFrame],
                       orphan_dir: str | None = None) -> DataFrame:
    """Per fact table: records, NULL-customer and unknown-customer records.

    With ``orphan_dir`` the orphan records themselves are written there as Parquet,
    partitioned by table name, replacing earlier output.
    """
    if orphan_dir is not None:
        orphans = union_all([orphan_records(df, FACT_KEYS[name], name, customers)
                             for name, df in facts.items()])
        orphans.write.mode("overwrite").partitionBy("table_name").parquet(orphan_dir)
    return union_all([orphan_counts(df, FACT_KEYS[name], name, customers,
                                    ids_unique=(name == "complaints"))
                      for name, df in facts.items()])


# (table, column, canonical values) audited by canonical_value_audit.
AUDITED = [
    ("customers", "province", domains.PROVINCES),
    ("customers", "plan_name", domains.PLAN_NAMES),
    ("usage_sessions", "network_type", domains.NETWORK_TYPES),
    ("complaints", "resolution", domains.RESOLUTIONS),
]


def non_canonical_values(df: DataFrame, table_name: str, column: str, domain: list[str]) -> DataFrame:
    """Stored values of ``column`` outside ``domain``, their row counts and canonical value."""
    lookup = F.create_map(*[x for v in domain for x in (F.lit(v.lower()), F.lit(v))])
    c = F.col(column)
    return (df.where(c.isNotNull() & ~c.isin(domain)).groupBy(c.alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                    "value", "rows", F.try_element_at(lookup, normalized("value")).alias("canonical")))


def canonical_value_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Category values that differ from their canonical spelling, with counts and mapping."""
    parts = [non_canonical_values(tables[t], t, c, dom) for t, c, dom in AUDITED if t in tables]
    return union_all(parts).orderBy("table_name", "column_name", "value")


def _profile_sql() -> str:
    from telcoscope import schemas
    parts = []
    for table in sorted(["customers", "usage_sessions", "billing", "complaints"]):
        for pos, f in enumerate(schemas.RAW[table].fields):
            parts.append(f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, {pos} AS position, "
                         f"COUNT(*) AS rows, COUNT(*) - COUNT(\"{f.name}\") AS null_count, "
                         f"COUNT(DISTINCT \"{f.name}\") AS distinct_values FROM {table}")
    body = "\nUNION ALL\n".join(parts)
    return (f"SELECT table_name, column_name, rows, null_count, distinct_values FROM (\n{body}\n) p\n"
            "ORDER BY table_name, position")


# One branch per (table, column) of the four stored tables.
DATA_QUALITY_PROFILE_SQL = _profile_sql()

DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT 'usage_sessions' AS table_name, SUM(n) AS rows, COUNT(usage_id) AS distinct_ids,
       COUNT(*) FILTER (WHERE n > 1 AND usage_id IS NOT NULL) AS repeated_ids, SUM(n) - COUNT(usage_id) AS extra_copies
FROM (SELECT usage_id, COUNT(*) AS n FROM usage_sessions GROUP BY usage_id) u
UNION ALL
SELECT 'billing', SUM(n), COUNT(bill_id), COUNT(*) FILTER (WHERE n > 1 AND bill_id IS NOT NULL),
       SUM(n) - COUNT(bill_id)
FROM (SELECT bill_id, COUNT(*) AS n FROM billing GROUP BY bill_id) b
"""


def _orphan_sql(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, COUNT(*) AS records,
       COUNT(*) FILTER (WHERE r.customer_id IS NULL) AS null_customer,
       COUNT(*) FILTER (WHERE r.customer_id IS NOT NULL AND c.customer_id IS NULL) AS unknown_customer,
       COUNT(DISTINCT CASE WHEN r.customer_id IS NOT NULL AND c.customer_id IS NULL THEN r.customer_id END)
           AS unknown_customer_ids
FROM (SELECT DISTINCT {key}, customer_id FROM {table}) r
LEFT JOIN customers c ON r.customer_id = c.customer_id"""


ORPHAN_FACT_REPORT_SQL = "\nUNION ALL".join(_orphan_sql(t, k) for t, k in FACT_KEYS.items())


def _canonical_sql(table: str, column: str, domain: list[str]) -> str:
    values = ", ".join("'" + v + "'" for v in domain)
    cases = " ".join(f"WHEN '{v.lower()}' THEN '{v}'" for v in domain)
    norm = f"lower(trim(regexp_replace({column}, '\\s+', ' ', 'g')))"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value, COUNT(*) AS rows,
       CASE {norm} {cases} END AS canonical
FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN ({values}) GROUP BY {column}"""


CANONICAL_VALUE_AUDIT_SQL = ("\nUNION ALL".join(_canonical_sql(t, c, d) for t, c, d in AUDITED)
                             + "\nORDER BY table_name, column_name, value")
