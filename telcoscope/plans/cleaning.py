"""Report-ready tables: one copy of each record, canonical spellings, facts of known customers only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telcoscope import schemas
from telcoscope.functions import domains
from telcoscope.functions.domains import normalized
from telcoscope.operators.dedup import one_per_key
from telcoscope.sources.tables import Tables

REPEATED = ("usage_sessions", "billing")  # tables whose records may be delivered more than once
NO_CUSTOMER, UNKNOWN_CUSTOMER, KEPT = "no customer id", "unknown customer", "kept"


def canonical_columns(plans: DataFrame) -> dict[str, dict[str, list[str]]]:
    """Canonical values of the category columns of each table; plan names come from the plan catalogue."""
    return {"customers": {"plan_name": [row.plan_name for row in plans.select("plan_name").collect()], "province": domains.PROVINCES},
            "usage_sessions": {"network_type": domains.NETWORK_TYPES},
            "complaints": {"resolution": domains.RESOLUTIONS}}


def in_canonical_spelling(column: str, values: list[str]) -> Column:
    """The canonical value that differs from ``column`` by case and white space only; other values stay."""
    if not values:
        return F.col(column)
    lookup = F.create_map(*[F.lit(x) for value in values for x in (" ".join(value.split()).lower(), value)])
    return F.coalesce(F.try_element_at(lookup, normalized(column)), F.col(column))


def _with_reason(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Facts with ``outcome``: kept, or why the record is set aside.

    Each task holds its share of the customer ids in memory, never all of them, and the facts pass by unsorted.
    """
    known = customers.select("customer_id", F.lit(True).alias("known")).hint("shuffle_hash")
    reason = F.when(F.col("customer_id").isNull(), NO_CUSTOMER).when(F.col("known").isNull(), UNKNOWN_CUSTOMER).otherwise(KEPT)
    return facts.join(known, "customer_id", "left").select(*facts.columns, reason.alias("outcome"))


def _read_outcomes(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    return spark.read.schema(T.StructType([*schemas.RAW[name].fields, T.StructField("outcome", T.StringType())])).parquet(f"{out_dir}/{name}")


def read_cleaned(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A table written by :func:`cleaned_dataset_build`, without the rows set aside."""
    return _read_outcomes(spark, out_dir, name).where(F.col("outcome") == KEPT).drop("outcome")


def read_set_aside(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The rows of a table that were set aside, with the ``reason``."""
    return _read_outcomes(spark, out_dir, name).where(F.col("outcome") != KEPT).withColumnRenamed("outcome", "reason")


def cleaned_dataset_build(spark: SparkSession, tables: Tables, out_dir: str) -> DataFrame:
    """Write the four cleaned tables below ``out_dir``, replacing earlier ones, and count what was done.

    One copy of each usage record and bill stays.  Facts without a customer id, or with one that no
    customer has, are set aside with the reason.  In the rest, category values that differ from a
    canonical one by case or white space are corrected.  Each table is written once, with the rows kept
    and those set aside in folders of their own; the counts are taken on the way.  Returns
    ``(table_name, rows_read, copies_dropped, rows_set_aside, rows_written, values_corrected)``.
    """
    canonical = canonical_columns(tables.plans)
    counts = []
    for name, stored in tables.by_stored_name().items():
        rows = one_per_key(stored, schemas.RECORD_KEYS[name]) if name in REPEATED else stored
        rows = rows.withColumn("outcome", F.lit(KEPT)) if name == "customers" else _with_reason(rows, tables.customers)
        kept = F.col("outcome") == KEPT
        spelled = {column: F.when(kept, in_canonical_spelling(column, values)).otherwise(F.col(column)) for column, values in canonical.get(name, {}).items()}
        changed = sum((F.coalesce((value != F.col(column)).cast("int"), F.lit(0)) for column, value in spelled.items()), F.lit(0))
        seen = Observation(f"cleaned {name}")
        (rows.withColumns({"changed": changed, **spelled})
         .observe(seen, F.count_if(kept).alias("written"), F.count_if(~kept).alias("set_aside"), F.coalesce(F.sum("changed"), F.lit(0)).alias("corrected"))
         .drop("changed").write.mode("overwrite").partitionBy("outcome").parquet(f"{out_dir}/{name}"))
        read, got = stored.count(), seen.get
        counts.append((name, read, read - got["written"] - got["set_aside"], got["set_aside"], got["written"], got["corrected"]))
    return spark.createDataFrame(counts, "table_name string, rows_read long, copies_dropped long, rows_set_aside long, rows_written long, values_corrected long")


def _cleaned_sql(table: str, key: str, columns: dict[str, str], facts: bool) -> str:
    kept = "c.customer_id IS NOT NULL" if facts else "TRUE"
    changed = " + ".join([f"count(*) FILTER (WHERE {kept} AND r.{column} NOT IN ({values}) AND "
                          f"lower(trim(regexp_replace(r.{column}, '\\s+', ' ', 'g'))) IN (SELECT lower(v) FROM (SELECT unnest([{values}]) AS v) x))"
                          for column, values in columns.items()] or ["0"])
    return f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_read, (SELECT count(*) FROM {table}) - count(*) AS copies_dropped,
       count(*) FILTER (WHERE NOT ({kept})) AS rows_set_aside, count(*) FILTER (WHERE {kept}) AS rows_written, {changed} AS values_corrected
FROM (SELECT DISTINCT ON ({key}) * FROM {table}) r LEFT JOIN (SELECT customer_id FROM customers) c ON r.customer_id = c.customer_id"""


def _quoted(values: list[str]) -> str:
    return ", ".join(f"'{value}'" for value in values)


CLEANED_DATASET_BUILD_SQL = "\nUNION ALL".join([
    _cleaned_sql("customers", "customer_id", {"plan_name": _quoted(domains.PLAN_NAMES), "province": _quoted(domains.PROVINCES)}, False),
    _cleaned_sql("usage_sessions", "usage_id", {"network_type": _quoted(domains.NETWORK_TYPES)}, True),
    _cleaned_sql("billing", "bill_id", {}, True),
    _cleaned_sql("complaints", "complaint_id", {"resolution": _quoted(domains.RESOLUTIONS)}, True)])
