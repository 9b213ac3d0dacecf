"""Load the subscriber tables from a folder of Parquet files or headed CSV files.

A data folder holds one ``NAME.parquet`` per table: ``plans``, ``customers``,
``usage_sessions``, ``billing`` and ``complaints``.  Reading is lazy; column pruning and
filters reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telcoscope import schemas

# Stored table name -> name under which the typed table is registered for SQL.
VIEW_NAMES = {"customers": "customers", "usage_sessions": "usage", "billing": "billing",
              "complaints": "complaints"}


CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


CSV_PREFIX = "csv:"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table with its declared as-delivered schema.

    The schema is enforced, so a file whose column types differ fails the read
    instead of silently re-interpreting values.  A folder written as ``csv:FOLDER`` holds headed
    CSV, a file or folder per table, as ``export_dataset`` writes it.
    """
    if data_dir.startswith(CSV_PREFIX):
        # Only complaints have text that may span lines; the other files are split between tasks.
        path = f"{data_dir.removeprefix(CSV_PREFIX).rstrip('/')}/{name}"
        return csv_scan(spark, path, schemas.RAW[name], CSV_TIMESTAMP_FORMAT, multi_line=name == "complaints")
    return spark.read.schema(schemas.RAW[name]).parquet(table_path(data_dir, name))


def whole_int(col: str, low: int | None = None, high: int | None = None) -> Column:
    """A float-written whole number such as ``12.0`` as an int; fails the job on any other value."""
    c = F.col(col)
    bad = (c != F.floor(c)) | F.isnan(c)
    if low is not None:
        bad = bad | (c < low)
    if high is not None:
        bad = bad | (c > high)
    message = F.concat(F.lit(f"{col} is not a whole number: "), c.cast("string"))
    return F.when(c.isNull(), F.lit(None).cast("int")) \
        .when(bad, F.raise_error(message).cast("int")) \
        .otherwise(c.cast("int")).alias(col)


def typed(df: DataFrame, name: str) -> DataFrame:
    """Cast the float day counts of ``billing`` or ``complaints`` to validated ints."""
    col = schemas.DAY_COUNT_COLUMNS.get(name)
    if col is None:
        return df
    return df.select(*[whole_int(c) if c == col else F.col(c) for c in df.columns])


def read_typed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return typed(read_raw(spark, data_dir, name), name)


@dataclass(frozen=True)
class Tables:
    """The four subscriber tables (and the plan catalogue), as DataFrames."""

    customers: DataFrame
    usage: DataFrame
    billing: DataFrame
    complaints: DataFrame
    plans: DataFrame | None = None

    def by_stored_name(self) -> dict[str, DataFrame]:
        return {"customers": self.customers, "usage_sessions": self.usage,
                "billing": self.billing, "complaints": self.complaints}


def read_tables(spark: SparkSession, data_dir: str, raw: bool = True) -> Tables:
    """All tables of ``data_dir``; ``raw=False`` types the day counts as ints."""
    read = read_raw if raw else read_typed
    return Tables(customers=read(spark, data_dir, "customers"),
                  usage=read(spark, data_dir, "usage_sessions"),
                  billing=read(spark, data_dir, "billing"),
                  complaints=read(spark, data_dir, "complaints"),
                  plans=None if data_dir.startswith(CSV_PREFIX) else read(spark, data_dir, "plans"))


def read_csv_tables(spark: SparkSession, data_dir: str) -> Tables:
    """The four tables from headed CSV files, ``data_dir/NAME`` each, with their typed day counts."""
    return Tables(*(read_typed(spark, CSV_PREFIX + data_dir, name) for name in VIEW_NAMES))


def register(tables: Tables) -> None:
    """Register the four tables as temporary views: customers, usage, billing, complaints."""
    for stored, df in tables.by_stored_name().items():
        df.createOrReplaceTempView(VIEW_NAMES[stored])


def load_tables(spark: SparkSession, data_dir: str, cache: bool = False, file_format: str = "parquet") -> Tables:
    """Load the four tables with their declared types and register them for SQL.

    Nothing is dropped: repeated deliveries, orphan facts and dirty text stay, so
    every report sees the data as delivered.  A day count that is not whole fails the
    first action that reads it.  ``cache=True`` keeps the typed tables in memory for
    sessions that run many reports over them.  ``file_format="csv"`` reads what
    ``export_dataset`` and the generators write.
    """
    tables = read_csv_tables(spark, data_dir) if file_format == "csv" else read_tables(spark, data_dir, raw=False)
    if cache:
        tables = Tables(*(df.cache() for df in (tables.customers, tables.usage,
                                                  tables.billing, tables.complaints)),
                        plans=tables.plans)
    register(tables)
    return tables


def _checked_row_count(df: DataFrame, stored: str) -> Column:
    """Row count that reads the validated day-count column, so a value that does not fit
    its declared type fails the count instead of being pruned away unread."""
    col = schemas.DAY_COUNT_COLUMNS.get(stored)
    if col is None:
        return F.count(F.lit(1))
    return F.count(F.col(col)) + F.count_if(F.col(col).isNull())


def load_summary(tables: Tables) -> DataFrame:
    """One row per registered view: ``table_name, row_count, column_count``."""
    parts = [df.agg(_checked_row_count(df, stored).alias("row_count"))
               .select(F.lit(VIEW_NAMES[stored]).alias("table_name"), "row_count",
                       F.lit(len(df.columns)).cast("int").alias("column_count"))
             for stored, df in tables.by_stored_name().items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def csv_read_schema(schema: T.StructType) -> T.StructType:
    """The schema used to parse CSV: int columns become doubles so ``12.0`` parses."""
    return T.StructType([T.StructField(f.name, T.DoubleType() if isinstance(f.dataType, T.IntegerType)
                                       else f.dataType, True) for f in schema.fields])


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None,
             timestamp_format: str | None = None, multi_line: bool = True) -> DataFrame:
    """Read a headed CSV file or folder of a subscriber table.

    With ``schema`` every integer column is parsed as a double in FAILFAST mode and
    then checked to be whole, so ``12.0`` becomes 12, an empty field becomes NULL, and
    ``12.5`` or ``abc`` fails the read instead of turning into NULL.  Quoted fields may
    span lines unless ``multi_line`` is off, which lets Spark split large files.  Without ``schema`` the column types are inferred from the file.
    """
    reader = (spark.read.option("header", True).option("multiLine", multi_line)
              .option("escape", '"').option("mode", "FAILFAST"))
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    df = reader.schema(csv_read_schema(schema)).csv(path)
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, T.IntegerType):
            cols.append(whole_int(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)
