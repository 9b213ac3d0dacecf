"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and works on what the one before kept.  All but
the last return the columns of the documents.  Stages are written and read again, so a lost
executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcoscope.llm.decontamination import find_benchmark_leaks
from telcoscope.llm.near_duplicates import near_duplicate_groups
from telcoscope.llm.packing import pack_documents
from telcoscope.llm.personal_data import mask_personal_data
from telcoscope.llm.queries import SEQUENCE_TOKENS, default_tokenizer
from telcoscope.llm.repetition import measure_repetition
from telcoscope.llm.storage import row_key, stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not repeat themselves too much and have twenty words or more."""
    names = [f"__column{i}" for i in range(len(docs.columns))]  # a column may have the name of a measure
    judged = measure_repetition(docs.toDF(*names), text_col=names[docs.columns.index("text")], keep=names)
    return judged.where("kept").select(names).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles; rows repeated as a whole go too."""
    groups = near_duplicate_groups(docs, width=5, percent=80)
    # Of rows that share the kept id, the one with the smallest key stays.
    chosen = groups.where("kept").groupBy("group_id").agg(F.min("row_id").alias("__row")).select("__row")
    keyed = docs.withColumn("__row", row_key("doc_id", "text"))
    return keyed.join(chosen, "__row", "left_semi").dropDuplicates(["__row"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, neither verbatim nor edited."""
    leaks = find_benchmark_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).select(F.col("row_id").alias("__row")).distinct()
    return docs.withColumn("__row", row_key("doc_id", "text")).join(leaks, "__row", "left_anti").select(docs.columns)


def mask_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by the name of its kind."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training sequences: the token ids of every document with their sequence and place in it."""
    return pack_documents(docs, default_tokenizer(), SEQUENCE_TOKENS, with_ids=True)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("personal_data", mask_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the packed sequences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
