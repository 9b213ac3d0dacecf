"""Runnable corpus jobs: each applies one operator to the stored tables of a data folder.

Every job takes a session and a folder with ``NAME.parquet`` per table and returns a digest
of the operator's result: ids, counts, checksums and decisions rather than texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcoscope.llm import (balanced_packing, decontamination, near_duplicates, packing, personal_data, repeated_passages, repetition, sharding,
                            suffix_dedup, toxicity, url_filter)

SEQUENCE_TOKENS = 2048
BALANCED_TOKENS = 4096


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def default_tokenizer() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _span_list(spans: F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a checksum of the pattern matches, and all spans."""
    found = personal_data.find_personal_data(_read(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in personal_data.BASE_KINDS],
                        F.sha2(_span_list(F.col("base")), 256).alias("base_sha256"), _span_list(F.col("spans")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of word pairs are at least 80% alike."""
    return near_duplicates.near_duplicate_groups(_read(spark, data_dir, "documents"), width=2, percent=80).select(
        "doc_id", "n_shingles", "component_id", "kept")


def even_byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    return sharding.shard_documents(_read(spark, data_dir, "documents"), shards=24).select(
        F.col("doc_id").cast("long"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, verbatim or edited, with alignment score and place."""
    return decontamination.find_benchmark_leaks(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark")).drop("row_id")


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality decision for every document by how much of it repeats itself."""
    judged = repetition.measure_repetition(_read(spark, data_dir, "documents"), keep=["doc_id"])
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                         "line_share", "ngram_excess")


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur elsewhere."""
    return suffix_dedup.remove_repeated_strings(_read(spark, data_dir, "documents"), width=200).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words that occur earlier."""
    return repeated_passages.remove_repeated_passages(_read(spark, data_dir, "documents"), width=20).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048."""
    return packing.pack_documents(_read(spark, data_dir, "documents"), default_tokenizer(), SEQUENCE_TOKENS)


def cost_balanced_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in full sequences of 4096 that cost about the same to train on."""
    return balanced_packing.pack_balanced(_read(spark, data_dir, "documents"), default_tokenizer(), BALANCED_TOKENS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by the address rules, else by the URL classifier."""
    return url_filter.judge_urls(_read(spark, data_dir, "pages"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out from training."""
    documents, labels = _read(spark, data_dir, "documents"), _read(spark, data_dir, "labels")
    model = toxicity.train_toxicity(documents, labels.where(~toxicity.is_held_out(F.col("doc_id"))))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", toxicity.is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
