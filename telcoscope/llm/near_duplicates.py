"""Groups of near-duplicate texts by a Hamming join of MinHash signatures.

A text is the set of its word shingles.  Its signature holds one value of ``VALUE_BITS``
bits for each of ``CHUNKS * CHUNK_VALUES`` hash functions; two signatures differ in about
a share ``1 - J`` of the values when the sets have Jaccard similarity ``J``.  The values
are split into chunks.  By the pigeonhole principle two signatures that differ in fewer
than ``2 * CHUNKS`` values have a chunk with at most one difference, so indexing each
chunk once with every single value left out finds all those pairs.  At a similarity of
0.8 a pair escapes with a probability of about one in a million.

Each set also has a parity sketch: every shingle flips one of ``PARITY_BITS`` bits.  Two
sketches never differ in more bits than the sets differ in shingles, so a pair whose sketches
are too far apart is ruled out for certain.  This settles nearly all pairs of short texts that
lie just below the threshold.  The sets of the pairs that remain are compared in full, so no
link is approximate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcoscope.llm.components import connected_components
from telcoscope.llm.repeat_sketch import build_member_sketch, build_repeat_sketch, sketch_bits
from telcoscope.llm.storage import row_key, stored
from telcoscope.llm.text_arrays import mix, split_words, text_chunks, window_hashes, word_hashes

CHUNKS = 16
CHUNK_VALUES = 7
VALUE_BITS = 8
PARITY_BITS = 1024
# Values are compared by one bit each before the sets are: at similarity 0.8 a tenth of the
# 112 bits differ, and more than 28 differ in about one pair in a million.
MOST_BITS_APART = 28

_U64 = np.uint64
_random = np.random.default_rng(7)
_VALUES = CHUNKS * CHUNK_VALUES
_SLOPES = _random.integers(1, 2**63, _VALUES, dtype=np.uint64) * _U64(2) + _U64(1)
_OFFSETS = _random.integers(0, 2**63, _VALUES, dtype=np.uint64)
_KEY_WEIGHTS = _random.integers(1, 2**63, (CHUNKS, CHUNK_VALUES), dtype=np.uint64) * _U64(2) + _U64(1)
_KEY_SALTS = _random.integers(1, 2**63, (CHUNKS, CHUNK_VALUES), dtype=np.uint64)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct shingles, in order.

    A text with fewer than ``width`` words has its whole word sequence as its only shingle;
    one without words has none.  A-Z count as a-z.
    """
    for chunk in text_chunks(texts):
        words = split_words(chunk)
        hashes = word_hashes(chunk, words, lower=True)
        shingles = window_hashes(hashes, width)
        for start, end in zip(words.bounds[:-1], words.bounds[1:]):
            if end - start >= width:
                own = np.sort(shingles[start: end - width + 1])
                yield own[np.append(True, own[1:] != own[:-1])]
            elif end > start:
                yield mix(window_hashes(hashes[start:end], int(end - start)) + _U64(end - start))
            else:
                yield np.zeros(0, np.uint64)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of MinHash values for each non-empty set."""
    least = np.empty((len(sets), _VALUES), dtype=np.uint64)
    for row, own in enumerate(sets):
        for first in range(0, len(own), 512):
            part = (own[first: first + 512, None] * _SLOPES + _OFFSETS).min(axis=0)
            least[row] = np.minimum(least[row], part) if first else part
    return (mix(least) & _U64(2**VALUE_BITS - 1)).astype(np.uint8)


def parity_sketch(own: np.ndarray) -> bytes:
    """Of each bit, whether an odd number of the set's shingles falls on it."""
    places = (own * _U64(0x9E3779B97F4A7C15)) >> _U64(64 - PARITY_BITS.bit_length() + 1)
    return np.packbits((np.bincount(places.astype(np.int64), minlength=PARITY_BITS) & 1).astype(np.uint8)).tobytes()


def index_keys(values: np.ndarray) -> np.ndarray:
    """For each signature, the key of every chunk with every single value left out."""
    values = values.reshape(-1, CHUNKS, CHUNK_VALUES).astype(np.uint64) + _U64(1)
    weighted = values * _KEY_WEIGHTS
    return mix(weighted.sum(axis=2, dtype=np.uint64)[:, :, None] - weighted + _KEY_SALTS).reshape(len(values), -1)


def sign_documents(documents: DataFrame, width: int, text_col: str = "text") -> DataFrame:
    """``(row_id, doc_id, n_shingles, set_id, signature, parity)`` of each document; NULL ``set_id`` for an empty set."""
    def sign(batches):
        for batch in batches:
            sets = list(shingle_sets(batch.column(2), width))
            filled = [s for s in sets if len(s)]
            values = signatures(filled)
            ids = np.array([mix(s * _U64(0x9E3779B97F4A7C15)).sum(dtype=np.uint64) + _U64(len(s)) for s in filled], np.uint64)
            ids, rows = iter(mix(ids).view(np.int64).tolist()), iter(values)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([next(ids) if len(s) else None for s in sets], pa.int64()),
                pa.array([next(rows).tobytes() if len(s) else None for s in sets], pa.binary()),
                pa.array([parity_sketch(s) if len(s) else None for s in sets], pa.binary()),
            ], ["row_id", "doc_id", "n_shingles", "set_id", "signature", "parity"])

    return (documents.select(row_key("doc_id", text_col).alias("row_id"), F.col("doc_id").cast("long"), F.col(text_col))
            .mapInArrow(sign, "row_id long, doc_id long, n_shingles long, set_id long, signature binary, parity binary"))


def _signature_rows(batch: pa.RecordBatch, column: int) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column(column).to_pylist()), dtype=np.uint8).reshape(-1, _VALUES)


def _index_entries(classes: DataFrame) -> DataFrame:
    """``(key, set_id)`` for each index key that more than one set may have."""
    found = classes.count()
    signed = classes.select("set_id", "signature")
    sketch = build_repeat_sketch(
        signed, lambda batch: [index_keys(_signature_rows(batch, 1)).ravel()], sketch_bits(found * _VALUES))
    shared = classes.sparkSession.sparkContext.broadcast(sketch)  # 2**27 bits at most

    def emit(batches):
        for batch in batches:
            keys = index_keys(_signature_rows(batch, 1)).ravel()
            ids = np.repeat(batch.column(0).to_numpy(), _VALUES)
            again = shared.value.may_repeat(keys)
            yield pa.RecordBatch.from_arrays([pa.array(keys[again].view(np.int64)), pa.array(ids[again])], ["key", "set_id"])

    return signed.mapInArrow(emit, "key long, set_id long")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets share at least ``percent`` of their union."""
    def compare(batches):
        for batch in batches:
            same = []
            for left, right in zip(batch.column(2), batch.column(3)):
                one, other = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([one, other]))
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                same.append(100 * common >= percent * (len(both) - common))
            yield batch.select([0, 1]).filter(pa.array(same, pa.bool_()))

    return (pairs.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("sa")), "a")
            .join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("sb")), "b")
            .select("a", "b", "sa", "sb").mapInArrow(compare, "a long, b long"))


def _close(pairs: DataFrame, traits: DataFrame, percent: int) -> DataFrame:
    """Drop pairs that set sizes, signature bits or parity sketches rule out."""
    one = traits.select(*[F.col(c).alias(f"a{i}") for i, c in enumerate(traits.columns)])
    other = traits.select(*[F.col(c).alias(f"b{i}") for i, c in enumerate(traits.columns)])
    joined = pairs.join(one, F.col("a") == F.col("a0")).join(other, F.col("b") == F.col("b0"))
    return joined.where(_may_match("a", "b", percent)).select("a", "b")


def _may_match(one: str, other: str, percent: int):
    """Condition on columns ``<side>1`` (set size), ``<side>2`` and ``<side>3`` (signature bits) and ``<side>4`` (parity sketch)."""
    c = F.col
    sizes = (c(f"{one}1") * 100 >= c(f"{other}1") * percent) & (c(f"{other}1") * 100 >= c(f"{one}1") * percent)
    signature_bits = sum(F.bit_count(c(f"{one}{i}").bitwiseXOR(c(f"{other}{i}"))) for i in (2, 3))
    # At least so many shingles are in one set only; a similar pair has few of them for its size.
    apart = sum(F.bit_count(c(f"{one}4")[i].bitwiseXOR(c(f"{other}4")[i])) for i in range(PARITY_BITS // 64))
    return sizes & (signature_bits <= MOST_BITS_APART) & (apart * (100 + percent) <= (c(f"{one}1") + c(f"{other}1")) * (100 - percent))


def _traits(classes: DataFrame) -> DataFrame:
    """``(set_id, n_shingles, low, high, parity)``: the lowest bit of each signature value in two longs, and the parity sketch."""
    def pack(batches):
        for batch in batches:
            bits = np.zeros((batch.num_rows, 128), dtype=np.uint8)
            bits[:, :_VALUES] = _signature_rows(batch, 2) & 1
            packed = np.packbits(bits, axis=1).view(np.int64)
            parity = np.frombuffer(b"".join(batch.column(3).to_pylist()), dtype=np.int64)
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * (PARITY_BITS // 64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(packed[:, 0].copy()), pa.array(packed[:, 1].copy()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(parity))],
                ["set_id", "n_shingles", "low", "high", "parity"])

    return (classes.select("set_id", "n_shingles", "signature", "parity")
            .mapInArrow(pack, "set_id long, n_shingles long, low long, high long, parity array<long>"))


def _full_sets(documents: DataFrame, wanted: DataFrame, signed: DataFrame, width: int, text_col: str) -> DataFrame:
    """``(set_id, shingles)`` of the wanted sets, each taken from one document that has it."""
    rows = stored(signed.join(wanted.distinct(), "set_id").groupBy("set_id").agg(F.min("row_id").alias("row_id")), "wanted_rows")
    members = documents.sparkSession.sparkContext.broadcast(build_member_sketch(rows.select("row_id")))

    def collect(batches):
        for batch in batches:
            own = members.value.may_repeat(batch.column(0).to_numpy().view(np.uint64))
            batch = batch.filter(pa.array(own))
            sets = [s.tobytes() for s in shingle_sets(batch.column(1), width)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["row_id", "shingles"])

    found = (documents.select(row_key("doc_id", text_col).alias("row_id"), F.col(text_col))
             .mapInArrow(collect, "row_id long, shingles binary"))
    return found.join(rows, "row_id").select("set_id", "shingles").dropDuplicates(["set_id"])


def _mixed_buckets(members: DataFrame, traits: DataFrame, links: DataFrame) -> DataFrame:
    """``(key, set_id, label, main, n_shingles, low, high, parity)`` of buckets whose sets lie in several components.

    ``main`` is the component with most sets in the bucket.
    """
    labels = connected_components(links).withColumnRenamed("node", "set_id")
    labelled = members.select("key", "set_id").join(labels, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    mixed = (labelled.groupBy("key", "label").count().groupBy("key")
             .agg(F.max_by("label", F.struct("count", "label")).alias("main"), F.count("*").alias("parts")).where("parts > 1"))
    return stored(labelled.join(mixed.select("key", "main"), "key").join(traits, "set_id"), "mixed_buckets")


def _pairs_across(rows: DataFrame, percent: int) -> DataFrame:
    """All pairs of sets that share a bucket and may match, but lie in different components.

    Each bucket's main component is compared only with what lies outside it.
    """
    columns = ["set_id", "n_shingles", "low", "high", "parity", "label"]
    one = rows.where("label <> main").select("key", *[F.col(c).alias(f"a{i}") for i, c in enumerate(columns)])
    other = rows.select("key", "main", *[F.col(c).alias(f"b{i}") for i, c in enumerate(columns)])
    return (one.join(other, "key").where("a5 <> b5 and (b5 = main or a0 < b0)").where(_may_match("a", "b", percent))
            .select(F.least("a0", "b0").alias("a"), F.greatest("a0", "b0").alias("b")).distinct())


def near_duplicate_groups(documents: DataFrame, width: int = 5, percent: int = 80, text_col: str = "text") -> DataFrame:
    """One row per document: ``row_id, doc_id, group_id, n_shingles, component_id, kept``.

    Documents whose shingle sets share at least ``percent`` of their union are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links and ``kept`` marks the
    document that has it.  A document without words has an empty set and no links.
    Rows with the same ``doc_id`` are judged each by its own text, and all of them are
    kept where the group keeps that id.  A NULL id never names a group that has others.
    ``group_id`` tells groups apart also where ids are NULL or repeat.

    Equal sets are one node of the graph, so a large group of copies costs one signature.
    Within an index bucket sets are first compared with its most connected one; only
    sets that still lie in different components are then compared with each other, which
    keeps large groups of near copies linear and loses no link that joins components.
    """
    signed = stored(sign_documents(documents, width, text_col), "signatures")
    classes = stored(signed.where("set_id is not null").groupBy("set_id").agg(
        F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"), F.first("parity").alias("parity")), "distinct_sets")
    entries = stored(_index_entries(classes), "index_entries")
    # The set that shares most keys is likely the one that the others were edited from, so most of them link to it.
    shared = entries.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    reach = entries.join(shared, "key").groupBy("set_id").agg(F.sum("size").alias("reach"))
    buckets = entries.join(reach, "set_id").groupBy("key").agg(
        F.max_by("set_id", F.struct("reach", "set_id")).alias("hub"), F.max("set_id").alias("last"), F.count("*").alias("size"),
        F.sum(F.xxhash64("set_id").cast("decimal(38,0)")).alias("content")).where("size > 1")
    # Sets that are alike share many keys: of buckets with the same members one is enough.
    hubs = buckets.groupBy("hub", "last", "size", "content").agg(F.min("key").alias("key"))
    members = stored(entries.join(hubs.select("key", "hub"), "key"), "index_buckets")
    traits = stored(_traits(classes.join(members.select("set_id").distinct(), "set_id", "left_semi")), "signature_bits")

    to_hub = members.where("set_id <> hub").select(F.col("hub").alias("a"), F.col("set_id").alias("b")).distinct()

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs, "candidate_pairs")
        sets = _full_sets(documents, pairs.select(F.explode(F.array("a", "b")).alias("set_id")), signed, width, text_col)
        return stored(_similar(pairs, stored(sets, "full_sets"), percent), "links")

    links = linked(_close(to_hub, traits, percent))
    links = links.union(linked(_pairs_across(_mixed_buckets(members, traits, links), percent)))
    nodes = connected_components(links)

    grouped = signed.join(nodes.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "label", F.coalesce("label", "set_id"))
    smallest = grouped.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("smallest"))
    return (grouped.join(smallest, "label", "left")
            .withColumn("component_id", F.when(F.col("label").isNull(), F.col("doc_id")).otherwise(F.col("smallest")))
            .select("row_id", "doc_id", F.coalesce("label", "row_id").alias("group_id"), "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))
