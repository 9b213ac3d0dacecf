"""Mining of hard negatives: rows of another label that score just below an anchor's positives.

Every row is stored with a short code: its vector is rotated and written as a sum of sign
vectors, one bit a component, each with its alignment (how far the vector reaches along it).
For an anchor, popcounts of the code's bits against its own bit planes give the inner product
with that sum.  What the sum leaves out is bounded by the product of the two lengths left over
(Cauchy-Schwarz), so each score lies in a sure interval.  Only rows whose interval reaches the
wanted scores are scored exactly, in integers; no match can be lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telcoscope.llm.storage import stored
from telcoscope.llm.text_arrays import portions

SCALE = 256
_LEVELS = 3
_PLANES = 8
_SLICE_PAIRS = 1 << 20  # pairs of an anchor and a row that are bounded at once
_INDEX = "vec_id long, label long, vector binary, bits binary, reach binary, left_over double"


def rotation(dims: int) -> np.ndarray:
    """A fixed random rotation of ``dims`` components, filled up to whole 64-bit words."""
    size = -(-dims // 64) * 64
    turn, _ = np.linalg.qr(np.random.default_rng(dims).standard_normal((size, size)))
    return turn[:dims]


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sign bits ``(row, level, word)``, alignments ``(row, level)`` and the length left over of each vector.

    Each level codes what the one before left over.
    """
    left = vectors @ turn
    bits = np.zeros((len(left), _LEVELS, left.shape[1] // 64), np.uint64)
    reach = np.zeros((len(left), _LEVELS))
    for level in range(_LEVELS):
        positive = left > 0
        reach[:, level] = np.abs(left).mean(axis=1)
        bits[:, level] = np.packbits(positive, axis=1, bitorder="little").view(np.uint64)
        left = left - reach[:, level, None] * np.where(positive, 1.0, -1.0)
    return bits, reach, np.linalg.norm(left, axis=1)


@dataclass
class Anchors:
    """A block of anchors with the bit planes of their rotated vectors, and the scores wanted for each.

    Each anchor asks one or more questions: the ``keep`` best rows that score between ``low`` and
    ``high``, both ``(anchor, question)``; of its own label if ``same_label``, else of the others.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    keep: int
    same_label: bool

    def __post_init__(self):
        turned = self.vectors @ rotation(self.vectors.shape[1])
        self.lengths = np.linalg.norm(turned, axis=1)
        self.base = turned.min(axis=1) if len(turned) else np.zeros(0)
        self.step = np.maximum((turned.max(axis=1) if len(turned) else self.base) - self.base, 1e-9) / (2**_PLANES - 1)
        whole = np.rint((turned - self.base[:, None]) / self.step[:, None]).astype(np.uint8)
        self.rounded = np.linalg.norm(turned - self.base[:, None] - self.step[:, None] * whole, axis=1)
        self.sums = whole.sum(axis=1, dtype=np.int64)
        planes = [np.packbits(whole >> plane & 1, axis=1, bitorder="little").view(np.uint64) for plane in range(_PLANES)]
        self.planes = np.stack(planes, axis=1) if len(turned) else np.zeros((0, _PLANES, 1), np.uint64)

    def intervals(self, bits: np.ndarray, reach: np.ndarray, left_over: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sure lower and upper bounds of every anchor's score with every coded row."""
        size = 64 * bits.shape[2]
        middle = np.zeros((len(self.ids), len(bits)))
        for level in range(_LEVELS):
            count = np.zeros(middle.shape, np.int32)
            for word in range(bits.shape[2]):
                for plane in range(_PLANES):
                    count += np.bitwise_count(self.planes[:, plane, word, None] & bits[None, :, level, word]).astype(np.int32) << plane
            ones = np.bitwise_count(bits[:, level]).sum(axis=1, dtype=np.int64)
            with_signs = self.step[:, None] * (2 * count - self.sums[:, None]) + self.base[:, None] * (2 * ones - size)
            middle += reach[:, level] * with_signs
        # The planes round the anchor; a sign vector has the length sqrt(size).
        spread = self.lengths[:, None] * left_over + self.rounded[:, None] * (np.sqrt(size) * reach.sum(axis=1))
        spread = spread * (1 + 1e-9) + 1e-6
        return middle - spread, middle + spread


def _best(found: np.ndarray, keep: int) -> np.ndarray:
    """The best ``keep`` rows ``(question, score, vec_id)`` of each question, by score and then id."""
    found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
    first = np.searchsorted(found[:, 0], found[:, 0])
    return found[np.arange(len(found)) - first < keep]


def _search(batches: Iterator[pa.RecordBatch], anchors: Anchors) -> Iterator[pa.RecordBatch]:
    """Answer all questions of a block of anchors over the rows of one task."""
    questions = anchors.low.shape[1]
    best = np.zeros((0, 3), np.int64)
    wanted = anchors.low.astype(float)  # rises as better rows are found
    for part in portions(batches, max(1, _SLICE_PAIRS // max(1, len(anchors.ids)))):
        ids, labels, left_over = (part.column(n).to_numpy() for n in ("vec_id", "label", "left_over"))
        vectors, bits, reach = (np.stack([np.frombuffer(x, kind) for x in part.column(n).to_pylist()])
                                for n, kind in (("vector", np.int64), ("bits", np.uint64), ("reach", np.float64)))
        low, high = anchors.intervals(bits.reshape(len(ids), _LEVELS, -1), reach, left_over)
        fits = (labels == anchors.labels[:, None]) == anchors.same_label
        fits &= (high >= wanted.min(axis=1)[:, None]) & (low <= anchors.high.max(axis=1)[:, None]) & (ids != anchors.ids[:, None])
        anchor, row = np.nonzero(fits)
        scores = np.concatenate([np.einsum("ij,ij->i", anchors.vectors[anchor[i:i + 65536]], vectors[row[i:i + 65536]])
                                 for i in range(0, len(anchor), 65536)] or [np.zeros(0, np.int64)])
        for question in range(questions):
            good = (scores >= wanted[anchor, question]) & (scores <= anchors.high[anchor, question])
            best = np.concatenate([best, np.stack([anchor[good] * questions + question, scores[good], ids[row[good]]], axis=1)])
        best = _best(best, anchors.keep)
        last = best[anchors.keep - 1:]
        full = last[last[:, 0] == best[:len(last), 0]]
        wanted[full[:, 0] // questions, full[:, 0] % questions] = full[:, 1]
    yield pa.RecordBatch.from_arrays([pa.array(anchors.ids[best[:, 0] // questions]), pa.array(best[:, 0] % questions),
                                      pa.array(best[:, 1]), pa.array(best[:, 2])], ["anchor_id", "question", "score", "vec_id"])


def _answers(index: DataFrame, anchors: Anchors) -> DataFrame:
    """``(anchor_id, question, score, vec_id, rank)``: the best rows of the whole index for each question."""
    shared = index.sparkSession.sparkContext.broadcast(anchors)
    order = Window.partitionBy("anchor_id", "question").orderBy(F.desc("score"), "vec_id")
    found = index.mapInArrow(lambda batches: _search(batches, shared.value), "anchor_id long, question long, score long, vec_id long")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= anchors.keep)


def index_vectors(embeddings: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Code every row of ``(vec_id, label, vector)``; written to the shared folder.

    A component ``x`` counts as ``floor(256 * x)``.  Rows take no part with a NULL id, label or
    vector, with a NULL or non-finite component, or with another number of components than most.
    """
    values = F.col(vector_col).cast("array<double>")
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), values.alias("vector")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & sound & (F.size(values) > 0))
    common = rows.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    dims = common.dims if common else 0

    def code(batches):
        for batch in batches:
            if batch.num_rows:
                turn = rotation(dims)
                vectors = np.floor(SCALE * batch.column(2).flatten().to_numpy().reshape(-1, dims))
                bits, reach, left_over = encode(vectors, turn)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), *[pa.array([row.tobytes() for row in part], pa.binary()) for part in (vectors.astype(np.int64), bits, reach)],
                     pa.array(left_over)], ["vec_id", "label", "vector", "bits", "reach", "left_over"])

    return stored(rows.where(F.size("vector") == dims).mapInArrow(code, _INDEX), "vector_codes")


def mine_hard_negatives(embeddings: DataFrame, is_anchor: F.Column, positives: int = 5, negatives: int = 3, least_percent: int = 50,
                        most_percent: int = 95, vector_col: str = "embedding", block_anchors: int = 4096) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    A score is the inner product of integer vectors; see :func:`index_vectors` for them and for
    rows left out.  The positives of an anchor are its best other rows of the same label.  For each, the
    result has the best rows of other labels with a score between ``least_percent`` and ``most_percent``
    of the positive's, ranked from 1.  Equal scores go by id.  A positive without such rows has none.
    An id stands for one row.  Anchors are compared with all rows in blocks of about ``block_anchors``,
    which is what a task and the driver hold of them at a time.
    """
    index = index_vectors(embeddings, vector_col)
    chosen = index.where(is_anchor).select("vec_id", "label", "vector")
    blocks = -(-chosen.count() // block_anchors)
    found = [_mine_block(index, chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block), positives, negatives, least_percent, most_percent)
             for block in range(blocks)]
    none = index.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.union, found, none)


def _mine_block(index: DataFrame, chosen: DataFrame, positives: int, negatives: int, least_percent: int, most_percent: int) -> DataFrame:
    rows = chosen.toPandas()
    ids, labels = rows.vec_id.to_numpy(np.int64), rows.label.to_numpy(np.int64)
    vectors = np.stack([np.frombuffer(x, np.int64) for x in rows.vector]) if len(rows) else np.zeros((0, 1), np.int64)
    free = np.full((len(rows), 1), np.iinfo(np.int64).max)
    near = _answers(index, Anchors(ids, labels, vectors, -free, free, positives, True)).toPandas()  # a few rows for each anchor
    at = np.argsort(ids)[np.searchsorted(np.sort(ids), near.anchor_id)]
    # Scores of a positive asked for: none (high below low) where there are fewer positives.
    low, high = np.full((len(rows), positives), 1), np.full((len(rows), positives), 0)
    low[at, near["rank"] - 1] = -(-least_percent * near.score // 100)
    high[at, near["rank"] - 1] = most_percent * near.score // 100
    hard = _answers(index, Anchors(ids, labels, vectors, low, high, negatives, False))
    pairs = index.sparkSession.createDataFrame(
        near.assign(question=near["rank"] - 1)[["anchor_id", "question", "vec_id", "score"]].astype("int64"),
        "anchor_id long, question long, positive_id long, positive_score long")
    return hard.join(pairs, ["anchor_id", "question"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
