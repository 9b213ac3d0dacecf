"""Hard negatives against scoring every pair, on random vectors with ties and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from telcoscope.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def brute_force(rows):
    rows = {i: (label, np.floor(256 * np.array(vector, np.float32).astype(float)).astype(int)) for i, label, vector, _ in rows
            if label is not None and vector and len(vector) == 20 and all(x is not None and np.isfinite(x) for x in vector)}
    out = set()
    for anchor in [i for i in rows if i % 5 == 0]:
        scores = sorted((-int(vector @ rows[anchor][1]), i) for i, (_, vector) in rows.items() if i != anchor)
        for p, positive in [x for x in scores if rows[x[1]][0] == rows[anchor][0]][:5]:
            fits = [x for x in scores if rows[x[1]][0] != rows[anchor][0] and -50 * p <= -100 * x[0] <= -95 * p]
            out |= {(anchor, positive, rank, negative, -p, -n) for rank, (n, negative) in enumerate(fits[:3], 1)}
    return out


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((3, 20))
    rows = [(i, int(rng.integers(4)), [float(x) for x in (centres[rng.integers(3)] + rng.standard_normal(20)) / 8], "x") for i in range(300)]
    rows += [(300 + i, i % 2, rows[7][2], "copy") for i in range(20)]  # equal scores
    return rows + [(400, None, rows[0][2], None), (405, 1, None, None), (410, 1, [None] * 20, None), (415, 1, [float("nan")] * 20, None),
                   (420, 1, [1.0] * 3, None), (425, 9, [0.0] * 20, None), (430, 1, [float("inf")] * 20, None)]


@pytest.mark.parametrize("block, slice_pairs", [(4096, 1 << 20), (20, 100)])
def test_equal_to_scoring_every_pair(spark, vectors, monkeypatch, block, slice_pairs):
    monkeypatch.setattr(hn, "_SLICE_PAIRS", slice_pairs)
    got = hn.mine_hard_negatives(spark.createDataFrame(vectors, SCHEMA).repartition(3), F.col("vec_id") % 5 == 0, block_anchors=block).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == brute_force(vectors)


def test_an_empty_table_has_no_negatives(spark):
    assert hn.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_intervals_hold_every_score_and_leave_most_rows_out():
    rng = np.random.default_rng(2)
    vectors = np.floor(256 * rng.standard_normal((2000, 64)) / 8)
    none = np.zeros((50, 1), np.int64)
    anchors = hn.Anchors(np.arange(50), np.zeros(50), vectors[:50].astype(np.int64), none, none, 1, True)
    low, high = anchors.intervals(*hn.encode(vectors, hn.rotation(64)))
    scores = vectors[:50] @ vectors.T
    assert (low <= scores).all() and (scores <= high).all()
    assert (high < 0.4 * 256 * 256).mean() > 0.7
