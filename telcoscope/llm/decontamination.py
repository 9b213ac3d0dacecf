"""Benchmark items that occur in training documents, verbatim, edited or paraphrased.

Every word n-gram of an item is a seed, so an edited copy is found by whichever of them the
edits left intact.  Documents that have a seed are aligned with the item by the Smith-Waterman
algorithm over words, which scores the best local match with replaced, added and dropped words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telcoscope.llm.repeat_sketch import build_member_sketch
from telcoscope.llm.storage import row_key, stored
from telcoscope.llm.text_arrays import NOT_ALNUM, split_words, text_chunks, window_hashes, windows_inside, word_hashes

SEED_WORDS = 3
MATCH, MISMATCH, GAP = 2, -1, -1


def _words_and_grams(texts: pa.Array):
    """``(text index of the chunk's first text, word bounds, word hashes, n-gram hashes, n-gram starts)`` by chunk.

    Words are runs of letters and digits, in lower case for A-Z, so that punctuation may change.
    """
    for chunk in text_chunks(texts):
        words = split_words(chunk, NOT_ALNUM)
        hashes = word_hashes(chunk, words, lower=True)
        grams = window_hashes(hashes, SEED_WORDS)
        starts = np.flatnonzero(windows_inside(words.bounds, len(hashes), SEED_WORDS))
        yield chunk.first, words.bounds, hashes, grams[starts], starts


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Smith-Waterman for pairs of word sequences: best scores, and where the match starts and ends in each passage.

    All pairs advance together, one item word at a time.
    """
    count, height, width = len(items), max(map(len, items)), max(map(len, passages))
    item = np.zeros((count, height), dtype=np.uint64)
    text = np.ones((count, width), dtype=np.uint64)
    real = np.zeros((count, width), dtype=bool)
    for i, (a, b) in enumerate(zip(items, passages)):
        item[i, : len(a)], text[i, : len(b)], real[i, : len(b)] = a, b, True
    column = np.arange(width, dtype=np.int32)
    score = np.zeros((count, width + 1), dtype=np.int32)
    begin = np.broadcast_to(np.arange(width + 1, dtype=np.int32), (count, width + 1)).copy()
    best, first, last = np.zeros(count, np.int32), np.zeros(count, np.int32), np.zeros(count, np.int32)
    rows = np.arange(count)
    for step in range(height):
        same = (text == item[:, step: step + 1]) & real
        cell = score[:, :-1] + np.where(same, MATCH, MISMATCH).astype(np.int32)
        start = begin[:, :-1]
        down = score[:, 1:] + GAP
        start = np.where(down > cell, begin[:, 1:], start)
        cell = np.maximum(cell, down)
        start = np.where(cell <= 0, column, start)
        cell = np.maximum(cell, 0)
        # A gap in the item carries a score to the right: the best of all cells before, less the way.
        lifted = cell - GAP * column
        reach = np.maximum.accumulate(lifted, axis=1)
        origin = np.maximum.accumulate(np.where(lifted == reach, column, 0), axis=1)
        cell = reach + GAP * column
        start = np.take_along_axis(start, origin, axis=1)
        score[:, 1:], begin[:, 1:] = cell, start
        top = cell.argmax(axis=1)
        better = cell[rows, top] > best
        best = np.where(better, cell[rows, top], best)
        first, last = np.where(better, start[rows, top], first), np.where(better, top + 1, last)
    return best, first, last


def _seeds(items: DataFrame) -> DataFrame:
    """``(gram, item)``: all different n-grams of each item."""
    def item_grams(batches):
        for batch in batches:
            for first, bounds, _, grams, starts in _words_and_grams(batch.column(1)):
                text = np.searchsorted(bounds, starts, side="right") - 1
                yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), batch.column(0).take(pa.array(text + first))], ["gram", "item"])

    return items.select("item", "item_text").mapInArrow(item_grams, "gram long, item long").distinct()


def _seeded_passages(documents: DataFrame, seeds: DataFrame, longest: int) -> DataFrame:
    """``(row_id, doc_id, start, words, grams)``: stretches of documents around seeds, wide enough for any item."""
    known = seeds.sparkSession.sparkContext.broadcast(build_member_sketch(seeds.select("gram")))
    margin = longest + longest // 2

    def passages(batches):
        for batch in batches:
            for first, bounds, hashes, grams, starts in _words_and_grams(batch.column(2)):
                hits = np.flatnonzero(known.value.may_repeat(grams))
                places, text = starts[hits], np.searchsorted(bounds, starts[hits], side="right") - 1
                new = np.flatnonzero(np.append(True, (np.diff(places) > 2 * margin) | (np.diff(text) > 0))) if len(hits) else []
                rows = []
                for a, b in zip(new, np.append(new[1:], len(hits))):
                    low = max(bounds[text[a]], places[a] - margin)
                    high = min(bounds[text[a] + 1], places[b - 1] + SEED_WORDS + margin)
                    rows.append((text[a] + first, low - bounds[text[a]], hashes[low:high].tobytes(), np.unique(grams[hits[a:b]]).view(np.int64)))
                at = pa.array([r[0] for r in rows], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(1).take(at), pa.array([r[1] for r in rows], pa.int64()),
                     pa.array([r[2] for r in rows], pa.binary()), pa.array([r[3] for r in rows], pa.list_(pa.int64()))],
                    ["row_id", "doc_id", "start", "words", "grams"])

    return (documents.select("row_id", "doc_id", "doc_text")
            .mapInArrow(passages, "row_id long, doc_id long, start long, words binary, grams array<long>"))


def find_benchmark_leaks(documents: DataFrame, benchmark: DataFrame, least_score: float = 0.5,
                         text_col: str = "text") -> DataFrame:
    """``(row_id, doc_id, item_id, score, start_word, end_word)`` for each benchmark item found in a document.

    ``score`` is the alignment score over that of the whole item: 1 for a verbatim copy, and
    a quarter of the changed words' share less for replaced words.  Words are runs of letters
    and digits.  A copy is found if three neighbouring words of it are unchanged; items with fewer
    words are not searched for.  NULL and empty texts hold nothing.  Repeated rows give the same result once for each row.
    The benchmark may be of any size: only fixed-size sketches of it are broadcast.
    """
    docs = documents.select(row_key("doc_id", text_col).alias("row_id"), F.col("doc_id").cast("long"), F.col(text_col).alias("doc_text"))
    items = stored(benchmark.where("text is not null").select("item_id", F.col("text").alias("item_text"))
                   .distinct().withColumn("item", F.xxhash64("item_id", "item_text")), "benchmark_items")

    def item_words(batches):
        for batch in batches:
            words = [hashes[a:b].tobytes() for _, bounds, hashes, _, _ in _words_and_grams(batch.column(1))
                     for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.binary())], ["item", "item_words"])

    worded = stored(items.select("item", "item_text").mapInArrow(item_words, "item long, item_words binary")
                    .join(items.select("item", "item_id"), "item"), "item_words")
    longest = (worded.agg(F.max(F.octet_length("item_words"))).first()[0] or 8) // 8
    seeds = stored(_seeds(items), "item_seeds")
    passages = stored(_seeded_passages(docs, seeds, longest), "seeded_passages")
    pairs = (passages.select("row_id", "start", F.explode("grams").alias("gram")).join(seeds, "gram")
             .select("row_id", "start", "item").distinct())

    def score(batches):
        for batch in batches:
            sizes = [len(p) // 8 for p in batch.column("words").to_pylist()]
            order = np.argsort(sizes, kind="stable")
            for at in range(0, len(order), 128):
                part = batch.take(pa.array(order[at: at + 128]))
                items_ = [np.frombuffer(w, np.uint64) for w in part.column("item_words").to_pylist()]
                best, first, last = align(items_, [np.frombuffer(w, np.uint64) for w in part.column("words").to_pylist()])
                start = part.column("start").to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [part.column("row_id"), part.column("doc_id"), part.column("item_id"), pa.array(best / (MATCH * np.array([len(w) for w in items_]))),
                     pa.array(start + first), pa.array(start + last)],
                    ["row_id", "doc_id", "item_id", "score", "start_word", "end_word"])

    aligned = (passages.drop("grams").join(pairs, ["row_id", "start"]).join(worded, "item")
               .select("row_id", "doc_id", "item_id", "start", "words", "item_words")
               .mapInArrow(score, "row_id long, doc_id long, item_id long, score double, start_word long, end_word long")
               .where(F.col("score") >= least_score))
    best = Window.partitionBy("row_id", "doc_id", "item_id").orderBy(F.desc("score"), "start_word")
    return aligned.withColumn("rank", F.row_number().over(best)).where("rank = 1").drop("rank")
