"""Removal of passages that an earlier document, or the same one, already has.

A count-min sketch first tells which windows of words may occur again; it overestimates
counts, so none is lost.  Only those windows are then grouped exactly to find the document
where each occurs first.  The sketch counts one anchor n-gram for each window, which occurs
at least as often as the window itself, and is several times smaller that way.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcoscope.llm.repeat_sketch import build_repeat_sketch, sketch_bits
from telcoscope.llm.repetition import covered
from telcoscope.llm.text_arrays import anchored_blocks, list_items, split_words, spread, text_chunks, window_hashes, word_hashes

_FIRST_ID = -(2**63)


def _anchors(batch: pa.RecordBatch, column: int, width: int, anchor: int):
    for chunk in text_chunks(batch.column(column)):
        words = split_words(chunk)
        yield anchored_blocks(word_hashes(chunk, words), words.bounds, width, anchor).anchors


def _repeated_windows(chunk, words, width: int, anchor: int, sketch):
    """Starts and hashes of the windows whose anchor may occur again."""
    hashes = word_hashes(chunk, words)
    blocks = anchored_blocks(hashes, words.bounds, width, anchor)
    again = sketch.may_repeat(blocks.anchors)
    starts = spread(blocks.starts[again], blocks.counts[again])
    return starts, window_hashes(hashes, width)[starts]


def remove_repeated_passages(documents: DataFrame, width: int = 20, text_col: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_text)`` for every document.

    A word goes if a window of ``width`` words around it also starts earlier: in a document
    with a smaller id, or further up in the same one.  Windows are judged on the input.
    ``kept_text`` joins the other words by single spaces.  A NULL text has no words; a NULL id
    counts as the smallest.  Rows with the same id do not count as earlier than each other.
    """
    anchor = width // 2
    docs = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_FIRST_ID)).alias("key"), F.col("doc_id").cast("long"), F.col(text_col).alias("doc_text"))
    # One anchor in about (width - anchor + 2) / 2 words, and six bytes to a word.
    expected = (docs.agg(F.sum(F.octet_length("doc_text"))).first()[0] or 0) // (3 * (width - anchor + 2))
    texts = docs.select("doc_text")
    sketch = docs.sparkSession.sparkContext.broadcast(
        build_repeat_sketch(texts, lambda batch: _anchors(batch, 0, width, anchor), sketch_bits(expected), depth=2))

    def windows(batches):
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for chunk in text_chunks(batch.column(1)):
                words = split_words(chunk)
                starts, hashes = _repeated_windows(chunk, words, width, anchor, sketch.value)
                text = np.searchsorted(words.bounds, starts, side="right") - 1
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(keys[text + chunk.first])], ["window", "key"])

    first = docs.select("key", "doc_text").mapInArrow(windows, "window long, key long").groupBy("window").agg(F.min("key").alias("key"))
    own = first.groupBy("key").agg(F.collect_list("window").alias("own"))

    def remove(batches):
        for batch in batches:
            first_here, counts, removed, kept = list_items(batch.column(2)), [], [], []
            for chunk in text_chunks(batch.column(1)):
                words = split_words(chunk)
                starts, hashes = _repeated_windows(chunk, words, width, anchor, sketch.value)
                borders = np.searchsorted(starts, words.bounds)
                data = chunk.data.tobytes()
                for i in range(len(chunk)):
                    low, high = words.bounds[i], words.bounds[i + 1]
                    places, own_hashes = starts[borders[i]: borders[i + 1]] - low, hashes[borders[i]: borders[i + 1]].view(np.int64)
                    later = np.ones(len(places), dtype=bool)
                    if len(places):
                        later[np.unique(own_hashes, return_index=True)[1]] = False
                        later |= ~np.isin(own_hashes, first_here[chunk.first + i])
                    keep = ~covered(places[later], width, int(high - low))
                    counts.append(high - low)
                    removed.append(high - low - int(keep.sum()))
                    kept.append(b" ".join(compress(data[chunk.bounds[i]: chunk.bounds[i + 1]].split(), keep.tolist())).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                             ["doc_id", "n_words", "n_removed", "kept_text"])

    return (docs.join(own, "key", "left").select("doc_id", "doc_text", "own")
            .mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept_text string"))
