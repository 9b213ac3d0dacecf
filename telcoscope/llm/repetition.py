"""Quality rules on how much of a text repeats itself.

For several n-gram lengths the operator measures the share of a text's characters that lie
in n-grams found twice or more in the same text, and the share in lines equal to an earlier
line.  Windows of a longer length can only repeat where the shorter ones do, so each length
looks at what the last one left.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telcoscope.llm.text_arrays import (TextChunk, Words, mix, portions, span_hashes, split_words, text_chunks, window_hashes,
                                        windows_inside, word_hashes, _BYTE_CODES)

WINDOW = 8
_SYMBOLS = np.zeros(256, dtype=np.int64)
_SYMBOLS[list(b"#*$%&|<>")] = 1


@dataclass(frozen=True)
class RepetitionRules:
    """Largest accepted shares of a text's word characters, by n-gram length and for lines.

    The shares fall with the length, as a long repeated run says more than a short one.
    """

    ngram_share: dict[int, float] = field(default_factory=lambda: {5: 0.36, 6: 0.35, 7: 0.34, 8: 0.33, 9: 0.32, 10: 0.31})
    line_share: float = 0.30
    least_words: int = 20
    most_repeat_percent: int = 30


def _per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``bounds``."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def repeated_starts(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs at least twice."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    twice = twice[np.append(True, twice[1:] != twice[:-1])]
    at = np.searchsorted(twice, keys)
    return twice[np.minimum(at, len(twice) - 1)] == keys


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in a run of ``width`` from one of the starts."""
    steps = np.zeros(size + 1, dtype=np.int32)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + width, -1)
    return np.cumsum(steps[:-1]) > 0


def _repeated_lines(chunk: TextChunk, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each word whether its line equals an earlier one of the text, and such lines per text."""
    cuts = np.union1d(np.flatnonzero(chunk.data == 10) + 1, chunk.bounds)
    cuts = cuts[cuts <= len(chunk.data)]
    starts, ends = cuts[:-1], cuts[1:].copy()
    if not len(starts):
        return np.zeros(len(words.starts), dtype=bool), np.zeros(len(chunk), dtype=np.int64)
    ends -= chunk.data[ends - 1] == 10
    first_word = np.searchsorted(words.starts, np.append(starts, len(chunk.data)))
    text = np.searchsorted(chunk.bounds, starts, side="right") - 1
    with_word = np.flatnonzero(np.diff(first_word) > 0)
    keys = span_hashes(_BYTE_CODES[chunk.data], starts, ends)[with_word] ^ mix(text[with_word].astype(np.uint64) + np.uint64(1))
    again = np.ones(len(keys), dtype=bool)
    again[np.unique(keys, return_index=True)[1]] = False
    line_again = np.zeros(len(starts), dtype=bool)
    line_again[with_word] = again
    return np.repeat(line_again, np.diff(first_word)), np.bincount(text[with_word][again], minlength=len(chunk))


def measure_chunk(chunk: TextChunk, lengths: list[int]) -> dict[str, np.ndarray]:
    """Counts for each text: words, their characters, symbols, and characters in repeated runs."""
    words = split_words(chunk)
    total = len(words.starts)
    points = np.concatenate([[0], np.cumsum((chunk.data & 0xC0) != 0x80, dtype=np.int64)])
    chars = points[words.ends] - points[words.starts]
    text = words.text_of_each()
    hashes = word_hashes(chunk, words)
    in_lines, n_lines = _repeated_lines(chunk, words)
    out = {"n_words": words.counts(), "word_chars": _per_text(chars, words.bounds),
           "n_symbols": _per_text(_SYMBOLS[chunk.data], chunk.bounds), "n_dup_lines": n_lines,
           "line_chars": _per_text(chars * in_lines, words.bounds), "n_repeat_words": np.zeros(len(chunk), np.int64)}
    places = None
    for width in sorted({*lengths, WINDOW}):
        windows = window_hashes(hashes, width)
        inside = windows_inside(words.bounds, total, width)
        places = np.flatnonzero(inside) if places is None else places[places < len(windows)]
        places = places[inside[places]]
        keys = windows[places] ^ mix(text[places].astype(np.uint64) + np.uint64(1))
        places = places[repeated_starts(keys)]
        again = covered(places, width, total)
        if width in lengths:
            out[f"chars_{width}"] = _per_text(chars * again, words.bounds)
        if width == WINDOW:
            out["n_repeat_words"] = _per_text(again, words.bounds)
    return out


def measure_repetition(documents: DataFrame, rules: RepetitionRules = RepetitionRules(), text_col: str = "text",
                       keep: list[str] | None = None) -> DataFrame:
    """Judge every text and append the measures to the columns ``keep`` (all columns by default).

    Added: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` (words in
    eight-word windows that occur twice or more), ``line_share``, ``ngram_excess`` (the share of
    characters in repeated n-grams over its limit, for the length where that is largest),
    ``base_failed`` and ``kept``.  A NULL or empty text has no words and fails.  Columns of ``documents``
    with the name of a measure are replaced.  Nothing is shuffled.
    """
    lengths = sorted(rules.ngram_share)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    added = [*names, "line_share", "ngram_excess", "base_failed", "kept"]
    carried = [c for c in (keep if keep is not None else documents.columns) if c not in added]
    once = text_col in carried
    source = documents.select(*[F.col(c) for c in carried], *[] if once else [F.col(text_col).alias("__text")])
    text_at = carried.index(text_col) if once else len(carried)

    def measure(batches):
        for batch in portions(batches):
            parts = [measure_chunk(chunk, lengths) for chunk in text_chunks(batch.column(text_at))]
            if not parts:
                continue
            got = {k: np.concatenate([p[k] for p in parts]) for k in parts[0]}
            size = np.maximum(got["word_chars"], 1)
            lines = got["line_chars"] / size
            excess = np.max([got[f"chars_{n}"] / size / rules.ngram_share[n] for n in lengths], axis=0)
            failed = (got["n_words"] < rules.least_words) | (100 * got["n_repeat_words"] > rules.most_repeat_percent * got["n_words"])
            kept = ~failed & (lines <= rules.line_share) & (excess <= 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(carried)], *[pa.array(got[n], pa.int64()) for n in names], pa.array(lines), pa.array(excess),
                 pa.array(failed), pa.array(kept)], [*carried, *added])

    schema = T.StructType([*source.schema.fields[:len(carried)], *[T.StructField(n, T.LongType()) for n in names],
                           T.StructField("line_share", T.DoubleType()), T.StructField("ngram_excess", T.DoubleType()),
                           T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType())])
    return source.mapInArrow(measure, schema)
