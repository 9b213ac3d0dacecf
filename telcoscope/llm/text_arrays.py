"""Whole texts as flat numpy arrays: words, their hashes and hashes of every window.

The operators on words and substrings run inside ``mapInArrow`` tasks.  They take the
texts of an Arrow batch in chunks of bounded size and treat each chunk as one byte
array, so that splitting and hashing are a few vector operations whatever the number of
texts.  A word is a maximal run of bytes other than space and the control characters
9 to 13; those are ASCII, so the rule is the same on UTF-8 bytes as on characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18  # the arrays over a chunk take up to 90 times its size

_BASE = 0x9E3779B97F4A7C15 | 1
_U64 = np.uint64
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
# For rules on wording: everything in ASCII but letters and digits separates words.
NOT_ALNUM = np.zeros(256, dtype=bool)
NOT_ALNUM[:128] = [not chr(i).isalnum() for i in range(128)]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# A random 64-bit number for each byte value keeps sums over short strings apart.
_BYTE_CODES = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.uint64) * _U64(2) + _U64(1)
_powers: dict[str, np.ndarray] = {}


def _power_table(name: str, base: int, size: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < size:
        length = max(size, CHUNK_BYTES + 4096)
        table = np.full(length, base % 2**64, dtype=np.uint64)
        table[0] = 1
        np.cumprod(table, out=table)
        if length <= 1 << 21:
            _powers[name] = table
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    out = values ^ (values >> _U64(32))
    out *= _U64(0xD6E8FEB86659FD93)
    out ^= out >> _U64(32)
    out *= _U64(0xD6E8FEB86659FD93)
    out ^= out >> _U64(32)
    return out


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``codes[start:end]`` for each pair, from one running sum over ``codes``."""
    size = len(codes) + 1
    sums = np.zeros(size, dtype=np.uint64)
    np.cumsum(codes * _power_table("up", _BASE, size)[: len(codes)], out=sums[1:])
    shift = _power_table("down", pow(_BASE, -1, 2**64), size)
    return mix((sums[ends] - sums[starts]) * shift[starts])


def window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive codes, by its start."""
    count = len(codes) - width + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _power_table("up", _BASE, len(codes) + 1)[: len(codes)], out=sums[1:])
    return mix((sums[width:] - sums[:count]) * _power_table("down", pow(_BASE, -1, 2**64), len(codes) + 1)[:count])


@dataclass
class TextChunk:
    """Some consecutive texts of a batch as one byte array.

    ``bounds[i]:bounds[i + 1]`` are the bytes of text ``first + i``.
    """

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """The words of a chunk: byte starts and ends, and the index of the first word of each text."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of_each(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())


def portions(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that results leave a task early."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def text_chunks(texts: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES) -> Iterator[TextChunk]:
    """Cut a column of texts into chunks of about ``chunk_bytes``; a longer text is a chunk of its own.

    NULL counts as an empty text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        bounds = offsets[first: last + 1]
        yield TextChunk(first, data[bounds[0]: bounds[-1]], bounds - bounds[0])
        first = last


def split_words(chunk: TextChunk, separators: np.ndarray = _IS_SPACE) -> Words:
    """Find the words of each text; a word never crosses from one text into the next."""
    inside = np.zeros(len(chunk.data) + 2, dtype=bool)
    inside[1:-1] = ~separators[chunk.data]
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    ends = np.flatnonzero(~inside[1:] & inside[:-1])
    # Texts lie side by side: cut words that run over the border between two of them.
    borders = np.unique(chunk.bounds[1:-1])
    borders = borders[inside[borders] & inside[borders + 1]]
    if len(borders):
        starts = np.sort(np.concatenate([starts, borders]))
        ends = np.sort(np.concatenate([ends, borders]))
    return Words(starts, ends, np.searchsorted(starts, chunk.bounds))


def word_hashes(chunk: TextChunk, words: Words, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; with ``lower``, A-Z count as a-z."""
    table = _BYTE_CODES[_LOWER] if lower else _BYTE_CODES
    return span_hashes(table[chunk.data], words.starts, words.ends)


def windows_inside(bounds: np.ndarray, total: int, width: int) -> np.ndarray:
    """For each window start in a flat array, whether the window stays within one text."""
    count = max(0, total - width + 1)
    inside = np.ones(count + 1, dtype=np.int32)
    inside[:] = 0
    lengths = np.diff(bounds)
    # A text of n codes has its last n - width + 1 starts removed: mark those by a difference array.
    first_bad = np.maximum(bounds[1:] - width + 1, bounds[:-1])
    keep = (lengths > 0) & (first_bad < count)
    np.add.at(inside, first_bad[keep], 1)
    np.add.at(inside, np.minimum(bounds[1:][keep], count), -1)
    return np.cumsum(inside)[:count] == 0


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` consecutive values, in about log2(width) vector steps."""
    out, reach = values, 1
    while reach * 2 <= width:
        out = np.minimum(out[:-reach], out[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(out[:-rest], out[rest:]) if rest else out


_PLACE_BITS = _U64((1 << 24) - 1)


@dataclass
class Blocks:
    """Runs of neighbouring windows that share their anchor.

    Equal windows have equal anchors, so windows only need comparing within an anchor.
    ``starts`` and ``counts`` give each run's first window and how many follow each other.
    """

    anchors: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


def anchored_blocks(codes: np.ndarray, bounds: np.ndarray, width: int, anchor_width: int) -> Blocks:
    """Group the windows of ``width`` codes in each text by their anchor.

    The anchor is the run of ``anchor_width`` codes with the smallest hash in the window, the
    first one of equals.  It depends on the window's content alone.
    """
    windows = np.flatnonzero(windows_inside(bounds, len(codes), width))
    if not len(windows):
        return Blocks(np.zeros(0, np.uint64), windows, windows)
    grams = window_hashes(codes, anchor_width)
    places = np.arange(len(grams), dtype=np.uint64) & _PLACE_BITS
    least = sliding_minimum((grams & ~_PLACE_BITS) | places, width - anchor_width + 1)[windows]
    low = windows.astype(np.uint64)
    at = (low + (((least & _PLACE_BITS) - low) & _PLACE_BITS)).astype(np.int64)
    new = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (windows[1:] != windows[:-1] + 1)))
    return Blocks(grams[at[new]], windows[new], np.diff(np.append(new, len(windows))))


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All the places ``start, start + 1, ...`` of each run, in order."""
    ends = np.cumsum(counts)
    return np.repeat(starts - ends + counts, counts) + np.arange(int(ends[-1]) if len(ends) else 0)


def list_items(column: pa.Array) -> list[np.ndarray]:
    """The numbers of each list in a list column; none for NULL."""
    column = column.fill_null(pa.scalar([], column.type)) if column.null_count else column
    values, offsets = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    return [values[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
