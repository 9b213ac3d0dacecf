"""A count-min sketch that tells which keys of a distributed data set may occur again.

Each task counts its own keys in hashed cells, the partition sketches are added up cell
by cell, and only one bit per cell, "counted twice or more", goes back to the tasks.
A cell never counts less than any key in it, so no repeated key is lost; a key that
occurs once passes only where it shares its cells with others in every row of the sketch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_SLICE_BITS = 20
_FLUSH_KEYS = 4_000_000
_U64 = np.uint64
_PARTIAL = "part int, cells binary, size int"


class RepeatSketch:
    """The merged sketch; ``may_repeat`` is True for every key counted at least twice.

    It holds ``depth * 2**bits`` bits whatever the size of the data.
    """

    def __init__(self, bits: int, depth: int, planes: np.ndarray):
        self.bits, self.depth, self.planes = bits, depth, planes

    def may_repeat(self, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), dtype=bool)
        for row in range(self.depth):
            cells = _cells(keys, row, self.bits)
            found &= (self.planes[row][cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1 == 1
        return found


def sketch_bits(keys: int, most: int = 27) -> int:
    """Cells per row, as a power of two, for about ``keys`` keys: four or more a key up to ``2**most``.

    Beyond that the sketch stays as it is and lets more single keys pass.
    """
    return int(min(most, max(_SLICE_BITS, np.ceil(np.log2(max(1, keys) * 4)))))


def build_repeat_sketch(source: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
                        bits: int, depth: int = 1) -> RepeatSketch:
    """Count the keys that ``keys_of`` finds in each batch of ``source``; runs one Spark job."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for keys in keys_of(batch):
                held.append(keys)
                size += len(keys)
                if size >= _FLUSH_KEYS:
                    yield from _partial_sketch(np.concatenate(held), bits, depth)
                    held, size = [], 0
        if size:
            yield from _partial_sketch(np.concatenate(held), bits, depth)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, cells, size in zip(*(c.to_pylist() for c in batch.columns)):
                gaps = np.frombuffer(pa.decompress(cells, size * 4, codec="zstd"), dtype=np.uint32)
                once_more = np.cumsum(gaps, dtype=np.int64)
                total = counts.setdefault(part, np.zeros(1 << _SLICE_BITS, dtype=np.uint8))
                twice = once_more & 1 == 1
                once_more >>= 1
                total[once_more] = np.minimum(total[once_more] + 1 + twice, 2)
        for part, total in counts.items():
            plane = np.packbits(total >= 2).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([plane], pa.binary()),
                                              pa.array([len(plane)], pa.int32())], ["part", "cells", "size"])

    parts = source.mapInArrow(count, _PARTIAL).repartition("part").mapInArrow(merge, _PARTIAL)
    planes = np.zeros((depth << (bits - _SLICE_BITS), 1 << (_SLICE_BITS - 3)), dtype=np.uint8)
    for row in parts.collect():  # one row of 128 KB for each slice of the sketch
        planes[row.part] = np.frombuffer(row.cells, dtype=np.uint8)
    return RepeatSketch(bits, depth, planes.reshape(depth, -1))


def build_member_sketch(keys: DataFrame) -> RepeatSketch:
    """A sketch whose ``may_repeat`` is True for every value of the only column of ``keys``, a long."""
    def doubled(batch: pa.RecordBatch) -> list[np.ndarray]:
        own = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        return [own, own]

    return build_repeat_sketch(keys, doubled, sketch_bits(keys.count()), depth=2)


def _cells(keys: np.ndarray, row: int, bits: int) -> np.ndarray:
    spread = keys * _U64((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)[row])
    return (spread >> _U64(64 - bits)).astype(np.int64)


def _partial_sketch(keys: np.ndarray, bits: int, depth: int) -> Iterator[pa.RecordBatch]:
    """Cells of some keys by slice, as gaps between sorted ``2 * cell + (counted twice or more)``."""
    parts, packed, sizes = [], [], []
    slices = 1 << (bits - _SLICE_BITS)
    for row in range(depth):
        cells = np.sort(_cells(keys, row, bits))
        first = np.ones(len(cells), dtype=bool)
        first[1:] = cells[1:] != cells[:-1]
        at = np.flatnonzero(first)
        cells, twice = cells[at], np.diff(np.append(at, len(cells))) > 1
        borders = np.searchsorted(cells, np.arange(slices + 1) << _SLICE_BITS)
        coded = ((cells & ((1 << _SLICE_BITS) - 1)) << 1) | twice
        for part in range(slices):
            own = coded[borders[part]: borders[part + 1]]
            if len(own):
                parts.append(row * slices + part)
                packed.append(pa.compress(np.diff(own, prepend=0).astype(np.uint32).tobytes(), codec="zstd", asbytes=True))
                sizes.append(len(own))
    yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(packed, pa.binary()),
                                      pa.array(sizes, pa.int32())], ["part", "cells", "size"])
