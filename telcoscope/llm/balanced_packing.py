"""Packing of documents into full training sequences that cost about the same to train on.

Attention grows with the square of a document's length, so sequences with equally many tokens
can differ widely in cost.  Documents are dealt evenly over the tasks.  Each task takes them in
blocks of some thousand sequences and gives them away from the longest to the shortest, each to
the sequence that has cost least so far and still has room.  A document is cut only where no
sequence has room for all of it, so every sequence comes out full.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcoscope.llm.text_arrays import portions
from telcoscope.llm.tokens import task_tokenizer

_BLOCK_SEQUENCES = 1024
_COLUMNS = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "doc_tokens": pa.int64(),
            "sequence_id": pa.int64(), "offset": pa.int64()}


def attention_cost(length: int, model_width: int = 1024) -> float:
    """Estimated cost of a piece: its tokens through the layers' weights, and every token attending to every other.

    A layer takes about ``24 * width ** 2`` operations for a token and ``4 * width`` for a pair of
    tokens; the estimate is in units of the first.
    """
    return length + length * length / (6 * model_width)


def sequence_sizes(total: int, capacity: int) -> list[int]:
    """Sizes that add up to ``total``: full sequences, then powers of two for the rest, which need no padding."""
    full, rest = divmod(total, capacity)
    return [capacity] * full + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def balance_pieces(lengths: list[int], sizes: list[int], model_width: int = 1024) -> list[tuple[int, int, int, int, int]]:
    """Fill sequences of the given sizes with documents: ``(document, start, length, sequence, offset)`` for each piece.

    Both must add up to the same number of tokens.  The longest document comes first and goes to
    the sequence of least cost among those with room for it.  Without any, it fills the largest
    gap and its rest waits for its turn.  Equals go by number.
    """
    waiting = [(-length, document, 0) for document, length in enumerate(lengths) if length]
    gaps = [(-size, 0.0, sequence) for sequence, size in enumerate(sizes)]  # too small for the document at hand
    roomy: list[tuple[float, int, int]] = []  # (cost, sequence, free)
    heapify(waiting)
    heapify(gaps)
    pieces = []
    while waiting:
        length, document, start = heappop(waiting)
        length = -length
        while gaps and -gaps[0][0] >= length:
            free, cost, sequence = heappop(gaps)
            heappush(roomy, (cost, sequence, -free))
        if roomy:
            cost, sequence, free = heappop(roomy)
            taken = length
        else:
            free, cost, sequence = heappop(gaps)
            taken = free = -free
            heappush(waiting, (taken - length, document, start + taken))
        pieces.append((document, start, taken, sequence, sizes[sequence] - free))
        if free > taken:
            heappush(gaps, (taken - free, cost + attention_cost(taken, model_width), sequence))
    return pieces


def _blocks(documents: Iterator[tuple[int, np.ndarray]], tokens: int) -> Iterator[list]:
    """Lists of ``(doc_id, start, ids, doc_tokens)`` with ``tokens`` tokens each, but for the last.

    The document at a border goes on in the next block.
    """
    held, size = [], 0
    for doc_id, ids in documents:
        start = 0
        while size + len(ids) - start >= tokens:
            cut = start + tokens - size
            yield [*held, (doc_id, start, ids[start:cut], len(ids))]
            held, size, start = [], 0, cut
        if start < len(ids):
            held.append((doc_id, start, ids[start:], len(ids)))
            size += len(ids) - start
    if held:
        yield held


def pack_balanced(documents: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 2, model_width: int = 1024,
                  text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """``(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset)`` for each piece of each document.

    A document is the ids of its text and then ``end_id``; NULL and empty texts have that id
    alone.  Sequences hold ``capacity`` tokens; only the last ones of a task are shorter, at
    powers of two.  ``sequence_id`` is unique but has gaps.  Rows with a repeated or NULL id are
    packed once each.  ``with_ids`` adds the token ids as ``ids``.  Texts are shuffled once, so
    that a run of long documents is shared out.  The tokenizer file must be on every machine.
    """
    columns = _COLUMNS | ({"ids": pa.list_(pa.int32())} if with_ids else {})

    def pack(batches):
        tokenizer, first = task_tokenizer(tokenizer_path), TaskContext.get().partitionId() << 36
        end = np.array([end_id], dtype="<u4")
        tokenized = ((doc_id, np.concatenate([ids.astype("<u4"), end])) for batch in portions(batches)
                     for doc_id, ids in zip(batch.column(0).to_pylist(), tokenizer.encode(batch.column(1))))
        for block in _blocks(tokenized, _BLOCK_SEQUENCES * capacity):
            lengths = [len(ids) for _, _, ids, _ in block]
            sizes = sequence_sizes(sum(lengths), capacity)
            rows = []
            for document, start, length, sequence, offset in balance_pieces(lengths, sizes, model_width):
                doc_id, before, ids, doc_tokens = block[document]
                own = ids[start: start + length]
                rows.append((doc_id, before + start, length, zlib.crc32(own.tobytes()), doc_tokens, first + sequence, offset,
                             *([own.astype(np.int32)] if with_ids else [])))
            first += len(sizes)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), columns.values())], list(columns))

    schema = ", ".join(f"{name} long" for name in _COLUMNS) + ", ids array<int>" * with_ids
    return documents.select(F.col("doc_id").cast("long"), F.col(text_col).alias("doc_text")).hint("rebalance").mapInArrow(pack, schema)
