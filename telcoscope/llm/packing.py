"""Packing of tokenized documents into training sequences of a fixed length.

Only how many pieces there are of each length matters for the packing, so the plan is made
from a histogram with one entry per length, whatever the number of documents.  Pieces above
a third of a sequence fit at most twice: the largest is matched with the largest partner
that fits beside it.  Shorter pieces then go, longest first, where they leave the least gap.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telcoscope.llm.storage import stored
from telcoscope.llm.text_arrays import portions
from telcoscope.llm.tokens import task_tokenizer

def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Place pieces, given how many there are of each length, into sequences.

    Returns rows ``(length, first, per, sequence, offset)`` sorted by length and ``first``:
    the pieces of a length, numbered from 0, that start at number ``first`` go ``per`` by ``per``
    into the sequences from ``sequence`` on, from ``offset`` on.  Sequences filled alike are
    planned together, so the work depends on the capacity alone.
    """
    left = {length: n for length, n in counts.items() if n}
    groups: dict[int, list[tuple[int, tuple]]] = {}  # by free space: (how many sequences, contents)
    gaps: list[int] = []

    def add(free: int, many: int, contents: tuple) -> None:
        if free not in groups:
            groups[free] = []
            insort(gaps, free)
        groups[free].append((many, contents))

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        longest = large[-1]
        at = bisect_left(large, capacity - longest + 1) - 1
        if at < 0:
            many, contents = left[longest], ((longest, 1),)
        elif large[at] == longest:
            many, contents = (left[longest] // 2, ((longest, 2),)) if left[longest] > 1 else (1, ((longest, 1),))
            if left[longest] == 1 and at > 0:
                many, contents = 1, ((longest, 1), (large[at - 1], 1))
        else:
            many, contents = min(left[longest], left[large[at]]), ((longest, 1), (large[at], 1))
        for length, per in contents:
            left[length] -= many * per
            if not left[length]:
                large.remove(length)
        add(capacity - sum(length * per for length, per in contents), many, contents)
    for length in sorted((n for n in left if 3 * n <= capacity and left[n]), reverse=True):
        rest, at = left[length], bisect_left(gaps, length)
        while rest:
            if at == len(gaps):
                per = capacity // length
                full, last = divmod(rest, per)
                if full:
                    add(capacity - per * length, full, ((length, per),))
                if last:
                    add(capacity - last * length, 1, ((length, last),))
                break
            free = gaps[at]
            many, contents = groups[free].pop()
            if not groups[free]:
                del groups[free], gaps[at]
            per = min(free // length, rest)
            used = min(many, rest // per)
            if used < many:
                add(free, many - used, contents)
            add(free - per * length, used, (*contents, (length, per)))
            rest -= used * per
            at = bisect_left(gaps, length)
    rows, sequence, placed = [], 0, dict.fromkeys(counts, 0)
    for many, contents in (group for free in gaps for group in groups[free]):
        offset = 0
        for length, per in contents:
            rows.append((length, placed[length], per, sequence, offset))
            placed[length] += many * per
            offset += length * per
        sequence += many
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                   text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)`` for each piece of each document.

    A document is the ids of its text and then ``end_id``; NULL and empty texts have that id
    alone.  Only documents longer than ``capacity`` are cut.  ``sequence_id`` counts from 0 and
    offsets fill each sequence without gaps.  Repeated rows are packed once for each row.
    ``with_ids`` adds the token ids as ``ids``.  The tokenizer file must be on every machine.
    """
    def tokenize(batches):
        tokenizer, numbered = task_tokenizer(tokenizer_path), np.zeros(capacity + 1, dtype=np.int64)
        task = TaskContext.get().partitionId()
        for batch in portions(batches):
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), tokenizer.encode(batch.column(1))):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    own = ids[start: start + capacity]
                    rows.append((doc_id, piece, start, len(own), zlib.crc32(own.tobytes()), task, int(numbered[len(own)]),
                                 *([own.astype(np.int32)] if with_ids else [])))
                    numbered[len(own)] += 1
            columns = list(zip(*rows)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "number"] + ["ids"] * with_ids
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()] + [pa.list_(pa.int32())] * with_ids
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, number long" + ", ids array<int>" * with_ids
    pieces = stored(documents.select(F.col("doc_id").cast("long"), text_col).mapInArrow(tokenize, schema), "token_pieces")

    by_task = pieces.groupBy("length", "task").count()
    counts = {row.length: row.n for row in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}  # capacity rows at most
    plan = plan_sequences(counts, capacity)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    numbered = pieces.drop("ids").join(by_task.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count"), ["length", "task"])
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    key = ["task", "number"] if with_ids else []  # with the length, these name a piece

    def place(batches):
        order = plan[:, 0] << 48 | plan[:, 1] if len(plan) else plan
        for batch in batches:
            length, number, earlier = (batch.column(n).to_numpy() for n in ("length", "number", "before"))
            number = number + earlier
            _, first, per, sequence, offset = plan[np.searchsorted(order, length << 48 | number, side="right") - 1].T
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns + key), pa.array(sequence + (number - first) // per), pa.array(offset + (number - first) % per * length)],
                [*columns, *key, "sequence_id", "offset"])

    placed = numbered.select(*columns, "task", "number", "before").mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", task int, number long" * with_ids + ", sequence_id long, offset long")
    if not with_ids:
        return placed
    # The token ids are most of the data: they join last, as a stream that is neither sorted nor sent through Python.
    return (pieces.select("length", *key, "ids").join(placed.hint("shuffle_hash"), ["length", *key])
            .select(*columns, "ids", "sequence_id", "offset"))
