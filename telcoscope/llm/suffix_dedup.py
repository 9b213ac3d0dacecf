"""Removal of long byte strings that occur anywhere else, by a distributed suffix sort.

Every place where a string of the given length starts is a suffix to be sorted.  Suffixes
travel in blocks: neighbouring ones that share an anchor, the rarest-hashed short run of
bytes in each of them.  Equal strings have equal anchors, so

1. a sketch sets aside blocks whose anchor occurs once: nothing in them can repeat;
2. blocks with the same bytes as another block, found by a hash of them, repeat as a whole and
   need no sorting;
3. the rest is range-partitioned by the hash of the anchor, with splitters that Spark samples, and
   each bucket sorts its suffixes by eight leading bytes, then by a digest, and compares neighbours.  Very large
   groups are spread over buckets, and all groups that a border cuts are compared across it by
   the digests of their suffixes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcoscope.llm.repeat_sketch import build_member_sketch, build_repeat_sketch, sketch_bits
from telcoscope.llm.repetition import covered
from telcoscope.llm.storage import row_key, stored
from telcoscope.llm.text_arrays import (_BYTE_CODES, anchored_blocks, list_items, portions, span_hashes, spread, text_chunks,
                                        window_hashes)

_U64 = np.uint64
_SORT_BYTES = 1 << 20
_GROUP_BLOCKS = 4096  # blocks of one anchor that a bucket takes before the group is spread


def _blocks(chunk, width: int, anchor: int):
    """Byte codes, blocks, and a hash of each block's bytes."""
    codes = _BYTE_CODES[chunk.data]
    blocks = anchored_blocks(codes, chunk.bounds, width, anchor)
    return blocks, codes


def _contents(codes, blocks, width: int) -> np.ndarray:
    return span_hashes(codes, blocks.starts, blocks.starts + blocks.counts + width - 1)


def repeated_suffixes(data: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` at ``starts`` and tell which have an equal neighbour over ``width`` bytes.

    A sort by two keys: the first is the leading eight bytes; only suffixes that still tie
    are ordered further, by a digest of all ``width`` bytes, as nothing but equality matters
    from there.  Returns that answer and the digests, both in the order of ``starts``.
    """
    digests = window_hashes(_BYTE_CODES[data], width)[starts]
    lead = np.lib.stride_tricks.sliding_window_view(data, 8)[starts].copy().view(">u8")[:, 0].astype(np.uint64)
    order = np.argsort(lead, kind="stable")
    tied = np.zeros(len(order) + 1, dtype=bool)
    tied[1:-1] = lead[order[1:]] == lead[order[:-1]]
    open_ = order[tied[:-1] | tied[1:]]
    open_ = open_[np.lexsort((digests[open_], lead[open_]))]
    same = np.zeros(len(open_) + 1, dtype=bool)
    same[1:-1] = digests[open_[1:]] == digests[open_[:-1]]
    out = np.zeros(len(starts), dtype=bool)
    out[open_[same[:-1] | same[1:]]] = True
    return out, digests


_FOUND = "row_id long, content long, first int, last int, digest long"


def _sort_bucket(batches, width: int):
    """Compare all suffixes of a bucket, whose blocks come ordered by anchor.

    Yields the places in each block that repeat.  Of anchors that lie in several buckets or
    portions it also yields every different suffix by digest, for the comparison across.
    """
    def rows(row_ids, contents, first, last, digests, known):
        return pa.RecordBatch.from_arrays([pa.array(row_ids), pa.array(contents), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)),
                                           pa.array(digests.view(np.int64), mask=known)], ["row_id", "content", "first", "last", "digest"])

    def compare(table: pa.Table, goes_on: bool, follows: bool):
        anchors, contents, row_ids = (table.column(n).to_numpy() for n in ("anchor", "content", "row_id"))
        texts = table.column("bytes").combine_chunks().cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]]
        offsets = offsets - offsets[0]
        # One block stands for all with the same bytes; repeats inside the portion are then of different blocks.
        one = np.sort(np.unique(contents, return_index=True)[1])
        counts = (np.diff(offsets) - width + 1)[one]
        starts = spread(offsets[:-1][one], counts)
        again, digests = repeated_suffixes(data, starts, width)
        block = np.repeat(one, counts)
        place = starts - offsets[:-1][block]
        hits = np.flatnonzero(again)
        if len(hits):
            new = np.flatnonzero(np.append(True, (np.diff(block[hits]) > 0) | (np.diff(place[hits]) > 1)))
            last = np.append(new[1:], len(hits)) - 1
            yield rows(row_ids[block[hits[new]]], contents[block[hits[new]]], place[hits[new]], place[hits[last]], digests[hits[new]], np.ones(len(new), bool))
        cut = table.column("spread").to_numpy() | follows & (anchors == anchors[0]) | goes_on & (anchors == anchors[-1])
        at_border = np.flatnonzero(cut[block])
        at_border = at_border[np.unique(digests[at_border], return_index=True)[1]]
        yield rows(row_ids[block[at_border]], contents[block[at_border]], place[at_border], place[at_border], digests[at_border], np.zeros(len(at_border), bool))

    held, size, follows = [], 0, False
    for batch in batches:
        for at in range(0, batch.num_rows, 4096):
            if size >= _SORT_BYTES:
                yield from compare(pa.Table.from_batches(held), True, follows)
                held, size, follows = [], 0, True
            held.append(batch.slice(at, 4096))
            size += held[-1].column("bytes").nbytes
    if size:
        yield from compare(pa.Table.from_batches(held), False, follows)


def remove_repeated_strings(documents: DataFrame, width: int = 200, text_col: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every document; ``kept`` is binary.

    Each byte goes that lies in a string of ``width`` bytes which also starts anywhere else, in
    another document or the same one.  Matches overlap freely, never cross documents and are
    judged on the input.  A NULL text is empty.  Repeated rows are documents of their own, so
    each removes the other's long texts.  ``n_spans`` counts the runs of removed bytes.
    """
    anchor = max(8, width // 8)
    docs = documents.select(row_key("doc_id", text_col).alias("row_id"), F.col("doc_id").cast("long"), F.col(text_col).alias("doc_text"))
    context = docs.sparkSession.sparkContext
    expected = (docs.agg(F.sum(F.octet_length("doc_text"))).first()[0] or 0) * 2 // (width - anchor + 2)

    def anchors(batch):
        for chunk in text_chunks(batch.column(0)):
            yield _blocks(chunk, width, anchor)[0].anchors

    sketch = context.broadcast(build_repeat_sketch(docs.select("doc_text"), anchors, sketch_bits(expected), depth=2))

    def repeated(chunk):
        """Blocks whose anchor may occur again, with their content hashes and texts."""
        blocks, codes = _blocks(chunk, width, anchor)
        again = sketch.value.may_repeat(blocks.anchors)
        blocks.anchors, blocks.starts, blocks.counts = blocks.anchors[again], blocks.starts[again], blocks.counts[again]
        return blocks, _contents(codes, blocks, width), np.searchsorted(chunk.bounds, blocks.starts, side="right") - 1

    def list_blocks(batches):
        for batch in batches:
            row_ids = batch.column(0).to_numpy()
            for chunk in text_chunks(batch.column(1)):
                blocks, contents, text = repeated(chunk)
                yield pa.RecordBatch.from_arrays([pa.array(blocks.anchors.view(np.int64)), pa.array(contents.view(np.int64)), pa.array(row_ids[text + chunk.first])],
                                                 ["anchor", "content", "row_id"])

    different = stored(docs.select("row_id", "doc_text").mapInArrow(list_blocks, "anchor long, content long, row_id long")
                       .groupBy("anchor", "content").agg(F.count("*").alias("times"), F.min("row_id").alias("row_id")), "different_blocks")
    variants = different.groupBy("anchor").agg(F.count("*").alias("variants")).where("variants > 1")
    unsorted = stored(different.join(variants, "anchor").select("anchor", "variants", "row_id", "content", "times"), "blocks_to_sort")
    large = unsorted.where(F.col("variants") > _GROUP_BLOCKS).select("anchor", "variants").distinct()
    part = F.pmod(F.col("content"), F.ceil(F.coalesce("variants", F.lit(1)) / _GROUP_BLOCKS))
    wanted = context.broadcast(build_member_sketch(unsorted.select(F.col("row_id").bitwiseXOR(F.col("content")))))

    def cut_blocks(batches):
        for batch in batches:
            row_ids = batch.column(0).to_numpy()
            for chunk in text_chunks(batch.column(1)):
                blocks, contents, text = repeated(chunk)
                own = row_ids[text + chunk.first]
                chosen = np.flatnonzero(wanted.value.may_repeat(own.view(np.uint64) ^ contents))
                starts, sizes = blocks.starts[chosen], blocks.counts[chosen] + width - 1
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                data = chunk.data[spread(starts, sizes)]
                strings = pa.Array.from_buffers(pa.binary(), len(chosen), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([pa.array(blocks.anchors[chosen].view(np.int64)), pa.array(contents[chosen].view(np.int64)), pa.array(own[chosen]), strings],
                                                 ["anchor", "content", "row_id", "bytes"])

    found = stored(docs.select("row_id", "doc_text").mapInArrow(cut_blocks, "anchor long, content long, row_id long, bytes binary")
                   .join(large, "anchor", "left").withColumn("part", part).withColumn("spread", F.col("variants").isNotNull())
                   .repartitionByRange("anchor", "part").sortWithinPartitions("anchor", "content").drop("variants", "part")
                   .mapInArrow(lambda batches: _sort_bucket(batches, width), _FOUND), "repeated_places")
    across = found.where("digest is not null")
    both_sides = across.groupBy("digest").agg(F.min("content").alias("one"), F.max("content").alias("other")).where("one <> other").select("digest")
    places = (found.where("digest is null").drop("digest").union(across.join(both_sides, "digest").select("row_id", "content", "first", "last"))
              .join(unsorted.where("times = 1").select("row_id", "content"), ["row_id", "content"])
              .groupBy("row_id").agg(F.collect_list("content").alias("contents"), F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts")))
    single = different.where("times = 1").groupBy("row_id").agg(F.collect_list("content").alias("single"))

    def remove(batches):
        for batch in portions(batches):
            lists = [list_items(batch.column(n)) for n in ("single", "contents", "firsts", "lasts")]
            out = []
            for chunk in text_chunks(batch.column(1)):
                blocks, contents, text = repeated(chunk)
                contents, borders = contents.view(np.int64), np.searchsorted(text, np.arange(len(chunk) + 1))
                for i in range(len(chunk)):
                    single_, content, first, last = (column[chunk.first + i] for column in lists)
                    low, high = chunk.bounds[i], chunk.bounds[i + 1]
                    own = slice(borders[i], borders[i + 1])
                    starts, counts, known = blocks.starts[own] - low, blocks.counts[own], contents[own]
                    whole = ~np.isin(known, single_)
                    repeats = spread(starts[whole], counts[whole])
                    if len(content):
                        order = np.argsort(known)
                        base = starts[order[np.searchsorted(known[order], content)]]
                        repeats = np.concatenate([repeats, spread(base + first, last.astype(np.int64) - first + 1)])
                    gone = covered(repeats, width, int(high - low))
                    data = chunk.data[low:high]
                    spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(len(gone) > 0 and gone[0])
                    out.append((high - low, int(gone.sum()), spans, data[~gone].tobytes() if spans else data.tobytes()))
            columns = list(zip(*out))
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.binary())] if out else
                                             [batch.column(0), *[pa.array([], pa.int64())] * 3, pa.array([], pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (docs.join(single, "row_id", "left").join(places, "row_id", "left").select("doc_id", "doc_text", "single", "contents", "firsts", "lasts")
            .mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
