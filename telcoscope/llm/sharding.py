"""Equal-sized training shards by histogram sort.

Documents are ordered by a random key.  The keys that divide the total bytes evenly are
found by counting: each pass counts the exact bytes below a set of probes, keeps the cell
around every wanted border and probes inside it again, until a border is as close as single
documents allow.  Only then are rows exchanged, once, straight to their place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telcoscope.llm.storage import stored

_KEY_BITS = 63
_CELL_BITS = 12


def find_splitters(rows: DataFrame, shards: int, tolerance: float = 0.0005) -> list[int]:
    """Keys that cut ``rows(key, size)`` into ``shards`` parts of nearly equal size.

    A border is final when the bytes below it are within ``tolerance`` of a shard's size of
    their target, or when a single document lies between the two nearest probes.  Each pass brings
    one count per probe to the driver, a few thousand numbers for any amount of data.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    close = total / shards * tolerance
    # For each border: the keys it may still be, and the bytes below the first of them.
    open_, found = {i: (0, 1 << _KEY_BITS, 0) for i in range(1, shards)}, {}
    while open_:
        ranges = sorted({(low, high) for low, high, _ in open_.values()})
        bits = _CELL_BITS if len(ranges) == 1 else 8
        cell = F.lit(None).cast("long")
        for number, (low, high) in enumerate(ranges):
            step = max(1, (high - low) >> bits)
            cell = F.when(F.col("key").between(low, high - 1), F.lit(number << _KEY_BITS // 2) + F.floor((F.col("key") - low) / F.lit(step)) if step == 1
                          else F.lit(number << _KEY_BITS // 2) + F.shiftright(F.col("key") - low, step.bit_length() - 1)).otherwise(cell)
        counts: dict[int, dict[int, int]] = {number: {} for number in range(len(ranges))}
        for row in rows.withColumn("cell", cell).where("cell is not null").groupBy("cell").agg(F.sum("size"), F.count("*")).collect():
            counts[row[0] >> _KEY_BITS // 2][row[0] & (1 << _KEY_BITS // 2) - 1] = row[1:]
        for border, (low, high, below) in list(open_.items()):
            target, step = total * border / shards, max(1, (high - low) >> bits)
            at, size, alone = high, 0, True
            for place, (size, many) in sorted(counts[ranges.index((low, high))].items()):
                if below + size > target:
                    at, alone = low + place * step, many == 1
                    break
                below += size
            near = min((target - below, at), (below + size - target, at + step))
            if near[0] <= close or alone or step == 1:
                found[border] = near[1]
                del open_[border]
            else:
                open_[border] = (at, at + step, below)
    return [found[i] for i in range(1, shards)]


def shard_documents(documents: DataFrame, shards: int = 24, text_col: str = "text") -> DataFrame:
    """All columns of every document, and ``(size, text_crc32, shard, slot)``: its shard and gapless place there.

    ``size`` is the bytes of the text plus 8; a NULL text has none.  Shards differ by about
    the size of a document.  Rows are ordered by a hash of their id and place of reading, so
    repeated rows, repeated ids and one huge source spread over all shards alike.  Columns of
    ``documents`` with the name of an added one are replaced.
    """
    added = ["size", "text_crc32", "shard", "slot"]
    carried = [c for c in documents.columns if c not in added]
    text = F.coalesce(F.col("document")[text_col], F.lit(""))
    size = (F.octet_length(text) + 8).cast("long")
    # The place of reading is stored with the documents, as a second reading may number them otherwise.
    rows = stored(documents.select(F.struct(*[F.col(f"`{c}`") for c in carried]).alias("document"), F.monotonically_increasing_id().alias("row"))
                  .withColumn("key", F.shiftrightunsigned(F.xxhash64(F.col("document")["doc_id"].cast("long"), "row"), 1))
                  .withColumn("size", size), "keyed_documents")
    shard = F.lit(0)
    for splitter in find_splitters(rows.select("key", "size"), shards):
        shard = shard + (F.col("key") >= F.lit(splitter)).cast("int") if splitter < 1 << _KEY_BITS else shard
    rows = rows.withColumn("shard", shard).withColumn("cell", F.shiftrightunsigned("key", _KEY_BITS - _CELL_BITS))
    # A row's slot is the rows in earlier cells of its shard plus its rank in its own cell.
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = rows.groupBy("shard", "cell").count().select("shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("key", "row"))
    # There are a few thousand cells for any amount of data, so the documents are exchanged for the rank only.
    return (rows.withColumn("rank", rank).join(F.broadcast(cells), ["shard", "cell"])
            .select("document.*", "size", F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), "shard", (F.col("before") + F.col("rank") - 1).alias("slot")))
