"""Cheapest repair of conversations whose turns got lost, emptied, repeated or mislabelled.

A sound conversation is an optional system turn and then user and assistant turns in
alternation.  The cheapest edits follow from costs kept for each of four states (what the
conversation kept so far ends in).  Only the differences between these costs matter, and few
different ones exist, so the step over every block of a few rows is worked out once, for every
kind of row and every set of differences.  A conversation is then read block by block from its
end, by lookup; afterwards each block is opened again from its front to name the edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import batched, groupby, product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from telcoscope.llm.text_arrays import portions

KEEP, RELABEL, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
BLOCK_ROWS = 3

# What the repaired conversation ends in so far: nothing, or a system, user or assistant turn.
_EMPTY, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)  # the state after the turn that must come next
_ROLE = {_USER: "user", _ASSISTANT: "assistant"}
_AT_END = (0, 2 * INSERT, INSERT, 0)

# A row is a symbol: 0 has to go; others tell the role's initial and whether the text is cut off.
_INITIALS = "sua?"
SYMBOLS = 1 + 2 * len(_INITIALS)


def row_symbol(initial: str, truncated: bool, must_go: bool) -> int:
    """The symbol of a row with this role initial; any but s, u and a are alike."""
    return 0 if must_go else 1 + 2 * (_INITIALS.index(initial) if initial in ("s", "u", "a") else 3) + truncated


def _edits(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """The edits of a row in this state: letter, cost and the state that follows."""
    found = [("D", DELETE, state)]
    if symbol:
        initial, extra = _INITIALS[(symbol - 1) // 2], TRUNCATED * ((symbol - 1) % 2)
        if initial == "s" and state == _EMPTY:
            found.append(("K", KEEP + extra, _SYSTEM))
        elif initial == _ROLE[_NEXT[state]][0]:
            found.append(("K", KEEP + extra, _NEXT[state]))
        found.append(("R", RELABEL + extra, _NEXT[state]))
    return found


def costs_before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost of the rest from each state before a row, given those after it."""
    costs = [min(cost + after[state] for _, cost, state in _edits(symbol, now)) for now in range(4)]
    for _ in range(2):  # more than two turns in a row are never worth adding
        costs = [min(cost, INSERT + costs[_NEXT[now]]) for now, cost in enumerate(costs)]
    return tuple(costs)


@dataclass(frozen=True)
class BlockTables:
    """For each set of cost differences (by number) and block of rows: the differences before the block, and the cost added."""

    differences: list[tuple[int, ...]]
    before: list[list[int]]
    added: list[list[int]]


@cache
def block_tables(rows: int = BLOCK_ROWS) -> BlockTables:
    """Work out the step over all blocks of ``rows`` rows, for every set of differences that can come up."""
    numbers, steps = {_AT_END: 0}, []
    for costs in (found := [_AT_END]):  # grows while it is read
        steps.append([])
        for symbol in range(SYMBOLS):
            earlier = costs_before(symbol, costs)
            least = min(earlier)
            earlier = tuple(cost - least for cost in earlier)
            if earlier not in numbers:
                numbers[earlier] = len(found)
                found.append(earlier)
            steps[-1].append((numbers[earlier], least))
    before, added = [], []
    for number in range(len(found)):
        ends = []
        for block in product(range(SYMBOLS), repeat=rows):
            at, cost = number, 0
            for symbol in reversed(block):
                at, more = steps[at][symbol]
                cost += more
            ends.append((at, cost))
        before.append([at for at, _ in ends])
        added.append([cost for _, cost in ends])
    return BlockTables(found, before, added)


@lru_cache(maxsize=100_000)
def _open_block(block: bytes, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """The least of the cheapest edits over a block, from the state before it, and the state after it."""
    costs = [after]
    for symbol in reversed(block):
        costs.append(costs_before(symbol, costs[-1]))
    letters = []
    for symbol in block:
        here, after = costs.pop(), costs[-1]
        while True:
            options = [(letter, following) for letter, cost, following in _edits(symbol, state) if cost + after[following] == here[state]]
            if INSERT + here[_NEXT[state]] == here[state]:
                options.append(("I", _NEXT[state]))
            letter, state = min(options)
            letters.append(letter)
            if letter != "I":
                break
    return "".join(letters), state


def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """The least cost of a repair and its edits, one letter each: D delete, I insert, K keep, R relabel.

    Of equally cheap repairs it is the one whose letters come first in the alphabet.
    """
    tables, rows = block_tables(), BLOCK_ROWS
    lead = len(symbols) % rows
    at, cost, borders = 0, 0, []
    for start in range(len(symbols) - rows, lead - 1, -rows):
        borders.append(at)
        block = (symbols[start] * SYMBOLS + symbols[start + 1]) * SYMBOLS + symbols[start + 2]
        cost += tables.added[at][block]
        at = tables.before[at][block]
    letters, state = [], _EMPTY
    first = tables.differences[at]
    if lead:
        costs = first
        for symbol in reversed(symbols[:lead]):
            costs = costs_before(symbol, costs)
        cost += costs[_EMPTY]
        own, state = _open_block(symbols[:lead], first, state)
        letters.append(own)
    else:
        cost += first[_EMPTY]
    for start in range(lead, len(symbols), rows):
        own, state = _open_block(symbols[start: start + rows], tables.differences[borders.pop()], state)
        letters.append(own)
    return cost, "".join(letters) + "I" * (_AT_END[state] // INSERT)


def _ordered(messages: DataFrame, tie_break: list[str]) -> DataFrame:
    """Rows with a digest of role and text, and their place in the conversation as ``at``."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    return messages.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                           digest.alias("digest"), F.struct(F.col("turn").cast("long").alias("turn"), *tie_break).alias("at"))


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, "at", "digest")


def plan_repairs(messages: DataFrame, tie_break: list[str] | None = None) -> DataFrame:
    """Faults and cheapest repair of each conversation in ``(conv_id, turn, role, text)``.

    Returns ``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit)``.  Rows go by
    turn, NULL first, then by the ``tie_break`` columns, role and text.  The first of these
    faults counts for a row: ``blank`` (no visible character), ``duplicate`` (role and text came
    before), ``truncated`` (the last visible character ends no sentence).  ``gaps`` are turn
    numbers missing between the least and the greatest, ``illegal`` are neighbours whose roles
    don't follow each other.  ``audit`` has the letters of :func:`cheapest_edits`.  NULL roles and
    texts count as empty.  Only a symbol for each row is held of a conversation, whatever its size.
    """
    rows = _ordered(messages, tie_break or [])
    marked = rows.select(
        "conv_id", "turn", "at", "digest", F.substring("role", 1, 1).alias("initial"),
        (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("truncated"))
    earliest = rows.groupBy("conv_id", "digest").agg(F.min("at").alias("earliest"))
    marked = (marked.join(earliest.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id")) & (marked["digest"] == earliest["digest"]))
              .select("conv_id", "turn", "at", marked["digest"], "initial", "blank", "truncated", (F.col("at") > F.col("earliest")).alias("again")))

    def plan(batches):
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        yield from _batches((plan_one(conv_id, own) for conv_id, own in groupby(rows, key=lambda row: row[0])), names, types)

    def plan_one(conv_id, own):
        symbols, counts, illegal = bytearray(), dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0
        turns, low, last, before, role = 0, None, None, None, None
        for _, turn, digest, initial, blank, truncated, again in own:
            if turn is not None and turn != last:
                turns, low, last = turns + 1, turn if low is None else low, turn
            again = again or (turn, digest) == before
            illegal += role is not None and role + initial not in ("su", "ua", "au")
            before, role = (turn, digest), initial
            fault = "blank" if blank else "duplicate" if again else "truncated" if truncated else None
            if fault:
                counts[fault] += 1
            symbols.append(row_symbol(initial, truncated, blank or again))
        cost, audit = cheapest_edits(bytes(symbols))
        return conv_id, 0 if low is None else last - low + 1 - turns, *counts.values(), illegal, cost, audit

    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    types = [to_arrow_type(messages.schema["conv_id"].dataType), *[pa.int64()] * 6, pa.string()]
    return (_in_order(marked).select("conv_id", "turn", "digest", "initial", "blank", "truncated", "again")
            .mapInArrow(plan, from_arrow_schema(pa.schema(zip(names, types)))))


def repaired_messages(messages: DataFrame, plans: DataFrame, tie_break: list[str] | None = None) -> DataFrame:
    """``(conv_id, number, role, text)``: the conversations after the repairs of :func:`plan_repairs`, numbered from 0.

    Added turns have an empty text.  The rows of a conversation follow each other in one
    partition; they pass through it as a stream and are never held together.
    """
    nothing = [F.lit(None).cast(kind).alias(name) for name, kind in (("role", "string"), ("text", "string"))]
    rows = _ordered(messages, tie_break or [])
    places = {c: rows.schema[c].dataType for c in ("at", "digest")}
    both = (rows.select("conv_id", F.lit(1).alias("part"), *places, "role", "text", F.lit(None).cast("string").alias("audit"))
            .union(plans.select("conv_id", F.lit(0), *[F.lit(None).cast(kind) for kind in places.values()], *nothing, "audit")))

    def apply(conv_id, own):
        edits, state, number = iter(next(own)[3]), _EMPTY, 0
        for letter in edits:
            role, text = ("", "") if letter == "I" else next(own)[1:3]
            if letter == "D":
                continue
            if letter == "K" and state == _EMPTY and role[:1] == "s":
                state = _SYSTEM
            else:
                state = _NEXT[state]
                role = role if letter == "K" else _ROLE[state]
            yield conv_id, number, role, text
            number += 1

    def repair(batches):
        rows = (row for batch in portions(batches) for row in zip(*(column.to_pylist() for column in batch.columns)))
        repaired = (message for conv_id, own in groupby(rows, key=lambda row: row[0]) for message in apply(conv_id, own))
        yield from _batches(repaired, names, types)

    names, types = ["conv_id", "number", "role", "text"], [to_arrow_type(messages.schema["conv_id"].dataType), pa.int64(), pa.string(), pa.string()]
    return (_in_order(both, "part").select("conv_id", "role", "text", "audit")
            .mapInArrow(repair, from_arrow_schema(pa.schema(zip(names, types)))))


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType], size: int = 1000) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, size):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), types)], names)
