"""Conversation repair against a search over all edits.  All chat turns here are made up for the tests."""

import random
from functools import cache

import pytest

from telcoscope.llm import conversation_repair as cr


def search(rows):
    """Least (cost, letters) over every edit of ``(initial, truncated, must_go)`` rows."""
    @cache
    def best(at, shape, added):
        needed = "a" if shape == "u" else "u"
        options = [(0, "")] if at == len(rows) and shape in ("", "a") else []
        if added < 2:
            cost, letters = best(at, needed, added + 1)
            options.append((cost + 5, "I" + letters))
        if at < len(rows):
            initial, truncated, must_go = rows[at]
            cost, letters = best(at + 1, shape, 0)
            options.append((cost + 2, "D" + letters))
            if not must_go:
                cost, letters = best(at + 1, needed, 0)
                options.append((cost + 1 + 5 * truncated, "R" + letters))
                if initial == needed or initial == "s" and shape == "":
                    cost, letters = best(at + 1, initial, 0)
                    options.append((cost + 5 * truncated, "K" + letters))
        return min(options, default=(10**9, ""))
    return best(0, "", 0)


def test_cheapest_edits_equal_a_full_search():
    draw = random.Random(5)
    for _ in range(3000):
        rows = [(draw.choice("suuaaax"), draw.random() < 0.2, draw.random() < 0.2) for _ in range(draw.randrange(0, 12))]
        assert cr.cheapest_edits(bytes(cr.row_symbol(*row) for row in rows)) == search(rows), rows


def test_few_cost_differences_exist():
    assert len(cr.block_tables().differences) < 100


def repaired(spark, rows):
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, note string")
    plans = cr.plan_repairs(messages).cache()
    texts = cr.repaired_messages(messages, plans).collect()
    by_conversation = {row.conv_id: [] for row in plans.collect()}
    for row in sorted(texts, key=lambda row: row.number):
        by_conversation[row.conv_id].append((row.role, row.text))
    return {row.conv_id: row for row in plans.collect()}, by_conversation


def test_faults_and_repaired_turns(spark):
    plans, texts = repaired(spark, [
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hello?", "x"), (1, 1, "user", "Hello?", "x"), (1, 4, "user", "I help.", "x"),
        (2, 3, "user", " \t", "x"), (2, None, "assistant", "cut off", "x"),
        (3, 0, "user", "Why?", None), (3, 1, "assistant", "So. ", None), (3, 2, "user", "And then", None),
        (None, None, None, None, None)])
    one, two = plans[1], plans[2]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (2, 0, 1, 0, 2, 3, "KKDR")
    assert texts[1] == [("system", "Be kind."), ("user", "Hello?"), ("assistant", "I help.")]
    assert (two.gaps, two.blank, two.truncated, two.cost, two.audit) == (0, 1, 1, 4, "DD") and texts[2] == []
    assert (plans[3].truncated, plans[3].audit) == (1, "KKD") and texts[3] == [("user", "Why?"), ("assistant", "So. ")]
    assert (plans[None].blank, plans[None].gaps, plans[None].cost) == (1, 0, 2)


def test_a_very_long_conversation_and_an_empty_table(spark):
    turns = [(7, i, "assistant" if i % 2 else "user", f"Turn {i}.", None) for i in range(20_001)]
    plans, texts = repaired(spark, turns)
    assert plans[7].cost == 2 and plans[7].audit.count("D") == 1 and len(texts[7]) == 20_000
    assert repaired(spark, []) == ({}, {})


@pytest.mark.parametrize("text, truncated", [("Yes.", 0), ("Yes.\n ", 0), ("Yes. ", 1), ("No", 1), ("Wait?!", 0), ("a. b", 1)])
def test_truncated_texts(spark, text, truncated):
    messages = spark.createDataFrame([(1, 0, "user", text)], "conv_id long, turn int, role string, text string")
    assert cr.plan_repairs(messages).first().truncated == truncated
