"""Cost-balanced packing: every token once, full sequences, even costs."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from telcoscope.llm import balanced_packing as bp
from telcoscope.llm.queries import default_tokenizer


@pytest.mark.parametrize("seed", range(5))
def test_pieces_fill_every_sequence_without_overlap(seed):
    rng = np.random.default_rng(seed)
    lengths = [int(n) for n in rng.choice([1, 1, 7, 40, 64, 65, 200], 300) + rng.integers(0, 3, 300) * seed]
    sizes = bp.sequence_sizes(sum(lengths), 64)
    assert sum(sizes) == sum(lengths) and all(size == 64 or size.bit_count() == 1 for size in sizes)
    documents, sequences = [[] for _ in lengths], [[] for _ in sizes]
    for document, start, length, sequence, offset in bp.balance_pieces(lengths, sizes):
        documents[document].append((start, length))
        sequences[sequence].append((offset, length))
    for parts, whole in [*zip(documents, lengths), *zip(sequences, sizes)]:
        at = 0
        for start, length in sorted(parts):
            assert start == at and length > 0
            at += length
        assert at == whole


def test_costs_are_more_even_than_in_order_of_arrival():
    rng = np.random.default_rng(1)
    lengths = [int(n) for n in np.minimum(rng.lognormal(5, 1.2, 5000), 2000)]
    sizes = bp.sequence_sizes(sum(lengths), 4096)
    costs = np.zeros(len(sizes))
    for _, _, length, sequence, _ in bp.balance_pieces(lengths, sizes):
        costs[sequence] += bp.attention_cost(length)
    arrival, starts = np.zeros(len(sizes)), np.cumsum([0, *lengths[:-1]])
    for start, length in zip(starts, lengths):
        arrival[min(start // 4096, len(sizes) - 1)] += bp.attention_cost(length)
    full = np.array(sizes) == 4096
    assert costs[full].std() < arrival[full].std() / 3


def test_packed_tokens_give_back_every_document(spark, monkeypatch):
    monkeypatch.setattr(bp, "_BLOCK_SEQUENCES", 2)
    words = "the quick brown Fox, jumps over 12 lazy dogs again".split()
    texts = [" ".join(words[i % 9] for i in range(n)) for n in (0, 1, 5, 30, 30, 700, 64)] + [None, "", "é" * 300]
    rows = [(i if i != 4 else None, text, "extra") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    got = bp.pack_balanced(docs, default_tokenizer(), 64, with_ids=True).toPandas()
    whole = Tokenizer.from_file(default_tokenizer())
    for doc_id, text, _ in rows:
        own = got[got.doc_id.isna() if doc_id is None else got.doc_id == doc_id].sort_values("start")
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        assert [int(i) for part in own.ids for i in part] == ids and set(own.doc_tokens) == {len(ids)}
        assert own.start.tolist() == np.cumsum([0, *own.length[:-1]]).tolist()
        assert own.ids_crc32.tolist() == [zlib.crc32(np.array(part, "<u4").tobytes()) for part in own.ids]
    for _, own in got.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == np.cumsum([0, *own.length[:-1]]).tolist()
        assert own.length.sum() <= 64 and int(own.length.sum()).bit_count() == 1


def test_an_empty_table_packs_into_nothing(spark):
    assert bp.pack_balanced(spark.createDataFrame([], "doc_id long, text string"), default_tokenizer()).count() == 0
