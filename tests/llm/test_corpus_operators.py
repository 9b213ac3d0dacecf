"""The corpus operators against brute-force versions on small made-up texts."""

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from telcoscope.llm import (decontamination, near_duplicates, packing, personal_data, queries, repeated_passages, repetition, sharding,
                            suffix_dedup, tokens, toxicity, url_filter)
from telcoscope.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, shard string, label double"


def made_up_texts(seed=3, count=80):
    """Invented texts with copies, edited copies, shared passages, repeated lines and odd rows."""
    rng = np.random.default_rng(seed)
    words = ["".join(rng.choice(list("abcdeéf"), rng.integers(1, 7))) for _ in range(300)]
    text = lambda n: " ".join(rng.choice(words, n))
    passage, texts = text(60), []
    for i in range(count):
        kind = i % 8
        if kind == 0 or len(texts) < 8:
            texts.append(text(int(rng.integers(1, 200))))
        elif kind == 1:
            texts.append(texts[rng.integers(len(texts))])
        elif kind in (2, 3):
            own = texts[rng.integers(len(texts))].split(" ")
            for _ in range(1 + len(own) // 25):
                own[rng.integers(len(own))] = str(rng.choice(words))
            texts.append(" ".join(own))
        elif kind == 4:
            texts.append(text(30) + "\n" + passage + "\t" + text(20))
        elif kind == 5:
            texts.append("\n".join([text(12)] * 4 + [text(30)]))
        else:
            texts.append(text(int(rng.integers(20, 90))))
    return [*texts, None, "", " \n ", "x", "ab " * 400, "É" * 300]


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Documents with columns whose names clash with those of the operators."""
    return spark.createDataFrame([(i, t, "s", 0.5) for i, t in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """A NULL id, repeated ids and rows repeated as a whole."""
    text = " ".join(f"w{i}" for i in range(40))
    return spark.createDataFrame([(None, text, None, None), (4, text, None, None), (4, text, None, None), (4, "other text", None, None), (None, None, None, None)], SCHEMA)


def test_near_duplicate_groups_equal_brute_force(docs, rows):
    sets = {}
    for i, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k: k + 2]) for k in range(len(words) - 1)} or ({tuple(words)} if words else set())
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if root[a] < root[b] and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[b], changed = root[a], True
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(docs, 2).collect()}
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def test_index_finds_every_signature_within_the_pigeonhole_bound():
    rng = np.random.default_rng(0)
    one = rng.integers(0, 2**16, (200, near_duplicates.CHUNKS * near_duplicates.CHUNK_VALUES), dtype=np.uint16)
    other = one.copy()
    for row in other:
        row[rng.choice(len(row), 2 * near_duplicates.CHUNKS - 1, replace=False)] += 1
    shared = [len(np.intersect1d(a, b)) for a, b in zip(near_duplicates.index_keys(one), near_duplicates.index_keys(other))]
    assert min(shared) >= 1


def test_parity_sketches_never_differ_in_more_bits_than_the_sets_in_members():
    rng = np.random.default_rng(1)
    for size, changed in [(1, 0), (50, 3), (150, 40), (5000, 900)]:
        one = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
        other = np.unique(np.append(one[changed:], rng.integers(0, 2**64, changed, dtype=np.uint64)))
        a, b = (np.frombuffer(near_duplicates.parity_sketch(s), np.uint8) for s in (one, other))
        assert np.bitwise_count(a ^ b).sum() <= len(np.setxor1d(one, other))


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (1, 0)]
    got = {r.node: r.label for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


@pytest.mark.parametrize("group_blocks", [2, 4096])
def test_repeated_strings_equal_brute_force(docs, rows, monkeypatch, group_blocks):
    monkeypatch.setattr(suffix_dedup, "_SORT_BYTES", 3000)  # many portions, so that groups are cut
    monkeypatch.setattr(suffix_dedup, "_GROUP_BLOCKS", group_blocks)
    texts = {i: (t or "").encode() for i, t in rows}
    counts = Counter(t[k: k + 100] for t in texts.values() for k in range(len(t) - 99))
    for r in suffix_dedup.remove_repeated_strings(docs, 100).collect():
        text, gone = texts[r.doc_id], set()
        for k in range(len(text) - 99):
            if counts[text[k: k + 100]] > 1:
                gone.update(range(k, k + 100))
        assert r.n_removed == len(gone) and r.n_bytes == len(text)
        assert r.n_spans == sum(k - 1 not in gone for k in gone)
        assert bytes(r.kept) == bytes(b for k, b in enumerate(text) if k not in gone)


def test_repeated_passages_equal_brute_force(docs, rows):
    seen, expected = set(), {}
    for i, text in rows:
        words, gone = WORD.findall(text or ""), set()
        for k in range(len(words) - 19):
            window = tuple(words[k: k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert got == expected


def test_repetition_measures_equal_brute_force(docs, rows):
    got = {r.doc_id: r for r in repetition.measure_repetition(docs).collect()}
    for i, text in rows:
        text = text or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[k: k + 8]) for k in range(len(words) - 7))
        again = {p for k in range(len(words) - 7) if windows[tuple(words[k: k + 8])] > 1 for p in range(k, k + 8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again))
        assert got[i].base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words))
        assert got[i].label == 0.5


def test_long_numbers_need_a_check_digit_or_a_cue():
    # Made-up numbers: the first two pass the check digit, the others fail it.
    weights = personal_data.train_field()
    kinds = lambda text: [(kind, text[a:b]) for kind, a, b in personal_data.personal_spans(text, weights)[1]]
    assert kinds("it reads 4000 0000 0000 0002 4000 0000 0000 0010 here") == [("card", "4000 0000 0000 0002"), ("card", "4000 0000 0000 0010")]
    assert kinds("the order 4000000000000003 was late") == []
    assert kinds("it reads 4000-0000-0000-0003 here") == []
    assert kinds("pay with card 4000 0000 0000 0003 here") == [("card", "4000 0000 0000 0003")]


def test_pattern_spans_and_edge_cases():
    text = "a@b.c_d@e.f x@y 1.2.3.4.5 256.1.1.1 or 4111 1111-1111 1111 or 4111111111111112 or +1 (555) 010-9999. @q.r"
    found = [(k, text[a:b]) for k, a, b in personal_data.pattern_spans(text)]
    assert found == [("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "1.2.3.4"), ("card", "4111 1111-1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert personal_data.personal_spans(None, personal_data.train_field()) == ([], [])
    assert personal_data.pattern_spans("1" * 200_000 + "a" * 200_000) == []


def test_field_segments_held_out_made_up_texts():
    weights, right, wrong = personal_data.train_field(), 0, 0
    for text, spans in personal_data.training_texts(150, seed=5):
        found = set(personal_data.model_spans(text, weights))
        right += len(found & set(spans))
        wrong += len(found ^ set(spans))
    assert wrong <= 0.03 * right


def test_long_secrets_are_found_like_short_ones():
    """The tokens are made up."""
    weights = personal_data.train_field()
    for size in (40, 400, 401, 5000):
        text = 'the token = "' + ("3f9a0c7e1b" * 500)[:size] + '" was here'
        assert personal_data.model_spans(text, weights) == [("secret", 13, 13 + size)]


def test_masking_keeps_other_columns_and_clean_texts(spark):
    docs = spark.createDataFrame([(1, "write to ann@mail.example.com or +1 (555) 010-9999", "s", 1.0), (2, "plain", None, None), (3, None, None, None)], SCHEMA)
    got = personal_data.mask_personal_data(docs).orderBy("doc_id").collect()
    assert [r.text for r in got] == ["write to <EMAIL> or <PHONE>", "plain", None] and got[0].label == 1.0


def test_sequence_plan_places_every_piece_once():
    rng = np.random.default_rng(1)
    for _ in range(150):
        capacity = int(rng.integers(3, 60))
        counts = Counter(rng.integers(1, capacity + 1, rng.integers(1, 150)).tolist())
        plan, sequences = packing.plan_sequences(counts, capacity), defaultdict(list)
        for length, many in counts.items():
            own = plan[plan[:, 0] == length]
            for number in range(many):
                _, first, per, sequence, offset = own[np.searchsorted(own[:, 1], number, side="right") - 1]
                sequences[sequence + (number - first) // per].append((offset + (number - first) % per * length, length))
        for pieces in sequences.values():
            ends = np.cumsum([length for _, length in sorted(pieces)])
            assert ends[-1] <= capacity and [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]]


def test_packing_keeps_every_token(docs, rows):
    path = queries.default_tokenizer()
    whole = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path, capacity=128, with_ids=True).toPandas()
    ids = {i: [*whole.encode(t or "", add_special_tokens=False).ids, 0] for i, t in rows}
    for doc_id, own in pieces.sort_values("piece").groupby("doc_id"):
        assert [t for part in own.ids for t in part] == ids[doc_id]
        assert all(zlib.crc32(np.array(part, "<u4").tobytes()) == crc for part, crc in zip(own.ids, own.ids_crc32))
    assert len(pieces.doc_id.unique()) == len(rows)
    filled = pieces.groupby("sequence_id").length.sum()
    assert filled.max() <= 128 and len(filled) <= 1.05 * pieces.length.sum() / 128 + 1


def test_packed_token_ids_are_not_sent_through_python_again(docs, capsys):
    packing.pack_documents(docs, queries.default_tokenizer(), capacity=128, with_ids=True).explain()
    steps = [line for line in capsys.readouterr().out.splitlines() if "MapInArrow" in line]
    assert steps and not any(" ids#" in line for line in steps)


def test_tokenizer_treats_odd_characters_like_the_original():
    path = queries.default_tokenizer()
    texts = ["ÀÉ×÷ß Ç", "it’s IT'S a×b", "x<|endoftext|>y", "½ Œ é ΑΣ 12a_b c", "", "!!a1"]
    whole = Tokenizer.from_file(path)
    assert [i.tolist() for i in tokens.WordTokenizer(path).encode(pa.array(texts))] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_tokenizer_cuts_long_texts_without_changing_their_ids():
    path = queries.default_tokenizer()
    text = " ".join(f"Word{i % 977} it's  café {i % 31}," for i in range(40_000))
    ids = next(tokens.WordTokenizer(path).encode(pa.array([text])))
    assert ids.tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_tokenizer_keeps_case_and_space_where_they_matter():
    path = queries.default_tokenizer().replace("word_bpe_49k", "byte_bpe_50k")
    texts = ["Two  Words\n", "two words", None]
    whole = Tokenizer.from_file(path)
    assert [i.tolist() for i in tokens.WordTokenizer(path).encode(pa.array(texts))] == [whole.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_shards_are_even_and_gapless(docs, rows):
    got = sharding.shard_documents(docs, shards=5).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == len(rows) and sizes.max() - sizes.min() <= 2 * got["size"].max()
    assert all(sorted(own.slot) == list(range(len(own))) for _, own in got.groupby("shard"))
    assert {r.doc_id: r.text_crc32 for r in got.itertuples()} == {i: zlib.crc32((t or "").encode()) for i, t in rows}


def test_shards_hold_the_documents_themselves(spark):
    rows = [(1, "one text", "a"), (1, "another text", "b"), (None, "no id", "c"), (None, None, "d"), (2, "", None), (2, "", None)] * 3
    got = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), shards=3).collect()
    assert Counter((r.doc_id, r.text, r.source) for r in got) == Counter(rows)
    assert all(r.text_crc32 == zlib.crc32((r.text or "").encode()) and r["size"] == len(r.text or "") + 8 for r in got)
    assert len({(r.shard, r.slot) for r in got}) == len(rows)


def test_leaks_are_found_edited_and_clean_texts_left_alone(spark):
    rng = np.random.default_rng(2)
    words = [f"word{i}" for i in range(400)]
    items = [" ".join(rng.choice(words, 30)) for _ in range(5)]
    edited = items[1].split()
    edited[4:6], edited[15], edited[22:22] = ["new"], "changed", ["more", "words"]
    texts = [" ".join(rng.choice(words, 200)), "intro " + items[0].upper().replace(" ", ", ") + " end", " ".join([*rng.choice(words, 50), *edited]), None, ""]
    found = decontamination.find_benchmark_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                                 spark.createDataFrame([*enumerate(items), (9, None), (10, "two words")], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 0), (2, 1)}
    assert {r.doc_id: r.start_word for r in found} == {1: 1, 2: 50}


def test_leaks_with_every_sixth_word_replaced_are_found(spark):
    words = [f"word{i}" for i in range(24)]
    edited = [f"other{i}" if i % 6 == 5 else word for i, word in enumerate(words)]  # made-up edits
    texts = ["some words before " + " ".join(edited) + " and after", "a text about something else"]
    found = decontamination.find_benchmark_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                                 spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.start_word, r.score) for r in found] == [(0, 7, 3, (2 * 20 - 3) / 48)]


def test_url_parts_rules_and_classifier(spark):
    urls = ["HTTP://WWW.Example.COM/en/1?x", "https://example.com/en/1", "http://a.example.net/fr/2", "http://ours.org", "https://poker-slots.example.org/en/3",
            "https://quiet-library.example.org/en/3", "no scheme", None, "http://notexample.com/en/4"]
    got = [(r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()]
    assert got[0] == ("www.example.com", "/en/1", "www.example.com/en/", "allow") and got[1][2:] == ("example.com/en/", "block")
    assert got[2][2:] == ("net/fr/", "block") and got[3] == ("ours.org", "", None, "allow")
    assert got[4][2:] == (None, "block") and got[5][2:] == (None, "allow")
    assert got[6] == got[7] == ("", "", None, "allow") and got[8][2:] == ("com/", "allow")


# Addresses made up for this test; none of their sites are in the training table.
UNSEEN_UNWANTED = """https://online-poker-bonus.example/start http://slots-and-roulette.example/spin https://adult-webcams.example/girls
http://generic-viagra-store.example/buy https://payday-credit.example/apply https://crack-keygen.example/download http://popunder-ads.example/x
https://live-casino.example/play http://cheap-backlinks.example/order https://verify-your-account.example/login"""
UNSEEN_WANTED = """https://evening-news.example/politics/budget http://botany-lectures.example/ferns https://www.river-museum.example/tickets
https://pasta-recipes.example/basil http://school-orchestra.example/concert https://linux-documentation.example/kernel
https://www.city-hospital.example/visitors http://trail-maps.example/north https://used-books.example/novels http://tax-office.example/forms"""


def test_classifier_judges_addresses_it_has_not_seen(spark):
    urls = [(i, url) for i, url in enumerate(UNSEEN_UNWANTED.split() + UNSEEN_WANTED.split())]
    blocked = {r.page_id for r in url_filter.judge_urls(spark.createDataFrame(urls, "page_id long, url string")).collect() if r.verdict == "block"}
    assert len(blocked & set(range(10))) >= 8 and len(blocked - set(range(10))) <= 1


def test_clause_grammar_tells_insults_from_denied_and_reported_ones():
    t = toxicity
    assert t.match_clause([t.TARGET, t.WORD, t.INSULT]) == [(2, t.AIMED)]
    assert t.match_clause([t.TARGET, t.NEGATION, t.WORD, t.INSULT]) == [(3, t.NEGATED)]
    assert t.match_clause([t.REPORT, t.WORD, t.TARGET, t.INSULT]) == [(3, t.REPORTED)]
    assert t.match_clause([t.NEGATION, t.WORD, t.WORD, t.WORD, t.INSULT]) == [(4, t.PLAIN)]
    assert t.match_clause([t.THREAT, t.TARGET]) == [(0, t.THREATENED)]


def test_toxicity_on_held_out_rows(spark):
    """Made-up words stand for insults here."""
    rng = np.random.default_rng(4)
    words, bad = [f"w{chr(97 + i % 26)}{i}" for i in range(200)], ["grunkel", "grunkish", "zorp"]
    rows = [(i, " ".join([*rng.choice(words, 60), *(rng.choice(bad, 3) if i % 6 == 0 else [])]), int(i % 6 == 0)) for i in range(600)]
    docs = spark.createDataFrame([*rows, (900, None, 0), (901, "", 0)], "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(docs.drop("toxic"), docs.where("doc_id % 5 > 0").select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(docs, model).join(docs, "doc_id").where("doc_id % 5 = 0 or doc_id >= 900").collect()
    assert np.mean([r.predicted == r.toxic for r in scored]) > 0.97 and all(0 <= r.score <= 1 for r in scored)


def test_odd_rows_and_empty_tables(spark, odd_docs):
    """NULL and repeated ids, repeated rows and no rows at all give whole results."""
    pages = spark.createDataFrame([], "page_id long, url string")
    benchmark = spark.createDataFrame([(1, "some words of an item")], "item_id long, text string")
    labels = spark.createDataFrame([(4, 1), (None, None)], "doc_id long, toxic int")
    for docs in (odd_docs, odd_docs.limit(0)):
        many = docs.count()
        for result in (near_duplicates.near_duplicate_groups(docs), suffix_dedup.remove_repeated_strings(docs), repeated_passages.remove_repeated_passages(docs),
                       repetition.measure_repetition(docs), personal_data.find_personal_data(docs), sharding.shard_documents(docs),
                       packing.pack_documents(docs, queries.default_tokenizer()), toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels))):
            assert result.count() == many
        assert decontamination.find_benchmark_leaks(docs, benchmark).count() == 0
    assert url_filter.judge_urls(pages).count() == 0


def test_urls_are_judged_after_rows_were_counted_on_the_way(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    pages = spark.createDataFrame([(1, "https://www.example.com/en/a")], "page_id long, url string")
    assert seen.get["n"] == 3 and [r.verdict for r in url_filter.judge_urls(pages).collect()] == ["allow"]


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, tmp_path):
    import corpus_pipeline

    rng = np.random.default_rng(6)
    words = [f"term{i}" for i in range(500)]
    clean = [" ".join(rng.choice(words, 80)) for _ in range(6)]
    item = " ".join(rng.choice(words, 25))
    texts = [*clean, clean[0], clean[1] + " more", clean[2][:200] + " " + item, "too short", "again and again " * 30, None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(range(6))
    filled = sorted((r.sequence_id, r.offset, r.ids) for r in packed.collect())
    tokenizer = tokens.WordTokenizer(queries.default_tokenizer())
    assert sorted(ids for _, _, ids in filled) == sorted([*ids.tolist(), 0] for ids in tokenizer.encode(pa.array(clean)))
    assert all(b[1] == (a[1] + len(a[2]) if a[0] == b[0] else 0) for a, b in zip(filled, filled[1:]))
