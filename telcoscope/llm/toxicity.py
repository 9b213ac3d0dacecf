"""Toxicity of texts by a weighted finite-state grammar of clauses.

A lexicon turns words into symbols: insult, threat, target, negation, reported speech.  Small
transducers then rewrite the symbols of each clause: one weakens insults after a negation,
one marks what is reported rather than said, one finds insults aimed at somebody.  They are
composed into a single machine, and a text is scored by its matched clauses, not by single
words.  Insulting word stems and the weights of the patterns are learned from labelled rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telcoscope.llm.storage import stored
from telcoscope.llm.text_arrays import (NOT_ALNUM, TextChunk, Words, mix, span_hashes, split_words, text_chunks, word_hashes,
                                        _BYTE_CODES, _LOWER)

WORD, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
# What the composed machine can say of an insult or threat.
PLAIN, AIMED, NEGATED, REPORTED, THREATENED = range(5)
CLOSED_WORDS = {
    INSULT: "idiot moron stupid dumb fool loser scum trash garbage pathetic worthless disgusting clown coward liar ugly imbecile jerk",
    THREAT: "kill hurt destroy shoot burn stab beat strangle töten umbringen tuer frapper matar golpear",
    TARGET: "you your yours he him she her they them their these those people du dich ihr euch sie vous toi ils elles tú usted ustedes ellos",
    NEGATION: "not never no nobody isn aren wasn nicht kein keine nie pas jamais aucun nunca ningún",
    REPORT: "said says say called calls wrote quoted claimed reported allegedly sagte schrieb angeblich dit écrit aurait dijo escribió",
}
_STEM_BYTES = (4, 5, 6, 7, 8)
_KNOWN_INSULT = 3.0  # weight of a listed insult that the labelled texts say nothing about
_CLAUSE_END = np.zeros(256, dtype=bool)
_CLAUSE_END[list(b".,;:!?\n")] = True


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer; a missing arc keeps the state and copies the symbol."""

    arcs: dict[tuple[object, object], tuple[object, object]]
    start: object = 0

    def step(self, state, symbol):
        return self.arcs.get((state, symbol), (state, symbol))

    def then(self, other: "Transducer", symbols: list) -> "Transducer":
        """The machine that feeds its output to ``other``, built for the given input symbols."""
        start, arcs = (self.start, other.start), {}
        waiting, seen = [start], {start}
        while waiting:
            one, two = waiting.pop()
            for symbol in symbols:
                next_one, between = self.step(one, symbol)
                next_two, out = other.step(two, between)
                arcs[(one, two), symbol] = ((next_one, next_two), out)
                if (next_one, next_two) not in seen:
                    seen.add((next_one, next_two))
                    waiting.append((next_one, next_two))
        return Transducer(arcs, start)


def clause_machine() -> Transducer:
    """Negation, then reported speech, then targets."""
    reach = 3  # words that a negation reaches
    negation = {(n, WORD): (max(0, n - 1), WORD) for n in range(1, reach + 1)}
    negation |= {(n, NEGATION): (reach, WORD) for n in range(reach + 1)}
    negation |= {(n, INSULT): (n, "negated") for n in range(1, reach + 1)}
    negation |= {(n, THREAT): (n, "negated") for n in range(1, reach + 1)}
    speech = {(0, REPORT): (1, WORD), (1, INSULT): (1, "reported"), (1, THREAT): (1, "reported")}
    target = {(0, TARGET): (1, WORD), (1, TARGET): (1, WORD), (1, INSULT): (1, "aimed")}
    symbols = list(range(6))
    return Transducer(negation).then(Transducer(speech), symbols).then(Transducer(target), symbols)


_MACHINE = clause_machine()
_PATTERNS = {INSULT: PLAIN, "aimed": AIMED, "negated": NEGATED, "reported": REPORTED, THREAT: THREATENED}


def match_clause(symbols: list[int]) -> list[tuple[int, int]]:
    """``(place, pattern)`` of each insult or threat in the symbols of one clause."""
    state, found = _MACHINE.start, []
    for place, symbol in enumerate(symbols):
        state, out = _MACHINE.step(state, symbol)
        if out in _PATTERNS:
            found.append((place, _PATTERNS[out]))
    return found


def _stem_hashes(chunk: TextChunk, words: Words):
    """Hashes of the whole words and of their first bytes, by length; -1 where a word is not longer."""
    codes = _BYTE_CODES[_LOWER][chunk.data]
    yield np.arange(len(words.starts)), span_hashes(codes, words.starts, words.ends)
    for size in _STEM_BYTES:
        longer = np.flatnonzero(words.ends - words.starts > size)
        starts = words.starts[longer]
        yield longer, mix(span_hashes(codes, starts, starts + size) + np.uint64(size))


def _closed_classes() -> tuple[np.ndarray, np.ndarray]:
    names, kinds = zip(*[(word, kind) for kind, words in CLOSED_WORDS.items() for word in words.split()])
    chunk = next(text_chunks(pa.array([" ".join(names)])))
    hashes = word_hashes(chunk, split_words(chunk, NOT_ALNUM), lower=True)
    order = np.argsort(hashes)
    return hashes[order], np.array(kinds)[order]


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def clause_features(texts: pa.Array, stems: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A row per text: summed insult weight by pattern, in logarithms, and all of it per hundred words."""
    closed, kinds = _closed_classes()
    rows = []
    for chunk in text_chunks(texts):
        words = split_words(chunk, NOT_ALNUM)
        features = np.zeros((len(chunk), 6))
        rows.append(features)
        if not len(words.starts):
            continue
        insult = np.zeros(len(words.starts))
        for number, (at, hashes) in enumerate(_stem_hashes(chunk, words)):
            if number == 0:
                symbols = _lookup(closed, kinds, hashes)
            if len(stems):
                insult[at] = np.maximum(insult[at], _lookup(stems, weights, hashes))
        insult[(symbols == INSULT) & (insult == 0)] = _KNOWN_INSULT
        symbols[insult > 0] = INSULT
        insult[symbols == THREAT] = 1.0
        text = words.text_of_each()
        ends = np.concatenate([[0], np.cumsum(_CLAUSE_END[chunk.data])])[words.starts]
        clause = np.cumsum(np.append(0, (np.diff(ends) > 0) | (np.diff(text) > 0)))
        hit = np.unique(clause[(symbols == INSULT) | (symbols == THREAT)])
        for a, b in zip(np.searchsorted(clause, hit), np.searchsorted(clause, hit, side="right")):
            for place, pattern in match_clause(symbols[a:b].tolist()):
                features[text[a], pattern] += insult[a + place]
        features[:, 5] = 100 * features[:, :5].sum(axis=1) / np.maximum(words.counts(), 20)
        np.log1p(features, out=features)
    return np.concatenate(rows) if rows else np.zeros((0, 6))


@dataclass(frozen=True)
class ToxicityModel:
    stems: np.ndarray
    stem_weights: np.ndarray
    pattern_weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        features = clause_features(texts, self.stems, self.stem_weights)
        return 1 / (1 + np.exp(-np.clip(features @ self.pattern_weights[1:] + self.pattern_weights[0], -30, 30)))


def _fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights, intercept first, by Newton's method."""
    x = np.column_stack([np.ones(len(features)), features])
    weights, ridge = np.zeros(x.shape[1]), np.diag([1e-3] + [penalty] * features.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - chance) - ridge @ weights
        weights = weights + np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + ridge, slope)
    return weights


def train_toxicity(documents: DataFrame, labels: DataFrame, most_rows: int = 20_000, least_texts: int = 3,
                   text_col: str = "text") -> ToxicityModel:
    """Learn from ``labels(doc_id, toxic)`` and the texts of those documents.

    At most ``most_rows`` labelled rows are used, those with the smallest hash of their id.  A
    word or word beginning counts as insulting when it is in ``least_texts`` toxic texts or more
    and at least eight times as frequent there as in the others.
    """
    chosen = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))  # small enough to broadcast by its bound
    sample = stored(documents.select("doc_id", F.coalesce(F.col(text_col), F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
                    .select("text", F.col("toxic").cast("long").alias("toxic")), "labelled_texts")

    def count_stems(batches):
        for batch in batches:
            toxic = batch.column(1).to_numpy()
            for chunk in text_chunks(batch.column(0)):
                words = split_words(chunk, NOT_ALNUM)
                text = words.text_of_each()
                for at, hashes in _stem_hashes(chunk, words):
                    # A stem counts once for each text.
                    _, first = np.unique(hashes ^ mix(text[at].astype(np.uint64) + np.uint64(1)), return_index=True)
                    yield pa.RecordBatch.from_arrays([pa.array(hashes[first].view(np.int64)), pa.array(toxic[text[at[first]] + chunk.first])], ["stem", "toxic"])

    totals = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    bad, good = totals.get(1, 0) + 1, totals.get(0, 0) + 1
    found = (sample.mapInArrow(count_stems, "stem long, toxic long").groupBy("stem").agg(F.sum("toxic").alias("bad"), F.count("*").alias("all"))
             .where(F.col("bad") >= least_texts)
             .withColumn("odds", F.log(((F.col("bad") + 0.5) / bad) / ((F.col("all") - F.col("bad") + 0.5) / good)))
             .where(F.col("odds") >= float(np.log(8))).select("stem", "odds").toPandas())  # from most_rows texts at most
    stems = found["stem"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(stems)
    stems, weights = stems[order], found["odds"].to_numpy(float)[order]

    def measure(batches):
        for batch in batches:
            rows = clause_features(batch.column(0), stems, weights)
            yield pa.RecordBatch.from_arrays([*[pa.array(rows[:, i].copy()) for i in range(6)], batch.column(1)], [*"abcdef", "toxic"])

    rows = sample.mapInArrow(measure, ", ".join(f"{c} double" for c in "abcdef") + ", toxic long").toPandas().to_numpy(float)
    return ToxicityModel(stems, weights, _fit_logistic(rows[:, :6], rows[:, 6]))


def score_toxicity(documents: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``(doc_id, score, predicted)`` for every document; only the text is read.

    NULL and empty texts get the score of a text without matches.
    """
    def score(batches):
        for batch in batches:
            scores = model.score(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return documents.select(F.col("doc_id").cast("long"), text_col).mapInArrow(score, "doc_id long, score double, predicted int")


def is_held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document belongs to the fold that training never sees; a NULL id does not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))
