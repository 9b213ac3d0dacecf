"""Token ids of whole texts, for corpora in which the same words come again and again."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from telcoscope.llm.text_arrays import CHUNK_BYTES, TextChunk, Words, spread, split_words, text_chunks, word_hashes

_CACHED_UNITS = 1_000_000
_SPACE, _LETTER, _DIGIT, _MARK = 0, 1, 2, 3
_CLASS = np.full(256, _MARK, dtype=np.uint8)
_CLASS[[32, 9, 10, 11, 12, 13]] = _SPACE
_CLASS[48:58] = _DIGIT
_CLASS[65:91] = _CLASS[97:123] = _LETTER


class WordTokenizer:
    """Token ids of whole texts, fastest for a tokenizer that ignores white space and case.

    Such a tokenizer treats runs of letters, single digits and runs of other marks on their
    own, so each of these units is tokenized once and its ids are reused.  ASCII and the
    accented letters of Latin-1 are cut into units here; a word with any other character, an
    apostrophe or a special token goes through the whole tokenizer.  The cache starts anew
    when it is full.  A tokenizer to which case or white space matters gets every text whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.rules = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.unit_rules = None, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        probe = self._ids(["Ab  C12\n(d)", "ab c 1 2 ( d )"])
        self.by_units = probe[0] == probe[1]
        self._clear()

    def _clear(self) -> None:
        self.keys, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.ids, self.used = np.zeros(4096, np.uint32), 0

    def _ids(self, texts: list[str], units: bool = False) -> list[list[int]]:
        self.tokenizer.normalizer, self.tokenizer.pre_tokenizer = self.unit_rules if units else self.rules
        return [got.ids for got in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, keys: np.ndarray, ids: list[list[int]]) -> None:
        sizes = np.fromiter(map(len, ids), np.int32, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum()))
        while self.used + len(flat) > len(self.ids):
            self.ids = np.resize(self.ids, 2 * len(self.ids))
        self.ids[self.used: self.used + len(flat)] = flat
        order = np.argsort(keys)
        at = np.searchsorted(self.keys, keys[order])
        starts = (self.used + np.cumsum(sizes) - sizes).astype(np.int32)
        self.keys, self.starts, self.sizes = (np.insert(old, at, new[order]) for old, new in
                                              ((self.keys, keys), (self.starts, starts), (self.sizes, sizes)))
        self.used += len(flat)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the ids of each text, as ``encode`` of the tokenizer gives them without special tokens."""
        if not self.by_units:
            for text in texts:
                yield np.array(self._ids([text.as_py() or ""])[0], dtype=np.uint32)
            return
        for chunk in text_chunks(texts):
            if len(chunk) == 1 and len(chunk.data) > CHUNK_BYTES:
                yield np.concatenate([ids for part in _cut_long(chunk) for ids in self._encode_chunk(part)])
            else:
                yield from self._encode_chunk(chunk)

    def _encode_chunk(self, chunk: TextChunk) -> Iterator[np.ndarray]:
        if len(self.keys) > _CACHED_UNITS:
            self._clear()
        data, units, whole = _cut_units(chunk)
        keys, first, place = np.unique(word_hashes(TextChunk(0, data, chunk.bounds), units), return_index=True, return_inverse=True)
        entry = np.searchsorted(self.keys, keys)
        known = entry < len(self.keys)
        known[known] = self.keys[entry[known]] == keys[known]
        if not known.all():
            raw = data.tobytes()
            for as_units in (True, False):
                own = np.flatnonzero(~known & (whole[first] != as_units))
                if len(own):
                    at = first[own]
                    self._learn(keys[own], self._ids([raw[a:b].decode() for a, b in zip(units.starts[at], units.ends[at])], as_units))
            entry = np.searchsorted(self.keys, keys)
        entry = entry[place]
        sizes = self.sizes[entry].astype(np.int64)
        ids = self.ids[spread(self.starts[entry].astype(np.int64), sizes)]
        borders = np.concatenate([[0], np.cumsum(sizes)])[units.bounds]
        for a, b in zip(borders[:-1], borders[1:]):
            yield ids[a:b]


@lru_cache(maxsize=1)
def task_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer for a Spark task: one for all tasks of a worker process, with the units it knows by then.

    Tasks already use all cores, so it starts no threads of its own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path)


def _cut_long(chunk: TextChunk) -> Iterator[TextChunk]:
    """One long text in parts of about the usual size, cut at white space; no word is cut."""
    spaces, start = np.flatnonzero(_CLASS[chunk.data] == _SPACE), 0
    while start < len(chunk.data):
        at = np.searchsorted(spaces, start + CHUNK_BYTES)
        stop = int(spaces[at]) if at < len(spaces) else len(chunk.data)
        yield TextChunk(0, chunk.data[start:stop], np.array([0, stop - start]))
        start = stop


def _cut_units(chunk: TextChunk) -> tuple[np.ndarray, Words, np.ndarray]:
    """The units of a chunk in lower case, and which of them are whole words for the full tokenizer."""
    data, words = chunk.data, split_words(chunk)
    lead = np.append(data == 0xC3, False)[:-1]
    accent = np.append(False, lead[:-1]) & (data != 0x97) & (data != 0xB7) if len(data) else lead
    kind = _CLASS[data]
    kind[accent] = _LETTER
    kind[:-1][accent[1:]] = _LETTER
    odd = (data >= 0x80) & (kind != _LETTER) | (data == ord("'"))
    odd[:-1] |= (data[:-1] == ord("<")) & (data[1:] == ord("|"))
    odds = np.concatenate([[0], np.cumsum(odd)])
    whole_word = odds[words.ends] > odds[words.starts]
    in_whole = np.zeros(len(data) + 1, dtype=np.int8)
    in_whole[words.starts[whole_word]] += 1
    in_whole[words.ends[whole_word]] -= 1
    in_whole = np.cumsum(in_whole[:-1]) > 0
    upper = ((data >= 65) & (data <= 90) | accent & (data >= 0x80) & (data <= 0x9E)) & ~in_whole
    data = data + upper.astype(np.uint8) * np.uint8(32)
    begins = (kind != _SPACE) & ~in_whole
    begins[1:] &= (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)
    begins[words.starts] = True
    starts = np.flatnonzero(begins)
    word = np.searchsorted(words.starts, starts, side="right") - 1
    ends = np.minimum(np.append(starts[1:], len(data)), words.ends[word]) if len(starts) else starts
    return data, Words(starts, ends, np.searchsorted(starts, chunk.bounds)), whole_word[word]
