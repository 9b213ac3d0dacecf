"""Personal data in texts: strict patterns, and a semi-Markov CRF for what they miss.

The patterns find e-mail addresses, IPv4 addresses, card numbers with a valid check digit
and international phone numbers.  The semi-Markov conditional random field scores whole
candidate spans of up to ``MOST_WORDS`` words by features of the span as a unit - how many
digits it has, its shape, the words before it - and a dynamic program picks the best
segmentation, boundaries and types together.  It adds card numbers that stand side by side or were
mistyped after a word such as "card", phone numbers without a country code and credentials.  Every word of a candidate holds a digit
or an at sign, so addresses spelled out with "at" and "dot" and numbers whose separators stand
alone between spaces are not found.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcoscope.llm.text_arrays import text_chunks

KINDS = ("email", "ip", "card", "phone", "secret")
BASE_KINDS = KINDS[:4]
MOST_WORDS = 5

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_QUAD = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")

Span = tuple[str, int, int]


def has_valid_check_digit(digits: str) -> bool:
    """The Luhn test of card numbers."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` of the strict patterns, by kind and start; each kind's spans never overlap.

    A match that fails its test of range, length or check digit is dropped as a whole.
    Every pattern runs in linear time, also on very long words.
    """
    spans: list[Span] = []
    if "@" in text:
        free = 0
        for match in _DOMAIN.finditer(text):
            start = match.start()
            while start > free and text[start - 1] in _MAILBOX:
                start -= 1
            if start < match.start():
                spans.append(("email", start, match.end()))
                free = match.end()
    for match in _QUAD.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match.groups()):
            spans.append(("ip", match.start(), match.end()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 16:
            digits = _NOT_DIGITS.sub("", match[0])
            if 16 <= len(digits) <= 19 and has_valid_check_digit(digits):
                spans.append(("card", match.start(), match.end()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 8 <= len(_NOT_DIGITS.sub("", match[0])) <= 15:
                spans.append(("phone", match.start(), match.end()))
    return spans


# Words of a candidate span all hold a digit or an at sign, so the runs of such words can be
# segmented one by one: everything between them is certain to be plain text.
_RUN_WORD = re.compile(r"(?<![^ \t-\r])[^ \t-\r0-9@]*+[0-9@][^ \t-\r]*+")
_EDGES = "\"'`.,;:!?*%&#$|<>=[]{}"
_CUES = {
    "secret": ("token", "secret", "password", "passwd", "key", "apikey", "api_key", "credential"),
    "phone": ("phone", "tel", "call", "mobile", "fax", "cell"),
    "card": ("card", "visa", "mastercard", "credit", "debit"),
    "email": ("mail", "email", "e-mail", "contact"),
}
_HEX = re.compile(r"(?=[^0-9]*[0-9])(?=[^A-Za-z]*[A-Za-z])[A-Za-z0-9_/+=-]{20,}")
_NAME = re.compile(r"[A-Za-z_-]+[=:][\"']?")  # as in key="value"
_CARD_NUMBER = re.compile(r"(?:[0-9][ -]?){15,18}[0-9]")
# All tests run in linear time, as a word may be of any length.
_SPAN_TESTS = (
    re.compile(r"[^@\s]+@[^@\s]+\.[^@\s.]+"),                 # an address
    re.compile(r"[^@]*@[^@]*"),                               # an at sign anywhere
    re.compile(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"),             # a dotted quad
    _CARD_NUMBER,                                             # 16 to 19 digits
    re.compile(r"(?:[0-9]{4}[ -]){3}[0-9]{4}"),               # in groups of four
    re.compile(r"\+?\(?[0-9][ ().0-9/-]{6,20}[0-9]"),         # digits with phone separators
    re.compile(r"\+.*"),                                      # a country code
    re.compile(r"[^()]*\([0-9]{2,4}\)[^()]*"),                # an area code
    re.compile(r".*[0-9]{3}[ .-][0-9]{4}"),                   # a subscriber number
    re.compile(r"[0-9]{1,7}"),                                # a short number
    re.compile(r"(?:19|20)[0-9]{2}[-/.][0-9]{1,2}[-/.][0-9]{1,2}"),  # a date
    re.compile(r"[^0-9]*[0-9]+[.,][0-9]+[^0-9]*"),            # a decimal number
    _HEX,                                                     # a long code of letters and digits
)
_FEATURES = 2 + len(_SPAN_TESTS) + len(_CUES) + 3


def _trim(text: str, start: int, end: int) -> tuple[int, int]:
    while start < end and text[start] in _EDGES:
        start += 1
    while end > start and text[end - 1] in _EDGES:
        end -= 1
    return start, end


def span_features(span: str, before: str, words: int) -> list[float]:
    """What the field knows of a candidate: tests of the whole span, the check digit of a card number, cue words before it, its length in words."""
    lead = re.findall(r"[a-z_-]+", before.lower())[-2:]
    is_card = _CARD_NUMBER.fullmatch(span) is not None and has_valid_check_digit(_NOT_DIGITS.sub("", span))
    return [1.0, float(is_card), *[float(test.fullmatch(span) is not None) for test in _SPAN_TESTS],
            *[float(any(word in cue for word in lead)) for cue in _CUES.values()], float(words == 1), float(words == 2), float(words > 2)]


def _runs(text: str):
    """Runs of neighbouring words that hold a digit or an at sign, as lists of ``(start, end)``."""
    run: list[tuple[int, int]] = []
    for match in _RUN_WORD.finditer(text):
        if run and text[run[-1][1]: match.start()].strip(" \t\n\r\v\f"):
            yield run
            run = []
        run.append(match.span())
    if run:
        yield run


def _candidates(text: str, run: list[tuple[int, int]], end: int):
    """Spans that end with word ``end`` of a run: ``(words, start, stop, features)``."""
    for words in range(1, min(MOST_WORDS, end + 1) + 1):
        first = run[end - words + 1][0]
        start, stop = _trim(text, first, run[end][1])
        named = _NAME.match(text, start, stop)
        if named:
            first = start = named.end()
        yield words, start, stop, span_features(text[start:stop], text[max(0, first - 40): first], words)


def model_spans(text: str, weights: np.ndarray) -> list[Span]:
    """The most probable segmentation of a text under the field."""
    found: list[Span] = []
    for run in _runs(text):
        best, back = [0.0], []
        for end in range(len(run)):
            choice = (best[end], 1, None)  # the word is plain text
            for words, start, stop, features in _candidates(text, run, end):
                scores = weights @ features
                kind = int(scores.argmax())
                if best[end + 1 - words] + scores[kind] > choice[0]:
                    choice = (best[end + 1 - words] + scores[kind], words, (KINDS[kind], start, stop))
            best.append(choice[0])
            back.append(choice[1:])
        end = len(run)
        while end:
            words, span = back[end - 1]
            if span:
                found.append(span)
            end -= words
    return sorted(found, key=lambda s: s[1])


def training_texts(count: int, seed: int = 11) -> list[tuple[str, list[Span]]]:
    """Made-up labelled texts: words and harmless numbers around values of each kind.

    All values are drawn at random and belong to nobody.
    """
    rng = np.random.default_rng(seed)
    digits = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    pick = lambda *options: options[rng.integers(len(options))]
    code = lambda n: "".join(rng.choice(list("0123456789abcdef"), n))

    def long_number(valid: bool) -> str:
        number = digits(15)
        number += pick(*[d for d in "0123456789" if has_valid_check_digit(number + d) == valid])
        return pick("", " ", "-").join(number[i: i + 4] for i in range(0, 16, 4))

    makers = {
        "email": lambda: pick("", "mail ", "contact: ") + f"«{pick('ana', 'j.doe', 'info')}{digits(2)}@{pick('mail', 'post')}{digits(1)}.example.{pick('com', 'org')}»",
        "ip": lambda: pick("", "host ") + "«" + ".".join(str(rng.integers(1, 255)) for _ in range(4)) + "»",
        "card": lambda: pick(f"«{long_number(True)}»", f"card «{long_number(True)}»", f"visa: «{long_number(True)}»", f"card «{long_number(False)}»"),
        "phone": lambda: pick("", "tel ", "call ") + "«" + pick(f"+1 ({digits(3)}) 555-{digits(4)}", f"({digits(3)}) 555-{digits(4)}", f"+44 {digits(2)} {digits(4)} {digits(4)}", f"{digits(3)}-555-{digits(4)}") + "»",
        "secret": lambda: pick("token = ", "secret: ", "api_key=", "password ") + f'"«{code(rng.integers(24, 48))}»"',
        None: lambda: pick(f"in {rng.integers(1900, 2030)}", f"{digits(2)}.{digits(2)} euro", f"{digits(rng.integers(1, 7))} times", f"2023-0{rng.integers(1, 9)}-1{rng.integers(0, 9)}",
                           f"page {digits(3)} {digits(2)} {digits(4)}", f"chapter{digits(1)}", f"user @home{digits(1)}", f"order {digits(10)}", f"{pick('order', 'batch', 'number', 'serial')} {long_number(False)}", long_number(False), f"{digits(3)}, {digits(3)}, {digits(3)}"),
    }
    texts = []
    for _ in range(count):
        text, spans = "", []
        for kind in rng.choice(np.array([*KINDS, None], dtype=object), rng.integers(2, 5)):
            text += " ".join(pick("the", "and", "reads", "was", "of", "here") for _ in range(rng.integers(0, 4))) + " "
            piece = makers[kind]()
            if kind:
                start = len(text) + piece.index("«")
                piece = piece.replace("«", "").replace("»", "")
                length = len(piece) - (start - len(text)) - piece.endswith('"')
                spans.append((kind, start, start + length))
            text += piece + pick(" ", ", ", ". ", "\n")
        texts.append((text, spans))
    return texts


@lru_cache(maxsize=4)
def train_field(examples: int = 250, passes: int = 80, penalty: float = 0.0005) -> np.ndarray:
    """Weights ``(kind, feature)`` that maximise the likelihood of the labelled segmentations.

    All runs advance together through the forward and backward sums over segmentations.
    """
    runs = []
    for text, spans in training_texts(examples):
        for run in _runs(text):
            runs.append((text, run, {(start, end): KINDS.index(kind) for kind, start, end in spans}))
    size = max(len(run) for _, run, _ in runs)
    x = np.zeros((len(runs), size, MOST_WORDS, _FEATURES))
    real = np.zeros((len(runs), size, MOST_WORDS), dtype=bool)
    truth = np.zeros((len(KINDS), _FEATURES))
    for i, (text, run, gold) in enumerate(runs):
        for end in range(len(run)):
            for words, start, stop, features in _candidates(text, run, end):
                x[i, end, words - 1], real[i, end, words - 1] = features, True
                if (start, stop) in gold:
                    truth[gold[start, stop]] += features
    lengths = np.array([len(run) for _, run, _ in runs])
    weights, speed, scale = np.zeros_like(truth), np.zeros_like(truth), np.zeros_like(truth)
    for step in range(1, passes + 1):
        scores = np.where(real[..., None], x @ weights.T, -np.inf)
        ahead = np.zeros((len(runs), size + 1))
        for end in range(size):
            ways = [ahead[:, end]] + [ahead[:, end - w, None] + scores[:, end, w] for w in range(min(MOST_WORDS, end + 1))]
            ahead[:, end + 1] = np.logaddexp.reduce(np.column_stack(ways), axis=1)
        behind = np.full((len(runs), size + 1), -np.inf)
        behind[np.arange(len(runs)), lengths] = 0
        for start in range(size - 1, -1, -1):
            ways = [behind[:, start + 1]] + [behind[:, start + w + 1, None] + scores[:, start + w, w] for w in range(min(MOST_WORDS, size - start))]
            behind[:, start] = np.logaddexp(behind[:, start], np.logaddexp.reduce(np.column_stack(ways), axis=1))
        total = ahead[np.arange(len(runs)), lengths]
        expected = np.zeros_like(truth)
        for w in range(MOST_WORDS):
            chance = np.exp(ahead[:, : size - w, None] + scores[:, w:, w] + behind[:, w + 1:, None] - total[:, None, None])
            expected += np.einsum("ntk,ntf->kf", chance, x[:, w:, w])
        slope = (truth - expected) / len(runs) - penalty * weights
        speed, scale = 0.9 * speed + 0.1 * slope, 0.99 * scale + 0.01 * slope**2
        weights = weights + 0.2 * speed / (1 - 0.9**step) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
    return weights


def personal_spans(text: str | None, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """The pattern spans of a text, and all spans: those and what the field adds outside them."""
    if not text:
        return [], []
    base = pattern_spans(text)
    taken = sorted((start, end) for _, start, end in base)
    added, at = [], 0
    for span in model_spans(text, weights):
        while at < len(taken) and taken[at][1] <= span[1]:
            at += 1
        if all(end <= span[1] or start >= span[2] for start, end in taken[at: at + 8]):
            added.append(span)
    return base, sorted(base + added, key=lambda s: (KINDS.index(s[0]), s[1]))


_MARKS = np.zeros(256, dtype=bool)
_MARKS[list(b"0123456789@")] = True


def _texts_with_marks(column: pa.Array):
    """Each text, or None where it holds neither a digit nor an at sign and so no span."""
    for chunk in text_chunks(column):
        marks = np.concatenate([[0], np.cumsum(_MARKS[chunk.data], dtype=np.int64)])[chunk.bounds]
        for i in range(len(chunk)):
            yield chunk.data[chunk.bounds[i]: chunk.bounds[i + 1]].tobytes().decode() if marks[i + 1] > marks[i] else None


def find_personal_data(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``(doc_id, base, spans)``: arrays of ``(kind, start, stop)``, in characters, for every document.

    ``base`` has what the patterns find, ``spans`` that and the spans of the field.  NULL and
    empty texts have none; repeated rows are judged one by one.
    """
    weights = train_field()
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())])
    named = lambda spans: [{"kind": k, "start": a, "stop": b} for k, a, b in spans]

    def find(batches):
        for batch in batches:
            both = [personal_spans(text, weights) for text in _texts_with_marks(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([named(b) for b, _ in both], pa.list_(span)),
                                              pa.array([named(s) for _, s in both], pa.list_(span))], ["doc_id", "base", "spans"])

    kind = "array<struct<kind:string,start:long,stop:long>>"
    return documents.select(F.col("doc_id").cast("long"), text_col).mapInArrow(find, f"doc_id long, base {kind}, spans {kind}")


def mask_personal_data(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``documents`` with each span replaced by its kind in angle brackets; overlapping spans become one."""
    weights = train_field()
    place = documents.columns.index(text_col)

    def mask(batches):
        for batch in batches:
            texts = []
            for original, text in zip(batch.column(place), _texts_with_marks(batch.column(place))):
                if text is not None:
                    parts, at = [], 0
                    for kind, start, end in sorted(personal_spans(text, weights)[1], key=lambda s: (s[1], -s[2])):
                        if start >= at:
                            parts += [text[at:start], f"<{kind.upper()}>"]
                        at = max(at, end)
                    texts.append("".join(parts) + text[at:])
                else:
                    texts.append(original.as_py())
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return documents.mapInArrow(mask, documents.schema)
