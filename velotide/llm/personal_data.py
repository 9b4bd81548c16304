"""Find e-mail addresses, IP addresses, payment cards and phone numbers in texts.

Fixed patterns find what is written by the book. They miss what runs together with its
surroundings: a phone number before a card number reads as one long number. A semi-Markov
conditional random field finds those. It scores whole candidate spans by what they look like as a
whole (digits, groups, check digit, neighbours), and dynamic programming picks the best division
of a stretch of text into entities, of bounded length, and other tokens, so that boundaries and
kinds are chosen together. It learns from the spans that the patterns find, and from the same
spans in looser spellings.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Bounds of the training sample: documents looked at, and stretches of text learned from.
TRAINING_DOCUMENTS = 20_000
TRAINING_STRETCHES = 4_000
#: Tokens of the longest entity that the model looks for.
ENTITY_TOKENS = 16
#: Characters looked at on both sides of a digit or an ``@``.
_REACH = 40
_STEPS, _RATE, _SHRINK = 120, 0.5, 0.01

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive repeats match the same spans and take no second look at long runs.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"[0-9]+|[A-Za-z]+|.", re.DOTALL)
_SEED = re.compile("[0-9@]+")
_DIGITS = re.compile("[0-9]+")

Span = tuple[int, int, int]


def _passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Start, end and kind of all spans that the fixed patterns find, in order."""
    found, done = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        rest = _DOMAIN.match(text, at) if start < at else None
        if rest:
            done = rest.end()
            found.append((start, done, 0))
        at = text.find("@", max(at + 1, done))
    found += [(*m.span(), 1) for m in _IP.finditer(text)
              if all(len(p) < 4 and int(p or "0") < 256
                     for p in (g.lstrip("0") for g in m.groups()))]
    for kind, pattern, least, most in ((2, _CARD, 12, 19), (3, _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = "".join(_DIGITS.findall(m.group()))
            if least <= len(digits) <= most and (kind == 3 or _passes_luhn(digits)):
                found.append((*m.span(), kind))
    return sorted(found, key=lambda s: (s[0], s[2]))


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """The parts of a text that lie near a digit or an ``@``; only these can hold entities."""
    start = end = -1
    for seed in _SEED.finditer(text):
        if end < 0 or seed.start() - _REACH > end:
            if end >= 0:
                yield start, min(end, len(text))
            start = max(seed.start() - _REACH, 0)
        end = seed.end() + _REACH
    if end >= 0:
        yield start, min(end, len(text))


def _side(text: str, at: int) -> str:
    """The kind of character at a place outside a span."""
    if not 0 <= at < len(text):
        return "edge"
    c = text[at]
    return "word" if c.isalnum() else "blank" if c.isspace() else "+" if c in "+@" else "mark"


def span_features(text: str, start: int, end: int) -> list[str]:
    """What a candidate span looks like as a whole."""
    span = text[start:end]
    groups = _DIGITS.findall(span)
    digits = "".join(groups)
    mail = "@" in span
    form = re.sub("[A-Za-z]+", "a", _DIGITS.sub(lambda m: "9" if mail else f"{len(m.group())}", span))
    out = ["any", f"form {form}" if not mail else f"sides {form.count('@')} {' ' in form}",
           f"left {mail} {_side(text, start - 1)}", f"right {mail} {_side(text, end)}"]
    if mail:
        name, _, host = span.partition("@")
        out += [f"dots {min(host.count('.'), 3)}", f"name {bool(name.strip(' ([')[-1:].isalnum())}",
                f"top {bool(re.search('[.][A-Za-z]{2,}$', host))}"]
    else:
        out += [f"digits {len(digits)}", f"groups {min(len(groups), 6)}", f"first {span[0] in '+('}",
                f"marks {''.join(sorted(set(re.sub('[0-9]', '', span))))}"]
        if 12 <= len(digits) <= 19:
            out.append(f"check digit {_passes_luhn(digits)} {len(groups) == 1}")
        if len(groups) == 4:
            out.append(f"octets {all(len(g) < 4 and int(g) < 256 for g in groups)}")
    return out


def candidates(text: str, start: int, end: int
               ) -> tuple[list[int], list[tuple[int, int]]]:
    """Borders of the tokens of a stretch, and its candidate spans as token numbers.

    A candidate does not cut a word or number, and is either a number of enough digits, possibly in
    groups, or text around one ``@``.
    """
    tokens = [m.group() for m in _TOKEN.finditer(text, start, end)]
    borders = [start]
    for token in tokens:
        borders.append(borders[-1] + len(token))
    inner = lambda i: 0 < borders[i] < len(text) and text[borders[i] - 1].isalnum() \
        and text[borders[i]].isalnum()
    cut = [inner(i) for i in range(len(borders))]
    found = []
    for i, first in enumerate(tokens):
        if cut[i] or not (first[0].isalnum() or first in "+("):
            continue
        digits = dots = ats = letters = 0
        for j in range(i, min(i + ENTITY_TOKENS, len(tokens))):
            token = tokens[j]
            if token[0] in "0123456789":
                digits += len(token)
            elif token.isalpha():
                letters += 1
            elif token == ".":
                dots += 1
            elif token == "@":
                ats += 1
            elif token not in " -+()[]_%":
                break
            if ats > 1 or not ats and letters and first in "+(":
                break
            if cut[j + 1] or not token[0].isalnum():
                continue
            if ats and dots or not (ats or letters) and (7 <= digits < 20 or dots == 3 and digits > 3):
                found.append((i, j + 1))
    return borders, found


def _loosened(span: str, kind: int, rng: random.Random) -> str:
    """The same data as people also write it."""
    if kind == 0:
        return span.replace("@", rng.choice((" @ ", "(@)", "@ ")))
    if kind == 2:
        digits, mark = "".join(_DIGITS.findall(span)), rng.choice((".", " ", "-"))
        return mark.join(digits[i:i + 4] for i in range(0, len(digits), 4))
    if kind == 3:
        return rng.choice((".", "-")).join(_DIGITS.findall(span)[-3:])
    return span


@dataclass
class SpanModel:
    """Weights of span features, one for each kind."""

    weights: dict[str, tuple[float, ...]]

    def find(self, text: str, start: int, end: int) -> list[Span]:
        """The best division of a stretch into entities and other tokens."""
        borders, spans = candidates(text, start, end)
        if not spans:
            return []
        ending: dict[int, list[tuple[int, float, int]]] = {}
        for i, j in spans:
            known = [self.weights[f] for f in span_features(text, borders[i], borders[j])
                     if f in self.weights]
            scores = [sum(w) for w in zip(*known)]
            kind = max(range(len(scores)), key=scores.__getitem__)
            if scores[kind] > 0:
                ending.setdefault(j, []).append((i, scores[kind], kind))
        best, choice = [0.0] * len(borders), [None] * len(borders)
        for j in range(1, len(borders)):
            best[j] = best[j - 1]
            for i, score, kind in ending.get(j, ()):
                if best[i] + score > best[j]:
                    best[j], choice[j] = best[i] + score, (i, kind)
        found, j = [], len(borders) - 1
        while j > 0:
            if choice[j]:
                i, kind = choice[j]
                found.append((borders[i], borders[j], kind))
                j = i
            else:
                j -= 1
        return found[::-1]


def train(samples: list[tuple[str, int, int]], seed: int = 0) -> SpanModel:
    """Fit the field to the pattern spans of some stretches ``(text, start, end)``.

    Maximises the likelihood of the whole divisions: forward and backward sums over all divisions
    of each stretch give the expected features, for all stretches at once.
    """
    rng, examples = random.Random(seed), []
    for text, start, end in samples:
        truth = [s for s in pattern_spans(text) if start <= s[0] and s[1] <= end]
        examples.append((text, start, end, truth))
        if truth:
            a, b, kind = rng.choice(truth)
            new = _loosened(text[a:b], kind, rng)
            shift = len(new) - (b - a)
            moved = [s if s[1] <= a else (s[0] + shift, s[1] + shift, s[2])
                     for s in truth if s[1] <= a or s[0] >= b]
            examples.append((text[:a] + new + text[b:], start, end + shift,
                             [*moved, (a, a + len(new), kind)]))
    names: dict[str, int] = {}
    owner, first, last, right, flat, sizes = [], [], [], [], [], []
    for n, (text, start, end, truth) in enumerate(examples):
        borders, spans = candidates(text, start, end)
        kinds = {(a, b): kind for a, b, kind in truth}
        for i, j in spans:
            features = span_features(text, borders[i], borders[j])
            owner.append(n)
            first.append(i)
            last.append(j)
            right.append(kinds.get((borders[i], borders[j]), -1))
            flat += [names.setdefault(f, len(names)) for f in features]
            sizes.append(len(features))
    if not owner or max(right) < 0:
        return SpanModel({})
    owner, first, last, right, flat = map(np.array, (owner, first, last, right, flat))
    begin = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    width, rows = int(last.max()) + 1, np.repeat(np.arange(len(owner)), sizes)
    truth = np.eye(len(KINDS))[right] * (right >= 0)[:, None]
    by_last = [np.flatnonzero(last == t) for t in range(width)]
    by_first = [np.flatnonzero(first == t) for t in range(width)]
    weights = np.zeros((len(names), len(KINDS)))
    square = np.full_like(weights, 1e-6)
    for _ in range(_STEPS):
        score = np.add.reduceat(weights[flat], begin)
        any_kind = np.logaddexp.reduce(score, axis=1)
        ahead, back = np.zeros((2, len(examples), width))
        for t in range(1, width):
            ahead[:, t] = ahead[:, t - 1]
            some = by_last[t]
            np.logaddexp.at(ahead[:, t], owner[some], ahead[owner[some], first[some]] + any_kind[some])
        for t in range(width - 2, -1, -1):
            back[:, t] = back[:, t + 1]
            some = by_first[t]
            np.logaddexp.at(back[:, t], owner[some], back[owner[some], last[some]] + any_kind[some])
        outside = ahead[owner, first] + back[owner, last] - ahead[owner, -1]
        missing = truth - np.exp(score + outside[:, None])
        slope = -_SHRINK * weights
        np.add.at(slope, flat, missing[rows])
        square += slope * slope
        weights += _RATE * slope / np.sqrt(square)
    return SpanModel({f: tuple(weights[i].tolist()) for f, i in names.items()})


def _samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for text in batch.column(0):
            text = text.as_py() or ""
            for start, end in stretches(text):
                if end - start <= 10 * _REACH:
                    low = max(start - 1, 0)
                    found.append({"text": text[low:end + 1], "start": start - low, "end": end - low})
        yield pa.RecordBatch.from_pylist(found, pa.schema(
            [("text", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def fit(documents: DataFrame, training_documents: int = TRAINING_DOCUMENTS,
        training_stretches: int = TRAINING_STRETCHES) -> SpanModel:
    """Learn from a hashed sample of about ``training_documents`` texts.

    At most ``training_stretches`` stretches of them come to the driver. Without any pattern span
    in the sample the model finds nothing.
    """
    share = min(1.0, training_documents / max(documents.count(), 1))
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20))
    rows = (documents.where(picked).select("text")
            .mapInArrow(_samples, "text string, start int, end int").distinct()
            .orderBy(F.xxhash64("text"), "text", "start").limit(training_stretches).collect())
    return train([tuple(r) for r in rows])


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans)


def personal_data_column(model: SpanModel, text: str = "text") -> Column:
    """A struct of ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_sha256`` and ``spans``.

    ``spans`` lists ``kind:start:end`` in code points, by start: all pattern spans, and those of the
    model that touch none of them. The counts and the digest cover the pattern spans alone. Null
    counts as an empty text.
    """
    empty = hashlib.sha256(b"").hexdigest()

    def find(texts: pa.Array) -> pa.Array:
        counts = np.zeros((len(KINDS), len(texts)), np.int64)
        digests, written = [empty] * len(texts), [""] * len(texts)
        for row in np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, "[0-9@]"), False)):
            value = texts[int(row)].as_py()
            base = pattern_spans(value)
            more = [s for a, b in stretches(value) for s in model.find(value, a, b)]
            spans = base + _apart(more, base)
            for _, _, kind in base:
                counts[kind, row] += 1
            digests[row] = hashlib.sha256(_written(base).encode()).hexdigest()
            written[row] = _written(sorted(spans, key=lambda s: (s[0], s[2])))
        return pa.StructArray.from_arrays(
            [*map(pa.array, counts), pa.array(digests), pa.array(written)],
            names=[*(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    find.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(find, ", ".join(f"n_{k} long" for k in KINDS)
                       + ", base_sha256 string, spans string")(text)


def _apart(spans: list[Span], others: list[Span]) -> list[Span]:
    """The spans that overlap none of the others; both are in order of their starts."""
    out, at, reach = [], 0, 0
    for span in spans:
        while at < len(others) and others[at][0] < span[1]:
            reach = max(reach, others[at][1])
            at += 1
        if reach <= span[0]:
            out.append(span)
    return out


def find_personal_data(documents: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Personal data in every document, by a model learned from the table unless one is given.

    Returns ``doc_id`` and the fields of ``personal_data_column``, one row for each row given.
    Repeated rows and other columns make no difference; an empty table gives no rows.
    """
    model = model or fit(documents)
    return documents.select("doc_id", personal_data_column(model).alias("found")).select(
        "doc_id", "found.*")
