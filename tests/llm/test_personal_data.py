"""Pattern spans against plain searches, and the span model on spans that run together. All
personal data is made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from velotide.llm import personal_data

PLAIN = (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
         ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), ("card", r"[0-9]([\x20-]?[0-9])+"),
         ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"))


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, digits[::-1])):
        total += d if i % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


def _plain(text: str) -> str:
    found = []
    for n, (kind, pattern) in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == "email" or kind == "ip" and max(map(int, m.group().split("."))) < 256
                    or kind == "card" and 12 <= len(digits) <= 19 and _luhn(digits)
                    or kind == "phone" and 9 <= len(digits) <= 15):
                found.append((m.start(), n, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(f for _, _, f in sorted(found))


def _card(rng: random.Random) -> str:
    start = "4" + "".join(rng.choices("0123456789", k=14))
    return next(start + d for d in "0123456789" if _luhn(start + d))


def _datum(rng: random.Random, kind: int) -> str:
    n = lambda a, b: rng.randint(a, b)
    return (f"{rng.choice(('ann', 'bo.li', 'x_y'))}{n(1, 99)}@mail{n(0, 9)}.example.com",
            ".".join(str(n(1, 255)) for _ in range(4)), _card(rng),
            f"+{n(1, 49)} ({n(100, 999)}) {n(100, 999)}-{n(1000, 9999)}")[kind]


def _prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdeéñ", k=rng.randint(2, 8))) for _ in range(n))


def test_pattern_spans_match_plain_searches():
    rng = random.Random(4)
    texts = ["", "@", "a@b", "a@b.c", "a@b.c@d.e", "a@b.c.@d.e f@g-h.i", "..@a.b", "1.2.3.4.5.6.7.8",
             "256.1.1.1 0001.2.3.004", "+1 2345678-", "++12 345 678 90", "4111 1111 1111 1111",
             "4111-1111 1111--1111", "é+49 (0)30 1234567.", "5.5555", "٣.1.2.3.4"]
    texts += ["".join(rng.choices("0123456789.@+-( )ab\né", k=rng.randint(1, 80))) for _ in range(20_000)]
    for text in texts:
        assert personal_data._written(personal_data.pattern_spans(text)) == _plain(text), text


@pytest.fixture(scope="module")
def documents(spark):
    rng, rows = random.Random(6), []
    for i in range(400):
        parts = [_prose(rng, 30)]
        for kind in range(4):
            parts += [_datum(rng, kind) if i % 2 else f"v{rng.randint(1, 9)}.{rng.randint(0, 9)}",
                      _prose(rng, 15)]
        rows.append((i, " ".join(parts), "other"))
    rows += [(900, None, "x"), (901, "", "x"), (None, "7 @ 7", None), rows[1], rows[1],
             (902, "1" * 200_000, "x"), (903, "@a" * 50_000, "x"), (904, "1 " * 50_000, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string").repartition(4)


def test_spans_that_run_together_are_found(spark, documents):
    model = personal_data.fit(documents)
    rng, rows, want = random.Random(8), [], {}
    for i in range(200):
        first, second = _datum(rng, 3 if i % 2 else 1), _datum(rng, 2)
        text = f"{_prose(rng, 8)} {first} {second} {_prose(rng, 5)}"
        at = text.index(first)
        middle = at + len(first)
        rows.append((i, text))
        want[i] = {f"{'phone' if i % 2 else 'ip'}:{at}:{middle}",
                   f"card:{middle + 1}:{middle + 1 + len(second)}"}
    found = personal_data.find_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    right = sum(want[r.doc_id] <= set(r.spans.split(",")) for r in found)
    assert right >= 190
    assert all(hashlib.sha256(_plain(dict(rows)[r.doc_id]).encode()).hexdigest() == r.base_sha256
               for r in found)


def test_clean_and_odd_rows(spark, documents):
    found = personal_data.find_personal_data(documents).collect()
    assert len(found) == documents.count()
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    for row in found:
        base = _plain(texts[row.doc_id]) if row.doc_id not in (902, 903) else ""
        assert set(filter(None, base.split(","))) <= set(row.spans.split(","))
        assert row.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [
            base.count(k + ":") for k in personal_data.KINDS]
        if row.doc_id is not None and row.doc_id < 400 and row.doc_id % 2 == 0:
            assert row.spans == ""


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert personal_data.find_personal_data(empty).isEmpty()
    plain = spark.createDataFrame([(1, "room 12 @ noon")], "doc_id long, text string")
    assert personal_data.find_personal_data(plain).first().spans == ""
