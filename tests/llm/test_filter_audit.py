"""The filter audit against a simulation that runs the filters one after another. All texts
are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from velotide.llm import filter_audit

DOCUMENT = "doc_id long, text string, lang string, failed string"


def _texts(rng: random.Random) -> list[str | None]:
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(3, 8)))
    out: list[str | None] = [None, "", " \n\t ", "é" * 50, "x " * 20_000]
    for i in range(60):
        words = [word() for _ in range(rng.choice((20, 99, 100, 101, 180)))]
        if i % 3 == 0:
            words = rng.choices(words[:len(words) // 2], k=len(words))
        if i % 4 == 0:
            words = [w.upper() if rng.random() < 0.15 else w for w in words]
        if i % 5 == 0:
            words.append(rng.choice("#$%&*|") + "7")
        out.append(rng.choice((" ", "\x0b", " \r\n")).join(words))
    return out


def _simulate(rows, labels):
    """Every order, one filter at a time over the documents that are left."""
    quality = {i for i, q, _ in labels if q == 1}
    toxic = {i for i, _, t in labels if t == 1}
    fails = []
    for i, text, _, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        low = lambda j: float("-inf") if j is None else j
        fails.append("".join(f for f, bad in zip("ABCDE", (
            len(words) < 100, 100 * len(set(words)) < 80 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            re.search(r"[#$%&*|]", text),
            any((t or "") == text and low(j) < low(i) for j, t, _, _ in rows))) if bad))
    want, removed_by = {}, Counter()
    for part in {r[2] or "" for r in rows}:
        own = [(r[0], f) for r, f in zip(rows, fails) if (r[2] or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [(i, f) for i, f in left if letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                removed_by[part, letter] += len(gone)
                want[part, "".join(order), step] = (
                    len(left), len(gone), sum(letter in f for _, f in own) - len(gone),
                    sum(f == letter for _, f in own), sum(i in quality for i, _ in gone),
                    sum(i in toxic for i, _ in gone))
    return {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def test_every_order_matches_a_simulation(spark):
    rng = random.Random(3)
    texts = _texts(rng)
    rows = [(i, t, rng.choice(("en", "de", "", None)), "extra") for i, t in enumerate(texts)]
    rows += [(100 + i, rng.choice(texts), "en", "extra") for i in range(30)]
    rows += [rows[70], rows[70], (None, texts[9], "de", "extra"), (None, None, None, None)]
    labels = [(i, rng.choice((0, 1, None)), rng.choice((0, 1))) for i in range(0, 130, 2)]
    labels += [labels[3], (None, 1, 1)]
    found = filter_audit.audit_filters(
        spark.createDataFrame(rows, DOCUMENT).repartition(3),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()}
    assert got == _simulate(rows, [x for x in labels if x[0] is not None])
    assert len(got) == 600 * len({r[2] or "" for r in rows})


def test_no_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(spark.createDataFrame([], DOCUMENT), labels).isEmpty()


def test_removed_and_kept_add_up_on_stored_tables(spark, data_dir):
    read = lambda table: spark.read.parquet(f"{data_dir}/sf0.01/{table}.parquet")
    found = filter_audit.audit_filters(read("documents"), read("labels"))
    total = found.groupBy("filter_order").agg({"removed": "sum"}).withColumnRenamed(
        "sum(removed)", "removed").join(
        found.where("step = 5").groupBy("filter_order").agg({"kept": "sum"}), "filter_order")
    assert {r[1] + r[2] for r in total.collect()} == {read("documents").count()}
