"""Each operator against brute force, exact accounting or held-out texts, on small tables
that hold nulls, empty texts, repeated rows and clashing extra columns. All texts are made up
for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from velotide.llm import (decontamination, language_id, mixing, neighbours, passage_dedup,
                          sharding, simhash, suffix_dedup, toxicity, url_filter)

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def _words(rng: random.Random, n: int, letters: str = "abcdefghij") -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Random texts with exact, near and partial copies, and odd rows."""
    rng = random.Random(5)
    rows: list[tuple[int | None, str | None]] = [
        (i, " ".join(_words(rng, rng.randint(20, 400)))) for i in range(40)]
    passage = " ".join(_words(rng, 90))
    for i in range(40, 46):
        rows.append((i, " ".join(_words(rng, 60)) + " " + passage + " " + " ".join(_words(rng, 9))))
    near = rows[3][1].split()
    near[5] = "changed"
    rows += [(50, rows[0][1]), (51, rows[1][1]), (51, rows[1][1]), (52, " ".join(near)),
             (None, rows[2][1]), (None, None), (60, None), (61, ""), (62, " \n "), (63, "é" * 900),
             (64, "ab" * 700), (65, "...")]
    return rows


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en", f"s{n % 4}" if n % 9 else None, 1) for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT).repartition(3)


def test_repeated_strings_match_brute_force(documents, texts):
    size = suffix_dedup.REPEAT_BYTES
    data = [(i, (t or "").encode()) for i, t in texts]
    seen = Counter(d[p:p + size] for _, d in data for p in range(len(d) - size + 1))
    want = Counter()
    for i, d in data:
        gone = np.zeros(len(d), bool)
        for p in range(len(d) - size + 1):
            if seen[d[p:p + size]] > 1:
                gone[p:p + size] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        want[(i, len(d), int(gone.sum()), hashlib.sha256(kept).hexdigest())] += 1
    got = Counter((r.doc_id, r.n_bytes, r.n_removed, r.kept_sha256)
                  for r in suffix_dedup.repeated_strings(documents).collect())
    assert got == want


def test_fingerprints_and_groups_match_brute_force(documents, texts):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        runs = [words[i:i + 3] for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = [(i, fingerprint(t)) for i, t in texts]
    group = list(range(len(rows)))
    for _ in rows:
        for a, (_, x) in enumerate(rows):
            for b, (_, y) in enumerate(rows):
                if (x ^ y).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    smallest = {g: min((i for h, (i, _) in zip(group, rows) if h == g and i is not None),
                       default=None) for g in group}
    want = Counter((i, f"{f:016x}", smallest[g]) for g, (i, f) in zip(group, rows))
    assert Counter(map(tuple, simhash.near_duplicates(documents).collect())) == want
    kept = simhash.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert kept.count() == len(set(group))


def test_thresholds_keep_the_pigeonhole_sum():
    sample = np.random.default_rng(1).integers(0, 1 << 63, 200).astype(np.uint64)
    for total in (1000, 10 ** 10):
        plan = simhash.plan_probes(sample, total)
        covered = 0
        for mask, threshold in plan:
            assert threshold >= 0 and not covered & mask
            covered |= mask
        # Any three flipped bits must leave some partition within its threshold.
        rng = random.Random(2)
        for _ in range(500):
            change = sum(1 << b for b in rng.sample(range(64), 3))
            assert any((change & mask).bit_count() <= t for mask, t in plan)


def test_shared_passages(documents):
    found = {frozenset((r.doc_id, r.other_id)) for r in
             passage_dedup.near_duplicate_passages(documents).collect()}
    together = set().union(*(f for f in found if f <= set(range(40, 46))))
    assert together == set(range(40, 46))
    assert not {frozenset((a, b)) for a in range(4, 40) for b in range(4, 40)} & found


def test_passages_beside_a_common_phrase(spark):
    """Pairs that share more than a phrase of all documents are found, however many have it."""
    rng = random.Random(11)
    phrase = _words(rng, 43)
    rows = []
    for i in range(60):
        more = _words(rng, 12)
        rows += [(i + n, " ".join(_words(rng, 30) + phrase + more + _words(rng, 30))) for n in (0, 1000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {frozenset((r.doc_id, r.other_id))
             for r in passage_dedup.near_duplicate_passages(frame).collect()}
    assert found == {frozenset((i, i + 1000)) for i in range(60)}


def test_all_that_share_a_passage_are_one_class(spark):
    """Different texts around the same passage belong together, also those without a pair."""
    rng = random.Random(13)
    shared = [_words(rng, 60) for _ in range(2)]
    rows = [(i, " ".join(_words(rng, 30) + shared[i % 2] + _words(rng, 30))) for i in range(40)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    classes = {}
    for r in passage_dedup.near_duplicate_passages(frame).collect():
        for i in (r.doc_id, r.other_id):
            classes.setdefault(i, set()).add(r.class_id)
    assert classes == {i: {i % 2} for i in range(40)}


def test_edited_passages(spark):
    """Fifty words with one changed in the middle, a similarity of 0.8, are nearly always found."""
    rng = random.Random(12)
    rows = []
    for i in range(300):
        passage = _words(rng, 50)
        edited = passage[:25] + ["changed"] + passage[26:]
        rows += [(i + n, " ".join(_words(rng, 30) + p + _words(rng, 30)))
                 for n, p in ((0, passage), (1000, edited))]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {frozenset((r.doc_id, r.other_id))
             for r in passage_dedup.near_duplicate_passages(frame).collect()}
    assert found <= {frozenset((i, i + 1000)) for i in range(300)}
    assert len(found) >= 0.95 * 300


def test_languages(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(_words(rng, 60, letters)), lang, "s", 1)
            for i in range(30) for lang, letters in (("xa", "aeioutn"), ("xb", "bcdfgaeu"))]
    profiles = language_id.learn_profiles(spark.createDataFrame(rows, DOCUMENT))
    new = [(0, "xa", " ".join(_words(rng, 30, "aeioutn"))), (1, "xb", " ".join(_words(rng, 30, "bcdfgaeu"))),
           (2, "und", None), (3, "und", "12 !?"), (4, "und", "")]
    frame = spark.createDataFrame(new, "doc_id long, want string, text string")
    for r in frame.select("want", language_id.language_column(profiles).alias("f")).collect():
        assert r.f.lang_pred == r.want and 0 <= r.f.score <= 1
    none = language_id.learn_profiles(frame.withColumn("lang", frame.text).where("false"))
    assert {r[0].lang_pred for r in frame.select(language_id.language_column(none)).collect()} == {"und"}


def test_language_stage_without_known_languages(spark):
    rows = [(1, "some words", None), (2, "12 !?\né", None), (3, None, None), (4, "12 !?", None), (5, "", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_languages(spark, frame, "").collect()
    assert {r.doc_id for r in kept} == {1, 2}


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)
    common, bad = _words(rng, 300), ["grobble", "snarfing"]

    def text(toxic: bool) -> str:
        lines = [" ".join(rng.choices(common, k=8)) for _ in range(12)]
        return ". ".join(lines[:6] + ([f"you {rng.choice(bad)} thing"] if toxic else []) + lines[6:])

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(600)] + [(900, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(frame.select("doc_id", "text"), frame.where("doc_id < 400").drop("text"))
    for r in frame.where("doc_id >= 400").select(
            "toxic", toxicity.toxicity_column(model).alias("f")).collect():
        assert (r.f.score >= toxicity.THRESHOLD) == (r.toxic == 1)
        assert all(any(b in s for b in bad) for s in r.f.offending)


def test_leaks_are_found_edited_and_exact(spark, documents, texts):
    item = " ".join(texts[7][0:0] or _words(random.Random(9), 30))
    edited = item.split()
    edited[10] = "other"
    edited.insert(20, "added")
    rows = [(1, f"Before, {item.upper()}. After"), (2, "x y " + " ".join(edited) + " z"), (3, item[:60]),
            (4, None), (None, item)]
    leaky = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, item), (5, item), (6, None), (7, "a b")],
                                      "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(leaky, benchmark).collect()}
    assert found == {(1, 5), (2, 5), (None, 5)}
    assert {r.doc_id for r in decontamination.drop_leaks(leaky, benchmark).collect()} == {3, 4}


def test_mix_reaches_targets(documents):
    rows = mixing.mix(documents, ["doc_id", "source"]).collect()
    assert len(rows) == documents.count()
    sources: dict = {}
    for r in rows:
        assert 0 <= r.repeats == len(r.positions) <= 3
        taken = sources.setdefault(r.row.source, [0, r.target, r.source_size])
        taken[0] += r.size * r.repeats
    assert sum(s[1] for s in sources.values()) == pytest.approx(sum(s[2] for s in sources.values()))
    for taken, target, size in sources.values():
        assert target <= 3 * size and abs(taken - target) <= 100
    order = mixing.in_reading_order(mixing.mix(documents, documents.columns))
    assert order.columns == documents.columns


def test_shards_are_even_and_lose_nothing(documents):
    rows = documents.selectExpr("*", "1 as shard", "2 as piece")
    dealt = sharding.shard(rows, ["doc_id", "text"], shards=5).collect()
    slots: dict[int, list[int]] = {}
    for r in dealt:
        slots.setdefault(r.shard, []).append(r.slot)
    sizes = [len(s) for s in slots.values()]
    assert len(slots) == 5 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter(r.text for r in dealt) == Counter(r.text for r in documents.collect())


def test_url_rules(spark):
    cases = [("http://a.net/x", "net/", "block"), ("http://b.EXAMPLE.net/en/1", "example.net/en/", "allow"),
             ("https://example.com/de/", "example.com/de/", "block"), ("http://m.org/fr/a?b", "org/fr/", "allow"),
             ("http://www.casino-win.example.com/en/1", None, "block"), ("http://x.org/en/", None, "allow"),
             ("http://a.net", None, "allow"), ("no url", None, "allow"), (None, None, "allow"), ("", None, "allow")]
    frame = spark.createDataFrame(cases * 2, "url string, want string, expected string")
    for r in url_filter.judge_urls(frame).collect():
        assert (r.rule, r.verdict) == (r.want, r.expected), r.url


def test_blocked_sites_under_every_domain(spark):
    """No rule covers these addresses under ``com`` and ``org``; ``net`` is blocked by one."""
    sites = ("adult-x", "ads-track", "casino-win", "cheap-pills", "free-bets", "spam-farm")
    rows = [(f"https://{sub}{site}.example.{domain}/a", "block") for site in sites
            for domain in ("com", "net", "org") for sub in ("", "www.")]
    frame = spark.createDataFrame(rows + [("https://farm.example.org/a", "allow")],
                                  "url string, expected string")
    for r in url_filter.judge_urls(frame).collect():
        assert r.verdict == r.expected, r.url


def test_nearest_match_brute_force(spark):
    values = np.random.default_rng(8).normal(size=(300, 16)).astype(np.float32)
    values[50:60] = values[0]
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(400, None), (401, [0.0] * 16), (402, [float("nan")] * 16), (403, [None] * 16), (404, [1.0]), (None, [1.0] * 16)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = neighbours.nearest(frame, frame.where("vec_id % 50 = 0")).collect()
    unit = values.astype(float) / np.linalg.norm(values.astype(float), axis=1)[:, None]
    for q in range(0, 300, 50):
        near = np.round(unit @ unit[q], 12)
        want = sorted((i for i in range(300) if i != q), key=lambda i: (-near[i], i))[:5]
        assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == want


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCUMENT)
    items = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (suffix_dedup.repeated_strings(none), simhash.near_duplicates(none),
                   simhash.drop_near_duplicates(none), passage_dedup.near_duplicate_passages(none),
                   decontamination.find_leaks(none, items), decontamination.drop_leaks(none, items),
                   mixing.mix(none, ["doc_id"]), sharding.shard(none, ["doc_id"]),
                   url_filter.judge_urls(none.selectExpr("text as url")),
                   neighbours.nearest(vectors, vectors)):
        assert result.count() == 0
