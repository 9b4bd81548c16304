"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint sets each bit that more than half of its word shingles'
hashes set. Fingerprints within a few bits of each other are linked, and linked documents
form groups.

Links are found with the generalised pigeonhole principle: the bits are dealt to ``m``
partitions, correlated bits together, and each partition gets a threshold. If the thresholds
add up to ``max_bits - m + 1``, two fingerprints within ``max_bits`` are within the threshold
in at least one partition. Dynamic programming picks the thresholds that cost the fewest
comparisons, as estimated from a sample; the choice changes the cost, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotide.llm.blocks import meeting_blocks
from velotide.llm.components import connected_components
from velotide.llm.storage import Workspace

SAMPLE = 2048
SHINGLE_WORDS = 3
MAX_BITS = 3
_SEED = 42
#: Fingerprints that a task compares at once.
_BUFFER = 100_000
#: Sending one probe to another task costs about as much as so many comparisons.
_PROBE_COST = 50


def _fingerprint(text: str | None, k: int) -> int:
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= k:
        hashes = np.array([xxhash.xxh64_intdigest(joined, _SEED)], dtype=np.uint64)
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(joined[a:b], _SEED) for a, b in
                              zip(starts[:len(words) - k + 1].tolist(), ends[k - 1:].tolist())),
                             np.uint64, len(words) - k + 1)
    total = np.zeros(64, np.int64)
    for a in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[a:a + 4096].astype("<u8").view(np.uint8), bitorder="little")
        total += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(text: str = "text", shingle_words: int = SHINGLE_WORDS):
    """The SimHash of a text column as a signed 64-bit number.

    ASCII letters are lower-cased and words are separated by ASCII white space. Each shingle
    of ``shingle_words`` words, repeats included, is hashed with XXH64. A text with fewer
    words is one shingle; a text without words, or null, has fingerprint zero.
    """
    def compute(texts: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()  # what the last batch of texts took
        return pa.array((_fingerprint(t.as_py(), shingle_words) for t in texts), pa.int64(),
                        size=len(texts))

    compute.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(compute, "long")(text)


def _group_bits(sample: np.ndarray, m: int) -> list[int]:
    """Masks of ``m`` equal partitions of the 64 bits, correlated bits together."""
    bits = (sample[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)).astype(float)
    bits -= bits.mean(axis=0) if len(bits) else 0
    norm = np.sqrt((bits ** 2).sum(axis=0)) + 1e-9
    near = np.abs(bits.T @ bits) / np.outer(norm, norm)
    left, masks = list(range(64)), []
    for i in range(m):
        group = [left.pop(0)]
        while len(group) < (64 * (i + 1)) // m - (64 * i) // m:
            best = max(left, key=lambda b: near[b, group].sum())
            left.remove(best)
            group.append(best)
        masks.append(sum(1 << b for b in group))
    return masks


def _ball(mask: int, radius: int) -> list[int]:
    """All changes of up to ``radius`` bits inside ``mask``."""
    bits = [1 << b for b in range(64) if mask >> b & 1]
    return [sum(c) for r in range(radius + 1) for c in combinations(bits, r)]


def plan_probes(sample: np.ndarray, total: int, max_bits: int = MAX_BITS
                ) -> list[tuple[int, int]]:
    """Partition masks with thresholds that need the least work for ``total`` fingerprints.

    The work of a partition is its probes plus the pairs that they bring together, estimated
    from ``sample`` (and at least what evenly spread bits would give). Partitions that the
    principle lets go unprobed are left out.
    """
    plans = []
    size, total = max(len(sample), 1), max(total, 1)
    for m in range(1, max_bits + 2):
        masks = _group_bits(sample, m)
        spare = max_bits - m + 1
        best: dict[int, tuple[float, list[tuple[int, int]]]] = {0: (0.0, [])}
        for mask in masks:
            width = mask.bit_count()
            part = sample & np.uint64(mask)
            near = np.zeros(max_bits + 1)
            for row in part:
                near += np.bincount(np.bitwise_count(part ^ row), minlength=65)[:max_bits + 1]
            near[0] -= len(part)
            cost = {-1: 0.0}
            for t in range(max_bits + 1):
                ball = sum(comb(width, r) for r in range(t + 1))
                share = max(near[:t + 1].sum() / size ** 2, ball / 2.0 ** width)
                cost[t] = total * ball * _PROBE_COST + share * total ** 2 / 2
            step: dict[int, tuple[float, list[tuple[int, int]]]] = {}
            for used, (so_far, chosen) in best.items():
                for t, c in cost.items():
                    nxt = [*chosen, (mask, t)] if t >= 0 else chosen
                    if used + t not in step or so_far + c < step[used + t][0]:
                        step[used + t] = (so_far + c, nxt)
            best = step
        if spare in best:
            plans.append(best[spare])
    return min(plans, key=lambda p: p[0])[1]


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the trees of ``root`` that hold the ends of the links ``a``-``b``."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return root
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (above := root[root]).tolist() != root.tolist():
            root = above


def _link_block(block: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """The first fingerprint that each one is linked to, directly or not, in its block."""
    root = np.arange(len(prints))
    left = np.arange(len(prints) - 1)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    waiting, step = 0, 1
    while len(left):
        left = left[left + step < len(prints)]
        left = left[block[left] == block[left + step]]
        near = left[np.bitwise_count(prints[left] ^ prints[left + step]) <= max_bits]
        near = near[root[near] != root[near + step]]
        found.append((near, near + step))
        waiting += len(near)
        step += 1
        if waiting > len(prints) or not len(left):
            a, b = (np.concatenate(x) for x in zip(*found))
            root, found, waiting = join_roots(root, a, b), [], 0
    return root


def link_fingerprints(work: Workspace, prints: DataFrame, max_bits: int = MAX_BITS
                      ) -> DataFrame:
    """Group distinct fingerprints (column ``fp``): ``fp`` and ``root``, linked ones only.

    ``root`` is the smallest signed value of the group. Each task reports, for a fingerprint,
    one other of its block that it is linked to, so a dense group gives as many rows as
    members and not as pairs; no link between groups is lost.
    """
    sample = [r[0] for r in prints.orderBy(F.xxhash64("fp"), "fp").limit(SAMPLE).collect()]
    plan = plan_probes(np.array(sample, dtype=np.int64).view(np.uint64), prints.count(), max_bits)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    probes = F.array(*(
        F.struct(F.lit(i).alias("partition"),
                 F.col("fp").bitwiseAND(F.lit(signed(mask))).bitwiseXOR(F.lit(signed(change)))
                 .alias("value"))
        for i, (mask, radius) in enumerate(plan) for change in _ball(mask, radius)))
    keys = ["partition", "value"]
    rows = meeting_blocks(prints.select("fp", F.explode(probes).alias("p")).select("fp", "p.*"),
                          keys, ["fp"])
    rows = (rows.select(F.xxhash64(*keys, "block").alias("block"), "fp").repartition("block")
            .sortWithinPartitions("block"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(block: np.ndarray, fp: np.ndarray) -> pa.RecordBatch:
            root = _link_block(block, fp.view(np.uint64), max_bits)
            own = np.flatnonzero(root != np.arange(len(root)))
            return pa.RecordBatch.from_arrays([pa.array(fp[own]), pa.array(fp[root[own]])],
                                              names=["a", "b"])

        block = fp = np.zeros(0, np.int64)
        for batch in batches:
            block = np.concatenate((block, batch.column(0).to_numpy()))
            fp = np.concatenate((fp, batch.column(1).to_numpy()))
            if len(block) >= _BUFFER:
                cut = int(np.searchsorted(block, block[-1]))
                yield linked(block[:cut], fp[:cut])
                block, fp = block[cut:], fp[cut:]
        yield linked(block, fp)

    return connected_components(work, rows.mapInArrow(link, "a long, b long")).select(
        F.col("node").alias("fp"), "root")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> tuple[DataFrame, DataFrame]:
    """Fingerprints of all documents, and the group of every distinct fingerprint.

    The first table has ``doc_id`` and ``fp`` for each row of ``documents``, repeated and null
    ids included. The second has ``fp``, ``component_id`` (the smallest ``doc_id`` of the group;
    null if it has none) and ``keeper`` (whether that document has this fingerprint).
    """
    work = Workspace(documents.sparkSession, "simhash")
    prints = work.keep(documents.select("doc_id", fingerprint_column("text", shingle_words)
                                        .alias("fp")), "fingerprints")
    distinct = work.keep(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct")
    roots = (distinct.join(link_fingerprints(work, distinct.select("fp"), max_bits), "fp", "left")
             .withColumn("root", F.coalesce("root", "fp")))
    # Null ids come last, so that a group with any id is named by one.
    best = roots.groupBy("root").agg(
        F.min(F.struct(F.col("first_id").isNull().alias("none"), "first_id", "fp")).alias("best"))
    groups = roots.join(best, "root").select(
        "fp", F.col("best.first_id").alias("component_id"),
        (F.col("best.fp") == F.col("fp")).alias("keeper"))
    return prints, work.keep(groups, "groups")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document."""
    prints, groups = near_duplicate_groups(documents, shingle_words, max_bits)
    return prints.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group: the one with the smallest id, all its columns unchanged.

    Of several rows that share that id and fingerprint, the smallest text stays once.
    """
    _, groups = near_duplicate_groups(documents, shingle_words, max_bits)
    keepers = groups.where("keeper").select("fp", "component_id")
    rows = documents.select(fingerprint_column("text", shingle_words).alias("fp"), "doc_id",
                            F.struct(*documents.columns).alias("row"))
    first = Window.partitionBy("fp").orderBy("row.text")
    return (rows.join(keepers, "fp").where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .withColumn("n", F.row_number().over(first)).where("n = 1").select("row.*"))
