"""Remove long byte strings that occur more than once, with a sorted sparse suffix array.

Sorting every suffix of a corpus would copy each byte hundreds of times. Here suffixes start
only at anchors: in every stretch of a few hundred bytes, the place whose next eight bytes
hash lowest. Equal strings have anchors at equal places, so a repeated string shows up as two
suffixes that agree to the right of an anchor, and whose texts agree to its left.

Anchors whose leading bytes or whole surroundings are unique drop out by hash before any text
moves. The remaining suffixes are range-partitioned by their leading bytes with sampled
splitters, and each task sorts its own word by word. Suffixes with equal leading bytes stay
together, or, if there are very many, meet in pairs of blocks, so nothing is missed at a
border.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotide.llm.blocks import meeting_blocks
from velotide.llm.storage import Workspace
from velotide.llm.words import mix, text_slices

#: Length in bytes of a string that may occur only once.
REPEAT_BYTES = 400
#: Every run of so many places has an anchor; a multiple of eight.
_SPREAD = 320
_HEAD = REPEAT_BYTES - _SPREAD
#: No UTF-8 text holds this byte, so it marks where a text ends.
_PAD = 0xFF
_BUFFER = 20_000


def _padded(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts with padding between them; where each begins and ends."""
    shift = REPEAT_BYTES * np.arange(1, len(borders))
    begin, end = borders[:-1] + shift, borders[1:] + shift
    out = np.full(len(data) + REPEAT_BYTES * (len(borders) + 1), _PAD, np.uint8)
    for a, b, c, d in zip(begin.tolist(), end.tolist(), borders[:-1].tolist(),
                          borders[1:].tolist()):
        out[a:b] = data[c:d]
    return out, begin, end


def find_anchors(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Places such that every repeatable string of a text has one in its first part."""
    words = np.ndarray((len(data) - 7,), np.uint64, data, strides=(1,))
    low = (mix(words) >> np.uint64(32) << np.uint64(32)) | np.arange(len(words), dtype=np.uint64)
    size = 1
    while size < _SPREAD:
        step = min(size, _SPREAD - size)
        low = np.minimum(low[:-step], low[step:])
        size += step
    inside = np.zeros(len(low) + 1, np.int8)
    long = end - begin >= REPEAT_BYTES
    inside[begin[long]] += 1
    inside[end[long] - REPEAT_BYTES + 1] -= 1
    return np.unique(low[np.cumsum(inside[:-1], dtype=np.int8) > 0] & np.uint64(0xFFFFFFFF)
                     ).astype(np.int64)


def _hash_range(data: np.ndarray, at: np.ndarray, first: int, last: int) -> np.ndarray:
    words = np.ndarray((len(data) - 7,), np.uint64, data, strides=(1,))
    total = np.zeros(len(at), np.uint64)
    for i in range(first, last, 8):
        total = mix(total + words[at + i])
    return total.view(np.int64)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, borders in text_slices(batch.column(2)):
            text, begin, end = _padded(data, borders)
            at = find_anchors(text, begin, end)
            owner = np.searchsorted(begin, at, "right") - 1
            rows = pa.array(owner + row)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows),
                 pa.array((at - begin[owner]).astype(np.int64)),
                 pa.array(_hash_range(text, at, 0, _HEAD)),
                 pa.array(_hash_range(text, at, -_SPREAD, REPEAT_BYTES))],
                names=["id", "key", "at", "head", "around"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes after each wanted anchor, and those before it in reverse."""
    for batch in batches:
        texts, wanted = batch.column(0), batch.column(1)
        for row, data, borders in text_slices(texts):
            text, begin, _ = _padded(data, borders)
            own = wanted.slice(row, len(begin))
            fields = own.flatten()
            at = (fields.field("at").to_numpy()
                  + np.repeat(begin, own.value_lengths().to_numpy()))
            for a in range(0, len(at), _BUFFER):
                some = at[a:a + _BUFFER, None]
                binary = lambda m: pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(m.shape[1]), len(m), [None, pa.py_buffer(np.ascontiguousarray(m))]
                ).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [fields.field(n).slice(a, _BUFFER) for n in ("head", "block", "around")]
                    + [binary(text[some + np.arange(REPEAT_BYTES)]),
                       binary(text[some - 1 - np.arange(_SPREAD)])],
                    names=["head", "block", "around", "after", "before"])


def sort_suffixes(group: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Order rows by ``group`` (already ascending) and then by their ``words``.

    A multikey sort: each pass compares one word, and only rows that are still tied go on.
    """
    order = np.arange(len(group))
    tie = np.searchsorted(group, group)
    active = order
    for column in range(words.shape[1]):
        sizes = np.bincount(tie[active], minlength=len(group))
        active = active[sizes[tie[active]] > 1]
        if not len(active):
            break
        rows, own = order[active], tie[active]
        value = words[rows, column]
        sort = np.lexsort((value, own))
        order[active], value = rows[sort], value[sort]
        edge = np.ones(len(active), bool)
        edge[1:] = (own[1:] != own[:-1]) | (value[1:] != value[:-1])
        tie[active] = active[np.flatnonzero(edge)[np.cumsum(edge) - 1]]
    return order


def _shared(group: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order, and the bytes that each suffix shares with the one before it."""
    order = sort_suffixes(group, text.view(">u8").astype(np.uint64))
    here = text[order]
    same = (here[1:] == here[:-1]) & (here[1:] != _PAD)
    common = np.where(same.all(axis=1), text.shape[1], same.argmin(axis=1))
    common[group[order][1:] != group[order][:-1]] = -1
    return order, np.concatenate(([-1], common))


def repeated_reach(group: np.ndarray, after: np.ndarray, before: np.ndarray
                   ) -> tuple[np.ndarray, np.ndarray]:
    """How far the repeated strings around each anchor reach to its left and right.

    ``after`` and ``before`` are byte rows. Zero and zero: no string of ``REPEAT_BYTES`` around
    the anchor occurs around another anchor of its group.
    """
    n = len(group)
    sides = []
    for text in (after, before):
        order, common = _shared(group, text)
        most = np.empty(n, np.int64)
        most[order] = np.maximum(common, np.append(common[1:], -1))
        sides.append((order, common, most))
    (right, right_common, right_most), (left, left_common, left_most) = sides
    back, ahead = np.zeros(n, np.int64), np.zeros(n, np.int64)
    right_class, left_class = np.empty(n, np.int64), np.empty(n, np.int64)
    for i in range(_SPREAD):
        could = np.flatnonzero((left_most >= i) & (right_most >= REPEAT_BYTES - i))
        if len(could) < 2:
            continue
        # Rows of one class agree on i bytes to the left, or on the rest to the right.
        right_class[right] = np.cumsum(right_common < REPEAT_BYTES - i)
        left_class[left] = np.cumsum(left_common < i)
        both = right_class[could] * (n + 1) + left_class[could]
        sort = np.argsort(both, kind="stable")
        twin = both[sort][1:] == both[sort][:-1]
        hit = could[sort[np.append(twin, False) | np.insert(twin, 0, False)]]
        ahead[hit] = np.maximum(ahead[hit], REPEAT_BYTES - i)
        back[hit] = i
    return back, ahead


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def result(table: pa.Table) -> pa.RecordBatch:
        head, block, around = (table.column(i).to_numpy() for i in range(3))
        new = np.ones(len(head), bool)
        new[1:] = (head[1:] != head[:-1]) | (block[1:] != block[:-1])
        rows = lambda i: np.frombuffer(b"".join(table.column(i).to_pylist()), np.uint8
                                       ).reshape(len(head), -1)
        back, ahead = repeated_reach(np.cumsum(new), rows(3), rows(4))
        hit = ahead > 0
        return pa.RecordBatch.from_arrays(
            [pa.array(around[hit]), pa.array(back[hit]), pa.array(ahead[hit])],
            names=["around", "back", "ahead"])

    held: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        held = pa.concat_tables([t for t in (held, pa.Table.from_batches([batch])) if t])
        if held.num_rows >= _BUFFER:
            head, block = held.column(0).to_numpy(), held.column(1).to_numpy()
            other = np.flatnonzero((head != head[-1]) | (block != block[-1]))
            if len(other):
                yield result(held.slice(0, int(other[-1]) + 1).combine_chunks())
                held = held.slice(int(other[-1]) + 1)
    if held is not None and held.num_rows:
        yield result(held.combine_chunks())


def _cut(texts: pa.Array, found: pa.Array) -> pa.Array:
    """Lengths, removed runs and the checksum of what remains of each text."""
    out = []
    for text, near in zip(texts, found):
        data = (text.as_py() or "").encode("utf-8", "surrogatepass")
        edges = np.zeros(len(data) + 1, np.int64)
        for reach in near.as_py() or ():
            a = max(0, reach["at"] - reach["back"])
            b = min(len(data), reach["at"] + reach["ahead"])
            if b - a >= REPEAT_BYTES:
                edges[a] += 1
                edges[b] -= 1
        covered = np.concatenate(([False], np.cumsum(edges[:-1]) > 0, [False]))
        border = np.flatnonzero(covered[1:] != covered[:-1]).tolist()
        starts, ends = border[::2], border[1::2]
        kept = hashlib.sha256()
        for a, b in zip([0, *ends], [*starts, len(data)]):
            kept.update(data[a:b])
        out.append({"n_bytes": len(data), "n_removed": sum(ends) - sum(starts),
                    "n_spans": len(starts), "kept_sha256": kept.hexdigest(),
                    "removed": [{"start": a, "end": b} for a, b in zip(starts, ends)]})
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.array(out, pa.struct([
        ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
        ("kept_sha256", pa.string()), ("removed", pa.list_(span))]))


def repeated_strings(documents: DataFrame) -> DataFrame:
    """What is left of each document without its repeated strings of ``REPEAT_BYTES`` bytes.

    A byte goes if a string that covers it also starts anywhere else, in the same document or
    another; strings may overlap and are judged on the whole input. Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``removed`` (byte ranges), one row
    for each row of ``documents``. Null counts as empty. Repeated rows are copies of each other.
    """
    work = Workspace(documents.sparkSession, "repeated_strings")
    texts = documents.select(F.coalesce("doc_id", F.lit(0)).alias("id"),
                             F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")
    anchors = work.keep(texts.select("id", "key", "text").mapInArrow(
        _anchors, "id long, key long, at long, head long, around long"), "anchors")
    # Equal surroundings settle an anchor at once; one of each is left to compare with others.
    kinds = anchors.groupBy("head", "around").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "key", "at")).alias("one"))
    kinds = work.keep(kinds.withColumn("all", F.expr("sum(n) over (partition by head)"))
                      .where("all > 1").drop("all"), "kinds")
    equal = kinds.where("n > 1").select("around", F.lit(_SPREAD).cast("long").alias("back"),
                                        F.lit(REPEAT_BYTES).cast("long").alias("ahead"))
    wanted = (meeting_blocks(kinds.select("head", "around", "one"), ["head"], ["around"])
              .groupBy("one.id", "one.key")
              .agg(F.collect_list(F.struct("one.at", "head", "block", "around")).alias("wanted")))
    # Both joins below read the same shuffled copy of the texts.
    dealt = texts.repartition("id", "key")
    suffixes = dealt.join(wanted, ["id", "key"]).select("text", "wanted").mapInArrow(
        _surroundings, "head long, block long, around long, after binary, before binary")
    order = [F.substring("after", 1, _HEAD), F.col("head"), F.col("block")]
    compared = (suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
                .mapInArrow(_compare, "around long, back long, ahead long"))
    reach = (equal.union(compared).groupBy("around")
             .agg(F.max("back").alias("back"), F.max("ahead").alias("ahead")))
    found = (anchors.join(reach, "around").groupBy("id", "key")
             .agg(F.collect_list(F.struct("at", "back", "ahead")).alias("found")))
    _cut.__annotations__ = {"texts": pa.Array, "found": pa.Array, "return": pa.Array}
    cut = F.arrow_udf(_cut, "n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
                            "removed array<struct<start long, end long>>")
    return (dealt.join(found, ["id", "key"], "left")
            .select("doc_id", cut("text", "found").alias("cut")).select("doc_id", "cut.*"))
