"""Near-duplicate passages across documents, found with min-hash signatures of all passages.

A passage's min-hash is its word shingle with the smallest hash. It stays the same over a run of
neighbouring passages, so all passages of the shortest length are covered by few regions of text
in which two hash functions keep their minima. Two passages of similarity ``s`` agree in both with
probability ``s * s``; ``BANDS`` independent pairs of functions raise that to
``1 - (1 - s * s) ** BANDS``, and equal passages always agree.

Regions with the same signature are candidates. Equal regions are linked to one of them, and a
few different ones all meet. Where a common phrase gives many different regions one signature,
their shingles are compared through their rarest ones, which finds the regions that share more
than the phrase. The texts of linked documents are then compared shingle by shingle to verify
and delimit the shared passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotide.llm.blocks import meeting_blocks
from velotide.llm.components import connected_components
from velotide.llm.storage import Workspace
from velotide.llm.words import (PUNCTUATION, SPACE, Words, find_words, mix, shingles,
                                text_slices)

#: Words of the shortest passage to report, words of a shingle, and least Jaccard similarity.
PASSAGE_WORDS = 50
SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Pairs of hash functions; four find 98% of the passages of just the least similarity.
BANDS = 4
_LENGTH = PASSAGE_WORDS - SHINGLE_WORDS + 1
#: Shingles that two similar passages of the shortest length have in common at least.
_COMMON = int(np.ceil(2 * SIMILARITY / (1 + SIMILARITY) * _LENGTH))
_REGION = 2 * _LENGTH - 1
#: Different regions of a signature that are all paired without a look at their shingles.
_FEW = 4
_BLOCK = 4096


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each run of ``width`` values, by its first."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = np.minimum(values[:-step], values[step:])
        size += step
    return values


def _shingle_line(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of a run of texts with a zero around each text, and their texts."""
    hashes = shingles(words.hash, SHINGLE_WORDS)
    owner = words.text_of()[:len(hashes)]
    whole = np.arange(len(hashes)) + SHINGLE_WORDS <= words.first[owner + 1]
    hashes, owner = hashes[whole] | np.uint64(1), owner[whole]
    edges = np.searchsorted(owner, np.arange(len(words.first)))
    # The border after the last text belongs to no text and has no windows.
    line = np.insert(hashes, edges, np.uint64(0))
    return line, np.insert(owner, edges, np.arange(len(words.first)))


def _regions(line: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Signature, first place and end of the regions that cover all passages, for each band.

    Zeros in ``line`` are borders that no passage crosses.
    """
    if len(line) < _LENGTH:
        return
    inside = _lowest(line, _LENGTH) > 0
    for band in range(BANDS):
        low = [_lowest(mix(line ^ mix(np.uint64([2 * band + i + 1]))), _LENGTH) for i in (0, 1)]
        pair = np.where(inside, mix(low[0] + np.uint64(band)) ^ low[1], np.uint64(0))
        first = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
        size = np.diff(np.append(first, len(pair)))
        # Repetitive text can keep its minima for longer than a passage.
        parts = np.where(pair[first] > 0, -(-size // _LENGTH), 0)
        part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        begin = np.repeat(first, parts) + part * _LENGTH
        last = np.minimum(begin + _LENGTH, np.repeat(first + size, parts)) - 1
        yield pair[begin], begin, last + _LENGTH


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signature and content hash of each region of each text."""
    for batch in batches:
        for row, data, borders in text_slices(batch.column(1)):
            line, owner = _shingle_line(find_words(data, borders, SPACE + PUNCTUATION))
            # The wrapped sum of a region's mixed shingles tells different regions apart.
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(line))))
            for pair, begin, end in _regions(line):
                content = (mix(sums[end] - sums[begin]) >> np.uint64(32)).astype(np.uint32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pair.view(np.int64)), pa.array(content.view(np.int32)),
                     batch.column(0).take(pa.array(owner[begin] + row))],
                    names=["pair", "content", "key"])


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link equal regions to their first and, of few different ones, all; name the others.

    Rows come sorted by signature and content. Links have ``a`` and ``b``; a region that still
    has to be compared has its text ``a`` and its signature ``pair``. Only the first rows of the
    last signature's different regions are kept between batches.
    """
    names = ["a", "b", "pair"]
    held = np.zeros(0, np.int64), np.zeros(0, np.int64)
    many = None  # the last signature, once its regions are known to be many

    def settle(pair: np.ndarray, key: np.ndarray) -> Iterator[pa.RecordBatch]:
        new = np.append(True, pair[1:] != pair[:-1])
        size = np.diff(np.append(np.flatnonzero(new), len(pair)))[np.cumsum(new) - 1]
        large = size > _FEW
        if many is not None:
            large |= pair == many
        for step in range(1, _FEW):
            at = np.flatnonzero((pair[step:] == pair[:-step]) & ~large[step:])
            yield links(key[at], key[at + step])
        yield pa.RecordBatch.from_arrays(
            [pa.array(key[large]), pa.nulls(int(large.sum()), pa.int64()), pa.array(pair[large])],
            names=names)

    def links(one: np.ndarray, two: np.ndarray) -> pa.RecordBatch:
        found = np.stack([np.minimum(one, two), np.maximum(one, two)])[:, one != two]
        found = np.unique(found, axis=1)
        return pa.RecordBatch.from_arrays(
            [pa.array(found[0]), pa.array(found[1]), pa.nulls(found.shape[1], pa.int64())],
            names=names)

    equal = None  # signature, content and text of the last region
    for batch in batches:
        if not batch.num_rows:
            continue
        pair, content, key = (c.to_numpy() for c in batch.columns)
        if equal is not None:
            pair, content, key = (np.append(x, y) for x, y in zip(equal, (pair, content, key)))
        new = np.append(True, (pair[1:] != pair[:-1]) | (content[1:] != content[:-1]))
        start = np.flatnonzero(new)[np.cumsum(new) - 1]
        yield links(key, key[start])
        fresh = new.copy()
        fresh[0] = equal is None
        equal = pair[start[-1]], content[start[-1]], key[start[-1]]
        pair, key = np.append(held[0], pair[fresh]), np.append(held[1], key[fresh])
        if not len(pair):
            continue
        open_ = int(np.searchsorted(pair, pair[-1]))
        if len(pair) - open_ > _FEW or pair[-1] == many:
            open_ = len(pair)
        if open_:
            yield from settle(pair[:open_], key[:open_])
        if open_ == len(pair):
            many = pair[-1]
        held = pair[open_:], key[open_:]
    if len(held[0]):
        yield from settle(*held)


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles of the regions whose signatures are listed with each text."""
    for batch in batches:
        wanted = batch.column(2)
        of = np.repeat(np.arange(len(wanted)), wanted.value_lengths().to_numpy())
        pairs = wanted.flatten().to_numpy().view(np.uint64)
        codes = np.unique(mix(pairs ^ mix(of.astype(np.uint64))))
        for row, data, borders in text_slices(batch.column(1)):
            line, owner = _shingle_line(find_words(data, borders, SPACE + PUNCTUATION))
            short = np.append((line >> np.uint64(32)).astype(np.uint32) | np.uint32(1),
                              np.zeros(_REGION, np.uint32))
            for pair, begin, end in _regions(line):
                text = owner[begin] + row
                hit = np.isin(mix(pair ^ mix(text.astype(np.uint64))), codes)
                pair, begin, end, text = pair[hit], begin[hit], end[hit], text[hit]
                for i in range(0, len(pair), 4096):
                    cut = slice(i, i + 4096)
                    place = begin[cut, None] + np.arange(_REGION)
                    rows = np.where(place < end[cut, None], short[place], np.uint32(0))
                    shingle = pa.FixedSizeBinaryArray.from_buffers(
                        pa.binary(4 * _REGION), len(rows), [None, pa.py_buffer(rows.tobytes())])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(pair[cut].view(np.int64)), batch.column(0).take(pa.array(text[cut])),
                         shingle.cast(pa.binary())], names=["pair", "key", "shingles"])


def similar_regions(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between the regions, one a row of shingles padded with zeros, that share a passage.

    Two similar passages differ in so few shingles that their rarest ones, one more than may
    differ, have one in common. Regions that meet in such a shingle are compared with
    representatives; a region that matches none becomes one and is compared with all. Regions
    that are already linked through others get no further link.
    """
    values, code = np.unique(rows, return_inverse=True)
    code = code.reshape(rows.shape)
    member = np.unique(code + np.arange(len(rows))[:, None] * len(values)) % len(values)
    spread = np.bincount(member, minlength=len(values))
    spread[values == 0] = len(rows) + 1
    order = np.argsort(spread, kind="stable")
    rank = np.empty(len(values), np.int32)
    rank[order] = np.arange(len(values))
    rarest = _LENGTH - _COMMON + 1
    found = []
    for i in range(0, len(rows), 512):
        passages = np.lib.stride_tricks.sliding_window_view(rank[code[i:i + 512]], _LENGTH, axis=1)
        # Padding comes last, so a passage is whole if its last place is.
        whole = rows[i:i + 512, _LENGTH - 1:] > 0
        low = np.partition(passages[whole], rarest - 1, axis=1)[:, :rarest]
        at = np.repeat(np.nonzero(whole)[0] + i, rarest)
        shared = spread[order[low.ravel()]] > 1
        found.append(np.unique(low.ravel()[shared].astype(np.int64) * len(rows) + at[shared]))
    found = np.unique(np.concatenate(found))
    groups = np.split(found % len(rows), np.flatnonzero(np.diff(found // len(rows))) + 1)
    links, seen, part = [], set(), np.arange(len(rows))
    for group in groups:
        if len(group) < 2 or group.tobytes() in seen:
            continue
        seen.add(group.tobytes())
        codes, left = code[group], np.ones(len(group), bool)
        real = rows[group] > 0
        while left.any():
            first = int(left.argmax())
            known = np.zeros(len(values), bool)
            known[codes[first]] = True
            common = np.cumsum(np.pad(known[codes] & real, ((0, 0), (1, 0))), axis=1)
            match = (common[:, _LENGTH:] - common[:, :-_LENGTH]).max(axis=1) >= _COMMON
            left[match] = left[first] = False
            others = group[match & (part[group] != part[group[first]])]
            joined, one = np.unique(part[others], return_index=True)
            if len(joined):
                links.append(np.stack([np.full(len(one), group[first]), others[one]]))
                part[np.isin(part, joined)] = part[group[first]]
    both = np.concatenate(links, axis=1) if links else np.zeros((2, 0), np.int64)
    return both[0], both[1]


def _compare(block: pa.Table) -> pa.Table:
    # In this order texts get the same representative for most of their signatures.
    block = block.sort_by("key")
    rows = np.frombuffer(b"".join(block["shingles"].to_pylist()), np.uint32).reshape(-1, _REGION)
    key = block["key"].to_numpy()
    one, two = (key[x] for x in similar_regions(rows))
    apart = one != two
    return pa.table({"a": np.minimum(one, two)[apart], "b": np.maximum(one, two)[apart]})


def shared_passages(own: np.ndarray, other: np.ndarray) -> list[tuple[int, int]]:
    """Runs of ``own`` shingles, long enough, whose similarity with ``other`` suffices.

    Where a share ``f`` of both passages' shingles is common, their Jaccard similarity is
    ``f / (2 - f)``. Each run starts and ends with a common shingle; the longest comes first and
    the search goes on to both of its sides.
    """
    least = 2 * SIMILARITY / (1 + SIMILARITY)
    common = np.isin(own, other)
    found, todo = [], [(0, len(own))]
    while todo:
        a, b = todo.pop()
        if b - a < _LENGTH or common[a:b].sum() < least * _LENGTH:
            continue
        gain = np.concatenate(([0.0], np.cumsum(common[a:b] - least)))
        best = np.maximum.accumulate(gain[::-1])[::-1]
        low = np.minimum.accumulate(gain)
        # For each start that no earlier one beats, the last end where enough is common.
        starts = np.flatnonzero(gain <= low)
        ends = np.searchsorted(-best, -gain[starts] + 1e-9, side="right") - 1
        i = int((ends - starts).argmax())
        start, end = a + int(starts[i]), a + int(ends[i])
        if end - start < _LENGTH:
            continue
        found.append((start, end))
        todo += [(a, start), (end, b)]
    return sorted(found)


def _verify(texts: pa.Array, others: pa.Array) -> pa.Array:
    @lru_cache(maxsize=16)  # a text's pairs mostly follow each other
    def line(text: str) -> np.ndarray:
        data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
        words = find_words(data, np.array([0, len(data)]), SPACE + PUNCTUATION)
        return shingles(words.hash, SHINGLE_WORDS)

    passage = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.array([[{"start": a, "end": b + SHINGLE_WORDS - 1}
                      for a, b in shared_passages(line(x.as_py()), line(y.as_py()))]
                     for x, y in zip(texts, others)], pa.list_(passage))


def near_duplicate_passages(documents: DataFrame) -> DataFrame:
    """Pairs of documents with a common passage: ``doc_id, other_id, passages, class_id``.

    ``passages`` are the word ranges of ``doc_id`` (from 0, end exclusive) of at least
    ``PASSAGE_WORDS`` words that ``other_id`` repeats with a similarity of ``SIMILARITY`` or more.
    Case and punctuation do not matter. Of many documents that share a passage, each is paired
    with a representative rather than with all; ``class_id``, the smallest id among all documents
    that are linked directly or through others, tells which of them belong together. Null and
    short texts give nothing, and rows that are equal in id and text count as one document.
    """
    work = Workspace(documents.sparkSession, "passages")
    texts = documents.where("text is not null").select(
        F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")
    # The comparison of regions and both joins read the same shuffled copy of the texts.
    dealt = texts.repartition("key")
    rows = texts.select("key", "text").mapInArrow(_signatures, "pair long, content int, key long")
    met = work.keep(rows.repartition("pair").sortWithinPartitions("pair", "content", "key")
                    .mapInArrow(_meet, "a long, b long, pair long").distinct(), "met")
    open_ = (met.where("b is null").groupBy(F.col("a").alias("key"))
             .agg(F.collect_set("pair").alias("pairs")))
    regions = work.keep(dealt.dropDuplicates(["key"]).join(open_, "key")
                        .select("key", "text", "pairs").mapInArrow(_contents, "pair long, key long, shingles binary"), "regions")
    compared = (meeting_blocks(regions, ["pair"], ["key"], _BLOCK).groupBy("pair", "block")
                .applyInArrow(_compare, "a long, b long"))
    pairs = work.keep(met.where("b is not null").select("a", "b").union(compared).distinct(), "pairs")
    left = pairs.join(dealt.select(F.col("key").alias("a"), F.col("doc_id").alias("other_id"),
                                   F.col("text").alias("other")), "a")
    _verify.__annotations__ = {"texts": pa.Array, "others": pa.Array, "return": pa.Array}
    verify = F.arrow_udf(_verify, "array<struct<start long, end long>>")
    found = work.keep(left.join(dealt, F.col("b") == F.col("key"))
                      .select("a", "b", "doc_id", "other_id", verify("text", "other").alias("passages"))
                      .where(F.size("passages") > 0), "found")
    roots = work.keep(connected_components(work, found.select("a", "b")), "roots")
    classes = (found.select("a", F.least("doc_id", "other_id").alias("id"))
               .join(roots, F.col("a") == F.col("node"))
               .groupBy("root").agg(F.min("id").alias("class_id")))
    return (found.join(roots, F.col("a") == F.col("node")).join(classes, "root")
            .select("doc_id", "other_id", "passages", "class_id")
            .dropDuplicates(["doc_id", "other_id"]))
