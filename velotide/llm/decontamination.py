"""Find training passages that repeat or paraphrase benchmark items.

Rare runs of a few words (seeds) of the benchmark are looked up in every training text. Where
one is found, Smith-Waterman alignment compares the whole item with the passage around it,
word by word, so that copies with changed, missing or added words are scored as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotide.llm.words import PUNCTUATION, SPACE, Words, find_words, shingles, text_slices

#: An item counts as leaked if so much of it aligns.
SIMILARITY = 0.8
SEED_WORDS = 4
#: A seed is rare if at least so many of its words are rare in the benchmark.
RARE_WORDS = 2
#: Words that occur in more than this share of the items are common.
COMMON_SHARE = 0.05
#: Items whose text is sent to the tasks at once; larger benchmarks are searched in turns.
ITEMS_PER_TURN = 50_000
_SEPARATORS = SPACE + PUNCTUATION
#: Cells that an alignment step works on at once.
_ALIGN_CELLS = 1 << 17
#: Scores are single-precision sums.
_ROUNDING = 1e-6


@dataclass
class SeedIndex:
    """The words of a set of items, and their seeds sorted by hash.

    ``filter`` marks the leading bits of the seeds' hashes, to rule out most other runs fast.
    """

    words: np.ndarray
    first: np.ndarray
    seed: np.ndarray
    seed_item: np.ndarray
    seed_at: np.ndarray
    seed_words: int
    filter: np.ndarray

    @classmethod
    def build(cls, texts: list[str | None], seed_words: int) -> SeedIndex:
        runs = [(row, find_words(data, borders, _SEPARATORS)) for row, data, borders
                in text_slices(pa.array(texts, pa.string()))]
        words = np.concatenate([w.hash for _, w in runs] or [np.zeros(0, np.uint64)])
        owner = np.concatenate([w.text_of() + row for row, w in runs] or [np.zeros(0, np.int64)])
        first = np.searchsorted(owner, np.arange(len(texts) + 1))
        pairs = np.unique(np.stack([words, owner.astype(np.uint64)]), axis=1)
        values, spread = np.unique(pairs[0], return_counts=True)
        rare = np.append(spread <= max(1, COMMON_SHARE * len(texts)), False)
        is_rare = rare[np.searchsorted(values, words)]
        seeds, items, places = [], [], []
        for i in range(len(texts)):
            own = words[first[i]:first[i + 1]]
            if len(own) < seed_words:
                continue
            weight = np.convolve(is_rare[first[i]:first[i + 1]], np.ones(seed_words, int), "valid")
            chosen = np.flatnonzero(weight >= RARE_WORDS)
            if not len(chosen):
                chosen = np.flatnonzero(weight == weight.max())
            seeds.append(shingles(own, seed_words)[chosen])
            items.append(np.full(len(chosen), i))
            places.append(chosen)
        seed = np.concatenate(seeds or [np.zeros(0, np.uint64)])
        order = np.argsort(seed, kind="stable")
        bits = np.zeros(1 << 20, dtype=bool)
        bits[(seed >> np.uint64(44)).astype(np.int64)] = True
        pick = lambda x: np.concatenate(x or [np.zeros(0, np.int64)])[order]
        return cls(words, first, seed[order], pick(items), pick(places), seed_words, bits)

    def candidates(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, item and the word where the item would begin, for each place to align."""
        hashes = shingles(words.hash, self.seed_words)
        at = np.flatnonzero(self.filter[(hashes >> np.uint64(44)).astype(np.int64)])
        low = np.searchsorted(self.seed, hashes[at], "left")
        count = np.searchsorted(self.seed, hashes[at], "right") - low
        at, low = at[count > 0], low[count > 0]
        count = count[count > 0]
        text = np.searchsorted(words.first, at, "right") - 1
        inside = at + self.seed_words <= words.first[text + 1]
        at, low, count, text = at[inside], low[inside], count[inside], text[inside]
        which = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(
            np.cumsum(count) - count, count)
        item = self.seed_item[which]
        begin = np.repeat(at, count) - self.seed_at[which]
        text = np.repeat(text, count)
        # Seeds of one copy agree on where it begins; edits shift them by a few words.
        near = begin // np.maximum(8, (self.first[item + 1] - self.first[item]) // 2)
        _, one = np.unique(np.stack([text, item, near]), axis=1, return_index=True)
        return text[one], item[one], begin[one]


def align(items: np.ndarray, passages: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Best local alignment of each item with its passage, as a share of the item's words.

    Both are rows of word hashes padded with different values. A matching word counts 1; a
    changed, missing or added one costs 0.5, so the score is at most the share that matches.
    """
    cost = np.float32(0.5)
    ramp = cost * np.arange(passages.shape[1] + 1, dtype=np.float32)
    row = np.zeros((len(items), passages.shape[1] + 1), dtype=np.float32)
    best = np.zeros(len(items), dtype=np.float32)
    for i in range(items.shape[1]):
        same = items[:, i, None] == passages
        new = np.zeros_like(row)
        new[:, 1:] = np.maximum(np.where(same, row[:, :-1] + 1, row[:, :-1] - cost),
                                row[:, 1:] - cost)
        np.maximum(new, 0, out=new)
        # Words added to the passage: carry the best score of the row to the right.
        row = np.maximum.accumulate(new + ramp, axis=1) - ramp
        np.maximum(best, row.max(axis=1), out=best)
    return best / np.maximum(length, 1)


def _scores(index: SeedIndex, words: Words, text: np.ndarray, item: np.ndarray,
            begin: np.ndarray) -> np.ndarray:
    """Alignment score of each candidate; candidates of similar length are aligned together."""
    length = index.first[item + 1] - index.first[item]
    scores = np.zeros(len(item), dtype=np.float32)
    order = np.argsort(length, kind="stable")
    a = 0
    while a < len(order):
        b = len(order)
        widest = lambda b: int(length[order[b - 1]])
        while b - a > 1 and (b - a) * widest(b) * 3 > _ALIGN_CELLS:
            b = a + (b - a) // 2
        rows, longest = order[a:b], widest(b)
        place = np.arange(longest)
        own = index.words[np.minimum(index.first[item[rows], None] + place, len(index.words) - 1)]
        own = np.where(place < length[rows, None], own, np.uint64(0))
        # The passage leaves room for as many added words as half the item on either side.
        spot = begin[rows, None] - longest // 2 + np.arange(2 * longest + 1)
        there = words.hash[np.clip(spot, 0, len(words.hash) - 1)]
        inside = (spot >= words.first[text[rows], None]) & (spot < words.first[text[rows] + 1, None])
        scores[rows] = align(own, np.where(inside, there, np.uint64(1)), length[rows])
        a = b
    return scores


def find_leaks(documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY,
               seed_words: int = SEED_WORDS) -> DataFrame:
    """Pairs of documents and the benchmark items they hold: ``doc_id, item_id, similarity``.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``. The
    benchmark is a stated set that is searched in turns of at most ``ITEMS_PER_TURN`` items.
    Case and punctuation do not matter. Items of fewer than ``seed_words`` words and null
    texts match nothing. A document that holds an item several times is reported once, with
    the best score; repeated rows of either table give one pair.
    """
    found = None
    for names, sent in _turns(benchmark, seed_words):
        pairs = _search(documents, sent, names, similarity)
        found = pairs if found is None else found.union(pairs)
    return found.groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"))


def drop_leaks(documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY,
               seed_words: int = SEED_WORDS) -> DataFrame:
    """The documents that hold no item as ``find_leaks`` would report it, unchanged."""
    for _, sent in _turns(benchmark, seed_words):
        def best(texts: pa.Array) -> pa.Array:
            scores = np.zeros(len(texts))
            for text, _, score in _aligned(sent.value, texts):
                np.maximum.at(scores, text, score)
            return pa.array(scores)

        best.__annotations__ = {"texts": pa.Array, "return": pa.Array}
        documents = documents.where(F.arrow_udf(best, "double")("text") < similarity - _ROUNDING)
    return documents


def _turns(benchmark: DataFrame, seed_words: int) -> Iterator[tuple[pa.Array, Broadcast]]:
    """Item ids and the broadcast seed index of each turn's items."""
    items = benchmark.select("item_id", "text").distinct()
    turns = max(1, -(-items.count() // ITEMS_PER_TURN))
    for turn in range(turns):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(turns)) == turn).collect()
        index = SeedIndex.build([r["text"] for r in rows], seed_words)
        yield (pa.array([r["item_id"] for r in rows], pa.int64()),
               benchmark.sparkSession.sparkContext.broadcast(index))


def _aligned(index: SeedIndex, texts: pa.Array
             ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, item and score of all places in ``texts`` where a seed was found."""
    for row, data, borders in text_slices(texts):
        words = find_words(data, borders, _SEPARATORS)
        text, item, begin = index.candidates(words)
        if len(text):
            yield text + row, item, _scores(index, words, text, item, begin)


def _search(documents: DataFrame, sent: Broadcast, names: pa.Array, similarity: float
            ) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, item, score in _aligned(sent.value, batch.column(1)):
                hit = score >= similarity - _ROUNDING
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text[hit])), names.take(pa.array(item[hit])),
                     pa.array(score[hit].astype(float))],
                    names=["doc_id", "item_id", "similarity"])

    return documents.select("doc_id", "text").mapInArrow(
        search, "doc_id long, item_id long, similarity double")
