"""Language identification with rank-order profiles of character n-grams.

A language's profile ranks the n-grams (one to three characters, ends of words marked) that
are most frequent in its training texts. A document's own most frequent n-grams are ranked
the same way; the out-of-place distance to a profile adds up how far each n-gram's rank is
from its rank there, and the nearest profile names the language.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 300
UNDETERMINED = "und"
_SLICE_CHARS = 1 << 17
_BITS = 21
_UNUSED = (1 << _BITS) - 1


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """N-gram codes of all ``texts`` and the text of each.

    Characters that are not letters end a word. A code packs three characters of 21 bits;
    zero stands for the end of a word, and ``_UNUSED`` fills the places of shorter n-grams.
    """
    raw = [t.lower().encode("utf-32-le", "surrogatepass") for t in texts]
    gap = b"\0\0\0\0"
    chars = np.frombuffer(gap + b"".join(r + gap for r in raw), dtype=np.uint32)
    owner = np.repeat(np.arange(-1, len(raw)), [1, *(len(r) // 4 + 1 for r in raw)])
    letter = _letters()[chars]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[0] = True
    c, owner = np.where(letter, chars, 0).astype(np.int64)[keep], owner[keep]
    whole = c != 0
    pair = c[:-1] << _BITS | c[1:]
    middle = whole[1:-1]
    return (np.concatenate([c[whole] | _UNUSED << 2 * _BITS | _UNUSED << _BITS,
                            pair | _UNUSED << 2 * _BITS,
                            (c[:-2] << 2 * _BITS | pair[1:])[middle]]),
            np.concatenate([owner[whole], owner[1:], owner[1:-1][middle]]))


def _text_runs(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Texts in runs of about 130,000 characters; null becomes empty."""
    pa.default_memory_pool().release_unused()  # what the last batch of texts took
    run: list[str] = []
    size = first = 0
    for i, text in enumerate(texts):
        value = text.as_py() or ""
        run.append(value)
        size += len(value)
        if size >= _SLICE_CHARS:
            yield first, run
            run, size, first = [], 0, i + 1
    if run:
        yield first, run


def learn_profiles(documents: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """The ``size`` most frequent n-grams of each language: ``lang``, ``gram``, ``rank``.

    Reads ``text`` and ``lang`` of all rows; rows without text or language teach nothing.
    N-grams of equal count rank by code. Counts are summed inside each task first.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, dict[int, int]] = defaultdict(lambda: defaultdict(int))
        for batch in batches:
            langs = batch.column(1)
            for first, run in _text_runs(batch.column(0)):
                gram, owner = _grams(run)
                names, ids = np.unique([x.as_py() for x in langs[first:first + len(run)]],
                                       return_inverse=True)
                owner = ids[owner]
                for i, name in enumerate(names):
                    values, counts = np.unique(gram[owner == i], return_counts=True)
                    into = totals[str(name)]
                    for g, n in zip(values.tolist(), counts.tolist()):
                        into[g] += n
        for name, grams in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(grams)), pa.array(grams.keys(), pa.int64()),
                 pa.array(grams.values(), pa.int64())], names=["lang", "gram", "n"])

    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return (documents.where("text is not null and lang is not null").select("text", "lang")
            .mapInArrow(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            .withColumn("rank", F.row_number().over(order) - 1)
            .where(F.col("rank") < size).select("lang", "gram", "rank"))


def language_column(profiles: DataFrame, text: str = "text", size: int = PROFILE_SIZE):
    """A column ``struct<lang_pred string, score double>`` for the texts of column ``text``.

    ``score`` is 1 for a text ranked like the profile and 0 for one that shares nothing with
    it. A text that is null or has no letter gets ``und`` and score 0, as does every text
    where no profile exists. Equally near languages: the smallest name. The profiles (at
    most ``size`` rows a language) are collected and sent to the tasks.
    """
    rows = profiles.collect()
    langs = sorted({r["lang"] for r in rows})
    grams = np.array(sorted({r["gram"] for r in rows}), dtype=np.int64)
    # The last row stands for n-grams that no profile holds.
    ranks = np.full((len(grams) + 1, len(langs)), -1, dtype=np.int32)
    for r in rows:
        ranks[np.searchsorted(grams, r["gram"]), langs.index(r["lang"])] = r["rank"]

    def predict(texts: pa.Array) -> pa.Array:
        names: list[str] = []
        scores: list[float] = []
        for _, run in _text_runs(texts):
            gram, owner = _grams(run)
            order = np.argsort(owner, kind="stable")
            gram, borders = gram[order], np.searchsorted(owner[order], np.arange(len(run) + 1))
            for a, b in zip(borders[:-1].tolist(), borders[1:].tolist()):
                if a == b or not langs:
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                own, counts = np.unique(gram[a:b], return_counts=True)
                own = own[np.argsort(-counts, kind="stable")[:size]]
                at = np.searchsorted(grams, own)
                at[(at == len(grams)) | (grams[np.minimum(at, len(grams) - 1)] != own)] = len(grams)
                there = ranks[at]
                off = np.where(there < 0, size, np.abs(there - np.arange(len(own))[:, None]))
                total = off.sum(axis=0)
                best = int(total.argmin())
                names.append(langs[best])
                scores.append(float(1 - total[best] / (size * len(own))))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()),
                                           pa.array(scores, pa.float64())],
                                          names=["lang_pred", "score"])

    # The type hints must be classes, which postponed annotations are not.
    predict.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(predict, "lang_pred string, score double")(text)
