"""Nearest vectors by cosine, as a block matrix join with exact results.

Vectors are scaled to length one and rounded to 8-bit whole numbers. Multiplying a tile of
queries with a tile of candidates gives all their cosines up to a known rounding error. Only
pairs that could still be among a query's nearest are computed again from the original
vectors, and each task keeps the best few for each query.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NEAREST = 5
#: Queries sent to the tasks at once; a larger query set is searched in turns.
QUERIES_PER_TURN = 20_000
_TILE = 1024
_PAIRS = 1 << 16


@dataclass
class Vectors:
    """Vectors of one length: originals, their norms, and rounded unit vectors.

    ``units`` holds whole numbers between -127 and 127 as floats, whose products a matrix
    multiplication adds up exactly; ``scale`` turns them into unit vectors with an error of
    at most ``error``.
    """

    ids: np.ndarray
    values: np.ndarray
    norm: np.ndarray
    units: np.ndarray
    scale: np.ndarray
    error: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, values: np.ndarray) -> Vectors:
        largest = np.abs(values).max(axis=1)
        # Scaling first keeps very large and very small components from overflowing.
        scaled = values / largest[:, None]
        norm = np.sqrt(np.einsum("ij,ij->i", scaled, scaled))
        unit = scaled / norm[:, None]
        scale = np.abs(unit).max(axis=1) / 127
        rounded = np.rint(unit / scale[:, None])
        error = np.sqrt(((unit - rounded * scale[:, None]) ** 2).sum(axis=1))
        return cls(ids, scaled, norm, rounded.astype(np.float32), scale, error)

    def part(self, a: int, b: int) -> Vectors:
        return Vectors(*(x[a:b] for x in (self.ids, self.values, self.norm, self.units,
                                          self.scale, self.error)))


def by_length(ids: pa.Array, vectors: pa.Array) -> dict[int, Vectors]:
    """Usable vectors grouped by their length.

    Vectors that are null, empty or zero, or hold null or non-finite components, are left out.
    """
    sizes = vectors.value_lengths().fill_null(0).to_numpy()
    found = {}
    for size in np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == size)
        values = (vectors.take(pa.array(rows)).flatten().cast(pa.float64())
                  .to_numpy(zero_copy_only=False).reshape(-1, size))
        good = np.isfinite(values).all(axis=1) & (values != 0).any(axis=1)
        if good.any():
            own = ids.take(pa.array(rows[good])).to_numpy(zero_copy_only=False)
            found[size] = Vectors.build(own, values[good])
    return found


class BestPairs:
    """The ``k`` best candidates seen so far for each query."""

    def __init__(self, queries: Vectors, k: int):
        self.queries, self.k = queries, k
        self.pairs = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        self.worst = np.full(len(queries.ids), -np.inf)

    def add(self, candidates: Vectors) -> None:
        for a in range(0, len(self.queries.ids), _TILE):
            some = self.queries.part(a, a + _TILE)
            near = (some.units @ candidates.units.T) * np.outer(some.scale, candidates.scale)
            error = some.error[:, None] + (1 + some.error[:, None]) * candidates.error + 1e-6
            own = some.ids[:, None] == candidates.ids
            near[own] = -np.inf
            # At least k candidates reach the k-th best lower bound, so others need as much.
            least = self.worst[a:a + _TILE]
            if near.shape[1] >= self.k:
                sure = -np.partition(-(near - error), self.k - 1, axis=1)[:, self.k - 1]
                least = np.maximum(least, sure)
            query, other = np.nonzero((near + error >= least[:, None]) & ~own)
            score = np.concatenate([np.zeros(0)] + [
                np.einsum("ij,ij->i", some.values[query[i:i + _PAIRS]],
                          candidates.values[other[i:i + _PAIRS]])
                for i in range(0, len(query), _PAIRS)])
            score /= some.norm[query] * candidates.norm[other]
            self._merge(query + a, candidates.ids[other], score)

    def _merge(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        query, ids, score = (np.concatenate(x) for x in zip(self.pairs, (query, ids, score)))
        order = np.lexsort((ids, -score, query))
        query, ids, score = query[order], ids[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = place < self.k
        self.pairs = query[kept], ids[kept], score[kept]
        full = place == self.k - 1
        self.worst[query[full]] = score[full]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEAREST) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest cosine to each query.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id, rank, vec_id, score``,
    nearest first and ties to the smaller id. Rows with the query's own id never count, nor do
    vectors of another length or without a direction (see ``by_length``); null ids take no
    part. A query id that comes twice is searched once, with the smaller vector. Queries are a
    stated set that is sent to the tasks in turns of bounded size.
    """
    vectors = vectors.where("vec_id is not null").select("vec_id", "embedding")
    queries = (queries.where("vec_id is not null and embedding is not null").groupBy("vec_id")
               .agg(F.min("embedding").alias("embedding")))
    turns = max(1, -(-queries.count() // QUERIES_PER_TURN))
    found = None
    for turn in range(turns):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(turns)) == turn).toArrow()
        rows = rows.combine_chunks()
        column = lambda i: pa.concat_arrays(rows.column(i).chunks) if rows.num_rows else pa.array(
            [], rows.schema.field(i).type)
        sent = vectors.sparkSession.sparkContext.broadcast(by_length(column(0), column(1)))
        best = _search(vectors, sent, k)
        found = best if found is None else found.union(best)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _search(vectors: DataFrame, sent, k: int) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {size: BestPairs(queries, k) for size, queries in sent.value.items()}
        for batch in batches:
            for size, candidates in by_length(batch.column(0), batch.column(1)).items():
                for a in range(0, len(candidates.ids) if size in best else 0, _TILE):
                    best[size].add(candidates.part(a, a + _TILE))
        for b in best.values():
            query, ids, score = b.pairs
            yield pa.RecordBatch.from_arrays(
                [pa.array(b.queries.ids[query]), pa.array(ids), pa.array(score)],
                names=["query_id", "vec_id", "score"])

    return vectors.mapInArrow(search, "query_id long, vec_id long, score double")
