"""K-means on (lon, lat) degrees for many groups at once, with many starts.

Stations are reduced to distinct positions with a weight (stations sharing a position always
share a zone). The starts are settled first, on a hashed sample of each group's positions that is
small enough for a task: every task runs some starts to their end. The best of them then go on
over all positions: every iteration is one Spark job in which each position keeps its
nearest centre and new centres are weighted means. Where the sample holds all positions, which is
any real city, nothing is left to move and one job confirms it.

Only the centre table (groups x starts that go on x k) travels through the driver between iterations; the
positions never do. The result is a fixed point: its assignment no longer changes, so its centres
are exactly the means of their members and every position has a nearest centre.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velotide.profiles import KMEANS_MAX_ITER, KMEANS_RESTARTS, KMEANS_SEED
from velotide.session import run_folder

# Positions per task in an iteration; every position meets starts x k centres.
POSITIONS_PER_TASK = 20_000


# Positions of a group that the starts are settled on.
SAMPLE_POSITIONS = 4_000
# Degrees by which sums in another order can move a centre.
_SAME_PLACE = 1e-11
# Starts that a task settles.
STARTS_PER_TASK = 25


@dataclass
class _Start:
    centres: dict[int, tuple[float, float]]
    fingerprint: int | None = None
    converged: bool = False
    sse: float = float("inf")
    sizes: dict[int, float] | None = None


def _positions(points: DataFrame, group: str) -> DataFrame:
    return (points.groupBy(group, "lon", "lat").agg(F.count(F.lit(1)).cast("double").alias("w"))
            .withColumn("pid", F.xxhash64("lon", "lat")))


def spread_start(rng: np.random.Generator, at: np.ndarray, weight: np.ndarray, k: int) -> np.ndarray:
    """``k`` different positions, each drawn by its squared distance from those before it."""
    chosen = [int(rng.choice(len(at), p=weight / weight.sum()))]
    gap = ((at - at[chosen[0]]) ** 2).sum(1)
    while len(chosen) < k:
        odds = gap * weight
        chosen.append(int(rng.choice(len(at), p=odds / odds.sum())))
        gap = np.minimum(gap, ((at - at[chosen[-1]]) ** 2).sum(1))
    return at[chosen]


def settle(at: np.ndarray, weight: np.ndarray, centres: np.ndarray, max_iter: int
           ) -> tuple[float, np.ndarray]:
    """Run a start to its fixed point; an emptied zone makes it worthless."""
    zone = np.full(len(at), -1)
    for _ in range(max_iter):
        distance = ((at[:, None] - centres) ** 2).sum(2)
        nearest = distance.argmin(1)
        if (nearest == zone).all():
            return float((distance[np.arange(len(at)), zone] * weight).sum()), centres
        zone = nearest
        size = np.bincount(zone, weight, len(centres))
        if not size.all():
            return float("inf"), centres
        centres = np.stack([np.bincount(zone, weight * x, len(centres)) / size for x in at.T], 1)
    return float("inf"), centres


def _settled_starts(pos: DataFrame, group: str, k: int | Column, restarts: int, max_iter: int,
                    seed: int) -> DataFrame:
    """The best of every few starts over a sample of each group: ``g``, ``part``, ``cs`` (centres)."""
    order = Window.partitionBy(group).orderBy("pid", "lon", "lat")
    sample = (pos.withColumn("k", k if isinstance(k, Column) else F.lit(k))
              .withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= SAMPLE_POSITIONS)
              .groupBy(group, "k")
              .agg(F.sort_array(F.collect_list(F.struct("lon", "lat", "w"))).alias("at")))
    parts = -(-restarts // STARTS_PER_TASK)

    def run(table: pd.DataFrame) -> pd.DataFrame:
        out = []
        for name, count, at, part in table.itertuples(index=False):
            data = np.array([(p["lon"], p["lat"], p["w"]) for p in at])
            place, weight = data[:, :2], data[:, 2]
            middle = place.mean(0)  # small numbers keep the squares exact
            rng = np.random.default_rng((seed, part))
            tries = min(STARTS_PER_TASK, restarts - part * STARTS_PER_TASK)
            _, centres = min((settle(place - middle, weight, spread_start(
                rng, place - middle, weight, min(count, len(place))), max_iter)
                for _ in range(tries)), key=lambda r: r[0])
            out.append((name, part, [(i, *c) for i, c in enumerate((centres + middle).tolist())]))
        return pd.DataFrame(out, columns=["g", "part", "cs"])

    # A row is much work, so rows are dealt out evenly and their number is kept.
    work = (sample.select(F.col(group).alias("g"), "k", "at", F.explode(
        F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
            .repartition(pos.sparkSession.sparkContext.defaultParallelism))
    return work.mapInPandas(lambda batches: map(run, batches),
                            "g string, part int, cs array<struct<zone:int,cx:double,cy:double>>")


_CENTRE_SCHEMA = "g string, run int, cs array<struct<zone:int,cx:double,cy:double>>"


def _centre_frame(spark: SparkSession, starts: dict, only_active: bool = True) -> DataFrame:
    """One row per (group, start) holding its centres as an array.

    Built from an Arrow table, so it becomes a local relation without Python workers.
    """
    keys = [(g, run, s) for (g, run), s in starts.items() if not (only_active and s.converged)]
    table = pa.table({
        "g": pa.array([g for g, _, _ in keys], pa.string()),
        "run": pa.array([run for _, run, _ in keys], pa.int32()),
        "cs": pa.array([[{"zone": z, "cx": c[0], "cy": c[1]} for z, c in sorted(s.centres.items())]
                        for _, _, s in keys],
                       pa.list_(pa.struct([("zone", pa.int32()), ("cx", pa.float64()),
                                           ("cy", pa.float64())]))),
    })
    return spark.createDataFrame(table.to_pandas(), _CENTRE_SCHEMA)


def _assign(pos: DataFrame, centres: DataFrame, group: str) -> DataFrame:
    """Nearest centre of every (group, start, position), ties to the smaller zone.

    The centre rows are bounded by groups x starts and broadcast; the nearest centre
    is an array expression per row, so assignment needs no shuffle.
    """
    near = F.array_min(F.transform(
        "cs", lambda c: F.struct(
            (F.pow(F.col("lon") - c["cx"], 2) + F.pow(F.col("lat") - c["cy"], 2)).alias("d2"),
            c["zone"].alias("zone"))))
    return (pos.join(F.broadcast(centres.withColumnRenamed("g", group)), group)
            .select(group, "run", "pid", "lon", "lat", "w", near.alias("m"))
            .select(group, "run", "pid", "lon", "lat", "w", F.col("m.zone").alias("zone"),
                    F.col("m.d2").alias("d2")))


def kmeans(points: DataFrame, group: str, k: int | Column, restarts: int = KMEANS_RESTARTS,
           max_iter: int = KMEANS_MAX_ITER, seed: int = KMEANS_SEED) -> DataFrame:
    """Best k-means partition per group of ``points`` (group, lon, lat, ...).

    ``k`` is one number for all groups, or an expression of the ``group`` column.
    Returns one row per distinct (group, lon, lat) with its ``zone`` (0-based int) and
    the zone's centroid ``cx``, ``cy``. Raises ``RuntimeError`` if a group has no start that
    converges within ``max_iter`` iterations with all its zones filled.
    """
    spark = points.sparkSession
    folder = run_folder(spark, "kmeans")
    _positions(points, group).write.parquet(folder)
    pos = spark.read.parquet(folder)
    pos = pos.coalesce(max(1, math.ceil(pos.count() / POSITIONS_PER_TASK)))
    starts = {(r["g"], r["part"]): _Start({c["zone"]: (c["cx"], c["cy"]) for c in r["cs"]})
              for r in _settled_starts(pos, group, k, restarts, max_iter, seed).collect()}

    for _ in range(max_iter):
        if all(s.converged for s in starts.values()):
            break
        assigned = _assign(pos, _centre_frame(spark, starts), group)
        stats = (assigned.groupBy(group, "run", "zone")
                 .agg((F.sum(F.col("w") * F.col("lon")) / F.sum("w")).alias("mx"),
                      (F.sum(F.col("w") * F.col("lat")) / F.sum("w")).alias("my"),
                      F.sum(F.col("w") * F.col("d2")).alias("sse"), F.sum("w").alias("n"),
                      F.bit_xor(F.xxhash64("pid", "zone")).alias("fp"))
                 .collect())
        fresh: dict[tuple[str, int], list] = {}
        for r in stats:
            fresh.setdefault((r[group], r["run"]), []).append(r)
        for key, rows in fresh.items():
            s = starts[key]
            fp = 0
            for r in rows:
                fp ^= r["fp"]
            s.sse = sum(r["sse"] for r in rows)
            s.sizes = {r["zone"]: r["n"] for r in rows}
            moved = max(math.dist(s.centres[r["zone"]], (r["mx"], r["my"])) for r in rows)
            if fp == s.fingerprint or moved < _SAME_PLACE:
                s.converged = True
                continue
            s.fingerprint = fp
            for r in rows:
                s.centres[r["zone"]] = (r["mx"], r["my"])

    best: dict[str, tuple[int, _Start]] = {}
    for (g, run), s in starts.items():
        full = s.sizes is not None and len(s.sizes) == len(s.centres)
        score = (not (s.converged and full), s.sse, run)
        if g not in best or score < best[g][0]:
            best[g] = (score, run, s)
    failed = sorted(str(g) for g, (score, _, _) in best.items() if score[0])
    if failed:
        raise RuntimeError(f"no k-means start converged within {max_iter} iterations for "
                           + ", ".join(failed))
    chosen = {(g, run): s for g, (_, run, s) in best.items()}
    assigned = _assign(pos, _centre_frame(spark, chosen, only_active=False), group)
    means = (assigned.groupBy(group, "zone")
             .agg((F.sum(F.col("w") * F.col("lon")) / F.sum("w")).alias("cx"),
                  (F.sum(F.col("w") * F.col("lat")) / F.sum("w")).alias("cy")))
    return assigned.select(group, "lon", "lat", "zone").join(means, [group, "zone"])
