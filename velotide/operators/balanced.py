"""Divide points into compact zones whose sizes differ by one at most.

K-means lets zones grow with density. Here the sizes are fixed: from a start, the pair of points
whose exchange lowers the sum of squared distances most changes zones, as does a point that leaves
a larger zone for a smaller one, until no exchange helps. Both count that the zones' means move
along, which is stricter than comparing distances to fixed means.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotide.operators.kmeans import STARTS_PER_TASK, spread_start

#: Gains below this share of the spread are rounding.
_LEAST_GAIN = 1e-12


def _filled(at: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Zones of equal size, filled by distance: the closest pairs of point and centre first."""
    n, k = len(at), len(centres)
    least, larger = divmod(n, k)
    zone, size = np.full(n, -1), [0] * k
    distance = ((at[:, None] - centres) ** 2).sum(2)
    for pair in np.argsort(distance, axis=None, kind="stable").tolist():
        i, z = divmod(pair, k)
        if zone[i] < 0 and (size[z] < least or size[z] == least and larger > 0):
            larger -= size[z] == least
            zone[i] = z
            size[z] += 1
    return zone


def exchange(at: np.ndarray, zone: np.ndarray, k: int) -> float:
    """Improve ``zone`` in place until no exchange of two points, and no move to a smaller zone,
    lowers the sum of squared distances to the means. Returns that sum."""
    least = _LEAST_GAIN * max(float((at ** 2).sum()), 1e-300)
    members = [np.flatnonzero(zone == z) for z in range(k)]
    means = [at[m].mean(0) for m in members]
    square = (at ** 2).sum(1)
    stale = dict.fromkeys((a, b) for a in range(k) for b in range(a + 1, k))
    while stale:
        a, b = pair = next(iter(stale))
        if len(members[a]) < len(members[b]):
            a, b = b, a
        x, y = members[a], members[b]
        slope, share = 2 * (means[a] - means[b]), 1 / len(x) + 1 / len(y)
        # Gain of exchanging i and j: the slope along their gap, plus their squared gap's share.
        gain = (at[y] @ slope + share * square[y])[None] - (at[x] @ slope - share * square[x])[:, None]
        gain -= 2 * share * (at[x] @ at[y].T)
        best = int(gain.argmax())
        most, i, j = gain.flat[best], best // len(y), best % len(y)
        leave = -np.inf
        if len(x) > len(y):
            left = (((at[x] - means[a]) ** 2).sum(1) * (len(x) / (len(x) - 1))
                    - ((at[x] - means[b]) ** 2).sum(1) * (len(y) / (len(y) + 1)))
            leave = left.max()
        if max(most, leave) <= least:
            del stale[pair]
            continue
        if leave > most:
            i = int(left.argmax())
            members[a], members[b] = np.delete(x, i), np.append(y, x[i])
        else:
            members[a], members[b] = np.append(np.delete(x, i), y[j]), np.append(np.delete(y, j), x[i])
        for z in (a, b):
            means[z] = at[members[z]].mean(0)
            stale |= {(min(z, c), max(z, c)): None for c in range(k) if c != z}
    for z, own in enumerate(members):
        zone[own] = z
    return float(sum(((at[zone == z] - at[zone == z].mean(0)) ** 2).sum() for z in range(k)))


def balanced_zones(points: DataFrame, group: str, key: str, k: int, restarts: int,
                   seed: int) -> DataFrame:
    """``group, key, zone``: the best of ``restarts`` divisions of each group into ``k`` zones.

    Groups of fewer than ``k`` points get one zone for each. A task holds the positions of one
    group, such as a provider's stations, and tries some starts.
    """
    parts = -(-restarts // STARTS_PER_TASK)
    members = points.groupBy(group).agg(
        F.sort_array(F.collect_list(F.struct(key, "lon", "lat"))).alias("at"))

    def run(table: pd.DataFrame) -> pd.DataFrame:
        out = []
        for name, at, part in table.itertuples(index=False):
            place = np.array([(p["lon"], p["lat"]) for p in at])
            place = place - place.mean(0)
            zones = min(k, len(place))
            rng, best = np.random.default_rng((seed, part)), None
            for _ in range(min(STARTS_PER_TASK, restarts - part * STARTS_PER_TASK)):
                if len(np.unique(place, axis=0)) < zones:
                    centres = place[rng.permutation(len(place))[:zones]]
                else:
                    centres = spread_start(rng, place, np.ones(len(place)), zones)
                zone = _filled(place, centres)
                cost = exchange(place, zone, zones)
                if best is None or cost < best[0]:
                    best = cost, zone
            out.append((name, part, best[0], [(p[key], int(z)) for p, z in zip(at, best[1])]))
        return pd.DataFrame(out, columns=["g", "part", "cost", "zones"])

    work = (members.select(F.col(group).alias("g"), "at", F.explode(
        F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
            .repartition(points.sparkSession.sparkContext.defaultParallelism))
    found = work.mapInPandas(lambda batches: map(run, batches),
                             f"g string, part int, cost double, zones array<struct<{key}:string,zone:int>>")
    return (found.groupBy("g").agg(F.min_by("zones", F.struct("cost", "part")).alias("zones"))
            .select(F.col("g").alias(group), F.inline("zones")))
