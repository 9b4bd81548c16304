"""Zones of equal size: sizes, exchanges that could still help, and the best of random starts."""

from __future__ import annotations

import json
import os
from itertools import combinations

import numpy as np
import pytest

from velotide.operators.balanced import exchange
from velotide.operators.zones import equal_zones
from velotide.plans import datasets, inputs, zones


def _held_exchanges(at, zone, k):
    """The most that exchanging two points can lower the sum with the means held."""
    means = np.array([at[zone == z].mean(0) for z in range(k)])
    own = ((at[:, None] - means) ** 2).sum(2)
    best = 0.0
    for a, b in combinations(range(k), 2):
        best = max(best, (own[zone == a, a] - own[zone == a, b]).max()
                   + (own[zone == b, b] - own[zone == b, a]).max())
    return best


def test_zones_of_stored_stations(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    found = zones.zoning_equal_size(spark, base).join(
        inputs.feed_catalogue(spark, base).select("provider", "station_key", "lon", "lat"),
        ["provider", "station_key"]).toPandas()
    assert len(found) == zones.zoned_feed_stations(spark, base).count()
    rng = np.random.default_rng(1)
    for _, own in found.groupby("provider"):
        at, zone = own[["lon", "lat"]].to_numpy(), own.zone_id.astype(int).to_numpy()
        k = zone.max() + 1
        sizes = np.bincount(zone)
        assert k == min(10, len(own)) and sizes.max() - sizes.min() <= 1
        assert (own.n_stations == sizes[zone]).all()
        centroids = np.stack([at[zone == z].mean(0) for z in range(k)])[zone]
        assert np.allclose(own[["centroid_lon", "centroid_lat"]], centroids)
        assert _held_exchanges(at, zone, k) < 1e-12
        cost = ((at - centroids) ** 2).sum()
        others = [exchange(at - at.mean(0), rng.permutation(len(at)) % k, k) for _ in range(100)]
        assert cost <= 1.01 * min(others)


def test_few_and_shared_positions(spark):
    rows = [("p", f"s{i}", 1.0, 2.0) for i in range(7)] + [("q", "a", 0.0, 0.0), ("q", "b", 3.0, 0.0)]
    frame = spark.createDataFrame(rows, "g string, station string, lon double, lat double")
    got = equal_zones(frame, "g", "station", 3, restarts=2).collect()
    assert sorted(r.n_stations for r in got if r.g == "p") == [2, 2, 2, 2, 3, 3, 3]
    assert {(r.station, r.zone_id) for r in got if r.g == "q"} == {("a", "0"), ("b", "1")}


def test_a_given_size_must_fit(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.01")
    with pytest.raises(ValueError, match="zones of 50"):
        zones.zoning_equal_size(spark, base, 3, zone_size=50)
    datasets.export_equal_zones(spark, base, str(tmp_path), 2)
    for folder in (tmp_path / "zones").glob("provider=*"):
        (file,) = folder.glob("*.txt")
        sizes = [z["n_nodes"] for z in json.loads(file.read_text("utf-8"))["zones"]]
        assert len(sizes) == 2 and abs(sizes[0] - sizes[1]) <= 1
