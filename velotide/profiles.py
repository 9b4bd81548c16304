"""Provider profiles and dataset constants.

These values define the datasets; they are arguments with defaults everywhere, so a
caller can run the same operators over other systems or ranges.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

# Trip providers whose trip files name stations by the feed's station_id rather than
# by its short_name.
FEED_ID_KEYED_PROVIDERS: tuple[str, ...] = ("cedarbay",)

# Earth radius in metres for station-to-station distances, and for distances between
# zone centroids.
STATION_EARTH_RADIUS_M = 6_378_100.0
ZONE_EARTH_RADIUS_M = 6_371_008.8

# Flow datasets: 10-minute bins over the trip span.
FLOW_START = datetime(2022, 1, 1)
FLOW_END = datetime(2023, 1, 1)
FLOW_BIN_SECONDS = 600
MIN_TRIP_SECONDS = 60

# Occupancy datasets: 10-minute bins over the snapshot span.
OCCUPANCY_START = datetime(2022, 1, 1)
OCCUPANCY_END = datetime(2022, 4, 1)
OCCUPANCY_BIN_SECONDS = 600

# Demand datasets: 4-hour buckets aligned to local midnight.
DEMAND_BUCKET_SECONDS = 4 * 3600

# Flow dataset families: subset sizes and named ranges (training, evaluation).
SUBSET_SIZES: tuple[int, ...] = (10, 20, 40)


@dataclass(frozen=True)
class Split:
    name: str
    start: datetime
    end: datetime


FLOW_SPLITS: tuple[Split, ...] = (
    Split("train", datetime(2022, 1, 1), datetime(2022, 6, 3)),
    Split("eval", datetime(2022, 6, 3), datetime(2022, 7, 4)),
)

# Ranges to train and to judge models on, and the regions whose stations they cover.
MODEL_SPLITS: tuple[Split, ...] = (
    Split("training", datetime(2022, 3, 1), datetime(2022, 8, 1)),
    Split("evaluation", datetime(2022, 8, 1), datetime(2022, 9, 1)),
)
ZONE_FLOW_REGIONS: tuple[str, ...] = ("70", "71", "73", "74", "76", "77")

OCCUPANCY_SPLITS: tuple[Split, ...] = (
    Split("training", datetime(2022, 1, 1), datetime(2022, 3, 1)),
    Split("evaluation", datetime(2022, 3, 1), datetime(2022, 4, 1)),
)

# Legacy trip files: the layout's 15 columns in file order.
LEGACY_COLUMNS: tuple[str, ...] = (
    "tripduration", "starttime", "stoptime", "start station id", "start station name",
    "start station latitude", "start station longitude", "end station id",
    "end station name", "end station latitude", "end station longitude", "bikeid",
    "usertype", "birth year", "gender",
)

# Zoning.
DEFAULT_ZONES = 10
KMEANS_RESTARTS = 100
KMEANS_MAX_ITER = 30_000
KMEANS_SEED = 0
# Equal sizes make for more poor starts, so more are tried.
EQUAL_ZONE_RESTARTS = 300
SNAPSHOT_ZONES = 10
SNAPSHOT_SMALL_ZONE = 5


@dataclass(frozen=True)
class ZoneSetting:
    """Number of zones, and the size up to which first zones are kept (None: keep none)."""

    zones: int
    small: int | None = None


CITY_ZONES: dict[str, ZoneSetting] = {"avonford": ZoneSetting(3), "kelmouth": ZoneSetting(2, 2)}
OTHER_CITY_ZONES = ZoneSetting(3)

# Station history: capacity must exceed this to be a usable dock.
HISTORY_MIN_CAPACITY = 5
