"""All ordered pairs within a group, spread over tiles.

A distance matrix is quadratic in the stations of a provider. Joining a provider's
stations with themselves on the provider alone would put every pair of a provider in
one task. Instead each station is hashed to one of ``T`` tiles and the pairs are
produced by an equi-join on ``(group, src_tile, dst_tile)``: each of the ``T*T`` tile
pairs is an independent task holding about ``(n/T)^2`` pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TARGET_TILE_ROWS = 2_000


def tiles_for(df: DataFrame, group_cols: list[str], target: int = TARGET_TILE_ROWS) -> int:
    """Tile count so that the largest group has about ``target`` members per tile."""
    largest = (df.groupBy(*group_cols).count().agg(F.max("count")).first()[0]) or 0
    return max(1, math.ceil(largest / target))


def ordered_pairs(df: DataFrame, group_cols: list[str], key_col: str,
                  value_cols: list[str], tiles: int | None = None) -> DataFrame:
    """Every ordered pair ``(src, dst)`` of rows sharing ``group_cols``, self included.

    Output columns: the group columns, ``src``, ``dst`` and ``src_<v>``, ``dst_<v>``
    for each value column.
    """
    if tiles is None:
        tiles = tiles_for(df, group_cols)
    tile = F.pmod(F.xxhash64(F.col(key_col)), F.lit(tiles))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tiles - 1).cast("long")))
    src = df.select(*group_cols, F.col(key_col).alias("src"),
                    *[F.col(v).alias(f"src_{v}") for v in value_cols],
                    tile.alias("_src_tile"), every.alias("_dst_tile"))
    dst = df.select(*group_cols, F.col(key_col).alias("dst"),
                    *[F.col(v).alias(f"dst_{v}") for v in value_cols],
                    tile.alias("_dst_tile"), every.alias("_src_tile"))
    return (src.join(dst, [*group_cols, "_src_tile", "_dst_tile"])
            .drop("_src_tile", "_dst_tile"))
