"""Uniformly shuffled shards of exact size.

Sequentially dealt random shards differ in size. Here the number of rows that each block of
input sends to each piece of output is drawn first, from the hypergeometric distribution that
a perfect shuffle of all rows would follow. Each block then permutes its rows and deals them
out by its drawn counts, and each piece permutes what it got. Together this is a uniform
shuffle of the whole table in which every output size is known in advance.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARDS = 8
SEED = 17
ROWS_PER_BLOCK = 10_000
#: Bounds the drawn matrix at a million numbers; beyond it, blocks grow with the table.
MAX_BLOCKS = 1000


def even_sizes(total: int, parts: int) -> list[int]:
    """``total`` in ``parts`` whole numbers that are at most one apart."""
    return [(total * (i + 1)) // parts - (total * i) // parts for i in range(parts)]


def draw_exchange(blocks: list[int], pieces: list[int], seed: int = SEED) -> np.ndarray:
    """Rows that each block sends to each piece in a uniform shuffle (blocks x pieces)."""
    rng, left = np.random.default_rng(seed), np.array(pieces, dtype=np.int64)
    sent = np.zeros((len(blocks), len(pieces)), dtype=np.int64)
    for i, rows in enumerate(blocks):
        sent[i] = rng.multivariate_hypergeometric(left, rows, method="marginals")
        left -= sent[i]
    return sent


def shard(rows: DataFrame, key: list[str], shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the place in its shard, from 0, without gaps).

    Shard sizes differ by at most one row. ``key`` names columns that tell rows apart; the same
    rows, keys and seed give the same shards. Rows with equal keys are dealt like any others,
    so copies may land in different shards. Columns named ``shard`` or ``slot`` are replaced.
    """
    spark, columns = rows.sparkSession, [c for c in rows.columns if c not in ("shard", "slot")]
    total = rows.count()
    n = max(1, min(-(-total // ROWS_PER_BLOCK), MAX_BLOCKS))
    mixed = lambda i: F.xxhash64(F.lit(seed + i), *key)
    rows = rows.select(F.pmod(mixed(0), F.lit(n)).alias("block"), mixed(1).alias("before"),
                       mixed(2).alias("after"), F.struct(*columns).alias("row"))
    counts = {r["block"]: r["count"] for r in rows.groupBy("block").count().collect()}
    per_shard = -(-n // shards)
    pieces = [size for whole in even_sizes(total, shards) for size in even_sizes(whole, per_shard)]
    sent = draw_exchange([counts.get(i, 0) for i in range(n)], pieces, seed)
    borders = spark.createDataFrame(
        [(i, row) for i, row in enumerate(np.cumsum(sent, axis=1).tolist())],
        "block long, borders array<long>")
    first = [0, *np.cumsum(pieces).tolist()]
    starts = F.array(*(F.lit(first[i] - first[i - i % per_shard]) for i in range(len(pieces))))

    local = Window.partitionBy("block").orderBy("before", *(f"row.{k}" for k in key))
    again = Window.partitionBy("piece").orderBy("after", *(f"row.{k}" for k in key))
    return (rows.withColumn("place", F.row_number().over(local)).join(borders, "block")
            .select("row", "after", F.size(F.filter("borders", lambda b: b < F.col("place")))
                    .alias("piece"))
            .withColumn("slot", F.get(starts, F.col("piece")) - 1 + F.row_number().over(again))
            .select("row.*", F.floor(F.col("piece") / per_shard).cast("int").alias("shard"), "slot"))
