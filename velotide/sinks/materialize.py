"""Materialise small intermediate results once per session in the shared folder.

Zoning is iterative and its result (one row per station) is read by several
queries. It is written as Parquet under the checkpoint root and read back, which
also cuts the lineage of the iterative plan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotide.session import run_folder
from velotide.sources.tables import table_path

_written: dict[tuple[int, str, str], tuple[str, str]] = {}


def _state(spark: SparkSession, base: str, tables: tuple[str, ...]) -> str:
    """A digest of the tables' files: names, lengths and times of change, no contents."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([table_path(base, t) for t in tables]))
    row = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    return ":".join(map(str, row.first()))


def reuse(spark: SparkSession, name: str, base: str, tables: tuple[str, ...],
          build: Callable[[], DataFrame]) -> DataFrame:
    """The table ``name`` made from the source ``tables`` under ``base``; built and written on
    first use, and again once a file of those tables has changed."""
    memo, state = (id(spark), name, base), _state(spark, base, tables)
    if _written.get(memo, ("", ""))[0] != state:
        path = run_folder(spark, name)
        build().write.parquet(path)
        _written[memo] = (state, path)
    return spark.read.parquet(_written[memo][1])


def forget(spark: SparkSession) -> None:
    """Drop this session's record of materialised tables, so the next call rebuilds
    them. Stored files are left."""
    for memo in [m for m in _written if m[0] == id(spark)]:
        del _written[memo]
