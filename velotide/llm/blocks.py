"""Split large groups so that tasks stay small while all members still meet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_LIMIT = 8192


def meeting_blocks(rows: DataFrame, keys: list[str], member: list[str],
                   limit: int = GROUP_LIMIT) -> DataFrame:
    """Rows of groups of two or more, with a column ``block`` that splits large groups.

    A group of up to ``limit`` rows is one block. A larger group is cut into parts by a hash
    of the ``member`` columns, and each pair of parts shares a block: every two members meet
    in at least one block, and no block holds more than about twice ``limit`` rows.
    """
    sizes = (rows.groupBy(*keys).count().where("count > 1")
             .withColumn("parts", F.ceil(F.col("count") / limit)).drop("count"))
    part = F.pmod(F.xxhash64(F.lit("part"), *member), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    return (rows.join(sizes, keys).withColumn("part", part).withColumn("other", other)
            .withColumn("block", F.least("part", "other") * F.col("parts")
                        + F.greatest("part", "other"))
            .drop("parts", "part", "other"))
