"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotide.llm.storage import Workspace


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.min("v").alias("low")).select(
        "u", F.least("u", "low").alias("low"))


def connected_components(work: Workspace, links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node of its component: ``node``, ``root``.

    ``links`` has two columns of one integer type. Alternating star operations reattach each
    node's neighbours to the smallest one nearby until every component is a star; the number
    of passes grows with the logarithm of the longest chain. Each pass is stored.
    """
    a, b = links.columns
    links = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where("u <> v").distinct())
    links = work.keep(links, "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == seen or not state[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                links.select("v", "v")).distinct()
        seen = state
        both = links.union(links.select("v", "u"))
        large = (both.join(_lowest(both), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        small = (large.join(_lowest(large), "u")
                 .select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
                 .where("u <> v").distinct())
        links = work.keep(small, "links")
