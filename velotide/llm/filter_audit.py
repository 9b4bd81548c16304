"""What each quality filter removes, for every order in which the filters could run.

A document that fails several filters is removed by whichever of them runs first, so a filter's
toll depends on its place. One scan finds the set of filters that each document fails. The number
of documents by that set, at most 32 cells for a part of the corpus, is all that the enumeration
needs: a recursive query extends every sequence of filters by each filter that it lacks, joins the
cells of its part, and reads off them what the new filter removes, keeps or finds already gone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotide.llm.storage import Workspace

#: Letters of the filters; a document's bit n is set if it fails the n-th.
FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITAL_PERCENT = 10
SYMBOLS = "[#$%&*|]"


def _sum(field: str, condition: str) -> str:
    return f"aggregate(cells, 0L, (n, c) -> n + IF({condition}, c.{field}, 0L))"


_FAILS, _GONE = "c.failed & bit <> 0", "c.failed & applied <> 0"
_METRICS = {
    "kept": _sum("docs", "c.failed & (applied | bit) = 0"),
    "removed": _sum("docs", f"{_FAILS} AND NOT {_GONE}"),
    "redundant": _sum("docs", f"{_FAILS} AND {_GONE}"),
    "unique_fails": _sum("docs", "c.failed = bit"),
    "good_lost": _sum("good", f"{_FAILS} AND NOT {_GONE}"),
    "toxic_lost": _sum("toxic", f"{_FAILS} AND NOT {_GONE}"),
}
#: One row per part and full order of the filters; ``trail`` holds the metrics of each level.
ORDERS_SQL = f"""
WITH RECURSIVE steps(part, filters, applied, trail) AS (
    SELECT part, '', 0, CAST(array() AS array<struct<filter: string,
        {', '.join(f'{name}: bigint' for name in _METRICS)}>>)
    FROM {{cells}}
  UNION ALL
    SELECT part, concat(filters, letter), applied | bit, concat(trail, array(named_struct(
        'filter', letter, {', '.join(f"'{name}', {value}" for name, value in _METRICS.items())})))
    FROM steps JOIN {{cells}} USING (part) LATERAL VIEW inline(array({', '.join(
        f"named_struct('letter', '{x}', 'bit', {1 << i})" for i, x in enumerate(FILTERS))})) more AS letter, bit
    WHERE applied & bit = 0
)
SELECT part, filters, trail FROM steps WHERE length(filters) = {len(FILTERS)} LIMIT ALL
"""


def failed_by_text(text: Column, words: Column) -> Column:
    """Bits of the filters A to D that a text fails; ``words`` is the array of its words."""
    count = F.size(words)
    tests = (count < MIN_WORDS,
             100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * count,
             100 * F.regexp_count(text, F.lit("[A-Z]")) > MAX_CAPITAL_PERCENT * F.length(text),
             text.rlike(SYMBOLS))
    return sum((F.when(t, 1 << i).otherwise(0) for i, t in enumerate(tests)), F.lit(0))


def failure_cells(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part and set of failed filters: ``part, failed, docs, good, toxic``."""
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[\x20\x09-\x0D]+"))
    docs = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"),
                            text.alias("text"), words.alias("words")).select(
        "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
        failed_by_text(F.col("text"), F.col("words")).alias("failed"))
    marks = labels.groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    kind = ["digest", "part", "failed", "good", "toxic"]
    # All copies of a text are summed by kind before they meet, so a common text is a few rows.
    kinds = (docs.join(marks, "doc_id", "left").na.fill(False, ["good", "toxic"])
             .groupBy("doc_id", *kind).agg(F.count("*").alias("n"))
             .groupBy(*kind).agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("low"))
             .withColumn("lowest", F.min("low").over(Window.partitionBy("digest"))))
    original = F.col("low.doc_id").eqNullSafe(F.col("lowest.doc_id"))
    fresh = F.when(original, F.col("low.n")).otherwise(0)
    copied = 1 << FILTERS.index("E")
    count = lambda flag: F.sum(F.when(F.col(flag), F.col("docs")).otherwise(0))
    return (kinds.select("part", "good", "toxic", F.inline(F.array(
                F.struct(F.col("failed"), fresh.alias("docs")),
                F.struct(F.col("failed").bitwiseOR(F.lit(copied)).alias("failed"),
                         (F.col("n") - fresh).alias("docs")))))
            .where("docs > 0").groupBy("part", "failed")
            .agg(F.sum("docs").alias("docs"), count("good").alias("good"),
                 count("toxic").alias("toxic")))


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The toll of every filter at every step of every order, for each language of the corpus.

    Filters: A fewer than ``MIN_WORDS`` words; B too small a share of distinct words; C too large
    a share of capital letters; D any of ``SYMBOLS``; E the text of a document with a smaller
    ``doc_id``. ``documents`` has ``doc_id, text, lang``; ``labels`` has ``doc_id, quality, toxic``.

    Returns ``part`` (the language; empty where null), ``filter_order``, ``step`` from 1, and
    counts of documents: ``kept`` after the step, ``removed`` by it, ``redundant`` (failed, but
    removed before), ``unique_fails`` (failed this filter alone), ``good_lost`` and ``toxic_lost``
    (removed here and so labelled), and ``shapley``, what the filter removes summed over all orders.

    A null text counts as empty, which fails A. A null ``doc_id`` counts as the smallest. Repeated
    rows count each, and none is a copy of its equal; of repeated labels, one that says 1 suffices.
    An empty table gives no rows. Other columns are ignored.
    """
    work = Workspace(documents.sparkSession, "filter_audit")
    cells = work.keep(failure_cells(documents, labels).groupBy("part").agg(
        F.collect_list(F.struct("failed", "docs", "good", "toxic")).alias("cells")), "cells")
    orders = documents.sparkSession.sql(ORDERS_SQL, cells=cells)
    return (orders.select("part", F.col("filters").alias("filter_order"),
                          F.posexplode("trail").alias("at", "level"))
            .select("part", "filter_order", (F.col("at") + 1).alias("step"), "level.*")
            .withColumn("shapley", F.expr("sum(removed) OVER (PARTITION BY part, filter)"))
            .drop("filter"))
