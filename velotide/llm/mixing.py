"""Mix sources to target weights along a curriculum that changes over training.

Each source gets a share of the training words by its weight. No source is repeated more
than a few times; what a small source cannot use goes to the others. A source's weight may
also drift: its schedule rises or falls linearly over training while its total stays fixed.
Integrating the schedule gives the words that the source has supplied by any moment, and
inverting that integral gives each document the moment at which it is read. Sorting by that
position interleaves the sources as scheduled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotide.llm.storage import Workspace

#: Weights of the sources in code point order, repeating.
WEIGHTS = (1, 2, 3)
#: Drift of each weight: -1 fades from double to nothing, 0 is steady, 1 grows from nothing.
DRIFTS = (-0.5, 0.0, 0.5)
MAX_REPEATS = 3
#: Each source's order is summed in so many parts, so that no task holds a whole source.
PARTS = 4096


def word_count(text: str = "text") -> Column:
    """Number of words, separated by ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   drifts: tuple[float, ...] = DRIFTS, max_repeats: int = MAX_REPEATS
                   ) -> DataFrame:
    """Words to take from each source: ``source, rank, source_size, target, drift``.

    ``sizes`` has ``source`` and ``size``. The targets add up to all words. Sources are sorted
    by the level at which they reach ``max_repeats`` times their size; those below the common
    level stop there, and the rest share what remains by weight.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    fill = Window.orderBy("level", "rank")
    up_to = fill.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)),
                                       (F.col("rank") % len(values) + 1).cast("int"))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("rank", F.row_number().over(by_name) - 1)
            .withColumn("weight", pick(weights)).withColumn("drift", pick(drifts))
            .withColumn("most", F.col("source_size") * float(max_repeats))
            .withColumn("level", F.col("most") / F.col("weight"))
            # Words and weight that are left if this source and all before it are full.
            .withColumn("left", F.sum("source_size").over(everything)
                        - F.sum("most").over(up_to) + F.col("most"))
            .withColumn("share", F.col("left") / (F.sum("weight").over(everything)
                                                  - F.sum("weight").over(up_to) + F.col("weight")))
            # The first source that its share does not fill sets the common level.
            .withColumn("common", F.min(F.when(F.col("share") <= F.col("level"),
                                               F.struct("level", "rank", "share")))
                        .over(everything)["share"])
            .withColumn("target", F.least("most", F.coalesce(F.col("common") * F.col("weight"),
                                                             F.col("most"))))
            .select("source", "rank", "source_size", "target", "drift"))


def mix(documents: DataFrame, columns: list[str], weights: tuple[int, ...] = WEIGHTS,
        drifts: tuple[float, ...] = DRIFTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How often and when the mix reads each document.

    Returns ``row`` (a struct of the document's ``columns``), ``size`` in words,
    ``source_size``, ``target``, ``repeats`` and ``positions`` (a moment between 0 and 1 for each
    repeat). A source that needs more than its size is read whole again; the last, partial pass
    takes documents in a hashed order as long as they fit, then the one document whose size
    comes nearest to the gap. Null counts as a source of its own. A source without words is not
    read. Repeated rows are read side by side.
    """
    work = Workspace(documents.sparkSession, "mix")
    order = F.xxhash64("doc_id", "text")
    part = F.shiftright("order", 64 - (PARTS - 1).bit_length())
    rows = documents.select("source", "doc_id", word_count().alias("size"), order.alias("order"),
                            F.struct(*columns).alias("row")).withColumn("part", part)
    sizes = work.keep(rows.drop("row"), "sizes")
    targets = work.keep(source_targets(sizes, weights, drifts, max_repeats), "targets")
    whole = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    passes = (targets.withColumn("whole", whole)
              .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")))
    # Words of the source that come before each part of it.
    so_far = F.sum("n").over(Window.partitionBy("source").orderBy("part"))
    sums = (sizes.groupBy("source", "part").agg(F.sum("size").alias("n"))
            .select(F.col("source").alias("name"), F.col("part").alias("at"),
                    (so_far - F.col("n")).alias("start")))
    starts = work.keep(sums.join(passes, F.expr("name <=> source")).drop("source"), "starts")

    def placed(rows: DataFrame, starts: DataFrame = starts) -> DataFrame:
        """Add the words of the source that come before each row."""
        within = Window.partitionBy("rank", "part").orderBy("order", "doc_id").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        return (rows.join(starts, F.expr("source <=> name and part = at"))
                .withColumn("before", F.col("start") + F.sum("size").over(within) - F.col("size")))

    fits = F.col("before") + F.col("size") <= F.col("rest")
    gaps = (placed(sizes).groupBy("rank").agg(F.first("rest").alias("rest"),
                                      F.sum(F.when(fits, F.col("size")).otherwise(0)).alias("n"))
            .select("rank", (F.col("rest") - F.col("n")).alias("gap")))
    # Rows learn their source's gap with their part, so that no task gets a whole source.
    gaps = work.keep(starts.join(gaps, "rank"), "gaps")
    miss = F.abs(F.col("size") - F.col("gap"))
    nearest = F.min(F.struct(miss.alias("miss"), "order", "doc_id"))
    fillers = work.keep(placed(sizes, gaps).where(~fits & (miss < F.col("gap")))
                        .groupBy("rank").agg(nearest.alias("fill")).withColumnRenamed("rank", "of"),
                        "fillers")

    extra = fits | F.col("of").isNotNull()
    moment = lambda i: F.least(F.lit(1.0), (i * F.col("source_size") + F.col("before")
                                            + F.col("size") / 2) / F.col("target"))
    steady = 1 - F.col("drift")
    read_at = lambda u: 2 * u / (steady + F.sqrt(steady * steady + 4 * F.col("drift") * u))
    positions = F.transform(F.sequence(F.lit(1), "repeats"), lambda i: read_at(moment(i - 1)))
    return (placed(rows)
            .join(fillers, F.expr("rank = of and order = fill.order and doc_id <=> fill.doc_id"),
                  "left")
            .withColumn("repeats", F.when(F.col("target") > 0, F.col("whole") + extra.cast("int"))
                        .otherwise(0).cast("int"))
            .withColumn("positions", F.when(F.col("repeats") > 0, positions)
                        .otherwise(F.array().cast("array<double>")))
            .select("row", "size", "source_size", "target", "repeats", "positions"))


def in_reading_order(mixed: DataFrame) -> DataFrame:
    """The documents of a ``mix`` as training reads them, once for each repeat."""
    return (mixed.select("row", F.explode("positions").alias("position"))
            .orderBy("position").select("row.*"))
