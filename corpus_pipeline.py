"""Prepare a corpus for training: ``run(spark, base_dir)`` applies ``STAGES`` in order.

Each stage takes ``(spark, docs, base_dir)`` and works on all documents that the one before it
kept. Its result is stored in the shared checkpoint folder and read back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotide.llm import decontamination, language_id, mixing, sharding, simhash
from velotide.llm.storage import Workspace


def identify_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Name the language of documents that lack one, and drop those in none.

    Null texts and texts without letters are in no language. Where no document names its language
    there is nothing to compare with, so texts with letters stay as they are.
    """
    profiles = Workspace(spark, "languages").keep(language_id.learn_profiles(docs), "profiles")
    if profiles.isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # A generator keeps the filter from being computed apart from the column.
    found = F.explode(F.array(language_id.language_column(profiles)["lang_pred"])).alias("_language")
    return (docs.select("*", found).where(F.col("_language") != language_id.UNDETERMINED)
            .withColumn("lang", F.coalesce("lang", "_language")).drop("_language"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a copy or an edited copy of a benchmark item."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents to reach the sources' weights, in reading order."""
    return mixing.in_reading_order(mixing.mix(docs, docs.columns))


def deal_shards(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Shuffle the documents into shards of equal row counts.

    Every row is shuffled by itself, so the repeats of a document land apart.
    """
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    return sharding.shard(rows, ["_row"]).drop("_row")


STAGES = [
    ("language", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sharded training corpus made from ``documents`` under ``base_dir``."""
    work = Workspace(spark, "corpus")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = work.keep(stage(spark, docs, base_dir), name)
    return docs
