"""The corpus pipeline as a whole: what it returns, and what single stages decide."""

from __future__ import annotations

import os
from itertools import pairwise

from pyspark.sql import functions as F

import corpus_pipeline


def test_languages_are_named(spark, data_dir):
    """Documents that lost their language get it back, and no others change."""
    base = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{base}/documents.parquet").where("lang is not null")
    lost = docs.withColumn("lang", F.when(F.col("doc_id") % 5 > 0, F.col("lang")))
    found = corpus_pipeline.identify_languages(spark, lost, base)
    assert found.columns == docs.columns
    both = found.join(docs.select("doc_id", F.col("lang").alias("was")), "doc_id")
    kept, total, right = both.selectExpr(
        "count_if(doc_id % 5 > 0 and lang <> was)", "count_if(doc_id % 5 = 0)",
        "count_if(doc_id % 5 = 0 and lang = was)").first()
    assert kept == 0 and right > 0.95 * total


def test_repeats_land_apart(spark, data_dir):
    rows = corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.01")).select(
        "doc_id", "shard", "slot").orderBy("shard", "slot").collect()
    sizes = {}
    for r in rows:
        assert r.slot == sizes.get(r.shard, 0)
        sizes[r.shard] = r.slot + 1
    assert max(sizes.values()) - min(sizes.values()) <= 1
    repeated = len(rows) - len({r.doc_id for r in rows})
    side_by_side = sum(a.doc_id == b.doc_id for a, b in pairwise(rows))
    assert repeated > 50 and side_by_side < 0.1 * repeated
