"""Named queries over a folder of stored tables; each takes ``(spark, base_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velotide.llm import (decontamination, filter_audit, language_id, mixing, neighbours,
                          passage_dedup, personal_data, sharding, simhash, suffix_dedup,
                          token_alignment, toxicity, url_filter)
from velotide.llm.storage import Workspace


def _read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def _held_out(folds: int, fold: int) -> Column:
    """Rows kept from training: those whose hashed id falls into one of ``folds``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document: ``doc_id, held_out, lang_pred, score``.

    Profiles come from the documents with a known language, except the held-out quarter.
    """
    documents = _read(spark, base_dir, "documents").withColumn("held_out", _held_out(4, 2))
    profiles = language_id.learn_profiles(documents.where("not held_out"))
    return documents.select("doc_id", "held_out",
                            language_id.language_column(profiles).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_read(spark, base_dir, "documents"))


def judged_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the URL of every page."""
    return url_filter.judge_urls(_read(spark, base_dir, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict")


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in eight shuffled shards whose row counts are at most one apart."""
    text = F.coalesce("text", F.lit(""))
    documents = _read(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    rows = Workspace(spark, "shard_input").keep(documents, "documents")
    return sharding.shard(rows, ["doc_id", "size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document the training mix takes, and when it reads them."""
    return mixing.mix(_read(spark, base_dir, "documents"), ["doc_id", "source"]).select(
        "row.doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("repeats")).alias("taken"), "row.source", "repeats", "positions")


def leaked_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a copy or an edited copy of a benchmark item, with its score."""
    return decontamination.find_leaks(_read(spark, base_dir, "documents"),
                                      _read(spark, base_dir, "benchmark"))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document, with the sentences that cause it.

    The labels of the held-out third are never learned from.
    """
    documents = _read(spark, base_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(documents, _read(spark, base_dir, "labels").where(~_held_out(3, 1)))
    return documents.select("doc_id", _held_out(3, 1).alias("held_out"),
                            toxicity.toxicity_column(model).alias("found")).select(
        "doc_id", "held_out", "found.score",
        (F.col("found.score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "found.offending")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector, by cosine."""
    vectors = _read(spark, base_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length and checksum of every document after removing its repeated 400-byte strings."""
    return suffix_dedup.repeated_strings(_read(spark, base_dir, "documents"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of documents that share a passage of fifty words or more, nearly or exactly."""
    return passage_dedup.near_duplicate_passages(_read(spark, base_dir, "documents"))


def filter_tolls(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each of five quality filters removes, at every step of every order of them."""
    return filter_audit.audit_filters(_read(spark, base_dir, "documents"),
                                      _read(spark, base_dir, "labels"))


def aligned_tokens(spark: SparkSession, base_dir: str,
                   tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document.

    ``tokenizers`` is the folder of their files; by default the environment's TOKENIZER_DIR.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokens(
        _read(spark, base_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
        os.path.join(folder, "piece_bpe_32k.model"))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """E-mail addresses, IP addresses, card and phone numbers in every document."""
    return personal_data.find_personal_data(_read(spark, base_dir, "documents"))
