"""The corpus operators as jobs of (spark, tables_dir), with the settings used in production."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import (byte_shards, decontamination, hard_negatives, language_id, line_dedup, main_text, near_duplicates,
                         repeated_text, source_mix, surrogates, toxicity, vector_search, whitening)
from revlens.llm.tables import documents
from revlens.sources.tables import read_table

SHARD_BYTES = 64 << 20
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page and its length in characters."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return main_text.main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, with no shard over the byte limit."""
    out = byte_shards.assign_shards(documents(spark, tables_dir).select("doc_id", "text"), SHARD_BYTES)
    return out.select("doc_id", "n_bytes", "shard", "shard_bytes")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the number of edits."""
    return decontamination.find_items(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is left without strings of 400 bytes that occur again anywhere."""
    out = repeated_text.remove_repeats(documents(spark, tables_dir))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out of the training."""
    docs = documents(spark, tables_dir).select("doc_id", "text", "lang")
    held_out = language_id.held_out("doc_id")
    model = language_id.fit(docs.filter(~held_out))
    out = language_id.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return out.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def source_mix_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of one and a half corpora takes of every document, no source more than twice."""
    return source_mix.mix(documents(spark, tables_dir), lambda s: source_mix.ranked_weights(s, SOURCE_WEIGHTS), share=1.5)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest neighbours of every twentieth vector."""
    return vector_search.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that it or another document holds elsewhere."""
    return line_dedup.without_repeated_lines(documents(spark, tables_dir).select("doc_id", "text"))


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with personal data and secrets replaced by made-up values of the same kind.

    The key comes from the environment variable SURROGATE_KEY. Without it every run draws a
    fresh one and forgets it, so nobody can reverse the surrogates, but runs differ.
    """
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return surrogates.replace_private(docs, os.environ.get("SURROGATE_KEY") or secrets.token_hex(32))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicates.near_duplicate_groups(documents(spark, tables_dir))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic; the labels of a fifth of them are held out of the training."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    held_out = toxicity.held_out("doc_id")
    model = toxicity.fit(docs.filter(~held_out), read_table(spark, tables_dir, "labels"))
    return toxicity.score(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def hard_negatives_of_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector; every seventh has its label moved on by one, as label noise."""
    vectors = read_table(spark, tables_dir, "embeddings")
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(vectors.withColumn("label", noisy), F.col("vec_id") % 100 == 0)


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector on the sixteen directions of most variance, each scaled to variance one."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings"))
