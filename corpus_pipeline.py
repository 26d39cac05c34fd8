"""From raw documents to training shards: languages, near duplicates, benchmark leaks, mixing, sharding.

Each stage takes (spark, docs, tables_dir) and returns the documents that it keeps, with
the columns of `documents`; the last adds the shard of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import byte_shards, decontamination, language_id, near_duplicates, source_mix
from revlens.llm.queries import SHARD_BYTES, SOURCE_WEIGHTS
from revlens.llm.tables import documents, written
from revlens.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without a language: those with no text or no letters."""
    model = language_id.fit(docs.filter(~language_id.held_out("doc_id")))
    return language_id.identify(docs, model).filter(F.col("lang_pred") != language_id.UNKNOWN).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of every group of near duplicates."""
    return near_duplicates.first_of_each_group(docs, near_duplicates.near_duplicate_groups(docs))


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    found = decontamination.find_items(docs, read_table(spark, tables_dir, "benchmark"))
    return decontamination.without_items(docs, found)


def mixed_by_weight(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or thins out the documents of each source until its share matches its weight."""
    taken = source_mix.mix(docs, lambda s: source_mix.ranked_weights(s, SOURCE_WEIGHTS), share=1.5)
    return source_mix.repeat_documents(docs, taken)


def sharded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deals the documents to shards of bounded size."""
    return byte_shards.assign_shards(docs, SHARD_BYTES)


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", free_of_benchmarks),
    ("mixing sources", mixed_by_weight),
    ("sharding", sharded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in turn, each written as Parquet and read again by the next."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
