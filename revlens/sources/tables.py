"""Readers for the Parquet tables the jobs consume.

A table folder holds one `<name>.parquet` file or directory per table. Reading is
lazy; Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

REVIEW_EXPORT = "review_export"
REVIEW_EXPORT_ARCHIVE = "review_export_archive"
REVIEW_PREDICTIONS = "review_predictions"
PREDICTION_UPDATES = "prediction_updates"
SCORING_REQUESTS = "scoring_requests"

# The 24 text columns of the raw export, header names in lower-case snake case.
EXPORT_COLUMNS = (
    "id", "date_added", "date_updated", "name", "asins", "brand", "categories", "primary_categories",
    "image_urls", "keys", "manufacturer", "manufacturer_number", "reviews_date", "reviews_date_seen",
    "reviews_did_purchase", "reviews_do_recommend", "reviews_id", "reviews_num_helpful", "reviews_rating",
    "reviews_source_urls", "reviews_text", "reviews_title", "reviews_username", "source_urls",
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def review_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw export: 24 text columns, one row per review sighting."""
    return read_table(spark, tables_dir, REVIEW_EXPORT)


def review_export_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An older export of the same shop with 21 text columns."""
    return read_table(spark, tables_dir, REVIEW_EXPORT_ARCHIVE)


def review_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed prediction store, one row per review_id."""
    return read_table(spark, tables_dir, REVIEW_PREDICTIONS)


def prediction_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming batches of scored reviews to merge into the store."""
    return read_table(spark, tables_dir, PREDICTION_UPDATES)


def scoring_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts submitted for sentiment prediction."""
    return read_table(spark, tables_dir, SCORING_REQUESTS)
