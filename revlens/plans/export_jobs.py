"""Jobs over the raw review export: ingest, quarantine, merging exports and R summaries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import cleaning, profiling, summaries
from revlens.session import new_work_dir
from revlens.sources.csv_landing import read_export_csv
from revlens.sources.sinks import write_table
from revlens.sources.tables import review_export, review_export_archive


def cleaned_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R as a lazy plan over the export (not written)."""
    return cleaning.clean_reviews(review_export(spark, tables_dir))


def review_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the export and write R as a Parquet table; returns the written table."""
    out_dir = out_dir or new_work_dir(spark, "review_ingest")
    return write_table(cleaned_reviews(spark, tables_dir), os.path.join(out_dir, "reviews"))


def csv_ingest(spark: SparkSession, csv_path: str, out_dir: str | None = None) -> DataFrame:
    """Clean the export's CSV files, under their original headers, and write R as a Parquet table."""
    out_dir = out_dir or new_work_dir(spark, "csv_ingest")
    return write_table(cleaning.clean_reviews(read_export_csv(spark, csv_path)), os.path.join(out_dir, "reviews"))


def cleaning_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the rows cleaning drops, with their reasons, to a quarantine table."""
    out_dir = out_dir or new_work_dir(spark, "cleaning_rejects")
    rejects = cleaning.cleaning_rejects(review_export(spark, tables_dir))
    return write_table(rejects, os.path.join(out_dir, "quarantine"))


def review_key_twins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.review_key_twins(cleaned_reviews(spark, tables_dir))


def cross_export_dedup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the current and the older export into one review table and write it."""
    out_dir = out_dir or new_work_dir(spark, "cross_export_dedup")
    merged = cleaning.cross_export_dedup(review_export(spark, tables_dir), review_export_archive(spark, tables_dir))
    return write_table(merged, os.path.join(out_dir, "merged_reviews"))


def category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.category_summary(cleaned_reviews(spark, tables_dir))


def brand_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.brand_summary(cleaned_reviews(spark, tables_dir))


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.rating_distribution(cleaned_reviews(spark, tables_dir))


def category_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.category_pivot(cleaned_reviews(spark, tables_dir))


def monthly_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.monthly_pivot(cleaned_reviews(spark, tables_dir))


def rating_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.rating_pivot(cleaned_reviews(spark, tables_dir))


def profile_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_missing(review_export(spark, tables_dir))


def profile_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_cardinality(review_export(spark, tables_dir))


def profile_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_duplicates(review_export(spark, tables_dir))


def profile_repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_repeated_text(review_export(spark, tables_dir))


def profile_cardinality_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_cardinality_approx(review_export(spark, tables_dir))
