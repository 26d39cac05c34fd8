"""Reading the corpus tables and cutting lineage with written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.session import new_work_dir, shuffles_removed
from revlens.sources.tables import read_table


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, text, lang, source, n_chars), one row per document."""
    return read_table(spark, tables_dir, "documents")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a fresh folder under the shared checkpoint folder and read it back.

    Later steps then restart from files that every executor can reach, and see the
    same rows even where `df` itself would not be computed twice in the same way.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    with shuffles_removed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
