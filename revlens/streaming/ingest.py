"""Incremental cleaning of an export that grows by added files.

Rows go through the same parsing and validation as the batch job. Deduplication
spans the whole stream: the state keeps one 32-byte digest per distinct raw row
(no watermark, since late rows must never be dropped), which is why sessions
running these jobs should use the RocksDB state store. Output rows are appended
by the file sink, whose log together with the checkpoint makes a restart
resume without loss or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revlens.operators.cleaning import DEDUP_KEY, is_valid, label_and_key, parse_fields, with_dedup_key
from revlens.sources import snapshots
from revlens.streaming.sources import read_table_stream


def cleaned_stream(spark: SparkSession, export_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The cleaned, deduplicated review stream (R's columns)."""
    raw = read_table_stream(spark, export_path, max_files_per_trigger)
    valid = with_dedup_key(parse_fields(raw)).where(is_valid())
    return label_and_key(valid.dropDuplicates([DEDUP_KEY]))


def start_ingest_stream(spark: SparkSession, export_path: str, work_dir: str,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append cleaned rows to `<work_dir>/reviews` until the input present now is consumed."""
    return (cleaned_stream(spark, export_path, max_files_per_trigger).writeStream
            .format("parquet").outputMode("append")
            .option("path", f"{work_dir}/reviews")
            .option("checkpointLocation", f"{work_dir}/checkpoint")
            .trigger(availableNow=True).start())


def start_monthly_counts_stream(spark: SparkSession, export_path: str, work_dir: str,
                                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep (month, sentiment, review_count) current; each micro-batch commits a snapshot version.

    The aggregation state holds one counter per (month, label), so complete
    output mode stays small; a replayed micro-batch writes the same counts again
    as a newer version, which does not change the result.
    """
    counts = (cleaned_stream(spark, export_path, max_files_per_trigger)
              .groupBy(F.date_format("review_date", "yyyy-MM").alias("month"), "sentiment")
              .agg(F.count(F.lit(1)).alias("review_count")))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        snapshots.commit(batch, f"{work_dir}/counts")

    return (counts.writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", f"{work_dir}/checkpoint")
            .trigger(availableNow=True).start())
