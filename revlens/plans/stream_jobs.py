"""Streaming jobs run to the end of their input (available-now trigger) and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.plans.model_jobs import fit
from revlens.session import new_work_dir
from revlens.sources import saved_models, snapshots
from revlens.sources.tables import REVIEW_EXPORT, SCORING_REQUESTS, table_path
from revlens.streaming.ingest import start_ingest_stream, start_monthly_counts_stream
from revlens.streaming.scoring import scored_requests, start_scoring_stream


def review_stream_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_work_dir(spark, "review_stream_ingest")
    start_ingest_stream(spark, table_path(tables_dir, REVIEW_EXPORT), out_dir).awaitTermination()
    return spark.read.parquet(f"{out_dir}/reviews")


def monthly_sentiment_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_work_dir(spark, "monthly_sentiment_stream")
    start_monthly_counts_stream(spark, table_path(tables_dir, REVIEW_EXPORT), out_dir).awaitTermination()
    current = snapshots.read_current(spark, f"{out_dir}/counts")
    if current is None:
        return spark.createDataFrame([], "month string, sentiment string, review_count bigint")
    return current


def scoring_request_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           model_dir: str | None = None) -> DataFrame:
    """Score the request table as a stream with one saved model, by default the current one of `tables_dir`.

    The first start records the model's folder in `out_dir`; later ones use that model again.
    """
    out_dir = out_dir or new_work_dir(spark, "scoring_request_stream")
    recorded = snapshots.read_current(spark, f"{out_dir}/model")
    if recorded is None:
        model_dir = model_dir or saved_models.current(spark, tables_dir)
        recorded = snapshots.commit(spark.createDataFrame([(model_dir,)], "model_dir string"), f"{out_dir}/model")
    model_dir = recorded.first()["model_dir"]
    start_scoring_stream(spark, table_path(tables_dir, SCORING_REQUESTS), model_dir, out_dir).awaitTermination()
    return scored_requests(spark, out_dir)


def train_and_score_request_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train (unless this session has) and save the model, then score the requests as a stream."""
    fit(spark, tables_dir)
    return scoring_request_stream(spark, tables_dir)
