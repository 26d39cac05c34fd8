"""Continuous scoring of submitted texts with one saved model.

Each micro-batch is scored as a static DataFrame (the model tables are
broadcast) and written as a new version under its epoch number; readers take one
complete version per epoch, so a replayed micro-batch replaces its earlier
output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from revlens.operators.model import SentimentModel, score_requests
from revlens.sources import snapshots
from revlens.streaming.sources import read_table_stream


def start_scoring_stream(spark: SparkSession, requests_path: str, model_dir: str, work_dir: str,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    model = SentimentModel.load(spark, model_dir)

    def score(batch: DataFrame, epoch_id: int) -> None:
        scored = score_requests(model, batch).join(batch.select("request_id", "requested_at"), "request_id")
        snapshots.commit_epoch(scored.select("request_id", "requested_at", "predicted_sentiment"),
                               f"{work_dir}/predictions", epoch_id)

    return (read_table_stream(spark, requests_path, max_files_per_trigger).writeStream.foreachBatch(score)
            .option("checkpointLocation", f"{work_dir}/checkpoint")
            .trigger(availableNow=True).start())


def scored_requests(spark: SparkSession, work_dir: str) -> DataFrame:
    done = snapshots.read_epochs(spark, f"{work_dir}/predictions")
    if done is None:
        return spark.createDataFrame([], "request_id bigint, requested_at timestamp, predicted_sentiment string")
    return done
