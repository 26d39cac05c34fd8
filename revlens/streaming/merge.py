"""Continuous application of prediction batches to the keyed store.

Each micro-batch writes two small outputs under its epoch number: the rows that
break store rules (quarantine) and the batch's best candidate per review_id
(changes). A replayed micro-batch writes a newer version for its epoch and
readers take one complete version per epoch; and because the merge is a maximum
over a priority order, folding the changes into the store in any order, any
number of times, gives the same snapshot. The stream checkpoint records which files were
consumed, so a restart resumes where the last committed micro-batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from revlens.operators import store as store_ops
from revlens.sources import snapshots
from revlens.streaming.sources import read_table_stream


def start_merge_stream(spark: SparkSession, updates_path: str, work_dir: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream; changes land in `<work_dir>/changes`, rejects in `<work_dir>/quarantine`."""
    def apply(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            snapshots.commit_epoch(store_ops.store_conform(batch), f"{work_dir}/quarantine", epoch_id)
            candidates = store_ops.as_candidates(None, store_ops.conforming(batch))
            best = store_ops.merge_state(store_ops.merge_candidates(candidates))
            snapshots.commit_epoch(best, f"{work_dir}/changes", epoch_id)
        finally:
            batch.unpersist()

    writer = (read_table_stream(spark, updates_path, max_files_per_trigger)
              .writeStream.foreachBatch(apply)
              .option("checkpointLocation", f"{work_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def merged_store(spark: SparkSession, base_store: DataFrame, work_dir: str) -> DataFrame:
    """The store snapshot after every change written so far."""
    changes = snapshots.read_epochs(spark, f"{work_dir}/changes")
    if changes is None:
        return base_store.select(*store_ops.STORE_COLUMNS)
    return store_ops.fold_into_store(base_store, changes)
