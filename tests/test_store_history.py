"""Merges that build on each other: accounts of batches, exports loaded with the saved model, and the backtest."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from revlens.llm.tables import written
from revlens.operators.cleaning import clean_reviews
from revlens.plans import model_jobs, store_jobs
from revlens.sources import snapshots
from revlens.sources.sinks import write_table
from revlens.sources.tables import (PREDICTION_UPDATES, prediction_updates, review_export,
                                    review_predictions, table_path)
from tests.oracle import normalized


def test_batch_runs_keep_two_of_their_stores_and_all_older_ones(spark, sf_small, scratch_dir):
    tables, root = os.path.join(scratch_dir, "tables"), os.path.join(scratch_dir, "store")
    four = prediction_updates(spark, sf_small).withColumn("batch_id", F.pmod(F.monotonically_increasing_id(), F.lit(4)))
    four.write.parquet(table_path(tables, PREDICTION_UPDATES))
    snapshots.commit(review_predictions(spark, sf_small), root)
    assert store_jobs.store_batch_runs(spark, tables, out_dir=scratch_dir).count() == 4
    assert snapshots.committed_versions(spark, root) == [1, 4, 5]


def test_repeating_the_latest_run_changes_nothing(spark, sf_small, scratch_dir):
    updates = prediction_updates(spark, sf_small)
    before = normalized(store_jobs.merge_into_store(spark, sf_small, updates, scratch_dir).collect())
    again = store_jobs.merge_into_store(spark, sf_small, updates, scratch_dir)
    assert normalized(again.collect()) == before
    account = snapshots.read_current(spark, os.path.join(scratch_dir, "accounts")).first()
    assert account.inserted_keys == 0 and account.updated_keys > 0 and account.store_rows == len(before)


def test_nothing_is_scored_without_a_saved_model(spark, sf_small, scratch_dir):
    with pytest.raises(FileNotFoundError, match="no saved model"):
        store_jobs.load_export(spark, review_export(spark, sf_small), scratch_dir, scratch_dir)
    with pytest.raises(FileNotFoundError, match="no saved model"):
        model_jobs.score_new_text(spark, scratch_dir)
    assert snapshots.read_current(spark, os.path.join(scratch_dir, "store")) is None


def test_later_reviews_have_no_part_in_the_backtest_model(spark, sf_small, scratch_dir):
    export = review_export(spark, sf_small)
    later = F.col("reviews_date") >= "2018"
    changed = export.withColumns({"reviews_text": F.when(later, "entirely other words").otherwise(F.col("reviews_text")),
                                  "reviews_rating": F.when(later, "1").otherwise(F.col("reviews_rating"))})
    models, months = [], []
    for name, table in (("as-is", export), ("changed", changed)):
        folder = os.path.join(scratch_dir, name)
        table.write.parquet(f"{folder}/review_export.parquet")
        months.append(model_jobs.later_reviews_backtest(spark, folder, out_dir=f"{folder}/out").collect())
        models.append({r.term: r.coef for r in spark.read.parquet(f"{folder}/out/model/coefficients").collect()})
    assert models[0].keys() == models[1].keys() and models[0]
    assert all(abs(a - b) < 1e-3 for term in models[0] for a, b in zip(models[0][term], models[1][term]))
    reviews = clean_reviews(export).where("review_date >= '2018-01-01'")
    counts = reviews.groupBy(F.date_format("review_date", "yyyy-MM").alias("month")).agg(
        F.count("*").alias("n"), F.count_if(F.col("sentiment") == "Positive").alias("p"), F.count_if(F.col("sentiment") == "Negative").alias("b"))
    assert {(r.month, r.review_count, r.majority_count, r.negative_count) for r in months[0]} == {tuple(r) for r in counts.collect()}
    assert all(r.negative_found <= min(r.negative_count, r.correct_count) <= r.review_count for r in months[0])
    with pytest.raises(ValueError, match="at least two labels"):
        model_jobs.later_reviews_backtest(spark, sf_small, cut="1990-01-01")


def test_written_tables_leave_no_shuffle_files(spark, scratch_dir):
    disks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()

    def shuffled() -> set[str]:
        return {f for disk in disks for _, _, files in os.walk(disk) for f in files if f.startswith("shuffle_")}

    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    before, settings = shuffled(), spark.conf.getAll
    write_table(counts, os.path.join(scratch_dir, "table"))
    snapshots.commit(counts, os.path.join(scratch_dir, "versions"))
    written(counts, "counts")
    patience = time.monotonic() + 20  # Spark removes them in the background
    while shuffled() - before and time.monotonic() < patience:
        time.sleep(0.1)
    assert shuffled() <= before
    assert spark.conf.getAll == settings
