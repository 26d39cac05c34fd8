"""Streaming jobs: same final result as the batch jobs, across a stop and restart."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq

from revlens.operators import cleaning
from revlens.plans import model_jobs, stream_jobs
from revlens.sources import snapshots
from revlens.streaming.ingest import start_ingest_stream, start_monthly_counts_stream
from revlens.streaming.scoring import scored_requests, start_scoring_stream
from tests.oracle import assert_matches_sql, normalized


def _chunks(src: str, dest: str, parts: int) -> list[str]:
    table = pq.read_table(src)
    os.makedirs(dest)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _two_phase(scratch: str, src: str, start):
    """Feed the first half of the files, stop, then add the rest and restart from the checkpoint."""
    incoming, held = os.path.join(scratch, "in"), os.path.join(scratch, "held")
    files = _chunks(src, incoming, 6)
    os.makedirs(held)
    for f in files[3:]:
        shutil.move(f, held)
    work = os.path.join(scratch, "work")
    start(incoming, work).awaitTermination()
    for f in os.listdir(held):
        shutil.move(os.path.join(held, f), incoming)
    start(incoming, work).awaitTermination()
    return work


def test_stream_ingest_equals_batch_after_restart(spark, odd_dir, scratch_dir):
    src = os.path.join(odd_dir, "review_export.parquet")
    work = _two_phase(scratch_dir, src, lambda i, w: start_ingest_stream(spark, i, w, max_files_per_trigger=1))
    assert_matches_sql(spark.read.parquet(f"{work}/reviews"), cleaning.REVIEWS_SQL, odd_dir)


def test_monthly_stream_counts_after_restart(spark, sf_mid, scratch_dir):
    src = os.path.join(sf_mid, "review_export.parquet")
    work = _two_phase(scratch_dir, src, lambda i, w: start_monthly_counts_stream(spark, i, w, max_files_per_trigger=1))
    sql = (f"WITH reviews AS ({cleaning.REVIEWS_SQL}) SELECT strftime(review_date, '%Y-%m') AS month, sentiment, "
           f"count(*)::BIGINT AS review_count FROM reviews GROUP BY 1, 2")
    assert_matches_sql(snapshots.read_current(spark, f"{work}/counts"), sql, sf_mid)


def test_scoring_stream_equals_batch_after_restart(spark, sf_mid, scratch_dir):
    run = model_jobs.fit(spark, sf_mid)
    src = os.path.join(sf_mid, "scoring_requests.parquet")
    work = _two_phase(scratch_dir, src, lambda i, w: start_scoring_stream(spark, i, run.model_dir, w, 1))
    streamed = scored_requests(spark, work).select("request_id", "predicted_sentiment")
    batch = model_jobs.score_new_text(spark, sf_mid, model_dir=run.model_dir)
    assert streamed.count() == batch.count()
    assert normalized(streamed.collect()) == normalized(batch.collect())


def test_scoring_job_keeps_its_model_after_restart(spark, sf_mid, scratch_dir):
    first = model_jobs.fit(spark, sf_mid).model_dir
    out = os.path.join(scratch_dir, "out")
    before = stream_jobs.scoring_request_stream(spark, sf_mid, out, first)
    again = stream_jobs.scoring_request_stream(spark, sf_mid, out, model_dir="/no/such/model")
    assert normalized(before.collect()) == normalized(again.collect())
