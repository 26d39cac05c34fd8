"""Cleaning and R summaries against their reference SQL."""

from __future__ import annotations

import pytest

from revlens.operators import cleaning
from revlens.plans import export_jobs as jobs


def test_ingest_writes_table(spark, sf_small, scratch_dir):
    written = jobs.review_ingest(spark, sf_small, out_dir=scratch_dir)
    assert written.inputFiles() and all(f.startswith("file:" + scratch_dir) or scratch_dir in f
                                        for f in written.inputFiles())
    assert written.count() == jobs.cleaned_reviews(spark, sf_small).count()
    assert list(written.columns) == list(cleaning.REVIEW_COLUMNS)


def test_rejects_and_kept_rows_cover_input(spark, odd_dir):
    from revlens.sources.tables import review_export
    raw = review_export(spark, odd_dir)
    kept = cleaning.with_dedup_key(cleaning.parse_fields(raw)).where(cleaning.is_valid()).count()
    rejected = cleaning.cleaning_rejects(raw)
    assert rejected.where("size(reasons) = 0").count() == 0
    assert kept + rejected.count() == raw.count()
