"""Terms, product drill-downs and profiles against reference SQL and brute force."""

from __future__ import annotations

from collections import Counter

import pytest

from revlens.operators import products, profiling, terms
from revlens.plans import export_jobs, store_reports
from tests.oracle import assert_matches_sql, duck

STORE_CASES = [
    ("review_model_text", terms.REVIEW_MODEL_TEXT_SQL),
    ("review_terms", terms.REVIEW_TERMS_SQL),
    ("negative_terms", terms.NEGATIVE_TERMS_SQL),
    ("product_negative_terms", terms.PRODUCT_NEGATIVE_TERMS_SQL),
    ("product_list", products.PRODUCT_LIST_SQL),
    ("product_metadata", products.PRODUCT_METADATA_SQL),
    ("product_labels", products.PRODUCT_LABELS_SQL),
    ("product_sentiment", products.PRODUCT_SENTIMENT_SQL),
    ("recent_reviews", products.RECENT_REVIEWS_SQL),
]

EXPORT_CASES = [
    ("profile_missing", profiling.PROFILE_MISSING_SQL),
    ("profile_cardinality", profiling.PROFILE_CARDINALITY_SQL),
    ("profile_duplicates", profiling.PROFILE_DUPLICATES_SQL),
    ("profile_repeated_text", profiling.PROFILE_REPEATED_TEXT_SQL),
]


@pytest.mark.parametrize("name,sql", STORE_CASES, ids=[c[0] for c in STORE_CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_store_job_matches_sql(spark, request, which, name, sql):
    tables = request.getfixturevalue(which)
    assert_matches_sql(getattr(store_reports, name)(spark, tables), sql, tables)


@pytest.mark.parametrize("name,sql", EXPORT_CASES, ids=[c[0] for c in EXPORT_CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_profile_matches_sql(spark, request, which, name, sql):
    tables = request.getfixturevalue(which)
    assert_matches_sql(getattr(export_jobs, name)(spark, tables), sql, tables)


def test_approx_cardinality_within_bound(spark, sf_mid):
    con = duck(sf_mid)
    got = {r.column_name: r.approx_distinct for r in export_jobs.profile_cardinality_approx(spark, sf_mid).collect()}
    for col, est in got.items():
        exact = con.execute(f"SELECT count(DISTINCT {col}) FROM review_export").fetchone()[0]
        assert abs(est - exact) <= 0.05 * exact, (col, est, exact)


def test_approx_negative_terms_within_bound(spark, sf_mid):
    con = duck(sf_mid)
    exact_rows = con.execute(f"""
        WITH {terms.terms_ctes(terms.NEGATIVE_DOCS_SQL)}
        SELECT term, count(*) FROM occ GROUP BY term""").fetchall()
    exact = Counter(dict(exact_rows))
    total = sum(exact.values())
    got = store_reports.negative_terms_approx(spark, sf_mid).collect()
    assert len(got) == 25
    eps = 0.001 * total
    for r in got:
        assert exact[r.term] - eps <= r["count"] <= exact[r.term] + eps
    c25 = sorted(exact.values(), reverse=True)[24]
    returned = {r.term for r in got}
    for term, c in exact.items():
        if c > c25 + 2 * eps:
            assert term in returned
