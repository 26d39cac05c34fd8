"""One findings table gathering the headline facts of the report bundle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators import reports, terms

FINDING_COLUMNS = ("section", "finding", "subject", "value", "review_count")
TOP_TERMS_IN_FINDINGS = 10


def _rows(df: DataFrame, section, finding, subject, value, count) -> DataFrame:
    return df.select(F.lit(section).alias("section"), F.lit(finding).alias("finding"),
                     subject.cast("string").alias("subject"), value.cast("double").alias("value"),
                     count.cast("long").alias("review_count"))


def business_insights(counts: DataFrame, negative_terms: DataFrame) -> DataFrame:
    """(section, finding, subject, value, review_count) rows; a finding without a source row is absent.

    Takes the store's `grouped_counts` and its `negative_terms`, both read several times or
    shared with other reports, so they should be written.
    """
    overview = reports.sentiment_overview(counts)
    negative = reports.most_negative_groups(counts)
    positive = reports.most_positive_groups(counts)
    trend = reports.trend_change(counts)
    top_terms = negative_terms.where(F.col("rank") <= TOP_TERMS_IN_FINDINGS)
    parts = [
        _rows(overview, "overall", "share", F.col("sentiment"), F.col("percentage"), F.col("review_count")),
        _rows(negative, F.col("level"), "most_negative", F.col("subject"), F.col("negative_percentage"),
              F.col("review_count")),
        _rows(positive, F.col("level"), "most_positive", F.col("subject"), F.col("positive_percentage"),
              F.col("review_count")),
        _rows(trend, "trend", "negative_change", F.concat_ws("..", "first_month", "last_month"), F.col("change"),
              F.lit(None)),
        _rows(top_terms, "terms", "negative_term", F.col("term"), F.col("count"), F.lit(None)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


BUSINESS_INSIGHTS_SQL_TEMPLATE = """
SELECT 'overall' AS section, 'share' AS finding, sentiment AS subject, percentage AS value,
       review_count::BIGINT AS review_count FROM ({overview})
UNION ALL SELECT level, 'most_negative', subject, negative_percentage, review_count FROM ({negative})
UNION ALL SELECT level, 'most_positive', subject, positive_percentage, review_count FROM ({positive})
UNION ALL SELECT 'trend', 'negative_change', first_month || '..' || last_month, change, NULL FROM ({trend})
UNION ALL SELECT 'terms', 'negative_term', term, CAST(count AS DOUBLE), NULL FROM ({terms}) WHERE rank <= 10
"""


def _business_insights_sql() -> str:
    return BUSINESS_INSIGHTS_SQL_TEMPLATE.format(
        overview=reports.SENTIMENT_OVERVIEW_SQL, negative=reports.MOST_NEGATIVE_GROUPS_SQL,
        positive=reports.MOST_POSITIVE_GROUPS_SQL, trend=reports.TREND_CHANGE_SQL, terms=terms.NEGATIVE_TERMS_SQL)


BUSINESS_INSIGHTS_SQL = _business_insights_sql()
