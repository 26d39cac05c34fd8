"""Parsing of raw export fields, sentiment labels and review keys as Column expressions.

All parsing is null-on-failure (`try_` functions and regex gates), so a bad value
never fails a job under ANSI mode; the filter step then drops the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LABELS = ("Negative", "Neutral", "Positive")

# A plain decimal number: what a star rating may look like after trimming spaces.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# ISO-8601 calendar date, optionally followed by a time and an optional zone.
_ISO_DATE_TIME = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
                  r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?\z")
_HAS_ZONE = r"[T ][0-9:.]+(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"
_SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed_or_empty(c) -> Column:
    """Null becomes '', then leading and trailing U+0020 spaces are removed."""
    return F.trim(F.coalesce(_col(c), F.lit("")))


def parse_rating(c) -> Column:
    """A star rating as double; surrounding spaces allowed; anything else is null."""
    text = F.trim(_col(c))
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def parse_review_date(c) -> Column:
    """UTC calendar date of an ISO-8601 date or timestamp with optional offset, else null.

    A zoned timestamp is converted to its UTC day through epoch seconds, so the
    result does not depend on the session time zone. A value without a zone is a
    wall-clock time whose calendar date is taken as written.
    """
    text = F.trim(_col(c))
    parsed = F.try_to_timestamp(text)
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds(parsed) / _SECONDS_PER_DAY).cast("int"))
    local_day = F.to_date(parsed)
    return (F.when(~text.rlike(_ISO_DATE_TIME), F.lit(None).cast("date"))
            .when(text.rlike(_HAS_ZONE), utc_day)
            .otherwise(local_day))


def sentiment_label(rating) -> Column:
    """1 or 2 stars is Negative, 3 is Neutral, anything higher is Positive."""
    r = _col(rating)
    return (F.when(r.isin(1, 2), F.lit("Negative"))
            .when(r == 3, F.lit("Neutral"))
            .otherwise(F.lit("Positive")))


def review_key(id_col, product, title, text, rating, review_date) -> Column:
    """Stable content key: SHA-256 hex of the six fields joined by '||'.

    The rating prints as '5.0' and the date as yyyy-MM-dd; a null field is left
    out together with its separator.
    """
    parts = [_col(id_col), _col(product), _col(title), _col(text),
             _col(rating).cast("string"), _col(review_date).cast("string")]
    return F.sha2(F.concat_ws("||", *parts), 256)


def content_hash(*cols) -> Column:
    """SHA-256 of an injective encoding of several string columns (nulls included).

    Used as a compact equality key for deduplication: the JSON array keeps field
    boundaries and nulls distinct, and the 32-byte digest keeps shuffle keys and
    streaming state small however long the texts are.
    """
    return F.sha2(F.to_json(F.array(*[_col(c).cast("string") for c in cols])), 256)
