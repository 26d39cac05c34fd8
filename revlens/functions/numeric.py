"""Exact rounding and percentages for report columns.

Rounding a double like 1.005 to two places depends on its binary representation
and differs between engines. Report figures that are ratios of integers are
therefore rounded in integer arithmetic, half away from zero, and only the final
value is converted to double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(numerator: str, denominator: str, scale: int = 1, digits: int = 2) -> Column:
    """round(scale * numerator / denominator, digits), half away from zero, exactly.

    Both arguments name non-negative integer columns; the denominator must be
    positive (null is returned otherwise). With M = scale * 10**digits the value
    is floor((2*M*num + den) / (2*den)) / 10**digits, computed with `div`.
    """
    m = scale * 10 ** digits
    q = F.expr(f"(CAST(`{numerator}` AS DECIMAL(38,0)) * {2 * m} + `{denominator}`) "
               f"div (CAST(`{denominator}` AS DECIMAL(38,0)) * 2)")
    return F.when(F.col(denominator) > 0, q.cast("double") / F.lit(float(10 ** digits)))


def percentage(count: str, total: str) -> Column:
    """100 * count / total as an unrounded double; null when total is 0."""
    return F.when(F.col(total) > 0, (F.lit(100.0) * F.col(count)) / F.col(total))


def exact_order(numerator: str, denominator: str) -> list[Column]:
    """Two whole numbers that order fractions from 0 to 2 exactly, and are equal for equal fractions only.

    They are the first and the next 18 decimal places. Fractions with denominators up to
    10**18 differ within these, while as doubles they might not. Both arguments are SQL
    expressions of whole numbers; the second is positive.
    """
    shift, den = f"CAST({10 ** 18} AS DECIMAL(19,0))", f"CAST({denominator} AS DECIMAL(19,0))"
    first = f"CAST({numerator} AS DECIMAL(19,0)) * {shift}"
    return [F.expr(f"({first}) div {den}"), F.expr(f"(CAST(({first}) % {den} AS DECIMAL(19,0)) * {shift}) div {den}")]
