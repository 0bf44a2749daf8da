"""Column expressions shared by several operators.

All of them are built-in Spark SQL functions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_pieces(text: str | Column) -> Column:
    """Number of pieces a text splits into at each U+0020 character.

    One more than the count of spaces: ``""`` is one piece, a double space adds
    an empty piece, and tabs or line breaks do not split. Counting characters
    avoids building the split array.
    """
    t = col(text)
    return F.length(t) - F.length(F.replace(t, F.lit(" "), F.lit(""))) + F.lit(1)


def duration_bucket(minutes: str | Column, short: int = 100, medium: int = 2880) -> Column:
    """``short`` up to ``short`` minutes, ``medium`` up to ``medium``, else ``long``."""
    m = col(minutes)
    return (F.when(m <= short, F.lit("short"))
            .when(m <= medium, F.lit("medium"))
            .when(m.isNotNull(), F.lit("long")))


def labelled_ranges(value: str | Column, edges: Sequence[int], labels: Sequence[str]) -> Column:
    """Label by upper-inclusive ranges: ``labels[i]`` for ``value <= edges[i]``.

    ``labels`` has one more entry than ``edges``; the last one takes every value
    above the last edge. Nulls stay null.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("labels needs one entry more than edges")
    v = col(value)
    expr = None
    for edge, label in zip(edges, labels):
        expr = F.when(v <= edge, F.lit(label)) if expr is None else expr.when(v <= edge, F.lit(label))
    return expr.when(v.isNotNull(), F.lit(labels[-1]))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Double ratio that is null, not an error, for a zero denominator."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def year_start(year: int) -> Column:
    """Midnight of 1 January of ``year`` as a zoneless timestamp literal."""
    return F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month of ``ts`` at midnight, zoneless."""
    return F.trunc(col(ts).cast("date"), "month").cast("timestamp_ntz")


def sample_std_or_zero(value: str | Column) -> Column:
    """Sample standard deviation with null or NaN (fewer than two values) as 0."""
    s = F.stddev_samp(col(value))
    return F.coalesce(F.nanvl(s, F.lit(0.0)), F.lit(0.0))


def distinct_with_null(value: str | Column) -> Column:
    """Exact distinct count in which a null counts as one more value."""
    v = col(value)
    return F.count_distinct(v) + F.coalesce(F.max(v.isNull().cast("long")), F.lit(0))
