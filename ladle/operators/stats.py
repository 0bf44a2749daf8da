"""Many-ratings against few-ratings recipes: moments, t test, rank test, correlation.

The input ``groups`` is ``recipe_rating_stats`` labelled by ``split_by_median``;
one observation is one recipe's mean rating. Spark reduces the observations to
a few scalars in single passes (conditional counts, means and variances; rank
sums over distinct values); the p-values are then computed from those
scalars on the driver (``ladle.functions.pvalues``).

Mann-Whitney ranks need a global order. Values are first collapsed to
distinct ``(value, count, count in sample 1)`` rows, then each distinct value
learns how many values precede it with ``ordered_prefix_sum``, so mid-ranks
come without a single-task window.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladle.functions.ordering import ordered_prefix_sum
from ladle.functions.pvalues import (mann_whitney_exact_two_sided, normal_two_sided,
                                     student_t_two_sided)
from ladle.functions.small import collect_small
from ladle.operators.ratings import (HIGH_GROUP, LOW_GROUP, median_rating_count,
                                     recipe_rating_stats, segment_by_count, split_by_median)

VALUE = "avg_rating"
GROUP = "ab_group"


def popularity_group_summary(groups: DataFrame) -> DataFrame:
    """``ab_group, size, mean, std`` of recipe mean ratings per group."""
    return groups.groupBy(GROUP).agg(F.count(F.lit(1)).alias("size"),
                                     F.avg(VALUE).alias("mean"),
                                     F.stddev_samp(VALUE).alias("std"))


@dataclass
class TwoSamples:
    n1: int
    n2: int
    mean1: float | None
    mean2: float | None
    var1: float | None
    var2: float | None


def two_sample_moments(groups: DataFrame) -> TwoSamples:
    """Sizes, means and sample variances of both groups' non-null values, in one pass."""
    v = F.col(VALUE)
    v = F.when(~F.isnan(v), v)
    hi = F.when(F.col(GROUP) == HIGH_GROUP, v)
    lo = F.when(F.col(GROUP) == LOW_GROUP, v)
    row = collect_small(groups.agg(
        F.count(hi).alias("n1"), F.count(lo).alias("n2"),
        F.avg(hi).alias("m1"), F.avg(lo).alias("m2"),
        F.var_samp(hi).alias("v1"), F.var_samp(lo).alias("v2")))[0]
    return TwoSamples(row["n1"], row["n2"], row["m1"], row["m2"], row["v1"], row["v2"])


def t_test_values(m: TwoSamples) -> tuple[float | None, float | None]:
    """Pooled-variance two-sample t statistic (sample 1 minus 2) and two-sided p."""
    n1, n2 = m.n1, m.n2
    if n1 == 0 or n2 == 0 or n1 + n2 < 3:
        return None, None
    ss = (n1 - 1) * (m.var1 or 0.0) + (n2 - 1) * (m.var2 or 0.0)
    pooled = ss / (n1 + n2 - 2)
    if not pooled > 0:
        return None, None
    t = (m.mean1 - m.mean2) / math.sqrt(pooled * (1.0 / n1 + 1.0 / n2))
    return t, student_t_two_sided(t, n1 + n2 - 2)


def t_test(groups: DataFrame) -> DataFrame:
    """``t_statistic, t_p_value``; both null when undefined."""
    t, p = t_test_values(two_sample_moments(groups))
    return groups.sparkSession.createDataFrame([(t, p)], "t_statistic double, t_p_value double")


@dataclass
class RankSums:
    n1: int
    n: int
    rank_sum1: float | None
    tie_term: float


def rank_sums(groups: DataFrame) -> RankSums:
    """Rank sum of sample 1 with mid-ranks for ties, and the tie term sum(c^3 - c)."""
    v = F.col(VALUE)
    vals = groups.where(v.isNotNull() & ~F.isnan(v) & F.col(GROUP).isin(HIGH_GROUP, LOW_GROUP))
    distinct = vals.groupBy(VALUE).agg(F.count(F.lit(1)).alias("_c"),
                                       F.count_if(F.col(GROUP) == HIGH_GROUP).alias("_c1"))
    ranked = ordered_prefix_sum(distinct, [F.col(VALUE).asc()], "_c", "_before")
    c = F.col("_c").cast("double")
    mid = F.col("_before").cast("double") + (c + 1.0) / 2.0
    row = collect_small(ranked.agg(
        F.coalesce(F.sum("_c1"), F.lit(0)).alias("n1"),
        F.coalesce(F.sum("_c"), F.lit(0)).alias("n"),
        F.sum(F.col("_c1").cast("double") * mid).alias("r1"),
        F.coalesce(F.sum(c * c * c - c), F.lit(0.0)).alias("ties")))[0]
    return RankSums(int(row["n1"]), int(row["n"]), row["r1"], float(row["ties"]))


def mann_whitney_values(r: RankSums, both_small: bool = False) -> tuple[float | None, float | None]:
    """U of sample 1 and its two-sided p-value.

    Exact when either sample (with ``both_small``: each of them) has at most 8
    values and there are no ties; otherwise the normal approximation with tie
    and continuity correction.
    """
    n1, n = r.n1, r.n
    n2 = n - n1
    if n1 == 0 or n2 == 0:
        return None, None
    u1 = r.rank_sum1 - n1 * (n1 + 1) / 2.0
    if (max if both_small else min)(n1, n2) <= 8 and r.tie_term == 0:
        return u1, mann_whitney_exact_two_sided(u1, n1, n2)
    var = n1 * n2 / 12.0 * ((n + 1) - r.tie_term / (n * (n - 1)))
    if not var > 0:
        return u1, None
    z = (abs(u1 - n1 * n2 / 2.0) - 0.5) / math.sqrt(var)
    return u1, normal_two_sided(z)


def mann_whitney(groups: DataFrame) -> DataFrame:
    """``u_statistic, mw_p_value`` of the high group against the low group."""
    u, p = mann_whitney_values(rank_sums(groups))
    return groups.sparkSession.createDataFrame([(u, p)], "u_statistic double, mw_p_value double")


def correlation_expr(x: str, y: str):
    """Pearson correlation that is null (not an error) for a constant column."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def count_rating_correlation(recipe_stats: DataFrame) -> DataFrame:
    """``correlation`` of ``rating_count`` and ``avg_rating`` over complete pairs."""
    pairs = recipe_stats.where(F.col("rating_count").isNotNull() & F.col(VALUE).isNotNull()
                               & ~F.isnan(F.col(VALUE)))
    return pairs.agg(correlation_expr("rating_count", VALUE).alias("correlation"))


REPORT_SCHEMA = ("high_count_mean double, low_count_mean double, high_count_std double, "
                 "low_count_std double, high_count_size bigint, low_count_size bigint, "
                 "t_statistic double, t_p_value double, u_statistic double, mw_p_value double, "
                 "correlation double, median_rating_count double")


@dataclass
class PopularityReport:
    labelled: DataFrame
    summary: DataFrame


def popularity_report(reviews: DataFrame) -> PopularityReport:
    """The labelled recipe table and the one-row comparison of the two groups.

    The per-recipe statistics are persisted once and feed the median, the
    moments, both tests and the correlation.
    """
    spark: SparkSession = reviews.sparkSession
    stats = recipe_rating_stats(reviews).persist()
    median = median_rating_count(stats)
    groups = split_by_median(stats, median)
    labelled = segment_by_count(groups)
    sizes = {r[GROUP]: r for r in collect_small(popularity_group_summary(groups))}
    moments = two_sample_moments(groups)
    t, tp = t_test_values(moments)
    u, up = mann_whitney_values(rank_sums(groups), both_small=True)
    corr = collect_small(count_rating_correlation(stats))[0]["correlation"]
    hi, lo = sizes.get(HIGH_GROUP), sizes.get(LOW_GROUP)
    row = (hi["mean"] if hi else None, lo["mean"] if lo else None,
           hi["std"] if hi else None, lo["std"] if lo else None,
           hi["size"] if hi else 0, lo["size"] if lo else 0,
           t, tp, u, up, corr, median)
    summary = spark.createDataFrame([row], REPORT_SCHEMA)
    stats.unpersist()
    return PopularityReport(labelled=labelled, summary=summary)


# Reference SQL (DuckDB) for the queries above that SQL can state.
def _groups_sql() -> str:
    from ladle.operators.ratings import SPLIT_BY_MEDIAN_SQL
    return SPLIT_BY_MEDIAN_SQL


POPULARITY_GROUP_SUMMARY_SQL = f"""
SELECT ab_group, CAST(count(*) AS BIGINT) AS size, avg(avg_rating) AS mean,
       stddev_samp(avg_rating) AS std
FROM ({_groups_sql()}) GROUP BY ab_group
"""

COUNT_RATING_CORRELATION_SQL = f"""
SELECT CASE WHEN stddev_samp(rating_count) > 0 AND stddev_samp(avg_rating) > 0
            THEN covar_samp(rating_count, avg_rating)
                 / (stddev_samp(rating_count) * stddev_samp(avg_rating)) END AS correlation
FROM ({_groups_sql()}) WHERE rating_count IS NOT NULL AND avg_rating IS NOT NULL
"""
