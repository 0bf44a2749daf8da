"""Approximate aggregates for very large review logs.

``approx_count_distinct`` (HyperLogLog++) keeps a fixed-size sketch per
recipe instead of the exact two-level distinct aggregation; at a relative
standard deviation of 1% the estimate stays within a few percent, and small
counts are nearly exact. ``percentile_approx`` finds a median rating count
with a bounded rank error from mergeable quantile summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladle.functions.small import collect_small
from ladle.operators.ratings import HIGH_GROUP, LOW_GROUP


def approx_recipe_unique_users(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``recipe_id, approx_unique_users`` (a null reviewer counts as one more)."""
    u = F.col("user_id")
    est = F.approx_count_distinct(u, rsd) + F.coalesce(F.max(u.isNull().cast("long")), F.lit(0))
    return reviews.groupBy("recipe_id").agg(est.alias("approx_unique_users"))


def approx_popularity_split(recipe_stats: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``recipe_id, rating_count, median_estimate, ab_group`` from an approximate median."""
    row = collect_small(recipe_stats.agg(
        F.percentile_approx("rating_count", 0.5, accuracy).alias("m")))[0]
    median = None if row["m"] is None else float(row["m"])
    above = F.col("rating_count") > F.lit(median) if median is not None else F.lit(False)
    return recipe_stats.select(
        "recipe_id", "rating_count", F.lit(median).cast("double").alias("median_estimate"),
        F.when(above, F.lit(HIGH_GROUP)).otherwise(F.lit(LOW_GROUP)).alias("ab_group"))
