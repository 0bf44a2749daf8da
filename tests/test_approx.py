"""Approximate aggregates stay near the exact ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from ladle.operators import approx, ratings


def test_unique_users_are_within_three_percent(spark):
    sizes = spark.createDataFrame([(1, 1), (2, 40), (3, 20_000)], "recipe_id bigint, n bigint")
    reviews = sizes.select("recipe_id", F.explode(F.expr("sequence(1, n)")).alias("user_id"))
    reviews = reviews.union(reviews).union(spark.createDataFrame([(1, None)], "recipe_id bigint, user_id bigint"))
    got = {r.recipe_id: r.approx_unique_users for r in approx.approx_recipe_unique_users(reviews).collect()}
    assert got[1] == 2 and abs(got[2] - 40) <= 1 and abs(got[3] - 20_000) <= 600


def test_median_estimate_is_near_the_middle_rank(spark):
    stats = spark.range(20_001).select(F.col("id").alias("recipe_id"), (F.col("id") * 7919 % 20_001).alias("rating_count"))
    got = approx.approx_popularity_split(stats)
    median = got.first().median_estimate
    assert abs(median - 10_000) <= 20
    assert got.where(F.col("ab_group") == ratings.HIGH_GROUP).count() == 20_000 - median
