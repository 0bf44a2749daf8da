"""Streaming jobs equal their batch results and survive a restart."""

from __future__ import annotations

from pyspark.sql import functions as F

from ladle.operators import prepare, ratings, trends
from ladle.streaming import reviews
from tests.conftest import rows


def split_into_files(spark, small_dir, target, parts=4):
    """Copy the interactions as several files, later rows in later files (arrival order)."""
    src = spark.read.parquet(f"{small_dir}/interactions.parquet")
    indexed = src.withColumn("_file", (F.monotonically_increasing_id() % parts))
    for i in range(parts):
        indexed.where(F.col("_file") == i).drop("_file").coalesce(1).write.mode("overwrite") \
            .parquet(f"{target}/part={i}")
    return src


def test_clean_reviews_restart_no_loss_no_repeat(spark, scratch, small_dir):
    source = f"{scratch}/source"
    for i in range(2):
        spark.read.parquet(f"{small_dir}/interactions.parquet").where(
            F.col("user_id") % 2 == i).coalesce(1).write.parquet(f"{source}/batch{i}")
    flat = f"{scratch}/flat"
    spark.read.parquet(f"{source}/batch0").write.parquet(flat)
    sink, ck = f"{scratch}/sink", f"{scratch}/ck"
    first = reviews.stream_clean_reviews(spark, flat, sink, ck, max_files_per_trigger=1).count()
    spark.read.parquet(f"{source}/batch1").write.mode("append").parquet(flat)
    out = reviews.stream_clean_reviews(spark, flat, sink, ck, max_files_per_trigger=1)
    again = reviews.stream_clean_reviews(spark, flat, sink, ck, max_files_per_trigger=1)
    expected = prepare.clean_interactions(spark.read.parquet(f"{small_dir}/interactions.parquet"))
    assert 0 < first < out.count()
    assert rows(out) == rows(expected) == rows(again)


def test_monthly_counts_and_recipe_stats_with_late_rows(spark, scratch, small_dir):
    flat = f"{scratch}/flat"
    full = spark.read.parquet(f"{small_dir}/interactions.parquet")
    late = full.where(F.year("date") < 2005)
    full.subtract(late).coalesce(1).write.parquet(flat)
    sink, ck = f"{scratch}/monthly", f"{scratch}/ck-monthly"
    reviews.stream_monthly_review_counts(spark, flat, sink, ck)
    late.coalesce(1).write.mode("append").parquet(flat)
    got = reviews.stream_monthly_review_counts(spark, flat, sink, ck)
    batch_input = spark.read.parquet(flat)
    assert rows(got) == rows(trends.monthly_review_counts(prepare.clean_interactions(batch_input)))
    stats = reviews.stream_recipe_rating_stats(spark, flat, f"{scratch}/stats", f"{scratch}/ck-stats", 1)
    assert rows(stats) == rows(ratings.recipe_rating_stats(prepare.clean_interactions(batch_input)))
