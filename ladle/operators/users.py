"""Per-user activity: review counts, mean ratings, features and tiers.

All are partial-then-final aggregations keyed by ``user_id``, so a heavy
reviewer adds one partial row per task to the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladle.functions.expressions import labelled_ranges, sample_std_or_zero, space_pieces
from ladle.operators.prepare import JOIN_BY_DURATION_SQL, JOIN_CLEAN_SQL, REVIEWS_SQL

FEATURES = ["nb_reviews", "mean_rating", "std_rating", "review_length", "mean_time"]

TIER_LABELS = ["Occasionnel (1 review)", "Régulier (2-5 reviews)", "Actif (6-20 reviews)",
               "Super-actif (>20 reviews)"]


def user_features(joined: DataFrame) -> DataFrame:
    """Five activity features per user over cleaned, joined reviews.

    ``std_rating`` is 0 when undefined; ``review_length`` is the mean number of
    pieces a review splits into at single spaces; ``mean_time`` the mean
    preparation time of the reviewed recipes.
    """
    return joined.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("nb_reviews"),
        F.avg("rating").alias("mean_rating"),
        sample_std_or_zero("rating").alias("std_rating"),
        F.avg(space_pieces("review")).alias("review_length"),
        F.avg("minutes").alias("mean_time"),
    )


def reviews_per_user(reviews: DataFrame) -> DataFrame:
    """``user_id, nb_reviews``."""
    return reviews.groupBy("user_id").agg(F.count(F.lit(1)).alias("nb_reviews"))


def user_rating_stats(reviews: DataFrame) -> DataFrame:
    """``user_id, nb_reviews, mean_rating`` with no recipe check."""
    return reviews.groupBy("user_id").agg(F.count(F.lit(1)).alias("nb_reviews"),
                                          F.avg("rating").alias("mean_rating"))


def user_activity_tiers(per_user: DataFrame, edges: Sequence[int] = (1, 5, 20),
                        labels: Sequence[str] = tuple(TIER_LABELS)) -> DataFrame:
    """Users per activity tier, largest first (ties by label)."""
    tier = labelled_ranges("nb_reviews", edges, labels)
    return (per_user.groupBy(tier.alias("category"))
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc("category")))


def user_duration_mix(joined_buckets: DataFrame) -> DataFrame:
    """``user_id, nb_reviews, share_short, share_medium, share_long`` over reviews with a duration bucket."""
    shares = [F.avg((F.col("bucket") == b).cast("int")).alias(f"share_{b}") for b in ("short", "medium", "long")]
    return joined_buckets.groupBy("user_id").agg(F.count(F.lit(1)).alias("nb_reviews"), *shares)


def reviewer_retention(reviews: DataFrame) -> DataFrame:
    """``cohort_year, years_since, n_users, share``: who still writes years after the first review.

    A user's cohort is the year of their earliest review. Reviews are reduced
    to one row per user and year before users are grouped, so heavy reviewers
    cost no more than others.
    """
    active = reviews.select("user_id", F.year("date").alias("year")).distinct()
    cohort = F.min("year").over(Window.partitionBy("user_id"))
    counts = (active.withColumn("cohort_year", cohort)
              .groupBy("cohort_year", (F.col("year") - F.col("cohort_year")).alias("years_since"))
              .agg(F.count(F.lit(1)).alias("n_users")))
    # Everybody is active in the year of their first review.
    size = F.max(F.when(F.col("years_since") == 0, F.col("n_users"))).over(Window.partitionBy("cohort_year"))
    return counts.withColumn("share", F.col("n_users") / size).orderBy("cohort_year", "years_since")


USER_FEATURES_SQL = f"""
SELECT user_id, CAST(count(*) AS BIGINT) AS nb_reviews, avg(rating) AS mean_rating,
       coalesce(stddev_samp(rating), 0.0) AS std_rating,
       avg(length(review) - length(replace(review, ' ', '')) + 1) AS review_length,
       avg(minutes) AS mean_time
FROM ({JOIN_CLEAN_SQL}) GROUP BY user_id
"""

REVIEWS_PER_USER_SQL = f"""
SELECT user_id, CAST(count(*) AS BIGINT) AS nb_reviews FROM ({REVIEWS_SQL}) GROUP BY user_id
"""

USER_RATING_STATS_SQL = f"""
SELECT user_id, CAST(count(*) AS BIGINT) AS nb_reviews, avg(rating) AS mean_rating
FROM ({REVIEWS_SQL}) GROUP BY user_id
"""

USER_ACTIVITY_TIERS_SQL = f"""
SELECT CASE WHEN nb_reviews <= 1 THEN 'Occasionnel (1 review)'
            WHEN nb_reviews <= 5 THEN 'Régulier (2-5 reviews)'
            WHEN nb_reviews <= 20 THEN 'Actif (6-20 reviews)'
            ELSE 'Super-actif (>20 reviews)' END AS category,
       CAST(count(*) AS BIGINT) AS count
FROM ({REVIEWS_PER_USER_SQL}) GROUP BY 1 ORDER BY count DESC, category
"""

USER_DURATION_MIX_SQL = f"""
SELECT user_id, CAST(count(*) AS BIGINT) AS nb_reviews,
       count(*) FILTER (bucket = 'short') / count(*) AS share_short,
       count(*) FILTER (bucket = 'medium') / count(*) AS share_medium,
       count(*) FILTER (bucket = 'long') / count(*) AS share_long
FROM ({JOIN_BY_DURATION_SQL}) GROUP BY user_id
"""

REVIEWER_RETENTION_SQL = f"""
WITH r AS (SELECT user_id, CAST(year(date) AS INT) AS year FROM ({REVIEWS_SQL})),
     c AS (SELECT user_id, min(year) AS cohort_year FROM r GROUP BY user_id),
     n AS (SELECT cohort_year, count(*) AS size FROM c GROUP BY cohort_year)
SELECT cohort_year, year - cohort_year AS years_since, CAST(count(DISTINCT user_id) AS BIGINT) AS n_users,
       count(DISTINCT user_id) / any_value(size) AS share
FROM r JOIN c USING (user_id) JOIN n USING (cohort_year) GROUP BY cohort_year, year ORDER BY 1, 2
"""
