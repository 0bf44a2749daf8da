"""Rating aggregates: 5-star shares, per-recipe statistics and their labels.

Every aggregate is keyed (minutes, step count, recipe), so Spark plans a
partial aggregation before the shuffle: a hot recipe contributes one partial
row per task, not all of its reviews. The exact distinct reviewer count is
planned as a two-level aggregation (first by recipe and user, then by recipe),
which also stays balanced under a hot recipe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladle.functions.expressions import distinct_with_null, labelled_ranges, ratio
from ladle.functions.ordering import exact_quantiles
from ladle.functions.small import collect_small
from ladle.operators.prepare import JOIN_CLEAN_SQL, REVIEWS_SQL
from ladle.session import materialize

HIGH_GROUP = "High_Rating_Count"
LOW_GROUP = "Low_Rating_Count"


def five_star_share(joined: DataFrame, key: str, out: str) -> DataFrame:
    """Share of rows rated 5 per ``key`` value; null and 0 ratings count as not 5."""
    five = F.count_if(F.col("rating") == 5)
    return (joined.groupBy(key)
            .agg(ratio(five, F.count(F.lit(1))).alias(out))
            .select(F.col(key).cast("long").alias(key), out))


def five_star_share_by_minutes(joined_short: DataFrame) -> DataFrame:
    """``minutes, proportion_m`` over the joined rows of short recipes."""
    return five_star_share(joined_short, "minutes", "proportion_m")


def five_star_share_by_steps(joined: DataFrame, max_steps: int = 40) -> DataFrame:
    """``n_steps, proportion_s`` over joined rows with ``n_steps <= max_steps``."""
    return five_star_share(joined.where(F.col("n_steps") <= max_steps), "n_steps", "proportion_s")


def rolling_share(shares: DataFrame, key: str, value: str, width: int, max_width: int) -> DataFrame:
    """Trailing mean of ``value`` over the current row and the ``width - 1`` before it.

    Rows are ordered by ``key``; gaps between key values are ignored, and the
    first ``width - 1`` rows get null. The window has no partition key, so it
    runs in one task: its inputs are the share tables, whose size is bounded by
    the key range (at most ``max_minutes`` or ``max_steps`` rows).
    """
    if not 1 <= width <= max_width:
        raise ValueError(f"width must lie in 1..{max_width}")
    ordered = Window.orderBy(key)
    frame = ordered.rowsBetween(1 - width, 0)
    mean = F.when(F.count(F.col(value)).over(frame) == width, F.avg(value).over(frame))
    return shares.select(key, value, mean.alias("rolling_mean"))


def rolling_share_by_minutes(share_by_minutes: DataFrame, width: int = 5) -> DataFrame:
    return rolling_share(share_by_minutes, "minutes", "proportion_m", width, 10)


def rolling_share_by_steps(share_by_steps: DataFrame, width: int = 2) -> DataFrame:
    return rolling_share(share_by_steps, "n_steps", "proportion_s", width, 5)


def recipe_rating_stats(reviews: DataFrame) -> DataFrame:
    """Per recipe: mean rating, rating count, distinct reviewers, rating spread.

    A null recipe id is one group; a null reviewer counts as one more distinct
    user; the deviation is null with fewer than two ratings.
    """
    return reviews.groupBy("recipe_id").agg(
        F.avg("rating").alias("avg_rating"),
        F.count("rating").alias("rating_count"),
        distinct_with_null("user_id").alias("unique_users"),
        F.stddev_samp("rating").alias("rating_std"),
    )


def reviews_per_recipe(reviews: DataFrame) -> DataFrame:
    """``recipe_id, review_count``: rows per recipe, whatever the rating."""
    return reviews.groupBy("recipe_id").agg(F.count(F.lit(1)).alias("review_count"))


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """``rating, count``: rows per rating value, null included as its own row."""
    return reviews.groupBy("rating").agg(F.count(F.lit(1)).alias("count"))


def median_rating_count(recipe_stats: DataFrame) -> float | None:
    """Exact median of ``rating_count`` (mean of the two middle values when even)."""
    row = collect_small(exact_quantiles(recipe_stats, "rating_count", {"median": 0.5}))[0]
    return None if row["median"] is None else float(row["median"])


def split_by_median(recipe_stats: DataFrame, median: float | None = None) -> DataFrame:
    """Add ``ab_group``: high when ``rating_count`` is strictly above the median.

    Without a given ``median`` the recipe table is stored once, since both the
    median and the labels need it.
    """
    if median is None:
        recipe_stats = materialize(recipe_stats)
        median = median_rating_count(recipe_stats)
    above = F.col("rating_count") > F.lit(median) if median is not None else F.lit(False)
    label = F.when(above, F.lit(HIGH_GROUP)).otherwise(F.lit(LOW_GROUP))
    return recipe_stats.withColumn("ab_group", label)


def segment_by_count(recipe_stats: DataFrame, edges: Sequence[int] = (10, 25, 50, 100)) -> DataFrame:
    """Add ``rating_segment``: 1-10, 11-25, 26-50, 51-100 or 100+ (upper edges inclusive)."""
    labels = []
    lower = 1
    for edge in edges:
        labels.append(f"{lower}-{edge}")
        lower = edge + 1
    labels.append(f"{edges[-1]}+")
    return recipe_stats.withColumn("rating_segment",
                                   labelled_ranges("rating_count", edges, labels))


# Reference SQL (DuckDB) for the queries above.
FIVE_STAR_SHARE_BY_MINUTES_SQL = f"""
SELECT CAST(minutes AS BIGINT) AS minutes,
       CAST(count(*) FILTER (rating = 5) AS DOUBLE) / count(*) AS proportion_m
FROM ({JOIN_CLEAN_SQL}) WHERE minutes <= 100 GROUP BY minutes
"""

FIVE_STAR_SHARE_BY_STEPS_SQL = f"""
SELECT CAST(n_steps AS BIGINT) AS n_steps,
       CAST(count(*) FILTER (rating = 5) AS DOUBLE) / count(*) AS proportion_s
FROM ({JOIN_CLEAN_SQL}) WHERE n_steps <= 40 GROUP BY n_steps
"""

ROLLING_SHARE_BY_MINUTES_SQL = f"""
SELECT minutes, proportion_m,
       CASE WHEN count(*) OVER w = 5 THEN avg(proportion_m) OVER w END AS rolling_mean
FROM ({FIVE_STAR_SHARE_BY_MINUTES_SQL})
WINDOW w AS (ORDER BY minutes ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

ROLLING_SHARE_BY_STEPS_SQL = f"""
SELECT n_steps, proportion_s,
       CASE WHEN count(*) OVER w = 2 THEN avg(proportion_s) OVER w END AS rolling_mean
FROM ({FIVE_STAR_SHARE_BY_STEPS_SQL})
WINDOW w AS (ORDER BY n_steps ROWS BETWEEN 1 PRECEDING AND CURRENT ROW)
"""

RECIPE_RATING_STATS_SQL = f"""
SELECT recipe_id, avg(rating) AS avg_rating, CAST(count(rating) AS BIGINT) AS rating_count,
       CAST(count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS BIGINT)
           AS unique_users,
       stddev_samp(rating) AS rating_std
FROM ({REVIEWS_SQL}) GROUP BY recipe_id
"""

REVIEWS_PER_RECIPE_SQL = f"""
SELECT recipe_id, CAST(count(*) AS BIGINT) AS review_count FROM ({REVIEWS_SQL}) GROUP BY recipe_id
"""

RATING_DISTRIBUTION_SQL = f"""
SELECT rating, CAST(count(*) AS BIGINT) AS count FROM ({REVIEWS_SQL}) GROUP BY rating
"""

SPLIT_BY_MEDIAN_SQL = f"""
WITH s AS ({RECIPE_RATING_STATS_SQL}), m AS (SELECT median(rating_count) AS med FROM s)
SELECT s.*, CASE WHEN rating_count > m.med THEN 'High_Rating_Count' ELSE 'Low_Rating_Count' END
           AS ab_group
FROM s, m
"""

SEGMENT_BY_COUNT_SQL = f"""
SELECT *, CASE WHEN rating_count <= 10 THEN '1-10' WHEN rating_count <= 25 THEN '11-25'
               WHEN rating_count <= 50 THEN '26-50' WHEN rating_count <= 100 THEN '51-100'
               ELSE '100+' END AS rating_segment
FROM ({RECIPE_RATING_STATS_SQL})
"""
