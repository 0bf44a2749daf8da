"""Cleaning, duration buckets and the review-recipe joins.

``reviews`` (cleaned interactions) keep every row with a review text, empty or
blank texts and 0 ratings included. ``valid_recipes`` keep realistic
preparation times and at least one step. Both joins are single-key inner
equi-joins: adaptive execution picks broadcast or sort-merge at runtime and
splits the hot recipe's partition when it is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladle.functions.expressions import duration_bucket, year_start


def clean_interactions(interactions: DataFrame) -> DataFrame:
    """Drop interactions without review text; everything else passes unchanged."""
    return interactions.where(F.col("review").isNotNull())


def clean_recipes(recipes: DataFrame, max_minutes: int = 525600) -> DataFrame:
    """Keep ``0 < minutes < max_minutes`` and ``n_steps > 0``; nulls fail."""
    return recipes.where((F.col("minutes") > 0) & (F.col("minutes") < max_minutes)
                         & (F.col("n_steps") > 0))


def bucket_by_duration(valid_recipes: DataFrame, short: int = 100, medium: int = 2880) -> DataFrame:
    """Add ``bucket``: short (<= short), medium (<= medium) or long."""
    return valid_recipes.withColumn("bucket", duration_bucket("minutes", short, medium))


def filter_years(reviews: DataFrame, lo: int, hi: int) -> DataFrame:
    """``date`` and ``rating`` of reviews whose year lies in ``[lo, hi]``.

    Written as a half-open range on ``date`` so that it reaches the Parquet scan.
    """
    d = F.col("date")
    return reviews.where((d >= year_start(lo)) & (d < year_start(hi + 1))).select("date", "rating")


def _join_recipes(left: DataFrame, recipes: DataFrame) -> DataFrame:
    recipe_cols = [c for c in recipes.columns if c != "recipe_id"]
    joined = left.join(recipes, on="recipe_id", how="inner")
    return joined.select(*left.columns, *recipe_cols)


def join_raw(interactions: DataFrame, recipes: DataFrame) -> DataFrame:
    """Inner join of the uncleaned tables on ``recipe_id``.

    Interaction columns come first, then the recipe columns other than the key.
    Repeated interactions and repeated recipe ids multiply.
    """
    return _join_recipes(interactions, recipes)


def join_clean(reviews: DataFrame, valid_recipes: DataFrame) -> DataFrame:
    """Inner join of reviews and valid recipes on ``recipe_id``."""
    return _join_recipes(reviews, valid_recipes)


def join_by_duration(reviews: DataFrame, valid_recipes: DataFrame, short: int = 100,
                     medium: int = 2880) -> DataFrame:
    """``join_clean`` plus the duration ``bucket``; one join serves all three buckets."""
    return join_clean(reviews, valid_recipes).withColumn(
        "bucket", duration_bucket("minutes", short, medium))


def short_reviews(joined: DataFrame, short: int = 100) -> DataFrame:
    """Joined rows of short recipes (``minutes <= short``)."""
    return joined.where(F.col("minutes") <= short)


# Reference SQL (DuckDB) for the cleaned tables and joins, over views named
# interactions and recipes as delivered (recipe key ``id``).
REVIEWS_SQL = "SELECT * FROM interactions WHERE review IS NOT NULL"

VALID_RECIPES_SQL = """
SELECT id AS recipe_id, * EXCLUDE (id) FROM recipes
WHERE minutes > 0 AND minutes < 525600 AND n_steps > 0
"""

JOIN_CLEAN_SQL = f"""
WITH reviews AS ({REVIEWS_SQL}), valid AS ({VALID_RECIPES_SQL})
SELECT r.user_id, r.recipe_id, r.date, r.rating, r.review, v.* EXCLUDE (recipe_id)
FROM reviews r JOIN valid v ON r.recipe_id = v.recipe_id
"""

JOIN_RAW_SQL = """
SELECT i.user_id, i.recipe_id, i.date, i.rating, i.review, r.* EXCLUDE (id)
FROM interactions i JOIN recipes r ON i.recipe_id = r.id
"""

JOIN_BY_DURATION_SQL = f"""
SELECT *, CASE WHEN minutes <= 100 THEN 'short' WHEN minutes <= 2880 THEN 'medium'
               ELSE 'long' END AS bucket
FROM ({JOIN_CLEAN_SQL})
"""

BUCKET_BY_DURATION_SQL = f"""
SELECT *, CASE WHEN minutes <= 100 THEN 'short' WHEN minutes <= 2880 THEN 'medium'
               ELSE 'long' END AS bucket
FROM ({VALID_RECIPES_SQL})
"""

FILTER_YEARS_SQL = f"""
SELECT date, rating FROM ({REVIEWS_SQL}) WHERE year(date) BETWEEN 2004 AND 2010
"""
