"""Review trends over calendar time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladle.operators.prepare import JOIN_CLEAN_SQL, REVIEWS_SQL


def yearly_mean_rating(reviews: DataFrame) -> DataFrame:
    """``year, mean_rating`` in year order."""
    return (reviews.groupBy(F.year("date").alias("year"))
            .agg(F.avg("rating").alias("mean_rating"))
            .orderBy("year"))


def monthly_review_counts(reviews: DataFrame) -> DataFrame:
    """``year, month, nb_reviews``; months without reviews are absent."""
    return (reviews.groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("nb_reviews"))
            .orderBy("year", "month"))


def year_bounds(reviews: DataFrame) -> DataFrame:
    """``min_year, max_year``: one row, both null without reviews."""
    return reviews.agg(F.year(F.min("date")).alias("min_year"),
                       F.year(F.max("date")).alias("max_year"))


def trend_report(reviews: DataFrame) -> DataFrame:
    """Reviews per month with the mean rating of the month's whole year.

    One aggregation by month carries the rating sum and count; the yearly
    mean is a window sum over the (few) months of each year, so no join is
    needed.
    """
    monthly = reviews.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("nb_reviews"),
        F.sum("rating").alias("_sum"),
        F.count("rating").alias("_n"))
    per_year = Window.partitionBy("year")
    mean = F.try_divide(F.sum("_sum").over(per_year).cast("double"), F.sum("_n").over(per_year))
    return (monthly.select("year", "month", "nb_reviews", mean.alias("year_mean_rating"))
            .orderBy("year", "month"))


YEARLY_MEAN_RATING_SQL = f"""
SELECT CAST(year(date) AS INT) AS year, avg(rating) AS mean_rating
FROM ({REVIEWS_SQL}) GROUP BY 1 ORDER BY 1
"""

MONTHLY_REVIEW_COUNTS_SQL = f"""
SELECT CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month,
       CAST(count(*) AS BIGINT) AS nb_reviews
FROM ({REVIEWS_SQL}) GROUP BY 1, 2 ORDER BY 1, 2
"""

YEAR_BOUNDS_SQL = f"""
SELECT CAST(min(year(date)) AS INT) AS min_year, CAST(max(year(date)) AS INT) AS max_year
FROM ({REVIEWS_SQL})
"""

TREND_REPORT_SQL = f"""
WITH m AS ({MONTHLY_REVIEW_COUNTS_SQL}),
     y AS (SELECT CAST(year(date) AS INT) AS year, avg(rating) AS year_mean_rating
           FROM ({REVIEWS_SQL}) GROUP BY 1)
SELECT m.year, m.month, m.nb_reviews, y.year_mean_rating
FROM m JOIN y USING (year) ORDER BY 1, 2
"""


def dataset_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, n_rows, n_columns`` of each named table (one count per table)."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).cast("long").alias("n_columns"))
        for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DATASET_SUMMARY_SQL = """
SELECT 'interactions' AS table_name, CAST((SELECT count(*) FROM interactions) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (DESCRIBE interactions)) AS BIGINT) AS n_columns
UNION ALL
SELECT 'recipes', CAST((SELECT count(*) FROM recipes) AS BIGINT),
       CAST((SELECT count(*) FROM (DESCRIBE recipes)) AS BIGINT)
"""


def bucket_share_by_year(joined_buckets: DataFrame) -> DataFrame:
    """``year, bucket, nb_reviews, share``: each duration bucket's share of a year's joined reviews.

    One aggregation by (year, bucket); the yearly total is a window sum over
    the three buckets of each year.
    """
    counts = joined_buckets.groupBy(F.year("date").alias("year"), "bucket").agg(
        F.count(F.lit(1)).alias("nb_reviews"))
    total = F.sum("nb_reviews").over(Window.partitionBy("year"))
    return (counts.select("year", "bucket", "nb_reviews",
                          (F.col("nb_reviews") / total).alias("share"))
            .orderBy("year", "bucket"))


def _bucket_share_sql() -> str:
    from ladle.operators.prepare import JOIN_BY_DURATION_SQL
    return f"""
SELECT CAST(year(date) AS INT) AS year, bucket, CAST(count(*) AS BIGINT) AS nb_reviews,
       count(*) / sum(count(*)) OVER (PARTITION BY year(date)) AS share
FROM ({JOIN_BY_DURATION_SQL}) GROUP BY year(date), bucket ORDER BY 1, 2
"""


BUCKET_SHARE_BY_YEAR_SQL = _bucket_share_sql()


def recipe_time_trend(joined: DataFrame) -> DataFrame:
    """``year, n_recipes, median_minutes``: preparation time of the recipes reviewed in each year.

    A recipe counts once a year, however often it was reviewed, and once more
    for every other preparation time it was exported with. Recipes are counted
    per preparation time first; the exact median weighs those few counts.
    """
    once = joined.select(F.year("date").alias("year"), "recipe_id", "minutes").distinct()
    counts = once.groupBy("year", "minutes").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("year").agg(
        F.sum("n").alias("n_recipes"),
        F.percentile("minutes", 0.5, F.col("n")).alias("median_minutes")).orderBy("year")


def category_trends(joined: DataFrame) -> DataFrame:
    """``year, category, nb_reviews, share, share_change``: recipe categories by year of review.

    Categories come from the list-like ``tags``. ``share`` relates a category's
    reviews to all reviews of the year; ``share_change`` is the difference to
    the year before, in which a missing category had no share, and is null
    where the year before had no reviews at all. Reviews are counted per year
    and tags text before the tags are taken apart.
    """
    per_tags = joined.groupBy(F.year("date").alias("year"), "tags").agg(F.count(F.lit(1)).alias("n"))
    names = F.array_distinct(F.split(F.regexp_replace("tags", r"[\[\]']", ""), ", "))
    counts = (per_tags.select("year", "n", F.explode(names).alias("category")).where("category <> ''")
              .groupBy("year", "category").agg(F.sum("n").alias("nb_reviews")))
    # One row per year: its reviews, and whether the year before had any.
    years = per_tags.groupBy("year").agg(F.sum("n").alias("_total"))
    known = years.select((F.col("year") + 1).alias("year"), F.lit(True).alias("_follows"))
    shares = counts.join(years.join(known, "year", "left"), "year").withColumn(
        "share", F.col("nb_reviews") / F.col("_total"))
    before = Window.partitionBy("category").orderBy("year")
    last = F.when(F.lag("year").over(before) == F.col("year") - 1, F.lag("share").over(before)).otherwise(0.0)
    return shares.select("year", "category", "nb_reviews", "share",
                         F.when(F.col("_follows"), F.col("share") - last).alias("share_change"))


RECIPE_TIME_TREND_SQL = f"""
SELECT year, CAST(count(*) AS BIGINT) AS n_recipes, CAST(median(minutes) AS DOUBLE) AS median_minutes
FROM (SELECT DISTINCT CAST(year(date) AS INT) AS year, recipe_id, minutes FROM ({JOIN_CLEAN_SQL}))
GROUP BY year ORDER BY year
"""

CATEGORY_TRENDS_SQL = f"""
WITH j AS (SELECT CAST(year(date) AS INT) AS year, tags FROM ({JOIN_CLEAN_SQL})),
     y AS (SELECT year, count(*) AS total FROM j GROUP BY year),
     c AS (SELECT year, category, count(*) AS n
           FROM (SELECT year, unnest(list_distinct(string_split(regexp_replace(tags, '[]['']', '', 'g'), ', ')))
                        AS category FROM j)
           WHERE category <> '' GROUP BY year, category),
     s AS (SELECT year, category, n, n / total AS share FROM c JOIN y USING (year))
SELECT s.year, s.category, CAST(s.n AS BIGINT) AS nb_reviews, s.share,
       CASE WHEN s.year - 1 IN (SELECT year FROM y) THEN s.share - coalesce(p.share, 0) END AS share_change
FROM s LEFT JOIN s p ON p.year = s.year - 1 AND p.category = s.category
"""
