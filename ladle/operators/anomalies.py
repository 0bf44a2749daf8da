"""Reviewers whose ratings differ unusually from what others give the same recipes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladle.operators.prepare import REVIEWS_SQL
from ladle.session import materialize


def rating_anomalies(reviews: DataFrame, min_ratings: int = 5, limit: float = 3.0) -> DataFrame:
    """``user_id, nb_ratings, mean_deviation, z, unusual`` for everyone with a comparable rating.

    A rating is compared with the mean that all other users gave the recipe;
    recipes that nobody else rated drop out. That mean follows from two levels
    of totals, per recipe and per recipe and user, so reviews are never joined
    with each other and a popular recipe adds one row per reviewer. ``z`` is the
    user's mean deviation against all deviations, in standard errors; users with
    ``min_ratings`` ratings or more are unusual from ``limit`` on.
    """
    r = F.col("rating").cast("double")
    own = (reviews.where("recipe_id is not null and rating is not null").groupBy("recipe_id", "user_id")
           .agg(F.count(F.lit(1)).alias("n"), F.sum(r).alias("sum"), F.sum(r * r).alias("squares")))
    all_ratings = own.groupBy("recipe_id").agg(F.sum("n").alias("all_n"), F.sum("sum").alias("all_sum"))
    others = (F.col("all_sum") - F.col("sum")) / (F.col("all_n") - F.col("n"))
    compared = own.join(all_ratings, "recipe_id").where("all_n > n").withColumn("others", others)
    users = materialize(compared.groupBy("user_id").agg(
        F.sum("n").alias("nb_ratings"), F.sum(F.col("sum") - F.col("n") * F.col("others")).alias("total"),
        F.sum(F.col("squares") - 2 * F.col("others") * F.col("sum") + F.col("n") * F.col("others") * F.col("others")).alias("squares")))
    n, total, squares = users.agg(F.sum("nb_ratings"), F.sum("total"), F.sum("squares")).first()
    mean = total / n if n else 0.0
    variance = squares / n - mean * mean if n else 0.0
    # Below this, what is left of equal deviations is rounding.
    spread = variance ** 0.5 if variance > 1e-12 else None
    deviation = F.col("total") / F.col("nb_ratings")
    z = (deviation - F.lit(mean)) * F.sqrt("nb_ratings") / F.lit(spread).cast("double")
    unusual = (F.col("nb_ratings") >= min_ratings) & (F.abs("z") >= limit)
    return (users.select("user_id", "nb_ratings", deviation.alias("mean_deviation"), z.alias("z"))
            .withColumn("unusual", F.coalesce(unusual, F.lit(False))))


RATING_ANOMALIES_SQL = f"""
WITH r AS (SELECT user_id, recipe_id, rating FROM ({REVIEWS_SQL}) WHERE recipe_id IS NOT NULL AND rating IS NOT NULL),
     own AS (SELECT recipe_id, user_id, count(*) AS n, sum(rating) AS s FROM r GROUP BY ALL),
     total AS (SELECT recipe_id, count(*) AS n, sum(rating) AS s FROM r GROUP BY ALL),
     d AS (SELECT user_id, rating - (total.s - own.s) / (total.n - own.n) AS deviation
           FROM r JOIN own USING (recipe_id, user_id) JOIN total USING (recipe_id) WHERE total.n > own.n),
     a AS (SELECT avg(deviation) AS m, stddev_pop(deviation) AS s FROM d),
     u AS (SELECT user_id, CAST(count(*) AS BIGINT) AS nb_ratings, avg(deviation) AS mean_deviation FROM d GROUP BY ALL)
SELECT user_id, nb_ratings, mean_deviation,
       (mean_deviation - m) * sqrt(nb_ratings) / CASE WHEN s > 1e-6 THEN s END AS z,
       coalesce(nb_ratings >= 5 AND abs((mean_deviation - m) * sqrt(nb_ratings) / CASE WHEN s > 1e-6 THEN s END) >= 3, FALSE) AS unusual
FROM u, a
"""
