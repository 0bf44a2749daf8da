"""Rankings and top-k reports.

Every top-k is ``orderBy(...).limit(n)`` with a total order (ties broken on
the key), which Spark plans as ``TakeOrderedAndProject``: each task keeps its
own best ``n`` rows and only those reach the final merge.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ladle.functions.small import bounded
from ladle.operators.prepare import JOIN_CLEAN_SQL, JOIN_RAW_SQL
from ladle.session import materialize

REVIEW_TIE_BREAK = ["user_id", "recipe_id", "date", "review"]


def most_reviewed_recipes(joined_raw: DataFrame, n: int = 30, key: str = "name") -> DataFrame:
    """The ``n`` names (or other ``key``) with the most joined rows."""
    return (joined_raw.groupBy(key).agg(F.count(F.lit(1)).alias("nb_reviews"))
            .orderBy(F.desc("nb_reviews"), F.asc_nulls_last(key)).limit(n))


def lowest_rated_recipes(joined_raw: DataFrame, n: int = 20, min_reviews: int = 5,
                         key: str = "name") -> DataFrame:
    """The ``n`` lowest mean ratings among keys with at least ``min_reviews`` rows."""
    grouped = joined_raw.groupBy(key).agg(F.avg("rating").alias("mean_rating"),
                                          F.count(F.lit(1)).alias("nb_reviews"))
    return (grouped.where(F.col("nb_reviews") >= min_reviews)
            .orderBy(F.asc_nulls_last("mean_rating"), F.asc_nulls_last(key)).limit(n))


def recipe_rankings_report(joined_raw: DataFrame, n_most: int = 30, n_lowest: int = 20,
                           min_reviews: int = 5) -> DataFrame:
    """Both recipe-page rankings in one table, with a 1-based ``rank``.

    The name groups are aggregated once; each ranking is a top-k over them.
    """
    grouped = joined_raw.groupBy("name").agg(F.count(F.lit(1)).alias("nb_reviews"),
                                             F.avg("rating").alias("mean_rating"))
    most = (grouped.orderBy(F.desc("nb_reviews"), F.asc_nulls_last("name")).limit(n_most)
            .withColumn("ranking", F.lit("most_reviewed")))
    most_order = [F.desc("nb_reviews"), F.asc_nulls_last("name")]
    lowest = (grouped.where(F.col("nb_reviews") >= min_reviews)
              .orderBy(F.asc_nulls_last("mean_rating"), F.asc_nulls_last("name")).limit(n_lowest)
              .withColumn("ranking", F.lit("lowest_rated")))
    lowest_order = [F.asc_nulls_last("mean_rating"), F.asc_nulls_last("name")]
    # Both inputs of each window hold at most n rows.
    ranked_most = most.withColumn("rank", F.row_number().over(Window.orderBy(*most_order)))
    ranked_lowest = lowest.withColumn("rank", F.row_number().over(Window.orderBy(*lowest_order)))
    cols = ["ranking", F.col("rank").cast("int").alias("rank"), "name", "nb_reviews", "mean_rating"]
    return ranked_most.select(*cols).unionByName(ranked_lowest.select(*cols))


def review_order(best: bool = True) -> list:
    """Sort order of the review corpora: rating (best or worst first), then the row."""
    rating = F.desc_nulls_last("rating") if best else F.asc_nulls_last("rating")
    return [rating, *[F.asc_nulls_last(c) for c in REVIEW_TIE_BREAK]]


def best_reviews(interactions: DataFrame, n: int = 500) -> DataFrame:
    """The ``n`` highest-rated raw interactions, null ratings last."""
    return interactions.orderBy(*review_order(True)).limit(n)


def worst_reviews(interactions: DataFrame, n: int = 500) -> DataFrame:
    """The ``n`` lowest-rated raw interactions (0 lowest), null ratings last."""
    return interactions.orderBy(*review_order(False)).limit(n)


def top_rows(df: DataFrame, order: list, n: int, rank_col: str = "_rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with their 1-based rank in ``rank_col``.

    Every task keeps its own best ``n`` rows whatever ``n`` is; only the ``n``
    winners are numbered together.
    """
    return df.orderBy(*order).limit(n).withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def most_reviewed_order() -> list:
    """Most reviews first, ties by recipe id."""
    return [F.desc("nb_reviews"), F.asc("recipe_id")]


def joined_review_counts(reviews: DataFrame, valid_recipes: DataFrame) -> DataFrame:
    """``recipe_id, nb_reviews``: the rows per recipe that ``join_clean`` would have.

    Both sides are counted before they meet, so a recipe with any number of
    reviews joins as one row. Repeated recipe ids multiply, as in the join.
    """
    written = reviews.groupBy("recipe_id").agg(F.count(F.lit(1)).alias("_reviews"))
    listed = valid_recipes.groupBy("recipe_id").agg(F.count(F.lit(1)).alias("_versions"))
    return written.join(listed, "recipe_id").select(
        "recipe_id", (F.col("_reviews") * F.col("_versions")).alias("nb_reviews"))


def ranked_most_reviewed(reviews: DataFrame, valid_recipes: DataFrame, n: int = 500) -> DataFrame:
    """``recipe_id, nb_reviews, ingredients, _rank`` of the ``n`` most reviewed recipes.

    Counting needs only the join key, so the ingredient texts are fetched
    afterwards for the ``n`` winners alone with a broadcast semi-join (at most
    ``n`` ids). Null ingredient texts are dropped after the top ``n`` is taken.
    """
    top = materialize(top_rows(joined_review_counts(reviews, valid_recipes), most_reviewed_order(), n))
    ids, _ = bounded(top.select("recipe_id"), known_rows=n)
    texts = (valid_recipes.join(ids, "recipe_id", "left_semi")
             .groupBy("recipe_id").agg(F.min("ingredients").alias("ingredients")))
    texts, _ = bounded(texts, known_rows=n)
    return (top.join(texts, "recipe_id", "left")
            .where(F.col("ingredients").isNotNull())
            .select("recipe_id", "nb_reviews", "ingredients", "_rank"))


def most_reviewed_ingredients(reviews: DataFrame, valid_recipes: DataFrame, n: int = 500) -> DataFrame:
    """``recipe_id, nb_reviews, ingredients`` of the ``n`` most reviewed recipes, in order."""
    return ranked_most_reviewed(reviews, valid_recipes, n).orderBy("_rank").drop("_rank")


def preview_table(spark: SparkSession, path: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows of a Parquet table in stored order.

    Stored order is file name, then row position within the file. Files are
    opened in that order until they hold ``n`` rows; later ones are not read.
    """
    df = spark.read.parquet(path)
    files, found = [], 0
    for file in sorted(df.inputFiles()):
        if found >= n:
            break
        # Local paths are written with one slash or three, depending on where Spark names them.
        files += [file, file.replace("file:///", "file:/")]
        found += spark.read.parquet(unquote(file)).limit(n - found).count()
    file, row = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    first = df.where(file.isin(files) & (row < n)).select("*", file.alias("_file"), row.alias("_row"))
    return first.orderBy("_file", "_row").limit(n).select(*df.columns)


def preview(df: DataFrame, order_by: list, n: int = 10) -> DataFrame:
    """The first ``n`` rows of any DataFrame in a given order."""
    return df.orderBy(*order_by).limit(n)


MOST_REVIEWED_RECIPES_SQL = f"""
SELECT name, CAST(count(*) AS BIGINT) AS nb_reviews FROM ({JOIN_RAW_SQL})
GROUP BY name ORDER BY nb_reviews DESC, name ASC NULLS LAST LIMIT 30
"""

LOWEST_RATED_RECIPES_SQL = f"""
SELECT name, avg(rating) AS mean_rating, CAST(count(*) AS BIGINT) AS nb_reviews
FROM ({JOIN_RAW_SQL}) GROUP BY name HAVING count(*) >= 5
ORDER BY mean_rating ASC NULLS LAST, name ASC NULLS LAST LIMIT 20
"""

RECIPE_RANKINGS_REPORT_SQL = f"""
WITH g AS (SELECT name, CAST(count(*) AS BIGINT) AS nb_reviews, avg(rating) AS mean_rating
           FROM ({JOIN_RAW_SQL}) GROUP BY name)
SELECT * FROM (
  SELECT 'most_reviewed' AS ranking,
         CAST(row_number() OVER (ORDER BY nb_reviews DESC, name ASC NULLS LAST) AS INT) AS rank,
         name, nb_reviews, mean_rating FROM g)
WHERE rank <= 30
UNION ALL
SELECT * FROM (
  SELECT 'lowest_rated' AS ranking,
         CAST(row_number() OVER (ORDER BY mean_rating ASC NULLS LAST, name ASC NULLS LAST) AS INT)
             AS rank,
         name, nb_reviews, mean_rating FROM g WHERE nb_reviews >= 5)
WHERE rank <= 20
"""

BEST_REVIEWS_SQL = """
SELECT * FROM interactions
ORDER BY rating DESC NULLS LAST, user_id ASC NULLS LAST, recipe_id ASC NULLS LAST,
         date ASC NULLS LAST, review ASC NULLS LAST
LIMIT 500
"""

WORST_REVIEWS_SQL = """
SELECT * FROM interactions
ORDER BY rating ASC NULLS LAST, user_id ASC NULLS LAST, recipe_id ASC NULLS LAST,
         date ASC NULLS LAST, review ASC NULLS LAST
LIMIT 500
"""

MOST_REVIEWED_INGREDIENTS_SQL = f"""
WITH j AS ({JOIN_CLEAN_SQL}),
     top AS (SELECT recipe_id, CAST(count(*) AS BIGINT) AS nb_reviews, min(ingredients)
                    AS ingredients
             FROM j GROUP BY recipe_id ORDER BY nb_reviews DESC, recipe_id LIMIT 500)
SELECT * FROM top WHERE ingredients IS NOT NULL ORDER BY nb_reviews DESC, recipe_id
"""

PREVIEW_SQL = "SELECT * FROM interactions LIMIT 10"
