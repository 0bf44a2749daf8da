"""Recipe search by ingredients, preparation time and rating over a stored item index.

The index files each recipe row under every one of its items, sorted by item,
with what a search filters on or shows. A search for several ingredients reads
the rows of the rarest one only and checks the others there; Parquet statistics
skip all other parts of the index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladle.operators.ingredients import ingredient_items
from ladle.operators.prepare import REVIEWS_SQL, VALID_RECIPES_SQL

_SHOWN = ["recipe_id", "name", "minutes", "avg_rating", "rating_count", "ingredients"]


def item_key(item: Column) -> Column:
    """What items are matched by: case and outer white space don't count."""
    return F.lower(F.regexp_replace(item, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))


def build_index(valid_recipes: DataFrame, recipe_stats: DataFrame, path: str) -> None:
    """Store the item index of all ``valid_recipes`` rows at ``path``."""
    stats = recipe_stats.where("recipe_id is not null").select("recipe_id", "avg_rating", "rating_count")
    rows = (valid_recipes.select("recipe_id", "name", "minutes", "ingredients").join(stats, "recipe_id", "left")
            .select(*_SHOWN, F.array_distinct(F.transform(ingredient_items(F.col("ingredients")), item_key)).alias("items")))
    # Rows are also filed under null, where a search without ingredients finds each of them once.
    filed = rows.withColumn("item", F.explode(F.concat(F.array(F.lit(None).cast("string")), F.coalesce("items", F.array().cast("array<string>")))))
    (filed.repartitionByRange("item", "minutes", "recipe_id").sortWithinPartitions("item", "minutes")
     .write.mode("overwrite").parquet(path))


def find_recipes(spark: SparkSession, index: str, max_minutes: int | None = None, min_rating: float | None = None,
                 ingredients: Sequence[str] = ()) -> DataFrame:
    """Recipe rows that take at most ``max_minutes``, are rated ``min_rating`` or better and hold all ``ingredients``.

    Conditions that are not given don't apply. An ingredient must equal a whole
    item. Recipes without a rating fail any rating limit.
    """
    filed = spark.read.parquet(index)
    wanted = [r[0] for r in spark.createDataFrame([(i,) for i in ingredients], "item string").select(item_key(F.col("item"))).distinct().collect()]
    if wanted:
        counts = {r["item"]: r["n"] for r in filed.where(F.col("item").isin(wanted)).groupBy("item").agg(F.count(F.lit(1)).alias("n")).collect()}
        rarest = min(wanted, key=lambda item: counts.get(item, 0))
        found = filed.where(F.col("item") == rarest)
        for other in wanted:
            found = found.where(F.array_contains("items", other)) if other != rarest else found
    else:
        found = filed.where("item is null")
    if max_minutes is not None:
        found = found.where(F.col("minutes") <= max_minutes)
    if min_rating is not None:
        found = found.where(F.col("avg_rating") >= min_rating)
    return found.select(*_SHOWN)


FIND_RECIPES_SQL = f"""
WITH s AS (SELECT recipe_id, avg(rating) AS avg_rating, CAST(count(rating) AS BIGINT) AS rating_count FROM ({REVIEWS_SQL}) GROUP BY recipe_id),
     v AS (SELECT recipe_id, name, minutes, ingredients,
                  list_transform(string_split(regexp_replace(ingredients, '[\\[\\]'']', '', 'g'), ', '), lambda x: lower(trim(x))) AS items
           FROM ({VALID_RECIPES_SQL}))
SELECT recipe_id, name, minutes, avg_rating, rating_count, ingredients
FROM v LEFT JOIN s USING (recipe_id)
WHERE minutes <= 60 AND avg_rating >= 4.0 AND list_has_all(items, ['butter', 'garlic'])
"""
