"""Which ingredients go together, compared with what chance would give."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladle.functions.small import collect_small
from ladle.operators.ingredients import EXCLUDED_SQL, EXPLODE_INGREDIENTS_SQL, recipe_item_sets
from ladle.session import materialize


def ingredient_pairings(recipes: DataFrame) -> DataFrame:
    """``item_a, item_b, n_recipes, lift`` of every two items that share a recipe.

    ``item_a`` is the smaller text. ``lift`` relates the recipes with both to the
    number expected if items were spread independently; above 1 they attract
    each other. Staples and units don't count, nor do recipes without an id.
    Recipes with the same items are counted first and taken apart once.
    """
    sets = materialize(recipe_item_sets(recipes.where("recipe_id is not null"))
                       .groupBy("items").agg(F.count(F.lit(1)).alias("n")))
    total = collect_small(sets.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")))[0]["n"]
    single = sets.select(F.explode("items").alias("item"), "n").groupBy("item").agg(F.sum("n").alias("n"))
    later = F.slice("items", F.col("i") + 2, F.size("items"))  # items are sorted, so each pair comes once
    pairs = (sets.select("n", "items", F.posexplode("items").alias("i", "item_a"))
             .select("item_a", F.explode(later).alias("item_b"), "n")
             .groupBy("item_a", "item_b").agg(F.sum("n").alias("n_recipes")))
    with_a = pairs.join(single.select(F.col("item").alias("item_a"), F.col("n").cast("double").alias("n_a")), "item_a")
    with_both = with_a.join(single.select(F.col("item").alias("item_b"), F.col("n").cast("double").alias("n_b")), "item_b")
    return with_both.select("item_a", "item_b", "n_recipes",
                            (F.col("n_recipes") * F.lit(float(total)) / (F.col("n_a") * F.col("n_b"))).alias("lift"))


INGREDIENT_PAIRINGS_SQL = f"""
WITH i AS (SELECT DISTINCT recipe_id, ingredients AS item FROM ({EXPLODE_INGREDIENTS_SQL})
           WHERE ingredients NOT IN ({EXCLUDED_SQL}) AND length(ingredients) >= 3),
     c AS (SELECT item, count(*) AS n FROM i GROUP BY item),
     p AS (SELECT a.item AS item_a, b.item AS item_b, count(*) AS n
           FROM i a JOIN i b ON a.recipe_id = b.recipe_id AND a.item < b.item GROUP BY ALL)
SELECT item_a, item_b, CAST(p.n AS BIGINT) AS n_recipes,
       p.n * CAST((SELECT count(DISTINCT recipe_id) FROM i) AS DOUBLE) / (CAST(ca.n AS DOUBLE) * cb.n) AS lift
FROM p JOIN c ca ON ca.item = item_a JOIN c cb ON cb.item = item_b
"""
