"""Ingredient lists: parse the list-like text, count items, rank them.

Parsing is textual on purpose: brackets and single quotes are deleted and the
rest is split at each comma followed by a space, so apostrophes inside items
vanish, double quotes stay and an item holding ", " becomes two items.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Staples and units left out of the ingredient counts, matched exactly and
# case-sensitively against the parsed item text.
EXCLUDED_INGREDIENTS = [
    "salt", "water", "oil", "sugar", "pepper", "butter", "flour", "olive oil",
    "vegetable oil", "all-purpose flour", "cup", "tablespoon", "salt and pepper", "teaspoon",
    "pound", "ounce", "gram", "kilogram", "milliliter", "liter", "black pepper",
]


def ingredient_items(text):
    """Array of items parsed from a list-like ingredients text."""
    return F.split(F.regexp_replace(text, r"[\[\]']", ""), ", ", -1)


def explode_ingredients(recipes: DataFrame) -> DataFrame:
    """``recipe_id, ingredients``: one row per listed item, in list order."""
    return (recipes.where(F.col("ingredients").isNotNull())
            .select("recipe_id", F.posexplode(ingredient_items(F.col("ingredients")))
                    .alias("_pos", "ingredients"))
            .select("recipe_id", "ingredients"))


def telling_items(items: DataFrame, excluded: Sequence[str] = tuple(EXCLUDED_INGREDIENTS),
                  min_length: int = 3) -> DataFrame:
    """The rows whose item says something about a recipe: no staples, units or very short texts."""
    item = F.col("ingredients")
    return items.where(~item.isin(*excluded) & (F.length(item) >= min_length))


def recipe_item_sets(recipes: DataFrame) -> DataFrame:
    """``recipe_id, items``: the sorted different items of all rows of a recipe; none, no row."""
    return (telling_items(explode_ingredients(recipes)).groupBy("recipe_id")
            .agg(F.array_sort(F.collect_set("ingredients")).alias("items")))


def ingredient_counts(items: DataFrame, excluded: Sequence[str] = tuple(EXCLUDED_INGREDIENTS),
                      min_length: int = 3) -> DataFrame:
    """``ingredients, count`` of the remaining items, count descending then item."""
    return (telling_items(items, excluded, min_length).groupBy("ingredients").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc("ingredients")))


def top_ingredients(recipes: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of ``ingredient_counts`` over all recipes."""
    return ingredient_counts(explode_ingredients(recipes)).limit(n)


EXCLUDED_SQL = ", ".join("'" + w + "'" for w in EXCLUDED_INGREDIENTS)

EXPLODE_INGREDIENTS_SQL = """
SELECT id AS recipe_id,
       unnest(string_split(regexp_replace(ingredients, '[\\[\\]'']', '', 'g'), ', ')) AS ingredients
FROM recipes WHERE ingredients IS NOT NULL
"""

INGREDIENT_COUNTS_SQL = f"""
SELECT ingredients, CAST(count(*) AS BIGINT) AS count FROM ({EXPLODE_INGREDIENTS_SQL})
WHERE ingredients NOT IN ({EXCLUDED_SQL}) AND length(ingredients) >= 3
GROUP BY ingredients ORDER BY count DESC, ingredients
"""

TOP_INGREDIENTS_SQL = f"SELECT * FROM ({INGREDIENT_COUNTS_SQL}) LIMIT 20"
