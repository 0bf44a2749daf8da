"""The typical recipe of each category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladle.functions.ordering import quantiles_of_counts
from ladle.operators.drivers import NUTRITION, TRAITS, nutrition_values
from ladle.operators.prepare import VALID_RECIPES_SQL
from ladle.session import materialize


def tag_names(tags: str | Column) -> Column:
    """The different categories in a list-like ``tags`` text."""
    return F.array_remove(F.array_distinct(F.split(F.regexp_replace(tags, r"[\[\]']", ""), ", ")), "")


def category_profiles(valid_recipes: DataFrame) -> DataFrame:
    """``category, n_recipes`` and the exact median of each trait over the category's recipes.

    Traits are preparation time, steps and ingredients as entered, and the seven
    nutrition values; a nutrition text without exactly seven numbers is left
    out of those seven. Every row counts, repeated recipes too. Values are counted
    before they are put in order, and no task holds a category.
    """
    values = nutrition_values(F.col("nutrition"))
    traits = [F.col(name).cast("double") for name in TRAITS[:3]] + [values[i] for i in range(len(NUTRITION))]
    rows = valid_recipes.select(tag_names("tags").alias("names"), F.array(*traits).alias("traits"))
    # Equal rows are counted before each turns into one row per category and trait.
    rows = rows.groupBy("names", "traits").agg(F.count(F.lit(1)).alias("n"))
    held = materialize(rows.select(F.explode("names").alias("category"), "traits", "n"))
    sizes = held.groupBy("category").agg(F.sum("n").alias("n_recipes"))
    counts = (held.select("category", "n", F.posexplode("traits").alias("trait", "value")).where("value is not null")
              .groupBy("category", "trait", "value").agg(F.sum("n").alias("_c")))
    medians = quantiles_of_counts(materialize(counts), "value", {"median": 0.5}, ["category", "trait"])
    wide = medians.groupBy("category").agg(*[F.max(F.when(F.col("trait") == i, F.col("median"))).alias(f"median_{name}")
                                             for i, name in enumerate(TRAITS)])
    return sizes.join(wide, "category", "left").select("category", "n_recipes", *[f"median_{name}" for name in TRAITS])


CATEGORY_PROFILES_SQL = f"""
WITH r AS (SELECT *, string_split(regexp_replace(nutrition, '[][ ]', '', 'g'), ',') AS parts FROM ({VALID_RECIPES_SQL})),
     v AS (SELECT *, CASE WHEN len(parts) = 7 THEN list_transform(parts, lambda p: TRY_CAST(p AS DOUBLE)) END AS given FROM r),
     n AS (SELECT *, CASE WHEN len(list_filter(given, lambda x: isfinite(x))) = 7 THEN given END AS f FROM v),
     c AS (SELECT *, unnest(list_distinct(string_split(regexp_replace(tags, '[]['']', '', 'g'), ', '))) AS category FROM n)
SELECT category, CAST(count(*) AS BIGINT) AS n_recipes, CAST(median(minutes) AS DOUBLE) AS median_minutes,
       CAST(median(n_steps) AS DOUBLE) AS median_n_steps, CAST(median(n_ingredients) AS DOUBLE) AS median_n_ingredients,
       {", ".join(f"median(f[{i + 1}]) AS median_{name}" for i, name in enumerate(NUTRITION))}
FROM c WHERE category <> '' GROUP BY category
"""
