"""Check the raw exports before they are processed.

Later steps drop some rows silently (no review text, an unknown or unusable
recipe) and multiply others (repeated recipe ids). The audit names the problems
of every row, stores the faulty rows apart and counts them.

Equal rows are counted first and carry their number along, so a row repeated
any number of times is judged once. They are written out one by one at the end,
in blocks that Spark spreads over its tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladle.operators.prepare import REVIEWS_SQL, VALID_RECIPES_SQL, clean_recipes
from ladle.sources.store import table_dir

PROBLEMS = {
    "interactions": ["missing_review", "unknown_recipe", "invalid_recipe", "repeated_row"],
    "recipes": ["invalid_minutes", "invalid_steps", "repeated_id", "repeated_row"],
}
_BLOCK = 100_000


def _counted(table: DataFrame) -> DataFrame:
    return table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("_n"))


def _faulty_rows(counted: DataFrame, columns: list[str], problems: Mapping[str, Column]) -> DataFrame:
    """Each faulty row as often as it occurs, with the array ``problems``; the first of equal rows is no repeat."""
    found = F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in problems.items()]))
    judged = counted.select(*columns, "_n", found.alias("_found")).where((F.size("_found") > 0) | (F.col("_n") > 1))
    blocks = judged.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1, F.lit(_BLOCK).cast("long")))).hint("rebalance")
    last = F.least(F.col("_from") + _BLOCK, F.col("_n")) - 1
    copies = blocks.withColumn("_copy", F.explode(F.sequence(F.col("_from"), last)))
    repeat = F.when(F.col("_copy") > 0, F.array(F.lit("repeated_row"))).otherwise(F.array().cast("array<string>"))
    return copies.select(*columns, F.concat("_found", repeat).alias("problems")).where(F.size("problems") > 0)


def faulty_interactions(interactions: DataFrame, recipes: DataFrame) -> DataFrame:
    """The interactions that vanish or repeat later, all columns unchanged, with their ``problems``."""
    usable = clean_recipes(recipes.withColumn("_valid", F.lit(True))).select("id", "_valid").distinct()
    known = recipes.select("id").distinct().join(usable, "id", "left").select(
        F.col("id").alias("_id"), F.coalesce("_valid", F.lit(False)).alias("_valid"))
    counted = _counted(interactions)
    judged = counted.join(known, F.col("recipe_id") == F.col("_id"), "left")
    return _faulty_rows(judged, interactions.columns, {
        "missing_review": F.col("review").isNull(), "unknown_recipe": F.col("_id").isNull(), "invalid_recipe": ~F.col("_valid")})


def faulty_recipes(recipes: DataFrame, max_minutes: int = 525600) -> DataFrame:
    """The recipe rows that vanish or multiply reviews later, all columns unchanged, with their ``problems``."""
    counted = _counted(recipes)
    repeated = (recipes.groupBy("id").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
                .select(F.col("id").alias("_id")))
    judged = counted.join(repeated, F.col("id") == F.col("_id"), "left")
    usable = (F.col("minutes") > 0) & (F.col("minutes") < max_minutes)
    return _faulty_rows(judged, recipes.columns, {
        "invalid_minutes": ~F.coalesce(usable, F.lit(False)), "invalid_steps": ~F.coalesce(F.col("n_steps") > 0, F.lit(False)),
        "repeated_id": F.col("_id").isNotNull()})


def check_raw_exports(interactions: DataFrame, recipes: DataFrame, target: str) -> DataFrame:
    """``table_name, problem, n_rows, share``; the faulty rows go to ``target``, one table each.

    Both inputs keep the columns of the export (recipe key ``id``). Every problem
    has a row, with 0 where nothing is wrong; ``share`` is null for an empty table.
    """
    spark = interactions.sparkSession
    tables = {"interactions": interactions, "recipes": recipes}
    faulty = {"interactions": faulty_interactions(interactions, recipes), "recipes": faulty_recipes(recipes)}
    report = []
    for name, rows in faulty.items():
        rows.write.mode("overwrite").parquet(table_dir(target, name))
        stored = spark.read.parquet(table_dir(target, name))
        counts = dict(stored.select(F.explode("problems").alias("p")).groupBy("p").count().collect())
        total = tables[name].count()
        report += [(name, p, counts.get(p, 0), counts.get(p, 0) / total if total else None) for p in PROBLEMS[name]]
    return spark.createDataFrame(report, "table_name string, problem string, n_rows bigint, share double")


CHECK_RAW_EXPORTS_SQL = f"""
WITH v AS ({VALID_RECIPES_SQL}),
     f AS (SELECT 'interactions' AS table_name, 'missing_review' AS problem,
                  (SELECT count(*) FROM interactions) - (SELECT count(*) FROM ({REVIEWS_SQL})) AS n
           UNION ALL SELECT 'interactions', 'unknown_recipe', count(*) FROM interactions i
           WHERE NOT EXISTS (SELECT 1 FROM recipes r WHERE r.id = i.recipe_id)
           UNION ALL SELECT 'interactions', 'invalid_recipe', count(*) FROM interactions i
           WHERE EXISTS (SELECT 1 FROM recipes r WHERE r.id = i.recipe_id)
             AND NOT EXISTS (SELECT 1 FROM v WHERE v.recipe_id = i.recipe_id)
           UNION ALL SELECT 'interactions', 'repeated_row',
                  (SELECT count(*) FROM interactions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM interactions))
           UNION ALL SELECT 'recipes', 'invalid_minutes', count(*) FROM recipes
           WHERE minutes IS NULL OR minutes <= 0 OR minutes >= 525600
           UNION ALL SELECT 'recipes', 'invalid_steps', count(*) FROM recipes WHERE n_steps IS NULL OR n_steps <= 0
           UNION ALL SELECT 'recipes', 'repeated_id', count(*) FROM recipes
           WHERE id IN (SELECT id FROM recipes GROUP BY id HAVING count(*) > 1)
           UNION ALL SELECT 'recipes', 'repeated_row',
                  (SELECT count(*) FROM recipes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM recipes)))
SELECT table_name, problem, CAST(n AS BIGINT) AS n_rows,
       n / nullif(CASE table_name WHEN 'recipes' THEN (SELECT count(*) FROM recipes)
                                  ELSE (SELECT count(*) FROM interactions) END, 0) AS share
FROM f
"""
