"""The version history of a catalogue that is exported again and again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladle.session import materialize
from ladle.sources.tables import RECIPE_COLUMNS


def version_history(rows: DataFrame, key: str, order: list[str], compared: list[str]) -> DataFrame:
    """One row per version of each ``key``: version, is_current, changed and all other columns.

    A row that equals the key's previous row in all ``compared`` columns is a
    repeat and dropped; every other row is a new version, also one that returns
    to earlier values. ``changed`` names the columns that differ from the
    version before, comma-joined. ``order`` must tell rows apart.

    Rows are sorted into ranges over all keys, so the versions of one key may
    spread over several tasks; a range takes the row before its first one from a
    table with one row per range.
    """
    keys = [key, *order]
    ranged = materialize(rows.repartitionByRange(*keys).withColumn("_range", F.spark_partition_id()))
    values = F.struct(key, *compared)
    last = ranged.groupBy("_range").agg(F.max_by(values, F.struct(*keys)).alias("_last"))
    last = last.select(F.lead("_range").over(Window.orderBy("_range")).alias("_range"), "_last")
    within = Window.partitionBy("_range").orderBy(*keys)
    before = F.coalesce(F.lag(values).over(within), F.when(F.row_number().over(within) == 1, F.col("_last")))
    compared_rows = ranged.join(last, "_range", "left").withColumn("_before", before)
    first = F.col("_before").isNull() | ~F.col(f"_before.{key}").eqNullSafe(F.col(key))
    names = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in compared]))
    versions = (compared_rows.withColumn("_first", first).withColumn("_names", names).where("_first or size(_names) > 0")
                .withColumn("changed", F.when(F.col("_first"), "").otherwise(F.concat_ws(",", "_names"))))
    # Versions in earlier ranges; a key has a row for every range it reaches into.
    counts = versions.groupBy(key, "_range").agg(F.count(F.lit(1)).alias("_n"))
    by_range = Window.partitionBy(key).orderBy("_range")
    counts = counts.select(F.col(key).alias("_key"), F.col("_range").alias("_at"), F.sum("_n").over(Window.partitionBy(key)).alias("_all"),
                           (F.sum("_n").over(by_range) - F.col("_n")).alias("_earlier"))
    here = Window.partitionBy("_range", key).orderBy(*order)
    numbered = versions.withColumn("_here", F.row_number().over(here))
    joined = numbered.join(counts, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_range") == F.col("_at")))
    version = F.col("_earlier") + F.col("_here")
    return joined.select(key, version.cast("int").alias("version"), (version == F.col("_all")).alias("is_current"), "changed", *compared)


def recipe_version_history(recipes: DataFrame) -> DataFrame:
    """The versions of every recipe; ``recipes`` comes with ``_file`` and ``_row``, its stored order."""
    columns = [c for c in RECIPE_COLUMNS if c != "recipe_id"]
    return version_history(recipes, "recipe_id", ["_file", "_row"], columns)


_CHANGED_SQL = " || ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN ',{c}' ELSE '' END"
                           for c in RECIPE_COLUMNS if c != "recipe_id")

# Relies on the table being read in its stored order.
RECIPE_VERSION_HISTORY_SQL = f"""
WITH stored AS (SELECT id AS recipe_id, row_number() OVER () AS place, * EXCLUDE (id) FROM recipes),
     compared AS (SELECT *, row_number() OVER w = 1 AS is_first, {_CHANGED_SQL} AS names
                  FROM stored WINDOW w AS (PARTITION BY recipe_id ORDER BY place)),
     kept AS (SELECT * FROM compared WHERE is_first OR names <> '')
SELECT recipe_id, CAST(row_number() OVER (PARTITION BY recipe_id ORDER BY place) AS INT) AS version,
       place = max(place) OVER (PARTITION BY recipe_id) AS is_current,
       CASE WHEN is_first THEN '' ELSE substr(names, 2) END AS changed, * EXCLUDE (recipe_id, place, is_first, names)
FROM kept
"""
