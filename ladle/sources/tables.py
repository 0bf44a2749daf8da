"""Load the raw tables of a dataset folder.

A dataset folder holds one Parquet table per name (``interactions.parquet``,
``recipes.parquet``, ``lexicon.parquet``, ``stop_words.parquet``), each a file
or a directory of files. The recipe key is delivered as ``id``; the jobs call
it ``recipe_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INTERACTION_COLUMNS = ["user_id", "recipe_id", "date", "rating", "review"]
RECIPE_COLUMNS = ["recipe_id", "name", "minutes", "contributor_id", "submitted", "tags",
                  "nutrition", "n_steps", "steps", "description", "ingredients", "n_ingredients"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def load_interactions(spark: SparkSession, root: str) -> DataFrame:
    """The review log, one row per submitted review, as delivered."""
    return load_table(spark, root, "interactions")


def as_recipe_table(df: DataFrame) -> DataFrame:
    """Rename the delivered ``id`` key to ``recipe_id`` if needed."""
    return df.withColumnRenamed("id", "recipe_id") if "id" in df.columns else df


def load_recipes(spark: SparkSession, root: str) -> DataFrame:
    """The recipe catalogue with ``id`` renamed to ``recipe_id``."""
    return as_recipe_table(load_table(spark, root, "recipes"))


def load_lexicon(spark: SparkSession, root: str) -> DataFrame:
    """Word forms with lemma and coarse part of speech."""
    return load_table(spark, root, "lexicon")


def load_stop_words(spark: SparkSession, root: str) -> DataFrame:
    """General English stop list, one lower-case word per row."""
    return load_table(spark, root, "stop_words")
