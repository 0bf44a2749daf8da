"""The shared inputs of the jobs, derived once per dataset folder.

``Tables`` names the cleaned tables and joins the jobs read, each a lazy
DataFrame; nothing is computed until a job's result is acted on.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ladle.operators import prepare
from ladle.session import input_signature, shared_path
from ladle.sources import tables


@dataclass
class Tables:
    spark: SparkSession
    root: str

    @cached_property
    def interactions(self) -> DataFrame:
        return tables.load_interactions(self.spark, self.root)

    @cached_property
    def recipes(self) -> DataFrame:
        return tables.load_recipes(self.spark, self.root)

    @cached_property
    def lexicon(self) -> DataFrame:
        return tables.load_lexicon(self.spark, self.root)

    @cached_property
    def stop_words(self) -> DataFrame:
        return tables.load_stop_words(self.spark, self.root)

    @cached_property
    def reviews(self) -> DataFrame:
        return prepare.clean_interactions(self.interactions)

    @cached_property
    def valid_recipes(self) -> DataFrame:
        return prepare.clean_recipes(self.recipes)

    @cached_property
    def joined_raw(self) -> DataFrame:
        return prepare.join_raw(self.interactions, self.recipes)

    @cached_property
    def joined(self) -> DataFrame:
        return prepare.join_clean(self.reviews, self.valid_recipes)

    @cached_property
    def joined_short(self) -> DataFrame:
        return prepare.short_reviews(self.joined)


def popularity_table_path(spark: SparkSession, root: str) -> str:
    """Where ``popularity_report`` stores the labelled recipe table of ``root``'s reviews as they are now."""
    return shared_path(spark, "popularity", input_signature(spark, tables.table_path(root, "interactions")))


def faulty_rows_path(spark: SparkSession, root: str) -> str:
    """Where ``check_raw_exports`` stores the faulty rows of ``root``'s tables as they are now."""
    return shared_path(spark, "faulty_rows", input_signature(
        spark, tables.table_path(root, "interactions"), tables.table_path(root, "recipes")))
