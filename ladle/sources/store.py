"""The stored tables of the batch job and the text store.

Core tables are written as Parquet directories under one root, replacing
earlier output. Readers treat a missing core table as an error and a missing
text store as absent.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CORE_TABLES = ["initial_interactions", "initial_recipes", "processed_interactions",
               "processed_recipes", "total_nt", "total", "short", "proportion_m", "proportion_s",
               "user"]

TEXT_TABLES = {"best": "text_best", "worst": "text_worst", "most": "text_most",
               "ingredients": "text_ingredients"}


def table_dir(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_table(df: DataFrame, root: str, name: str) -> None:
    df.write.mode("overwrite").option("compression", "zstd").parquet(table_dir(root, name))


def write_tables(tables: Mapping[str, DataFrame], root: str) -> None:
    """Overwrite each named table under ``root``."""
    for name, df in tables.items():
        write_table(df, root, name)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_tables(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    """The core tables under ``root``; a missing one raises ``FileNotFoundError``."""
    out = {}
    for name in names or CORE_TABLES:
        path = table_dir(root, name)
        if not path_exists(spark, path):
            raise FileNotFoundError(f"stored table {name} is missing under {root}")
        out[name] = spark.read.parquet(path)
    return out


def store_text_tables(tokens: DataFrame, ingredient_counts: DataFrame, root: str) -> None:
    """Store each corpus as ``pos, token`` in order, and the ingredient counts."""
    for corpus in ["best", "worst", "most"]:
        part = tokens.where(F.col("corpus") == corpus).select("pos", "token")
        write_table(part.repartitionByRange("pos").sortWithinPartitions("pos"), root,
                    TEXT_TABLES[corpus])
    write_table(ingredient_counts, root, TEXT_TABLES["ingredients"])


def read_text_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The text store tables that exist under ``root`` (possibly none)."""
    out = {}
    for item, name in TEXT_TABLES.items():
        path = table_dir(root, name)
        if path_exists(spark, path):
            out[item] = spark.read.parquet(path)
    return out


def load_processed_tables(spark: SparkSession, root: str) -> DataFrame:
    """``table_name, n_rows, n_columns`` of every stored table, text store if present."""
    rows = []
    for name, df in read_tables(spark, root).items():
        rows.append((name, df.count(), len(df.columns)))
    for item, df in read_text_tables(spark, root).items():
        rows.append((TEXT_TABLES[item], df.count(), len(df.columns)))
    return spark.createDataFrame(rows, "table_name string, n_rows bigint, n_columns bigint")
