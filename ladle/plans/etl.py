"""The batch job: raw exports in, the stored analysis tables and text store out.

1. Read both exports from CSV (or zipped CSV when a plain file is missing),
   binding columns by header name.
2. Parse every field once without storing anything, so that an unparseable
   date fails the run before any output table is touched.
3. Write the ten tables, each step reading the stored result of the one
   before (``total_nt`` feeds ``total``, which feeds ``short``, the shares and
   the user features), so the tables are joined only once. The join sorts by
   recipe: its rows repeat the recipes' long texts, and repetitions that lie
   side by side take hardly any space.
4. Build the text store.

Rerunning replaces the stored tables with identical ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ladle.operators import ingredients, prepare, ratings, text, users
from ladle.operators.prepare import JOIN_CLEAN_SQL, JOIN_RAW_SQL, REVIEWS_SQL, VALID_RECIPES_SQL
from ladle.session import materialize
from ladle.sources import store
from ladle.sources.zipped import read_raw_exports


def build_text_store(spark: SparkSession, interactions: DataFrame, recipes: DataFrame,
                     lexicon: DataFrame, stop_words: DataFrame, root: str,
                     n: int = 500) -> DataFrame:
    """Store the three corpora and the ingredient counts; report ``item, n_rows``."""
    vocab = text.Vocabulary(lexicon, stop_words)
    tokens = materialize(text.token_corpora(interactions, prepare.clean_recipes(recipes), vocab, n))
    counts = ingredients.ingredient_counts(ingredients.explode_ingredients(recipes))
    store.store_text_tables(tokens, counts, root)
    stored = store.read_text_tables(spark, root)
    rows = [(item, stored[item].count() if item in stored else 0)
            for item in ["best", "worst", "most", "ingredients"]]
    return spark.createDataFrame(rows, "item string, n_rows bigint")


def store_core_tables(spark: SparkSession, interactions_csv: str, recipes_csv: str, root: str) -> None:
    """Steps 1 to 3: the ten tables of both exports, stored under ``root``."""
    raw_interactions, raw_recipes = read_raw_exports(spark, interactions_csv, recipes_csv)
    for raw in (raw_interactions, raw_recipes):
        raw.write.format("noop").mode("overwrite").save()
    store.write_tables({"initial_interactions": raw_interactions, "initial_recipes": raw_recipes}, root)
    interactions, recipes = store.read_tables(spark, root, ["initial_interactions", "initial_recipes"]).values()
    store.write_tables({
        "processed_interactions": prepare.clean_interactions(interactions),
        "processed_recipes": prepare.clean_recipes(recipes),
        "total_nt": prepare.join_raw(interactions, recipes.hint("merge")),
    }, root)
    joined = store.read_tables(spark, root, ["total_nt"])["total_nt"]
    # Cleaning the joined rows leaves the same ones as joining the cleaned tables.
    store.write_table(prepare.clean_recipes(prepare.clean_interactions(joined)), root, "total")
    total = store.read_tables(spark, root, ["total"])["total"]
    store.write_table(prepare.short_reviews(total), root, "short")
    short = store.read_tables(spark, root, ["short"])["short"]
    store.write_tables({
        "proportion_m": ratings.five_star_share_by_minutes(short),
        "proportion_s": ratings.five_star_share_by_steps(total),
        "user": users.user_features(total),
    }, root)


def raw_to_parquet_etl(spark: SparkSession, interactions_csv: str, recipes_csv: str,
                       lexicon: DataFrame, stop_words: DataFrame, root: str) -> DataFrame:
    """Run the whole batch job; report ``table_name, n_rows`` of the stored tables."""
    store_core_tables(spark, interactions_csv, recipes_csv, root)
    raw = store.read_tables(spark, root, ["initial_interactions", "initial_recipes"])
    build_text_store(spark, raw["initial_interactions"], raw["initial_recipes"], lexicon, stop_words, root)
    counts = [(name, df.count()) for name, df in store.read_tables(spark, root).items()]
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")


# Reference SQL (DuckDB) of each stored table, over views interactions and recipes.
STORED_TABLES_SQL = {
    "initial_interactions": "SELECT * FROM interactions", "initial_recipes": "SELECT * FROM recipes",
    "processed_interactions": REVIEWS_SQL, "processed_recipes": VALID_RECIPES_SQL,
    "total_nt": JOIN_RAW_SQL, "total": JOIN_CLEAN_SQL, "short": f"SELECT * FROM ({JOIN_CLEAN_SQL}) WHERE minutes <= 100",
    "proportion_m": ratings.FIVE_STAR_SHARE_BY_MINUTES_SQL, "proportion_s": ratings.FIVE_STAR_SHARE_BY_STEPS_SQL,
    "user": users.USER_FEATURES_SQL,
}


def _text_store_counts_sql() -> str:
    from ladle.operators.ingredients import INGREDIENT_COUNTS_SQL
    from ladle.operators.text import TOKEN_CORPORA_SQL
    corpora = " UNION ALL ".join(
        f"SELECT '{c}' AS item, CAST((SELECT count(*) FROM ({TOKEN_CORPORA_SQL}) WHERE corpus = '{c}')"
        f" AS BIGINT) AS n_rows" for c in ("best", "worst", "most"))
    return (corpora + f" UNION ALL SELECT 'ingredients', CAST(count(*) AS BIGINT) "
            f"FROM ({INGREDIENT_COUNTS_SQL})")


# Reference SQL (DuckDB): row counts the batch job and the text store report.
RAW_TO_PARQUET_ETL_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM ({sql})" for name, sql in STORED_TABLES_SQL.items())
BUILD_TEXT_STORE_SQL = _text_store_counts_sql()
