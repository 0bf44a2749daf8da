"""One job per report: ``job(spark, root) -> DataFrame``.

``root`` is a dataset folder holding ``interactions``, ``recipes``,
``lexicon`` and ``stop_words`` as Parquet. Each job reads the whole tables and
returns a lazy DataFrame (scalars such as a median or histogram edges are
computed on Spark while the plan is built).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladle.operators import distributions, prepare, rankings, ratings, trends, users
from ladle.plans.context import Tables, popularity_table_path


def clean_interactions(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).reviews


def clean_recipes(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).valid_recipes


def bucket_by_duration(spark: SparkSession, root: str) -> DataFrame:
    return prepare.bucket_by_duration(Tables(spark, root).valid_recipes)


def filter_years(spark: SparkSession, root: str, lo: int = 2004, hi: int = 2010) -> DataFrame:
    return prepare.filter_years(Tables(spark, root).reviews, lo, hi)


def join_raw(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).joined_raw


def join_clean(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).joined


def join_by_duration(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return prepare.join_by_duration(t.reviews, t.valid_recipes)


def five_star_share_by_minutes(spark: SparkSession, root: str) -> DataFrame:
    return ratings.five_star_share_by_minutes(Tables(spark, root).joined_short)


def five_star_share_by_steps(spark: SparkSession, root: str) -> DataFrame:
    return ratings.five_star_share_by_steps(Tables(spark, root).joined)


def rolling_share_by_minutes(spark: SparkSession, root: str, width: int = 5) -> DataFrame:
    return ratings.rolling_share_by_minutes(five_star_share_by_minutes(spark, root), width)


def rolling_share_by_steps(spark: SparkSession, root: str, width: int = 2) -> DataFrame:
    return ratings.rolling_share_by_steps(five_star_share_by_steps(spark, root), width)


def recipe_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    return ratings.recipe_rating_stats(Tables(spark, root).reviews)


def reviews_per_recipe(spark: SparkSession, root: str) -> DataFrame:
    return ratings.reviews_per_recipe(Tables(spark, root).reviews)


def split_by_median(spark: SparkSession, root: str) -> DataFrame:
    return ratings.split_by_median(recipe_rating_stats(spark, root))


def segment_by_count(spark: SparkSession, root: str) -> DataFrame:
    return ratings.segment_by_count(recipe_rating_stats(spark, root))


def rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    return ratings.rating_distribution(Tables(spark, root).reviews)


def user_features(spark: SparkSession, root: str) -> DataFrame:
    return users.user_features(Tables(spark, root).joined)


def reviews_per_user(spark: SparkSession, root: str) -> DataFrame:
    return users.reviews_per_user(Tables(spark, root).reviews)


def user_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    return users.user_rating_stats(Tables(spark, root).reviews)


def user_activity_tiers(spark: SparkSession, root: str) -> DataFrame:
    return users.user_activity_tiers(reviews_per_user(spark, root))


def yearly_mean_rating(spark: SparkSession, root: str) -> DataFrame:
    return trends.yearly_mean_rating(Tables(spark, root).reviews)


def monthly_review_counts(spark: SparkSession, root: str) -> DataFrame:
    return trends.monthly_review_counts(Tables(spark, root).reviews)


def year_bounds(spark: SparkSession, root: str) -> DataFrame:
    return trends.year_bounds(Tables(spark, root).reviews)


def trend_report(spark: SparkSession, root: str) -> DataFrame:
    return trends.trend_report(Tables(spark, root).reviews)


def most_reviewed_recipes(spark: SparkSession, root: str, n: int = 30) -> DataFrame:
    return rankings.most_reviewed_recipes(Tables(spark, root).joined_raw, n)


def lowest_rated_recipes(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return rankings.lowest_rated_recipes(Tables(spark, root).joined_raw, n)


def recipe_rankings_report(spark: SparkSession, root: str) -> DataFrame:
    return rankings.recipe_rankings_report(Tables(spark, root).joined_raw)


def best_reviews(spark: SparkSession, root: str, n: int = 500) -> DataFrame:
    return rankings.best_reviews(Tables(spark, root).interactions, n)


def worst_reviews(spark: SparkSession, root: str, n: int = 500) -> DataFrame:
    return rankings.worst_reviews(Tables(spark, root).interactions, n)


def most_reviewed_ingredients(spark: SparkSession, root: str, n: int = 500) -> DataFrame:
    t = Tables(spark, root)
    return rankings.most_reviewed_ingredients(t.reviews, t.valid_recipes, n)


def preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    from ladle.sources.tables import table_path
    return rankings.preview_table(spark, table_path(root, "interactions"), n)


def rating_box(spark: SparkSession, root: str) -> DataFrame:
    return distributions.rating_box(Tables(spark, root).reviews)


def recipe_review_histogram(spark: SparkSession, root: str) -> DataFrame:
    return distributions.recipe_review_histogram(reviews_per_recipe(spark, root))


def user_review_histogram(spark: SparkSession, root: str) -> DataFrame:
    return distributions.user_review_histogram(reviews_per_user(spark, root))


def ratings_by_year(spark: SparkSession, root: str, lo: int = 2004, hi: int = 2010) -> DataFrame:
    return distributions.ratings_by_year(filter_years(spark, root, lo, hi))


def ratings_by_minutes(spark: SparkSession, root: str) -> DataFrame:
    return distributions.ratings_by_minutes(Tables(spark, root).joined_short)


def ratings_by_steps(spark: SparkSession, root: str) -> DataFrame:
    return distributions.ratings_by_steps(Tables(spark, root).joined)


def popularity_group_box(spark: SparkSession, root: str) -> DataFrame:
    return distributions.popularity_group_box(split_by_median(spark, root))


def popularity_group_density(spark: SparkSession, root: str) -> DataFrame:
    return distributions.popularity_group_density(split_by_median(spark, root))


def popularity_group_summary(spark: SparkSession, root: str) -> DataFrame:
    from ladle.operators import stats
    return stats.popularity_group_summary(split_by_median(spark, root))


def t_test(spark: SparkSession, root: str) -> DataFrame:
    from ladle.operators import stats
    return stats.t_test(split_by_median(spark, root))


def mann_whitney(spark: SparkSession, root: str) -> DataFrame:
    from ladle.operators import stats
    return stats.mann_whitney(split_by_median(spark, root))


def count_rating_correlation(spark: SparkSession, root: str) -> DataFrame:
    from ladle.operators import stats
    return stats.count_rating_correlation(recipe_rating_stats(spark, root))


def popularity_report(spark: SparkSession, root: str, labelled_path: str | None = None) -> DataFrame:
    """The one-row comparison; the labelled recipe table is stored at ``labelled_path``.

    The default is ``popularity_table_path``, where an earlier run over the same
    reviews may have stored it already.
    """
    from ladle.operators import stats
    from ladle.sources.store import path_exists
    report = stats.popularity_report(Tables(spark, root).reviews)
    target = labelled_path or popularity_table_path(spark, root)
    if labelled_path or not path_exists(spark, f"{target}/_SUCCESS"):
        report.labelled.write.mode("errorifexists" if labelled_path else "overwrite").parquet(target)
    return report.summary


def box_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Outliers of the rating box and of both popularity groups' boxes."""
    reviews = Tables(spark, root).reviews.select(F.lit("rating").alias("box"), F.col("rating").cast("double").alias("value"))
    groups = split_by_median(spark, root).select(F.col("ab_group").alias("box"), F.col("avg_rating").alias("value"))
    return distributions.box_outliers(reviews.unionByName(groups), max_boxes=3)


def recipe_time_trend(spark: SparkSession, root: str) -> DataFrame:
    return trends.recipe_time_trend(Tables(spark, root).joined)


def category_trends(spark: SparkSession, root: str) -> DataFrame:
    return trends.category_trends(Tables(spark, root).joined)


def user_duration_mix(spark: SparkSession, root: str) -> DataFrame:
    return users.user_duration_mix(join_by_duration(spark, root))


def reviewer_retention(spark: SparkSession, root: str) -> DataFrame:
    return users.reviewer_retention(Tables(spark, root).reviews)


def _stored_user_features(spark: SparkSession, root: str) -> DataFrame:
    """The user table computed once: scaling, fitting and labelling all read it."""
    from ladle.session import materialize
    return materialize(user_features(spark, root))


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    from ladle.operators import clustering
    return clustering.standardize_features(_stored_user_features(spark, root))


def cluster_users(spark: SparkSession, root: str, k: int = 7, seed: int = 42,
                  n_init: int = 10) -> DataFrame:
    """Users with their k-means cluster, fitted once per input snapshot.

    The labelled users table is stored in the shared folder under a key of the
    input files and the parameters; later calls (and the jobs defined over
    this result) read it instead of fitting again.
    """
    from ladle.operators import clustering
    from ladle.session import input_signature, shared_path, stable_key
    from ladle.sources.store import path_exists
    from ladle.sources.tables import table_path
    signature = input_signature(spark, table_path(root, "interactions"), table_path(root, "recipes"))
    target = shared_path(spark, "clusters", stable_key(signature, clustering.METHOD, str(k), str(seed), str(n_init)))
    if not path_exists(spark, f"{target}/_SUCCESS"):
        labelled = clustering.cluster_users(_stored_user_features(spark, root), k=k, seed=seed, n_init=n_init)
        labelled.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def cluster_k_sweep(spark: SparkSession, root: str) -> DataFrame:
    from ladle.operators import clustering
    return clustering.cluster_k_sweep(_stored_user_features(spark, root))


def attach_clusters(spark: SparkSession, root: str) -> DataFrame:
    from ladle.operators import clustering
    clustered = cluster_users(spark, root)
    return clustering.attach_clusters(Tables(spark, root).interactions, clustered)


def cluster_sizes(spark: SparkSession, root: str) -> DataFrame:
    from ladle.operators import clustering
    return clustering.cluster_sizes(cluster_users(spark, root))


def cluster_profiles(spark: SparkSession, root: str) -> DataFrame:
    from ladle.operators import clustering
    return clustering.cluster_profiles(cluster_users(spark, root))


def cluster_monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    from ladle.operators import clustering
    return clustering.cluster_monthly_activity(attach_clusters(spark, root))


def explode_ingredients(spark: SparkSession, root: str) -> DataFrame:
    from ladle.operators import ingredients
    return ingredients.explode_ingredients(Tables(spark, root).recipes)


def ingredient_counts(spark: SparkSession, root: str) -> DataFrame:
    from ladle.operators import ingredients
    return ingredients.ingredient_counts(explode_ingredients(spark, root))


def top_ingredients(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    from ladle.operators import ingredients
    return ingredients.top_ingredients(Tables(spark, root).recipes, n)


def _vocabulary(t: Tables):
    from ladle.operators import text
    return text.Vocabulary(t.lexicon, t.stop_words)


def clean_tokens(spark: SparkSession, root: str) -> DataFrame:
    from ladle.operators import text
    t = Tables(spark, root)
    return text.clean_tokens(t.reviews, _vocabulary(t))


def token_corpora(spark: SparkSession, root: str, n: int | None = 500,
                  corpus: str | None = None) -> DataFrame:
    from ladle.operators import text
    t = Tables(spark, root)
    return text.token_corpora(t.interactions, t.valid_recipes, _vocabulary(t), n, corpus)


def first_tokens(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    from ladle.operators import text
    return text.first_tokens(token_corpora(spark, root, corpus="best"), "best", n)


def term_frequencies(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    from ladle.operators import text
    tokens, _, _ = _chunks_and_vocab(spark, root)
    return text.term_frequencies(tokens, n)


def chunk_tokens(spark: SparkSession, root: str) -> DataFrame:
    _, chunks, _ = _chunks_and_vocab(spark, root)
    return chunks


def _chunks_and_vocab(spark: SparkSession, root: str):
    """The three corpora with chunks, materialised once for all branches of a job."""
    from ladle.operators import text
    from ladle.session import materialize
    t = Tables(spark, root)
    vocab = _vocabulary(t)
    tokens = materialize(text.token_corpora(t.interactions, t.valid_recipes, vocab))
    chunks = materialize(text.chunk_tokens(tokens))
    return tokens, chunks, vocab


def ngram_vocabulary(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    from ladle.operators import text
    _, chunks, vocab = _chunks_and_vocab(spark, root)
    return text.ngram_vocabulary(chunks, vocab, n)


def term_weights(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    from ladle.operators import text
    _, chunks, vocab = _chunks_and_vocab(spark, root)
    return text.term_weights(text.ngram_vocabulary(chunks, vocab, n), chunks).select(
        "corpus", "term", "weight")


def term_weights_tfidf_sum(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    from ladle.operators import text
    _, chunks, vocab = _chunks_and_vocab(spark, root)
    return text.term_weights_tfidf_sum(chunks, vocab, n)


def vocabulary_head(spark: SparkSession, root: str) -> DataFrame:
    from ladle.operators import text
    _, chunks, vocab = _chunks_and_vocab(spark, root)
    return text.vocabulary_head(chunks, vocab)


def compare_term_sets(spark: SparkSession, root: str) -> DataFrame:
    from ladle.operators import text
    tokens, chunks, vocab = _chunks_and_vocab(spark, root)
    return text.compare_term_sets(tokens, chunks, vocab)


def full_review_term_weights(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    from ladle.operators import text
    t = Tables(spark, root)
    vocab = _vocabulary(t)
    from ladle.session import materialize
    tokens = materialize(text.review_corpus(t.interactions, vocab))
    chunks = materialize(text.chunk_tokens(tokens))
    weights = text.term_weights(text.ngram_vocabulary(chunks, vocab, n), chunks)
    return weights.select("term", "count", "doc_freq", "weight")


def approx_term_frequencies(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    from ladle.operators import text
    tokens = clean_tokens(spark, root)
    return text.top_terms(tokens, n).select("term", F.col("count").alias("approx_count"))


def approx_recipe_unique_users(spark: SparkSession, root: str) -> DataFrame:
    from ladle.operators import approx
    return approx.approx_recipe_unique_users(Tables(spark, root).reviews)


def approx_popularity_split(spark: SparkSession, root: str) -> DataFrame:
    from ladle.operators import approx
    return approx.approx_popularity_split(recipe_rating_stats(spark, root))


def build_text_store(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Store the text corpora of ``root`` (default: a folder keyed by ``root`` in the shared folder)."""
    from ladle.plans.etl import build_text_store as build
    from ladle.session import input_signature, shared_path
    from ladle.sources.tables import table_path
    t = Tables(spark, root)
    signature = input_signature(spark, *[table_path(root, n) for n in
                                         ("interactions", "recipes", "lexicon", "stop_words")])
    target = store_root or shared_path(spark, "text_store", signature)
    return build(spark, t.interactions, t.recipes, t.lexicon, t.stop_words, target)


def _stream_paths(spark: SparkSession, name: str, root: str) -> tuple[str, str, str]:
    """Source, table and checkpoint; keyed by the source's path, so new files continue the same stream."""
    from ladle.session import shared_path, stable_key
    from ladle.sources.tables import table_path
    source = table_path(root, "interactions")
    base = shared_path(spark, "streams", name, stable_key(source))
    return source, f"{base}/table", f"{base}/checkpoint"


def stream_clean_reviews(spark: SparkSession, root: str) -> DataFrame:
    from ladle.streaming import reviews
    return reviews.stream_clean_reviews(spark, *_stream_paths(spark, "clean_reviews", root))


def stream_monthly_review_counts(spark: SparkSession, root: str) -> DataFrame:
    from ladle.streaming import reviews
    return reviews.stream_monthly_review_counts(spark, *_stream_paths(spark, "monthly_counts", root))


def stream_recipe_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    from ladle.streaming import reviews
    return reviews.stream_recipe_rating_stats(spark, *_stream_paths(spark, "recipe_stats", root))


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    from ladle.sources.tables import load_table
    return trends.dataset_summary({"interactions": load_table(spark, root, "interactions"),
                                   "recipes": load_table(spark, root, "recipes")})


def bucket_share_by_year(spark: SparkSession, root: str) -> DataFrame:
    return trends.bucket_share_by_year(join_by_duration(spark, root))


def similar_recipes(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    from ladle.operators import similar
    return similar.similar_recipes(Tables(spark, root).recipes, n)


def recommend_recipes(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    from ladle.operators import recommend
    return recommend.recommend_recipes(Tables(spark, root).joined, n)


def contributor_influence(spark: SparkSession, root: str) -> DataFrame:
    from ladle.operators import influence
    return influence.contributor_influence(Tables(spark, root).joined)


def review_sentiment(spark: SparkSession, root: str) -> DataFrame:
    from ladle.operators import sentiment
    return sentiment.review_sentiment(Tables(spark, root).reviews)


def rating_drivers(spark: SparkSession, root: str) -> DataFrame:
    from ladle.operators import drivers
    t = Tables(spark, root)
    return drivers.rating_drivers(t.reviews, t.valid_recipes)


def rating_anomalies(spark: SparkSession, root: str) -> DataFrame:
    from ladle.operators import anomalies
    return anomalies.rating_anomalies(Tables(spark, root).reviews)


def recipe_version_history(spark: SparkSession, root: str) -> DataFrame:
    from ladle.operators import versions
    from ladle.sources.tables import as_recipe_table, load_table
    stored = load_table(spark, root, "recipes")
    return versions.recipe_version_history(as_recipe_table(
        stored.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))))


def _recipe_index(spark: SparkSession, root: str) -> str:
    """Path of the search index over ``root``'s recipes, built once per input snapshot."""
    from ladle.operators import search
    from ladle.session import input_signature, shared_path
    from ladle.sources.store import path_exists
    from ladle.sources.tables import table_path
    target = shared_path(spark, "recipe_index", input_signature(spark, table_path(root, "interactions"), table_path(root, "recipes")))
    if not path_exists(spark, f"{target}/_SUCCESS"):
        search.build_index(Tables(spark, root).valid_recipes, recipe_rating_stats(spark, root), target)
    return target


def find_recipes(spark: SparkSession, root: str, max_minutes: int | None = 60, min_rating: float | None = 4.0,
                 ingredients: tuple[str, ...] = ("butter", "garlic")) -> DataFrame:
    from ladle.operators import search
    return search.find_recipes(spark, _recipe_index(spark, root), max_minutes, min_rating, ingredients)


def ingredient_pairings(spark: SparkSession, root: str) -> DataFrame:
    from ladle.operators import pairings
    return pairings.ingredient_pairings(Tables(spark, root).recipes)


def merge_ingredient_names(spark: SparkSession, root: str) -> DataFrame:
    from ladle.operators import spellings
    return spellings.merge_ingredient_names(explode_ingredients(spark, root))


def category_profiles(spark: SparkSession, root: str) -> DataFrame:
    from ladle.operators import categories
    return categories.category_profiles(Tables(spark, root).valid_recipes)


def check_raw_exports(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Count the problems of the raw tables; the faulty rows are stored at ``target``.

    The default is ``context.faulty_rows_path``.
    """
    from ladle.plans import audit
    from ladle.plans.context import faulty_rows_path
    from ladle.sources.tables import load_table
    return audit.check_raw_exports(load_table(spark, root, "interactions"), load_table(spark, root, "recipes"),
                                   target or faulty_rows_path(spark, root))
