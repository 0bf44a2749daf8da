"""Keep review tables current as raw interactions arrive.

The source is the interactions table read as a file stream (new Parquet files
are new rows). Every query keeps its progress and state in a checkpoint
location, so a stop and restart neither loses nor repeats rows.

- ``stream_clean_reviews`` appends each micro-batch's reviews to a Parquet
  table through the file sink, whose commit log makes the output exactly once.
- ``stream_monthly_review_counts`` and the per-recipe statistics are
  streaming aggregations with no watermark: no row is ever too late, and a
  late row updates its own month or recipe. State holds one row per month or
  recipe. Each micro-batch writes only the keys it changed, into a folder
  named by its batch id (rewritten, not duplicated, if the batch is
  replayed); readers take the latest version of each key.
- Exact distinct reviewers per recipe come from a streaming
  ``dropDuplicates`` on ``(recipe_id, user_id)``, appended to a pair table that
  is counted per recipe on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladle.functions.expressions import distinct_with_null
from ladle.operators.prepare import clean_interactions
from ladle.sources.store import path_exists


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def review_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw interactions at ``source`` (a Parquet file or folder) as a stream."""
    schema = spark.read.parquet(source).schema
    path = source.rstrip("/")
    if _is_file(spark, path):
        # The file source lists folders; a one-character glob selects a single file.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(writer, checkpoint: str, available_now: bool = True):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _versioned_writer(target: str):
    """``foreachBatch`` function writing each batch's changed keys under ``batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    return write


def latest_by_key(spark: SparkSession, target: str, keys: list[str], values: list[str]) -> DataFrame:
    """The newest version of every key written by ``_versioned_writer``."""
    versions = spark.read.parquet(target)
    latest = versions.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col("_v")[v].alias(v) for v in values])


def stream_clean_reviews(spark: SparkSession, source: str, sink: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Append the reviews of every arriving batch to ``sink``; return the stored table."""
    reviews = clean_interactions(review_stream(spark, source, max_files_per_trigger))
    query = _run(reviews.writeStream.format("parquet").outputMode("append").option("path", sink),
                 checkpoint)
    query.awaitTermination()
    return spark.read.parquet(sink)


def stream_monthly_review_counts(spark: SparkSession, source: str, sink: str, checkpoint: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Running review count per calendar month, late rows included."""
    reviews = clean_interactions(review_stream(spark, source, max_files_per_trigger))
    counts = reviews.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("nb_reviews"))
    query = _run(counts.writeStream.outputMode("update").foreachBatch(_versioned_writer(sink)),
                 checkpoint)
    query.awaitTermination()
    if not path_exists(spark, sink):
        return spark.createDataFrame([], "year int, month int, nb_reviews bigint")
    return latest_by_key(spark, sink, ["year", "month"], ["nb_reviews"]).orderBy("year", "month")


def stream_recipe_rating_stats(spark: SparkSession, source: str, sink: str, checkpoint: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-recipe mean, count, exact distinct reviewers and deviation, kept current."""
    stats_sink, pairs_sink = f"{sink}/stats", f"{sink}/pairs"
    reviews = clean_interactions(review_stream(spark, source, max_files_per_trigger))
    stats = reviews.groupBy("recipe_id").agg(
        F.avg("rating").alias("avg_rating"), F.count("rating").alias("rating_count"),
        F.stddev_samp("rating").alias("rating_std"))
    q1 = _run(stats.writeStream.outputMode("update").foreachBatch(_versioned_writer(stats_sink)),
              f"{checkpoint}/stats")
    pairs = (clean_interactions(review_stream(spark, source, max_files_per_trigger))
             .select("recipe_id", "user_id").dropDuplicates(["recipe_id", "user_id"]))
    q2 = _run(pairs.writeStream.format("parquet").outputMode("append").option("path", pairs_sink),
              f"{checkpoint}/pairs")
    q1.awaitTermination()
    q2.awaitTermination()
    schema = ("recipe_id bigint, avg_rating double, rating_count bigint, unique_users bigint, "
              "rating_std double")
    if not path_exists(spark, stats_sink):
        return spark.createDataFrame([], schema)
    latest = latest_by_key(spark, stats_sink, ["recipe_id"], ["avg_rating", "rating_count", "rating_std"])
    users = (spark.read.parquet(pairs_sink).groupBy("recipe_id")
             .agg(distinct_with_null("user_id").alias("unique_users")))
    joined = latest.join(users, latest["recipe_id"].eqNullSafe(users["recipe_id"]), "left")
    return joined.select(latest["recipe_id"], "avg_rating", "rating_count",
                         F.coalesce(F.col("unique_users"), F.lit(0)).alias("unique_users"),
                         "rating_std")


# Reference SQL (DuckDB): once the stream is consumed, each table equals its batch form.
def _batch_sql():
    from ladle.operators.prepare import REVIEWS_SQL
    from ladle.operators.ratings import RECIPE_RATING_STATS_SQL
    from ladle.operators.trends import MONTHLY_REVIEW_COUNTS_SQL
    return REVIEWS_SQL, MONTHLY_REVIEW_COUNTS_SQL, RECIPE_RATING_STATS_SQL


STREAM_CLEAN_REVIEWS_SQL, STREAM_MONTHLY_REVIEW_COUNTS_SQL, STREAM_RECIPE_RATING_STATS_SQL = _batch_sql()
