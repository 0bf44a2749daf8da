"""The tone of reviews, learned from the stars that earlier reviewers gave.

Word and word-pair counts are hashed into a fixed number of features, and a
logistic regression learns from reviews before a cut-off date which of them go
with good ratings. Reviews are counted once per text, rating class and number of
repeats, so copied reviews cost nothing extra. The score depends on the
lower-cased text alone.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladle.session import materialize

FEATURES = 1 << 17
_ROUNDS = 25


def _features(reviews: DataFrame) -> DataFrame:
    """Add ``features``: the different words and pairs of neighbouring words, lower-cased."""
    words = F.regexp_extract_all(F.lower("review"), F.lit(r"(\p{L}+(?:['’]\p{L}+)*|[!?:;]\S*)"), 1)
    pairs = F.zip_with("_words", F.slice("_words", 2, 1 << 30), lambda a, b: F.concat_ws(" ", a, b))
    terms = reviews.withColumn("_words", words).withColumn("_terms", F.array_distinct(F.concat("_words", pairs)))
    return HashingTF(inputCol="_terms", outputCol="features", numFeatures=FEATURES).transform(terms)


def review_sentiment(reviews: DataFrame, learn_before: str = "2012-01-01") -> DataFrame:
    """Add ``sentiment`` from 0 (negative) to 1 (positive) to every review.

    Learns from reviews dated before ``learn_before``: 4 and 5 stars are
    positive, 1 and 2 negative, anything else teaches nothing. It is null for
    texts without a letter, and for all when there is nothing to learn from.
    """
    stars = F.col("rating")
    rated = (reviews.where((F.col("date") < F.lit(learn_before).cast("timestamp_ntz")) & stars.isin(1, 2, 4, 5) & F.col("review").rlike(r"\p{L}"))
             .groupBy(F.lower("review").alias("review"), (stars >= 4).cast("double").alias("label")).agg(F.count(F.lit(1)).alias("n")))
    rated = materialize(rated)
    sizes = {r["label"]: r["n"] for r in rated.groupBy("label").agg(F.sum("n").alias("n")).collect()}
    if len(sizes) < 2:
        return reviews.withColumn("sentiment", F.lit(None).cast("double"))
    # Both classes weigh the same in total.
    weight = F.col("n") / F.when(F.col("label") == 1, sizes[1.0]).otherwise(sizes[0.0])
    samples = materialize(_features(rated).select("features", "label", (weight * (sum(sizes.values()) / 2)).alias("weight")))
    model = LogisticRegression(weightCol="weight", regParam=0.01, standardization=False, maxIter=_ROUNDS,
                               probabilityCol="_p", rawPredictionCol="_raw", predictionCol="_guess").fit(samples)
    scored = model.transform(_features(reviews))
    return scored.select(*reviews.columns, F.when(F.col("review").rlike(r"\p{L}"), vector_to_array("_p")[1]).alias("sentiment"))
