"""Recipes that a reviewer has not reviewed yet and may like, learned from everybody's ratings.

Matrix factorisation by alternating least squares describes every reviewer and
every recipe by a few non-negative tastes. A recommendation is strong in a taste
that the reviewer has, so only the strongest recipes of each taste and the most
reviewed ones are ever looked at: a pool of fixed size, whatever the catalogue.
How much the tastes count against plain popularity is decided by reviews held
back from the fit, so weak patterns never beat a good list of popular recipes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladle.functions.ordering import ordered_prefix_sum
from ladle.session import ensure_checkpoint_dir, materialize

TASTES = 12
# Recipes looked at for each taste, and by number of reviews.
POOL_ROWS = 200
# Weights of popularity to choose from; one reviewed recipe in this many is held back to choose by.
_POPULARITY = (0.0, 0.25, 0.5, 0.75, 1.0)
_HOLD_BACK = 10


def _numbered(pairs: DataFrame, column: str) -> DataFrame:
    """``column`` and ``_<column>``, its values numbered from 0, as the factorisation wants small integers."""
    values = pairs.select(column).distinct().withColumn("_one", F.lit(1))
    return ordered_prefix_sum(values, [F.col(column).asc()], "_one", f"_{column}").select(column, F.col(f"_{column}").cast("int"))


def recommend_recipes(joined: DataFrame, n: int = 10, tastes: int = TASTES, pool_rows: int = POOL_ROWS, seed: int = 42) -> DataFrame:
    """``user_id, rank, recipe_id, score``: ``n`` recipes for every reviewer in ``joined``.

    3 stars or more, or none, speak for a recipe, fewer against it. Nobody gets a recipe
    they have reviewed; who has reviewed nearly the whole pool gets fewer than ``n``.
    """
    ensure_checkpoint_dir(joined.sparkSession)
    stars = F.avg(F.when(F.col("rating") > 0, F.col("rating")))
    pairs = (joined.where("user_id is not null and recipe_id is not null").groupBy("user_id", "recipe_id")
             .agg(F.coalesce(F.when(stars < 3, stars - 3), F.lit(1.0)).alias("liking"))
             .withColumn("held", F.pmod(F.xxhash64("user_id", "recipe_id"), F.lit(_HOLD_BACK)) == 0))
    pairs = pairs.join(_numbered(pairs, "user_id"), "user_id").join(_numbered(pairs, "recipe_id"), "recipe_id")
    pairs = materialize(pairs)
    learned = pairs.where("not held")
    if learned.isEmpty():
        learned = pairs
    schema = "user_id long, rank int, recipe_id long, score double"
    if learned.isEmpty():
        return joined.sparkSession.createDataFrame([], schema)
    model = ALS(userCol="_user_id", itemCol="_recipe_id", ratingCol="liking", implicitPrefs=True, nonnegative=True,
                rank=tastes, alpha=20.0, regParam=0.05, maxIter=8, seed=seed).fit(learned)

    reviewed = learned.groupBy("recipe_id", F.col("_recipe_id").alias("id")).agg(F.count(F.lit(1)).alias("reviews"))
    recipes = materialize(reviewed.join(model.itemFactors, "id"))
    strongest = [recipes.orderBy(F.desc(F.col("features")[taste]), "recipe_id").limit(pool_rows) for taste in range(tastes)]
    pool = recipes.orderBy(F.desc("reviews"), "recipe_id").limit(pool_rows)
    for part in strongest:
        pool = pool.unionByName(part)
    pool = pool.dropDuplicates(["recipe_id"]).orderBy("recipe_id").toPandas()
    ids, factors = pool["recipe_id"].to_numpy(), np.array(pool["features"].tolist())
    popularity = np.log1p(pool["reviews"].to_numpy()) / np.log1p(pool["reviews"].max())

    # Of a reviewer's own recipes only those in the pool matter, so the lists are short.
    known = F.col("recipe_id").isin(ids.tolist())
    people = pairs.groupBy("user_id", F.col("_user_id").alias("id")).agg(
        F.collect_list(F.when(known & ~F.col("held"), F.col("recipe_id"))).alias("seen"),
        F.collect_list(F.when(known & F.col("held"), F.col("recipe_id"))).alias("held"))
    people = materialize(people.join(model.userFactors, "id", "left").drop("id"))

    def scores(user, weight: float) -> np.ndarray:
        taste = factors @ np.asarray(user.features, dtype=float) if user.features is not None else np.zeros(len(ids))
        return (1 - weight) * taste / max(taste.max(), 1e-12) + weight * popularity

    def best(user, weight: float, without) -> tuple[np.ndarray, np.ndarray]:
        score = scores(user, weight)
        score[np.searchsorted(ids, without)] = -1
        order = np.argsort(-score, kind="stable")[:n]
        return order[score[order] >= 0], score

    def count_hits(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            hits = [sum(np.isin(ids[best(user, weight, user.seen)[0]], user.held).sum() for user in frame.itertuples()) for weight in _POPULARITY]
            yield pd.DataFrame({"weight": _POPULARITY, "hits": hits})

    hits = people.where(F.size("held") > 0).mapInPandas(count_hits, "weight double, hits long")
    ranking = hits.groupBy("weight").agg(F.sum("hits").alias("hits")).orderBy(F.desc("hits"), F.desc("weight")).first()
    chosen = ranking["weight"] if ranking else 0.5

    def recommend(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for user in frame.itertuples():
                order, score = best(user, chosen, np.concatenate([user.seen, user.held]).astype(np.int64))
                rows += [(user.user_id, rank, ids[i], score[i]) for rank, i in enumerate(order, 1)]
            yield pd.DataFrame(rows, columns=["user_id", "rank", "recipe_id", "score"])

    return people.mapInPandas(recommend, schema)
