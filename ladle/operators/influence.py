"""Influence in the review network: link analysis over reviewers and contributors.

A review is a link from its reviewer to the recipe's contributor. A person's
score is what influential people pass on to them, plus an equal share for
everybody. Both that share and the score of people without links go to all
alike, so scores are proportional to the solution of ``y = 1 + damping * P y``,
where ``P`` hands a person's value on along their links; only the sum is set to 1
at the end. That system is solved in cycles: a few steps along the links, then
the combination of these steps that leaves the smallest residual. Only the steps'
products with each other, some 25 numbers, reach the Spark driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladle.session import materialize

_STEPS = 4
# Largest relative residual of a person's value, and the cycles after which to give up.
_RESIDUAL = 1e-10
_MAX_CYCLES = 50


def _links(joined: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Persons (``user_id, reviews_received``) and links (``source, target, share``)."""
    # Reviews are counted per recipe's contributor first, so a popular recipe adds one row per reviewer.
    pairs = materialize(joined.groupBy(F.col("user_id").alias("source"), F.col("contributor_id").alias("target"))
                        .agg(F.count(F.lit(1)).alias("n")))
    links = pairs.where("source <> target")
    people = (pairs.select(F.col("source").alias("user_id"), F.lit(0).alias("n"))
              .unionByName(pairs.select(F.col("target").alias("user_id"), F.when(F.col("source") == F.col("target"), 0)
                                        .otherwise(F.coalesce("n", F.lit(0))).alias("n")))
              .where("user_id is not null").groupBy("user_id").agg(F.sum("n").alias("reviews_received")))
    given = links.groupBy("source").agg(F.sum("n").alias("_all"))
    return people, links.join(given, "source").select("source", "target", (F.col("n") / F.col("_all")).alias("share"))


def contributor_influence(joined: DataFrame, damping: float = 0.85) -> DataFrame:
    """``user_id, reviews_received, score`` for everyone who reviewed or contributed a recipe.

    ``joined`` holds reviews with their recipe's ``contributor_id``. Repeated
    reviews count again; reviews of one's own recipes do not. Scores add up to 1.
    """
    people, links = _links(joined)
    links = materialize(links)
    # The first guess is 1 for everybody; what it still lacks is what the links hand on.
    guess = people.select("user_id", "reviews_received", F.lit(1.0).alias("value"), F.lit(1.0).alias("step0"))
    state = materialize(_hand_on(guess, links, 0, damping)
                        .select("user_id", "reviews_received", "value", F.col("step1").alias("residual")))
    for _ in range(_MAX_CYCLES):
        worst = state.agg(F.max(F.abs("residual") / F.abs("value"))).first()[0]
        if not worst or worst <= _RESIDUAL:
            total = state.agg(F.sum("value")).first()[0]
            return state.select("user_id", "reviews_received", (F.col("value") / F.lit(total)).alias("score"))
        state = _cycle(state.withColumnRenamed("residual", "step0"), links, damping)
    raise RuntimeError(f"no solution within {_MAX_CYCLES} cycles; the largest relative residual is {worst}")


def _hand_on(state: DataFrame, links: DataFrame, step: int, damping: float) -> DataFrame:
    """Add the next step: what each person receives of ``step``."""
    received = (links.join(state.select(F.col("user_id").alias("source"), f"step{step}"), "source")
                .groupBy(F.col("target").alias("user_id")).agg((damping * F.sum(F.col("share") * F.col(f"step{step}"))).alias("_sum")))
    return state.join(received, "user_id", "left").withColumn(f"step{step + 1}", F.coalesce("_sum", F.lit(0.0))).drop("_sum")


def _cycle(state: DataFrame, links: DataFrame, damping: float) -> DataFrame:
    for step in range(_STEPS):
        state = materialize(_hand_on(state, links, step, damping))
    steps = [F.col(f"step{i}") for i in range(_STEPS + 1)]
    pairs = [(i, j) for i in range(len(steps)) for j in range(i, len(steps))]
    sums = state.agg(*[F.sum(steps[i] * steps[j]) for i, j in pairs]).first()
    products = np.zeros((len(steps), len(steps)))
    for (i, j), value in zip(pairs, sums):
        products[i, j] = products[j, i] = value
    # Adding weights[i] * step i to the value takes weights[i] * (step i - step i+1) off the residual.
    change = np.eye(_STEPS, _STEPS + 1) - np.eye(_STEPS, _STEPS + 1, 1)
    scale = 1 / np.sqrt(np.maximum(np.diag(change @ products @ change.T), 1e-300))
    change = change * scale[:, None]
    weights = np.linalg.lstsq(change @ products @ change.T, change @ products[0], rcond=1e-13)[0]
    left = np.eye(1, _STEPS + 1)[0] - weights @ change
    value = F.col("value")
    for weight, step in zip((weights * scale).tolist(), steps):
        value = value + F.lit(weight) * step
    residual = F.lit(0.0)
    for weight, step in zip(left.tolist(), steps):
        residual = residual + F.lit(weight) * step
    return materialize(state.select("user_id", "reviews_received", value.alias("value"), residual.alias("residual")))
