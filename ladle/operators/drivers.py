"""Which recipe traits go with higher or lower ratings, weighed together.

An ordinary least squares fit of all ratings on ten traits. Reviews are summed
per recipe first, so the fit reads one row per recipe, and only sums of products
of traits (about a hundred numbers) reach the Spark driver, where the small
system is solved.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladle.session import materialize

NUTRITION = ["calories", "total_fat", "sugar", "sodium", "protein", "saturated_fat", "carbohydrates"]
TRAITS = ["minutes", "n_steps", "n_ingredients", *NUTRITION]

# Traits count as dependent when their correlations leave less than this in some direction.
_DEPENDENT = 1e-11


def nutrition_values(text: Column) -> Column:
    """The seven numbers of a nutrition text, or null when it does not hold exactly seven finite ones."""
    parts = F.transform(F.split(F.regexp_replace(text, r"^\s*\[|\]\s*$", ""), ","), lambda part: F.trim(part))
    number = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    values = F.transform(parts, lambda part: F.when(part.rlike(number), part.try_cast("double")))
    finite = F.forall(values, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    return F.when((F.size(values) == len(NUTRITION)) & F.coalesce(finite, F.lit(False)), values)


def rating_drivers(reviews: DataFrame, valid_recipes: DataFrame) -> DataFrame:
    """``trait, coefficient, std_error, t_statistic, n_rows``, one row per trait.

    Every rated review of a valid recipe is one observation. Traits are
    standardised over the observations; minutes count as their logarithm. The
    statistics are null when a trait is constant, traits depend on each other
    or there are too few observations; the t statistic also when the fit is exact.
    """
    spark = reviews.sparkSession
    y = F.col("rating").cast("double")
    rated = (reviews.where("rating is not null").groupBy("recipe_id")
             .agg(F.count(F.lit(1)).alias("_n"), F.sum(y).alias("_y"), F.sum(y * y).alias("_yy")))
    values = nutrition_values(F.col("nutrition"))
    traits = valid_recipes.select("recipe_id", F.log("minutes").alias("minutes"), F.col("n_steps").cast("double"),
                                  F.col("n_ingredients").cast("double"), values.alias("_values"))
    traits = traits.select("recipe_id", *TRAITS[:3], *[F.col("_values")[i].alias(name) for i, name in enumerate(NUTRITION)])
    rows = materialize(traits.dropna(subset=TRAITS).join(rated, "recipe_id"))

    n, total, *sums = rows.agg(F.sum("_n"), F.sum("_y"), *[F.sum(F.col("_n") * F.col(t)) for t in TRAITS]).first()
    n = n or 0
    if n < len(TRAITS) + 2:
        return _report(spark, n, None)
    mean = total / n
    centred = [F.col(t) - F.lit(s / n) for t, s in zip(TRAITS, sums)]
    pairs = [(i, j) for i in range(len(TRAITS)) for j in range(i, len(TRAITS))]
    products = rows.agg(F.sum(F.col("_yy") - 2 * mean * F.col("_y") + F.col("_n") * (mean * mean)),
                        *[F.sum(x * (F.col("_y") - F.col("_n") * mean)) for x in centred],
                        *[F.sum(F.col("_n") * centred[i] * centred[j]) for i, j in pairs]).first()
    square, with_y = products[0], np.array(products[1:len(TRAITS) + 1])
    between = np.zeros((len(TRAITS), len(TRAITS)))
    for (i, j), value in zip(pairs, products[len(TRAITS) + 1:]):
        between[i, j] = between[j, i] = value
    return _report(spark, n, _fit(n, square, with_y, between, np.array(sums) / n))


def _fit(n: int, square: float, with_y: np.ndarray, between: np.ndarray, means: np.ndarray) -> list[tuple] | None:
    deviation = np.sqrt(np.diag(between) / n)
    if (deviation <= 1e-12 * np.maximum(np.abs(means), 1e-300)).any():
        return None
    correlation = between / n / np.outer(deviation, deviation)
    if np.linalg.eigvalsh(correlation)[0] < _DEPENDENT:
        return None
    inverse = np.linalg.inv(correlation) / n
    coefficient = inverse @ (with_y / deviation)
    rest = square - coefficient @ (with_y / deviation)
    rest = 0.0 if rest < 1e-13 * square else rest
    error = np.sqrt(rest / (n - len(with_y) - 1) * np.diag(inverse))
    return [(c, e, c / e if e else None) for c, e in zip(coefficient.tolist(), error.tolist())]


def _report(spark, n: int, statistics: list[tuple] | None) -> DataFrame:
    rows = [(trait, *(statistics[i] if statistics else (None, None, None)), n) for i, trait in enumerate(TRAITS)]
    return spark.createDataFrame(rows, "trait string, coefficient double, std_error double, t_statistic double, n_rows long")
