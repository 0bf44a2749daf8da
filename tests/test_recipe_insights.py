"""Rating drivers, anomalies, version history, search and sentiment on small made-up tables."""

from __future__ import annotations

import datetime
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ladle.operators import search
from ladle.operators.anomalies import rating_anomalies
from ladle.operators.drivers import TRAITS, rating_drivers
from ladle.operators.sentiment import review_sentiment
from ladle.operators.versions import version_history


def recipes_with_traits(n: int, seed: int = 1) -> list[tuple]:
    rng = random.Random(seed)
    return [(i, rng.randrange(1, 500), rng.randrange(1, 30), rng.randrange(1, 20), [round(rng.random() * 10 ** rng.randrange(1, 4), 1) for _ in range(7)])
            for i in range(n)]


def drivers_of(spark, recipes: list[tuple], ratings: list[tuple]) -> dict:
    table = spark.createDataFrame([(*r[:4], str(r[4]) if isinstance(r[4], list) else r[4]) for r in recipes],
                                  "recipe_id long, minutes long, n_steps long, n_ingredients long, nutrition string")
    reviews = spark.createDataFrame(ratings, "recipe_id long, rating long")
    return {r["trait"]: r for r in rating_drivers(reviews, table).collect()}


def test_drivers_equal_least_squares(spark):
    rng = random.Random(2)
    recipes = recipes_with_traits(80)
    recipes += recipes[:3] + [(90, 10, 3, 4, "[1, 2, 3]"), (91, 10, 3, 4, "[1, 2, 3, 4, 5, 6, nan]"), (92, 10, 3, 4, "")]
    ratings = [(rng.randrange(95), rng.choice([0, 1, 3, 4, 5, 5, None])) for _ in range(900)]
    rows = [([np.log(r[1]), r[2], r[3], *r[4]], y) for i, y in ratings if y is not None for r in recipes if r[0] == i and isinstance(r[4], list)]
    x, y = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    design = np.column_stack([np.ones(len(x)), (x - x.mean(0)) / x.std(0)])
    beta, rest = np.linalg.lstsq(design, y, rcond=None)[:2]
    error = np.sqrt(rest[0] / (len(y) - 11) * np.diag(np.linalg.inv(design.T @ design)))
    got = drivers_of(spark, recipes, ratings)
    assert list(got) == TRAITS and {r["n_rows"] for r in got.values()} == {len(y)}
    assert [r["coefficient"] for r in got.values()] == pytest.approx(beta[1:].tolist(), rel=1e-8)
    assert [r["std_error"] for r in got.values()] == pytest.approx(error[1:].tolist(), rel=1e-8)
    assert [r["t_statistic"] for r in got.values()] == pytest.approx((beta / error)[1:].tolist(), rel=1e-8)


def test_drivers_undefined(spark):
    ratings = [(i % 40, i % 6) for i in range(200)]
    dependent = [(*r[:4], [*r[4][:6], r[4][0] + 2 * r[4][1]]) for r in recipes_with_traits(40)]
    constant = [(r[0], 5, *r[2:]) for r in recipes_with_traits(40)]
    for recipes, reviews, n in [(dependent, ratings, 200), (constant, ratings, 200), (recipes_with_traits(40), ratings[:11], 11), ([], ratings, 0)]:
        got = drivers_of(spark, recipes, reviews)
        assert all((r["coefficient"], r["std_error"], r["t_statistic"], r["n_rows"]) == (None, None, None, n) for r in got.values())


def test_anomalies_leave_own_ratings_out(spark):
    rng = random.Random(3)
    ratings = [(rng.randrange(30), rng.randrange(12), rng.choice([0, 4, 5, 5])) for _ in range(300)]
    ratings += [(99, r, 0) for r in range(12) for _ in range(3)] + [(98, 500, 5), (98, 500, 1), (97, None, 5), (97, 3, None)]
    deviations: dict[int, list[float]] = {}
    for user, recipe, rating in ratings:
        others = [r for u, i, r in ratings if i == recipe and u != user and r is not None] if recipe is not None and rating is not None else []
        if others:
            deviations.setdefault(user, []).append(rating - np.mean(others))
    everything = np.concatenate(list(deviations.values()))
    got = {r["user_id"]: r for r in rating_anomalies(spark.createDataFrame(ratings, "user_id long, recipe_id long, rating long")).collect()}
    assert got.keys() == deviations.keys()
    for user, own in deviations.items():
        z = (np.mean(own) - everything.mean()) * len(own) ** 0.5 / everything.std()
        assert got[user]["nb_ratings"] == len(own) and got[user]["mean_deviation"] == pytest.approx(np.mean(own))
        assert got[user]["z"] == pytest.approx(z) and got[user]["unusual"] == (len(own) >= 5 and abs(z) >= 3)
    assert got[99]["unusual"]


def test_anomalies_without_spread(spark):
    rows = rating_anomalies(spark.createDataFrame([(u, 1, 3) for u in range(9)], "user_id long, recipe_id long, rating long")).collect()
    assert len(rows) == 9 and all(r["z"] is None and not r["unusual"] for r in rows)


@pytest.mark.parametrize("ranges", ["1", "7"])
def test_versions_of_a_long_history(spark, ranges):
    rng = random.Random(4)
    stored = [(rng.choice([1, 1, 1, 2, 3, None]), rng.choice(["a", "b", None]), rng.choice([1, 1, None]), i) for i in range(300)]
    expected, last, number = [], {}, {}
    for key, name, size, place in stored:
        if key not in last or last[key] != (name, size):
            changed = [c for c, old, new in zip(("name", "size"), last.get(key, (0, 0)), (name, size)) if old != new] if key in last else []
            number[key] = number.get(key, 0) + 1
            expected.append((key, number[key], ",".join(changed), name, size))
        last[key] = (name, size)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    try:
        rows = spark.createDataFrame(stored, "id long, name string, size long, place long").repartition(5)
        got = version_history(rows, "id", ["place"], ["name", "size"]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(((r["id"], r["version"], r["changed"], r["name"], r["size"]) for r in got), key=repr) == sorted(expected, key=repr)
    assert {(r["id"], r["version"]) for r in got if r["is_current"]} == set(number.items())


def test_search_equals_scan(spark, scratch):
    rows = [(1, "Soup", 30, "['Butter', 'garlic ', 'salt']"), (1, "Soup", 30, "['Butter', 'garlic ', 'salt']"), (2, "Stew", 90, "['butter', 'garlic']"),
            (3, "Cake", 20, "['butter', 'garlic cloves']"), (4, "Tea", 5, None), (5, None, 60, "[]"), (6, "Dip", 10, "['garlic', 'butter', 'garlic']")]
    recipes = spark.createDataFrame(rows, "recipe_id long, name string, minutes long, ingredients string")
    stats = spark.createDataFrame([(1, 4.5, 2), (2, 5.0, 1), (3, 3.0, 1), (6, None, 0), (None, 1.0, 1)], "recipe_id long, avg_rating double, rating_count long")
    search.build_index(recipes, stats, scratch)

    def found(**wanted) -> list[int]:
        return sorted(r["recipe_id"] for r in search.find_recipes(spark, scratch, **wanted).collect())

    assert found() == [1, 1, 2, 3, 4, 5, 6]
    assert found(ingredients=[" GARLIC", "butter"]) == [1, 1, 2, 6]
    assert found(ingredients=["garlic", "butter", "garlic"], max_minutes=60) == [1, 1, 6]
    assert found(ingredients=["garlic", "butter"], max_minutes=60, min_rating=4.0) == [1, 1]
    assert found(min_rating=3.0) == [1, 1, 2, 3]
    assert found(ingredients=["garlic", "truffle"]) == [] and found(ingredients=[""]) == [5]


def test_sentiment_follows_the_text(spark):
    rng = random.Random(5)
    good, bad, plain = ["great", "tasty", "perfect"], ["awful", "bland", "soggy"], ["soup", "cake", "oven", "minutes", "again"]
    rows = []
    for i in range(400):
        positive = i % 3 > 0
        words = rng.sample(plain, 3) + rng.sample(good if positive else bad, 1)
        rng.shuffle(words)
        rows.append((i, datetime.datetime(2005 if i % 2 else 2015, 1, 1), 5 if positive else 1, " ".join(words)))
    rows += [(900, datetime.datetime(2015, 1, 1), 1, "GREAT soup"), (901, datetime.datetime(2003, 1, 1), None, "great Soup"), (902, datetime.datetime(2015, 1, 1), 5, "5 !!"),
             (903, datetime.datetime(2003, 1, 1), 5, "")]
    reviews = spark.createDataFrame(rows, "user_id long, date timestamp_ntz, rating long, review string")
    got = {r["user_id"]: r for r in review_sentiment(reviews).collect()}
    assert len(got) == len(rows) and got[902]["sentiment"] is None and got[903]["sentiment"] is None
    assert got[900]["sentiment"] == got[901]["sentiment"]
    later = [r for i, r in got.items() if i < 400 and r["date"].year == 2015]
    assert min(r["sentiment"] for r in later if r["rating"] == 5) > max(r["sentiment"] for r in later if r["rating"] == 1)
    one_sided = review_sentiment(reviews.where("rating = 5"))
    assert one_sided.where(F.col("sentiment").isNotNull()).count() == 0 and one_sided.columns == [*reviews.columns, "sentiment"]
