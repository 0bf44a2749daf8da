"""Exact values on small hand-built tables, one case per threshold and quirk."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ladle.operators import distributions, prepare, rankings, ratings, trends, users
from tests.conftest import rows

INTERACTIONS = "user_id bigint, recipe_id bigint, date timestamp_ntz, rating bigint, review string"
RECIPES = ("recipe_id bigint, name string, minutes bigint, n_steps bigint, "
           "submitted timestamp_ntz, ingredients string")


def day(d: int) -> dt.datetime:
    return dt.datetime(2023, 1, d)


def test_reexported_recipe_counts_per_version(spark):
    """A recipe exported three times, once without steps, doubles its reviews; other reviews find no recipe."""
    recipes = spark.createDataFrame([(7, "stew", 95, 4, day(9), "[]"), (7, "stew", 105, 4, day(9), "[]"), (7, "stew", 95, 0, day(9), "[]"),
                                     (8, "toast", 4, 4, day(9), "[]")], RECIPES)
    log = spark.createDataFrame([(60, 7, day(12), 5, "so good"), (60, 7, day(12), 5, "so good"), (61, 7, day(14), 2, ""),
                                 (61, 7, day(15), 3, None), (60, 9, day(15), 5, "which one"), (62, None, day(16), 5, "lost")], INTERACTIONS)
    joined = prepare.join_clean(prepare.clean_interactions(log), prepare.clean_recipes(recipes))
    assert (prepare.join_raw(log, recipes).count(), joined.count()) == (12, 6)
    assert rows(ratings.five_star_share_by_minutes(prepare.short_reviews(joined)), 4) == [(95, 0.6667)]
    assert rows(ratings.five_star_share_by_steps(joined), 4) == [(4, 0.6667)]
    assert rows(users.user_features(joined)) == [(60, 4, 5.0, 0.0, 2.0, 100.0), (61, 2, 2.0, 0.0, 1.0, 100.0)]


def test_duration_thresholds(spark):
    minutes = [0, 1, 100, 101, 2880, 2881, 525599, 525600, None]
    rec = spark.createDataFrame([(i, "n", m, 1, day(1), "[]") for i, m in enumerate(minutes)],
                                RECIPES)
    got = {r.minutes: r.bucket for r in prepare.bucket_by_duration(prepare.clean_recipes(rec)).collect()}
    assert got == {1: "short", 100: "short", 101: "medium", 2880: "medium", 2881: "long",
                   525599: "long"}


def test_steps_threshold(spark):
    rec = spark.createDataFrame([(i, "n", 10, s, day(1), "[]") for i, s in enumerate([0, 1, 40, 41])],
                                RECIPES)
    inter = spark.createDataFrame([(1, i, day(1), 5, "x") for i in range(4)], INTERACTIONS)
    joined = prepare.join_clean(inter, prepare.clean_recipes(rec))
    assert sorted(ratings.five_star_share_by_steps(joined).collect()) == [(1, 1.0), (40, 1.0)]


def test_share_without_five_star(spark):
    rec = spark.createDataFrame([(1, "n", 10, 2, day(1), "[]"), (2, "m", 20, 2, day(1), "[]")], RECIPES)
    inter = spark.createDataFrame([(1, 1, day(1), 4, "x"), (2, 1, day(1), 0, "y"),
                                   (3, 1, day(1), None, "z"), (4, 2, day(1), 5, "w")], INTERACTIONS)
    joined = prepare.join_clean(inter, rec)
    assert rows(ratings.five_star_share_by_minutes(joined)) == [(10, 0.0), (20, 1.0)]


def test_rolling_mean_ignores_key_gaps(spark):
    shares = spark.createDataFrame([(1, 1.0), (5, 0.0), (6, 0.5), (40, 1.0)],
                                   "minutes bigint, proportion_m double")
    got = [tuple(r) for r in ratings.rolling_share_by_minutes(shares, width=2).orderBy("minutes").collect()]
    assert got == [(1, 1.0, None), (5, 0.0, 0.5), (6, 0.5, 0.25), (40, 1.0, 0.75)]
    with pytest.raises(ValueError):
        ratings.rolling_share_by_minutes(shares, width=11)


def test_recipe_stats_and_median_split(spark):
    """Recipe k has k reviews, all by user k or k + 1, rated 0 to 5 in turn."""
    log = spark.createDataFrame([(k + i % 2, k, day(1 + i), i % 6, "text") for k in range(1, 9) for i in range(k)], INTERACTIONS)
    stats = ratings.recipe_rating_stats(log)
    expected = []
    for k in range(1, 9):
        stars = [i % 6 for i in range(k)]
        expected.append((k, round(sum(stars) / k, 6), k, min(k, 2), round(statistics.stdev(stars), 6) if k > 1 else None))
    assert rows(stats, 6) == expected
    assert ratings.median_rating_count(stats) == 4.5
    high = {r.recipe_id for r in ratings.split_by_median(stats).collect() if r.ab_group == ratings.HIGH_GROUP}
    assert high == {5, 6, 7, 8}


def test_null_user_counts_once_more(spark):
    inter = spark.createDataFrame([(None, 1, day(1), 5, "a"), (None, 1, day(1), 4, "b"),
                                   (7, 1, day(1), None, "c")], INTERACTIONS)
    assert rows(ratings.recipe_rating_stats(inter)) == [(1, 4.5, 2, 2, 0.707106781)]


def test_segments_and_tiers(spark):
    counts = [0, 4, 5, 10, 11, 25, 26, 50, 51, 100, 101]
    stats = spark.createDataFrame([(i, c) for i, c in enumerate(counts)], "recipe_id bigint, rating_count bigint")
    seg = {r.rating_count: r.rating_segment for r in ratings.segment_by_count(stats).collect()}
    assert seg == {0: "1-10", 4: "1-10", 5: "1-10", 10: "1-10", 11: "11-25", 25: "11-25",
                   26: "26-50", 50: "26-50", 51: "51-100", 100: "51-100", 101: "100+"}
    per_user = spark.createDataFrame([(i, n) for i, n in enumerate([1, 2, 5, 6, 20, 21, 1])],
                                     "user_id bigint, nb_reviews bigint")
    tiers = [tuple(r) for r in users.user_activity_tiers(per_user).collect()]
    assert tiers == [("Actif (6-20 reviews)", 2), ("Occasionnel (1 review)", 2),
                     ("Régulier (2-5 reviews)", 2), ("Super-actif (>20 reviews)", 1)]


def test_word_count_splits_on_single_spaces(spark):
    rec = spark.createDataFrame([(1, "n", 10, 2, day(1), "[]")], RECIPES)
    texts = ["", "a  b", "a\tb\nc", "one two three"]
    inter = spark.createDataFrame([(i, 1, day(1), 5, t) for i, t in enumerate(texts)], INTERACTIONS)
    got = {r.user_id: r.review_length for r in users.user_features(prepare.join_clean(inter, rec)).collect()}
    assert got == {0: 1.0, 1: 3.0, 2: 1.0, 3: 3.0}


def test_rankings_break_ties_on_name_nulls_last(spark):
    joined = spark.createDataFrame([("b", 1), ("a", 2), (None, 3), ("c", 4), ("c", 5)],
                                   "name string, rating bigint")
    got = [tuple(r) for r in rankings.most_reviewed_recipes(joined, n=3).collect()]
    assert got == [("c", 2), ("a", 1), ("b", 1)]
    low = [tuple(r) for r in rankings.lowest_rated_recipes(joined, n=10, min_reviews=1).collect()]
    assert low[0] == ("b", 1.0, 1) and low[-1] == ("c", 4.5, 2)


def test_best_and_worst_reviews_order(spark):
    inter = spark.createDataFrame([(2, 1, day(1), 5, "x"), (1, 1, day(1), 5, "y"),
                                   (1, 1, day(1), None, "z"), (3, 1, day(1), 0, None)], INTERACTIONS)
    best = [r.user_id for r in rankings.best_reviews(inter, n=3).collect()]
    worst = [r.user_id for r in rankings.worst_reviews(inter, n=4).collect()]
    assert best == [1, 2, 3] and worst == [3, 1, 2, 1]


def test_year_bounds_and_filter(spark):
    inter = spark.createDataFrame([(1, 1, dt.datetime(y, 6, 1), 3, "x") for y in (2003, 2004, 2010, 2011)],
                                  INTERACTIONS)
    assert [tuple(r) for r in trends.year_bounds(inter).collect()] == [(2003, 2011)]
    assert prepare.filter_years(inter, 2004, 2010).count() == 2
    empty = inter.where("false")
    assert [tuple(r) for r in trends.year_bounds(empty).collect()] == [(None, None)]


def test_histogram_keeps_empty_bins_and_widens_constant(spark):
    vals = spark.createDataFrame([(1,), (1,), (4,)], "v bigint")
    h = [tuple(r) for r in distributions.histogram(vals, "v", 3).orderBy("bin").collect()]
    assert h == [(0, 1.0, 2.0, 2), (1, 2.0, 3.0, 0), (2, 3.0, 4.0, 1)]
    const = spark.createDataFrame([(7,), (7,)], "v bigint")
    h = [tuple(r) for r in distributions.histogram(const, "v", 2).orderBy("bin").collect()]
    assert h == [(0, 6.5, 7.0, 0), (1, 7.0, 7.5, 2)]


def test_box_summary_matches_linear_quantiles(spark):
    import numpy as np
    values = [1.0, 2.0, 2.0, 3.0, 4.0, 5.0, 30.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = distributions.box_summary(df, "x").collect()[0]
    q1, med, q3 = np.percentile(values, [25, 50, 75])
    assert (got.n, got.q1, got.median, got.q3) == (7, q1, med, q3)
    assert got.whisker_lo == 1.0 and got.whisker_hi == 5.0 and got.n_outliers == 1
    empty = distributions.box_summary(df.where("false"), "x").collect()[0]
    assert empty.n == 0 and empty.q1 is None and empty.n_outliers == 0


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-5, 600000)), min_size=1, max_size=30))
def test_buckets_partition_valid_recipes(spark, minutes):
    rec = spark.createDataFrame([(i, "n", m, 1, day(1), "[]") for i, m in enumerate(minutes)], RECIPES)
    valid = prepare.clean_recipes(rec)
    labelled = prepare.bucket_by_duration(valid)
    counts = {r.bucket: r["count"] for r in labelled.groupBy("bucket").count().collect()}
    assert set(counts) <= {"short", "medium", "long"}
    assert sum(counts.values()) == valid.count() == sum(1 for m in minutes if m is not None and 0 < m < 525600)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(0, 50), min_size=1, max_size=40), st.integers(1, 12))
def test_histogram_counts_add_up(spark, values, bins):
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    h = distributions.histogram(df, "v", bins).collect()
    assert len(h) == bins and sum(r["count"] for r in h) == len(values)
