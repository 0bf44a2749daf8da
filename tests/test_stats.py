"""Two-sample tests against brute force and known values."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from ladle.functions.pvalues import (mann_whitney_exact_two_sided, normal_two_sided,
                                     regularized_incomplete_beta, student_t_two_sided)
from ladle.operators import stats
from ladle.operators.ratings import HIGH_GROUP, LOW_GROUP
from ladle.plans import jobs

SCHEMA = "recipe_id bigint, avg_rating double, rating_count bigint, ab_group string"


def groups(spark, high, low):
    data = [(i, v, 10, HIGH_GROUP) for i, v in enumerate(high)]
    data += [(1000 + i, v, 1, LOW_GROUP) for i, v in enumerate(low)]
    return spark.createDataFrame(data, SCHEMA)


def test_incomplete_beta_known_values():
    assert regularized_incomplete_beta(1.0, 1.0, 0.3) == pytest.approx(0.3)
    assert regularized_incomplete_beta(2.0, 3.0, 0.4) == pytest.approx(0.5248, abs=1e-4)
    assert student_t_two_sided(2.0, 10) == pytest.approx(0.0733880347707, rel=1e-9)
    assert normal_two_sided(1.959963984540054) == pytest.approx(0.05, rel=1e-9)


def test_exact_mann_whitney_small():
    # Every arrangement of sizes 2 and 2: U is 0..4 with counts 1,1,2,1,1.
    assert mann_whitney_exact_two_sided(0, 2, 2) == pytest.approx(2 * 1 / 6)
    assert mann_whitney_exact_two_sided(2, 2, 2) == 1.0


def test_t_and_rank_tests_match_brute_force(spark):
    rng = np.random.default_rng(7)
    high = np.round(rng.normal(4.0, 0.5, 40), 1).tolist()
    low = np.round(rng.normal(3.8, 0.7, 55), 1).tolist() + [None]
    g = groups(spark, high, low)
    lo = [v for v in low if v is not None]
    n1, n2 = len(high), len(lo)
    sp = ((n1 - 1) * np.var(high, ddof=1) + (n2 - 1) * np.var(lo, ddof=1)) / (n1 + n2 - 2)
    t = (np.mean(high) - np.mean(lo)) / math.sqrt(sp * (1 / n1 + 1 / n2))
    got_t = stats.t_test(g).collect()[0]
    assert got_t.t_statistic == pytest.approx(t, rel=1e-9)
    ranks = pd.Series(high + lo).rank(method="average").to_numpy()
    u1 = ranks[:n1].sum() - n1 * (n1 + 1) / 2
    got_u = stats.mann_whitney(g).collect()[0]
    assert got_u.u_statistic == pytest.approx(u1)
    swapped = groups(spark, lo, high)
    assert stats.mann_whitney(swapped).collect()[0].u_statistic == pytest.approx(n1 * n2 - u1)
    assert 0.0 <= got_u.mw_p_value <= 1.0


def test_small_samples_use_exact_distribution(spark):
    g = groups(spark, [1.0, 2.0, 3.0], [4.0, 5.0, 6.0, 7.0])
    got = stats.mann_whitney(g).collect()[0]
    assert got.u_statistic == 0.0
    assert got.mw_p_value == pytest.approx(2 / math.comb(7, 3))


def test_undefined_statistics_are_null(spark):
    g = groups(spark, [], [1.0, 2.0, 3.0])
    assert tuple(stats.t_test(g).collect()[0]) == (None, None)
    assert tuple(stats.mann_whitney(g).collect()[0]) == (None, None)
    const = spark.createDataFrame([(1, 2.0, 3), (2, 2.0, 4)], "recipe_id bigint, avg_rating double, rating_count bigint")
    assert stats.count_rating_correlation(const).collect()[0].correlation is None


def test_popularity_report_one_row(spark, small_dir):
    report = jobs.popularity_report(spark, small_dir).collect()
    assert len(report) == 1
    r = report[0]
    assert r.high_count_size + r.low_count_size == jobs.recipe_rating_stats(spark, small_dir).count()


def test_exact_rank_test_counts_all_orderings():
    from itertools import combinations

    from ladle.functions.pvalues import mann_whitney_exact_two_sided
    n1, n2 = 3, 9
    us = [sum(c) - n1 * (n1 - 1) // 2 for c in combinations(range(n1 + n2), n1)]
    for u in range(n1 * n2 + 1):
        far = max(u, n1 * n2 - u)
        assert mann_whitney_exact_two_sided(u, n1, n2) == min(1.0, 2 * sum(x >= far for x in us) / len(us))


def test_rank_test_at_its_mean_and_with_all_values_tied():
    from ladle.operators.stats import RankSums, mann_whitney_values
    assert mann_whitney_values(RankSums(10, 20, 105.0, 6.0)) == (50.0, 1.0)
    assert mann_whitney_values(RankSums(10, 20, 105.0, 20.0 ** 3 - 20)) == (50.0, None)


def test_report_is_exact_only_for_two_small_groups(spark):
    ranks = stats.RankSums(n1=2, n=12, rank_sum1=23.0, tie_term=0.0)
    exact, rough = stats.mann_whitney_values(ranks), stats.mann_whitney_values(ranks, both_small=True)
    assert exact[0] == rough[0] == 20 and exact[1] == pytest.approx(2 / 66) and rough[1] != pytest.approx(2 / 66)
    both = stats.RankSums(n1=2, n=10, rank_sum1=19.0, tie_term=0.0)
    assert stats.mann_whitney_values(both) == stats.mann_whitney_values(both, both_small=True)


def test_labelled_table_can_be_found(spark, small_dir):
    jobs.popularity_report(spark, small_dir)
    labelled = spark.read.parquet(jobs.popularity_table_path(spark, small_dir))
    assert {"recipe_id", "avg_rating", "ab_group", "rating_segment"} <= set(labelled.columns)
    assert labelled.count() == jobs.recipe_rating_stats(spark, small_dir).count()
