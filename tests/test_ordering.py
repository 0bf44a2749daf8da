"""Distributed ordering helpers against brute force."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ladle.functions.ordering import exact_quantiles, next_in_order, ordered_prefix_sum


def test_prefix_sum_matches_cumsum(spark):
    rng = np.random.default_rng(3)
    keys = rng.permutation(500)
    weights = rng.integers(0, 9, 500)
    df = spark.createDataFrame([(int(k), int(w), int(k) % 3) for k, w in zip(keys, weights)],
                               "k long, w long, g long")
    got = {r.k: r.before for r in ordered_prefix_sum(df, [F.col("k").asc()], "w", "before",
                                                        num_partitions=7).collect()}
    order = np.argsort(keys)
    running = np.concatenate([[0], np.cumsum(weights[order])[:-1]])
    assert got == {int(keys[i]): int(running[j]) for j, i in enumerate(order)}
    grouped = ordered_prefix_sum(df, [F.col("k").asc()], "w", "before", group_cols=["g"])
    for g in range(3):
        part = sorted((r.k, r.w, r.before) for r in grouped.where(F.col("g") == g).collect())
        acc = 0
        for _, w, before in part:
            assert before == acc
            acc += w


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(-5, 5), min_size=1, max_size=40))
def test_exact_quantiles_match_numpy(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = exact_quantiles(df, "x", {"a": 0.25, "b": 0.5, "c": 0.9}).collect()[0]
    expected = np.percentile(values, [25, 50, 90])
    assert got.n == len(values)
    assert np.allclose([got.a, got.b, got.c], expected)


def test_next_in_order_crosses_blocks(spark):
    positions = [0, 1, 2, 5, 9, 10, 11, 30, 31]
    df = spark.createDataFrame([("c", p, f"t{p}") for p in positions] + [("d", 4, "u")],
                               "corpus string, pos long, token string")
    got = {(r.corpus, r.pos): r.next_token for r in
           next_in_order(df, ["corpus"], "pos", ["token"], block_size=4).collect()}
    expected = {("c", p): (f"t{n}" if n is not None else None)
                for p, n in zip(positions, positions[1:] + [None])}
    expected[("d", 4)] = None
    assert got == expected
