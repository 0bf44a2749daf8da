"""Influence scores against a direct solution of the linear system."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ladle.operators.influence import contributor_influence


def direct_solution(rows: list[tuple[int, int]], damping: float = 0.85) -> dict[int, tuple[int, float]]:
    people = sorted({p for row in rows for p in row})
    at = {p: i for i, p in enumerate(people)}
    links = np.zeros((len(people), len(people)))
    for source, target in rows:
        if source != target:
            links[at[target], at[source]] += 1
    given = links.sum(axis=0)
    shares = np.where(given > 0, links / np.maximum(given, 1), 1 / len(people))
    score = np.linalg.solve(np.eye(len(people)) - damping * shares, np.full(len(people), (1 - damping) / len(people)))
    return {p: (int(links[at[p]].sum()), score[at[p]]) for p in people}


def random_links(seed: int) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return [(int(rng.paretovariate(0.7)) % 200, rng.choice([7, rng.randrange(60), 300 + rng.randrange(9)])) for _ in range(800)]


@pytest.mark.parametrize("rows", [
    [(1, 2)], [(1, 1), (2, 2)], [(1, 2), (2, 1), (1, 2), (3, 3)], [(i, i + 1) for i in range(40)],
    [(i, (i + 1) % 30) for i in range(30)] + [(50, 0)], [(i, 5) for i in range(100)] + [(5, 6), (6, 5)], random_links(1), random_links(2)])
def test_equals_direct_solution(spark, rows):
    joined = spark.createDataFrame([(a, b, "text") for a, b in rows], "user_id long, contributor_id long, review string")
    got = {r["user_id"]: (r["reviews_received"], r["score"]) for r in contributor_influence(joined.repartition(3)).collect()}
    expected = direct_solution(rows)
    assert got.keys() == expected.keys()
    assert all(got[p][0] == expected[p][0] and got[p][1] == pytest.approx(expected[p][1], rel=1e-7) for p in got)
    assert sum(score for _, score in got.values()) == pytest.approx(1)


def test_no_reviews(spark):
    assert contributor_influence(spark.createDataFrame([], "user_id long, contributor_id long")).count() == 0
