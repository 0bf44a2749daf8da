"""Connected components against a walk through each made-up graph."""

from __future__ import annotations

import random

import pytest

from ladle.llm.graph import components


def walked(edges: list[tuple[int, int]]) -> dict[int, int]:
    around: dict[int, set[int]] = {}
    for a, b in edges:
        around.setdefault(a, set()).add(b)
        around.setdefault(b, set()).add(a)
    found: dict[int, int] = {}
    for start in sorted(around):
        todo = [start] if start not in found else []
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += around[node]
    return {node: root for node, root in found.items() if node != root}


@pytest.mark.parametrize("task_links", [1 << 18, 60, 5])
def test_components_match_a_walk(spark, task_links):
    rng = random.Random(4)
    chain = list(range(-40, 0))
    rng.shuffle(chain)
    edges = list(zip(chain, chain[1:])) + [(7, 7), (2**62, -2**62), (-2**62, 2**62)]
    edges += [(500, 501 + i) for i in range(80)]  # a node with many neighbours
    edges += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(90)]
    frame = spark.createDataFrame(edges, "a long, b long").repartition(4)
    got = components(frame, task_links).collect()
    assert {r["node"]: r["root"] for r in got} == walked(edges)
    assert len(got) == len({r["node"] for r in got})


def test_graph_without_links(spark):
    assert components(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
