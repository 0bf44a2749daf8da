"""Search results against the products of all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ladle.llm import nearest


def test_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_ROWS", 150)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 7)
    rng = np.random.default_rng(3)
    points = np.round(rng.normal(size=(900, 6)), 1)  # rounding makes many ties
    points[500:520] = points[0]
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    rows += [(2000, None, "x"), (2010, [float("nan")] * 6, "x"), (2020, [1.0, None], "x"), (None, [1.0], "x"), rows[30]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string").repartition(4)
    got = nearest.top_products(vectors, F.col("vec_id") % 10 == 0).toPandas()
    whole = np.floor(points * 1024).astype(np.int64)
    assert len(got) == 900
    for query, found in got.groupby("query_id"):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(900), -scores)) if i != query][:10]
        found = found.sort_values("rank")
        assert found["vec_id"].tolist() == order and found["score"].tolist() == scores[order].tolist()


def test_few_rows_and_none(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (1, [0.5, 3.0]), (2, [])], "vec_id long, embedding array<float>")
    got = [tuple(r) for r in nearest.top_products(vectors, F.col("vec_id") == 0).collect()]
    assert sorted(got) == [(0, 1, 1, 1024 * 512), (0, 2, 2, 0)]
    assert nearest.top_products(vectors.limit(0), F.col("vec_id") == 0).count() == 0


def test_large_components_keep_their_order(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (1, [100000.0, 0.0]), (2, [200000.0, 1.0]), (3, [-200000.0, 5.0])],
                                    "vec_id long, embedding array<double>")
    got = [tuple(r) for r in nearest.top_products(vectors, F.col("vec_id") == 0).orderBy("rank").collect()]
    assert got == [(0, 1, 2, 1024 * 1024 * 200000), (0, 2, 1, 1024 * 1024 * 100000), (0, 3, 3, -1024 * 1024 * 200000)]
