"""The audit names every problem and stores the faulty rows as they were."""

from __future__ import annotations

from ladle.plans import audit
from ladle.sources.store import table_dir

RECIPES = [(1, 10, 2), (1, 10, 2), (2, 0, 3), (3, 20, None), (4, 30, 1)]
REVIEWS = [(7, 1, "fine"), (7, 1, "fine"), (7, 1, "fine"), (7, 2, None), (8, None, ""), (8, 99, "?"), (9, 4, ""), (9, 3, "x")]


def test_problems_and_stored_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(audit, "_BLOCK", 2)  # so that three equal rows span two blocks
    recipes = spark.createDataFrame(RECIPES, "id bigint, minutes bigint, n_steps bigint")
    reviews = spark.createDataFrame(REVIEWS, "user_id bigint, recipe_id bigint, review string")
    report = {(r.table_name, r.problem): r.n_rows for r in audit.check_raw_exports(reviews, recipes, scratch).collect()}
    assert report == {
        ("interactions", "missing_review"): 1, ("interactions", "unknown_recipe"): 2, ("interactions", "invalid_recipe"): 2,
        ("interactions", "repeated_row"): 2, ("recipes", "invalid_minutes"): 1, ("recipes", "invalid_steps"): 1,
        ("recipes", "repeated_id"): 2, ("recipes", "repeated_row"): 1}
    stored = spark.read.parquet(table_dir(scratch, "interactions"))
    assert stored.columns == [*reviews.columns, "problems"]
    assert sorted(tuple(r) for r in stored.where("user_id = 7").collect() if r.review) == [(7, 1, "fine", ["repeated_row"])] * 2
    assert stored.where("user_id = 7 and review is null").first().problems == ["missing_review", "invalid_recipe"]


def test_empty_tables(spark, scratch):
    recipes = spark.createDataFrame([], "id bigint, minutes bigint, n_steps bigint")
    reviews = spark.createDataFrame([], "user_id bigint, recipe_id bigint, review string")
    assert {(r.n_rows, r.share) for r in audit.check_raw_exports(reviews, recipes, scratch).collect()} == {(0, None)}
