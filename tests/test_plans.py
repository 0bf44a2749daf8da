"""Plan shape: pushdown reaches the scan, no row-at-a-time Python, no global windows on big inputs."""

from __future__ import annotations

from ladle.plans import jobs


def plan_of(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_years_pushes_down(spark, small_dir):
    plan = plan_of(jobs.filter_years(spark, small_dir))
    assert "GreaterThanOrEqual(date,2004-01-01T00:00)" in plan and "LessThan(date,2011-01-01T00:00)" in plan


def test_join_prunes_columns(spark, small_dir):
    plan = plan_of(jobs.five_star_share_by_minutes(spark, small_dir))
    assert "ReadSchema: struct<id:bigint,minutes:bigint,n_steps:bigint>" in plan


def test_no_python_udfs_in_relational_jobs(spark, small_dir):
    for name in ["user_features", "recipe_rating_stats", "clean_tokens", "ratings_by_minutes",
                 "trend_report", "recipe_rankings_report"]:
        plan = plan_of(getattr(jobs, name)(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_full_corpus_has_no_single_partition_window(spark, small_dir):
    from ladle.operators import text
    from ladle.plans.context import Tables
    t = Tables(spark, small_dir)
    vocab = text.Vocabulary(t.lexicon, t.stop_words)
    corpus = text.review_corpus(t.interactions, vocab)
    lines = plan_of(corpus).split("\n")
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    # The only single-partition step is over the per-range totals (one row per range).
    assert all("HashAggregate(keys=[_range" in lines[i + 1] for i in singles)


def test_no_cross_joins_or_row_udfs_in_any_job(spark, small_dir):
    import inspect
    names = [n for n, f in inspect.getmembers(jobs, inspect.isfunction)
             if f.__module__ == jobs.__name__ and not n.startswith("_")
             and list(inspect.signature(f).parameters)[:2] == ["spark", "root"]]
    assert len(names) > 60
    for name in names:
        plan = plan_of(getattr(jobs, name)(spark, small_dir))
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
            assert node not in plan, (name, node)
