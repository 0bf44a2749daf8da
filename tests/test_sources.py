"""CSV and zipped CSV readers, the stored tables and the batch job."""

from __future__ import annotations

import os
import zipfile

import pytest

from ladle.plans.etl import raw_to_parquet_etl
from ladle.sources import store

# Invented export rows: reordered and extra columns, quoted commas, quotes and
# line breaks, a quoted empty review and a bare empty one.
INTERACTIONS_CSV = (
    'review,extra,rating,date,recipe_id,user_id\n'
    '"good, really ""good""\nsecond line",x,5,2020-01-02,10,1\n'
    '"",y,4,2020-01-03,10,2\n'
    ',z,,2020-01-04,11,3\n'
)
RECIPES_CSV = (
    'id,name,minutes,n_steps,submitted,ingredients\n'
    '10,"pie, apple",30,3,2019-05-01,"[\'salt\', ""baker\'s chocolate""]"\n'
    '11,soup,0,2,2019-05-02,[]\n'
)


def write(path, content):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(content)
    return path


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_batch_job_end_to_end(spark, scratch, small_dir):
    folder = local(f"{scratch}/etl")
    inter = write(f"{folder}/interactions.csv", INTERACTIONS_CSV)
    rec = write(f"{folder}/recipes.csv", RECIPES_CSV)
    lexicon = spark.read.parquet(f"{small_dir}/lexicon.parquet")
    stops = spark.read.parquet(f"{small_dir}/stop_words.parquet")
    counts = {r.table_name: r.n_rows for r in
              raw_to_parquet_etl(spark, inter, rec, lexicon, stops, f"{folder}/out").collect()}
    assert counts == {"initial_interactions": 3, "initial_recipes": 2, "processed_interactions": 2,
                      "processed_recipes": 1, "total_nt": 3, "total": 2, "short": 2,
                      "proportion_m": 1, "proportion_s": 1, "user": 2}
    loaded = {r.table_name: r.n_rows for r in store.load_processed_tables(spark, f"{folder}/out").collect()}
    assert loaded["text_ingredients"] == 1 and loaded["total"] == 2
    assert not [p for p in os.listdir(f"{folder}/out") if p.startswith("_staging")]


def test_batch_job_fails_before_storing(spark, scratch, small_dir):
    folder = local(f"{scratch}/etl-bad")
    inter = write(f"{folder}/interactions.csv", "user_id,recipe_id,date,rating,review\n1,10,notadate,5,x\n")
    rec = write(f"{folder}/recipes.csv", RECIPES_CSV)
    lexicon = spark.read.parquet(f"{small_dir}/lexicon.parquet")
    stops = spark.read.parquet(f"{small_dir}/stop_words.parquet")
    with pytest.raises(Exception):
        raw_to_parquet_etl(spark, inter, rec, lexicon, stops, f"{folder}/out")
    stored = os.listdir(f"{folder}/out") if os.path.exists(f"{folder}/out") else []
    assert [p for p in stored if not p.startswith("_")] == []


def test_missing_core_table_raises(spark, scratch):
    with pytest.raises(FileNotFoundError):
        store.load_processed_tables(spark, f"{scratch}/nothing")


def test_preview_follows_file_then_row_order(spark, scratch):
    from ladle.operators.rankings import preview_table
    folder = f"{scratch}/parts"
    spark.createDataFrame([(i,) for i in range(5)], "v int").coalesce(1).write.parquet(f"{folder}/b")
    spark.createDataFrame([(i,) for i in range(100, 103)], "v int").coalesce(1).write.parquet(f"{folder}/a")
    got = [r.v for r in preview_table(spark, f"{folder}/*/*.parquet", n=5).collect()]
    assert got == [100, 101, 102, 0, 1]
