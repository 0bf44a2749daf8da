"""Merkle roots and proofs against a plain recursion over lists."""

from __future__ import annotations

import zlib
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from ladle.llm import jobs, manifest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str], fan_out: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over some leaves, and each leaf's siblings before and after it by level."""
    paths: list[list[tuple[str, str]]] = [[] for _ in leaves]
    level, owner = leaves, list(range(len(leaves)))
    while len(level) > 1:
        for i, at in enumerate(owner):
            start = at - at % fan_out
            paths[i].append(("".join(level[start:at]), "".join(level[at + 1:start + fan_out])))
        level = [digest(*level[i:i + fan_out]) for i in range(0, len(level), fan_out)]
        owner = [at // fan_out for at in owner]
    return level[0], paths


def plain_proofs(rows: list[tuple], fan_out: int) -> dict:
    """(group, order, digest) rows -> {(group, order, digest): (path, subroot, root)}"""
    rows = sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2]))
    groups = [list(part) for _, part in groupby(rows, key=lambda r: r[0])]
    trees = [plain_tree([r[2] for r in part], fan_out) for part in groups]
    root, above = plain_tree([subroot for subroot, _ in trees], fan_out)
    return {row: (path + up, subroot, root)
            for part, (subroot, paths), up in zip(groups, trees, above) for row, path in zip(part, paths)}


@pytest.mark.parametrize("fan_out,block_rows", [(2, 4), (2, 1024), (3, 9)])
def test_paths_match_plain_recursion(spark, fan_out, block_rows):
    sizes = {None: 3, "": 1, "de": 37, "en": 70, "é": 2, "fr": 16}
    rows = [(lang, i * 3 % 71, digest(str(lang), str(i))) for lang, n in sizes.items() for i in range(n)]
    rows += [("de", None, digest("null"))]
    leaves = spark.createDataFrame(rows, "lang string, doc_id long, digest string").repartition(5)
    proven = manifest.prove(leaves, "lang", "doc_id", fan_out, block_rows).withColumn("folded", manifest.fold(F.col("digest"), F.col("path")))
    got = {(r["lang"], r["doc_id"], r["digest"]): r for r in proven.collect()}
    expected = plain_proofs(rows, fan_out)
    assert got.keys() == expected.keys()
    for key, (path, subroot, root) in expected.items():
        assert ([tuple(s) for s in got[key]["path"]], got[key]["subroot"], got[key]["root"]) == (path, subroot, root)
        assert got[key]["folded"] == root


def test_altered_documents_fail(spark, odd_docs, scratch):
    docs = odd_docs.select("doc_id", F.lit("web").alias("source"), F.when(F.col("doc_id") > 3, "en").alias("lang"),
                           F.when(F.col("doc_id") != 5, F.length("text")).cast("long").alias("n_chars"), "text", "spans")
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = jobs.list_manifest(spark, scratch).collect()
    assert len(rows) == docs.count() and len({r["root"] for r in rows}) == 1
    chars = {r["doc_id"]: r["n_chars"] for r in docs.collect()}
    for r in rows:
        altered = r["doc_id"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 7 == 0 and chars[r["doc_id"]] is not None
        assert r["verified"] == (not altered)
    text = "one"
    whole = [f"{len(v)}:{v}" for v in ("4", "web", "en", "3", text)]
    assert {r["leaf"] for r in rows if r["doc_id"] == 4} == {digest(*whole)}


def test_single_row_and_no_rows(spark):
    leaves = spark.createDataFrame([("en", 1, "ab")], "lang string, doc_id long, digest string")
    row = manifest.prove(leaves, "lang", "doc_id").first()
    assert (row["path"], row["subroot"], row["root"]) == ([], "ab", "ab")
    assert manifest.prove(leaves.limit(0), "lang", "doc_id").count() == 0
