"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from ladle.llm import similar

from .conftest import prose


def plain_set(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or {tuple(words)}


def plain_components(docs: dict[int, str | None]) -> dict[int, int]:
    sets = {i: plain_set(t) for i, t in docs.items()}
    root = {i: i for i in docs}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(docs)
    for x, i in enumerate(ids):
        for j in ids[x + 1:]:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in docs}


def near_copies() -> dict[int, str | None]:
    """Texts with edits around the threshold, chains of them, shared lines and short texts."""
    rng = random.Random(11)
    docs = {}
    for base in range(12):
        words = prose(base, rng.choice([6, 12, 60, 250])).split()
        for copy in range(rng.choice([1, 4, 14])):
            for _ in range(rng.randrange(0, 1 + len(words) // 25)):
                words[rng.randrange(len(words))] = f"edit{rng.randrange(10 ** 6)}"
            docs[len(docs) * 3] = "one very common line of words here\n" * (base % 3 == 0) + " ".join(words)
    docs |= {1: "one two", 2: "ONE two", 4: "two one", 5: None, 7: "", 8: " ", 10: "ÉTÉ a", 11: "été a"}
    return docs


@pytest.mark.parametrize("block_sets", [similar.BLOCK_SETS, 4])
def test_groups_match_all_pairs(spark, block_sets):
    docs = near_copies()
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs.items()], "doc_id long, text string, root string")
    got = similar.group_similar(frame.repartition(3), block_sets).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == plain_components(docs)
    assert {r["doc_id"]: r["n_shingles"] for r in got} == {i: len(plain_set(t)) for i, t in docs.items()}


def test_tree_matches_all_pairs():
    rng = np.random.default_rng(2)
    for _ in range(60):
        base = rng.permutation(400)[: rng.integers(1, 60)]
        sets = [np.unique(np.where(rng.random(len(base)) < 0.12, rng.integers(400, 900, len(base)), base)).astype(np.uint64)
                for _ in range(rng.integers(2, 25))]
        sets.append(sets[0])
        group = similar.link_sets(sets)
        expect = np.arange(len(sets))
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                both = len(np.intersect1d(a, b))
                if 100 * both >= 75 * (len(a) + len(b) - both):
                    expect[expect == expect[j]] = expect[i]
        assert len(set(zip(group, expect))) == len(set(group)) == len(set(expect))


def test_odd_rows(spark, odd_docs):
    got = similar.group_similar(odd_docs).collect()
    assert len(got) == odd_docs.count()
    by_id = {r["doc_id"]: r["component_id"] for r in got}
    assert by_id[12 - 1] == 10 and by_id[None] is None and by_id[0] == 0
    kept = similar.drop_similar(odd_docs)
    assert kept.columns == odd_docs.columns
    # One copy of the repeated text and one of the row that stands twice.
    assert odd_docs.count() - kept.count() == 2
    assert similar.group_similar(odd_docs.limit(0)).count() == 0


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark):
    first, second, third, fourth = (prose(i, 50) for i in range(4))
    rows = [(1, first), (1, first), (1, first), (2, second), (3, second), (3, third), (4, third + " end"), (0, fourth),
            (None, fourth), (None, prose(5, 50)), (None, prose(5, 50)), (6, None), (6, None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, lang string").repartition(3)
    kept = [(r["doc_id"], r["text"]) for r in similar.drop_similar(docs).collect()]
    assert sorted(kept, key=str) == sorted(
        [(1, first), (2, second), (3, third), (0, fourth), (None, prose(5, 50)), (6, None), (6, None)], key=str)


def test_sets_whose_names_share_a_half_keep_their_links(spark):
    """Among many made-up texts some pairs agree in half the bits of their set's name; each still finds its near copy."""
    rng = np.random.default_rng(12)
    texts = [" ".join(f"w{n}" for n in row) for row in rng.integers(0, 5000, (220_000, 24)).tolist()]
    hashes, sizes = similar.shingle_sets(pa.array(texts))
    half = similar._set_ids(hashes, sizes).astype(np.uint32)
    order = np.argsort(half)
    pairs = order[np.flatnonzero(half[order][1:] == half[order][:-1])[:, None] + [0, 1]]
    assert len(pairs)
    docs = [(i, texts[t]) for i, t in enumerate(pairs.ravel().tolist())]
    docs += [(1000 + i, t + " and more") for i, t in docs]
    got = {r["doc_id"]: r["component_id"] for r in similar.group_similar(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)).collect()}
    assert got == {i: i % 1000 for i, _ in docs}


def test_rows_between_tasks_do_not_grow_with_the_sets(spark):
    """Made-up texts that all begin alike share shingles in every task, and still travel in few rows."""
    docs = spark.createDataFrame([(i, f"{prose(1, 60)} {prose(i, 60)}") for i in range(2000)], "doc_id long, text string").repartition(3)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert 0 < similar._met_early(docs).count() <= parts ** 2 < 2000
    shared = similar._shared_early(docs)
    assert shared.count() == shared.select("owner").distinct().count() == 2000
