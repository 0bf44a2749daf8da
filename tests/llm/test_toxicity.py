"""The chain recognises made-up insults in texts it has not seen."""

from __future__ import annotations

import random

from ladle.llm import toxicity

from .conftest import prose


def test_held_out_documents(spark):
    rows, labels = [], []
    for i in range(600):
        kind = i % 3  # plain, rude, rude and shouting
        text = prose(i, 40) + " grumblewort snarkle" * (kind > 0) + " yelloud!!" * (kind > 1)
        rows.append((i, text, "x"))
        labels.append((i, int(kind > 1), int(kind > 0)))
    docs = spark.createDataFrame(rows + [(700, None, "x"), (None, "a", "x")], "doc_id long, text string, toxic string")
    known = spark.createDataFrame(labels + [(None, 1, 1), (701, None, 1)], "doc_id long, shouting int, toxic int")
    names = ["shouting", "toxic"]
    models = toxicity.fit_chain(docs, known.where("doc_id % 2 = 0"), names)
    got = {r["doc_id"]: r for r in toxicity.score_chain(docs, models, names).collect()}
    assert len(got) == 602
    for i, shouting, toxic in labels:
        if i % 2:
            assert (got[i]["shouting"] > 0.5, got[i]["toxic"] > 0.5) == (bool(shouting), bool(toxic))
    assert got[700]["toxic"] < 0.9


def test_rare_words_are_not_learned_by_heart(spark):
    # Made-up insults, once in a text of words that hardly any other text has, with marks around them.
    rng = random.Random(4)
    rows = []
    for i in range(900):
        words = ["".join(rng.choices("abdeilmnorstu", k=6)) for _ in range(60)]
        if i % 6 == 0:
            words[rng.randrange(60)] = rng.choice(["grumblewort", "snarkle"]).title() + "".join(rng.choices(".,!?;:#*", k=3))
        rows.append((i, " ".join(words), int(i % 6 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    models = toxicity.fit_chain(docs, docs.where("doc_id % 4 < 2").select("doc_id", "toxic"), ["toxic"])
    got = toxicity.score_chain(docs, models, ["toxic"]).where("doc_id % 4 >= 2").collect()
    found = {r["doc_id"] for r in got if r["toxic"] >= models[-1].cut}
    assert found == {i for i, _, toxic in rows if toxic and i % 4 >= 2}
