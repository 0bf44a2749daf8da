"""The pipeline's result holds complete training sequences."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline

from .conftest import prose


def test_sequences_can_be_read_from_the_result(spark):
    texts = {i: prose(i, 30 + 400 * i) for i in range(8)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    sequences = defaultdict(list)
    for row in corpus_pipeline.pack_sequences(spark, docs, "").orderBy("sequence_id", "offset").collect():
        assert len(sequences[row["sequence_id"]]) == row["offset"]
        sequences[row["sequence_id"]] += np.frombuffer(row["ids"], "<u4").tolist()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = [t for text in texts.values() for t in [*tokenizer.encode(text, add_special_tokens=False).ids, 2]]
    assert max(map(len, sequences.values())) <= 1024
    assert sorted(t for ids in sequences.values() for t in ids) == sorted(expected)


def test_whole_run(spark, tmp_path):
    """Made-up documents with one reason each to go, to shrink or to be masked; what is left can be read back."""
    passage = " ".join(f"p{i}" for i in range(60))
    clean = {i: prose(i, 200) for i in range(10, 16)}
    texts = clean | {1: None, 2: "", 3: "too short", 4: "again and again " * 30, 20: clean[10], 21: clean[11] + " end",
                     30: f"{prose(30, 200)} {passage}", 31: f"{passage} {prose(31, 200)}", 40: prose(40, 200) + " write to jane@example.org"}
    docs = spark.createDataFrame([(i, t, "en", len(t or ""), 7.0, 5) for i, t in texts.items()],
                                 "doc_id long, text string, lang string, n_chars long, score double, n_words int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, t, 1, 0) for i, t in clean.items()], "doc_id long, text string, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")

    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.schema.names == docs.schema.names
        assert kept.where((F.col("score") != 7.0) | (F.col("n_words") != 5)).isEmpty()

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = defaultdict(list)
    for row in corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "piece").collect():
        pieces[row["doc_id"]] += np.frombuffer(row["ids"], "<u4").tolist()
    got = {i: tokenizer.decode(ids[:-1]) for i, ids in pieces.items()}
    assert set(got) == {*clean, 30, 31, 40}
    assert {i: got[i] for i in clean} == clean
    assert all("p5" not in got[i] and got[i].split() == prose(i, 200).split() for i in (30, 31))
    assert got[40] == prose(40, 200) + " write to [email]"
