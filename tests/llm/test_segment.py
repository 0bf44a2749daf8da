"""Sampled segmentations restore the text, repeat exactly and follow the pieces' weights."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import sentencepiece
from pyspark.sql import functions as F

from ladle.llm import segment
from ladle.llm.bpe import ragged

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_round_trip_and_repeatability(spark, odd_docs, odd_texts):
    texts = dict(enumerate(odd_texts)) | {50: "▁ a ▁▁b", 51: "日本語 text", 52: "x" * 33 + "é" * 40}
    docs = odd_docs.select("doc_id", "text").unionByName(
        spark.createDataFrame([(i, texts[i]) for i in (50, 51, 52)], "doc_id long, text string"))
    one = segment.decode(segment.encode(docs.repartition(2), MODEL), MODEL).collect()
    two = {r["doc_id"]: r["ids"] for r in segment.encode(docs.repartition(5), MODEL).collect()}
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    assert len(one) == docs.count()
    for row in one:
        assert row["ids"] == two[row["doc_id"]]
        if row["doc_id"] is not None:
            assert row["text"] == texts[row["doc_id"]]
            if row["ids"] and "▁" not in row["text"]:
                assert model.decode(np.frombuffer(bytes(row["ids"]), "<i4").tolist()) == row["text"]


def test_samples_follow_the_weights(spark):
    docs = spark.range(6000).selectExpr("id doc_id", "'then' text")
    got = Counter(bytes(r["ids"]) for r in segment.encode(docs, MODEL).collect())
    pieces = segment.load(MODEL)
    weight = {int(i): w for i, w in zip(pieces.ids, pieces.weights)} | {int(i): pieces.byte_weight for i in pieces.byte_ids}
    assert len(got) > 5
    # Two segmentations are drawn in the ratio of their pieces' weights.
    (a, n), (b, m) = got.most_common(2)
    product = [np.prod([weight[i] for i in np.frombuffer(x, "<i4").tolist()]) for x in (a, b)]
    assert abs(n / (n + m) - product[0] / sum(product)) < 0.05


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert segment.decode(segment.encode(docs, MODEL), MODEL).count() == 0


def every_segmentation(model, data: bytes) -> dict[tuple, float]:
    """All ways to spell ``data`` with the model's pieces, and the product of their weights."""
    pieces = segment.load(MODEL)
    weight = dict(zip(pieces.ids.tolist(), pieces.weights.tolist()))
    ordinary = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    assert sorted(weight) == ordinary
    spelled = {i: model.id_to_piece(i).replace("▁", " ").encode() for i in ordinary}
    found = [{(): 1.0}] + [{} for _ in data]
    for end in range(1, len(data) + 1):
        edges = [(i, s, weight[i]) for i, s in spelled.items() if data[:end].endswith(s)]
        edges.append((int(pieces.byte_ids[data[end - 1]]), data[end - 1:end], pieces.byte_weight))
        for i, s, w in edges:
            found[end] |= {(*ids, i): w * v for ids, v in found[end - len(s)].items()}
    return found[-1]


def test_samples_follow_every_segmentation(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for text in ("   né", "日本x"):
        weights = every_segmentation(model, f" {text}".encode())
        docs = spark.range(8000).select("id", F.lit(text).alias("text")).withColumnRenamed("id", "doc_id")
        got = Counter(tuple(np.frombuffer(bytes(r["ids"]), "<i4").tolist()) for r in segment.encode(docs, MODEL).collect())
        assert set(got) <= set(weights)
        total = sum(weights.values())
        for ids, w in weights.items():
            p = w / total
            assert abs(got[ids] / 8000 - p) < 5 * (p * (1 - p) / 8000) ** 0.5 + 1e-3


def test_long_runs_keep_characters_whole(spark):
    text = "日本" * 400 + " " * 300 + "ы" * 301
    docs = spark.createDataFrame([(i, text[i:]) for i in range(3)], "doc_id long, text string")
    pieces = segment.load(MODEL)
    known = {int(i) for i in pieces.ids}
    for row in segment.encode(docs, MODEL).collect():
        ids = np.frombuffer(bytes(row["ids"]), "<i4").tolist()
        assert sum(i not in known for i in ids) < len(ids) / 50  # bytes are drawn now and then, not forced by a cut


def test_smallest_draws_stay_at_their_position(monkeypatch):
    # So many different words that a running sum over all of them would be off by more than these draws.
    data = np.frombuffer("".join(f" {i * 7919:x}{'aeiou'[i % 5]}n" for i in range(150_000)).encode(), np.uint8)
    monkeypatch.setattr(segment, "mix", lambda values: np.full_like(values, 1 << 20))
    pieces = segment.load(MODEL)
    ids, _ = segment._sample(pieces, data, np.array([0, len(data)]), np.zeros(1, np.uint64))
    assert pieces.bytes[ragged(pieces.starts[ids], pieces.lengths[ids])].tobytes() == data.tobytes()
