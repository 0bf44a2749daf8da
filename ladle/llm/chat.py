"""Render conversations for training, with a loss mask over assistant texts.

A conversation becomes one text in which control strings mark the turns.
It is encoded once, with every token's offsets, and a binary search of the
offsets in the turns' sorted spans tells which tokens are trained on. Control
strings inside roles and texts get a backslash after their first character,
which reading takes out again, so nobody can forge a turn.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Control strings of this template and of other common ones.
_CONTROL = re.compile(r"([<\[])(\\*)(?=\||/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(?=\||/?s>|/?INST\])")
_TURNS = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.S)

TRAINED_ROLE = "assistant"


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the spans of its trained texts, in code points."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        parts += [head, body, END]
        if role == TRAINED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


@lru_cache(maxsize=2)
def load(vocabulary: str) -> Tokenizer:
    """The tokenizer with this template's control strings as tokens of their own."""
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.add_special_tokens([AddedToken(t, normalized=False) for t in (TURN, TEXT, END)])
    return tokenizer


def trained_turn(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """For every token the number of the trained span it lies in, or -1."""
    if not spans or not len(offsets):
        return np.full(len(offsets), -1, dtype=np.int32)
    starts, ends = np.array(spans).T
    at = np.searchsorted(starts, offsets[:, 0], side="right") - 1
    return np.where((at >= 0) & (offsets[:, 1] <= ends[at]), at, -1).astype(np.int32)


def format_conversations(conversations: DataFrame, vocabulary: str) -> DataFrame:
    """One row per conv_id: formatted (text), ids and trained (per token, the trained turn or -1).

    ``conversations`` has one row per turn with conv_id, turn, role and text.
    Rows are ordered by turn, rows without a turn first, and rows of equal
    turn by role and text; repeated rows are kept. Null roles and texts count
    as empty. A conversation is one example and is built in one task.
    """
    def encode(batches):
        tokenizer = load(vocabulary)
        for batch in batches:
            for a in range(0, len(batch), 256):
                part = batch.slice(a, 256)
                rendered = [render([(t["role"], t["text"]) for t in turns]) for turns in part.column("turns").to_pylist()]
                encoded = tokenizer.encode_batch([text for text, _ in rendered], add_special_tokens=False)
                trained = [trained_turn(np.array(e.offsets).reshape(-1, 2), spans)
                           for e, (_, spans) in zip(encoded, rendered)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("conv_id"), pa.array([text for text, _ in rendered]),
                     pa.array([e.ids for e in encoded], pa.list_(pa.int32())), pa.array(trained, pa.list_(pa.int32()))],
                    ["conv_id", "formatted", "ids", "trained"])

    empty = F.lit("")
    turns = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")))).alias("turns"))
    return turns.mapInArrow(encode, "conv_id long, formatted string, ids array<int>, trained array<int>")


def read_conversations(formatted: DataFrame, vocabulary: str) -> DataFrame:
    """Read the output of ``format_conversations`` back.

    Returns conv_id, formatted, turns (role and text, from the formatted text)
    and trained_text (from the token ids under the mask, all trained texts on end).
    """
    def decode(batches):
        tokenizer = load(vocabulary)
        for batch in batches:
            turns, trained = [], []
            for text, ids, turn in zip(*(batch.column(c).to_pylist() for c in ("formatted", "ids", "trained"))):
                turns.append([{"role": unescape(r), "text": unescape(t)} for r, t in _TURNS.findall(text)])
                under: dict[int, list[int]] = {}
                for i, t in zip(ids, turn):
                    if t >= 0:
                        under.setdefault(t, []).append(i)
                trained.append("".join(map(unescape, tokenizer.decode_batch(list(under.values()), skip_special_tokens=False))))
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("formatted"), pa.array(turns, kind), pa.array(trained, pa.string())],
                ["conv_id", "formatted", "turns", "trained_text"])

    return formatted.mapInArrow(
        decode, "conv_id long, formatted string, turns array<struct<role:string,text:string>>, trained_text string")
