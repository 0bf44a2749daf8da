"""Toxicity by a classifier chain of linear models over words.

Categories are predicted one after the other. Every later model also sees the
log-odds that the earlier ones gave; in training these come from models that
had not seen the document (out-of-fold), as they will in use. The models are
fitted on a bounded number of labelled documents; every document is scored.

A text's features are its words without the marks around them, the words'
beginnings, and runs of marks. Only features whose documents differ clearly in
their labels enter a model, so words met by chance are not learned by heart.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ladle.llm.words import find_words, range_hashes, slices

MAX_LABELLED = 12_000
FOLDS = 3
# Fewest documents with a feature, and least log-likelihood ratio between its counts and the label.
MIN_DOCS = 4
MIN_RATIO = 20.0
# Pull of each weight towards 0.
PRIOR = 1.0
_EPOCHS = 12
# Small samples are passed over more often, up to this many steps in all.
_LEAST_STEPS = 1_600
_PREFIX_BYTES = 5
_LETTER = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_BYTES = np.arange(256, dtype=np.uint8)
_WORDS_ONLY, _MARKS_ONLY = np.where(_LETTER, _BYTES, 32).astype(np.uint8), np.where(_LETTER, 32, _BYTES).astype(np.uint8)


@dataclass
class Model:
    """Weights of one category; ``cut`` is the probability from which a document counts as a member."""

    features: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    intercept: float
    cut: float = 0.5

    def log_odds(self, owners: np.ndarray, features: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """``features`` are distinct for each owner, a row of ``earlier``."""
        at, known = _find(self.features, features)
        return (np.bincount(owners[known], self.weights[at[known]], minlength=len(earlier))
                + earlier @ self.earlier + self.intercept)


def _find(among: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each value's place in the ascending array ``among``, and whether it stands there."""
    if not len(among):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return at, among[at] == values


def _features(column: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Every text's distinct hashed features, text by text: (text, feature). ``wanted`` ascends."""
    column = column.fill_null("").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    found = []
    for table, kind in ((_WORDS_ONLY, 0), (_MARKS_ONLY, 2)):
        plain = table[np.frombuffer(data, np.uint8)] if data is not None else np.zeros(0, np.uint8)
        words = find_words(pa.Array.from_buffers(
            pa.large_binary(), len(column), [None, offsets, pa.py_buffer(plain)], offset=column.offset), lower=True)
        text = words.text_of_word().astype(np.uint64) << np.uint64(32)
        hashes = [words.hashes * np.uint64(2 * kind + 1)]
        if not kind:
            hashes.append(range_hashes(words.data, words.starts, np.minimum(words.starts + _PREFIX_BYTES, words.ends)) * np.uint64(3))
        for h in hashes:
            h >>= np.uint64(32)
            keep = slice(None) if wanted is None else _find(wanted, h.astype(np.uint32))[1]
            found.append(text[keep] | h[keep])
    pairs = np.unique(np.concatenate(found))
    return (pairs >> np.uint64(32)).astype(np.int64), pairs.astype(np.uint32)


def _telling(owners: np.ndarray, features: np.ndarray, y: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Numbers of the features whose counts in the two classes differ too much for chance."""
    use = rows[owners]
    n = np.bincount(features[use], minlength=1).astype(float)
    hits = np.bincount(features[use], y[owners[use]], minlength=1)
    total, positive = rows.sum(), y[rows].sum()
    ratio = np.zeros(len(n))
    for seen, size, share in ((hits, n, positive), (n - hits, n, total - positive),
                              (positive - hits, total - n, positive), (total - positive - n + hits, total - n, total - positive)):
        expected = size * share / max(total, 1)
        ratio += 2 * seen * np.log(np.where(seen > 0, seen, 1) / np.where(seen > 0, expected, 1))
    return np.flatnonzero((n >= MIN_DOCS) & (ratio >= MIN_RATIO))


def _fit(owners: np.ndarray, features: np.ndarray, earlier: np.ndarray, y: np.ndarray, rows: np.ndarray) -> Model:
    """Logistic regression on the chosen rows by stochastic gradient steps, each weight with its own rate."""
    chosen = _telling(owners, features, y, rows)
    at, use = _find(chosen, features)
    use &= rows[owners]
    features, sizes = at[use], np.bincount(owners[use], minlength=len(y))
    first = np.cumsum(sizes) - sizes
    k, n, members = len(chosen), earlier.shape[1], np.flatnonzero(rows)
    weights, squares = np.zeros(k + n + 1), np.full(k + n + 1, 1e-3)
    rng = np.random.default_rng(0)
    batches = max(1, len(members) // 64)
    for _ in range(max(_EPOCHS, _LEAST_STEPS // batches)):
        for part in np.array_split(rng.permutation(members), batches):
            size = sizes[part]
            here = features[np.repeat(first[part] - (np.cumsum(size) - size), size) + np.arange(size.sum())]
            place = np.repeat(np.arange(len(part)), size)
            odds = np.bincount(place, weights[here], minlength=len(part)) + earlier[part] @ weights[k:-1] + weights[-1]
            error = y[part] - 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
            step = np.concatenate([np.bincount(here, error[place], minlength=k), error @ earlier[part], [error.sum()]]) / max(len(part), 1)
            step[:k] -= PRIOR * weights[:k] / max(len(members), 1)
            squares += step ** 2
            weights += 0.1 * step / np.sqrt(squares)
    return Model(chosen, weights[:k], weights[k:-1], float(weights[-1]))


def _best_cut(odds: np.ndarray, y: np.ndarray) -> float:
    """The probability that parts members from others best (highest F1), midway between two documents."""
    order = np.argsort(-odds, kind="stable")
    odds, hits = odds[order], np.cumsum(y[order])
    if not len(y) or not hits[-1]:
        return 0.5
    score = 2 * hits / (np.arange(1, len(y) + 1) + hits[-1])
    score[:-1][odds[:-1] == odds[1:]] = 0
    best = int(np.argmax(score))
    after = odds[best + 1] if best + 1 < len(odds) else odds[best] - 1
    return float(1 / (1 + np.exp(-(odds[best] + after) / 2)))


def learn_chain(owners: np.ndarray, features: np.ndarray, labels: np.ndarray) -> list[Model]:
    """One model per column of ``labels`` from every row's distinct features."""
    names, features, counts = np.unique(features, return_inverse=True, return_counts=True)
    # Rare features cannot enter a model.
    often = counts >= MIN_DOCS
    keep = often[features]
    names, owners, features = names[often], owners[keep], (np.cumsum(often) - 1)[features[keep]]
    fold = np.random.default_rng(1).permutation(len(labels)) % FOLDS
    earlier = np.zeros((len(labels), 0))
    models = []
    for y in labels.T.astype(np.float64):
        model = _fit(owners, features, earlier, y, fold >= 0)
        unseen = np.zeros(len(y))
        for k in range(FOLDS):
            unseen[fold == k] = _fit(owners, features, earlier, y, fold != k).log_odds(owners, features, earlier)[fold == k]
        unseen = np.clip(unseen, -10, 10)
        model.features, model.cut = names[model.features], _best_cut(unseen, y)
        models.append(model)
        earlier = np.column_stack([earlier, unseen])
    return models


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str], max_labelled: int = MAX_LABELLED) -> list[Model]:
    """One model per category, in order. ``labels`` has doc_id and a 0/1 column per category.

    At most ``max_labelled`` documents are used, those whose ids have the
    smallest hashes; rows with a null id or label are left out.
    """
    chosen = labels.select(F.col("doc_id").cast("long"), *categories).dropna().dropDuplicates(["doc_id"]) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled).toPandas().sort_values("doc_id")
    ids = chosen["doc_id"].to_numpy()

    def read(batches):
        for batch in batches:
            wanted = np.isin(batch.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False), ids)
            for part in slices(batch.filter(pa.array(wanted)), "text"):
                owners, features = _features(part.column("text"))
                ends = np.searchsorted(owners, np.arange(len(part) + 1))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([features[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())],
                    ["doc_id", "features"])

    seen = (docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(read, "doc_id long, features binary").toPandas().drop_duplicates("doc_id")
            .merge(chosen, on="doc_id").sort_values("doc_id"))
    features = np.frombuffer(b"".join(seen["features"]), np.uint32)
    owners = np.repeat(np.arange(len(seen)), seen["features"].str.len().to_numpy(dtype=np.int64) // 4)
    return learn_chain(owners, features, seen[categories].to_numpy())


def score_chain(docs: DataFrame, models: list[Model], categories: list[str]) -> DataFrame:
    """doc_id and the probability of each category for every row; null texts count as empty."""
    wanted = np.unique(np.concatenate([m.features for m in models]))

    def score(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                owners, features = _features(part.column("text"), wanted)
                earlier = np.zeros((len(part), 0))
                for model in models:
                    earlier = np.column_stack([earlier, np.clip(model.log_odds(owners, features, earlier), -10, 10)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(p) for p in (1 / (1 + np.exp(-earlier))).T)], ["doc_id", *categories])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(score, StructType([rows.schema["doc_id"], *(StructField(c, DoubleType()) for c in categories)]))
