"""Language-model scores from a hashed maximum-entropy model.

A word is chosen in steps: first its class, then the word itself within the
class. Every choice is a run of two-way decisions down a tree with frequent
words near the top, so the probabilities of all words add up to one.

1. The probability of a class after the three classes before it is a softmax
   whose weights belong to hashed features of these classes.
2. Every decision of the tree, above and within the classes, is then weighted by
   hashed features of the words before it: the last one, the last two, and the
   one that stands two places back. Their weights come from
   iterative scaling: what followed a feature against what the model expected.
   The table of weights grows with the corpus.

Spark counts both over all training documents and adds the counts up on the
executors. Frequent words, and for all others their last two bytes, are sorted
into classes by the words that stand next to them.
"""

from __future__ import annotations

import heapq
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladle.llm.tasks import shared, sum_over_tasks
from ladle.llm.words import Words, find_words, mix, slices
from ladle.session import materialize

# Words whose counts every task holds; the counts of all others are joined.
HEAD_WORDS = 1 << 17
# Words sorted into classes one by one, and kinds of endings for the rest.
CLASSED_WORDS = 1 << 12
_ENDINGS = 512
_LOOKUP_BITS = 18
_NEIGHBOURS = 96
CLASSES = 32
FEATURE_BITS = 13
STEPS = 16
# Pull of each weight towards 0, which keeps rare histories from being learned by heart.
PRIOR = 4.0
# Rounds of iterative scaling over all training words; each reads the corpus once.
ROUNDS = 1
# Added to what followed a feature and to what was expected, which mutes rare features.
SMOOTHING = 1.0
# Gradients and expectations are added up as whole numbers of these fractions, so that their order makes no difference.
_GRADIENT_UNIT = 2.0 ** -20
_UNIT = 2.0 ** -9
_FEATURES = 3
_SLOTS_PER_PIECE = 1 << 14
_GROUP = 16
_CHUNK_WORDS = 1 << 14
_END = np.uint64(0x5851F42D4C957F2D)


@dataclass
class Tokens:
    """Words of a run of texts, each text closed by an end token with an ending of its own."""

    hashes: np.ndarray
    endings: np.ndarray
    text: np.ndarray
    is_end: np.ndarray


def _tokens(column: pa.Array) -> Tokens:
    words: Words = find_words(column, lower=True)
    last = words.data[words.ends - 1].astype(np.uint64)
    before = np.where(words.ends - words.starts > 1, words.data[np.maximum(words.ends - 2, 0)], 0).astype(np.uint64)
    endings = (mix(last << np.uint64(8) | before) % np.uint64(_ENDINGS)).astype(np.int16)
    at = words.first[1:]
    n = len(at)
    return Tokens(np.insert(words.hashes, at, _END), np.insert(endings, at, _ENDINGS),
                  np.repeat(np.arange(n), np.diff(words.first) + 1),
                  np.insert(np.zeros(len(words.hashes), bool), at, True))


def held_out(ids: list[int | None]) -> np.ndarray:
    """Whether a document is kept out of training: one in five, by its id's checksum."""
    return np.array([i is not None and zlib.crc32(str(i).encode()) % 5 == 1 for i in ids], dtype=bool)


def _training(batches):
    for batch in batches:
        keep = ~held_out(batch.column("doc_id").to_pylist())
        yield from slices(batch.filter(pa.array(keep)), "text")


def count_words(docs: DataFrame) -> DataFrame:
    """word (hash), ending and n of every token of the training documents."""
    def count(batches):
        words, endings, n = np.zeros(0, np.uint64), np.zeros(0, np.int16), np.zeros(0, np.int64)

        def rows():
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(endings), pa.array(n)], ["word", "ending", "n"])

        for part in _training(batches):
            tokens = _tokens(part.column("text"))
            found, first, counts = np.unique(tokens.hashes, return_index=True, return_counts=True)
            endings = np.concatenate([endings, tokens.endings[first]])
            words, first, place = np.unique(np.concatenate([words, found]), return_index=True, return_inverse=True)
            endings = endings[first]
            n = np.bincount(place, np.concatenate([n, counts])).astype(np.int64)
            if len(words) > 2_000_000:
                yield rows()
                words, endings, n = words[:0], endings[:0], n[:0]
        yield rows()

    return (docs.mapInArrow(count, "word long, ending short, n long")
            .groupBy("word").agg(F.max("ending").alias("ending"), F.sum("n").alias("n")))


class Vocabulary:
    """Counts of the most frequent words, and a class for every word."""

    def __init__(self, head):
        order = np.argsort(-head["n"].to_numpy(), kind="stable")
        hashes = head["word"].to_numpy().view(np.uint64)[order]
        rank = np.argsort(hashes)
        self.hashes, self.counts = hashes[rank], head["n"].to_numpy()[order][rank]
        # Items: classed words by rank, then endings. The end token is an item of its own.
        endings = head["ending"].to_numpy()[order][rank].astype(np.int64)
        self.items = np.where((rank < CLASSED_WORDS) & (endings < _ENDINGS), rank, CLASSED_WORDS + endings)
        self.endings = endings
        self.end_item = CLASSED_WORDS + _ENDINGS
        self.n_items = self.end_item + 1
        self.classes = np.zeros(self.n_items, dtype=np.int64)
        # Hashes are spread evenly, so their upper bits tell where to look for one.
        self._starts = np.searchsorted(self.hashes, np.arange(1 << _LOOKUP_BITS, dtype=np.uint64) << np.uint64(64 - _LOOKUP_BITS))
        self._closed = np.append(self.hashes, np.uint64(2**64 - 1))

    def _search(self, hashes: np.ndarray) -> np.ndarray:
        """The same as ``np.searchsorted(self.hashes, hashes)``, several times as fast."""
        at = self._starts.take((hashes >> np.uint64(64 - _LOOKUP_BITS)).view(np.int64))
        behind = np.flatnonzero(self._closed.take(at) < hashes)
        while len(behind):
            at[behind] += 1
            behind = behind[self._closed.take(at[behind]) < hashes[behind]]
        return at

    def find(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Each token's place among the frequent words, or -1, and its item."""
        at = np.minimum(self._search(tokens.hashes), len(self.hashes) - 1)
        known = self.hashes[at] == tokens.hashes if len(self.hashes) else np.zeros(len(at), bool)
        items = np.where(known, self.items[at], CLASSED_WORDS + tokens.endings) if len(self.hashes) else CLASSED_WORDS + tokens.endings
        return np.where(known, at, -1), items


def _sort_into_classes(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """A class for every item by k-means over the frequent words beside it; class 0 is the end token."""
    n, wide = vocabulary.n_items, _NEIGHBOURS + 1

    def beside(batches):
        vocabulary = sent.value
        total = np.zeros(n * 2 * wide, dtype=np.int64)
        for part in _training(batches):
            _, items = vocabulary.find(_tokens(part.column("text")))
            near = np.where(items < _NEIGHBOURS, items, np.where(items == vocabulary.end_item, _NEIGHBOURS, -1))
            for side, this, other in ((0, items[1:], near[:-1]), (1, items[:-1], near[1:])):
                use = other >= 0
                total += np.bincount(this[use] * 2 * wide + side * wide + other[use], minlength=len(total))
        return total

    with shared(docs.sparkSession, vocabulary) as sent:
        table = sum_over_tasks(docs, beside, n * 2 * wide).reshape(n, 2 * wide).astype(float)
    weight = table.sum(axis=1)
    points = np.sqrt(table / np.maximum(weight, 1)[:, None])
    centres = points[np.argsort(-weight, kind="stable")[: CLASSES - 1]]
    for _ in range(20):
        near = np.argmax(points @ centres.T - (centres ** 2).sum(axis=1) / 2, axis=1)
        for c in range(len(centres)):
            mine = near == c
            if weight[mine].sum():
                centres[c] = np.average(points[mine], axis=0, weights=weight[mine])
    classes = near + 1
    classes[vocabulary.end_item] = 0
    return classes


def _features() -> np.ndarray:
    """Hashed features of every history c3, c2, c1: n-grams, pairs that skip, and the bias."""
    c3, c2, c1 = np.unravel_index(np.arange(CLASSES ** 3), (CLASSES,) * 3)
    none = np.full(CLASSES ** 3, CLASSES)
    keys = [(none, none, none), (none, none, c1), (none, c2, c1), (c3, c2, c1), (none, c2, none), (c3, none, c1), (c3, none, none)]
    codes = [((a * 64 + b) * 64 + c + 1).astype(np.uint64) for a, b, c in keys]
    return np.stack([(mix(code) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64) for code in codes], axis=1)


def _softmax(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    scores = weights[features].sum(axis=1)
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def train_classes(docs: DataFrame, vocabulary: Vocabulary, steps: int = STEPS) -> np.ndarray:
    """log10 of each class's probability after every history: CLASSES ** 3 rows."""
    def follow(batches):
        total = np.zeros(CLASSES ** 4, dtype=np.int64)
        for part in _training(batches):
            total += np.bincount(_events(sent.value, _tokens(part.column("text")))[0], minlength=len(total))
        return total

    spark, features = docs.sparkSession, _features()
    with shared(spark, vocabulary) as sent:
        seen = sum_over_tasks(docs, follow, CLASSES ** 4).reshape(-1, CLASSES)
    used = np.flatnonzero(seen.sum(axis=1))
    tasks = spark.sparkContext.defaultParallelism
    counts = materialize(spark.createDataFrame(
        [(int(i), seen[i].astype(np.int64).tobytes()) for i in used], "history int, counts binary").repartition(tasks))
    weights = np.zeros((1 << FEATURE_BITS, CLASSES))

    def gradient(batches):
        weights, features = sent.value, _features()
        slope, bend = total = np.zeros((2, 1 << FEATURE_BITS, CLASSES))
        for batch in batches:
            rows = features[batch.column("history").to_numpy()]
            y = np.frombuffer(b"".join(batch.column("counts").to_pylist()), np.int64).reshape(-1, CLASSES)
            p, n = _softmax(weights, rows), y.sum(axis=1, keepdims=True)
            for f in rows.T:
                np.add.at(slope, f, y - n * p)
                np.add.at(bend, f, n * p * (1 - p))
        return np.rint(total.ravel() / _GRADIENT_UNIT).astype(np.int64)

    if len(used):
        for _ in range(steps):
            with shared(spark, weights) as sent:
                slope, bend = sum_over_tasks(counts, gradient, 2 * weights.size).reshape(2, *weights.shape) * _GRADIENT_UNIT
            # A step per weight along its slope; as many features act together as a history has.
            weights = weights + np.clip((slope - PRIOR * weights) / (features.shape[1] * bend + PRIOR), -0.5, 0.5)
    return np.log10(_softmax(weights, features))


def _events(vocabulary: Vocabulary, tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """History and class of every token as one number, its place among frequent words, and its class."""
    at, items = vocabulary.find(tokens)
    classes = vocabulary.classes[items]
    code = classes.copy()
    for back in (1, 2, 3):
        earlier = np.zeros_like(classes)
        earlier[back:] = classes[:-back]
        # Nothing is carried over from the text before.
        other = np.ones(len(classes), bool)
        other[back:] = tokens.text[back:] != tokens.text[:-back]
        earlier[other] = 0
        code += earlier * CLASSES ** back
    return code, at, classes


class Tree:
    """The two-way decisions that lead to every frequent word, and to the other words of each class.

    Leaf ``i`` is the frequent word ``i``; the last ``CLASSES`` leaves stand for
    all other words of a class. The first decisions choose the class.
    """

    def __init__(self, vocabulary: Vocabulary, rest: np.ndarray, after: np.ndarray):
        mass = np.concatenate([vocabulary.counts + 0.5, rest])
        classes = np.concatenate([vocabulary.classes[vocabulary.items], np.arange(CLASSES)])
        n = len(mass)
        above, right = np.zeros(2 * n - 1, np.int64), np.zeros(2 * n - 1, np.int64)
        odds = np.zeros(n - 1)
        inner = n - 1  # numbered downwards, so that the decisions between classes come first

        def join(nodes: list[tuple[float, int]]) -> tuple[float, int]:
            """Put the two lightest nodes under a new one until one is left."""
            nonlocal inner
            heapq.heapify(nodes)
            while len(nodes) > 1:
                (a, i), (b, j) = heapq.heappop(nodes), heapq.heappop(nodes)
                inner -= 1
                above[[i, j]], right[j], odds[inner] = inner, 1, np.log(b / a)
                heapq.heappush(nodes, (a + b, n + inner))
            return nodes[0]

        order = np.argsort(classes, kind="stable")
        groups = np.split(order, np.cumsum(np.bincount(classes, minlength=CLASSES))[:-1])
        tops = [join(list(zip(mass[g].tolist(), g.tolist()))) for g in groups]
        join(list(tops))

        # Decisions are kept in groups of four levels. The weights that a feature has for a group
        # lie side by side, since one word's decisions use several of them.
        up, side = above[n:].tolist(), right[n:].tolist()
        group, place = [0] * (n - 1), [1] * (n - 1)
        for i in range(1, n - 1):
            below = 2 * place[up[i]] + side[i]
            group[i], place[i] = (group[up[i]], below) if below < _GROUP else (i, 1)
        codes = (mix(np.array(group, dtype=np.uint64) + np.uint64(1)) >> np.uint64(32)).astype(np.uint32)

        # Every leaf's decisions, each as twice its number, plus 1 to the right.
        leaf, at, leaves, steps = np.arange(n), np.arange(n), [], []
        while len(at):
            leaves.append(leaf)
            steps.append(2 * above[at] + right[at])
            more = above[at] > 0
            leaf, at = leaf[more], n + above[at][more]
        leaves = np.concatenate(leaves)
        steps = np.concatenate(steps)[np.argsort(leaves, kind="stable")]
        node = steps >> 1
        self.odds = odds.astype(np.float32)
        # In one number: the decision, its place in the group (4 bits), and whether the way goes right.
        self.steps = (node << 5 | np.array(place)[node] << 1 | steps & 1).astype(np.int32)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(leaves, minlength=n))])
        # Decisions of one leaf that follow each other in one group.
        group = np.array(group)[node]
        new = np.ones(len(group), dtype=bool)
        new[1:] = group[1:] != group[:-1]
        new[self.first[:-1]] = True
        runs = np.flatnonzero(new)
        self.code, self.length = codes[node[runs]], np.diff(np.append(runs, len(group))).astype(np.uint8)
        self.first_run = np.searchsorted(runs, self.first)

        # Odds between classes depend on the classes before.
        sides = np.full((2, CLASSES - 1, CLASSES), 0.0)
        for c, (_, at) in enumerate(tops):
            while True:
                sides[right[at], above[at], c] = 1
                if not above[at]:
                    break
                at = n + above[at]
        chance = 10 ** after
        self.class_odds = np.log((chance @ sides[1].T) / (chance @ sides[0].T)).astype(np.float32)


def _before(tokens: Tokens) -> np.ndarray:
    """Hashed features of the words before every token: the last one, the last two, and the one before the last."""
    words = []
    for back in (1, 2):
        earlier = np.zeros_like(tokens.hashes)
        same = tokens.text[back:] == tokens.text[:-back]
        earlier[back:][same] = tokens.hashes[:-back][same]
        words.append(earlier)
    one, skip = mix(words[0] + np.uint64(1)), mix(words[1] + np.uint64(2))
    return np.stack([(f >> np.uint64(32)).astype(np.uint32) for f in (one, mix(one + words[1]), skip)])


def _spread(first: np.ndarray, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places ``first[leaf]`` to ``first[leaf + 1]`` of all leaves in a row, and their number for each."""
    start = first.take(leaves)
    length = first.take(leaves + 1) - start
    at = np.repeat(start - (np.cumsum(length) - length), length)
    at += np.arange(len(at))
    return at, length


def _decisions(tree: Tree, weights: np.ndarray, leaves: np.ndarray, history: np.ndarray, before: np.ndarray):
    """For every decision on the way to each leaf: the token's place, whether it goes right, its log odds, and its features' slots."""
    at, length = _spread(tree.first, leaves)
    runs, n_runs = _spread(tree.first_run, leaves)
    token = np.repeat(np.arange(len(leaves)), length)
    steps = tree.steps.take(at)
    node, place = steps >> 5, steps >> 1 & 15
    odds = tree.odds.take(node)
    code, run_length = tree.code.take(runs), tree.length.take(runs)
    between = np.flatnonzero(node < CLASSES - 1)
    odds[between] = tree.class_odds[history[token[between]], node[between]]
    shift = np.uint32(33 - (len(weights) // _GROUP).bit_length())
    slots = np.empty((len(before), len(at)), dtype=np.int64)
    for slot, feature in zip(slots, before):
        row = ((np.repeat(feature, n_runs) ^ code) * np.uint32(0x85EBCA6B)) >> shift
        slot[:] = np.repeat(row * np.uint32(_GROUP), run_length)
        slot += place
        odds += weights.take(slot)
    return token, (steps & 1).astype(bool), odds, slots


def _surprise(right: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """Minus the natural logarithm of each decision's probability; ``np.logaddexp`` gives the same, but takes longer."""
    against = np.where(right, -odds, odds)
    return np.maximum(against, 0) + np.log1p(np.exp(-np.abs(against)))


def _chunks(vocabulary: Vocabulary, tokens: Tokens):
    """Runs of tokens with their leaf, the classes before them and their features."""
    code, at, classes = _events(vocabulary, tokens)
    leaves = np.where(at >= 0, at, len(vocabulary.counts) + classes)
    before = _before(tokens)
    for i in range(0, len(leaves), _CHUNK_WORDS):
        part = slice(i, i + _CHUNK_WORDS)
        yield leaves[part], code[part] // CLASSES, before[:, part]


def train_words(docs: DataFrame, vocabulary: Vocabulary, tree: Tree, slots: int, rounds: int = ROUNDS) -> np.ndarray:
    """Weights of the hashed features of words, by iterative scaling over all training documents.

    ``slots``, a power of two, is the number of weights. What followed each
    feature and what was expected is added up, and turned into new weights, on
    the executors; only the weights come back.
    """
    weights = np.zeros(slots, dtype=np.float32)
    size = min(slots, _SLOTS_PER_PIECE)

    def follow(batches):
        vocabulary, tree, weights = sent.value
        # Times a feature met a decision, went right, and was expected to. The three are first added up
        # within one number, with 18, 18 and 27 bits, which four chunks cannot fill.
        total, packed = np.zeros((3, slots), dtype=np.int64), np.zeros(slots, dtype=np.int64)

        def unpack():
            total[0] += packed >> 45
            total[1] += (packed >> 27) & (2**18 - 1)
            total[2] += packed & (2**27 - 1)
            packed[:] = 0

        waiting = 0
        for part in _training(batches):
            for chunk in _chunks(vocabulary, _tokens(part.column("text"))):
                _, right, odds, found = _decisions(tree, weights, *chunk)
                met = np.rint(1 / (1 + np.exp(-odds)) / _UNIT).astype(np.int64)
                met += (1 << 45) + (right.astype(np.int64) << 27)
                for slot in found:
                    np.add.at(packed, slot, met)
                waiting += 1
                if waiting == 4:
                    unpack()
                    waiting = 0
        unpack()
        for i in range(0, slots, size):
            piece = total[:, i:i + size]
            if piece[0].any():
                yield pa.RecordBatch.from_arrays([pa.array([i // size], pa.int32()), pa.array([piece.tobytes()])],
                                                 ["piece", "sums"])

    def scale(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, cell in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[piece] = sums.get(piece, 0) + np.frombuffer(cell, np.int64)
        for piece, total in sums.items():
            met, right, expected = total.reshape(3, -1)
            expected = expected * _UNIT
            change = (np.log((right + SMOOTHING) / (expected + SMOOTHING))
                      - np.log((met - right + SMOOTHING) / (np.maximum(met - expected, 0) + SMOOTHING))) / _FEATURES
            yield pa.RecordBatch.from_arrays([pa.array([piece], pa.int32()), pa.array([change.astype(np.float32).tobytes()])],
                                             ["piece", "change"])

    for _ in range(rounds):
        with shared(docs.sparkSession, (vocabulary, tree, weights)) as sent:
            changes = (docs.mapInArrow(follow, "piece int, sums binary").repartition("piece")
                       .mapInArrow(scale, "piece int, change binary").collect())
        weights = weights.copy()
        for row in changes:
            weights[row["piece"] * size:(row["piece"] + 1) * size] += np.frombuffer(row["change"], np.float32)
    return weights


def _slots(tokens: int) -> int:
    """Number of weights for a corpus of so many tokens: from half a million on, it grows with their square root."""
    return 1 << max(19, round(6 + np.log2(max(tokens, 1)) / 2))


def score_texts(docs: DataFrame) -> DataFrame:
    """Train on four fifths of the documents and score every row's whole text.

    A-Z are lower-cased; a text's tokens are its words and one end. Returns
    doc_id, held_out, n_tokens, n_known (tokens that training has seen),
    train_tokens, base_score (log10 probability by word counts alone) and
    score (log10 probability by the model). Null texts count as empty; rows
    without an id are trained on. Repeated rows are scored one by one.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    counts = materialize(count_words(docs))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    vocabulary = Vocabulary(counts.orderBy(F.desc("n"), "word").limit(HEAD_WORDS).toPandas())
    vocabulary.classes = _sort_into_classes(docs, vocabulary)

    # Tokens and different words of every class beyond the frequent words.
    by_ending = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).toPandas()
    rest = -np.bincount(vocabulary.endings, vocabulary.counts + 0.5, minlength=_ENDINGS + 1).astype(float)
    rest[by_ending["ending"].to_numpy(dtype=np.int64)] += (by_ending["n"] + 0.5 * by_ending["v"]).to_numpy()
    rest = np.bincount(vocabulary.classes[CLASSED_WORDS:], rest, minlength=CLASSES) + 0.5
    tree = Tree(vocabulary, rest, train_classes(docs, vocabulary))
    weights = train_words(docs, vocabulary, tree, _slots(total))
    within = np.log10(rest)
    logs = np.log10(vocabulary.counts + 0.5)

    def score(batches):
        vocabulary, tree, weights = sent.value
        for batch in batches:
            for part in slices(batch, "text"):
                tokens = _tokens(part.column("text"))
                at, items = vocabulary.find(tokens)
                n = len(part)
                known = at >= 0
                own = np.where(known, logs[at] if len(logs) else 0.0, 0.0)
                rare = tokens.hashes[~known].view(np.int64)
                first = np.searchsorted(tokens.text[~known], np.arange(n + 1))
                # The words' own counts are added to all below, so they are taken off the model's part.
                model = np.where(known, -own, -within[vocabulary.classes[items]])
                i = 0
                for chunk in _chunks(vocabulary, tokens):
                    token, right, odds, _ = _decisions(tree, weights, *chunk)
                    m = len(chunk[0])
                    model[i:i + m] -= np.bincount(token, _surprise(right, odds), minlength=m) / np.log(10)
                    i += m
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(held_out(part.column("doc_id").to_pylist())),
                     *(pa.array(np.bincount(tokens.text, w, minlength=n)) for w in (None, known, own, model)),
                     pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(rare))],
                    ["doc_id", "held_out", "n_tokens", "n_head", "own", "model", "rare"])

    with shared(docs.sparkSession, (vocabulary, tree, weights)) as sent:
        scored = materialize(docs.mapInArrow(
            score, "doc_id long, held_out boolean, n_tokens long, n_head double, own double, model double, rare array<long>")
            .withColumn("_key", F.monotonically_increasing_id()))
    rare = (scored.select("_key", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
            .groupBy("_key").agg(F.count("*").alias("_known"), F.sum(F.log10(F.col("n") + 0.5)).alias("_own")))
    known = F.coalesce("_known", F.lit(0))
    # Words never seen in training count half an occurrence.
    own = (F.col("own") + F.coalesce("_own", F.lit(0.0))
           + (F.size("rare") - known) * float(np.log10(0.5)))
    return scored.join(rare, "_key", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_head") + known).cast("long").alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (own - F.col("n_tokens") * float(np.log10(total + 0.5 * (distinct + 1)))).alias("base_score"),
        (own + F.col("model")).alias("score"))
