"""Tokens, corpora, chunks, n-grams and weights on small invented reviews."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ladle.operators import ingredients, text

LEXICON = [("baked", "bake", "VERB"), ("onions", "onion", "NOUN"), ("tomatoes", "tomato", "NOUN"),
           ("was", "be", "AUX"), ("recipes", "recipe", "NOUN"), ("cookies", "cookie", "NOUN"),
           ("i", "I", "PRON"), ("loved", "love", "VERB")]
STOPS = ["the", "was", "and", "this", "it", "be"]


@pytest.fixture()
def vocab(spark):
    lex = spark.createDataFrame(LEXICON, "surface string, lemma string, pos string")
    stops = spark.createDataFrame([(w,) for w in STOPS], "word string")
    return text.Vocabulary(lex, stops)


def tokens_of(spark, vocab, review):
    docs = spark.createDataFrame([(1, 2, None, review)], "user_id bigint, recipe_id bigint, date timestamp_ntz, review string")
    return [r.token for r in text.clean_tokens(docs, vocab).orderBy("idx").collect()]


def test_tokenizer_rules(spark, vocab):
    # Invented review text exercising each rule.
    review = "I Baked the ONIONS at 350degrees, didn't  burn Tomatoes; jalapeños n’t ok recipes!"
    assert tokens_of(spark, vocab, review) == ["onion", "did", "burn", "tomato", "jalapeños"]


def test_contractions_and_accents(spark, vocab):
    assert tokens_of(spark, vocab, "Wasn't it crème brûlée? Couldn’t stop") == ["crème", "brûlée", "could", "stop"]
    assert tokens_of(spark, vocab, "   ") == []
    assert tokens_of(spark, vocab, "") == []
    assert tokens_of(spark, vocab, None) == []


def test_corpus_positions_are_gapless(spark, vocab):
    inter = spark.createDataFrame(
        [(1, 10, None, 5, "onions and tomatoes"), (2, 10, None, 5, "the the"),
         (3, 10, None, 4, "cookies baked crispy"), (4, 11, None, 1, "soggy onions")],
        "user_id bigint, recipe_id bigint, date timestamp_ntz, rating bigint, review string")
    recipes = spark.createDataFrame([(10, "['onion', 'salt']"), (11, "['tomato']"), (12, "['cookie']")],
                                    "recipe_id bigint, ingredients string")
    corp = text.token_corpora(inter, recipes, vocab, n=3)
    most = [r.token for r in corp.where("corpus = 'most'").orderBy("pos").collect()]
    assert most == ["onion", "salt", "tomato"]
    best = [(r.pos, r.token) for r in corp.where("corpus = 'best'").orderBy("pos").collect()]
    assert best == [(0, "onion"), (1, "tomato"), (2, "cookie"), (3, "crispy")]
    worst = [r.token for r in corp.where("corpus = 'worst'").orderBy("pos").collect()]
    assert worst == ["soggy", "onion", "cookie", "crispy", "onion", "tomato"]
    unbounded = text.token_corpora(inter, recipes, vocab, n=None, corpus="best")
    assert [(r.pos, r.token) for r in unbounded.orderBy("pos").collect()][:4] == best
    assert text.corpus_name("nonsense") == "best"


@pytest.mark.parametrize("n_tokens,size,chunks", [(0, None, 0), (99, 1, 99), (199, 1, 199), (200, 2, 100)])
def test_chunk_sizes(spark, n_tokens, size, chunks):
    toks = spark.createDataFrame([("best", i, f"w{i % 7}") for i in range(n_tokens)],
                                 "corpus string, pos int, token string")
    out = text.chunk_tokens(toks)
    assert out.count() == n_tokens
    if n_tokens:
        assert out.agg(F.max("chunk")).collect()[0][0] + 1 == chunks
        assert out.where("pos = 1").collect()[0].chunk == 1 // size


def test_ngrams_stay_inside_chunks(spark, vocab):
    seq = ["aa", "the", "bb", "cc", "dd", "x", "ee"]
    toks = spark.createDataFrame([("best", i, t, i // 3) for i, t in enumerate(seq)],
                                 "corpus string, pos int, token string, chunk int")
    terms = sorted(tuple(r) for r in text.chunk_terms(toks, vocab).collect())
    expected = sorted([("best", 0, "aa"), ("best", 0, "bb"), ("best", 0, "aa bb"), ("best", 1, "cc"),
                       ("best", 1, "dd"), ("best", 1, "cc dd"), ("best", 2, "ee")])
    assert terms == expected


def test_weights_and_tfidf_sum_against_numpy(spark, vocab):
    seq = ["aa", "bb", "aa", "cc", "aa", "bb", "dd", "ee"]
    toks = spark.createDataFrame([("best", i, t, i // 2) for i, t in enumerate(seq)],
                                 "corpus string, pos int, token string, chunk int")
    vocabulary = text.ngram_vocabulary(toks, vocab, n=100)
    weights = {r.term: r.weight for r in text.term_weights(vocabulary, toks).collect()}
    df = {r.term: r.doc_freq for r in vocabulary.collect()}
    assert weights["aa"] == pytest.approx(math.log(5 / (1 + df["aa"])) + 1)
    got = {r.term: r.weight for r in text.term_weights_tfidf_sum(toks, vocab).collect()}
    terms = sorted(df)
    chunks = [["aa", "bb", "aa bb"], ["aa", "cc", "aa cc"], ["aa", "bb", "aa bb"], ["dd", "ee", "dd ee"]]
    total = np.zeros(len(terms))
    for c in chunks:
        v = np.array([c.count(t) * weights[t] for t in terms])
        total += v / np.linalg.norm(v)
    assert got == pytest.approx(dict(zip(terms, total)))


def test_frequencies_head_and_venn(spark, vocab):
    seq = ["zz", "aa", "zz", "bb", "aa", "zz", "cc", "the"]
    toks = spark.createDataFrame([("best", i, t, i // 4) for i, t in enumerate(seq)],
                                 "corpus string, pos int, token string, chunk int")
    freq = [(r.term, r["count"]) for r in text.term_frequencies(toks.drop("chunk"), n=3).orderBy(F.desc("count"), "term").collect()]
    assert freq == [("zz", 3), ("aa", 2), ("bb", 1)]
    head = sorted(r.term for r in text.vocabulary_head(toks, vocab, n=3, k=2).collect())
    assert head == ["aa", "bb"]
    venn = {r.term: (r.region, r.region_size) for r in
            text.compare_term_sets(toks.drop("chunk"), toks, vocab, n=3, k=2).collect()}
    assert venn == {"zz": ("only_freq", 1), "aa": ("common", 1), "bb": ("only_tfidf", 1)}


def test_ingredient_parsing_quirks(spark):
    rec = spark.createDataFrame([(1, "['salt', \"baker's chocolate\", 'salt, to taste', 'Dijon Mustard', 'ox']"),
                                 (2, "[]"), (3, None)], "recipe_id bigint, ingredients string")
    items = [r.ingredients for r in ingredients.explode_ingredients(rec).collect()]
    assert items == ["salt", '"bakers chocolate"', "salt", "to taste", "Dijon Mustard", "ox", ""]
    counts = {r.ingredients: r["count"] for r in ingredients.ingredient_counts(ingredients.explode_ingredients(rec)).collect()}
    assert counts == {'"bakers chocolate"': 1, "to taste": 1, "Dijon Mustard": 1}


def python_tokens(review, lemma, verbs, stops):
    """Plain-Python statement of the token rules, for comparison."""
    import re
    if review is None:
        return []
    cut = re.sub(r"n['’]t(?![^\W_])", " ", review.lower())
    out = []
    for tok in re.findall(r"[^\W_]+", cut):
        if not tok.isalpha() or len(tok) < 3 or tok in verbs:
            continue
        lem = lemma.get(tok, tok)
        if lem not in stops:
            out.append(lem)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clean_tokens_match_python_rules(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    lex = spark.read.parquet(f"{root}/lexicon.parquet").collect()
    stops = {r.word for r in spark.read.parquet(f"{root}/stop_words.parquet").collect()}
    stops |= set(text.DOMAIN_STOP_WORDS)
    lemma = {r.surface: r.lemma for r in lex}
    verbs = {r.surface for r in lex if r.pos == "VERB"}
    inter = spark.read.parquet(f"{root}/interactions.parquet").where(F.col("review").isNotNull())
    vocab = text.Vocabulary(spark.read.parquet(f"{root}/lexicon.parquet"),
                            spark.read.parquet(f"{root}/stop_words.parquet"))
    docs = inter.select("user_id", "recipe_id", "date", "review",
                        vocab.kept_lemmas(F.col("review")).alias("toks")).collect()
    for d in docs:
        assert list(d.toks) == python_tokens(d.review, lemma, verbs, stops), d.review
    total = sum(len(python_tokens(d.review, lemma, verbs, stops)) for d in docs)
    assert text.clean_tokens(inter, vocab).count() == total


def test_join_path_matches_literal_path(spark, small_dir):
    lex = spark.read.parquet(f"{small_dir}/lexicon.parquet")
    stops = spark.read.parquet(f"{small_dir}/stop_words.parquet")
    docs = spark.read.parquet(f"{small_dir}/interactions.parquet")
    literal = text.Vocabulary(lex, stops)
    joined = text.Vocabulary(lex, stops, max_literal_rows=10)
    assert literal.literal and not joined.literal
    a = sorted(map(tuple, text.clean_tokens(docs, literal).collect()), key=repr)
    b = sorted(map(tuple, text.clean_tokens(docs, joined).collect()), key=repr)
    assert a == b
    chunks = text.chunk_tokens(text.review_corpus(docs, literal))
    assert sorted(map(tuple, text.ngram_vocabulary(chunks, literal).collect())) == \
        sorted(map(tuple, text.ngram_vocabulary(chunks, joined).collect()))
