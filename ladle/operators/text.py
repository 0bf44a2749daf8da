"""Review-text operators: tokens, corpora, frequencies, n-grams and term weights.

Tokenising is built from Spark SQL expressions, so it runs in the JVM with no
Python per row: lower-case the text, cut words ending in ``n't`` before the
``n't``, take runs of letters and digits, keep tokens that are letters only,
at least 3 characters long and not verbs, replace each by its lemma, and drop
stop words. The lexicon and the stop lists are small fixed reference tables
(a few hundred rows), checked for size and turned into literal maps, so every
lookup is a hash probe inside the same projection as the split; no join and
no re-grouping of tokens by document is needed.

A corpus is an ordered token sequence: documents in a given order, tokens in
text order, ``pos`` counting kept tokens from 0 without gaps. For the three
bounded corpora (500 documents each) document offsets come from a window over
those documents; for an unbounded corpus they come from
``ordered_prefix_sum``, which never puts the whole corpus in one task.

Parity note: the lexicon decides lemmas and verbs. Words it lacks keep their
written form and count as non-verbs, so results follow the lexicon supplied,
not a statistical tagger.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladle.functions.ordering import next_in_order, ordered_prefix_sum
from ladle.functions.small import collect_small, join_small
from ladle.operators import prepare, rankings
from ladle.session import materialize

# Recipe-site words dropped from the review vocabulary on top of the general
# stop list (compared with the lemma, case-sensitively).
DOMAIN_STOP_WORDS = [
    "recipe", "thank", "instead", "minute", "hour", "I", "water", "bit", "definitely", "thing",
    "half", "way", "like", "good", "great", "make", "use", "get", "also", "just", "would", "one",
]

CORPORA = ["best", "worst", "most"]
# Upper bound on corpora in one token table: the three above plus a whole-log corpus.
MAX_CORPORA = 4

# Largest reference table turned into a literal lookup map.
LOOKUP_MAX_ROWS = 20_000

CONTRACTION = r"n['’]t(?![\p{L}\p{N}])"
TOKEN = r"[\p{L}\p{N}]+"
LETTERS = r"^\p{L}+$"


def _literal_map(keys: Sequence[str], values: Sequence) -> Column:
    if not keys:
        return F.create_map().cast("map<string,string>")
    return F.map_from_arrays(F.lit(list(keys)), F.lit(list(values)))


class Vocabulary:
    """Lexicon and stop lists, applied as literal lookups or, when large, as joins.

    Up to ``max_literal_rows`` rows, membership tests (verbs, stop words) are
    ``isin`` over literal lists, which the optimizer turns into hash-set
    probes, and only surface forms whose lemma differs from the form itself go
    through a small literal map, consulted after a hash-set test. Larger
    tables are never collected: tokens are exploded and joined to them.
    """

    def __init__(self, lexicon: DataFrame, stop_words: DataFrame,
                 domain_words: Sequence[str] = tuple(DOMAIN_STOP_WORDS),
                 max_literal_rows: int = LOOKUP_MAX_ROWS):
        self.lexicon_df = lexicon.select("surface", "lemma", "pos")
        spark = lexicon.sparkSession
        domain = spark.createDataFrame([(w,) for w in domain_words], "word string")
        self.plain_stop_df = stop_words.select("word").where(F.col("word").isNotNull()).distinct()
        self.lemma_stop_df = self.plain_stop_df.unionByName(domain).distinct()
        small = (lexicon.limit(max_literal_rows + 1).count() <= max_literal_rows
                 and stop_words.limit(max_literal_rows + 1).count() <= max_literal_rows)
        self.literal = small
        if not small:
            return
        lex = collect_small(self.lexicon_df, max_literal_rows)
        stops = collect_small(self.plain_stop_df, max_literal_rows)
        self.verbs = sorted({r["surface"] for r in lex if r["pos"] == "VERB"})
        changed = sorted((r["surface"], r["lemma"]) for r in lex
                         if r["pos"] != "VERB" and r["lemma"] != r["surface"])
        self.changed_forms = [s for s, _ in changed]
        self.lemma = _literal_map(self.changed_forms, [lemma for _, lemma in changed])
        self.plain_stop_words = sorted({r["word"] for r in stops})
        self.lemma_stop_words = sorted(set(self.plain_stop_words) | set(domain_words))

    def _lemma_of(self, t: Column) -> Column:
        if not self.changed_forms:
            return t
        return F.when(t.isin(*self.changed_forms), F.element_at(self.lemma, t)).otherwise(t)

    @staticmethod
    def raw_tokens(text: Column) -> Column:
        """Lower-cased runs of letters and digits, with ``n't`` endings cut off."""
        cut = F.regexp_replace(F.lower(text), CONTRACTION, " ")
        return F.regexp_extract_all(cut, F.lit(TOKEN), 0)

    @staticmethod
    def candidate(t: Column) -> Column:
        """Letters only and at least 3 characters as written."""
        return t.rlike(LETTERS) & (F.length(t) >= 3)

    def kept_lemmas(self, text: Column) -> Column:
        """Array of the kept lemmas of ``text`` in text order (literal lookups only)."""
        if not self.literal:
            raise ValueError("the lexicon is too large for literal lookups; use with_lemmas")
        verbs = self.verbs
        kept = F.filter(self.raw_tokens(text), lambda t: self.candidate(t)
                        & (~t.isin(*verbs) if verbs else F.lit(True)))
        lemmas = F.transform(kept, self._lemma_of)
        stops = self.lemma_stop_words
        return F.filter(lemmas, lambda w: ~w.isin(*stops)) if stops else lemmas

    def with_lemmas(self, docs: DataFrame, text_col: str, out: str = "_toks") -> DataFrame:
        """``docs`` plus ``out``, the array of kept lemmas of ``text_col``.

        Literal lookups when the tables are small; otherwise the documents get
        a stable id (materialised once), their candidate tokens are exploded
        and joined to the lexicon and the stop list, and the kept lemmas are
        gathered back per document in text order.
        """
        if self.literal:
            return docs.withColumn(out, self.kept_lemmas(F.col(text_col)))
        ided = materialize(docs.withColumn("_doc", F.monotonically_increasing_id()))
        toks = ided.select("_doc", F.posexplode(self.raw_tokens(F.col(text_col))).alias("_i", "_t"))
        toks = toks.where(self.candidate(F.col("_t")))
        lex = self.lexicon_df.withColumnRenamed("surface", "_t")
        tagged = toks.join(lex, "_t", "left").where(F.coalesce(F.col("pos"), F.lit("")) != "VERB")
        lemmas = tagged.select("_doc", "_i", F.coalesce(F.col("lemma"), F.col("_t")).alias("word"))
        kept = lemmas.join(self.lemma_stop_df, "word", "left_anti")
        gathered = kept.groupBy("_doc").agg(
            F.array_sort(F.collect_list(F.struct("_i", "word"))).alias("_pairs"))
        arrays = gathered.select("_doc", F.transform("_pairs", lambda p: p["word"]).alias(out))
        return (ided.join(arrays, "_doc", "left")
                .withColumn(out, F.coalesce(F.col(out), F.array().cast("array<string>")))
                .drop("_doc"))

    def is_plain_stop(self, token: Column) -> Column:
        if not self.literal:
            raise ValueError("the stop list is too large for literal lookups; use without_stops")
        if not self.plain_stop_words:
            return F.lit(False)
        return token.isin(*self.plain_stop_words)

    def without_plain_stops(self, df: DataFrame, token_col: str = "token") -> DataFrame:
        """Rows whose token is not a general stop word."""
        if self.literal:
            return df.where(~self.is_plain_stop(F.col(token_col)))
        stops = self.plain_stop_df.withColumnRenamed("word", token_col)
        return df.join(stops, token_col, "left_anti")


def clean_tokens(docs: DataFrame, vocab: Vocabulary, text_col: str = "review",
                 keep: Sequence[str] = ("user_id", "recipe_id", "date")) -> DataFrame:
    """``*keep, idx, token``: one row per kept lemma, ``idx`` from 0 per document."""
    arr = vocab.with_lemmas(docs.select(*keep, text_col), text_col)
    return (arr.select(*keep, F.posexplode("_toks").alias("idx", "token"))
            .select(*keep, F.col("idx").cast("int").alias("idx"), "token"))


def sequence_documents(docs: DataFrame, vocab: Vocabulary, text_col: str, order: Sequence[Column],
                       corpus: str, bounded: bool) -> DataFrame:
    """``corpus, pos, token`` of documents taken in ``order``.

    ``bounded`` documents (a top-k) are few enough for one window; otherwise
    offsets come from a distributed prefix sum.
    """
    arr = vocab.with_lemmas(docs, text_col).withColumn("_n", F.size("_toks").cast("long"))
    if bounded:
        w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        offs = arr.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    else:
        offs = ordered_prefix_sum(arr.where(F.col("_n") > 0), order, "_n", "_offset")
    return (offs.select(F.lit(corpus).alias("corpus"), "_offset",
                        F.posexplode("_toks").alias("_idx", "token"))
            .select("corpus", (F.col("_offset") + F.col("_idx")).cast("long").alias("pos"), "token"))


def corpus_name(name: str | None) -> str | None:
    """Known corpus names pass; an unknown name means ``best``."""
    if name is None:
        return None
    return name if name in CORPORA else "best"


def token_corpora(interactions: DataFrame, valid_recipes: DataFrame, vocab: Vocabulary,
                  n: int | None = 500, corpus: str | None = None) -> DataFrame:
    """``corpus, pos, token`` for the best, worst and most-reviewed corpora.

    ``best`` and ``worst`` are the review texts of the ``n`` highest and lowest
    rated raw interactions, ``most`` the ingredient texts of the ``n`` most
    reviewed recipes. ``n=None`` takes every row. ``corpus`` selects one.
    """
    wanted = [corpus_name(corpus)] if corpus else CORPORA
    bounded = n is not None
    rank = [F.asc("_rank")]
    parts = []
    for name in ("best", "worst"):
        if name in wanted:
            order = rankings.review_order(name == "best")
            if bounded:
                docs = rankings.top_rows(interactions, order, n)
                parts.append(sequence_documents(docs, vocab, "review", rank, name, True))
            else:
                parts.append(sequence_documents(interactions, vocab, "review", order, name, False))
    if "most" in wanted:
        reviews = prepare.clean_interactions(interactions)
        if bounded:
            docs = rankings.ranked_most_reviewed(reviews, valid_recipes, n)
            parts.append(sequence_documents(docs, vocab, "ingredients", rank, "most", True))
        else:
            texts = valid_recipes.groupBy("recipe_id").agg(F.min("ingredients").alias("ingredients"))
            docs = (rankings.joined_review_counts(reviews, valid_recipes).join(texts, "recipe_id")
                    .where(F.col("ingredients").isNotNull()))
            parts.append(sequence_documents(docs, vocab, "ingredients", rankings.most_reviewed_order(),
                                            "most", False))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def review_corpus(interactions: DataFrame, vocab: Vocabulary, name: str = "all") -> DataFrame:
    """One corpus of every review, ordered as the best-reviews corpus, with no limit."""
    return sequence_documents(interactions, vocab, "review", rankings.review_order(True),
                              name, bounded=False)


def first_tokens(tokens: DataFrame, corpus: str = "best", n: int = 50) -> DataFrame:
    """``pos, token`` of the first ``n`` tokens of a corpus."""
    return (tokens.where((F.col("corpus") == corpus_name(corpus)) & (F.col("pos") < n))
            .select("pos", "token").orderBy("pos"))


def _top_per_corpus(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """Rows ranked ``<= n`` per corpus; Spark pushes the limit below the shuffle."""
    rank = F.row_number().over(Window.partitionBy("corpus").orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") <= n)


def term_frequencies(tokens: DataFrame, n: int = 100) -> DataFrame:
    """``corpus, term, count``: the ``n`` most frequent tokens, first seen wins ties."""
    counts = tokens.groupBy("corpus", F.col("token").alias("term")).agg(
        F.count(F.lit(1)).alias("count"), F.min("pos").alias("_first"))
    top = _top_per_corpus(counts, n, [F.desc("count"), F.asc("_first")])
    return top.select("corpus", "term", "count")


def corpus_sizes(tokens: DataFrame, target: int = 100) -> DataFrame:
    """``corpus, n_tokens, chunk_size, n_chunks`` for chunks of about ``N / target`` tokens."""
    sizes = tokens.groupBy("corpus").agg(F.count(F.lit(1)).alias("n_tokens"))
    size = F.greatest(F.floor(F.col("n_tokens") / target), F.lit(1))
    return (sizes.withColumn("chunk_size", size.cast("long"))
            .withColumn("n_chunks", F.ceil(F.col("n_tokens") / F.col("chunk_size")).cast("long")))


def chunk_tokens(tokens: DataFrame, target: int = 100) -> DataFrame:
    """Add ``chunk = floor(pos / size)`` with ``size = max(1, N // target)`` per corpus."""
    sizes = corpus_sizes(tokens, target).select("corpus", "chunk_size")
    with_size = join_small(tokens, sizes, "corpus", known_rows=MAX_CORPORA)
    return with_size.select("corpus", "pos", "token",
                            F.floor(F.col("pos") / F.col("chunk_size")).cast("int").alias("chunk"))


def remaining_tokens(chunks: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Tokens that are not general stop words and longer than one character."""
    return vocab.without_plain_stops(chunks.where(F.length("token") > 1))


def chunk_terms(chunks: DataFrame, vocab: Vocabulary, ngram_max: int = 2) -> DataFrame:
    """``corpus, chunk, term``: unigrams and in-chunk bigrams of the remaining tokens."""
    rest = remaining_tokens(chunks, vocab)
    if ngram_max < 2:
        return rest.select("corpus", "chunk", F.col("token").alias("term"))
    paired = next_in_order(rest, ["corpus"], "pos", ["token", "chunk"])
    bigram = F.when(F.col("next_chunk") == F.col("chunk"),
                    F.concat_ws(" ", F.col("token"), F.col("next_token")))
    terms = paired.select("corpus", "chunk", F.explode(F.array("token", bigram)).alias("term"))
    return terms.where(F.col("term").isNotNull())


def top_terms_per_corpus(terms: DataFrame, n: int = 100) -> DataFrame:
    """``corpus, term, count, doc_freq`` of the ``n`` most frequent terms of ``chunk_terms``."""
    counts = terms.groupBy("corpus", "term").agg(
        F.count(F.lit(1)).alias("count"), F.count_distinct("chunk").alias("doc_freq"))
    top = _top_per_corpus(counts, n, [F.desc("count"), F.asc("term")])
    return top.select("corpus", "term", "count", "doc_freq")


def ngram_vocabulary(chunks: DataFrame, vocab: Vocabulary, n: int = 100) -> DataFrame:
    """``corpus, term, count, doc_freq`` of the ``n`` most frequent uni- and bigrams."""
    return top_terms_per_corpus(chunk_terms(chunks, vocab), n)


def term_weights(vocabulary: DataFrame, chunks: DataFrame) -> DataFrame:
    """``corpus, term, weight = ln((1 + C) / (1 + doc_freq)) + 1`` with ``C`` chunks per corpus."""
    n_chunks = chunks.groupBy("corpus").agg((F.max("chunk") + 1).alias("_chunks"))
    joined = join_small(vocabulary, n_chunks, "corpus", known_rows=MAX_CORPORA)
    weight = F.log((1.0 + F.col("_chunks")) / (1.0 + F.col("doc_freq"))) + 1.0
    return joined.select("corpus", "term", weight.alias("weight"), "count", "doc_freq")


def term_weights_tfidf_sum(chunks: DataFrame, vocab: Vocabulary, n: int = 100) -> DataFrame:
    """Cumulative TF-IDF: per chunk count x weight, L2-normalised per chunk, summed per term.

    The term table feeds both the vocabulary and the per-chunk counts, so it is
    materialised once.
    """
    terms = materialize(chunk_terms(chunks, vocab))
    vocabulary = top_terms_per_corpus(terms, n)
    weights = term_weights(vocabulary, chunks).select("corpus", "term", "weight")
    in_vocab = join_small(terms, weights, ["corpus", "term"], known_rows=n * MAX_CORPORA)
    per_chunk = in_vocab.groupBy("corpus", "chunk", "term").agg(
        (F.count(F.lit(1)) * F.first("weight")).alias("_v"))
    norm = F.sqrt(F.sum(F.col("_v") * F.col("_v")).over(Window.partitionBy("corpus", "chunk")))
    scaled = per_chunk.withColumn("_s", F.col("_v") / norm)
    summed = scaled.groupBy("corpus", "term").agg(F.sum("_s").alias("weight"))
    return join_small(weights.select("corpus", "term"), summed, ["corpus", "term"], how="left",
                      known_rows=n * MAX_CORPORA) \
        .select("corpus", "term", F.coalesce(F.col("weight"), F.lit(0.0)).alias("weight"))


def vocabulary_head(chunks: DataFrame, vocab: Vocabulary, n: int = 100, k: int = 20) -> DataFrame:
    """``corpus, term``: the first ``k`` in code-point order of the ``n`` most frequent unigrams."""
    counts = remaining_tokens(chunks, vocab).groupBy("corpus", F.col("token").alias("term")).agg(
        F.count(F.lit(1)).alias("count"))
    top = _top_per_corpus(counts, n, [F.desc("count"), F.asc("term")]).drop("_rank")
    head = _top_per_corpus(top, k, [F.asc("term")])
    return head.select("corpus", "term")


def compare_term_sets(tokens: DataFrame, chunks: DataFrame, vocab: Vocabulary, n: int = 100,
                      k: int = 20) -> DataFrame:
    """``corpus, term, region, region_size`` of the top-``k`` frequencies against the vocabulary head."""
    freq = term_frequencies(tokens, k).select("corpus", "term", F.lit(True).alias("_a"))
    head = vocabulary_head(chunks, vocab, n, k).select("corpus", "term", F.lit(True).alias("_b"))
    both = freq.join(head, ["corpus", "term"], "full_outer")
    region = (F.when(F.col("_a") & F.col("_b"), F.lit("common"))
              .when(F.col("_a"), F.lit("only_freq")).otherwise(F.lit("only_tfidf")))
    labelled = both.select("corpus", "term", region.alias("region"))
    size = F.count(F.lit(1)).over(Window.partitionBy("corpus", "region"))
    return labelled.select("corpus", "term", "region", size.alias("region_size"))


def top_terms(tokens: DataFrame, n: int = 100) -> DataFrame:
    """``term, count`` of the ``n`` most frequent tokens overall, ties by term."""
    return (tokens.groupBy(F.col("token").alias("term")).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc("term")).limit(n))


# Reference SQL (DuckDB) for the text queries, over views interactions, recipes,
# lexicon and stop_words.
def _tokens_sql(docs: str, keys: str, text_col: str) -> str:
    """Kept lemmas of ``text_col`` for each row of ``docs``: ``keys..., i, token`` (i from 1)."""
    domain = ", ".join("('" + w + "')" for w in DOMAIN_STOP_WORDS)
    return f"""
SELECT {keys}, i, token FROM (
  SELECT f.*, coalesce(l.lemma, f.tok) AS token
  FROM (SELECT {keys}, unnest(toks) AS tok, unnest(generate_series(1, len(toks))) AS i
        FROM (SELECT {keys}, regexp_extract_all(
                       regexp_replace(lower({text_col}), 'n[''’]t([^\\p{{L}}\\p{{N}}]|$)', ' \\1', 'g'),
                       '[\\p{{L}}\\p{{N}}]+') AS toks
              FROM ({docs}))) f
  LEFT JOIN lexicon l ON l.surface = f.tok
  WHERE regexp_full_match(f.tok, '\\p{{L}}+') AND length(f.tok) >= 3 AND coalesce(l.pos, '') <> 'VERB')
WHERE token NOT IN (SELECT word FROM stop_words UNION SELECT * FROM (VALUES {domain}) v(word))
"""


def _review_docs_sql(best: bool, limit: str) -> str:
    direction = "DESC" if best else "ASC"
    order = (f"rating {direction} NULLS LAST, user_id ASC NULLS LAST, recipe_id ASC NULLS LAST, "
             "date ASC NULLS LAST, review ASC NULLS LAST")
    return f"""
SELECT row_number() OVER (ORDER BY {order}) AS doc, review
FROM (SELECT * FROM interactions ORDER BY {order} {limit})
"""


def _most_docs_sql() -> str:
    from ladle.operators.rankings import MOST_REVIEWED_INGREDIENTS_SQL
    return f"""
SELECT row_number() OVER (ORDER BY nb_reviews DESC, recipe_id) AS doc, ingredients
FROM ({MOST_REVIEWED_INGREDIENTS_SQL})
"""


def _corpus_sql(name: str, docs: str, text_col: str) -> str:
    return f"""
SELECT '{name}' AS corpus, CAST(row_number() OVER (ORDER BY doc, i) - 1 AS INT) AS pos, token
FROM ({_tokens_sql(docs, "doc", text_col)})
"""


def _chunks_sql(corpora: str) -> str:
    return f"""
SELECT t.corpus, t.pos, t.token, CAST(t.pos // s.size AS INT) AS chunk
FROM ({corpora}) t JOIN (SELECT corpus, greatest(count(*) // 100, 1) AS size
                         FROM ({corpora}) GROUP BY corpus) s USING (corpus)
"""


def _terms_sql(chunks: str) -> str:
    return f"""
WITH rest AS (SELECT * FROM ({chunks})
              WHERE length(token) > 1 AND token NOT IN (SELECT word FROM stop_words)),
     led AS (SELECT *, lead(token) OVER w AS nt, lead(chunk) OVER w AS nc FROM rest
             WINDOW w AS (PARTITION BY corpus ORDER BY pos))
SELECT corpus, chunk, token AS term FROM led
UNION ALL
SELECT corpus, chunk, token || ' ' || nt FROM led WHERE nc = chunk
"""


def _vocabulary_sql(chunks: str) -> str:
    return f"""
SELECT corpus, term, count, doc_freq FROM (
  SELECT corpus, term, CAST(count(*) AS BIGINT) AS count,
         CAST(count(DISTINCT chunk) AS BIGINT) AS doc_freq,
         row_number() OVER (PARTITION BY corpus ORDER BY count(*) DESC, term) AS rk
  FROM ({_terms_sql(chunks)}) GROUP BY corpus, term)
WHERE rk <= 100
"""


def _weights_sql(chunks: str) -> str:
    return f"""
SELECT v.corpus, v.term, ln((1.0 + c.n_chunks) / (1.0 + v.doc_freq)) + 1 AS weight,
       v.count, v.doc_freq
FROM ({_vocabulary_sql(chunks)}) v
JOIN (SELECT corpus, max(chunk) + 1 AS n_chunks FROM ({chunks}) GROUP BY corpus) c USING (corpus)
"""


_CORPORA = " UNION ALL ".join([
    _corpus_sql("best", _review_docs_sql(True, "LIMIT 500"), "review"),
    _corpus_sql("worst", _review_docs_sql(False, "LIMIT 500"), "review"),
    _corpus_sql("most", _most_docs_sql(), "ingredients"),
])
_CHUNKS = _chunks_sql(_CORPORA)

CLEAN_TOKENS_SQL = f"""
SELECT user_id, recipe_id, date, CAST(row_number() OVER (PARTITION BY _doc ORDER BY i) - 1 AS INT) AS idx,
       token
FROM ({_tokens_sql("SELECT *, row_number() OVER () AS _doc FROM interactions WHERE review IS NOT NULL",
                   "_doc, user_id, recipe_id, date", "review")})
"""

APPROX_TERM_FREQUENCIES_SQL = f"""
SELECT token AS term, CAST(count(*) AS BIGINT) AS approx_count FROM ({CLEAN_TOKENS_SQL})
GROUP BY token ORDER BY approx_count DESC, term LIMIT 100
"""

TOKEN_CORPORA_SQL = _CORPORA

FIRST_TOKENS_SQL = f"SELECT pos, token FROM ({_CORPORA}) WHERE corpus = 'best' AND pos < 50 ORDER BY pos"

TERM_FREQUENCIES_SQL = f"""
SELECT corpus, term, count FROM (
  SELECT corpus, token AS term, CAST(count(*) AS BIGINT) AS count,
         row_number() OVER (PARTITION BY corpus ORDER BY count(*) DESC, min(pos)) AS rk
  FROM ({_CORPORA}) GROUP BY corpus, token)
WHERE rk <= 100
"""

CHUNK_TOKENS_SQL = _CHUNKS

NGRAM_VOCABULARY_SQL = _vocabulary_sql(_CHUNKS)

TERM_WEIGHTS_SQL = f"SELECT corpus, term, weight FROM ({_weights_sql(_CHUNKS)})"

TERM_WEIGHTS_TFIDF_SUM_SQL = f"""
WITH w AS ({_weights_sql(_CHUNKS)}),
     v AS (SELECT t.corpus, t.chunk, t.term, count(*) * any_value(w.weight) AS val
           FROM ({_terms_sql(_CHUNKS)}) t JOIN w USING (corpus, term) GROUP BY 1, 2, 3),
     n AS (SELECT *, sqrt(sum(val * val) OVER (PARTITION BY corpus, chunk)) AS norm FROM v),
     s AS (SELECT corpus, term, sum(val / norm) AS weight FROM n GROUP BY corpus, term)
SELECT w.corpus, w.term, coalesce(s.weight, 0.0) AS weight
FROM w LEFT JOIN s USING (corpus, term)
"""

VOCABULARY_HEAD_SQL = f"""
SELECT corpus, term FROM (
  SELECT corpus, term, row_number() OVER (PARTITION BY corpus ORDER BY term) AS rk2 FROM (
    SELECT corpus, token AS term,
           row_number() OVER (PARTITION BY corpus ORDER BY count(*) DESC, token) AS rk
    FROM ({_CHUNKS}) WHERE length(token) > 1 AND token NOT IN (SELECT word FROM stop_words)
    GROUP BY corpus, token)
  WHERE rk <= 100)
WHERE rk2 <= 20
"""

COMPARE_TERM_SETS_SQL = f"""
WITH a AS (SELECT corpus, term FROM (
             SELECT corpus, token AS term,
                    row_number() OVER (PARTITION BY corpus ORDER BY count(*) DESC, min(pos)) AS rk
             FROM ({_CORPORA}) GROUP BY corpus, token) WHERE rk <= 20),
     b AS ({VOCABULARY_HEAD_SQL}),
     u AS (SELECT coalesce(a.corpus, b.corpus) AS corpus, coalesce(a.term, b.term) AS term,
                  CASE WHEN a.term IS NOT NULL AND b.term IS NOT NULL THEN 'common'
                       WHEN a.term IS NOT NULL THEN 'only_freq' ELSE 'only_tfidf' END AS region
           FROM a FULL OUTER JOIN b ON a.corpus = b.corpus AND a.term = b.term)
SELECT corpus, term, region, CAST(count(*) OVER (PARTITION BY corpus, region) AS BIGINT) AS region_size
FROM u
"""

FULL_REVIEW_TERM_WEIGHTS_SQL = f"""
SELECT term, count, doc_freq, weight
FROM ({_weights_sql(_chunks_sql(_corpus_sql("all", _review_docs_sql(True, ""), "review")))})
"""
