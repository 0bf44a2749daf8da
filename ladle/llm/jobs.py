"""One function ``(spark, dataset_folder) -> DataFrame`` per operator, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladle.llm import chat, language, lexical, manifest, nearest, packing, passages, pii, quality, segment, similar, suffixes, toxicity
from ladle.sources.tables import load_table


def rank_file() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every token of every document lies in the packed training sequences."""
    pieces = packing.cut_pieces(load_table(spark, root, "documents"), rank_file())
    placed = packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def _digest(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in every document: counts by format and the positions of all spans."""
    found = pii.find_identifiers(load_table(spark, root, "documents"))
    kinds = F.col("base")["kind"]
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(_digest(F.col("base")), 256).alias("base_sha256"),
                        _digest(F.col("spans")).alias("spans"))


def judge_quality(spark: SparkSession, root: str, docs: DataFrame | None = None) -> DataFrame:
    """Text statistics and the verdict of the quality rules for every document."""
    docs = load_table(spark, root, "documents") if docs is None else docs
    trusted = load_table(spark, root, "labels").where("quality = 1")
    return quality.apply_rules(docs, quality.fit_ratio(docs, trusted))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality verdict as a report, without the texts."""
    docs = load_table(spark, root, "documents").select("doc_id", "text")
    return judge_quality(spark, root, docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "score")


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return similar.group_similar(load_table(spark, root, "documents"))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document stand elsewhere too, and a digest of what is left."""
    cleaned = passages.remove_repeated(load_table(spark, root, "documents").select("doc_id", "text"))
    # The remaining words joined by one space, also where nothing was removed.
    words = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(words), 256).alias("kept_sha256"))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is of low quality, and toxic, by a chain of two classifiers."""
    docs = load_table(spark, root, "documents")
    labels = load_table(spark, root, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    categories = ["low_quality", "toxic"]
    models = toxicity.fit_chain(docs, labels, categories)
    scores = toxicity.score_chain(docs, models, categories)
    return scores.select("doc_id", F.col("low_quality").alias("p_low_quality"), F.col("toxic").alias("p_toxic"),
                         (F.col("toxic") >= models[-1].cut).alias("toxic"))


def sample_segmentations(spark: SparkSession, root: str) -> DataFrame:
    """A sampled SentencePiece segmentation of every document, and a digest of the text decoded from it."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = segment.decode(segment.encode(load_table(spark, root, "documents"), model), model)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_pieces"),
                          F.crc32("ids").alias("ids_crc32"), F.sha2("text", 256).alias("decoded_sha256"))


def search_nearest(spark: SparkSession, root: str) -> DataFrame:
    """The ten embeddings with the highest product for every hundredth one."""
    return nearest.top_products(load_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def score_language(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document by word counts and by the trained model."""
    return language.score_texts(load_table(spark, root, "documents"))


def check_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations, read them back, and report digests of what was read."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    read = chat.read_conversations(chat.format_conversations(conversations, vocabulary), vocabulary)
    turns = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                       F.length("trained_text").cast("long").alias("loss_chars"), F.sha2("trained_text", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def list_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every document's leaf and proof in a Merkle tree, and whether a copy with some altered rows still passes."""
    docs = load_table(spark, root, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    # The copy to test against the manifest: n_chars is off by one in about every seventh row.
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.col("n_chars").cast("decimal(20,0)") + 1).otherwise(F.col("n_chars"))
    leaves = docs.select("doc_id", "lang", manifest.field_digest([F.col(c) for c in docs.columns]).alias("digest"),
                         manifest.field_digest([F.col("doc_id"), F.col("source"), F.col("lang"), altered, F.col("text")]).alias("copy"))
    proven = manifest.prove(leaves, group="lang", order="doc_id").withColumn("folded_root", manifest.fold(F.col("copy"), F.col("path")))
    return proven.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root",
                         F.sha2(manifest.siblings(F.col("path")), 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))


def search_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return lexical.rank_documents(load_table(spark, root, "documents"), load_table(spark, root, "benchmark"))


def remove_copied_bytes(spark: SparkSession, root: str) -> DataFrame:
    """How many bytes of every document stand in an earlier one too, and a digest of the others."""
    cleaned = suffixes.remove_copied(load_table(spark, root, "documents"))
    return cleaned.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                          F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
