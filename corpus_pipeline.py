"""Clean a document table and pack it into training sequences, stage by stage.

Each stage takes the documents that the one before it kept, does its work and
hands the rest on through a Parquet table in the shared folder, so a lost
executor or a restart costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladle.llm import packing, passages, pii, similar
from ladle.llm.jobs import judge_quality, rank_file
from ladle.session import remove_own_folder, run_id, shared_path
from ladle.sources.tables import load_table


def _leave_others_alone(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Let ``stage`` see only doc_id, text and n_chars; the other columns pass unchanged, whatever their names."""
    seen = [c for c in docs.columns if c in ("doc_id", "text", "n_chars")]
    others = [c for c in docs.columns if c not in seen]
    if not others:
        return stage(docs).select(*docs.columns)
    done = stage(docs.select(*seen, F.struct(*others).alias("_others")))
    return done.select(*seen, "_others.*").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules.

    Null and empty texts have no words and are dropped; repeated rows are judged alike.
    """
    return _leave_others_alone(docs, lambda d: judge_quality(spark, sf_dir, d).where("kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest doc_id.

    Of repeated rows one stays. Texts without words are all kept.
    """
    return similar.drop_similar(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages that stand in several places out of the texts.

    Every row stays, with an empty text if nothing is left; null texts stay
    null. Repeated rows are copies of each other and lose their long passages.
    """
    return _leave_others_alone(docs, passages.remove_repeated)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by the name of its kind.

    Every row stays; null and empty texts and repeated rows need no special care.
    """
    return _leave_others_alone(docs, pii.mask_identifiers)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the texts into tokens and pack them into sequences of 1024.

    A sequence's tokens are the ``ids`` of its rows in order of ``offset``. A
    null or empty text gives one piece with the end token alone; repeated rows
    are packed one by one.
    """
    return packing.pack(packing.cut_pieces(docs, rank_file()))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", remove_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the packed pieces."""
    docs = load_table(spark, sf_dir, "documents")
    folder = shared_path(spark, "pipeline", run_id())
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        if number:
            remove_own_folder(spark, f"{folder}/{number - 1}")
        docs = spark.read.parquet(path)
    return docs
