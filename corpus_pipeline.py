"""From raw documents to token ids: the corpus pipeline.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame; its result is written and read
again as the next stage's documents. All stages but the last return the columns of
``documents``; the last returns each document's tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kgspark.config import job_dir, read_table
from kgspark.llm import byte_bpe, decontaminate, exact_dedup, language_id, simhash


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language cannot be told: those without a single letter."""
    return language_id.drop_undetermined(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return simhash.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a question of the benchmark table."""
    return decontaminate.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of every document that is left."""
    return byte_bpe.encode_documents(docs, byte_bpe.read_rank_file())


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``root``; every stage's result stays
    in the run's own folder below the shared checkpoint folder."""
    out = job_dir(spark, "corpus-pipeline")
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, root).write.parquet(f"{out}/stage-{number}")
        docs = spark.read.parquet(f"{out}/stage-{number}")
    return docs
