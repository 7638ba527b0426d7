"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A change is a row with a sign: an inserted document counts +1, a deleted one -1, and a revised
count is the old one with -1 and the new one with +1. A batch is summed before it is stored, so
totals are sums over small tables and no document is ever counted again.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kgspark.config import job_dir, read_table
from kgspark.llm.byte_bpe import RANK_FILE, SPLIT_PATTERN, read_rank_file

_KEYS = ["source", "lang", "tokenizer"]
_COMMITS = "batch_id string, attempt string, committed_at timestamp"


@lru_cache(maxsize=2)
def _encoding(rank_file: bytes, pattern: str) -> tiktoken.Encoding:
    ranks = {}
    for line in rank_file.splitlines():
        token, rank = line.split()
        ranks[base64.b64decode(token)] = int(rank)
    return tiktoken.Encoding("counts", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def token_count(text: Column, spark: SparkSession, rank_file: bytes) -> Column:
    """The number of tokens in a whole text; NULL counts as empty."""
    shared = spark.sparkContext.broadcast(rank_file)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = _encoding(shared.value, SPLIT_PATTERN).encode_ordinary
        for texts in batches:
            yield pd.Series([len(encode(text)) for text in texts], dtype="int64")

    return count(F.coalesce(text, F.lit("")))


def batch_delta(changes: DataFrame) -> DataFrame:
    """Sum a batch of changes (``source, lang, tokenizer, sign, n_tokens``) to one row for each
    key: ``documents, tokens``. NULL keys are a group of their own; NULL counts are zero."""
    return changes.groupBy(*_KEYS).agg(
        F.coalesce(F.sum("sign"), F.lit(0)).cast("long").alias("documents"),
        F.coalesce(F.sum(F.col("sign") * F.col("n_tokens")), F.lit(0)).cast("long").alias("tokens"),
    )


def _commits(spark: SparkSession, folder: str) -> DataFrame:
    """The first commit of every batch; none while nothing has been committed."""
    try:
        stored = spark.read.schema(_COMMITS).parquet(f"{folder}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], _COMMITS)
    first = F.min(F.struct("committed_at", "attempt")).alias("first")
    return stored.groupBy("batch_id").agg(first).select("batch_id", "first.attempt")


def commit_batch(changes: DataFrame, folder: str, batch_id: str) -> bool:
    """Add a batch of changes to the totals in ``folder``, once whatever the number of calls.

    The batch's sums are written under a name of this attempt and count only when a commit
    record names it. The record is a single row in a single file, so a job that stops half-way
    leaves nothing that is read. If two attempts both finish, the first record wins. Returns
    whether this call stored the batch.
    """
    spark = changes.sparkSession
    if not _commits(spark, folder).where(F.col("batch_id") == batch_id).isEmpty():
        return False
    attempt = f"a-{uuid.uuid4().hex}"
    batch_delta(changes).write.parquet(f"{folder}/deltas/attempt={attempt}")
    record = spark.range(1).select(
        F.lit(batch_id).alias("batch_id"),
        F.lit(attempt).alias("attempt"),
        F.current_timestamp().alias("committed_at"),
    )
    record.coalesce(1).write.mode("append").parquet(f"{folder}/commits")
    return True


def totals(spark: SparkSession, folder: str) -> DataFrame:
    """Current totals: ``source, lang, tokenizer, documents, tokens``. Keys whose documents are
    all gone are left out; a folder without commits gives no rows."""
    commits = _commits(spark, folder)
    if commits.isEmpty():
        empty = "source string, lang string, tokenizer string, documents long, tokens long"
        return spark.createDataFrame([], empty)
    deltas = spark.read.parquet(f"{folder}/deltas")
    summed = deltas.join(commits, "attempt").groupBy(*_KEYS)
    return summed.agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
    ).where("documents <> 0 OR tokens <> 0")


def document_token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Token totals of the whole ``documents`` table.

    Documents first enter with an estimate of four bytes a token, so totals exist at once; the
    second batch revises every estimate to the exact count.
    """
    folder = job_dir(spark, "token-totals")
    docs = read_table(spark, root, "documents").select(
        "source", "lang", F.lit(RANK_FILE).alias("tokenizer"), "text"
    )
    estimate = F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / 4)
    inserted = docs.select(*_KEYS, F.lit(1).alias("sign"), estimate.alias("n_tokens"))
    commit_batch(inserted, folder, "ingest")
    exact = token_count(F.col("text"), spark, read_rank_file())
    counted = docs.select(*_KEYS, estimate.alias("old"), exact.alias("new"))
    revised = counted.select(
        *_KEYS, F.expr("stack(2, -1, old, 1, new) AS (sign, n_tokens)")
    )
    commit_batch(revised, folder, "exact-counts")
    return totals(spark, folder)
