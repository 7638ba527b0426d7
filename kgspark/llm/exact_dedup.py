"""Exact deduplication in native DataFrame operations, split by how often a text occurs.

A Misra-Gries pass over the text digests finds the few that may hold a large share of all rows.
Their exact counts are then taken, and the confirmed ones are broadcast, so rows of a very common
text are decided where they are read and never meet in one task. All other digests are grouped
by an ordinary shuffle, in which no group is large.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kgspark.config import cut_lineage, job_dir, read_table


def text_digest(text: Column) -> Column:
    """SHA-256, as lower-case hex, of the text with only A-Z lower-cased; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    is_ascii = F.octet_length(text) == F.char_length(text)
    folded = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.sha2(folded, 256)


def frequent_digests(rows: DataFrame, counters: int, winners: int) -> DataFrame:
    """Digests held by more than ``1 / counters`` of all rows, at most ``winners`` of them,
    with their exact statistics: ``text_sha256, group_size, keep``.

    ``approx_top_k`` keeps Misra-Gries counters: a digest above that share is always among
    them, with an estimated count. The second pass replaces the estimates by true counts.
    """
    tracked = rows.agg(
        F.expr(f"approx_top_k(text_sha256, {winners}, {counters})").alias("top"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    candidates = tracked.select(F.explode("top.item").alias("text_sha256"), "n_rows")
    return (
        rows.join(F.broadcast(candidates), "text_sha256")
        .groupBy("text_sha256")
        .agg(*_group_columns(), F.first("n_rows").alias("n_rows"))
        .where((F.col("group_size") > 1) & (F.col("group_size") > F.col("n_rows") / counters))
        .drop("n_rows")
    )


def _group_columns() -> tuple[Column, Column]:
    return (
        F.count(F.lit(1)).alias("group_size"),
        F.max(F.struct("doc_id", "row_id")).alias("keep"),
    )


def exact_dedup(docs: DataFrame, counters: int = 8192, winners: int = 1000) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``), dropped ones included:
    ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical after lower-casing A-Z. Of equal texts the row with the
    largest ``doc_id`` stays; NULL ids rank lowest. Of repeated rows with one id exactly one
    stays. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    digests = job_dir(spark, "text-digests")
    docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256")).withColumn(
        "row_id", F.monotonically_increasing_id()
    ).write.parquet(digests)
    rows = spark.read.parquet(digests)

    frequent = F.broadcast(cut_lineage(frequent_digests(rows, counters, winners)))
    of_frequent = rows.join(frequent, "text_sha256")
    same_text = Window.partitionBy("text_sha256")
    of_rest = (
        rows.join(frequent, "text_sha256", "left_anti")
        .withColumn("group_size", F.count(F.lit(1)).over(same_text))
        .withColumn("keep", F.max(F.struct("doc_id", "row_id")).over(same_text))
    )
    return of_frequent.unionByName(of_rest).select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_id") == F.col("keep.row_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text, all columns kept."""
    kept = exact_dedup(docs).where("kept").select("doc_id", "text_sha256")
    keyed = docs.select(F.struct("*").alias("row"), text_digest(F.col("text")).alias("digest"))
    same_row = keyed["row.doc_id"].eqNullSafe(kept["doc_id"]) & (
        keyed["digest"] == kept["text_sha256"]
    )
    return keyed.join(kept, same_row, "left_semi").dropDuplicates(["digest"]).select("row.*")


def deduplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are copies of which, over the whole ``documents`` table."""
    return exact_dedup(read_table(spark, root, "documents"))


#: The same result in plain SQL, for tables whose document ids are unique.
EXACT_DEDUP_SQL = """
WITH digests AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                    'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = max(doc_id) OVER same_text AS kept,
       text_sha256
FROM digests
WINDOW same_text AS (PARTITION BY text_sha256)
"""
