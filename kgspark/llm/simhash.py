"""SimHash near-duplicates with a pigeonring filter.

Fingerprints are cut into consecutive segments on a ring. If two fingerprints differ in at most
``max_bits`` bits, then from some segment on, the first segments of the chain stay within a
proportional budget: after ``k`` of ``m`` segments at most ``k * max_bits / m`` bits differ.
With five segments and four bits, the first segment is equal and the second differs in at most
one bit. These two links form the key of an equi-join, the others filter its pairs, and only
pairs that pass the whole chain get the full distance check.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kgspark.config import job_dir, read_table
from kgspark.llm.components import connected_components

#: Segment widths from the lowest bit up; with one segment more than differing bits,
#: the first segment of a passing chain is always equal.
WIDTHS = (13, 13, 13, 13, 12)
MAX_BITS = len(WIDTHS) - 1
_STARTS = tuple(sum(WIDTHS[:k]) for k in range(len(WIDTHS)))


def fingerprint(text: str, shingle_words: int = 4) -> int:
    """The 64-bit SimHash of a whole text: a bit is set if it is set in over half of the
    hashes of its word shingles, repeats included. Texts with fewer words are one shingle,
    texts without words give zero."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, 42)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    spans = zip((ends - lengths).tolist(), ends[shingle_words - 1 :].tolist(), strict=False)
    shingles = [joined[a:b] for a, b in spans]
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, len(shingles)
    )
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(shingles)
    return int(np.packbits(majority, bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: Column, shingle_words: int = 4) -> Column:
    """The fingerprint of a text column as a signed 64-bit number; NULL counts as empty."""

    @F.pandas_udf("long")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
            yield pd.Series(found.view(np.int64))

    return of_batch(F.coalesce(text, F.lit("")))


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _segment(k: int) -> int:
    return ((1 << WIDTHS[k]) - 1) << _STARTS[k]


def _chain_holds(start: Column, differing: Column) -> Column:
    """Whether the chain from segment ``start`` stays within budget at every length."""
    m = len(WIDTHS)
    holds = F.bit_count(differing) <= MAX_BITS
    for length in range(3, m):
        masks = [
            F.lit(_signed(sum(_segment((first + k) % m) for k in range(length))))
            for first in range(m)
        ]
        mask = F.element_at(F.array(*masks), start + 1)
        holds = (F.bit_count(differing.bitwiseAND(mask)) <= length * MAX_BITS // m) & holds
    return holds


def near_links(prints: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of the distinct fingerprints ``prints`` (column ``print``) that differ
    in at most four bits; a pair may appear more than once.

    Both links of the key are one number: the two segments. Segments that differ in one bit
    have different parity, so only the odd ones are also listed under their neighbours.
    """
    m = len(WIDTHS)
    own, around = [], []
    for first in range(m):
        second = (first + 1) % m
        key = F.col("print").bitwiseAND(F.lit(_signed(_segment(first) | _segment(second))))
        own.append(F.struct(F.lit(first).alias("start"), key.alias("key")))
        odd = F.bit_count(key.bitwiseAND(F.lit(_signed(_segment(second))))) % 2 == 1
        near = F.array(
            *[
                F.struct(
                    F.lit(first).alias("start"),
                    key.bitwiseXOR(F.lit(_signed(1 << (_STARTS[second] + bit)))).alias("key"),
                )
                for bit in range(WIDTHS[second])
            ]
        )
        around.append(F.when(odd, near).otherwise(F.slice(near, 1, 0)))
    listed = prints.select("print", F.inline(F.array(*own)))
    left = listed.withColumnRenamed("print", "a")
    probes = listed.select("start", "key", F.col("print").alias("b"), F.lit(True).alias("equal"))
    flipped = prints.select("print", F.inline(F.flatten(F.array(*around)))).select(
        "start", "key", F.col("print").alias("b"), F.lit(False).alias("equal")
    )
    right = probes.unionByName(flipped)
    differing = left["a"].bitwiseXOR(right["b"])
    return left.join(
        right,
        (left["start"] == right["start"])
        & (left["key"] == right["key"])
        & (~right["equal"] | (left["a"] < right["b"]))
        & _chain_holds(left["start"], differing),
    ).select("a", "b")


def near_dedup(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``) with its group of near-copies:
    ``doc_id, fingerprint, component_id, text_key``.

    Documents are linked when their fingerprints differ in at most four bits, and
    ``component_id`` is the smallest id reachable over links, NULL ids aside. Empty texts have
    fingerprint zero and are linked like any other. Equal fingerprints are searched as one,
    so large groups of copies add no pairs. ``text_key`` is a hash of the text that tells rows
    with a repeated id apart.
    """
    spark = docs.sparkSession
    stored = job_dir(spark, "fingerprints")
    docs.select(
        "doc_id",
        fingerprint_column(F.col("text"), shingle_words).alias("print"),
        F.xxhash64("text").alias("text_key"),
    ).write.parquet(stored)
    rows = spark.read.parquet(stored)
    groups = rows.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    stars = connected_components(near_links(groups.select("print")))
    linked = groups.join(stars, groups["print"] == stars["node"], "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component")
    )
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_print = linked.join(smallest, "component").select("print", "component_id")
    return rows.join(of_print, "print").select(
        "doc_id",
        F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        "component_id",
        "text_key",
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near-copies: the one with the smallest id.
    All columns are kept; rows without an id stay."""
    dropped = near_dedup(docs).where("doc_id <> component_id")
    gone = (docs["doc_id"] == dropped["doc_id"]) & (
        F.xxhash64(docs["text"]) == dropped["text_key"]
    )
    return docs.join(dropped, gone, "left_anti")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-copies over the whole ``documents`` table."""
    return near_dedup(read_table(spark, root, "documents")).drop("text_key")
