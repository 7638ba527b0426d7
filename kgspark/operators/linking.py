"""Linking entities across sources: canonical links to a catalogue, links by agreeing key
properties, and completion of missing properties from a linked source."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.iri import KB_HOST_PATTERN, kb_id_from_iri
from ..functions.text import strip_accents, trim_ws
from ..terms import TRIPLE_COLUMNS


def canonical_links(df: DataFrame, col: str, base: str, pattern: str = KB_HOST_PATTERN,
                    ids: DataFrame | None = None) -> DataFrame:
    """Add ``kb_id`` (recovered from any spelling of a catalogue IRI in ``col``), the
    canonical IRI ``base + kb_id``, and, when a table of catalogue ``ids`` (column ``id``)
    is given, ``in_catalog``."""
    out = df.withColumn("kb_id", kb_id_from_iri(F.col(col), pattern)).withColumn(
        "canonical_iri", F.when(F.col("kb_id").isNotNull(), F.concat(F.lit(base), F.col("kb_id"))))
    if ids is None:
        return out
    known = ids.select(F.col("id").alias("kb_id")).distinct().withColumn("_in", F.lit(True))
    return out.join(known, "kb_id", "left").withColumn("in_catalog", F.coalesce("_in", F.lit(False))).drop("_in")


def normalize_key(c: Column) -> Column:
    """Trimmed, lower-cased, accent-free text for comparing key values."""
    return strip_accents(F.lower(trim_ws(c)))


def _keys(g: DataFrame, subjects: DataFrame, keys: list[str]) -> DataFrame:
    parts = [
        g.filter(F.col("p") == p).join(subjects, "s", "left_semi").select("s", normalize_key(F.col("o")).alias(f"_k{i}"))
        for i, p in enumerate(keys)
    ]
    return reduce(lambda a, b: a.join(b, "s"), parts).distinct()


def split_join(left: DataFrame, right: DataFrame, keys: list[str], spread: str, most: int = 100_000) -> DataFrame:
    """Inner join on ``keys`` in which a key with more than ``most`` rows on the left is dealt to
    several tasks: its left rows by the hash of column ``spread``, its right rows to each of them.

    Only the frequent keys are sent to all workers: at most one for every ``most`` rows of the left.
    """
    tasks = F.ceil(F.col("count") / most).cast("int").alias("_tasks")
    frequent = left.groupBy(*keys).count().where(F.col("count") > most).select(*keys, tasks)
    shares = F.coalesce("_tasks", F.lit(1))
    dealt = left.join(F.broadcast(frequent), keys, "left").withColumn(
        "_task", F.pmod(F.xxhash64(spread), shares).cast("int")).drop("_tasks")
    copied = right.join(F.broadcast(frequent), keys, "left").withColumn(
        "_task", F.explode(F.sequence(F.lit(0), shares - 1))).drop("_tasks")
    return dealt.join(copied, [*keys, "_task"]).drop("_task")


def link_by_keys(g: DataFrame, left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """(left_iri, right_iri) for entities whose key properties all agree after
    normalisation; ``left`` and ``right`` hold the candidate subjects (column ``s``).
    Entities lacking a key are skipped; several values of a key give several chances. The pairs of
    a very common name are found by several tasks."""
    lk = _keys(g, left, keys).withColumnRenamed("s", "left_iri")
    rk = _keys(g, right, keys).withColumnRenamed("s", "right_iri")
    pairs = split_join(lk, rk, [f"_k{i}" for i in range(len(keys))], "left_iri")
    return pairs.select("left_iri", "right_iri").distinct()


def complete_missing(g: DataFrame, links: DataFrame, props: list[str]) -> DataFrame:
    """Triples copying each property in ``props`` from the right entity of a link to the
    left one, only where the left entity has no triple of that property."""
    rel = g.filter(F.col("p").isin(props))
    right_vals = links.join(rel.withColumnRenamed("s", "right_iri"), "right_iri")
    left_has = rel.select(F.col("s").alias("left_iri"), "p").distinct()
    added = right_vals.join(left_has, ["left_iri", "p"], "left_anti")
    return added.select(F.col("left_iri").alias("s"), "p", "o", "o_kind", "o_dt", "o_lang").select(
        *TRIPLE_COLUMNS).distinct()
