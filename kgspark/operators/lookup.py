"""Cross-table look-ups and joins of cleaning and enrichment steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_first(df: DataFrame, other: DataFrame, key: str, cols: list[str], order: list[str],
                 other_key: str | None = None) -> DataFrame:
    """Add ``cols`` of the first matching row of ``other`` (by ``order``, NULL last) to each row of
    ``df``. ``other`` is reduced to one row per key before the join, so the join never adds
    rows and a key repeated many times in ``other`` is one row."""
    ok = other_key or key
    first = [part for c in order for part in (F.isnull(c).alias(f"no_{c}"), F.col(c))]
    best = other.groupBy(F.col(ok).alias(key)).agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*first)).alias("_first"))
    return df.join(best, key, "left").select(*df.columns, *[F.col(f"_first.{c}").alias(c) for c in cols])


def denormalize(base: DataFrame, joins: list[tuple[DataFrame, str | list[str]]], cols: list[str] | None = None
                ) -> DataFrame:
    """A chain of left joins from ``base`` (each table with its join key), then a projection."""
    out = base
    for table, key in joins:
        out = out.join(table, key, "left")
    return out.select(*cols) if cols else out


def prune_orphans(df: DataFrame, enriched: Column, parent: DataFrame, key: str, flag: str) -> DataFrame:
    """Drop a row only when it both lacks enrichment (``enriched`` is false or NULL) and has
    no parent row with its key. Column ``flag`` tells of each row left whether it has one."""
    parents = parent.select(key).distinct().withColumn(flag, F.lit(True))
    marked = df.join(parents, key, "left").withColumn(flag, F.coalesce(flag, F.lit(False)))
    return marked.where(F.col(flag) | F.coalesce(enriched, F.lit(False)))
