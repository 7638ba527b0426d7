"""Grouped aggregates, distinct values and orderings over result tables.

These are thin, named compositions of ``groupBy().agg()`` with Spark's partial and final
aggregation, kept so that a result table is summarised the same way everywhere: counts of
bound values, exact distinct counts, sums and means, filters on aggregates, one sample
value per group, sorted distinct lists and joined strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import trim_ws


def count_by(b: DataFrame, keys: list[str], var: str | None = None, name: str = "n") -> DataFrame:
    """Rows per group, or bound (non-NULL) values of ``var`` per group; global when ``keys``
    is empty."""
    agg = F.count("*") if var is None else F.count(F.col(var))
    return b.groupBy(*keys).agg(agg.alias(name))


def count_distinct_by(b: DataFrame, keys: list[str], vars_: list[str]) -> DataFrame:
    """One exact distinct count per variable (``n_<var>``), NULLs not counted."""
    return b.groupBy(*keys).agg(*[F.count_distinct(F.col(v)).alias(f"n_{v}") for v in vars_])


def sum_avg_by(b: DataFrame, keys: list[str | Column], var: str) -> DataFrame:
    """Sum and mean of ``var`` per group; keys may be computed columns (a zone, a day)."""
    return b.groupBy(*keys).agg(F.sum(var).alias(f"sum_{var}"), F.avg(var).alias(f"avg_{var}"))


def having(grouped: DataFrame, cond: Column) -> DataFrame:
    """A filter on aggregated values."""
    return grouped.filter(cond)


def sample_by(b: DataFrame, keys: list[str], vars_: list[str]) -> DataFrame:
    """One repeatable value of each variable per group: the smallest non-NULL one, chosen
    independently per variable."""
    return b.groupBy(*keys).agg(*[F.min(F.col(v)).alias(v) for v in vars_])


def group_concat(b: DataFrame, keys: list[str], var: str, sep: str = ", ", name: str | None = None) -> DataFrame:
    """The distinct non-NULL values of ``var`` per group, sorted, joined with ``sep``, and
    their number (``n_<name>``)."""
    name = name or var
    g = b.groupBy(*keys).agg(F.array_sort(F.collect_set(F.col(var))).alias("_v"))
    return g.select(*keys, F.array_join("_v", sep).alias(name), F.size("_v").cast("int").alias(f"n_{name}"))


def collect_by(df: DataFrame, keys: list[str], var: str, first: str | None = None) -> DataFrame:
    """The distinct non-NULL values of ``var`` per group as a sorted list. With ``first``, values are
    ordered by the smallest ``first`` they occur with, then by themselves.

    Values are reduced to one row each before they are gathered, so that a group with most of all
    rows gathers its distinct values only."""
    order = F.min(first) if first else F.lit(0)
    values = df.where(F.col(var).isNotNull()).groupBy(*keys, var).agg(order.alias("_first"))
    pairs = F.array_sort(F.collect_list(F.struct("_first", var)))
    return values.groupBy(*keys).agg(pairs[var].alias(var))


def facet_values(df: DataFrame, col: str, sep: str = ",", id_col: str | None = None) -> DataFrame:
    """Distinct values of a column after splitting packed values on ``sep`` (trimmed, empty
    parts dropped), with the number of rows (or of distinct ``id_col``) holding each."""
    parts = df.select(*([id_col] if id_col else []), F.explode(F.split(F.col(col), sep)).alias("_p")).select(
        *([id_col] if id_col else []), trim_ws("_p").alias("facet_value")).filter(F.col("facet_value") != "")
    n = F.count_distinct(F.col(id_col)) if id_col else F.count("*")
    return parts.groupBy("facet_value").agg(n.alias("n"))


def distinct(b: DataFrame, vars_: list[str]) -> DataFrame:
    """Distinct projection on some variables."""
    return b.select(*vars_).distinct()


def order_keys(keys: list[tuple[str | Column, str]]) -> list[Column]:
    """Sort columns from (expression, ``asc`` or ``desc``) pairs with unbound values lowest:
    NULL first ascending and last descending."""
    out = []
    for k, direction in keys:
        c = F.col(k) if isinstance(k, str) else k
        out.append(c.asc_nulls_first() if direction == "asc" else c.desc_nulls_last())
    return out


def disambiguate(df: DataFrame, name: str, order: str) -> DataFrame:
    """Add ``_1``, ``_2``, ... to a name shared by several rows, numbered in ``order``; names
    held by one row stay as they are. Meant for bounded lists (sites, stations), since all
    rows of one name are numbered in one window partition."""
    w = Window.partitionBy(name)
    n = F.count("*").over(w)
    k = F.row_number().over(w.orderBy(order))
    new = F.when(F.col(name).isNotNull() & (n > 1), F.concat(F.col(name), F.lit("_"), k.cast("string")))
    return df.withColumn(name, F.coalesce(new, F.col(name)))
