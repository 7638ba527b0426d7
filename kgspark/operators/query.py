"""Filters over result tables: facets, typed comparisons and text search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_accents, try_cast


def faceted_filter(any_of: dict[str, list] | None = None, all_of: dict[str, list] | None = None,
                   ranges: dict[str, tuple] | None = None, text: dict[str, str] | None = None) -> Column:
    """One filter for a search request: AND across facets, OR within an ``any_of`` facet, AND
    within an ``all_of`` facet over array columns, inclusive ranges, and accent- and
    case-insensitive substring text. A facet given as empty (or None) is skipped; a NULL
    value fails its facet."""
    cond = F.lit(True)
    for col, values in (any_of or {}).items():
        if values:
            cond = cond & F.coalesce(F.col(col).isin(list(values)), F.lit(False))
    for col, values in (all_of or {}).items():
        for v in values or []:
            cond = cond & F.coalesce(F.array_contains(F.col(col), v), F.lit(False))
    for col, bounds in (ranges or {}).items():
        if bounds is None:
            continue
        lo, hi = bounds
        if lo is not None:
            cond = cond & F.coalesce(F.col(col) >= lo, F.lit(False))
        if hi is not None:
            cond = cond & F.coalesce(F.col(col) <= hi, F.lit(False))
    for col, q in (text or {}).items():
        if q:
            folded = strip_accents(F.lower(F.lit(q)))
            cond = cond & F.coalesce(strip_accents(F.lower(F.col(col))).contains(folded), F.lit(False))
    return cond


def text_search(df: DataFrame, cols: list[str], q: str) -> DataFrame:
    """Rows where any of ``cols`` contains ``q``, ignoring case and accents."""
    folded = strip_accents(F.lower(F.lit(q)))
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(strip_accents(F.lower(F.col(c))).contains(folded), F.lit(False))
    return df.filter(cond)


def to_table(b: DataFrame, types: dict[str, str], defaults: dict | None = None) -> DataFrame:
    """Project result variables to flat typed columns: a bad number becomes NULL (or its
    default), and booleans are true for ``true`` or ``1``."""
    defaults = defaults or {}
    cols = []
    for name, t in types.items():
        c = F.col(name)
        if t == "boolean":
            v = F.lower(F.trim(c)).isin("true", "1")
            v = F.when(c.isNull(), F.lit(None)).otherwise(v)
        else:
            v = try_cast(c, t)
        if name in defaults:
            v = F.coalesce(v, F.lit(defaults[name]).cast(t))
        cols.append(v.alias(name))
    return b.select(*cols)
