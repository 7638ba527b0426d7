"""Table-cleaning steps of an interactive cleaning recipe, as DataFrame transformations.

A recipe is a chain of ``df.transform(...)`` calls. Editing steps take an optional ``where``
condition; rows outside it pass through unchanged. Every step is a projection or a filter
of native expressions, so a whole recipe compiles into one whole-stage-codegen pipeline
with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import _col, is_blank, trim_ws


def facet_condition(list_facets: dict[str, list[str]] | None = None, text_facets: dict[str, str] | None = None,
                    blank_facets: list[str] | None = None) -> Column:
    """AND of facets: a list facet keeps rows whose expression is one of the chosen values, a
    text facet rows whose column contains the text in any case, a blank facet rows whose
    column is blank. A facet that evaluates to NULL does not select."""
    cond = F.lit(True)
    for c, values in (list_facets or {}).items():
        cond = cond & _col(c).isin(values)
    for c, text in (text_facets or {}).items():
        cond = cond & F.lower(_col(c)).contains(text.lower())
    for c in blank_facets or []:
        cond = cond & is_blank(c)
    return F.coalesce(cond, F.lit(False))


def remove_rows(df: DataFrame, where: Column) -> DataFrame:
    """Drop the selected rows; rows where the condition is NULL stay."""
    return df.filter(~F.coalesce(where, F.lit(False)))


def flag_rows(df: DataFrame, where: Column, name: str = "starred") -> DataFrame:
    """Add a boolean column that is true on the selected rows."""
    return df.withColumn(name, F.coalesce(where, F.lit(False)))


def reshape_columns(df: DataFrame, drop: list[str] | None = None, rename: dict[str, str] | None = None,
                    order: list[str] | None = None) -> DataFrame:
    """Remove, rename, then reorder columns; a given order also drops unlisted columns."""
    out = df.drop(*(drop or []))
    if rename:
        out = out.withColumnsRenamed(rename)
    if order:
        out = out.select(*order)
    return out


def transform_column(df: DataFrame, col: str, expr: Column, where: Column | None = None,
                     on_error: str = "blank") -> DataFrame:
    """Rewrite ``col`` with ``expr`` on the rows selected by ``where`` (all rows when None).
    Expressions should use ``try_`` functions, so that they give NULL for a cell they fail on. With
    ``on_error="keep"`` such a cell keeps its value instead."""
    if on_error not in ("blank", "keep"):
        raise ValueError(f"on_error must be 'blank' or 'keep', not {on_error!r}")
    if on_error == "keep":
        expr = F.coalesce(expr, F.col(col))
    new = expr if where is None else F.when(F.coalesce(where, F.lit(False)), expr).otherwise(F.col(col))
    return df.withColumn(col, new)


def add_column(df: DataFrame, name: str, expr: Column, after: str | None = None) -> DataFrame:
    """Add a derived column right after column ``after`` (at the end when None)."""
    cols = [c for c in df.columns if c != name]
    if after is None:
        return df.select(*cols, expr.alias(name))
    i = cols.index(after) + 1
    return df.select(*cols[:i], expr.alias(name), *cols[i:])


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip leading and trailing Unicode white space from every string column."""
    return df.select(*[
        trim_ws(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def normalize_missing(df: DataFrame, col: str, sentinels: list[str], default: str | None = None) -> DataFrame:
    """Sentinel texts and blank text become missing; missing becomes ``default`` when given."""
    c = F.col(col)
    missing = c.isNull() | (trim_ws(c) == "") | c.isin(sentinels)
    value = F.lit(default) if default is not None else F.lit(None).cast("string")
    return df.withColumn(col, F.when(missing, value).otherwise(c))


def drop_empty_rows(df: DataFrame, cols: list[str], how: str = "all", sentinels: list[str] | None = None) -> DataFrame:
    """Drop rows where all (``how='all'``) or any (``how='any'``) of ``cols`` are missing;
    text columns also count as missing when blank or one of ``sentinels``."""
    def missing(name: str) -> Column:
        c = F.col(name)
        if isinstance(df.schema[name].dataType, T.StringType):
            return c.isNull() | (trim_ws(c) == "") | c.isin(sentinels or [])
        return c.isNull()

    flags = [missing(c) for c in cols]
    cond = flags[0]
    for f in flags[1:]:
        cond = (cond & f) if how == "all" else (cond | f)
    return df.filter(~cond)


def drop_index_column(df: DataFrame, order: list[str]) -> DataFrame:
    """Drop the first column if its name is empty or contains ``Unnamed``, or if its values in
    ``order`` are exactly 0, 1, ..., n-1.

    The number test gives every row its position in ``order`` (range partitions plus offsets,
    so no task holds the whole table) and looks for one row whose value differs from it.
    """
    first = df.columns[0]
    if first.strip() == "" or "Unnamed" in first:
        return df.drop(first)
    if not isinstance(df.schema[first].dataType, (T.IntegralType, T.StringType)):
        return df
    from .ordering import with_row_index

    v = F.col(first).cast("string").try_cast("bigint")
    numbered = with_row_index(df.select(v.alias("_v"), *[F.col(c) for c in order]), order, "_pos")
    bad = numbered.filter(F.col("_v").isNull() | (F.col("_v") != F.col("_pos")))
    return df if not bad.isEmpty() else df.drop(first)


def mass_edit(df: DataFrame, col: str, edits: DataFrame, key: Column | None = None, where: Column | None = None
              ) -> DataFrame:
    """Many-to-one recoding: ``edits`` has (``_key``, ``_value``); a row whose key (``key``,
    by default the column itself) equals an edit key takes the edit's value, on the rows
    selected by ``where``. The edit table is one row per key, so the join adds no rows; a
    small table is broadcast by the adaptive planner after measuring it."""
    k = key if key is not None else F.col(col)
    out = df.withColumn("_key", k).join(edits.select("_key", "_value"), "_key", "left")
    chosen = F.coalesce(F.col("_value"), F.col(col))
    if where is not None:
        chosen = F.when(F.coalesce(where, F.lit(False)), chosen).otherwise(F.col(col))
    return out.withColumn(col, chosen).drop("_key", "_value")


def filter_period(df: DataFrame, ts: str, year: int, month: int, tz: str) -> DataFrame:
    """Rows whose instant ``ts`` falls in one calendar month of zone ``tz``. The local month
    bounds are turned into instants once, so the filter is a plain range on the stored
    column and reaches the Parquet scan."""
    import datetime as dt
    from zoneinfo import ZoneInfo

    z = ZoneInfo(tz)
    lo = dt.datetime(year, month, 1, tzinfo=z).astimezone(dt.timezone.utc)
    hi = dt.datetime(year + (month == 12), month % 12 + 1, 1, tzinfo=z).astimezone(dt.timezone.utc)
    return df.filter((F.col(ts) >= F.lit(lo)) & (F.col(ts) < F.lit(hi)))
