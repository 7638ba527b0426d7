"""Graph patterns over the triple table, with variables, as DataFrame joins.

A pattern is a triple ``(s, p, o)`` whose positions are either a constant or a variable
written ``?name``. :func:`match` turns each pattern into one filtered scan of the triple table
(constants become filters, so they reach the scan of a predicate-partitioned table) and
joins the scans on their shared variables. The result is a table of bindings: one column per
variable holding the term's text; with ``terms=True`` each object variable also gets its
kind, datatype and language so whole terms can be compared.

Optional groups, negation, value restrictions and sub-queries are ordinary left, anti and
semi joins of binding tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Pattern = tuple[str, str, str]


def _is_var(x: str) -> bool:
    return isinstance(x, str) and x.startswith("?")


def _name(x: str) -> str:
    return x[1:]


def pattern_scan(g: DataFrame, pattern: Pattern, terms: bool = False, object_kind: str | None = None) -> DataFrame:
    """Bindings of one pattern. A constant object matches a blank node when it starts with
    ``_:``, otherwise an IRI, unless ``object_kind`` (``iri``, ``bnode``, ``literal`` or
    ``any``) says otherwise. A variable repeated inside the pattern must bind equal values."""
    s, p, o = pattern
    cond = F.lit(True)
    cols: dict[str, Column] = {}
    for pos, val in (("s", s), ("p", p), ("o", o)):
        if _is_var(val):
            if _name(val) in cols:
                cond = cond & (F.col(pos) == cols[_name(val)])
            else:
                cols[_name(val)] = F.col(pos)
            continue
        cond = cond & (F.col(pos) == F.lit(val))
        if pos == "o":
            kind = object_kind or ("bnode" if val.startswith("_:") else "iri")
            if kind != "any":
                cond = cond & (F.col("o_kind") == kind)
    out = [c.alias(n) for n, c in cols.items()]
    object_var = _name(o) if _is_var(o) else None
    if terms and object_var is not None and object_var not in {_name(x) for x in (s, p) if _is_var(x)}:
        out += [F.col("o_kind").alias(f"{object_var}_kind"), F.col("o_dt").alias(f"{object_var}_dt"),
                F.col("o_lang").alias(f"{object_var}_lang")]
    return g.filter(cond).select(*out)


def match(g: DataFrame, patterns: list[Pattern], terms: bool = False) -> DataFrame:
    """All solutions of a basic graph pattern: the scans of the patterns joined on their
    shared variables, in the given order. Patterns that share no variable with the ones
    before are refused rather than planned as a cross product."""
    result = None
    for pat in patterns:
        scan = pattern_scan(g, pat, terms)
        if result is None:
            result = scan
            continue
        shared = [c for c in scan.columns if c in result.columns]
        if not shared:
            raise ValueError(f"pattern {pat} shares no variable with the patterns before it")
        result = result.join(scan, shared)
    return result


def optional(bindings: DataFrame, g: DataFrame, patterns: list[Pattern], condition: Column | None = None,
             terms: bool = False) -> DataFrame:
    """Left join of ``bindings`` with the solutions of an optional group: a group matches
    whole or not at all, and a filter inside the group restricts the group, not the rows."""
    group = match(g, patterns, terms)
    if condition is not None:
        group = group.filter(condition)
    shared = [c for c in group.columns if c in bindings.columns]
    if not shared:
        raise ValueError("an optional group must share a variable with the bindings")
    return bindings.join(group, shared, "left")


def not_exists(bindings: DataFrame, g: DataFrame, patterns: list[Pattern]) -> DataFrame:
    """Bindings for which the group has no solution (an anti join on shared variables)."""
    group = match(g, patterns)
    shared = [c for c in group.columns if c in bindings.columns]
    return bindings.join(group.select(*shared).distinct(), shared, "left_anti")


def restrict(bindings: DataFrame, values: DataFrame) -> DataFrame:
    """Bindings whose variables take one of the rows of a value table (a semi join)."""
    shared = [c for c in values.columns if c in bindings.columns]
    return bindings.join(values.select(*shared).distinct(), shared, "left_semi")


def join_subquery(bindings: DataFrame, sub: DataFrame, order: list[Column] | None = None,
                  limit: int | None = None) -> DataFrame:
    """Join to a nested, possibly ordered and limited, result (``limit`` needs ``order``)."""
    if limit is not None:
        sub = sub.orderBy(*(order or [])).limit(limit)
    shared = [c for c in sub.columns if c in bindings.columns]
    return bindings.join(sub, shared)


def bag_union(*bindings: DataFrame) -> DataFrame:
    """Union of binding tables with different variables; missing variables are NULL and
    repeated rows are kept."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), bindings)


def value(g: DataFrame, subjects: DataFrame, p: str, name: str = "value") -> DataFrame:
    """One value of ``p`` per subject (column ``s``) or NULL: the smallest lexical form."""
    vals = g.filter(F.col("p") == p).groupBy("s").agg(F.min("o").alias(name))
    return subjects.select("s").distinct().join(vals, "s", "left")


def entity_table(g: DataFrame, subjects: DataFrame, props: dict[str, str]) -> DataFrame:
    """One row per subject (column ``s``) with one value per property (the smallest, or
    NULL), all read in a single scan grouped by subject rather than one join per property."""
    wanted = list(props.values())
    rel = g.filter(F.col("p").isin(wanted)).join(subjects.select("s").distinct(), "s", "left_semi")
    vals = rel.groupBy("s").agg(*[F.min(F.when(F.col("p") == p, F.col("o"))).alias(n) for n, p in props.items()])
    return subjects.select("s").distinct().join(vals, "s", "left")
