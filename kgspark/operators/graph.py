"""Graph operators over the triple table: patterns, paths, closures, hierarchy and inference.

Closures and inference are frontier loops: each round joins only the newly found rows to the
edges, removes what was already known with an anti join, and checkpoints the result to the
shared folder so the plan and lineage stay one round deep. They run until nothing new
appears; no round limit truncates the answer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import cut_lineage
from ..terms import (
    OWL_INVERSE,
    RDF_TYPE,
    RDFS_DOMAIN,
    RDFS_RANGE,
    RDFS_SUBCLASS,
    RDFS_SUBPROPERTY,
    TRIPLE_COLUMNS,
)


def triples(g: DataFrame, s: str | None = None, p: str | None = None, o: str | None = None,
            o_kind: str | None = None, o_dt: str | None = None, o_lang: str | None = None) -> DataFrame:
    """Triples matching one pattern; ``None`` is a wildcard. A bound object matches the whole
    term when its kind, datatype or tag is also given."""
    cond = F.lit(True)
    for col, val in (("s", s), ("p", p), ("o", o), ("o_kind", o_kind), ("o_dt", o_dt), ("o_lang", o_lang)):
        if val is not None:
            cond = cond & (F.col(col) == F.lit(val))
    return g.filter(cond)


def edges(g: DataFrame, p: str, nodes_only: bool = True) -> DataFrame:
    """(src, dst) pairs of predicate ``p``; with ``nodes_only`` literal objects are left out."""
    e = g.filter(F.col("p") == p)
    if nodes_only:
        e = e.filter(F.col("o_kind") != "literal")
    return e.select(F.col("s").alias("src"), F.col("o").alias("dst")).distinct()


def path(g: DataFrame, predicates: list[str]) -> DataFrame:
    """Distinct (from_node, to_node) joined by the fixed property sequence ``p1/p2/...``.
    Only IRI or blank-node objects continue a path."""
    cur = edges(g, predicates[0]).select(F.col("src").alias("from_node"), F.col("dst").alias("mid"))
    for p in predicates[1:]:
        e = edges(g, p)
        cur = cur.join(e, cur["mid"] == e["src"]).select("from_node", F.col("dst").alias("mid"))
    return cur.select("from_node", F.col("mid").alias("to_node")).distinct()


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _with_part(parts: list[DataFrame], new: DataFrame, most: int = 16) -> list[DataFrame]:
    """The stored parts of a growing result with ``new`` added. A round stores only what it
    found; after ``most`` rounds the parts are written together, which keeps plans short."""
    parts = [*parts, new]
    return parts if len(parts) <= most else [cut_lineage(_union(parts))]


def closure(edge_df: DataFrame, start: str | None = None) -> DataFrame:
    """Transitive closure (one or more hops) of (src, dst) edges with shortest hop counts.

    A shortest path of more than ``n`` and up to ``2 n`` hops is one of exactly ``n`` hops and one of
    at most ``n``. So each round joins the known pairs with themselves and doubles the length that is
    covered: the number of rounds grows with the logarithm of the longest path. From a single
    ``start`` only its own pairs are followed, one hop a round. A node on a cycle reaches itself with
    the cycle length. Returns (from_node, to_node, hops int).
    """
    first = edge_df.select(
        F.col("src").alias("from_node"), F.col("dst").alias("to_node"), F.lit(1).alias("hops")).distinct()
    if start is not None:
        return _reach(cut_lineage(first), start)
    reached, covered = [cut_lineage(first)], 1
    while True:
        known = _union(reached)
        longest = known.where(F.col("hops") == covered).select(
            "from_node", F.col("to_node").alias("middle"))
        rest = known.select(F.col("from_node").alias("middle"), "to_node", "hops")
        step = (
            longest.join(rest, "middle")
            .groupBy("from_node", "to_node")
            .agg((F.min("hops") + covered).alias("hops"))
            .join(known.select("from_node", "to_node"), ["from_node", "to_node"], "left_anti")
        )
        step = cut_lineage(step)
        if step.isEmpty():
            return known
        reached, covered = _with_part(reached, step), 2 * covered


def _reach(edge_df: DataFrame, start: str) -> DataFrame:
    """The pairs of one start, nearest first."""
    frontier = edge_df.where(F.col("from_node") == start)
    steps = edge_df.select(F.col("from_node").alias("middle"), F.col("to_node").alias("next"))
    reached, hops = [frontier], 1
    while True:
        hops += 1
        step = cut_lineage(
            frontier.join(steps, frontier["to_node"] == steps["middle"])
            .select("from_node", F.col("next").alias("to_node"))
            .distinct()
            .join(_union(reached).select("from_node", "to_node"), ["from_node", "to_node"], "left_anti")
            .withColumn("hops", F.lit(hops))
        )
        if step.isEmpty():
            return _union(reached)
        reached = _with_part(reached, step)
        frontier = step


def reach_from(edge_df: DataFrame, start: str) -> DataFrame:
    """Nodes reachable from ``start`` by zero or more edges, with the shortest hop count.
    The start is always present with hops 0. Returns (node, hops)."""
    spark = edge_df.sparkSession
    more = closure(edge_df, start=start).filter(F.col("to_node") != start)
    zero = spark.createDataFrame([(start, 0)], "node string, hops int")
    return zero.unionByName(more.select(F.col("to_node").alias("node"), F.col("hops").cast("int")))


def subclasses_of(g: DataFrame, cls: str) -> DataFrame:
    """The class ``cls`` and every class reaching it through one or more rdfs:subClassOf.
    Returns one column ``cls``."""
    spark = g.sparkSession
    down = edges(g, RDFS_SUBCLASS).select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    below = closure(down, start=cls).select(F.col("to_node").alias("cls"))
    return spark.createDataFrame([(cls,)], "cls string").unionByName(below).distinct()


def instances_of(g: DataFrame, cls: str) -> DataFrame:
    """Distinct subjects typed with ``cls`` or any of its subclasses (column ``s``)."""
    classes = subclasses_of(g, cls)
    typed = g.filter((F.col("p") == RDF_TYPE) & (F.col("o_kind") != "literal"))
    return typed.join(classes, typed["o"] == classes["cls"], "left_semi").select("s").distinct()


def typed_instances(g: DataFrame, cls: str) -> DataFrame:
    """(s, cls) for each type triple of ``s`` whose class is ``cls`` or one of its subclasses."""
    classes = subclasses_of(g, cls)
    typed = g.filter((F.col("p") == RDF_TYPE) & (F.col("o_kind") != "literal"))
    return typed.join(classes, typed["o"] == classes["cls"]).select("s", "cls").distinct()


def infer(g: DataFrame) -> DataFrame:
    """G plus every triple implied by subclass, subproperty, inverse, domain and range axioms,
    until nothing new follows. The axioms are read from G and not closed themselves.

    ``g`` holds distinct triples and is read in every round, so it should be stored. Rounds
    compare what they derive only with triples of predicates that an axiom can yield.
    """
    g = g.select(*TRIPLE_COLUMNS)
    sub = edges(g, RDFS_SUBCLASS).select(F.col("src").alias("c"), F.col("dst").alias("d"))
    subp = edges(g, RDFS_SUBPROPERTY).select(F.col("src").alias("ip"), F.col("dst").alias("q"))
    inv0 = edges(g, OWL_INVERSE)
    inv = inv0.select(F.col("src").alias("ip"), F.col("dst").alias("q")).unionByName(
        inv0.select(F.col("dst").alias("ip"), F.col("src").alias("q"))
    ).distinct()
    dom = edges(g, RDFS_DOMAIN).select(F.col("src").alias("ip"), F.col("dst").alias("c"))
    rng = edges(g, RDFS_RANGE).select(F.col("src").alias("ip"), F.col("dst").alias("c"))

    def type_triple(s: Column, c: Column) -> list[Column]:
        kind = F.when(c.startswith("_:"), "bnode").otherwise("iri")
        return [s.alias("s"), F.lit(RDF_TYPE).alias("p"), c.alias("o"), kind.alias("o_kind"),
                F.lit("").alias("o_dt"), F.lit("").alias("o_lang")]

    def step(delta: DataFrame) -> DataFrame:
        types = delta.filter((F.col("p") == RDF_TYPE) & (F.col("o_kind") != "literal"))
        r1 = types.join(sub, types["o"] == sub["c"]).select(*type_triple(F.col("s"), F.col("d")))
        r2 = delta.join(subp, delta["p"] == subp["ip"]).select(
            "s", F.col("q").alias("p"), "o", "o_kind", "o_dt", "o_lang")
        nonlit = delta.filter(F.col("o_kind") != "literal")
        r3 = nonlit.join(inv, nonlit["p"] == inv["ip"]).select(
            F.col("o").alias("s"), F.col("q").alias("p"), F.col("s").alias("o"),
            F.when(F.col("s").startswith("_:"), "bnode").otherwise("iri").alias("o_kind"),
            F.lit("").alias("o_dt"), F.lit("").alias("o_lang"))
        r4 = delta.join(dom, delta["p"] == dom["ip"]).select(*type_triple(F.col("s"), F.col("c")))
        r5 = nonlit.join(rng, nonlit["p"] == rng["ip"]).select(*type_triple(F.col("o"), F.col("c")))
        return _union([r1, r2, r3, r4, r5])

    # The axioms are few; materialise them once so no round derives them from G again. Triples are
    # never shuffled to them: a task would get all triples of a predicate or class.
    sub, subp, inv, dom, rng = (F.broadcast(cut_lineage(x)) for x in (sub, subp, inv, dom, rng))
    types = g.sparkSession.createDataFrame([(RDF_TYPE,)], "q string")
    derivable = F.broadcast(_union([types, subp.select("q"), inv.select("q")]).distinct())
    stated = cut_lineage(g.join(derivable, g["p"] == derivable["q"], "left_semi"))
    found: list[DataFrame] = []
    delta = g
    while True:
        new = cut_lineage(step(delta).distinct().join(_union([stated, *found]), TRIPLE_COLUMNS, "left_anti"))
        if new.isEmpty():
            break
        found = _with_part(found, new)
        delta = new
    return _union([g, *found])


def merge_graphs(*graphs: DataFrame) -> DataFrame:
    """Set union of graphs (blank nodes are already scoped by their source)."""
    return reduce(DataFrame.unionByName, [x.select(*TRIPLE_COLUMNS) for x in graphs]).distinct()


def remove_triples(g: DataFrame, patterns: list[tuple[str | None, str | None, str | None]]) -> DataFrame:
    """Triples matching none of the wildcard patterns (s, p, o), ``None`` being a wildcard."""
    cond = F.lit(False)
    for s, p, o in patterns:
        c = F.lit(True)
        for col, val in (("s", s), ("p", p), ("o", o)):
            if val is not None:
                c = c & (F.col(col) == val)
        cond = cond | c
    return g.filter(~cond)


def set_values(g: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace all values of each (s, p) in ``updates`` by the update's triples.
    ``updates`` is in triple table form."""
    keys = updates.select("s", "p").distinct()
    kept = g.join(keys, ["s", "p"], "left_anti")
    return kept.unionByName(updates.select(*TRIPLE_COLUMNS)).distinct()


def class_hierarchy(g: DataFrame, class_type: str) -> DataFrame:
    """Every class with each direct superclass, or NULL for a root.

    Classes are subjects typed ``class_type`` and every subject or object of rdfs:subClassOf.
    """
    sub = edges(g, RDFS_SUBCLASS)
    declared = g.filter((F.col("p") == RDF_TYPE) & (F.col("o") == class_type) & (F.col("o_kind") == "iri"))
    classes = (
        declared.select(F.col("s").alias("class_iri"))
        .unionByName(sub.select(F.col("src").alias("class_iri")))
        .unionByName(sub.select(F.col("dst").alias("class_iri")))
        .distinct()
    )
    return classes.join(sub, classes["class_iri"] == sub["src"], "left").select(
        "class_iri", F.col("dst").alias("superclass_iri")
    )
