"""Reconciliation of cell values against an entity catalogue held as a table.

A remote reconciliation service becomes a join: each distinct value is scored against the
catalogue's candidates of one type, the best candidates are ranked, the top one is accepted
above a score, and manual judgments override the automatic choice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import cut_lineage
from ..functions.text import fold


def similarity(a: Column, b: Column) -> Column:
    """100 * (1 - Levenshtein distance / longer length) of two folded texts (100 for two
    empty texts, NULL if either is missing)."""
    longer = F.greatest(F.length(a), F.length(b))
    d = F.levenshtein(a, b)
    return F.when(d == 0, F.lit(100.0)).otherwise(100.0 * (1.0 - d / longer))


def reconcile(values: DataFrame, candidates: DataFrame, k: int = 3, chunk_rows: int = 250) -> DataFrame:
    """The ``k`` best candidates of every value by :func:`similarity` on folded text.

    ``values`` has a ``value`` column; ``candidates`` has ``id`` and ``name``. Every value is
    scored against every candidate (nothing is blocked or sampled), so the work is the
    product of the two sizes; both are catalogues of bounded size. Candidates of equal folded
    names score alike, so such a name is compared once and stands for its ``k`` smallest ids.
    Both sides are cut into chunks of about ``chunk_rows`` rows and every two chunks meet in a
    partition of their own: the chunks are small but their pairs are not, so they must not be
    put together by size. The per-value top ``k`` is reduced before the shuffle by the
    window-group limit. Ties go to the smaller id. Returns (value, rank, id, name, score).
    """
    same_name = Window.partitionBy("_cf").orderBy("id")
    names = cut_lineage(
        candidates.select("id", "name", fold(F.col("name")).alias("_cf"))
        .withColumn("_n", F.row_number().over(same_name)).where(F.col("_n") <= k)
        .groupBy("_cf").agg(F.collect_list(F.struct("id", "name")).alias("_same")))
    vals = cut_lineage(values.select("value", fold(F.col("value")).alias("_vf")))
    n, m = (max(1, -(-side.count() // chunk_rows)) for side in (names, vals))

    def dealt(side: DataFrame, text: str, own: str, own_n: int, other: str, other_n: int) -> DataFrame:
        """A side in chunks ``own``, each copied for every chunk of the other side."""
        return side.withColumn(own, F.pmod(F.xxhash64(text), F.lit(own_n)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(other_n - 1)))).repartition(n * m, "_nc", "_vc")

    pairs = dealt(vals, "value", "_vc", m, "_nc", n).join(dealt(names, "_cf", "_nc", n, "_vc", m), ["_nc", "_vc"])
    scored = pairs.select("value", similarity(F.col("_vf"), F.col("_cf")).alias("score"), "_same").select(
        "value", "score", F.inline("_same"))
    w = Window.partitionBy("value").orderBy(F.col("score").desc(), F.col("id").asc())
    return scored.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k).select(
        "value", "rank", "id", "name", "score")


def _length_pairs(values: DataFrame, names: DataFrame, share: float) -> DataFrame:
    """Lengths ``v`` and ``n`` present on both sides at which two texts can be similar enough,
    with the number of edits ``d`` that this leaves."""
    n_from = F.ceil(F.col("v") * share - 1e-9).cast("int")
    n_to = F.floor(F.col("v") / share + 1e-9).cast("int")
    near = values.select(F.length("text").alias("v")).distinct().withColumn("n", F.explode(F.sequence(n_from, n_to)))
    edits = F.floor(F.greatest("v", "n") * (1 - share) + 1e-9).cast("int")
    return near.join(names.select(F.length("text").alias("n")).distinct(), "n").select("v", "n", edits.alias("d"))


def similar_texts(values: DataFrame, names: DataFrame, min_score: float) -> DataFrame:
    """Every pair of a text in ``values`` and one in ``names`` (distinct, column ``text``) with
    a :func:`similarity` of ``min_score`` or more: ``value_text, name_text, score``.

    A score leaves at most ``d`` edits between two texts. Cut the name into ``d + 1`` pieces:
    one of them is untouched, and some untouched piece ``i`` has at most ``i`` edits before it
    and ``d - i`` after it. So it stands in the value, moved by no more than those edits, and
    an equi-join on the piece finds every pair; the exact score then decides. The lower
    ``min_score`` (above 0), the shorter the pieces and the more pairs are scored. Meant for
    names: the number of pieces looked up grows with the cube of a value's length.
    """
    lengths = _length_pairs(values, names, min_score / 100)
    d, i, moved = F.col("d"), F.col("i"), F.col("v") - F.col("n")
    start = F.floor(i * F.col("n") / (d + 1)).cast("int")
    size = F.floor((i + 1) * F.col("n") / (d + 1)).cast("int") - start
    pieces = F.explode(F.sequence(F.lit(0), d)).alias("i")
    key = ["v", "n", "i", "piece"]

    of_names = names.withColumn("n", F.length("text")).join(lengths, "n").select("*", pieces).select(
        F.col("text").alias("name_text"), "v", "n", "i", F.substr("text", start + 1, size).alias("piece"))
    shifts = F.sequence(F.greatest(-i, moved - d + i), F.least(i, moved + d - i))
    of_values = (
        values.withColumn("v", F.length("text")).join(lengths, "v").select("*", pieces)
        .select("*", F.explode(shifts).alias("shift"))
        .where(start + F.col("shift") >= 0)
        .select(F.col("text").alias("value_text"), "v", "n", "i",
                F.substr("text", start + F.col("shift") + 1, size).alias("piece")))
    score = similarity(F.col("value_text"), F.col("name_text"))
    pairs = of_values.join(of_names, key).select("value_text", "name_text").distinct()
    return pairs.withColumn("score", score).where(F.col("score") >= min_score)


def close_matches(values: DataFrame, candidates: DataFrame, k: int = 3, min_score: float = 80.0) -> DataFrame:
    """The ``k`` best candidates of every value among those scoring at least ``min_score``:
    the rows of :func:`reconcile` above that score, without comparing every pair.

    Equal folded texts are compared once. Ties go to the smaller id. Values without such a
    candidate give no row. Returns (value, rank, id, name, score).
    """
    vals = values.select("value", fold(F.col("value")).alias("text")).distinct()
    same_name = Window.partitionBy("text").orderBy("id")
    # Of equal names only the k smallest ids can be among the k best.
    cand = candidates.select("id", "name", fold(F.col("name")).alias("text")).withColumn(
        "_n", F.row_number().over(same_name)).filter(F.col("_n") <= k).drop("_n")
    close = similar_texts(vals.select("text").distinct(), cand.select("text").distinct(), min_score)
    scored = vals.withColumnRenamed("text", "value_text").join(close, "value_text").join(
        cand.withColumnRenamed("text", "name_text"), "name_text")
    w = Window.partitionBy("value").orderBy(F.col("score").desc(), F.col("id").asc())
    return scored.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k).select(
        "value", "rank", "id", "name", "score")


def match_best(values: DataFrame, candidates: DataFrame, min_score: float = 80.0) -> DataFrame:
    """One row per distinct value in ``values``, also without any candidate: its rank-1
    candidate when the score reaches ``min_score``, else NULLs with ``matched`` false."""
    top = candidates.filter(F.col("rank") == 1)
    ok = F.col("score") >= min_score
    return values.select("value").distinct().join(top, "value", "left").select(
        "value", F.when(ok, F.col("id")).alias("id"), F.when(ok, F.col("name")).alias("name"),
        F.when(ok, F.col("score")).alias("score"), F.coalesce(ok, F.lit(False)).alias("matched"))


def apply_judgments(matches: DataFrame, judgments: DataFrame) -> DataFrame:
    """Manual decisions on top of automatic matches.

    ``judgments`` has (value, seq, id): a decision for all cells holding ``value``, in order
    ``seq``; ``id`` NULL discards the match. The last decision of a value wins over the
    automatic match. Returns (value, id, matched, decided_by) with ``decided_by`` ``manual``
    or ``auto``.
    """
    last = judgments.groupBy("value").agg(F.max_by(F.struct("id"), "seq").alias("_j"))
    j = matches.join(last, "value", "full")
    manual = F.col("_j").isNotNull()
    chosen = F.when(manual, F.col("_j.id")).otherwise(F.when(F.col("matched"), F.col("id")))
    return j.select(
        "value", chosen.alias("id"), chosen.isNotNull().alias("matched"),
        F.when(manual, F.lit("manual")).otherwise(F.lit("auto")).alias("decided_by"))
