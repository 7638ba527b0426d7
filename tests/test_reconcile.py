"""Similarity search by shared pieces against scoring every pair."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from helpers import plan_text
from kgspark.operators.reconcile import close_matches, reconcile


def _edited(rng: random.Random, text: str, edits: int) -> str:
    """``text`` after random insertions, deletions and substitutions."""
    chars = list(text)
    for _ in range(edits):
        at = rng.randrange(len(chars) + 1)
        kind = rng.choice("ids")
        if kind == "i" or at == len(chars):
            chars.insert(at, rng.choice("abc "))
        elif kind == "d":
            del chars[at]
        else:
            chars[at] = rng.choice("abc ")
    return "".join(chars)


@pytest.mark.parametrize("min_score", [95.0, 80.0, 60.0])
def test_close_matches_equal_all_pairs(spark, min_score):
    rng = random.Random(7)
    names = ["".join(rng.choice("abcd ") for _ in range(rng.randrange(1, 30))) for _ in range(60)]
    names += ["Ávila", "avila", "", "x" * 80, None]
    values = {_edited(rng, name or "", rng.randrange(7)) for name in names for _ in range(2)} | {"AVILA", "", "x" * 75}
    v = spark.createDataFrame([(x,) for x in sorted(values)] + [(None,)], "value string")
    c = spark.createDataFrame([(f"k{i:03d}", name) for i, name in enumerate(names)], "id string, name string")
    every = reconcile(v, c, k=3).filter(f"score >= {min_score}").collect()
    found = close_matches(v, c, k=3, min_score=min_score).collect()
    assert {tuple(r) for r in found} == {tuple(r) for r in every}
    assert len(found) == len(every) > 30


def test_close_matches_of_empty_tables(spark):
    v = spark.createDataFrame([("a",)], "value string")
    none = spark.createDataFrame([], "id string, name string")
    assert close_matches(v, none).isEmpty()
    assert close_matches(v.limit(0), spark.createDataFrame([("1", "a")], none.schema)).isEmpty()


def test_pairs_are_compared_by_many_tasks(spark):
    words = spark.range(60).select(F.concat(F.lit("Calle "), F.col("id").cast("string")).alias("value"))
    names = spark.range(240).select(F.concat(F.lit("Q"), F.col("id").cast("string")).alias("id"),
                                    F.concat(F.lit("Calle "), (F.col("id") % 80).cast("string")).alias("name"))
    best = reconcile(words, names, k=2, chunk_rows=20)
    assert "REPARTITION_BY_NUM" in plan_text(best)
    rows = best.collect()
    assert len(rows) == 120 and all(r.score == 100 for r in rows)
    assert {(r.value, r.rank, r.id) for r in rows if r.value == "Calle 7"} == {("Calle 7", 1, "Q167"), ("Calle 7", 2, "Q7")}
