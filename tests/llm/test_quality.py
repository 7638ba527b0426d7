from itertools import combinations
from math import exp

import numpy as np
import pytest

from kgspark.llm import quality


def test_pairs_are_summed_as_in_the_definition():
    rng = np.random.default_rng(4)
    machine = quality.Machine(0.3, rng.normal(size=20), rng.normal(size=(20, 3)))
    features, values = np.array([1, 4, 7, 19]), np.array([0.5, -1.0, 2.0, 1.0])
    level = 0.3 + sum(machine.weights[f] * v for f, v in zip(features, values, strict=True))
    for (f, v), (g, w) in combinations(zip(features, values, strict=True), 2):
        level += machine.vectors[f] @ machine.vectors[g] * v * w
    assert machine.score(features, values) == pytest.approx(1 / (1 + exp(-level)))


def test_held_out_documents_are_told_apart(spark, medium_dir):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{medium_dir}/labels.parquet").collect()}
    rows = quality.document_quality(spark, medium_dir).collect()
    assert len(rows) == spark.read.parquet(f"{medium_dir}/documents.parquet").count()
    own = [(r.score, labels[r.doc_id]) for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    good, bad = ([s for s, label in own if label == k] for k in (1, 0))
    above = np.mean([(g > b) + (g == b) / 2 for g in good for b in bad])
    assert above > 0.97
    assert np.mean([r.predicted == (r.score >= 0.3) for r in rows]) == 1


def test_odd_rows_and_labels(spark, docs_of):
    rows = [(k, f"fine words number {k}" if k % 2 else f"BAD### {k}$$$ BAD###") for k in range(40)]
    rows += [(90, None), (91, ""), (92, "é " * 50_000), (3, rows[3][1]), (None, "fine words")]
    docs = docs_of(rows)
    labels = spark.createDataFrame([(k, k % 2, "x") for k in range(40)] + [(1, None, "x"), (None, 1, "x")],
                                   "doc_id long, quality int, text string")
    scored = quality.score_quality(docs, labels, ("n_chars",)).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    assert {r.predicted for r in scored if r.doc_id is not None and r.doc_id < 40 and r.doc_id % 2 == 0} == {0}
    only = quality.score_quality(docs, labels.where("quality = 1")).select("score").distinct().collect()
    assert [r.score for r in only] == [1.0]
    none = quality.score_quality(docs, labels.where("false")).select("score", "predicted").distinct().collect()
    assert [tuple(r) for r in none] == [(0.0, 0)]
    assert quality.score_quality(docs.where("false"), labels).isEmpty()
