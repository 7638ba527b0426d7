"""Density clusters against a version that compares all points."""

import math
import random

from kgspark.llm import components
from kgspark.operators.clusters import connected, density_clusters
from test_operators import hav


def brute_force(points, metres, min_points):
    near = [{j for j, q in enumerate(points) if hav(p, q) <= metres} for p in points]
    core = {i for i, n in enumerate(near) if len(n) >= min_points}
    cluster = {}
    for i in sorted(core):
        todo = [i] if i not in cluster else []
        while todo:
            j = todo.pop()
            if j not in cluster:
                cluster[j] = i
                todo.extend(near[j] & core)
    rows = {(i, True, cluster[i]) for i in core}
    return rows | {(i, False, cluster[j]) for i, n in enumerate(near) if i not in core for j in n & core}


def test_density_clusters_equal_brute_force(spark):
    rnd = random.Random(3)
    metre = math.degrees(1 / 6371000.0)
    # Crowds on one spot and around it, a chain, scattered points, the date line and a pole.
    points = [(40.0, -3.0)] * 30 + [(40.0 + 10 * k * metre, -3.0 + 60 * metre) for k in range(6)]
    points += [(40.01 + 60 * k * metre, -3.0) for k in range(40)]
    points += [(41.0 + rnd.uniform(0, 2500) * metre, 2.0 + rnd.uniform(0, 2500) * metre) for _ in range(250)]
    # Two rows of points whose nearest ends are just within reach of each other.
    points += [(10.0, k * 12 * metre) for k in range(8)] + [(10.0 + 1e-9, (7 * 12 + 101 + k * 12) * metre) for k in range(8)]
    points += [(0.0, 179.9999 + k * 5e-5) for k in range(6)] + [(89.9999, 60.0 * k) for k in range(6)]
    points = [(lat, (lon + 180) % 360 - 180) for lat, lon in points]
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "id long, lat double, lon double")
    for min_points in (3, 6):
        got = [(r.id, r.core, r.cluster) for r in density_clusters(df, 100.0, min_points).collect()]
        assert len(got) == len(set(got))
        assert set(got) == brute_force(points, 100.0, min_points)
    assert density_clusters(df.limit(0), 100.0, 3).count() == 0


def test_long_chains_are_linked_in_few_rounds_with_true_sizes(spark, monkeypatch):
    rounds = []
    store = components.store_round
    monkeypatch.setattr(components, "store_round", lambda df: rounds.append(store(df)) or rounds[-1])
    names = random.Random(5).sample(range(10, 1000), 600)
    chain = spark.createDataFrame(list(zip(names, names[1:])), "a long, b long")
    nodes = spark.createDataFrame([(n,) for n in [*names, 1]], "node long")
    found = {r.node: r.root for r in connected(nodes, chain).collect()}
    assert found == {n: min(names) for n in names} | {1: 1}
    assert len(rounds) <= 16
    assert rounds[-1]._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1e6
