import pytest

from kgspark.functions.geo import parse_loose_point
from kgspark.operators.aggregates import collect_by


def test_points_in_loose_json(spark):
    texts = {
        "[144.95, -37.8]": (-37.8, 144.95),
        "[40.4, -3.7]": (40.4, -3.7),
        "{'type': 'Point', 'coordinates': [-3.7, 40.4]}": (40.4, -3.7),
        '{"coordinates": [200.5, 1e1, 7]}': (10.0, 200.5),
        "[181, 5.0]": (None, None),
        "{'coordinates': [1]}": (None, None),
        "{'coordinates': [[1, 2]]}": (None, None),
        "[1, x]": (None, None),
        "1, 2": (None, None),
        "": (None, None),
        None: (None, None),
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: tuple(r.p) for r in df.select("t", parse_loose_point("t").alias("p")).collect()} == texts


def test_lists_are_ordered_by_first_occurrence(spark):
    rows = [("k", "b", 2), ("k", "a", 3), ("k", "a", 1), ("k", "c", 1), ("k", None, 0)] * 50 + [("m", "z", 1)]
    df = spark.createDataFrame(rows, "k string, v string, day int")
    assert {r.k: r.v for r in collect_by(df, ["k"], "v", "day").collect()} == {"k": ["a", "c", "b"], "m": ["z"]}
    assert {r.k: r.v for r in collect_by(df, ["k"], "v").collect()} == {"k": ["a", "b", "c"], "m": ["z"]}
