import pytest
from pyspark.sql import functions as F

from kgspark.functions.typed import XSD_FLOAT, compare, number, plain_number
from kgspark.operators.graph import closure
from kgspark.plans import city_graph
from kgspark.terms import GEO_LONG, ONT, XSD_DECIMAL, XSD_DOUBLE, XSD_INTEGER, XSD_STRING

TRUE, FALSE, ERROR = ("1", XSD_INTEGER), ("5", XSD_INTEGER), ("x", XSD_INTEGER)


def test_errors_in_logic(spark):
    named = {True: TRUE, False: FALSE, None: ERROR}
    rows = [(a, b, *named[a], *named[b]) for a in named for b in named]
    df = spark.createDataFrame(rows, "a boolean, b boolean, x string, x_dt string, y string, y_dt string")
    x, y = (compare(number(F.col(k), F.lit("literal"), F.col(f"{k}_dt")), "<", plain_number(3)) for k in "xy")
    for r in df.select("a", "b", x.alias("x"), (~x).alias("no"), (x & y).alias("both"), (x | y).alias("any")).collect():
        assert r.x is r.a and r.no is (None if r.a is None else not r.a)
        assert r.both is (False if False in (r.a, r.b) else None if None in (r.a, r.b) else True)
        assert r.any is (True if True in (r.a, r.b) else None if None in (r.a, r.b) else False)


@pytest.mark.parametrize(
    ("left", "operator", "right", "expected"),
    [
        (("9007199254740993", XSD_INTEGER), "=", ("9007199254740992", XSD_INTEGER), False),
        (("+1.50", XSD_DECIMAL), "=", ("15e-1", XSD_DOUBLE), True),
        (("-3,65", XSD_DECIMAL), "<", ("1", XSD_INTEGER), None),
        (("1e3", XSD_DECIMAL), ">", ("1", XSD_INTEGER), None),
        (("1.0", XSD_INTEGER), "=", ("1", XSD_INTEGER), None),
        (("INF", XSD_FLOAT), ">", ("1", XSD_INTEGER), True),
        (("NaN", XSD_DOUBLE), "=", ("NaN", XSD_DOUBLE), False),
        (("NaN", XSD_DOUBLE), "!=", ("1", XSD_INTEGER), True),
        (("7", XSD_STRING), "=", ("7", XSD_INTEGER), None),
        ((None, None), "=", ("7", XSD_INTEGER), None),
        (("1" * 50, XSD_INTEGER), ">", ("7", XSD_INTEGER), True),
    ],
)
def test_numbers_compare_by_value(spark, left, operator, right, expected):
    df = spark.createDataFrame([(*left, *right)], "l string, ld string, r string, rd string")
    a, b = (number(F.col(k), F.lit("literal"), F.col(f"{k}d")) for k in "lr")
    assert df.select(compare(a, operator, b).alias("found")).first().found is expected


def test_typed_filter_equals_brute_force(spark, small_dir):
    g = city_graph.city_graph(spark, small_dir)
    wanted = g.where(F.col("p").isin(ONT + "capacity", GEO_LONG)).collect()
    facilities = {r.s for r in city_graph.class_instances(spark, small_dir, city_graph.FACILITY).collect()}
    values = {(f, p): [] for f in facilities for p in (ONT + "capacity", GEO_LONG)}
    for r in wanted:
        if r.s in facilities:
            values[r.s, r.p].append(r)

    def read(r):
        try:
            return float(r.o) if r is not None and r.o_dt in (XSD_INTEGER, XSD_DECIMAL, XSD_DOUBLE, XSD_FLOAT) else None
        except ValueError:
            return None

    expected = []
    for f in facilities:
        for c in values[f, ONT + "capacity"] or [None]:
            for x in values[f, GEO_LONG] or [None]:
                large, west = read(c), read(x)
                if large is not None and large >= 800 or west is not None and not west < -3.7:
                    expected.append((f, c and c.o, x and x.o))
    found = [tuple(r) for r in city_graph.typed_filter(spark, small_dir).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str) and found


def test_closure_of_a_long_chain_and_a_ring(spark):
    chain = [(f"c{k}", f"c{k + 1}") for k in range(300)] + [("c5", "c9")]
    ring = [(f"r{k}", f"r{(k + 1) % 7}") for k in range(7)]
    found = {(r.from_node, r.to_node): r.hops for r in closure(spark.createDataFrame(chain + ring, "src string, dst string")).collect()}
    assert len(found) == 301 * 300 // 2 + 49
    assert found["c0", "c300"] == 297 and found["c6", "c300"] == 294
    assert found["r3", "r3"] == 7 and found["r3", "r2"] == 6
