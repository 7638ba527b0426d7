"""Graph patterns with variables and table-to-triple maps on small rows built here."""

import pytest
from pyspark.sql import functions as F
from kgspark.operators import patterns as P
from kgspark.terms import TRIPLE_COLUMNS, XSD_INTEGER

X = "http://x/"


def graph(spark, rows):
    full = [(s, p, o, k, dt, lg) for s, p, o, k, dt, lg in rows]
    return spark.createDataFrame(full, ",".join(f"{c} string" for c in TRIPLE_COLUMNS))


@pytest.fixture(scope="module")
def g(spark):
    return graph(spark, [
        (X + "ana", X + "worksAt", X + "lib", "iri", "", ""),
        (X + "bob", X + "worksAt", X + "lib", "iri", "", ""),
        (X + "lib", X + "partOf", X + "n1", "iri", "", ""),
        (X + "ana", X + "name", "Ana", "literal", "", "es"),
        (X + "ana", X + "name", "Anna", "literal", "", "en"),
        (X + "bob", X + "age", "40", "literal", XSD_INTEGER, ""),
        (X + "lib", X + "note", X + "n1", "literal", "http://www.w3.org/2001/XMLSchema#string", ""),
    ])


def test_match_joins_on_shared_variables(g):
    sol = P.match(g, [("?who", X + "worksAt", "?place"), ("?place", X + "partOf", X + "n1"),
                      ("?who", X + "name", "?n")])
    assert sorted(tuple(r) for r in sol.select("who", "place", "n").collect()) == [
        (X + "ana", X + "lib", "Ana"), (X + "ana", X + "lib", "Anna")]
    with pytest.raises(ValueError):
        P.match(g, [("?a", X + "worksAt", "?b"), ("?c", X + "age", "?d")])


def test_constant_object_matches_whole_term(g):
    # The note's object has the same text as an IRI but is a literal, so it does not match.
    assert P.match(g, [("?s", "?p", X + "n1")]).collect()[0].p == X + "partOf"
    assert P.pattern_scan(g, ("?s", "?p", X + "n1"), object_kind="literal").count() == 1


def test_optional_not_exists_restrict(spark, g):
    people = P.match(g, [("?who", X + "worksAt", "?place")])
    ages = P.optional(people, g, [("?who", X + "age", "?age")], terms=True)
    got = {(r.who, r.age, r.age_dt) for r in ages.collect()}
    assert got == {(X + "ana", None, None), (X + "bob", "40", XSD_INTEGER)}
    assert [r.who for r in P.not_exists(people, g, [("?who", X + "name", "?n")]).collect()] == [X + "bob"]
    only = spark.createDataFrame([(X + "bob",)], "who string")
    assert [r.who for r in P.restrict(people, only).collect()] == [X + "bob"]
    union = P.bag_union(people.select("who"), only.withColumn("extra", F.lit(1)))
    assert union.count() == 3 and "extra" in union.columns
