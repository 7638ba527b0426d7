"""Graph loading, export round trips, paths, closures and inference on small graphs built
here. The N-Triples lines below are made up for the tests, including malformed ones."""

import hashlib
import os
import tempfile

from pyspark.sql import functions as F

from kgspark.operators import graph as gops
from kgspark.sources.ntriples import ntriples_lines, parse_lines
from kgspark.sources.rdf_text import read_jsonld, read_rdfxml, read_turtle, write_jsonld, write_rdfxml, write_turtle
from kgspark.terms import DEFAULT_PREFIXES, TRIPLE_COLUMNS

O = "http://data.example.org/ontology#"
LINES = [
    ("a.nt", 1, "# a comment"),
    ("a.nt", 2, ""),
    ("a.nt", 3, f'<http://x/s1> <{O}label> "caf\\u00E9 \\"quoted\\"\\nline"@ES .'),
    ("a.nt", 4, f"<http://x/s1> <{O}partOf> _:b1 ."),
    ("a.nt", 5, f'_:b1 <{O}capacity> "12"^^<http://www.w3.org/2001/XMLSchema#integer> . # trailing'),
    ("a.nt", 6, f"<http://x/s1> <{O}partOf> <http://x/s2> . ."),
    ("a.nt", 7, f'<http://x/s1> <{O}label> "open .'),
    ("a.nt", 8, "http://x/s1 http://x/p http://x/o ."),
    ("a.nt", 9, f"<http://x/s1> <{O}partOf> <http://x/s2>"),
    ("b.nt", 1, f"_:b1 <{O}capacity> \"7\" ."),
    ("b.nt", 2, f'<http://x/s1> <{O}label> "plain" .'),
    ("b.nt", 3, f'<http://x/s1> <{O}label> "plain" .'),
    ("b.nt", 4, f'<http://x/s1> <{O}note> "tab\\there \\U0001F600 back\\\\slash" .'),
]


def lines_df(spark, rows=LINES):
    return spark.createDataFrame(rows, "file string, line_no bigint, line string")


def test_parse_lines(spark):
    triples, rejects = parse_lines(lines_df(spark))
    got = {tuple(r) for r in triples.distinct().collect()}
    ha, hb = hashlib.md5(b"a.nt").hexdigest(), hashlib.md5(b"b.nt").hexdigest()
    xs = "http://www.w3.org/2001/XMLSchema#string"
    assert got == {
        ("http://x/s1", O + "label", 'café "quoted"\nline', "literal", "", "es"),
        ("http://x/s1", O + "partOf", f"_:b1_{ha}", "bnode", "", ""),
        (f"_:b1_{ha}", O + "capacity", "12", "literal", "http://www.w3.org/2001/XMLSchema#integer", ""),
        (f"_:b1_{hb}", O + "capacity", "7", "literal", xs, ""),
        ("http://x/s1", O + "label", "plain", "literal", xs, ""),
        ("http://x/s1", O + "note", "tab\there \U0001F600 back\\slash", "literal", xs, ""),
    }
    assert sorted((r.file, r.line_no) for r in rejects.collect()) == [("a.nt", 6), ("a.nt", 7), ("a.nt", 8), ("a.nt", 9)]


def test_ntriples_export_round_trip(spark):
    g, _ = parse_lines(lines_df(spark))
    g = g.distinct()
    out = ntriples_lines(g).withColumn("file", F.lit("out.nt")).withColumn("line_no", F.monotonically_increasing_id())
    back, rejects = parse_lines(out.select("file", "line_no", F.col("line")))
    assert rejects.count() == 0
    # Blank nodes are scoped again by the new file, so compare with labels unscoped.
    unscope = F.regexp_replace(F.col("s"), "(_[0-9a-f]{32})+$", "")
    a = {tuple(r) for r in g.withColumn("s", unscope).withColumn("o", F.regexp_replace("o", "(_[0-9a-f]{32})+$", "")).collect()}
    b = {tuple(r) for r in back.withColumn("s", unscope).withColumn("o", F.regexp_replace("o", "(_[0-9a-f]{32})+$", "")).collect()}
    assert a == b


def test_text_format_round_trips(spark):
    g, _ = parse_lines(lines_df(spark))
    g = g.distinct().cache()
    want = {tuple(r) for r in g.collect()}
    with tempfile.TemporaryDirectory() as tmp:
        write_turtle(g, os.path.join(tmp, "ttl"), files=3)
        ttl, rejected = read_turtle(spark, os.path.join(tmp, "ttl"))
        assert {tuple(r) for r in ttl.collect()} == want and rejected.count() == 0
        for name in os.listdir(os.path.join(tmp, "ttl")):
            if name.startswith("part-"):
                assert open(os.path.join(tmp, "ttl", name), encoding="utf-8").read().startswith("@prefix")
        write_rdfxml(g, os.path.join(tmp, "rdf"), files=2, entities=True)
        assert {tuple(r) for r in read_rdfxml(spark, os.path.join(tmp, "rdf")).collect()} == want
        write_jsonld(g, os.path.join(tmp, "jsonld"))
        got = {tuple(r) for r in read_jsonld(spark, os.path.join(tmp, "jsonld"), DEFAULT_PREFIXES).collect()}
        assert got == want


def test_turtle_rejects_nested_blocks(spark):
    blocks = spark.createDataFrame([
        ("f", "<http://x/a> <http://x/p> [ <http://x/q> 1 ] .", {}),
        ("f", "<http://x/a> <http://x/p> ( <http://x/b> ) .", {}),
        ("f", "<http://x/a> a p:C , p:D ; p:name \"n\"@en .", {"p": "http://x/"}),
    ], "file string, block string, prefixes map<string,string>")
    from kgspark.sources.rdf_text import parse_turtle_blocks

    triples, rejects = parse_turtle_blocks(blocks)
    assert rejects.count() == 2
    assert sorted(r.o for r in triples.collect()) == ["http://x/C", "http://x/D", "n"]


def edges_df(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


def test_closure_on_cycle(spark):
    got = {(r.from_node, r.to_node, r.hops) for r in gops.closure(edges_df(spark, [("a", "c"), ("b", "a"), ("c", "a")])).collect()}
    assert got == {("a", "c", 1), ("a", "a", 2), ("b", "a", 1), ("b", "c", 2), ("c", "a", 1), ("c", "c", 2)}


def test_reach_includes_isolated_start(spark):
    got = {(r.node, r.hops) for r in gops.reach_from(edges_df(spark, [("x", "y")]), "s").collect()}
    assert got == {("s", 0)}
    got = {(r.node, r.hops) for r in gops.reach_from(edges_df(spark, [("s", "y"), ("y", "s"), ("y", "z")]), "s").collect()}
    assert got == {("s", 0), ("y", 1), ("z", 2)}


def test_rdfs_inference(spark):
    t = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
    r = "http://www.w3.org/2000/01/rdf-schema#"
    inv = "http://www.w3.org/2002/07/owl#inverseOf"
    rows = [
        ("x", t, "A", "iri"), ("A", r + "subClassOf", "B", "iri"), ("B", r + "subClassOf", "C", "iri"),
        ("x", "p", "y", "iri"), ("p", r + "subPropertyOf", "q", "iri"), ("q", inv, "qi", "iri"),
        ("q", r + "domain", "D", "iri"), ("q", r + "range", "R", "iri"), ("x", "p", "lit", "literal"),
    ]
    g = spark.createDataFrame([(s, p, o, k, "", "") for s, p, o, k in rows], ",".join(f"{c} string" for c in TRIPLE_COLUMNS))
    got = {(x.s, x.p, x.o) for x in gops.infer(g).collect()}
    for triple in [("x", t, "B"), ("x", t, "C"), ("x", "q", "y"), ("y", "qi", "x"), ("x", t, "D"), ("y", t, "R"),
                   ("x", "q", "lit")]:
        assert triple in got
    assert ("lit", t, "R") not in got and ("A", t, "C") not in got


def _python_parse(lines):
    """Brute-force N-Triples parse of (file, line) pairs with Python regular expressions."""
    import re

    iri = r'<[^<>"{}|^`\\\x00-\x20]*>'
    bn = r"_:[A-Za-z0-9_](?:[A-Za-z0-9_.\-]*[A-Za-z0-9_\-])?"
    st = r'"(?:[^"\\\r\n]|\\[tbnrf"\'\\]|\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8})*"'
    lit = st + r"(?:@([A-Za-z]+(?:-[A-Za-z0-9]+)*)|\^\^(" + iri + "))?"
    pat = re.compile(rf"^\s*({iri}|{bn})[ \t]*({iri})[ \t]*({iri}|{bn}|{lit})[ \t]*\.\s*(?:#.*)?$")
    esc = re.compile(r"\\(?:([tbnrf\"'\\])|u([0-9A-Fa-f]{4})|U([0-9A-Fa-f]{8}))")
    simple = {"t": "\t", "b": "\b", "n": "\n", "r": "\r", "f": "\f", '"': '"', "'": "'", "\\": "\\"}

    def unesc(s):
        out = esc.sub(lambda m: simple[m.group(1)] if m.group(1) else chr(int(m.group(2) or m.group(3), 16)), s)
        return out.encode("utf-16", "surrogatepass").decode("utf-16", "replace")

    out = set()
    for f, line in lines:
        t = line.strip()
        m = pat.match(line)
        if t == "" or t.startswith("#") or not m:
            continue
        h = hashlib.md5(f.encode()).hexdigest()

        def node(x):
            return x[1:-1] if x.startswith("<") else f"{x}_{h}"

        s, p, o = m.group(1), m.group(2), m.group(3)
        if o.startswith('"'):
            lm = re.match(r'^"(.*)"(?:@([A-Za-z0-9-]+)|\^\^<([^>]*)>)?$', o, re.S)
            lang, dt = lm.group(2) or "", lm.group(3) or ""
            out.add((node(s), p[1:-1], unesc(lm.group(1)), "literal",
                     "" if lang else (dt or "http://www.w3.org/2001/XMLSchema#string"), lang.lower()))
        else:
            out.add((node(s), p[1:-1], node(o), "iri" if o.startswith("<") else "bnode", "", ""))
    return out


def test_graph_load_equals_python_parse(spark, small_dir):
    from kgspark.plans.city_graph import city_graph

    raw = spark.read.parquet(f"{small_dir}/graph_lines.parquet").select("file", "line").collect()
    assert {tuple(r) for r in city_graph(spark, small_dir).collect()} == _python_parse([tuple(r) for r in raw])


def test_turtle_blocks_with_undeclared_prefixes_are_rejected(spark, tmp_path):
    head = "@prefix ex: <http://x.example/> .\n\n"
    blocks = ['ex:a ex:p ex:b ;\n  foo:q ex:c .', 'ex:d ex:p "1"^^foo:int .', "foo:e ex:p ex:b .", 'ex:f a ex:C ;\n  ex:p "x:y"^^ex:t, "z"@en .']
    (tmp_path / "a.ttl").write_text(head + "\n\n".join(blocks) + "\n")
    triples, rejected = read_turtle(spark, str(tmp_path))
    assert {r.s for r in triples.collect()} == {"http://x.example/f"} and triples.count() == 3
    assert sorted(r.block for r in rejected.collect()) == sorted(blocks[:3])


def test_rdfxml_records_of_one_file_are_read_by_several_tasks(spark, tmp_path):
    # Records made up for the test; each declares a prefix of its own on a property.
    records = "".join(
        f'<rdf:Description rdf:about="&ex;s{i}">\n  <ns0:p xmlns:ns0="http://n{i % 3}.example/">v{i}</ns0:p>\n'
        f'  <ex:q rdf:resource="&ex;o{i}"/>\n</rdf:Description>\n' for i in range(400))
    head = ('<?xml version="1.0"?>\n<!DOCTYPE rdf:RDF [\n  <!ENTITY ex "http://ex.example/">\n]>\n'
            '<rdf:RDF xmlns:rdf="http://www.w3.org/1999/02/22-rdf-syntax-ns#" xmlns:ex="http://ex.example/">\n')
    (tmp_path / "one.rdf").write_text(head + records + '<rdf:Description rdf:about="&ex;cut"><ex:q>x</ex:q>')
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        got = {(r.s, r.p, r.o) for r in read_rdfxml(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    ex = "http://ex.example/"
    assert got == {(f"{ex}s{i}", f"http://n{i % 3}.example/p", f"v{i}") for i in range(400)} | {
        (f"{ex}s{i}", f"{ex}q", f"{ex}o{i}") for i in range(400)}
