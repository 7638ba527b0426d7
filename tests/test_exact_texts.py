"""Texts, numbers and terms survive cleaning, mapping and loading unchanged."""

import math
import random
import struct

from pyspark.sql import functions as F

from kgspark.functions.dates import datetime_parts
from kgspark.functions.iri import double_text
from kgspark.functions.text import strip_accents
from kgspark.operators.graph import infer
from kgspark.operators.reconcile import match_best
from kgspark.sources.ntriples import parse_lines
from kgspark.sources.rdf_text import parse_turtle_blocks
from kgspark.sources.tables import read_csv, write_csv
from kgspark.streaming.weather import merge_latest_readings
from kgspark.terms import RDF_TYPE

TRIPLE = "s string, p string, o string, o_kind string, o_dt string, o_lang string"


def test_double_text_reads_back_without_exponent(spark):
    rng = random.Random(5)
    values = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(500)]
    values += [10.0**k * rng.random() for k in range(-30, 30)]
    values = [v for v in values if math.isfinite(v)]
    values += [0.0, 1e7, 1.5e22, 1e-20, 0.00012345678901234567, -2.5e-5, 123456789.125]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for row in df.select("x", double_text("x").alias("t")).collect():
        assert "E" not in row.t
        assert float(row.t) == row.x


def test_accents_of_other_alphabets_are_dropped(spark):
    row = spark.range(1).select(strip_accents(F.lit("Élan ñandú йод άλφα ё")).alias("t")).first()
    assert row.t == "Elan nandu иод αλφα е"


def test_long_turtle_literal(spark):
    long = "x" * 100_000
    block = f'<http://e/s> <http://e/p> "{long}" .'
    blocks = spark.createDataFrame([("f", block, {})], "file string, block string, prefixes map<string,string>")
    triples, rejects = parse_turtle_blocks(blocks)
    assert rejects.isEmpty()
    assert triples.first().o == long


def test_literals_with_unusual_line_separators(spark):
    text = "one two\u0085three"
    line = f'<http://e/s> <http://e/p> "{text}"@es .'
    lines = spark.createDataFrame([("f", 1, line)], "file string, line_no long, line string")
    triples, rejects = parse_lines(lines)
    row = triples.first()
    assert rejects.isEmpty()
    assert (row.o, row.o_lang) == (text, "es")


def test_datetime_parts_do_not_depend_on_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    try:
        df = spark.createDataFrame([("2024-03-31T02:30:00+01:00",)], "t string")
        parts = datetime_parts("t", "Europe/Madrid")
        row = df.select(parts["hour"].alias("h"), F.unix_seconds(parts["instant"]).alias("i")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row.h, row.i) == (2, 1711848600)


def test_csv_keeps_padding(spark, tmp_path):
    df = spark.createDataFrame([(" Calle Mayor  ",), ("\tb",)], "name string")
    write_csv(df, str(tmp_path / "t"))
    assert {r.name for r in read_csv(spark, str(tmp_path / "t")).collect()} == {" Calle Mayor  ", "\tb"}


def test_inferred_blank_node_class_is_a_blank_node(spark):
    sub = "http://www.w3.org/2000/01/rdf-schema#subClassOf"
    g = spark.createDataFrame(
        [("http://e/a", RDF_TYPE, "http://e/C", "iri", "", ""), ("http://e/C", sub, "_:d", "bnode", "", "")],
        TRIPLE,
    )
    new = infer(g).where("s = 'http://e/a' AND o = '_:d'").collect()
    assert [r.o_kind for r in new] == ["bnode"]


def test_values_without_candidates_stay_unmatched(spark):
    values = spark.createDataFrame([("a",), ("a",), ("b",)], "value string")
    none = spark.createDataFrame([], "value string, rank int, id string, name string, score double")
    assert {(r.value, r.id, r.matched) for r in match_best(values, none).collect()} == {
        ("a", None, False),
        ("b", None, False),
    }


def test_repeated_batch_keeps_rows_of_a_day_that_was_being_replaced(spark, tmp_path):
    out, staging = str(tmp_path / "out"), str(tmp_path / "staging")
    schema = "k string, at int, _day date"
    handle = merge_latest_readings(out, staging, ["k"], "at", ["k"])
    day = F.lit("2024-01-01").cast("date")
    first = spark.createDataFrame([("a", 1, None)], schema).withColumn("_day", day)
    second = spark.createDataFrame([("b", 2, None)], schema).withColumn("_day", day)
    handle(first, 0)
    handle(second, 1)
    # as after a stop between dropping the day's old files and placing the new ones
    first.where("false").write.mode("overwrite").partitionBy("_day").parquet(out)
    handle(second, 1)
    assert {r.k for r in spark.read.parquet(out).collect()} == {"a", "b"}
