"""Scalar functions on small rows built here, including odd ones (NULL, blanks, junk)."""

import datetime as dt

from pyspark.sql import functions as F

from kgspark.functions.dates import datetime_parts, normalize_clock, parse_date
from kgspark.functions.geo import haversine_m, parse_lat_long, parse_wkt_point, repair_coordinate
from kgspark.functions.iri import double_text, iri_encode, kb_id_from_iri, local_name
from kgspark.functions.text import fold, hash_key, strip_accents, trim_ws
from kgspark.plans.recipes import clean_stop_name


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_normalize_clock(spark):
    rows = one_col(spark, ["24:05:00", "7:5", " 08:03:14", "ab:cd", "", None, "25:61:07", "9"]).select(
        normalize_clock("v").alias("c")).collect()
    got = [(r.c.text, r.c.day_offset) if r.c is not None else None for r in rows]
    assert got == [("00:05:00", 1), ("07:05:00", 0), ("08:03:14", 0), ("ab:cd", None), ("", None),
                   (None, None), ("01:61:07", 1), ("9", None)]


def test_hash_key_matches_known_digest(spark):
    got = one_col(spark, ["Madrid", "  MADRID ", "Mádrid", None]).select(hash_key("v").alias("h")).collect()
    assert [r.h for r in got] == ["ed2539fe892d2c52c42a440354e8e3d5"] * 3 + [None]


def test_iri_encode_round_trip(spark):
    names = ["53 - Plaza de Lavapiés", "a+b*c~d", "Ñandú/ñ?#", None]
    got = one_col(spark, names).select(iri_encode("v").alias("e"), F.url_decode(iri_encode("v")).alias("d")).collect()
    assert got[0].e == "53%20-%20Plaza%20de%20Lavapi%C3%A9s"
    assert got[1].e == "a%2Bb%2Ac~d"
    assert [r.d for r in got[:3]] == names[:3]
    assert got[3].e is None


def test_fold_and_accents(spark):
    got = one_col(spark, ["  San\tGinés  ", "ÑANDÚ", "Çà", None]).select(
        fold("v").alias("f"), strip_accents("v").alias("s")).collect()
    assert [r.f for r in got] == ["san gines", "nandu", "ca", None]
    assert got[1].s == "NANDU"


def test_trim_ws_unicode(spark):
    got = one_col(spark, ["\t a b \n", " x ", "   ", None]).select(trim_ws("v").alias("t")).collect()
    assert [r.t for r in got] == ["a b", "x", "", None]


def test_repair_coordinate(spark):
    lat = one_col(spark, ["4.045.750", "40,5", "95", " -40.1 ", "abc", None]).select(
        repair_coordinate("v", 2, 90.0).alias("x")).collect()
    assert [r.x for r in lat] == [40.4575, 40.5, None, -40.1, None, None]
    lon = one_col(spark, ["-37.038.000"]).select(repair_coordinate("v", 1, 180.0).alias("x")).first()
    assert abs(lon.x - (-3.7038)) < 1e-12


def test_parse_points(spark):
    wkt = one_col(spark, ["POINT (-3.7 40.4)", "point(1 2)", " POINT EMPTY", "", None, "POINT (a b)"]).select(
        parse_wkt_point("v").alias("p")).collect()
    assert [(r.p.lon, r.p.lat) for r in wkt] == [(-3.7, 40.4), (1.0, 2.0), (None, None), (None, None),
                                                 (None, None), (None, None)]
    ll = one_col(spark, ["40.1, -3.2", "40.1,-3.2", "(40.1 , -3.2)", "40.1", None]).select(
        parse_lat_long("v").alias("p")).collect()
    assert [(r.p.lat, r.p.lon) for r in ll] == [(40.1, -3.2)] * 3 + [(None, None)] * 2


def test_dates(spark):
    got = one_col(spark, ["2024-03-05", "5/3/2024", "31/2/2024", "20240305", "x", None]).select(
        parse_date("v", ("iso", "dmy")).alias("d")).collect()
    assert [r.d for r in got] == [dt.date(2024, 3, 5), dt.date(2024, 3, 5), None, None, None, None]


def test_datetime_parts_example(spark):
    rows = one_col(spark, ["2024-04-10T10:00:00+01:00", "2024-04-10 10:00:00", "2024-01-10T10:00:00Z", "bad"]).select(
        datetime_parts("v", "Europe/Madrid").alias("p")).collect()
    first = rows[0].p
    assert (first.date, first.clock_time, first.hour) == (dt.date(2024, 4, 10), "10:00:00", 10)
    assert first.instant.astimezone(dt.timezone.utc).replace(tzinfo=None) == dt.datetime(2024, 4, 10, 9, 0)
    # Without an offset the local zone applies: 10:00 in Madrid in summer time is 08:00 UTC.
    assert rows[1].p.instant.astimezone(dt.timezone.utc).replace(tzinfo=None) == dt.datetime(2024, 4, 10, 8, 0)
    assert rows[2].p.instant.astimezone(dt.timezone.utc).replace(tzinfo=None) == dt.datetime(2024, 1, 10, 10, 0)
    assert rows[3].p.date is None and rows[3].p.instant is None


def test_local_name_and_kb_ids(spark):
    iris = ["http://a.org/x#Caf%C3%A9", "http://a.org/p/a+b", "http://a.org/p/50%", "http://a.org/p/%FF"]
    got = one_col(spark, iris).select(local_name("v").alias("n")).collect()
    assert [r.n for r in got] == ["Café", "a+b", "50%", "%FF"]
    ids = one_col(spark, ["https://www.kb.example.net/wiki/E000123", "http://kb.example.net/entity/E000001",
                          "http://kb.example.org/entity/E000001", "http://kb.example.net/entity/E12"]).select(
        kb_id_from_iri("v").alias("k")).collect()
    assert [r.k for r in ids] == ["E000123", "E000001", None, None]


def test_double_text_has_no_exponent(spark):
    got = one_col(spark, [1e7, 40.4168, -3.5, 0.0001, None], "double").select(double_text("v").alias("t")).collect()
    assert [r.t for r in got] == ["10000000.0", "40.4168", "-3.5", "0.0001", None]


def test_haversine(spark):
    row = spark.range(1).select(haversine_m(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0)).alias("d"),
                                haversine_m(F.lit(90.0), F.lit(0.0), F.lit(-90.0), F.lit(0.0)).alias("poles")).first()
    assert abs(row.d - 111194.93) < 0.1
    assert abs(row.poles - 3.141592653589793 * 6371000) < 1e-3


def test_clean_stop_name_is_idempotent(spark):
    names = ["  c/  alcalá\t12 ", "AVDA. de la PAZ", "pº del prado", "Gta. Bilbao", None]
    first = one_col(spark, names).select(clean_stop_name(F.col("v")).alias("c"))
    got = [r.c for r in first.collect()]
    assert got == ["Calle Alcalá 12", "Avenida De La Paz", "Paseo Del Prado", "Glorieta Bilbao", None]
    again = [r.c for r in first.select(clean_stop_name(F.col("c")).alias("c")).collect()]
    assert again == got
