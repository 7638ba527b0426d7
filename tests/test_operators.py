"""Distributed operators against brute-force versions on small rows built here: grid
radius join, k nearest, fill-down and blank-down across partitions, row numbers, the as-of
join and the exact median."""

import math
import random

import pandas as pd
from pyspark.sql import functions as F

from helpers import plan_text
from kgspark.operators import ordering
from kgspark.operators.stats import asof_join, exact_median
from kgspark.plans import sensors

R = 6371000.0


def hav(a, b):
    (la1, lo1), (la2, lo2) = a, b
    p1, p2 = math.radians(la1), math.radians(la2)
    x = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lo2 - lo1) / 2) ** 2
    return 2 * R * math.asin(math.sqrt(min(max(x, 0.0), 1.0)))


def points(seed, n, centre=(40.4, -3.7), spread=0.05):
    rnd = random.Random(seed)
    pts = [(centre[0] + rnd.uniform(-spread, spread), centre[1] + rnd.uniform(-spread, spread)) for _ in range(n)]
    # Odd points: the date line, near a pole, duplicates, and an exact copy of another point.
    pts += [(10.0, 179.9995), (10.0, -179.9995), (89.9999, 10.0), (89.9999, -170.0), pts[0], pts[1]]
    return pts


def counts_rows():
    rnd = random.Random(5)
    names = ["A", "A", None, " ", "B", "B", None, "C"]
    # One hot site with most rows, a few small ones, and blanks at the start of a site.
    rows, i = [], 0
    for loc, n in ((1, 300), (2, 7), (3, 3), (4, 1)):
        for _ in range(n):
            rows.append((i, loc, rnd.choice(names)))
            i += 1
    rnd.shuffle(rows)
    return rows


def test_fill_and_blank_down_equal_pandas(spark):
    rows = counts_rows()
    df = spark.createDataFrame(rows, "id long, location_id long, sensor_name string").repartition(7)
    pdf = pd.DataFrame(rows, columns=["id", "location_id", "sensor_name"]).sort_values(["location_id", "id"])
    blank = pdf.sensor_name.isna() | (pdf.sensor_name.fillna("").str.strip() == "")
    filled = pdf.sensor_name.where(~blank).groupby(pdf.location_id).ffill()
    want = dict(zip(pdf.id, [None if pd.isna(v) else v for v in filled]))
    got = ordering.fill_down(df, "sensor_name", "location_id", ["location_id", "id"],
                             F.col("sensor_name").isNull() | (F.trim("sensor_name") == ""))
    assert {r.id: r.sensor_name for r in got.collect()} == want
    prev = pdf.groupby("location_id").sensor_name.shift(1)
    same = (pdf.sensor_name == prev) & pdf.sensor_name.notna()
    want_b = dict(zip(pdf.id, [None if s or pd.isna(v) else v for s, v in zip(same, pdf.sensor_name)]))
    got_b = ordering.blank_down(df, "sensor_name", "location_id", ["location_id", "id"])
    assert {r.id: r.sensor_name for r in got_b.collect()} == want_b


def test_row_index_has_no_gaps(spark):
    df = spark.range(0, 1000, 1, 9).select(F.col("id"), (F.col("id") % 7).alias("g"))
    got = ordering.with_row_index(df, ["g", "id"], "pos").select("g", "id", "pos").collect()
    order = sorted((r.g, r.id) for r in got)
    assert {(r.g, r.id): r.pos for r in got} == {k: n for n, k in enumerate(order)}


def test_asof_join_equals_brute_force(spark):
    rnd = random.Random(7)
    base = pd.Timestamp("2024-03-01")
    lefts = [(i, base + pd.Timedelta(minutes=rnd.randint(0, 3000))) for i in range(80)]
    rights = [(j, base + pd.Timedelta(minutes=rnd.randint(0, 3000)), float(rnd.randint(0, 5))) for j in range(60)]
    rights.append((999, rights[0][1], -1.0))  # same time as another reading
    left = spark.createDataFrame([(i, t.to_pydatetime()) for i, t in lefts], "i int, t timestamp_ntz")
    right = spark.createDataFrame([(j, t.to_pydatetime(), v) for j, t, v in rights], "j int, t timestamp_ntz, v double")
    got = {r.i: (r._right.j, r._rtime) for r in asof_join(left, right, "t", 1800, right_tiebreak=["j"]).collect()}
    want = {}
    for i, t in lefts:
        cands = [(abs((rt - t).total_seconds()), rt, j) for j, rt, _ in rights if abs((rt - t).total_seconds()) <= 1800]
        if cands:
            _, rt, j = min(cands)
            want[i] = (j, rt.to_pydatetime())
    assert got == want


def test_asof_join_on_full_hours_equals_the_general_search(spark):
    rnd = random.Random(11)
    base = pd.Timestamp("2024-03-01")
    hours = [(i, k, (base + pd.Timedelta(hours=rnd.randint(0, 60))).to_pydatetime()) for i, k in enumerate("abc" * 30)]
    times = [(base + pd.Timedelta(minutes=10 * rnd.randint(-3, 360))).to_pydatetime() for _ in range(200)]
    left = spark.createDataFrame(hours, "i int, k string, t timestamp_ntz")
    right = spark.createDataFrame([(j, "abd"[j % 3], t, j % 4) for j, t in enumerate(times)],
                                  "j int, k string, t timestamp_ntz, v int")
    for by in ([], ["k"]):
        r = right if by else right.drop("k")
        for tolerance in (600, 1800, 5400):
            general, hourly = (asof_join(left, r, "t", tolerance, by, ["v", "j"], every_s=step) for step in (None, 3600))
            assert general.columns == hourly.columns
            assert sorted(general.collect()) == sorted(hourly.collect())
    assert "Window" not in plan_text(hourly)


def test_exact_median(spark):
    rows = [("a", 1), ("a", 5), ("a", 3), ("a", 100), ("b", 7), ("b", None), ("c", 2), ("c", 2), ("c", 9)]
    df = spark.createDataFrame(rows, "k string, v long")
    got = {r.k: r.median for r in exact_median(df, ["k"], "v").collect()}
    assert got == {"a": 4.0, "b": 7.0, "c": 2.0}
    assert exact_median(df, [], "v").first().median == 4.0


def test_device_positions_read_each_text_once(spark, monkeypatch):
    searched = []
    monkeypatch.setattr(sensors, "exact_median", lambda *args: searched.append(args) or exact_median(*args))
    readings = spark.createDataFrame(
        [("a", "40.1, -3.5"), ("a", "40.3, -3.9"), ("a", "40.2, -3.1"), ("a", "nowhere"), ("b", None)],
        "device_id string, lat_long string")
    assert [tuple(r) for r in sensors.device_positions(readings).collect()] == [("a", 40.2, -3.5)]
    assert len(searched) == 1
