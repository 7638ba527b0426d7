"""Streaming jobs give the batch result, whatever the batches, and a restart from the
checkpoint neither loses nor repeats rows."""

import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F
from kgspark.plans.recipes import WEATHER_MEASURES
from kgspark.streaming.weather import latest_per_key, merge_new_triples, stream_dedupe_readings, stream_hourly_weather


def _write_slices(df, folder, n):
    """Append ``df`` to ``folder`` in ``n`` slices of arrival time, one job each."""
    t = F.unix_micros("received_at")
    cuts = df.agg(F.percentile_approx(t, [i / n for i in range(1, n)]).alias("q")).first()["q"]
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond &= t > F.lit(lo)
        if hi is not None:
            cond &= t <= F.lit(hi)
        df.filter(cond).coalesce(1).write.mode("append").parquet(folder)


def test_triples_of_a_day_are_written_to_one_file(spark, tmp_path):
    out = str(tmp_path / "out")
    day = F.date_add(F.lit("2024-03-01").cast("date"), (F.col("id") % 5).cast("int"))
    readings = spark.range(500).select(
        F.concat(F.lit("W"), F.col("id").cast("string")).alias("device_id"), day.cast("timestamp").alias("time"), day.alias("_day"),
        *[F.col("id").cast("double").alias(m) for m in WEATHER_MEASURES])
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        merge = merge_new_triples(out)
        merge(readings, 0)
        merge(readings.limit(20), 1)
    finally:
        spark.conf.unset(setting)
    files = [f for _, _, names in os.walk(out) for f in names if f.startswith("part-")]
    assert len(files) == 5
    assert spark.read.parquet(out).count() == 500 * (3 + 4 * len(WEATHER_MEASURES))


def test_stream_dedupe_equals_batch(spark, small_dir):
    readings = spark.read.parquet(f"{small_dir}/weather_readings.parquet")
    with tempfile.TemporaryDirectory() as tmp:
        src = os.path.join(tmp, "src")
        _write_slices(readings, src, 4)
        got = stream_dedupe_readings(spark, src, readings.schema, os.path.join(tmp, "out"), os.path.join(tmp, "stage"),
                                     os.path.join(tmp, "ck"), max_files=2)
        payload = [c for c in readings.columns if c not in ("device_id", "time", "received_at")]
        want = latest_per_key(readings, ["device_id", "time"], "received_at", payload)
        assert got.count() == want.count() == readings.select("device_id", "time").distinct().count()
        assert got.exceptAll(want).count() == 0


def test_hourly_figures_follow_late_readings(spark, small_dir):
    readings = spark.read.parquet(f"{small_dir}/weather_readings.parquet")
    late = F.pmod(F.hash("device_id", "time"), F.lit(3)) == 0
    with tempfile.TemporaryDirectory() as tmp:
        src, out, ck = (os.path.join(tmp, x) for x in ("src", "out", "ck"))
        _write_slices(readings.where(~late), src, 2)
        stream_hourly_weather(spark, src, readings.schema, out, ck, max_files=2)
        # A third of all readings and all of the first ones arrive once more, after a restart.
        _write_slices(readings, src, 2)
        got = stream_hourly_weather(spark, src, readings.schema, out, ck, max_files=2).toPandas()
    rows = readings.toPandas().astype({"received_at": "int64"})
    text = rows.drop(columns=["device_id", "time", "received_at"]).astype(str).agg("|".join, axis=1)
    rows = rows.assign(text=text).sort_values(["received_at", "text"]).drop_duplicates(["device_id", "time"], keep="last")
    rows["hour_start"] = rows["time"].dt.floor("h")
    rows["air_temperature"] = rows["air_temperature"].where(rows["air_temperature"].between(-10, 50))
    rows["pm25"] = rows["pm25"].where(rows["pm25"].between(0, 500))
    want = rows.groupby(["device_id", "hour_start"]).agg(
        readings=("time", "size"), mean_temperature=("air_temperature", "mean"), min_temperature=("air_temperature", "min"),
        max_temperature=("air_temperature", "max"), mean_pm25=("pm25", "mean")).reset_index()
    keys = ["device_id", "hour_start"]
    pd.testing.assert_frame_equal(
        got.sort_values(keys).reset_index(drop=True), want.sort_values(keys).reset_index(drop=True), check_dtype=False)
