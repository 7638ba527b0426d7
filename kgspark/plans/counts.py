"""Pedestrian counts over time: later deliveries merged into the stored counts, and weekly usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import job_dir, read_table
from ..functions.dates import parse_date
from ..operators.ordering import dedupe

#: Columns that a delivery revises, and their names in the other exporter's files.
DELIVERED = {
    "location_id": "Location_ID", "date": "Date", "hour": "Hour", "direction_1": "Direction1",
    "direction_2": "Direction2", "total": "Total",
}


def merge_deliveries(counts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``counts`` with the latest delivery of each record applied, and a ``state``: ``revised``,
    ``added`` or ``stored``. Merging the same deliveries again changes no value."""
    latest = dedupe(deliveries, ["ID"], F.col("DeliveredAt"), keep="last").select(
        F.col("ID").alias("id"), F.struct(*(F.col(c).alias(k) for k, c in DELIVERED.items())).alias("new"))
    stored = counts.select("id", F.struct(*(c for c in counts.columns if c != "id")).alias("old"))
    given = F.col("new").isNotNull()
    values = [
        F.when(given, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) if c in DELIVERED else F.col(f"old.{c}").alias(c)
        for c in counts.columns
        if c != "id"
    ]
    state = F.when(~given, "stored").when(F.col("old").isNull(), "added").otherwise("revised")
    return stored.join(latest, "id", "full").select("id", *values, state.alias("state"))


def count_delivery_merge(spark: SparkSession, root: str) -> DataFrame:
    """The stored counts after all later deliveries.

    Deliveries without site, total, readable date or an hour of the day change nothing and are
    written to ``quarantine``. The merged table is written to ``counts`` in a folder of this run: a
    run that stopped half-way left the stored counts as they were and can be started again.
    """
    out = job_dir(spark, "count-delivery-merge")
    counts = read_table(spark, root, "sensor_counts").select("id", "location_id", "sensor_name", *list(DELIVERED)[1:])
    deliveries = read_table(spark, root, "count_deliveries")
    usable = F.coalesce(
        F.col("Location_ID").isNotNull() & F.col("Total").isNotNull() & F.col("Hour").between(0, 23)
        & parse_date("Date", ("iso", "dmy")).isNotNull(), F.lit(False))
    deliveries.where(~usable).write.parquet(f"{out}/quarantine")
    merge_deliveries(counts, deliveries.where(usable)).write.parquet(f"{out}/counts")
    return spark.read.parquet(f"{out}/counts")


def weekly_usage(spark: SparkSession, root: str) -> DataFrame:
    """Every counter's total for each week between its first and last, with the change from the week
    before and its place among all counters. Weeks without counts have no total, change or place."""
    counts = read_table(spark, root, "sensor_counts").select(
        "id", "location_id", "hour", "total", parse_date("date", ("iso", "dmy")).alias("day"))
    usable = counts.where("total IS NOT NULL AND hour BETWEEN 0 AND 23 AND day IS NOT NULL")
    once = dedupe(usable, ["location_id", "day", "hour"], F.col("id"), keep="last")
    per_day = once.groupBy("location_id", "day").agg(F.sum("total").alias("total"))
    weeks = per_day.groupBy("location_id", F.trunc("day", "week").alias("week_start")).agg(
        F.sum("total").alias("total"), F.count(F.lit(1)).cast("int").alias("days"))
    span = F.sequence(F.min("week_start"), F.max("week_start"), F.expr("INTERVAL 7 DAYS"))
    all_weeks = weeks.groupBy("location_id").agg(span.alias("week")).select("location_id", F.explode("week").alias("week_start"))
    before = F.lag("total").over(Window.partitionBy("location_id").orderBy("week_start"))
    place = F.row_number().over(Window.partitionBy("week_start").orderBy(F.desc_nulls_last("total"), "location_id"))
    return all_weeks.join(weeks, ["location_id", "week_start"], "left").select(
        "location_id", "week_start", "total", F.coalesce("days", F.lit(0)).alias("days"),
        F.when(before != 0, F.col("total") / before - 1).alias("change"),
        F.when(F.col("total").isNotNull(), place).alias("place"))


# ---------------------------------------------------------------- reference SQL

_DAY = """coalesce(CASE WHEN regexp_matches(trim({c}), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN try_cast(trim({c}) AS date) END,
                   CAST(try_strptime(trim({c}), '%d/%m/%Y') AS date))"""

COUNT_DELIVERY_MERGE_SQL = f"""
WITH usable AS (
  SELECT DISTINCT * FROM count_deliveries
  WHERE Location_ID IS NOT NULL AND Total IS NOT NULL AND Hour BETWEEN 0 AND 23 AND {_DAY.format(c='"Date"')} IS NOT NULL),
latest AS (SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY ID ORDER BY DeliveredAt DESC) = 1)
SELECT coalesce(s.id, d.ID) AS id,
       CASE WHEN d.ID IS NULL THEN s.location_id ELSE d.Location_ID END AS location_id, sensor_name,
       CASE WHEN d.ID IS NULL THEN s.date ELSE d."Date" END AS date, CASE WHEN d.ID IS NULL THEN s.hour ELSE d."Hour" END AS hour,
       CASE WHEN d.ID IS NULL THEN direction_1 ELSE Direction1 END AS direction_1,
       CASE WHEN d.ID IS NULL THEN direction_2 ELSE Direction2 END AS direction_2,
       CASE WHEN d.ID IS NULL THEN s.total ELSE d.Total END AS total,
       CASE WHEN d.ID IS NULL THEN 'stored' WHEN s.id IS NULL THEN 'added' ELSE 'revised' END AS state
FROM sensor_counts s FULL JOIN latest d ON s.id = d.ID
"""

WEEKLY_USAGE_SQL = f"""
WITH read AS (SELECT *, {_DAY.format(c="date")} AS day FROM sensor_counts),
once AS (
  SELECT * FROM read WHERE total IS NOT NULL AND hour BETWEEN 0 AND 23 AND day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY location_id, day, hour ORDER BY id DESC) = 1),
weeks AS (
  SELECT location_id, CAST(date_trunc('week', day) AS date) AS week_start, CAST(sum(total) AS bigint) AS total,
         CAST(count(DISTINCT day) AS int) AS days
  FROM once GROUP BY ALL),
spans AS (SELECT location_id, CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS date) AS week_start
          FROM weeks GROUP BY location_id)
SELECT location_id, week_start, total, coalesce(days, 0) AS days,
       total / nullif(lag(total) OVER (PARTITION BY location_id ORDER BY week_start), 0) - 1 AS change,
       CASE WHEN total IS NOT NULL THEN CAST(row_number() OVER (PARTITION BY week_start ORDER BY total DESC NULLS LAST, location_id) AS int) END AS place
FROM spans LEFT JOIN weeks USING (location_id, week_start)
"""
