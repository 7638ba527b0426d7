"""Road incidents by case, and the overview of the city's districts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import job_dir, read_table
from ..functions.dates import datetime_parts
from ..functions.geo import parse_wkt_point
from ..functions.text import fold
from ..operators.recipe import transform_column
from ..terms import KB_ENTITY
from . import catalogue, city_graph
from .recipes import LOCAL_TZ, severity_band_of, to_flag_of

log = logging.getLogger(__name__)


def _district_ids(entities: DataFrame) -> DataFrame:
    """The smallest id of each folded district name."""
    return entities.where(F.array_contains("types", "district")).groupBy(fold(F.col("name")).alias("key")).agg(
        F.min("id").alias("district_id"))


def incident_cases(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per incident case from the rows of the people involved, linked to the catalogue's
    district. The table is stored below the job's folder with a report of how many start times were
    kept as text because they cannot be read."""
    out = job_dir(spark, "incident-cases")
    entities = catalogue.kb(spark, root)
    people = catalogue.recode_districts(read_table(spark, root, "accidents"), entities)
    point = parse_wkt_point("wkt")
    cases = people.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("people"),
        F.min("start_time").alias("date"),
        F.min("district").alias("district"),
        F.max("severity").alias("severity"),
        *(F.max(to_flag_of(F.col(flag))).alias(flag) for flag in ("pedestrian", "alcohol")),
        F.min(F.when(point["lon"].isNotNull() & point["lat"].isNotNull(), point)).alias("point"),
    )
    start = datetime_parts("date", LOCAL_TZ)
    timed = cases.withColumn("clock_time", start["clock_time"])
    dated = transform_column(timed, "date", F.date_format(start["date"], "yyyy-MM-dd"), on_error="keep")
    linked = dated.join(_district_ids(entities), fold(F.col("district")) == F.col("key"), "left").select(
        "case_id", "people", "date", "clock_time", "district",
        F.concat(F.lit(KB_ENTITY), "district_id").alias("district_link"),
        "severity", "pedestrian", "alcohol", "point.lon", "point.lat")
    linked.write.parquet(f"{out}/cases")
    stored = spark.read.parquet(f"{out}/cases")
    unread = stored.select(F.count_if(F.col("clock_time").isNull()).alias("unread_start_times"))
    unread.write.parquet(f"{out}/report")
    return stored


def district_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per district of the catalogue: people and cases of its incidents, severe cases,
    facilities, inhabitants and cases per 10,000 of them. Districts without any have zeros."""
    entities = read_table(spark, root, "kb_entities")
    districts = entities.where(F.array_contains("types", "district")).select(F.col("id").alias("district_id"), "name")
    severe = severity_band_of(F.col("severity")) == "high"
    incidents = (
        read_table(spark, root, "accidents")
        .groupBy(fold(F.col("district")).alias("key"), "case_id")
        .agg(F.count(F.lit(1)).alias("people"), F.max(severe.cast("int")).alias("severe"))
        .groupBy("key")
        .agg(F.sum("people").alias("people"), F.count(F.lit(1)).alias("cases"), F.sum("severe").alias("severe_cases"))
        .join(_district_ids(entities), "key")
        .drop("key")
    )
    g = city_graph.city_graph(spark, root)
    facilities = (
        city_graph.facility_hierarchy(g, entities)
        .groupBy(F.col("district").alias("node"))
        .agg(F.count(F.lit(1)).alias("facilities"))
        .join(city_graph.smallest_kb_ids(g), "node")
        .groupBy(F.col("kb_id").alias("district_id"))
        .agg(F.sum("facilities").alias("facilities"))
    )
    people = catalogue.latest_population_of(entities).select(F.col("id").alias("district_id"), "population")
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("people", "cases", "severe_cases", "facilities")]
    joined = districts.join(incidents, "district_id", "left").join(facilities, "district_id", "left").join(
        people, "district_id", "left").select("district_id", "name", *counts, "population")
    return joined.withColumn(
        "cases_per_10000", F.when(F.col("population") > 0, 10000 * F.col("cases") / F.col("population")))
