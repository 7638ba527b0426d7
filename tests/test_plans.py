"""Plan checks on jobs that must scale: filters reach the scan, no cross products, no
row-at-a-time Python, and no window over a whole table."""

import re

import pytest

from helpers import plan_text
from kgspark.config import cut_lineage
from kgspark.operators import graph as gops
from kgspark.plans import catalogue, city_graph, safety, sensors, timetable
from kgspark.sources.rdf_text import rdfxml_records
from kgspark.terms import RDF_TYPE, RDFS_SUBCLASS, TRIPLE_COLUMNS


def test_month_filter_reaches_the_scan(spark, small_dir):
    plan = plan_text(sensors.weather_month_filter(spark, small_dir))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time" in plan


def test_bbox_prunes_columns_and_pushes_filters(spark, small_dir):
    plan = plan_text(timetable.within_bbox(spark, small_dir))
    assert "ReadSchema: struct<stop_id:string,stop_lat:double,stop_lon:double>" in plan
    assert "GreaterThanOrEqual(stop_lat,40.4)" in plan


def test_predicates_are_taken_apart_once_for_rdfxml(spark):
    g = spark.range(3).selectExpr(*[f"concat('http://x.example/', id) AS {c}" for c in TRIPLE_COLUMNS])
    plan = rdfxml_records(g)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract(") == 1


@pytest.mark.parametrize("job", [sensors.counts_weather_asof, sensors.daily_count_temperature_correlation])
def test_time_matching_reads_no_frame_again_for_every_row(spark, small_dir, job):
    plan = plan_text(job(spark, small_dir))
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan


@pytest.mark.parametrize("job", [
    safety.stop_accident_radius_join, sensors.device_site_links, sensors.counts_weather_asof,
    timetable.next_arrivals, timetable.lines_per_stop, catalogue.accidents_per_district,
    city_graph.star_chain_match, sensors.fill_down, sensors.holiday_comparison,
])
def test_no_cross_product_or_python_rows(spark, small_dir, job):
    plan = plan_text(job(spark, small_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan
    # A single-partition exchange is fine only above a partial aggregate: a global total, or
    # the table of one row per partition that turns local positions into global ones.
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = lines[i + 1]
            assert "keys=[]" in below or "_pid" in below, below


def test_triples_are_not_shuffled_to_the_axioms(spark, small_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(gops, "cut_lineage", lambda df: plans.append(plan_text(df)) or cut_lineage(df))
    g = spark.createDataFrame([("ex:x", RDF_TYPE, "ex:B", "iri", "", ""), ("ex:B", RDFS_SUBCLASS, "ex:A", "iri", "", "")],
                              ", ".join(f"{c} string" for c in TRIPLE_COLUMNS))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert gops.infer(g).count() == 3
        assert not re.search(r"hashpartitioning\([po]#\d+, \d", "\n".join(plans))
        assert not re.search(r"hashpartitioning\((cls|a)#\d+, \d", plan_text(city_graph.check_axioms(spark, small_dir)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
