"""Incident, district and counter jobs against SQL and plain Python."""

import math
import re
from collections import Counter, defaultdict

import pytest
from helpers import bag, duckdb_rows

from kgspark.operators.recipe import transform_column
from kgspark.plans import catalogue, city_graph, counts, incidents, recipes
from pyspark.sql import functions as F


@pytest.mark.parametrize("name", ["count_delivery_merge", "weekly_usage"])
@pytest.mark.parametrize("tables", ["small_dir", "medium_dir"])
def test_counter_jobs_equal_sql(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    found = getattr(counts, name)(spark, folder)
    assert bag(found.collect()) == duckdb_rows(folder, getattr(counts, f"{name.upper()}_SQL"))


def test_merging_again_changes_no_value(spark):
    schema = "id long, location_id long, sensor_name string, date string, hour int, direction_1 int, direction_2 int, total int"
    stored = spark.createDataFrame([(1, 5, "a", "2024-01-02", 3, 1, 1, 2), (2, 5, None, "x", 24, 1, 1, 2)], schema)
    schema = "ID long, DeliveredAt int, Location_ID long, Date string, Hour int, Direction1 int, Direction2 int, Total int"
    late = [(1, 1, 6, "2024-01-02", 3, 0, 0, 0), (1, 2, 7, "2024-01-02", 3, None, 4, 4), (3, 1, 8, "2024-01-03", 0, 1, 2, 3)]
    deliveries = spark.createDataFrame(late + late[:1], schema)
    once = counts.merge_deliveries(stored, deliveries)
    assert {tuple(r) for r in once.collect()} == {
        (1, 7, "a", "2024-01-02", 3, None, 4, 4, "revised"), (2, 5, None, "x", 24, 1, 1, 2, "stored"),
        (3, 8, None, "2024-01-03", 0, 1, 2, 3, "added"),
    }
    again = counts.merge_deliveries(once.drop("state"), deliveries)
    assert sorted(map(str, again.drop("state").collect())) == sorted(map(str, once.drop("state").collect()))


def test_cells_that_fail_are_blanked_or_kept(spark):
    df = spark.createDataFrame([("1",), ("x",)], "v string")
    number = F.col("v").try_cast("int").cast("string")
    assert [r.v for r in transform_column(df, "v", number).collect()] == ["1", None]
    assert [r.v for r in transform_column(df, "v", number, on_error="keep").collect()] == ["1", "x"]


def test_incident_cases(spark, small_dir):
    district = defaultdict(set)
    for r in catalogue.mass_edit_districts(spark, small_dir).collect():
        district[r.case_id].add(r.district)
    rows = defaultdict(list)
    for r in spark.read.parquet(f"{small_dir}/accidents.parquet").collect():
        rows[r.case_id].append(r)
    points = defaultdict(list)
    for r in recipes.parse_point(spark, small_dir).where("lon IS NOT NULL").collect():
        points[r.case_id].append((r.lon, r.lat))
    entities = spark.read.parquet(f"{small_dir}/kb_entities.parquet").where("array_contains(types, 'district')").collect()
    ids = defaultdict(list)
    for e in entities:
        ids[e.name].append(e.id)

    def flag(values):
        known = [v.strip().lower() in ("true", "1") for v in values if v is not None]
        return any(known) if known else None

    found = {r.case_id: r for r in incidents.incident_cases(spark, small_dir).collect()}
    assert set(found) == set(rows)
    for case, own in rows.items():
        r, start = found[case], min(x.start_time for x in own)
        when = re.fullmatch(r"(\d{4}-\d\d-\d\d)[T ](\d\d:\d\d:\d\d)(Z|[+-]\d\d:\d\d)?", start)
        assert (r.people, r.date, r.clock_time) == (len(own), *(when.groups()[:2] if when else (start, None)))
        assert r.district == min(district[case])
        assert r.district_link == (f"http://kb.example.net/entity/{min(ids[r.district])}" if ids[r.district] else None)
        assert r.severity == max((x.severity for x in own if x.severity is not None), default=None)
        assert (r.pedestrian, r.alcohol) == tuple(flag([x[k] for x in own]) for k in ("pedestrian", "alcohol"))
        assert (r.lon, r.lat) == min(points[case], default=(None, None))


def test_district_report(spark, small_dir):
    names = {r.case_id: r for r in incidents.incident_cases(spark, small_dir).collect()}
    people, cases, severe = Counter(), defaultdict(set), defaultdict(set)
    bands = defaultdict(set)
    for r in recipes.severity_band(spark, small_dir).collect():
        bands[r.case_id].add(r.band)
    for r in catalogue.mass_edit_districts(spark, small_dir).collect():
        people[r.district] += 1
        cases[r.district].add(r.case_id)
        if "high" in bands[r.case_id]:
            severe[r.district].add(r.case_id)
    population = {r.id: r.population for r in catalogue.latest_population(spark, small_dir).collect()}
    links = defaultdict(set)
    for r in city_graph.canonical_kb_links(spark, small_dir).where("kb_id IS NOT NULL").collect():
        links[r.s].add(r.kb_id)
    facilities = Counter(
        min(links[r.district]) for r in city_graph.facility_hierarchy_enrichment(spark, small_dir).collect() if links.get(r.district)
    )
    rows = incidents.district_report(spark, small_dir).collect()
    assert len(rows) == 21 and sum(facilities.values()) > 0 and len(names) > 0
    for r in rows:
        own = (people[r.name], len(cases[r.name]), len(severe[r.name]), facilities[r.district_id])
        assert (r.people, r.cases, r.severe_cases, r.facilities) == own
        assert r.population == population.get(r.district_id)
        assert r.cases_per_10000 == (10000 * r.cases / r.population if r.population else None)
