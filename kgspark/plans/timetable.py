"""Jobs over the bus timetable feed: stops, routes, trips, stop_times and service_calendar.

``stop_times`` is the large table and one stop (the central interchange) holds a tenth of
its rows; aggregations on stop_id therefore pre-aggregate before their shuffle, and joins to
the stop list rely on adaptive execution (a measured broadcast, or a split skewed
partition) rather than on a fixed plan.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import job_dir, read_table
from ..functions.dates import parse_date, with_clock
from ..functions.geo import haversine_m
from ..functions.iri import double_text, iri_encode
from ..functions.text import trim_ws
from ..operators.aggregates import facet_values
from ..operators.ordering import top_k, top_k_per_group
from ..operators.quality import check_foreign_keys
from ..operators.spatial import nearest_within
from ..sources.ntriples import write_ntriples
from ..terms import (
    GEO_LAT,
    GEO_LONG,
    KB_ENTITY,
    ONT,
    RDF_TYPE,
    RDFS_LABEL,
    RES,
    TRIPLE_COLUMNS,
    XSD_DOUBLE,
    XSD_INTEGER,
    explode_triples,
    iri_triple,
    literal_triple,
)

log = logging.getLogger(__name__)

FEED_TABLES = ["stops", "routes", "trips", "stop_times", "service_calendar"]
WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# ---------------------------------------------------------------- ingest and checks


def timetable_feed_ingest(spark: SparkSession, root: str, out: str | None = None,
                          tables: list[str] = FEED_TABLES) -> DataFrame:
    """Copy each feed table unchanged to ``out`` and report its rows and columns.

    Rows are counted while writing (an observed metric), so each table is read once. A table
    that fails to read or write is reported with its error and the others still run.
    """
    out = out or job_dir(spark, "timetable_feed_ingest")
    report = []
    for name in tables:
        try:
            df = _t(spark, root, name)
            obs = Observation(f"ingest_{name}")
            df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(f"{out}/{name}")
            report.append((name, int(obs.get["n"]), len(df.columns), None))
        except Exception as exc:  # a broken table must not stop the feed
            report.append((name, 0, 0, f"{type(exc).__name__}: {exc}"))
    return spark.createDataFrame(report, "table_name string, n_records bigint, n_columns int, error string")


def integrity_checks(routes: DataFrame, trips: DataFrame, stop_times: DataFrame, stops: DataFrame
                     ) -> tuple[DataFrame, DataFrame]:
    """(report, orphans) for the three references of the feed.

    Child keys are counted per key first, so the hot stop is one row per task before the
    shuffle; the join to the distinct parent keys is then on small tables.
    """
    checks = [
        ("trips.route_id", trips, "route_id", routes, "route_id"),
        ("stop_times.trip_id", stop_times, "trip_id", trips, "trip_id"),
        ("stop_times.stop_id", stop_times, "stop_id", stops, "stop_id"),
    ]
    reports, orphans = [], []
    for name, child, ck, parent, pk in checks:
        report, orphan = check_foreign_keys(child, ck, parent, pk, name)
        reports.append(report)
        orphans.append(orphan)
    report = reduce(DataFrame.unionByName, reports)
    all_valid = F.bool_and(F.col("valid") == F.col("total")).over(Window.partitionBy(F.lit(1)))
    return report.withColumn("all_valid", all_valid), reduce(DataFrame.unionByName, orphans)


def timetable_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Valid rows and orphan keys of trip→route, stop time→trip and stop time→stop; the orphan
    keys are written and a warning is logged when a check fails."""
    out = job_dir(spark, "timetable_integrity_check")
    report, orphans = integrity_checks(_t(spark, root, "routes"), _t(spark, root, "trips"),
                                       _t(spark, root, "stop_times"), _t(spark, root, "stops"))
    orphans.write.mode("overwrite").parquet(f"{out}/orphans")
    report.write.mode("overwrite").parquet(f"{out}/report")
    report = spark.read.parquet(f"{out}/report")
    if not report.filter(~F.col("all_valid")).isEmpty():
        log.warning("timetable references do not all resolve; orphan keys in %s/orphans", out)
    return report


def normalized_clocks(stop_times: DataFrame) -> DataFrame:
    """stop_times with arrival and departure normalised to HH:MM:SS plus day offsets, as
    structs ``_arr`` and ``_dep`` (text, day_offset)."""
    out = with_clock(stop_times, "arrival_time", "_arr_text", "_arr_off")
    out = with_clock(out, "departure_time", "_dep_text", "_dep_off")
    return out.withColumn("_arr", F.struct(F.col("_arr_text").alias("text"), F.col("_arr_off").alias("day_offset"))).withColumn(
        "_dep", F.struct(F.col("_dep_text").alias("text"), F.col("_dep_off").alias("day_offset"))).drop(
        "_arr_text", "_arr_off", "_dep_text", "_dep_off")


def clock_normalization(spark: SparkSession, root: str) -> DataFrame:
    """Every stop time's clocks on a single-day clock with the day offset; the number of changed
    values per column is written as a side report."""
    out = job_dir(spark, "clock_normalization")
    st = normalized_clocks(_t(spark, root, "stop_times"))
    res = st.select(
        "trip_id", "stop_sequence",
        F.col("_arr.text").alias("arrival_time"), F.col("_arr.day_offset").alias("arrival_day_offset"),
        F.col("_dep.text").alias("departure_time"), F.col("_dep.day_offset").alias("departure_day_offset"),
        (~F.col("_arr.text").eqNullSafe(F.col("arrival_time"))).alias("_ca"),
        (~F.col("_dep.text").eqNullSafe(F.col("departure_time"))).alias("_cd"),
    )
    res.write.mode("overwrite").parquet(f"{out}/stop_times")
    res = spark.read.parquet(f"{out}/stop_times")
    res.agg(F.count_if("_ca").alias("arrival_time"), F.count_if("_cd").alias("departure_time")).write.mode(
        "overwrite").json(f"{out}/changed_counts")
    return res.drop("_ca", "_cd")


def _trim_strings(df: DataFrame) -> DataFrame:
    return df.select(*[
        trim_ws(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


FLAT_COLUMNS = ["trip_id", "route_id", "service_id", "trip_headsign", "direction_id", "shape_id",
                "route_short_name", "route_long_name", "route_type", "stop_id", "stop_name", "stop_lat",
                "stop_lon", "arrival_time", "departure_time", "stop_sequence", "wheelchair_boarding"]


def flatten(trips: DataFrame, routes: DataFrame, stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """trips ⟕ routes ⟕ stop_times ⟕ stops with normalised clocks and trimmed strings."""
    st = normalized_clocks(stop_times).select(
        "trip_id", "stop_id", "stop_sequence",
        F.col("_arr.text").alias("arrival_time"), F.col("_dep.text").alias("departure_time"))
    r = routes.select("route_id", "route_short_name", "route_long_name", "route_type")
    s = stops.select("stop_id", "stop_name", "stop_lat", "stop_lon", "wheelchair_boarding")
    t = trips.select("trip_id", "route_id", "service_id", "trip_headsign", "direction_id", "shape_id")
    flat = t.join(r, "route_id", "left").join(st, "trip_id", "left").join(s, "stop_id", "left")
    return _trim_strings(flat.select(*FLAT_COLUMNS))


def timetable_flatten(spark: SparkSession, root: str) -> DataFrame:
    """The feed's main batch job: integrity check, clock normalisation, one flat trimmed table
    written to a folder, and counts of routes, trips, stops, services and rows."""
    out = job_dir(spark, "timetable_flatten")
    trips, routes = _t(spark, root, "trips"), _t(spark, root, "routes")
    stop_times, stops = _t(spark, root, "stop_times"), _t(spark, root, "stops")
    report, orphans = integrity_checks(routes, trips, stop_times, stops)
    report.write.mode("overwrite").parquet(f"{out}/integrity")
    orphans.write.mode("overwrite").parquet(f"{out}/orphans")
    st = normalized_clocks(stop_times)
    st.agg(F.count_if(~F.col("_arr.text").eqNullSafe(F.col("arrival_time"))).alias("arrival_time"),
           F.count_if(~F.col("_dep.text").eqNullSafe(F.col("departure_time"))).alias("departure_time")).write.mode(
        "overwrite").json(f"{out}/changed_clocks")
    flatten(trips, routes, stop_times, stops).write.mode("overwrite").parquet(f"{out}/flat")
    flat = spark.read.parquet(f"{out}/flat")
    counts = flat.agg(
        F.count_distinct("route_id").alias("routes"), F.count_distinct("trip_id").alias("trips"),
        F.count_distinct("stop_id").alias("stops"), F.count_distinct("service_id").alias("services"),
        F.count("*").alias("rows")).first()
    log.warning("flat timetable: %s", counts.asDict())
    return flat


def calendar_clean(cal: DataFrame) -> DataFrame:
    """Trimmed service calendar with ISO dates and a ``valid`` flag (both dates read and the
    start not after the end); the original date texts are kept as ``_start_raw``/``_end_raw``."""
    start = parse_date(F.col("start_date"), ("compact", "dmy"))
    end = parse_date(F.col("end_date"), ("compact", "dmy"))
    return cal.select(
        trim_ws(F.col("service_id")).alias("service_id"), *WEEKDAYS,
        start.alias("start_date"), end.alias("end_date"),
        F.coalesce(start <= end, F.lit(False)).alias("valid"),
        F.col("start_date").alias("_start_raw"), F.col("end_date").alias("_end_raw"),
    )


def calendar_iso_dates(spark: SparkSession, root: str) -> DataFrame:
    """The service calendar with ISO dates; rows with bad or reversed dates are also written to
    a quarantine folder with their original text."""
    out = job_dir(spark, "calendar_iso_dates")
    clean = calendar_clean(_t(spark, root, "service_calendar"))
    clean.write.mode("overwrite").parquet(f"{out}/calendar_all")
    clean = spark.read.parquet(f"{out}/calendar_all")
    clean.filter(F.col("valid")).drop("_start_raw", "_end_raw").write.mode("overwrite").parquet(f"{out}/calendar")
    clean.filter(~F.col("valid")).write.mode("overwrite").parquet(f"{out}/quarantine")
    return clean.drop("_start_raw", "_end_raw")


# ---------------------------------------------------------------- linking and mapping


def stop_area_linking(spark: SparkSession, root: str, max_m: float = 10_000.0) -> DataFrame:
    """Nearest catalogue entity within ``max_m`` of each stop; unlinked stops that no stop time
    uses are dropped. The stop areas before and after linking are written."""
    out = job_dir(spark, "stop_area_linking")
    stops = _t(spark, root, "stops").select("stop_id", "stop_lat", "stop_lon").distinct()
    kb = _t(spark, root, "kb_entities").filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    lab = F.coalesce(F.try_element_at("labels", F.lit("es"))["value"], F.try_element_at("labels", F.lit("en"))["value"],
                     F.col("name"))
    cand = kb.select(F.col("id").alias("_id"), lab.alias("_area"), F.col("lat").alias("_lat"), F.col("lon").alias("_lon"))
    near = nearest_within(stops.filter(F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull()), cand, max_m,
                          ["stop_id"], ["_id"], "stop_lat", "stop_lon", "_lat", "_lon")
    stop_ids = stops.select("stop_id").distinct()
    stop_ids.write.mode("overwrite").parquet(f"{out}/stop_areas_unlinked")
    linked = stop_ids.join(near, "stop_id", "left").select(
        "stop_id", F.col("_area").alias("area_name"), F.col("_id").alias("area_code"),
        F.when(F.col("_id").isNotNull(), F.concat(F.lit(KB_ENTITY), F.col("_id"))).alias("kb_iri"), "distance_m")
    linked.write.mode("overwrite").parquet(f"{out}/stop_areas_linked")
    linked = spark.read.parquet(f"{out}/stop_areas_linked")
    used = _t(spark, root, "stop_times").select("stop_id").distinct()
    keep = linked.filter(F.col("area_code").isNotNull()).unionByName(
        linked.filter(F.col("area_code").isNull()).join(used, "stop_id", "left_semi"))
    return keep


def _filled(c: str) -> Column:
    t = trim_ws(F.col(c))
    return F.when(t != "", t)


def _feed_iri(kind: str, c: Column) -> Column:
    return F.when(c.isNotNull(), F.concat(F.lit(RES + kind + "/"), iri_encode(c)))


def line_triples(stops: DataFrame, routes: DataFrame, trips: DataFrame) -> DataFrame:
    """Stops, routes and trips as triples; repeated rows repeat theirs."""
    v, iri = _filled, _feed_iri
    s_iri = iri("stop", v("stop_id"))
    stop_t = explode_triples(stops, [
        iri_triple(s_iri, RDF_TYPE, F.lit(ONT + "BusStop")),
        literal_triple(s_iri, RDFS_LABEL, v("stop_name")),
        literal_triple(s_iri, GEO_LAT, double_text(F.col("stop_lat")), XSD_DOUBLE),
        literal_triple(s_iri, GEO_LONG, double_text(F.col("stop_lon")), XSD_DOUBLE),
    ])
    r_iri = iri("route", v("route_id"))
    route_t = explode_triples(routes, [
        iri_triple(r_iri, RDF_TYPE, F.lit(ONT + "Route")),
        literal_triple(r_iri, ONT + "shortName", v("route_short_name")),
        literal_triple(r_iri, ONT + "longName", v("route_long_name")),
    ])
    t_iri = iri("trip", v("trip_id"))
    trip_t = explode_triples(trips, [
        iri_triple(t_iri, RDF_TYPE, F.lit(ONT + "Trip")),
        iri_triple(t_iri, ONT + "route", iri("route", v("route_id"))),
        literal_triple(t_iri, ONT + "headsign", v("trip_headsign")),
        literal_triple(t_iri, ONT + "service", v("service_id")),
    ])
    return reduce(DataFrame.unionByName, [stop_t, route_t, trip_t])


def call_triples(stop_times: DataFrame) -> DataFrame:
    """Stop times as triples, one row per distinct triple. Their subjects are of their own.

    The triples of this largest table depend on (trip, sequence) alone or on (trip, sequence)
    and one stop or one arrival, so the rows are grouped once by (trip, sequence), with the
    distinct stops and arrivals collected, and every triple is emitted exactly once: the
    shuffle moves compact keys and no distinct runs over the triple strings.
    """
    v, iri = _filled, _feed_iri
    st = with_clock(stop_times.filter(F.col("stop_sequence").isNotNull()), "arrival_time", "_arr")
    st = st.select(v("trip_id").alias("_tid"), "stop_sequence", iri_encode(v("stop_id")).alias("_sid"),
                   F.when(F.col("_arr") != "", F.col("_arr")).alias("_arr")).filter(F.col("_tid").isNotNull())
    groups = st.groupBy("_tid", "stop_sequence").agg(F.collect_set("_sid").alias("_sids"),
                                                     F.collect_set("_arr").alias("_arrs"))
    groups = groups.withColumn("_iri", F.concat(
        F.lit(RES + "stoptime/"), iri_encode(F.col("_tid")), F.lit("-"), F.col("stop_sequence").cast("string")))
    st_iri = F.col("_iri")
    about = F.array(
        iri_triple(st_iri, RDF_TYPE, F.lit(ONT + "StopTime")),
        iri_triple(st_iri, ONT + "trip", iri("trip", F.col("_tid"))),
        literal_triple(st_iri, ONT + "sequence", F.col("stop_sequence").cast("string"), XSD_INTEGER),
    )
    at_stops = F.transform("_sids", lambda stop: iri_triple(
        st_iri, ONT + "stop", F.concat(F.lit(RES + "stop/"), stop)))
    arrivals = F.transform("_arrs", lambda time: literal_triple(st_iri, ONT + "arrival", time))
    return groups.select(F.inline(F.concat(about, at_stops, arrivals))).select(*TRIPLE_COLUMNS)


def timetable_triples(stops: DataFrame, routes: DataFrame, trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """The feed as triples (stops, routes, trips and stop times), one row per distinct triple."""
    return line_triples(stops, routes, trips).distinct().unionByName(call_triples(stop_times))


def timetable_to_graph(spark: SparkSession, root: str) -> DataFrame:
    """Map the feed to triples and write them as N-Triples files."""
    out = job_dir(spark, "timetable_to_graph")
    g = timetable_triples(_t(spark, root, "stops"), _t(spark, root, "routes"), _t(spark, root, "trips"),
                          _t(spark, root, "stop_times"))
    g.write.mode("overwrite").option("compression", "zstd").parquet(f"{out}/triples")
    g = spark.read.parquet(f"{out}/triples").select(*TRIPLE_COLUMNS)
    write_ntriples(g, f"{out}/nt")
    return g


# ---------------------------------------------------------------- timetable analytics


def next_arrivals(spark: SparkSession, root: str, after: str = "08:00:00", k: int = 10) -> DataFrame:
    """For each stop, the next ``k`` distinct (arrival, line, destination) strictly after
    ``after``; arrivals are compared as normalised HH:MM:SS text."""
    st = _t(spark, root, "stop_times").select("stop_id", "trip_id", "arrival_time")
    cand = with_clock(st, "arrival_time", "_arr").select("stop_id", "trip_id", F.col("_arr").alias("arrival_time")).filter(
        F.col("arrival_time").rlike(r"^\d{2}:\d{2}:\d{2}$") & (F.col("arrival_time") > after))
    trips = _t(spark, root, "trips").select("trip_id", "route_id", "trip_headsign")
    routes = _t(spark, root, "routes").select("route_id", "route_short_name")
    stops = _t(spark, root, "stops").select("stop_id").distinct()
    rows = (
        cand.join(stops, "stop_id", "left_semi")
        .join(trips, "trip_id")
        .join(routes, "route_id", "left")
        .select("stop_id", "arrival_time", trim_ws("route_short_name").alias("route_short_name"),
                trim_ws("trip_headsign").alias("trip_headsign"))
        .distinct()
    )
    order = [F.col("arrival_time").asc_nulls_last(), F.col("route_short_name").asc_nulls_last(),
             F.col("trip_headsign").asc_nulls_last()]
    return top_k_per_group(rows, ["stop_id"], order, k).select(
        "stop_id", "rank", "arrival_time", "route_short_name", "trip_headsign")


def route_stops(spark: SparkSession, root: str) -> DataFrame:
    """The distinct stops of each line and direction with their first sequence position."""
    st = _t(spark, root, "stop_times").filter(F.col("stop_sequence").isNotNull()).select("trip_id", "stop_id", "stop_sequence")
    trips = _t(spark, root, "trips").select("trip_id", "route_id", "direction_id")
    stops = _t(spark, root, "stops").select("stop_id", trim_ws("stop_name").alias("stop_name"))
    pos = st.join(trips, "trip_id").groupBy("route_id", "direction_id", "stop_id").agg(
        F.min("stop_sequence").alias("position"))
    return pos.join(stops, "stop_id", "left").select("route_id", "direction_id", "stop_id", "stop_name", "position")


def segment_stats(spark: SparkSession, root: str) -> DataFrame:
    """Trip count and mean scheduled running time between consecutive stops.

    Stop times are grouped once by (trip, sequence): the group's distinct rows and its head
    (smallest stop, then earliest time) come from one aggregate; a window over each trip's
    groups gives the next head, and every row of a group pairs with it.
    """
    st = _t(spark, root, "stop_times").filter(F.col("stop_sequence").isNotNull())
    columns = st.columns
    st = with_clock(st, "arrival_time", "_arr_text", seconds="_sec").drop("_arr_text").filter(F.col("_sec").isNotNull())
    row = F.struct("_sec", *[c for c in columns if c not in ("trip_id", "stop_sequence")])
    groups = st.groupBy("trip_id", "stop_sequence").agg(
        F.collect_set(row).alias("_rows"), F.min(F.struct("stop_id", "_sec")).alias("_head"))
    nxt = groups.withColumn("_next", F.lead("_head").over(Window.partitionBy("trip_id").orderBy("stop_sequence"))).filter(
        F.col("_next").isNotNull())
    pairs = nxt.select(F.explode("_rows").alias("_r"), "_next")
    return pairs.groupBy(F.col("_r.stop_id").alias("from_stop_id"), F.col("_next.stop_id").alias("to_stop_id")).agg(
        F.count("*").alias("trips"), F.avg(F.col("_next._sec") - F.col("_r._sec")).alias("mean_seconds"))


def trip_ends(stop_times: DataFrame) -> DataFrame:
    """The first and last stop of each trip, without trips that end where they began."""
    st = stop_times.filter(F.col("stop_sequence").isNotNull())
    return st.groupBy("trip_id").agg(
        F.min_by("stop_id", F.struct("stop_sequence", "stop_id")).alias("origin_stop_id"),
        F.min_by("stop_id", F.struct((-F.col("stop_sequence")).alias("q"), "stop_id")).alias("destination_stop_id"),
    ).filter(F.col("origin_stop_id") != F.col("destination_stop_id"))


def trip_od_flows(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` busiest (first stop, last stop) pairs of trips, self-flows excluded."""
    ends = trip_ends(_t(spark, root, "stop_times"))
    flows = ends.groupBy("origin_stop_id", "destination_stop_id").agg(F.count_distinct("trip_id").alias("trips"))
    order = [F.col("trips").desc(), F.col("origin_stop_id"), F.col("destination_stop_id")]
    return top_k(flows, order, k).select("origin_stop_id", "destination_stop_id", "trips", "rank")


def lines_per_stop(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct line numbers calling at each stop."""
    st = _t(spark, root, "stop_times").select("trip_id", "stop_id")
    trips = _t(spark, root, "trips").select("trip_id", "route_id")
    routes = _t(spark, root, "routes").select("route_id", trim_ws("route_short_name").alias("line"))
    stops = _t(spark, root, "stops").select("stop_id", trim_ws("stop_name").alias("stop_name"))
    calls = st.join(trips, "trip_id").join(routes, "route_id", "left").select("stop_id", "line")
    # One row per (stop, line) before grouping, so the hot stop collects only its lines.
    pairs = calls.distinct()
    per_stop = pairs.groupBy("stop_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("line") != "", F.col("line")))).alias("lines"))
    return stops.join(per_stop, "stop_id").select("stop_id", "stop_name", "lines", F.size("lines").cast("int").alias("n_lines"))


def top_busiest_stops(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` stops with the most scheduled calls."""
    calls = _t(spark, root, "stop_times").groupBy("stop_id").agg(F.count("*").alias("calls"))
    return top_k(calls, [F.col("calls").desc(), F.col("stop_id")], k).select("stop_id", "calls", "rank")


def route_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trips, stops and service calendars per line."""
    st = _t(spark, root, "stop_times").select("trip_id", "stop_id")
    trips = _t(spark, root, "trips").select("trip_id", "route_id", "service_id")
    j = st.join(trips, "trip_id")
    return j.groupBy("route_id").agg(
        F.count_distinct("trip_id").alias("n_trips"), F.count_distinct("stop_id").alias("n_stops"),
        F.count_distinct("service_id").alias("n_services"))


def terminus_facets(spark: SparkSession, root: str) -> DataFrame:
    """Distinct place names in packed route names, with the number of routes mentioning each."""
    facets = facet_values(_t(spark, root, "routes"), "route_long_name", "-", id_col="route_id")
    return facets.withColumnRenamed("n", "routes")


def within_bbox(spark: SparkSession, root: str, lat=(40.40, 40.45), lon=(-3.72, -3.68)) -> DataFrame:
    """Stops inside an inclusive latitude/longitude box (pushed down to the Parquet scan)."""
    stops = _t(spark, root, "stops").select("stop_id", "stop_lat", "stop_lon")
    return stops.filter(F.col("stop_lat").between(*lat) & F.col("stop_lon").between(*lon))


def within_radius(spark: SparkSession, root: str, lat: float = 40.4180, lon: float = -3.7040,
                  metres: float = 500.0) -> DataFrame:
    """Stops within ``metres`` of a point, nearest first; a bounding box prefilter reaches the scan."""
    import math

    from ..functions.geo import EARTH_RADIUS_M

    dlat = math.degrees(metres / EARTH_RADIUS_M) * 1.001
    dlon = min(180.0, dlat / max(math.cos(math.radians(min(abs(lat) + dlat, 90.0))), 1e-12))
    stops = _t(spark, root, "stops").select("stop_id", "stop_lat", "stop_lon")
    box = F.col("stop_lat").between(lat - dlat, lat + dlat)
    if dlon < 180.0 and -180.0 <= lon - dlon and lon + dlon <= 180.0:
        box = box & F.col("stop_lon").between(lon - dlon, lon + dlon)
    d = haversine_m(F.col("stop_lat"), F.col("stop_lon"), F.lit(lat), F.lit(lon))
    near = stops.filter(box).withColumn("distance_m", d).filter(F.col("distance_m") <= metres)
    w = Window.orderBy(F.col("distance_m"), F.col("stop_id"))
    # The candidates are the stops inside a disc of the given radius, a bounded set.
    return near.withColumn("rank", F.row_number().over(w).cast("int")).select("stop_id", "distance_m", "rank")


# ---------------------------------------------------------------- reference SQL
# Plain SQL statements of what some of the jobs above return, over views named after the
# input tables. Tests run them in DuckDB and compare with the Spark results.

TOP_BUSIEST_STOPS_SQL = """
SELECT stop_id, calls, CAST(row_number() OVER (ORDER BY calls DESC, stop_id) AS INTEGER) AS rank
FROM (SELECT stop_id, count(*) AS calls FROM stop_times GROUP BY stop_id)
ORDER BY calls DESC, stop_id LIMIT 10
"""

ROUTE_DISTINCT_COUNTS_SQL = """
SELECT t.route_id, count(DISTINCT st.trip_id) AS n_trips, count(DISTINCT st.stop_id) AS n_stops,
       count(DISTINCT t.service_id) AS n_services
FROM stop_times st JOIN trips t ON st.trip_id = t.trip_id
GROUP BY t.route_id
"""

TERMINUS_FACETS_SQL = """
SELECT facet_value, count(DISTINCT route_id) AS routes
FROM (SELECT route_id, regexp_replace(unnest(string_split(route_long_name, '-')), '^\\s+|\\s+$', '', 'g') AS facet_value
      FROM routes WHERE route_long_name IS NOT NULL)
WHERE facet_value <> ''
GROUP BY facet_value
"""

WITHIN_BBOX_SQL = """
SELECT stop_id, stop_lat, stop_lon FROM stops
WHERE stop_lat BETWEEN 40.40 AND 40.45 AND stop_lon BETWEEN -3.72 AND -3.68
"""

HAVERSINE_SQL = """2 * 6371000.0 * asin(sqrt(least(greatest(
    pow(sin(radians({lat2} - {lat1}) / 2), 2)
    + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2), 0), 1)))"""

WITHIN_RADIUS_SQL = """
SELECT stop_id, d AS distance_m, CAST(row_number() OVER (ORDER BY d, stop_id) AS INTEGER) AS rank
FROM (SELECT stop_id, """ + HAVERSINE_SQL.format(lat1="stop_lat", lon1="stop_lon", lat2="40.4180", lon2="-3.7040") + """ AS d
      FROM stops WHERE stop_lat IS NOT NULL AND stop_lon IS NOT NULL)
WHERE d <= 500
"""

ROUTE_STOPS_SQL = """
SELECT p.route_id, p.direction_id, p.stop_id, regexp_replace(s.stop_name, '^\\s+|\\s+$', '', 'g') AS stop_name,
       p.position
FROM (SELECT t.route_id, t.direction_id, st.stop_id, min(st.stop_sequence) AS position
      FROM stop_times st JOIN trips t ON st.trip_id = t.trip_id
      WHERE st.stop_sequence IS NOT NULL
      GROUP BY t.route_id, t.direction_id, st.stop_id) p
LEFT JOIN (SELECT DISTINCT stop_id, stop_name FROM stops) s ON p.stop_id = s.stop_id
"""

LINES_PER_STOP_SQL = """
WITH calls AS (
  SELECT st.stop_id, regexp_replace(r.route_short_name, '^\\s+|\\s+$', '', 'g') AS line
  FROM stop_times st JOIN trips t ON st.trip_id = t.trip_id LEFT JOIN routes r ON t.route_id = r.route_id),
per AS (
  SELECT stop_id, list_sort(list_distinct(list(line) FILTER (WHERE line IS NOT NULL AND line <> ''))) AS lines
  FROM calls GROUP BY stop_id)
SELECT s.stop_id, regexp_replace(s.stop_name, '^\\s+|\\s+$', '', 'g') AS stop_name, coalesce(per.lines, []) AS lines,
       CAST(len(coalesce(per.lines, [])) AS INTEGER) AS n_lines
FROM stops s JOIN per ON s.stop_id = per.stop_id
"""

TRIP_OD_FLOWS_SQL = """
WITH st AS (SELECT * FROM stop_times WHERE stop_sequence IS NOT NULL),
ends AS (
  SELECT trip_id, arg_min(stop_id, (stop_sequence, stop_id)) AS o,
         arg_min(stop_id, (-stop_sequence, stop_id)) AS d
  FROM st GROUP BY trip_id),
flows AS (SELECT o AS origin_stop_id, d AS destination_stop_id, count(DISTINCT trip_id) AS trips
          FROM ends WHERE o <> d GROUP BY o, d)
SELECT origin_stop_id, destination_stop_id, trips,
       CAST(row_number() OVER (ORDER BY trips DESC, origin_stop_id, destination_stop_id) AS INTEGER) AS rank
FROM flows ORDER BY trips DESC, origin_stop_id, destination_stop_id LIMIT 20
"""

SEGMENT_STATS_SQL = """
WITH d AS (SELECT DISTINCT * FROM stop_times WHERE stop_sequence IS NOT NULL),
p AS (SELECT *, string_split(regexp_replace(arrival_time, '^\\s+|\\s+$', '', 'g'), ':') AS parts FROM d),
t AS (SELECT trip_id, stop_id, stop_sequence,
             TRY_CAST(parts[1] AS BIGINT) * 3600 + TRY_CAST(parts[2] AS BIGINT) * 60
             + CASE WHEN len(parts) >= 3 THEN TRY_CAST(parts[3] AS BIGINT) ELSE 0 END AS sec
      FROM p
      WHERE len(parts) >= 2 AND parts[1] ~ '^[+-]?[0-9]+$' AND parts[2] ~ '^[+-]?[0-9]+$'
        AND (len(parts) < 3 OR parts[3] ~ '^[+-]?[0-9]+$')),
heads AS (SELECT trip_id, stop_sequence, arg_min(stop_id, (stop_id, sec)) AS stop_id, arg_min(sec, (stop_id, sec)) AS sec
          FROM t GROUP BY trip_id, stop_sequence),
nxt AS (SELECT trip_id, stop_sequence, lead(stop_id) OVER w AS n_stop, lead(sec) OVER w AS n_sec
        FROM heads WINDOW w AS (PARTITION BY trip_id ORDER BY stop_sequence))
SELECT t.stop_id AS from_stop_id, nxt.n_stop AS to_stop_id, count(*) AS trips, avg(nxt.n_sec - t.sec) AS mean_seconds
FROM t JOIN nxt ON t.trip_id = nxt.trip_id AND t.stop_sequence = nxt.stop_sequence
WHERE nxt.n_stop IS NOT NULL
GROUP BY 1, 2
"""

TIMETABLE_INTEGRITY_CHECK_SQL = """
WITH c AS (
  SELECT 'trips.route_id' AS check_name, count(*) AS total,
         count(*) FILTER (WHERE route_id IN (SELECT route_id FROM routes)) AS valid,
         count(DISTINCT route_id) FILTER (WHERE route_id NOT IN (SELECT route_id FROM routes WHERE route_id IS NOT NULL)) AS orphan_keys
  FROM trips
  UNION ALL
  SELECT 'stop_times.trip_id', count(*), count(*) FILTER (WHERE trip_id IN (SELECT trip_id FROM trips)),
         count(DISTINCT trip_id) FILTER (WHERE trip_id NOT IN (SELECT trip_id FROM trips WHERE trip_id IS NOT NULL))
  FROM stop_times
  UNION ALL
  SELECT 'stop_times.stop_id', count(*), count(*) FILTER (WHERE stop_id IN (SELECT stop_id FROM stops)),
         count(DISTINCT stop_id) FILTER (WHERE stop_id NOT IN (SELECT stop_id FROM stops WHERE stop_id IS NOT NULL))
  FROM stop_times)
SELECT check_name, total, valid, orphan_keys, bool_and(valid = total) OVER () AS all_valid FROM c
"""

CLOCK_SQL = """CASE WHEN {c} IS NULL THEN NULL
  WHEN len(string_split({t}, ':')) >= 2
   AND string_split({t}, ':')[1] ~ '^[+-]?[0-9]+$' AND string_split({t}, ':')[2] ~ '^[+-]?[0-9]+$'
   AND (len(string_split({t}, ':')) < 3 OR string_split({t}, ':')[3] ~ '^[+-]?[0-9]+$')
  THEN printf('%02d:%02d:%02d', CAST(string_split({t}, ':')[1] AS BIGINT) % 24, CAST(string_split({t}, ':')[2] AS BIGINT),
              CASE WHEN len(string_split({t}, ':')) >= 3 THEN CAST(string_split({t}, ':')[3] AS BIGINT) ELSE 0 END)
  ELSE {t} END"""

CLOCK_OFFSET_SQL = """CASE WHEN {c} IS NOT NULL AND len(string_split({t}, ':')) >= 2
   AND string_split({t}, ':')[1] ~ '^[+-]?[0-9]+$' AND string_split({t}, ':')[2] ~ '^[+-]?[0-9]+$'
   AND (len(string_split({t}, ':')) < 3 OR string_split({t}, ':')[3] ~ '^[+-]?[0-9]+$')
  THEN CAST(floor(CAST(string_split({t}, ':')[1] AS BIGINT) / 24) AS INTEGER) END"""


def _clock_sql(col: str) -> tuple[str, str]:
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return CLOCK_SQL.format(c=col, t=t), CLOCK_OFFSET_SQL.format(c=col, t=t)


CLOCK_NORMALIZATION_SQL = (
    "SELECT trip_id, stop_sequence, "
    + _clock_sql("arrival_time")[0] + " AS arrival_time, " + _clock_sql("arrival_time")[1] + " AS arrival_day_offset, "
    + _clock_sql("departure_time")[0] + " AS departure_time, " + _clock_sql("departure_time")[1]
    + " AS departure_day_offset FROM stop_times"
)

NEXT_ARRIVALS_SQL = """
WITH c AS (
  SELECT DISTINCT st.stop_id, """ + _clock_sql("st.arrival_time")[0] + """ AS arrival_time,
         regexp_replace(r.route_short_name, '^\\s+|\\s+$', '', 'g') AS route_short_name,
         regexp_replace(t.trip_headsign, '^\\s+|\\s+$', '', 'g') AS trip_headsign
  FROM stop_times st JOIN trips t ON st.trip_id = t.trip_id LEFT JOIN routes r ON t.route_id = r.route_id
  WHERE st.stop_id IN (SELECT stop_id FROM stops)),
k AS (SELECT * FROM c WHERE arrival_time ~ '^[0-9]{2}:[0-9]{2}:[0-9]{2}$' AND arrival_time > '08:00:00'),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY stop_id ORDER BY arrival_time, route_short_name NULLS LAST,
                                         trip_headsign NULLS LAST) AS INTEGER) AS rank FROM k)
SELECT stop_id, rank, arrival_time, route_short_name, trip_headsign FROM r WHERE rank <= 10
"""

_TRIM_SQL = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"

CALENDAR_ISO_DATES_SQL = """
WITH c AS (
  SELECT *, """ + _TRIM_SQL.format(c="start_date") + """ AS s, """ + _TRIM_SQL.format(c="end_date") + """ AS e
  FROM service_calendar),
d AS (
  SELECT """ + _TRIM_SQL.format(c="service_id") + """ AS service_id, monday, tuesday, wednesday, thursday, friday,
         saturday, sunday,
         CASE WHEN s ~ '^[0-9]{8}$' THEN CAST(try_strptime(s, '%Y%m%d') AS DATE)
              WHEN s ~ '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$' THEN CAST(try_strptime(s, '%d/%m/%Y') AS DATE) END AS start_date,
         CASE WHEN e ~ '^[0-9]{8}$' THEN CAST(try_strptime(e, '%Y%m%d') AS DATE)
              WHEN e ~ '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$' THEN CAST(try_strptime(e, '%d/%m/%Y') AS DATE) END AS end_date
  FROM c)
SELECT *, coalesce(start_date <= end_date, false) AS valid FROM d
"""

TIMETABLE_FLATTEN_SQL = """
SELECT """ + ", ".join(
    _TRIM_SQL.format(c=c) + f" AS {c.split('.')[-1]}" if c.split(".")[-1] in (
        "trip_id", "route_id", "service_id", "trip_headsign", "shape_id", "route_short_name", "route_long_name",
        "stop_id", "stop_name") else c
    for c in ["t.trip_id", "t.route_id", "t.service_id", "t.trip_headsign", "t.direction_id", "t.shape_id",
              "r.route_short_name", "r.route_long_name", "r.route_type", "st.stop_id", "s.stop_name", "s.stop_lat",
              "s.stop_lon"]
) + """,
       """ + _TRIM_SQL.format(c=_clock_sql("st.arrival_time")[0]) + """ AS arrival_time,
       """ + _TRIM_SQL.format(c=_clock_sql("st.departure_time")[0]) + """ AS departure_time,
       st.stop_sequence, s.wheelchair_boarding
FROM trips t
LEFT JOIN routes r ON t.route_id = r.route_id
LEFT JOIN stop_times st ON t.trip_id = st.trip_id
LEFT JOIN stops s ON st.stop_id = s.stop_id
"""

STOP_AREA_LINKING_SQL = """
WITH s AS (SELECT DISTINCT stop_id, stop_lat, stop_lon FROM stops),
k AS (SELECT id, lat, lon, coalesce(labels['es'].value, labels['en'].value, name) AS area FROM kb_entities
      WHERE lat IS NOT NULL AND lon IS NOT NULL),
d AS (SELECT s.stop_id, k.id, k.area, """ + HAVERSINE_SQL.format(lat1="s.stop_lat", lon1="s.stop_lon", lat2="k.lat",
                                                                 lon2="k.lon") + """ AS dist
      FROM s, k WHERE s.stop_lat IS NOT NULL AND s.stop_lon IS NOT NULL),
best AS (SELECT * FROM d WHERE dist <= 10000 QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY dist, id) = 1),
linked AS (SELECT DISTINCT s.stop_id, best.area AS area_name, best.id AS area_code,
                  CASE WHEN best.id IS NOT NULL THEN 'http://kb.example.net/entity/' || best.id END AS kb_iri,
                  best.dist AS distance_m
           FROM s LEFT JOIN best ON s.stop_id = best.stop_id)
SELECT * FROM linked WHERE area_code IS NOT NULL OR stop_id IN (SELECT stop_id FROM stop_times)
"""
