"""Road-safety jobs: incidents near stops, nearest counters, risk ranking and addresses.

Distances are haversine on a sphere of radius 6,371,000 m. Every distance join is an
equi-join on grid cells (see :mod:`kgspark.operators.spatial`) followed by the exact
distance filter, so no plan holds a nested loop or a cross product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import cut_lineage, read_table
from ..functions.geo import parse_wkt_point
from ..functions.text import trim_ws
from ..operators.clusters import density_clusters
from ..operators.ordering import top_k
from ..operators.spatial import knn_join, nearest_within, radius_join
from .recipes import severity_band_of

# Risk bands of the stop score, from the highest threshold down.
RISK_BANDS = [(80, "Very High"), (50, "High"), (30, "Medium")]


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def stop_points(stops: DataFrame) -> DataFrame:
    """(stop_id, stop_name, s_lat, s_lon) of stops with both coordinates."""
    return stops.filter(F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull()).select(
        "stop_id", "stop_name", F.col("stop_lat").alias("s_lat"), F.col("stop_lon").alias("s_lon"))


def case_points(accidents: DataFrame) -> DataFrame:
    """(case_id, c_lat, c_lon, severity): one point per incident case, the smallest (lon, lat)
    among its rows whose WKT parses, and the case's largest severity (NULL if none)."""
    pt = parse_wkt_point("wkt")
    rows = accidents.select("case_id", pt["lon"].alias("lon"), pt["lat"].alias("lat"), "severity")
    pos = rows.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull()).groupBy("case_id").agg(
        F.min(F.struct("lon", "lat")).alias("_p"))
    sev = rows.groupBy("case_id").agg(F.max("severity").alias("severity"))
    return pos.join(sev, "case_id").select("case_id", F.col("_p.lat").alias("c_lat"), F.col("_p.lon").alias("c_lon"),
                                           "severity")


def stop_accident_radius_join(spark: SparkSession, root: str, metres: float = 200.0) -> DataFrame:
    """Every (stop, incident case) pair within ``metres``, bound included."""
    stops = stop_points(_t(spark, root, "stops"))
    cases = case_points(_t(spark, root, "accidents"))
    pairs = radius_join(stops, cases, metres, "s_lat", "s_lon", "c_lat", "c_lon")
    return pairs.select("stop_id", "case_id", "distance_m")


def knn_stop_sites(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """For each stop, the ``k`` nearest counter sites at any distance."""
    stops = stop_points(_t(spark, root, "stops")).select("stop_id", "s_lat", "s_lon")
    sites = _t(spark, root, "sensor_sites").filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "location_id", F.col("lat").alias("l_lat"), F.col("lon").alias("l_lon"))
    near = knn_join(stops, sites, k, ["stop_id"], ["location_id"], "s_lat", "s_lon", "l_lat", "l_lon")
    return near.select("stop_id", "rank", "location_id", "distance_m")


def risk_band(score) -> F.Column:
    out = F.when(score >= RISK_BANDS[0][0], RISK_BANDS[0][1])
    for cut, name in RISK_BANDS[1:]:
        out = out.when(score >= cut, name)
    return out.otherwise("Low")


def stop_risk_ranking(spark: SparkSession, root: str, metres: float = 500.0, k: int = 10) -> DataFrame:
    """The ``k`` stops with the highest incident score within ``metres``.

    score = round(5 * incidents + 2 * sum of severities), a severity of 0 or NULL counting as
    1. The distance to the nearest counter site is added for the ranked stops only, since it
    is not part of the score.
    """
    stops = stop_points(_t(spark, root, "stops"))
    cases = case_points(_t(spark, root, "accidents"))
    pairs = radius_join(stops.select("stop_id", "s_lat", "s_lon"), cases, metres, "s_lat", "s_lon", "c_lat", "c_lon")
    weight = F.when(F.coalesce(F.col("severity"), F.lit(0)) == 0, F.lit(1)).otherwise(F.col("severity"))
    per_stop = pairs.groupBy("stop_id").agg(F.count("*").alias("incidents"), F.sum(weight).alias("_sev"))
    scored = stops.join(per_stop, "stop_id", "left").select(
        "stop_id", "stop_name", "s_lat", "s_lon",
        F.coalesce(F.col("incidents"), F.lit(0)).cast("bigint").alias("incidents"),
        F.round(5 * F.coalesce(F.col("incidents"), F.lit(0)) + 2 * F.coalesce(F.col("_sev"), F.lit(0))).cast(
            "bigint").alias("score"))
    ranked = top_k(scored, [F.col("score").desc(), F.col("stop_id").asc()], k)
    sites = _t(spark, root, "sensor_sites").filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "location_id", F.col("lat").alias("l_lat"), F.col("lon").alias("l_lon"))
    nearest = knn_join(ranked.select("stop_id", "s_lat", "s_lon"), sites, 1, ["stop_id"], ["location_id"],
                       "s_lat", "s_lon", "l_lat", "l_lon").select("stop_id", F.col("distance_m").alias("nearest_device_m"))
    return ranked.join(nearest, "stop_id", "left").select(
        "rank", "stop_id", trim_ws("stop_name").alias("stop_name"), "incidents", "score",
        risk_band(F.col("score")).alias("band"), "nearest_device_m")


ADDRESS_FIELDS = ["street", "housenumber", "postcode", "city", "district", "country"]


def reverse_geocode_points(spark: SparkSession, root: str, metres: float = 1000.0) -> DataFrame:
    """An address for each distinct incident point (rounded to 6 decimals) from the nearest
    catalogue entry with an address within ``metres``; each point is looked up once."""
    pt = parse_wkt_point("wkt")
    points = _t(spark, root, "accidents").select(
        F.round(pt["lat"], 6).alias("lat"), F.round(pt["lon"], 6).alias("lon")).filter(
        F.col("lat").isNotNull() & F.col("lon").isNotNull()).distinct()
    kb = _t(spark, root, "kb_entities").filter(
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("address").isNotNull()).select(
        "id", F.col("lat").alias("k_lat"), F.col("lon").alias("k_lon"), "address")
    best = nearest_within(points, kb, metres, ["lat", "lon"], ["id"], "lat", "lon", "k_lat", "k_lon")
    a = F.col("address")
    found = best.select(
        "lat", "lon", a["street"].alias("street"), a["housenumber"].alias("housenumber"),
        a["postcode"].alias("postcode"), F.coalesce(a["city"], a["district"], a["county"]).alias("city"),
        a["district"].alias("district"), a["country"].alias("country"))
    return points.join(found, ["lat", "lon"], "left").select("lat", "lon", *ADDRESS_FIELDS)


def incident_hotspots(spark: SparkSession, root: str, metres: float = 200.0, min_cases: int = 5) -> DataFrame:
    """Places where incident cases crowd, of any shape, with their size, severity and centre.

    A hotspot grows from cases with at least ``min_cases`` cases within ``metres``, themselves
    included. Cases at its edge count as well, in each hotspot that they touch.
    """
    cases = cut_lineage(case_points(_t(spark, root, "accidents")))
    found = density_clusters(cases.select(F.col("case_id").alias("id"), F.col("c_lat").alias("lat"),
                                          F.col("c_lon").alias("lon")), metres, min_cases)
    severe = cases.where(severity_band_of(F.col("severity")) == "high").select(F.col("case_id").alias("id"), F.lit(1).alias("severe"))
    at_core = {c: F.avg(F.when(F.col("core"), F.col(c))).alias(c) for c in ("lat", "lon")}
    return found.join(severe, "id", "left").groupBy(F.col("cluster").alias("hotspot_id")).agg(
        F.count_if("core").alias("core_cases"), F.count(F.lit(1)).alias("cases"),
        F.count("severe").alias("severe_cases"), at_core["lat"], at_core["lon"])


# ---------------------------------------------------------------- reference SQL
# Brute-force SQL statements of what some of the jobs above return, over views named after
# the input tables: every pair is compared, which is the check on the grid joins.

_POINT_RX = "(?i)^POINT\\s*\\(\\s*([+-]?(\\d+\\.?\\d*|\\.\\d+))\\s+([+-]?(\\d+\\.?\\d*|\\.\\d+))\\s*\\)$"
_TRIM = "regexp_replace(wkt, '^\\s+|\\s+$', '', 'g')"

CASES_SQL = f"""
cases_rows AS (
  SELECT case_id, severity,
         CASE WHEN {_TRIM} ~ '{_POINT_RX}' THEN CAST(regexp_extract({_TRIM}, '{_POINT_RX}', 1) AS DOUBLE) END AS lon,
         CASE WHEN {_TRIM} ~ '{_POINT_RX}' THEN CAST(regexp_extract({_TRIM}, '{_POINT_RX}', 3) AS DOUBLE) END AS lat
  FROM accidents),
cases AS (
  SELECT p.case_id, p.c_lon, p.c_lat, s.severity FROM
    (SELECT case_id, min(struct_pack(lon := lon, lat := lat)).lon AS c_lon,
            min(struct_pack(lon := lon, lat := lat)).lat AS c_lat FROM cases_rows
     WHERE lon IS NOT NULL AND lat IS NOT NULL GROUP BY case_id) p
    JOIN (SELECT case_id, max(severity) AS severity FROM cases_rows GROUP BY case_id) s ON p.case_id = s.case_id)
"""


def _hav(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    from .timetable import HAVERSINE_SQL

    return HAVERSINE_SQL.format(lat1=lat1, lon1=lon1, lat2=lat2, lon2=lon2)


STOP_ACCIDENT_RADIUS_JOIN_SQL = "WITH " + CASES_SQL + f""",
pairs AS (SELECT st.stop_id, c.case_id, {_hav('st.stop_lat', 'st.stop_lon', 'c.c_lat', 'c.c_lon')} AS distance_m
          FROM stops st, cases c WHERE st.stop_lat IS NOT NULL AND st.stop_lon IS NOT NULL)
SELECT stop_id, case_id, distance_m FROM pairs WHERE distance_m <= 200
"""

KNN_STOP_SITES_SQL = f"""
WITH d AS (
  SELECT st.stop_id, s.location_id, {_hav('st.stop_lat', 'st.stop_lon', 's.lat', 's.lon')} AS distance_m
  FROM stops st, sensor_sites s
  WHERE st.stop_lat IS NOT NULL AND st.stop_lon IS NOT NULL AND s.lat IS NOT NULL AND s.lon IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY stop_id ORDER BY distance_m, location_id) AS INTEGER) AS rank FROM d)
SELECT stop_id, rank, location_id, distance_m FROM r WHERE rank <= 3
"""

STOP_RISK_RANKING_SQL = "WITH " + CASES_SQL + f""",
st AS (SELECT * FROM stops WHERE stop_lat IS NOT NULL AND stop_lon IS NOT NULL),
pairs AS (SELECT st.stop_id, c.severity FROM st, cases c
          WHERE {_hav('st.stop_lat', 'st.stop_lon', 'c.c_lat', 'c.c_lon')} <= 500),
agg AS (SELECT stop_id, count(*) AS incidents,
               sum(CASE WHEN coalesce(severity, 0) = 0 THEN 1 ELSE severity END) AS sev FROM pairs GROUP BY stop_id),
scored AS (SELECT st.stop_id, regexp_replace(st.stop_name, '^\\s+|\\s+$', '', 'g') AS stop_name, st.stop_lat, st.stop_lon,
                  coalesce(agg.incidents, 0) AS incidents,
                  CAST(round(5 * coalesce(agg.incidents, 0) + 2 * coalesce(agg.sev, 0)) AS BIGINT) AS score
           FROM st LEFT JOIN agg ON st.stop_id = agg.stop_id),
top AS (SELECT *, CAST(row_number() OVER (ORDER BY score DESC, stop_id) AS INTEGER) AS rank FROM scored
        ORDER BY score DESC, stop_id LIMIT 10)
SELECT rank, stop_id, stop_name, incidents, score,
       CASE WHEN score >= 80 THEN 'Very High' WHEN score >= 50 THEN 'High' WHEN score >= 30 THEN 'Medium' ELSE 'Low' END,
       (SELECT min({_hav('top.stop_lat', 'top.stop_lon', 's.lat', 's.lon')}) FROM sensor_sites s
        WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL) AS nearest_device_m
FROM top
"""

REVERSE_GEOCODE_POINTS_SQL = "WITH " + CASES_SQL + f""",
pts AS (SELECT DISTINCT round(lat, 6) AS lat, round(lon, 6) AS lon FROM cases_rows WHERE lat IS NOT NULL AND lon IS NOT NULL),
d AS (SELECT pts.lat, pts.lon, k.id, k.address, {_hav('pts.lat', 'pts.lon', 'k.lat', 'k.lon')} AS dist
      FROM pts, kb_entities k WHERE k.lat IS NOT NULL AND k.lon IS NOT NULL AND k.address IS NOT NULL),
best AS (SELECT * FROM d WHERE dist <= 1000 QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY dist, id) = 1)
SELECT pts.lat, pts.lon, best.address.street, best.address.housenumber, best.address.postcode,
       coalesce(best.address.city, best.address.district, best.address.county), best.address.district,
       best.address.country
FROM pts LEFT JOIN best ON pts.lat = best.lat AND pts.lon = best.lon
"""

INCIDENT_HOTSPOTS_SQL = "WITH RECURSIVE " + CASES_SQL + f""",
near AS (SELECT a.case_id AS a, b.case_id AS b FROM cases a, cases b
         WHERE {_hav('a.c_lat', 'a.c_lon', 'b.c_lat', 'b.c_lon')} <= 200),
core AS (SELECT a AS id FROM near GROUP BY a HAVING count(*) >= 5),
links AS (SELECT a, b FROM near WHERE a IN (FROM core) AND b IN (FROM core)),
reach AS (SELECT a, b FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a),
spots AS (SELECT a AS id, min(b) AS hotspot_id FROM reach GROUP BY a),
members AS (SELECT DISTINCT hotspot_id, b AS case_id FROM spots JOIN near ON id = a)
SELECT members.hotspot_id, count(s.id) AS core_cases, count(*) AS cases, count(*) FILTER (severity >= 6) AS severe_cases,
       avg(c_lat) FILTER (s.id IS NOT NULL) AS lat, avg(c_lon) FILTER (s.id IS NOT NULL) AS lon
FROM members JOIN cases USING (case_id) LEFT JOIN spots s ON s.id = case_id
GROUP BY members.hotspot_id
"""
