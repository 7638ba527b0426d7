"""Cleaning jobs over the raw city tables: recipe steps and per-cell repairs.

Each public function takes ``(spark, root)``, reads the tables below ``root`` and returns a
DataFrame. They are map-only jobs (projections and filters), except where noted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import job_dir, read_table
from ..functions.dates import datetime_parts as dt_parts
from ..functions.dates import make_local_timestamp, parse_date
from ..functions.geo import parse_wkt_point
from ..functions.iri import iri_encode as encode_iri
from ..functions.text import collapse_ws, fixed_width, hash_key, is_blank, replace_words, strip_accents, trim_ws
from ..operators import recipe
from ..sources.tables import read_csv, write_csv

LOCAL_TZ = "Europe/Madrid"

# Street-type abbreviations of Spanish addresses and their full words.
STREET_ABBREVIATIONS = {"C/": "Calle", "Avda.": "Avenida", "Pza.": "Plaza", "Pº": "Paseo", "Gta.": "Glorieta"}


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def facet_filter_rows(spark: SparkSession, root: str) -> DataFrame:
    """Remove incident rows with blank weather, then star rows whose trimmed weather is rain,
    fog or snow and whose location mentions a plaza (any case)."""
    acc = _t(spark, root, "accidents")
    kept = recipe.remove_rows(acc, is_blank("weather"))
    star = recipe.facet_condition(
        list_facets={"_w": ["rain", "fog", "snow"]}, text_facets={"location": "plaza"})
    return recipe.flag_rows(kept.withColumn("_w", trim_ws("weather")), star, "starred").drop("_w")


def reshape_columns(spark: SparkSession, root: str) -> DataFrame:
    """Stops with zone_id dropped, coordinates renamed and columns reordered."""
    return recipe.reshape_columns(
        _t(spark, root, "stops"),
        drop=["zone_id"],
        rename={"stop_lat": "latitude", "stop_lon": "longitude"},
        order=["stop_id", "stop_name", "latitude", "longitude", "stop_code", "wheelchair_boarding"],
    )


def transform_column(spark: SparkSession, root: str) -> DataFrame:
    """Title-case district names on rows with a district code, and add the case year (the
    first four characters of case_id when they are digits) after case_id."""
    acc = _t(spark, root, "accidents")
    tidy = F.initcap(collapse_ws(trim_ws("district")))
    out = recipe.transform_column(acc, "district", tidy, where=F.col("district_code").isNotNull())
    head = F.substring("case_id", 1, 4)
    year = F.when(head.rlike(r"^[0-9]{4}$"), head.try_cast("int"))
    return recipe.add_column(out, "case_year", year, after="case_id")


def fixed_width_split(spark: SparkSession, root: str) -> DataFrame:
    """Split case_id into fixed-width parts of 4, 1, 2 and 7 characters."""
    acc = _t(spark, root, "accidents")
    parts = fixed_width("case_id", [4, 1, 2, 7])
    names = ["case_year", "case_series", "case_block", "case_number"]
    return acc.select("case_id", *[p.alias(n) for p, n in zip(parts, names)])


def trim_all_strings(spark: SparkSession, root: str, table: str = "stops") -> DataFrame:
    """Every string column of ``table`` stripped of leading and trailing white space."""
    return recipe.trim_strings(_t(spark, root, table))


def normalize_missing(spark: SparkSession, root: str) -> DataFrame:
    """Weather sensor status with sentinels and blanks turned into ``unknown``."""
    w = _t(spark, root, "weather_readings").select("device_id", "time", "received_at", "sensor_status")
    return recipe.normalize_missing(w, "sensor_status", ["<Null>"], default="unknown")


WEATHER_MEASURES = [
    "air_temperature", "relative_humidity", "atmospheric_pressure", "pm25", "pm10", "noise", "wind_speed",
    "wind_direction",
]


def drop_empty_rows(spark: SparkSession, root: str) -> DataFrame:
    """Weather readings without a position, or with no measure at all, removed."""
    w = _t(spark, root, "weather_readings")
    no_pos = recipe.drop_empty_rows(w, ["lat_long"], how="any", sentinels=["<Null>"])
    return recipe.drop_empty_rows(no_pos, WEATHER_MEASURES, how="all")


def parse_point(spark: SparkSession, root: str) -> DataFrame:
    """Incident WKT points read into numeric longitude and latitude."""
    acc = _t(spark, root, "accidents")
    pt = parse_wkt_point("wkt")
    return acc.select("case_id", "wkt", pt["lon"].alias("lon"), pt["lat"].alias("lat"))


def severity_band_of(c) -> F.Column:
    """``high`` for severity 6 and up, ``medium`` for 4 and 5, otherwise ``low``."""
    return F.when(c >= 6, "high").when(c >= 4, "medium").otherwise("low")


def severity_band(spark: SparkSession, root: str) -> DataFrame:
    """Each incident row's severity labelled high, medium or low."""
    acc = _t(spark, root, "accidents")
    return acc.select("case_id", "severity", severity_band_of(F.col("severity")).alias("band"))


def to_flag_of(c, truthy=("true", "1")) -> F.Column:
    """Boolean of flag text: true when the trimmed, lower-cased text is a truthy token."""
    return F.when(c.isNotNull(), F.lower(trim_ws(c)).isin(list(truthy)))


def to_flag(spark: SparkSession, root: str) -> DataFrame:
    """Incident pedestrian and alcohol flags as booleans."""
    acc = _t(spark, root, "accidents")
    return acc.select("case_id", to_flag_of(F.col("pedestrian")).alias("pedestrian"),
                      to_flag_of(F.col("alcohol")).alias("alcohol"))


def datetime_parts(spark: SparkSession, root: str) -> DataFrame:
    """Incident start times split into written date, clock time and hour, plus the instant."""
    acc = _t(spark, root, "accidents")
    p = dt_parts("start_time", LOCAL_TZ)
    return acc.select("case_id", p["date"].alias("date"), p["clock_time"].alias("clock_time"),
                      p["hour"].alias("hour"), p["instant"].alias("instant"))


def parse_count_dates(spark: SparkSession, root: str) -> DataFrame:
    """Counter dates read from ISO or day-first text, and the local timestamp of date and hour."""
    c = _t(spark, root, "sensor_counts")
    d = parse_date("date", ("iso", "dmy"))
    return c.select("id", d.alias("date_iso"), make_local_timestamp(d, F.col("hour")).alias("local_ts"))


def clean_stop_name(c) -> F.Column:
    """Trimmed, white space collapsed, street abbreviations expanded, each word title-cased."""
    out = collapse_ws(trim_ws(c))
    out = replace_words(out, STREET_ABBREVIATIONS)
    return F.initcap(out)


def normalize_stop_names(spark: SparkSession, root: str) -> DataFrame:
    """Clean stop names and an accent-free lower-case matching key."""
    stops = _t(spark, root, "stops")
    clean = clean_stop_name(F.col("stop_name"))
    return stops.select("stop_id", clean.alias("name_clean"), strip_accents(F.lower(clean)).alias("name_key"))


def hash_keys(spark: SparkSession, root: str) -> DataFrame:
    """Stable MD5 identifier of each stop name."""
    stops = _t(spark, root, "stops")
    return stops.select("stop_id", hash_key("stop_name").alias("name_hash"))


def iri_encode(spark: SparkSession, root: str) -> DataFrame:
    """Stop names percent-encoded for use inside IRIs."""
    stops = _t(spark, root, "stops")
    return stops.select("stop_id", encode_iri(trim_ws("stop_name")).alias("encoded"))


def csv_round_trip(spark: SparkSession, root: str, table: str = "stops", sep: str = ";",
                   encoding: str = "UTF-8", bom: bool = True) -> DataFrame:
    """Write ``table`` as header CSV in the given dialect and read it back as text columns."""
    out = job_dir(spark, "csv_round_trip")
    write_csv(_t(spark, root, table), f"{out}/csv", sep=sep, encoding=encoding, bom=bom)
    return read_csv(spark, f"{out}/csv", sep=sep, encoding=encoding)


# Table roles of the sensor notebook: required and optional columns, compared as lower-case
# alphanumerics, and the canonical name of each.
SENSOR_ROLES = {
    "counts": {
        "required": ["location_id", "date", "hour", "total"],
        "optional": ["id", "sensor_name", "direction_1", "direction_2"],
    },
    "sites": {
        "required": ["location_id", "sensor_name", "lat", "lon"],
        "optional": ["note", "direction_1", "direction_2", "status"],
    },
    "weather": {
        "required": ["device_id", "time", "air_temperature"],
        "optional": ["received_at", "lat_long", "relative_humidity", "atmospheric_pressure", "pm25", "pm10",
                     "noise", "wind_speed", "wind_direction", "sensor_status"],
    },
    "holidays": {"required": ["date", "name"], "optional": ["regional", "national"]},
}


def _simple(name: str) -> str:
    return "".join(ch for ch in name.lower() if ch.isalnum())


def table_role(columns: list[str], roles: dict = SENSOR_ROLES) -> tuple[str | None, dict[str, str]]:
    """The role whose columns a table matches best (+3 per required column present, +1 per
    optional one; every required column must be present), with the mapping from the
    table's column names to the canonical names. Works on the schema only."""
    simple = {_simple(c): c for c in columns}
    best, best_score, best_map = None, 0, {}
    for role, spec in roles.items():
        req = [c for c in spec["required"] if _simple(c) in simple]
        if len(req) < len(spec["required"]):
            continue
        opt = [c for c in spec["optional"] if _simple(c) in simple]
        score = 3 * len(req) + len(opt)
        if score > best_score:
            best, best_score = role, score
            best_map = {simple[_simple(c)]: c for c in req + opt}
    return best, best_map


def conform(tables: dict[str, DataFrame], roles: dict = SENSOR_ROLES) -> dict[str, DataFrame]:
    """Stack the tables of each role under canonical column names, with a ``source_table``
    column; columns a table lacks are NULL and columns outside the role are dropped."""
    by_role: dict[str, list[DataFrame]] = {}
    for name, df in tables.items():
        role, mapping = table_role(df.columns, roles)
        if role is None:
            continue
        part = df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()], F.lit(name).alias("source_table"))
        by_role.setdefault(role, []).append(part)
    return {
        role: reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
        for role, parts in by_role.items()
    }


def conform_tables(spark: SparkSession, root: str) -> DataFrame:
    """Assign the sensor tables roles by their column names and report, per role, the source
    tables stacked under it and the number of rows. The stacked tables are written below
    the job folder, one folder per role."""
    out = job_dir(spark, "conform_tables")
    names = ["sensor_sites", "sensor_counts", "weather_readings", "holidays"]
    stacked = conform({n: _t(spark, root, n) for n in names})
    reports = []
    for role, df in stacked.items():
        df.write.mode("overwrite").parquet(f"{out}/{role}")
        back = spark.read.parquet(f"{out}/{role}")
        reports.append(back.groupBy("source_table").agg(F.count("*").alias("n_rows")).select(
            F.lit(role).alias("role"), "source_table", "n_rows", F.lit(len(df.columns) - 1).alias("n_columns")))
    return reduce(DataFrame.unionByName, reports)


# ---------------------------------------------------------------- reference SQL
# Plain SQL statements of what some of the jobs above return, over views named after the
# input tables. Tests run them in DuckDB and compare with the Spark results.

SEVERITY_BAND_SQL = """
SELECT case_id, severity, CASE WHEN severity >= 6 THEN 'high' WHEN severity >= 4 THEN 'medium' ELSE 'low' END AS band
FROM accidents
"""

TO_FLAG_SQL = """
SELECT case_id,
       CASE WHEN pedestrian IS NULL THEN NULL ELSE lower(regexp_replace(pedestrian, '^\\s+|\\s+$', '', 'g')) IN ('true', '1') END,
       CASE WHEN alcohol IS NULL THEN NULL ELSE lower(regexp_replace(alcohol, '^\\s+|\\s+$', '', 'g')) IN ('true', '1') END
FROM accidents
"""

FIXED_WIDTH_SPLIT_SQL = """
SELECT case_id, substr(case_id, 1, 4), substr(case_id, 5, 1), substr(case_id, 6, 2), substr(case_id, 8, 7) FROM accidents
"""

RESHAPE_COLUMNS_SQL = """
SELECT stop_id, stop_name, stop_lat AS latitude, stop_lon AS longitude, stop_code, wheelchair_boarding FROM stops
"""

PARSE_POINT_SQL = """
SELECT case_id, wkt,
  CASE WHEN regexp_replace(wkt, '^\\s+|\\s+$', '', 'g') ~ '(?i)^POINT\\s*\\(\\s*([+-]?(\\d+\\.?\\d*|\\.\\d+))\\s+([+-]?(\\d+\\.?\\d*|\\.\\d+))\\s*\\)$'
       THEN CAST(regexp_extract(regexp_replace(wkt, '^\\s+|\\s+$', '', 'g'), '(?i)^POINT\\s*\\(\\s*([+-]?(\\d+\\.?\\d*|\\.\\d+))\\s+([+-]?(\\d+\\.?\\d*|\\.\\d+))\\s*\\)$', 1) AS DOUBLE) END AS lon,
  CASE WHEN regexp_replace(wkt, '^\\s+|\\s+$', '', 'g') ~ '(?i)^POINT\\s*\\(\\s*([+-]?(\\d+\\.?\\d*|\\.\\d+))\\s+([+-]?(\\d+\\.?\\d*|\\.\\d+))\\s*\\)$'
       THEN CAST(regexp_extract(regexp_replace(wkt, '^\\s+|\\s+$', '', 'g'), '(?i)^POINT\\s*\\(\\s*([+-]?(\\d+\\.?\\d*|\\.\\d+))\\s+([+-]?(\\d+\\.?\\d*|\\.\\d+))\\s*\\)$', 3) AS DOUBLE) END AS lat
FROM accidents
"""

FACET_FILTER_ROWS_SQL = """
SELECT *, coalesce(regexp_replace(weather, '^\\s+|\\s+$', '', 'g') IN ('rain', 'fog', 'snow')
                   AND contains(lower(location), 'plaza'), false) AS starred
FROM accidents WHERE NOT (weather IS NULL OR regexp_replace(weather, '^\\s+|\\s+$', '', 'g') = '')
"""

NORMALIZE_MISSING_SQL = """
SELECT device_id, time, received_at,
       CASE WHEN sensor_status IS NULL OR sensor_status = '<Null>' OR regexp_replace(sensor_status, '^\\s+|\\s+$', '', 'g') = ''
            THEN 'unknown' ELSE sensor_status END AS sensor_status
FROM weather_readings
"""

DROP_EMPTY_ROWS_SQL = """
SELECT * FROM weather_readings
WHERE NOT (lat_long IS NULL OR regexp_replace(lat_long, '^\\s+|\\s+$', '', 'g') = '' OR lat_long = '<Null>')
  AND NOT (""" + " AND ".join(f"{m} IS NULL" for m in WEATHER_MEASURES) + """)
"""

HASH_KEYS_SQL = """
SELECT stop_id, md5(translate(lower(regexp_replace(stop_name, '^\\s+|\\s+$', '', 'g')),
                              'áàäâéèëêíìïîóòöôúùüû', 'aaaaeeeeiiiioooouuuu')) AS name_hash
FROM stops
"""

PARSE_COUNT_DATES_SQL = """
WITH d AS (SELECT id, hour, CASE
  WHEN regexp_replace(date, '^\\s+|\\s+$', '', 'g') ~ '^[0-9]{4}-[0-9]{2}-[0-9]{2}$'
    THEN CAST(try_strptime(regexp_replace(date, '^\\s+|\\s+$', '', 'g'), '%Y-%m-%d') AS DATE)
  WHEN regexp_replace(date, '^\\s+|\\s+$', '', 'g') ~ '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$'
    THEN CAST(try_strptime(regexp_replace(date, '^\\s+|\\s+$', '', 'g'), '%d/%m/%Y') AS DATE) END AS date_iso
  FROM sensor_counts)
SELECT id, date_iso, CASE WHEN hour BETWEEN 0 AND 23 THEN CAST(date_iso AS TIMESTAMP) + to_hours(hour) END AS local_ts FROM d
"""
