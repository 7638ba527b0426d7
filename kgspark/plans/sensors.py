"""Jobs over pedestrian counters and weather stations: cleaning, quality checks, linking
devices to counter sites, matching counts and readings in time, and daily statistics.

Counter sites and weather devices are few and fixed; counts and readings grow. Busy sites
and a few devices dominate their tables, so groupings on site or device rely on map-side
partial aggregation, and order-dependent steps use range partitions rather than windows
partitioned by the site alone.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import job_dir, read_table
from ..functions.dates import local_wall_clock, make_local_timestamp, parse_date
from ..functions.geo import parse_lat_long
from ..functions.text import is_blank, trim_ws
from ..operators import ordering, quality, recipe
from ..operators.aggregates import disambiguate
from ..operators.spatial import radius_join
from ..operators.stats import asof_join, exact_median, pearson
from .recipes import LOCAL_TZ, WEATHER_MEASURES

log = logging.getLogger(__name__)

# Physical ranges of the weather measures, inclusive.
WEATHER_RANGES = {
    "air_temperature": (-10.0, 50.0),
    "relative_humidity": (0.0, 100.0),
    "pm25": (0.0, 500.0),
    "pm10": (0.0, 600.0),
    "wind_speed": (0.0, 40.0),
    "atmospheric_pressure": (900.0, 1100.0),
    "noise": (0.0, 130.0),
}

# Flag texts that mark a calendar row as a public holiday.
HOLIDAY_TRUE = ["1", "TRUE", "Y", "YES"]


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# ---------------------------------------------------------------- cleaning


def count_dates(c: Column | str) -> Column:
    """A counter date from ``yyyy-MM-dd`` or ``d/M/yyyy`` text."""
    return parse_date(c, ("iso", "dmy"))


def fill_down(spark: SparkSession, root: str) -> DataFrame:
    """Blank sensor names take the last name above them at the same site (order: site, id)."""
    c = _t(spark, root, "sensor_counts").select("id", "location_id", "sensor_name")
    return ordering.fill_down(c, "sensor_name", "location_id", ["location_id", "id"], is_blank("sensor_name"))


def blank_down(spark: SparkSession, root: str) -> DataFrame:
    """A sensor name equal to the one directly above at the same site becomes NULL."""
    c = _t(spark, root, "sensor_counts").select("id", "location_id", "sensor_name")
    return ordering.blank_down(c, "sensor_name", "location_id", ["location_id", "id"])


def sensor_sites_clean_of(sites: DataFrame) -> DataFrame:
    """Sites with sentinels blanked, repeated names numbered and direction-less rows dropped."""
    kept = sites.filter(~(is_blank("direction_1") & is_blank("direction_2")))
    kept = kept.withColumn("note", F.when(F.col("note").isNull() | (F.col("note") == "<Null>"), F.lit("")).otherwise(
        F.col("note")))
    kept = kept.withColumn("status", F.when(F.col("status") == "<Null>", F.lit(None)).otherwise(F.col("status")))
    kept = kept.withColumn("sensor_name", trim_ws("sensor_name"))
    # The site list is fixed and small, so numbering the sites of one name is bounded by it.
    return disambiguate(kept, "sensor_name", "location_id").select(
        "location_id", "sensor_name", "note", "direction_1", "direction_2", "status", "lat", "lon")


def sensor_sites_clean(spark: SparkSession, root: str) -> DataFrame:
    """Clean the counter site list."""
    return sensor_sites_clean_of(_t(spark, root, "sensor_sites"))


def count_dedupe_latest(spark: SparkSession, root: str) -> DataFrame:
    """One count record per (site, date, hour) as stored: the one with the largest id."""
    c = _t(spark, root, "sensor_counts")
    return ordering.dedupe(c, ["location_id", "date", "hour"], F.col("id"), keep="last")


def weather_month_bounds(year: int, month: int, tz: str = LOCAL_TZ) -> tuple[dt.datetime, dt.datetime]:
    """UTC instants of the first local moment of the month and of the next month."""
    z = ZoneInfo(tz)
    start = dt.datetime(year, month, 1, tzinfo=z)
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1, tzinfo=z)
    return start.astimezone(dt.timezone.utc), end.astimezone(dt.timezone.utc)


def weather_month_filter(spark: SparkSession, root: str, year: int = 2024, month: int = 3) -> DataFrame:
    """Weather readings of one local calendar month.

    The month's local bounds are turned into UTC instants once, so the filter is a plain
    range on the stored column and reaches the Parquet scan.
    """
    return recipe.filter_period(_t(spark, root, "weather_readings"), "time", year, month, LOCAL_TZ)


def hourly_site_profile(spark: SparkSession, root: str) -> DataFrame:
    """Records, sum and mean of the pedestrian total per site and hour of day."""
    c = _t(spark, root, "sensor_counts").filter(F.col("total").isNotNull() & F.col("hour").between(0, 23))
    return c.groupBy("location_id", "hour").agg(
        F.count("*").alias("n_records"), F.sum("total").cast("bigint").alias("sum_total"),
        F.avg("total").alias("mean_total"))


# ---------------------------------------------------------------- quality checks


def column_profile(spark: SparkSession, root: str, table: str = "sensor_counts") -> DataFrame:
    """Type, nulls, distinct values and samples of every column of ``table``."""
    return quality.column_profile(_t(spark, root, table))


def semantic_types(spark: SparkSession, root: str, table: str = "sensor_counts") -> DataFrame:
    """A guess of each column's meaning (numeric, date, coordinate, categorical) with a range
    or examples."""
    return quality.semantic_types(_t(spark, root, table))


def missing_by_device(spark: SparkSession, root: str) -> DataFrame:
    """Rows and missing values of each measure per weather device."""
    return quality.missing_by_group(_t(spark, root, "weather_readings"), "device_id", WEATHER_MEASURES)


def equivalent_columns(spark: SparkSession, root: str, table: str = "stop_times") -> DataFrame:
    """Column pairs of ``table`` equal in every row, exactly or loosely."""
    return quality.equivalent_columns(_t(spark, root, table))


def count_key_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Count records sharing site, date and hour with another record."""
    c = _t(spark, root, "sensor_counts").select("id", "location_id", "date", "hour")
    return quality.duplicate_rows(c, ["location_id", "date", "hour"], "group_size")


def weather_full_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Weather readings repeated with all values equal, with their number of copies."""
    w = _t(spark, root, "weather_readings")
    return w.groupBy(*w.columns).agg(F.count("*").alias("copies")).filter(F.col("copies") > 1).select(
        "device_id", "time", "received_at", "copies")


def count_clones(spark: SparkSession, root: str) -> DataFrame:
    """Groups of count records identical apart from their id."""
    return quality.entity_clones(_t(spark, root, "sensor_counts"), ["id"])


def count_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Share of zero totals and number of totals more than four deviations from the mean;
    the outlier rows and their z scores are written below the job folder."""
    out = job_dir(spark, "count_outliers")
    summary, rows = quality.outliers(_t(spark, root, "sensor_counts"), "total", 4.0)
    rows.write.mode("overwrite").parquet(f"{out}/outliers")
    return summary


def weather_range_check(spark: SparkSession, root: str) -> DataFrame:
    """Percentage of weather readings outside the physical range of each measure."""
    return quality.range_check(_t(spark, root, "weather_readings"), WEATHER_RANGES)


def count_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Records whose directions do not add up to the total, and records with an impossible
    hour; the failing rows are written with the failed test."""
    out = job_dir(spark, "count_consistency")
    summary, failing = quality.consistency_check(
        _t(spark, root, "sensor_counts"), ["direction_1", "direction_2"], "total", hour="hour")
    failing.write.mode("overwrite").parquet(f"{out}/failing")
    return summary


# ---------------------------------------------------------------- linking and matching

LINK_BANDS = [(150.0, "high"), (300.0, "medium"), (500.0, "low")]


def device_positions(readings: DataFrame) -> DataFrame:
    """(device_id, lat, lon): the median latitude and longitude of each device's readings."""
    pos = parse_lat_long("lat_long")
    # Both axes come from one reading of the text, and both are NULL when it is no position.
    axes = F.array(*[F.struct(F.lit(a).alias("axis"), pos[a].alias("value")) for a in ("lat", "lon")])
    values = readings.where("device_id IS NOT NULL").select("device_id", F.inline(axes))
    medians = exact_median(values, ["device_id", "axis"], "value")
    return medians.groupBy("device_id").agg(
        *[F.max(F.when(F.col("axis") == a, F.col("median"))).alias(a) for a in ("lat", "lon")])


def device_site_links_of(readings: DataFrame, sites: DataFrame, metres: float = 1000.0) -> DataFrame:
    """Every (site, device) pair within ``metres`` of the device's median position, graded."""
    devices = device_positions(readings).withColumnsRenamed({"lat": "d_lat", "lon": "d_lon"})
    s = sites.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "location_id", "sensor_name", F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"))
    pairs = radius_join(s, devices, metres, "s_lat", "s_lon", "d_lat", "d_lon")
    grade = reduce(lambda acc, b: acc.when(F.col("distance_m") <= b[0], b[1]), LINK_BANDS[1:],
                   F.when(F.col("distance_m") <= LINK_BANDS[0][0], LINK_BANDS[0][1])).otherwise("very_low")
    return pairs.select("location_id", "sensor_name", "device_id", "distance_m", grade.alias("link_confidence"))


def device_site_links(spark: SparkSession, root: str) -> DataFrame:
    """Weather devices paired with counter sites within 1 km, graded by distance."""
    return device_site_links_of(_t(spark, root, "weather_readings"), _t(spark, root, "sensor_sites"))


def counts_weather_asof_of(counts: DataFrame, readings: DataFrame, links: DataFrame, max_link_m: float = 500.0,
                           tolerance_s: int = 1800) -> DataFrame:
    """Hourly counts at strongly linked sites with the temperature reading nearest in time.

    Sites and devices are pooled, so the match depends only on the count's local hour: readings
    are reduced to one per full hour (a table that grows with the time span, not with the number
    of records), which the counts are joined to.
    """
    strong = links.filter(F.col("distance_m") <= max_link_m)
    sites = strong.select("location_id").distinct()
    devices = strong.select("device_id").distinct()
    # The date comes out of a one-row generator, so that later filters do not parse it again.
    left = (
        counts.join(sites, "location_id", "left_semi")
        .filter(F.col("total").isNotNull() & F.col("hour").between(0, 23))
        .withColumn("_day", F.explode(F.array(count_dates("date"))))
        .withColumn("t_local", make_local_timestamp("_day", "hour"))
    )
    right = readings.join(devices, "device_id", "left_semi").filter(F.col("air_temperature").isNotNull()).select(
        local_wall_clock("time", LOCAL_TZ).alias("t_local"), "device_id", F.col("air_temperature").alias("temperature"))
    matched = asof_join(left, right, "t_local", tolerance_s, right_tiebreak=["device_id", "temperature"], every_s=3600)
    return matched.select(
        "id", "location_id", "t_local", F.col("total").alias("count"), F.col("_right.temperature").alias("temperature"),
        F.col("_right.device_id").alias("device_id"), F.col("_rtime").alias("weather_time"))


def counts_weather_asof(spark: SparkSession, root: str) -> DataFrame:
    """Each hourly count at a well-linked site with the temperature nearest in time (30 min)."""
    readings = _t(spark, root, "weather_readings")
    links = device_site_links_of(readings, _t(spark, root, "sensor_sites"))
    return counts_weather_asof_of(_t(spark, root, "sensor_counts"), readings, links)


def daily_correlation_of(pairs: DataFrame) -> DataFrame:
    """Daily means of count and temperature, and their Pearson correlation across days."""
    daily = pairs.groupBy(F.to_date("t_local").alias("day")).agg(
        F.avg("count").alias("ped_mean"), F.avg("temperature").alias("temp_mean"), F.count("*").alias("n_obs"))
    # Every column is read here as well, so that both uses of the daily figures share one computation.
    corr = daily.agg(F.when(F.sum("n_obs") > 0, pearson("ped_mean", "temp_mean")).alias("correlation"))
    one = F.lit(1)
    return daily.withColumn("_one", one).join(corr.withColumn("_one", one), "_one").drop("_one")


def daily_count_temperature_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean pedestrian count and temperature from time-matched pairs, and their correlation."""
    return daily_correlation_of(counts_weather_asof(spark, root))


def holiday_dates(holidays: DataFrame) -> DataFrame:
    """Distinct dates (column ``day``) flagged as regional or national holidays."""
    def flag(c: Column) -> Column:
        return F.upper(trim_ws(c)).isin(HOLIDAY_TRUE)

    h = holidays.filter(F.coalesce(flag(F.col("regional")) | flag(F.col("national")), F.lit(False)))
    return h.select(parse_date("date", ("mdy",)).alias("day")).filter(F.col("day").isNotNull()).distinct()


def holiday_comparison_of(counts: DataFrame, holidays: DataFrame) -> DataFrame:
    """Mean, median, sample deviation and count of totals on holidays and on other days."""
    days = holiday_dates(holidays).withColumn("_hol", F.lit(True))
    c = counts.filter(F.col("total").isNotNull()).withColumn("day", count_dates("date"))
    tagged = c.join(days, "day", "left").select(
        F.when(F.col("_hol"), F.lit("Holiday")).otherwise(F.lit("Weekday")).alias("day_kind"), "total")
    stats = tagged.groupBy("day_kind").agg(
        F.avg("total").alias("mean"), F.stddev_samp("total").alias("std"), F.count("*").alias("n"))
    med = exact_median(tagged, ["day_kind"], "total", "median")
    return stats.join(med, "day_kind").select("day_kind", "mean", "median", "std", "n")


def holiday_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Pedestrian totals on public holidays against other days."""
    return holiday_comparison_of(_t(spark, root, "sensor_counts"), _t(spark, root, "holidays"))


def sensor_eda(spark: SparkSession, root: str) -> DataFrame:
    """The sensor notebook as one batch job.

    Loads counters, sites, weather and holidays; cleans the sites and removes empty weather
    rows; profiles the count table; checks duplicates, ranges and consistency; links devices
    to sites; matches counts and readings in time; and correlates daily means. Every report
    is written below one job folder; the daily correlation table is returned.
    """
    from .recipes import drop_empty_rows

    out = job_dir(spark, "sensor_eda")
    counts = _t(spark, root, "sensor_counts")
    sites = sensor_sites_clean_of(_t(spark, root, "sensor_sites"))
    weather = drop_empty_rows(spark, root)
    reports = {
        "count_profile": quality.column_profile(counts),
        "weather_profile": quality.column_profile(weather),
        "missing_by_device": quality.missing_by_group(weather, "device_id", WEATHER_MEASURES),
        "weather_ranges": quality.range_check(weather, WEATHER_RANGES),
        "count_key_duplicates": quality.duplicate_rows(
            counts.select("id", "location_id", "date", "hour"), ["location_id", "date", "hour"]),
        "holiday_comparison": holiday_comparison_of(counts, _t(spark, root, "holidays")),
    }
    for name, df in reports.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    links = device_site_links_of(weather, sites)
    links.write.mode("overwrite").parquet(f"{out}/device_site_links")
    links = spark.read.parquet(f"{out}/device_site_links")
    pairs = counts_weather_asof_of(counts, weather, links)
    pairs.write.mode("overwrite").parquet(f"{out}/counts_weather")
    daily = daily_correlation_of(spark.read.parquet(f"{out}/counts_weather"))
    daily.write.mode("overwrite").parquet(f"{out}/daily_correlation")
    return spark.read.parquet(f"{out}/daily_correlation")


# ---------------------------------------------------------------- reference SQL
# Plain SQL statements of what some of the jobs above return, over views named after the
# input tables. Tests run them in DuckDB and compare with the Spark results.

COUNT_DATE_SQL = """CASE
  WHEN regexp_replace({c}, '^\\s+|\\s+$', '', 'g') ~ '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$'
    THEN CAST(try_strptime(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '%Y-%m-%d') AS DATE)
  WHEN regexp_replace({c}, '^\\s+|\\s+$', '', 'g') ~ '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$'
    THEN CAST(try_strptime(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '%d/%m/%Y') AS DATE) END"""

HOURLY_SITE_PROFILE_SQL = """
SELECT location_id, hour, count(*) AS n_records, CAST(sum(total) AS BIGINT) AS sum_total, avg(total) AS mean_total
FROM sensor_counts WHERE total IS NOT NULL AND hour BETWEEN 0 AND 23
GROUP BY location_id, hour
"""

COUNT_DEDUPE_LATEST_SQL = """
SELECT id, location_id, sensor_name, date, hour, direction_1, direction_2, total FROM sensor_counts
QUALIFY row_number() OVER (PARTITION BY location_id, date, hour ORDER BY id DESC) = 1
"""

COUNT_KEY_DUPLICATES_SQL = """
SELECT id, location_id, date, hour, count(*) OVER (PARTITION BY location_id, date, hour) AS group_size
FROM sensor_counts QUALIFY group_size > 1
"""

WEATHER_FULL_DUPLICATES_SQL = """
SELECT device_id, time, received_at, count(*) AS copies FROM weather_readings
GROUP BY ALL HAVING count(*) > 1
""".replace("GROUP BY ALL", "GROUP BY device_id, time, received_at, lat_long, air_temperature, relative_humidity, "
            "atmospheric_pressure, pm25, pm10, noise, wind_speed, wind_direction, sensor_status")

COUNT_CLONES_SQL = """
SELECT min(id) AS min_id, list_sort(list(DISTINCT id)) AS ids, count(DISTINCT id) AS n_ids
FROM sensor_counts
GROUP BY location_id, sensor_name, date, hour, direction_1, direction_2, total
HAVING count(DISTINCT id) >= 2
"""

MISSING_BY_DEVICE_SQL = "SELECT device_id, count(*) AS n_rows, " + ", ".join(
    f"count(*) FILTER (WHERE {m} IS NULL) AS null_{m}" for m in WEATHER_MEASURES
) + " FROM weather_readings GROUP BY device_id"

WEATHER_RANGE_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS variable, {lo} AS lo, {hi} AS hi, "
    f"round(100.0 * count(*) FILTER (WHERE {m} < {lo} OR {m} > {hi}) / count(*), 2) AS pct_outside, "
    f"count({m}) AS n FROM weather_readings"
    for m, (lo, hi) in WEATHER_RANGES.items()
)

COUNT_CONSISTENCY_SQL = """
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE total IS NULL OR coalesce(direction_1, 0) + coalesce(direction_2, 0) <> total) AS sum_mismatches,
       count(*) FILTER (WHERE hour IS NULL OR hour NOT BETWEEN 0 AND 23) AS invalid_hours
FROM sensor_counts
"""

COUNT_OUTLIERS_SQL = """
WITH s AS (SELECT count(*) AS n_rows, count(*) FILTER (WHERE total = 0) AS zeros, avg(total) AS mean,
                  stddev_samp(total) AS std FROM sensor_counts)
SELECT n_rows, 100.0 * zeros / n_rows AS zero_pct, mean, std,
       (SELECT count(*) FROM sensor_counts
        WHERE abs((total - s.mean) / CASE WHEN s.std IS NULL OR s.std = 0 THEN 1 ELSE s.std END) > 4) AS n_outliers
FROM s
"""

WEATHER_MONTH_FILTER_SQL = """
SELECT * FROM weather_readings
WHERE year(timezone('Europe/Madrid', time)) = 2024 AND month(timezone('Europe/Madrid', time)) = 3
"""

HOLIDAY_COMPARISON_SQL = """
WITH h AS (
  SELECT DISTINCT CAST(try_strptime(regexp_replace(date, '^\\s+|\\s+$', '', 'g'), '%m/%d/%Y') AS DATE) AS day
  FROM holidays
  WHERE upper(regexp_replace(regional, '^\\s+|\\s+$', '', 'g')) IN ('1', 'TRUE', 'Y', 'YES')
     OR upper(regexp_replace(national, '^\\s+|\\s+$', '', 'g')) IN ('1', 'TRUE', 'Y', 'YES')),
c AS (SELECT total, """ + COUNT_DATE_SQL.format(c="date") + """ AS day FROM sensor_counts WHERE total IS NOT NULL),
t AS (SELECT CASE WHEN c.day IN (SELECT day FROM h WHERE day IS NOT NULL) THEN 'Holiday' ELSE 'Weekday' END AS day_kind,
             total FROM c)
SELECT day_kind, avg(total) AS mean, median(total) AS median, stddev_samp(total) AS std, count(*) AS n
FROM t GROUP BY day_kind
"""

SENSOR_SITES_CLEAN_SQL = """
WITH k AS (
  SELECT location_id, regexp_replace(sensor_name, '^\\s+|\\s+$', '', 'g') AS name,
         CASE WHEN note IS NULL OR note = '<Null>' THEN '' ELSE note END AS note,
         direction_1, direction_2, CASE WHEN status = '<Null>' THEN NULL ELSE status END AS status, lat, lon
  FROM sensor_sites
  WHERE NOT (coalesce(regexp_replace(direction_1, '^\\s+|\\s+$', '', 'g'), '') = ''
             AND coalesce(regexp_replace(direction_2, '^\\s+|\\s+$', '', 'g'), '') = ''))
SELECT location_id,
       CASE WHEN name IS NOT NULL AND count(*) OVER (PARTITION BY name) > 1
            THEN name || '_' || CAST(row_number() OVER (PARTITION BY name ORDER BY location_id) AS VARCHAR)
            ELSE name END AS sensor_name,
       note, direction_1, direction_2, status, lat, lon
FROM k
"""

DEVICE_SITE_LINKS_SQL = """
WITH r AS (
  SELECT device_id,
         TRY_CAST(regexp_extract(lat_long, '^\\s*\\(?\\s*([+-]?(\\d+\\.?\\d*|\\.\\d+))\\s*,\\s*([+-]?(\\d+\\.?\\d*|\\.\\d+))\\s*\\)?\\s*$', 1) AS DOUBLE) AS lat,
         TRY_CAST(regexp_extract(lat_long, '^\\s*\\(?\\s*([+-]?(\\d+\\.?\\d*|\\.\\d+))\\s*,\\s*([+-]?(\\d+\\.?\\d*|\\.\\d+))\\s*\\)?\\s*$', 3) AS DOUBLE) AS lon
  FROM weather_readings),
d AS (SELECT device_id, median(lat) AS d_lat, median(lon) AS d_lon FROM r
      WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY device_id),
p AS (SELECT s.location_id, s.sensor_name, d.device_id,
             """ + "{hav}" + """ AS distance_m
      FROM sensor_sites s, d WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL)
SELECT location_id, sensor_name, device_id, distance_m,
       CASE WHEN distance_m <= 150 THEN 'high' WHEN distance_m <= 300 THEN 'medium'
            WHEN distance_m <= 500 THEN 'low' ELSE 'very_low' END AS link_confidence
FROM p WHERE distance_m <= 1000
"""


def _with_haversine(sql: str) -> str:
    from .timetable import HAVERSINE_SQL

    return sql.replace("{hav}", HAVERSINE_SQL.format(lat1="s.lat", lon1="s.lon", lat2="d.d_lat", lon2="d.d_lon"))


DEVICE_SITE_LINKS_SQL = _with_haversine(DEVICE_SITE_LINKS_SQL)

COUNTS_WEATHER_ASOF_SQL = """
WITH r AS (
  SELECT device_id,
         TRY_CAST(regexp_extract(lat_long, '^\\s*\\(?\\s*([+-]?(\\d+\\.?\\d*|\\.\\d+))\\s*,\\s*([+-]?(\\d+\\.?\\d*|\\.\\d+))\\s*\\)?\\s*$', 1) AS DOUBLE) AS lat,
         TRY_CAST(regexp_extract(lat_long, '^\\s*\\(?\\s*([+-]?(\\d+\\.?\\d*|\\.\\d+))\\s*,\\s*([+-]?(\\d+\\.?\\d*|\\.\\d+))\\s*\\)?\\s*$', 3) AS DOUBLE) AS lon
  FROM weather_readings),
d AS (SELECT device_id, median(lat) AS d_lat, median(lon) AS d_lon FROM r
      WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY device_id),
links AS (SELECT s.location_id, d.device_id FROM sensor_sites s, d
          WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL AND {hav} <= 500),
lt AS (SELECT id, location_id, total,
              CAST(""" + COUNT_DATE_SQL.format(c="date") + """ AS TIMESTAMP) + to_hours(hour) AS t_local
       FROM sensor_counts
       WHERE location_id IN (SELECT location_id FROM links) AND total IS NOT NULL AND hour BETWEEN 0 AND 23),
lf AS (SELECT * FROM lt WHERE t_local IS NOT NULL),
rt AS (SELECT device_id, air_temperature AS temperature, CAST(timezone('Europe/Madrid', time) AS TIMESTAMP) AS wt
       FROM weather_readings
       WHERE device_id IN (SELECT device_id FROM links) AND air_temperature IS NOT NULL),
pairs AS (SELECT lf.id, lf.location_id, lf.t_local, lf.total, rt.temperature, rt.device_id, rt.wt,
                 abs(epoch(rt.wt) - epoch(lf.t_local)) AS gap
          FROM lf JOIN rt ON rt.wt BETWEEN lf.t_local - INTERVAL 30 MINUTE AND lf.t_local + INTERVAL 30 MINUTE)
SELECT id, location_id, t_local, total AS count, temperature, device_id, wt AS weather_time FROM pairs
QUALIFY row_number() OVER (PARTITION BY id ORDER BY gap, wt, device_id, temperature) = 1
"""
COUNTS_WEATHER_ASOF_SQL = _with_haversine(COUNTS_WEATHER_ASOF_SQL)

DAILY_COUNT_TEMPERATURE_CORRELATION_SQL = """
WITH p AS (""" + COUNTS_WEATHER_ASOF_SQL + """),
daily AS (SELECT CAST(t_local AS DATE) AS day, avg(count) AS ped_mean, avg(temperature) AS temp_mean, count(*) AS n_obs
          FROM p GROUP BY 1)
SELECT day, ped_mean, temp_mean, n_obs,
       (SELECT CASE WHEN count(*) < 2 OR stddev_samp(ped_mean) = 0 OR stddev_samp(temp_mean) = 0 THEN NULL
                    ELSE covar_samp(ped_mean, temp_mean) / (stddev_samp(ped_mean) * stddev_samp(temp_mean)) END
        FROM daily) AS correlation
FROM daily
"""
