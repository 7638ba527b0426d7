"""Structured Streaming jobs over weather readings arriving as files.

Both jobs read a folder of Parquet files as a stream and process each micro-batch with
``foreachBatch``. Output is written so that a batch can be re-run after a failure with the
same result: each batch's rows go to partitions named by the batch id (overwritten on a
re-run), and the merge rules are idempotent. The stream's own checkpoint records which
batches are complete, so a restart resumes after the last committed batch.

Late rows are never dropped: neither job uses a watermark, and the merge state lives in the
output table (partitioned by the reading's UTC day), not in an in-memory state store that
would grow with every key ever seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import cut_lineage, read_if_present
from ..functions.dates import utc_wall_clock
from ..plans.observations import observation_iri, observation_of, observation_triple_set
from ..plans.sensors import WEATHER_RANGES
from ..terms import SOSA, TRIPLE_COLUMNS

_DAY = "_day"
_BATCH = "_batch"


def _days_of(batch: DataFrame) -> list:
    """The distinct UTC days present in one micro-batch (a short list of dates)."""
    return [r[0] for r in batch.select(_DAY).distinct().collect()]


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now in batches, then stop."""
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start()
    query.awaitTermination()


def read_reading_stream(spark: SparkSession, source: str, schema: T.StructType, max_files: int = 1) -> DataFrame:
    """Weather readings from the Parquet files of ``source`` as a stream, oldest files first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files)
        .option("latestFirst", "false")
        .parquet(source)
        .withColumn(_DAY, F.to_date(utc_wall_clock("time")))
    )


def _triples_by_day(readings: DataFrame) -> DataFrame:
    """Distinct triples with their day. A day's readings are brought together first, so that its
    triples are written to few files."""
    return observation_triple_set(readings.repartition(_DAY), keep=[_DAY])


def merge_new_triples(out: str):
    """A ``foreachBatch`` handler that appends a batch's triples not yet in ``out``.

    Triples of one reading share its UTC day, so a repeated reading can only collide with
    triples in the same day partitions; only those partitions of earlier batches are read. Every
    observation names its sensor, which tells the readings that come again. Only their triples are
    compared with stored ones, and the few stored ones of the same observations.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        readings = batch.where("device_id IS NOT NULL AND time IS NOT NULL")
        days = _days_of(readings)
        if not days:
            return
        stored = read_if_present(spark, out)
        if stored is None:
            triples = _triples_by_day(readings)
        else:
            earlier = stored.filter(F.col(_DAY).isin(days) & (F.col(_BATCH) != batch_id)).select(*TRIPLE_COLUMNS, _DAY)
            known = earlier.where(F.col("p") == SOSA + "madeBySensor").select(F.col("s").alias("_seen"))
            marked = readings.withColumn("_obs", observation_iri(F.col("device_id"), F.col("time"))).join(
                known, F.col("_obs") == F.col("_seen"), "left")
            again = cut_lineage(marked.where("_seen IS NOT NULL"))
            compared = earlier.withColumn("_obs", observation_of(F.col("s"))).join(
                again.select("_obs").distinct(), "_obs", "left_semi").drop("_obs")
            triples = _triples_by_day(marked.where("_seen IS NULL")).unionByName(
                _triples_by_day(again).join(compared, [*TRIPLE_COLUMNS, _DAY], "left_anti"))
        triples.withColumn(_BATCH, F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(_DAY, _BATCH).parquet(out)

    return handle


def stream_observations(spark: SparkSession, source: str, schema: T.StructType, out: str, checkpoint: str,
                        max_files: int = 1) -> DataFrame:
    """Map a stream of weather readings to observation triples into ``out``; each distinct
    triple is written once, however late or repeated its reading. Processes what is in
    ``source`` now and stops; a later call resumes from ``checkpoint``."""
    _run(read_reading_stream(spark, source, schema, max_files), merge_new_triples(out), checkpoint)
    return spark.read.parquet(out).select(*TRIPLE_COLUMNS)


def latest_per_key(rows: DataFrame, keys: list[str], order: str, payload: list[str]) -> DataFrame:
    """One row per key: the largest ``order``; ties go to the row whose ``payload`` columns,
    read as text in the given order with NULL lowest, are greatest."""
    rank = F.struct(F.col(order), *[F.col(c).cast("string").alias(f"_t{i}") for i, c in enumerate(payload)])
    packed = F.struct(*[F.col(c) for c in rows.columns])
    return rows.groupBy(*keys).agg(F.max_by(packed, rank).alias("_r")).select("_r.*")


def merge_latest_readings(out: str, staging: str, keys: list[str], order: str, payload: list[str]):
    """A ``foreachBatch`` handler that keeps, per key, the latest reading across all batches.

    The batch's winners are merged with the stored winners of the same UTC days; the merged
    days are first materialised in a staging folder of the batch and then replace those day
    partitions of ``out``. A batch that stopped during the replacement, when stored days may be
    missing, is repeated from its finished staging folder, so no stored reading is lost.
    ``staging`` belongs to one stream checkpoint, as batch numbers do.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        days = _days_of(batch)
        if not days:
            return
        stage = f"{staging}/batch={batch_id}"
        if read_if_present(spark, f"{stage}-done") is None:
            rows = batch
            stored = read_if_present(spark, out)
            if stored is not None:
                rows = rows.unionByName(stored.filter(F.col(_DAY).isin(days)).select(*batch.columns))
            latest_per_key(rows, keys, order, payload).write.mode("overwrite").parquet(stage)
            spark.range(1).write.mode("overwrite").parquet(f"{stage}-done")
        spark.read.parquet(stage).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(_DAY).parquet(out)

    return handle


def stream_dedupe_readings(spark: SparkSession, source: str, schema: T.StructType, out: str, staging: str,
                           checkpoint: str, max_files: int = 1) -> DataFrame:
    """Drop re-uploaded readings from a stream: one row per (device_id, time), the one
    received last. Processes what is in ``source`` now and stops; a later call resumes."""
    keys = ["device_id", "time"]
    payload = [f.name for f in schema.fields if f.name not in keys and f.name != "received_at"]
    handler = merge_latest_readings(out, staging, keys, "received_at", payload)
    _run(read_reading_stream(spark, source, schema, max_files), handler, checkpoint)
    return spark.read.parquet(out).select(*[f.name for f in schema.fields])


def hourly_figures(readings: DataFrame) -> DataFrame:
    """(device_id, hour_start, readings, mean_temperature, min_temperature, max_temperature,
    mean_pm25): one row per device and full UTC hour with a reading. Missing and physically
    impossible values are left out of the figures."""

    def possible(measure: str) -> Column:
        return F.when(F.col(measure).between(*WEATHER_RANGES[measure]), F.col(measure))

    seconds = F.unix_seconds("time")
    hour = F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))
    temperature = possible("air_temperature")
    return readings.groupBy("device_id", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg(temperature).alias("mean_temperature"),
        F.min(temperature).alias("min_temperature"), F.max(temperature).alias("max_temperature"),
        F.avg(possible("pm25")).alias("mean_pm25"))


def stream_hourly_weather(spark: SparkSession, source: str, schema: T.StructType, out: str, checkpoint: str,
                          max_files: int = 1) -> DataFrame:
    """Keep hourly figures per device up to date from a stream of readings.

    Each batch is merged into the stored readings, one per device and moment, and the hours of
    the days that it touches are computed again from them. A late or re-uploaded reading thus
    corrects its hour, and a repeated batch changes nothing. ``out`` gets the folders
    ``readings``, ``staging`` and ``hours``; it belongs to one ``checkpoint``.
    """
    payload = [f.name for f in schema.fields if f.name not in ("device_id", "time", "received_at")]
    merge = merge_latest_readings(f"{out}/readings", f"{out}/staging", ["device_id", "time"], "received_at", payload)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge(batch, batch_id)
        days = _days_of(batch)
        if days:
            touched = batch.sparkSession.read.parquet(f"{out}/readings").where(F.col(_DAY).isin(days))
            hourly_figures(touched).withColumn(_DAY, F.to_date(utc_wall_clock("hour_start"))).write.mode(
                "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(_DAY).parquet(f"{out}/hours")

    _run(read_reading_stream(spark, source, schema, max_files).where("time IS NOT NULL"), handle, checkpoint)
    return spark.read.parquet(f"{out}/hours").drop(_DAY)
