"""Statistics and time matching that need more than one built-in aggregate.

* ``exact_median`` gives exact per-group medians without gathering a group in one task: it
  counts each distinct value, computes global cumulative counts over a range-partitioned
  sort, and picks the middle value(s) of each group by position.
* ``asof_join`` attaches to each left row the nearest right row in time within a tolerance.
  Both sides are cut into time buckets, right rows near a bucket edge are copied into the
  next bucket, and two sorted window passes per bucket, forwards and backwards, find the last
  right row at or before and the first right row after each left row. No bucket holds more than
  its time span. Left times that all lie on full hours, or another regular grid, need no windows:
  each right row is counted for the grid times it is near to, before anything is shuffled.
* ``pearson`` is the correlation of two columns that returns NULL instead of failing on a
  constant series.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import cut_lineage


def _n_partitions(df: DataFrame) -> int:
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), 1)


def cumulative_weight(df: DataFrame, order: list[str], weight: str, end_col: str = "_end") -> DataFrame:
    """Add the running total of ``weight`` over the global ``order`` (inclusive of the row).

    Range partitioning spreads the rows; a window per partition gives local running totals,
    and the totals of all earlier partitions (one row per partition) are added back.
    """
    local = df.repartitionByRange(_n_partitions(df), *order).withColumn("_pid", F.spark_partition_id())
    local = cut_lineage(local)
    w = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    with_local = local.withColumn("_lc", F.sum(weight).over(w))
    sizes = local.groupBy("_pid").agg(F.sum(weight).alias("_sz"))
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_sz").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_pid", "_off")
    return with_local.join(F.broadcast(offsets), "_pid").withColumn(end_col, F.col("_lc") + F.col("_off")).drop(
        "_pid", "_lc", "_off")


def exact_median(df: DataFrame, group: list[str], value: str, out: str = "median") -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for an even count);
    NULL values are ignored. Returns ``group`` columns plus ``out``."""
    freq = df.filter(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count("*").alias("_w"))
    ranked = cumulative_weight(freq, [*group, value], "_w").withColumn("_start", F.col("_end") - F.col("_w"))
    groups = ranked.groupBy(*group).agg(F.sum("_w").alias("_n"), F.min("_start").alias("_g0"))
    groups = groups.withColumn("_k1", F.col("_g0") + F.floor((F.col("_n") - 1) / 2)).withColumn(
        "_k2", F.col("_g0") + F.floor(F.col("_n") / 2))
    if not group:
        ranked, groups, group = ranked.withColumn("_all", F.lit(0)), groups.withColumn("_all", F.lit(0)), ["_all"]
    j = ranked.join(groups, group)

    def holds(k: str) -> Column:
        return (F.col("_start") <= F.col(k)) & (F.col(k) < F.col("_end"))

    picked = j.filter(holds("_k1") | holds("_k2")).groupBy(*group).agg(
        F.max(F.when(holds("_k1"), F.col(value))).alias("_v1"),
        F.max(F.when(holds("_k2"), F.col(value))).alias("_v2"))
    keep = [g for g in group if g != "_all"]
    return picked.select(*keep, ((F.col("_v1") + F.col("_v2")) / 2).cast("double").alias(out))


def pearson(x: str, y: str) -> Column:
    """Sample Pearson correlation that is NULL for fewer than two rows or a constant series."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def _nearest_to_grid(right: DataFrame, on: str, tol: int, step: int, by: list[str],
                     payload: list[str]) -> DataFrame:
    """(_by0 ..., _grid, _right, _rtime): for each multiple of ``step`` microseconds with a row within
    ``tol``, the nearest one; ties go to the earlier time, then the smallest ``payload``."""
    # Taken from the fields of the clock, so that the session's time zone has no say in it.
    clock = F.unix_date(F.col(on).cast("date")) * F.lit(86400).cast("long") + F.hour(on) * 3600 + F.minute(on) * 60
    micros = clock * 1_000_000 + (F.date_part(F.lit("SECOND"), F.col(on)) * 1_000_000).cast("long")
    first = F.col("_t") - tol + F.pmod(tol - F.col("_t"), F.lit(step))
    last = F.col("_t") + tol - F.pmod(F.col("_t") + tol, F.lit(step))
    near = right.where(F.col(on).isNotNull()).withColumn("_t", micros).where(first <= last).withColumn(
        "_g", F.explode(F.sequence(first, last, F.lit(step).cast("long"))))
    best = near.groupBy(*[F.col(b).alias(f"_by{i}") for i, b in enumerate(by)], "_g").agg(
        F.min(F.struct(F.abs(F.col("_t") - F.col("_g")).alias("gap"), F.col(on).alias("time"),
                       F.struct(*payload).alias("row"))).alias("_best"))
    grid_time = F.timestamp_add("MICROSECOND", F.col("_g"), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
    return best.select(*[f"_by{i}" for i in range(len(by))], grid_time.alias("_grid"),
                       F.col("_best.row").alias("_right"), F.col("_best.time").alias("_rtime"))


def asof_join(left: DataFrame, right: DataFrame, on: str, tolerance_s: int, by: list[str] | None = None,
              right_tiebreak: list[str] | None = None, bucket_s: int = 6 * 3600,
              every_s: int | None = None) -> DataFrame:
    """Each left row with the right row nearest in time (column ``on``, a TIMESTAMP_NTZ on both
    sides) within ``tolerance_s`` seconds, in either direction; left rows with no right row in
    range are dropped. Ties go to the earlier right time, then the smallest ``right_tiebreak``.

    ``by`` columns, when given, must match (for example a device key). The right side's
    columns other than ``by`` and ``on`` come back in a struct column ``_right`` and the right
    row's time in ``_rtime``.

    ``every_s`` says that left times are whole multiples of so many seconds (3600: full hours);
    other left times then find nothing. The right side is reduced to one row per such time where it
    is read, so a crowded hour costs no more than a quiet one.
    """
    by = by or []
    right_tiebreak = right_tiebreak or []
    tol = int(tolerance_s) * 1_000_000
    width = max(int(bucket_s), 2 * int(tolerance_s)) * 1_000_000
    micros = F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col(on))
    rcols = [c for c in right.columns if c not in by and c != on and c not in right_tiebreak]
    if every_s is not None:
        near = _nearest_to_grid(right, on, tol, int(every_s) * 1_000_000, by, right_tiebreak + rcols)
        same = reduce(lambda a, b: a & b, [F.col(f"_by{i}").eqNullSafe(left[b]) for i, b in enumerate(by)],
                      left[on] == F.col("_grid"))
        return left.join(near, same).select(*[left[c] for c in left.columns], "_right", "_rtime")
    # One right row per (by, time): the smallest by the tie-break, so equal times cannot tie.
    r = right.groupBy(*by, on).agg(F.min(F.struct(*[F.col(c) for c in right_tiebreak + rcols])).alias("_r"))
    r = r.withColumn("_t", micros).withColumn("_bucket", F.floor(F.col("_t") / width))
    offset = F.col("_t") - F.col("_bucket") * width
    r_all = r.withColumn("_bk", F.explode(F.array_distinct(F.array(
        F.col("_bucket"),
        F.when(offset >= width - tol, F.col("_bucket") + 1).otherwise(F.col("_bucket")),
        F.when(offset <= tol, F.col("_bucket") - 1).otherwise(F.col("_bucket")),
    ))))
    lcols = left.columns
    l_side = left.withColumn("_t", micros).withColumn("_bk", F.floor(F.col("_t") / width)).select(
        *[F.col(c) for c in lcols], "_t", "_bk", F.lit(1).alias("_side"),
        F.lit(None).cast(r.schema["_r"].dataType).alias("_r"), F.lit(None).cast("bigint").alias("_rt"))
    r_side = r_all.select(
        *[F.lit(None).cast(left.schema[c].dataType).alias(c) if c not in by else F.col(c) for c in lcols],
        "_t", "_bk", F.lit(0).alias("_side"), "_r", F.col("_t").alias("_rt"))
    u = l_side.unionByName(r_side)
    w = Window.partitionBy(*by, "_bk").orderBy("_t", "_side")
    prev = F.last(F.when(F.col("_side") == 0, F.struct("_rt", "_r")), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, 0))
    # Read backwards, since a frame up to the end of the bucket would be gone through for every row.
    back = Window.partitionBy(*by, "_bk").orderBy(F.col("_t").desc(), F.col("_side").desc())
    nxt = F.last(F.when(F.col("_side") == 0, F.struct("_rt", "_r")), ignorenulls=True).over(
        back.rowsBetween(Window.unboundedPreceding, 0))
    m = u.withColumn("_prev", prev).withColumn("_next", nxt).filter(F.col("_side") == 1)
    dp = F.col("_t") - F.col("_prev._rt")
    dn = F.col("_next._rt") - F.col("_t")
    use_prev = F.col("_prev").isNotNull() & (F.col("_next").isNull() | (dp <= dn))
    best = F.when(use_prev, F.col("_prev")).otherwise(F.col("_next"))
    dist = F.when(use_prev, dp).otherwise(dn)
    m = m.withColumn("_best", best).withColumn("_dist", dist).filter(
        F.col("_best").isNotNull() & (F.col("_dist") <= tol))
    right_time = F.timestamp_add("MICROSECOND", F.col("_best._rt"), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
    return m.select(*[F.col(c) for c in lcols], F.col("_best._r").alias("_right"), right_time.alias("_rtime"))
