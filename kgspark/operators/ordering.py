"""Order-dependent operators: global row numbers, top-k, pages and first/last per key.

Spark rows have no order, so each of these takes explicit order columns. None of them puts
a whole table into one task: a global row number is computed from a range-partitioned sort
plus per-partition offsets, and top-k and pages only ever gather ``k`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import cut_lineage


def _partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), 1)


def with_row_index(df: DataFrame, order: list[str | Column], name: str = "row_index") -> DataFrame:
    """Add the 0-based position of each row in ``order`` (which should be a total order).

    Rows are range-partitioned and sorted by the order, numbered within their partition, and
    shifted by the row count of all earlier partitions. The per-partition counts form a table
    with one row per partition, so joining them back is a small broadcast. The numbered rows
    are checkpointed first, so both passes see the same partitioning even if a task reruns.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    local = (
        df.repartitionByRange(_partitions(df), *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    local = cut_lineage(local.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)))
    sizes = local.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_pid", "_offset")
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_pid", "_mid", "_local", "_offset")
    )


def top_k(df: DataFrame, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` numbered from 1 (a distributed top-k; only ``k`` rows
    reach the final task)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def page_of(df: DataFrame, order: list[Column], page: int, size: int, rank_name: str = "rank") -> DataFrame:
    """Ranks ``page*size+1`` to ``(page+1)*size`` of ``order``."""
    ranked = top_k(df, order, (page + 1) * size, rank_name)
    return ranked.filter(F.col(rank_name) > page * size)


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered from 1."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).filter(F.col(rank_name) <= k)


def dedupe(df: DataFrame, keys: list[str], sort_key: Column, keep: str = "first") -> DataFrame:
    """One row per key: the row with the smallest (``first``) or largest (``last``)
    ``sort_key``. An aggregate (``min_by``/``max_by``) rather than a window, so map-side
    partial aggregation shrinks hot keys before the shuffle."""
    packed = F.struct(*[F.col(c) for c in df.columns])
    pick = F.min_by if keep == "first" else F.max_by
    return df.groupBy(*keys).agg(pick(packed, sort_key).alias("_row")).select("_row.*")


def _range_sorted(df: DataFrame, order: list[str]) -> DataFrame:
    """``df`` range-partitioned and sorted by ``order``, with the partition number in ``_pid``.
    Checkpointed so that later passes see the same partitions even if a task is retried."""
    cols = [F.col(c) for c in order]
    local = df.repartitionByRange(_partitions(df), *cols).sortWithinPartitions(*cols).withColumn(
        "_pid", F.spark_partition_id())
    return cut_lineage(local)


def fill_down(df: DataFrame, col: str, key: str, order: list[str], blank: Column) -> DataFrame:
    """Replace ``col`` where ``blank`` holds by the last non-blank value above it with the same
    ``key``, in ``order`` (which starts with ``key``); blanks before any value become NULL.

    A key may hold a large share of all rows, so no window is partitioned by the key alone.
    Rows are range-partitioned by ``order``; inside each partition a window per (partition,
    key) carries values down, and for each (partition, key) the last value of the earlier
    partitions comes from a small table of one row per partition and key.
    """
    local = _range_sorted(df.withColumn("_val", F.when(~F.coalesce(blank, F.lit(False)), F.col(col))), order)
    w = Window.partitionBy("_pid", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    filled = local.withColumn("_fill", F.last("_val", ignorenulls=True).over(w))
    ends = local.filter(F.col("_val").isNotNull()).groupBy("_pid", key).agg(
        F.max_by("_val", F.struct(*[F.col(c) for c in order])).alias("_end"))
    # For every (partition, key), the latest value of any earlier partition.
    carry_w = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    pids = local.select("_pid", key).distinct()
    carry = pids.join(ends, ["_pid", key], "left").withColumn(
        "_carry", F.last("_end", ignorenulls=True).over(carry_w)).select("_pid", key, "_carry")
    out = filled.join(carry, ["_pid", key], "left")
    value = F.when(F.coalesce(blank, F.lit(False)), F.coalesce(F.col("_fill"), F.col("_carry"))).otherwise(F.col(col))
    return out.withColumn(col, value).drop("_val", "_fill", "_carry", "_pid")


def blank_down(df: DataFrame, col: str, key: str, order: list[str]) -> DataFrame:
    """Set ``col`` to NULL where it equals the value of the row directly above with the same
    ``key`` in ``order`` (which starts with ``key``). NULL never equals the value above.

    As in :func:`fill_down`, rows are range-partitioned by the order; the row above the first
    row of a partition is the last row of the nearest earlier non-empty partition, taken from
    a table of one row per partition.
    """
    local = _range_sorted(df, order)
    w = Window.partitionBy("_pid").orderBy(*order)
    with_prev = local.withColumn("_prev_key", F.lag(key).over(w)).withColumn("_prev_val", F.lag(col).over(w)).withColumn(
        "_first", F.row_number().over(w) == 1)
    order_struct = F.struct(*[F.col(c) for c in order])
    lasts = local.groupBy("_pid").agg(F.max_by(F.struct(F.col(key).alias("k"), F.col(col).alias("v")), order_struct).alias("_last"))
    before = lasts.withColumn("_above", F.lag("_last").over(Window.orderBy("_pid"))).select("_pid", "_above")
    out = with_prev.join(F.broadcast(before), "_pid", "left")
    prev_key = F.when(F.col("_first"), F.col("_above.k")).otherwise(F.col("_prev_key"))
    prev_val = F.when(F.col("_first"), F.col("_above.v")).otherwise(F.col("_prev_val"))
    same = F.coalesce((prev_key == F.col(key)) & (prev_val == F.col(col)), F.lit(False))
    return out.withColumn(col, F.when(same, F.lit(None)).otherwise(F.col(col))).drop(
        "_prev_key", "_prev_val", "_first", "_above", "_pid")
