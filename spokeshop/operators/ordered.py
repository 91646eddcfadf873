"""Running aggregates over one global order, without funnelling all rows into one task.

Rows are cut into ranges of the order column that hold about equally many rows, so their number
grows with the table and a stray value far from the others changes nothing. Each range is
summarized in parallel; the prefix over the summaries is a window with one row per range; and
the running value inside a range is a window partitioned by range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeshop.functions import wall_clock_micros

ROWS_PER_RANGE = 1_000_000


def cut_into_ranges(df: DataFrame, order_col: str, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add ``_range``, a number that grows with ``order_col``, over ranges of about equal row counts.

    The rows are written to the checkpoint folder with their range, so all later reads see one cut.
    """
    ranges = max(1, -(-df.count() // rows_per_range))
    return df.repartitionByRange(ranges, order_col).withColumn("_range", F.spark_partition_id()).checkpoint()


def running_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
                       rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` over rows with a smaller ``order_col``.

    ``order_col`` must hold unique values; the first row gets NULL.
    """
    ranged = cut_into_ranges(df, order_col, rows_per_range)
    summary = ranged.groupBy("_range").agg(F.max(value_col).alias("_range_max"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    earlier_ranges = summary.select("_range", F.max("_range_max").over(before).alias("_earlier"))
    inside = Window.partitionBy("_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("_inside", F.max(value_col).over(inside))
        .join(earlier_ranges, "_range")
        .withColumn(out_col, F.greatest("_inside", "_earlier"))
        .drop("_range", "_inside", "_earlier")
    )


def late_requests(part_requests: DataFrame, max_lag_seconds: int = 3600) -> DataFrame:
    """Requests stamped more than ``max_lag_seconds`` before the latest earlier request."""
    reqs = part_requests.dropDuplicates(["seq"]).select("seq", "requested_at")
    with_prev = running_max_before(reqs, "seq", "requested_at", "latest_before")
    lag_us = wall_clock_micros("latest_before") - wall_clock_micros("requested_at")
    return (
        with_prev.withColumn("_lag_us", lag_us)
        .filter(F.col("_lag_us") > F.lit(max_lag_seconds * 1_000_000))
        .select("seq", "requested_at", F.floor(F.col("_lag_us") / 1_000_000).cast("long").alias("lag_seconds"))
    )


def neighbour_in_group(df: DataFrame, group: list[str], order: list[str], value: str, out: str,
                       bucket: F.Column, step: int = -1) -> DataFrame:
    """Add ``out``: ``value`` of the previous (``step=-1``) or next (``step=1``) row within
    ``group`` in ``order``; NULL at the group's edge.

    Rows of a group are split by ``bucket``, which must not decrease along ``order`` (such as
    the month of a start date), so one customer's bike with a huge history is spread over
    many window partitions. The row across a bucket edge comes from a window over one
    summary row per (group, bucket). ``order`` columns must be non-NULL and unique per group.
    """
    b = df.withColumn("_bucket", bucket)
    inside = Window.partitionBy(*group, "_bucket").orderBy(*order)
    edge = F.max if step < 0 else F.min
    shift = F.lag if step < 0 else F.lead
    keyed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], F.col(value).alias("_v"))
    summary = b.groupBy(*group, "_bucket").agg(edge(keyed).alias("_edge"))
    across = Window.partitionBy(*group).orderBy("_bucket")
    carried = summary.select(*group, "_bucket", shift(F.col("_edge._v")).over(across).alias("_carry"))
    position = F.row_number().over(inside)
    at_edge = position == 1 if step < 0 else position == F.count(F.lit(1)).over(
        inside.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (
        b.withColumn("_near", shift(value).over(inside))
        .withColumn("_at_edge", at_edge)
        .join(carried, [*group, "_bucket"])
        .withColumn(out, F.when(F.col("_at_edge"), F.col("_carry")).otherwise(F.col("_near")))
        .drop("_bucket", "_near", "_at_edge", "_carry")
    )


def month_index(c: str) -> F.Column:
    """Months since 1970-01 of a date column: a bucket that grows with the date."""
    return (F.year(c) - 1970) * 12 + F.month(c)
