"""The shop's standard reports and its three views.

Every report compares strings exactly (binary order), counts distinct jobs, and lets
Catalyst push filters and prune columns down to the scans. Aggregations run partially on
the map side before any shuffle, so a hot bike or part never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeshop.operators.jobs import distinct_jobs, distinct_lines

DEFAULT_FIRST_DAY = dt.date(2024, 1, 1)
DEFAULT_LAST_DAY = dt.date(2024, 12, 31)


def repeat_customers(repair_jobs: DataFrame) -> DataFrame:
    """Customers with two or more distinct jobs on one and the same bike."""
    return (
        distinct_jobs(repair_jobs)
        .groupBy("customer_id", "bike_code")
        .count()
        .filter(F.col("count") > 1)
        .select("customer_id")
        .distinct()
    )


def unused_parts(parts: DataFrame, repair_parts: DataFrame) -> DataFrame:
    """Catalog parts that appear on no repair line."""
    return parts.join(repair_parts.select("part_code").distinct(), "part_code", "left_anti").select(
        "part_code", "manufacturer_id"
    )


def part_usage(repair_parts: DataFrame, parts: DataFrame,
               first_day: dt.date = DEFAULT_FIRST_DAY,
               last_day: dt.date = DEFAULT_LAST_DAY) -> DataFrame:
    """Quantity per catalog part over lines of jobs starting in [first_day, last_day]."""
    used = (
        distinct_lines(repair_parts.filter(F.col("start_date").between(F.lit(first_day), F.lit(last_day))))
        .groupBy("part_code")
        .agg(F.sum(F.col("quantity").cast("long")).alias("total_quantity"))
    )
    return used.join(parts.select("part_code", "manufacturer_id"), "part_code").select(
        "part_code", "manufacturer_id", "total_quantity"
    )


def repair_counts(repair_jobs: DataFrame) -> DataFrame:
    """Distinct jobs per bike code (the most-repaired-bike view)."""
    return (
        distinct_jobs(repair_jobs)
        .groupBy("bike_code")
        .agg(F.count(F.lit(1)).alias("repairs"))
    )


def _bike_repairs(repair_jobs: DataFrame, bikes: DataFrame) -> DataFrame:
    return repair_counts(repair_jobs).join(
        bikes.select("bike_code", "bike_type", "manufacturer_id"), "bike_code"
    )


def max_repairs_per_type(repair_jobs: DataFrame, bikes: DataFrame) -> DataFrame:
    """Highest repair count of any bike in each stored bike type; NULL type is a group."""
    return (
        _bike_repairs(repair_jobs, bikes)
        .groupBy("bike_type")
        .agg(F.max("repairs").alias("max_repairs"))
    )


def ranked_top_bikes(repair_jobs: DataFrame, bikes: DataFrame) -> DataFrame:
    """Bikes tied at their type's maximum, numbered by bike code (the ranked view).

    The maxima are a small table, one row per type; joining back to it first means only
    tied leaders reach the window, so few types cannot funnel all bikes into few tasks.
    """
    counted = _bike_repairs(repair_jobs, bikes).filter(F.col("bike_type").isNotNull())
    maxima = counted.groupBy("bike_type").agg(F.max("repairs").alias("repairs"))
    leaders = counted.join(maxima, ["bike_type", "repairs"])
    w = Window.partitionBy("bike_type").orderBy("bike_code")
    return leaders.select(
        "bike_type",
        "bike_code",
        "manufacturer_id",
        F.row_number().over(w).cast("long").alias("tie_rank"),
    )


def most_repaired_per_type(repair_jobs: DataFrame, bikes: DataFrame) -> DataFrame:
    """One most repaired bike per type, ties to the lowest code, sorted by type.

    The pick is a plain aggregate, the minimum of (-repairs, bike_code) per type, so it
    combines partially on every partition instead of sorting a whole type in one task.
    """
    best = (
        _bike_repairs(repair_jobs, bikes)
        .filter(F.col("bike_type").isNotNull())
        .groupBy("bike_type")
        .agg(F.min(F.struct((-F.col("repairs")).alias("r"), "bike_code", "manufacturer_id")).alias("best"))
    )
    return best.select("bike_type", "best.bike_code", "best.manufacturer_id").orderBy("bike_type")


def own_brand_bikes(compatibility: DataFrame, bikes: DataFrame, parts: DataFrame) -> DataFrame:
    """Bikes whose compatible parts of known maker all come from the bike's own maker."""
    pairs = (
        compatibility.select("bike_code", "part_code")
        .join(bikes.select("bike_code", F.col("manufacturer_id").alias("bike_maker")), "bike_code")
        .join(parts.select("part_code", F.col("manufacturer_id").alias("part_maker")), "part_code")
        .filter(F.col("bike_maker").isNotNull() & F.col("part_maker").isNotNull())
    )
    return (
        pairs.groupBy("bike_code", "bike_maker")
        .agg(F.bool_and(F.col("part_maker") == F.col("bike_maker")).alias("own"))
        .filter("own")
        .select("bike_code", F.col("bike_maker").alias("manufacturer_id"))
    )
