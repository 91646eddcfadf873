"""Dated records: values as they were on a day, and how they changed between loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeshop.functions import line_amount, to_cost
from spokeshop.operators.jobs import JOB_COLUMNS, distinct_jobs, distinct_lines

BIKE_VALUES = ["bike_type", "speed", "weight", "diameter", "manufacturer_id"]


def value_as_of(rows: DataFrame, versions: DataFrame, key: list[str], day: str, value: str) -> DataFrame:
    """Add the ``value`` that ``versions`` had for each row's key on its ``day``.

    A version counts from valid_from to valid_to, both inclusive, or without end if valid_to is
    NULL. Of several the latest valid_from wins, even with a NULL value. Each key and day is looked up
    once, and the rows then join by both, so a key with very many rows is spread over its days.
    """
    asked = rows.select(*key, day).distinct()
    valid = (F.col("valid_from") <= F.col(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.col(day)))
    known = (
        asked.join(versions.select(*key, "valid_from", "valid_to", value), key).filter(valid)
        .groupBy(*key, day).agg(F.max_by(value, "valid_from").alias(value))
    )
    return rows.join(known, [*key, day], "left")


def job_cost_history(repair_jobs: DataFrame, repair_parts: DataFrame, part_prices: DataFrame) -> DataFrame:
    """Cost of every distinct job at the prices of its start date; 0.00 when nothing was priced then."""
    amounts = (
        value_as_of(distinct_lines(repair_parts), part_prices, ["part_code"], "start_date", "unit_price")
        .groupBy(*JOB_COLUMNS).agg(F.sum(line_amount("unit_price", "quantity")).alias("amount"))
    )
    return distinct_jobs(repair_jobs).join(amounts, JOB_COLUMNS, "left").select(
        *JOB_COLUMNS, to_cost(F.coalesce("amount", F.lit(0))).alias("cost"))


def type_drift(bikes_history: DataFrame) -> DataFrame:
    """Bikes whose type differs from that in the latest earlier load that has the bike."""
    by_load = Window.partitionBy("bike_code").orderBy("loaded_on")
    return (
        bikes_history.select("bike_code", "loaded_on", "bike_type").distinct()
        .select("bike_code", "loaded_on", F.lag("loaded_on").over(by_load).alias("previous_load"),
                F.lag("bike_type").over(by_load).alias("old_type"), F.col("bike_type").alias("new_type"))
        .filter(F.col("previous_load").isNotNull() & ~F.col("old_type").eqNullSafe(F.col("new_type")))
    )


def bike_versions(bikes_history: DataFrame) -> DataFrame:
    """The loads of the bikes table as versions, each valid until the day before the next one."""
    by_load = Window.partitionBy("bike_code").orderBy("loaded_on")
    same = F.lag("loaded_on").over(by_load).isNotNull()
    for c in BIKE_VALUES:
        same = same & F.lag(c).over(by_load).eqNullSafe(F.col(c))
    firsts = bikes_history.distinct().withColumn("same", same).filter(~F.col("same"))
    return firsts.select("bike_code", *BIKE_VALUES, F.col("loaded_on").alias("valid_from"),
                         F.date_sub(F.lead("loaded_on").over(by_load), 1).alias("valid_to"))


def latest_emails(customer_loads: DataFrame) -> DataFrame:
    """One row per customer with the last email delivered; a later NULL does not erase it.

    Of several emails of one day the first in binary order counts.
    """
    newest_first = F.struct((-F.unix_date("loaded_on")).alias("age"), "email")
    return (
        customer_loads.groupBy("customer_id").agg(F.min(F.when(F.col("email").isNotNull(), newest_first)).alias("last"))
        .select("customer_id", "last.email")
    )


def overdue_jobs(repair_jobs: DataFrame, job_plans: DataFrame, as_of: dt.date) -> DataFrame:
    """Jobs open after their planned end; those without an end date are open until ``as_of``."""
    plans = job_plans.select(*JOB_COLUMNS[:3], "planned_end").dropna().distinct()
    last = F.coalesce("end_date", F.lit(as_of))
    return (
        repair_jobs.select(*JOB_COLUMNS).distinct().join(plans, JOB_COLUMNS[:3])
        .select(*JOB_COLUMNS, "planned_end", F.datediff(last, "planned_end").alias("days_over")).filter("days_over > 0")
    )
