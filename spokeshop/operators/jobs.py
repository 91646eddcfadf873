"""Repair jobs and their lines: the distinct rows the reports count, and job costing.

A job is a distinct (customer_id, bike_code, start_date, end_date) with no null column; a
line is a distinct repair_parts row. Costs use today's part price; lines store none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeshop.functions import line_amount, to_cost
from spokeshop.schema import JOB_KEY, LINE_KEY

JOB_COLUMNS = list(JOB_KEY)
LINE_COLUMNS = list(LINE_KEY)
BIKE_OF_CUSTOMER = JOB_COLUMNS[:2]


def distinct_jobs(repair_jobs: DataFrame) -> DataFrame:
    """Distinct jobs; rows with a null key column are ignored."""
    return repair_jobs.select(*JOB_COLUMNS).dropna().distinct()


def distinct_lines(repair_parts: DataFrame) -> DataFrame:
    """Distinct repair lines: exact repeats count once, same key with other quantities all count.

    A job's lines come to one place, so that summing them or joining their jobs moves them no further.
    """
    return repair_parts.select(*LINE_COLUMNS, "quantity").repartition(*JOB_COLUMNS).distinct()


def lines_with_jobs(repair_parts: DataFrame, repair_jobs: DataFrame) -> DataFrame:
    """Repair lines and jobs in one table, told apart by ``is_job``; jobs have no part or quantity."""
    return repair_parts.select(*LINE_COLUMNS, "quantity", F.lit(False).alias("is_job")).unionByName(
        repair_jobs.select(*JOB_COLUMNS, F.lit(True).alias("is_job")), allowMissingColumns=True)


def merged_lines(repair_parts: DataFrame) -> DataFrame:
    """One row per line key, quantities of its distinct rows summed (NULL if all are NULL)."""
    return (
        distinct_lines(repair_parts)
        .groupBy(*LINE_COLUMNS)
        .agg(F.sum(F.col("quantity").cast("long")).alias("quantity"))
    )


def priced_lines(lines: DataFrame, parts: DataFrame) -> DataFrame:
    """Lines with their part's price and amount; lines of unknown parts drop out."""
    return lines.join(parts.select("part_code", "unit_price"), "part_code").withColumn(
        "amount", line_amount("unit_price", "quantity")
    )


def job_amounts(repair_parts: DataFrame, parts: DataFrame) -> DataFrame:
    """Sum of price times quantity per job key that has lines; NULL when nothing is priced."""
    return (
        priced_lines(distinct_lines(repair_parts), parts)
        .groupBy(*JOB_COLUMNS)
        .agg(F.sum("amount").alias("amount"))
    )


def job_costs(repair_jobs: DataFrame, repair_parts: DataFrame, parts: DataFrame) -> DataFrame:
    """Cost of every distinct job; 0.00 when nothing is priced."""
    return (
        distinct_jobs(repair_jobs)
        .join(job_amounts(repair_parts, parts), JOB_COLUMNS, "left")
        .select(*JOB_COLUMNS, to_cost(F.coalesce("amount", F.lit(0))).alias("cost"))
    )


def cost_of_keys(keys: DataFrame, repair_parts: DataFrame, parts: DataFrame) -> DataFrame:
    """The cost function over a batch of job keys: 0.00 for a key without priced lines."""
    return (
        keys.select(*JOB_COLUMNS)
        .distinct()
        .join(job_amounts(repair_parts, parts), JOB_COLUMNS, "left")
        .select(*JOB_COLUMNS, to_cost(F.coalesce("amount", F.lit(0))).alias("cost"))
    )


def line_costs(repair_parts: DataFrame, parts: DataFrame) -> DataFrame:
    """Every distinct line with today's price and its exact cost (NULL if unpriced)."""
    return (
        distinct_lines(repair_parts)
        .join(parts.select("part_code", "unit_price"), "part_code", "left")
        .select(
            *JOB_COLUMNS,
            "part_code",
            "quantity",
            "unit_price",
            to_cost(line_amount("unit_price", "quantity")).alias("line_cost"),
        )
    )


def job_durations(repair_jobs: DataFrame) -> DataFrame:
    """Every distinct job row with its signed length in days (NULL without an end date)."""
    return (
        repair_jobs.select(*JOB_COLUMNS)
        .distinct()
        .withColumn("days", F.datediff("end_date", "start_date"))
    )


def jobs_over_cap(job_cost: DataFrame, cap: int = 100000) -> DataFrame:
    return job_cost.filter(F.col("cost") > F.lit(cap))


def overlapping_groups(repair_jobs: DataFrame) -> DataFrame:
    """Every distinct job with the first and last day of the overlapping jobs it belongs to.

    Jobs of a customer's bike belong together when they share a day, directly or through others.
    Jobs without an end date, or that end before they start, are alone.
    """
    return _with_groups(repair_jobs.select(*JOB_COLUMNS).repartition(*BIKE_OF_CUSTOMER).distinct(), F.lit(True))


def _with_groups(rows: DataFrame, is_job: Column) -> DataFrame:
    """Add the first and last day of each job's group; other rows get their own days."""
    proper = is_job & F.coalesce(F.col("end_date") >= F.col("start_date"), F.lit(False))
    in_order = Window.partitionBy(*BIKE_OF_CUSTOMER, "proper").orderBy("start_date", "end_date")
    open_until = F.max("end_date").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.coalesce(F.col("start_date") <= open_until, F.lit(False)), 0).otherwise(1)
    together = Window.partitionBy(*BIKE_OF_CUSTOMER, "proper", "group")
    grouped = rows.withColumn("proper", proper).withColumn("apart", apart).withColumn("group", F.sum("apart").over(in_order))
    days = {"first_day": F.min("start_date").over(together), "last_day": F.max("end_date").over(together)}
    return grouped.withColumns({c: F.when(F.col("proper"), day).otherwise(F.col(own)) for (c, day), own in zip(days.items(), JOB_COLUMNS[2:])}).drop(
        "proper", "apart", "group")


def merge_overlapping(repair_jobs: DataFrame, repair_parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(jobs, lines) after overlapping jobs of a customer's bike became one job with all their lines.

    Jobs carry ``merged_jobs``, how many they were made from. Lines that then share their key are summed;
    lines that name no job keep their key. A merged job stays with its customer's bike, so jobs and lines
    are moved there once.
    """
    groups = overlapping_groups(repair_jobs)
    new_key = ["customer_id", "bike_code", F.col("first_day").alias("start_date"), F.col("last_day").alias("end_date")]
    jobs = groups.select(*new_key).groupBy(*JOB_COLUMNS).agg(F.count(F.lit(1)).alias("merged_jobs"))
    rows = lines_with_jobs(repair_parts, repair_jobs).repartition(*BIKE_OF_CUSTOMER).distinct()
    of_job = lambda day: F.max(F.when(F.col("is_job"), F.col(day))).over(Window.partitionBy(*JOB_COLUMNS))
    lines = (
        _with_groups(rows, F.col("is_job")).withColumns({"first_day": of_job("first_day"), "last_day": of_job("last_day")})
        .filter(~F.col("is_job"))
        .select("customer_id", "bike_code", F.coalesce("first_day", "start_date").alias("start_date"),
                F.coalesce("last_day", "end_date").alias("end_date"), "part_code", "quantity")
        .groupBy(*LINE_COLUMNS).agg(F.sum("quantity").cast("int").alias("quantity"))
    )
    return jobs, lines
