"""Forecasting part demand, repair durations and customers' returns from past repairs.

All models are grouped statistics that Spark computes in one or two aggregations:
medians of similar past jobs for durations, and a level-times-season forecast for
monthly part demand. Medians use an exact percentile over at most 15 distinct day values,
so memory per group stays fixed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeshop.operators.jobs import JOB_COLUMNS, distinct_jobs, distinct_lines

PARENT_ROWS = 30
MAX_DAYS = 14
TEST_START = dt.date(2025, 1, 1)
TEST_END = dt.date(2025, 12, 31)

# Groups of similar jobs, each level inside the next; the last one holds all jobs.
LEVELS = (
    ("bike_type", "month", "n_parts", "units_log"),
    ("bike_type", "n_parts", "units_log"),
    ("n_parts", "units_log"),
)


def job_features(repair_jobs: DataFrame, repair_parts: DataFrame, bikes: DataFrame) -> DataFrame:
    """Each job's days, bike type, start month, number of different parts and magnitude of units."""
    per_job = distinct_lines(repair_parts).groupBy(*JOB_COLUMNS).agg(
        F.count_distinct("part_code").alias("n_parts"),
        F.coalesce(F.sum(F.col("quantity").cast("long")), F.lit(0)).alias("units"),
    )
    return (
        distinct_jobs(repair_jobs)
        .join(bikes.select("bike_code", "bike_type"), "bike_code", "left")
        .join(per_job, JOB_COLUMNS, "left")
        .select(
            *JOB_COLUMNS,
            F.datediff("end_date", "start_date").alias("days"),
            F.coalesce("bike_type", F.lit("")).alias("bike_type"),
            F.month("start_date").alias("month"),
            F.coalesce("n_parts", F.lit(0)).alias("n_parts"),
            F.floor(F.log2(F.greatest(F.coalesce("units", F.lit(0)), F.lit(0)) + 1)).alias("units_log"),
        )
    )


def repair_duration_model(repair_jobs: DataFrame, repair_parts: DataFrame, bikes: DataFrame,
                          test_start: dt.date = TEST_START, test_end: dt.date = TEST_END,
                          max_days: int = MAX_DAYS, parent_rows: int = PARENT_ROWS) -> DataFrame:
    """Predicted days for each test job, learned from jobs that started before ``test_start``.

    From all jobs down to the most specific group, the prediction is the mean of the group's
    median days, weighted by its training jobs, and the wider group's prediction, weighted as
    ``parent_rows`` jobs. It is rounded to whole days at the end.
    """
    # Written once to the checkpoint folder: every level of the model reads the same features.
    feats = job_features(repair_jobs, repair_parts, bikes).filter(F.col("days").between(0, max_days)).checkpoint()
    train = feats.filter(F.col("start_date") < F.lit(test_start))
    out = feats.filter(F.col("start_date").between(F.lit(test_start), F.lit(test_end)))
    overall = train.agg(F.percentile("days", 0.5)).first()[0]
    out = out.withColumn("predicted", F.lit(float(overall or 0)))
    for level in reversed(LEVELS):
        groups = train.groupBy(*level).agg(F.percentile("days", 0.5).alias("_median"), F.count(F.lit(1)).alias("_jobs"))
        blended = (F.col("_median") * F.col("_jobs") + F.col("predicted") * parent_rows) / (F.col("_jobs") + parent_rows)
        out = (
            out.join(groups, list(level), "left")
            .withColumn("predicted", F.coalesce(blended, "predicted"))
            .drop("_median", "_jobs")
        )
    return out.select(*JOB_COLUMNS, F.round("predicted").cast("double").alias("predicted_days"))


def monthly_part_demand(repair_parts: DataFrame, repair_jobs: DataFrame) -> DataFrame:
    """Quantity fitted per part and month of job start, over lines of known jobs."""
    jobs = distinct_jobs(repair_jobs)
    return (
        distinct_lines(repair_parts)
        .join(jobs, JOB_COLUMNS, "left_semi")
        .groupBy("part_code", F.trunc("start_date", "month").alias("month"))
        .agg(F.coalesce(F.sum(F.col("quantity").cast("long")), F.lit(0)).alias("quantity"))
    )


def forecast_part_demand(demand: DataFrame, parts: DataFrame, history_end: dt.date | None = None,
                         horizon: int = 3) -> DataFrame:
    """Forecast each catalog part's monthly quantity for ``horizon`` months after the history.

    forecast = level x season: level is the part's mean monthly quantity over the last
    twelve months of history (months without use count as zero); season is the shop-wide
    quantity of that calendar month relative to the average month. A part without recent use
    has level 0. Without any history there is no month to forecast from, and no row.
    """
    demand = demand.join(parts.select("part_code"), "part_code", "left_semi")
    if history_end is not None:
        demand = demand.filter(F.col("month") <= F.lit(history_end))
    # One row per part and month; written once because level and season both read it.
    demand = demand.checkpoint()
    last = demand.agg(F.max("month")).first()[0]
    if last is None:
        return demand.select("part_code", "month", F.lit(None).cast("double").alias("forecast_quantity")).limit(0)
    recent = demand.filter(F.col("month") > F.add_months(F.lit(last), -12))
    level = recent.groupBy("part_code").agg((F.sum("quantity") / F.lit(12.0)).alias("level"))
    by_month = demand.groupBy("month").agg(F.sum("quantity").alias("q"))
    all_avg = by_month.agg(F.avg("q")).first()[0] or 1.0
    season = by_month.groupBy(F.month("month").alias("moy")).agg((F.avg("q") / F.lit(float(all_avg))).alias("season"))
    ahead = F.explode(F.array(*[F.add_months(F.lit(last), k) for k in range(1, horizon + 1)]))
    return (
        parts.select("part_code").dropna().distinct().join(level, "part_code", "left")
        .select("part_code", F.coalesce("level", F.lit(0.0)).alias("level"), ahead.alias("month"))
        .withColumn("moy", F.month("month"))
        .join(season, "moy", "left")
        .select("part_code", "month", (F.col("level") * F.coalesce("season", F.lit(1.0))).alias("forecast_quantity"))
    )


def visits_before(jobs: DataFrame, day: F.Column) -> DataFrame:
    """Each customer's jobs that started before a day, as a number and as its magnitude."""
    visits = jobs.filter(F.col("start_date") < day).groupBy("customer_id").agg(F.count(F.lit(1)).alias("visits"))
    return visits.withColumn("magnitude", F.floor(F.log2("visits")))


def customer_return_model(repair_jobs: DataFrame, as_of: dt.date, parent_rows: int = PARENT_ROWS) -> DataFrame:
    """The chance that each customer has a job in the year from ``as_of``.

    It is the share of customers with as many jobs a year earlier who came back within that year. Few
    customers say little, so the share is blended with that of customers with about as many jobs, and that
    with the share of all, weighted as ``parent_rows`` customers. No job from ``as_of`` on is used.
    """
    jobs = distinct_jobs(repair_jobs).filter(F.col("start_date") < F.lit(as_of))
    year_before = F.add_months(F.lit(as_of), -12)
    returned = jobs.filter(F.col("start_date") >= year_before).select("customer_id", F.lit(1).alias("returned")).distinct()
    shares = (
        visits_before(jobs, year_before).join(returned, "customer_id", "left")
        .groupBy("visits", "magnitude").agg(F.count("returned").alias("came"), F.count(F.lit(1)).alias("customers"))
    )
    came, customers = shares.agg(F.sum("came"), F.sum("customers")).first()
    out = visits_before(jobs, F.lit(as_of)).withColumn("return_probability", F.lit(came / customers if customers else 0.5))
    for level in ("magnitude", "visits"):
        alike = shares.groupBy(level).agg(F.sum("came").alias("came"), F.sum("customers").alias("customers"))
        blended = (F.coalesce("came", F.lit(0)) + F.col("return_probability") * parent_rows) / (F.coalesce("customers", F.lit(0)) + parent_rows)
        out = out.join(alike, level, "left").withColumn("return_probability", blended).drop("came", "customers")
    return out.select("customer_id", "return_probability")
