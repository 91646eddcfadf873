"""Views kept current by streaming aggregation: jobs per bike, and requests per hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeshop.operators.jobs import JOB_COLUMNS
from spokeshop.plans.outputs import out_folder
from spokeshop.streaming.sources import latest_per_key, run_until_caught_up, stream_table, write_batch


def streaming_repair_counts(spark: SparkSession, path: str, out: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct jobs per bike code, maintained as repair jobs stream in.

    Deduplication state remembers every job seen, so an exact repeat arriving in a later
    micro-batch is not counted again; each batch's changed counts are written and the
    view is their latest value per bike.
    """
    folder = out_folder(spark, "streaming_repair_counts", out)
    jobs = stream_table(spark, path, "repair_jobs", max_files_per_trigger).select(*JOB_COLUMNS).dropna()
    counts = jobs.dropDuplicates(JOB_COLUMNS).groupBy("bike_code").agg(F.count(F.lit(1)).alias("repairs"))
    run_until_caught_up(counts, lambda df, bid: write_batch(df, f"{folder}/updates", bid), f"{folder}/checkpoint")
    return latest_per_key(spark, f"{folder}/updates", ["bike_code"], ["repairs"])


def request_hourly_counts(spark: SparkSession, path: str, out: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Requests and requested units per hour of requested_at, from the request stream.

    Redelivered rows (same seq) count once and late rows update the hour they carry, however
    late they are; so the state remembers every seq.
    """
    folder = out_folder(spark, "request_hourly_counts", out)
    reqs = stream_table(spark, path, "part_requests", max_files_per_trigger).select("seq", "requested_at", "quantity")
    c = F.col("requested_at")
    # The hour from the wall-clock fields, so no session time zone can move it.
    hour = F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0)).alias("hour")
    hourly = reqs.dropDuplicates(["seq"]).groupBy(hour).agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum(F.col("quantity").cast("long")), F.lit(0)).alias("units"),
    ).select("hour", "requests", "units")
    run_until_caught_up(hourly, lambda df, bid: write_batch(df, f"{folder}/updates", bid), f"{folder}/checkpoint")
    return latest_per_key(spark, f"{folder}/updates", ["hour"], ["requests", "units"])


STREAMING_REPAIR_COUNTS_SQL = """
SELECT bike_code, COUNT(*)::BIGINT AS repairs
FROM (SELECT DISTINCT customer_id, bike_code, start_date, end_date FROM repair_jobs
      WHERE customer_id IS NOT NULL AND bike_code IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL)
GROUP BY bike_code
"""

REQUEST_HOURLY_COUNTS_SQL = """
SELECT date_trunc('hour', requested_at) AS hour, COUNT(*)::BIGINT AS requests, COALESCE(SUM(quantity), 0)::BIGINT AS units
FROM (SELECT DISTINCT * FROM part_requests) GROUP BY 1
"""
