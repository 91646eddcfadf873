"""Sketch summaries, bike families, late-request quarantine and the two models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeshop.operators import approx, families, models, ordered
from spokeshop.plans.outputs import out_folder, write
from spokeshop.session import checkpoint_root
from spokeshop.sources import read_table, read_tables


def approx_customers_per_type(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path, ["repair_jobs", "bikes"])
    return approx.approx_customers_per_type(t["repair_jobs"], t["bikes"])


def approx_quantity_quantiles(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path, ["repair_parts", "parts"])
    return approx.approx_quantity_quantiles(t["repair_parts"], t["parts"])


def heavy_hitter_parts(spark: SparkSession, path: str) -> DataFrame:
    return approx.heavy_hitter_parts(read_table(spark, path, "repair_parts"))


def compatibility_components(spark: SparkSession, path: str) -> DataFrame:
    checkpoint_root(spark)
    t = read_tables(spark, path, ["bikes", "parts", "compatibility"])
    return families.bike_families(t["bikes"], t["parts"], t["compatibility"])


def late_request_quarantine(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Requests lagging over an hour behind earlier ones, written to a quarantine table."""
    checkpoint_root(spark)
    folder = out_folder(spark, "late_request_quarantine", out)
    late = ordered.late_requests(read_table(spark, path, "part_requests"))
    return write(late, folder, "quarantine")


def repair_duration_model(spark: SparkSession, path: str) -> DataFrame:
    checkpoint_root(spark)
    t = read_tables(spark, path, ["repair_jobs", "repair_parts", "bikes"])
    return models.repair_duration_model(t["repair_jobs"], t["repair_parts"], t["bikes"])


def part_demand_forecast(spark: SparkSession, path: str, horizon: int = 3) -> DataFrame:
    """Forecast quantity per catalog part for the months after the repair history."""
    checkpoint_root(spark)
    t = read_tables(spark, path, ["repair_parts", "parts", "repair_jobs"])
    demand = models.monthly_part_demand(t["repair_parts"], t["repair_jobs"])
    return models.forecast_part_demand(demand, t["parts"], horizon=horizon)


LATE_REQUEST_QUARANTINE_SQL = """
SELECT seq, requested_at, (epoch_us(prev) - epoch_us(requested_at)) // 1000000 AS lag_seconds
FROM (SELECT seq, requested_at,
             MAX(requested_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM (SELECT DISTINCT seq, requested_at FROM part_requests))
WHERE epoch_us(prev) - epoch_us(requested_at) > 3600000000
"""

HEAVY_HITTER_PARTS_SQL = """
SELECT part_code, COUNT(*) / SUM(COUNT(*)) OVER () AS share FROM (SELECT DISTINCT * FROM repair_parts)
GROUP BY part_code QUALIFY share >= 0.01
"""
