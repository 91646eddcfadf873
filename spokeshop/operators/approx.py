"""Sketch-based summaries: distinct customers, median quantities and heavy-hitter parts.

HyperLogLog and quantile sketches merge partially on every partition, so their memory
stays fixed however large a group grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeshop.operators.jobs import distinct_jobs, distinct_lines

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: relative rank error is 1 / accuracy.
QUANTILE_ACCURACY = 10000


def approx_customers_per_type(repair_jobs: DataFrame, bikes: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return (
        distinct_jobs(repair_jobs)
        .join(bikes.select("bike_code", "bike_type"), "bike_code")
        .groupBy("bike_type")
        .agg(F.approx_count_distinct("customer_id", rsd).alias("customers"))
    )


def approx_quantity_quantiles(repair_parts: DataFrame, parts: DataFrame,
                              accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    lines = (
        distinct_lines(repair_parts)
        .filter(F.col("quantity").isNotNull())
        .join(parts.select("part_code"), "part_code", "left_semi")
    )
    return lines.groupBy("part_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("quantity", 0.5, accuracy).cast("int").alias("median_quantity"),
    )


def heavy_hitter_parts(repair_parts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Parts on at least ``min_share`` of all distinct lines, with their exact share.

    Counting per part is a plain partial aggregate, so the shares are exact; the total is a
    sum of its own.
    """
    per_part = distinct_lines(repair_parts).groupBy("part_code").agg(F.count(F.lit(1)).alias("n"))
    share = F.col("n") / per_part.agg(F.sum("n")).scalar()
    return per_part.select("part_code", share.alias("share")).filter(F.col("share") >= F.lit(min_share))
