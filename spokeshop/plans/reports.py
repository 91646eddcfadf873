"""The five standard reports, the three views and job costing, run over a folder of tables.

Each ``*_SQL`` constant states the same result in DuckDB SQL over views named after the
tables; the tests compare the Spark job with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeshop.operators import jobs, reports
from spokeshop.sources import read_table, read_tables


def repeat_customers(spark: SparkSession, path: str) -> DataFrame:
    return reports.repeat_customers(read_table(spark, path, "repair_jobs"))


def unused_parts(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path, ["parts", "repair_parts"])
    return reports.unused_parts(t["parts"], t["repair_parts"])


def part_usage(spark: SparkSession, path: str, first_day=reports.DEFAULT_FIRST_DAY,
               last_day=reports.DEFAULT_LAST_DAY) -> DataFrame:
    t = read_tables(spark, path, ["repair_parts", "parts"])
    return reports.part_usage(t["repair_parts"], t["parts"], first_day, last_day)


def repair_counts(spark: SparkSession, path: str) -> DataFrame:
    return reports.repair_counts(read_table(spark, path, "repair_jobs"))


def max_repairs_per_type(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path, ["repair_jobs", "bikes"])
    return reports.max_repairs_per_type(t["repair_jobs"], t["bikes"])


def ranked_top_bikes(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path, ["repair_jobs", "bikes"])
    return reports.ranked_top_bikes(t["repair_jobs"], t["bikes"])


def most_repaired_per_type(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path, ["repair_jobs", "bikes"])
    return reports.most_repaired_per_type(t["repair_jobs"], t["bikes"])


def own_brand_bikes(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path, ["compatibility", "bikes", "parts"])
    return reports.own_brand_bikes(t["compatibility"], t["bikes"], t["parts"])


def job_costs(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path, ["repair_jobs", "repair_parts", "parts"])
    return jobs.job_costs(t["repair_jobs"], t["repair_parts"], t["parts"])


def job_cost_lookup(spark: SparkSession, path: str) -> DataFrame:
    """The cost function applied to every job key named by the add-part requests."""
    t = read_tables(spark, path, ["part_requests", "repair_parts", "parts"])
    return jobs.cost_of_keys(t["part_requests"], t["repair_parts"], t["parts"])


def jobs_over_cap(spark: SparkSession, path: str, cap: int = 100000) -> DataFrame:
    return jobs.jobs_over_cap(job_costs(spark, path), cap)


def job_durations(spark: SparkSession, path: str) -> DataFrame:
    return jobs.job_durations(read_table(spark, path, "repair_jobs"))


def line_costs(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path, ["repair_parts", "parts"])
    return jobs.line_costs(t["repair_parts"], t["parts"])


# Distinct jobs with no NULL key column, shared by the SQL statements below.
_JOBS = """(SELECT DISTINCT customer_id, bike_code, start_date, end_date FROM repair_jobs
   WHERE customer_id IS NOT NULL AND bike_code IS NOT NULL
     AND start_date IS NOT NULL AND end_date IS NOT NULL)"""

UNUSED_PARTS_SQL = """
SELECT p.part_code, p.manufacturer_id FROM parts p
WHERE NOT EXISTS (SELECT 1 FROM repair_parts r WHERE r.part_code = p.part_code)
"""

REPAIR_COUNTS_SQL = f"""
SELECT bike_code, COUNT(*)::BIGINT AS repairs FROM {_JOBS} j GROUP BY bike_code
"""

MAX_REPAIRS_PER_TYPE_SQL = f"""
SELECT b.bike_type, MAX(c.repairs)::BIGINT AS max_repairs
FROM (SELECT bike_code, COUNT(*) AS repairs FROM {_JOBS} j GROUP BY bike_code) c
JOIN bikes b ON b.bike_code = c.bike_code
GROUP BY b.bike_type
"""

RANKED_TOP_BIKES_SQL = f"""
WITH c AS (SELECT bike_code, COUNT(*) AS repairs FROM {_JOBS} j GROUP BY bike_code),
bc AS (SELECT b.bike_type, b.bike_code, b.manufacturer_id, c.repairs
       FROM c JOIN bikes b ON b.bike_code = c.bike_code WHERE b.bike_type IS NOT NULL)
SELECT bike_type, bike_code, manufacturer_id,
       (SELECT COUNT(*) FROM bc x WHERE x.bike_type = bc.bike_type AND x.repairs = bc.repairs
          AND x.bike_code <= bc.bike_code)::BIGINT AS tie_rank
FROM bc
WHERE repairs = (SELECT MAX(repairs) FROM bc y WHERE y.bike_type = bc.bike_type)
"""

MOST_REPAIRED_PER_TYPE_SQL = f"""
WITH c AS (SELECT bike_code, COUNT(*) AS repairs FROM {_JOBS} j GROUP BY bike_code),
bc AS (SELECT b.bike_type, b.bike_code, b.manufacturer_id, c.repairs,
              ROW_NUMBER() OVER (PARTITION BY b.bike_type ORDER BY c.repairs DESC, b.bike_code) AS rn
       FROM c JOIN bikes b ON b.bike_code = c.bike_code WHERE b.bike_type IS NOT NULL)
SELECT bike_type, bike_code, manufacturer_id FROM bc WHERE rn = 1 ORDER BY bike_type
"""

JOB_COSTS_SQL = f"""
SELECT j.customer_id, j.bike_code, j.start_date, j.end_date,
       CAST(COALESCE((SELECT SUM(p.unit_price::BIGINT * r.quantity)
                      FROM (SELECT DISTINCT * FROM repair_parts) r JOIN parts p ON r.part_code = p.part_code
                      WHERE r.customer_id = j.customer_id AND r.bike_code = j.bike_code
                        AND r.start_date = j.start_date AND r.end_date = j.end_date), 0)
            AS DECIMAL(10,2)) AS cost
FROM {_JOBS} j
"""

JOB_COST_LOOKUP_SQL = """
WITH k AS (SELECT DISTINCT customer_id, bike_code, start_date, end_date FROM part_requests),
a AS (SELECT r.customer_id, r.bike_code, r.start_date, r.end_date,
             SUM(p.unit_price::BIGINT * r.quantity) AS amount
      FROM (SELECT DISTINCT * FROM repair_parts) r JOIN parts p ON r.part_code = p.part_code
      GROUP BY ALL)
SELECT k.customer_id, k.bike_code, k.start_date, k.end_date,
       CAST(COALESCE(a.amount, 0) AS DECIMAL(10,2)) AS cost
FROM k LEFT JOIN a ON k.customer_id = a.customer_id AND k.bike_code = a.bike_code
  AND k.start_date = a.start_date AND k.end_date = a.end_date
"""

JOBS_OVER_CAP_SQL = f"SELECT * FROM ({JOB_COSTS_SQL}) WHERE cost > 100000"

JOB_DURATIONS_SQL = """
SELECT customer_id, bike_code, start_date, end_date, (end_date - start_date)::INTEGER AS days
FROM (SELECT DISTINCT customer_id, bike_code, start_date, end_date FROM repair_jobs)
"""

LINE_COSTS_SQL = """
SELECT r.customer_id, r.bike_code, r.start_date, r.end_date, r.part_code, r.quantity,
       p.unit_price, CAST(p.unit_price::BIGINT * r.quantity AS DECIMAL(10,2)) AS line_cost
FROM (SELECT DISTINCT * FROM repair_parts) r LEFT JOIN parts p ON r.part_code = p.part_code
"""
