"""Jobs over dated records: past prices, bike loads, customer deliveries and promised ends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from spokeshop.operators import history
from spokeshop.plans.outputs import out_folder, write
from spokeshop.sources import read_table, read_tables

# The last day of the data: jobs without an end are open until then.
AS_OF = dt.date(2025, 12, 31)


def job_cost_history(spark: SparkSession, path: str) -> DataFrame:
    """Parts cost of every repair job at the prices valid on its start date."""
    t = read_tables(spark, path, ["repair_jobs", "repair_parts", "part_prices"])
    return history.job_cost_history(t["repair_jobs"], t["repair_parts"], t["part_prices"])


def bike_type_drift(spark: SparkSession, path: str) -> DataFrame:
    """Bikes whose stored type changed from one load of the bikes table to the next."""
    return history.type_drift(read_table(spark, path, "bikes_history"))


def bike_versions(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Turn the loads of the bikes table into versions with validity dates, and write them."""
    folder = out_folder(spark, "bike_versions", out)
    return write(history.bike_versions(read_table(spark, path, "bikes_history")), folder, "bike_versions")


def conflicting_customer_merge(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Resolve all deliveries of customers to one row each, written as the customers table that the bulk load reads."""
    folder = out_folder(spark, "conflicting_customer_merge", out)
    return write(history.latest_emails(read_table(spark, path, "customer_loads")), folder, "customers")


def overdue_jobs(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Repair jobs that were or are still open after their planned end."""
    t = read_tables(spark, path, ["repair_jobs", "job_plans"])
    return history.overdue_jobs(t["repair_jobs"], t["job_plans"], as_of)


JOB_COST_HISTORY_SQL = """
WITH l AS (SELECT DISTINCT * FROM repair_parts),
priced AS (SELECT l.*, (SELECT unit_price FROM part_prices p WHERE p.part_code = l.part_code AND p.valid_from <= l.start_date
                        AND (p.valid_to IS NULL OR p.valid_to >= l.start_date) ORDER BY p.valid_from DESC LIMIT 1) AS price FROM l)
SELECT customer_id, bike_code, start_date, end_date,
       COALESCE((SELECT SUM(price::BIGINT * quantity) FROM priced p WHERE p.customer_id = j.customer_id AND p.bike_code = j.bike_code
                 AND p.start_date = j.start_date AND p.end_date = j.end_date), 0)::DECIMAL(10,2) AS cost
FROM (SELECT DISTINCT customer_id, bike_code, start_date, end_date FROM repair_jobs) j
WHERE customer_id IS NOT NULL AND bike_code IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
"""

BIKE_TYPE_DRIFT_SQL = """
WITH h AS (SELECT DISTINCT bike_code, loaded_on, bike_type FROM bikes_history)
SELECT n.bike_code, n.loaded_on, o.loaded_on AS previous_load, o.bike_type AS old_type, n.bike_type AS new_type
FROM h n JOIN h o ON o.bike_code = n.bike_code
 AND o.loaded_on = (SELECT MAX(loaded_on) FROM h p WHERE p.bike_code = n.bike_code AND p.loaded_on < n.loaded_on)
WHERE o.bike_type IS DISTINCT FROM n.bike_type
"""

BIKE_VERSIONS_SQL = """
WITH h AS (SELECT DISTINCT bike_code, bike_type, speed, weight, diameter, manufacturer_id, loaded_on FROM bikes_history),
firsts AS (SELECT * FROM h n WHERE NOT EXISTS (
    SELECT 1 FROM h o WHERE o.bike_code = n.bike_code
     AND o.loaded_on = (SELECT MAX(loaded_on) FROM h p WHERE p.bike_code = n.bike_code AND p.loaded_on < n.loaded_on)
     AND o.bike_type IS NOT DISTINCT FROM n.bike_type AND o.speed IS NOT DISTINCT FROM n.speed AND o.weight IS NOT DISTINCT FROM n.weight
     AND o.diameter IS NOT DISTINCT FROM n.diameter AND o.manufacturer_id IS NOT DISTINCT FROM n.manufacturer_id))
SELECT bike_code, bike_type, speed, weight, diameter, manufacturer_id, loaded_on AS valid_from,
       (SELECT MIN(loaded_on) - 1 FROM firsts n WHERE n.bike_code = f.bike_code AND n.loaded_on > f.loaded_on)::DATE AS valid_to
FROM firsts f
"""

CONFLICTING_CUSTOMER_MERGE_SQL = """
SELECT DISTINCT customer_id, (SELECT email FROM customer_loads e WHERE e.customer_id = c.customer_id AND email IS NOT NULL
                              ORDER BY loaded_on DESC, email LIMIT 1) AS email
FROM customer_loads c
"""

OVERDUE_JOBS_SQL = """
SELECT DISTINCT j.customer_id, j.bike_code, j.start_date, j.end_date, p.planned_end,
       (COALESCE(j.end_date, DATE '2025-12-31') - p.planned_end)::INT AS days_over
FROM repair_jobs j JOIN job_plans p USING (customer_id, bike_code, start_date)
WHERE COALESCE(j.end_date, DATE '2025-12-31') > p.planned_end
"""
