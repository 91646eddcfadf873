"""Operational analytics over a folder of shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeshop.operators import analytics as A
from spokeshop.sources import read_table, read_tables


def _t(spark, path, *names):
    return read_tables(spark, path, names)


def monthly_parts_revenue(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path, "repair_jobs", "repair_parts", "parts")
    return A.monthly_parts_revenue(t["repair_jobs"], t["repair_parts"], t["parts"])


def manufacturer_revenue(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path, "repair_parts", "parts", "manufacturers")
    return A.manufacturer_revenue(t["repair_parts"], t["parts"], t["manufacturers"])


def customer_spend(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path, "repair_jobs", "repair_parts", "parts")
    return A.customer_spend(t["repair_jobs"], t["repair_parts"], t["parts"])


def bike_type_repair_stats(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path, "repair_jobs", "repair_parts", "parts", "bikes")
    return A.bike_type_repair_stats(t["repair_jobs"], t["repair_parts"], t["parts"], t["bikes"])


def top_parts_per_bike_type(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path, "repair_parts", "bikes")
    return A.top_parts_per_bike_type(t["repair_parts"], t["bikes"])


def customer_profile(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path, "customers", "customer_names", "phone_numbers", "addresses", "zip_codes")
    return A.customer_profile(t["customers"], t["customer_names"], t["phone_numbers"], t["addresses"], t["zip_codes"])


def city_repair_volume(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path, "repair_jobs", "addresses", "zip_codes")
    return A.city_repair_volume(t["repair_jobs"], t["addresses"], t["zip_codes"])


def repeat_repair_intervals(spark: SparkSession, path: str) -> DataFrame:
    return A.repeat_repair_intervals(read_table(spark, path, "repair_jobs"))


def workshop_daily_load(spark: SparkSession, path: str) -> DataFrame:
    return A.workshop_daily_load(read_table(spark, path, "repair_jobs"))


def rework_rate(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path, "repair_jobs", "bikes")
    return A.rework_rate(t["repair_jobs"], t["bikes"])


def churned_customers(spark: SparkSession, path: str) -> DataFrame:
    return A.churned_customers(read_table(spark, path, "repair_jobs"))


def cohort_retention(spark: SparkSession, path: str) -> DataFrame:
    return A.cohort_retention(read_table(spark, path, "repair_jobs"))


def seasonal_repair_profile(spark: SparkSession, path: str) -> DataFrame:
    return A.seasonal_repair_profile(read_table(spark, path, "repair_jobs"))


def parts_used_together(spark: SparkSession, path: str) -> DataFrame:
    return A.parts_used_together(read_table(spark, path, "repair_parts"))


def job_cost_percentiles(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path, "repair_jobs", "repair_parts", "parts", "bikes")
    return A.job_cost_percentiles(t["repair_jobs"], t["repair_parts"], t["parts"], t["bikes"])


def compatibility_coverage(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path, "parts", "compatibility", "bikes", "repair_parts")
    return A.compatibility_coverage(t["parts"], t["compatibility"], t["bikes"], t["repair_parts"])


def shared_phone_numbers(spark: SparkSession, path: str) -> DataFrame:
    return A.shared_phone_numbers(read_table(spark, path, "phone_numbers"))


def email_domain_counts(spark: SparkSession, path: str) -> DataFrame:
    return A.email_domain_counts(read_table(spark, path, "customers"))


def catalog_summary(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path, "manufacturers", "bikes", "parts")
    return A.catalog_summary(t["manufacturers"], t["bikes"], t["parts"])


def parts_per_job(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path, "repair_jobs", "repair_parts")
    return A.parts_per_job(t["repair_jobs"], t["repair_parts"])


def canonical_bike_types(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path, "bikes", "repair_jobs")
    return A.canonical_bike_types(t["bikes"], t["repair_jobs"])


_JOBS = """(SELECT DISTINCT customer_id, bike_code, start_date, end_date FROM repair_jobs
   WHERE customer_id IS NOT NULL AND bike_code IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL)"""

_COSTED = f"""(SELECT j.*, COALESCE((SELECT SUM(p.unit_price::BIGINT * r.quantity)
     FROM (SELECT DISTINCT * FROM repair_parts) r JOIN parts p ON p.part_code = r.part_code
     WHERE r.customer_id = j.customer_id AND r.bike_code = j.bike_code AND r.start_date = j.start_date
       AND r.end_date = j.end_date), 0)::DECIMAL(10,2) AS cost FROM {_JOBS} j)"""

MONTHLY_PARTS_REVENUE_SQL = f"""
SELECT date_trunc('month', start_date)::DATE AS month, COUNT(*)::BIGINT AS jobs, SUM(cost)::DECIMAL(18,2) AS parts_revenue
FROM {_COSTED} c GROUP BY 1
"""

MANUFACTURER_REVENUE_SQL = """
SELECT p.manufacturer_id, (SELECT m.name FROM manufacturers m WHERE m.manufacturer_id = p.manufacturer_id) AS name,
       COUNT(*)::BIGINT AS lines, COALESCE(SUM(r.quantity), 0)::BIGINT AS units,
       COALESCE(SUM(p.unit_price::BIGINT * r.quantity), 0)::DECIMAL(18,2) AS revenue
FROM (SELECT DISTINCT * FROM repair_parts) r JOIN parts p ON p.part_code = r.part_code
GROUP BY p.manufacturer_id
"""

CUSTOMER_SPEND_SQL = f"""
SELECT customer_id, COUNT(*)::BIGINT AS jobs, SUM(cost)::DECIMAL(18,2) AS total_cost,
       MIN(start_date) AS first_start, MAX(start_date) AS last_start
FROM {_COSTED} c GROUP BY customer_id
"""

BIKE_TYPE_REPAIR_STATS_SQL = f"""
SELECT b.bike_type, COUNT(*)::BIGINT AS jobs, COUNT(DISTINCT c.bike_code)::BIGINT AS bikes, AVG(c.cost::DOUBLE) AS avg_cost
FROM {_COSTED} c JOIN bikes b ON b.bike_code = c.bike_code GROUP BY b.bike_type
"""

TOP_PARTS_PER_BIKE_TYPE_SQL = """
WITH q AS (SELECT b.bike_type, r.part_code, COALESCE(SUM(r.quantity), 0)::BIGINT AS quantity
           FROM (SELECT DISTINCT * FROM repair_parts) r JOIN bikes b ON b.bike_code = r.bike_code
           WHERE b.bike_type IS NOT NULL GROUP BY ALL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY bike_type ORDER BY quantity DESC, part_code) AS rank FROM q)
SELECT bike_type, rank::INTEGER AS rank, part_code, quantity FROM r WHERE rank <= 3
"""

CUSTOMER_PROFILE_SQL = """
WITH c AS (SELECT customer_id, MIN(email) AS email FROM customers GROUP BY customer_id),
a AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id
        ORDER BY street NULLS LAST, civic_number NULLS LAST, zip_code NULLS LAST, country NULLS LAST) AS rn
      FROM addresses) WHERE rn = 1)
SELECT c.customer_id, c.email, n.first_name, n.last_name,
       COALESCE((SELECT list_sort(list(DISTINCT p.phone_number)) FROM phone_numbers p
                 WHERE p.customer_id = c.customer_id AND p.phone_number IS NOT NULL), []) AS phones,
       a.street, a.civic_number, a.zip_code, a.country,
       (SELECT MIN(z.city) FROM zip_codes z WHERE z.zip_code = a.zip_code AND z.country = a.country) AS city
FROM c LEFT JOIN customer_names n ON n.customer_id = c.customer_id
LEFT JOIN a ON a.customer_id = c.customer_id
"""

CITY_REPAIR_VOLUME_SQL = f"""
WITH places AS (SELECT DISTINCT a.customer_id, z.country, z.city FROM addresses a
                JOIN zip_codes z ON z.zip_code = a.zip_code AND z.country = a.country)
SELECT p.country, p.city, COUNT(*)::BIGINT AS jobs, COUNT(DISTINCT j.customer_id)::BIGINT AS customers
FROM {_JOBS} j JOIN places p ON p.customer_id = j.customer_id GROUP BY p.country, p.city
"""

REPEAT_REPAIR_INTERVALS_SQL = f"""
SELECT customer_id, bike_code, start_date, end_date, prev_end, (start_date - prev_end)::INTEGER AS gap_days
FROM (SELECT customer_id, bike_code, start_date, end_date,
             LAG(end_date) OVER (PARTITION BY customer_id, bike_code ORDER BY start_date, end_date) AS prev_end
      FROM {_JOBS} j) x
WHERE prev_end IS NOT NULL
"""

WORKSHOP_DAILY_LOAD_SQL = f"""
WITH days AS (SELECT unnest(generate_series(DATE '2019-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS day),
j AS (SELECT * FROM {_JOBS} x WHERE end_date >= start_date)
SELECT d.day,
       (SELECT COUNT(*) FROM j WHERE j.start_date <= d.day AND d.day <= j.end_date)::BIGINT AS open_jobs,
       (SELECT COUNT(*) FROM j WHERE j.start_date = d.day)::BIGINT AS starting
FROM days d
"""

REWORK_RATE_SQL = f"""
WITH j AS (SELECT * FROM {_JOBS} x),
f AS (SELECT j.*, EXISTS (SELECT 1 FROM j k WHERE k.customer_id = j.customer_id AND k.bike_code = j.bike_code
                          AND k.start_date > j.start_date AND k.start_date <= j.end_date + 30) AS reworked FROM j)
SELECT b.bike_type, COUNT(*)::BIGINT AS jobs, COUNT(*) FILTER (WHERE reworked)::BIGINT AS reworked,
       COUNT(*) FILTER (WHERE reworked) / COUNT(*) AS rate
FROM f JOIN bikes b ON b.bike_code = f.bike_code GROUP BY b.bike_type
"""

CHURNED_CUSTOMERS_SQL = f"""
SELECT customer_id, MAX(start_date) AS last_start, (DATE '2025-12-31' - MAX(start_date))::INTEGER AS days_idle
FROM {_JOBS} j GROUP BY customer_id HAVING DATE '2025-12-31' - MAX(start_date) > 365
"""

COHORT_RETENTION_SQL = f"""
WITH v AS (SELECT DISTINCT customer_id, year(start_date) AS year FROM {_JOBS} j),
c AS (SELECT customer_id, MIN(year) AS cohort_year FROM v GROUP BY customer_id)
SELECT c.cohort_year::INTEGER AS cohort_year, v.year::INTEGER AS year, COUNT(*)::BIGINT AS customers
FROM v JOIN c USING (customer_id) GROUP BY ALL
"""

SEASONAL_REPAIR_PROFILE_SQL = f"""
SELECT month(start_date)::INTEGER AS month, COUNT(*)::BIGINT AS jobs,
       COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM {_JOBS} j GROUP BY 1
"""

PARTS_USED_TOGETHER_SQL = """
WITH f AS (SELECT DISTINCT customer_id, bike_code, start_date, end_date, part_code FROM repair_parts)
SELECT a.part_code AS part_a, b.part_code AS part_b, COUNT(*)::BIGINT AS jobs
FROM f a JOIN f b ON a.customer_id = b.customer_id AND a.bike_code = b.bike_code
 AND a.start_date = b.start_date AND a.end_date = b.end_date AND a.part_code < b.part_code
GROUP BY 1, 2 HAVING COUNT(*) >= 10
"""

JOB_COST_PERCENTILES_SQL = f"""
WITH c AS (SELECT b.bike_type, x.cost FROM {_COSTED} x JOIN bikes b ON b.bike_code = x.bike_code),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY bike_type ORDER BY cost) AS pos,
             COUNT(*) OVER (PARTITION BY bike_type) AS n FROM c)
SELECT bike_type, MAX(n)::BIGINT AS jobs,
       MIN(cost) FILTER (WHERE pos = ceil(n * 50 / 100.0)) AS p50_cost,
       MIN(cost) FILTER (WHERE pos = ceil(n * 90 / 100.0)) AS p90_cost
FROM r GROUP BY bike_type
"""

COMPATIBILITY_COVERAGE_SQL = """
SELECT p.part_code,
  (SELECT COUNT(DISTINCT c.bike_code) FROM compatibility c WHERE c.part_code = p.part_code
     AND c.bike_code IN (SELECT bike_code FROM bikes))::BIGINT AS compatible_bikes,
  (SELECT COUNT(DISTINCT r.bike_code) FROM repair_parts r WHERE r.part_code = p.part_code
     AND r.bike_code IN (SELECT bike_code FROM bikes))::BIGINT AS fitted_bikes
FROM parts p
"""

_NORMAL_PHONE = ("CASE WHEN regexp_full_match(replace(phone_number, ' ', ''), '[0-9]{8}') "
                 "THEN '+45' || replace(phone_number, ' ', '') ELSE replace(phone_number, ' ', '') END")

SHARED_PHONE_NUMBERS_SQL = f"""
SELECT phone_number, COUNT(*)::BIGINT AS customers, list_sort(list(customer_id)) AS customer_ids
FROM (SELECT DISTINCT {_NORMAL_PHONE} AS phone_number, customer_id FROM phone_numbers WHERE phone_number IS NOT NULL)
GROUP BY phone_number HAVING COUNT(*) > 1
"""

EMAIL_DOMAIN_COUNTS_SQL = """
SELECT domain, COUNT(DISTINCT customer_id)::BIGINT AS customers FROM (
  SELECT customer_id, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS e FROM customers) x,
  LATERAL (SELECT CASE WHEN contains(e, '@') THEN split_part(e, '@', -1) END AS domain)
WHERE domain IS NOT NULL GROUP BY domain
"""

CATALOG_SUMMARY_SQL = """
SELECT m.manufacturer_id, m.name,
  (SELECT COUNT(*) FROM bikes b WHERE b.manufacturer_id = m.manufacturer_id)::BIGINT AS bikes,
  (SELECT COUNT(*) FROM parts p WHERE p.manufacturer_id = m.manufacturer_id)::BIGINT AS parts,
  (SELECT COUNT(unit_price) FROM parts p WHERE p.manufacturer_id = m.manufacturer_id)::BIGINT AS priced_parts,
  (SELECT MIN(unit_price) FROM parts p WHERE p.manufacturer_id = m.manufacturer_id) AS min_price,
  (SELECT MAX(unit_price) FROM parts p WHERE p.manufacturer_id = m.manufacturer_id) AS max_price
FROM manufacturers m
"""

PARTS_PER_JOB_SQL = f"""
SELECT j.customer_id, j.bike_code, j.start_date, j.end_date,
       COUNT(DISTINCT r.part_code)::BIGINT AS parts, COALESCE(SUM(r.quantity), 0)::BIGINT AS units
FROM {_JOBS} j LEFT JOIN (SELECT DISTINCT * FROM repair_parts) r
  ON r.customer_id = j.customer_id AND r.bike_code = j.bike_code AND r.start_date = j.start_date AND r.end_date = j.end_date
GROUP BY ALL
"""

_CANON = ("upper(substr(regexp_replace(bike_type, '^\\s+|\\s+$', '', 'g'), 1, 1)) || "
          "lower(substr(regexp_replace(bike_type, '^\\s+|\\s+$', '', 'g'), 2))")

CANONICAL_BIKE_TYPES_SQL = f"""
WITH t AS (SELECT bike_code, bike_type, {_CANON} AS canonical FROM bikes)
SELECT canonical AS bike_type, COUNT(DISTINCT bike_type)::BIGINT AS variants, COUNT(*)::BIGINT AS bikes,
       (SELECT COUNT(*) FROM {_JOBS} j WHERE j.bike_code IN
          (SELECT u.bike_code FROM t u WHERE u.canonical IS NOT DISTINCT FROM t.canonical))::BIGINT AS jobs
FROM t GROUP BY canonical
"""
