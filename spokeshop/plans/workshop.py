"""Jobs that plan the workshop and publish its repairs."""

from __future__ import annotations

import datetime as dt
import secrets
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeshop.operators import facts, identity, jobs, models, stands
from spokeshop.plans.outputs import out_folder, write, write_together
from spokeshop.sources.tables import read_table, read_tables, table_path

FACT_TABLES = ["repair_parts", "repair_jobs", "bikes", "parts", "addresses", "zip_codes"]


def assign_repair_stands(spark: SparkSession, path: str) -> DataFrame:
    """Give every repair job a workshop stand for its days, with as few stands as possible."""
    return stands.assign_stands(read_table(spark, path, "repair_jobs"))


def schedule_repairs(spark: SparkSession, path: str, count: int | None = None) -> DataFrame:
    """Schedule all repair jobs on a fixed number of stands and show how long each has to wait."""
    return stands.schedule_jobs(read_table(spark, path, "repair_jobs"), count)


def repair_line_facts(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Publish one wide table of repair lines, divided by month of start.

    Readers that filter on ``start_month`` (the first day of the month) skip the other months' files.
    """
    folder = out_folder(spark, "repair_line_facts", out)
    t = read_tables(spark, path, FACT_TABLES)
    lines = facts.repair_line_facts(*(t[name] for name in FACT_TABLES))
    by_month = lines.withColumn("start_month", F.trunc("start_date", "month"))
    # Rows of a month go to few files; a month that is too large for one task is split.
    target = table_path(folder, "repair_line_facts")
    by_month.hint("rebalance", "start_month").write.partitionBy("start_month").parquet(target)
    return spark.read.schema(by_month.schema).parquet(target).select(*lines.columns)


def pseudonymized_repairs(spark: SparkSession, path: str, secret: bytes | None = None, out: str | None = None) -> DataFrame:
    """Export jobs, lines and requests with a reference in place of each personal ID; return the jobs.

    Equal IDs get equal references in all three tables, and in later exports with the same
    ``secret``. By default the secret is random and forgotten, so exports can't be linked.
    """
    secret = secret or secrets.token_bytes(32)
    t = read_tables(spark, path, ["repair_jobs", "repair_parts", "part_requests"])
    folder = out_folder(spark, "pseudonymized_repairs", out)
    return write_together({name: identity.with_pseudonyms(df, secret) for name, df in t.items()}, folder)["repair_jobs"]


def repair_sales_cube(spark: SparkSession, path: str) -> DataFrame:
    """Summarize repairs, customers and parts sales by year, country and bike type with all subtotals."""
    names = ["repair_jobs", "repair_parts", "parts", "bikes", "addresses"]
    t = read_tables(spark, path, names)
    return facts.repair_sales_cube(*(t[name] for name in names))


def merge_overlapping_jobs(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Merge a customer's overlapping jobs on one bike into one job with all their parts; write both tables.

    Returns every resulting job with the number of jobs it was made from and its lines and units.
    """
    folder = out_folder(spark, "merge_overlapping_jobs", out)
    t = read_tables(spark, path, ["repair_jobs", "repair_parts"])
    merged, lines = jobs.merge_overlapping(t["repair_jobs"], t["repair_parts"])
    merged = write(merged, folder, "merged")
    lines = write_together({"repair_jobs": merged.select(*jobs.JOB_COLUMNS), "repair_parts": lines}, folder)["repair_parts"]
    totals = lines.groupBy(*jobs.JOB_COLUMNS).agg(F.count(F.lit(1)).alias("parts"), F.sum(F.col("quantity").cast("long")).alias("units"))
    return merged.join(totals, jobs.JOB_COLUMNS, "left").select(
        *jobs.JOB_COLUMNS, "merged_jobs", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("parts", "units")))


# Tables that hold customers' IDs, and those of them whose rows only describe the customer.
CUSTOMER_TABLES = ["customers", "customer_names", "phone_numbers", "addresses", "repair_jobs", "repair_parts",
                   "part_requests", "customer_loads", "job_plans"]
CONTACT_TABLES = ["customer_names", "phone_numbers", "addresses", "customer_loads"]


def erase_customers(spark: SparkSession, tables: Mapping[str, DataFrame], erased: DataFrame, out: str | None = None) -> DataFrame:
    """Erase the personal data of customers but keep their repairs under a new ID; write the nine tables.

    Returns how many rows of each table were removed and how many got a new ID.
    """
    # Every table asks for the list, which is kept only as long as the job runs.
    erased = erased.select("customer_id").distinct().persist()
    kept, tally = identity.erase_customers(tables, erased, CONTACT_TABLES)
    folder = out_folder(spark, "erase_customers", out)
    write_together(kept, folder)
    tally = write(tally, folder, "summary")
    erased.unpersist()
    return tally


def customer_return_model(spark: SparkSession, path: str, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """How likely each customer is to come back within the next year."""
    return models.customer_return_model(read_table(spark, path, "repair_jobs"), as_of)


REPAIR_LINE_FACTS_SQL = """
WITH a AS (SELECT customer_id, zip_code, country, ROW_NUMBER() OVER (PARTITION BY customer_id
             ORDER BY street NULLS LAST, civic_number NULLS LAST, zip_code NULLS LAST, country NULLS LAST) AS n FROM addresses)
SELECT l.customer_id, l.bike_code, l.start_date, l.end_date, l.part_code, l.quantity,
       EXISTS (SELECT 1 FROM repair_jobs j WHERE j.customer_id = l.customer_id AND j.bike_code = l.bike_code
               AND j.start_date = l.start_date AND j.end_date = l.end_date) AS job_known,
       b.bike_type, b.manufacturer_id AS bike_maker, p.manufacturer_id AS part_maker, a.country,
       (SELECT MIN(city) FROM zip_codes z WHERE z.zip_code = a.zip_code AND z.country = a.country) AS city,
       (p.unit_price::BIGINT * l.quantity)::DECIMAL(10,2) AS line_cost
FROM (SELECT DISTINCT * FROM repair_parts) l LEFT JOIN bikes b USING (bike_code) LEFT JOIN parts p USING (part_code)
LEFT JOIN a ON a.customer_id = l.customer_id AND a.n = 1
"""

_TIDY = "upper(left({t}, 1)) || lower(substr({t}, 2))".format(t="regexp_replace({c}, '^\\s+|\\s+$', '', 'g')")

REPAIR_SALES_CUBE_SQL = f"""
WITH a AS (SELECT customer_id, {_TIDY.format(c='country')} AS country, ROW_NUMBER() OVER (PARTITION BY customer_id
             ORDER BY street NULLS LAST, civic_number NULLS LAST, zip_code NULLS LAST, addresses.country NULLS LAST) AS n FROM addresses),
j AS (SELECT DISTINCT customer_id, bike_code, start_date, end_date FROM repair_jobs
      WHERE customer_id IS NOT NULL AND bike_code IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL),
l AS (SELECT customer_id, bike_code, start_date, end_date, SUM(quantity) AS units, SUM(unit_price::BIGINT * quantity) AS amount
      FROM (SELECT DISTINCT * FROM repair_parts) LEFT JOIN parts USING (part_code) GROUP BY ALL),
d AS (SELECT year(start_date)::INT AS year, a.country, {_TIDY.format(c='b.bike_type')} AS bike_type, j.customer_id, units, amount
      FROM j LEFT JOIN l USING (customer_id, bike_code, start_date, end_date) LEFT JOIN bikes b USING (bike_code)
      LEFT JOIN a ON a.customer_id = j.customer_id AND a.n = 1)
""" + "\nUNION ALL\n".join(
    f"SELECT '{'+'.join(chosen) or 'total'}' AS level, {', '.join(d if d in chosen else f'NULL AS {d}' for d in facts.DIMENSIONS)}, COUNT(*) AS jobs, "
    f"COUNT(DISTINCT customer_id) AS customers, COALESCE(SUM(units), 0)::BIGINT AS units, COALESCE(SUM(amount), 0)::DECIMAL(18,2) AS parts_cost FROM d"
    + (f" GROUP BY {', '.join(chosen)}" if chosen else " HAVING COUNT(*) > 0")
    for chosen in ([d for k, d in enumerate(facts.DIMENSIONS) if mask >> k & 1] for mask in range(8)))

MERGE_OVERLAPPING_JOBS_SQL = """
WITH j AS (SELECT DISTINCT customer_id, bike_code, start_date, end_date FROM repair_jobs),
firsts AS (SELECT DISTINCT customer_id, bike_code, start_date AS first_day FROM j WHERE end_date >= start_date AND NOT EXISTS (
             SELECT 1 FROM j o WHERE o.customer_id = j.customer_id AND o.bike_code = j.bike_code AND o.start_date < j.start_date AND o.end_date >= j.start_date)),
placed AS (SELECT j.*, CASE WHEN end_date >= start_date THEN (SELECT MAX(first_day) FROM firsts f WHERE f.customer_id = j.customer_id
             AND f.bike_code = j.bike_code AND f.first_day <= j.start_date) ELSE start_date END AS first_day FROM j),
spans AS (SELECT *, CASE WHEN end_date >= start_date THEN MAX(CASE WHEN end_date >= start_date THEN end_date END)
             OVER (PARTITION BY customer_id, bike_code, first_day) ELSE end_date END AS last_day FROM placed),
moved AS (SELECT l.customer_id, l.bike_code, COALESCE(s.first_day, l.start_date) AS start_date, COALESCE(s.last_day, l.end_date) AS end_date,
                 l.part_code, SUM(l.quantity) AS quantity
          FROM (SELECT DISTINCT * FROM repair_parts) l LEFT JOIN spans s USING (customer_id, bike_code, start_date, end_date) GROUP BY ALL),
merged AS (SELECT customer_id, bike_code, first_day AS start_date, last_day AS end_date, COUNT(*) AS merged_jobs FROM spans GROUP BY ALL)
SELECT m.customer_id, m.bike_code, m.start_date, m.end_date, m.merged_jobs, COUNT(l.part_code) AS parts, COALESCE(SUM(l.quantity), 0)::BIGINT AS units
FROM merged m LEFT JOIN moved l USING (customer_id, bike_code, start_date, end_date) GROUP BY ALL
"""
