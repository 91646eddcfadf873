"""Bulk inserts, updates, deletes and upserts over a folder of shop tables.

Each job writes the changed table(s) to ``out`` (a new folder under the shared checkpoint
folder by default), never over its input, and returns its per-row report.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeshop.functions import valid_personal_id
from spokeshop.operators import changes, identity
from spokeshop.operators.jobs import LINE_COLUMNS, distinct_lines
from spokeshop.operators.loading import outcome_counts, quarantine
from spokeshop.operators.rules import distinct_requests
from spokeshop.plans.outputs import out_folder, write, write_together
from spokeshop.schema import TABLES
from spokeshop.sources import read_table, read_tables


class RejectedRows(ValueError):
    """Raised by a strict change when some rows break a rule; nothing has been written."""


def refuse_if_any(report: DataFrame, refused: F.Column, strict: bool) -> None:
    """With ``strict``, raise before anything is written when any row is refused."""
    if strict and report.filter(refused).limit(1).count() > 0:
        raise RejectedRows("some rows break a rule; nothing was written")


def insert_customers(spark: SparkSession, rows: DataFrame, existing: DataFrame | None = None,
                     out: str | None = None, strict: bool = False) -> DataFrame:
    """Insert positional (customer_id, email) rows; write the new table and the quarantine."""
    planned = changes.insert_positional(rows, existing)
    refuse_if_any(planned, F.col("status") == "rejected", strict)
    folder = out_folder(spark, "insert_customers", out)
    report = write(planned, folder, "report")
    inserted = report.filter(F.col("status") == "inserted").select(*TABLES["customers"].names)
    if existing is not None:
        inserted = existing.select(*TABLES["customers"].names).unionByName(inserted)
    write(inserted, folder, "customers")
    write(report.filter(F.col("status") == "rejected"), folder, "quarantine")
    return report


def append_jobs(spark: SparkSession, batch: DataFrame, existing: DataFrame, customers: DataFrame,
                bikes: DataFrame, out: str | None = None, strict: bool = False) -> DataFrame:
    """Append repair jobs by column name; write the extended table and the quarantine."""
    planned = changes.insert_named(batch, existing, customers, bikes)
    refuse_if_any(planned, F.col("status") == "rejected", strict)
    folder = out_folder(spark, "append_jobs", out)
    report = write(planned, folder, "report")
    names = TABLES["repair_jobs"].names
    inserted = report.filter(F.col("status") == "inserted").select(*names)
    write(existing.select(*names).unionByName(inserted), folder, "repair_jobs")
    write(report.filter(F.col("status") == "rejected"), folder, "quarantine")
    return report


def insert_new_records(spark: SparkSession, batch: Mapping[str, DataFrame], existing: Mapping[str, DataFrame],
                       out: str | None = None, strict: bool = False) -> DataFrame:
    """Insert new rows into several tables at once, parents first; count the inserted and rejected rows of each.

    Writes every table of the batch with its inserted rows appended to ``<out>/<table>.parquet`` and the
    rejected rows with their table and rule to ``<out>/quarantine.parquet``. With ``strict`` no table is
    written when any row breaks a rule.
    """
    folder = out_folder(spark, "insert_new_records", out)
    tables, judged = changes.insert_new_rows(batch, existing, lambda rows: write_together(rows, f"{folder}/judged"))
    rejected = quarantine(judged)
    refuse_if_any(rejected, F.lit(True), strict)
    write_together({**tables, "quarantine": rejected}, folder)
    return outcome_counts(judged).select("table_name", "rows_inserted", "rows_rejected")


def update_column(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Normalize every email to trimmed lower case."""
    folder = out_folder(spark, "update_column", out)
    report = write(changes.normalize_emails(read_table(spark, path, "customers")), folder, "report")
    write(report.select("customer_id", "email"), folder, "customers")
    return report


def update_columns(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Re-specify hybrid bikes as 'Hybridbike' with speed 30, weight 28 and diameter 40."""
    folder = out_folder(spark, "update_columns", out)
    return write(changes.respecify_hybrids(read_table(spark, path, "bikes")), folder, "bikes")


def update_key_column(spark: SparkSession, path: str, out: str | None = None, strict: bool = False) -> DataFrame:
    """Rewrite phone numbers to their plain form unless that collides with another row's key."""
    planned = changes.tidy_phone_numbers(read_table(spark, path, "phone_numbers"))
    refuse_if_any(planned, F.col("status") == "refused", strict)
    folder = out_folder(spark, "update_key_column", out)
    report = write(planned, folder, "report")
    write(report.select("customer_id", "phone_number"), folder, "phone_numbers")
    return report


def update_foreign_key(spark: SparkSession, path: str, out: str | None = None, strict: bool = False) -> DataFrame:
    """Tidy address countries, refusing moves to an unknown (zip code, country) pair."""
    t = read_tables(spark, path, ["addresses", "zip_codes"])
    planned = changes.tidy_address_countries(t["addresses"], t["zip_codes"])
    refuse_if_any(planned, F.col("status") == "refused", strict)
    folder = out_folder(spark, "update_foreign_key", out)
    result = write(planned, folder, "result")
    write(result.select(*TABLES["addresses"].names), folder, "addresses")
    write(result.filter(F.col("status") == "refused"), folder, "refused")
    return result.select("customer_id", "zip_code", "country", "status")


def delete_where(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Delete phone numbers that are not Danish numbers even after removing spaces."""
    folder = out_folder(spark, "delete_where", out)
    kept = changes.delete_where(read_table(spark, path, "phone_numbers"), changes.foreign_phone_predicate())
    return write(kept, folder, "phone_numbers")


CASCADE_TABLES = ["customers", "customer_names", "phone_numbers", "addresses", "repair_jobs", "repair_parts"]


def delete_cascade(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Delete customers with a malformed ID, cascading to every table that depends on them."""
    folder = out_folder(spark, "delete_cascade", out)
    t = read_tables(spark, path, CASCADE_TABLES)
    malformed = ~F.coalesce(valid_personal_id("customer_id"), F.lit(False))
    kept, removed = changes.delete_cascade(t, "customers", malformed)
    tallies = None
    for name in CASCADE_TABLES:
        left = write(kept[name], folder, name)
        rows = removed[name].select(F.lit(name).alias("table_name"), F.lit(1).alias("gone"), F.lit(0).alias("left")).unionByName(
            left.select(F.lit(name).alias("table_name"), F.lit(0).alias("gone"), F.lit(1).alias("left"))
        )
        tallies = rows if tallies is None else tallies.unionByName(rows)
    summary = tallies.groupBy("table_name").agg(
        F.sum("gone").cast("long").alias("rows_removed"), F.sum("left").cast("long").alias("rows_left")
    )
    names = F.array(*[F.lit(n) for n in CASCADE_TABLES])
    empty = spark.range(1).select(F.explode(names).alias("table_name"))
    return empty.join(summary, "table_name", "left").select(
        "table_name",
        F.coalesce("rows_removed", F.lit(0)).cast("long").alias("rows_removed"),
        F.coalesce("rows_left", F.lit(0)).cast("long").alias("rows_left"),
    )


ID_TABLES = ["customers", "customer_names", "phone_numbers", "addresses", "repair_jobs", "repair_parts", "part_requests"]


def repair_customer_ids(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Correct malformed personal IDs in all seven tables that hold them; report every such ID.

    An ID is changed in all tables or in none, so no row loses its parent. Writes the tables and the report.
    """
    folder = out_folder(spark, "repair_customer_ids", out)
    t = read_tables(spark, path, ID_TABLES)
    report = write(identity.id_corrections(t), folder, "report")
    write_together({name: identity.replace_ids(df, report) for name, df in t.items()}, folder)
    return report


def discontinue_products(spark: SparkSession, tables: Mapping[str, DataFrame], listed: Mapping[str, DataFrame],
                         out: str | None = None) -> DataFrame:
    """Take listed bikes and parts out of the catalog unless repairs refer to them; report each one.

    Writes the reduced manufacturers, bikes, parts and compatibility tables, and the report.
    """
    folder = out_folder(spark, "discontinue_products", out)
    kept, report = changes.discontinue(tables, listed)
    return write_together({**kept, "report": report}, folder)["report"]


def upsert_accumulate(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Merge every add-part request, unchecked, into the repair lines as a quantity delta."""
    folder = out_folder(spark, "upsert_accumulate", out)
    t = read_tables(spark, path, ["repair_parts", "part_requests"])
    delta = distinct_requests(t["part_requests"]).filter(F.col("part_code").isNotNull())
    merged = changes.upsert_accumulate(distinct_lines(t["repair_parts"]), delta, LINE_COLUMNS, "quantity")
    return write(merged, folder, "repair_parts")


_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"

UPDATE_COLUMN_SQL = f"""
SELECT customer_id, lower({_TRIM.format(c='email')}) AS email,
       COALESCE(lower({_TRIM.format(c='email')}) <> email, false) AS changed
FROM customers
"""

UPDATE_COLUMNS_SQL = f"""
SELECT bike_code,
       CASE WHEN lower({_TRIM.format(c='bike_type')}) = 'hybrid' THEN 'Hybridbike' ELSE bike_type END AS bike_type,
       CASE WHEN lower({_TRIM.format(c='bike_type')}) = 'hybrid' THEN 30 ELSE speed END AS speed,
       CASE WHEN lower({_TRIM.format(c='bike_type')}) = 'hybrid' THEN 28.0::FLOAT ELSE weight END AS weight,
       CASE WHEN lower({_TRIM.format(c='bike_type')}) = 'hybrid' THEN 40 ELSE diameter END AS diameter,
       manufacturer_id
FROM bikes
"""

UPDATE_KEY_COLUMN_SQL = """
WITH r AS (SELECT DISTINCT customer_id, phone_number FROM phone_numbers),
p AS (SELECT customer_id, phone_number AS old_number,
             CASE WHEN regexp_full_match(replace(phone_number, ' ', ''), '\\+45[0-9]{8}')
                    THEN replace(phone_number, ' ', '')
                  WHEN regexp_full_match(replace(phone_number, ' ', ''), '[0-9]{8}')
                    THEN '+45' || replace(phone_number, ' ', '')
                  ELSE phone_number END AS proposed
      FROM r),
q AS (SELECT *, COALESCE(proposed <> old_number, false) AS changes,
             COUNT(*) OVER (PARTITION BY customer_id, proposed) AS n FROM p)
SELECT customer_id, old_number,
       CASE WHEN changes AND proposed IS NOT NULL AND n > 1 THEN old_number ELSE proposed END AS phone_number,
       CASE WHEN changes AND proposed IS NOT NULL AND n > 1 THEN 'refused'
            WHEN changes THEN 'changed' ELSE 'unchanged' END AS status
FROM q
"""

UPDATE_FOREIGN_KEY_SQL = f"""
WITH a AS (SELECT *, upper(substr({_TRIM.format(c='country')}, 1, 1)) || lower(substr({_TRIM.format(c='country')}, 2)) AS new_country
           FROM addresses),
b AS (SELECT *, COALESCE(new_country <> country, false) AS changes,
             zip_code IS NULL OR NOT EXISTS (SELECT 1 FROM zip_codes z WHERE z.zip_code = a.zip_code AND z.country = a.new_country) AS unknown
      FROM a)
SELECT customer_id, zip_code, CASE WHEN changes AND NOT unknown THEN new_country ELSE country END AS country,
       CASE WHEN changes AND unknown THEN 'refused' WHEN changes THEN 'changed' ELSE 'unchanged' END AS status
FROM b
"""

DELETE_WHERE_SQL = """
SELECT customer_id, phone_number FROM phone_numbers
WHERE phone_number IS NULL
   OR regexp_full_match(replace(phone_number, ' ', ''), '\\+45[0-9]{8}')
   OR regexp_full_match(replace(phone_number, ' ', ''), '[0-9]{8}')
"""

_BAD_ID = "NOT regexp_full_match(customer_id, '[0-9]{6}-[0-9]{4}')"

DELETE_CASCADE_SQL = f"""
WITH gone AS (SELECT DISTINCT customer_id FROM customers WHERE {_BAD_ID}),
gone_jobs AS (SELECT DISTINCT customer_id, bike_code, start_date, end_date FROM repair_jobs
              WHERE customer_id IN (SELECT customer_id FROM gone)),
lines AS (SELECT r.*, EXISTS (SELECT 1 FROM gone_jobs g WHERE g.customer_id = r.customer_id AND g.bike_code = r.bike_code
                                AND g.start_date = r.start_date AND g.end_date = r.end_date) AS removed
          FROM repair_parts r)
SELECT 'customers' AS table_name, COUNT(*) FILTER (WHERE {_BAD_ID})::BIGINT AS rows_removed,
       COUNT(*) FILTER (WHERE NOT ({_BAD_ID}))::BIGINT AS rows_left FROM customers
UNION ALL
SELECT 'customer_names', COUNT(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM gone))::BIGINT,
       COUNT(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM gone))::BIGINT FROM customer_names
UNION ALL
SELECT 'phone_numbers', COUNT(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM gone))::BIGINT,
       COUNT(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM gone))::BIGINT FROM phone_numbers
UNION ALL
SELECT 'addresses', COUNT(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM gone))::BIGINT,
       COUNT(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM gone))::BIGINT FROM addresses
UNION ALL
SELECT 'repair_jobs', COUNT(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM gone))::BIGINT,
       COUNT(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM gone))::BIGINT FROM repair_jobs
UNION ALL
SELECT 'repair_parts', COUNT(*) FILTER (WHERE removed)::BIGINT, COUNT(*) FILTER (WHERE NOT removed)::BIGINT FROM lines
"""

UPSERT_ACCUMULATE_SQL = """
SELECT customer_id, bike_code, start_date, end_date, part_code, SUM(quantity)::BIGINT AS quantity
FROM (SELECT customer_id, bike_code, start_date, end_date, part_code, quantity FROM (SELECT DISTINCT * FROM repair_parts)
      UNION ALL
      SELECT customer_id, bike_code, start_date, end_date, part_code, quantity
      FROM (SELECT DISTINCT * FROM part_requests) WHERE part_code IS NOT NULL)
GROUP BY ALL
"""

REPAIR_CUSTOMER_IDS_SQL = f"""
WITH held AS ({" UNION ALL ".join(f"SELECT customer_id FROM {t}" for t in ID_TABLES)}),
ids AS (SELECT customer_id AS id, COUNT(*) AS n FROM held WHERE customer_id IS NOT NULL GROUP BY 1),
bad AS (SELECT id, n, {_TRIM.format(c='id')} AS short FROM ids WHERE NOT regexp_full_match(id, '[0-9]{{6}}-[0-9]{{4}}')),
fixed AS (SELECT id, n, CASE WHEN regexp_full_match(short, '[0-9]{{10}}') THEN left(short, 6) || '-' || right(short, 4) ELSE short END AS new FROM bad),
judged AS (SELECT *, CASE WHEN NOT regexp_full_match(new, '[0-9]{{6}}-[0-9]{{4}}') THEN 'invalid'
                          WHEN new IN (SELECT id FROM ids) OR EXISTS (SELECT 1 FROM fixed o WHERE o.new = f.new AND o.id <> f.id) THEN 'taken'
                          ELSE 'changed' END AS status FROM fixed f)
SELECT id AS old_id, CASE WHEN status = 'changed' THEN new ELSE id END AS customer_id, status, n::BIGINT AS row_count FROM judged
"""
