"""Integrity checks and data audits over a folder of shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeshop.operators import audits, integrity
from spokeshop.schema import FOREIGN_KEYS, SHOP_TABLES, TABLES
from spokeshop.sources import read_table, read_tables


def check_not_null(spark: SparkSession, path: str) -> DataFrame:
    return integrity.check_not_null(read_tables(spark, path, SHOP_TABLES))


def check_column_types(spark: SparkSession, path: str) -> DataFrame:
    return integrity.check_column_types(read_tables(spark, path, SHOP_TABLES))


def check_primary_key(spark: SparkSession, path: str) -> DataFrame:
    return integrity.check_primary_key(read_tables(spark, path, SHOP_TABLES))


def check_foreign_key(spark: SparkSession, path: str) -> DataFrame:
    return integrity.check_foreign_key(read_tables(spark, path, SHOP_TABLES))


def check_restrict(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path, ["parts", "compatibility", "repair_parts"])
    return integrity.check_restrict(t["parts"], t["compatibility"], t["repair_parts"])


def participation_audit(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path, ["manufacturers", "bikes", "parts", "repair_jobs"])
    return audits.participation_audit(t["manufacturers"], t["bikes"], t["parts"], t["repair_jobs"])


def incompatible_repair_lines(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path, ["repair_parts", "compatibility"])
    return audits.incompatible_repair_lines(t["repair_parts"], t["compatibility"])


def conflicting_customer_rows(spark: SparkSession, path: str) -> DataFrame:
    return audits.conflicting_customer_rows(read_table(spark, path, "customers"))


def overlapping_jobs(spark: SparkSession, path: str) -> DataFrame:
    return audits.overlapping_jobs(read_table(spark, path, "repair_jobs"))


def bikes_without_parts(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path, ["bikes", "compatibility", "parts"])
    return audits.bikes_without_parts(t["bikes"], t["compatibility"], t["parts"])


def contact_gaps(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path, ["customers", "customer_names", "phone_numbers", "addresses"])
    return audits.contact_gaps(t["customers"], t["customer_names"], t["phone_numbers"], t["addresses"])


def unpriced_part_lines(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path, ["parts", "repair_parts"])
    return audits.unpriced_part_lines(t["parts"], t["repair_parts"])


def manufacturer_name_variants(spark: SparkSession, path: str) -> DataFrame:
    return audits.manufacturer_name_variants(read_table(spark, path, "manufacturers"))


def misdated_repair_lines(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path, ["repair_parts", "repair_jobs"])
    return audits.misdated_repair_lines(t["repair_parts"], t["repair_jobs"])


def bike_delete_blocks(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path, ["bikes", "compatibility", "repair_jobs"])
    return integrity.bike_delete_blocks(t["bikes"], t["compatibility"], t["repair_jobs"])


def _sql_union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


CHECK_NOT_NULL_SQL = _sql_union([
    f"SELECT '{t.name}' AS table_name, '{c}' AS column_name, "
    f"COUNT(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_rows FROM {t.name}"
    for t in TABLES.values() for c in t.required
])

CHECK_COLUMN_TYPES_SQL = _sql_union([
    f"SELECT '{t.name}' AS table_name, '{c.name}' AS column_name, "
    f"COUNT(*) FILTER (WHERE length({c.name}) > {c.length})::BIGINT AS too_long FROM {t.name}"
    for t in TABLES.values() for c in t.string_columns
])


def _key_text_sql(t) -> str:
    parts = [f"strftime({k}, '%Y-%m-%d')" if k.endswith("_date") else k for k in t.key]
    return "concat_ws('|', " + ", ".join(parts) + ")"


CHECK_PRIMARY_KEY_SQL = _sql_union([
    f"SELECT '{t.name}' AS table_name, {_key_text_sql(t)} AS key_text, COUNT(*)::BIGINT AS copies "
    f"FROM {t.name} WHERE " + " AND ".join(f"{k} IS NOT NULL" for k in t.key)
    + " GROUP BY " + ", ".join(t.key) + " HAVING COUNT(*) > 1"
    for t in TABLES.values()
])

CHECK_FOREIGN_KEY_SQL = _sql_union([
    f"SELECT '{fk.child}' AS child_table, '{fk.parent}' AS parent_table, COUNT(*)::BIGINT AS orphan_rows "
    f"FROM {fk.child} c WHERE " + " AND ".join(f"c.{k} IS NOT NULL" for k in fk.columns)
    + f" AND NOT EXISTS (SELECT 1 FROM {fk.parent} p WHERE "
    + " AND ".join(f"p.{k} = c.{k}" for k in fk.columns) + ")"
    for fk in FOREIGN_KEYS
])

CHECK_RESTRICT_SQL = """
SELECT part_code, compatibility_refs, repair_line_refs,
       (compatibility_refs > 0 OR repair_line_refs > 0) AS blocked
FROM (SELECT p.part_code,
             (SELECT COUNT(*) FROM compatibility c WHERE c.part_code = p.part_code)::BIGINT AS compatibility_refs,
             (SELECT COUNT(*) FROM repair_parts r WHERE r.part_code = p.part_code)::BIGINT AS repair_line_refs
      FROM parts p)
"""

PARTICIPATION_AUDIT_SQL = """
SELECT 'manufacturer_without_products' AS kind, m.manufacturer_id AS key_value FROM manufacturers m
WHERE NOT EXISTS (SELECT 1 FROM bikes b WHERE b.manufacturer_id = m.manufacturer_id)
  AND NOT EXISTS (SELECT 1 FROM parts p WHERE p.manufacturer_id = m.manufacturer_id)
UNION ALL
SELECT 'bike_without_repairs', b.bike_code FROM bikes b
WHERE NOT EXISTS (SELECT 1 FROM repair_jobs j WHERE j.bike_code = b.bike_code)
"""

INCOMPATIBLE_REPAIR_LINES_SQL = """
SELECT DISTINCT r.customer_id, r.bike_code, r.start_date, r.end_date, r.part_code, r.quantity
FROM repair_parts r
WHERE NOT EXISTS (SELECT 1 FROM compatibility c WHERE c.bike_code = r.bike_code AND c.part_code = r.part_code)
"""

CONFLICTING_CUSTOMER_ROWS_SQL = """
SELECT customer_id, COUNT(*)::BIGINT AS variants,
       COALESCE(list_sort(list(email) FILTER (WHERE email IS NOT NULL)), []) AS emails
FROM (SELECT DISTINCT customer_id, email FROM customers)
GROUP BY customer_id HAVING COUNT(*) > 1
"""

OVERLAPPING_JOBS_SQL = """
WITH j AS (SELECT DISTINCT customer_id, bike_code, start_date, end_date FROM repair_jobs
           WHERE customer_id IS NOT NULL AND bike_code IS NOT NULL AND start_date IS NOT NULL
             AND end_date IS NOT NULL AND end_date >= start_date)
SELECT a.customer_id, a.bike_code, a.start_date AS start_a, a.end_date AS end_a,
       b.start_date AS start_b, b.end_date AS end_b
FROM j a JOIN j b ON a.customer_id = b.customer_id AND a.bike_code = b.bike_code
WHERE (a.start_date, a.end_date) < (b.start_date, b.end_date)
  AND a.start_date <= b.end_date AND b.start_date <= a.end_date
"""

BIKES_WITHOUT_PARTS_SQL = """
SELECT b.bike_code, b.manufacturer_id FROM bikes b
WHERE NOT EXISTS (SELECT 1 FROM compatibility c JOIN parts p ON p.part_code = c.part_code
                  WHERE c.bike_code = b.bike_code)
"""

CONTACT_GAPS_SQL = """
SELECT customer_id, has_name, has_phone, has_address FROM (
  SELECT c.customer_id,
         EXISTS (SELECT 1 FROM customer_names n WHERE n.customer_id = c.customer_id) AS has_name,
         EXISTS (SELECT 1 FROM phone_numbers p WHERE p.customer_id = c.customer_id AND p.phone_number IS NOT NULL) AS has_phone,
         EXISTS (SELECT 1 FROM addresses a WHERE a.customer_id = c.customer_id) AS has_address
  FROM (SELECT DISTINCT customer_id FROM customers) c)
WHERE NOT (has_name AND has_phone AND has_address)
"""

UNPRICED_PART_LINES_SQL = """
SELECT r.part_code, COUNT(*)::BIGINT AS lines,
       COUNT(DISTINCT (r.customer_id, r.bike_code, r.start_date, r.end_date))::BIGINT AS jobs
FROM (SELECT DISTINCT * FROM repair_parts) r JOIN parts p ON p.part_code = r.part_code
WHERE p.unit_price IS NULL
GROUP BY r.part_code
"""

_CANON_NAME = ("upper(substr(regexp_replace(name, '^\\s+|\\s+$', '', 'g'), 1, 1)) || "
               "lower(substr(regexp_replace(name, '^\\s+|\\s+$', '', 'g'), 2))")

MANUFACTURER_NAME_VARIANTS_SQL = f"""
WITH named AS (SELECT DISTINCT {_CANON_NAME} AS canonical_name, manufacturer_id, name FROM manufacturers WHERE name IS NOT NULL),
shared AS (SELECT canonical_name, COUNT(DISTINCT manufacturer_id)::BIGINT AS ids FROM named GROUP BY 1 HAVING COUNT(DISTINCT manufacturer_id) > 1)
SELECT canonical_name, ids, manufacturer_id, name FROM named JOIN shared USING (canonical_name)
"""

MISDATED_REPAIR_LINES_SQL = """
WITH j AS (SELECT DISTINCT customer_id, bike_code, start_date, end_date FROM repair_jobs
           WHERE customer_id IS NOT NULL AND bike_code IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL)
SELECT l.*, (SELECT list_sort(list(DISTINCT j.end_date)) FROM j WHERE j.customer_id = l.customer_id
             AND j.bike_code = l.bike_code AND j.start_date = l.start_date) AS candidate_end_dates
FROM (SELECT DISTINCT * FROM repair_parts) l
WHERE NOT EXISTS (SELECT 1 FROM j WHERE j.customer_id = l.customer_id AND j.bike_code = l.bike_code
                  AND j.start_date = l.start_date AND j.end_date = l.end_date)
  AND EXISTS (SELECT 1 FROM j WHERE j.customer_id = l.customer_id AND j.bike_code = l.bike_code AND j.start_date = l.start_date)
"""

BIKE_DELETE_BLOCKS_SQL = """
SELECT bike_code, compatibility_refs, repair_job_refs, (compatibility_refs > 0 OR repair_job_refs > 0) AS blocked
FROM (SELECT b.bike_code,
             (SELECT COUNT(*) FROM compatibility c WHERE c.bike_code = b.bike_code)::BIGINT AS compatibility_refs,
             (SELECT COUNT(*) FROM repair_jobs j WHERE j.bike_code = b.bike_code)::BIGINT AS repair_job_refs
      FROM bikes b)
"""
