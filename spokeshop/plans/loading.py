"""Bulk-load the eleven raw shop tables into a clean, rule-checked copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeshop.operators import loading
from spokeshop.plans.outputs import out_folder, write, write_together
from spokeshop.schema import SHOP_TABLES, TABLES, foreign_keys_of
from spokeshop.sources import read_tables


def load_shop_tables(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Read each table with its declared schema, check it, and write the clean tables.

    Writes ``<out>/tables/<name>.parquet`` for the loaded rows and
    ``<out>/quarantine.parquet`` for rejected rows with their table and rule; returns the
    per-table counts.
    """
    folder = out_folder(spark, "load_shop_tables", out)
    raw = read_tables(spark, path, SHOP_TABLES)
    loaded, checked = loading.load_tables(raw, lambda tables: write_together(tables, f"{folder}/staging"))
    write_together(loaded, f"{folder}/tables")
    write(loading.quarantine(checked), folder, "quarantine")
    return write(loading.load_summary(raw, checked), folder, "summary")


def _load_sql() -> str:
    ctes = []
    finals = []
    for name, spec in TABLES.items():
        cols = ", ".join(spec.names)
        nulls = " OR ".join(f"{c} IS NULL" for c in spec.required)
        longs = " OR ".join(f"length({c.name}) > {c.length}" for c in spec.string_columns)
        key = ", ".join(spec.key)
        ctes.append(f"{name}_d AS (SELECT DISTINCT {cols} FROM {name})")
        ctes.append(
            f"{name}_r1 AS (SELECT *, CASE WHEN {nulls} THEN 'not_null' WHEN {longs} THEN 'too_long' END AS rule FROM {name}_d)"
        )
        ctes.append(
            f"{name}_r2 AS (SELECT * EXCLUDE (rule), CASE WHEN rule IS NULL AND "
            f"COUNT(*) FILTER (WHERE rule IS NULL) OVER (PARTITION BY {key}) > 1 THEN 'duplicate_key' ELSE rule END AS rule "
            f"FROM {name}_r1)"
        )
        fk_tests = []
        for fk in foreign_keys_of(name):
            match = " AND ".join(f"p.{c} = x.{c}" for c in fk.columns)
            filled = " AND ".join(f"x.{c} IS NOT NULL" for c in fk.columns)
            fk_tests.append(f"({filled} AND NOT EXISTS (SELECT 1 FROM {fk.parent}_ok p WHERE {match}))")
        if fk_tests:
            ctes.append(
                f"{name}_r3 AS (SELECT x.* EXCLUDE (rule), CASE WHEN x.rule IS NULL AND ({' OR '.join(fk_tests)}) "
                f"THEN 'foreign_key' ELSE x.rule END AS rule FROM {name}_r2 x)"
            )
        else:
            ctes.append(f"{name}_r3 AS (SELECT * FROM {name}_r2)")
        ctes.append(f"{name}_ok AS (SELECT {cols} FROM {name}_r3 WHERE rule IS NULL)")
        finals.append(
            f"SELECT '{name}' AS table_name, (SELECT COUNT(*) FROM {name})::BIGINT AS rows_read, "
            f"(SELECT COUNT(*) FROM {name}_ok)::BIGINT AS rows_loaded, "
            f"(SELECT COUNT(*) FROM {name}_r3 WHERE rule IS NOT NULL)::BIGINT AS rows_rejected"
        )
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(finals)


LOAD_SHOP_TABLES_SQL = _load_sql()
