"""The shop's two scripted runs: the standard report suite, and the change sequence.

Both write every result to its own folder and return one summary row per written item.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeshop.functions import valid_personal_id
from spokeshop.operators import changes, reports
from spokeshop.plans.changes import insert_new_records
from spokeshop.plans.outputs import out_folder, write_together
from spokeshop.schema import SHOP_TABLES, TABLES
from spokeshop.sources import read_table, read_tables, register_views

REPORT_TABLES = ["manufacturers", "bikes", "parts", "compatibility", "repair_jobs", "repair_parts"]


def register_shop_views(spark: SparkSession, t: dict[str, DataFrame]) -> list[str]:
    """Register the tables and the three views so SQL can read them by name."""
    register_views(t)
    return register_views({
        "repair_counts": reports.repair_counts(t["repair_jobs"]),
        "max_repairs_per_type": reports.max_repairs_per_type(t["repair_jobs"], t["bikes"]),
        "ranked_top_bikes": reports.ranked_top_bikes(t["repair_jobs"], t["bikes"]),
    })


def standard_reports(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "repeat_customers": reports.repeat_customers(t["repair_jobs"]),
        "unused_parts": reports.unused_parts(t["parts"], t["repair_parts"]),
        "part_usage": reports.part_usage(t["repair_parts"], t["parts"]),
        "most_repaired_per_type": reports.most_repaired_per_type(t["repair_jobs"], t["bikes"]),
        "own_brand_bikes": reports.own_brand_bikes(t["compatibility"], t["bikes"], t["parts"]),
    }


def _summary(spark: SparkSession, items: list[tuple[str, str, DataFrame]]) -> DataFrame:
    frames = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(kind).alias("kind"), F.lit(name).alias("name"), "rows")
              for kind, name, df in items]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def shop_report_suite(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Read the tables, register the views, and write the five standard reports.

    The views live in a session of their own, so none of the caller's are replaced.
    """
    folder = out_folder(spark, "shop_report_suite", out)
    session = spark.newSession()
    t = read_tables(session, path, REPORT_TABLES)
    register_shop_views(session, t)
    views = {v: session.table(v) for v in ("repair_counts", "max_repairs_per_type", "ranked_top_bikes")}
    written = [("report", *item) for item in write_together(standard_reports(t), f"{folder}/reports").items()]
    written += [("view", *item) for item in write_together(views, f"{folder}/views").items()]
    return _summary(spark, written)


def scripted_changes(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The updates and deletes of the shop's change sequence over whole tables, in order.

    Emails are trimmed and lower-cased; phone numbers get their plain '+45' form where that
    breaks no key; address countries get their canonical spelling where the zip code and
    country pair exists; hybrid bikes are re-specified; customers with a malformed personal
    ID are deleted with everything that cascades from them; phone numbers that are not
    Danish are deleted; and compatibility rows naming a part no longer in the catalog
    (discontinued) are deleted.
    """
    t = dict(t)
    t["customers"] = changes.normalize_emails(t["customers"]).select(*TABLES["customers"].names)
    t["phone_numbers"] = changes.tidy_phone_numbers(t["phone_numbers"]).select("customer_id", "phone_number")
    t["addresses"] = changes.tidy_address_countries(t["addresses"], t["zip_codes"]).select(*TABLES["addresses"].names)
    t["bikes"] = changes.respecify_hybrids(t["bikes"])
    malformed = ~F.coalesce(valid_personal_id("customer_id"), F.lit(False))
    kept, _ = changes.delete_cascade(t, "customers", malformed)
    t.update(kept)
    t["phone_numbers"] = changes.delete_where(t["phone_numbers"], changes.foreign_phone_predicate())
    t["compatibility"] = t["compatibility"].join(t["parts"].select("part_code"), "part_code", "left_semi").select(
        *TABLES["compatibility"].names
    )
    return t


def apply_shop_changes(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Run the updates and deletes of the change sequence over a folder of tables, then the reports."""
    return change_shop(spark, read_tables(spark, path, SHOP_TABLES), {}, out)


def change_shop(spark: SparkSession, tables: Mapping[str, DataFrame], new: Mapping[str, DataFrame],
                out: str | None = None) -> DataFrame:
    """Insert new rows, run the scripted updates and deletes, write the tables, and report on them.

    ``new`` maps any of the nine tables that the shop inserts into to its new rows; those that break a rule
    go to ``<out>/inserts/quarantine.parquet``.
    """
    folder = out_folder(spark, "apply_shop_changes", out)
    t = dict(tables)
    if new:
        inserted = insert_new_records(spark, new, tables, f"{folder}/inserts")
        t |= {name: read_table(spark, f"{folder}/inserts", name) for name in new}
    changed = write_together(scripted_changes(t), f"{folder}/tables")
    results = write_together(standard_reports(changed), f"{folder}/reports")
    summary = _summary(spark, [*(("table", *item) for item in changed.items()), *(("report", *item) for item in results.items())])
    if not new:
        return summary
    return summary.unionByName(inserted.select(
        F.lit("insert").alias("kind"), F.col("table_name").alias("name"), F.col("rows_inserted").alias("rows")))
