"""The scripted runs: what they write reads back as the jobs' own results, and the loaded
or changed tables keep every declared rule."""

import tempfile

from pyspark.sql import functions as F

from spokeshop.functions import valid_personal_id
from spokeshop.operators import integrity, reports
from spokeshop.plans import loading, suite
from spokeshop.schema import SHOP_TABLES
from spokeshop.sources import read_tables
from tests.compare import spark_rows


def _clean(tables) -> None:
    assert all(r.null_rows == 0 for r in integrity.check_not_null(tables).collect())
    assert all(r.too_long == 0 for r in integrity.check_column_types(tables).collect())
    assert integrity.check_primary_key(tables).count() == 0
    assert all(r.orphan_rows == 0 for r in integrity.check_foreign_key(tables).collect())


def test_loaded_tables_keep_every_rule(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="spokeshop-load-")
    summary = {r.table_name: r for r in loading.load_shop_tables(spark, odd_dir, out=out).collect()}
    loaded = read_tables(spark, f"{out}/tables", SHOP_TABLES)
    _clean(loaded)
    quarantine = spark.read.parquet(f"{out}/quarantine.parquet")
    per_table = {r.table_name: r["count"] for r in quarantine.groupBy("table_name").count().collect()}
    for name, row in summary.items():
        assert loaded[name].count() == row.rows_loaded
        assert per_table.get(name, 0) == row.rows_rejected


def test_report_suite_writes_the_reports(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="spokeshop-suite-")
    spark.range(3).createOrReplaceTempView("parts")
    summary = {(r.kind, r.name): r.rows for r in suite.shop_report_suite(spark, odd_dir, out=out).collect()}
    assert spark.table("parts").columns == ["id"] and not spark.catalog.tableExists("ranked_top_bikes")
    spark.catalog.dropTempView("parts")
    t = read_tables(spark, odd_dir, suite.REPORT_TABLES)
    expected = {
        "repeat_customers": reports.repeat_customers(t["repair_jobs"]),
        "unused_parts": reports.unused_parts(t["parts"], t["repair_parts"]),
        "part_usage": reports.part_usage(t["repair_parts"], t["parts"]),
        "most_repaired_per_type": reports.most_repaired_per_type(t["repair_jobs"], t["bikes"]),
        "own_brand_bikes": reports.own_brand_bikes(t["compatibility"], t["bikes"], t["parts"]),
    }
    for name, df in expected.items():
        written = spark.read.parquet(f"{out}/reports/{name}.parquet")
        assert spark_rows(written) == spark_rows(df)
        assert summary[("report", name)] == df.count()
    assert spark_rows(spark.read.parquet(f"{out}/views/ranked_top_bikes.parquet")) == spark_rows(
        reports.ranked_top_bikes(t["repair_jobs"], t["bikes"])
    )


def test_change_sequence(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="spokeshop-changes-")
    suite.apply_shop_changes(spark, odd_dir, out=out).collect()
    changed = read_tables(spark, f"{out}/tables", SHOP_TABLES)
    customers = changed["customers"]
    assert customers.filter(~F.coalesce(valid_personal_id("customer_id"), F.lit(False))).count() == 0
    assert customers.filter(F.col("email") != F.lower(F.trim("email"))).count() == 0
    ids = customers.select("customer_id")
    for name in ["customer_names", "phone_numbers", "addresses", "repair_jobs"]:
        assert changed[name].join(ids, "customer_id", "left_anti").filter(
            ~F.coalesce(valid_personal_id("customer_id"), F.lit(False))).count() == 0
    jobs = changed["repair_jobs"].select("customer_id", "bike_code", "start_date", "end_date")
    gone = read_tables(spark, odd_dir, ["repair_jobs"])["repair_jobs"].join(jobs, list(jobs.columns), "left_anti")
    assert changed["repair_parts"].join(gone, list(jobs.columns), "left_semi").count() == 0
    assert changed["bikes"].filter(F.lower(F.trim("bike_type")) == "hybrid").count() == 0
    assert changed["compatibility"].join(changed["parts"], "part_code", "left_anti").count() == 0
    written = spark.read.parquet(f"{out}/reports/most_repaired_per_type.parquet")
    assert spark_rows(written) == spark_rows(reports.most_repaired_per_type(changed["repair_jobs"], changed["bikes"]))


def test_load_summary_has_a_row_for_empty_tables(spark):
    from pyspark.sql import functions as F

    from spokeshop.operators.loading import load_summary

    rows = spark.createDataFrame([("a", None), ("b", "primary_key")], "k string, rule string")
    checked = {"full": rows, "empty": rows.filter(F.lit(False))}
    got = {r.table_name: (r.rows_read, r.rows_loaded, r.rows_rejected) for r in load_summary(checked, checked).collect()}
    assert got == {"full": (2, 1, 1), "empty": (0, 0, 0)}
