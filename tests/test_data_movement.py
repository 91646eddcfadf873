"""Jobs over large tables move each row between tasks as seldom as their steps allow."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from spokeshop.operators import changes, facts, identity, jobs, loading
from spokeshop.schema import ALL_TABLES

DAY = dt.date(2024, 5, 1)
# Made-up rows; the IDs belong to nobody.
LINES = [(f"01019{k % 5}-000{k % 5}", f"B{k % 3}", DAY, DAY, f"P{k}", 1) for k in range(30)]


def table(spark, name, rows=()):
    return spark.createDataFrame(list(rows), ALL_TABLES[name].schema)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def moves(df):
    """The keys by which a query's rows are dealt out between its stages."""
    return re.findall(r"[^t]Exchange hashpartitioning\((.*)", plan(df))


@pytest.fixture
def lines(spark):
    return table(spark, "repair_parts", LINES)


@pytest.fixture
def repair_jobs(spark):
    return table(spark, "repair_jobs", {r[:4] for r in LINES})


def test_sales_cube_remembers_no_customers_per_level(spark, lines, repair_jobs):
    cube = facts.repair_sales_cube(repair_jobs, lines, *(table(spark, n) for n in ("parts", "bikes", "addresses")))
    by_level = [keys for keys in moves(cube) if "grouping_id" in keys]
    assert by_level and not any("customer_id" in keys for keys in by_level)
    assert {r.customers for r in cube.filter("level = 'total'").collect()} == {5}


def test_line_facts_meet_by_customer(spark, lines, repair_jobs):
    wide = facts.repair_line_facts(lines, repair_jobs, *(table(spark, n) for n in ("bikes", "parts", "addresses", "zip_codes")))
    assert moves(wide) and not any("start_date" in keys for keys in moves(wide))
    assert wide.filter("job_known").count() == len(LINES)


def test_merged_jobs_stay_with_their_bike(lines, repair_jobs):
    for merged in jobs.merge_overlapping(repair_jobs, lines):
        assert len(moves(merged)) == 1 and "start_date" not in moves(merged)[0]


def test_equal_references_lie_side_by_side(lines):
    refs = [r.customer_ref for r in identity.with_pseudonyms(lines, b"made-up key").collect()]
    assert sum(a != b for a, b in zip(refs, refs[1:])) == len(set(refs)) - 1 == 4


def test_lines_are_moved_once_to_be_merged_and_priced(spark, lines):
    assert len(moves(jobs.merged_lines(lines))) == 1
    priced = jobs.job_amounts(lines, table(spark, "parts", [("P1", 5, None, None)]).hint("broadcast"))
    assert len(moves(priced)) == 1


def test_updated_lines_are_moved_once_to_be_priced(spark, lines):
    updated = changes.upsert_accumulate(lines, lines, jobs.LINE_COLUMNS, "quantity", together=jobs.JOB_COLUMNS)
    assert len(moves(jobs.job_amounts(updated, table(spark, "parts").hint("broadcast")))) == 1


def test_loaded_rows_are_moved_once(lines):
    assert len(moves(loading.check_table(lines, "repair_parts", {}))) == 1


def test_new_rows_are_moved_once(spark):
    rows = table(spark, "addresses", [("010190-0000", "Vej", "1", "1000", "Denmark")])
    judged = changes.judge_new_rows("addresses", rows, table(spark, "addresses").hint("broadcast"), {})
    assert len([keys for keys in moves(judged)]) == 2  # the new rows and the existing keys
    assert judged.filter(F.col("rule").isNull()).count() == 1


def test_erasing_reads_a_kept_table_once(spark, lines, repair_jobs):
    kept, _ = identity.erase_customers({"repair_jobs": repair_jobs, "repair_parts": lines}, lines.limit(1), [])
    assert "Union" not in plan(kept["repair_parts"])
    assert kept["repair_parts"].count() == len(LINES)


NOON = dt.datetime(2024, 5, 1, 12)
