"""Plan shape: no cartesian products, no row-at-a-time Python, filters reach the scans."""

import pytest

from spokeshop.plans import analytics, checks, insights, reports
from spokeshop.sources import read_table

READ_ONLY_JOBS = [
    getattr(m, n)
    for m, names in [
        (reports, ["repeat_customers", "unused_parts", "part_usage", "repair_counts", "max_repairs_per_type",
                   "ranked_top_bikes", "most_repaired_per_type", "own_brand_bikes", "job_costs",
                   "job_cost_lookup", "jobs_over_cap", "job_durations", "line_costs"]),
        (checks, ["check_not_null", "check_column_types", "check_primary_key", "check_foreign_key",
                  "check_restrict", "participation_audit", "incompatible_repair_lines",
                  "conflicting_customer_rows", "overlapping_jobs", "bikes_without_parts", "contact_gaps",
                  "unpriced_part_lines"]),
        (analytics, [n for n in dir(analytics) if not n.startswith("_") and n.islower() and callable(getattr(analytics, n))
                     and n not in ("annotations",)]),
        (insights, ["approx_customers_per_type", "approx_quantity_quantiles", "heavy_hitter_parts"]),
    ]
    for n in names
]

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [j for j in READ_ONLY_JOBS if j.__module__.startswith("spokeshop.plans")],
                         ids=lambda j: j.__name__)
def test_no_cartesian_product_or_python(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert not any(b in plan for b in BANNED), plan


def test_date_range_reaches_the_scan(spark, sf_small):
    plan = _plan(reports.part_usage(spark, sf_small))
    assert "PushedFilters: [IsNotNull(start_date), GreaterThanOrEqual(start_date" in plan


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(reports.unused_parts(spark, sf_small))
    assert "ReadSchema: struct<part_code:string>" in plan


def test_declared_schema_is_used(spark, sf_small):
    df = read_table(spark, sf_small, "part_requests")
    assert df.schema["requested_at"].dataType.typeName() == "timestamp_ntz"
