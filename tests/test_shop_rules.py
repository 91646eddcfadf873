"""Reports, costs and rules on the small hand-made shop, including boundary cases."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from spokeshop.operators import changes, integrity, jobs, reports
from spokeshop.schema import JOB_KEY, TABLES
from tests.shop_fixture import EXPECTED_COST, bike, cid, job_key, part, requests, state_a


def _set(df, *cols):
    return {tuple(r[c] for c in cols) if len(cols) > 1 else r[cols[0]] for r in df.collect()}


def test_reports_on_state_a(spark):
    t = state_a(spark)
    assert _set(reports.repeat_customers(t["repair_jobs"]), "customer_id") == {cid(1)}
    assert _set(reports.unused_parts(t["parts"], t["repair_parts"]), "part_code") == {part(4), part(10), part(11)}
    usage = _set(reports.part_usage(t["repair_parts"], t["parts"]), "part_code", "total_quantity")
    assert usage == {(part(1), 2), (part(6), 1), (part(8), 1)}
    counts = dict(_set(reports.repair_counts(t["repair_jobs"]), "bike_code", "repairs"))
    assert counts[bike(1)] == 2 and counts[bike(6)] == 1 and sum(counts.values()) == 8
    maxima = dict(_set(reports.max_repairs_per_type(t["repair_jobs"], t["bikes"]), "bike_type", "max_repairs"))
    assert maxima == {"Cargo": 2, "Folding": 1, "Kids": 1, "Racing": 1}
    best = reports.most_repaired_per_type(t["repair_jobs"], t["bikes"]).collect()
    assert [(r.bike_type, r.bike_code) for r in best] == [
        ("Cargo", bike(1)), ("Folding", bike(3)), ("Kids", bike(5)), ("Racing", bike(6)),
    ]
    ranked = _set(reports.ranked_top_bikes(t["repair_jobs"], t["bikes"]), "bike_code", "tie_rank")
    assert (bike(2), 2) in ranked and (bike(4), 2) in ranked and len(ranked) == 6
    assert _set(reports.own_brand_bikes(t["compatibility"], t["bikes"], t["parts"]), "bike_code") == {bike(1), bike(3), bike(5), bike(6)}


def test_job_costs_on_state_a(spark):
    t = state_a(spark)
    got = {tuple(r[c] for c in JOB_KEY): r.cost for r in jobs.job_costs(t["repair_jobs"], t["repair_parts"], t["parts"]).collect()}
    assert got == {job_key(j): Decimal(c).quantize(Decimal("0.01")) for j, c in EXPECTED_COST.items()}
    assert sum(got.values()) == Decimal("1710.00")


def test_cost_of_unknown_job_is_zero(spark):
    t = state_a(spark)
    keys = spark.createDataFrame([(cid(99), bike(1), dt.date(2024, 1, 1), dt.date(2024, 1, 2))], "customer_id string, bike_code string, start_date date, end_date date")
    assert jobs.cost_of_keys(keys, t["repair_parts"], t["parts"]).first().cost == Decimal("0.00")


def test_part_usage_period_is_inclusive_and_follows_start_date(spark):
    t = state_a(spark)
    edges = [dt.date(2023, 12, 31), dt.date(2024, 1, 1), dt.date(2024, 12, 31), dt.date(2025, 1, 1)]
    lines = spark.createDataFrame(
        [(cid(3), bike(3), d, d + dt.timedelta(days=400), part(9), 1) for d in edges], TABLES["repair_parts"].schema
    )
    usage = reports.part_usage(lines, t["parts"]).collect()
    assert [(r.part_code, r.total_quantity) for r in usage] == [(part(9), 2)]


def test_repeat_customers_edges(spark):
    t = state_a(spark)
    extra = spark.createDataFrame(
        [(cid(3), bike(1), dt.date(2025, 5, 1), dt.date(2025, 5, 2)),
         (cid(2), bike(3), dt.date(2025, 5, 1), dt.date(2025, 5, 2)),
         (cid(2), bike(3), dt.date(2025, 6, 1), dt.date(2025, 6, 2)),
         (cid(2), bike(3), dt.date(2025, 6, 1), dt.date(2025, 6, 2))],
        TABLES["repair_jobs"].schema,
    )
    got = reports.repeat_customers(t["repair_jobs"].unionByName(extra)).collect()
    assert sorted(r.customer_id for r in got) == [cid(1), cid(2)]


def test_null_type_groups_but_is_not_ranked(spark):
    t = state_a(spark)
    odd_bike = spark.createDataFrame([("B011", None, None, None, None, "0000000001")], TABLES["bikes"].schema)
    bikes = t["bikes"].unionByName(odd_bike)
    jobs_ = t["repair_jobs"].unionByName(
        spark.createDataFrame([(cid(4), "B011", dt.date(2025, 1, 1), dt.date(2025, 1, 2))], TABLES["repair_jobs"].schema)
    )
    assert None in _set(reports.max_repairs_per_type(jobs_, bikes), "bike_type")
    assert "B011" not in _set(reports.ranked_top_bikes(jobs_, bikes), "bike_code")
    assert "B011" not in _set(reports.most_repaired_per_type(jobs_, bikes), "bike_code")


def test_phone_update_refuses_collisions(spark):
    # made-up numbers for the test
    phones = spark.createDataFrame([(cid(3), "+45 1234 5678"), (cid(3), "12345678"), (cid(4), "+4587654321"), (cid(5), "not a number")],
                                   TABLES["phone_numbers"].schema)
    out = {(r.customer_id, r.old_number): (r.phone_number, r.status) for r in changes.tidy_phone_numbers(phones).collect()}
    assert out[(cid(3), "+45 1234 5678")] == ("+45 1234 5678", "refused")
    assert out[(cid(3), "12345678")] == ("12345678", "refused")
    assert out[(cid(4), "+4587654321")] == ("+4587654321", "unchanged")
    assert out[(cid(5), "not a number")] == ("not a number", "unchanged")


def test_address_move_to_unknown_zip_is_refused(spark):
    t = state_a(spark)
    addr = spark.createDataFrame([(cid(3), "S", "1", "1003", "denmark "), (cid(4), "S", "1", "9999", "DENMARK")],
                                 TABLES["addresses"].schema)
    out = {r.customer_id: (r.country, r.status) for r in changes.tidy_address_countries(addr, t["zip_codes"]).collect()}
    assert out == {cid(3): ("Denmark", "changed"), cid(4): ("DENMARK", "refused")}


def test_restrict_blocks_referenced_parts(spark):
    t = state_a(spark)
    out = {r.part_code: r.blocked for r in integrity.check_restrict(t["parts"], t["compatibility"], t["repair_parts"]).collect()}
    assert out[part(1)] is True and out[part(11)] is False


def test_cascade_leaves_no_orphans(spark):
    t = state_a(spark)
    kept, removed = changes.delete_cascade(t, "customers", F.col("customer_id") == cid(1))
    assert removed["repair_jobs"].count() == 2 and removed["repair_parts"].count() == 2
    assert removed["customer_names"].count() == 1 and removed["phone_numbers"].count() == 1
    merged = {**t, **kept}
    orphans = {r.child_table: r.orphan_rows for r in integrity.check_foreign_key(merged).collect()}
    assert all(v == 0 for v in orphans.values())


def test_upsert_conserves_quantity(spark):
    t = state_a(spark)
    reqs = requests(spark, [(1, 7, 7, 2), (2, 4, 2, 1), (3, 1, 1, -3)])
    merged = changes.upsert_accumulate(t["repair_parts"], reqs, list(JOB_KEY) + ["part_code"], "quantity")
    before = t["repair_parts"].agg(F.sum("quantity")).first()[0] + 0
    assert merged.agg(F.sum("quantity")).first()[0] == before + 2 + 1 - 3
    assert merged.count() == t["repair_parts"].count() + 1


def test_state_a_is_clean(spark):
    t = state_a(spark)
    assert all(r.null_rows == 0 for r in integrity.check_not_null(t).collect())
    assert all(r.too_long == 0 for r in integrity.check_column_types(t).collect())
    assert integrity.check_primary_key(t).count() == 0
    assert all(r.orphan_rows == 0 for r in integrity.check_foreign_key(t).collect())


def test_strict_changes_write_nothing_when_a_row_is_refused(spark, tmp_path):
    import pytest

    from spokeshop.plans.changes import RejectedRows, insert_customers

    # made-up personal IDs for the test; the second is malformed
    rows = spark.createDataFrame([("010101-0001", "a@example.com"), ("0101010002", "b@example.com")], "a string, b string")
    out = str(tmp_path / "strict")
    with pytest.raises(RejectedRows):
        insert_customers(spark, rows, out=out, strict=True)
    assert not (tmp_path / "strict").exists()
    report = insert_customers(spark, rows, out=str(tmp_path / "lenient"))
    assert sorted(r.status for r in report.collect()) == ["inserted", "rejected"]
