"""Properties: the ordered cap against a plain loop, splits that cover their input, and
results that do not depend on how the data is partitioned."""

import datetime as dt

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from spokeshop.plans import analytics, checks, reports
from spokeshop.sources import read_table
from tests.compare import spark_rows

CAP = 1000

request = st.tuples(
    st.integers(0, 2),                                   # job
    st.one_of(st.none(), st.integers(-300, 700)),        # amount, NULL when unknown
)


def _loop(base: dict, reqs: list) -> dict:
    cost = dict(base)
    out = {}
    for seq, job, amount in sorted(reqs):
        c = cost[job]
        if amount is not None and c + amount > CAP:
            out[seq] = (False, c)
        else:
            cost[job] = c + (amount or 0)
            out[seq] = (True, cost[job])
    return out


def test_repair_counts_add_up_to_distinct_jobs(spark, odd_dir):
    counts = reports.repair_counts(spark, odd_dir)
    jobs = read_table(spark, odd_dir, "repair_jobs").dropna().distinct().count()
    assert counts.agg(F.sum("repairs")).first()[0] == jobs


def test_seasonal_shares_sum_to_one(spark, odd_dir):
    total = analytics.seasonal_repair_profile(spark, odd_dir).agg(F.sum("share")).first()[0]
    assert abs(total - 1.0) < 1e-9


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    jobs_ = [reports.most_repaired_per_type, reports.job_costs, checks.check_primary_key, analytics.rework_rate,
             analytics.job_cost_percentiles, analytics.workshop_daily_load]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = {}
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results[n] = [spark_rows(j(spark, odd_dir)) for j in jobs_]
        assert results["1"] == results["13"]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10_000), st.integers(0, 200)), min_size=1, max_size=80, unique_by=lambda x: x[0]),
       st.sampled_from([1, 3, 50]))
def test_running_max_matches_brute_force(spark, rows, rows_per_range):
    from spokeshop.operators.ordered import running_max_before

    df = spark.createDataFrame(rows, "seq long, v long")
    got = {r.seq: r.prev for r in running_max_before(df, "seq", "v", "prev", rows_per_range=rows_per_range).collect()}
    expected = {}
    for seq, _ in rows:
        earlier = [v for s, v in rows if s < seq]
        expected[seq] = max(earlier) if earlier else None
    assert got == expected


def test_a_stray_value_does_not_collapse_the_ranges(spark):
    from spokeshop.operators.ordered import cut_into_ranges

    df = spark.range(1000).withColumn("id", F.when(F.col("id") == 999, 10**15).otherwise(F.col("id")))
    sizes = [r["count"] for r in cut_into_ranges(df, "id", rows_per_range=100).groupBy("_range").count().collect()]
    assert len(sizes) == 10 and max(sizes) <= 200


def test_blocked_deletes_name_the_restricting_children(spark):
    from spokeshop.operators.integrity import blocked_deletes
    from tests.shop_fixture import part, state_a

    t = state_a(spark)
    keys = spark.createDataFrame([(part(1),), (part(11),)], "part_code string")
    blocked = {(r.part_code, r.child_table) for r in blocked_deletes(t, "parts", keys).collect()}
    assert blocked == {(part(1), "compatibility"), (part(1), "repair_parts")}


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 400)), min_size=1, max_size=60, unique=True))
def test_neighbours_across_month_buckets(spark, rows):
    from spokeshop.operators.ordered import month_index, neighbour_in_group

    start = dt.date(2024, 1, 1)
    data = [(f"G{g}", start + dt.timedelta(days=d)) for g, d in rows]
    df = spark.createDataFrame(data, "g string, day date")
    prev = neighbour_in_group(df, ["g"], ["day"], "day", "prev", month_index("day"), step=-1)
    nxt = neighbour_in_group(df, ["g"], ["day"], "day", "next", month_index("day"), step=1)
    got_prev = {(r.g, r.day): r.prev for r in prev.collect()}
    got_next = {(r.g, r.day): r.next for r in nxt.collect()}
    for g, day in data:
        days = sorted(d for h, d in data if h == g)
        i = days.index(day)
        assert got_prev[(g, day)] == (days[i - 1] if i > 0 else None)
        assert got_next[(g, day)] == (days[i + 1] if i + 1 < len(days) else None)
