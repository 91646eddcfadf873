"""Sketches, families and models checked against exact answers and held-out data."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from spokeshop.operators import models
from spokeshop.operators.jobs import distinct_jobs, distinct_lines
from spokeshop.plans import insights
from spokeshop.sources import read_table, read_tables
from tests.conftest import data_root

FOLDERS = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("name", FOLDERS)
def test_distinct_customers_within_five_percent(spark, name):
    folder = f"{data_root()}/{name}"
    got = {r.bike_type: r.customers for r in insights.approx_customers_per_type(spark, folder).collect()}
    t = read_tables(spark, folder, ["repair_jobs", "bikes"])
    exact = {
        r.bike_type: r.n
        for r in distinct_jobs(t["repair_jobs"]).join(t["bikes"], "bike_code")
        .groupBy("bike_type").agg(F.count_distinct("customer_id").alias("n")).collect()
    }
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


@pytest.mark.parametrize("name", FOLDERS)
def test_median_quantity_rank_tolerance(spark, name):
    folder = f"{data_root()}/{name}"
    got = {r.part_code: (r.lines, r.median_quantity) for r in insights.approx_quantity_quantiles(spark, folder).collect()}
    t = read_tables(spark, folder, ["repair_parts", "parts"])
    lines = (
        distinct_lines(t["repair_parts"]).filter(F.col("quantity").isNotNull())
        .join(t["parts"].select("part_code"), "part_code", "left_semi")
        .groupBy("part_code").agg(F.sort_array(F.collect_list("quantity")).alias("q")).collect()
    )
    assert set(got) == {r.part_code for r in lines}
    for r in lines:
        n, value = got[r.part_code]
        assert n == len(r.q)
        target = math.ceil(n / 2)
        tol = max(1, 0.01 * n)
        ranks = [i + 1 for i, v in enumerate(r.q) if v == value]
        assert ranks and any(abs(k - target) <= tol for k in ranks), (r.part_code, value)


@pytest.mark.parametrize("name", FOLDERS)
def test_heavy_hitters(spark, name):
    folder = f"{data_root()}/{name}"
    got = {r.part_code: r.share for r in insights.heavy_hitter_parts(spark, folder).collect()}
    lines = distinct_lines(read_table(spark, folder, "repair_parts"))
    total = lines.count()
    true = {r.part_code: r.n / total for r in lines.groupBy("part_code").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert {p for p, s in true.items() if s >= 0.01} <= set(got)
    assert all(true[p] >= 0.009 and abs(got[p] - true[p]) <= 0.001 for p in got)


def _union_find_families(bikes, parts, edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for b in bikes:
        find(("b", b))
    for b, p in edges:
        if b in bikes and p in parts:
            ra, rb = find(("b", b)), find(("p", p))
            if ra != rb:
                parent[ra] = rb
    groups = {}
    for b in bikes:
        groups.setdefault(find(("b", b)), []).append(b)
    return {b: min(members) for members in groups.values() for b in members}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_families_match_union_find(spark, name):
    folder = f"{data_root()}/{name}"
    got = {r.bike_code: r.family for r in insights.compatibility_components(spark, folder).collect()}
    t = read_tables(spark, folder, ["bikes", "parts", "compatibility"])
    bikes = {r.bike_code for r in t["bikes"].collect()}
    parts = {r.part_code for r in t["parts"].collect()}
    edges = [(r.bike_code, r.part_code) for r in t["compatibility"].collect()]
    assert got == _union_find_families(bikes, parts, edges)


@pytest.mark.parametrize("n", [12, 100])
def test_families_on_a_chain(spark, n):
    # bikes linked only through a chain of parts need several rounds
    bikes = spark.createDataFrame([(f"B{i:03d}",) for i in range(n)], "bike_code string")
    parts = spark.createDataFrame([(f"P{i:03d}",) for i in range(n)], "part_code string")
    edges = spark.createDataFrame(
        [(f"B{i:03d}", f"P{i:03d}") for i in range(n)] + [(f"B{i + 1:03d}", f"P{i:03d}") for i in range(n - 1) if i != 5],
        "bike_code string, part_code string",
    )
    from spokeshop.operators.families import bike_families

    got = {r.bike_code: r.family for r in bike_families(bikes, parts, edges).collect()}
    assert got == {f"B{i:03d}": ("B000" if i <= 5 else "B006") for i in range(n)}


@pytest.mark.parametrize("name", FOLDERS)
def test_duration_model_beats_the_median(spark, name):
    folder = f"{data_root()}/{name}"
    pred = insights.repair_duration_model(spark, folder)
    jobs = distinct_jobs(read_table(spark, folder, "repair_jobs")).withColumn("days", F.datediff("end_date", "start_date"))
    jobs = jobs.filter(F.col("days").between(0, 14))
    train = jobs.filter(F.col("start_date") < F.lit(dt.date(2025, 1, 1)))
    test = jobs.filter(F.year("start_date") == 2025)
    median = train.agg(F.percentile("days", 0.5)).first()[0]
    scored = test.join(pred, ["customer_id", "bike_code", "start_date", "end_date"])
    assert scored.count() == test.count() == pred.count()
    model_mae = scored.agg(F.avg(F.abs(F.col("predicted_days") - F.col("days")))).first()[0]
    base_mae = test.agg(F.avg(F.abs(F.lit(median) - F.col("days")))).first()[0]
    assert model_mae <= 1.05 * base_mae


@pytest.mark.parametrize("name", ["sf0.01"])
def test_demand_forecast_on_held_out_months(spark, name):
    folder = f"{data_root()}/{name}"
    t = read_tables(spark, folder, ["repair_parts", "parts", "repair_jobs"])
    demand = models.monthly_part_demand(t["repair_parts"], t["repair_jobs"])
    cut = dt.date(2024, 12, 1)
    fc = models.forecast_part_demand(demand, t["parts"], history_end=cut, horizon=3)
    actual = demand.filter((F.col("month") > F.lit(cut)) & (F.col("month") <= F.lit(dt.date(2025, 3, 1))))
    flat = demand.filter((F.col("month") > F.lit(dt.date(2023, 12, 1))) & (F.col("month") <= F.lit(cut))).groupBy(
        "part_code").agg((F.sum("quantity") / 12.0).alias("flat"))
    scored = fc.join(actual, ["part_code", "month"], "left").join(flat, "part_code").fillna(0, ["quantity"])
    err = scored.agg(F.avg(F.abs(F.col("forecast_quantity") - F.col("quantity"))).alias("m"),
                     F.avg(F.abs(F.col("flat") - F.col("quantity"))).alias("f")).first()
    assert err.m <= err.f


def test_parts_without_use_are_forecast_too(spark):
    from tests.shop_fixture import part, state_a

    t = state_a(spark)
    demand = models.monthly_part_demand(t["repair_parts"], t["repair_jobs"])
    got = models.forecast_part_demand(demand, t["parts"], horizon=2).collect()
    assert len(got) == 2 * t["parts"].count()
    assert {r.forecast_quantity for r in got if r.part_code == part(11)} == {0.0}
    assert all(r.forecast_quantity > 0 for r in got if r.part_code == part(7))
