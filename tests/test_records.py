"""Changes across tables, dated records, stands and exports, worked out by hand on made-up rows."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from spokeshop.operators import changes, history, identity, models, stands
from spokeshop.operators.jobs import merge_overlapping
from spokeshop.plans import workshop
from spokeshop.schema import ALL_TABLES, load_order
from spokeshop.session import run_folder
from spokeshop.sources import read_table
from tests.shop_fixture import bike, cid, maker, part, state_a

D = dt.date


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def make(spark, table, data):
    return spark.createDataFrame(data, ALL_TABLES[table].schema)


def test_parents_load_before_children():
    assert load_order(["compatibility", "parts", "bikes", "manufacturers"]) == [["manufacturers"], ["bikes", "parts"], ["compatibility"]]


def test_a_delete_stops_at_references_that_do_not_cascade(spark):
    t = state_a(spark)
    # Makers 1 to 4 have products; a bike with jobs stays although its maker's other references are gone.
    kept, removed = changes.delete_cascade(t, "manufacturers", F.lit(True))
    assert rows(removed["manufacturers"], "manufacturer_id") == [(maker(n),) for n in (5, 6, 7)]
    assert kept["manufacturers"].count() == 4
    kept, removed = changes.delete_cascade({k: t[k] for k in ("bikes", "repair_jobs")}, "bikes", F.col("bike_type") == "Racing")
    assert rows(removed["bikes"], "bike_code") == [(bike(7),)] and kept["bikes"].count() == 6


def test_discontinued_products_stay_while_repairs_name_them(spark):
    t = state_a(spark)
    listed = {"bikes": t["bikes"].filter(F.col("bike_code").isin(bike(6), bike(7))), "parts": t["parts"].filter(F.col("part_code").isin(part(4), part(8), part(10), part(11)))}
    kept, report = changes.discontinue(t, listed)
    assert rows(report) == sorted([
        ("bikes", bike(6), "blocked", 2), ("bikes", bike(7), "deleted", 1), ("parts", part(4), "deleted", 2), ("parts", part(8), "blocked", 1),
        ("parts", part(10), "deleted", 1), ("parts", part(11), "deleted", 0), *(("manufacturers", maker(n), "deleted", 0) for n in (5, 6, 7))], key=str)
    assert kept["compatibility"].count() == 7 and kept["bikes"].count() == 6 and kept["parts"].count() == 8


def test_ids_are_corrected_in_all_tables_or_in_none(spark):
    ids = ["000000-0001", " 000000-0001", "0000000002", "0000000003 ", "\t000000-0003", "00000-0004", "000000-0005", None]
    t = {"customers": make(spark, "customers", [(i, "x") for i in ids]),
         "phone_numbers": make(spark, "phone_numbers", [("0000000002", "1"), ("0000000002", "1"), ("0000000006", "2")])}
    report = identity.id_corrections(t)
    assert rows(report) == sorted([
        (" 000000-0001", " 000000-0001", "taken", 1), ("0000000002", "000000-0002", "changed", 3), ("0000000003 ", "0000000003 ", "taken", 1),
        ("\t000000-0003", "\t000000-0003", "taken", 1), ("00000-0004", "00000-0004", "invalid", 1), ("0000000006", "000000-0006", "changed", 1)], key=str)
    after = identity.replace_ids(t["phone_numbers"], report)
    assert rows(after) == [("000000-0002", "1"), ("000000-0002", "1"), ("000000-0006", "2")] and after.columns == t["phone_numbers"].columns
    assert Counter(r[0] for r in rows(identity.replace_ids(t["customers"], report), "customer_id")) == Counter("000000-0002" if i == "0000000002" else i for i in ids)


def test_references_link_a_customer_only_under_one_secret(spark):
    t = make(spark, "phone_numbers", [(cid(1), "1"), (cid(1), "1"), (cid(1), "2"), (cid(2), "1"), (None, "3")])
    first, again, other = (identity.with_pseudonyms(t, key) for key in (b"made-up key 1", b"made-up key 1", b"made-up key 2"))
    assert rows(first) == rows(again) and first.count() == 4 and first.columns == ["customer_ref", "phone_number"]
    refs = [{r[0] for r in rows(x, "customer_ref") if r[0]} for x in (first, other)]
    assert [len(r) for r in refs] == [2, 2] and not refs[0] & refs[1]
    assert "made-up" not in first._jdf.queryExecution().toString()


def test_costs_use_the_price_of_the_day(spark):
    prices = make(spark, "part_prices", [
        ("P1", 10, D(2024, 1, 1), D(2024, 6, 30)), ("P1", 10, D(2024, 1, 1), D(2024, 6, 30)), ("P1", 20, D(2024, 6, 15), None),
        ("P2", 5, D(2024, 1, 1), None), ("P2", None, D(2024, 3, 1), D(2024, 3, 31))])
    days = [D(2023, 12, 31), D(2024, 1, 1), D(2024, 6, 14), D(2024, 6, 15), D(2024, 3, 31), D(2024, 4, 1)]
    jobs = make(spark, "repair_jobs", [("c", "b", d, d) for d in days])
    lines = make(spark, "repair_parts", [("c", "b", d, d, p, q) for d in days for p, q in (("P1", 2), ("P2", 3), ("P3", 1), ("P1", None))])
    assert [int(r[1]) for r in rows(history.job_cost_history(jobs, lines, prices), "start_date", "cost")] == [0, 35, 20, 35, 35, 55]


def test_changes_between_loads(spark):
    loads = [("B1", 2020, "Road"), ("B1", 2021, "Road"), ("B1", 2023, None), ("B1", 2024, None), ("B1", 2025, "Road"), ("B1", 2025, "Road"), ("B2", 2024, "x")]
    h = make(spark, "bikes_history", [(b, D(y, 12, 31), t, None, float("nan"), 1, "m") for b, y, t in loads])
    day = lambda y: D(y, 12, 31)
    assert rows(history.type_drift(h)) == [("B1", day(2023), day(2021), "Road", None), ("B1", day(2025), day(2024), None, "Road")]
    assert rows(history.bike_versions(h), "bike_code", "bike_type", "valid_from", "valid_to") == sorted([
        ("B1", "Road", day(2020), D(2023, 12, 30)), ("B1", None, day(2023), D(2025, 12, 30)), ("B1", "Road", day(2025), None), ("B2", "x", day(2024), None)], key=str)
    emails = make(spark, "customer_loads", [("a", "z", day(2020)), ("a", None, day(2021)), ("b", None, day(2020)), ("c", "old", day(2020)), ("c", "y", day(2021)), ("c", "Y", day(2021)), ("d", "", day(2020))])
    assert rows(history.latest_emails(emails)) == [("a", "z"), ("b", None), ("c", "Y"), ("d", "")]


def test_stands_are_as_few_as_the_busiest_day_needs(spark):
    choose = random.Random(4)
    jobs = []
    for n in range(400):
        start = D(2024, 1, 1) + dt.timedelta(days=choose.randint(0, 40))
        jobs.append((cid(n % 90), bike(n), start, start + dt.timedelta(days=choose.choice((-1, 0, 0, 0, 1, 2, 3, 30)))))
    jobs += [(cid(n), bike(n), D(2024, 1, 5), D(2024, 1, 6)) for n in range(1000, 1200)] + [(cid(1), bike(1), D(2024, 1, 1), None)]
    table, proper = make(spark, "repair_jobs", jobs + jobs[:5]), {j for j in jobs if j[3] and j[3] >= j[2]}
    open_on, used = Counter(), Counter()
    got = stands.assign_stands(table).collect()
    for r in got:
        for d in range((r.end_date - r.start_date).days + 1):
            open_on[r.start_date + dt.timedelta(days=d)] += 1
            used[r.stand, r.start_date + dt.timedelta(days=d)] += 1
    assert {tuple(r)[:4] for r in got} == proper and len(got) == len(proper) and max(used.values()) == 1
    assert {r.stand for r in got} == set(range(1, max(open_on.values()) + 1))
    # Serving the jobs one after another on three quarters of the stands gives the same schedule.
    free, wanted = [D.min] * -(-3 * max(open_on.values()) // 4), []
    for c, b, start, end in sorted(proper, key=lambda j: (j[2], j[3], j[0], j[1])):
        begin = max(start, min(free))
        free[free.index(min(free))] = begin + (end - start) + dt.timedelta(days=1)
        wanted.append((c, b, start, end, begin, (begin - start).days))
    assert sorted(map(tuple, stands.schedule_jobs(table).collect())) == sorted(wanted)


def test_facts_are_divided_by_month(spark, sf_small):
    out = run_folder(spark, "test-facts")
    facts = workshop.repair_line_facts(spark, sf_small, out)
    assert facts.count() == read_table(spark, sf_small, "repair_parts").distinct().count()
    written = spark.read.parquet(f"{out}/repair_line_facts.parquet")
    assert written.filter(F.col("start_month") != F.trunc("start_date", "month")).count() == 0
    plan = written.filter(F.col("start_month") == F.lit(D(2024, 3, 1)))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(start_month" in plan


def test_overlapping_jobs_merge_with_their_lines(spark):
    day = lambda n: D(2024, 5, n)
    job = lambda a, b, c="c": (c, "b", day(a), day(b) if b else None)
    jobs = make(spark, "repair_jobs", [job(1, 9), job(2, 3), job(9, 10), job(11, 11), job(11, 11), job(20, None), job(8, 5), job(3, 3, "d")])
    lines = make(spark, "repair_parts", [(*job(1, 9), "P", 2), (*job(2, 3), "P", 2), (*job(2, 3), "Q", None), (*job(1, 10), "P", 1), (*job(5, 6), "R", 4), (*job(8, 5), "S", 1)])
    merged, moved = merge_overlapping(jobs, lines)
    assert rows(merged) == sorted([(*job(1, 10), 3), (*job(11, 11), 1), (*job(20, None), 1), (*job(8, 5), 1), (*job(3, 3, "d"), 1)], key=str)
    assert rows(moved) == sorted([(*job(1, 10), "P", 5), (*job(1, 10), "Q", None), (*job(5, 6), "R", 4), (*job(8, 5), "S", 1)], key=str)
    again, same = merge_overlapping(merged, moved)
    assert rows(again.drop("merged_jobs")) == rows(merged.drop("merged_jobs")) and rows(same) == rows(moved)


def test_erased_customers_keep_their_repairs_under_a_new_id(spark):
    t = state_a(spark)
    names = ["customers", "phone_numbers", "repair_jobs", "repair_parts"]
    before = {n: t[n] for n in names} | {"customers": t["customers"].union(make(spark, "customers", [(cid(1), "second")]))}
    kept, tally = identity.erase_customers(before, t["customers"].filter(F.col("customer_id") == cid(1)), ["phone_numbers"])
    assert rows(tally) == [("customers", 1, 1), ("phone_numbers", 1, 0), ("repair_jobs", 0, 2), ("repair_parts", 0, 2)]
    new, = (r[0] for r in rows(kept["customers"].filter(F.col("email").isNull()), "customer_id"))
    assert len(new) == 11 and "-" not in new and all(df.filter(F.col("customer_id") == cid(1)).isEmpty() for df in kept.values())
    assert kept["repair_jobs"].filter(F.col("customer_id") == new).count() == 2 and kept["repair_jobs"].count() == 8


def test_return_chances_beat_one_chance_for_all(spark, sf_small):
    jobs = read_table(spark, sf_small, "repair_jobs").dropna()
    came = {r[0] for r in rows(jobs.filter(F.year("start_date") == 2025), "customer_id")}
    chances = rows(models.customer_return_model(jobs, D(2025, 1, 1)))
    share = sum(c in came for c, _ in chances) / len(chances)
    error = sum((p - (c in came)) ** 2 for c, p in chances) / len(chances)
    assert len({c for c, _ in chances}) == len(chances) and error <= 0.95 * share * (1 - share)
    assert models.customer_return_model(jobs.limit(0), D(2025, 1, 1)).count() == 0
