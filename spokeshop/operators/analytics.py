"""Operational analytics over repair jobs, lines, customers and the catalog.

All are declarative DataFrame plans. Costs come from the job-costing operator, so every
report prices jobs the same way. Windows are only used where order matters (intervals
between visits, top parts, percentiles) and always over keys that were aggregated first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeshop.functions import canonical_text, email_domain, line_amount, phone_normal_form, to_cost
from spokeshop.operators.jobs import JOB_COLUMNS, distinct_jobs, distinct_lines, job_costs
from spokeshop.operators.ordered import month_index, neighbour_in_group

DATA_START = dt.date(2019, 1, 1)
DATA_END = dt.date(2025, 12, 31)


def _costed_jobs(repair_jobs: DataFrame, repair_parts: DataFrame, parts: DataFrame) -> DataFrame:
    return job_costs(repair_jobs, repair_parts, parts)


def monthly_parts_revenue(repair_jobs: DataFrame, repair_parts: DataFrame, parts: DataFrame) -> DataFrame:
    return (
        _costed_jobs(repair_jobs, repair_parts, parts)
        .groupBy(F.trunc("start_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("jobs"), to_cost(F.sum("cost"), 18).alias("parts_revenue"))
    )


def manufacturer_revenue(repair_parts: DataFrame, parts: DataFrame, manufacturers: DataFrame) -> DataFrame:
    lines = distinct_lines(repair_parts).join(
        parts.select("part_code", "unit_price", "manufacturer_id"), "part_code"
    )
    per_maker = lines.groupBy("manufacturer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.col("quantity").cast("long")), F.lit(0)).alias("units"),
        to_cost(F.coalesce(F.sum(line_amount("unit_price", "quantity")), F.lit(0)), 18).alias("revenue"),
    )
    return per_maker.join(manufacturers.select("manufacturer_id", "name"), "manufacturer_id", "left").select(
        "manufacturer_id", "name", "lines", "units", "revenue"
    )


def customer_spend(repair_jobs: DataFrame, repair_parts: DataFrame, parts: DataFrame) -> DataFrame:
    return _costed_jobs(repair_jobs, repair_parts, parts).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("jobs"),
        to_cost(F.sum("cost"), 18).alias("total_cost"),
        F.min("start_date").alias("first_start"),
        F.max("start_date").alias("last_start"),
    )


def bike_type_repair_stats(repair_jobs: DataFrame, repair_parts: DataFrame, parts: DataFrame,
                           bikes: DataFrame) -> DataFrame:
    return (
        _costed_jobs(repair_jobs, repair_parts, parts)
        .join(bikes.select("bike_code", "bike_type"), "bike_code")
        .groupBy("bike_type")
        .agg(
            F.count(F.lit(1)).alias("jobs"),
            F.count_distinct("bike_code").alias("bikes"),
            F.avg(F.col("cost").cast("double")).alias("avg_cost"),
        )
    )


def top_parts_per_bike_type(repair_parts: DataFrame, bikes: DataFrame, k: int = 3) -> DataFrame:
    """The k parts fitted in the largest quantity on each bike type."""
    per_part = (
        distinct_lines(repair_parts)
        .join(bikes.select("bike_code", "bike_type").filter(F.col("bike_type").isNotNull()), "bike_code")
        .groupBy("bike_type", "part_code")
        .agg(F.coalesce(F.sum(F.col("quantity").cast("long")), F.lit(0)).alias("quantity"))
    )
    w = Window.partitionBy("bike_type").orderBy(F.desc("quantity"), F.asc("part_code"))
    return (
        per_part.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("bike_type", "rank", "part_code", "quantity")
    )


def _first_row(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per key, the row that sorts first by ``columns`` ascending with NULLs last."""
    ordered = []
    for c in columns:
        ordered += [F.col(c).isNull().alias(f"_{c}_null"), F.col(c)]
    first = df.groupBy(key).agg(F.min(F.struct(*ordered)).alias("_first"))
    return first.select(key, *[F.col(f"_first.{c}").alias(c) for c in columns])


def customer_profile(customers: DataFrame, customer_names: DataFrame, phone_numbers: DataFrame,
                     addresses: DataFrame, zip_codes: DataFrame) -> DataFrame:
    emails = customers.groupBy("customer_id").agg(F.min("email").alias("email"))
    phones = (
        phone_numbers.filter(F.col("phone_number").isNotNull())
        .groupBy("customer_id")
        .agg(F.array_sort(F.collect_set("phone_number")).alias("phones"))
    )
    address = _first_row(addresses, "customer_id", ["street", "civic_number", "zip_code", "country"])
    cities = zip_codes.select("zip_code", "country", "city").dropDuplicates(["zip_code", "country"])
    return (
        emails.join(customer_names.select("customer_id", "first_name", "last_name"), "customer_id", "left")
        .join(phones, "customer_id", "left")
        .join(address, "customer_id", "left")
        .join(cities, ["zip_code", "country"], "left")
        .select(
            "customer_id", "email", "first_name", "last_name",
            F.coalesce("phones", F.array().cast("array<string>")).alias("phones"),
            "street", "civic_number", "zip_code", "country", "city",
        )
    )


def city_repair_volume(repair_jobs: DataFrame, addresses: DataFrame, zip_codes: DataFrame) -> DataFrame:
    places = (
        addresses.select("customer_id", "zip_code", "country").distinct()
        .join(zip_codes.select("zip_code", "country", "city"), ["zip_code", "country"])
        .select("customer_id", "country", "city")
        .distinct()
    )
    return (
        distinct_jobs(repair_jobs)
        .join(places, "customer_id")
        .groupBy("country", "city")
        .agg(F.count(F.lit(1)).alias("jobs"), F.count_distinct("customer_id").alias("customers"))
    )


def repeat_repair_intervals(repair_jobs: DataFrame) -> DataFrame:
    """Days from the previous job's end to each repeat job's start on one customer's bike.

    The previous job comes from a window split by start month, so a bike with a long
    history is not one window partition.
    """
    jobs = distinct_jobs(repair_jobs)
    return (
        neighbour_in_group(jobs, ["customer_id", "bike_code"], ["start_date", "end_date"], "end_date",
                           "prev_end", month_index("start_date"), step=-1)
        .filter(F.col("prev_end").isNotNull())
        .withColumn("gap_days", F.datediff("start_date", "prev_end"))
        .select(*JOB_COLUMNS, "prev_end", "gap_days")
    )


def workshop_daily_load(repair_jobs: DataFrame, first_day: dt.date = DATA_START,
                        last_day: dt.date = DATA_END) -> DataFrame:
    """Jobs open on each calendar day, from +1/-1 events summed per day and a running total.

    Only the per-day deltas, one row per day of the period, reach the running sum, so its
    size is bounded by the calendar, not by the number of jobs.
    """
    lo, hi = F.lit(first_day), F.lit(last_day)
    jobs = distinct_jobs(repair_jobs).filter(
        (F.col("end_date") >= F.col("start_date")) & (F.col("end_date") >= lo) & (F.col("start_date") <= hi)
    )
    opens = jobs.select(F.greatest("start_date", lo).alias("day"), F.lit(1).alias("delta"),
                        F.when(F.col("start_date") >= lo, 1).otherwise(0).alias("starts"))
    closes = jobs.filter(F.col("end_date") < hi).select(
        F.date_add("end_date", 1).alias("day"), F.lit(-1).alias("delta"), F.lit(0).alias("starts")
    )
    deltas = opens.unionByName(closes).groupBy("day").agg(
        F.sum("delta").alias("delta"), F.sum("starts").alias("starting")
    )
    calendar = deltas.sparkSession.range(1).select(F.explode(F.sequence(lo, hi)).alias("day"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        calendar.join(deltas, "day", "left")
        .select(
            "day",
            F.sum(F.coalesce("delta", F.lit(0))).over(w).cast("long").alias("open_jobs"),
            F.coalesce("starting", F.lit(0)).cast("long").alias("starting"),
        )
    )


def rework_rate(repair_jobs: DataFrame, bikes: DataFrame, window_days: int = 30) -> DataFrame:
    """Share of jobs followed within ``window_days`` of their end by another job on the bike.

    The next later start on the same customer's bike comes from a lead over that bike's
    distinct start dates, so each job needs one comparison.
    """
    jobs = distinct_jobs(repair_jobs)
    starts = jobs.select("customer_id", "bike_code", "start_date").distinct()
    nxt = neighbour_in_group(starts, ["customer_id", "bike_code"], ["start_date"], "start_date",
                             "next_start", month_index("start_date"), step=1)
    flagged = jobs.join(nxt, ["customer_id", "bike_code", "start_date"]).withColumn(
        "reworked",
        F.coalesce(F.col("next_start") <= F.date_add("end_date", window_days), F.lit(False)),
    )
    return (
        flagged.join(bikes.select("bike_code", "bike_type"), "bike_code")
        .groupBy("bike_type")
        .agg(F.count(F.lit(1)).alias("jobs"), F.sum(F.col("reworked").cast("long")).alias("reworked"))
        .withColumn("rate", F.col("reworked") / F.col("jobs"))
    )


def churned_customers(repair_jobs: DataFrame, as_of: dt.date = DATA_END, idle_days: int = 365) -> DataFrame:
    last = distinct_jobs(repair_jobs).groupBy("customer_id").agg(F.max("start_date").alias("last_start"))
    return (
        last.withColumn("days_idle", F.datediff(F.lit(as_of), "last_start"))
        .filter(F.col("days_idle") > idle_days)
    )


def cohort_retention(repair_jobs: DataFrame) -> DataFrame:
    visits = distinct_jobs(repair_jobs).select("customer_id", F.year("start_date").alias("year")).distinct()
    cohorts = visits.groupBy("customer_id").agg(F.min("year").alias("cohort_year"))
    return (
        visits.join(cohorts, "customer_id")
        .groupBy("cohort_year", "year")
        .agg(F.count(F.lit(1)).alias("customers"))
        .select("cohort_year", "year", "customers")
    )


def seasonal_repair_profile(repair_jobs: DataFrame) -> DataFrame:
    per_month = distinct_jobs(repair_jobs).groupBy(F.month("start_date").alias("month")).agg(
        F.count(F.lit(1)).alias("jobs")
    )
    w = Window.partitionBy()
    return per_month.withColumn("share", F.col("jobs") / F.sum("jobs").over(w))


def parts_used_together(repair_parts: DataFrame, min_jobs: int = 10) -> DataFrame:
    """Pairs of parts fitted together in at least ``min_jobs`` jobs.

    A pair can only be that frequent if both parts are, so jobs are first cut down to
    parts on at least ``min_jobs`` jobs before pairs are formed; the pair counts then
    combine partially on the map side.
    """
    fitted = repair_parts.select(*JOB_COLUMNS, "part_code").distinct()
    frequent = (
        fitted.groupBy("part_code").agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= min_jobs).select("part_code")
    )
    kept = fitted.join(frequent, "part_code", "left_semi")
    a = kept.withColumnRenamed("part_code", "part_a")
    b = kept.withColumnRenamed("part_code", "part_b")
    return (
        a.join(b, JOB_COLUMNS)
        .filter(F.col("part_a") < F.col("part_b"))
        .groupBy("part_a", "part_b")
        .agg(F.count(F.lit(1)).alias("jobs"))
        .filter(F.col("jobs") >= min_jobs)
    )


def job_cost_percentiles(repair_jobs: DataFrame, repair_parts: DataFrame, parts: DataFrame,
                         bikes: DataFrame) -> DataFrame:
    """Nearest-rank median and 90th percentile of job cost per bike type.

    Costs are first counted per (type, cost), so the running count that finds each rank
    walks distinct costs, not jobs.
    """
    costed = _costed_jobs(repair_jobs, repair_parts, parts).join(bikes.select("bike_code", "bike_type"), "bike_code")
    hist = costed.groupBy("bike_type", "cost").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("bike_type").orderBy("cost").rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy("bike_type")
    ranked = hist.withColumn("cum", F.sum("n").over(w)).withColumn("jobs", F.sum("n").over(total))

    def pick(p: int) -> F.Column:
        need = F.ceil(F.col("jobs") * F.lit(p) / F.lit(100))
        return F.min(F.when(F.col("cum") >= need, F.col("cost")))

    return ranked.groupBy("bike_type").agg(
        F.max("jobs").cast("long").alias("jobs"), pick(50).alias("p50_cost"), pick(90).alias("p90_cost")
    )


def compatibility_coverage(parts: DataFrame, compatibility: DataFrame, bikes: DataFrame,
                           repair_parts: DataFrame) -> DataFrame:
    known = bikes.select("bike_code")
    fits = (
        compatibility.select("part_code", "bike_code").distinct().join(known, "bike_code", "left_semi")
        .groupBy("part_code").agg(F.count(F.lit(1)).alias("compatible_bikes"))
    )
    fitted = (
        repair_parts.select("part_code", "bike_code").distinct().join(known, "bike_code", "left_semi")
        .groupBy("part_code").agg(F.count(F.lit(1)).alias("fitted_bikes"))
    )
    return (
        parts.select("part_code")
        .join(fits, "part_code", "left")
        .join(fitted, "part_code", "left")
        .select(
            "part_code",
            F.coalesce("compatible_bikes", F.lit(0)).cast("long").alias("compatible_bikes"),
            F.coalesce("fitted_bikes", F.lit(0)).cast("long").alias("fitted_bikes"),
        )
    )


def shared_phone_numbers(phone_numbers: DataFrame) -> DataFrame:
    normal = (
        phone_numbers.filter(F.col("phone_number").isNotNull())
        .select(phone_normal_form("phone_number").alias("phone_number"), "customer_id")
        .distinct()
    )
    return (
        normal.groupBy("phone_number")
        .agg(F.count(F.lit(1)).alias("customers"), F.array_sort(F.collect_list("customer_id")).alias("customer_ids"))
        .filter(F.col("customers") > 1)
    )


def email_domain_counts(customers: DataFrame) -> DataFrame:
    return (
        customers.select(email_domain("email").alias("domain"), "customer_id")
        .filter(F.col("domain").isNotNull())
        .groupBy("domain")
        .agg(F.count_distinct("customer_id").alias("customers"))
    )


def catalog_summary(manufacturers: DataFrame, bikes: DataFrame, parts: DataFrame) -> DataFrame:
    bike_counts = bikes.groupBy("manufacturer_id").agg(F.count(F.lit(1)).alias("bikes"))
    part_stats = parts.groupBy("manufacturer_id").agg(
        F.count(F.lit(1)).alias("parts"),
        F.count("unit_price").alias("priced_parts"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
    )
    return (
        manufacturers.select("manufacturer_id", "name")
        .join(bike_counts, "manufacturer_id", "left")
        .join(part_stats, "manufacturer_id", "left")
        .select(
            "manufacturer_id", "name",
            F.coalesce("bikes", F.lit(0)).cast("long").alias("bikes"),
            F.coalesce("parts", F.lit(0)).cast("long").alias("parts"),
            F.coalesce("priced_parts", F.lit(0)).cast("long").alias("priced_parts"),
            "min_price", "max_price",
        )
    )


def parts_per_job(repair_jobs: DataFrame, repair_parts: DataFrame) -> DataFrame:
    per_job = distinct_lines(repair_parts).groupBy(*JOB_COLUMNS).agg(
        F.count_distinct("part_code").alias("parts"), F.sum(F.col("quantity").cast("long")).alias("units")
    )
    return distinct_jobs(repair_jobs).join(per_job, JOB_COLUMNS, "left").select(
        *JOB_COLUMNS,
        F.coalesce("parts", F.lit(0)).cast("long").alias("parts"),
        F.coalesce("units", F.lit(0)).cast("long").alias("units"),
    )


def canonical_bike_types(bikes: DataFrame, repair_jobs: DataFrame) -> DataFrame:
    typed = bikes.select("bike_code", "bike_type", canonical_text("bike_type").alias("canonical"))
    per_type = typed.groupBy("canonical").agg(
        F.count_distinct("bike_type").alias("variants"), F.count(F.lit(1)).alias("bikes")
    )
    jobs = (
        distinct_jobs(repair_jobs).join(typed.select("bike_code", "canonical"), "bike_code")
        .groupBy("canonical").agg(F.count(F.lit(1)).alias("jobs"))
    )
    return per_type.join(jobs, per_type["canonical"].eqNullSafe(jobs["canonical"]), "left").select(
        per_type["canonical"].alias("bike_type"), "variants", "bikes",
        F.coalesce("jobs", F.lit(0)).cast("long").alias("jobs"),
    )
