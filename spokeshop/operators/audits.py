"""Audits of the shop's data against what its design says should hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeshop.functions import canonical_text
from spokeshop.operators.jobs import JOB_COLUMNS, distinct_jobs, distinct_lines

# Width in days of the date buckets the overlap search joins on.
OVERLAP_BUCKET_DAYS = 30


def participation_audit(manufacturers: DataFrame, bikes: DataFrame, parts: DataFrame,
                        repair_jobs: DataFrame) -> DataFrame:
    """Makers with no bike and no part, and bikes with no repair job."""
    makers_used = bikes.select("manufacturer_id").unionByName(parts.select("manufacturer_id")).distinct()
    idle_makers = manufacturers.join(makers_used, "manufacturer_id", "left_anti").select(
        F.lit("manufacturer_without_products").alias("kind"), F.col("manufacturer_id").alias("key_value")
    )
    idle_bikes = bikes.join(repair_jobs.select("bike_code").distinct(), "bike_code", "left_anti").select(
        F.lit("bike_without_repairs").alias("kind"), F.col("bike_code").alias("key_value")
    )
    return idle_makers.unionByName(idle_bikes)


def incompatible_repair_lines(repair_parts: DataFrame, compatibility: DataFrame) -> DataFrame:
    """Distinct lines whose (bike, part) pair is not listed as compatible."""
    return distinct_lines(repair_parts).join(
        compatibility.select("bike_code", "part_code"), ["bike_code", "part_code"], "left_anti"
    ).select(*JOB_COLUMNS, "part_code", "quantity")


def conflicting_customer_rows(customers: DataFrame) -> DataFrame:
    """Customer IDs delivered on several distinct rows, with their distinct emails."""
    return (
        customers.select("customer_id", "email").distinct()
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("variants"), F.array_sort(F.collect_set("email")).alias("emails"))
        .filter(F.col("variants") > 1)
    )


def bikes_without_parts(bikes: DataFrame, compatibility: DataFrame, parts: DataFrame) -> DataFrame:
    fitting = compatibility.select("bike_code", "part_code").join(parts.select("part_code"), "part_code", "left_semi")
    return bikes.join(fitting.select("bike_code"), "bike_code", "left_anti").select("bike_code", "manufacturer_id")


def contact_gaps(customers: DataFrame, customer_names: DataFrame, phone_numbers: DataFrame,
                 addresses: DataFrame) -> DataFrame:
    """Customers lacking a name, a phone number or an address."""
    def flag(df: DataFrame, name: str) -> DataFrame:
        return df.select("customer_id").distinct().withColumn(name, F.lit(True))

    phones = phone_numbers.filter(F.col("phone_number").isNotNull())
    out = (
        customers.select("customer_id").distinct()
        .join(flag(customer_names, "has_name"), "customer_id", "left")
        .join(flag(phones, "has_phone"), "customer_id", "left")
        .join(flag(addresses, "has_address"), "customer_id", "left")
        .select("customer_id", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("has_name", "has_phone", "has_address")])
    )
    return out.filter(~(F.col("has_name") & F.col("has_phone") & F.col("has_address")))


def unpriced_part_lines(parts: DataFrame, repair_parts: DataFrame) -> DataFrame:
    """Unpriced parts that repair lines use, with their lines and jobs."""
    unpriced = parts.filter(F.col("unit_price").isNull()).select("part_code")
    lines = distinct_lines(repair_parts).join(unpriced, "part_code", "left_semi")
    return lines.groupBy("part_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(*JOB_COLUMNS).alias("jobs"),
    )


def _day(c: str) -> F.Column:
    return F.unix_date(F.col(c))


def overlapping_jobs(repair_jobs: DataFrame, bucket_days: int = OVERLAP_BUCKET_DAYS) -> DataFrame:
    """Pairs of jobs on one customer and bike whose inclusive date ranges overlap.

    A range join: job b is compared only with jobs a covering the date bucket that holds
    b's start. Two overlapping jobs always meet there, because the later start lies inside
    the earlier job, and they meet nowhere else, so each pair comes out once without
    pairing every job of a customer's bike with every other.
    """
    jobs = distinct_jobs(repair_jobs).filter(F.col("end_date") >= F.col("start_date"))
    covering = jobs.select(
        "customer_id", "bike_code",
        F.col("start_date").alias("start_a"), F.col("end_date").alias("end_a"),
        F.explode(F.sequence(F.floor(_day("start_date") / bucket_days), F.floor(_day("end_date") / bucket_days))).alias("bucket"),
    )
    starting = jobs.select(
        "customer_id", "bike_code",
        F.col("start_date").alias("start_b"), F.col("end_date").alias("end_b"),
        F.floor(_day("start_date") / bucket_days).alias("bucket"),
    )
    a_first = (F.col("start_a") < F.col("start_b")) | (
        (F.col("start_a") == F.col("start_b")) & (F.col("end_a") < F.col("end_b"))
    )
    return (
        covering.join(starting, ["customer_id", "bike_code", "bucket"])
        .filter(a_first & (F.col("start_b") <= F.col("end_a")))
        .select("customer_id", "bike_code", "start_a", "end_a", "start_b", "end_b")
    )


def manufacturer_name_variants(manufacturers: DataFrame) -> DataFrame:
    """Maker names that recur under several IDs once case and surrounding spaces are folded.

    One row per folded name, maker and spelling, with the number of ``ids`` that share the name.
    """
    named = manufacturers.filter(F.col("name").isNotNull()).select(
        canonical_text("name").alias("canonical_name"), "manufacturer_id", "name"
    ).distinct()
    shared = named.groupBy("canonical_name").agg(F.count_distinct("manufacturer_id").alias("ids")).filter(F.col("ids") > 1)
    return named.join(shared, "canonical_name").select("canonical_name", "ids", "manufacturer_id", "name")


def misdated_repair_lines(repair_parts: DataFrame, repair_jobs: DataFrame) -> DataFrame:
    """Lines whose job is unknown but whose customer, bike and start date match known jobs.

    Such a line most likely carries a wrong end date; ``candidate_end_dates`` lists the end
    dates of the matching jobs, so a fix can be reviewed.
    """
    jobs = distinct_jobs(repair_jobs)
    orphans = distinct_lines(repair_parts).join(jobs, JOB_COLUMNS, "left_anti")
    candidates = jobs.groupBy("customer_id", "bike_code", "start_date").agg(
        F.array_sort(F.collect_set("end_date")).alias("candidate_end_dates")
    )
    return orphans.join(candidates, ["customer_id", "bike_code", "start_date"]).select(
        *JOB_COLUMNS, "part_code", "quantity", "candidate_end_dates"
    )
