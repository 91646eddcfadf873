"""Wide rows per repair line and summed sales, for sales and parts-usage analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeshop.functions import canonical_text, line_amount, to_cost
from spokeshop.operators.jobs import JOB_COLUMNS, distinct_jobs, distinct_lines, lines_with_jobs

ADDRESS_ORDER = ["street", "civic_number", "zip_code", "country"]


def first_addresses(addresses: DataFrame) -> DataFrame:
    """One address per customer: the first by street, civic number, zip code and country, NULLs last."""
    ordered = F.struct(*(part for c in ADDRESS_ORDER for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))))
    return addresses.groupBy("customer_id").agg(F.min(ordered).alias("first")).select("customer_id", "first.zip_code", "first.country")


def repair_line_facts(repair_parts: DataFrame, repair_jobs: DataFrame, bikes: DataFrame, parts: DataFrame,
                      addresses: DataFrame, zip_codes: DataFrame) -> DataFrame:
    """Every distinct repair line with its bike, part, makers, customer's place and cost today.

    Whatever finds no match is NULL, and no line is lost or repeated. Lines, jobs and addresses meet by
    customer, so the lines are moved once for all three.
    """
    cities = zip_codes.select("zip_code", "country", "city").dropDuplicates(["zip_code", "country"])
    places = first_addresses(addresses).join(cities, ["zip_code", "country"], "left").select("customer_id", "country", "city")
    rows = lines_with_jobs(repair_parts, repair_jobs.dropna(subset=JOB_COLUMNS)).repartition("customer_id").distinct()
    return (
        rows.withColumn("job_known", F.max("is_job").over(Window.partitionBy(*JOB_COLUMNS))).filter(~F.col("is_job"))
        .join(places, "customer_id", "left")
        .join(bikes.select("bike_code", "bike_type", F.col("manufacturer_id").alias("bike_maker")), "bike_code", "left")
        .join(parts.select("part_code", "unit_price", F.col("manufacturer_id").alias("part_maker")), "part_code", "left")
        .select(*JOB_COLUMNS, "part_code", "quantity", "job_known", "bike_type",
                "bike_maker", "part_maker", "country", "city", to_cost(line_amount("unit_price", "quantity")).alias("line_cost"))
    )


DIMENSIONS = ["year", "country", "bike_type"]


def _first_row(*group: str) -> Column:
    """1 on one of a customer's rows in each ``group``, 0 on the others: their sum counts customers."""
    rows = Window.partitionBy("customer_id", *group).orderBy("year", "bike_type")
    return F.when(F.row_number().over(rows) == 1, 1).otherwise(0)


def repair_sales_cube(repair_jobs: DataFrame, repair_parts: DataFrame, parts: DataFrame, bikes: DataFrame,
                      addresses: DataFrame) -> DataFrame:
    """Jobs, customers, units and parts cost by year, country and bike type, with every subtotal.

    ``level`` names the dimensions a row is summed by; the others are NULL in it. Jobs are summed per
    customer first, so the eight levels are made from fewer rows. A customer has one country, so each row
    can tell beforehand at which levels it brings a new customer, and no level has to remember them.
    """
    lines = (
        distinct_lines(repair_parts).join(parts.select("part_code", "unit_price"), "part_code", "left")
        .groupBy(*JOB_COLUMNS).agg(F.sum(F.col("quantity").cast("long")).alias("units"), F.sum(line_amount("unit_price", "quantity")).alias("amount"))
    )
    types = bikes.select("bike_code", canonical_text("bike_type").alias("bike_type"))
    places = first_addresses(addresses).select("customer_id", canonical_text("country").alias("country"))
    per_customer = (
        distinct_jobs(repair_jobs).join(lines, JOB_COLUMNS, "left").join(types, "bike_code", "left").join(places, "customer_id", "left")
        .groupBy(F.year("start_date").alias("year"), "country", "bike_type", "customer_id")
        .agg(F.count(F.lit(1)).alias("jobs"), F.sum("units").alias("units"), F.sum("amount").alias("amount"))
        .withColumns({"new": _first_row(), "new_in_year": _first_row("year"), "new_of_type": _first_row("bike_type")})
    )
    by_year, by_type = F.grouping("year") == 0, F.grouping("bike_type") == 0
    customers = (
        F.when(by_year & by_type, F.count(F.lit(1))).when(by_year, F.sum("new_in_year"))
        .when(by_type, F.sum("new_of_type")).otherwise(F.sum("new"))
    )
    selected = F.concat_ws("+", *(F.when(F.grouping(d) == 0, d) for d in DIMENSIONS))
    return per_customer.cube(*DIMENSIONS).agg(
        selected.alias("selected"), F.sum("jobs").alias("jobs"), customers.alias("customers"),
        F.coalesce(F.sum("units"), F.lit(0)).alias("units"), to_cost(F.coalesce(F.sum("amount"), F.lit(0)), 18).alias("parts_cost"),
    ).filter("jobs > 0").select(
        F.when(F.col("selected") == "", "total").otherwise(F.col("selected")).alias("level"), *DIMENSIONS, "jobs", "customers", "units", "parts_cost")
