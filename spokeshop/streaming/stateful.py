"""Add-part requests applied as they stream in, with per-job state in Spark's state store.

Each request is joined to the static catalog (compatibility, prices, known jobs with their
cost, current line quantities), then grouped by job into ``applyInPandasWithState``. The
job's state remembers its requests, so redelivered rows are dropped and a late smaller seq
re-judges only that job. Outcomes go to a Parquet sink whose commit log, together with the
query checkpoint, makes a restart neither skip nor repeat a request.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from spokeshop.functions import line_amount
from spokeshop.operators.changes import upsert_accumulate
from spokeshop.operators.jobs import JOB_COLUMNS, LINE_COLUMNS, distinct_jobs, merged_lines
from spokeshop.operators.rules import COST_CAP
from spokeshop.plans.outputs import out_folder, write
from spokeshop.schema import PART_REQUESTS
from spokeshop.sources import read_tables
from spokeshop.streaming import job_state
from spokeshop.streaming.sources import exists, list_children, stream_table

CATALOG = ["compatibility", "repair_jobs", "repair_parts", "parts"]

_TYPES = {"long": T.LongType(), "string": T.StringType(), "boolean": T.BooleanType(),
          "timestamp_ntz": T.TimestampNTZType(), "date": T.DateType()}


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(n, _TYPES[t]) for n, t in fields])


STATE_ROW = _struct(job_state.STATE_FIELDS)
STATE_SCHEMA = T.StructType([T.StructField("rows", T.ArrayType(STATE_ROW)), T.StructField("version", T.LongType())])
OUTPUT_SCHEMA = _struct(job_state.STATE_FIELDS + [(c, "string") for c in ("customer_id", "bike_code")]
                        + [("start_date", "date"), ("end_date", "date"), ("version", "long")])


def _written_once(spark: SparkSession, folder: str, name: str, df: DataFrame) -> DataFrame:
    """A static input written once per stream folder, so every micro-batch reads it ready-made."""
    for child in list_children(spark, folder):
        if child.startswith(f"{name}-") and exists(spark, f"{folder}/{child}/_SUCCESS"):
            return spark.read.parquet(f"{folder}/{child}")
    path = f"{folder}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def static_inputs(spark: SparkSession, t: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    lines = _written_once(spark, folder, "base_lines", merged_lines(t["repair_parts"]))
    amounts = (
        lines.join(t["parts"].select("part_code", "unit_price"), "part_code")
        .groupBy(*JOB_COLUMNS).agg(F.sum(line_amount("unit_price", "quantity")).alias("amount"))
    )
    jobs = distinct_jobs(t["repair_jobs"]).join(amounts, JOB_COLUMNS, "left").select(
        *JOB_COLUMNS, F.coalesce("amount", F.lit(0)).alias("base"), F.lit(True).alias("job_known")
    )
    return {"lines": lines, "jobs": _written_once(spark, folder, "job_costs", jobs)}


def judged_stream(spark: SparkSession, path: str, folder: str, t: dict[str, DataFrame],
                  static: dict[str, DataFrame], max_files_per_trigger: int | None, cap: int) -> DataFrame:
    fits = t["compatibility"].select("bike_code", "part_code").distinct().withColumn("fits", F.lit(True))
    prices = t["parts"].select("part_code", "unit_price", F.lit(True).alias("part_known"))
    before = static["lines"].withColumnRenamed("quantity", "before")
    reqs = (
        stream_table(spark, path, "part_requests", max_files_per_trigger)
        .join(fits, ["bike_code", "part_code"], "left")
        .join(static["jobs"], JOB_COLUMNS, "left")
        .join(prices, "part_code", "left")
        .join(before, LINE_COLUMNS, "left")
        .select(
            *JOB_COLUMNS, "seq", "part_code", F.col("quantity").cast("long"), "requested_at",
            line_amount("unit_price", "quantity").alias("amount"),
            line_amount("unit_price", "quantity").isNotNull().alias("amount_known"),
            F.coalesce("fits", F.lit(False)).alias("fits"),
            F.coalesce("job_known", F.lit(False)).alias("job_known"),
            F.coalesce("part_known", F.lit(False)).alias("part_known"),
            "before", "base",
        )
    )
    return reqs.groupBy(*JOB_COLUMNS).applyInPandasWithState(
        lambda key, it, state: job_state.step(key, it, state, cap),
        OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout,
    )


def apply_request_stream(spark: SparkSession, path: str, folder: str, max_files_per_trigger: int | None = None,
                         cap: int = COST_CAP) -> tuple[dict[str, DataFrame], DataFrame]:
    """Run the request stream until caught up; returns the tables and each request's outcome."""
    t = read_tables(spark, path, CATALOG)
    static = static_inputs(spark, t, folder)
    t["base_lines"] = static["lines"]
    query = (
        judged_stream(spark, path, folder, t, static, max_files_per_trigger, cap)
        .writeStream.format("parquet").outputMode("append")
        .option("path", f"{folder}/outcomes").option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    if exists(spark, f"{folder}/outcomes/_spark_metadata"):
        outcomes = spark.read.schema(OUTPUT_SCHEMA).parquet(f"{folder}/outcomes")
    else:
        outcomes = spark.createDataFrame([], OUTPUT_SCHEMA)
    latest = outcomes.groupBy("seq").agg(F.max_by(F.struct(*[c for c in OUTPUT_SCHEMA.names if c != "seq"]), "version").alias("o"))
    return t, latest.select("seq", "o.*").drop("version")
