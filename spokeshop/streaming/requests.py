"""Add-part requests applied as they stream in, with the same rules as the batch job.

The default engine judges every micro-batch against a log of the requests applied before it
(see ``applier``); the other one keeps per-job state in Spark's state store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeshop.operators import rules
from spokeshop.operators.changes import upsert_accumulate
from spokeshop.operators.jobs import JOB_COLUMNS, LINE_COLUMNS, job_costs
from spokeshop.plans.outputs import out_folder, write
from spokeshop.schema import PART_REQUESTS
from spokeshop.sources import read_tables
from spokeshop.streaming.applier import RequestApplier, base_lines, current_log
from spokeshop.streaming.sources import run_until_caught_up, stream_table

CATALOG = ["compatibility", "repair_jobs", "repair_parts", "parts"]


def _result_folder(folder: str) -> str:
    """Each run's results go to a new folder; the log and checkpoint carry over between runs."""
    return f"{folder}/results/{uuid.uuid4().hex}"


def apply_request_stream(spark: SparkSession, path: str, folder: str,
                         max_files_per_trigger: int | None = None) -> tuple[dict[str, DataFrame], DataFrame]:
    """Run the request stream until caught up; returns the tables and the judged requests."""
    t = read_tables(spark, path, CATALOG)
    t["base_lines"] = base_lines(spark, t["repair_parts"], folder)
    log_dir = f"{folder}/log"
    stream = stream_table(spark, path, "part_requests", max_files_per_trigger)
    run_until_caught_up(stream, RequestApplier(spark, t, log_dir), f"{folder}/checkpoint", output_mode="append")
    judged = current_log(spark, log_dir)
    if judged is None:
        judged = rules.classify_requests(
            spark.createDataFrame([], PART_REQUESTS.schema), t["compatibility"], t["repair_jobs"],
            t["repair_parts"], t["parts"],
        )
    return t, judged


def _updated_lines(t: dict[str, DataFrame], judged: DataFrame) -> DataFrame:
    accepted = judged.filter(F.col("status") == "accepted").select(*LINE_COLUMNS, "quantity")
    return upsert_accumulate(t["base_lines"], accepted, LINE_COLUMNS, "quantity", together=JOB_COLUMNS)


def _engine(name: str):
    """``log``: micro-batches judged against an append-only log (fast per batch while the
    log is small); ``state``: per-job state in the state store (per-batch work follows the
    batch, not the history)."""
    if name == "state":
        from spokeshop.streaming import stateful

        return stateful.apply_request_stream
    return apply_request_stream


def add_parts_stream(spark: SparkSession, path: str, out: str | None = None,
                     max_files_per_trigger: int | None = None, engine: str = "log") -> DataFrame:
    """Repair lines after every streamed request; also writes them and the quarantine."""
    folder = out_folder(spark, "add_parts_stream", out)
    t, judged = _engine(engine)(spark, path, folder, max_files_per_trigger)
    result = _result_folder(folder)
    lines = write(_updated_lines(t, judged), result, "repair_parts")
    write(judged.filter(F.col("status") == "rejected"), result, "quarantine")
    return lines


def streaming_job_costs(spark: SparkSession, path: str, out: str | None = None,
                        max_files_per_trigger: int | None = None, engine: str = "log") -> DataFrame:
    """Cost of every job on the repair lines after every streamed request."""
    folder = out_folder(spark, "streaming_job_costs", out)
    t, judged = _engine(engine)(spark, path, folder, max_files_per_trigger)
    costs = job_costs(t["repair_jobs"], _updated_lines(t, judged), t["parts"])
    return write(costs.select(*JOB_COLUMNS, "cost"), _result_folder(folder), "job_costs")


def _final_lines_sql() -> str:
    from spokeshop.plans.rules import _CLASSIFIED

    return _CLASSIFIED + """,
final_lines AS (
  SELECT customer_id, bike_code, start_date, end_date, part_code, SUM(quantity)::BIGINT AS quantity
  FROM (SELECT customer_id, bike_code, start_date, end_date, part_code, quantity FROM (SELECT DISTINCT * FROM repair_parts)
        UNION ALL
        SELECT customer_id, bike_code, start_date, end_date, part_code, quantity FROM classified WHERE status = 'accepted')
  GROUP BY ALL)
"""


ADD_PARTS_STREAM_SQL = _final_lines_sql() + "SELECT * FROM final_lines\n"

STREAMING_JOB_COSTS_SQL = _final_lines_sql() + """
SELECT j.customer_id, j.bike_code, j.start_date, j.end_date,
       COALESCE((SELECT SUM(p.unit_price::BIGINT * l.quantity) FROM final_lines l JOIN parts p ON p.part_code = l.part_code
                 WHERE l.customer_id = j.customer_id AND l.bike_code = j.bike_code
                   AND l.start_date = j.start_date AND l.end_date = j.end_date), 0)::DECIMAL(10,2) AS cost
FROM jobs j
"""
