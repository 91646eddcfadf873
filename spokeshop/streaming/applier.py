"""Apply batches of add-part requests one after another, against a log of those applied before.

Every batch is judged against the repair lines plus everything accepted before it and appended
to the request log, one folder per batch. The log is the state: requests already in it are
skipped (redelivery), and a batch that is judged again after a stop writes a second, identical
attempt of which readers keep one. If a batch holds a request that comes before one already
applied to the same job, that job alone is judged again from its repair lines; so the result
never depends on where batches start and end.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeshop.operators import rules
from spokeshop.operators.jobs import JOB_COLUMNS, LINE_COLUMNS, merged_lines
from spokeshop.schema import PART_REQUESTS
from spokeshop.streaming.sources import exists, finished_attempts, list_children, read_batches, write_batch

REQUEST_COLUMNS = PART_REQUESTS.names


def _latest_judgement(log: DataFrame) -> DataFrame:
    """One row per request: the one from its latest batch."""
    columns = [c for c in log.columns if c != "seq"]
    return log.groupBy("seq").agg(F.max_by(F.struct(*columns), "batch").alias("_row")).select("seq", "_row.*")


def current_log(spark: SparkSession, log_dir: str) -> DataFrame | None:
    """Every applied request with its current outcome; None before the first batch."""
    batches = len(finished_attempts(spark, log_dir))
    if batches == 0:
        return None
    log = read_batches(spark, log_dir)
    return (log if batches == 1 else _latest_judgement(log)).drop("batch")


def next_batch(spark: SparkSession, log_dir: str) -> int:
    """A batch number above all in the log, unfinished ones included."""
    used = [int(name.partition("=")[2]) for name in list_children(spark, log_dir) if name.startswith("batch=")]
    return max(used, default=-1) + 1


class RequestApplier:
    """Judges each batch of requests against the log and appends it there.

    Call it with a batch and its number, as ``foreachBatch`` does. ``tables`` may hold
    ``base_lines``, the repair lines merged beforehand.
    """

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame], log_dir: str):
        self.spark = spark
        self.t = tables
        self.log_dir = log_dir

    def _classify(self, reqs: DataFrame, prior: DataFrame | None) -> DataFrame:
        t = self.t
        return rules.classify_requests(
            reqs, t["compatibility"], t["repair_jobs"], t["repair_parts"], t["parts"], prior=prior, lines=t.get("base_lines")
        )

    def _judge(self, reqs: DataFrame, log: DataFrame) -> DataFrame:
        """Judge the requests not yet in the log, and those of jobs for which one comes late."""
        jobs = reqs.select(*[F.col(c).alias(f"_{c}") for c in JOB_COLUMNS]).distinct()
        same_job = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in JOB_COLUMNS])
        # The log's rows of these jobs hold every redelivered request, for its job is the same.
        known = log.join(jobs, same_job, "left_semi").select(*REQUEST_COLUMNS, "status", "batch")
        arrived = reqs.withColumns({"status": F.lit(None).cast("string"), "batch": F.lit(-1)})
        new = F.col("batch") == -1
        by_job = Window.partitionBy(*JOB_COLUMNS)
        rows = _latest_judgement(known.unionByName(arrived)).withColumn(
            "_late", F.max(F.when(~new, F.col("seq"))).over(by_job) > F.min(F.when(new, F.col("seq"))).over(by_job)
        ).withColumn("_late", F.coalesce("_late", F.lit(False)))
        prior = rows.filter(~new & ~F.col("_late") & (F.col("status") == "accepted")).select(*LINE_COLUMNS, "quantity")
        return self._classify(rows.filter(new | F.col("_late")).select(*REQUEST_COLUMNS), prior)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        reqs = batch.select(*REQUEST_COLUMNS)
        if finished_attempts(self.spark, self.log_dir):
            log = read_batches(self.spark, self.log_dir).filter(F.col("batch") < batch_id)
            judged = self._judge(rules.distinct_requests(reqs), log)
        else:
            judged = self._classify(reqs, None)
        write_batch(judged, self.log_dir, batch_id)


def base_lines(spark: SparkSession, repair_parts: DataFrame, folder: str) -> DataFrame:
    """The repair lines merged to one row per key, written once per stream folder.

    Micro-batches join their requests against this table instead of merging the raw
    lines again, and a restarted stream finds it already written. A write that never
    finished is left alone and a new one is made.
    """
    for name in list_children(spark, folder):
        if name.startswith("base_lines-") and exists(spark, f"{folder}/{name}/_SUCCESS"):
            return spark.read.parquet(f"{folder}/{name}")
    path = f"{folder}/base_lines-{uuid.uuid4().hex}"
    merged_lines(repair_parts).write.parquet(path)
    return spark.read.parquet(path)
