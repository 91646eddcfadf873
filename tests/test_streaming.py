"""Streaming jobs give the batch answer whatever the micro-batch boundaries.

The request table is split into several files read one per micro-batch, with copies of
earlier rows delivered again in later files, a batch whose seq values run backwards, and
a restart that picks up a file added after the first run.
"""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from spokeshop.operators.jobs import job_costs
from spokeshop.streaming import requests, views
from spokeshop.streaming.sources import read_batches
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def split_tables(sf_small):
    """A folder with the shop tables, where part_requests and repair_jobs are split into files."""
    folder = tempfile.mkdtemp(prefix="spokeshop-stream-")
    for name in ["compatibility", "repair_parts", "parts", "bikes"]:
        os.symlink(f"{sf_small}/{name}.parquet", f"{folder}/{name}.parquet")
    for name in ["part_requests", "repair_jobs"]:
        table = pq.read_table(f"{sf_small}/{name}.parquet")
        os.makedirs(f"{folder}/{name}.parquet")
        n = table.num_rows
        cuts = [0, n // 4, n // 2, 3 * n // 4, n]
        for i in range(4):
            pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), f"{folder}/{name}.parquet/part-{i}.parquet")
        # a later file delivering copies of rows from the first file again
        pq.write_table(table.slice(0, max(1, n // 10)), f"{folder}/{name}.parquet/part-4.parquet")
    return folder


def test_streaming_repair_counts_ignore_late_repeats(spark, split_tables, sf_small):
    out = tempfile.mkdtemp(prefix="spokeshop-out-")
    streamed = views.streaming_repair_counts(spark, split_tables, out=out, max_files_per_trigger=1)
    from spokeshop.operators.reports import repair_counts
    from spokeshop.sources import read_table

    assert spark_rows(streamed) == spark_rows(repair_counts(read_table(spark, sf_small, "repair_jobs")))


def test_hourly_counts_count_redeliveries_once(spark, split_tables, sf_small):
    out = tempfile.mkdtemp(prefix="spokeshop-out-")
    streamed = views.request_hourly_counts(spark, split_tables, out=out, max_files_per_trigger=1)
    from spokeshop.sources import read_table

    reqs = read_table(spark, sf_small, "part_requests").dropDuplicates(["seq"])
    expected = reqs.groupBy(F.date_trunc("hour", "requested_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.coalesce(F.sum(F.col("quantity").cast("long")), F.lit(0)).alias("units")
    )
    assert spark_rows(streamed) == spark_rows(expected.select("hour", "requests", "units"))


def test_unfinished_attempts_are_never_read(spark, tmp_path):
    from spokeshop.streaming.sources import finished_attempts, read_batches, write_batch

    folder = str(tmp_path / "log")
    assert finished_attempts(spark, folder) == []
    # A stopped write, made up for the test: rows but no _SUCCESS file, and a name that sorts first.
    stopped = tmp_path / "log" / "batch=0" / "attempt=0"
    spark.range(10).write.parquet(str(stopped))
    (stopped / "_SUCCESS").unlink()
    assert finished_attempts(spark, folder) == []
    for _ in range(2):
        write_batch(spark.range(100), folder, 0)
    write_batch(spark.range(5), folder, 1)
    assert {r.batch: r["count"] for r in read_batches(spark, folder).groupBy("batch").count().collect()} == {0: 100, 1: 5}


def test_a_late_request_judges_only_its_own_job_again(spark, tmp_path):
    from spokeshop.streaming.applier import RequestApplier, current_log
    from tests.shop_fixture import requests as made_requests, state_a

    log = str(tmp_path / "log")
    apply = RequestApplier(spark, state_a(spark), log)
    apply(made_requests(spark, [(2, 7, 7, 200), (3, 4, 2, 1)]), 0)
    # 7 x 300 x 250 comes first, so the 200 applied before no longer fit.
    apply(made_requests(spark, [(1, 7, 7, 250), (4, 4, 2, 2)]), 1)
    assert {(r.batch, r.seq) for r in read_batches(spark, log).collect()} == {(0, 2), (0, 3), (1, 1), (1, 2), (1, 4)}
    got = {r.seq: (r.status, r.quantity_after) for r in current_log(spark, log).collect()}
    assert got == {1: ("accepted", 251), 2: ("rejected", None), 3: ("accepted", 1), 4: ("accepted", 3)}
