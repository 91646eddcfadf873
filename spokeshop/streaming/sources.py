"""Stream a shop table's files, and keep an updated view from a stream's micro-batches."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeshop.schema import ALL_TABLES
from spokeshop.sources.tables import table_path


def _fs_status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p) if fs.exists(p) else None


def exists(spark: SparkSession, path: str) -> bool:
    return _fs_status(spark, path) is not None


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table's Parquet files as a stream, with its declared schema.

    A table stored as a folder of part files is streamed from that folder, so new files
    landing in it arrive as new micro-batches; a table stored as one file is picked from its
    parent folder by name.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(ALL_TABLES[name].schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    status = _fs_status(spark, path)
    if status is not None and status.isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def run_until_caught_up(stream: DataFrame, process, checkpoint: str, output_mode: str = "update") -> None:
    """Process everything available now in micro-batches, then stop.

    Progress lives in ``checkpoint``, so a later run with the same folder resumes after
    the last committed batch and a replayed batch is processed with the same batch id.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows to a new folder ``<folder>/batch=<id>/attempt=<uuid>``.

    A batch replayed after a failure writes another attempt instead of replacing the
    first; ``read_batches`` keeps one finished attempt per batch.
    """
    df.write.parquet(f"{folder}/batch={batch_id}/attempt={uuid.uuid4().hex}")


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Rows written by ``write_batch``, from one finished attempt per batch (replays are identical).

    An attempt that was stopped while writing has no ``_SUCCESS`` file and is never read.
    """
    return spark.read.option("basePath", folder).parquet(*finished_attempts(spark, folder)).drop("attempt")


def finished_attempts(spark: SparkSession, folder: str) -> list[str]:
    """The folder of one finished attempt of every batch that has one."""
    jvm = spark.sparkContext._jvm
    marks = jvm.org.apache.hadoop.fs.Path(f"{folder}/batch=*/attempt=*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks) or []
    attempts = sorted(status.getPath().getParent().toString() for status in found)
    return list({attempt.rpartition("/")[0]: attempt for attempt in attempts}.values())


def latest_per_key(spark: SparkSession, folder: str, key: list[str], columns: list[str]) -> DataFrame:
    """Merge update-mode micro-batches: for each key, the values from its latest batch."""
    updates = read_batches(spark, folder)
    latest = updates.groupBy(*key).agg(F.max_by(F.struct(*columns), F.col("batch")).alias("_v"))
    return latest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in columns])
