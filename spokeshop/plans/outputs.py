"""Where jobs write their tables: a new folder per run under the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from spokeshop.session import run_folder
from spokeshop.sources.tables import write_table


def out_folder(spark: SparkSession, job: str, out: str | None) -> str:
    return out or run_folder(spark, job)


def write(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as ``<folder>/<name>.parquet`` and return it read back."""
    return write_table(df, folder, name)


def write_together(tables: Mapping[str, DataFrame], folder: str, at_once: int = 4) -> dict[str, DataFrame]:
    """Write tables that don't depend on each other, some at a time, and return them read back.

    Small tables leave most of a cluster idle when they are written one after another.
    """
    with ThreadPoolExecutor(at_once) as pool:
        started = {name: pool.submit(inheritable_thread_target(df.sparkSession)(write), df, folder, name) for name, df in tables.items()}
        return {name: done.result() for name, done in started.items()}
