"""Scan the shop tables with their declared schemas and write them back as Parquet.

A table lives at ``<folder>/<name>.parquet`` (a file or a folder of part files). Reading
with the declared schema skips inference, and Spark prunes columns and pushes filters
into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from spokeshop.schema import ALL_TABLES

Tables = dict[str, DataFrame]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    spec = ALL_TABLES[name]
    return spark.read.schema(spec.schema).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> Tables:
    return {n: read_table(spark, folder, n) for n in names}


def write_table(df: DataFrame, folder: str, name: str, mode: str = "errorifexists") -> DataFrame:
    """Write a table as Parquet and return it read back, which also cuts its lineage."""
    path = table_path(folder, name)
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> Tables:
    """Write each table to a new folder; returns the written tables read back."""
    return {n: write_table(df, folder, n) for n, df in tables.items()}


def register_views(views: Mapping[str, DataFrame]) -> list[str]:
    """Name DataFrames as temporary views so SQL and other views can read them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
