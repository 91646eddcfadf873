"""Read the text tables and cut lineage through the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeshop.session import run_folder
from spokeshop.sources.tables import table_path, write_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write rows to a new folder under the shared checkpoint folder and read them back.

    Later steps then start from files that every executor can read, so a lost executor
    costs only its own unfinished tasks, and a step used twice runs once.
    """
    return write_table(df, run_folder(df.sparkSession, job), "rows")


def small_enough(rows: DataFrame, row_bytes: Column, limit: int) -> bool:
    """Whether a table may be broadcast: its rows, at ``row_bytes`` each, take at most ``limit`` bytes."""
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= limit


def as_input(rows: DataFrame, replaced: Iterable[str] = ()) -> Column:
    """All columns in one, ``_input``, so that none can clash with a column that an operator adds.

    Those in ``replaced``, which the operator returns with its own values, are left out.
    """
    return F.struct(*(rows[f"`{c}`"] for c in rows.columns if c not in set(replaced))).alias("_input")
