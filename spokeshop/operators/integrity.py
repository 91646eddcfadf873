"""Declared constraints re-aimed as jobs that count or list the rows breaking them.

Parquet tables enforce no key, foreign key, length or NOT NULL rule, so these checks run
over the whole tables: one aggregate pass per table for NULLs and lengths, one grouping
per key, one anti join per foreign key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokeshop.functions import key_text
from spokeshop.schema import FOREIGN_KEYS, TABLES, ForeignKey, Table


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _counts_per_column(df: DataFrame, table: str, tests: dict[str, F.Column], value_name: str) -> DataFrame:
    """One aggregate pass over ``df``; one row per column with the number of rows failing its test."""
    agg = df.agg(*[F.sum(F.when(t, 1).otherwise(0)).cast("long").alias(c) for c, t in tests.items()])
    cols = list(tests)
    return (
        agg.unpivot([], cols, "column_name", value_name)
        .select(F.lit(table).alias("table_name"), "column_name", F.coalesce(F.col(value_name), F.lit(0)).alias(value_name))
    )


def count_nulls(df: DataFrame, spec: Table) -> DataFrame:
    return _counts_per_column(df, spec.name, {c: F.col(c).isNull() for c in spec.required}, "null_rows")


def count_too_long(df: DataFrame, spec: Table) -> DataFrame:
    tests = {c.name: F.coalesce(F.char_length(F.col(c.name)) > F.lit(c.length), F.lit(False)) for c in spec.string_columns}
    return _counts_per_column(df, spec.name, tests, "too_long")


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL count of every required column: key columns and the declared NOT NULL ones."""
    return _union_all([count_nulls(tables[n], TABLES[n]) for n in TABLES if n in tables])


def check_column_types(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Values longer than their declared length, per string column, in code points."""
    return _union_all([count_too_long(tables[n], TABLES[n]) for n in TABLES if n in tables])


def duplicate_keys(df: DataFrame, spec: Table) -> DataFrame:
    key = list(spec.key)
    types = {f.name: f.dataType for f in df.schema.fields}
    return (
        df.select(*key).dropna()
        .groupBy(*key).agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .select(F.lit(spec.name).alias("table_name"), key_text(*key, types=types).alias("key_text"), "copies")
    )


def check_primary_key(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Key values held by more than one row, per table."""
    return _union_all([duplicate_keys(tables[n], TABLES[n]) for n in TABLES if n in tables])


def orphans(child: DataFrame, parent: DataFrame, fk: ForeignKey) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent row."""
    cols = list(fk.columns)
    return child.dropna(subset=cols).join(parent.select(*cols), cols, "left_anti")


def check_foreign_key(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Orphan count of each foreign key."""
    frames = [
        orphans(tables[fk.child], tables[fk.parent], fk)
        .agg(F.count(F.lit(1)).alias("orphan_rows"))
        .select(F.lit(fk.child).alias("child_table"), F.lit(fk.parent).alias("parent_table"), "orphan_rows")
        for fk in FOREIGN_KEYS
    ]
    return _union_all(frames)


def check_restrict(parts: DataFrame, compatibility: DataFrame, repair_parts: DataFrame) -> DataFrame:
    """Whether deleting each part is blocked by compatibility rows or repair lines naming it."""
    comp = compatibility.groupBy("part_code").agg(F.count(F.lit(1)).alias("compatibility_refs"))
    lines = repair_parts.groupBy("part_code").agg(F.count(F.lit(1)).alias("repair_line_refs"))
    out = (
        parts.select("part_code")
        .join(comp, "part_code", "left")
        .join(lines, "part_code", "left")
        .select(
            "part_code",
            F.coalesce("compatibility_refs", F.lit(0)).cast("long").alias("compatibility_refs"),
            F.coalesce("repair_line_refs", F.lit(0)).cast("long").alias("repair_line_refs"),
        )
    )
    return out.withColumn("blocked", (F.col("compatibility_refs") > 0) | (F.col("repair_line_refs") > 0))


def blocked_deletes(tables: Mapping[str, DataFrame], table: str, keys: DataFrame) -> DataFrame:
    """For keys of ``table`` to delete, the child tables whose restricting references block it."""
    frames = []
    for fk in FOREIGN_KEYS:
        if fk.parent != table or fk.cascade or fk.child not in tables:
            continue
        cols = list(fk.columns)
        frames.append(
            keys.select(*cols).distinct().join(tables[fk.child].select(*cols), cols, "left_semi")
            .withColumn("child_table", F.lit(fk.child))
        )
    if not frames:
        return keys.limit(0).withColumn("child_table", F.lit(None).cast(T.StringType()))
    return _union_all(frames)


def bike_delete_blocks(bikes: DataFrame, compatibility: DataFrame, repair_jobs: DataFrame) -> DataFrame:
    """Whether deleting each bike model is blocked by compatibility rows or repair jobs naming it."""
    comp = compatibility.groupBy("bike_code").agg(F.count(F.lit(1)).alias("compatibility_refs"))
    jobs = repair_jobs.groupBy("bike_code").agg(F.count(F.lit(1)).alias("repair_job_refs"))
    out = (
        bikes.select("bike_code")
        .join(comp, "bike_code", "left")
        .join(jobs, "bike_code", "left")
        .select(
            "bike_code",
            F.coalesce("compatibility_refs", F.lit(0)).cast("long").alias("compatibility_refs"),
            F.coalesce("repair_job_refs", F.lit(0)).cast("long").alias("repair_job_refs"),
        )
    )
    return out.withColumn("blocked", (F.col("compatibility_refs") > 0) | (F.col("repair_job_refs") > 0))
