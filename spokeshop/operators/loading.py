"""Rule-checked bulk loading of the shop tables, parents first.

Each table's distinct rows pass four rules in order: required columns are filled, strings
fit their declared length, keys are unique, and foreign keys find a loaded parent. A row
rejected by one rule takes no part in later ones, and because parents load first, the
children of a rejected parent are rejected too.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeshop.operators.changes import (
    first_broken_rule,
    null_rule,
    reject_duplicate_keys,
    reject_orphans,
    too_long_rules,
)
from spokeshop.schema import TABLES, foreign_keys_of, load_order

LOAD_RULES = ("not_null", "too_long", "duplicate_key", "foreign_key")

Persist = Callable[[dict[str, DataFrame]], dict[str, DataFrame]]


def check_table(rows: DataFrame, name: str, loaded: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct rows of one table with the first load rule each breaks (NULL when loaded).

    Rows come together by the part of their key that names a parent, or else by their key. Repeats,
    shared keys and that parent are then found without moving them again.
    """
    spec = TABLES[name]
    together = next((fk.columns for fk in foreign_keys_of(name) if set(fk.columns) <= set(spec.key)), spec.key)
    ruled = first_broken_rule(rows.select(*spec.names).repartition(*together).distinct(), [null_rule(spec.required), *too_long_rules(spec)])
    ruled = reject_duplicate_keys(ruled, spec.key)
    for fk in foreign_keys_of(name):
        if fk.parent in loaded:
            # A loaded parent holds each key once, since duplicate keys were rejected.
            ruled = reject_orphans(ruled, loaded[fk.parent], fk.columns, parent_unique=True)
    return ruled


def load_tables(raw: Mapping[str, DataFrame], persist: Persist) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Check and load every table parents first.

    ``persist`` stores checked tables that don't depend on each other and returns them read back;
    children are checked against their parents' stored rows, so each table's plan stays short.
    Returns (loaded tables, checked rows with their rule).
    """
    loaded: dict[str, DataFrame] = {}
    checked: dict[str, DataFrame] = {}
    for group in load_order(raw):
        checked |= persist({name: check_table(raw[name], name, loaded) for name in group})
        for name in group:
            loaded[name] = checked[name].filter(F.col("rule").isNull()).select(*TABLES[name].names)
    return loaded, checked


def quarantine(checked: Mapping[str, DataFrame]) -> DataFrame:
    """Rejected rows of every table: table, broken rule and the row as JSON."""
    frames = [
        df.filter(F.col("rule").isNotNull()).select(
            F.lit(name).alias("table_name"), "rule", F.to_json(F.struct(*TABLES[name].names)).alias("row")
        )
        for name, df in checked.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def load_summary(raw: Mapping[str, DataFrame], checked: Mapping[str, DataFrame]) -> DataFrame:
    """Rows read, loaded and rejected per table (an empty one has zeros), from one pass over each input."""
    frames = []
    for name, df in checked.items():
        frames.append(raw[name].select(F.lit(name).alias("table_name"), F.lit(1).alias("r"), F.lit(0).alias("l"), F.lit(0).alias("x")))
        ok = F.col("rule").isNull()
        frames.append(df.select(
            F.lit(name).alias("table_name"), F.lit(0).alias("r"),
            F.when(ok, 1).otherwise(0).alias("l"), F.when(ok, 0).otherwise(1).alias("x"),
        ))
    spark = next(iter(checked.values())).sparkSession
    tallies = spark.createDataFrame([(name, 0, 0, 0) for name in checked], "table_name string, r int, l int, x int")
    for f in frames:
        tallies = tallies.unionByName(f)
    return tallies.groupBy("table_name").agg(
        F.sum("r").cast("long").alias("rows_read"),
        F.sum("l").cast("long").alias("rows_loaded"),
        F.sum("x").cast("long").alias("rows_rejected"),
    )


def outcome_counts(judged: Mapping[str, DataFrame]) -> DataFrame:
    """Inserted and rejected rows per table of judged rows; a table without rows has zeros."""
    frames = [df.select(F.lit(name).alias("table_name"), F.col("rule").isNull().alias("inserted")) for name, df in judged.items()]
    spark = frames[0].sparkSession
    outcomes = spark.createDataFrame([(name, None) for name in judged], "table_name string, inserted boolean")
    for f in frames:
        outcomes = outcomes.unionByName(f)
    return outcomes.groupBy("table_name").agg(F.count_if("inserted").alias("rows_inserted"), F.count_if(~F.col("inserted")).alias("rows_rejected"))
