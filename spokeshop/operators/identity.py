"""Personal IDs across the tables that hold them: correcting their form, and hiding them."""

from __future__ import annotations

import hmac
import secrets
import string
from collections.abc import Callable, Mapping
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeshop.functions import trim_space, valid_personal_id


def corrected_id(c: Column | str) -> Column:
    """The ID without surrounding white space, and with its hyphen if only that was missing."""
    return F.regexp_replace(trim_space(c), r"\A([0-9]{6})([0-9]{4})\z", "$1-$2")


def id_corrections(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every malformed ID of the tables, what becomes of it, and how many rows hold it.

    A correction is refused as 'invalid' if it is not well formed either, and as 'taken' if any
    table has it already or another malformed ID would become the same.
    """
    counts = [df.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows")) for df in tables.values()]
    ids = (
        reduce(DataFrame.unionByName, counts).filter(F.col("customer_id").isNotNull())
        .groupBy(F.col("customer_id").alias("old_id")).agg(F.sum("rows").alias("row_count"))
        .withColumn("corrected", corrected_id("old_id"))
    )
    # A well-formed ID is its own corrected form, so one count finds both kinds of clash.
    same_form = F.count(F.lit(1)).over(Window.partitionBy("corrected"))
    status = F.when(~valid_personal_id("corrected"), "invalid").when(F.col("sharing") > 1, "taken").otherwise("changed")
    return (
        ids.withColumn("sharing", same_form).filter(~valid_personal_id("old_id")).withColumn("status", status)
        .select("old_id", F.when(F.col("status") == "changed", F.col("corrected")).otherwise(F.col("old_id")).alias("customer_id"),
                "status", "row_count")
    )


def replace_ids(df: DataFrame, corrections: DataFrame) -> DataFrame:
    """A table with changed IDs in place of old ones; only rows with a malformed ID are joined."""
    malformed = ~F.coalesce(valid_personal_id("customer_id"), F.lit(True))
    changed = corrections.filter(F.col("status") == "changed").select(F.col("old_id"), F.col("customer_id").alias("new_id"))
    moved = df.filter(malformed).join(changed, F.col("customer_id") == F.col("old_id"), "left")
    replaced = [F.coalesce("new_id", "customer_id").alias(c) if c == "customer_id" else F.col(c) for c in df.columns]
    return df.filter(~malformed).unionByName(moved.select(*replaced))


def keyed_reference(secret: bytes, spell: Callable[[bytes], str | bytes] = bytes.hex, kind: str = "string") -> Callable[[str], Column]:
    """A column function that hides IDs behind a keyed hash (HMAC-SHA-256).

    IDs are few enough to try them all, so an unkeyed hash would hide nothing. The hash runs in a pandas
    function because the key would show in the query plan, and so in Spark's logs, if it were part of
    a SQL expression.
    """
    @F.pandas_udf(kind)
    def reference(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: spell(hmac.digest(secret, i.encode(), "sha256")), na_action="ignore")

    return reference


def with_pseudonyms(df: DataFrame, secret: bytes) -> DataFrame:
    """Distinct rows with ``customer_ref``, a keyed hash, in place of ``customer_id``.

    Rows are dealt out and sorted by the hash, never by the ID, whose order or place would tell about it.
    Equal references then lie side by side and take little room in a file.
    """
    reference = keyed_reference(secret, bytes, "binary")("customer_id").alias("customer_ref")
    rows = df.select(reference, *(c for c in df.columns if c != "customer_id")).repartition("customer_ref").distinct()
    return rows.sortWithinPartitions("customer_ref").withColumn("customer_ref", F.lower(F.hex("customer_ref")))


# New IDs of erased customers: as many letters and digits as an ID may have characters, and no hyphen,
# so that they never look like a personal ID.
ERASED_ID_LENGTH = 11


def _spell_id(digest: bytes) -> str:
    number, letters = int.from_bytes(digest), string.ascii_letters + string.digits
    return "".join(letters[number // len(letters) ** k % len(letters)] for k in range(ERASED_ID_LENGTH))


def draw_erased_ids(tables: Mapping[str, DataFrame], erased: DataFrame) -> Callable[[str], Column]:
    """A column function that gives each erased ID a new one that no table holds.

    New IDs come from a random key that nobody keeps, so nothing links them to the old ones. A key
    under which two new IDs, or a new and an existing one, are equal is drawn again.
    """
    # Only IDs of the same form can equal a new one.
    same_form = F.col("customer_id").rlike(rf"\A[A-Za-z0-9]{{{ERASED_ID_LENGTH}}}\z")
    held = reduce(DataFrame.unionByName, [df.select("customer_id").filter(same_form) for df in tables.values()])
    while True:
        new_id = keyed_reference(secrets.token_bytes(32), _spell_id)
        drawn = erased.select(new_id("customer_id").alias("customer_id"))
        repeated = drawn.groupBy("customer_id").count().filter("count > 1").select("customer_id")
        if repeated.unionByName(drawn.join(held, "customer_id", "left_semi")).isEmpty():
            return new_id


def erase_customers(tables: Mapping[str, DataFrame], erased: DataFrame, removed: list[str]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Erase the personal data of customers, but keep their repairs under a new ID.

    Their rows in the ``removed`` tables go. In customers one row each stays, without an email. All other
    tables get the new ID. Returns (the tables, rows removed and changed per table).
    """
    erased = erased.select("customer_id").distinct()
    renamed = erased.withColumn("new_id", draw_erased_ids(tables, erased)("customer_id"))
    kept, counts = {}, []
    for name, df in tables.items():
        if name == "customers":
            staying = df.join(renamed, "customer_id").select(F.col("new_id").alias("customer_id"), F.lit(None).cast("string").alias("email")).distinct()
            kept[name] = df.join(erased, "customer_id", "left_anti").select(*df.columns).unionByName(staying)
        elif name in removed:
            kept[name] = df.join(erased, "customer_id", "left_anti").select(*df.columns)
        else:
            kept[name] = df.join(renamed, "customer_id", "left").select(
                *(F.coalesce("new_id", c).alias(c) if c == "customer_id" else c for c in df.columns))
        counts.append(df.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")).select("customer_id", F.lit(name).alias("table_name"), "n"))
    # One row of an erased customer stays in customers, none in the removed tables, and all in the others.
    changed = F.when(F.col("table_name") == "customers", 1).when(F.col("table_name").isin(removed), 0).otherwise(F.col("n"))
    theirs = reduce(DataFrame.unionByName, counts).join(erased, "customer_id", "left_semi").withColumn("changed", changed)
    summed = theirs.groupBy("table_name").agg(F.sum(F.col("n") - F.col("changed")).alias("rows_removed"), F.sum("changed").alias("rows_changed"))
    names = erased.sparkSession.createDataFrame([(name,) for name in tables], "table_name string")
    return kept, names.join(summed, "table_name", "left").fillna(0)
