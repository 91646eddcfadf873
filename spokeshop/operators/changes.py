"""Inserts, updates, deletes and upserts as DataFrame transforms.

Parquet tables are not updated in place: every change returns the new table (and a report
of what happened to each row), which the caller writes to a new folder. Rejected rows are
returned with the rule they broke, in the order rules are checked.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeshop.functions import canonical_text, plain_phone_digits, trim_space, valid_personal_id
from spokeshop.schema import FOREIGN_KEYS, TABLES, Table, children_of, foreign_keys_of, load_order


def first_broken_rule(df: DataFrame, rules: Sequence[tuple[str, Column]], rule_col: str = "rule") -> DataFrame:
    """Name the first rule a row breaks; a rule whose test is NULL counts as kept."""
    expr = None
    for name, broken in rules:
        cond = F.coalesce(broken, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return df.withColumn(rule_col, expr if expr is not None else F.lit(None).cast("string"))


def reject_duplicate_keys(df: DataFrame, key: Sequence[str], rule: str = "duplicate_key",
                          rule_col: str = "rule") -> DataFrame:
    """Among rows not yet rejected, every row whose key another such row shares is rejected."""
    key = list(key)
    alive = F.col(rule_col).isNull()
    for k in key:
        alive = alive & F.col(k).isNotNull()
    sharing = F.count(F.when(alive, 1)).over(Window.partitionBy(*key))
    return (
        df.withColumn("_sharing", sharing)
        .withColumn(rule_col, F.when(alive & (F.col("_sharing") > 1), F.lit(rule)).otherwise(F.col(rule_col)))
        .drop("_sharing")
    )


def reject_existing_keys(df: DataFrame, existing: DataFrame, key: Sequence[str],
                         rule: str = "duplicate_key", rule_col: str = "rule") -> DataFrame:
    present = existing.select(*key).distinct().withColumn("_present", F.lit(True))
    return (
        df.join(present, list(key), "left")
        .withColumn(rule_col, F.when(F.col(rule_col).isNull() & F.col("_present"), F.lit(rule)).otherwise(F.col(rule_col)))
        .drop("_present")
    )


def reject_orphans(df: DataFrame, parent: DataFrame, columns: Sequence[str], parent_columns: Sequence[str] | None = None,
                   rule: str = "foreign_key", rule_col: str = "rule", parent_unique: bool = False) -> DataFrame:
    """Reject rows whose non-NULL reference finds no parent row.

    ``parent_unique`` says the parent's key values are already unique (a loaded table),
    which saves deduplicating them before the join.
    """
    columns = list(columns)
    pcols = list(parent_columns or columns)
    keys = parent.select(*[F.col(p).alias(c) for p, c in zip(pcols, columns)])
    keys = (keys if parent_unique else keys.distinct()).withColumn("_found", F.lit(True))
    any_null = None
    for c in columns:
        any_null = F.col(c).isNull() if any_null is None else (any_null | F.col(c).isNull())
    return (
        df.join(keys, columns, "left")
        .withColumn(
            rule_col,
            F.when(F.col(rule_col).isNull() & ~any_null & F.col("_found").isNull(), F.lit(rule)).otherwise(F.col(rule_col)),
        )
        .drop("_found")
    )


def too_long_rules(spec: Table, columns: Sequence[str] | None = None) -> list[tuple[str, Column]]:
    cols = [c for c in spec.string_columns if columns is None or c.name in columns]
    broken = None
    for c in cols:
        test = F.coalesce(F.char_length(F.col(c.name)) > F.lit(c.length), F.lit(False))
        broken = test if broken is None else (broken | test)
    return [("too_long", broken)] if broken is not None else []


def null_rule(columns: Sequence[str], name: str = "not_null") -> tuple[str, Column]:
    broken = None
    for c in columns:
        broken = F.col(c).isNull() if broken is None else (broken | F.col(c).isNull())
    return (name, broken)


def _status(rule_col: str = "rule", ok: str = "inserted") -> Column:
    return F.when(F.col(rule_col).isNull(), F.lit(ok)).otherwise(F.lit("rejected"))


# What a table's guard refuses in a new row, with the name of the rule.
GUARDS: dict[str, Callable[[], tuple[str, Column]]] = {
    "customers": lambda: ("guard_customer_id", ~F.coalesce(valid_personal_id("customer_id"), F.lit(False))),
    "repair_jobs": lambda: ("guard_job_duration", F.datediff("end_date", "start_date") > F.lit(3)),
}


def judge_new_rows(table: str, rows: DataFrame, existing: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """The distinct new rows of any shop table with the first rule each breaks, NULL for those to insert.

    The rules are the table's guard, filled required columns, string lengths, keys that are unique
    among the new rows and not taken by ``existing`` ones, and references that find a row of
    ``parents``. A parent table that is not given is not checked.
    """
    spec = TABLES[table]
    guard = [GUARDS[table]()] if table in GUARDS else []
    ruled = first_broken_rule(rows.select(*spec.names).repartition(*spec.key).distinct(), [*guard, null_rule(spec.required), *too_long_rules(spec)])
    ruled = reject_duplicate_keys(ruled, spec.key)
    ruled = reject_existing_keys(ruled, existing, spec.key)
    for fk in foreign_keys_of(table):
        if fk.parent in parents:
            ruled = reject_orphans(ruled, parents[fk.parent], fk.columns)
    return ruled


def insert_new_rows(batch: Mapping[str, DataFrame], existing: Mapping[str, DataFrame],
                    persist: Callable[[dict[str, DataFrame]], dict[str, DataFrame]]) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Insert rows into any of the shop's tables, parents before children.

    ``existing`` holds the tables as they are and is not checked itself: its keys are taken and its
    rows are parents. ``persist`` stores judged tables that don't depend on each other and returns them
    read back. Returns (tables with the inserted rows, judged rows with their rule) for the tables of the batch.
    """
    tables, judged = dict(existing), {}
    for group in load_order(batch):
        done = persist({name: judge_new_rows(name, batch[name], existing[name], tables) for name in group})
        judged |= done
        for name, rows in done.items():
            names = TABLES[name].names
            tables[name] = existing[name].select(*names).unionByName(rows.filter(F.col("rule").isNull()).select(*names))
    return {name: tables[name] for name in judged}, judged


def insert_positional(rows: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Insert (customer_id, email) tuples given in schema order into customers.

    ``rows`` may have any column names; they are taken by position. Returns one row per
    distinct batch row with status and rule: the ID guard, then the email length, then
    duplicate keys within the batch and against ``existing``.
    """
    spec = TABLES["customers"]
    batch = rows.toDF(*spec.names).distinct()
    ruled = first_broken_rule(
        batch,
        [("Invalid CPR Number", ~F.coalesce(valid_personal_id("customer_id"), F.lit(False))),
         *too_long_rules(spec, ["email"])],
    )
    ruled = reject_duplicate_keys(ruled, spec.key)
    if existing is not None:
        ruled = reject_existing_keys(ruled, existing, spec.key)
    return ruled.select(*spec.names, _status().alias("status"), "rule")


def insert_named(batch: DataFrame, existing: DataFrame, customers: DataFrame, bikes: DataFrame,
                 max_days: int = 3) -> DataFrame:
    """Append repair jobs by column name: duration guard, NULLs, keys, then both parents."""
    spec = TABLES["repair_jobs"]
    rows = batch.select(*spec.names).distinct()
    ruled = first_broken_rule(
        rows,
        [("duration", F.datediff("end_date", "start_date") > F.lit(max_days)), null_rule(spec.names)],
    )
    ruled = reject_duplicate_keys(ruled, spec.key)
    ruled = reject_existing_keys(ruled, existing, spec.key)
    ruled = reject_orphans(ruled, customers, ["customer_id"], rule="customer_unknown")
    ruled = reject_orphans(ruled, bikes, ["bike_code"], rule="bike_unknown")
    return ruled.select(*spec.names, _status().alias("status"), "rule")


def update_column(df: DataFrame, column: str, value: Column, where: Column | None = None) -> DataFrame:
    """Set one column on rows matching ``where`` (all rows when omitted)."""
    new = value if where is None else F.when(F.coalesce(where, F.lit(False)), value).otherwise(F.col(column))
    return df.withColumn(column, new)


def update_columns(df: DataFrame, assignments: Mapping[str, Column], where: Column) -> DataFrame:
    """Set several columns at once; ``where`` and all values see the old row."""
    match = F.coalesce(where, F.lit(False))
    return df.withColumns({c: F.when(match, v).otherwise(F.col(c)) for c, v in assignments.items()})


def normalize_emails(customers: DataFrame) -> DataFrame:
    """Trim and lower-case every email, reporting which rows changed."""
    new = F.lower(trim_space("email"))
    return customers.select(
        "customer_id",
        new.alias("email"),
        F.coalesce(new != F.col("email"), F.lit(False)).alias("changed"),
    )


def respecify_hybrids(bikes: DataFrame) -> DataFrame:
    spec = TABLES["bikes"]
    out = update_columns(
        bikes,
        {"bike_type": F.lit("Hybridbike"), "speed": F.lit(30), "weight": F.lit(28.0).cast("float"),
         "diameter": F.lit(40)},
        F.lower(trim_space("bike_type")) == F.lit("hybrid"),
    )
    return out.select(*spec.names)


def _change_status(refused: Column) -> Column:
    return F.when(refused, F.lit("refused")).when(F.col("changes"), F.lit("changed")).otherwise(F.lit("unchanged"))


def change_key_column(df: DataFrame, table: str, column: str, new: Column) -> DataFrame:
    """Set part of a table's key, refusing changes that would give two distinct rows one key.

    All colliding changes are refused, also those that meet a row that does not change. Returns the
    table's distinct rows with ``old_value``, the value before, and status.
    """
    spec = TABLES[table]
    rows = df.select(*spec.names).distinct().withColumn("old_value", F.col(column)).withColumn("proposed", new)
    rows = rows.withColumn("changes", F.coalesce(F.col("proposed") != F.col("old_value"), F.lit(False)))
    proposed_key = [c for c in spec.key if c != column] + ["proposed"]
    shared = (
        rows.filter(F.col("proposed").isNotNull()).groupBy(*proposed_key).agg(F.count(F.lit(1)).alias("sharing"))
        .filter("sharing > 1")
    )
    refused = F.col("changes") & F.col("sharing").isNotNull()
    return (
        rows.join(shared, proposed_key, "left").withColumn("status", _change_status(refused))
        .withColumn(column, F.when(refused, F.col("old_value")).otherwise(F.col("proposed")))
        .select(*spec.names, "old_value", "status")
    )


def change_reference(df: DataFrame, table: str, column: str, new: Column, parent: str, parents: DataFrame) -> DataFrame:
    """Set one column of a foreign key on every row, refusing changes to a parent that does not exist.

    Returns all rows, repeats included, with their status; refused ones keep their value. A changed reference with
    a NULL in another column is refused as well.
    """
    spec, = (fk for fk in foreign_keys_of(table) if fk.parent == parent)
    others = [c for c in spec.columns if c != column]
    known = parents.select(*others, F.col(column).alias("proposed")).distinct().withColumn("known", F.lit(True))
    rows = df.withColumn("proposed", new).withColumn("changes", F.coalesce(F.col("proposed") != F.col(column), F.lit(False)))
    refused = F.col("changes") & F.col("known").isNull()
    return (
        rows.join(known, [*others, "proposed"], "left").withColumn("status", _change_status(refused))
        .withColumn(column, F.when(F.col("status") == "changed", F.col("proposed")).otherwise(F.col(column)))
        .select(*TABLES[table].names, "status")
    )


def tidy_phone_numbers(phone_numbers: DataFrame) -> DataFrame:
    """Rewrite numbers to '+45' and eight digits, refusing changes that collide on the key."""
    plain = F.coalesce(F.concat(F.lit("+45"), plain_phone_digits("phone_number")), F.col("phone_number"))
    return change_key_column(phone_numbers, "phone_numbers", "phone_number", plain).select(
        "customer_id", F.col("old_value").alias("old_number"), "phone_number", "status")


def tidy_address_countries(addresses: DataFrame, zip_codes: DataFrame) -> DataFrame:
    """Set country to its canonical spelling unless the new (zip, country) pair is unknown."""
    return change_reference(addresses, "addresses", "country", canonical_text("country"), "zip_codes", zip_codes)


def delete_where(df: DataFrame, where: Column) -> DataFrame:
    """Remove rows where the predicate is true; a NULL test keeps the row."""
    return df.filter(~F.coalesce(where, F.lit(False)))


def foreign_phone_predicate() -> Column:
    """True for numbers that are neither '+45' and eight digits nor eight digits, spaces removed."""
    return plain_phone_digits("phone_number").isNull() & F.col("phone_number").isNotNull()


def _all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def rows_in_use(tables: Mapping[str, DataFrame], table: str, rows: DataFrame) -> DataFrame | None:
    """Keys of ``rows`` that cannot be deleted because a row that would stay refers to them.

    References that cascade do not hold a row, unless the row they would delete is itself held.
    NULL when no given table can hold any row.
    """
    held = []
    for fk in children_of(table):
        if fk.child not in tables:
            continue
        columns = list(fk.columns)
        naming = tables[fk.child].join(rows.select(*columns).distinct(), columns, "left_semi")
        if fk.cascade:
            below = rows_in_use(tables, fk.child, naming)
            if below is None:
                continue
            naming = naming.join(below, list(TABLES[fk.child].key), "left_semi")
        held.append(naming.select(*columns))
    return _all(held).distinct() if held else None


def delete_cascade(tables: Mapping[str, DataFrame], table: str, where: Column) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Delete matching rows of ``table`` and, through cascading foreign keys, their children.

    A matching row stays, with its children, if a reference that does not cascade would lose its
    parent. Returns (kept tables, removed rows) for every table touched. Children are found with
    one semi join per cascading foreign key, parents first, so no child row is left
    pointing at a deleted parent.
    """
    matching, others = (tables[table].filter(test) for test in (F.coalesce(where, F.lit(False)), ~F.coalesce(where, F.lit(False))))
    held, key = rows_in_use(tables, table, matching), list(TABLES[table].key)
    if held is None:
        removed, kept = {table: matching}, {table: others}
    else:
        removed = {table: matching.join(held, key, "left_anti").select(*others.columns)}
        kept = {table: others.unionByName(matching.join(held, key, "left_semi"))}
    for fk in FOREIGN_KEYS:
        if not fk.cascade or fk.parent not in removed or fk.child not in tables:
            continue
        cols = list(fk.columns)
        gone = removed[fk.parent].select(*cols).distinct()
        child = kept.get(fk.child, tables[fk.child])
        removed_child = child.join(gone, cols, "left_semi")
        removed[fk.child] = removed[fk.child].unionByName(removed_child) if fk.child in removed else removed_child
        kept[fk.child] = child.join(gone, cols, "left_anti")
    return kept, removed


def delete_unused(tables: Mapping[str, DataFrame], table: str) -> tuple[DataFrame, DataFrame]:
    """(kept rows, deleted rows) of a table whose rows go when no given child table refers to them."""
    children = [fk for fk in children_of(table) if fk.child in tables]
    used = _all([tables[fk.child].select(*fk.columns) for fk in children]).distinct()
    key = list(TABLES[table].key)
    return tables[table].join(used, key, "left_semi"), tables[table].join(used, key, "left_anti")


def discontinue(tables: Mapping[str, DataFrame], listed: Mapping[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Take listed bikes and parts out of the catalog, then makers that nothing refers to any more.

    ``listed`` maps 'bikes' and 'parts' to the codes to discontinue. Their compatibility rows go in any case;
    a product that a repair job or line names stays and is reported as 'blocked'. Returns (the reduced
    catalog tables, a report with one row per listed product and deleted maker).
    """
    kept = dict(tables)
    codes = {name: rows.select(*TABLES[name].key).distinct() for name, rows in listed.items()}
    for name, gone in codes.items():
        kept["compatibility"] = kept["compatibility"].join(gone, gone.columns, "left_anti").select(*TABLES["compatibility"].names)
    reports = []
    for name, gone in codes.items():
        code, = gone.columns
        named = tables["compatibility"].groupBy(code).agg(F.count(F.lit(1)).alias("compatibility_rows"))
        held = rows_in_use(kept, name, gone).withColumn("held", F.lit(True))
        judged = gone.join(held, code, "left").join(named, code, "left")
        reports.append(judged.select(
            F.lit(name).alias("table_name"), F.col(code).alias("key_value"),
            F.when(F.col("held"), "blocked").otherwise("deleted").alias("status"),
            F.coalesce("compatibility_rows", F.lit(0)).cast("long").alias("compatibility_rows")))
        kept[name] = tables[name].join(judged.filter(F.col("held").isNull()), code, "left_anti").select(*TABLES[name].names)
    kept["manufacturers"], makers = delete_unused({n: kept[n] for n in ("manufacturers", "bikes", "parts")}, "manufacturers")
    reports.append(makers.select(F.lit("manufacturers").alias("table_name"), F.col("manufacturer_id").alias("key_value"),
                                 F.lit("deleted").alias("status"), F.lit(0).cast("long").alias("compatibility_rows")))
    return {name: kept[name] for name in ("manufacturers", "bikes", "parts", "compatibility")}, _all(reports)


def upsert_accumulate(target: DataFrame, delta: DataFrame, key: Sequence[str], measure: str,
                      together: Sequence[str] | None = None) -> DataFrame:
    """Insert delta rows with new keys and add delta measures to existing keys.

    The result has one row per key; its measure is the sum of the non-NULL measures of its
    target and delta rows (NULL when there are none), so the total is conserved. Rows come together by
    ``together``, a part of the key by which the result is used next (the whole key when omitted).
    """
    key = list(key)
    both = target.select(*key, F.col(measure).cast("long").alias(measure)).unionByName(
        delta.select(*key, F.col(measure).cast("long").alias(measure))
    )
    if together:
        both = both.repartition(*together)
    return both.groupBy(*key).agg(F.sum(measure).alias(measure))
