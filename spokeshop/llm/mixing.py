"""Mix sources to target weights through a tree of domains, languages and sources.

The token budget flows down the tree by weight. A node can use at most what its documents
hold in the allowed number of epochs; what it can't use goes to its siblings first and, once
they are full too, back up to the next level. Every leaf then takes whole epochs of its
documents while they fit and, of the next one, a prefix in that epoch's seeded order.

Each leaf's prefix ends at a threshold of the order's hash. A histogram over ranges of the
hash finds the range where the budget runs out, and only that range is sorted, so a source
with most of the corpus is neither shuffled nor ordered whole. The tree itself has one entry
per source and is small enough for the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spokeshop.llm.tables import as_input, staged

RANGE_BITS = 14
Path = tuple


def share_out(budget: int, capacities: Mapping[Path, int], weights: Mapping[Path, float]) -> dict[Path, int]:
    """Divide a budget among siblings by weight, none above its capacity.

    What full siblings leave over is divided again among the others. Siblings without a weight
    count as 1. The shares sum to the smaller of the budget and all capacities, up to rounding.
    """
    given = dict.fromkeys(capacities, 0)
    left, hungry = budget, [k for k in capacities if capacities[k] and weights.get(k, 1) > 0]
    while hungry and left > 0:
        total = sum(weights.get(k, 1) for k in hungry)
        full = [k for k in hungry if capacities[k] <= left * weights.get(k, 1) / total]
        if not full:
            given |= {k: int(left * weights.get(k, 1) / total) for k in hungry}
            break
        given |= {k: capacities[k] for k in full}
        left -= sum(capacities[k] for k in full)
        hungry = [k for k in hungry if k not in full]
    return given


def leaf_budgets(tokens: Mapping[Path, int], weights: Mapping[Path, float], budget: int, epochs: int) -> dict[Path, int]:
    """The budget of every leaf path, given each leaf's tokens and the weights of tree nodes by path."""
    if not tokens:
        return {}
    depth = len(next(iter(tokens)))
    usable = dict.fromkeys(tokens, 0)
    for leaf, n in tokens.items():
        if all(weights.get(leaf[:i], 1) > 0 for i in range(1, depth + 1)):
            usable[leaf] = n * epochs
    budgets = {(): budget}
    for level in range(1, depth + 1):
        children: dict[Path, dict[Path, int]] = {}
        for leaf, n in usable.items():
            below = children.setdefault(leaf[: level - 1], {})
            below[leaf[:level]] = below.get(leaf[:level], 0) + n
        budgets = {k: v for parent, below in children.items() for k, v in share_out(budgets[parent], below, weights).items()}
    return budgets


def mix_sources(documents: DataFrame, levels: Mapping[str, str], tokens: str, weights: Mapping[Path, float],
                budget: int | None = None, epochs: int = 2, seed: int = 0, key: str = "doc_id") -> DataFrame:
    """The chosen documents, with all their columns, ``_tokens`` and ``_epoch`` (in place of columns so named).

    ``levels`` names the tree's levels from the top, each with the SQL expression of a row's node;
    NULL is a node of its own. ``tokens`` is the SQL expression of a row's length. ``weights`` maps a path such as ``("web", "en")`` to its weight among its
    siblings (1 if absent, 0 leaves it out). ``budget`` is in tokens and defaults to those of all
    documents. A document taken in several epochs has a row for each. Rows with equal keys stand
    at one place of the order and are taken or left together, so no leaf exceeds its budget.
    An empty table gives an empty result.
    """
    spark = documents.sparkSession
    names = [f"_level{i}" for i in range(len(levels))]
    marked = documents.select(
        as_input(documents, ["_tokens", "_epoch"]), *(F.expr(node).alias(name) for name, node in zip(names, levels.values())),
        F.coalesce(F.expr(tokens), F.lit(0)).cast("long").alias("_tokens"), F.col(key).alias("_key"))
    rows = staged(marked.select(*names, "_tokens", "_key"), "mixing")
    held = {tuple(r[:-1]): r[-1] for r in rows.groupBy(*names).agg(F.sum("_tokens")).collect()}
    shares = leaf_budgets(held, weights, sum(held.values()) if budget is None else budget, epochs)
    kinds = ", ".join(f"{n} {marked.schema[n].dataType.simpleString()}" for n in names)
    plan = spark.createDataFrame(
        [(*leaf, share // held[leaf], share % held[leaf]) for leaf, share in shares.items() if held[leaf]],
        f"{kinds}, _full long, _rest long")
    same_leaf = [F.col(f"r.{n}").eqNullSafe(F.col(f"p.{n}")) for n in names]
    order = F.xxhash64(F.lit(seed), F.col("_full"), F.col("_key"))

    ordered = rows.alias("r").join(plan.alias("p"), same_leaf).select(
        *(f"r.{n}" for n in names), "_rest", "_tokens", order.alias("_order"))
    span = F.shiftright("_order", 64 - RANGE_BITS).alias("_span")
    up_to = Window.partitionBy(*names).orderBy("_span")
    spans = (
        ordered.groupBy(*names, "_rest", span).agg(F.sum("_tokens").alias("_in_span"))
        .withColumn("_before", F.sum("_in_span").over(up_to) - F.col("_in_span"))
        .filter("_before <= _rest and _before + _in_span > _rest")
    )
    by_order = Window.partitionBy(*(f"r.{n}" for n in names)).orderBy("_order")
    ends = (
        ordered.withColumn("_span", span).alias("r")
        .join(spans.alias("p"), [*same_leaf, F.col("r._span") == F.col("p._span")])
        .select(*(F.col(f"r.{n}") for n in names), "_order", "r._rest",
                (F.col("_before") + F.sum("_tokens").over(by_order)).alias("_used"), F.col("r._span").alias("_span"))
        .groupBy(*names, "_span").agg(F.max(F.when(F.col("_used") <= F.col("_rest"), F.col("_order"))).alias("_last"))
        .select(*names, F.coalesce(
            "_last", F.when(F.col("_span") > -(1 << RANGE_BITS - 1), F.shiftleft("_span", 64 - RANGE_BITS) - 1)).alias("_last"))
    )
    limits = staged(
        plan.alias("r").join(ends.alias("p"), same_leaf, "left").select(*(f"r.{n}" for n in names), "_full", "_last"), "mixing")
    taken = F.col("_full") + F.coalesce(order <= F.col("_last"), F.lit(False)).cast("long")
    return (
        marked.alias("r").join(limits.alias("p"), same_leaf)
        .withColumn("_epoch", F.explode(F.when(taken > 0, F.sequence(F.lit(0).cast("long"), taken - 1))))
        .select("r._input.*", "_tokens", "_epoch")
    )
