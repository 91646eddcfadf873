"""Near-duplicate embeddings: every pair of equal label whose cosine reaches a threshold, exactly.

On the unit sphere a cosine threshold is a distance. Vectors of a label are gathered into
blocks around a few far-apart centres, and every block is arranged once as a cover tree: a node
is split into nodes around its own centre and others, at most half as wide, until it is small or
its vectors are too far apart for splitting to help. Two blocks are compared by walking both
trees together. Only children of node pairs that may hold a link are measured: if two centres
are further apart than the reach of both nodes plus the threshold distance, nothing below them
links. Vectors of the small nodes that are left are checked in double precision.

Equal vectors are compared once. Blocks travel in groups, once for each group they are compared
with. A pair of blocks returns how many links each vector gained and one connecting link per
vector, so a large group of near copies does not return all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log2, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeshop.llm.components import connected_components
from spokeshop.llm.tables import staged

BLOCK_ROWS = 2_000
BLOCKS_TOGETHER = 8
SAMPLE_ROWS = 20_000
SMALL_NODE = 32
# More than rounding can add to a distance, which is a square root and so least exact near zero.
SLACK = 1e-6

_BLOCK = "kind string, block string, centre array<double>, reach double, ids binary, copies binary, vectors binary, nodes binary"
# A node's vectors and its children are ranges; a node without children has an empty one.
_NODE = np.dtype([("start", "<i4"), ("end", "<i4"), ("first", "<i4"), ("last", "<i4"), ("centre", "<i4"), ("reach", "<f8")])


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def far_apart(vectors: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the vectors, each the furthest from those before it."""
    chosen, nearest = [0], _distances(vectors, vectors[:1])[:, 0]
    while len(chosen) < min(count, len(vectors)) and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(vectors, vectors[chosen[-1:]])[:, 0])
    return vectors[chosen]


def _cover(vectors: np.ndarray, first: int, radius: float, most: int) -> tuple[list[int], np.ndarray] | None:
    """Centres, ``first`` among them, that have every vector within ``radius``, and each vector's
    centre; None if that takes more than ``most``."""
    centres, member = [first], np.full(len(vectors), -1)
    while True:
        free = np.flatnonzero(member < 0)
        member[free[_distances(vectors[free], vectors[centres[-1:]])[:, 0] <= radius]] = len(centres) - 1
        member[centres[-1]] = len(centres) - 1
        free = np.flatnonzero(member < 0)
        if not len(free):
            return centres, member
        if len(centres) == most:
            return None
        centres.append(int(free[0]))


def cover_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the vectors and the nodes over it, the root first and siblings side by side."""
    order = np.arange(len(vectors))
    nodes = [(0, len(vectors), 0, 0, int((vectors @ vectors.mean(axis=0)).argmax()), 0.0)]
    at = 0
    while at < len(nodes):
        start, end, _, _, centre, _ = nodes[at]
        inside = order[start:end].copy()
        reach = float(_distances(vectors[inside], vectors[centre][None])[:, 0].max())
        first = last = len(nodes)
        if len(inside) > SMALL_NODE and reach > SLACK:
            half = 2.0 ** (ceil(log2(reach)) - 1)
            split = _cover(vectors[inside], int(np.flatnonzero(inside == centre)[0]), half, len(inside) // 4)
            if split:
                centres, member = split
                order[start:end] = inside[np.argsort(member, kind="stable")]
                ends = start + np.cumsum(np.bincount(member))
                nodes += [(a, b, 0, 0, int(inside[c]), 0.0) for a, b, c in zip([start, *ends[:-1].tolist()], ends.tolist(), centres)]
                last = len(nodes)
        nodes[at] = (start, end, first, last, centre, reach)
        at += 1
    tree = np.array(nodes, _NODE)
    tree["centre"] = np.argsort(order)[tree["centre"]]
    return order, tree


@dataclass(frozen=True)
class Block:
    """Unit vectors in the order of their cover tree."""

    vectors: np.ndarray
    nodes: np.ndarray

    def below(self, nodes: np.ndarray) -> np.ndarray:
        """The children of some nodes; a node without any stands for itself."""
        n = self.nodes[nodes]
        leaf = n["first"] == n["last"]
        return _ranges(np.where(leaf, nodes, n["first"]), np.where(leaf, nodes + 1, n["last"]))


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after the other."""
    lengths = ends - starts
    return np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(lengths.sum())


def linked(a: Block, b: Block, threshold: float) -> tuple[np.ndarray, int]:
    """Which vectors of two blocks reach the threshold, and how many pairs of vectors were measured."""
    reach = sqrt(max(2 - 2 * threshold, 0)) + SLACK
    found, measured = np.zeros((len(a.vectors), len(b.vectors)), bool), 0

    def near(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left, right = a.nodes[left], b.nodes[right]
        apart = _distances(a.vectors[left["centre"]], b.vectors[right["centre"]])
        return apart <= left["reach"][:, None] + right["reach"] + reach

    root = np.zeros(1, "i8")
    open_ = [(0, root)] if near(root, root)[0, 0] else []
    while open_:
        node, others = open_.pop()
        left, right = a.nodes[node], b.nodes[others]
        if left["first"] == left["last"]:
            # Both sides end here: their vectors are compared, and only wider partners are split further.
            ends = right["first"] == right["last"]
            columns = _ranges(right["start"][ends], right["end"][ends])
            found[left["start"]:left["end"], columns] = a.vectors[left["start"]:left["end"]] @ b.vectors[columns].T >= threshold
            measured += int(left["end"] - left["start"]) * len(columns)
            others = others[~ends]
            if not len(others):
                continue
        lower, partners = a.below(np.array([node])), b.below(others)
        measured += len(lower) * len(partners)
        open_ += [(n, partners[row]) for n, row in zip(lower.tolist(), near(lower, partners)) if row.any()]
    return found, measured


def _build_block(element: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        raw = np.array(rows["vector"].to_pylist(), element)
        vectors = _unit(raw.astype("f8"))
        order, nodes = cover_tree(vectors)
        ids, copies = (rows[c].to_numpy().astype("<i8")[order].tobytes() for c in ("id", "copies"))
        yield pa.record_batch({
            "kind": rows["kind"].slice(0, 1).combine_chunks(), "block": rows["block"].slice(0, 1).combine_chunks(),
            "centre": pa.array([vectors[order[nodes["centre"][0]]].tolist()], pa.list_(pa.float64())), "reach": pa.array([float(nodes["reach"][0])]),
            "ids": pa.array([ids]), "copies": pa.array([copies]), "vectors": pa.array([raw[order].tobytes()]), "nodes": pa.array([nodes.tobytes()]),
        })

    return run


def _connect(found: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and each column reaches over the links of two blocks."""
    root_a, root_b = ids_a, ids_b
    while True:
        new_a = np.minimum(root_a, np.where(found, root_b[None, :], root_a.max()).min(axis=1))
        new_b = np.minimum(root_b, np.where(found, new_a[:, None], root_b.max()).min(axis=0))
        if (new_a == root_a).all() and (new_b == root_b).all():
            return root_a, root_b
        root_a, root_b = new_a, new_b


def _compare_groups(threshold: float, element: str):
    """Compares each block of one group with each of the other, or those of one group with each other."""

    def read(row: dict[str, bytes]) -> tuple[np.ndarray, np.ndarray, Block]:
        ids, copies = (np.frombuffer(row[c], "<i8") for c in ("ids", "copies"))
        return ids, copies, Block(_unit(np.frombuffer(row["vectors"], element).reshape(len(ids), -1).astype("f8")), np.frombuffer(row["nodes"], _NODE))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = [row for b in batches for row in b.to_pylist()]
        one_group = blocks[0]["group_a"] == blocks[0]["group_b"]
        for first in (x for x in blocks if x["group"] == x["group_a"]):
            ids_a, n_a, a = read(first)
            for second in (x for x in blocks if x["group"] == x["group_b"] and (not one_group or x["block"] >= first["block"])):
                ids_b, n_b, b = read(second)
                itself = first["block"] == second["block"]
                found, _ = linked(a, b, threshold)
                if itself:
                    np.fill_diagonal(found, False)
                rows, columns = np.flatnonzero(found.any(axis=1)), np.flatnonzero(found.any(axis=0))
                if not len(rows):
                    continue
                found = found[np.ix_(rows, columns)]
                root_a, root_b = _connect(found, ids_a[rows], ids_b[columns])
                sides = [(ids_a[rows], found @ n_b[columns], root_a)] + ([] if itself else [(ids_b[columns], n_a[rows] @ found, root_b)])
                yield pa.record_batch({n: pa.array(np.concatenate(x)) for n, x in zip(("id", "links", "root"), zip(*sides))})

    return run


def near_vectors(embeddings: DataFrame, threshold: float = 0.93, key: str = "vec_id", vector: str = "embedding",
                 label: str = "label", block_rows: int = BLOCK_ROWS, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """One row per vector: ``key``, ``n_links`` (other vectors of its label with a cosine of at least
    ``threshold``) and ``component``, the smallest key reachable over links, itself included.

    Vectors that are NULL, all zero or hold NULL or non-finite components, and those with a NULL
    label, link with nothing. Vectors of different lengths are never compared. The centres of
    the blocks come from about ``sample_rows`` vectors; every vector is compared nonetheless.
    """
    usable = F.expr(f"coalesce({label} is not null and forall({vector}, x -> x is not null and x = x and abs(x) < double('infinity'))"
                    f" and exists({vector}, x -> x <> 0), false)")
    rows = embeddings.select(
        F.col(key).alias("key"), F.when(usable, F.concat_ws(":", label, F.size(vector))).alias("kind"), F.col(vector).alias("vector"))
    distinct = staged(rows.filter("kind is not null").groupBy("kind", "vector").agg(F.min("key").alias("id"), F.count("*").alias("copies")), "vectors")
    sizes = distinct.groupBy("kind").count()

    # Only labels with more than a block of vectors need centres, and only sampled ones can get any.
    share = sample_rows / max(distinct.count(), 1)
    sample = distinct if share >= 1 else distinct.filter(F.xxhash64("id") < int(share * 2**64) - 2**63)
    of_kind: dict[str, tuple[int, list]] = {}
    for kind, v, n in zip(*(c.to_pylist() for c in sample.join(sizes.filter(F.col("count") > block_rows), "kind").select("kind", "vector", "count").toArrow())):
        of_kind.setdefault(kind, (n, []))[1].append(v)
    centres = {k: far_apart(_unit(np.array(v, "f8")), -(-n // block_rows)) for k, (n, v) in of_kind.items()}

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            kinds, branch = np.array(b.column("kind").to_pylist()), np.zeros(b.num_rows, "i4")
            for kind in set(kinds.tolist()) & centres.keys():
                at = np.flatnonzero(kinds == kind)
                branch[at] = _distances(_unit(np.array(b.column("vector").take(pa.array(at)).to_pylist(), "f8")), centres[kind]).argmin(axis=1)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(branch)], names=[*b.schema.names, "branch"])

    vectors = distinct.schema["vector"].dataType
    element = "<f4" if vectors.elementType.typeName() == "float" else "<f8"
    placed = staged(distinct.mapInArrow(nearest, f"kind string, vector {vectors.simpleString()}, id long, copies long, branch int"), "vectors")
    parts = placed.groupBy("kind", "branch").agg(F.ceil(F.count("*") / block_rows).alias("parts"))
    blocks = staged(
        placed.join(parts, ["kind", "branch"])
        .withColumn("block", F.concat_ws("/", "kind", "branch", F.pmod(F.xxhash64("id"), "parts")))
        .groupBy("block").applyInArrow(_build_block(element), _BLOCK), "vectors")

    groups = blocks.groupBy("kind").agg(F.ceil(F.count("*") / BLOCKS_TOGETHER).alias("groups"))
    roots = blocks.select("kind", "block", "centre", "reach").join(groups, "kind").withColumn("group", F.pmod(F.xxhash64("block"), "groups"))
    side = lambda s: roots.select("kind", *(F.col(c).alias(f"{c}_{s}") for c in ("block", "group", "centre", "reach")))
    cosine = F.aggregate(F.zip_with("centre_a", "centre_b", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    apart = F.sqrt(F.greatest(2 - 2 * cosine, F.lit(0.0)))
    pairs = (
        side("a").join(side("b"), "kind").filter("group_a < group_b or group_a = group_b and block_a <= block_b")
        .filter(apart <= F.col("reach_a") + F.col("reach_b") + sqrt(max(2 - 2 * threshold, 0)) + SLACK)
    )
    travelling = pairs.select("kind", "group_a", "group_b", F.explode(F.array(
        F.struct(F.col("group_a").alias("group"), F.col("block_a").alias("block")),
        F.struct(F.col("group_b").alias("group"), F.col("block_b").alias("block")))).alias("x")).select("kind", "group_a", "group_b", "x.*").distinct()
    compared = staged(
        travelling.join(blocks.drop("kind", "centre", "reach"), "block").groupBy("kind", "group_a", "group_b")
        .applyInArrow(_compare_groups(threshold, element), "id long, links long, root long"), "vectors")
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    reached = connected_components(compared.select(F.col("id").alias("a"), F.col("root").alias("b")))
    found = (
        distinct.join(links, "id", "left").join(reached.withColumnRenamed("node", "id"), "id", "left")
        .select("kind", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "id").alias("component"))
    )
    return rows.join(found, ["kind", "vector"], "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "key").alias("component"))
