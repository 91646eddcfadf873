"""Cut a corpus into shards of nearly equal size without parting equal texts.

Equal texts form one atomic group. A group larger than an even share of what the other shards
hold gets a shard of its own. The other groups are ordered by a hash of the text, and their
shards are runs of that order. Their capacity is the smallest for which a greedy walk over the
group sizes needs no more than the wanted number of shards; within it, the cuts fall where
every shard comes nearest to an even share of what is left.

The walk does not need every group. It runs over cells, ranges of the hash with their total
size, and a search over the cells bounds every cut from both sides. Only cells in which a cut
may still fall, or that are coarse beside a shard, are split further, so a few small aggregates
find the exact capacity however many groups there are, and the driver holds a bounded number
of cells.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spokeshop.llm.tables import staged

CELL_BITS = 14
CELLS_A_SHARD = 32
SLICE_ROWS = 100_000


@dataclass(frozen=True, order=True)
class Cell:
    """All groups whose keys share the first ``bits`` bits: first and last key, total size."""

    first: int
    last: int
    size: int
    bits: int

    @property
    def atomic(self) -> bool:
        return self.first == self.last


def greedy_cuts(cells: list[Cell], capacity: int) -> list[int] | None:
    """Indexes of the cells that start a new shard, or None if a cell exceeds the capacity."""
    cuts, room = [], capacity
    for i, c in enumerate(cells):
        if c.size > room:
            if c.size > capacity:
                return None
            cuts.append(i)
            room = capacity
        room -= c.size
    return cuts


def furthest_cuts(cells: list[Cell], capacity: int) -> list[int] | None:
    """As greedy_cuts, but cells with several groups may be cut anywhere, so no cut comes later."""
    cuts, room = [], capacity
    for i, c in enumerate(cells):
        size = c.size
        if c.atomic and size > room:
            if size > capacity:
                return None
            cuts.append(i)
            room = capacity
        while size > room:
            cuts.append(i)
            size, room = size - room, capacity
        room -= size
    return cuts


def smallest_capacity(cells: list[Cell], shards: int, cuts_at) -> int:
    """Binary search for the smallest capacity with which ``cuts_at`` needs at most ``shards`` shards."""
    total = sum(c.size for c in cells)
    low, high = total // shards - 1, max(total, 1)
    while high - low > 1:
        middle = (low + high) // 2
        cuts = cuts_at(cells, middle)
        if cuts is not None and len(cuts) < shards:
            high = middle
        else:
            low = middle
    return high


def even_cuts(cells: list[Cell], shards: int, capacity: int) -> list[int]:
    """Indexes of the cells that start a new shard when all shards are used, none exceeds the
    capacity, and each comes as near as it can to an even share of what is left.

    The capacity must suffice for ``shards`` shards. Fewer cells than shards get one each.
    """
    ends = [0, *accumulate(c.size for c in cells)]
    shards = min(shards, len(cells))
    # earliest[k]: the first cell from which k shards hold everything to the end.
    earliest = [len(cells)]
    for _ in range(shards - 1):
        earliest.append(bisect_left(ends, ends[earliest[-1]] - capacity))
    cuts, start = [], 0
    for left in range(shards - 1, 0, -1):
        first = max(start + 1, earliest[left])
        last = min(bisect_right(ends, ends[start] + capacity) - 1, len(cells) - left)
        share = ends[start] + (ends[-1] - ends[start]) / (left + 1)
        after = min(max(bisect_left(ends, share), first), last)
        start = after - 1 if after > first and share - ends[after - 1] < ends[after] - share else after
        cuts.append(start)
    return cuts


def _undecided(cells: list[Cell], shards: int) -> set[int]:
    """Cells of several groups that are too coarse, or in which a cut of the best partition may fall."""
    least = sum(c.size for c in cells) / (CELLS_A_SHARD * shards) if len(cells) >= shards else -1
    coarse = {i for i, c in enumerate(cells) if not c.atomic and c.size > least}
    if coarse:
        return coarse
    low, high = (smallest_capacity(cells, shards, f) for f in (furthest_cuts, greedy_cuts))
    first, last = greedy_cuts(cells, low), furthest_cuts(cells, high)
    found = set()
    for k, start in enumerate(first[: shards - 1]):
        stop = last[k] if k < len(last) else len(cells) - 1
        found.update(i for i in range(max(0, start - 1), stop + 1) if not cells[i].atomic)
    return found


def _read_cells(sizes: DataFrame, bits: int) -> list[Cell]:
    prefix = F.shiftright("group", 64 - bits)
    rows = sizes.groupBy(prefix.alias("prefix")).agg(F.min("group"), F.max("group"), F.sum("size")).collect()
    return [Cell(*r[1:], bits) for r in rows]


def _partition(sizes: DataFrame, shards: int, cell_bits: int) -> tuple[list[int], int]:
    """The group keys that start a new shard, and the smallest capacity."""
    cells = sorted(_read_cells(sizes, cell_bits))
    while split := _undecided(cells, shards):
        kept = [c for i, c in enumerate(cells) if i not in split]
        opened = sorted((cells[i] for i in split), key=lambda c: c.bits)
        finer = min(cell_bits, max(2, cell_bits - len(split).bit_length()))
        for bits, group in groupby(opened, key=lambda c: c.bits):
            inside = F.shiftright("group", 64 - bits).isin([c.first >> (64 - bits) for c in group])
            kept += _read_cells(sizes.filter(inside), min(64, bits + finer))
        cells = sorted(kept)
    capacity = smallest_capacity(cells, shards, greedy_cuts)
    return [cells[i].first for i in even_cuts(cells, shards, capacity)], capacity


def shard_bounds(sizes: DataFrame, shards: int, cell_bits: int = CELL_BITS) -> list[int]:
    """The group keys that start a new shard, for rows of (group long, size long).

    There are ``shards - 1`` bounds, or fewer when there are fewer groups than shards (no rows: none).
    """
    return _partition(sizes, shards, cell_bits)[0]


def shard_layout(sizes: DataFrame, shards: int, cell_bits: int = CELL_BITS) -> tuple[list[int], list[int]]:
    """The groups that get a shard of their own, and the bounds of the other shards.

    A group stays alone only if no shard of the others is larger, so the largest shard is never
    larger than with runs of all groups.
    """
    left = sizes.agg(F.sum("size")).first()[0] or 0
    alone = []
    for group, size in sizes.groupBy("group").agg(F.sum("size").alias("size")).orderBy(F.desc("size"), "group").limit(shards - 1).collect():
        if size * (shards - len(alone)) <= left:
            break
        alone.append((group, size))
        left -= size
    while True:
        others = sizes.filter(~F.col("group").isin([g for g, _ in alone])) if alone else sizes
        bounds, capacity = _partition(others, shards - len(alone), cell_bits)
        larger = [(g, n) for g, n in alone if n >= capacity]
        if len(larger) == len(alone):
            return [g for g, _ in alone], bounds
        alone = larger


def shard_of(key: Column, bounds: list[int]) -> Column:
    """How many bounds are at or below the key, as a balanced tree of comparisons."""

    def tree(a: int, b: int) -> Column:
        if a == b:
            return F.lit(a)
        m = (a + b) // 2
        return F.when(key < F.lit(bounds[m]), tree(a, m)).otherwise(tree(m + 1, b))

    return tree(0, len(bounds))


def assign_shards(documents: DataFrame, shards: int, key: str = "doc_id", text: str = "text",
                  overhead: int = 8) -> DataFrame:
    """One row per document: ``key``, size (UTF-8 bytes of the text plus ``overhead``), group,
    text_crc32, shard and slot (0, 1, 2 ... within the shard).

    Equal texts share a shard, so the largest shard is never smaller than the largest group of
    copies; the others are still used and even. A NULL text counts no bytes, and all NULL texts form a group. Repeated and NULL
    keys are kept row by row; an empty table gives an empty result.
    """
    rows = staged(
        documents.select(
            F.col(key),
            (F.coalesce(F.octet_length(text), F.lit(0)) + overhead).cast("long").alias("size"),
            F.xxhash64(text).alias("group"),
            F.coalesce(F.crc32(F.col(text).cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
        ), "sharding",
    )
    alone, bounds = shard_layout(rows.select("group", "size"), shards)
    shard = shard_of(F.col("group"), bounds)
    if alone:
        place = F.array_position(F.array(*map(F.lit, alone)).cast("array<long>"), F.col("group")).cast("int")
        shard = F.when(place > 0, F.lit(shards - 1 - len(alone)) + place).otherwise(shard)
    slices = -(-rows.count() // (SLICE_ROWS * shards)) or 1
    placed = rows.withColumn("shard", shard).withColumn(
        "slice", F.pmod(F.xxhash64(key, "group"), F.lit(slices)))
    counts = placed.groupBy("shard", "slice").count()
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    rank = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("group", key))
    return (
        placed.join(offsets, ["shard", "slice"])
        .withColumn("slot", F.col("offset") + rank - 1).drop("slice", "offset")
    )
