"""Find every byte of a corpus that lies in a long string occurring more than once.

Sorting the suffixes at every byte would move many times the corpus. It is enough to look at
anchors: in every window of ``length`` bytes, the positions whose short string of LEAD bytes
has the smallest hash. Equal windows have their anchors at the same places, so two copies of a
long string always share an anchor, and there is about one per 85 bytes.

Anchors whose lead occurs once are dropped. Those whose whole surroundings (all windows around
the anchor) occur twice are settled by that. Of what remains, where a repeat begins or ends, one
example of each surrounding is sorted as a suffix: sampled splitters range-partition them by
their leading bytes, which equal leads never cross, and each bucket sorts locally by multikey
sorting. Common prefixes of neighbours in that order, and in the order of the reversed text
before the anchors, give exactly the windows that occur again.

A lead with very many surroundings, such as a short phrase that a third of all texts contain,
would fill one bucket. Its windows are compared by hash instead, spread over all tasks: first
the bytes that neighbouring windows have in common, then single windows where those recur.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from spokeshop.llm.tables import small_enough, staged

LEAD = 32
BASE = 0x9E3779B97F4A7C15
BUCKET_ROWS = 20_000
BROADCAST_BYTES = 128 << 20
WINDOWS_TOGETHER = 24


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2^64."""
    def powers(base: int) -> np.ndarray:
        p = np.full(size, base, "u8")
        p[0] = 1
        return np.multiply.accumulate(p)

    return powers(BASE), powers(pow(BASE, -1, 1 << 64))


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """The minimum or maximum of every run of ``width`` values."""
    have = 1
    while 2 * have <= width:
        values = pick(values[:-have], values[have:])
        have *= 2
    return pick(values[: len(values) - width + have], values[width - have:]) if width > have else values


def find_anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor positions of a text with the hashes of their leads and of their surroundings."""
    n, windows = len(text), length - LEAD + 1
    if n < length:
        return np.zeros(0, "i8"), np.zeros(0, "u8"), np.zeros(0, "u8")
    up, down = _powers(1 << max(16, n.bit_length()))
    prefix = np.zeros(n + 1, "u8")
    np.cumsum((np.frombuffer(text, "u1").astype("u8") + np.uint64(1)) * up[:n], out=prefix[1:])
    lead = _mix((prefix[LEAD:] - prefix[:-LEAD]) * down[: n - LEAD + 1])
    edge = np.zeros(windows - 1, "u8")
    lowest = np.concatenate([edge, _sliding(lead, windows, np.minimum), edge])
    at = np.flatnonzero(_sliding(lowest, windows, np.maximum) == lead)
    start, end = np.maximum(at - windows + 1, 0), np.minimum(at + length, n)
    around = _mix((prefix[end] - prefix[start]) * down[start] + (at - start).astype("u8") * np.uint64(0xC2B2AE3D27D4EB4F)
                  + (end - at).astype("u8"))
    return at, lead[at], around


def _anchor_rows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [find_anchors((t.as_py() or "").encode(), length) for t in b.column("text")]
            row = np.repeat(np.arange(b.num_rows), [len(f[0]) for f in found])
            at, lead, around = (np.concatenate(x) if found else np.zeros(0) for x in (zip(*found) if found else [()] * 3))
            yield pa.record_batch({
                "lead": pa.array(lead.view("i8")), "around": pa.array(around.view("i8")),
                "text_id": b.column("text_id").take(pa.array(row)), "n_bytes": b.column("n_bytes").take(pa.array(row)),
                "at": pa.array(at.astype("i4")),
            })

    return run


def _surroundings(length: int):
    """The bytes before each anchor, nearest first, and those from it on, as far as windows reach."""
    types = (pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.binary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for text, anchors in zip(b.column("text"), b.column("anchors").to_pylist()):
                text = text.as_py().encode()
                rows += [(a["lead"], a["around"], a["crowded"], text[max(0, a["at"] - length + LEAD):a["at"]][::-1],
                          text[a["at"]:a["at"] + length]) for a in anchors]
            columns = list(zip(*rows)) or [()] * len(types)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["lead", "around", "crowded", "before", "suffix"])

    return run


def _as_words(strings: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Strings as rows of big-endian 64-bit words, zero-padded, and their lengths."""
    width = -(-width // 8) * 8
    flat = np.frombuffer(b"".join(s.ljust(width, b"\0") for s in strings), ">u8")
    return flat.reshape(len(strings), -1).astype("u8"), np.fromiter(map(len, strings), "i8", len(strings))


def multikey_order(words: np.ndarray) -> np.ndarray:
    """Sort rows word by word: each pass orders only rows that are still tied, inside their tie."""
    order = np.argsort(words[:, 0], kind="stable")
    tie = np.concatenate([[0], np.cumsum(np.diff(words[order, 0].astype("u8")) != 0)])
    for column in range(1, words.shape[1]):
        size = np.bincount(tie)
        open_ = np.flatnonzero(size[tie] > 1)
        if not len(open_):
            break
        value = words[order[open_], column]
        by = np.lexsort((value, tie[open_]))
        order[open_] = order[open_][by]
        new = np.ones(len(order), bool)
        new[1:] = tie[1:] != tie[:-1]
        value = value[by]
        inner = np.flatnonzero((np.diff(open_) == 1) & (value[1:] != value[:-1])) + 1
        new[open_[inner]] = True
        tie = np.cumsum(new) - 1
    return order


def _common_prefixes(words: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Bytes that each row in sorted order shares with the one before it."""
    a = words[order].astype(">u8").view("u1").reshape(len(order), -1)
    differ = a[1:] != a[:-1]
    return np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1])


def repeated_windows(before: list[bytes], suffix: list[bytes], length: int) -> np.ndarray:
    """For each anchor (row) and each number of bytes before it, whether that window occurs in another row."""
    m, offsets = len(suffix), length - LEAD + 1
    left, n_left = _as_words(before, max(length - LEAD, 1))
    right, n_right = _as_words(suffix, length)
    by_left, by_right = multikey_order(left), multikey_order(right)
    same_left, same_right = _common_prefixes(left, by_left), _common_prefixes(right, by_right)
    found = np.zeros((m, offsets), bool)
    group = np.empty((2, m), "i8")
    for j in range(offsets):
        group[0, by_left] = np.concatenate([[0], np.cumsum(same_left < j)])
        group[1, by_right] = np.concatenate([[0], np.cumsum(same_right < length - j)])
        whole = np.flatnonzero((n_left >= j) & (n_right >= length - j))
        key = group[0, whole] * m + group[1, whole]
        order = np.argsort(key)
        equal = np.diff(key[order]) == 0
        twice = np.zeros(len(whole), bool)
        twice[1:] |= equal
        twice[:-1] |= equal
        found[whole[order[twice]], j] = True
    return found


def _mark_bucket(length: int):
    """Ranges of bytes around each anchor that repeated windows cover, as offsets from the anchor."""

    def marks(rows: dict[str, list]) -> pa.RecordBatch:
        found = np.pad(repeated_windows(rows["before"], rows["suffix"], length), ((0, 0), (1, 1))).astype("i1")
        row, first = np.nonzero(np.diff(found, axis=1) == 1)
        last = np.nonzero(np.diff(found, axis=1) == -1)[1] - 1
        take = lambda name: pa.array(np.array(rows[name], "i8")[row])
        return pa.record_batch({"lead": take("lead"), "around": take("around"), "from": pa.array((-last).astype("i4")),
                                "to": pa.array((length - first).astype("i4"))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[str, list] = {"lead": [], "around": [], "before": [], "suffix": []}
        for b in batches:
            for lead, around, before, suffix in zip(*(b.column(c).to_pylist() for c in rows)):
                if len(rows["lead"]) >= BUCKET_ROWS and suffix[:LEAD] != rows["suffix"][-1][:LEAD]:
                    yield marks(rows)
                    rows = {c: [] for c in rows}
                for column, value in zip(rows.values(), (lead, around, before, suffix)):
                    column.append(value)
        if rows["lead"]:
            yield marks(rows)

    return run


def crowded_ranges(anchors: DataFrame, length: int) -> DataFrame:
    """What ``_mark_bucket`` finds, for leads with too many surroundings for one task.

    ``anchors`` has lead, around, before and suffix. Windows are numbered by how many bytes before the
    anchor they begin. All contain the lead, so those that occur again cover one range.
    """
    reach = length - LEAD

    def recurring(rows: DataFrame, together: int) -> DataFrame:
        """Rows for which the windows from ``first`` on share bytes that another row has too."""
        shared = rows.withColumn("right", length - F.least(F.col("first") + together - 1, F.lit(reach))).filter(
            "length(before) >= first and length(suffix) >= right"
        ).select("lead", "around", "first", F.expr("xxhash64(lead, first, substring(before, 1, first), substring(suffix, 1, right))").alias("core"))
        return shared.join(shared.groupBy("core").count().filter("count > 1"), "core", "left_semi").drop("core")

    several = recurring(anchors.withColumn("first", F.explode(F.sequence(F.lit(0), F.lit(reach), F.lit(WINDOWS_TOGETHER)))), WINDOWS_TOGETHER)
    each = F.explode(F.sequence("first", F.least(F.col("first") + WINDOWS_TOGETHER - 1, F.lit(reach))))
    single = recurring(anchors.join(several, ["lead", "around"]).withColumn("first", each), 1)
    return single.groupBy("lead", "around").agg((-F.max("first")).alias("from"), (length - F.min("first")).alias("to"))


def _join_touching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins sorted spans of a text that touch or overlap."""
    for b in batches:
        spans = b.column("spans")
        row = np.repeat(np.arange(b.num_rows), pc.list_value_length(spans).to_numpy())
        # Each text gets its own range of numbers, so that all are joined in one pass.
        start, end = (spans.flatten().field(i).to_numpy() + (row << 32) for i in (0, 1))
        reached = np.maximum.accumulate(end)
        opens = np.ones(len(start), bool)
        opens[1:] = start[1:] > reached[:-1]
        closes = np.append(opens[1:], True)[:len(start)]
        joined = pa.StructArray.from_arrays([pa.array((x & 0xFFFFFFFF).astype("i4")) for x in (start[opens], reached[closes])], ["from", "to"])
        offsets = np.append(0, np.cumsum(np.bincount(row[opens], minlength=b.num_rows)))
        yield pa.record_batch([b.column("text_id"), b.column("n_bytes"), pa.ListArray.from_arrays(pa.array(offsets.astype("i4")), joined)],
                              names=["text_id", "n_bytes", "spans"])


def _with_small(rows: DataFrame, keyed: DataFrame, items: str, how: str, broadcast_bytes: int) -> DataFrame:
    """Join texts to a staged table by text, without moving the texts if that table is small."""
    small = small_enough(keyed, 64 + 64 * F.size(items), broadcast_bytes)
    return rows.join(F.broadcast(keyed) if small else keyed, ["text_id", "n_bytes"], how)


def repeated_spans(texts: DataFrame, length: int = 200, broadcast_bytes: int = BROADCAST_BYTES,
                   bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """For rows (text_id, n_bytes, text), the ranges of every text's bytes that occur again.

    Returns text_id, n_bytes and ``spans`` (array of from, to, in order) for texts that have any.
    """
    anchors = staged(texts.mapInArrow(_anchor_rows(length), "lead long, around long, text_id long, n_bytes int, at int"), "repeats")
    repeated = anchors.groupBy("lead").count().filter("count > 1").select("lead")
    hits = staged(anchors.join(repeated, "lead"), "repeats")
    kinds = staged(hits.groupBy("lead", "around").agg(
        F.count("*").alias("members"), F.min(F.struct("text_id", "n_bytes", "at")).alias("example")), "repeats")
    settled = kinds.filter("members > 1").select(
        "lead", "around", F.lit(None).cast("int").alias("from"), F.lit(None).cast("int").alias("to"))

    contested = kinds.groupBy("lead").count().filter("count > 1").select(
        "lead", (F.col("count") > bucket_rows).alias("crowded"))
    examples = staged(
        kinds.join(contested, "lead").groupBy("example.text_id", "example.n_bytes")
        .agg(F.collect_list(F.struct("lead", "around", "crowded", "example.at")).alias("anchors")), "repeats")
    suffixes = staged(
        _with_small(texts, examples, "anchors", "inner", broadcast_bytes).dropDuplicates(["text_id", "n_bytes"])
        .select("text", "anchors").mapInArrow(_surroundings(length), "lead long, around long, crowded boolean, before binary, suffix binary"), "repeats")
    leading = F.substring("suffix", 1, LEAD)
    marked = (
        suffixes.filter("not crowded").repartitionByRange(leading).sortWithinPartitions(leading)
        .mapInArrow(_mark_bucket(length), "lead long, around long, from int, to int")
        .unionByName(crowded_ranges(suffixes.filter("crowded"), length))
    )
    reach = length - LEAD
    span = F.struct(
        F.greatest(F.col("at") + F.coalesce("from", F.lit(-reach)), F.lit(0)).alias("from"),
        F.least(F.col("at") + F.coalesce("to", F.lit(length)), F.col("n_bytes")).alias("to"))
    return staged(
        hits.join(settled.unionByName(marked), ["lead", "around"])
        .groupBy("text_id", "n_bytes").agg(F.sort_array(F.collect_set(span)).alias("spans"))
        .mapInArrow(_join_touching, "text_id long, n_bytes int, spans array<struct<from:int,to:int>>"), "repeats")


def _remove(key: pa.Field):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for text, spans in zip(b.column("text"), b.column("spans")):
                text = (text.as_py() or "").encode()
                kept, at, runs, removed = [], 0, 0, 0
                for s in sorted((s["from"], s["to"]) for s in spans.as_py() or ()):
                    if s[0] > at or not runs:
                        kept.append(text[at:s[0]])
                        runs += 1
                        at = s[0]
                    removed += max(0, s[1] - at)
                    at = max(at, s[1])
                kept.append(text[at:])
                rows.append((len(text), removed, runs, b"".join(kept)))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.record_batch([b.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                                  names=[key.name, "n_bytes", "n_removed", "n_spans", "kept"])

    return run


def remove_repeats(documents: DataFrame, length: int = 200, key: str = "doc_id", text: str = "text",
                   broadcast_bytes: int = BROADCAST_BYTES, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """One row per document: ``key``, n_bytes, n_removed, n_spans and ``kept``, the remaining bytes.

    A byte is removed if any string of ``length`` bytes over it starts at another place too, in
    the same document or any other. Removal is judged on the input; a repeat is removed
    everywhere. A NULL text counts as empty; shorter texts are never touched.
    """
    rows = documents.select(F.col(key), F.col(text).alias("text")).withColumns({
        "text_id": F.xxhash64("text"), "n_bytes": F.coalesce(F.octet_length("text"), F.lit(0))})
    spans = repeated_spans(rows.select("text_id", "n_bytes", "text"), length, broadcast_bytes, bucket_rows)
    field = pa.field(key, to_arrow_type(documents.schema[key].dataType))
    return _with_small(rows, spans, "spans", "left", broadcast_bytes).select(key, "text", "spans").mapInArrow(
        _remove(field), f"{key} {documents.schema[key].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary")
