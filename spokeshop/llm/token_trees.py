"""Token counts that follow edits without encoding whole documents again.

A document is cut into segments at places where no token can cross: before a single space
between two other characters. The segments' token counts are the leaves of a tree of sums whose
root is the document's count. An edit encodes only the segments it touches, and their
neighbours where it spoils the cut between them, and then updates the sums above.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeshop.llm.pretokens import text_encoding
from spokeshop.llm.tables import small_enough

SEGMENT_CHARS = 512
BROADCAST_BYTES = 128 << 20
Count = Callable[[str], int]


def _is_cut(text: str, at: int) -> bool:
    return 0 < at < len(text) - 1 and text[at] == " " and not text[at - 1].isspace() and not text[at + 1].isspace()


def cut(text: str, size: int = SEGMENT_CHARS) -> list[str]:
    """Segments of at least ``size`` characters (the last may be shorter) that encode independently."""
    segments, start = [], 0
    while start < len(text):
        at = text.find(" ", start + size)
        while at >= 0 and not _is_cut(text, at):
            at = text.find(" ", at + 1)
        at = len(text) if at < 0 else at
        segments.append(text[start:at])
        start = at
    return segments


def tree_of(counts: list[int]) -> list[int]:
    """Sums in heap order: node i holds nodes 2i and 2i + 1, the leaves fill the second half."""
    tree = [0] * len(counts) + counts
    for i in range(len(counts) - 1, 0, -1):
        tree[i] = tree[2 * i] + tree[2 * i + 1]
    return tree


def total(tree: list[int]) -> int:
    return tree[1] if len(tree) > 1 else 0


def edit(text: str, lengths: list[int], tree: list[int], start: int, end: int, insert: str, count: Count,
         size: int = SEGMENT_CHARS) -> tuple[str, list[int], list[int], int]:
    """Replace text[start:end]; returns the new text, segment lengths and tree, and how many characters were encoded."""
    bounds = [0]
    for n in lengths:
        bounds.append(bounds[-1] + n)
    leaves = len(lengths)
    first = next((i for i in range(leaves) if bounds[i + 1] > start), max(leaves - 1, 0))
    last = next((i for i in range(first, leaves) if bounds[i + 1] >= end), max(leaves - 1, 0))
    new, grown = text[:start] + insert + text[end:], len(insert) - (end - start)
    while first > 0 and not _is_cut(new, bounds[first]):
        first -= 1
    while last < leaves - 1 and not _is_cut(new, bounds[last + 1] + grown):
        last += 1
    region = new[bounds[first]:(bounds[last + 1] if leaves else 0) + grown]
    segments = cut(region, size)
    counts = [count(s) for s in segments]
    if len(segments) == last + 1 - first and leaves:
        tree = list(tree)
        for i, c in zip(range(leaves + first, leaves + last + 1), counts):
            change, node = c - tree[i], i
            while node and change:
                tree[node] += change
                node //= 2
    else:
        tree = tree_of(tree[leaves:leaves + first] + counts + tree[leaves + last + 1:])
    return new, lengths[:first] + [len(s) for s in segments] + lengths[last + 1:], tree, len(region)


def build_trees(documents: DataFrame, vocabulary: bytes, text: str = "text", size: int = SEGMENT_CHARS) -> DataFrame:
    """Add ``segment_chars`` and ``token_tree`` to every row. A NULL or empty text has no segments and 0 tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoding(vocabulary).encode_ordinary
        for b in batches:
            parts = [cut(t.as_py() or "", size) for t in b.column(text)]
            yield pa.RecordBatch.from_arrays(
                [*b.columns, pa.array([[len(s) for s in p] for p in parts], pa.list_(pa.int32())),
                 pa.array([tree_of([len(encode(s)) for s in p]) for p in parts], pa.list_(pa.int64()))],
                names=[*b.schema.names, "segment_chars", "token_tree"])

    kept = documents.drop("segment_chars", "token_tree")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(run, f"{fields}, segment_chars array<int>, token_tree array<long>")


def apply_edits(trees: DataFrame, edits: DataFrame, vocabulary: bytes, key: str = "doc_id", text: str = "text",
                size: int = SEGMENT_CHARS, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Apply edits (``key``, start, length, replacement) to rows with a text and its token tree.

    Returns ``key``, text, segment_chars and token_tree after the edits, with tokens_before,
    tokens_after and encoded_chars. Offsets are code points of the text before any edit; ranges
    are cut to the text and to what an earlier edit (by start, length, replacement) has left. All
    rows with a key get its edits; edits of unknown or NULL keys have no effect.
    """
    listed = edits.groupBy(F.col(key).alias("_key")).agg(F.sort_array(F.collect_list(F.struct(
        F.coalesce("start", F.lit(0)).cast("long").alias("start"), F.coalesce("length", F.lit(0)).cast("long").alias("length"),
        F.coalesce("replacement", F.lit("")).alias("replacement")))).alias("edits"))
    small = small_enough(edits, 128 + F.coalesce(F.octet_length("replacement"), F.lit(0)), broadcast_bytes)
    rows = trees.select(F.col(key), F.col(text).alias("text"), "segment_chars", "token_tree")
    joined = rows.join(F.broadcast(listed) if small else listed, F.col(key) == F.col("_key"), "left").drop("_key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoding(vocabulary).encode_ordinary
        for b in batches:
            out = []
            for t, lengths, tree, changes in zip(*(b.column(c) for c in ("text", "segment_chars", "token_tree", "edits"))):
                t, lengths, tree = t.as_py() or "", lengths.as_py(), tree.as_py()
                before, encoded, shift, free, whole = total(tree), 0, 0, 0, len(t)
                for e in changes.as_py() or ():
                    start = min(max(e["start"], free, 0), whole)
                    free = min(max(e["start"] + e["length"], start), whole)
                    t, lengths, tree, n = edit(t, lengths, tree, start + shift, free + shift, e["replacement"],
                                               lambda s: len(encode(s)), size)
                    shift += len(e["replacement"]) - (free - start)
                    encoded += n
                out.append((t, lengths, tree, before, total(tree), encoded))
            types = (pa.string(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([b.column(0), *(pa.array(c, k) for c, k in zip(zip(*out), types))] if out else
                                             [b.column(0), *(pa.array([], k) for k in types)],
                                             names=[key, "text", "segment_chars", "token_tree", "tokens_before", "tokens_after", "encoded_chars"])

    return joined.mapInArrow(run, f"`{key}` {trees.schema[key].dataType.simpleString()}, text string, segment_chars array<int>, "
                                  "token_tree array<long>, tokens_before long, tokens_after long, encoded_chars long")
