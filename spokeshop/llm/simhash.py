"""Near-duplicate documents by SimHash: 64-bit fingerprints that differ in at most two bits.

Fingerprints are indexed by the bytes at fixed positions. Two bits can change at most two of
the eight bytes, so linked fingerprints agree in six positions at least, and always in one of
the six ways to keep two of four byte pairs. Each of those ways is a key of the index: a
posting holds the fingerprints that share those four positional bytes. For the pairs of a
posting the shared positional bytes are tallied, pairs below the guaranteed six are dropped,
and the rest are verified bit by bit.

A posting of many fingerprints (one text in very many slightly different copies) would give
too many pairs. Its members are linked through meeting points instead: two fingerprints differ
in at most two bits exactly if both are within one bit of a common value, so each member goes
to itself and its 64 one-bit neighbours, and all that meet there are linked. That is exact and
grows with the number of members, not with its square. For links of one bit, each member is
linked to those of its one-bit neighbours that exist.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import LongType, StructField, StructType

from spokeshop.llm.components import connected_components
from spokeshop.llm.tables import as_input, staged

POSTING_PAIRS = 64
HASH_SEED = 42


def fingerprint(text: str | None, words: int) -> int:
    """The 64-bit SimHash of a text's word shingles: a bit is set if over half the hashes set it."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    shingles = zip(*(found[i:] for i in range(words))) if len(found) > words else [found]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles], "<u8")
    bits = np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="i8")
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key`` and its ``fingerprint`` as a long.

    Words are split at ASCII white space after lower-casing A-Z. A text with fewer words than
    a shingle gives one shingle; a NULL text or one without words has fingerprint 0.
    """
    out = pa.schema([(key, to_arrow_type(documents.schema[key].dataType)), ("fingerprint", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            values = [fingerprint(t.as_py(), words) for t in b.column(1)]
            yield pa.record_batch([b.column(0), pa.array(values, pa.int64())], schema=out)

    schema = StructType([documents.schema[key], StructField("fingerprint", LongType())])
    return documents.select(F.col(key), F.col(text).alias("_text")).mapInArrow(run, schema)


def _positional_keys() -> list[int]:
    """Masks that keep two of the four byte pairs of a fingerprint, as signed 64-bit numbers."""
    masks = [0xFFFF << 16 * i | 0xFFFF << 16 * j for i, j in combinations(range(4), 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def similar_fingerprints(values: DataFrame, max_distance: int = 2, posting_pairs: int = POSTING_PAIRS) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints whenever at most ``max_distance`` bits differ.

    ``values`` holds each ``fingerprint`` once. Small postings give every such pair; of larger
    ones, enough links to connect the same fingerprints.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("the positional index guarantees links of up to two bits")
    keys = F.array(*(F.struct(F.lit(i).alias("way"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bytes"))
                     for i, m in enumerate(_positional_keys())))
    index = values.select("fingerprint", F.explode(keys).alias("posting")).select("posting.*", "fingerprint")
    sizes = index.groupBy("way", "bytes").agg(F.count("*").alias("members")).filter("members > 1")
    index = staged(index.join(sizes, ["way", "bytes"]), "simhash")

    small = index.filter(F.col("members") <= posting_pairs)
    pairs = small.select("way", "bytes", F.col("fingerprint").alias("a")).join(
        small.select("way", "bytes", F.col("fingerprint").alias("b")), ["way", "bytes"]).filter("a < b")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    shared_bytes = sum((F.shiftright(differing, 8 * i).bitwiseAND(F.lit(255)) == 0).cast("int") for i in range(8))
    verified = pairs.filter(shared_bytes >= 8 - max_distance).filter(F.bit_count(differing) <= max_distance).select("a", "b")

    reach = [0, *(1 << i for i in range(63)), -(1 << 63)]
    meeting = F.explode(F.array(*(F.col("fingerprint").bitwiseXOR(F.lit(m)) for m in reach)))
    crowded = index.filter(F.col("members") > posting_pairs).select("fingerprint").distinct()
    if max_distance < 2:
        neighbours = crowded.select(F.col("fingerprint").alias("a"), meeting.alias("b")).filter("a < b")
        near = neighbours.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
        return verified.unionByName(near.join(crowded.select(F.col("fingerprint").alias("b")), "b", "left_semi").select("a", "b"))
    met = (
        crowded.select("fingerprint", meeting.alias("point"))
        .groupBy("point").agg(F.min("fingerprint").alias("a"), F.collect_set("fingerprint").alias("all"))
        .filter(F.size("all") > 1).select("a", F.explode("all").alias("b"))
        .filter((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
    )
    return verified.unionByName(met)


def near_duplicates(documents: DataFrame, words: int = 3, max_distance: int = 2,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` and ``component``, the smallest key reachable
    over links of at most ``max_distance`` bits (itself included).

    Documents without words share fingerprint 0 and link like any others. Repeated keys are kept
    row by row; rows with a NULL key get the smallest non-NULL key of their component, if any.
    """
    prints = staged(fingerprints(documents, words, key, text), "simhash")
    values = prints.groupBy("fingerprint").agg(F.min(key).alias("first"))
    roots = connected_components(similar_fingerprints(values.select("fingerprint"), max_distance))
    rooted = values.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component"))
    return prints.join(rooted.join(smallest, "root").select("fingerprint", "component"), "fingerprint").select(
        key, "fingerprint", "component")


def first_of_each_group(documents: DataFrame, words: int = 3, max_distance: int = 2,
                        key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, with all columns, without all but one of each group of near duplicates.

    The one with the smallest ``key`` stays; of rows that repeat it, one stays, and a group whose
    keys are all NULL keeps one row too.
    """
    rows = staged(documents.select(as_input(documents), F.monotonically_increasing_id().alias("_row")), "simhash")
    place = F.struct(F.coalesce(rows["_input"][key].cast("long"), F.lit((1 << 63) - 1)).alias("key"), "_row").alias("place")
    groups = near_duplicates(rows.select(place, rows["_input"][text].alias("text")), words, max_distance, "place", "text")
    return rows.join(groups.filter("place = component").select("place._row"), "_row", "left_semi").select("_input.*")
