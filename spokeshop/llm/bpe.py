"""Byte-level BPE over a corpus: every distinct word is encoded once, wherever it occurs.

Encoding runs in three steps. Documents are split into words, block by block; a block keeps
each document as positions in its own word list. The word lists are shuffled by word, so
that all blocks' copies of a word meet and it is encoded once. The ids go back to their
block and replace the positions. Decoding looks each id up in the table of token bytes,
whose size is that of the vocabulary.

A word occurs once per block in the shuffle however frequent it is, so no word is hot. Word
lists and positions travel compressed, at about a third of the text's size.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from spokeshop.llm.pretokens import piece_encoding, split_text, token_table
from spokeshop.llm.tables import staged

WORD_BUCKETS = 64
BUCKET_BYTES = 2 << 30
BLOCK_CHARS = 32_000_000
DOCUMENTS, POSITIONS = -2, -1
COMMON = 192

# A row holds one part of a block: its documents, its positions, or the words (later the ids) of a bucket.
_PARTS = pa.schema([("block", pa.int64()), ("bucket", pa.int32()), ("first", pa.binary()), ("second", pa.binary())])
BatchFunction = Callable[[pa.RecordBatch], pa.RecordBatch]


def squeeze(data: bytes | np.ndarray) -> bytes:
    """Compress bytes, or numbers below 2^32 with all their lowest bytes first."""
    if not isinstance(data, bytes):
        data = np.asarray(data).astype("<u4").view("u1").reshape(-1, 4).T.tobytes()
    return zstandard.ZstdCompressor(level=9).compress(data)


def expand(data: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(data)


def numbers(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(expand(data), "u1").reshape(4, -1).T).view("<u4").ravel()


def ragged(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices values[start : start + length], one after the other."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


def _block_parts(block: int, keys: pa.Array, lengths: list[int], positions: list[np.ndarray], words: list[str],
                 buckets: int) -> pa.RecordBatch:
    """Words are numbered by frequency, so the commonest ones take a single byte in the positions."""
    flat = np.concatenate(positions)
    by_count = np.argsort(-np.bincount(flat, minlength=len(words)), kind="stable")
    number = np.empty(len(words), "<u4")
    number[by_count] = np.arange(len(words))
    flat = number[flat]
    home = [zlib.crc32(w.encode()) % buckets for w in words]
    order = sorted(range(len(words)), key=lambda i: (home[i], words[i]))
    common = np.minimum(flat, COMMON).astype("u1").tobytes()
    documents = pa.record_batch({"key": keys, "n": pa.array(lengths, pa.int64())})
    rows = [
        (DOCUMENTS, documents.serialize().to_pybytes(), documents.schema.serialize().to_pybytes()),
        (POSITIONS, squeeze(common) + squeeze(flat[flat >= COMMON]), squeeze(number[order])),
    ]
    start = 0
    for bucket, n in enumerate(np.bincount(home, minlength=buckets).tolist()):
        if n:
            encoded = [words[i].encode() for i in order[start:start + n]]
            rows.append((bucket, squeeze(b"".join(encoded)), squeeze(np.fromiter(map(len, encoded), "u4", n))))
            start += n
    return pa.record_batch([pa.array([block] * len(rows), pa.int64()), *(pa.array(c, t.type) for c, t in zip(zip(*rows), list(_PARTS)[1:]))],
                           schema=_PARTS)


def _split_blocks(buckets: int, block_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        number: defaultdict[str, int] = defaultdict()
        number.default_factory = number.__len__
        keys, lengths, positions, chars = [], [], [], 0
        for batch in batches:
            start = 0
            for i, text in enumerate(batch.column("text")):
                text = text.as_py() or ""
                pieces = split_text(text)
                positions.append(np.fromiter(map(number.__getitem__, pieces), "<u4", len(pieces)))
                lengths.append(len(pieces))
                chars += len(text)
                if chars >= block_chars:
                    keys.append(batch.column("key").slice(start, i + 1 - start))
                    yield _block_parts(block, pa.concat_arrays(keys), lengths, positions, list(number), buckets)
                    start, block = i + 1, block + 1
                    keys, lengths, positions, chars = [], [], [], 0
                    number.clear()
            if start < batch.num_rows:
                keys.append(batch.column("key").slice(start))
        if lengths:
            yield _block_parts(block, pa.concat_arrays(keys), lengths, positions, list(number), buckets)

    return run


def _encode_words(vocabulary: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = piece_encoding(vocabulary).encode_ordinary
        known: dict[bytes, list[int]] = {}
        current = None
        for batch in batches:
            first, second = [], []
            for bucket, text, lengths in zip(*(batch.column(c).to_pylist() for c in ("bucket", "first", "second"))):
                if bucket != current:
                    known, current = {}, bucket
                text, at, ids = expand(text), 0, []
                for n in numbers(lengths).tolist():
                    word = text[at:at + n]
                    at += n
                    if word not in known:
                        known[word] = encode(word.decode())
                    ids.append(known[word])
                first.append(squeeze(np.array([i for x in ids for i in x], "u4")))
                second.append(squeeze(np.fromiter(map(len, ids), "u4", len(ids))))
            yield pa.record_batch([batch.column("block"), batch.column("bucket"), pa.array(first, pa.binary()),
                                   pa.array(second, pa.binary())], schema=_PARTS)

    return run


def _reassemble(key: str, finish: BatchFunction | None, rows: int = 500):
    """Puts the ids of a block's words in the place of their positions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for bucket, first, second in zip(*(batch.column(c).to_pylist() for c in ("bucket", "first", "second"))):
                if bucket == DOCUMENTS:
                    documents = pa.ipc.read_record_batch(pa.py_buffer(first), pa.ipc.read_schema(pa.py_buffer(second)))
                elif bucket == POSITIONS:
                    unpack = zstandard.ZstdDecompressor().decompressobj()
                    flat = np.frombuffer(unpack.decompress(first), "u1").astype("<u4")
                    flat[flat == COMMON] = numbers(unpack.unused_data)
                    order = numbers(second)
                else:
                    encoded[bucket] = numbers(first), numbers(second)
        ids, counts = (np.concatenate([encoded[b][i] for b in sorted(encoded)] or [np.zeros(0, "u4")]).astype(t) for i, t in enumerate(("i4", "i8")))
        encoded.clear()
        starts, lengths = np.zeros(len(order), "i8"), np.zeros(len(order), "i8")
        starts[order], lengths[order] = np.cumsum(counts) - counts, counts
        ends = np.concatenate([[0], np.cumsum(documents.column("n").to_numpy())])
        for a in range(0, documents.num_rows, rows):
            b = min(a + rows, documents.num_rows)
            words = flat[ends[a]:ends[b]]
            n = np.concatenate([[0], np.cumsum(lengths[words])])
            column = pa.ListArray.from_arrays(pa.array(n[ends[a:b + 1] - ends[a]].astype("i4")),
                                              pa.array(ragged(ids, starts[words], lengths[words])))
            out = pa.RecordBatch.from_arrays([documents.column("key").slice(a, b - a), column], names=[key, "ids"])
            yield finish(out) if finish else out

    return run


def encode(documents: DataFrame, vocabulary: bytes, key: str = "doc_id", text: str = "text", buckets: int | None = None,
           block_chars: int = BLOCK_CHARS, finish: tuple[BatchFunction, str] | None = None) -> DataFrame:
    """Token ids of every text, as tiktoken's ``encode_ordinary`` gives them.

    Returns one row per input row with its ``key`` and ``ids`` (array of int). A NULL or empty
    text has no ids; repeated and NULL keys are kept row by row; other columns are ignored.
    ``buckets`` splits the distinct words for encoding; by default their number follows the size of the
    texts. ``block_chars`` bounds what one task holds at a time. ``finish``, a function
    of Arrow batches and the schema it gives, is applied where the ids are put together.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    if buckets is None:
        buckets = max(WORD_BUCKETS, (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES)
    parts = staged(
        rows.mapInArrow(_split_blocks(buckets, block_chars), "block long, bucket int, first binary, second binary"), "bpe")
    encoded = (
        parts.filter("bucket >= 0").repartition("bucket").sortWithinPartitions("bucket")
        .mapInArrow(_encode_words(vocabulary), parts.schema)
    )
    function, schema = finish or (None, StructType(
        [StructField(key, documents.schema[key].dataType), StructField("ids", ArrayType(IntegerType()))]))
    return parts.filter("bucket < 0").unionByName(encoded).groupBy("block").applyInArrow(_reassemble(key, function), schema)


def decoder(vocabulary: bytes, ids: str = "ids", output: str = "decoded") -> BatchFunction:
    """A function that adds the bytes of the token ids to Arrow batches.

    The table of token bytes has one entry per vocabulary item, so every task holds it whole.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        token = token_table(vocabulary).__getitem__
        texts = pa.array([b"".join(map(token, x.values.to_numpy(zero_copy_only=False).tolist())) if x.is_valid else b""
                          for x in batch.column(ids)], pa.binary())
        kept = [i for i, name in enumerate(batch.schema.names) if name != output]
        return pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), texts],
                                          names=[*(batch.schema.names[i] for i in kept), output])

    return run


def decode(encoded: DataFrame, vocabulary: bytes, ids: str = "ids", output: str = "decoded") -> DataFrame:
    """Add the bytes that each row's token ids stand for (empty for NULL or no ids)."""
    schema = StructType([*(f for f in encoded.schema if f.name != output), StructField(output, BinaryType())])
    add = decoder(vocabulary, ids, output)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(add, batches)

    return encoded.mapInArrow(run, schema)
