"""Find the documents that match a text best, by the rarity and frequency of shared terms.

What an occurrence of a term adds to a document's score depends only on how often the document
has the term (tf) and on its length, through a whole number m. Documents of equal m form a
stratum. The index keeps the postings of each stratum by term and tf, so an impact is computed
once for every tf in a stratum and not for every document.

The highest tf of each term bounds what any document of a stratum can score. A search visits
strata from the highest bound down and leaves out those that cannot reach the best documents
found so far; the result is the same as scoring every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeshop.llm.tables import staged

# A term is made of ASCII letters and digits and of all characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TERM_BYTES = re.compile(rb"[0-9a-z\x80-\xff]+")

# Words in a slice of a stratum, terms of the queries searched at once, and postings that a task holds.
SLICE_WORDS = 2_000_000
QUERY_TERMS = 250_000
HELD_POSTINGS = 4_000_000

# Stands for a missing key; it sorts first, as NULL does.
NO_KEY = -2**63
INDEX = "m long, slice int, term string, tf int, places array<int>, keys array<long>"


@dataclass(frozen=True)
class SearchIndex:
    """Postings by stratum, term and tf, with the number of documents and of their terms.

    A stratum is cut into slices of bounded size. ``places`` number the documents of a slice;
    the slice's row with an empty term has their ``keys``.
    """

    postings: DataFrame
    documents: int
    terms: int


def _terms(spell: bool):
    """Each text's number of terms and, to ``spell`` them, the terms with a space between."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, spelled = [], []
            for text in batch.column("text"):
                found = _TERM_BYTES.findall(text.as_buffer().to_pybytes().lower()) if text.is_valid else []
                counts.append(len(found))
                spelled.append(b" ".join(found) if spell else None)
            yield pa.record_batch([batch.column("key"), pa.array(spelled, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())],
                                  names=["key", "terms", "n"])

    return run


def _slice_postings(table: pa.Table) -> pa.Table:
    """The postings of one slice from its documents' terms."""
    words = pc.split_pattern(table.column("terms").combine_chunks(), " ")
    lengths = pc.list_value_length(words).to_numpy()
    numbered = words.flatten().dictionary_encode()
    documents = len(lengths)
    pairs, tf = np.unique(numbered.indices.to_numpy().astype("i8") * documents + np.repeat(np.arange(documents), lengths), return_counts=True)
    term, place = np.divmod(pairs, documents)
    order = np.lexsort((tf, term))
    term, tf, place = term[order], tf[order], place[order]
    starts = np.flatnonzero(np.concatenate([[True], (np.diff(term) != 0) | (np.diff(tf) != 0)]))
    rows = len(starts) + 1
    places = pa.ListArray.from_arrays(pa.array(np.concatenate([[0, 0], starts[1:], [len(place)]]), pa.int32()), pa.array(place, pa.int32()))
    keys = table.column("key").fill_null(NO_KEY).combine_chunks()
    return pa.table({
        "m": pa.repeat(table.column("m")[0], rows), "slice": pa.repeat(table.column("slice")[0], rows),
        "term": pa.concat_arrays([pa.array([""]), numbered.dictionary.take(pa.array(term[starts]))]),
        "tf": pa.array(np.concatenate([[0], tf[starts]]), pa.int32()), "places": places,
        "keys": pa.concat_arrays([pa.array([keys.to_pylist()], pa.list_(pa.int64())), pa.nulls(rows - 1, pa.list_(pa.int64()))]),
    })


def build_index(documents: DataFrame, key: str = "doc_id", text: str = "text", slice_words: int = SLICE_WORDS) -> SearchIndex:
    """Index every document by an integer key, writing the index to the shared folder.

    Texts that are NULL, empty or without a term are not indexed and don't count. Rows that repeat a
    key are documents of their own, and those with a NULL key can be found too. Other columns are ignored.
    """
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    counted = rows.mapInArrow(_terms(False), "key long, terms string, n long").filter("n > 0")
    lengths = staged(counted.groupBy("n").agg(F.count("*").alias("documents")), "search-lengths")
    count, total = (x or 0 for x in lengths.agg(F.sum("documents"), F.sum(F.expr("n * documents"))).first())
    m = F.expr(f"75 + (25L * n * {count}L) div {max(total, 1)}L").alias("m")
    slices = (
        lengths.select(m, (F.col("n") * F.col("documents")).alias("words")).groupBy("m")
        .agg(F.ceil(F.sum("words") / slice_words).cast("int").alias("slices"))
    )
    spelled = rows.mapInArrow(_terms(True), "key long, terms string, n long").filter("n > 0")
    sliced = spelled.select("key", "terms", m).join(slices, "m").select(
        "m", F.pmod(F.xxhash64("key", F.length("terms")), "slices").cast("int").alias("slice"), "key", "terms")
    return SearchIndex(staged(sliced.groupBy("m", "slice").applyInArrow(_slice_postings, INDEX), "search-index"), count, total)


def query_terms(queries: DataFrame, index: SearchIndex, key: str, text: str) -> DataFrame:
    """Each query's indexed terms with their weight, times their number in the query."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    asked = (
        queries.select(F.col(key).cast("long").alias("query"), lower.alias("text")).distinct()
        .select("query", F.explode(F.regexp_extract_all("text", F.lit(f"({TERM})"), F.lit(1))).alias("term"))
        .groupBy("query", "term").agg(F.count("*").alias("times"))
    )
    spread = (
        index.postings.join(asked.select("term").distinct(), "term", "left_semi")
        .groupBy("term").agg(F.sum(F.size("places")).alias("df"))
    )
    weight = F.floor(1000 * F.log((2 * F.lit(index.documents) + 2) / (2 * F.col("df") + 1))).cast("long")
    return asked.join(spread, "term").select("query", "term", (weight * F.col("times")).alias("weight")).filter("weight > 0")


class _Slice:
    """A slice's postings of the terms that are searched for, ordered by term."""

    def __init__(self, m: int, rows: pa.Table, numbers: dict[str, int]):
        directory = pc.equal(rows.column("tf"), 0)
        self.keys = rows.filter(directory).column("keys").combine_chunks().flatten().to_numpy()
        rows = rows.filter(pc.invert(directory))
        term = np.fromiter((numbers[t] for t in rows.column("term").to_pylist()), "i8", rows.num_rows)
        tf = rows.column("tf").to_numpy().astype("i8")
        order = np.lexsort((tf, term))
        places = rows.column("places").combine_chunks().take(pa.array(order))
        lengths = places.value_lengths().to_numpy()
        self.places = places.flatten().to_numpy()
        term, tf = term[order], tf[order]
        each, which = np.unique(tf, return_inverse=True)
        impact = ((1_000_000_000 * each) // (1000 * each + 12 * m))[which]
        self.impacts = np.repeat(impact, lengths)
        last = np.flatnonzero(np.concatenate([np.diff(term) != 0, [True]])[:len(term)])
        self.terms, self.highest = term[last], impact[last]
        self.ends = np.cumsum(lengths)[last]
        self.starts = np.concatenate([[0], self.ends[:-1]])[:len(last)]

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        total = np.zeros(len(self.keys), "i8")
        at = np.searchsorted(self.terms, terms)
        held = at < len(self.terms)
        held[held] = self.terms[at[held]] == terms[held]
        at, weights = at[held], weights[held]
        lengths = self.ends[at] - self.starts[at]
        postings = np.arange(lengths.sum()) + np.repeat(self.starts[at] - np.cumsum(lengths) + lengths, lengths)
        np.add.at(total, self.places[postings], self.impacts[postings] * np.repeat(weights, lengths))
        return total


class _Search:
    """The best documents so far of every query in a block."""

    def __init__(self, asked: list[tuple[int | None, str, int]], best: int):
        self.numbers: dict[str, int] = {}
        self.best = best
        queries: dict[int | None, list[tuple[int, int]]] = {}
        for query, term, weight in asked:
            queries.setdefault(query, []).append((self.numbers.setdefault(term, len(self.numbers)), weight))
        self.names = list(queries)
        self.queries = [tuple(np.array(x, "i8") for x in zip(*sorted(terms))) for terms in queries.values()]
        self.all_terms, self.all_weights = (np.concatenate([q[i] for q in self.queries]) for i in (0, 1))
        self.firsts = np.concatenate([[0], np.cumsum([len(q[0]) for q in self.queries])[:-1]])
        self.found = [(np.zeros(0, "i8"), np.zeros(0, "i8")) for _ in self.queries]

    def bounds(self, part: _Slice) -> np.ndarray:
        """No document of the slice scores more, by query."""
        highest = np.zeros(len(self.numbers), "i8")
        highest[part.terms] = part.highest
        return np.add.reduceat(self.all_weights * highest[self.all_terms], self.firsts)

    def visit(self, parts: list[_Slice]) -> None:
        bounds = np.array([self.bounds(part) for part in parts])
        for q, order in enumerate(np.argsort(-bounds, axis=0).T):
            for k in order.tolist():
                keys, scores = self.found[q]
                # An equal score can still win by a smaller key.
                least = int(scores[-1]) if len(scores) == self.best else 1
                if bounds[k, q] < least:
                    break
                total = parts[k].scores(*self.queries[q])
                good = np.flatnonzero(total >= least)
                if len(good) > self.best:
                    good = good[total[good] >= np.partition(total[good], -self.best)[-self.best]]
                keys, scores = np.concatenate([keys, parts[k].keys[good]]), np.concatenate([scores, total[good]])
                ranked = np.lexsort((keys, -scores))[:self.best]
                self.found[q] = keys[ranked], scores[ranked]

    def rows(self) -> pa.RecordBatch:
        sizes = [len(keys) for keys, _ in self.found]
        columns = [pa.array([name for name, n in zip(self.names, sizes) for _ in range(n)], pa.int64()),
                   *(pa.array(np.concatenate([f[i] for f in self.found]), pa.int64()) for i in (0, 1))]
        return pa.record_batch(columns, names=["query", "key", "score"])


def _visit_slices(asked: list[tuple[int | None, str, int]], best: int, held_postings: int):
    """The best documents of each query among the slices of a partition, which come one after another."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = _Search(asked, best)
        waiting: list[_Slice] = []
        rows: list[pa.RecordBatch] = []
        current = None

        def end_slice() -> None:
            if rows:
                waiting.append(_Slice(current[0], pa.Table.from_batches(rows), search.numbers))
                rows.clear()
            if sum(len(part.places) for part in waiting) > held_postings:
                search.visit(waiting)
                waiting.clear()

        for batch in batches:
            m, number = (batch.column(i).to_numpy() for i in (0, 1))
            cuts = np.flatnonzero((np.diff(m) != 0) | (np.diff(number) != 0)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(m)]):
                if a < b and current != (int(m[a]), int(number[a])):
                    end_slice()
                    current = int(m[a]), int(number[a])
                rows.append(batch.slice(a, b - a))
        end_slice()
        if waiting:
            search.visit(waiting)
        yield search.rows()

    return run


def search(index: SearchIndex, queries: DataFrame, best: int = 20, key: str = "item_id", text: str = "text",
           query_terms_at_once: int = QUERY_TERMS, held_postings: int = HELD_POSTINGS) -> DataFrame:
    """The ``best`` highest-scoring documents of every query: query, rank from 1, key and score.

    Equal scores rank by ascending key; documents that share no term of any weight are left out. Queries have
    integer keys; repeated rows count once, and several texts under one key are one query. NULL
    and empty texts find nothing. Queries are taken in blocks of bounded size, each of which
    reads the postings of its own terms.
    """
    asked = staged(query_terms(queries, index, key, text), "search-queries")
    blocks = -(-asked.count() // query_terms_at_once)
    found = None
    for block in range(max(blocks, 1)):
        part = asked.filter(F.pmod(F.xxhash64("query"), F.lit(max(blocks, 1))) == block)
        rows = [tuple(r) for r in part.select("query", "term", "weight").collect()]
        if not rows:
            continue
        wanted = part.select("term").distinct().unionByName(index.postings.sparkSession.createDataFrame([("",)], "term string"))
        near = (
            index.postings.join(wanted, "term", "left_semi").select(*index.postings.columns)
            .repartition("m", "slice").sortWithinPartitions("m", "slice")
            .mapInArrow(_visit_slices(rows, best, held_postings), "query long, key long, score long")
        )
        found = near if found is None else found.unionByName(near)
    if found is None:
        found = index.postings.sparkSession.createDataFrame([], "query long, key long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "key")))
    return ranked.filter(F.col("rank") <= best).select("query", "rank", F.nullif("key", F.lit(NO_KEY)).alias("key"), "score")
