"""Find passages that repeat themselves: a period of words written out again and again.

A run is a stretch of consecutive words with smallest period q, long enough to hold the
period ``min_exponent`` times, that no neighbouring word extends. Every run contains a Lyndon
word of length q (its root) that is the longest Lyndon word starting at its place, either for
some order of the words or for the reversed order. So the longest Lyndon words at all places,
under both orders, name every possible period, and comparing the text with itself q words
further on extends a root to its run.

The longest Lyndon words come from the grouping phase of Baier's suffix sorter alone; the
suffixes are never sorted fully. The work is linear in the text, in memory too.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

FOUND = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
Run = tuple[int, int, int]


def lyndon_words(ranks: Sequence[int]) -> tuple[list[int], list[int]]:
    """The longest Lyndon word starting at each place: its length, and a number for the word itself.

    Ranks are 0, 1, 2 and so on; equal words have equal numbers.

    Places start in groups by their symbol. Groups are taken from the highest down. Each member
    gives its group's word to the nearest place before it that is still in a lower group; places
    of one group that received the same number of copies form a new group just above their old one.
    """
    n, groups = len(ranks), max(ranks, default=-1) + 1
    members: list[list[int]] = [[] for _ in range(groups)]
    for place, rank in enumerate(ranks):
        members[rank].append(place)
    group = list(ranks)
    size = [1] * groups
    below, above = list(range(-1, groups - 1)), list(range(1, groups + 1))
    # Places in lower groups, as a list linked both ways; index n (also -1) stands for both ends.
    left, right = list(range(-1, n)), [*range(1, n + 1), 0]
    lengths = [0] * n
    g = groups - 1
    while g >= 0:
        word = size[g]
        received: list[list[int]] = []
        for place in members[g]:
            if group[place] != g:
                continue
            lengths[place] = word
            before, after = left[place], right[place]
            right[before], left[after] = after, before
            if before >= 0 and before != n:
                if received and received[-1][0] == before:
                    received[-1][1] += 1
                else:
                    received.append([before, 1])
        members[g] = []
        raised: dict[tuple[int, int], list[int]] = {}
        for place, copies in received:
            raised.setdefault((copies, group[place]), []).append(place)
        for copies, old in sorted(raised, reverse=True):
            new, places = len(members), raised[copies, old]
            members.append(places)
            size.append(size[old] + copies * word)
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
            for place in places:
                group[place] = new
        g = below[g]
    return lengths, group


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading items two equally long arrays share."""
    at, step = 0, 64
    while at < len(a):
        differ = a[at:at + step] != b[at:at + step]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, step * 2
    return len(a)


def _stretches(words: np.ndarray, least: int, min_length: int) -> Iterator[tuple[int, int]]:
    """Stretches that can hold runs: in a run every word occurs ``least`` times or more.

    A rarer word ends a stretch, and shorter stretches make more words rare, so the filter is
    repeated for as long as it removes a good part of what is left.
    """
    places, stretch = np.arange(len(words)), np.zeros(len(words), "i8")
    while len(places) >= min_length:
        _, kind, count = np.unique(stretch * (int(words.max()) + 1) + words[places], return_inverse=True, return_counts=True)
        frequent = places[count[kind] >= least]
        stretch = np.concatenate([[0], np.cumsum(np.diff(frequent) > 1)])[:len(frequent)]
        long = np.bincount(stretch, minlength=1)[stretch] >= min_length
        before, places, stretch = len(places), frequent[long], stretch[long]
        if len(places) > 0.9 * before:
            break
    if len(places) >= min_length:
        starts = np.concatenate([[0], np.flatnonzero(np.diff(places) > 1) + 1, [len(places)]])
        for a, b in zip(starts[:-1], starts[1:]):
            yield int(places[a]), int(places[b - 1]) + 1


def find_runs(words: np.ndarray, min_length: int = 6, min_exponent: int = 4) -> list[Run]:
    """(start, length, period) of all runs over word numbers, by start and then period.

    Runs have ``min_length`` words or more and hold their period ``min_exponent`` (2 or more) times.
    """
    found: set[Run] = set()
    for first, end in _stretches(words, min_exponent, min_length):
        part = words[first:end]
        ranks = np.unique(part, return_inverse=True)[1]
        for order in (ranks, ranks.max() - ranks):
            period, root = map(np.array, lyndon_words(order.tolist()))
            # A run holds its root whole at least min_exponent - 1 times in a row.
            roots = np.arange(len(part))
            for k in range(1, min_exponent - 1):
                roots = roots[roots + k * period[roots] < len(part)]
                roots = roots[root[roots + k * period[roots]] == root[roots]]
            roots = roots[np.lexsort((roots, period[roots]))]
            known, until = 0, 0
            for at in roots.tolist():
                p = int(period[at])
                if p == known and at + p <= until:
                    continue
                stop = at + p + _agreement(part[at:len(part) - p], part[at + p:])
                start = at - _agreement(part[:at][::-1], part[p:at + p][::-1])
                if stop - start >= max(min_length, min_exponent * p):
                    found.add((first + start, stop - start, p))
                    known, until = p, stop
    return sorted(found, key=lambda run: (run[0], run[2]))


def _kept(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words outside runs and those of every run's first period, unless another run drops them."""
    change = np.zeros(len(words) + 1, "i8")
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


def collapse_runs(documents: DataFrame, key: str = "doc_id", text: str = "text",
                  min_length: int = 6, min_exponent: int = 4) -> DataFrame:
    """Every text's runs, and the text with each run cut down to its first period.

    Words are what stands between ASCII white space, and are compared exactly. Returns one row
    per input row with its ``key``, ``runs`` (start as a word number from 0, length, period) and
    ``collapsed``, the kept words joined by single spaces. NULL, empty and blank texts have no runs and
    an empty ``collapsed``; repeated and NULL keys are kept row by row; other columns are ignored.
    """
    schema = StructType([StructField(key, documents.schema[key].dataType), *StructType.fromDDL(FOUND)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, collapsed = [], []
            for value in batch.column(1):
                words = value.as_buffer().to_pybytes().split() if value.is_valid else []
                numbers: dict[bytes, int] = {}
                numbered = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), "i8", len(words))
                found = find_runs(numbered, min_length, min_exponent)
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                collapsed.append(b" ".join(_kept(words, found) if found else words))
            yield pa.record_batch([batch.column(0), pa.array(runs, pa.list_(pa.struct(
                [("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
                pa.array(collapsed, pa.binary()).cast(pa.string())], names=[key, "runs", "collapsed"])

    return documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).mapInArrow(run, schema)
