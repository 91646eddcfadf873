"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Labels of harmless texts are not needed: the model minimises the non-negative
positive-unlabelled risk, in which the loss of unlabelled texts as negatives is corrected for
the share of toxic texts among them (the class prior), and the corrected part is kept from
falling below zero, where it would only mean overfitting. The model is linear over the words a
text contains, with weights that are zero for most words, so it is a small table that every
task can hold. Texts are read once to be scored; training sees a bounded sample.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

_EDGES = string.punctuation + "…“”„«»‘’–—¡¿"


def words_of(text: str | None) -> set[str]:
    """The distinct words of a text in lower case, without punctuation at their edges."""
    return {w.strip(_EDGES) for w in set((text or "").lower().split())} - {""}


@dataclass(frozen=True)
class Model:
    bias: float
    weights: dict[str, float]

    def score(self, text: str | None) -> float:
        """The probability that a text is toxic; a text without known words gets the bias's."""
        margin = self.bias + sum(self.weights[w] for w in self.weights.keys() & words_of(text))
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def _sampled(rows: DataFrame, size: int, seed: int) -> DataFrame:
    """About ``size`` rows, chosen by a hash of the text, or all if there are fewer."""
    share = size / max(rows.count(), 1)
    # A share of all hash values, which cannot round down to nothing however many rows there are.
    return rows if share >= 1 else rows.filter(F.xxhash64(F.lit(seed), "_key") < int(share * 2**64) - 2**63)


def confirmed_texts(documents: DataFrame, confirmed: DataFrame, key: str = "doc_id", text: str = "text",
                    max_positive: int = 5_000, seed: int = 0) -> DataFrame:
    """Texts to train on as toxic: about ``max_positive`` of the documents whose key is in ``confirmed``.

    The keys are chosen first, by their hash, so that few of them are sent to the texts and no
    text is shuffled. Keys that are NULL or have no document give no row.
    """
    keys = _sampled(confirmed.select(F.col(key).alias("_key")).dropna().distinct(), max_positive, seed)
    return documents.select(key, text).join(F.broadcast(keys.withColumnRenamed("_key", key)), key, "left_semi")


def _read_words(rows: DataFrame) -> tuple[np.ndarray, pa.Array]:
    """Per text the number of its words, and the words of all texts one after the other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.record_batch({"words": pa.array([sorted(words_of(t.as_py())) for t in b.column("_text")], pa.list_(pa.string()))})

    column = rows.select("_text").mapInArrow(run, "words array<string>").toArrow().column("words").combine_chunks()
    return np.diff(column.offsets.to_numpy()), column.flatten()


def fit(positive: DataFrame, unlabelled: DataFrame, prior: float, key: str = "doc_id", text: str = "text",
        max_positive: int = 5_000, max_unlabelled: int = 15_000, min_texts: int = 5, steps: int = 200,
        rate: float = 0.05, sparsity: float = 0.1, seed: int = 0) -> Model:
    """Train on confirmed toxic texts and unlabelled ones, of which a share ``prior`` is toxic.

    At most about ``max_positive`` and ``max_unlabelled`` rows are used, chosen by a hash of
    their key. Words in fewer than ``min_texts`` of these texts are ignored, and ``sparsity`` sets
    how strongly weights are drawn to zero, which counts for less with more texts. With no positive
    or no unlabelled text every score is the prior.
    """
    narrow = lambda df: df.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    n_pos, words_pos = _read_words(_sampled(narrow(positive), max_positive, seed))
    n_unl, words_unl = _read_words(_sampled(narrow(unlabelled), max_unlabelled, seed))
    prior = float(np.clip(prior, 1e-6, 1 - 1e-6))
    start = float(np.log(prior / (1 - prior)))
    if not len(n_pos) or not len(n_unl):
        return Model(start, {})
    coded = pa.concat_arrays([words_pos, words_unl]).dictionary_encode()
    word, texts = coded.indices.to_numpy(), np.repeat(np.arange(len(n_pos) + len(n_unl)), np.concatenate([n_pos, n_unl]))
    common = np.bincount(word, minlength=len(coded.dictionary)) >= min_texts
    number = np.cumsum(common) - 1
    word, texts = number[word[common[word]]], texts[common[word]]
    names = coded.dictionary.filter(pa.array(common)).to_pylist()

    p, n = len(n_pos), len(n_pos) + len(n_unl)
    w, mean, spread = np.zeros(len(names) + 1), np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    w[-1] = start
    for step in range(1, steps + 1):
        margin = np.bincount(texts, w[word], minlength=n) + w[-1]
        toxic = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        as_negative = np.logaddexp(0, margin)
        corrected = as_negative[p:].mean() - prior * as_negative[:p].mean()
        slope = np.concatenate([-prior * toxic[:p] / p, toxic[p:] / (n - p)])
        if corrected < 0:
            slope = -slope
        else:
            slope[:p] += prior * (toxic[:p] - 1) / p
        gradient = np.append(np.bincount(word, slope[texts], minlength=len(names)), slope.sum())
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        scale = rate / (np.sqrt(spread / (1 - 0.99**step)) + 1e-4)
        w -= scale * mean / (1 - 0.9**step)
        w[:-1] = np.sign(w[:-1]) * np.maximum(np.abs(w[:-1]) - scale[:-1] * sparsity / np.sqrt(n), 0)
    used = np.flatnonzero(w[:-1])
    return Model(float(w[-1]), {names[i]: float(w[i]) for i in used})


def score(documents: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key`` and ``score``. NULL and empty texts are scored as without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array([model.score(t.as_py()) for t in b.column(1)], pa.float64())], names=[key, "score"])

    schema = StructType([documents.schema[key], StructField("score", DoubleType())])
    return documents.select(F.col(key), F.col(text).alias("_text")).mapInArrow(run, schema)
