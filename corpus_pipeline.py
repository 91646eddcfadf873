"""Prepare a training corpus: five stages from raw documents to token ids.

Each stage takes the documents its predecessor kept and returns those it keeps; the last one
returns their token ids. Between stages the rows are written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeshop.llm import bpe, mixing, personal_data, quality, simhash
from spokeshop.llm.pretokens import read_vocabulary
from spokeshop.llm.queries import MIX_LEVELS, MIX_WEIGHTS, TOKENS
from spokeshop.llm.tables import DOCUMENT_COLUMNS, read_documents, staged


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject, NULL and empty texts among them; repeated rows are judged alike."""
    return quality.judge(quality.measure(docs)).filter("kept").select(*DOCUMENT_COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest doc_id.

    Repeated rows count as copies, and so do all texts without a word, NULL included.
    """
    return simhash.first_of_each_group(docs, words=3, max_distance=2).select(*DOCUMENT_COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind; texts without any, NULL and empty ones too, and repeated rows stay as they are."""
    masked = F.when(F.size("spans") > 0, personal_data.mask("text", "spans")).otherwise(F.col("text"))
    return (
        personal_data.find_personal_data(docs).withColumn("text", masked)
        .withColumn("n_chars", F.length("text").cast("long")).select(*DOCUMENT_COLUMNS)
    )


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring domains, languages and sources to their target weights, repeating scarce ones up to twice.

    A missing language or source is a group of its own; sources with other names than usual count as curated.
    """
    return mixing.mix_sources(docs, MIX_LEVELS, TOKENS, MIX_WEIGHTS, epochs=2, seed=17).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, row by row; none for a NULL or empty text."""
    return bpe.encode(docs, read_vocabulary())


STAGES = [
    ("quality", keep_good_text),
    ("near_copies", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"corpus-{name}")
    return docs
