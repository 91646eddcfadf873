"""Jobs over the text and embedding tables, each returning one digest row per input row."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeshop.llm import archives, bpe, mixing, near_vectors, personal_data, quality, ranked_search, repeats, runs, sharding, simhash, toxicity
from spokeshop.llm.pretokens import read_vocabulary
from spokeshop.llm.tables import read_documents, table_path


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and give the digests of both."""
    vocabulary = read_vocabulary()
    decode = bpe.decoder(vocabulary)

    def digest(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, decoded = batch.column("ids"), decode(batch).column("decoded")
        return pa.record_batch({
            "doc_id": batch.column("doc_id"),
            "n_tokens": pa.array([len(x.values) for x in ids], pa.int64()),
            "ids_sha256": [hashlib.sha256(x.values.to_numpy().astype("<u4")).hexdigest() for x in ids],
            "decoded_sha256": [hashlib.sha256(x.as_buffer()).hexdigest() for x in decoded],
        })

    return bpe.encode(read_documents(spark, folder), vocabulary,
                      finish=(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put every document into one of 24 shards of nearly equal bytes, copies together."""
    return sharding.assign_shards(read_documents(spark, folder), 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints over three-word shingles and the near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_documents(spark, folder), words=3, max_distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))


# The target mix: weights among siblings of the tree (domain, language, source).
MIX_WEIGHTS = {
    ("web",): 0.6, ("curated",): 0.4,
    ("web", "en"): 4, ("web", "de"): 2, ("web", "fr"): 2, ("web", "es"): 2,
    ("curated", "en"): 5, ("curated", "de"): 2, ("curated", "fr"): 2, ("curated", "es"): 1,
}
# The tree's levels from the top, and what counts as a token, as SQL expressions.
MIX_LEVELS = {
    "domain": "if(try_cast(substring(source, 4) as int) < 10, 'web', 'curated')",
    "lang": "lang",
    "source": "source",
}
TOKENS = r"regexp_count(text, '\\S+')"


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents, with their epoch, of a corpus mixed to MIX_WEIGHTS at its present size."""
    chosen = mixing.mix_sources(read_documents(spark, folder), MIX_LEVELS, TOKENS, MIX_WEIGHTS, epochs=4, seed=17)
    return chosen.select("doc_id", "lang", "source", F.col("_tokens").alias("tokens"), F.col("_epoch").alias("epoch"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The quality measures of every document and whether the rules keep it."""
    return quality.judge(quality.measure(read_documents(spark, folder)).drop("text")).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from a model trained without the labels of a held-out quarter."""
    documents = read_documents(spark, folder)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    labels = (
        spark.read.parquet(table_path(folder, "labels")).filter("toxic is not null").filter(~held_out)
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    confirmed = labels.filter("toxic = 1").select("doc_id")
    texts = documents.select("doc_id", "text")
    model = toxicity.fit(toxicity.confirmed_texts(texts, confirmed), texts, prior)
    return toxicity.score(documents, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of the personal data found in every document."""
    found = personal_data.find_personal_data(read_documents(spark, folder), keep=["doc_id"])
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(count(kind) for kind, *_ in personal_data.BASE_KINDS),
        F.sha2(personal_data.span_list("base_spans").cast("binary"), 256).alias("base_sha256"),
        personal_data.span_list("spans").alias("spans"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without the bytes of strings of 200 bytes that occur twice."""
    cleaned = repeats.remove_repeats(read_documents(spark, folder), 200)
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings with equal labels and a cosine of 0.93 or more."""
    found = near_vectors.near_vectors(spark.read.parquet(table_path(folder, "embeddings")), 0.93)
    return found.select("vec_id", "n_links", F.col("component").alias("component_id"), (F.col("vec_id") == F.col("component")).alias("kept"))


def run_digests(documents: DataFrame) -> DataFrame:
    """Each document's strongest periodic run, and digests of all its runs and of the text without their repeats."""
    found = runs.collapse_runs(documents)
    line = lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n"))
    by_strength = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    return found.withColumn("best", by_strength).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC files, read the files back and tell what each record holds."""
    index = archives.write_archives(spark.read.parquet(table_path(folder, "pages")))
    return archives.read_records(index).select(
        archives.page_key("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        archives.page_key("refers_to").cast("long").alias("refers_to"))


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, to find benchmark passages in the corpus."""
    index = ranked_search.build_index(read_documents(spark, folder))
    found = ranked_search.search(index, spark.read.parquet(table_path(folder, "benchmark")), 20)
    return found.select(F.col("query").alias("item_id"), "rank", F.col("key").alias("doc_id"), "score")
