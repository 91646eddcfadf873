"""The text operators against plain Python, on random made-up texts and tables with clashing column names."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from spokeshop.llm import mixing, personal_data, quality, simhash, toxicity

CLASHING = ["kept", "base_failed", "n_words", "_key", "_tokens", "_epoch", "_row", "_input", "_text", "base_spans", "spans", "fingerprint", "score"]


def luhn(digits):
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def personal(text):
    """Spans of the base kinds as (start, end, kind), each pattern searched on its own."""
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m, d: 12 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 9 <= len(d) <= 15),
    }
    return sorted((m.start(), m.end(), kind) for kind, (pattern, valid) in kinds.items()
                  for m in re.finditer(pattern, text) if valid(m[0], re.sub("[^0-9]", "", m[0])))


def test_personal_data_equals_plain_searches(spark):
    choose = random.Random(8)
    pieces = ["4111 1111 1111 1111", "10.0.0.255", "1.2.3.4.5", "999.1.1.1", "a@b.c", "x.y@", "é", "+45 12 34 56 78", "+1 (2)", "@", ".", "-", " ", "0", "7", "a", "\n", "😀"]
    texts = ["".join(choose.choices(pieces, k=choose.randint(0, 40))) for _ in range(300)]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    for r in found.withColumn("masked", personal_data.mask("text", "base_spans")).collect():
        wanted = personal(texts[r.doc_id])
        assert sorted((s["start"], s["end"], s["kind"]) for s in r.base_spans) == wanted
        masked, at = "", 0
        for s in r.base_spans:
            if s["start"] >= at:
                masked += texts[r.doc_id][at:s["start"]] + f"[{s['kind'].upper()}]"
            at = max(at, s["end"])
        assert r.masked == masked + texts[r.doc_id][at:]


def test_quality_measures_equal_plain_counts(spark):
    choose = random.Random(9)
    texts = ["".join(choose.choices(["a", "b", "é ", " ", "\n", "#", "word ", "a b c d e f g h "], k=choose.randint(0, 60))) for _ in range(200)] + [None]
    got = quality.measure(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    for r in got:
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_fingerprints_equal_plain_majorities(spark):
    choose = random.Random(10)
    texts = [" ".join(choose.choices(["A", "a", "É", "b\tc", "d"], k=n)) for n in (0, 1, 2, 3, 4, 9, 40, 200)]
    got = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    for r in got:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id])
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert r.fingerprint % 2**64 == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("operator", [
    lambda d: quality.judge(quality.measure(d)).select("doc_id", "kept", "n_words", "base_failed"),
    lambda d: mixing.mix_sources(d, {"lang": "lang"}, "length(text)", {("en",): 2.0}, budget=900, seed=3).select("doc_id", "_tokens", "_epoch"),
    lambda d: simhash.first_of_each_group(d).select("doc_id", "text"),
    lambda d: personal_data.find_personal_data(d).select("doc_id", F.size("base_spans"), F.size("spans")),
], ids=["quality", "mixing", "near copies", "personal data"])
def test_other_columns_change_nothing(spark, operator):
    docs = [(i, f"mail a{i % 30}@b.org " + "some words here " * (i % 30), "en" if i % 3 else None, "s") for i in range(60)]
    plain = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string")
    crowded = plain.select("*", *(F.lit("other").alias(c) for c in CLASHING))
    rows = lambda df: sorted(map(str, map(tuple, df.collect())))
    assert rows(operator(crowded)) == rows(operator(plain)) != []


def test_a_tiny_share_is_still_sampled(spark):
    keys = spark.range(3_000_000).select(F.col("id").alias("_key"))
    assert 0 < toxicity._sampled(keys, 2, 0).count() + toxicity._sampled(keys, 2, 1).count() + toxicity._sampled(keys, 2, 2).count() < 30
