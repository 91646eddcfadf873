"""Quality rules, personal data, toxicity, mixing and sharding on small made-up rows."""

import random
import re
from bisect import bisect_right

from spokeshop.llm import mixing, personal_data, quality, sharding, toxicity

CLEAN = " ".join(f"word{i}" for i in range(40))


def test_quality_measures_and_verdicts(spark):
    symbols = " ".join(f"w{i}###" for i in range(40))
    rows = [(i, CLEAN + f" n{i}", "en", "a") for i in range(9)] + [(20, symbols, "en", "a"), (21, None, None, None), (22, "a b\na b\n", "en", "a"),
                                                                 (23, "one two three four five six seven eight " * 4, "en", "a")]
    out = {r.doc_id: r for r in quality.judge(quality.measure(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string"))).collect()}
    assert all(out[i].kept for i in range(9)) and not any(out[i].kept for i in (20, 21, 22, 23))
    assert (out[22].n_words, out[22].n_dup_lines, out[20].n_symbols) == (4, 1, 120)
    assert out[23].n_repeat_words == 32 and out[0].n_repeat_words == 0


def test_bad_documents_do_not_raise_their_own_limit(spark):
    # Texts made up for the test: clean ones, and bad ones in which every word ends in symbols.
    bad = " ".join(f"word{i}##" for i in range(40))
    sources = {("en", "good"): (300, 0), ("en", "few"): (199, 60), ("en", "more"): (200, 60), ("en", "most"): (400, 260), ("de", "only"): (250, 100)}
    rows = [(i < n_bad, bad if i < n_bad else CLEAN, *key) for key, (n, n_bad) in sources.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "bad boolean, text string, lang string, source string")
    assert quality.judge(quality.measure(docs)).filter("kept = bad").count() == 0


def test_a_source_of_another_kind_keeps_its_documents(spark):
    # Texts made up for the test: prose, and code in which symbols are usual.
    code = [" ".join(f"word{i}" + "#" * (i < 20 + k % 17) for i in range(40)) for k in range(200)]
    rows = [(CLEAN, "en", "prose")] * 800 + [(t, "en", "code") for t in code]
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    assert quality.judge(quality.measure(docs)).filter("not kept").count() == 0


def test_personal_data_offsets_and_masks(spark):
    # Made-up addresses and numbers.
    text = "é a@b.c.+x@e.f, 1.2.3.4 9.9.9.999 pay 4111 1111 1111 1111 or +1 (640) 555-0953"
    found = personal_data.find_personal_data(spark.createDataFrame([(1, text), (2, None)], "doc_id int, text string"))
    row = found.withColumn("masked", personal_data.mask("text", "base_spans")).filter("doc_id = 1").first()
    kinds = [(s.kind, text[s.start:s.end]) for s in row.base_spans]
    assert kinds == [("email", "a@b.c"), ("email", ".+x@e.f"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (640) 555-0953")]
    assert row.masked == "é [EMAIL][EMAIL], [IP] 9.9.9.999 pay [CARD] or [PHONE]"
    assert re.sub(r"\D", "", row.masked) == "999999"


def test_labeler_reliability_separates_votes():
    chance = personal_data.estimate({(True, True, True): 50, (True, True, False): 8, (False, False, False): 300, (False, False, True): 20})
    assert chance[True, True, True] > 0.9 and chance[False, False, False] < 0.1


def test_toxicity_ranks_unseen_toxic_texts_first(spark):
    text = lambda i, bad: " ".join(f"w{(i * k) % 97}" for k in range(1, 25)) + (" vile" if bad else "")
    toxic = spark.createDataFrame([(i, text(i, True)) for i in range(60)], "doc_id int, text string")
    plain = spark.createDataFrame([(i, text(i, i % 10 == 0)) for i in range(100, 500)], "doc_id int, text string")
    model = toxicity.fit(toxic, plain, 0.1)
    assert model.score("something VILE!") > 0.3 > model.score(text(7, False))
    assert 0 <= model.score(None) <= 0.3 and toxicity.fit(toxic.limit(0), plain, 0.2).weights == {}


def test_confirmed_texts_are_chosen_by_key(spark):
    docs = spark.createDataFrame([(i, f"text {i}", 1) for i in range(2000)] + [(7, None, 1), (None, "x", 1)], "doc_id long, text string, _key int")
    keys = spark.createDataFrame([(7,), (7,), (8,), (None,), (5000,)], "doc_id long")
    found = toxicity.confirmed_texts(docs, keys).collect()
    assert sorted((r.doc_id, r.text or "") for r in found) == [(7, ""), (7, "text 7"), (8, "text 8")]
    assert 50 < toxicity.confirmed_texts(docs, docs, max_positive=100).count() < 200
    assert toxicity.confirmed_texts(docs, keys.limit(0)).count() == 0


def test_shortages_go_to_siblings_then_up():
    held = {("a", "x"): 10, ("a", "y"): 100, ("b", "z"): 1000}
    assert mixing.leaf_budgets(held, {}, 200, 1) == {("a", "x"): 10, ("a", "y"): 90, ("b", "z"): 100}
    assert mixing.leaf_budgets(held, {}, 600, 1) == {("a", "x"): 10, ("a", "y"): 100, ("b", "z"): 490}


def test_mix_meets_leaf_budgets(spark):
    docs = spark.createDataFrame([(i, "s" if i % 3 else None, 5) for i in range(300)], "doc_id long, source string, n int")
    out = mixing.mix_sources(docs, {"source": "source"}, "n", {("s",): 1, (None,): 3}, budget=1200, epochs=2)
    got = {r.source: r.t for r in out.groupBy("source").agg({"_tokens": "sum"}).toDF("source", "t").collect()}
    assert got == {"s": 300, None: 900}
    assert mixing.mix_sources(docs, {"source": "source"}, "n", {}, budget=4).count() == 0


def test_shards_reach_the_smallest_capacity(spark):
    sizes = [((i * 0x9E3779B97F4A7C15) % 2**64 - 2**63, 1 + i * i % 97) for i in range(500)]
    ordered = sorted(sizes)

    def shards(capacity):
        used, room = 1, capacity
        for _, n in ordered:
            used, room = (used, room - n) if n <= room else (used + 1, capacity - n)
        return used

    best = next(c for c in range(97, 10**6) if shards(c) <= 7)
    bounds = sharding.shard_bounds(spark.createDataFrame(sizes, "group long, size long"), 7, cell_bits=4)
    filled = [0] * 7
    for key, n in ordered:
        filled[bisect_right(bounds, key)] += n
    assert max(filled) == best


def test_large_groups_of_copies_leave_no_shard_empty(spark):
    texts = [f"{i:04d}" * 25 for i in range(2400)] + ["x" * 100] * 1200 + ["y" * 100] * 400
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = sharding.assign_shards(docs, 24, overhead=0).groupBy("shard").agg({"size": "sum"}).toDF("shard", "size").collect()
    sizes = sorted(r.size for r in rows)
    assert {r.shard for r in rows} == set(range(24)) and sizes[-2:] == [40_000, 120_000]
    assert sizes[0] > 0.95 * 240_000 / 22 and sizes[-3] < 1.05 * 240_000 / 22


def test_cuts_use_every_shard_within_the_capacity():
    choose = random.Random(5)
    for n in [*range(1, 40)] * 5:
        cells = [sharding.Cell(i, i, choose.choice([1, 5, 10, 10, choose.randint(1, 60)]), 64) for i in range(n)]
        for shards in (1, 2, 7, 24):
            capacity = sharding.smallest_capacity(cells, shards, sharding.greedy_cuts)
            cuts = [0, *sharding.even_cuts(cells, shards, capacity), n]
            assert len(cuts) == min(shards, n) + 1 and all(a < b for a, b in zip(cuts, cuts[1:]))
            assert max(sum(c.size for c in cells[a:b]) for a, b in zip(cuts, cuts[1:])) <= capacity
