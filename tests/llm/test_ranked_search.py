"""Ranked search against scoring every document for every query, on small made-up texts."""

import math
import random
import re
from collections import Counter

from spokeshop.llm import ranked_search

TERM = re.compile(ranked_search.TERM)
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def score_all(documents, queries, best):
    """Every query's best documents as (query, rank, key, score)."""
    held = [(key, Counter(terms(text))) for key, text in documents if terms(text)]
    total = sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    weight = {t: math.floor(1000 * math.log((2 * len(held) + 2) / (2 * n + 1))) for t, n in df.items()}
    rows = []
    for query, text in queries:
        scores = []
        for key, c in held:
            m = 75 + 25 * sum(c.values()) * len(held) // total
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c)
            scores += [(-score, key is not None, key or 0, key)] if score else []
        rows += [(query, rank, key, -score) for rank, (score, *_, key) in enumerate(sorted(scores)[:best], 1)]
    return rows


def test_search_equals_scoring_every_document(spark):
    choose = random.Random(5)
    words = ["the", "The", "É", "é", "bike", "x1", "_", "--", "9"] + [f"w{i}" for i in range(40)]
    text = lambda n: " ".join(choose.choices(words, k=n))
    documents = [(i, text(choose.choice((1, 3, 8, 30, 200)))) for i in range(150)]
    # Ties, repeated rows and keys, missing keys and texts without a term.
    documents += [(200, documents[0][1]), documents[1], (1, text(5)), (None, "w1 w2"), (201, None), (202, ""), (203, " _-\n"), (-4, "w1 w2")]
    queries = [(i, text(choose.randint(1, 25))) for i in range(12)] + [(12, None), (13, "nowhere"), (None, "w1 w2 w2")]
    docs = spark.createDataFrame([(*d, "x") for d in documents], "doc_id long, text string, m string")
    asked = spark.createDataFrame([*queries, queries[0]], "item_id long, text string")
    for slice_words, at_once, held in ((100, 20, 50), (10**6, 10**6, 10**6)):
        index = ranked_search.build_index(docs, slice_words=slice_words)
        found = ranked_search.search(index, asked, 7, query_terms_at_once=at_once, held_postings=held).collect()
        assert sorted(map(str, map(tuple, found))) == sorted(map(str, score_all(documents, queries, 7)))
    assert ranked_search.search(ranked_search.build_index(docs.limit(0)), asked).count() == 0
    assert ranked_search.search(index, asked.limit(0)).count() == 0
