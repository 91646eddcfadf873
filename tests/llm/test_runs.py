"""Periodic runs against every period at every place, on small made-up rows."""

import random

import numpy as np

from spokeshop.llm.runs import collapse_runs, find_runs, lyndon_words


def all_runs(words, min_length, min_exponent):
    """Every maximal stretch with a period, unless a smaller period also fits it."""
    n, found = len(words), []
    for q in range(1, n // min_exponent + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(min_length, min_exponent * q) and not any(
                    all(words[k] == words[k + p] for k in range(i, j + q - p)) for p in range(1, q)):
                found.append((i, j + q - i, q))
            i = j + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def longest_lyndon_word(s):
    """The longest prefix that is smaller than all its own proper suffixes."""
    return max(k for k in range(1, len(s) + 1) if all(s[:k] < s[j:k] for j in range(1, k)))


def test_lyndon_words_equal_their_definition():
    choose = random.Random(1)
    for _ in range(600):
        s = choose.choices(range(choose.randint(1, 4)), k=choose.randint(0, 14))
        ranks = np.unique(s, return_inverse=True)[1].tolist()
        lengths, words = lyndon_words(ranks)
        assert lengths == [longest_lyndon_word(ranks[i:]) for i in range(len(s))]
        spelled = [tuple(ranks[i:i + n]) for i, n in enumerate(lengths)]
        assert len(set(zip(words, spelled))) == len(set(words)) == len(set(spelled))


def test_runs_equal_all_periods():
    choose = random.Random(2)
    for _ in range(800):
        words = []
        for _ in range(choose.randint(0, 8)):
            words += choose.choices(range(choose.randint(1, 5)), k=choose.randint(1, 6)) * choose.randint(1, 6)
        for limits in ((6, 4), (2, 2), (1, 3)):
            assert find_runs(np.array(words, "i8"), *limits) == all_runs(words, *limits)


def test_texts_lose_the_repeats_and_keep_the_first_period(spark):
    rows = [
        (1, "so  a b\na b\ta b a b a end", "x"), (2, "no no no no no", "x"), (2, "no no no no no no\x1cno", "x"),
        (3, None, "x"), (None, " \n ", "x"), (4, "é É é É é É é É", "x"), (5, "x" * 90_000 + " y" * 90_000, "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string")
    got = {(r.doc_id, r.collapsed if r.doc_id != 5 else len(r.collapsed), tuple(map(tuple, r.runs))) for r in collapse_runs(docs).collect()}
    assert got == {
        (1, "so a b end", ((1, 9, 2),)), (2, "no no no no no", ()), (2, "no no no no no no\x1cno", ()), (3, "", ()), (None, "", ()),
        (4, "é É", ((0, 8, 2),)), (5, 90_002, ((1, 90_000, 1),)),
    }
    assert collapse_runs(docs.limit(0)).count() == 0
