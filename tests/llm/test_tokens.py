"""Tokenizing, decoding and edit-aware counts against the tokenizer library itself."""

import random

from spokeshop.llm import bpe, token_trees
from spokeshop.llm.pretokens import read_vocabulary, text_encoding

# Odd texts made up for the tests: empty, NULL, one endless word, contractions, scripts, control characters.
TEXTS = ["", None, "a" * 50_000, "it's we'LL _x__ ½ ٣٤ 汉字 x࢏y  \n\n  z ", " " * 50, "\x00 a\x00b", "\x1f's a\x1c \x1d\x1e\n b", "don''t '''s", "it's we'LL _x__"]


def test_encoding_equals_the_library_and_decodes_exactly(spark):
    vocabulary = read_vocabulary()
    encode = text_encoding(vocabulary).encode_ordinary
    rows = spark.createDataFrame([(i % 6, t, "x") for i, t in enumerate(TEXTS)], "doc_id int, text string, ids string")
    got = bpe.decode(bpe.encode(rows, vocabulary, block_chars=60), vocabulary).collect()
    assert sorted((r.doc_id, list(r.ids)) for r in got) == sorted((i % 6, encode(t or "")) for i, t in enumerate(TEXTS))
    assert sorted(bytes(r.decoded) for r in got) == sorted((t or "").encode() for t in TEXTS)
    assert bpe.encode(rows.limit(0), vocabulary).count() == 0


def test_edited_trees_count_like_a_fresh_encoding():
    encode = text_encoding(read_vocabulary()).encode_ordinary
    count = lambda s: len(encode(s))
    choose = random.Random(3)
    pieces = ["the", "of", " ", "  ", "\n", "é", "ab", "'s", "1", "!!", " x", "word "]
    for _ in range(400):
        text = "".join(choose.choices(pieces, k=choose.randint(0, 60)))
        parts = token_trees.cut(text, 4)
        lengths, tree = [len(p) for p in parts], token_trees.tree_of([count(p) for p in parts])
        for _ in range(3):
            a = choose.randint(0, len(text))
            b = choose.randint(a, min(len(text), a + 8))
            insert = "".join(choose.choices(pieces, k=choose.randint(0, 4)))
            wanted = text[:a] + insert + text[b:]
            text, lengths, tree, _ = token_trees.edit(text, lengths, tree, a, b, insert, count, 4)
            assert text == wanted and sum(lengths) == len(text) and token_trees.total(tree) == count(text)


def test_edits_join_by_key_and_clip_to_the_text(spark):
    vocabulary = read_vocabulary()
    docs = spark.createDataFrame([(1, "one two three"), (2, None), (None, "four")], "doc_id int, text string")
    edits = spark.createDataFrame([(1, 4, 3, "2"), (1, 5, 99, "!"), (2, 7, 1, "new"), (9, 0, 1, "x")],
                                  "doc_id int, start int, length int, replacement string")
    for limit in (0, 10**6):
        out = token_trees.apply_edits(token_trees.build_trees(docs, vocabulary), edits, vocabulary, broadcast_bytes=limit).collect()
        assert {r.doc_id: r.text for r in out} == {1: "one 2!", 2: "new", None: "four"}
