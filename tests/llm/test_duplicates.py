"""Near-duplicate and repeat search against brute force on small made-up rows."""

from collections import Counter

import numpy as np

from spokeshop.llm import near_vectors, repeats, simhash
from spokeshop.llm.components import connected_components


def components(n, linked):
    """The smallest index that each of n items reaches."""
    root = list(range(n))
    while True:
        new = [min([root[i], *(root[j] for j in range(n) if linked[i][j])]) for i in range(n)]
        if new == root:
            return root
        root = new


def test_similar_fingerprints_connect_like_all_pairs(spark):
    rng = np.random.default_rng(1)
    values = sorted({int(b) ^ sum(1 << int(k) for k in set(rng.integers(0, 62, rng.integers(0, 5))))
                     for b in rng.integers(-2**62, 2**62, 4) for _ in range(80)})
    linked = [[(a ^ b).bit_count() <= 2 if (a ^ b) >= 0 else False for b in values] for a in values]
    wanted = [values[r] for r in components(len(values), linked)]
    rows = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for posting in (5, 1000):
        roots = {r.node: r.root for r in connected_components(simhash.similar_fingerprints(rows, 2, posting)).collect()}
        assert [roots.get(v, v) for v in values] == wanted


def test_one_bit_links_survive_large_postings(spark):
    rows = spark.createDataFrame([(v,) for v in (0b1000, 0b1100, 0b1101, 0b0101)], "fingerprint long")
    links = lambda distance: {tuple(sorted(r)) for r in simhash.similar_fingerprints(rows, distance, posting_pairs=1).collect()}
    assert links(1) == {(0b1000, 0b1100), (0b1100, 0b1101), (0b0101, 0b1101)} and links(0) == set()


def test_one_document_of_each_group_stays(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(3, text), (2, text), (2, text), (7, ""), (8, None), (9, "quite another text"), (None, "alone with no key")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.first_of_each_group(docs)
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "7", "9", "None"]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 8))
    vectors = [(centres[i % 12] + rng.normal(size=8) * 0.2).tolist() for i in range(150)]
    vectors[5] = vectors[4]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [
        (200, None, 0), (201, [0.0] * 8, 0), (202, [float("nan")] * 8, 0), (203, vectors[0], None), (204, [1.0, 2.0], 0)]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.93) & (np.arange(150)[:, None] % 2 == np.arange(150) % 2) & ~np.eye(150, dtype=bool)
    wanted = {i: (int(linked[i].sum()), r) for i, r in enumerate(components(150, linked))} | {i: (0, i) for i in range(200, 205)}
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = near_vectors.near_vectors(df, 0.93, block_rows=20).collect()
    assert {r.vec_id: (r.n_links, r.component) for r in got} == wanted


def test_walking_both_trees_finds_all_links_and_skips_most_pairs():
    rng = np.random.default_rng(4)

    def block(centres, spread, n):
        vectors = centres[rng.integers(0, len(centres), n)] + rng.normal(size=(n, 32)) * spread
        vectors /= np.linalg.norm(vectors, axis=1)[:, None]
        order, nodes = near_vectors.cover_tree(vectors)
        assert sorted(order.tolist()) == list(range(n))
        return near_vectors.Block(vectors[order], nodes)

    centres = rng.normal(size=(40, 32))
    for spread, most in ((0.02, 0.1), (0.2, 0.3), (3.0, 1.1)):
        a, b = block(centres, spread, 1500), block(centres, spread, 900)
        for left, right in ((a, b), (a, a)):
            found, measured = near_vectors.linked(left, right, 0.93)
            assert (found == (left.vectors @ right.vectors.T >= 0.93)).all()
            assert measured < most * found.size
    assert near_vectors.linked(block(centres[:1], 0.0, 50), block(centres[:1], 1e-9, 50), 1.0 - 1e-12)[0].all()


def test_repeats_equal_all_windows(spark):
    rng = np.random.default_rng(0)
    words = ["".join(rng.choice(list("abcdeé"), 3)) for _ in range(300)]
    text = lambda n: " ".join(rng.choice(words, n))
    passages = [text(80) for _ in range(3)]
    texts = [text(20) + passages[i % 3][i:] + text(30) for i in range(24)]
    texts += ["a" * 700, "b" * 200, "b" * 201, "ab" * 300, "", None, passages[0], passages[0], "\0" * 300, "\0" * 250 + "x"]
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + 200] for t in raw for i in range(len(t) - 199))
    wanted = {}
    for k, t in enumerate(raw):
        gone = {j for i in range(len(t) - 199) if seen[t[i:i + 200]] > 1 for j in range(i, i + 200)}
        wanted[k] = (len(gone), bytes(b for j, b in enumerate(t) if j not in gone))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for limit, bucket in ((0, 1000), (10**6, 1000), (10**6, 1)):
        got = repeats.remove_repeats(docs, 200, broadcast_bytes=limit, bucket_rows=bucket).collect()
        assert {r.doc_id: (r.n_removed, bytes(r.kept)) for r in got} == wanted
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
