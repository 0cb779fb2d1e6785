import random
from collections import defaultdict

import pytest

from marquee.llm import similar_texts
from marquee.operators.components import components
from tests.llm.rows import corpus, odd_texts, prose, words_of


def shingles(text, n):
    w = [x.lower() for x in words_of(text)]
    return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} or ({tuple(w)} if w else set())


def brute_force(texts, n, percent):
    sets = [shingles(t, n) for t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return [len(s) for s in sets], [find(i) for i in range(len(texts))]


def case():
    """Texts of many sizes, each followed by copies with a few words changed."""
    rng = random.Random(11)
    texts = odd_texts() + ["One", "two  WORDS", "A b c a b c"]
    for size in [4, 8, 12, 20, 30, 45, 70, 100, 150, 400, 1500] * 3:
        w = prose(rng, size).split()
        for _ in range(6):
            texts.append(" ".join(w))
            for _ in range(rng.randint(0, max(1, size // 50))):
                w[rng.randrange(len(w))] = f"new{rng.randrange(99)}"
            w = w[rng.randint(0, 1):] + ["end"] * rng.randint(0, 2)
    return texts


@pytest.mark.parametrize("n, percent, block, few", [(3, 90, 2_000_000, 1_000_000), (5, 80, 3000, 0)])
def test_groups_match_brute_force(spark, monkeypatch, n, percent, block, few):
    monkeypatch.setattr(similar_texts, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(similar_texts, "BROADCAST_ROWS", few)
    monkeypatch.setattr(similar_texts, "HELD_GRAMS", block // 10)
    texts = case()
    docs = corpus(spark, texts, extra=True).repartition(4)
    sizes, roots = brute_force(texts, n, percent)
    assert 50 < len(set(roots)) < len(texts) - 50
    rows = {r["doc_id"]: r for r in similar_texts.similar_documents(docs, n, percent).collect()}
    assert [rows[i]["n_shingles"] for i in range(len(texts))] == sizes
    assert [rows[i]["component_id"] for i in range(len(texts))] == roots
    kept = similar_texts.one_of_each_group(docs.union(docs.where("doc_id > 20")), n, percent)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(roots))


def test_similar_sets_share_more_than_they_spare():
    """Sets at the threshold, at every size: what both give in common is more
    than either leaves out."""
    import numpy as np

    rng = np.random.default_rng(3)
    for percent in (80, 90):
        for size in [*range(1, 130), 400, 1000]:
            grams = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
            drop = size - -(-size * percent // 100)
            subset = np.delete(grams, rng.choice(size, drop, replace=False))
            swap = int(size * (100 - percent) / (100 + percent))
            changed = np.unique(np.concatenate([grams[swap:], rng.integers(0, 2**64, swap, dtype=np.uint64)]))
            for other in (grams, subset, grams[drop:], grams[:size - drop], changed):
                (given, spare), (others, spared) = (similar_texts.sampled(len(s), percent) for s in (grams, other))
                assert given <= size
                assert len(np.intersect1d(grams[:given], other[:others])) > max(spare, spared), (percent, size)


def test_n_grams_of_several_sets_are_found_in_any_batches():
    import numpy as np

    rng = np.random.default_rng(5)
    owners, rows = defaultdict(set), []
    for _ in range(6):
        pairs = np.unique(rng.integers(0, [150, 60], (40, 2)), axis=0).astype(np.uint64)
        for gram, key in pairs.tolist():
            owners[gram].add(key)
        rows += similar_texts.dealt_grams(pairs[:, 0], pairs[:, 1], np.ones(len(pairs), np.int32)).to_pylist()
    met = defaultdict(set)
    for r in rows:
        met[r["deal"]].add(r["set_key"])
    shared = {(r["deal"] if r["gram"] is None else r["gram"], r["set_key"]) for r in rows
              if r["set_key"] is not None and len(met[r["deal"]]) > 1}
    assert shared == {(gram, key) for gram, keys in owners.items() if len(keys) > 1 for key in keys}
    none = np.zeros(0, np.uint64)
    assert similar_texts.dealt_grams(none, none, none.astype(np.int32)).num_rows == 0


def test_no_rows_and_no_similar_rows(spark):
    docs = corpus(spark, [None, "", "alone here"])
    assert similar_texts.similar_documents(docs.where("false"), 3, 90).count() == 0
    assert similar_texts.one_of_each_group(docs).count() == 3


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(2)
    names = rng.sample(range(-10**6, 10**6), 300)
    edges = [(names[i], names[i + 1]) for i in range(99)] + [(names[100], names[i]) for i in range(101, 200)]
    edges += [(names[200 + i], names[200 + (i + 1) % 50]) for i in range(50)] + [(names[250], names[250])]
    rng.shuffle(edges)
    got = defaultdict(set)
    for r in components(spark.createDataFrame(edges, "a long, b long")).collect():
        got[r["root"]].add(r["node"])
    for a, b in ((0, 100), (100, 200), (200, 250)):
        assert got.pop(min(names[a:b])) == set(names[a:b]) - {min(names[a:b])}
    assert not got
