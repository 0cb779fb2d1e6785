import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marquee.llm.columns import word_count
from marquee.llm.mixing import mix_documents, mix_sizes
from tests.llm.rows import corpus, odd_texts, prose, words_of


def expected_targets(sizes: dict, weights=(3, 1, 2), share=1.5, most=2) -> dict:
    """Share by weight; cut what is above the cap; share the excess again."""
    names = sorted((n for n in sizes if n is not None)) + [n for n in sizes if n is None]
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    left, open_, out = share * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[n] for n in open_)
        full = {n for n in open_ if most * sizes[n] < level * weight[n]}
        if not full:
            return out | {n: level * weight[n] for n in open_}
        for n in full:
            out[n] = most * sizes[n]
            left -= out[n]
        open_ -= full
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    return odd_texts() + [prose(rng, rng.choice([3, 40, 90])) for _ in range(300)] + ["same text here"] * 5


def test_targets_and_taken_words(spark, texts):
    sources = ("web", "web", "web", "books", None, "news", "Zeta", "tiny") + ("web",) * 20
    docs = corpus(spark, texts, sources)
    rows = mix_sizes(docs, word_count("text"), carry=("doc_id", "source")).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        n = len(words_of(texts[r["doc_id"]]))
        assert r["size"] == n and 0 <= r["copies"] <= 2
        sizes[r["source"]] += n
        taken[r["source"]] += n * r["copies"]
        largest[r["source"]] = max(largest[r["source"]], n)
    want = expected_targets(sizes)
    for r in rows:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(want[r["source"]])
    for s, target in want.items():
        assert abs(taken[s] - target) <= largest[s] / 2 + 1


def test_reruns_agree_and_documents_follow_copies(spark, texts):
    docs = corpus(spark, texts, extra=True)
    copies = {r["doc_id"]: r["copies"] for r in mix_sizes(docs, word_count("text")).collect()}
    mixed = mix_documents(docs.repartition(7), word_count("text"))
    assert mixed.columns == docs.columns
    counts = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counts == {k: v for k, v in copies.items() if v}


def test_empty_table_and_texts_without_words(spark):
    none = corpus(spark, ["x"]).where("false")
    assert mix_sizes(none, word_count("text")).count() == 0
    assert mix_documents(none, word_count("text")).count() == 0
    blank = mix_sizes(corpus(spark, [None, "", " "]), word_count("text")).agg(F.sum("target")).first()[0]
    assert blank == 0
