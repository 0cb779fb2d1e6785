import random
from collections import defaultdict

from pyspark.sql import functions as F

from marquee.llm.columns import text_of
from marquee.llm.sharding import place_key, shard_documents
from tests.llm.rows import corpus, odd_texts, prose


def shard(docs, n=8):
    size = F.octet_length(text_of("text")) + 1
    return shard_documents(docs, n, size, place_key(F.col("text"), "doc_id"))


def test_shards_have_near_equal_bytes_and_gapless_slots(spark):
    rng = random.Random(1)
    texts = odd_texts() + [prose(rng, rng.randint(1, 200)) for _ in range(800)] + ["a copied text of some words"] * 400
    docs = corpus(spark, texts, extra=True)
    out = shard(docs)
    assert out.columns == docs.columns + ["shard", "slot"]
    rows = out.collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        sizes[r["shard"]] += len((r["text"] or "").encode()) + 1
        slots[r["shard"]].append(r["slot"])
    assert set(sizes) == set(range(8))
    largest = max(len((t or "").encode()) + 1 for t in texts)
    fair = sum(sizes.values()) / 8
    assert all(abs(s - fair) <= 0.02 * fair + largest for s in sizes.values())
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    assert {(r["doc_id"], r["shard"], r["slot"]) for r in shard(docs.repartition(5)).collect()} == {
        (r["doc_id"], r["shard"], r["slot"]) for r in rows}


def test_small_groups_of_copies_stay_together(spark):
    rng = random.Random(2)
    texts = [prose(rng, 30) for _ in range(700)] * 3
    homes = defaultdict(set)
    for r in shard(corpus(spark, texts), 4).collect():
        homes[r["text"]].add(r["shard"])
    assert all(len(h) == 1 for h in homes.values())


def test_few_rows_one_shard_and_repeated_rows(spark):
    assert shard(corpus(spark, ["x"]).where("false")).count() == 0
    assert [r["slot"] for r in shard(corpus(spark, [None]), 8).collect()] == [0]
    assert sorted(r["slot"] for r in shard(corpus(spark, ["a", "b", "c"]), 1).collect()) == [0, 1, 2]
    twice = corpus(spark, ["a b"]).union(corpus(spark, ["a b"]))
    assert shard(twice, 2).count() == 2
