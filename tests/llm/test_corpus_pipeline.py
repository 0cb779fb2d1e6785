import random
from collections import Counter, defaultdict

import corpus_pipeline
from tests.llm.rows import corpus, odd_texts, prose


def test_each_decision_takes_effect(spark, tmp_path):
    rng = random.Random(14)
    item = prose(rng, 40)
    clean = [prose(rng, 120) for _ in range(60)]
    near = [t + " and more" for t in clean[:10]] + clean[10:15]
    leaks = [prose(rng, 60) + " " + item + " " + prose(rng, 60) for _ in range(5)]
    junk = [" ".join(w + "###" for w in prose(rng, 90).split()) for _ in range(5)]
    docs = corpus(spark, clean + near + leaks + junk + odd_texts(), ("a", "b"), extra=True)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(60))

    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == docs.columns + ["shard", "slot"]
    rows = out.collect()
    assert set(Counter(r["doc_id"] for r in rows).values()) <= {1, 2}
    assert {r["doc_id"] for r in rows} <= set(range(60))
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
