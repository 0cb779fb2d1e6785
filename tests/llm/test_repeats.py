import hashlib
import random
from collections import Counter

import pytest

from marquee.llm import repeats
from tests.llm.rows import corpus, odd_texts, prose, words_of


def brute_force(texts, n):
    seen = Counter(tuple(w[i:i + n]) for w in map(words_of, texts) for i in range(len(w) - n + 1))
    for t in texts:
        w = words_of(t)
        gone = {k for i in range(len(w) - n + 1) if seen[tuple(w[i:i + n])] > 1 for k in range(i, i + n)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        yield len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()


def case():
    rng = random.Random(9)
    passages = [prose(rng, k) for k in (34, 35, 36, 60, 200)]
    texts = odd_texts() + ["same words again " * 20, "a " * 36, "b " * 35, prose(rng, 3000)]
    texts += [texts[-1] + " more", passages[0], passages[1], "\n".join(passages[3].split())]
    for _ in range(80):
        texts.append(" ".join([prose(rng, rng.randint(0, 50)), *rng.sample(passages, rng.randint(0, 2)), prose(rng, 20)]))
    return texts + [texts[20]] * 3 + ["short copy"] * 3


@pytest.mark.parametrize("n, limit", [(35, 2_000_000), (35, 0), (5, 2_000_000)])
def test_removed_words_match_brute_force(spark, monkeypatch, n, limit):
    monkeypatch.setattr(repeats, "BROADCAST_TEXTS", limit)
    texts = case()
    rows = repeats.repeat_digest(corpus(spark, texts, extra=True).repartition(5), n=n).collect()
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in rows}
    assert len(rows) == len(texts)
    for i, want in enumerate(brute_force(texts, n)):
        assert got[i] == want, texts[i]


def test_lengths_double():
    assert repeats.lengths(35) == [9, 18, 35]
    assert repeats.lengths(5) == [5]


def test_nothing_repeats_and_no_rows(spark):
    rng = random.Random(1)
    docs = corpus(spark, [prose(rng, 50) for _ in range(5)])
    assert {r["n_removed"] for r in repeats.repeat_digest(docs).collect()} == {0}
    assert repeats.repeat_digest(docs.where("false")).count() == 0
