import random
from collections import Counter

from marquee.llm.quality_rules import clean_documents, host_verdicts, judged, measured
from tests.llm.rows import corpus, odd_texts, prose, words_of


def measures(text):
    w = words_of(text)
    lines = [x for x in (text or "").split("\n") if words_of(x)]
    windows = Counter(zip(w, w[1:], w[2:]))
    covered = {k for i in range(len(w) - 2) if windows[tuple(w[i:i + 3])] > 1 for k in (i, i + 1, i + 2)}
    return (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len(covered))


def test_measures_match_a_plain_count(spark):
    rng = random.Random(3)
    texts = odd_texts() + [prose(rng, n) for n in (5, 60, 400, 5000)] + [
        "w " * 100, "a b c d " * 30, "x | y # z\n" * 20 + prose(rng, 50), "a b a b a b c", "a\n" * 9]
    texts += ["\n".join(rng.choice(["a b", "c", " ", "a  b"]) for _ in range(30)) for _ in range(20)]
    rows = measured(corpus(spark, texts, extra=True)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        got = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
        assert got == measures(texts[r["row"]["doc_id"]]), texts[r["row"]["doc_id"]]


def test_host_verdicts_tighten_limits_but_spare_clean_documents(spark):
    rng = random.Random(5)
    clean = [prose(rng, 80) for _ in range(60)]
    junk = [" ".join(w + "%" for w in prose(rng, 80).split()) for _ in range(40)]
    slight = prose(rng, 80).replace(" ", " # ", 7)  # 7 symbols in 87 words: under the limit, over half of it
    texts = [(t, "good") for t in clean[:50] + [slight]] + [(t, "bad") for t in clean[50:] + junk + [slight]] + [
        (junk[0], "new")]
    docs = spark.createDataFrame([(i, t, s) for i, (t, s) in enumerate(texts)], "doc_id long, text string, source string")
    rows = measured(docs)
    hosts = {r["host"]: r for r in host_verdicts(rows).collect()}
    assert hosts["bad"]["host_failed"] and not hosts["good"]["host_failed"]
    assert hosts["new"]["host_rate"] < 1  # one document alone doesn't fix the rate
    kept = {r["row"]["doc_id"]: r["kept"] for r in judged(rows, host_verdicts(rows)).collect()}
    assert all(kept[i] == (t in clean or (t == slight and s == "good")) for i, (t, s) in enumerate(texts))


def test_clean_documents_keep_their_columns(spark):
    rng = random.Random(6)
    docs = corpus(spark, odd_texts() + [prose(rng, 100)], extra=True)
    out = clean_documents(docs)
    assert out.columns == docs.columns
    assert [r["doc_id"] for r in out.collect()] == [len(odd_texts())]
    assert clean_documents(docs.where("false")).count() == 0
