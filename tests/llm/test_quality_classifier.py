import random

from marquee.llm.quality_classifier import rate, train
from tests.llm.rows import corpus, odd_texts, prose


def graded(rng, grade):
    """Made-up text: poor texts have marks, the worst hold one of few words."""
    w = prose(rng, rng.randint(40, 120)).split()
    if grade == 1:
        w = [x + rng.choice(["%%", "##", ""]) for x in w]
    if grade == 0:
        for _ in range(4):
            w[rng.randrange(len(w))] = rng.choice(["vile", "foul", "rotten"])
    return " ".join(w)


def test_held_out_grades_are_told_apart(spark):
    rng = random.Random(7)
    grades = [rng.choice([0, 1, 2, 2]) for _ in range(1200)]
    texts = [graded(rng, g) for g in grades] + odd_texts()
    docs = corpus(spark, texts, extra=True)
    ratings = spark.createDataFrame([(i, g) for i, g in enumerate(grades[:800])] + [(None, 1), (3, None), (4, 3), (5, -1)],
                                    "doc_id long, grade int")
    rows = {r["doc_id"]: r for r in rate(docs, train(docs, ratings, 3)).collect()}
    assert len(rows) == len(texts)
    assert all(0 <= r["p_top"] <= 1 and r["p_top"] <= r["expected_grade"] <= 2 for r in rows.values())
    held = range(800, 1200)
    right = sum((rows[i]["p_top"] >= 0.5) == (grades[i] == 2) for i in held)
    assert right >= 0.95 * len(held)
    means = [sum(rows[i]["expected_grade"] for i in held if grades[i] == g) / sum(grades[i] == g for i in held)
             for g in range(3)]
    assert means == sorted(means)


def test_no_ratings_and_no_documents(spark):
    docs = corpus(spark, odd_texts())
    none = spark.createDataFrame([], "doc_id long, grade int")
    model = train(docs, none, 3)
    assert rate(docs, model).select("p_top").distinct().count() == 1
    assert rate(docs.where("false"), model).count() == 0
