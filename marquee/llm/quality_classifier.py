"""Quality classifier for graded ratings.

A cumulative-link model: one weight for each hashed feature of the text gives
a document's score, and ordered thresholds part the scores into grades.  The
weights are shared by all grades, so a rating of 1 also teaches what parts 2
from 0.  The model gives the expected grade and the chance of reaching a
grade, by which documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tokens import mix, text_bytes, word_hashes

BUCKETS = 1 << 18
PREFIXES = (5, 7)
MARKS = b"#*$%&|<>!?=+_~^@"


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of each text, each once, and each text's bounds in
    them: its words with A-Z as a-z, the words' beginnings (so that forms of
    one stem have something in common), and in steps of a tenth the share of
    repeated words and the number of marks per word."""
    words, bounds = word_hashes(texts)
    stems = [word_hashes(texts, prefix=n)[0] + np.uint64(n) for n in PREFIXES]
    data, ends = text_bytes(texts)
    found = []
    for a, b, i, j in zip(bounds, bounds[1:], ends, ends[1:]):
        own = np.unique(words[a:b])
        text = data[i:j].tobytes()
        marks = len(text) - len(text.translate(None, MARKS))
        shape = [int(10 * (1 - len(own) / max(b - a, 1))), 100 + min(20, 10 * marks // max(int(b - a), 1))]
        found.append(np.unique(np.concatenate([own, *(s[a:b] for s in stems), mix(np.array(shape, np.uint64) + np.uint64(7))]) % np.uint64(BUCKETS)))
    sizes = [len(f) for f in found]
    return np.concatenate([np.zeros(0, np.uint64), *found]).astype(np.int64), np.cumsum([0, *sizes])


def _sigmoid(x):
    return 0.5 * (1 + np.tanh(x / 2))


class OrdinalModel:
    """Weights, with the thresholds between neighbouring grades in order."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds

    def scores(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(self.weights[ids], dtype=np.float64)])
        return sums[bounds[1:]] - sums[bounds[:-1]]

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """Chance that the grade is 1 or more, 2 or more, and so on."""
        return _sigmoid(scores[:, None] - self.thresholds[None, :])


def fit(ids: np.ndarray, bounds: np.ndarray, grades: np.ndarray, n_grades: int, steps: int = 150, rate: float = 0.1,
        ridge: float = 1e-3, min_texts: int = 4) -> OrdinalModel:
    """Fit by gradient steps on all rows (Adam).  Features in fewer than
    ``min_texts`` texts have weight 0."""
    rows = np.repeat(np.arange(len(grades)), np.diff(bounds))
    known = np.bincount(ids, minlength=BUCKETS)[ids] >= min_texts
    ids, rows = ids[known], rows[known]
    names, ids = np.unique(ids, return_inverse=True)
    m, n = len(names), max(len(grades), 1)
    shares = np.clip([(grades < k).mean() if len(grades) else 0.5 for k in range(1, n_grades)], 0.01, 0.99)
    start = np.maximum.accumulate(np.log(shares / (1 - shares)) + 0.01 * np.arange(n_grades - 1))
    state = np.concatenate([np.zeros(m), start[:1], np.log(np.maximum(np.diff(start), 0.01))])
    first, second = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, steps + 1):
        gaps = np.exp(state[m + 1:])
        cuts = state[m] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(rows, state[ids], minlength=len(grades))
        below = _sigmoid(np.concatenate([[-np.inf], cuts, [np.inf]])[None, :] - score[:, None])
        slope = below * (1 - below)
        at = np.arange(len(grades))
        chance = np.maximum(below[at, grades + 1] - below[at, grades], 1e-12)
        up, low = slope[at, grades + 1] / chance, slope[at, grades] / chance
        by_cut = np.array([low[grades == k].sum() - up[grades == k - 1].sum() for k in range(1, n_grades)]) / n
        tail = np.cumsum(by_cut[::-1])[::-1]
        grad = np.concatenate([np.bincount(ids, (up - low)[rows], minlength=m) / n + ridge * state[:m], tail[:1],
                               tail[1:] * gaps])
        first, second = 0.9 * first + 0.1 * grad, 0.999 * second + 0.001 * grad**2
        state -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    weights = np.zeros(BUCKETS)
    weights[names] = state[:m]
    return OrdinalModel(weights, state[m] + np.concatenate([[0.0], np.cumsum(np.exp(state[m + 1:]))]))


def train(docs: DataFrame, ratings: DataFrame, n_grades: int, max_rows: int = 8000, doc_id: str = "doc_id",
          text: str = "text") -> OrdinalModel:
    """Fit to documents rated in ``ratings`` (``doc_id``, ``grade`` from 0).

    At most ``max_rows`` ratings are used, picked by hash of the id; their
    features are fitted on the Spark driver.  Null ratings and grades outside 0 to
    ``n_grades - 1`` are left out.
    Without any rating, all grades below the top are held unlikely or likely
    alike and the weights are 0.
    """
    rated = (ratings.where(F.col("doc_id").isNotNull() & F.col("grade").between(0, n_grades - 1)).select("doc_id", "grade").distinct()
             .orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(max_rows))
    known = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(F.broadcast(rated), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, bounds = features(batch["text"])
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["grade"].cast(pa.int32()), lists],
                                             ["doc_id", "grade", "ids"])

    kind = f"doc_id {known.schema['doc_id'].dataType.simpleString()}, grade int, ids array<int>"
    sample = known.mapInArrow(run, kind).toArrow().sort_by("doc_id")
    lists = sample["ids"].combine_chunks()
    sizes = np.array([len(x) for x in lists], np.int64)
    return fit(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), np.concatenate([[0], np.cumsum(sizes)]),
               sample["grade"].to_numpy().astype(np.int64), n_grades)


def rate(docs: DataFrame, model: OrdinalModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, expected_grade, p_top)`` of every row; a null text is
    empty.  ``p_top`` is the chance of the highest grade."""
    slim = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast((model.weights.astype(np.float32), model.thresholds))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = OrdinalModel(*shared.value)
        for batch in batches:
            tails = own.tails(own.scores(*features(batch["text"])))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(tails.sum(1)), pa.array(tails[:, -1])],
                                             ["doc_id", "expected_grade", "p_top"])

    kind = f"doc_id {slim.schema['doc_id'].dataType.simpleString()}, expected_grade double, p_top double"
    return slim.mapInArrow(run, kind)
