"""Nearest neighbours by cosine, searched through a forest of random-projection
trees.

Each tree splits the vectors in half level by level, along one random direction
for each level, and its leaves hold vectors that lie close together.  A query
visits leaves through one priority queue for all trees: whenever it goes down
one side of a split, the other side waits in the queue with the squared
distance to it.  Its cosine with every vector of a visited leaf is then computed
exactly.

How many leaves a query visits is measured, not guessed: for some queries the
true neighbours are found by comparing all vectors, and the number is set so
that the wanted share of them is found.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.columns import spread_key
from marquee.llm.vectors import matrix
from marquee.sources.storage import new_path, publish

ROWS_A_SPLIT = 32
NEAR = 1e-5


def scaled(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors that aren't zero, each times a power of two that keeps squares
    in range (no digit is lost), and which rows those are."""
    most = np.abs(vectors).max(1, initial=0)
    vectors, most = vectors[most > 0], most
    return np.ldexp(vectors, -np.frexp(most[most > 0])[1][:, None]), most > 0


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors**2).sum(1))[:, None]


class Forest:
    """Trees of equal depth with numbered leaves."""

    def __init__(self, width: int, depth: int, n_trees: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.depth, self.n_trees = depth, n_trees
        self.directions = np.zeros((width, 0))
        for _ in range(n_trees):  # at right angles, as far as the width allows
            own = [np.linalg.qr(rng.normal(size=(width, width)))[0] for _ in range(-(-depth // max(width, 1)))]
            self.directions = np.hstack([self.directions, *own])[:, :self.directions.shape[1] + depth]
        self.splits = np.zeros((n_trees, 1 << depth))

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Place of each vector along all directions, as ``[row, tree, level]``."""
        return (vectors @ self.directions).reshape(len(vectors), self.n_trees, self.depth)

    def fit(self, places: np.ndarray):
        """Split each node at the median of its rows.  A node's number is 1 at
        the top and doubles at each level, plus 1 on the upper side."""
        for tree in range(self.n_trees):
            node = np.ones(len(places), np.int64)
            for level in range(self.depth):
                at = places[:, tree, level]
                order = np.lexsort([at, node])
                nodes, starts, sizes = np.unique(node[order], return_index=True, return_counts=True)
                self.splits[tree, nodes] = at[order][starts + (sizes - 1) // 2]
                node = 2 * node + (at > self.splits[tree, node])

    def leaves(self, places: np.ndarray) -> np.ndarray:
        """Leaf of each row in each tree, numbered through all trees."""
        node = np.ones(places.shape[:2], np.int64)
        for level in range(self.depth):
            node = 2 * node + (places[:, :, level] > self.splits[np.arange(self.n_trees), node])
        return node - (1 << self.depth) + np.arange(self.n_trees) * (1 << self.depth)

    def visits(self, place: np.ndarray) -> Iterator[int]:
        """All leaves, those a query should visit first in front."""
        place, splits, depth = place.tolist(), self.splits, self.depth
        queue = [(0.0, tree, 1, 0) for tree in range(self.n_trees)]
        while queue:
            far, tree, node, level = heapq.heappop(queue)
            while level < depth:
                gap = place[tree][level] - splits[tree, node]
                side = gap > 0
                heapq.heappush(queue, (far + gap * gap, tree, 2 * node + (not side), level + 1))
                node, level = 2 * node + side, level + 1
            yield node - (1 << depth) + tree * (1 << depth)


def _rows(batch: pa.RecordBatch | pa.Table, width: int):
    """Ids and vectors of a batch that take part in the search."""
    usable, vectors = matrix(batch["vector"], width)
    vectors, kept = scaled(vectors)
    usable[np.flatnonzero(usable)[~kept]] = False
    return batch.filter(pa.array(usable)), vectors


def fit_forest(rows: DataFrame, n_rows: int, width: int, n_trees: int, leaf_rows: int, sample_rows: int) -> Forest:
    """Trees for ``n_rows`` vectors.  Splits are medians over about
    ``sample_rows`` rows, of which only the places along the directions are
    fetched."""
    most = max(1, min(n_rows // leaf_rows, sample_rows // ROWS_A_SPLIT))
    forest = Forest(width, most.bit_length() - 1, n_trees)
    if not forest.depth:
        return forest

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, vectors = _rows(batch, width)
            flat = forest.project(unit(vectors)).reshape(len(vectors), -1).astype(np.float32)
            bounds = np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1]
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(bounds, flat.ravel())], ["places"])

    share = min(1.0, sample_rows / n_rows)
    sample = rows.where(spread_key("id", "vector") <= int(share * 2**62)).mapInArrow(places, "places array<float>")
    flat = sample.toArrow()["places"].combine_chunks().flatten().to_numpy()
    forest.fit(flat.reshape(-1, n_trees, forest.depth).astype(np.float64))
    return forest


def visits_needed(rows: DataFrame, queries: DataFrame, n_queries: int, forest: Forest, width: int, k: int, recall: float,
                  tried: int) -> int:
    """Leaves to visit so that ``recall`` of the true ``k`` nearest are found,
    measured on about ``tried`` queries against all rows."""
    share = min(1.0, tried / max(n_queries, 1))
    some, own = _rows(queries.where(spread_key("id", "vector") <= int(share * 2**62)).toArrow(), width)
    if not len(own) or not forest.depth:
        return forest.n_trees << forest.depth
    shared = rows.sparkSession.sparkContext.broadcast((some["id"].combine_chunks(), unit(own)))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, wanted = shared.value
        score, leaf = np.zeros((len(wanted), 0)), np.zeros((len(wanted), 0, forest.n_trees), np.int64)
        for batch in batches:
            batch, vectors = _rows(batch, width)
            vectors = unit(vectors)
            found = wanted @ vectors.T
            for q, at in enumerate(pc.index_in(ids, value_set=batch["id"]).to_pylist()):
                if at is not None:
                    found[q, at] = -2
            score = np.hstack([score, found])
            leaf = np.hstack([leaf, np.broadcast_to(forest.leaves(forest.project(vectors)), (len(wanted), *found.shape[1:], forest.n_trees))])
            top = np.argsort(-score, axis=1)[:, :k]
            score, leaf = np.take_along_axis(score, top, 1), np.take_along_axis(leaf, top[:, :, None], 1)
        q, at = np.nonzero(score > -2)
        bounds = np.arange(len(q) + 1, dtype=np.int32) * forest.n_trees
        yield pa.RecordBatch.from_arrays(
            [pa.array(q), pa.array(score[q, at]), pa.ListArray.from_arrays(bounds, leaf[q, at].ravel())],
            ["query", "score", "leaves"])

    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "leaves")
    true = (rows.mapInArrow(best, "query long, score double, leaves array<long>")
            .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).collect())
    homes: dict[int, list[set[int]]] = {}
    for r in true:
        homes.setdefault(r["query"], []).append(set(r["leaves"]))
    needed = []
    for q, place in enumerate(forest.project(unit(own))):
        missing = homes.get(q, [])
        for n, leaf in enumerate(forest.visits(place), 1):
            if not missing:
                break
            left = [home for home in missing if leaf not in home]
            needed += [n] * (len(missing) - len(left))
            missing = left
    return int(np.quantile(needed, recall, method="higher")) if needed else 1


def closest(points: pa.Table, queries: pa.Table, width: int, k: int) -> pa.Table:
    """Exact ``k`` nearest points of each query, ties to the smaller id."""
    points = points.take(pc.sort_indices(points["id"]))
    vectors, wanted = (scaled(matrix(t["vector"], width)[1])[0] for t in (points, queries))
    names = pa.chunked_array([*points["id"].chunks, *queries["id"].chunks]).combine_chunks().dictionary_encode()
    names = names.indices.to_numpy()
    own, asked = names[:len(points)], names[len(points):]
    length, long = (np.sqrt((v**2).sum(1)) for v in (vectors, wanted))
    rough = (vectors / length[:, None]).astype(np.float32)
    found = []
    for i in range(0, len(wanted), 256):
        part = slice(i, i + 256)
        near = (wanted[part] / long[part, None]).astype(np.float32) @ rough.T
        near[asked[part, None] == own] = -2
        least = np.partition(near, -k, axis=1)[:, -k] if len(own) > k else np.full(len(near), -1.5)
        q, p = np.nonzero((near >= least[:, None] - NEAR) & (near > -1.5))
        score = np.concatenate([np.zeros(0)] + [
            (wanted[i + q[j:j + 65536]] * vectors[p[j:j + 65536]]).sum(1) for j in range(0, len(q), 65536)])
        score /= long[i + q] * length[p]
        order = np.lexsort([p, -score, q])
        q, p, score = q[order], p[order], score[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        found.append((i + q[rank < k], p[rank < k], score[rank < k]))
    q, p, score = (np.concatenate(x) for x in zip(*found))
    return pa.table({"query_id": queries["id"].take(pa.array(q)), "id": points["id"].take(pa.array(p)), "score": score})


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = 0.95, n_trees: int = 2,
                       leaf_rows: int = 1024, sample_rows: int = 1 << 18, tried: int = 256, vec_id: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, <vec_id>, score)``: the ``k`` vectors with the
    largest cosine found for each row of ``queries``, nearest first, ties to
    the smaller id, the query's own id left out.

    ``recall`` is the share of true neighbours to find; ``tried`` queries
    measure what that takes.  ``sample_rows`` bounds the rows that shape the
    trees; all rows are in them.  Vectors that are null or zero or hold a null
    or non-finite component take no part, nor do null ids.  Shorter vectors go
    on with zeros.  A repeated id counts once, with its best score.  An empty
    table gives no rows.

    Leaves with many vectors or many visiting queries are split, so near
    copies of one vector don't meet in one task.
    """
    def slim(df: DataFrame) -> DataFrame:
        return df.where(F.col(vec_id).isNotNull()).select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"))

    rows, asked = slim(vectors), slim(queries)
    size = F.max(F.size("vector"))
    (n_rows, width), (n_queries, other) = (df.agg(F.count("vector"), size).first() for df in (rows, asked))
    width = max(width or 0, other or 0)
    forest = fit_forest(rows, n_rows, width, n_trees, leaf_rows, sample_rows)
    n_visits = visits_needed(rows, asked, n_queries, forest, width, k, recall, tried)
    if not forest.depth:
        n_visits = 1  # each tree is one leaf that holds everything

    def route(visiting: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch, own = _rows(batch, width)
                places = forest.project(unit(own))
                if visiting:
                    leaves = [leaf for place in places for leaf, _ in zip(forest.visits(place), range(n_visits))]
                else:
                    leaves = forest.leaves(places).ravel()
                bounds = np.arange(len(own) + 1) * (len(leaves) // max(len(own), 1))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], batch["vector"], pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(leaves, pa.int32()))],
                    ["id", "vector", "leaves"])
        return run

    def routed(df: DataFrame, visiting: bool) -> DataFrame:
        kind = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)
        return df.mapInArrow(route(visiting), f"{kind}, leaves array<int>")

    def parts(df: DataFrame, name: str) -> DataFrame:
        """In how many parts each leaf's rows are dealt."""
        return (df.select(F.explode("leaves").alias("leaf")).groupBy("leaf")
                .agg(F.ceil(F.count("*") / (8 * leaf_rows)).cast("int").alias(name)))

    points = routed(rows, False)
    visitors = publish(routed(asked, True), new_path(rows.sparkSession, "visits"))
    # One row for each leaf, of which sample_rows bounds the number.
    leaves = F.broadcast(publish(parts(points, "point_parts").join(parts(visitors, "query_parts"), "leaf"),
                                 new_path(rows.sparkSession, "leaves")))

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one part of its own side, to meet all of the other."""
        return (df.withColumn("key", spread_key("id", "vector")).select("id", "vector", "key", F.explode("leaves").alias("leaf"))
                .join(leaves, "leaf")
                .withColumn(own, F.pmod(F.col("key"), F.col(own)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .select("leaf", "point_parts", "query_parts", "id", "vector"))

    meet = ["leaf", "point_parts", "query_parts"]

    def compare(points: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(points) or not len(queries):
            return pa.table({"query_id": queries["id"][:0], "id": points["id"][:0], "score": pa.array([], pa.float64())})
        return closest(points, queries, width, k)

    types = [df.schema["id"].dataType.simpleString() for df in (asked, rows)]
    found = (dealt(points, "point_parts", "query_parts").groupBy(*meet)
             .cogroup(dealt(visitors, "query_parts", "point_parts").groupBy(*meet))
             .applyInArrow(compare, f"query_id {types[0]}, id {types[1]}, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(vec_id), "score"))
