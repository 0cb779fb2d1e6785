"""Short codes for vectors.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry in the codebook of its position.  Codebooks are learned by
rounds of assigning all parts and moving every entry to the mean of its parts.

All arithmetic is on whole numbers, so codes and codebooks don't depend on how
Spark deals the rows.  In a task, the distinct parts of a batch form a trie,
one level for each dimension.  A depth-first walk carries the distances to all
entries that the shared beginning of a branch has gathered, so what parts have
in common is computed once.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.vectors import matrix, width_of

FEW = 8
AT_ONCE = 4096


def distinct_parts(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different rows in lexicographic order, and each row's place there."""
    order = np.lexsort(parts.T[::-1])
    new = np.ones(len(parts), bool)
    new[1:] = (parts[order[1:]] != parts[order[:-1]]).any(1)
    place = np.empty(len(parts), np.int64)
    place[order] = np.cumsum(new) - 1
    return parts[order[new]], place


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part and the squared distance, the lower index
    winning ties.  ``parts`` are distinct and in lexicographic order."""
    best, error = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    width = parts.shape[1]

    def finish(rows: np.ndarray, shared: np.ndarray, of: np.ndarray, depth: int):
        """Leaves: add what the dimensions from ``depth`` on contribute."""
        tail = entries[:, depth:]
        square = (tail**2).sum(1)
        for i in range(0, len(rows), AT_ONCE):
            at = rows[i:i + AT_ONCE]
            rest = parts[at, depth:]
            total = shared[of[i:i + AT_ONCE]] + square - 2 * (rest @ tail.T) + (rest**2).sum(1)[:, None]
            best[at] = total.argmin(1)
            error[at] = total[np.arange(len(at)), best[at]]

    branches = [(0, len(parts), 0, np.zeros(len(entries)))]
    while branches:
        low, high, depth, so_far = branches.pop()
        if high - low <= FEW or depth == width:
            finish(np.arange(low, high), so_far[None, :], np.zeros(high - low, np.int64), depth)
            continue
        column = parts[low:high, depth]
        starts = np.flatnonzero(np.diff(column, prepend=column[0] - 1))
        sizes = np.diff(starts, append=high - low)
        shared = so_far + (column[starts][:, None] - entries[:, depth]) ** 2
        child = np.repeat(np.arange(len(starts)), sizes)
        thin = np.flatnonzero(sizes[child] <= FEW)
        finish(low + thin, shared, child[thin], depth + 1)
        branches += [(low + starts[c], low + starts[c] + sizes[c], depth + 1, shared[c])
                     for c in np.flatnonzero(sizes > FEW)[::-1]]
    return best, error


class Codebooks:
    """``entries[part, index]`` are the whole-number components of an entry;
    components of vectors are multiplied by ``scale`` and rounded down."""

    def __init__(self, entries: np.ndarray, scale: int):
        self.entries, self.scale = entries, scale

    def cut(self, vectors: np.ndarray) -> np.ndarray:
        """Parts of each vector in whole numbers, as ``[part, row]``."""
        return cut(vectors, len(self.entries), self.scale)

    def checksum(self) -> str:
        return hashlib.sha256(",".join(str(int(x)) for x in self.entries.ravel()).encode()).hexdigest()


def cut(vectors: np.ndarray, n_parts: int, scale: int) -> np.ndarray:
    width = -(-vectors.shape[1] // n_parts)
    # Sums of squares up to 2**53 are exact in double precision.
    most = math.isqrt(2**50 // max(width, 1))
    whole = np.clip(np.floor(vectors * scale), -most, most)
    whole = np.pad(whole, ((0, 0), (0, width * n_parts - vectors.shape[1])))
    return whole.reshape(len(vectors), n_parts, width).transpose(1, 0, 2)


def learn_codebooks(df: DataFrame, n_parts: int = 4, n_entries: int = 256, rounds: int = 4, scale: int = 1024,
                    vec_id: str = "vec_id", vector: str = "embedding") -> Codebooks:
    """Codebooks from all vectors of ``df``, starting with the parts of those
    with the smallest ids (equal ids: the smaller vector first).

    Null vectors and vectors with a null or non-finite component don't count.
    Shorter vectors go on with zeros.  Components count up to about 8,000 in
    size for parts of 16 dimensions (more for fewer), larger ones as that
    much.  An empty table gives codebooks without entries.  Only the codebooks
    and one sum for each entry and task leave the executors.
    """
    width = width_of(df, vector)
    slim = df.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"))
    usable = F.col("vector").isNotNull() & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    first = slim.where(usable).orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(n_entries).toArrow()
    entries = cut(matrix(first["vector"], width)[1], n_parts, scale)
    part_width = entries.shape[2]
    names = [f"x{i}" for i in range(part_width)]
    kind = ", ".join(f"{name} long" for name in ["part", "entry", "n", *names])
    for _ in range(rounds if len(first) else 0):
        shared = df.sparkSession.sparkContext.broadcast(entries)

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            books = shared.value
            total = np.zeros((*books.shape[:2], 1 + part_width))
            for batch in batches:
                for book, parts, into in zip(books, cut(matrix(batch["vector"], width)[1], n_parts, scale), total):
                    parts, place = distinct_parts(parts)
                    weight = np.bincount(place, minlength=len(parts))
                    best, _ = nearest_entries(parts, book)
                    weighted = np.column_stack([weight, parts * weight[:, None]])
                    for i, column in enumerate(weighted.T):
                        into[:, i] += np.bincount(best, column, minlength=len(book))
            used = np.argwhere(total[:, :, 0] > 0)
            rows = np.column_stack([used, total[used[:, 0], used[:, 1]]]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in rows.T], ["part", "entry", "n", *names])

        moved = (slim.select("vector").mapInArrow(sums, kind).groupBy("part", "entry")
                 .agg(*(F.sum(c).alias(c) for c in ["n", *names])).toArrow())
        rows = np.column_stack([moved[c].to_numpy() for c in ["part", "entry", "n", *names]])
        entries = entries.copy()
        entries[rows[:, 0], rows[:, 1]] = rows[:, 3:] // rows[:, 2:3]
        shared.unpersist()
    return Codebooks(entries, scale)


def encode(df: DataFrame, books: Codebooks, vector: str = "embedding") -> DataFrame:
    """Rows of ``df`` with ``codes`` (entry of each part, in order) and
    ``code_error`` (squared distance between the vector and its entries, in
    whole numbers) in place of the vector.  Rows without a vector of finite
    numbers are left out.  Own columns of those two names are replaced."""
    width = width_of(df, vector)
    rest = [c for c in df.columns if c not in (vector, "codes", "code_error")]
    slim = df.select(F.struct(*rest, F.lit(0).alias("_")).alias("row"), F.col(vector).alias("vector"))
    shared = df.sparkSession.sparkContext.broadcast(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        for batch in batches:
            usable, vectors = matrix(batch["vector"], width)
            codes = np.zeros((len(vectors), len(books.entries)), np.int32)
            errors = np.zeros(len(vectors), np.int64)
            for i, parts in enumerate(books.cut(vectors) if len(vectors) else []):
                parts, place = distinct_parts(parts)
                best, error = nearest_entries(parts, books.entries[i])
                codes[:, i] = best[place]
                errors += error[place]
            bounds = np.arange(len(codes) + 1, dtype=np.int32) * codes.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch["row"].filter(pa.array(usable)), pa.ListArray.from_arrays(bounds, codes.ravel()), pa.array(errors)],
                ["row", "codes", "code_error"])

    out = slim.mapInArrow(run, f"row {slim.schema['row'].dataType.simpleString()}, codes array<int>, code_error long")
    return out.select(*(F.col("row").getField(c).alias(c) for c in rest), "codes", "code_error")
