"""Find benchmark items inside documents.

An item counts as found in a document that has at least ``containment`` of
the item's five-word shingles; a shorter item is one shingle of its own
length.  Items are short and documents long, so the
two are not compared as sets: each item is represented by its shingles of
smallest hash (a MinHash sketch), which are looked up among all shingles of
each document.  Items are parted by size, and the sketch of a size class is
just longer than the number of shingles that the largest item of the class
may miss.  So a document that contains an item shares a shingle with its
sketch, and none is overlooked.  Each pair found is then verified on all
shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import text_of
from marquee.llm.tokens import windows, word_hashes

SHINGLE = 5
CONTAINMENT = 0.8
BLOCK_BYTES = 32 << 20


class ItemIndex:
    """Sketches and shingles of one block of items."""

    def __init__(self, texts: pa.Array, containment: float):
        self.containment = containment
        words, starts = word_hashes(texts)
        sizes = np.minimum(np.diff(starts), SHINGLE)
        self.shingles: dict[int, np.ndarray] = {}
        self.sketches: list[tuple[int, np.ndarray, np.ndarray]] = []  # words in a shingle, sketches, their items
        for n in np.unique(sizes[sizes > 0]).tolist():
            shingles, bounds = windows(words, starts, n)
            keys, owners = [], []
            for i in np.flatnonzero(sizes == n).tolist():
                s = self.shingles[i] = np.unique(shingles[bounds[i]:bounds[i + 1]])
                largest = (1 << len(s).bit_length()) - 1
                sketch = s[:int(largest * (1 - containment) + 1e-9) + 1]
                keys.append(sketch)
                owners.append(np.full(len(sketch), i))
            keys, owners = np.concatenate(keys), np.concatenate(owners)
            order = np.argsort(keys, kind="stable")
            self.sketches.append((n, keys[order], owners[order]))

    def search(self, texts: pa.Array) -> list[tuple[int, int, float]]:
        """(text, item, containment) of each pair at or above the threshold."""
        words, starts = word_hashes(texts)
        return [x for n, keys, owners in self.sketches for x in self._found(*windows(words, starts, n), keys, owners)]

    def _found(self, shingles: np.ndarray, bounds: np.ndarray, keys: np.ndarray, owners: np.ndarray) -> list[tuple[int, int, float]]:
        if not len(shingles):
            return []
        first = np.searchsorted(keys, shingles)
        hits = np.flatnonzero(keys[np.minimum(first, len(keys) - 1)] == shingles)
        last = np.searchsorted(keys, shingles[hits], "right")
        counts = last - first[hits]
        text = np.repeat(np.searchsorted(bounds, hits, "right") - 1, counts)
        place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first[hits], counts)
        found, before, own = [], -1, None
        for t, i in np.unique(np.stack([text, owners[place]], 1), axis=0):
            if t != before:
                before, own = t, np.unique(shingles[bounds[t]:bounds[t + 1]])
            item = self.shingles[i]
            share = np.isin(item, own, assume_unique=True).sum() / len(item)
            if share >= self.containment:
                found.append((int(t), int(i), float(share)))
        return found


def item_blocks(items: DataFrame, text: str, item_id: str) -> Iterator[pa.Table]:
    """The items in blocks of bounded size, for any number of items."""
    total = items.agg(F.sum(F.octet_length(text_of(text)))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    for b in range(blocks):
        part = items.where(F.pmod(F.xxhash64(item_id, text), F.lit(blocks)) == b)
        yield part.select(F.col(item_id).alias("item_id"), F.col(text).alias("text")).toArrow()


def contained_items(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    item_id: str = "item_id", item_text: str = "text", containment: float = CONTAINMENT) -> DataFrame:
    """``(doc_id, item_id, containment)``: each item found in each document.

    Repeated documents or items give repeated rows.  A null text is empty.
    An item without words is found nowhere.
    """
    slim = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = (f"doc_id {slim.schema['doc_id'].dataType.simpleString()}, "
            f"item_id {items.schema[item_id].dataType.simpleString()}, containment double")
    found = None
    for block in item_blocks(items, item_text, item_id):
        part = slim.mapInArrow(_pairs(docs.sparkSession.sparkContext.broadcast(block), containment), kind)
        found = part if found is None else found.unionAll(part)
    return found


def _pairs(block, containment: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(block.value["text"].combine_chunks(), containment)
        for batch in batches:
            pairs = index.search(batch["text"])
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].take(pa.array([t for t, _, _ in pairs], pa.int64())),
                block.value["item_id"].combine_chunks().take(pa.array([i for _, i, _ in pairs], pa.int64())),
                pa.array([c for _, _, c in pairs], pa.float64())], ["doc_id", "item_id", "containment"])
    return run


def without_items(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", containment: float = CONTAINMENT) -> DataFrame:
    """The rows of ``docs`` in which no item is found."""
    at = docs.columns.index(text)
    for block in item_blocks(items, item_text, item_id):
        docs = docs.mapInArrow(_clean(docs.sparkSession.sparkContext.broadcast(block), containment, at), docs.schema)
    return docs


def _clean(block, containment: float, at: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(block.value["text"].combine_chunks(), containment)
        for batch in batches:
            keep = np.ones(batch.num_rows, bool)
            keep[[t for t, _, _ in index.search(batch.column(at))]] = False
            yield batch.filter(pa.array(keep))
    return run
