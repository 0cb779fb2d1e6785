"""Which tokens of two tokenizers stand for the same stretch of text.

Both tokenizers encode the same bytes.  Where a token of each ends at the same
byte, the text is cut, and the tokens between two cuts form a group: each of one
side is linked with each of the other.  Links that many documents share show
how one vocabulary translates into the other.

A batch of documents is merged in lockstep: one numpy array holds the places of
all documents in both token lists and moves them forward together.  Finished
documents leave the array.  Long ones enter it in several pieces that start at
cuts, so none of them keeps the others waiting.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import text_of
from marquee.sources.storage import new_path, publish

BYTES_AT_ONCE = 1_500_000
PIECE = 1000
TRIED = 32

# How byte-level vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary:
    itself if it prints, else the next one from 256 on."""
    prints = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    rest = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteLevel:
    """A byte-level BPE vocabulary (tokenizers' JSON format).  Names of special
    tokens inside a text are plain text."""

    def __init__(self, file: bytes):
        letters = byte_letters()
        spec = json.loads(file)
        special = {t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if i not in special}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token
        # Ids are in the order of the merges, so they serve as ranks.
        self.model = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.model.encode_ordinary(" " + text) for text in texts]


class Pieces:
    """A SentencePiece vocabulary that puts a space before the text."""

    def __init__(self, file: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=file)
        self.tokens = [self.bytes_of(i) for i in range(self.model.get_piece_size())]

    def bytes_of(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@lru_cache(maxsize=2)
def vocabularies(byte_level: bytes, pieces: bytes) -> tuple:
    """Both vocabularies, the bytes of their tokens, and ids as text with the
    three signs that may follow: ``,`` then ``|`` (first) or ``;`` (second)."""
    both = ByteLevel(byte_level), Pieces(pieces)
    most = max(len(v.tokens) for v in both)
    signed = pa.array([f"{i}{sign}".encode() for i in range(most) for sign in ",|;"], pa.binary())
    return both, [pa.array(v.tokens, pa.binary()) for v in both], signed


def flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in lists], dtype=np.int64)])
    return np.fromiter(chain.from_iterable(lists), np.int64, bounds[-1]), bounds


def piece_starts(ends_a: np.ndarray, ends_b: np.ndarray, bounds_a: np.ndarray, bounds_b: np.ndarray):
    """Where the lockstep merge starts in both lists: at each document, and in
    long ones at the first cut after every ``PIECE`` tokens, if one is near."""
    marks = np.concatenate([np.arange(a + PIECE, b - TRIED, PIECE) for a, b in zip(bounds_a, bounds_a[1:])] or [bounds_a[:0]])
    near = marks[:, None] + np.arange(TRIED)
    meets = np.minimum(np.searchsorted(ends_b, ends_a[near]), max(len(ends_b) - 1, 0))
    shared = ends_b[meets] == ends_a[near] if len(marks) else np.zeros((0, TRIED), bool)
    row, first = np.flatnonzero(shared.any(1)), shared.argmax(1)[shared.any(1)]
    starts_a = np.concatenate([bounds_a[:-1], near[row, first] + 1])
    starts_b = np.concatenate([bounds_b[:-1], meets[row, first] + 1])
    starts_a, at = np.unique(starts_a, return_index=True)
    return starts_a, starts_b[at]


def merge(ends_a: np.ndarray, ends_b: np.ndarray, bounds_a: np.ndarray, bounds_b: np.ndarray):
    """Groups ``(first a, end a, first b, end b)`` and links ``(a, b)`` of all
    documents, as places in the two lists.

    ``ends_*`` are the bytes at which tokens end, counted through all documents,
    none of which is empty.
    """
    a, b = piece_starts(ends_a, ends_b, bounds_a, bounds_b)
    last = np.append(a[1:], len(ends_a))
    # first a, first b of the open group; a, b now; where a stops
    state = np.stack([a, b, a, b, last])
    groups, links = [np.zeros((4, 0), np.int64)], [np.zeros((2, 0), np.int64)]
    while state.shape[1]:
        end_a, end_b = ends_a[state[2]], ends_b[state[3]]
        cut = end_a == end_b
        state[2] += end_a <= end_b
        state[3] += end_b <= end_a
        if cut.any():
            from_a, from_b, to_a, to_b, _ = state[:, cut]
            wide = to_b - from_b
            sizes = (to_a - from_a) * wide
            group = np.repeat(np.arange(len(sizes)), sizes)
            at = np.arange(len(group)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            groups.append(np.stack([from_a, to_a, from_b, to_b]))
            links.append(np.stack([from_a[group] + at // wide[group], from_b[group] + at % wide[group]]))
            state[:2, cut] = state[2:4, cut]
            state = state[:, state[2] < state[4]]
    groups = np.hstack(groups)
    return groups[:, np.argsort(groups[0])], np.hstack(links)


def align(texts: list[str], first: tuple, second: tuple, signed: pa.Array) -> list[dict]:
    """For each text: tokens of both sides, groups and links counted, the
    groups' checksum, and its distinct linked id pairs with how often each
    occurs.  ``first`` and ``second`` are vocabularies with their tokens' bytes."""
    none = {"n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups_sha256": "", "a": [], "b": [], "times": []}
    out = [none] * len(texts)
    want = [b" " + t.encode() for t in texts]
    encoded = [v.encode(texts) for v, _ in (first, second)]
    sides = []
    for lists, (_, tokens) in zip(encoded, (first, second)):
        ids, bounds = flat(lists)
        data = tokens.take(pa.array(ids))
        ends = np.frombuffer(data.buffers()[1], np.int32)[:len(ids) + 1].astype(np.int64)
        sides.append((ids, bounds, ends, memoryview(data.buffers()[2] or b"").cast("B")))
    same = [i for i, text in enumerate(want) if len(text) > 1 and all(
        data[ends[bounds[i]]:ends[bounds[i + 1]]] == text for _, bounds, ends, data in sides)]
    if not same:
        return out
    if len(same) < len(texts):
        for i, found in zip(same, align([texts[i] for i in same], first, second, signed)):
            out[i] = found
        return out
    (ids_a, bounds_a, ends_a, _), (ids_b, bounds_b, ends_b, _) = sides
    groups, (link_a, link_b) = merge(ends_a[1:], ends_b[1:], bounds_a, bounds_b)

    # The groups as text: tokens of both sides in the order of the groups.
    from_a, to_a, from_b, to_b = groups
    written = np.empty(len(ids_a) + len(ids_b), np.int64)
    place_a = np.arange(len(ids_a)) + np.repeat(from_b, to_a - from_a)
    place_b = np.arange(len(ids_b)) + np.repeat(to_a, to_b - from_b)
    written[place_a], written[place_b] = 3 * ids_a, 3 * ids_b
    written[place_a[to_a - 1]] += 1
    written[place_b[to_b - 1]] += 2
    text = signed.take(pa.array(written))
    ends = np.frombuffer(text.buffers()[1], np.int32)[bounds_a + bounds_b]
    data = memoryview(text.buffers()[2])

    doc = np.searchsorted(bounds_a, link_a, "right") - 1
    pairs, times = np.unique(doc << 44 | ids_a[link_a] << 22 | ids_b[link_b], return_counts=True)
    borders = np.searchsorted(pairs >> 44, np.arange(len(texts) + 1))
    pair_a, pair_b = (pairs >> 22 & 0x3FFFFF).astype(np.int32), (pairs & 0x3FFFFF).astype(np.int32)
    n_links = np.bincount(doc, minlength=len(texts))
    n_groups = np.diff(np.searchsorted(from_a, bounds_a))
    for i in range(len(texts)):
        own = slice(borders[i], borders[i + 1])
        out[i] = {"n_a": bounds_a[i + 1] - bounds_a[i], "n_b": bounds_b[i + 1] - bounds_b[i], "n_groups": n_groups[i],
                  "n_links": n_links[i], "groups_sha256": hashlib.sha256(data[ends[i]:ends[i + 1] - 1]).hexdigest(),
                  "a": pair_a[own], "b": pair_b[own], "times": times[own].astype(np.int32)}
    return out


LINKS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, a array<int>, b array<int>, times array<int>"


def linked_documents(docs: DataFrame, folder: str | None = None, byte_level: str = "byte_bpe_50k.json",
                     pieces: str = "piece_bpe_32k.model", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, place, n_a, n_b, n_groups, n_links, groups_sha256, a, b,
    times)`` of every row: token ids ``a[i]`` and ``b[i]`` are linked
    ``times[i]`` times.  ``place`` is different for every row.

    ``groups_sha256`` is of the groups written as ``a1,a2|b1;a3|b2,b3``.  Texts
    that are null or empty, or that a tokenizer doesn't keep byte by byte, have
    no tokens, zeros and an empty checksum.  The tokenizers' files are read
    from ``folder`` (by default the environment's ``TOKENIZER_DIR``) and sent
    to the executors.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    files = []
    for name in (byte_level, pieces):
        with open(os.path.join(folder, name), "rb") as file:
            files.append(file.read())
    shared = docs.sparkSession.sparkContext.broadcast(files)
    slim = docs.select(F.col(doc_id).alias("doc_id"), text_of(text).alias("text"))
    kind = f"doc_id {slim.schema['doc_id'].dataType.simpleString()}, place long, {LINKS}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, tokens, signed = vocabularies(*shared.value)
        place = TaskContext.get().partitionId() << 40
        for batch in batches:
            size = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False), dtype=np.int64)
            starts = np.unique(np.searchsorted(size // BYTES_AT_ONCE, np.unique(size // BYTES_AT_ONCE)))
            for start, end in zip(starts, [*starts[1:], len(size)]):
                part = batch.slice(start, end - start)
                found = pa.RecordBatch.from_pylist(
                    align(part["text"].to_pylist(), *zip(both, tokens), signed),
                    pa.schema([(c, pa.list_(pa.int32()) if c in ("a", "b", "times") else pa.string() if c == "groups_sha256" else pa.int64())
                               for c in [x.split()[0] for x in LINKS.split(", ")]]))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(np.arange(place, place + len(part))), *found.columns],
                    ["doc_id", "place", *found.schema.names])
                place += len(part)

    return slim.mapInArrow(run, kind)


def pair_counts(linked: DataFrame) -> DataFrame:
    """``(a, b, n_docs, best)`` of every linked id pair: documents that link it,
    and whether no other pair of the same ``a`` is in more."""
    pairs = (linked.select(F.explode(F.arrays_zip("a", "b")).alias("pair")).groupBy("pair.a", "pair.b")
             .agg(F.count("*").alias("n_docs")))
    pairs = publish(pairs, new_path(linked.sparkSession, "token-pairs"))
    most = pairs.groupBy("a").agg(F.max("n_docs").alias("most"))  # a row for each id of the vocabulary
    return pairs.join(F.broadcast(most), "a").select("a", "b", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))


def score_links(linked: DataFrame, counts: DataFrame, sent_pairs: int = 4_000_000) -> DataFrame:
    """``linked`` with ``n_best`` (links that are the best of their ``a``) and
    ``count_sum`` (documents of each link, added up) in place of the pairs.

    The pairs in most documents, at most ``sent_pairs``, are sent to all tasks;
    the others are looked up by a join.
    """
    level = F.floor(F.log2("n_docs")).cast("int")
    sizes = {r[0]: r[1] for r in counts.groupBy(level).count().collect()}
    least = min((k for k in range(max(sizes, default=0) + 2) if sum(n for j, n in sizes.items() if j >= k) <= sent_pairs))
    sent = counts.where(F.col("n_docs") >= 1 << least).toArrow()
    keys = sent["a"].to_numpy().astype(np.int64) << 32 | sent["b"].to_numpy()
    order = np.argsort(keys)
    best = sent["best"].to_numpy()
    shared = linked.sparkSession.sparkContext.broadcast((keys[order], np.where(best, -1, 1)[order] * sent["n_docs"].to_numpy()[order]))
    plain = [c for c in linked.columns if c not in ("a", "b", "times")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, docs = shared.value
        for batch in batches:
            a, b, times = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("a", "b", "times"))
            sizes = pc.list_value_length(batch["a"]).to_numpy()
            row = np.repeat(np.arange(len(sizes)), sizes)
            pair = a << 32 | b
            at = np.minimum(np.searchsorted(keys, pair), max(len(keys) - 1, 0))
            known = keys[at] == pair if len(keys) else np.zeros(len(pair), bool)
            value = np.where(known, docs[at], 0) if len(keys) else np.zeros(len(pair), np.int64)
            total = [np.bincount(row, x, minlength=len(sizes)).astype(np.int64) for x in (times * (value < 0), times * np.abs(value))]
            rest = np.concatenate([[0], np.cumsum(np.bincount(row[~known], minlength=len(sizes)))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in plain), *map(pa.array, total),
                 *(pa.ListArray.from_arrays(rest, x[~known].astype(np.int32)) for x in (a, b, times))],
                [*plain, "n_best", "count_sum", "a", "b", "times"])

    kind = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in linked.schema if f.name in plain)
    found = linked.mapInArrow(run, f"{kind}, n_best long, count_sum long, a array<int>, b array<int>, times array<int>")
    if not least:
        return found.drop("a", "b", "times")
    found = publish(found, new_path(linked.sparkSession, "token-links"))
    rest = (found.select("place", F.explode(F.arrays_zip("a", "b", "times")).alias("pair")).select("place", "pair.*")
            .join(counts.where(F.col("n_docs") < 1 << least), ["a", "b"]).groupBy("place")
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
                 F.sum(F.col("times") * F.col("n_docs")).alias("more_sum")))
    return found.join(rest, "place", "left").select(
        *plain, (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"))
