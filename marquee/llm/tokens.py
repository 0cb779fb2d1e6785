"""Words of many texts at once, as 64-bit numbers in numpy arrays.

Hashing whole Arrow string buffers costs a few nanoseconds per byte, so
operators hash a text again when they need it rather than store its hashes.
Two different words have equal hashes with a chance of about 2**-64.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

PIECE = 1 << 20
STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers; different inputs have different results."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


BASE = 0xD6E8FEB86659FD93
UP, DOWN = powers(BASE, PIECE), powers(pow(BASE, -1, 2**64), PIECE)
IS_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
CODES = np.where(IS_WHITE, np.uint64(0), mix(np.arange(1, 257, dtype=np.uint64) * STEP))
FOLDED = CODES[np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256))]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and each text's bounds in them; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def _piece_end(data: np.ndarray, bounds: np.ndarray, start: int) -> int:
    """End of a piece that doesn't cut a word."""
    end = start + PIECE
    if end >= len(data):
        return len(data)
    border = bounds[np.searchsorted(bounds, end, "right") - 1]
    white = np.flatnonzero(IS_WHITE[data[max(start, end - 4096):end]])
    cut = max(border, max(start, end - 4096) + white[-1] + 1 if len(white) else 0)
    while cut <= start:  # one word is longer than a piece
        border = bounds[np.searchsorted(bounds, end, "right")]
        white = np.flatnonzero(IS_WHITE[data[end:end + PIECE]])
        cut = min(border, end + white[0] if len(white) else len(data))
        end = min(end + PIECE, len(data))
        if not len(white) and border > end and end < len(data):
            cut = start
    return int(cut)


def word_hashes(texts: pa.Array, fold: bool = True, prefix: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and each text's bounds in them.
    ``fold`` makes A-Z equal a-z; with ``prefix``, only so many bytes of each
    word count."""
    data, bounds = text_bytes(texts)
    hashes, places = placed_words(data, bounds, fold, prefix)
    return hashes, np.searchsorted(places, bounds)


def folded_words(data: np.ndarray, bounds: np.ndarray, places: np.ndarray) -> pa.Array:
    """The words that start at ``places``, with A-Z as a-z."""
    ends = np.append(np.flatnonzero(IS_WHITE[data]), len(data))
    sizes = np.minimum(ends[np.searchsorted(ends, places)], bounds[np.searchsorted(bounds, places, "right")]) - places
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    found = data[np.repeat(places - offsets[:-1], sizes) + np.arange(offsets[-1])]
    found = np.where((found >= 65) & (found <= 90), found + 32, found).astype(np.uint8)
    return pa.Array.from_buffers(pa.binary(), len(places), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(found)])


def placed_words(data: np.ndarray, bounds: np.ndarray, fold: bool = True, prefix: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts with these bytes, and where they start."""
    codes = FOLDED if fold else CODES
    hashes, places, start = [], [], 0
    while start < len(data):
        end = _piece_end(data, bounds, start)
        piece = data[start:end]
        word = ~IS_WHITE[piece]
        first = word.copy()
        first[1:] &= ~word[:-1]
        inside = bounds[(bounds > start) & (bounds < end)] - start
        first[inside] |= word[inside]
        at = np.flatnonzero(first)
        if prefix and len(at):
            far = np.repeat(at, np.diff(at, append=len(piece))) + prefix
            piece = np.where(np.arange(at[0], len(piece)) < far, piece[at[0]:], 32)
            start, at = start + at[0], at - at[0]
        if len(at):
            up, down = (UP, DOWN) if len(piece) <= PIECE else (powers(BASE, len(piece)),
                                                              powers(pow(BASE, -1, 2**64), len(piece)))
            hashes.append(mix(np.add.reduceat(codes[piece] * up[:len(piece)], at) * down[at]))
            places.append(at + start)
        start = end
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *hashes]), np.concatenate([none.astype(np.int64), *places])


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * STEP + right)


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each place on, for as many places as have
    them.  Windows of twice the length are made from pairs, so long windows
    cost little more than short ones."""
    out, length = words, 1
    while length < n:
        step = min(length, n - length)
        out = join_hashes(out[:-step] if len(out) > step else out[:0], out[step:])
        length += step
    return out


def windows(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``n`` words that lie in one text, and each
    text's bounds in them."""
    counts = np.maximum(np.diff(bounds) - n + 1, 0)
    every = window_hashes(words, n)
    left = np.repeat(bounds[1:], np.diff(bounds))[:len(every)] - np.arange(len(every))
    return every[left >= n], np.concatenate([[0], np.cumsum(counts)])
