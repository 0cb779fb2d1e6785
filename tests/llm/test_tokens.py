import random

import numpy as np
import pyarrow as pa

from marquee.llm import tokens
from tests.llm.rows import odd_texts, prose, words_of


def check(texts):
    """Equal words, and only those, have equal hashes; each text has its own."""
    hashes, bounds = tokens.word_hashes(pa.array(texts, pa.string()), fold=False)
    expected = [w for t in texts for w in words_of(t)]
    assert list(np.diff(bounds)) == [len(words_of(t)) for t in texts]
    assert len(set(zip(expected, hashes.tolist()))) == len(set(expected)) == len(set(hashes.tolist()))


def test_hashes_match_words(monkeypatch):
    rng = random.Random(1)
    texts = odd_texts() + [prose(rng, rng.randint(0, 60)) for _ in range(50)]
    check(texts)
    check([])
    for piece in (1, 7, 64):  # pieces shorter than words and texts
        monkeypatch.setattr(tokens, "PIECE", piece)
        check(texts)


def test_folding_prefixes_and_slices():
    both = tokens.word_hashes(pa.array(["Abc abc ÉA éa"]))[0]
    assert both[0] == both[1] and both[2] != both[3]
    stems = tokens.word_hashes(pa.array(["x", " walking walked walk "]).slice(1), prefix=4)[0]
    assert len(set(stems.tolist())) == 1


def test_windows_match_tuples():
    rng = random.Random(2)
    texts = odd_texts() + [prose(rng, n) for n in (3, 34, 35, 36, 90)] * 2
    for n in (1, 2, 3, 5, 35):
        hashes, bounds = tokens.windows(*tokens.word_hashes(pa.array(texts), fold=False), n)
        expected = [[tuple(w[i:i + n]) for i in range(len(w) - n + 1)] for w in map(words_of, texts)]
        assert list(np.diff(bounds)) == list(map(len, expected))
        flat = sum(expected, [])
        assert len(set(zip(flat, hashes.tolist()))) == len(set(flat)) == len(set(hashes.tolist()))
