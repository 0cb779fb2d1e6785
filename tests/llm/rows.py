"""Small corpora built by the tests.  All texts are made up."""

from __future__ import annotations

import random
import re

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "vo", "sha", "ne") for b in ("n", "st", "ra", "li", "do", "")]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def odd_texts() -> list[str | None]:
    """Texts that operators must survive."""
    return [None, "", " \t\n", "one", "two words", "a b c a b c", " nbsp wide", "é" * 50, "x\ny\nx\n\n", "🙂 🙂 🙂 🙂"]


def corpus(spark, texts, sources=("web", "books", None, "news"), extra: bool = False):
    """A documents table; ``extra`` adds columns named like working columns."""
    rows = [(i, t, "en", sources[i % len(sources)], None if t is None else len(t)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, COLUMNS)
    if extra:
        for name in ("row", "key", "size", "host", "run", "copies", "kept", "words"):
            df = df.selectExpr("*", f"'mine' as `{name}`")
    return df
