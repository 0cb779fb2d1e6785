import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from marquee.llm.token_alignment import linked_documents, pair_counts, score_links
from tests.llm.rows import corpus, odd_texts, prose


def spans(tokens):
    end = 0
    for i, piece in tokens:
        end += len(piece)
        yield i, end


def plain_groups(text, first, second):
    """Groups by walking through both token lists, or none."""
    if not text:
        return []
    letters = {}
    for b in range(256):
        letters[b] = chr(b) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174 else None
    free = iter(range(256, 512))
    back = {(c or chr(next(free))): b for b, c in letters.items()}
    a = [(i, bytes(back[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = []
    for i in second.encode(text):
        piece = second.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
    if any(b"".join(x for _, x in side) != (" " + text).encode() for side in (a, b)):
        return []
    a, b = list(spans(a)), list(spans(b))
    cuts = sorted({e for _, e in a} & {e for _, e in b})
    out, low = [], 0
    for cut in cuts:
        out.append(([i for i, e in a if low < e <= cut], [i for i, e in b if low < e <= cut]))
        low = cut
    return out


def plain(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    groups = [plain_groups(t, first, second) for t in texts]
    links = [[(x, y) for a, b in g for x in a for y in b] for g in groups]
    docs = Counter(pair for own in links for pair in set(own))
    most = defaultdict(int)
    for (a, _), n in docs.items():
        most[a] = max(most[a], n)
    out = {}
    for i, (g, own) in enumerate(zip(groups, links)):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        out[i] = (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(own),
                  hashlib.sha256(text.encode()).hexdigest() if g else "",
                  sum(docs[p] == most[p[0]] for p in own), sum(docs[p] for p in own))
    return out


TEXTS = odd_texts() + [
    "The quick brown fox doesn't jump over 1234 lazy dogs.", " leading  and   inner    spaces ", "tabs\tand\r\nlines\n\n",
    "<|endoftext|> <s> </s> <unk> <0x41>", "Zażółć gęślą jaźń", "数据处理 と 言語", "a▁b", "é ﬁ ½", "﻿mark", "x" * 3000,
    " " * 500, "-" * 700 + "=" * 700]


@pytest.mark.parametrize("sent", [4_000_000, 40, 0])
def test_equals_a_plain_walk_through_both_token_lists(spark, sent):
    rng = random.Random(5)
    texts = TEXTS + [prose(rng, rng.randint(1, 60)) for _ in range(60)] + [prose(rng, 9000)] + ["the same words"] * 30
    docs = corpus(spark, texts, extra=True).repartition(4)
    linked = linked_documents(docs).checkpoint()
    rows = score_links(linked, pair_counts(linked), sent).collect()
    names = ("n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum")
    assert {r["doc_id"]: tuple(r[c] for c in names) for r in rows} == plain(texts)
    assert len(rows) == len(texts)


def test_empty_and_repeated_rows(spark):
    docs = corpus(spark, ["a b", None])
    none = linked_documents(docs.where("false")).checkpoint()
    assert score_links(none, pair_counts(none)).count() == 0
    twice = linked_documents(docs.union(docs)).checkpoint()
    rows = score_links(twice, pair_counts(twice), 0).collect()
    assert sorted((r["doc_id"], r["n_a"], r["count_sum"]) for r in rows) == [(0, 2, 4), (0, 2, 4), (1, 0, 0), (1, 0, 0)]
