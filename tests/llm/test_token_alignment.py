"""Aligned tokens against a plain comparison of all byte ranges."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lossaudit.llm import token_alignment
from lossaudit.llm.tables import tokenizer_file

A, B = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
# Made up for the test; the last ones are spelled differently by one side, or hold no token.
TEXTS = ["The the tokenizers tokenize tokens.", "The the tokenizers tokenize tokens.", "  two  spaces\n\tand tabs ", "Straße, café, naïve – 梦想 😀😀", "a",
         "<|endoftext|> and </s> are text here", "x" * 300 + " the " * 400, "\x00\x01 odd", "▁ piece mark", "", None, " "]


def ranges(ids, sizes):
    ends = np.cumsum([sizes(i) for i in ids]).tolist()
    return list(zip(ids, [0, *ends], ends))


def plain(text):
    """(tokens a, tokens b, groups, links) by comparing every two tokens, or None."""
    a_model, b_model = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    a_model.encode_special_tokens = True
    letters = {c: bytes([b]) for c, b in token_alignment.byte_letters().items()}
    a_raw = lambda i: b"".join(letters[c] for c in a_model.id_to_token(i))
    b_raw = lambda i: bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode()
    a, b, raw = a_model.encode(" " + (text or ""), add_special_tokens=False).ids, b_model.encode(text or ""), (" " + (text or "")).encode()
    if not text or b"".join(map(a_raw, a)) != raw or b"".join(map(b_raw, b)) != raw:
        return None
    x, y = ranges(a, lambda i: len(a_raw(i))), ranges(b, lambda i: len(b_raw(i)))
    ends = sorted({e for _, _, e in x} & {e for _, _, e in y})
    group = lambda tokens, lo, hi: ",".join(str(i) for i, s, e in tokens if lo <= s and e <= hi)
    groups = [f"{group(x, lo, hi)}|{group(y, lo, hi)}" for lo, hi in zip([0, *ends], ends)]
    return a, b, groups, [(i, j) for i, s, e in x for j, t, f in y if s < f and t < e]


def expected(texts):
    found = [plain(t) for t in texts]
    count, highest = Counter(p for f in found if f for p in set(f[3])), defaultdict(int)
    for (a, _), n in count.items():
        highest[a] = max(highest[a], n)
    return [(len(f[0]), len(f[1]), len(f[2]), len(f[3]), sum(count[p] == highest[p[0]] for p in f[3]), sum(count[p] for p in f[3]),
             hashlib.sha256(";".join(f[2]).encode()).hexdigest()) if f else (0, 0, 0, 0, 0, 0, "") for f in found]


@pytest.mark.parametrize("blocks", [1, 25])
def test_alignment_equals_a_comparison_of_all_ranges(spark, blocks):
    texts = TEXTS * 2 + ["the tokens"] * 30
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, block string")
    got = {r[0]: tuple(r)[1:] for r in token_alignment.token_alignment(docs.repartition(blocks), A, B).collect()}
    assert [got[i] for i in range(len(texts))] == expected(texts)


def test_empty_table_and_repeated_or_missing_ids(spark):
    docs = spark.createDataFrame([(1, "same text"), (1, "same text"), (None, "same text")], "doc_id long, text string")
    assert token_alignment.token_alignment(docs.limit(0), A, B).count() == 0
    got = token_alignment.token_alignment(docs, A, B).collect()
    assert sorted(r.doc_id or 0 for r in got) == [0, 1, 1] and {r.count_sum / r.n_links for r in got} == {3}


def test_planes_hold_every_number_of_links():
    r = np.random.default_rng(3)
    rows = sorted({(int(p), int(d)) for p, d in zip(r.integers(0, 4, 9000) ** 3, r.integers(0, 4096, 9000))})
    pairs, places, times = (np.array(x) for x in zip(*((p, d, 1 + (p * d) % 37) for p, d in rows)))
    found, n_docs, each = token_alignment.planes(pairs, places, times)
    got = []
    for pair, n, some in zip(found, n_docs, each):
        plane, place = token_alignment.set_bits(some)
        total = np.bincount(place, 1 << plane, minlength=4096)
        assert n == np.count_nonzero(total)
        got += [(pair, d, total[d]) for d in np.flatnonzero(total)]
    assert got == list(zip(pairs, places, times)) and any(len(p) == token_alignment.PLANE_BYTES for p in each[0])
