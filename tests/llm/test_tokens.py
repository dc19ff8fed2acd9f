"""Token ids, token files and packing against the tokenizers library and plain statements of the rules."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lossaudit.llm import packing, rank_bpe, token_files
from lossaudit.llm.tables import tokenizer_file
from lossaudit.llm.token_ids import encoder

# Made up for the tests: odd letters, special tokens, control characters and white space of all kinds.
ODD = [
    "", " ", "Hello, World!! it's  we'll", "ΟΔΟΣ Σ İstanbul ǅ", "café é́", "a\x1cb \x1f c\x85d\xa0e　f",
    "x<|endoftext|>y <|startoftext|><|EndOfText|>", "😀👍🏽 漢字かな ١٢٣ ½²", "<|endoftext|>", "'S 'T don'T", "_a_b__ 12 3.4",
    "​zero‍width \x00nul", "supercalifragilisticexpialidocious" * 30, "aaaa" * 500,
]

LIBRARY = Tokenizer.from_file(tokenizer_file())


@pytest.fixture
def library():
    return LIBRARY


def test_ids_equal_the_library(library):
    for text in ODD:
        want = library.encode(text, add_special_tokens=False).ids
        assert encoder(tokenizer_file()).encode(text).tolist() == want, text
        assert np.frombuffer(rank_bpe.codec(tokenizer_file()).encode(text), "<u4").tolist() == want, text
        assert rank_bpe.codec(tokenizer_file()).decode(want) == library.decode(want, skip_special_tokens=False)


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60))
def test_ids_equal_the_library_on_any_text(text):
    want = LIBRARY.encode(text, add_special_tokens=False).ids
    assert encoder(tokenizer_file()).encode(text).tolist() == want
    assert np.frombuffer(rank_bpe.codec(tokenizer_file()).encode(text), "<u4").tolist() == want


def test_full_store_of_words_changes_no_ids(library, monkeypatch):
    monkeypatch.setattr(rank_bpe, "STORED_STRETCHES", 3)
    codec = rank_bpe.RankBpe(tokenizer_file())
    for text in ["one two", "three four five", "one six seven eight nine one", "two"]:
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_packed_ids_come_back_whole():
    r = np.random.default_rng(1)
    for n in (0, 1, 127, 128, 129, 5000):
        for top in (1, 2, 300, 49408, 2**32 - 1):
            ids = r.integers(0, top, n, dtype=np.uint32)
            ids[::50] = r.integers(0, 2**32 - 1, len(ids[::50]), dtype=np.uint32)
            packed = token_files.pack(ids)
            assert (token_files.unpack(packed) == ids).all() and len(token_files.unpack(packed)) == n
            for a, b in ((0, 1), (100, 300), (n - 3, n), (130, 130)):
                assert token_files.unpack(packed, max(a, 0), b).tolist() == ids[max(a, 0) : b].tolist()


def rows_of(spark, texts):
    data = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(random.Random(3).sample(data, len(data)), "doc_id long, text string, ids string").repartition(3)


def test_token_files_keep_order_and_ids(spark, library, tmp_path, monkeypatch):
    texts = [*ODD, None, "one"] * 3
    token_files.write_token_files(rows_of(spark, texts), str(tmp_path / "f"), tokenizer_file())
    got = sorted(token_files.read_token_files(spark, str(tmp_path / "f")).collect())
    start = 0
    for (doc_id, at, n, ids), text in zip(got, texts, strict=True):
        want = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (at, n, bytes(ids)) == (start, len(want), want.tobytes()), doc_id
        start += n


def test_token_files_of_an_empty_table(spark, tmp_path):
    token_files.write_token_files(rows_of(spark, ["a"]).limit(0), str(tmp_path / "f"), tokenizer_file())
    assert token_files.read_token_files(spark, str(tmp_path / "f")).count() == 0


def test_encode_and_decode_columns(spark, library):
    docs = rank_bpe.decode_ids(rank_bpe.encode_texts(rows_of(spark, [*ODD, None]), tokenizer_file()), tokenizer_file())
    for row in docs.collect():
        want = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == want and row.decoded == library.decode(want, skip_special_tokens=False)


def test_tightest_window_equals_a_scan():
    r = random.Random(5)
    tree, plain = packing.OpenWindows(2048), []
    for i in range(4000):
        size = r.choice([1, 2047, 2048, r.randint(1, 2048)])
        want = min((c for c in plain if c >= size), default=None)
        assert tree.tightest(size) == want
        if want is not None and r.random() < 0.6:
            tree.take(want)
            plain.remove(want)
        elif i % 2:
            tree.add(size, i)
            plain.append(size)


def test_each_id_lies_in_one_piece_and_windows_are_full(spark, library):
    texts = [*ODD, None, "word " * 5000, *("text of some length " * k for k in range(1, 300, 7))]
    pieces = packing.pack_documents(rows_of(spark, texts), tokenizer_file(), group_ids=9000).collect()
    ids, windows = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(ids.setdefault(p.doc_id, b"")) // 4 and len(p.ids) == 4 * p.length
        ids[p.doc_id] += bytes(p.ids)
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for i, text in enumerate(texts):
        assert ids[i] == np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
    padding = 0
    for parts in windows.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
        padding += 0 if end & (end - 1) == 0 else 2048 - end
    assert padding < 0.2 * sum(len(x) // 4 for x in ids.values())


def test_pieces_leave_in_short_batches_without_copies_of_their_ids():
    lengths = [1 + i % 7 for i in range(1200)]
    ids = bytearray(np.arange(sum(lengths), dtype="<u4").tobytes())
    group = [(i, 0, n, n) for i, n in enumerate(lengths)]
    batches = list(packing.in_batches(group, np.zeros(1200, np.int64), [0] * 1200, ids))
    assert [b.num_rows for b in batches] == [500, 500, 200]
    assert b"".join(x for b in batches for x in b["ids"].to_pylist()) == ids
    assert [len(x) // 4 for b in batches for x in b["ids"].to_pylist()] == lengths
    held = pa.py_buffer(ids)
    assert all(held.address <= b["ids"].buffers()[2].address < held.address + held.size for b in batches)
