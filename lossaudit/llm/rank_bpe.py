"""Byte-pair encoding and decoding over contiguous rank arrays.

A word is held as two short arrays: its parts, and for every part the rank of the merge with the next
one. The smallest rank is found by scanning, the boundary behind it is deleted, and the ranks on both
sides are looked up anew. For words of a few letters this beats a heap or linked list. A word's ids
depend on nothing else, so each task works a distinct stretch of text out once and keeps the result.
"""

from __future__ import annotations

import json
import re
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .tables import each_text, read_table, tokenizer_file
from .token_ids import SEPARATORS, WordSplitter, lowered

STORED_STRETCHES = 400_000
NO_MERGE = 1 << 62
pack_ids = [struct.Struct(f"<{n}I").pack for n in range(16)]


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level tokenizers write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


BYTE_LETTERS = byte_letters()


def as_byte_letters(word: str) -> str:
    return word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(BYTE_LETTERS)


class RankBpe:
    """Encoder and decoder for tokenizer files that lower-case text and mark the ends of words."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, steps = spec["model"], (spec["normalizer"] or {}).get("normalizers", [])
        splits = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        if model["type"] != "BPE" or [s["type"] for s in steps] != ["NFC", "Replace", "Lowercase"] or splits[0].get("behavior") != "Removed":
            raise ValueError(f"{path} is no lower-casing byte-pair tokenizer that splits at white space")
        self.vocab, self.end = model["vocab"], model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_at = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.splitter = WordSplitter(Tokenizer.from_file(path), splits[0]["pattern"]["Regex"])
        self.tokens = {i: t for t, i in self.vocab.items()} | {i: t for t, i in self.special.items()}
        # Pair of ids -> rank and merged id in one number, so that the least number is the least rank.
        self.merges: dict[int, int] = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[self.vocab[a] << 32 | self.vocab[b]] = rank << 32 | self.vocab[a + b]
        self.stored: dict[str, bytes] = {}

    def word_ids(self, word: str) -> list[int]:
        """Ids of one word, given in the tokenizer's byte letters."""
        whole = self.vocab.get(word + self.end)
        if whole is not None and len(word) == 1:
            return [whole]
        parts = [*map(self.vocab.__getitem__, word[:-1]), self.vocab[word[-1] + self.end]]
        rank_of = self.merges.get
        ranks = [rank_of(a << 32 | b, NO_MERGE) for a, b in zip(parts, parts[1:], strict=False)]
        while ranks:
            least = min(ranks)
            if least == NO_MERGE:
                break
            i = ranks.index(least)
            parts[i] = merged = least & 0xFFFFFFFF
            if merged == whole:
                return [merged]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank_of(parts[i - 1] << 32 | merged, NO_MERGE)
            if i < len(ranks):
                ranks[i] = rank_of(merged << 32 | parts[i + 1], NO_MERGE)
        return parts

    def stretch(self, text: str) -> bytes:
        """Ids of lower-cased text as little-endian 32-bit numbers."""
        out = []
        for word in self.splitter.words(text):
            ids = self.stored.get(word)  # a word is a stretch too, and often known
            if ids is None:
                parts = self.word_ids(as_byte_letters(word))
                ids = self.stored[word] = pack_ids[len(parts)](*parts) if len(parts) < len(pack_ids) else np.array(parts, "<u4").tobytes()
            out.append(ids)
        return out[0] if len(out) == 1 else b"".join(out)

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return b"".join(
                np.array([self.special[p]], "<u4").tobytes() if p in self.special else self.encode(p)
                for p in self.special_at.split(text))
        text = lowered(text)
        # Where a text holds a character that only Python takes for white space, nothing is cut in advance.
        stretches = re.split(r"[^\S\x1c-\x1f]+", text) if any(s in text for s in SEPARATORS) else text.split()
        for s in set(stretches).difference(self.stored):
            if len(self.stored) >= STORED_STRETCHES:
                break
            self.stored[s] = self.stretch(s)
        else:
            return b"".join(map(self.stored.__getitem__, stretches))
        self.stored.clear()
        here = {s: self.stretch(s) for s in set(stretches)}
        return b"".join(map(here.__getitem__, stretches))

    def decode(self, ids: list[int]) -> str:
        """The tokens joined by one space, special ones included; unknown ids are left out."""
        try:
            return " ".join(map(self.tokens.__getitem__, ids))
        except KeyError:
            return " ".join(self.tokens[i] for i in ids if i in self.tokens)


@lru_cache(maxsize=2)
def codec(path: str) -> RankBpe:
    """One codec per Python worker, kept between tasks."""
    return RankBpe(path)


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Adds the token ids of every whole text as array<int>; a null or empty text gets an empty array.

    A column already named as ``ids`` says is replaced; all others stay.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        each = [codec(tokenizer).encode(t) for t in each_text(texts)]
        ends = np.cumsum([0, *(len(x) // 4 for x in each)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(each), np.int32)))

    return docs.withColumn(ids, encode(F.col(text).cast("string")))


def decode_ids(docs: DataFrame, tokenizer: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Adds the text that the ids stand for; null or no ids give an empty text."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        texts = codec(tokenizer)
        ends = np.cumsum([0, *lists.value_lengths().fill_null(0).to_pylist()]).tolist()
        ids = lists.flatten()  # without the ids of null lists
        return pa.array([texts.decode(ids.slice(a, b - a).to_numpy(zero_copy_only=False).tolist()) for a, b in zip(ends, ends[1:], strict=False)], pa.string())

    return docs.withColumn(decoded, decode(F.col(ids)))


def run_rank_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes and decodes every document; reports token counts and digests of ids and decoded text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    both = decode_ids(encode_texts(docs, tokenizer_file()), tokenizer_file())
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
