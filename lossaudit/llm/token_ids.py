"""Token ids of whole texts by the tokenizers library, fast enough for a large corpus.

The library spends most of its time on normalising and splitting. A tokenizer that lower-cases and
splits at white space gives every stretch between white space the same ids wherever it stands, so
each task asks the library once per distinct stretch and joins the stored ids.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer, pre_tokenizers

# Python's split() also cuts at these four control characters, which are no white space to the library.
SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")
STORED_STRETCHES = 400_000


def lowered(text: str) -> str:
    """Canonical composition, then lower case letter by letter (a final sigma gets no form of its own)."""
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


class WordSplitter:
    """Cuts a lower-cased stretch of text into words.

    Letters too new for Python's own Unicode tables are left to the library's normaliser and splitter.
    """

    def __init__(self, whole: Tokenizer, pattern: str):
        self.whole, self.pattern = whole, regex.compile(pattern)

    def words(self, stretch: str) -> list[str]:
        if stretch.isalpha() and stretch.isascii():
            return [stretch]
        if not is_latin(stretch) and any(unicodedata.category(c) == "Cn" for c in stretch):
            stretch = self.whole.normalizer.normalize_str(stretch)
            return [stretch[a:b] for _, (a, b) in self.whole.pre_tokenizer.pre_tokenize_str(stretch)]
        return self.pattern.findall(stretch)


def is_latin(text: str) -> bool:
    if text.isascii():
        return True
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


class TokenIds:
    """Encodes texts to little-endian 32-bit ids, equal to ``encode(text, add_special_tokens=False)``.

    Texts that hold a special token or an unusual separator, and all texts of a tokenizer that
    doesn't lower-case and split at white space, go through the library whole.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.whole = Tokenizer.from_file(path)
        self.whole.no_truncation()
        self.whole.no_padding()
        self.special = [t["content"] for t in spec["added_tokens"]]
        steps = [s["type"] for s in (spec["normalizer"] or {}).get("normalizers", [])]
        splits = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        self.by_stretch = (
            steps == ["NFC", "Replace", "Lowercase"] and splits[0].get("behavior") == "Removed"
            and bool(spec["model"].get("end_of_word_suffix")))
        if self.by_stretch:
            self.splitter = WordSplitter(self.whole, splits[0]["pattern"]["Regex"])
            vocab, suffix = self.whole.get_vocab(), spec["model"]["end_of_word_suffix"]
            self.ends_word = np.zeros(max(vocab.values()) + 1, bool)
            self.ends_word[[i for token, i in vocab.items() if token.endswith(suffix)]] = True
            self.model = Tokenizer(self.whole.model)
            self.model.pre_tokenizer = pre_tokenizers.Sequence([
                pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.stored: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        if not self.by_stretch or any(s in text for s in (*SEPARATORS, *self.special)):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4")
        stretches = lowered(text).split()
        if missing := set(stretches).difference(self.stored):
            if len(self.stored) > STORED_STRETCHES:
                self.stored.clear()
                missing = set(stretches)
            self.learn(missing)
        return np.frombuffer(b"".join(map(self.stored.__getitem__, stretches)), "<u4")

    def learn(self, stretches: set[str]) -> None:
        """Has the library encode the new words of new stretches together, joined by spaces.

        A word is a stretch too, so ``word,`` and ``word.`` need it encoded once.
        """
        parts = {s: self.splitter.words(s) for s in stretches}
        new = list({w for words in parts.values() for w in words if w not in self.stored})
        ids = np.array(self.model.encode_batch_fast([" ".join(new)], add_special_tokens=False)[0].ids, "<u4")
        ends = [0, *(4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()]
        raw = ids.tobytes()
        self.stored.update((w, raw[a:b]) for w, a, b in zip(new, ends, ends[1:], strict=False))
        self.stored.update((s, b"".join(map(self.stored.__getitem__, words))) for s, words in parts.items() if words != [s])


@lru_cache(maxsize=2)
def encoder(path: str) -> TokenIds:
    """One encoder per Python worker, kept between tasks."""
    return TokenIds(path)
