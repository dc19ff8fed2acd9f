"""Which tokens of one tokenizer stand where another puts its own, counted by inverted pair bitmaps.

Both tokenizers cut the same bytes, so two tokens are linked where their bytes overlap. Documents are
dealt into blocks. For every linked pair of ids, a block holds bit planes over its documents: plane k has
the documents whose number of such links has bit k set. The planes' union is the pair's document bitmap;
its set bits count the documents, the planes' weighted bits the links. A plane is stored as a list of
places while that is shorter.

Only the pairs' document counts are summed over the corpus. They go back to the blocks, where the planes,
read as postings, add each pair's score to its documents.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from .tables import read_table, rows, tokenizer_file, written

BLOCK_DOCS, BLOCK_PAIRS = 4096, 4_000_000
PLANE_BYTES = BLOCK_DOCS // 8
SLICE_CHARS = 1_000_000
STORED_STRETCHES = 400_000
STRETCH_ENDS = re.compile(r"(?<=\S)(?= )")
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it prints, else one from 256 up."""
    printing = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printing]
    return {chr(b): b for b in printing} | {chr(256 + i): b for i, b in enumerate(others)}


class Side:
    """The bytes of every id of a tokenizer, and its ids as text before each of the marks that may follow them."""

    def __init__(self, tokens: list[bytes], group_end: str):
        self.tokens = tokens
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.inside = np.array([f"{i}," for i in range(len(tokens))], object)
        self.last = np.array([f"{i}{group_end}" for i in range(len(tokens))], object)

    def spells(self, ids: list[int], raw: bytes) -> bool:
        return b"".join(map(self.tokens.__getitem__, ids)) == raw


def run_places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places starts[0], starts[0] + 1, ... of runs of these sizes, one run after the other."""
    until = np.cumsum(sizes)
    return np.arange(until[-1] if len(until) else 0) + np.repeat(starts - until + sizes, sizes)


class Aligner:
    """A byte-level tokenizer (a) and one of word pieces (b), the latter putting a space before each text.

    Both always cut between a visible character and a space. So a text is a row of stretches, each from one
    such cut to the next, and every distinct stretch is aligned once and its links are stored.
    """

    def __init__(self, a_file: str, b_file: str):
        self.a_model = Tokenizer.from_file(a_file)
        self.a_model.encode_special_tokens = True
        self.b_model = SentencePieceProcessor(model_file=b_file)
        letters = byte_letters()
        with open(a_file, encoding="utf-8") as f:
            added = {t["id"]: t["content"].encode() for t in json.load(f)["added_tokens"]}
        vocabulary = {i: t for t, i in self.a_model.get_vocab().items()}
        a = [added.get(i) or bytes(letters[c] for c in vocabulary.get(i, "")) for i in range(max(vocabulary) + 1)]
        pieces = [self.b_model.id_to_piece(i) for i in range(self.b_model.get_piece_size())]
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError(f"{b_file} has pieces that reach over a space")
        b = [bytes([int(p[3:5], 16)]) if self.b_model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a, self.b = Side(a, "|"), Side(b, ";")
        self.space = [self.b_model.piece_to_id("▁")]  # what a single space at the end of a text becomes
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.groups: list[str] = []  # of each stretch
        self.counts, self.links = np.empty((0, len(COUNTS)), np.int64), np.empty(0, np.int64)
        self.starts = np.empty(0, np.int64)  # of each stretch's links

    def align(self, texts: list[str]) -> tuple[list[tuple], np.ndarray, np.ndarray]:
        """Counts and group digest of each text; and for each link the number of its text, and its ids as a << 24 | b."""
        if len(self.numbers) > STORED_STRETCHES:
            self.forget()
        cut = [STRETCH_ENDS.split(" " + t) if t else [] for t in texts]
        self.learn([s for s in dict.fromkeys(chain.from_iterable(cut)) if s not in self.numbers])
        found: list[tuple] = []
        each = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(cut)), np.int64)
        until = np.cumsum([len(c) for c in cut])
        sums = np.concatenate([np.zeros((1, len(COUNTS)), np.int64), np.cumsum(self.counts[each], axis=0)])
        misspelled = np.concatenate([[0], np.cumsum(self.counts[each, 0] == 0)])
        kept, at = np.ones(len(each), bool), 0
        for end in until.tolist():
            if end == at or misspelled[end] > misspelled[at]:
                kept[at:end] = False
                found.append((0, 0, 0, 0, ""))
            else:
                shown = "".join(map(self.groups.__getitem__, each[at:end].tolist()))[:-1]
                found.append((*(sums[end] - sums[at]).tolist(), hashlib.sha256(shown.encode()).hexdigest()))
            at = end
        some = each[kept]
        sizes = self.counts[some, 3]
        of_text = np.repeat(np.arange(len(texts)), np.diff(until, prepend=0))[kept]
        return found, np.repeat(of_text, sizes), self.links[run_places(self.starts[some], sizes)]

    def learn(self, new: list[str]) -> None:
        """Aligns new stretches, each beginning with a space; one that a side spells differently gets no tokens."""
        raw = [s.encode() for s in new]
        a_ids = [e.ids for e in self.a_model.encode_batch_fast(new, add_special_tokens=False)] if new else []
        b_ids = [ids or self.space for ids in self.b_model.encode([s[1:] for s in new], num_threads=1)]
        spelled = [i for i in range(len(new)) if self.a.spells(a_ids[i], raw[i]) and self.b.spells(b_ids[i], raw[i])]
        counts, groups = np.zeros((len(new), len(COUNTS)), np.int64), [""] * len(new)
        links = np.empty(0, np.int64)
        if spelled:
            a, b = (np.fromiter(chain.from_iterable(ids[i] for i in spelled), np.int64) for ids in (a_ids, b_ids))
            a_ends, b_ends = np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b])
            text_ends = np.cumsum([len(raw[i]) for i in spelled])
            # Between two neighbouring ends of any kind lies one token of each side, and all overlaps are found so.
            ends = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
            common = ends[1:][ends[1:] == ends[:-1]]
            ends = ends[np.diff(ends, prepend=0) > 0]
            links = a[np.searchsorted(a_ends, ends)] << 24 | b[np.searchsorted(b_ends, ends)]
            for k, x in enumerate((a_ends, b_ends, common, ends)):
                counts[spelled, k] = np.diff(np.searchsorted(x, text_ends, side="right"), prepend=0)
            shown, at = self.shown(a, b, a_ends, b_ends, common), 0
            for i, n in zip(spelled, counts[spelled, :2].sum(axis=1).tolist(), strict=True):
                groups[i] = "".join(shown[at : at + n])
                at += n
        self.numbers |= zip(new, range(len(self.numbers), len(self.numbers) + len(new)), strict=True)
        self.groups += groups
        self.starts = np.concatenate([self.starts, len(self.links) + np.cumsum(counts[:, 3]) - counts[:, 3]])
        self.counts, self.links = np.concatenate([self.counts, counts]), np.concatenate([self.links, links])

    def shown(self, a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray, groups: np.ndarray) -> list[str]:
        """All ids as text with their marks, group by group, those of a before those of b."""
        a_group, b_group = np.searchsorted(groups, a_ends), np.searchsorted(groups, b_ends)
        a_last, b_last = groups[a_group] == a_ends, groups[b_group] == b_ends
        a_until, b_until = np.flatnonzero(a_last) + 1, np.flatnonzero(b_last) + 1
        out = np.empty(len(a) + len(b), object)
        out[np.arange(len(a)) + np.concatenate([[0], b_until])[a_group]] = np.where(a_last, self.a.last[a], self.a.inside[a])
        out[np.arange(len(b)) + a_until[b_group]] = np.where(b_last, self.b.last[b], self.b.inside[b])
        return out.tolist()


@lru_cache(maxsize=1)
def aligner(a_file: str, b_file: str) -> Aligner:
    return Aligner(a_file, b_file)


def planes(pairs: np.ndarray, places: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[list[bytes]]]:
    """Distinct pairs, their numbers of documents, and their bit planes; the rows come sorted by pair, then place."""
    starts = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
    out: list[list[bytes]] = [[] for _ in starts]
    for k in range(int(times.max()).bit_length()):
        chosen = (times >> k & 1).astype(bool)
        until = np.concatenate([[0], np.cumsum(chosen)])
        first, last = until[starts].tolist(), until[np.concatenate([starts[1:], [len(pairs)]])].tolist()
        some = places[chosen].astype("<u2")
        raw = some.tobytes()
        for row, i, j in zip(out, first, last, strict=True):
            if 2 * (j - i) < PLANE_BYTES:
                row.append(raw[2 * i : 2 * j])
            else:
                bits = np.zeros(BLOCK_DOCS, bool)
                bits[some[i:j]] = True
                row.append(np.packbits(bits, bitorder="little").tobytes())
    return pairs[starts], np.diff(np.concatenate([starts, [len(pairs)]])), out


def set_bits(each: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every set bit of these planes: the number of its plane, and its place."""
    dense = [i for i, p in enumerate(each) if len(p) == PLANE_BYTES]
    bits = np.unpackbits(np.frombuffer(b"".join(each[i] for i in dense), np.uint8).reshape(-1, PLANE_BYTES), axis=1, bitorder="little")
    row, place = np.nonzero(bits)
    sizes = np.array([len(p) // 2 if len(p) < PLANE_BYTES else 0 for p in each], np.int64)
    listed = np.frombuffer(b"".join(p for p in each if len(p) < PLANE_BYTES), "<u2")
    return np.concatenate([np.array(dense, np.int64)[row], np.repeat(np.arange(len(each)), sizes)]), np.concatenate([place, listed.astype(np.int64)])


# One row for each document (with its place), and one for each pair of ids in a block (with a and b).
BLOCK_ROW = pa.schema([
    ("block", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("groups_sha256", pa.string()),
    ("a", pa.int32()), ("b", pa.int32()), ("n_docs", pa.int64()), ("planes", pa.list_(pa.binary()))])
BLOCK_COLUMNS = ("block long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                 "a int, b int, n_docs long, planes array<binary>")


class Block:
    """The documents of one block and their links so far."""

    def __init__(self, number: int):
        self.number, self.docs, self.keys, self.times, self.size = number, [], [], [], 0

    def add(self, ids: list, found: list[tuple], of_text: np.ndarray, links: np.ndarray) -> None:
        keys, times = np.unique(links << 12 | (of_text + len(self.docs)), return_counts=True)
        self.docs += [(i, *f) for i, f in zip(ids, found, strict=True)]
        self.keys.append(keys)
        self.times.append(times)
        self.size += len(keys)

    def batches(self) -> Iterator[pa.RecordBatch]:
        columns = [pa.array(c, f.type) for c, f in zip(zip(*self.docs, strict=True), list(BLOCK_ROW)[2:8], strict=True)]
        yield self.filled(len(self.docs), [pa.array(range(len(self.docs)), pa.int32()), *columns], 1)
        keys = np.concatenate(self.keys)
        if len(keys):
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            pairs, n_docs, found = planes(keys >> 12, keys & (BLOCK_DOCS - 1), np.concatenate(self.times)[order])
            a, b = (pairs >> 24).astype(np.int32), (pairs & (1 << 24) - 1).astype(np.int32)
            yield self.filled(len(pairs), [pa.array(a), pa.array(b), pa.array(n_docs), pa.array(found, pa.list_(pa.binary()))], 8)

    def filled(self, n: int, columns: list[pa.Array], at: int) -> pa.RecordBatch:
        """Columns from the one at ``at`` on; all others are null."""
        out = [pa.array([self.number] * n, pa.int64()), *(pa.nulls(n, f.type) for f in list(BLOCK_ROW)[1:])]
        out[at : at + len(columns)] = columns
        return pa.RecordBatch.from_arrays(out, schema=BLOCK_ROW)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """(ids, texts) of up to ``SLICE_CHARS`` letters and 500 rows; a longer text comes alone or last."""
    ids, texts, size = [], [], 0
    for i, text in rows(batches):
        ids.append(i)
        texts.append(text or "")
        size += len(texts[-1])
        if size >= SLICE_CHARS or len(ids) == 500:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def token_alignment(docs: DataFrame, a_file: str, b_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    ``n_a`` and ``n_b`` count the tokens of both sides, ``n_groups`` the stretches between common ends, and
    ``n_links`` the overlapping tokens. A pair's count is the number of documents that hold it linked:
    ``count_sum`` adds it up over the links, ``n_best`` has the links whose count is the highest of their id
    of side a. Texts that are null, empty, or not spelled alike by both sides have zeros and an empty digest.
    Rows of equal doc_id are documents of their own; a null doc_id stays null.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, first = aligner(a_file, b_file), TaskContext.get().partitionId() << 32
        block = Block(first)
        for ids, texts in slices(batches):
            if len(block.docs) + len(ids) > BLOCK_DOCS or block.size > BLOCK_PAIRS:
                yield from block.batches()
                block = Block(block.number + 1)
            block.add(ids, *model.align(texts))
        if block.docs:
            yield from block.batches()

    def scores(part: pa.Table) -> pa.Table:
        """The planes as postings: each pair's count and best flag go to its documents, as often as it is linked."""
        each, pair, weight = [], [], []
        for i, found in enumerate(part["planes"].to_pylist()):
            each += found
            pair += [i] * len(found)
            weight += [1 << k for k in range(len(found))]
        plane, place = set_bits(each)
        pair, weight = np.array(pair, np.int64)[plane], np.array(weight, np.int64)[plane]
        total, best = np.zeros(BLOCK_DOCS, np.int64), np.zeros(BLOCK_DOCS, np.int64)
        np.add.at(total, place, weight * part["count"].to_numpy()[pair])
        np.add.at(best, place, weight * part["best"].to_numpy()[pair])
        some = np.flatnonzero(total)
        return pa.table({"block": pa.array([part["block"][0].as_py()] * len(some), pa.int64()), "place": pa.array(some.astype(np.int32)),
                         "n_best": best[some], "count_sum": total[some]})

    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    found = written(texts.mapInArrow(blocks, BLOCK_COLUMNS), "alignment")
    postings = found.where("a is not null")
    counts = written(postings.groupBy("a", "b").agg(F.sum("n_docs").alias("count")), "pair-counts")
    # No more rows than the vocabulary has ids.
    highest = F.broadcast(counts.groupBy("a").agg(F.max("count").alias("highest")))
    rated = counts.join(highest, "a").select("a", "b", "count", (F.col("count") == F.col("highest")).cast("long").alias("best"))
    returned = postings.select("block", "a", "b", "planes").join(rated, ["a", "b"]).select("block", "planes", "count", "best").groupBy(
        "block").applyInArrow(scores, "block long, place int, n_best long, count_sum long")
    each = found.where("place is not null").join(returned, ["block", "place"], "left")
    return each.select("doc_id", *COUNTS, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")), "groups_sha256")


def run_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level and the word-piece tokenizer cut every document, and how usual their pairs are."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return token_alignment(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
