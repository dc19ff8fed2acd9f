"""Packing documents into training windows by best-fit decreasing.

Documents longer than a window are first cut into full windows; what is left of them and all shorter
documents are placed from the longest to the shortest, each into the open window with the least room
that still holds it. A segment tree over the remaining capacity finds that window in a few steps.

Each task packs its own documents, a bounded number of ids at a time, so nothing is shuffled and only
the last window of each such group can stay far from full. That last window is cut at powers of two,
at which a sequence needs no padding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table, rows, tokenizer_file
from .token_ids import encoder

WINDOW = 2048
GROUP_IDS = 8_000_000
PIECES_PER_BATCH = 500
END_ID = 1
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class OpenWindows:
    """Open windows by remaining capacity; ``tightest(size)`` finds the least capacity that holds ``size``."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.some = [False] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, capacity: int, window: int) -> None:
        self.windows[capacity].append(window)
        node = capacity + self.leaves
        while node and not self.some[node]:
            self.some[node] = True
            node >>= 1

    def take(self, capacity: int) -> int:
        window = self.windows[capacity].pop()
        node = capacity + self.leaves
        if not self.windows[capacity]:
            self.some[node] = False
            while node > 1 and not self.some[node ^ 1]:
                node >>= 1
                self.some[node] = False
        return window

    def tightest(self, size: int) -> int | None:
        node = size + self.leaves
        while not self.some[node]:
            while node & 1:  # a right child: its parent holds nothing larger
                node >>= 1
            if node == 0:
                return None
            node += 1
            if node & (node - 1) == 0:  # past the last leaf of this level
                return None
        while node < self.leaves:
            node = 2 * node if self.some[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit(lengths: list[int], window: int = WINDOW) -> tuple[list[int], list[int]]:
    """The window number and the offset in it of each length (1 to ``window``)."""
    numbers, offsets, opened, free = [0] * len(lengths), [0] * len(lengths), 0, OpenWindows(window)
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        size = lengths[i]
        capacity = free.tightest(size)
        if capacity is None:
            capacity, number, opened = window, opened, opened + 1
        else:
            number = free.take(capacity)
        numbers[i], offsets[i] = number, window - capacity
        if capacity > size:
            free.add(capacity - size, number)
    return numbers, offsets


def pack_documents(
    docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
    window: int = WINDOW, end_id: int = END_ID, group_ids: int = GROUP_IDS,
) -> DataFrame:
    """One row per piece of a document: where it starts there, and its sequence and offset in that.

    Every id of every document, its end id included, lies in exactly one piece. A null text is empty,
    so its document is the end id alone. Documents of equal or null ``doc_id`` are packed one by one.
    Other columns are not read.
    """

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 32

        def placed(group: list[tuple], ids: bytearray) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            numbers, offsets = best_fit([p[2] for p in group], window)
            group, numbers, offsets = split_loosest(group, numbers, offsets, window)
            yield from in_batches(group, np.array(numbers, np.int64) + sequence, offsets, ids)
            sequence += max(numbers) + 1

        group, ids = [], bytearray()
        for key, value in rows(batches):
            before = len(ids)
            ids += encode(value or "").data
            ids += end
            total = (len(ids) - before) // 4
            group += [(key, start, min(window, total - start), total) for start in range(0, total, window)]
            if len(ids) >= 4 * group_ids:
                yield from placed(group, ids)
                group, ids = [], bytearray()
        if group:
            yield from placed(group, ids)

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(pieces, PIECES)


def in_batches(group: list[tuple], sequences: np.ndarray, offsets: list[int], ids: bytearray) -> Iterator[pa.RecordBatch]:
    """The pieces as short Arrow batches; ``ids`` holds the ids of all of them in their order and is not copied."""
    whole, at = pa.py_buffer(ids), 0
    for first in range(0, len(group), PIECES_PER_BATCH):
        part = slice(first, first + PIECES_PER_BATCH)
        keys, starts, lengths, totals = zip(*group[part], strict=True)
        ends = np.cumsum([0, *lengths], dtype=np.int32) * np.int32(4)
        yield pa.RecordBatch.from_arrays([
            pa.array(keys, pa.int64()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(totals, pa.int64()),
            pa.array(sequences[part]), pa.array(offsets[part], pa.int64()),
            pa.Array.from_buffers(pa.binary(), len(keys), [None, pa.py_buffer(ends), whole.slice(at, int(ends[-1]))]),
        ], names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
        at += int(ends[-1])


def split_loosest(
    group: list[tuple], numbers: list[int], offsets: list[int], window: int,
) -> tuple[list[tuple], list[int], list[int]]:
    """Cuts the least filled window into sequences whose lengths are powers of two, which need no padding.

    The parts of a piece take its place in the group, in the order of their ids.
    """
    filled = np.bincount(numbers, weights=[p[2] for p in group]).astype(int)
    loosest, opened = int(filled.argmin()), len(filled)
    left = int(filled[loosest])
    if left == window or left & (left - 1) == 0:
        return group, numbers, offsets
    bounds = [0]
    for bit in reversed(range(left.bit_length())):
        if left >> bit & 1:
            bounds.append(bounds[-1] + (1 << bit))
    out: list[tuple[tuple, int, int]] = []
    for piece, number, offset in zip(group, numbers, offsets, strict=True):
        if number != loosest:
            out.append((piece, number, offset))
            continue
        key, start, length, total = piece
        for k, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
            lo, hi = max(a, offset), min(b, offset + length)
            if lo < hi:
                part = (key, start + lo - offset, hi - lo, total)
                out.append((part, number if k == 0 else opened + k - 1, lo - a))
    return tuple(list(x) for x in zip(*out, strict=True))


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Packs all documents into windows of 2048 tokens and reports each piece with its checksum."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
