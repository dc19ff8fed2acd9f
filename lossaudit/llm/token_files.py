"""Token-id files in patched frame-of-reference blocks.

A block holds 128 ids. Its minimum is subtracted, the differences are packed at the width that a
chosen percentile of them needs (rounded up to a power of two), and the few that need more go to an exception list. A segment is
the packed form of some whole documents one after the other; it indexes where each block starts, so
that any range of ids can be read without unpacking the rest.

Spark writes the segments as rows of a Parquet table, with the ids of their documents beside them:
its commit protocol makes a lost or repeated task harmless, and any store that Spark reaches will do.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import fresh_dir
from .tables import read_table, rows, tokenizer_file
from .token_ids import encoder

BLOCK = 128
SEGMENT_IDS = 1 << 18
# Widths that fill whole bytes evenly, so that packing is a copy for most blocks of token ids.
WIDTHS = np.array([0, 1, 2, 4, 8, 16, 32], np.uint8)
END_ID = 1
HEADER = struct.Struct("<III")
SEGMENTS = "shard int, first_id long, n_ids long, doc_ids array<long>, doc_lengths array<long>, packed binary"


def pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of ``BLOCK`` numbers as rows of bytes, ``width`` bits each, lowest bit first."""
    if width in (8, 16, 32):
        return np.ascontiguousarray(values.astype(f"<u{width // 8}")).view(np.uint8).reshape(len(values), -1)
    bits = (values[:, :, None] >> np.arange(width, dtype=np.uint32)) & 1
    return np.packbits(bits.astype(np.uint8).reshape(len(values), -1), axis=1, bitorder="little")


def unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    if width == 0:
        return np.zeros((len(packed), BLOCK), np.uint32)
    if width in (8, 16, 32):
        return np.ascontiguousarray(packed).view(f"<u{width // 8}").astype(np.uint32)
    bits = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(packed), BLOCK, width)
    return (bits.astype(np.uint32) << np.arange(width, dtype=np.uint32)).sum(axis=2, dtype=np.uint32)


def pack(ids: np.ndarray, percentile: float = 95.0) -> bytes:
    """One segment: header, block minima, widths, block starts, packed blocks, exceptions."""
    n = len(ids)
    blocks = -(-n // BLOCK)
    padded = np.empty(blocks * BLOCK, np.uint32)
    padded[:n] = ids
    padded[n:] = ids[-1] if n else 0
    padded = padded.reshape(blocks, BLOCK)
    low = padded.min(axis=1) if blocks else np.empty(0, np.uint32)
    above = padded - low[:, None]
    rank = min(BLOCK - 1, int(BLOCK * percentile / 100))
    typical = np.partition(above, rank, axis=1)[:, rank] if blocks else low
    widths = WIDTHS[np.searchsorted(WIDTHS, np.frexp(typical.astype(np.float64))[1])]
    starts = np.concatenate([[0], np.cumsum(widths.astype(np.int64) * (BLOCK // 8))]).astype("<u4")
    body = np.empty(int(starts[-1]), np.uint8)
    for width in np.unique(widths).tolist():
        at = np.flatnonzero(widths == width)
        if width:
            if len(at) == blocks:
                body = pack_bits(above & np.uint32((1 << width) - 1), width)
            else:
                body[starts[at][:, None] + np.arange(width * BLOCK // 8)] = pack_bits(above[at] & np.uint32((1 << width) - 1), width)
    where = np.flatnonzero(above > ((np.uint64(1) << widths.astype(np.uint64)) - np.uint64(1)).astype(np.uint32)[:, None])
    return b"".join([
        HEADER.pack(n, blocks, len(where)), low.astype("<u4").tobytes(), widths.tobytes(), starts.tobytes(),
        body.tobytes(), where.astype("<u4").tobytes(), above.reshape(-1)[where].astype("<u4").tobytes(),
    ])


def unpack(segment: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` to ``stop``; only the blocks that hold them are unpacked."""
    n, blocks, odd = HEADER.unpack_from(segment)
    stop = n if stop is None else min(stop, n)
    if start >= stop:
        return np.empty(0, np.uint32)
    at = HEADER.size
    low = np.frombuffer(segment, "<u4", blocks, at)
    widths = np.frombuffer(segment, np.uint8, blocks, at + 4 * blocks)
    starts = np.frombuffer(segment, "<u4", blocks + 1, at + 5 * blocks)
    body_at = at + 9 * blocks + 4
    body = np.frombuffer(segment, np.uint8, int(starts[-1]), body_at)
    where = np.frombuffer(segment, "<u4", odd, body_at + len(body))
    values = np.frombuffer(segment, "<u4", odd, body_at + len(body) + 4 * odd)
    first, last = start // BLOCK, -(-stop // BLOCK)
    above = np.zeros((last - first, BLOCK), np.uint32)
    for width in np.unique(widths[first:last]).tolist():
        some = np.flatnonzero(widths[first:last] == width)
        if len(some) == last - first:
            above = unpack_bits(body[starts[first] : starts[last]].reshape(len(some), -1), width)
        elif width:
            above[some] = unpack_bits(body[starts[some + first][:, None] + np.arange(width * BLOCK // 8)], width)
    lo, hi = np.searchsorted(where, [first * BLOCK, last * BLOCK])
    above.reshape(-1)[where[lo:hi] - first * BLOCK] = values[lo:hi]
    ids = (above + low[first:last, None]).reshape(-1)
    return ids[start - first * BLOCK : stop - first * BLOCK]


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
    end_id: int = END_ID, percentile: float = 95.0,
) -> None:
    """Encodes every whole text, ends it with ``end_id`` and writes the ids in ascending ``doc_id`` order.

    A null text counts as empty, so its document is the end id alone; a null ``doc_id`` comes first;
    documents of equal id all stay, side by side. Other columns are not written.
    """

    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard = encoder(tokenizer).encode, TaskContext.get().partitionId()
        end = np.array([end_id], "<u4")
        keys, lengths, parts, size, first = [], [], [], 0, 0

        def segment() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "first_id": pa.array([first], pa.int64()),
                "n_ids": pa.array([size], pa.int64()), "doc_ids": pa.array([keys], pa.list_(pa.int64())),
                "doc_lengths": pa.array([lengths], pa.list_(pa.int64())),
                "packed": pa.array([pack(np.concatenate(parts), percentile)], pa.binary()),
            })

        for key, value in rows(batches):
            ids = encode(value or "")
            keys.append(key)
            lengths.append(len(ids) + 1)
            parts += [ids, end]
            size += len(ids) + 1
            if size >= SEGMENT_IDS:
                yield segment()
                first += size
                keys, lengths, parts, size = [], [], [], 0
        if keys:
            yield segment()

    (
        docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(segments, SEGMENTS).write.option("compression", "zstd").parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), n_tokens, ids (32-bit, little-endian)."""

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, first, keys, lengths, packed in rows(batches):
            ids = unpack(packed).astype("<u4")
            ends = np.cumsum(lengths)
            starts = ends - lengths
            raw = [ids[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([shard] * len(keys), pa.int32()), "doc_id": pa.array(keys, pa.int64()),
                "start": pa.array(starts + first, pa.int64()), "n_tokens": pa.array(lengths, pa.int64()),
                "ids": pa.array(raw, pa.binary()),
            })

    files = spark.read.parquet(path)
    # One row per written partition: few enough for a single running sum.
    before = F.sum("n_ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = files.groupBy("shard").agg(F.sum("n_ids").alias("n_ids")).select(
        "shard", F.coalesce(before, F.lit(0)).alias("before"))
    return (
        files.join(F.broadcast(shards), "shard").select("shard", (F.col("first_id") + F.col("before")).alias("first_id"), "doc_ids", "doc_lengths", "packed")
        .mapInArrow(documents, "shard int, doc_id long, start long, n_tokens long, ids binary").drop("shard")
    )


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token-id files, reads the files back and reports each document's place and checksum."""
    path = fresh_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer_file())
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
