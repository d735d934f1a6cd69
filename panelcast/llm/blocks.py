"""Texts as numbers in blocks, and questions of all blocks about what the corpus holds."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END = b"\n"  # the token after the last word; no word can hold a line end
BLOCK_TOKENS = 2_500_000  # tokens of the documents that are encoded together
PART_TOKENS = 2_000_000  # tokens of the corpus for each part of the hash range
LEAST_PARTS = 64
MIX = np.uint64(0x9E3779B97F4A7C15)
BLOCK = ("block long, ids binary, lengths binary, train binary, tokens binary, words binary, "
         "counts binary")


def encode_block(rows: list[tuple]) -> dict:
    """Documents ``(id, text, train)`` as numbers: tokens are places in the block's word list."""
    places: defaultdict = defaultdict()
    places.default_factory = places.__len__
    parts = [np.fromiter(map(places.__getitem__, (text or b"").lower().split() + [END]), np.int32)
             for _, text, _ in rows]
    lengths = np.array([len(p) for p in parts], dtype=np.int32)
    tokens = np.concatenate(parts)
    train = np.array([bool(t) for _, _, t in rows])
    words = np.fromiter(map(xxhash.xxh64_intdigest, places), np.uint64, len(places))
    counts = np.bincount(tokens[np.repeat(train, lengths)], minlength=len(words))
    return {"lengths": lengths, "train": train, "tokens": tokens, "words": words,
            "counts": counts.astype(np.int64)}


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per block, numbered by its task so that a repeated task gives the same numbers."""
    held, size, block = [], 0, TaskContext.get().partitionId() << 32
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            held.append(row)
            size += len(row[1] or b"") // 6 + 1
            if size >= BLOCK_TOKENS:
                yield _block_row(block, held)
                held, size, block = [], 0, block + 1
    if held:
        yield _block_row(block, held)


def _block_row(number: int, rows: list[tuple]) -> pa.RecordBatch:
    rows = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))
    block = encode_block(rows)
    with pa.BufferOutputStream() as out:
        ids = pa.record_batch([pa.array([r[0] for r in rows], pa.int64())], names=["id"])
        with pa.ipc.new_stream(out, ids.schema) as writer:
            writer.write_batch(ids)
        packed = out.getvalue().to_pybytes()
    data = [[number], [packed]] + [[pack(block[k])] for k in
                                           ("lengths", "train", "tokens", "words", "counts")]
    return pa.record_batch([pa.array(data[0], pa.int64())] + [pa.array(d, pa.binary())
                                                              for d in data[1:]],
                           names=names_of(BLOCK))


def names_of(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def pack(values: np.ndarray) -> bytes:
    """Compressed numbers, after their size: blocks are written and shuffled several times.

    Bytes of equal weight stand together, since the upper ones are mostly alike.
    """
    data = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def unpack(data: bytes, dtype) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    flat = np.frombuffer(pa.decompress(data[8:], size, codec="zstd", asbytes=True), np.uint8)
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(flat.reshape(width, size // width).T).view(dtype).ravel()


def coded_blocks(rows: DataFrame) -> DataFrame:
    """Blocks of ``rows`` (id, text as binary, train), laid out by ``block`` once.

    Joins on ``block`` then move only their other side.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.mapInArrow(_encode, BLOCK).repartition(parts, "block").persist(StorageLevel.DISK_ONLY)


def corpus_size(blocks: DataFrame) -> tuple[int, int, int]:
    """Tokens of training texts, tokens of all texts, and the parts to cut the hash range into."""
    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [(int(unpack(a.as_py(), np.int32)[unpack(b.as_py(), bool)].sum()),
                     int(unpack(a.as_py(), np.int32).sum())) for a, b in zip(*batch.columns)]
            yield pa.record_batch([pa.array([s[k] for s in sums], pa.int64()) for k in (0, 1)],
                                  names=["tokens", "every"])

    tokens, every = (x or 0 for x in blocks.select("lengths", "train").mapInArrow(
        used, "tokens long, every long").agg(F.sum("tokens"), F.sum("every")).first())
    return tokens, every, max(LEAST_PARTS, every // PART_TOKENS)


def key_parts(keys: np.ndarray, parts: int) -> Iterator[tuple[int, slice, bytes]]:
    """Ordered keys, cut at fixed hashes so that equal keys of all blocks meet in one part."""
    cuts = np.array([2**64 * k // parts for k in range(1, parts)], dtype=np.uint64)
    edges = [0, *np.searchsorted(keys, cuts).tolist(), len(keys)]
    for part, (start, end) in enumerate(zip(edges[:-1], edges[1:])):
        if end > start:
            yield part, slice(start, end), pack(np.diff(keys[start:end], prepend=np.uint64(0)))


def read_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)
