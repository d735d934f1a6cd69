"""Near-duplicate documents by SimHash fingerprints, compared bit plane by bit plane."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.components import (block_labels, connected_components, meeting_blocks,
                                       whole_blocks)
from panelcast.session import materialize

ONES = np.uint64(0xFFFFFFFFFFFFFFFF)
SMALL_GROUP = 12  # rows of a bucket up to which its pairs are laid side by side
BLOCK_ROWS = 1024  # rows of a large bucket that one block holds


def fingerprint(text: bytes | None, shingle: int, seed: int) -> int:
    """64-bit SimHash of the ``shingle``-word shingles of a text, repeats included.

    Words are separated by ASCII white space and compared with A-Z lower-cased.
    A text of fewer words counts as one shingle; no words (or null) give 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle))) if len(words) > shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), seed) for run in runs),
                         dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start:start + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = 4, seed: int = 42) -> DataFrame:
    """``(id, fingerprint)`` of every row; the fingerprint's 64 bits are held in a long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t, shingle, seed) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0),
                                   pa.array(np.array(prints, dtype=np.uint64).view(np.int64))],
                                  names=["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"),
                       F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint long")


def near(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Lanes of two sets of bit planes that differ in at most ``radius`` (up to 7) bits.

    ``left`` and ``right`` hold 64 planes of equally many words; a lane is one bit of a
    word. Differing bits are added in carry-save counters, one word of lanes at a time.
    Words in which every lane is beyond the radius leave after each 16 planes.
    """
    out = np.zeros(left.shape[1], dtype=np.uint64)
    live = np.arange(left.shape[1])
    one, two, four, over = (np.zeros(len(live), dtype=np.uint64) for _ in range(4))
    for start in range(0, 64, 16):
        for plane in range(start, start + 16):
            carry = left[plane] ^ right[plane]
            one, carry = one ^ carry, one & carry
            two, carry = two ^ carry, two & carry
            four, carry = four ^ carry, four & carry
            over = over | carry
        beyond, equal = over.copy(), ONES
        for value, counter in ((4, four), (2, two), (1, one)):
            if radius & value:
                equal = equal & counter
            else:
                beyond |= equal & counter
                equal = equal & ~counter
        stay = beyond != ONES
        if start < 48 and stay.mean() < 0.7:
            left, right, live = left[:, stay], right[:, stay], live[stay]
            one, two, four, over = one[stay], two[stay], four[stay], over[stay]
            if not len(live):
                return out
    out[live] = ~beyond
    return out


def planes(prints: np.ndarray) -> np.ndarray:
    """64 bit planes of fingerprints, padded with zeros to whole words of 64 lanes."""
    padded = np.zeros(-(-len(prints) // 64) * 64, dtype="<u8")
    padded[:len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def _lanes(words: np.ndarray, n: int) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little")[:n].astype(bool)


def link_matrix(prints: np.ndarray, radius: int) -> np.ndarray:
    """Boolean matrix of the fingerprints within ``radius`` bits of each other."""
    rows = planes(prints)
    width, out = rows.shape[1], np.zeros((len(prints), len(prints)), dtype=bool)
    step = max(1, 8192 // width)
    for start in range(0, len(prints), step):
        asked = prints[start:start + step]
        bits = (asked[None, :] >> np.arange(64, dtype=np.uint64)[:, None]) & np.uint64(1)
        same = near(np.repeat(bits * ONES, width, axis=1), np.tile(rows, len(asked)), radius)
        out[start:start + step] = np.stack([_lanes(x, len(prints))
                                            for x in same.reshape(len(asked), width)])
    return out


def _bucket_links(groups: np.ndarray, prints: np.ndarray, nodes: np.ndarray,
                  radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what lies within ``radius`` in each run of equal ``groups``."""
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    sizes = np.diff(np.r_[starts, len(groups)])
    place = np.arange(len(groups)) - np.repeat(starts, sizes)
    size = np.repeat(sizes, sizes)
    found = []
    for shift in range(1, SMALL_GROUP):
        right = np.flatnonzero((size <= SMALL_GROUP) & (place >= shift))
        if len(right):
            same = _lanes(near(planes(prints[right - shift]), planes(prints[right]), radius),
                          len(right))
            found.append((nodes[right[same]], nodes[right[same] - shift]))
    for start, n in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
        labels = block_labels(link_matrix(prints[start:start + n], radius))
        moved = np.flatnonzero(labels != np.arange(n))
        found.append((nodes[start + moved], nodes[start + labels[moved]]))
    return (np.concatenate([x for x, _ in found]) if found else nodes[:0],
            np.concatenate([x for _, x in found]) if found else nodes[:0])


def _keys(prints: Column, radius: int, parts: int) -> Column:
    """Bucket keys: two fingerprints within ``radius`` agree in one of them at least.

    The 64 bits fall into ``parts`` pieces; ``radius`` differing bits leave
    ``parts - radius`` pieces equal, so each choice of so many pieces is a key.
    """
    edges = [64 * k // parts for k in range(parts + 1)]
    keys = []
    for number, chosen in enumerate(combinations(range(parts), parts - radius)):
        mask = sum((1 << edges[k + 1]) - (1 << edges[k]) for k in chosen)
        mask = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(number).alias("choice"),
                             prints.bitwiseAND(F.lit(mask).cast("long")).alias("bits")))
    return F.array(*keys)


def near_links(nodes: DataFrame, radius: int = 4, parts: int = 6) -> DataFrame:
    """Links ``(a, b)`` whose components are those of all pairs within ``radius`` bits.

    ``nodes`` has one row ``(node, fingerprint)`` per different fingerprint. Buckets of
    more than ``BLOCK_ROWS`` rows are cut into blocks and every two blocks meet in a task
    of their own, so no task holds a whole bucket and no pair is lost. More ``parts`` make
    smaller buckets from more keys per row, which suits larger corpora.
    """
    keyed = nodes.select("node", "fingerprint",
                         F.explode(_keys(F.col("fingerprint"), radius, parts)).alias("key"))
    keyed = keyed.select("node", "fingerprint", F.xxhash64("key.choice", "key.bits").alias("key"))
    meets = meeting_blocks(keyed, "key", "fingerprint", BLOCK_ROWS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_blocks(batches):
            groups, prints, nodes = (c.to_numpy() for c in table.columns)
            a, b = _bucket_links(groups, prints.view(np.uint64), nodes, radius)
            yield pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])

    return (meets.select("block", "fingerprint", "node").repartition("block")
            .sortWithinPartitions("block").mapInArrow(run, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 4, radius: int = 4, seed: int = 42,
                    parts: int = 6) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row per row of ``docs``.

    Documents link when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest id reachable over links, itself included. Null and
    blank texts have fingerprint zero and link like any other. Rows without an id keep a
    null id and take no part in the numbering: their ``component_id`` is that of their
    fingerprint's other rows, or null. Repeated rows get one result row each.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle, seed))
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("node"))
                        .where("node is not null"))
    groups = connected_components(near_links(nodes, radius, parts))
    named = materialize(nodes.join(groups, "node", "left")
                        .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return (prints.join(named, "fingerprint", "left")
            .select(F.col("id").alias(id_col),
                    F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))
