"""Vectors as short codes: each part of a vector becomes the number of its nearest codebook entry.

The nearest entry is looked up in a tree over the entries. Its split points know how far the
entries of every branch lie from them, so one distance rules out whole branches. Distances are
whole numbers; the roots that branches are judged by are rounded so that no entry as near as the
best one is lost, and ties go to the lower number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 4096  # steps for a component of length one
LARGEST = 2**26  # of a component in steps: squared distances then fit a long
DEGREE = 4  # split points of a tree node
MARGIN = 2.0**-50  # relative; more than the rounding of a square root


@dataclass
class Branch:
    """Split points, and for each the least and greatest distance to every branch's entries."""

    splits: list[int]
    near: np.ndarray
    far: np.ndarray
    below: list[Branch | None]


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=-1)


def grow_tree(entries: np.ndarray, members: list[int] | None = None) -> Branch | None:
    """Split points far from each other; every other entry goes below its nearest one."""
    members = list(range(len(entries))) if members is None else members
    if not members:
        return None
    splits = members[:1]
    while len(splits) < min(DEGREE, len(members)):
        apart = squared(entries[members][:, None], entries[splits][None]).min(axis=1)
        apart[[members.index(s) for s in splits]] = -1
        splits.append(members[int(apart.argmax())])
    groups: list[list[int]] = [[] for _ in splits]
    for m in members:
        if m not in splits:
            groups[int(squared(entries[splits], entries[m]).argmin())].append(m)
    away = [np.sqrt(squared(entries[splits][:, None], entries[[s, *g]][None]))
            for s, g in zip(splits, groups)]
    return Branch(splits, np.stack([d.min(axis=1) for d in away], axis=1) * (1 - MARGIN),
                  np.stack([d.max(axis=1) for d in away], axis=1) * (1 + MARGIN),
                  [grow_tree(entries, g) for g in groups])


def nearest(rows: np.ndarray, entries: np.ndarray, tree: Branch) -> tuple[np.ndarray, np.ndarray]:
    """Number of each row's nearest entry and the squared distance to it."""
    best = np.full(len(rows), np.iinfo(np.int64).max)
    found = np.full(len(rows), len(entries))

    def search(branch: Branch, which: np.ndarray) -> None:
        open_ = np.ones((len(which), len(branch.splits)), dtype=bool)
        for k, split in enumerate(branch.splits):
            asked = np.flatnonzero(open_[:, k])
            at = which[asked]
            away = squared(rows[at], entries[split])
            better = (away < best[at]) | ((away == best[at]) & (split < found[at]))
            best[at[better]], found[at[better]] = away[better], split
            length, radius = np.sqrt(away)[:, None], np.sqrt(best[at])[:, None]
            reach = radius * (1 + MARGIN)
            open_[asked] &= ((length * (1 - MARGIN) - reach <= branch.far[k])
                             & (length * (1 + MARGIN) + reach >= branch.near[k]))
        for k, below in enumerate(branch.below):
            if below is not None:
                search(below, which[open_[:, k]])

    search(tree, np.arange(len(rows)))
    return found, best


def usable(vector: Column) -> Column:
    """Neither null nor with a component that is null or not finite."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))),
                      F.lit(False))


def steps_of(vectors: pa.Array, parts: int) -> np.ndarray:
    """Vectors as whole numbers, rounded down: (part, row, place within the part)."""
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    size, rest = divmod(len(flat), len(vectors))
    if rest or size % parts or (np.diff(vectors.value_lengths().to_numpy()) != 0).any():
        raise ValueError(f"vectors must have one length, a multiple of {parts}")
    if len(flat) and np.abs(flat).max() > LARGEST:
        raise ValueError(f"a component lies beyond {LARGEST // SCALE}")
    return flat.astype(np.int64).reshape(len(vectors), parts, -1).transpose(1, 0, 2)


def _assigned(books: np.ndarray) -> Callable[[np.ndarray], list[tuple]]:
    trees = [grow_tree(book) for book in books]
    return lambda rows: [nearest(r, b, t) for r, b, t in zip(rows, books, trees)]


def fit_codebooks(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                  parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks (part, entry, component), learned from all usable vectors.

    They start as the vectors with the smallest ids (fewer, if there are fewer vectors). In
    each of ``rounds`` passes over ``vectors`` every entry moves to the mean, rounded down, of
    the parts nearest to it; an entry without any stays. Only sums leave the tasks.
    """
    kept = vectors.where(usable(F.col(vector_col))).select(id_col, vector_col)
    first = kept.orderBy(F.col(id_col).asc_nulls_last(), vector_col).limit(entries).toArrow()
    if not len(first):
        return np.zeros((parts, 0, 0), dtype=np.int64)
    books = steps_of(first.column(vector_col).combine_chunks(), parts)
    for _ in range(rounds):
        shape = books.shape
        assigned = _assigned(books)

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, number = np.zeros(shape, np.int64), np.zeros(shape, np.int64)
            for batch in batches:
                if batch.num_rows:
                    rows = steps_of(batch.column(0), parts)
                    for part, (found, _) in enumerate(assigned(rows)):
                        place = (found[:, None] * shape[2] + np.arange(shape[2])).ravel()
                        size = shape[1] * shape[2]
                        total[part].flat += np.bincount(place, rows[part].ravel(), size).astype(int)
                        number[part].flat += np.bincount(place, minlength=size)
            yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel()),
                                   pa.array(number.ravel())], names=["place", "total", "number"])

        moved = (kept.select(vector_col).mapInArrow(sums, "place long, total long, number long")
                 .groupBy("place").agg(F.sum("total").alias("total"), F.sum("number").alias("number"))
                 .where("number > 0").toArrow())
        place, total, number = (moved.column(k).to_numpy() for k in range(3))
        books = books.copy()
        books.flat[place] = total // number
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``(id, label, code, error)``, one row per usable row of ``vectors``.

    ``code`` has a byte for each part, the number of its nearest entry; ``error`` is the sum of
    the squared distances to them, in steps. Vectors that are null or hold a component that is
    null or not finite are left out. Null ids and labels stay null, repeated rows each keep
    their row, and an empty table gives none. Other columns are ignored. Vectors of another
    length than the codebooks', and components too large to be squared, raise an error.
    """
    assigned = _assigned(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = assigned(steps_of(batch.column(0), len(books)))
                codes = np.stack([f for f, _ in found], axis=1).astype(np.uint8)
                yield pa.record_batch(
                    [*batch.columns[1:], pa.array([c.tobytes() for c in codes], pa.binary()),
                     pa.array(sum(away for _, away in found))], names=["id", "label", "code", "error"])

    kept = vectors.where(usable(F.col(vector_col))).select(
        vector_col, F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema[1:])
    return kept.mapInArrow(encode, f"{kinds}, code binary, error long")


def digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers between commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
