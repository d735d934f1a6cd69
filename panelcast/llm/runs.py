"""Periodic runs of words inside texts, from the maximal pairs of each text's suffixes.

A run is a stretch whose words recur at a fixed distance several times over, like a line that
a faulty page repeats. Two equal word sequences that cannot both grow to the left or to the
right are a maximal pair; if they lie close enough together they overlap, and then they span
exactly one run. So runs are read off the pairs, and no stretch is grown word by word.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_WORDS = 1_000_000  # words of the texts whose suffixes are sorted together
RUN = "struct<start:long,length:long,period:long>"


def word_numbers(texts: list[list[bytes]]) -> np.ndarray:
    """The words of all texts as numbers; different texts share none, so nothing matches across."""
    number = count()
    parts = []
    for words in texts:
        places = defaultdict(number.__next__)
        parts.append(np.fromiter(map(places.__getitem__, words), np.int64, len(words)))
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def repeated_suffixes(words: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that share ``shared`` first words or more with another, in order.

    With each comes the number of words it shares with the one before it (0: fewer than
    ``shared``). Suffixes are told apart by prefix doubling, which goes on only where some
    are still alike.
    """
    n = len(words)
    sizes = np.bincount(words)
    rank = (np.cumsum(sizes) - sizes)[words]
    alike, step, chosen = np.flatnonzero(sizes[words] > 1), 1, None
    while True:
        if chosen is None and (2 * step > shared or not len(alike)):
            chosen, known, group = alike, step, rank[alike]
        if not len(alike):
            break
        ahead = alike + step
        after = np.where(ahead < n, rank[np.minimum(ahead, n - 1)], -1)
        order = np.argsort(rank[alike] * (n + 1) + after + 1, kind="stable")
        alike, after = alike[order], after[order]
        old = rank[alike]
        place = np.arange(len(alike))
        fresh = np.r_[True, old[1:] != old[:-1]]
        split = fresh | np.r_[True, after[1:] != after[:-1]]
        starts = np.flatnonzero(split)
        sizes = np.diff(np.r_[starts, len(alike)])
        first = np.maximum.accumulate(np.where(fresh, place, 0))
        rank[alike] = old + np.repeat(starts, sizes) - first
        alike = alike[np.repeat(sizes > 1, sizes)]
        step *= 2
    order = np.argsort(rank[chosen])
    chosen, group = chosen[order], group[order]
    lengths = np.zeros(len(chosen), np.int64)
    inner = np.flatnonzero(np.r_[False, group[1:] == group[:-1]])
    lengths[inner] = shared_words(words, chosen[inner - 1], chosen[inner], known)
    return chosen, np.where(lengths >= shared, lengths, 0)


def shared_words(words: np.ndarray, before: np.ndarray, suffix: np.ndarray, known: int) -> np.ndarray:
    """Words that each suffix shares with its neighbour ``before``, ``known`` of them at least.

    Only where the words to the left differ are texts compared. Elsewhere the suffix one word
    longer shares one word more with its own neighbour.
    """
    out, order = np.zeros(len(suffix), np.int64), np.argsort(suffix)
    a, b = before[order], suffix[order]
    counted = (a == 0) | (b == 0) | (words[a - 1] != words[b - 1])
    open_, length = np.flatnonzero(counted), np.full(len(b), known)
    while len(open_):
        width = min(4096, 1 + 500_000 // len(open_))
        x = (a[open_] + length[open_])[:, None] + np.arange(width)
        y = (b[open_] + length[open_])[:, None] + np.arange(width)
        last = len(words) - 1
        same = (words[np.minimum(x, last)] == words[np.minimum(y, last)]) & (x <= last) & (y <= last)
        more = np.where(same.all(axis=1), width, same.argmin(axis=1))
        length[open_] += more
        open_ = open_[more == width]
    source = np.maximum.accumulate(np.where(counted, np.arange(len(b)), 0))
    out[order] = length[source] - (b - b[source]) if len(b) else length
    return out


def maximal_pairs(words: np.ndarray, suffixes: np.ndarray, lengths: np.ndarray,
                  exponent: int) -> Iterator[tuple[int, int, int]]:
    """``(place, distance, length)`` of maximal pairs at most ``length / (exponent - 1)`` apart.

    Suffixes with equal first words form the intervals of a tree, met here from the leaves up.
    An interval lists its places in text order, each in the class of the word to its left.
    Places of different parts of an interval and of different classes are a maximal pair. The
    period of a run is the least distance, so only neighbours in the list can give one.
    """
    left = np.r_[-1, words[:-1]].tolist()

    def join(places: list, others: list, length: int) -> Iterator[tuple[int, int, int]]:
        for place in others:
            k = bisect_left(places, place)
            if k and (place - places[k - 1]) * (exponent - 1) <= length \
                    and left[place] != left[places[k - 1]]:
                yield places[k - 1], place - places[k - 1], length
            if k < len(places) and (places[k] - place) * (exponent - 1) <= length \
                    and left[place] != left[places[k]]:
                yield place, places[k] - place, length
        for place in others:
            insort(places, place)

    open_: list[tuple[int, list]] = []  # intervals that may still grow, the deepest last
    part: list = []
    for place, length in zip([*suffixes.tolist(), -1], [*lengths.tolist(), 0]):
        while open_ and open_[-1][0] >= length:
            depth, places = open_.pop()
            if len(places) < len(part):
                places, part = part, places
            yield from join(places, part, depth)
            part = places
            if depth == length:
                break
        if length:
            open_.append((length, part))
        part = [place]


def find_runs(texts: list[list[bytes]], least: int, exponent: int) -> tuple[list, list]:
    """For each text its runs ``(start, length, period)`` in order, and the words to keep."""
    words = word_numbers(texts)
    ends = np.cumsum([len(t) for t in texts])
    periods: dict = {}
    for start, period, length in maximal_pairs(
            words, *repeated_suffixes(words, least - least // exponent), exponent):
        if length + period >= least:  # one stretch recurs at the multiples of its period too
            key = start, length + period
            periods[key] = min(period, periods.get(key, period))
    runs: list = [[] for _ in texts]
    repeats = np.zeros(len(words) + 1, np.int64)
    for (start, length), period in sorted(periods.items()):
        text = int(np.searchsorted(ends, start, side="right"))
        runs[text].append((start - int(ends[text]) + len(texts[text]), length, period))
        repeats[start + period] += 1
        repeats[start + length] -= 1
    keep = np.cumsum(repeats)[:-1] == 0
    return [sorted(r, key=lambda x: (x[0], x[2])) for r in runs], np.split(keep, ends[:-1])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  least: int = 24, exponent: int = 3) -> DataFrame:
    """``(id, runs, collapsed)``, one row per row of ``docs``.

    ``runs`` lists each stretch of words with period q that has ``least`` words and
    ``exponent`` periods or more and that no neighbouring word extends, with its first word
    (from 0), length and smallest period, in text order. ``collapsed`` is the text with one
    period of each run, its words joined by one space. Words are what stands between ASCII
    white space.

    Null and blank texts have no runs and an empty ``collapsed``. Repeated rows each give a
    row, a null id stays null, and an empty table gives no rows. Other columns are ignored. A
    text is handled whole by one task, whatever its length.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                words = (text.as_py() or b"").split()
                held.append((key.as_py(), words))
                size += len(words)
                if size >= BLOCK_WORDS or len(held) >= 10_000:
                    yield answer(held)
                    held, size = [], 0
        if held:
            yield answer(held)

    def answer(rows: list[tuple]) -> pa.RecordBatch:
        runs, keeps = find_runs([words for _, words in rows], least, exponent)
        texts = [b" ".join(words if keep.all() else [words[k] for k in np.flatnonzero(keep)])
                 for (_, words), keep in zip(rows, keeps)]
        runs = [[{"start": s, "length": n, "period": p} for s, n, p in r] for r in runs]
        kind = pa.list_(pa.struct([(k, pa.int64()) for k in ("start", "length", "period")]))
        return pa.record_batch([pa.array([r[0] for r in rows], pa.int64()), pa.array(runs, kind),
                                pa.array(texts, pa.binary())], names=["id", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"),
                       F.col(text_col).cast("binary").alias("text"))
    found = rows.mapInArrow(scan, f"id long, runs array<{RUN}>, collapsed binary")
    return found.select("id", "runs", F.col("collapsed").cast("string").alias("collapsed"))
