"""Score texts with a backoff n-gram automaton trained on the same corpus."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.blocks import (MIX, coded_blocks, corpus_size, key_parts, names_of, pack,
                                   read_keys, unpack)
from panelcast.session import work_path

ASKED = "level int, part int, block long, keys binary, numbers binary"
ANSWER = "level int, part int, block long, numbers binary"


def _read(table: pa.Table, answers: pa.Table) -> tuple[dict, dict]:
    """A block with corpus counts in place of its own, and all that it was told."""
    kinds = {"lengths": np.int32, "train": bool, "tokens": np.int32, "words": np.uint64}
    row, told = table.to_pylist()[0], _answers(answers)
    block = row | {k: unpack(row[k], dtype) for k, dtype in kinds.items()}
    block["counts"] = np.zeros(len(block["words"]), dtype=np.int64)
    block["counts"][np.argsort(block["words"])] = np.abs(told[1])
    return block, told


def _asked(block: int, parts: int, questions: list[tuple]) -> pa.Table:
    """Rows that ask for corpus sums: ``(level, keys, numbers)`` with distinct keys in order."""
    rows = [(level, part, block, coded, pack(numbers[at].astype(np.float64)))
            for level, keys, numbers in questions for part, at, coded in key_parts(keys, parts)]
    kinds = (pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary())
    return pa.table([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
                    names=names_of(ASKED))


def _sum_part(asked: pa.Table) -> pa.Table:
    """The sum of each key over all blocks, for every block that asked.

    One block's copy of each key has a negative sum, so that distinct keys can be counted.
    """
    keys = [read_keys(k.as_py()) for k in asked["keys"]]
    ends = np.cumsum([len(k) for k in keys])[:-1]
    every = np.concatenate(keys)
    order = np.argsort(every, kind="stable")
    new = np.diff(every[order], prepend=~every[order[:1]]) != 0
    numbers = np.concatenate([unpack(n.as_py(), np.float64) for n in asked["numbers"]])
    sums = np.add.reduceat(numbers[order], np.flatnonzero(new))[np.cumsum(new) - 1]
    numbers[order] = np.where(new, -sums, sums)
    return pa.table([asked["level"], asked["part"], asked["block"],
                     pa.array([pack(n) for n in np.split(numbers, ends)], pa.binary())],
                    names=names_of(ANSWER))


def _answers(table: pa.Table) -> defaultdict:
    """What a block was told, by level, in the order of the keys that it asked for."""
    told = defaultdict(list)
    for row in sorted(table.to_pylist(), key=lambda r: (r["level"], r["part"])):
        told[row["level"]].append(unpack(row["numbers"], np.float64))
    return defaultdict(lambda: np.zeros(0), {k: np.concatenate(v) for k, v in told.items()})


@dataclass
class Level:
    """The n-grams of one length in a block; those that the corpus repeats are states.

    ``place`` has for each token the n-gram that ends there, or -1 if it is no state.
    ``context`` is the place of an n-gram without its last word, one level below.
    """

    keys: np.ndarray
    place: np.ndarray
    counts: np.ndarray
    own: np.ndarray
    context: np.ndarray
    is_state: np.ndarray


def _levels(block: dict, told: dict, known: int, least: int) -> tuple[list[Level], tuple]:
    """Levels whose counts are known, and the keys and own counts of the next longer n-grams."""
    tokens, size = block["tokens"], len(block["tokens"])
    doc = np.repeat(np.arange(len(block["lengths"])), block["lengths"])
    train = np.repeat(block["train"], block["lengths"])
    use = np.flatnonzero(block["counts"] >= least)
    use = use[np.argsort(block["words"][use])]
    rank = np.full(len(block["words"]), -1)
    rank[use] = np.arange(len(use))
    levels = [Level(block["words"][use], rank[tokens], np.abs(block["counts"][use]), None, None,
                    np.ones(len(use), dtype=bool))]
    while True:
        below = levels[-1]
        ends = 1 + np.flatnonzero((below.place[1:] >= 0) & (below.place[:-1] >= 0)
                                  & (doc[1:] == doc[:-1]))
        before = below.place[ends - 1]
        mixed = (below.keys ^ (below.keys >> np.uint64(29))) * MIX
        keys, first, gram = np.unique(mixed[before] + block["words"][tokens[ends]],
                                      return_index=True, return_inverse=True)
        own = np.bincount(gram, weights=train[ends], minlength=len(keys))
        if len(levels) == known:
            return levels, (keys, own)
        counts = told[len(levels) + 1]
        is_state = np.abs(counts) >= least
        place = np.full(size, -1)
        place[ends] = np.where(is_state[gram], gram, -1)
        levels.append(Level(keys, place, counts, own, before[first], is_state))


def _questions(block: dict, told: dict, length: int, order: int, least: int,
               discount: float) -> list[tuple]:
    """Ask for the counts of n-grams of ``length``, and for what those just counted take.

    What the arcs of a state take of its count is summed under the negative level.
    """
    levels, longer = _levels(block, told, length - 1, least)
    out = [(length, *longer)] if length <= order else []
    if length > 2:
        state, arcs = levels[-2:]
        taken = np.bincount(arcs.context[arcs.is_state],
                            weights=(arcs.own - discount * (arcs.counts < 0))[arcs.is_state],
                            minlength=len(state.keys))
        out.append((2 - length, state.keys[state.is_state], taken[state.is_state]))
    return out


def token_chances(block: dict, told: dict, order: int, least: int, discount: float,
                  alone: np.ndarray) -> np.ndarray:
    """Probability of every token of a block after those before it in its text.

    The automaton's state depends on the last words only, so all tokens move at once. An arc
    has its discounted share of the state's count; what the arcs leave goes to the shorter
    state that a failure leads to. ``alone`` is the probability in the empty state.
    """
    chance = alone.copy()
    levels, _ = _levels(block, told, order, least)
    inside = np.ones(len(chance), dtype=bool)
    inside[np.cumsum(block["lengths"])[:-1]] = inside[0] = False
    for depth, (state, arcs) in enumerate(zip(levels[:-1], levels[1:]), 1):
        taken = np.zeros(len(state.keys))
        taken[state.is_state] = np.abs(told[-depth])
        at = np.flatnonzero(inside & (np.roll(state.place, 1) >= 0))
        context, gram = state.place[at - 1], arcs.place[at]
        total = np.abs(state.counts[context])
        share = np.zeros(len(at))
        share[gram >= 0] = np.abs(arcs.counts[gram[gram >= 0]]) - discount
        chance[at] = (share + (total - taken[context]) * chance[at]) / total
    return chance


def score_texts(docs: DataFrame, order: int = 3, least: int = 2,
                discount: float = 0.5) -> DataFrame:
    """Score every row of ``docs`` (``id`` long, ``text``, ``train`` boolean).

    Words are runs without ASCII white space, A-Z lower-cased; one end token follows. The
    counts of all words of all training rows are exact. Every n-gram of two to ``order``
    words that occurs ``least`` times or more in them is part of the model, however large
    the corpus; the rest is left to the shorter contexts. Null texts have the end token
    alone, and rows with a null id or repeated rows are scored like any other.

    Returns ``id``, ``train``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``
    (words on their own, counts plus one) and ``score``, both as log10 of a probability.

    Texts are encoded once in blocks. Each block asks for the corpus counts of its own words
    and n-grams only, one length after the other, so no process holds the whole model.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("id").cast("long"), F.col("text").cast("binary"),
                       F.coalesce("train", F.lit(False)))
    blocks = coded_blocks(rows)
    tokens, _, parts = corpus_size(blocks)

    def ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words, counts in zip(*(c.to_pylist() for c in batch.columns)):
                words = unpack(words, np.uint64)
                at = np.argsort(words)
                yield from _asked(block, parts, [(1, words[at], unpack(counts, np.int64)[at])]
                                  ).to_batches()

    def summed(asked: DataFrame) -> DataFrame:
        path = work_path(spark, "corpus-counts")
        asked.groupBy("level", "part").applyInArrow(_sum_part, ANSWER).write.parquet(path)
        return spark.read.parquet(path)

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [int((unpack(x.as_py(), np.float64) < 0).sum()) for x in batch.column(0)]
            yield pa.record_batch([pa.array(marks, pa.int64())], names=["words"])

    told = summed(blocks.select("block", "words", "counts").mapInArrow(ask_words, ASKED))
    different = told.select("numbers").mapInArrow(marked, "words long").agg(
        F.sum("words")).first()[0] or 0

    def ask_grams(length: int):
        def run(block: pa.Table, answers: pa.Table) -> pa.Table:
            b, known = _read(block, answers)
            return _asked(b["block"], parts, _questions(b, known, length, order, least, discount))

        return run

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        b, known = _read(block, answers)
        counts, at = b["counts"], b["tokens"]
        alone = ((counts + 1) / (tokens + different + 1))[at]
        chance = token_chances(b, known, order, least, discount, alone)
        begins = np.cumsum(b["lengths"]) - b["lengths"]
        return pa.table(
            [pa.ipc.open_stream(b["ids"]).read_all().column(0), pa.array(b["train"]),
             pa.array(b["lengths"].astype(np.int64)),
             pa.array(np.add.reduceat((counts > 0)[at].astype(np.int64), begins)),
             pa.array(np.full(len(begins), tokens)), pa.array(np.add.reduceat(np.log10(alone), begins)),
             pa.array(np.add.reduceat(np.log10(chance), begins))],
            names=["id", "train", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    for length in range(2, order + 2 if order > 1 else 2):
        asked = blocks.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(
            ask_grams(length), ASKED)
        told = told.unionByName(summed(asked))
    return blocks.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(
        score, "id long, train boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double")
