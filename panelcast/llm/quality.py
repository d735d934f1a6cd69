"""Text quality from a factorisation machine over words, structure and metadata.

Every text becomes a few hundred features: its words, hashed into buckets, and statistics of its
structure and metadata, each cut into levels. The machine weighs single features and all pairs
of them. Pair weights are products of short factors, so a text is scored in time that grows with
its features, not with its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log2, sqrt
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096  # that words are hashed into
LEVELS = 32  # of a statistic
STRUCTURE = 8  # statistics of a text
SAMPLE_ROWS = 10_000  # labelled texts to learn from, at most
FACTORS = 8
ROWS = 128  # texts that are scored or learned from together
STEPS = 1_500  # of learning, however few texts there are
_KINDS = np.zeros(256, dtype=np.int64)  # of a byte: 1 capital, 2 small letter, 3 digit, 4 sign
_KINDS[33:127] = 4
_KINDS[48:58], _KINDS[65:91], _KINDS[97:123] = 3, 1, 2


@dataclass
class QualityModel:
    """Weights of the factorisation machine, and the metadata columns it reads."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    metadata: tuple[str, ...]


def features(text: bytes, metadata: list[float | None]) -> np.ndarray:
    """Numbers of the features that a text has: its levels first, then its words' buckets."""
    words = text.split()
    different = set(words)
    kinds = np.bincount(_KINDS[np.frombuffer(text, np.uint8)], minlength=5).tolist()
    n, letters, seen = len(words) or 1, kinds[1] + kinds[2] or 1, len(text) or 1
    shares = (kinds[1] / letters, kinds[3] / seen, kinds[4] / seen, len(different) / n,
              sum(map(eq, words, words[1:])) / n, min(1.0, text.count(b"\n") / n))
    levels = [int(sqrt(s) * (LEVELS - 1)) for s in shares]
    levels += [_size_level(len(words)), _size_level(seen * 8 // n)]
    levels += [LEVELS - 1 if m is None else _size_level(m) for m in metadata]
    found = {BUCKETS + k * LEVELS + level for k, level in enumerate(levels)}
    return np.array([*found, *{crc32(w.lower()) % BUCKETS for w in different}], dtype=np.int32)


def _size_level(number: float) -> int:
    return min(LEVELS - 2, int(log2(1 + max(0, number)) * 1.5))


def matrix(rows: list[np.ndarray], width: int) -> np.ndarray:
    """A row per text. All its words together weigh as much as one level."""
    out = np.zeros((len(rows), width), dtype=np.float32)
    for line, found in zip(out, rows):
        words = found < BUCKETS
        line[found] = np.where(words, 1 / sqrt(max(1, words.sum())), 1)
    return out


def machine(x: np.ndarray, model: QualityModel) -> np.ndarray:
    """Log-odds of label 1: half the square of the factors' sum, less the sum of their squares."""
    pairs = (x @ model.factors) ** 2 - x ** 2 @ model.factors ** 2
    return model.bias + x @ model.weights + pairs.sum(axis=1) / 2


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def train_machine(rows: list[np.ndarray], labels: np.ndarray, metadata: tuple[str, ...],
                  rate: float = 0.01, decay: float = 1e-4) -> QualityModel:
    """Minimise the logistic loss by Adam steps over small groups of texts.

    Both labels weigh the same together, so the rarer one is not drowned out.
    """
    rng = np.random.default_rng(0)
    width = BUCKETS + (STRUCTURE + len(metadata)) * LEVELS
    weight = len(labels) / 2 / np.maximum(1, np.where(labels == 1, labels.sum(), (1 - labels).sum()))
    model = QualityModel(0.0, np.zeros(width, np.float32),
                         rng.normal(0, 0.05, (width, FACTORS)).astype(np.float32), metadata)
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (model.weights, model.factors)]
    step = 0
    while step < STEPS and len(rows):
        order = rng.permutation(len(rows))
        for start in range(0, len(rows), ROWS):
            some = order[start:start + ROWS]
            x = matrix([rows[k] for k in some], width)
            wrong = (_chance(machine(x, model)) - labels[some]) * weight[some] / len(some)
            wrong = wrong.astype(np.float32)
            sums = x @ model.factors
            slopes = (wrong @ x, x.T @ (wrong[:, None] * sums)
                      - (wrong @ x ** 2)[:, None] * model.factors)
            step += 1
            model.bias -= rate * float(wrong.sum())
            for p, slope, m in zip((model.weights, model.factors), slopes, moments):
                slope = slope + decay * p
                m[0] += 0.1 * (slope - m[0])
                m[1] += 0.001 * (slope ** 2 - m[1])
                p -= rate * m[0] / (1 - 0.9 ** step) / (np.sqrt(m[1] / (1 - 0.999 ** step)) + 1e-8)
    return model


def _inputs(docs: DataFrame, id_col: str, text_col: str, metadata: tuple[str, ...]) -> DataFrame:
    return docs.select(F.col(f"`{text_col}`").cast("binary").alias("text"),
                       F.array(*[F.col(f"`{m}`").cast("double") for m in metadata])
                       .cast("array<double>").alias("metadata"), F.col(f"`{id_col}`").alias("id"))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", metadata: tuple[str, ...] = ("n_chars",)) -> QualityModel:
    """Learn to tell texts of label 1 from those of label 0.

    At most about ``SAMPLE_ROWS`` rows of ``labels`` are used, chosen by a hash of their id, so
    documents are read once and never shuffled. Null labels are ignored. Without any label every
    score is 0.5; if all labels are equal, scores lean to that label.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    share = SAMPLE_ROWS / max(1, known.count())
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = _inputs(docs, id_col, text_col, metadata).join(
        F.broadcast(chosen.limit(2 * SAMPLE_ROWS)), "id").select(
        "text", "metadata", F.col("id").cast("string").alias("id"), "label")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t or b"", m).tobytes() for t, m in
                     zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            yield pa.record_batch([pa.array(found, pa.binary()), *batch.columns[2:]],
                                  names=["features", "id", "label"])

    learned = (rows.mapInArrow(read, "features binary, id string, label int").toArrow()
               .sort_by([("id", "ascending"), ("features", "ascending"), ("label", "ascending")]))
    found = [np.frombuffer(f, np.int32) for f in learned.column("features").to_pylist()]
    return train_machine(found, learned.column("label").to_numpy().astype(np.float64), metadata)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``(id, score)``, one row per row of ``docs``: the chance of label 1, from 0 to 1.

    Whole texts are read. A null text counts as an empty one, and a null metadata value as a
    level of its own. Repeated rows each get their score; an empty table gives no rows. Columns
    other than the text and the model's metadata are never looked at.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                rows = [features(t.as_py() or b"", m) for t, m in
                        zip(part.column(0), part.column(1).to_pylist())]
                odds = machine(matrix(rows, len(model.weights)), model)
                yield pa.record_batch([part.column(2), pa.array(_chance(odds), pa.float64())],
                                      names=["id", "score"])

    return _inputs(docs, id_col, text_col, model.metadata).mapInArrow(
        score, f"id {docs.schema[id_col].dataType.simpleString()}, score double")
