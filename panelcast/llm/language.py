"""Language identification with string kernels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
SLOTS = 1 << 18  # hashed n-grams that a text can have
LETTER = np.array([chr(c).isalpha() for c in range(0x110000)])
BATCH = 64


@dataclass(frozen=True)
class LanguageModel:
    """Weights of every n-gram that a landmark has, per language."""

    languages: list[str]
    longest: int
    column: np.ndarray  # slot of an n-gram -> row of ``weights``, the last row for all others
    weights: np.ndarray


def grams(text: str, longest: int) -> np.ndarray:
    """Slots of the different n-grams (1 to ``longest`` characters) of a whole text.

    Letters are lower-cased; everything else counts as a space. A text without a letter
    has none.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letters = LETTER[points]
    if not letters.any():
        return np.zeros(0, dtype=np.int64)
    points = np.where(letters, points, 32).astype(np.uint64)
    seen = np.zeros(SLOTS, dtype=bool)
    code = np.zeros(len(points), dtype=np.uint64)
    for n in range(1, min(longest, len(points)) + 1):
        code = code[:len(points) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + points[n - 1:]
        seen[((code * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(46)).astype(np.int64)] = True
    return np.flatnonzero(seen)


def train(examples: list[tuple[str, str]], landmarks: int = 160, longest: int = 4,
          ridge: float = 0.01) -> LanguageModel:
    """Fit one-versus-rest kernel ridge regression on ``(text, language)`` examples.

    The kernel of two texts is the number of n-grams (all lengths blended) that both have,
    divided by the root of the product of their numbers of n-grams. The Nystroem method
    keeps the kernels with ``landmarks`` examples, spread evenly over the languages. A
    text's score is then linear in the n-grams it has, so the landmark table and the
    regression weights are multiplied once, here.
    """
    return train_on_grams([(grams(text, longest), lang) for text, lang in examples],
                          landmarks, longest, ridge)


def train_on_grams(examples: list[tuple[np.ndarray, str]], landmarks: int = 160, longest: int = 4,
                   ridge: float = 0.01) -> LanguageModel:
    """As :func:`train`, on texts that are n-gram slots already; those without any are ignored."""
    found = [(slots, lang) for slots, lang in examples if len(slots)]
    languages = sorted({lang for _, lang in found})
    names = np.array([lang for _, lang in found])
    chosen = np.concatenate([np.flatnonzero(names == x)[:-(-landmarks // len(languages))]
                             for x in languages]) if languages else np.zeros(0, dtype=int)
    used = np.unique(np.concatenate([found[i][0] for i in chosen] or [np.zeros(0, dtype=int)]))
    column = np.full(SLOTS, len(used), dtype=np.int32)
    column[used] = np.arange(len(used))
    if not languages:
        return LanguageModel([], longest, column, np.zeros((1, 0), dtype=np.float32))
    marks = presence([found[i][0] for i in chosen], column, len(used)).T
    marks = marks / np.sqrt(marks.sum(axis=0))
    kernel = np.vstack([presence([s for s, _ in found[k:k + BATCH]], column, len(used)) @ marks
                        for k in range(0, len(found), BATCH)]).astype(np.float64)
    kernel /= np.sqrt([len(slots) for slots, _ in found])[:, None]
    target = np.where(names[:, None] == np.array(languages)[None, :], 1.0, -1.0)
    balance = 1 / np.array([(names == x).sum() for x in names])[:, None]
    left = kernel.T @ (balance * kernel) + ridge * kernel[chosen] / len(chosen)
    solved = np.linalg.lstsq(left, kernel.T @ (balance * target), rcond=1e-10)[0]
    return LanguageModel(languages, longest, column, (marks @ solved).astype(np.float32))


def presence(texts: list[np.ndarray], column: np.ndarray, width: int) -> np.ndarray:
    """One row per text with a 1 for each landmark n-gram that it has."""
    out = np.zeros((len(texts), width + 1), dtype=np.float32)
    for row, slots in enumerate(texts):
        out[row, column[slots]] = 1
    return out[:, :width]


def predict(texts: list[str | None], model: LanguageModel) -> tuple[list[str], list[float]]:
    """Language and score (0 to 1) of each text; ``und`` and 0 where no letter is found."""
    names, scores = [], []
    for start in range(0, len(texts), BATCH):
        slots = [grams(t or "", model.longest) for t in texts[start:start + BATCH]]
        known = np.array([len(s) > 0 for s in slots]) & bool(model.languages)
        if model.languages:
            values = presence(slots, model.column, len(model.weights)) @ model.weights
            values /= np.sqrt([[max(1, len(s))] for s in slots])
        for row, ok in enumerate(known):
            best = int(values[row].argmax()) if ok else 0
            names.append(model.languages[best] if ok else UNKNOWN)
            scores.append(float(np.clip((values[row, best] + 1) / 2, 0, 1)) if ok else 0.0)
    return names, scores


def fit_languages(docs: DataFrame, usable: Column, text_col: str = "text",
                  lang_col: str = "lang", examples: int = 300, most: int = 30_000,
                  longest: int = 4, **options) -> LanguageModel:
    """Train on up to ``examples`` whole texts of each language among the ``usable`` rows.

    The examples are the texts with the lowest hashes, whatever the order and partitions
    of the input. Beyond ``most`` texts in all, each language has fewer, one at least. Only
    their n-grams reach the driver, which are bounded however long a text is.
    """
    rows = (docs.where(usable & F.col(lang_col).isNotNull())
            .select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"),
                    (F.xxhash64(text_col) / F.lit(2.0 ** 64) + 0.5).alias("rank")))
    counts = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("count"))
    languages = counts.count()
    examples = max(1, min(examples, most // max(1, languages)))
    if languages <= most:
        counts = F.broadcast(counts)  # so that no text moves before it is chosen
    few = (rows.where("text IS NOT NULL").join(counts, "lang")
           .where(F.col("rank") <= 3.0 * examples / F.col("count") + 1e-9).drop("count").distinct())
    lowest = (few.withColumn("place", F.row_number().over(
                  Window.partitionBy("lang").orderBy("rank", "text")))
              .where(F.col("place") <= examples))

    @F.pandas_udf("binary")
    def slots(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: grams(t, longest).astype(np.int32).tobytes())

    found = sorted(tuple(r) for r in lowest.select("lang", "place", slots("text")).collect())
    return train_on_grams([(np.frombuffer(g, np.int32), lang) for lang, _, g in found],
                          longest=longest, **options)


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct ``(lang_pred, score)`` of a text column, read whole.

    A null text, or one without a letter, is ``und`` with score 0.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def language(texts: pd.Series) -> pd.DataFrame:
        names, scores = predict(texts.tolist(), shared.value)
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return language(text)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row; repeated rows give repeated results."""
    return (docs.select(id_col, language_of(F.col(text_col), model).alias("found"))
            .select(id_col, "found.lang_pred", "found.score"))
