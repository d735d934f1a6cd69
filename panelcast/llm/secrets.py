"""Find secrets in text: a wide scan, then a random forest that removes false positives."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import materialize

# A run of at least 16 key characters with a digit in it.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_\-])(?=[A-Za-z+/_\-]*[0-9])[A-Za-z0-9+/_\-]{16,}={0,2}")
# Whatever is assigned to the name of a credential or sent in an authorization header.
ASSIGNED = re.compile(r"""(?:passw|passphrase|pwd|secret|token|key|credential|authorization)[\w\-]{0,40}["']?
    [ \t]*(?:=>|:=|=|:)[ \t]*(?:(?:bearer|basic|token)[ \t]+)?
    (?:"(?P<double>(?:[^"\\\n]|\\.)+)"|'(?P<single>(?:[^'\\\n]|\\.)+)'
    |["']?(?P<bare>[^\s"']*[^\s"',;)]))""", re.IGNORECASE | re.VERBOSE)
# The password in an address, and a whole private key.
ADDRESS = re.compile(r"://[^\s/:@]*:([^\s/@]+)@")
PRIVATE_KEY = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]*(?:-(?!----)[^-]*)*-----END [A-Z ]*PRIVATE KEY-----")
SCHEME = re.compile(r"(?:bearer|basic|token)[ \t]+(?=\S)", re.IGNORECASE)
WORD = re.compile(r"[^\W\d_]+")
AROUND = 48  # characters read on either side of a candidate
NEAR_WORDS = 3
BUCKETS = 16
SYMBOLS = "abcdefghijklmnopqrstuvwxyz0#"  # 0: any digit, #: anything else


@dataclass(frozen=True)
class TextHabits:
    """How ordinary text runs: log-odds of character pairs, and its words."""

    pairs: np.ndarray
    words: frozenset


def _codes(value: str) -> np.ndarray:
    plain = "".join("0" if c.isdigit() else c if c in SYMBOLS else "#" for c in value.lower())
    return np.array([SYMBOLS.index(c) for c in plain], dtype=int)


def learn_habits(texts: list[str]) -> TextHabits:
    """Character transitions and dictionary of the words that surround labelled findings."""
    words = Counter(w.lower() for t in texts for w in WORD.findall(t))
    counts = np.ones((len(SYMBOLS), len(SYMBOLS)))
    for word, n in words.items():
        codes = _codes(word)
        np.add.at(counts, (codes[:-1], codes[1:]), n)
    share = counts / counts.sum(axis=1, keepdims=True)
    return TextHabits(np.log(share * len(SYMBOLS)), frozenset(w for w in words if len(w) > 2))


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Start and end of key-like runs, assigned credentials, passwords in addresses and private
    keys, each once. What lies inside one of the last two is no candidate of its own."""
    found = {m.span() for m in CANDIDATE.finditer(text)}
    ends = dict(found)
    for m in ASSIGNED.finditer(text):
        start, end = m.span(m.lastgroup)
        scheme = SCHEME.match(text, start, end)
        start = scheme.end() if scheme else start
        if text[ends.get(start, start):end].strip(".,;:)]}>"):  # more than a sentence's end
            found.add((start, end))
    whole = [m.span() for m in PRIVATE_KEY.finditer(text)] + [m.span(1) for m in ADDRESS.finditer(text)]
    for start, end in whole:
        found = {s for s in found if s[1] <= start or s[0] >= end}
    return sorted(found.union(whole))


def features(value: str, before: str, after: str, path: str, habits: TextHabits) -> list[float]:
    """Numbers that tell a secret from an identifier, a checksum or a long word."""
    codes = _codes(value)
    kinds = np.where(codes < 26, 0, codes)
    covered, at, low = 0, 0, value.lower()
    while at < len(low):
        size = next((n for n in range(min(12, len(low) - at), 2, -1)
                     if low[at:at + n] in habits.words), 0)
        covered, at = covered + size, at + max(1, size)
    steps = slice(None, -1), slice(1, None)
    if len(codes) < 2:
        steps = slice(None), slice(None)
    out = [len(value), (codes == 26).mean(), np.mean([c.isupper() for c in value]),
           len(set(value)) / len(value), (kinds[steps[1]] != kinds[steps[0]]).mean(),
           habits.pairs[codes[steps[0]], codes[steps[1]]].mean(), covered / len(value),
           float(before.rstrip().endswith(("=", ":", "=\"", ":\"", "= \"", ": \"", "='", "= '")))]
    for words in (WORD.findall(before)[-NEAR_WORDS:], WORD.findall(after)[:NEAR_WORDS],
                  WORD.findall(path)):
        buckets = np.zeros(BUCKETS)
        for word in words:
            buckets[zlib.crc32(word.lower().encode()) % BUCKETS] = 1
        out.extend(buckets)
    return [float(x) for x in out]


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    path_col: str = "source") -> DataFrame:
    """``(id, path, start, value, before, after)`` of everything that may be a secret.

    Whole texts are scanned; null texts hold nothing and a null path is empty.
    """
    @F.pandas_udf("array<struct<start: int, value: string, before: string, after: string>>")
    def scan(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [
            (start, t[start:end], t[max(0, start - AROUND):start], t[end:end + AROUND])
            for start, end in candidate_spans(t or "")])

    return (docs.select(F.col(id_col).alias("id"), F.coalesce(path_col, F.lit("")).alias("path"),
                        F.explode(scan(text_col)).alias("found"))
            .select("id", "path", "found.*"))


def _with_features(candidates: DataFrame, habits: TextHabits) -> DataFrame:
    @F.pandas_udf("array<double>")
    def numbers(value: pd.Series, before: pd.Series, after: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([features(*row, habits) for row in zip(value, before, after, path)])

    return candidates.withColumn("features", array_to_vector(
        numbers("value", "before", "after", "path")))


def train_filter(findings: DataFrame, examples: int = 5_000, trees: int = 60, depth: int = 8,
                 seed: int = 5) -> tuple[RandomForestClassificationModel | float, TextHabits]:
    """Fit the forest on findings labelled ``is_secret``.

    If all labels are equal there is nothing to tell apart: the model is then the score of
    every candidate, 1 or 0 as they are labelled, and 1 without any finding.

    Findings have ``path``, ``value``, ``before`` and ``after``; secrets and others weigh the
    same in sum. The words and character transitions of ordinary text are learned from the
    surroundings of up to ``examples`` of them, those whose value hashes lowest. Findings and
    their features are written once, since the forest reads them several times.
    """
    findings = materialize(findings.select("path", "value", "before", "after", "is_secret"))
    texts = (findings.orderBy(F.xxhash64("value", "before")).limit(examples)
             .select(F.concat_ws(" ", "before", "after").alias("text")).toPandas()["text"])
    habits = learn_habits(texts.tolist())
    share = findings.agg(F.avg(F.col("is_secret").cast("double"))).first()[0]
    if share in (None, 0.0, 1.0):
        return 1.0 if share is None else share, habits
    forest = RandomForestClassifier(labelCol="label", weightCol="weight", numTrees=trees,
                                    maxDepth=depth, seed=seed)
    rows = materialize(_with_features(findings, habits).select(
        "features", F.col("is_secret").cast("double").alias("label"),
        F.when(F.col("is_secret"), 0.5 / share).otherwise(0.5 / (1 - share)).alias("weight")))
    return forest.fit(rows), habits


def find_secrets(docs: DataFrame, model: RandomForestClassificationModel | float, habits: TextHabits,
                 threshold: float = 0.5, **columns) -> DataFrame:
    """``(id, start, length, digest, score, is_secret)`` for every candidate in ``docs``.

    The value itself is not returned, only its SHA-256. Equal values in several places, and
    repeated rows, are reported each time. An empty table gives no rows.
    """
    scored = find_candidates(docs, **columns)
    if isinstance(model, float):
        score = F.lit(model)
    else:
        scored = model.transform(_with_features(scored, habits))
        score = vector_to_array("probability")[1]
    return scored.select("id", "start", F.length("value").alias("length"),
                         F.sha2(F.col("value").cast("binary"), 256).alias("digest"),
                         score.alias("score"), (score >= threshold).alias("is_secret"))
