"""Find benchmark passages in training text with spaced seeds, on built-in functions only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.session import materialize

# Positions of a run of words that a seed reads (1) or ignores (0). The first finds passages
# in which every fifth word is substituted, the second those with closer pairs of substitutes.
SEEDS = ("110111101", "11100111")
SPAN = max(map(len, SEEDS))
SHORTEST = min(map(len, SEEDS))
REACH = 12  # words compared on either side of a hit
RUN = 13  # words in a row that are enough for a passage of a longer item
BLOCK_HASHES = 200_000  # benchmark hashes held in memory at a time


def words(text: Column) -> Column:
    """Hashes of the lower-cased words (runs of letters and digits) of a text."""
    parts = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(parts, lambda w: F.xxhash64(w))


def _hashes(df: DataFrame, tokens: str) -> DataFrame:
    """A row per word position and seed: ``at`` and ``seed_hash``."""
    starts = F.sequence(F.lit(0), F.size(tokens) - SHORTEST)
    placed = df.where(F.size(tokens) >= SHORTEST).withColumn("at", F.explode(starts))
    hashes = [F.xxhash64(F.lit(number), *[F.get(F.col(tokens), F.col("at") + k)
                                          for k, bit in enumerate(seed) if bit == "1"])
              for number, seed in enumerate(SEEDS)]
    return placed.withColumn("seed_hash", F.explode(F.array(*hashes)))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id", item_text: str = "text",
               overlap: float = 0.8) -> DataFrame:
    """``(doc_id, item_id, overlap)`` for each document that holds a passage of an item.

    A seed hash that a document shares with an item lines the two up. The words up to
    ``REACH`` before and after the seed are then compared one by one, as far as both texts
    go; the document holds the passage if a share of ``overlap`` or more are equal, among
    all of them or in ``RUN`` words in a row (all words of a shorter item), so quotes from
    the middle are found and substituted words tolerated. The best such share is returned.

    Null and short texts (under ``SHORTEST`` words) match nothing: so few words in common are
    no sign of a leak. Repeated documents or items
    give one row per pair of ids; rows without an id are grouped under null. The benchmark
    is met in blocks of ``BLOCK_HASHES`` hashes, each small enough to send to every task;
    the documents are never shuffled.
    """
    items = benchmark.select(F.col(item_col).alias("item"),
                             words(F.col(item_text)).alias("item_words"))
    start = F.greatest(F.lit(0), F.col("at") - REACH)
    seeds = materialize(_hashes(items, "item_words").select(
        "seed_hash", "item", (F.col("at") - start).cast("int").alias("before"),
        F.slice("item_words", start + 1, F.col("at") - start + SPAN + REACH).alias("near")
    ).distinct())
    blocks = max(1, -(-seeds.count() // BLOCK_HASHES))
    texts = docs.select(F.col(id_col).alias("doc"), words(F.col(text_col)).alias("doc_words"))
    found = [_leaks_of(texts, seeds.where(F.pmod(F.xxhash64("seed_hash", "item", "before"),
                                                 F.lit(blocks)) == k), overlap)
             for k in range(blocks)]
    return (reduce(DataFrame.unionByName, found)
            .groupBy("doc", "item").agg(F.max("same").alias("overlap"))
            .select(F.col("doc").alias(id_col), F.col("item").alias(item_col), "overlap"))


def _leaks_of(texts: DataFrame, seeds: DataFrame, overlap: float) -> DataFrame:
    """Pairs whose aligned words agree.

    The words around a hit are cut out inside the join's compiled loop (the generator keeps
    Spark from moving that step), so that no row carries a copy of its whole document.
    """
    hits = _hashes(texts, "doc_words").join(F.broadcast(seeds), "seed_hash")
    first = F.col("at") - F.col("before")
    missing = F.greatest(-first, F.lit(0))  # words of the item before the document begins
    around = F.concat(F.array_repeat(F.lit(None).cast("long"), missing),
                      F.slice("doc_words", F.greatest(first, F.lit(0)) + 1,
                              F.greatest(F.size("near") - missing, F.lit(0))))
    cut = hits.select("doc", "item", "near", F.explode(F.array(around)).alias("around"))
    equal = F.transform(F.sequence(F.lit(0), F.size("near") - 1), lambda k: F.coalesce(
        F.get(F.col("near"), k) == F.get(F.col("around"), k), F.lit(False)).cast("int"))
    run = F.least(F.lit(RUN), F.size("near"))
    aligned = F.size(F.filter("around", lambda w: w.isNotNull()))
    runs = F.transform(F.sequence(F.lit(0), F.size("near") - run),
                       lambda k: _total(F.slice("equal", k + 1, run)) / run)
    whole = F.when(aligned >= run, _total(F.col("equal")) / aligned)
    return (cut.withColumn("equal", equal)
            .select("doc", "item", F.greatest(whole, F.array_max(runs)).alias("same"))
            .where(F.col("same") >= overlap))


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda a, b: a + b)
