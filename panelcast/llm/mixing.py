"""Mix sources to target weights by Poisson replication, on built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.session import materialize

STEP = 500.0  # a larger mean is drawn as a sum of draws with means up to this
SENT_SOURCES = 100_000  # sources whose rates are sent to every task
SALTS = 64  # parts in which a source is joined when there are more sources


def uniform(seed: int, *cols: Column) -> Column:
    """A number in [0, 1) that depends only on the seed and the given values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / F.lit(float(1 << 53))


def poisson_count(mean: Column, draw: Column) -> Column:
    """The smallest k with P(count <= k) above ``draw``: the inverse Poisson distribution."""
    first = F.exp(-mean)
    last = (mean + 12 * F.sqrt(mean) + 20).cast("int")
    start = F.struct(first.alias("p"), first.alias("sum"), F.lit(0).alias("n"))

    def step(acc: Column, k: Column) -> Column:
        p = acc["p"] * mean / k
        return F.when(draw < acc["sum"], acc).otherwise(
            F.struct(p.alias("p"), (acc["sum"] + p).alias("sum"), k.alias("n")))

    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda acc: acc["n"])


def repetitions(mean: Column, seed: int, *identity: Column) -> Column:
    """How often a row with this identity is repeated, for a mean of any size."""
    steps = F.greatest(F.lit(1), F.ceil(mean / STEP).cast("int"))
    return F.aggregate(F.sequence(F.lit(1), steps), F.lit(0),
                       lambda n, k: n + poisson_count(mean / steps, uniform(seed, k, *identity)))


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None,
                     source_col: str = "source", text_col: str = "text",
                     evenness: float = 0.5) -> DataFrame:
    """``(source, rate)``: the mean repetition of a source's rows that meets its weight.

    ``weights`` names a target share of all characters for each source; a source without
    one (null sources included) is left out of the mix. By default a source's weight is its
    number of characters to the power ``evenness``, which lifts small sources. The expected
    size of the mix is that of the input. An empty input has no rates.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(
        F.sum(F.coalesce(F.length(text_col), F.lit(0)) + 1).cast("double").alias("size"))
    weight = F.pow("size", F.lit(evenness))
    if weights is not None:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("source") == name, F.lit(float(value))).otherwise(weight)
    weighted = materialize(sizes.withColumn("weight", weight))
    size, whole = weighted.agg(F.sum("size"), F.sum("weight")).first()
    scale = (size or 0.0) / whole if whole else 0.0
    return weighted.select("source", (F.col("weight") / F.col("size") * scale).alias("rate"))


def mix_sources(docs: DataFrame, rates: DataFrame, id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text",
                seed: int = 11) -> DataFrame:
    """Repeat every row by its Poisson count and shuffle the copies over all partitions.

    The result has the columns of ``docs`` and ``copy`` (from 1; it replaces a column of
    that name). The count depends on seed, id and text alone, so a rerun gives the same
    mix, and rows repeated in the input are repeated alike. Sources without a rate, and
    rows that draw a zero, are left out.

    Rates go to every task up to ``SENT_SOURCES`` sources. Beyond that both sides are
    joined in ``SALTS`` parts of each source, so that a large source is spread.
    """
    docs = docs.drop("copy")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       F.col(source_col).alias("from"),
                       F.xxhash64(F.col(id_col), F.col(text_col)).alias("identity"))
    if rates.count() <= SENT_SOURCES:
        joined = rows.join(F.broadcast(rates), F.col("from").eqNullSafe(F.col("source")))
    else:
        parts = rates.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        joined = rows.join(parts, F.col("from").eqNullSafe(F.col("source"))
                           & (F.pmod("identity", F.lit(SALTS)) == F.col("part")))
    times = repetitions(F.col("rate"), seed, F.col("identity"))
    copies = (joined.withColumn("times", times).where("times > 0")
              .select("doc", "identity", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy"))
              .withColumn("place", F.xxhash64(F.lit(seed), "copy", "identity")))
    return (copies.repartition("place").sortWithinPartitions(F.xxhash64("place"))
            .select("doc.*", "copy"))
