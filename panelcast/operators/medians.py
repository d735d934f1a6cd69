"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 1_000  # an approximate quantile is off by at most one in so many rows


def exact_median(rows: DataFrame, group: str, value: str) -> DataFrame:
    """``(group, median)`` over non-null values; of an even number, the mean of the middle two.

    Approximate quantiles close in on the middle from both sides. Only the few values between
    them are then ranked, so no group is ever sorted or held as a whole. ``rows`` is read
    twice.
    """
    known = rows.where(F.col(value).isNotNull()).select(group, F.col(value).alias("_v"))
    share = 2 / ACCURACY
    near = (known.groupBy(group).agg(F.count(F.lit(1)).alias("_n"), F.percentile_approx(
        "_v", [0.5 - share, 0.5 + share], ACCURACY).alias("_q"), F.min("_v").alias("_min"),
        F.max("_v").alias("_max")))
    # Tiny groups may have both quantiles on one side of the middle.
    small = F.col("_n") <= ACCURACY
    near = near.select(F.col(group).alias("_g"), "_n",
                       F.when(small, F.col("_min")).otherwise(F.col("_q")[0]).alias("_low"),
                       F.when(small, F.col("_max")).otherwise(F.col("_q")[1]).alias("_high"))
    placed = known.join(near, F.col(group).eqNullSafe(F.col("_g"))).where("_v <= _high")
    # All values below the range are one entry; equal values are counted together.
    counts = (placed.withColumn("_v", F.when(F.col("_v") >= F.col("_low"), F.col("_v")))
              .groupBy(group, "_n", "_v").agg(F.count(F.lit(1)).alias("_c")))
    upto = F.sum("_c").over(Window.partitionBy(group).orderBy(F.col("_v").asc_nulls_first()))
    ranked = counts.withColumn("_last", upto).withColumn("_first", F.col("_last") - F.col("_c") + 1)
    lower, upper = F.expr("(_n + 1) div 2"), F.expr("_n div 2 + 1")
    holds = [F.max(F.when(rank.between(F.col("_first"), F.col("_last")), F.col("_v")))
             for rank in (lower, upper)]
    return ranked.groupBy(group).agg(((holds[0] + holds[1]) / 2).alias("median"))
