"""Group statistics: daily mean log sales of an item over a group of stores.

A group is an item together with a store attribute (city, state, type or
cluster), or the item alone. Its daily mean divides the summed ``y`` by the
number of the group's series, silent ones included. The statistics over the
last n daily means (mean, median, sample deviation) are computed for a batch
of groups at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.dims import bounded_broadcast

LEVELS = ("city", "state", "type", "cluster")


def attach_store_levels(snap: DataFrame, stores: DataFrame) -> DataFrame:
    """Add the store attributes (null for a store missing from ``stores``)."""
    dim = stores.select("store_nbr", *LEVELS).dropDuplicates(["store_nbr"])
    return snap.join(bounded_broadcast(dim), "store_nbr", "left")


def group_daily_sums(snap: DataFrame, level: str | None, days: int) -> DataFrame:
    """Per (item[, level], cutoff): the series count and summed ``d_1..d_days``.

    ``snap`` holds one row per series and cutoff with ``d_L`` = ``y`` at lag L.
    """
    keys = ["item_nbr"] + ([level] if level else []) + ["cutoff"]
    aggs = [F.count(F.lit(1)).alias("n_series")]
    aggs += [F.sum(f"d_{lag}").alias(f"s_{lag}") for lag in range(1, days + 1)]
    return snap.groupBy(*keys).agg(*aggs)


def window_stats(sums: DataFrame, keys: list[str], windows=(7, 14, 31),
                 chained: bool = False) -> DataFrame:
    """``mean_n``, ``median_n`` and ``std_n`` of the first n daily means, per group.

    With ``chained`` the median also covers the mean, and the deviation the
    mean and the median, as when each statistic is appended to the row
    before the next is computed.
    """
    names = [f"{stat}_{n}" for n in windows for stat in ("mean", "median", "std")]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count = batch.column(len(keys)).to_numpy()
            total = batch.column(len(keys) + 1).flatten().to_numpy().reshape(len(count), -1)
            stats = []
            for n in windows:
                days = total[:, :n] / count[:, None]
                for stat in (np.mean, np.median, partial(np.std, ddof=1)):
                    stats.append(stat(days, axis=1) if len(days) else np.zeros(0))
                    if chained:
                        days = np.column_stack([days, stats[-1]])
            yield pa.record_batch([*batch.columns[:len(keys) + 1], *map(pa.array, stats)],
                                  names=[*keys, "n_series", *names])

    rows = sums.select(*keys, "n_series", F.array(*[
        F.col(f"s_{lag}").cast("double") for lag in range(1, max(windows) + 1)]).alias("sums"))
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:len(keys) + 1]]
    return rows.mapInArrow(compute, ", ".join([*kinds, *[f"{name} double" for name in names]]))


def _keys(level: str | None) -> list[str]:
    return ["item_nbr"] + ([level] if level else []) + ["cutoff"]


def group_stats(snap: DataFrame, level: str | None, windows=(7, 14, 31),
                chained: bool = False, prefix: str | None = None) -> DataFrame:
    """Wide statistics per (item[, level], cutoff): ``{prefix}_{stat}_{n}``."""
    keys = _keys(level)
    stats = window_stats(group_daily_sums(snap, level, max(windows)), keys, windows, chained)
    prefix = prefix if prefix is not None else (level or "item")
    cols = [F.col(f"{s}_{n}").alias(f"{prefix}_{s}_{n}") for n in windows
            for s in ("mean", "median", "std")]
    return stats.select(*keys, "n_series", *cols)


def group_stats_long(snap: DataFrame, level: str | None, windows=(7, 14, 31),
                     chained: bool = False) -> DataFrame:
    """One row per group, cutoff and window: ``n, mean, median, std``."""
    keys = _keys(level)
    stats = window_stats(group_daily_sums(snap, level, max(windows)), keys, windows, chained)
    rows = [F.struct(F.lit(n).alias("n"), F.col(f"mean_{n}").alias("mean"),
                     F.col(f"median_{n}").alias("median"), F.col(f"std_{n}").alias("std"))
            for n in windows]
    return stats.select(*keys, F.inline(F.array(*rows)))


def group_daily_long(snap: DataFrame, level: str | None, days: int) -> DataFrame:
    """One row per group, cutoff and lag 1..days with ``n_series`` and ``mean_y``."""
    keys = _keys(level)
    sums = group_daily_sums(snap, level, days)
    rows = [F.struct(F.lit(lag).alias("lag"), (F.col(f"s_{lag}") / F.col("n_series"))
                     .alias("mean_y")) for lag in range(1, days + 1)]
    return (sums.select(*keys, "n_series", F.inline(F.array(*rows)))
            .withColumn("date", F.date_sub(F.col("cutoff"), F.col("lag"))))


def attach_group_stats(snap: DataFrame, stats: DataFrame, level: str | None) -> DataFrame:
    """Left-join group statistics back onto series rows (null-safe on the level)."""
    if level is None:
        return snap.join(stats.drop("n_series"), ["item_nbr", "cutoff"], "left")
    s = stats.drop("n_series").withColumnRenamed(level, "_lvl") \
        .withColumnRenamed("item_nbr", "_item").withColumnRenamed("cutoff", "_cut")
    cond = ((snap["item_nbr"] == s["_item"]) & (snap["cutoff"] == s["_cut"])
            & snap[level].eqNullSafe(s["_lvl"]))
    return snap.join(s, cond, "left").drop("_item", "_cut", "_lvl")
