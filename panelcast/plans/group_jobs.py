"""Group statistics jobs: daily means of an item over groups of its stores.

The series snapshot carries ``d_1..d_31`` (daily ``y``, zero-filled); the
group aggregate sums them and counts the group's series, so silent series
enter the divisor without a dense calendar.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import groups as G
from panelcast.operators import windows as W
from panelcast.operators.windows import Cutoff, snapshot
from panelcast.plans.calendar import FORECAST_CUTOFF
from panelcast.plans.common import forecast_panel
from panelcast.sources.tables import read_table

WINDOWS = (7, 14, 31)
DAYS = max(WINDOWS)


def daily_snapshot(spark: SparkSession, tables_dir: str, extra=()) -> DataFrame:
    """Series at the forecast cutoff with daily values and store attributes."""
    panel = forecast_panel(spark, tables_dir)
    snap = snapshot(panel, [Cutoff(FORECAST_CUTOFF, "forecast")],
                    W.daily_values(DAYS) + list(extra))
    return G.attach_store_levels(snap, read_table(spark, tables_dir, "stores"))


def group_daily_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean log sales of each (item, city) over its series, last 31 days."""
    long = G.group_daily_long(daily_snapshot(spark, tables_dir), "city", DAYS)
    return long.select("item_nbr", "city", "date", "n_series", "mean_y")


def _stats(spark, tables_dir, level, chained=False) -> DataFrame:
    return G.group_stats_long(daily_snapshot(spark, tables_dir), level, WINDOWS, chained)


def group_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, median and deviation of (item, city) daily means over 7, 14 and 31 days."""
    return _stats(spark, tables_dir, "city").select(
        "item_nbr", "city", "n", "mean", "median", "std")


def group_window_stats_chained(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`group_window_stats`, each statistic also covering those before it."""
    return _stats(spark, tables_dir, "city", chained=True).select(
        "item_nbr", "city", "n", "mean", "median", "std")


def item_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The window statistics of each item's daily mean across all its stores."""
    return _stats(spark, tables_dir, None).select("item_nbr", "n", "mean", "median", "std")


def store_group_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The window statistics grouped by store state, type and cluster."""
    snap = daily_snapshot(spark, tables_dir)
    parts = []
    for level in ("state", "type", "cluster"):
        s = G.group_stats_long(snap, level, WINDOWS)
        parts.append(s.select(F.lit(level).alias("level"),
                              F.col(level).cast("string").alias("level_value"),
                              "item_nbr", "n", "mean", "median", "std"))
    return reduce(DataFrame.unionByName, parts)


def series_group_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City and item window statistics, distinct-value count and no-sales rates per series."""
    zero = (7, 14, 30, 60, 140)
    snap = daily_snapshot(spark, tables_dir, [W.distinct_values(140)] + W.zero_rates(zero))
    city = G.group_stats(snap, "city", WINDOWS, prefix="city")
    item = G.group_stats(snap, None, WINDOWS, prefix="item")
    out = G.attach_group_stats(G.attach_group_stats(snap, city, "city"), item, None)
    stats = [f"{g}_{s}_{n}" for g in ("city", "item") for n in WINDOWS
             for s in ("mean", "median", "std")]
    return out.select("store_nbr", "item_nbr", *stats, "unique_140",
                      *[f"zero_rate_{n}" for n in zero])
