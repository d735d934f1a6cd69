"""Per-series feature jobs at the forecast cutoff (and at rolling cutoffs).

Each job reads the kept history once, attaches its cutoffs and evaluates
its features in one aggregate per (series, cutoff).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import windows as W
from panelcast.operators.windows import Cutoff, snapshot
from panelcast.plans.calendar import FORECAST_CUTOFF, HISTORY_END, VALIDATION_CUTOFF
from panelcast.plans.common import forecast_panel, unpivot
from panelcast.plans.presets import FULL
from panelcast.sources.tables import read_table

AT_FORECAST = [Cutoff(FORECAST_CUTOFF, "forecast")]
KEYS = ["store_nbr", "item_nbr"]


def _at_forecast(spark, tables_dir, features, plans=False) -> DataFrame:
    return snapshot(forecast_panel(spark, tables_dir, plans), AT_FORECAST, features)


def trailing_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean log sales over the 3, 5, 7, 14, 15, 30 and 140 days before the cutoff."""
    ns = (3, 5, 7, 14, 15, 30, 140)
    snap = _at_forecast(spark, tables_dir, W.trailing_means(ns))
    return snap.select(*KEYS, *[f"mean_{n}" for n in ns])


def trailing_promo_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promoted days over the 5, 14, 30, 60 and 140 days before the cutoff."""
    ns = (5, 14, 30, 60, 140)
    snap = _at_forecast(spark, tables_dir, W.trailing_promo_counts(ns))
    return snap.select(*KEYS, *[f"promo_{n}" for n in ns])


def no_sales_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of days without positive sales over the last 7, 14, 30, 60 and 140 days."""
    ns = (7, 14, 30, 60, 140)
    snap = _at_forecast(spark, tables_dir, W.zero_rates(ns))
    return snap.select(*KEYS, *[f"zero_rate_{n}" for n in ns])


def distinct_sales_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct daily log-sales values over the last 140 days, zero counted as a value."""
    snap = _at_forecast(spark, tables_dir, [W.distinct_values(140)])
    return snap.select(*KEYS, "unique_140")


BASIC_FEATURES = ["mean_7", "mean_140", "promo_14", "zero_rate_30"]


def _basic() -> list:
    return W.trailing_means((7, 140)) + W.trailing_promo_counts((14,)) + W.zero_rates((30,))


def forecast_cutoff_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four basic features of every series at the forecast cutoff."""
    snap = _at_forecast(spark, tables_dir, _basic())
    return snap.select(*KEYS, *BASIC_FEATURES)


def rolling_slice_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four basic features at every training, validation and forecast cutoff."""
    snap = snapshot(forecast_panel(spark, tables_dir), list(FULL.cutoffs), _basic())
    return snap.select(*KEYS, "cutoff", "role", *BASIC_FEATURES)


def weekday_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean log sales over the last 4, 13 and 20 same-weekday days, per weekday slot."""
    ks = (4, 13, 20)
    snap = _at_forecast(spark, tables_dir, W.weekday_means(ks))
    rows = [F.struct(F.lit(i).alias("i"), F.lit(k).alias("k"),
                     F.col(f"dow{k}_{i}").alias("mean")) for i in range(7) for k in ks]
    return unpivot(snap, KEYS, rows)


def since_anchor_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean log sales from each weekday anchor (and a week before it) to the cutoff."""
    snap = _at_forecast(spark, tables_dir, W.since_anchor_means())
    rows = [F.struct(F.lit(i).alias("i"), F.col(f"ahead0_{i}").alias("ahead0"),
                     F.col(f"ahead7_{i}").alias("ahead7")) for i in range(1, 7)]
    return unpivot(snap, KEYS, rows)


def anchor_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log sales one and eight days before each weekday anchor."""
    snap = _at_forecast(spark, tables_dir, W.anchor_lags(True))
    rows = [F.struct(F.lit(i).alias("i"), F.col(f"day_1_{i}").alias("day_1"),
                     F.col(f"day_8_{i}").alias("day_8")) for i in range(7)]
    return unpivot(snap, KEYS, rows)


def anchor_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean log sales over m days before each weekday anchor, and a week earlier."""
    ms = (3, 7, 14, 30, 60, 140)
    snap = _at_forecast(spark, tables_dir, W.anchor_means(ms))
    rows = [F.struct(F.lit(i).alias("i"), F.lit(m).alias("m"),
                     F.col(f"mean_{m}_a{i}_1").alias("mean_1"),
                     F.col(f"mean_{m}_a{i}_2").alias("mean_2"))
            for i in range(7) for m in ms]
    return unpivot(snap, KEYS, rows)


def horizon_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16 horizon labels of every series at each training and the validation cutoff."""
    cutoffs = FULL.cutoffs_with("train", "validation")
    snap = snapshot(forecast_panel(spark, tables_dir), cutoffs, W.horizon_labels(HISTORY_END))
    rows = [F.struct(F.lit(h).alias("h"), F.date_add("cutoff", h).alias("label_date"),
                     F.col(f"y_{h}").alias("label")) for h in range(16)]
    return unpivot(snap, KEYS + ["cutoff"], rows)


def _plans_snapshot(spark, tables_dir, features) -> DataFrame:
    return _at_forecast(spark, tables_dir, features, plans=True)


def future_promo_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned promotion flags of the 16 forecast days and the unpromoted-day count."""
    snap = _plans_snapshot(spark, tables_dir,
                           W.future_promo_flags(16) + [W.future_nonpromo_days(16)])
    return snap.select(*KEYS, *[f"promo_h{h}" for h in range(16)], "unpromo_15")


def after_promo_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Past promotion counts on unpromoted forecast days, scaled by 255."""
    ns = (14, 60, 140)
    snap = _plans_snapshot(spark, tables_dir, W.after_promo(ns, 16, 255))
    rows = [F.struct(F.lit(h).alias("h"), F.lit(n).alias("n"),
                     F.col(f"aft_promo_h{h}_{n}").alias("aft_promo"))
            for h in range(16) for n in ns]
    return unpivot(snap, KEYS, rows)


def before_nonpromo_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On promoted forecast days, the share of later forecast days without promotion."""
    snap = _plans_snapshot(spark, tables_dir, W.before_nonpromo(16))
    rows = [F.struct(F.lit(h).alias("h"), F.col(f"bf_unpromo_h{h}").alias("bf_unpromo"))
            for h in range(16)]
    return unpivot(snap, KEYS, rows)


def weekday_anchor_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each requested day, the latest same-weekday date not after the cutoff."""
    base = F.lit(FORECAST_CUTOFF)
    days = read_table(spark, tables_dir, "forecast_requests").select("date").distinct()
    ahead = F.greatest(F.datediff(F.col("date"), base), F.lit(0))
    back = (F.ceil(ahead / F.lit(7.0)) * 7).cast("int")
    anchor = F.when(back <= 140, F.date_sub(F.col("date"), back))
    return days.select("date", anchor.alias("anchor"),
                       F.datediff(base, anchor).alias("g"))


__all__ = [
    "trailing_means", "trailing_promo_counts", "no_sales_rates", "distinct_sales_values",
    "forecast_cutoff_slice", "rolling_slice_snapshots", "weekday_means",
    "since_anchor_means", "anchor_lags", "anchor_means", "horizon_labels",
    "future_promo_flags", "after_promo_counts", "before_nonpromo_shares",
    "weekday_anchor_dates", "VALIDATION_CUTOFF",
]
