"""What sales history tells without a feature model: smoothing, promotion effects, daily features."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.scalars import log_target
from panelcast.operators.clean import SERIES_KEYS, latest_per_key
from panelcast.operators.dims import bounded_broadcast
from panelcast.operators.medians import exact_median
from panelcast.operators.running import dense, running_snapshot, series_days
from panelcast.operators.windows import Cutoff
from panelcast.plans.calendar import (FORECAST_CUTOFF, FULL_HISTORY_START, HISTORY_END, HORIZONS,
                                      VALIDATION_CUTOFF)
from panelcast.plans.common import forecast_panel
from panelcast.session import materialize
from panelcast.sources.tables import read_table

ALPHAS = tuple(k / 10 for k in range(1, 10))
TIE = 1e-9  # relative difference of errors that still counts as equal
DAILY_MEANS = (3, 5, 7, 14, 15, 30, 140)
DAILY_PROMOS = (5, 14, 30, 60, 140)


def smooth_weekdays(y: np.ndarray, train: int, horizons: int) -> tuple[np.ndarray, np.ndarray]:
    """Best smoothing factor of each series, and its error over the days after training.

    Every weekday keeps its own level, which moves towards each new value by the factor. The
    factor is the one whose levels predicted the training days best; the smallest wins a tie.
    """
    alphas = np.array(ALPHAS)
    level = np.repeat(y[:, None, :7], len(alphas), axis=1)
    loss = np.zeros((len(y), len(alphas)))
    for week in range(7, train, 7):
        new = y[:, week:min(week + 7, train)]
        off = new[:, None, :] - level[:, :, :new.shape[1]]
        loss += (off ** 2).sum(axis=2)
        level[:, :, :new.shape[1]] += alphas[None, :, None] * off
    best = (loss <= loss.min(axis=1, keepdims=True) * (1 + TIE)).argmax(axis=1)
    days = np.arange(train, train + horizons)
    off = y[:, days] - level[np.arange(len(y)), best][:, days % 7]
    return alphas[best], np.sqrt((off ** 2).mean(axis=1))


def series_smoothing_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly seasonal smoothing tuned per series: the benchmark for the feature-based models."""
    series = series_days(forecast_panel(spark, tables_dir), FULL_HISTORY_START)
    length = (HISTORY_END - FULL_HISTORY_START).days + 1
    train = (VALIDATION_CUTOFF - FULL_HISTORY_START).days

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = smooth_weekdays(dense(batch.column(2), length)[0], train, HORIZONS)
            yield pa.record_batch([*batch.columns[:2], *map(pa.array, found)],
                                  names=[*SERIES_KEYS, "alpha", "rmse"])

    return series.mapInArrow(fit, "store_nbr int, item_nbr long, alpha double, rmse double")


def promotion_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more log sales a promoted day has than another day of the same series, by family.

    Only days with sales and a known promotion flag count. Each series is compared with itself
    and weighs the same, so popular items and stores don't dominate.
    """
    sales = latest_per_key(read_table(spark, tables_dir, "sales_history")).where(
        "unit_sales > 0 AND onpromotion IS NOT NULL")
    y = log_target("unit_sales")
    series = (sales.groupBy(*SERIES_KEYS)
              .agg((F.avg(F.when(F.col("onpromotion"), y)) - F.avg(F.when(~F.col("onpromotion"), y)))
                   .alias("uplift")).where("uplift IS NOT NULL"))
    families = (read_table(spark, tables_dir, "products").dropDuplicates(["item_nbr"])
                .select("item_nbr", F.upper(F.regexp_replace("family", r"^\s+|\s+$", "")).alias("family")))
    known = materialize(series.join(bounded_broadcast(families), "item_nbr").select("family", "uplift"))
    means = known.groupBy("family").agg(F.count(F.lit(1)).alias("n_series"),
                                        F.avg("uplift").alias("mean_uplift"))
    medians = exact_median(known, "family", "uplift").select(
        F.col("family").alias("_family"), F.col("median").alias("median_uplift"))
    return means.join(medians, F.col("family").eqNullSafe(F.col("_family"))).drop("_family")


def daily_trailing_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing means and promotion counts of every series for every day, so any can be a cutoff.

    A window that would begin before the history is null.
    """
    days = (FORECAST_CUTOFF - FULL_HISTORY_START).days + 1
    cutoffs = [Cutoff(FULL_HISTORY_START + timedelta(k), "") for k in range(days)]
    rows = running_snapshot(forecast_panel(spark, tables_dir), cutoffs, FULL_HISTORY_START, HISTORY_END,
                            lambda r: r.trailing_means(DAILY_MEANS) + r.trailing_promo_counts(DAILY_PROMOS))
    names = [("mean", n) for n in DAILY_MEANS] + [("promo", n) for n in DAILY_PROMOS]
    return rows.select(*SERIES_KEYS, F.col("cutoff").alias("date"), *[
        F.when(F.col("cutoff") >= F.lit(_after(n)), F.col(f"{kind}_{n}")).alias(f"{kind}_{n}")
        for kind, n in names])


def _after(days: int) -> date:
    return FULL_HISTORY_START + timedelta(days)
