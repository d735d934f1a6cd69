"""Hand-computed cases for window edges, quirks and output rules (made-up rows)."""

import math
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from panelcast.functions.scalars import inverse_target, log_target
from panelcast.operators import clean
from panelcast.operators import groups as G
from panelcast.operators import windows as W
from panelcast.operators.encoding import dense_codes
from panelcast.operators.panel import series_panel
from panelcast.operators.windows import Cutoff, snapshot
from panelcast.plans import feature_jobs as FJ
from panelcast.plans.calendar import FORECAST_CUTOFF, FORECAST_END, FULL_HISTORY_START, HISTORY_END
from tests.helpers import write_tables

T = FORECAST_CUTOFF


def day(lag: int) -> date:
    return T - timedelta(days=lag)


@pytest.fixture(scope="module")
def ramp(spark):
    """One made-up series with y = lag on lags 1..153, promoted at lags 1, 2, 20, planned at h 0, 3."""
    sales = [(1000 + lag, day(lag), 1, 7, math.expm1(lag), lag in (1, 2, 20))
             for lag in range(1, 154)]
    requests = [(5000 + h, T + timedelta(days=h), 1, 7, h in (0, 3)) for h in range(16)]
    return write_tables(spark, {"sales_history": sales, "forecast_requests": requests})


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_ramp_windows(spark, ramp):
    assert one(FJ.trailing_means(spark, ramp)).mean_7 == pytest.approx(4)
    promos = one(FJ.trailing_promo_counts(spark, ramp))
    assert (promos.promo_14, promos.promo_60) == (2, 3)
    assert one(FJ.future_promo_flags(spark, ramp)).unpromo_15 == 14
    aft = {(r.h, r.n): r.aft_promo for r in FJ.after_promo_counts(spark, ramp).collect()}
    assert aft[(0, 14)] == 0 and aft[(1, 14)] == 510
    bf = {r.h: r.bf_unpromo for r in FJ.before_nonpromo_shares(spark, ramp).collect()}
    assert bf[0] == pytest.approx(14 / 15) and bf[1] == 0 and bf[3] == pytest.approx(1)
    assert bf[15] == 0
    dow = {(r.i, r.k): r.mean for r in FJ.weekday_means(spark, ramp).collect()}
    assert dow[(0, 4)] == pytest.approx(17.5) and dow[(6, 4)] == pytest.approx(11.5)
    assert dow[(0, 20)] == pytest.approx(73.5)
    ahead = {r.i: (r.ahead0, r.ahead7) for r in FJ.since_anchor_means(spark, ramp).collect()}
    assert ahead[1] == pytest.approx((3.5, 7))
    lags = {r.i: (r.day_1, r.day_8) for r in FJ.anchor_lags(spark, ramp).collect()}
    assert lags[0] == pytest.approx((1, 8)) and lags[1] == pytest.approx((7, 14))
    means = {(r.i, r.m): (r.mean_1, r.mean_2) for r in FJ.anchor_means(spark, ramp).collect()}
    assert means[(1, 3)] == pytest.approx((8, 15)) and means[(1, 140)] == pytest.approx((76.5, 83.5))
    assert one(FJ.distinct_sales_values(spark, ramp)).unique_140 == 140
    assert one(FJ.no_sales_rates(spark, ramp)).zero_rate_140 == 0
    g = {r.date: r.g for r in FJ.weekday_anchor_dates(spark, ramp).collect()}
    assert [g[T + timedelta(days=i)] for i in range(7)] == [0, 6, 5, 4, 3, 2, 1]


def test_plain_scale_for_after_promo(spark, ramp):
    from panelcast.plans.common import forecast_panel
    snap = snapshot(forecast_panel(spark, ramp, plans=True), [Cutoff(T, "forecast")],
                    W.after_promo((14,), 16, scale=1))
    assert one(snap).aft_promo_h1_14 == 2


def test_silent_and_sparse_series(spark):
    # Made-up rows: series (1, 1) is silent in every window; (2, 2) has y = 7 at lag 3 only.
    sales = [(1, day(150), 1, 1, 5.0, False), (2, day(3), 2, 2, math.expm1(7), None)]
    tables = write_tables(spark, {"sales_history": sales})
    panel = series_panel(spark.read.parquet(f"{tables}/sales_history.parquet"),
                         FULL_HISTORY_START, HISTORY_END)
    feats = (W.trailing_means((7,)) + [W.future_nonpromo_days(16), W.distinct_values(7),
                                       W.distinct_values(140)] + W.zero_rates((7,)))
    rows = {(r.store_nbr, r.item_nbr): r for r in
            snapshot(panel, [Cutoff(T, "forecast")], feats).collect()}
    silent, sparse = rows[(1, 1)], rows[(2, 2)]
    assert (silent.mean_7, silent.unpromo_15, silent.unique_140, silent.zero_rate_7) == (0, 15, 1, 1)
    assert sparse.mean_7 == pytest.approx(1) and sparse.unique_7 == 2
    assert sparse.zero_rate_7 == pytest.approx(6 / 7)


def test_repeated_and_corrected_deliveries(spark):
    # Made-up rows: id 1 delivered twice, then corrected under id 9 for the same key.
    sales = [(1, day(1), 1, 1, 3.0, True), (1, day(1), 1, 1, 3.0, True),
             (9, day(1), 1, 1, math.expm1(2), None)]
    tables = write_tables(spark, {"sales_history": sales})
    row = one(FJ.forecast_cutoff_slice(spark, tables))
    assert row.mean_7 == pytest.approx(2 / 7) and row.promo_14 == 0


def test_log_target_and_clip(spark):
    df = spark.createDataFrame([(-2.0,), (0.0,), (math.e - 1,), (None,)], "u double")
    got = [r.y for r in df.select(log_target("u").alias("y")).collect()]
    assert got == pytest.approx([0, 0, 1, 0])
    df = spark.createDataFrame([(-0.5,), (math.log(3),), (20.0,)], "x double")
    got = [r.u for r in df.select(inverse_target("x", 10000).alias("u")).collect()]
    assert got == pytest.approx([0, 2, 10000])


@pytest.mark.parametrize("chained,expected", [(False, (2, 0, 4.041452)), (True, (2, 0.5, 3.535534))])
def test_group_stats_cases(spark, chained, expected):
    vals = [0, 0, 0, 0, 1, 2, 11]
    cols = ", ".join(f"s_{i + 1} double" for i in range(7))
    df = spark.createDataFrame([(1, date(2017, 8, 16), 1, *map(float, vals))],
                               f"item_nbr long, cutoff date, n_series long, {cols}")
    out = one(G.window_stats(df, ["item_nbr", "cutoff"], (7,), chained))
    assert (out.mean_7, out.median_7, out.std_7) == pytest.approx(expected, abs=1e-6)


def test_group_mean_counts_silent_series(spark):
    # Made-up rows: two series of item 5 in one city; one sells y = 4 at lag 1, the other never in the window.
    sales = [(1, day(1), 1, 5, math.expm1(4), False), (2, day(100), 2, 5, 1.0, False)]
    stores = [(1, "Quito", "Pichincha", "A", 1), (2, "Quito", "Pichincha", "B", 2)]
    tables = write_tables(spark, {"sales_history": sales, "stores": stores})
    from panelcast.plans.group_jobs import group_daily_mean
    rows = {r.date: r for r in group_daily_mean(spark, tables).collect()}
    assert rows[day(1)].mean_y == pytest.approx(2) and rows[day(1)].n_series == 2


def test_dense_codes_order(spark):
    df = spark.createDataFrame([(10,), (2,), (1,), (2,)], "v long").repartition(3)
    got = {r.v: r.code for r in dense_codes(df, "v").collect()}
    assert got == {1: 0, 2: 1, 10: 2}


def test_window_reaching_before_history_is_rejected():
    from dataclasses import replace

    from panelcast.plans.datasets import check_history
    from panelcast.plans.presets import FULL
    with pytest.raises(ValueError):
        check_history(replace(FULL, history_start=date(2017, 3, 1)))


def test_planned_promotions_never_create_series(spark):
    # Made-up rows: a request for a pair without history is ignored.
    sales = [(1, day(5), 1, 1, 2.0, False)]
    requests = [(10, T, 1, 1, True), (11, T, 3, 3, True)]
    tables = write_tables(spark, {"sales_history": sales, "forecast_requests": requests})
    rows = FJ.future_promo_flags(spark, tables).collect()
    assert [(r.store_nbr, r.item_nbr, r.promo_h0) for r in rows] == [(1, 1, 1)]
    assert FORECAST_END > T


def test_more_deliveries_make_more_parts(spark, monkeypatch):
    # Made-up deliveries: 100 keys, each corrected once.
    monkeypatch.setattr(clean, "TASK_ROWS", 5)
    rows = spark.range(200).selectExpr("id", "id % 100 AS item_nbr", "1 AS store_nbr",
                                       "DATE'2017-08-01' AS date")
    parts = clean.by_day_keys(rows)
    assert parts.rdd.getNumPartitions() == 40
    assert sorted(r["id"] for r in clean.latest_per_key(parts).collect()) == list(range(100, 200))
