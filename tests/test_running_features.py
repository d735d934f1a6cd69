"""Feature tables from running sums equal the window aggregates over repeated rows."""

from datetime import date, timedelta

import numpy as np
import pytest

from panelcast.operators import running
from panelcast.operators import windows as W
from panelcast.operators.panel import series_panel
from panelcast.operators.windows import Cutoff
from panelcast.plans import presets
from panelcast.plans.calendar import FORECAST_END, HISTORY_END
from panelcast.plans.datasets import feature_columns, feature_table
from panelcast.sources.tables import read_table
from tests.helpers import to_pandas_sorted, write_tables

KEYS = ["store_nbr", "item_nbr", "cutoff"]


def by_aggregates(spark, folder, preset):
    plans = read_table(spark, folder, "forecast_requests") if preset.uses_plans else None
    panel = series_panel(read_table(spark, folder, "sales_history"), preset.history_start, HISTORY_END,
                         plans, FORECAST_END if preset.uses_plans else None)
    columns, _ = presets.series_features(preset)
    return W.snapshot(panel, list(preset.cutoffs), columns + W.horizon_labels(HISTORY_END))


def assert_equal(spark, folder, preset):
    got = to_pandas_sorted(feature_table(spark, folder, preset), KEYS)
    want = to_pandas_sorted(by_aggregates(spark, folder, preset), KEYS)
    assert len(got) == len(want) > 0 and (got[KEYS].values == want[KEYS].values).all()
    own = [c for c in want.columns if c not in KEYS]
    assert set(feature_columns(preset)) <= set(got.columns) and set(own) <= set(got.columns)
    assert (got["role"] == want["role"]).all()
    own.remove("role")
    assert (got[own].dtypes == want[own].dtypes).all()
    a, b = got[own].to_numpy(float), want[own].to_numpy(float)
    assert (np.isnan(a) == np.isnan(b)).all() and np.nanmax(np.abs(a - b)) < 1e-9
    assert ((a == 0) == (b == 0)).all()  # a silent window must give exactly 0


@pytest.mark.parametrize("preset", [presets.FULL, presets.MEDIUM, presets.HOLDOUT, presets.STARTER],
                         ids=lambda p: p.name)
def test_feature_table_of_a_preset(spark, data_root, preset):
    assert_equal(spark, f"{data_root}/sf0.001", preset)


def test_series_at_the_edges_of_the_history(spark):
    # Made-up sales: on the first day only, on the last day only, and returns without any sale.
    start = presets.MEDIUM.history_start
    days = [(1, start, 1), (2, HISTORY_END, 2), (3, start + timedelta(9), 3), (4, date(2017, 7, 20), 3)]
    sales = [(k, d, 1, item, -2.0 if item == 3 else 3.5, True) for k, d, item in days]
    requests = [(k, HISTORY_END + timedelta(k), 1, k % 5, k % 2 == 0) for k in range(1, 17)]
    folder = write_tables(spark, {"sales_history": sales, "forecast_requests": requests})
    assert_equal(spark, folder, presets.MEDIUM)


def test_few_series_are_dense_at_once(spark, monkeypatch):
    # Made-up panel of seven series with one day each.
    monkeypatch.setattr(running, "BLOCK", 3)
    start = presets.MEDIUM.history_start
    panel = spark.createDataFrame([(1, k, start, float(k), 0, True) for k in range(7)],
                                  "store_nbr int, item_nbr long, date date, y double, p int, hist boolean")

    def features(series):
        return [("held", np.full(len(series.y), len(series.y), np.int32)), *series.trailing_means((1,))]

    rows = running.running_snapshot(panel.coalesce(1), [Cutoff(start + timedelta(1), "")], start,
                                    start + timedelta(3), features).collect()
    assert max(r["held"] for r in rows) <= 3
    assert {r["item_nbr"]: r["mean_1"] for r in rows} == {k: float(k) for k in range(7)}


@pytest.mark.parametrize("preset", [presets.HOLDOUT, presets.MEDIUM], ids=lambda p: p.name)
def test_feature_table_of_small_blocks(spark, data_root, monkeypatch, preset):
    monkeypatch.setattr(running, "BLOCK", 7)
    assert_equal(spark, f"{data_root}/sf0.001", preset)
