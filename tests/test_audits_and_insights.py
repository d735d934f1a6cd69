"""Forecast faults, as-of prices, exact medians and weekday smoothing. All rows are made up."""

import random
import statistics
from datetime import date, timedelta

import numpy as np
import pytest
from panelcast.operators.medians import exact_median
from panelcast.plans import audit_jobs, insight_jobs
from panelcast.plans.calendar import FULL_HISTORY_START, HISTORY_END
from panelcast.plans.datasets import without_overlap
from panelcast.plans.presets import HOLDOUT
from tests.helpers import write_tables

DAY = date(2017, 8, 16)


@pytest.mark.parametrize("line, fault", [
    ("1,2.5000", None), ("01,2.5000", None), ("1,2.500", "bad_line"), ("-1,2.5000", "bad_line"),
    ("1,-2.5000", "bad_line"), ('"1",2.5000', "bad_line"), ("1, 2.5000", "bad_line"), ("", "bad_line"),
    ("1,2.5000\n", "bad_line"), ("1234567890123456789,1.0000", "bad_line"), ("\u0661,2.5000", "bad_line"),
    ("7,2.5000", "unknown_id"), ("2,9.0000", "repeated_id")])
def test_each_fault_of_a_forecast_line(spark, line, fault):
    files = [(10, 1, 1, "id,unit_sales"), (11, 1, 2, "2,1.0000"), (20, 2, 1, "id,unit_sales"), (21, 2, 2, line)]
    requests = [(k, DAY, 1, k, False) for k in (1, 2)]
    folder = write_tables(spark, {"forecast_files": files, "forecast_requests": requests})
    found = {r["line_id"]: r["problem"] for r in audit_jobs.forecast_scan_roundtrip(spark, folder).collect()}
    assert found.get(21) == fault and found.get(None) == ("missing_id" if fault else None)
    assert set(found) <= {21, None}


def test_a_wrong_header_is_a_fault_and_never_a_row(spark):
    files = [(1, 1, 1, "1,2.0000"), (2, 1, 2, "1,3.0000")]
    folder = write_tables(spark, {"forecast_files": files, "forecast_requests": [(1, DAY, 1, 1, False)]})
    assert [tuple(r) for r in audit_jobs.forecast_scan_roundtrip(spark, folder).collect()] == [
        ("bad_header", 1, None)]


def test_medians_are_exact_in_large_groups_with_ties(spark):
    rng = random.Random(0)
    groups = {"a": [rng.gauss(0, 1) for _ in range(20_001)], "b": [rng.gauss(5, 1) for _ in range(5_000)],
              "c": [float(rng.randint(0, 2)) for _ in range(4_000)], "d": [1.0, 2.0], "e": [3.0],
              "f": [1.0] * 1500 + [2.0] * 1500}
    rows = [(k, v) for k, values in groups.items() for v in values] + [("e", None)]
    found = exact_median(spark.createDataFrame(rows, "k string, v double").repartition(7), "k", "v").collect()
    assert {r["k"]: r["median"] for r in found} == {k: statistics.median(v) for k, v in groups.items()}


def test_smoothing_equals_a_day_by_day_version():
    rng = np.random.default_rng(0)
    y = np.concatenate([rng.gamma(1, 1, (20, 60)), np.zeros((1, 60)), np.tile([1.0, 2, 0, 4, 5, 6, 7], 9)[None, :60]])
    alphas, errors = insight_jobs.smooth_weekdays(y, 45, 15)
    for series, alpha, error in zip(y, alphas, errors):
        losses, levels = {}, {}
        for a in insight_jobs.ALPHAS:
            level, loss = dict(enumerate(series[:7])), 0.0
            for day in range(7, 45):
                loss += (series[day] - level[day % 7]) ** 2
                level[day % 7] += a * (series[day] - level[day % 7])
            losses[a], levels[a] = loss, level
        best = min(a for a in losses if losses[a] <= min(losses.values()) * (1 + 1e-9))
        off = [series[day] - levels[best][day % 7] for day in range(45, 60)]
        assert alpha == best and abs(error - np.sqrt(np.mean(np.square(off)))) < 1e-12
    assert alphas[-1] == alphas[-2] == 0.1  # no error at any factor: the smallest wins


def test_smoothing_job_has_a_row_for_each_series(spark):
    last = FULL_HISTORY_START + timedelta(3)
    sales = [(1, FULL_HISTORY_START - timedelta(1), 1, 1, 5.0, None), (2, last, 1, 2, 5.0, None),
             (3, HISTORY_END, 1, 3, -1.0, None)]
    found = insight_jobs.series_smoothing_backtest(spark, write_tables(spark, {"sales_history": sales})).collect()
    assert sorted(r["item_nbr"] for r in found) == [2, 3]


def test_the_gap_drops_only_overlapping_training_rows(spark):
    rows = spark.createDataFrame([(c.date, c.role) for c in HOLDOUT.cutoffs], "cutoff date, role string")
    kept = {(r["cutoff"], r["role"]) for r in without_overlap(rows, HOLDOUT).collect()}
    train = [date(2017, 5, 31) + timedelta(7 * k) for k in range(6)]
    assert {c for c, role in kept if role == "train"} == set(train[:3])  # labels end on 29 June
    assert {role for _, role in kept} == {"train", "validation", "holdout", "forecast"}
