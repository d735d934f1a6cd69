"""Dropping rows outside the read lags changes no feature and keeps every series."""

from datetime import date, timedelta

from panelcast.operators import windows as W
from panelcast.operators.panel import PANEL_COLUMNS

CUTOFFS = [W.Cutoff(date(2017, 3, 1), "train"), W.Cutoff(date(2017, 6, 1), "validation")]


def _panel(spark):
    day = date(2017, 1, 1)
    rows = [
        # Series (1, 10) sells only in January: outside every window of the June cutoff.
        (1, 10, day, 1.5, 1, True), (1, 10, day + timedelta(days=3), 0.5, 0, True),
        # Series (2, 10) sells around both cutoffs, with a planned promotion after June 1.
        (2, 10, date(2017, 2, 25), 2.0, 0, True), (2, 10, date(2017, 5, 30), 1.0, 1, True),
        (2, 10, date(2017, 6, 3), None, 1, False),
        # Request-only rows never create a series.
        (3, 11, date(2017, 6, 2), None, 1, False),
    ]
    return spark.createDataFrame(rows, "store_nbr int, item_nbr bigint, date date, y double, "
                                       "p int, hist boolean").select(*PANEL_COLUMNS)


def _features():
    return [W.y_mean(1, 7).alias("mean_7"), W.p_sum(1, 14).alias("promo_14"),
            W.y_at(-2).alias("y_h2"), W.p_at(-2).alias("p_h2")]


def test_pruned_snapshot_equals_full_snapshot(spark):
    panel = _panel(spark)
    keys = ["store_nbr", "item_nbr", "cutoff"]
    full = W.snapshot(panel, CUTOFFS, _features()).orderBy(*keys).collect()
    pruned = W.snapshot(panel, CUTOFFS, _features(), lags=(-2, 14)).orderBy(*keys).collect()
    assert pruned == full
    assert {(r["store_nbr"], r["cutoff"]) for r in pruned} == {
        (1, date(2017, 3, 1)), (1, date(2017, 6, 1)), (2, date(2017, 3, 1)), (2, date(2017, 6, 1))}
    silent = [r for r in pruned if r["store_nbr"] == 1 and r["cutoff"] == date(2017, 6, 1)][0]
    assert (silent["mean_7"], silent["promo_14"], silent["y_h2"], silent["p_h2"]) == (0.0, 0, 0.0, 0)
