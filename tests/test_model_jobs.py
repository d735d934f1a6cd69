"""Laws of the trained presets: they beat predicting 0, stop in time and report all rounds."""

import pytest
from pyspark.sql import functions as F
from panelcast.plans import model_jobs as jobs
from panelcast.plans.datasets import feature_columns
from panelcast.plans.presets import FULL, MEDIUM

PATIENCE = 50


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def table(spark, folder):
    return jobs.prepared_table(spark, folder, FULL)


def test_importances_are_shares_in_rank_order(spark, folder):
    rows = jobs.feature_importance_ranking(spark, folder).collect()
    names = feature_columns(MEDIUM)
    for h in range(16):
        own = sorted((r for r in rows if r["h"] == h), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 167))
        assert {r["feature"] for r in own} == set(names)
        assert abs(sum(r["importance"] for r in own) - 1) < 1e-9 and own[-1]["importance"] >= 0
        order = [(-r["importance"], names.index(r["feature"])) for r in own]
        assert order == sorted(order)


def test_backtests_cover_all_series_and_beat_predicting_zero(spark, folder):
    labels = jobs.feature_table_holdout(spark, folder).where("role IN ('validation', 'holdout')")
    zero = {r["role"]: r[1:] for r in labels.groupBy("role").agg(
        F.count(F.lit(1)), *[F.sqrt(F.avg(F.col(f"y_{h}") ** 2)) for h in range(16)]).collect()}
    rows = jobs.backtest_holdout(spark, folder).collect()
    assert len(rows) == 34
    for r in rows:
        if r["h"] is not None:
            assert r["n_rows"] == zero[r["role"]][0] and r["rmse"] < zero[r["role"]][1 + r["h"]]


def test_starter_forecast_answers_every_request(spark, folder):
    requests = spark.read.parquet(f"{folder}/forecast_requests.parquet")
    rows = jobs.forecast_starter(spark, folder)
    assert rows.count() == requests.count() == rows.join(requests, "id").count()
    low, high = rows.agg(F.min("unit_sales"), F.max("unit_sales")).first()
    assert 0 <= low and 0 < high <= 1000


def test_search_ranks_settings_and_judges_only_the_best(spark, folder):
    rows = sorted(jobs.parameter_search(spark, folder).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == list(range(1, 7))
    order = [(r["validation_rmse"], r["leaves"], -r["learning_rate"]) for r in rows]
    assert order == sorted(order) and len({o[1:] for o in order}) == 6
    assert rows[0]["holdout_rmse"] > 0 and all(r["holdout_rmse"] is None for r in rows[1:])


def test_side_features_are_compared_with_the_base(spark, folder):
    rows = jobs.side_feature_backtest(spark, folder).collect()
    errors = {(r["feature_set"], r["h"]): r for r in rows}
    assert len(rows) == len(errors) == 5 * 17
    for (_, h), r in errors.items():
        assert abs(r["gain"] - (errors["base", h]["rmse"] - r["rmse"])) < 1e-12
    assert any(r["gain"] != 0 for r in rows)
