"""Training, scoring, backtest and forecast jobs of the presets.

Each job builds its feature table and trains its models from the files as they are. To use
one training several times, call :func:`prepared_table` and :func:`fit_horizons` and pass the
fitted models to the report functions.
"""

from __future__ import annotations

import math
from dataclasses import replace
from itertools import product
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.models.boosting import HorizonFit, assemble, ensemble, fit_horizons, predict_long
from panelcast.operators.clean import repeated_sales_keys
from panelcast.operators.dims import bounded_broadcast
from panelcast.operators.metrics import error_by_horizon, forecast_errors
from panelcast.operators.output import to_units
from panelcast.plans.datasets import feature_columns, feature_table, with_weight, without_overlap
from panelcast.plans.output_jobs import deliver_forecast
from panelcast.plans.panel_jobs import active_item_ids
from panelcast.plans.presets import FULL, HOLDOUT, MEDIUM, STARTER, Boosting, Preset
from panelcast.plans.side_jobs import side_features
from panelcast.session import materialize, work_path
from panelcast.sources.tables import read_table

SEARCHED_RATES = ((0.02, 4000), (0.05, 1000), (0.1, 500))  # learning rate and most rounds


def prepared_table(spark: SparkSession, tables_dir: str, preset: Preset) -> DataFrame:
    """The preset's feature table with weights and binned features."""
    table = with_weight(feature_table(spark, tables_dir, preset),
                        read_table(spark, tables_dir, "products"))
    return assemble(table, feature_columns(preset))


def fit_several(spark: SparkSession, trainings: list[tuple[DataFrame, Boosting, list[list[int]] | None]]
                ) -> list[list[HorizonFit]]:
    """Models of several tables, settings or feature sets, two at a time.

    While the last models of one training grow, the next one's use the free cores.
    """
    with ThreadPool(2) as pool:
        return pool.map(inheritable_thread_target(spark)(
            lambda one: fit_horizons(one[0], one[1], usable=one[2])), trainings, chunksize=1)


def _rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small driver-side report (one row per model or round) as a DataFrame."""
    return spark.createDataFrame(rows, schema=schema)


def stopping_report(spark: SparkSession, fits: list[HorizonFit]) -> DataFrame:
    rows = [(f.h, f.rounds_run, f.best_round, f.best_rmse) for f in fits]
    return _rows(spark, rows, "h int, rounds_run int, best_round int, best_rmse double")


def curve_report(spark: SparkSession, fits: list[HorizonFit]) -> DataFrame:
    rows = [(f.h, r + 1, math.sqrt(f.train_mse[r]), math.sqrt(f.valid_mse[r]))
            for f in fits for r in range(f.rounds_run)]
    return _rows(spark, rows, "h int, round int, train_rmse double, valid_rmse double")


def importance_report(spark: SparkSession, fits: list[HorizonFit], names: list[str]) -> DataFrame:
    rows = []
    for fit in fits:
        order = sorted(range(len(names)), key=lambda k: (-fit.importances[k], k))
        rows += [(fit.h, names[k], float(fit.importances[k]), r + 1) for r, k in enumerate(order)]
    return _rows(spark, rows, "h int, feature string, importance double, rank int")


def ensemble_report(table: DataFrame, fits: list[HorizonFit]) -> DataFrame:
    """Errors of each seed and of the seed average (``seed`` null) on the validation cutoff."""
    long = predict_long(table, fits, ["validation"])
    average = ensemble(long).withColumn("seed", F.lit(None).cast("int"))
    errors = forecast_errors(long.unionByName(average.select(*long.columns)), ["seed"])
    return errors.select(F.col("seed").cast("int"), F.col("h").cast("int"), "rmse", "weighted_rmse")


def train_horizon_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation-cutoff predictions of the main preset's 16 horizon models (seed 0)."""
    table = prepared_table(spark, tables_dir, FULL)
    long = predict_long(table, fit_horizons(table, FULL.boosting, seeds=[0]), ["validation"])
    return long.select("store_nbr", "item_nbr", "h", "label", "pred")


def early_stopping_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best boosting round, rounds run and best weighted validation RMSE per horizon."""
    table = prepared_table(spark, tables_dir, FULL)
    return stopping_report(spark, fit_horizons(table, FULL.boosting, seeds=[0]))


def learning_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted training and validation RMSE after every round of each horizon model."""
    table = prepared_table(spark, tables_dir, FULL)
    return curve_report(spark, fit_horizons(table, FULL.boosting, seeds=[0]))


def seed_ensemble_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE and weighted RMSE of each seed and of the seed average, per horizon and pooled."""
    table = prepared_table(spark, tables_dir, FULL)
    return ensemble_report(table, fit_horizons(table, FULL.boosting))


def _forecast(spark: SparkSession, tables_dir: str, preset: Preset, name: str) -> DataFrame:
    """Train a preset, report validation errors, write and return its forecast file."""
    root = work_path(spark, name)
    sales = read_table(spark, tables_dir, "sales_history")
    repeated_sales_keys(sales).write.parquet(f"{root}/repeated_keys")
    table = prepared_table(spark, tables_dir, preset)
    fits = fit_horizons(table, preset.boosting)
    scored = materialize(ensemble(predict_long(table, fits, ["validation", "forecast"])))
    forecast_errors(scored.where("role = 'validation'")).write.parquet(f"{root}/validation_metrics")
    rows = to_units(scored.where("role = 'forecast'").withColumnRenamed("pred", "log_pred"),
                    preset.boosting.output_cap).withColumn("date", F.date_add("cutoff", F.col("h")))
    requests = read_table(spark, tables_dir, "forecast_requests")
    active = active_item_ids(sales) if preset.zero_inactive else None
    return deliver_forecast(requests, rows, active, f"{root}/forecast")


def forecast_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main job: 241 features, 16 horizons x 5 seeds, forecast capped at 10000 units."""
    return _forecast(spark, tables_dir, FULL, "forecast_full")


def forecast_starter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The starter job: 20 features, one model per horizon, forecast capped at 1000 units."""
    return _forecast(spark, tables_dir, STARTER, "forecast_starter")


def backtest_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation (early stopping) and unseen holdout RMSE of the 13-feature preset."""
    table = prepared_table(spark, tables_dir, HOLDOUT)
    long = predict_long(table, fit_horizons(table, HOLDOUT.boosting), ["validation", "holdout"])
    return error_by_horizon(long, ["role"]).select("role", "h", "n_rows", "rmse")


def overlap_gap_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 13-feature backtest with and without a gap before the evaluation days.

    With the gap, training rows go whose label days a later role is judged by. The feature
    table is built once for both.
    """
    table, reports = prepared_table(spark, tables_dir, HOLDOUT), []
    tables = [table, without_overlap(table, HOLDOUT)]
    fitted = fit_several(spark, [(rows, HOLDOUT.boosting, None) for rows in tables])
    for gap, rows, fits in zip((False, True), tables, fitted):
        long = predict_long(rows, fits, ["validation", "holdout"])
        count = rows.where("role = 'train'").count()
        reports.append(error_by_horizon(long, ["role"]).select(
            F.lit(gap).alias("gap"), "role", "h", F.lit(count).cast("long").alias("n_train"), "rmse"))
    return reports[0].unionByName(reports[1])


def parameter_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtest tree sizes and learning rates in all combinations, chosen by validation error.

    Trees have up to 2^depth leaves: depth 5 stands for 31, depth 7 for 127. Only the chosen
    setting is then judged on the holdout cutoff, which plays no part in the choice.
    """
    table, found = prepared_table(spark, tables_dir, HOLDOUT), []
    settings = [replace(HOLDOUT.boosting, max_depth=depth, step_size=rate, max_rounds=rounds)
                for depth, (rate, rounds) in product((5, 7), SEARCHED_RATES)]
    for cfg, fits in zip(settings, fit_several(spark, [(table, cfg, None) for cfg in settings])):
        found.append((_pooled_error(table, fits, "validation"), 2 ** cfg.max_depth - 1, -cfg.step_size, fits))
    found.sort(key=lambda r: r[:3])
    best = _pooled_error(table, found[0][3], "holdout")
    rows = [(leaves, -rate, error, k + 1, None if k else best)
            for k, (error, leaves, rate, _) in enumerate(found)]
    return _rows(spark, rows, "leaves int, learning_rate double, validation_rmse double, rank int, "
                              "holdout_rmse double")


def _pooled_error(table: DataFrame, fits: list[HorizonFit], role: str) -> float:
    return error_by_horizon(predict_long(table, fits, [role])).where("h IS NULL").first()["rmse"]


def side_feature_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout error of the 13-feature models with oil prices, holidays and receipts added.

    All feature sets share one table; a model may only split by the features of its set, and of
    the holiday flags only by those of its own forecast day.
    """
    table = with_weight(feature_table(spark, tables_dir, HOLDOUT), read_table(spark, tables_dir, "products"))
    side = side_features(spark, tables_dir, list(HOLDOUT.cutoffs), HOLDOUT.boosting.horizons)
    base = feature_columns(HOLDOUT)
    names = base + [c for c in side.columns if c not in ("store_nbr", "cutoff")]
    table = assemble(table.join(bounded_broadcast(side), ["store_nbr", "cutoff"], "left"), names)
    flags = [[f"{k}_holiday_{h}" for k in ("national", "regional", "local")]
             for h in range(HOLDOUT.boosting.horizons)]
    added = {"base": (), "oil": ("oil",), "holidays": ("holidays",), "receipts": ("receipts",),
             "all": ("oil", "holidays", "receipts")}
    errors = None
    usable = [[[names.index(c) for c in base + [x for x in extra if x != "holidays"]
                + (own if "holidays" in extra else [])] for own in flags] for extra in added.values()]
    fitted = fit_several(spark, [(table, HOLDOUT.boosting, some) for some in usable])
    for name, fits in zip(added, fitted):
        long = predict_long(table, fits, ["holdout"])
        found = error_by_horizon(long).select(F.lit(name).alias("feature_set"), "h", "n_rows", "rmse")
        errors = found if errors is None else errors.unionByName(found)
    errors = materialize(errors)
    before = errors.where("feature_set = 'base'").select(F.col("h").alias("_h"), F.col("rmse").alias("_base"))
    return (errors.join(before, F.col("h").eqNullSafe(F.col("_h")))
            .select("feature_set", "h", "n_rows", "rmse", (F.col("_base") - F.col("rmse")).alias("gain")))


def medium_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation RMSE of the 166-feature preset per horizon and pooled."""
    table = prepared_table(spark, tables_dir, MEDIUM)
    long = predict_long(table, fit_horizons(table, MEDIUM.boosting), ["validation"])
    return error_by_horizon(long).select("h", "n_rows", "rmse")


def feature_importance_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each medium-preset feature's share of split gain and its rank, per horizon."""
    table = prepared_table(spark, tables_dir, MEDIUM)
    return importance_report(spark, fit_horizons(table, MEDIUM.boosting), feature_columns(MEDIUM))


def training_table_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main preset's stacked table: 241 features and 16 labels per series and cutoff."""
    return with_weight(feature_table(spark, tables_dir, FULL),
                       read_table(spark, tables_dir, "products"))


def training_table_medium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The medium preset's table: 166 features and 16 labels at Thursday cutoffs."""
    return with_weight(feature_table(spark, tables_dir, MEDIUM),
                       read_table(spark, tables_dir, "products"))


def feature_table_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The holdout preset's 13 features and 16 labels at all its cutoffs."""
    return feature_table(spark, tables_dir, HOLDOUT)


def feature_table_starter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The starter preset's 20 features and 16 labels at all its cutoffs."""
    return feature_table(spark, tables_dir, STARTER)

