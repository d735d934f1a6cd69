"""Feature tables of the presets: features and 16 labels per series and cutoff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.scalars import perishable_weight
from panelcast.operators import groups as G
from panelcast.operators.panel import series_panel
from panelcast.operators.running import Running, no_series, running_snapshot
from panelcast.plans.calendar import FORECAST_END, HISTORY_END
from panelcast.plans.encoding_jobs import attach_series_attributes
from panelcast.plans.presets import Preset, deepest_lag, series_features
from panelcast.session import materialize
from panelcast.sources.tables import read_table

KEYS = ["store_nbr", "item_nbr", "cutoff", "role"]


def check_history(preset: Preset) -> None:
    """Reject a preset whose windows would read before its history starts."""
    first = min(c.date for c in preset.cutoffs)
    if (first - preset.history_start).days < deepest_lag(preset):
        raise ValueError(f"{preset.name}: cutoff {first} reads {deepest_lag(preset)} days back, "
                         f"before the history start {preset.history_start}")


def feature_columns(preset: Preset) -> list[str]:
    return series_features(preset, no_series(preset.history_start, 1))[1]


def label_columns(preset: Preset) -> list[str]:
    return [f"y_{h}" for h in range(preset.boosting.horizons)]


def feature_table(spark: SparkSession, tables_dir: str, preset: Preset) -> DataFrame:
    """Keys, the preset's features in order and the horizon labels (null past the history)."""
    check_history(preset)
    sales = read_table(spark, tables_dir, "sales_history")
    requests = read_table(spark, tables_dir, "forecast_requests") if preset.uses_plans else None
    panel = series_panel(sales, preset.history_start, HISTORY_END, requests,
                         FORECAST_END if preset.uses_plans else None)
    horizons = preset.boosting.horizons

    def features(running: Running) -> list:
        values = series_features(preset, running)[0] + running.horizon_labels(HISTORY_END, horizons)
        return values + (running.daily_values(31) if preset.group_stats else [])

    snap = running_snapshot(panel, list(preset.cutoffs), preset.history_start, FORECAST_END, features)
    if preset.group_stats:
        # Series rows feed both the table and two group aggregates: compute once.
        snap = materialize(snap)
    if preset.group_stats or preset.attributes:
        stores = read_table(spark, tables_dir, "stores")
        snap = G.attach_store_levels(snap, stores)
    if preset.group_stats:
        city = G.group_stats(snap, "city", (7, 14, 31), prefix="city")
        item = G.group_stats(snap, None, (7, 14, 31), prefix="item")
        snap = G.attach_group_stats(G.attach_group_stats(snap, city, "city"), item, None)
    if preset.attributes:
        items = panel.where("hist").select("item_nbr").distinct()
        snap = attach_series_attributes(snap, read_table(spark, tables_dir, "products"),
                                        read_table(spark, tables_dir, "stores"), items)
    feats = [c for c in feature_columns(preset) if c not in ("store_nbr", "item_nbr")]
    return snap.select(*KEYS, *feats, *label_columns(preset))


def without_overlap(table: DataFrame, preset: Preset) -> DataFrame:
    """Drop training rows whose label days reach the first label day of a later role."""
    later = min(c.date for c in preset.cutoffs if c.role != "train")
    reaches = F.date_add("cutoff", preset.boosting.horizons - 1) >= F.lit(later)
    return table.where((F.col("role") != "train") | ~reaches)


def with_weight(table: DataFrame, products: DataFrame) -> DataFrame:
    """Add the training weight: 1.25 for items listed as perishable, else 1."""
    if "weight" in table.columns:
        return table
    p = products.select("item_nbr", F.col("perishable").alias("_perishable")) \
        .dropDuplicates(["item_nbr"])
    return (table.join(p, "item_nbr", "left")
            .withColumn("weight", perishable_weight("_perishable")).drop("_perishable"))
