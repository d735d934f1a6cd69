"""The sparse series panel and its dense views.

A *series* is one (store_nbr, item_nbr) pair with a sales row in the kept
history. The panel stays long and sparse: one row per series and day with a
delivery, holding ``y`` (log sales) and ``p`` (promotion flag). A day without
a row is a day of zero sales and no promotion; every operator treats absence
that way instead of materialising the dense matrix.

The panel is hash-partitioned by ``item_nbr``. Per-series features, item and
(item, store-attribute) group statistics and the joins between them all
cluster on a superset of ``item_nbr``, so they run without another shuffle.
Stores are a fixed dimension, so one item contributes at most
``stores x days`` rows: partitions stay bounded however popular an item is.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.scalars import log_target, promo_flag
from panelcast.operators.clean import DAY_KEYS, SERIES_KEYS, in_range, latest_per_key

PANEL_COLUMNS = ["store_nbr", "item_nbr", "date", "y", "p", "hist"]


def sales_days(sales: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Latest delivery per (store, item, date) in ``[start, end]`` with ``y`` and ``p``."""
    s = in_range(sales.select("id", *DAY_KEYS, "unit_sales", "onpromotion"), start, end)
    s = latest_per_key(s)
    return s.select(*DAY_KEYS,
                    log_target("unit_sales").alias("y"),
                    promo_flag("onpromotion").alias("p"),
                    F.lit(True).alias("hist"))


def planned_days(requests: DataFrame, start: date, end: date) -> DataFrame:
    """Planned promotions from the request table, as panel rows without sales."""
    r = in_range(requests.select(*DAY_KEYS, "onpromotion"), start, end)
    # A repeated request key counts as promoted if any copy is.
    r = r.groupBy(*DAY_KEYS).agg(F.max(promo_flag("onpromotion")).alias("p"))
    return r.select(*DAY_KEYS,
                    F.lit(None).cast("double").alias("y"),
                    "p",
                    F.lit(False).alias("hist"))


def series_panel(sales: DataFrame, start: date, end: date,
                 requests: DataFrame | None = None,
                 plan_end: date | None = None) -> DataFrame:
    """Sparse panel over ``[start, end]``, plus planned promotions through ``plan_end``.

    Request rows (``hist = false``) carry promotion flags for days after the
    history; they never create a series on their own.
    """
    rows = sales_days(sales, start, end)
    if requests is not None:
        rows = rows.unionByName(planned_days(requests, end + timedelta(days=1), plan_end))
    return rows.repartition("item_nbr")


def series_universe(panel: DataFrame) -> DataFrame:
    """Distinct series with first/last delivery date and the number of days delivered."""
    return (panel.where("hist").groupBy(*SERIES_KEYS)
            .agg(F.min("date").alias("first_date"),
                 F.max("date").alias("last_date"),
                 F.count(F.lit(1)).alias("n_days")))


def dense_days(panel: DataFrame, start: date, end: date,
               planned_from: date | None = None) -> DataFrame:
    """Every series on every date of ``[start, end]``, zero-filled, in long form.

    Each series gathers its own days into a map (at most one entry per day),
    then walks the calendar; no join and no second shuffle are needed.
    """
    per_series = (panel.groupBy(*SERIES_KEYS)
                  .agg(F.max("hist").alias("_hist"),
                       F.map_from_entries(F.collect_list(
                           F.struct("date", F.struct("y", "p")))).alias("_days"))
                  .where("_hist"))
    days = F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date")
    out = per_series.select(*SERIES_KEYS, "_days", days)
    cell = F.element_at(F.col("_days"), F.col("date"))
    cols = [*SERIES_KEYS, "date",
            F.coalesce(cell.getField("y"), F.lit(0.0)).alias("y"),
            F.coalesce(cell.getField("p"), F.lit(0)).alias("promo")]
    if planned_from is not None:
        cols.append((F.col("date") >= F.lit(planned_from)).alias("planned"))
    return out.select(*cols)
