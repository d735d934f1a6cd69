"""Shared loading steps of the jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators.panel import series_panel
from panelcast.plans.calendar import FORECAST_END, FULL_HISTORY_START, HISTORY_END
from panelcast.sources.tables import read_table


def forecast_panel(spark: SparkSession, tables_dir: str, plans: bool = False,
                   start: date = FULL_HISTORY_START) -> DataFrame:
    """The sparse panel of the kept history, optionally with planned promotions."""
    sales = read_table(spark, tables_dir, "sales_history")
    requests = read_table(spark, tables_dir, "forecast_requests") if plans else None
    return series_panel(sales, start, HISTORY_END, requests, FORECAST_END if plans else None)


def unpivot(df: DataFrame, keys: list[str], rows: list) -> DataFrame:
    """Turn wide columns into rows: ``rows`` is a list of struct columns of equal shape."""
    from pyspark.sql import functions as F
    return df.select(*keys, F.inline(F.array(*rows)))
