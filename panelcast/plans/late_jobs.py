"""Merge late deliveries into the sales table and bring stored features up to date."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.scalars import log_target
from panelcast.operators.clean import DAY_KEYS, SERIES_KEYS, latest_per_key
from panelcast.plans.calendar import FORECAST_CUTOFF
from panelcast.plans.delivery_jobs import parse_sales_lines
from panelcast.session import work_path
from panelcast.sources.tables import read_table

VALUES = ["id", "unit_sales", "onpromotion"]


def recent_features(sales: DataFrame, cutoff: date = FORECAST_CUTOFF) -> DataFrame:
    """Mean log sales of the last 7 and 140 days and promotions of the last 14, per series.

    ``sales`` has one row per series and day; days without one count as no sale.
    """
    def last(days: int):
        return F.col("date") >= F.lit(cutoff - timedelta(days))

    def mean(days: int):
        return (F.sum(F.when(last(days), log_target("unit_sales")).otherwise(0.0)) / days).alias(f"mean_{days}")

    recent = sales.where((F.col("date") < F.lit(cutoff)) & last(140))
    return recent.groupBy(*SERIES_KEYS).agg(
        mean(7), mean(140), F.count_if(last(14) & F.col("onpromotion")).cast("int").alias("promo_14"))


def merge_late_sales(sales: DataFrame, late: DataFrame) -> DataFrame:
    """One row per series and day, the one with the largest id; ``is_late`` tells where it is from.

    On equal ids the row in ``sales`` stays, so that merging the same rows again changes
    nothing. Of late rows with equal ids the one with the smallest ``line_id`` counts.
    """
    first = F.max_by(F.struct(*VALUES), F.struct("id", -F.col("line_id")))
    late = late.groupBy(*DAY_KEYS).agg(first.alias("late"))
    known = latest_per_key(sales.select(*DAY_KEYS, *VALUES)).select(*DAY_KEYS, F.struct(*VALUES).alias("known"))
    wins = F.col("late").isNotNull() & (F.col("known").isNull() | (F.col("late.id") > F.col("known.id")))
    return (known.join(late, DAY_KEYS, "full").withColumn("is_late", F.coalesce(wins, F.lit(False)))
            .select(*DAY_KEYS, F.when(F.col("is_late"), F.col("late")).otherwise(F.col("known")).alias("row"),
                    "is_late").select(*DAY_KEYS, "row.*", "is_late"))


def refresh_late_sales(sales: DataFrame, features: DataFrame, lines: DataFrame, folder: str) -> DataFrame:
    """Merge the valid ``lines`` of late sales files into ``sales`` and refresh ``features``.

    ``folder`` is a new one for each run. It receives ``sales``, one row per series and day;
    ``features``, computed anew for series with a late row and taken over for all others; and
    ``invalid``, the places of lines that can't be read. The next run starts from the first two.

    Returns the features of series with a late row, with the number of days that changed.
    """
    spark = sales.sparkSession
    parsed = parse_sales_lines(lines)
    parsed.where("sale is null").select("file_nbr", "line_nbr", "line").write.parquet(f"{folder}/invalid")
    late = parsed.where("sale is not null").select("line_id", "sale.*")
    merge_late_sales(sales, late).write.parquet(f"{folder}/sales")
    merged = spark.read.parquet(f"{folder}/sales")
    late.select(*SERIES_KEYS).distinct().write.parquet(f"{folder}/touched")
    touched = spark.read.parquet(f"{folder}/touched")
    fresh = recent_features(merged.join(touched, SERIES_KEYS, "left_semi"))
    fresh.unionByName(features.join(touched, SERIES_KEYS, "left_anti")).write.parquet(f"{folder}/features")
    changed = merged.where("is_late").groupBy(*SERIES_KEYS).agg(F.count(F.lit(1)).alias("late_days"))
    return (touched.join(changed, SERIES_KEYS, "left")
            .join(spark.read.parquet(f"{folder}/features"), SERIES_KEYS, "left")
            .na.fill(0, ["late_days", "mean_7", "mean_140", "promo_14"])
            .select(*SERIES_KEYS, "late_days", "mean_7", "mean_140", "promo_14"))


def late_sales_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge late sales from CSV files and refresh the features of every series that they touch."""
    root = work_path(spark, "late_sales")
    sales = read_table(spark, tables_dir, "sales_history")
    recent_features(latest_per_key(sales)).write.parquet(f"{root}/features")
    return refresh_late_sales(sales, spark.read.parquet(f"{root}/features"),
                              read_table(spark, tables_dir, "sales_files"), f"{root}/refreshed")
