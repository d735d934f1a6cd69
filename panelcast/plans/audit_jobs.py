"""Checks of a written forecast before it is used: faults in its files, and implausible totals."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.clean import in_range, latest_per_key
from panelcast.operators.dims import bounded_broadcast
from panelcast.operators.output import read_forecast_csv, write_forecast_csv
from panelcast.plans.calendar import FORECAST_CUTOFF, HISTORY_END, HORIZONS
from panelcast.session import materialize, work_path
from panelcast.sources.tables import read_table

HEADER = "id,unit_sales"
FORECAST_LINE = r"\A[0-9]{1,18},[0-9]+\.[0-9]{4}\z"


def parse_forecast_lines(lines: DataFrame) -> DataFrame:
    """Add ``id`` and ``unit_sales`` to the lines of forecast files; null unless a forecast row."""
    row = (F.col("line_nbr") > 1) & F.col("line").rlike(FORECAST_LINE)
    part = F.split("line", ",")
    return (lines.withColumn("id", F.when(row, part[0].cast("long")))
            .withColumn("unit_sales", F.when(row, part[1].cast("double"))))


def forecast_faults(lines: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All faults ``(problem, line_id, id)`` of forecast files, and their faultless rows.

    A line has one fault at most: a wrong header, a line that is no forecast row, an id that was
    not requested, or an id that an earlier line of any file has already. A request without a
    forecast row is a fault without a line.
    """
    rows = parse_forecast_lines(lines)
    wanted = requests.select("id").distinct()
    # One row per id says which line comes first and whether it was asked for.
    ids = (rows.where("id IS NOT NULL").groupBy("id").agg(F.min("line_id").alias("first_line"))
           .join(wanted.withColumn("wanted", F.lit(True)), "id", "full"))
    judged = materialize(rows.join(ids.where("first_line IS NOT NULL"), "id", "left").withColumn(
        "problem", F.when(F.col("line_nbr") == 1, F.when(F.col("line") != HEADER, F.lit("bad_header")))
        .when(F.col("id").isNull(), F.lit("bad_line"))
        .when(F.col("wanted").isNull(), F.lit("unknown_id"))
        .when(F.col("line_id") > F.col("first_line"), F.lit("repeated_id"))))
    missing = ids.where("first_line IS NULL").select(
        F.lit("missing_id").alias("problem"), F.lit(None).cast("long").alias("line_id"), "id")
    faults = judged.where("problem IS NOT NULL").select("problem", "line_id", "id").unionByName(missing)
    return faults, judged.where("problem IS NULL AND id IS NOT NULL").select("id", "unit_sales")


def forecast_scan_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report every fault of the written forecast files, and write their faultless rows anew.

    The new file is read back; the job fails if an id or value changed on the way.
    """
    faults, rows = forecast_faults(read_table(spark, tables_dir, "forecast_files"),
                                   read_table(spark, tables_dir, "forecast_requests"))
    path = work_path(spark, "forecast_rows")
    write_forecast_csv(rows, path)
    back = read_forecast_csv(spark, path).withColumnRenamed("unit_sales", "_back")
    changed = rows.join(back, "id", "full").where(~F.col("unit_sales").eqNullSafe(F.col("_back")))
    if not changed.isEmpty():
        raise ValueError(f"forecast rows changed when written: {path}")
    return faults


def forecast_plausibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast units of each store and product family beside those of the last 16 days sold."""
    families = bounded_broadcast(
        read_table(spark, tables_dir, "products").dropDuplicates(["item_nbr"])
        .select("item_nbr", F.upper(F.regexp_replace("family", r"^\s+|\s+$", "")).alias("family")))
    keys = ["store_nbr", "family"]
    forecast = (parse_forecast_lines(read_table(spark, tables_dir, "forecast_files"))
                .where("id IS NOT NULL").groupBy("id").agg(F.min_by("unit_sales", "line_id").alias("units")))
    asked = (read_table(spark, tables_dir, "forecast_requests").select("id", "store_nbr", "item_nbr")
             .join(forecast, "id", "left").groupBy("store_nbr", "item_nbr")
             .agg(F.sum(F.coalesce("units", F.lit(0.0))).alias("units"))
             .join(families, "item_nbr").groupBy(*keys)
             # Forecasts have four decimals, so has their sum, in whatever order it is taken.
             .agg(F.round(F.sum("units"), 4).alias("forecast_units")))
    sales = in_range(read_table(spark, tables_dir, "sales_history"),
                     FORECAST_CUTOFF - timedelta(HORIZONS), HISTORY_END)
    sold = (latest_per_key(sales.select("id", "store_nbr", "item_nbr", "date", "unit_sales"))
            .where("unit_sales > 0").groupBy("store_nbr", "item_nbr").agg(F.sum("unit_sales").alias("units"))
            .join(families, "item_nbr").groupBy(*keys).agg(F.sum("units").alias("recent_units")))
    recent = F.coalesce("recent_units", F.lit(0.0))
    return asked.join(sold, keys, "left").select(
        *keys, "forecast_units", recent.alias("recent_units"),
        F.when(recent != 0, F.col("forecast_units") / recent).alias("ratio"))
