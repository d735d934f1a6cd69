"""Declared schemas of the input tables and a typed reader.

Every input is read with its declared schema rather than an inferred one,
so a renamed or retyped upstream column fails loudly at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SALES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("store_nbr", T.IntegerType()),
    T.StructField("item_nbr", T.LongType()),
    T.StructField("unit_sales", T.DoubleType()),
    T.StructField("onpromotion", T.BooleanType()),
])

REQUESTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("store_nbr", T.IntegerType()),
    T.StructField("item_nbr", T.LongType()),
    T.StructField("onpromotion", T.BooleanType()),
])

PRODUCTS = T.StructType([
    T.StructField("item_nbr", T.LongType()),
    T.StructField("family", T.StringType()),
    T.StructField("class", T.IntegerType()),
    T.StructField("perishable", T.IntegerType()),
])

STORES = T.StructType([
    T.StructField("store_nbr", T.IntegerType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("cluster", T.IntegerType()),
])

TRANSACTIONS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("store_nbr", T.IntegerType()),
    T.StructField("transactions", T.IntegerType()),
])

OIL = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("dcoilwtico", T.DoubleType()),
])

HOLIDAYS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("type", T.StringType()),
    T.StructField("locale", T.StringType()),
    T.StructField("locale_name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("transferred", T.BooleanType()),
])

WIFI_SCANS = T.StructType([
    T.StructField("scan_id", T.LongType()),
    T.StructField("time_stamp", T.StringType()),
    T.StructField("wifi_infos", T.StringType()),
])

FORECAST = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("unit_sales", T.DoubleType()),
])

FILE_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_nbr", T.LongType()),
    T.StructField("line_nbr", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "sales_history": SALES,
    "forecast_requests": REQUESTS,
    "products": PRODUCTS,
    "stores": STORES,
    "store_transactions": TRANSACTIONS,
    "oil_prices": OIL,
    "holidays": HOLIDAYS,
    "wifi_scans": WIFI_SCANS,
    "sales_files": FILE_LINES,
    "forecast_files": FILE_LINES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV file with a declared schema; empty fields become NULL."""
    return (spark.read.schema(schema)
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("dateFormat", "yyyy-MM-dd")
            .csv(path))
