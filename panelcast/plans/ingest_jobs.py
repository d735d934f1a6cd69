"""Ingest jobs: typed copies of the side tables and the compact sales fact table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.clean import by_day_keys, latest_per_key, repeated_sales_keys
from panelcast.operators.encoding import dense_codes
from panelcast.session import materialize, work_path
from panelcast.sources.tables import read_table

SIDE_TABLES = ["products", "stores", "store_transactions", "oil_prices", "holidays"]


def table_profile(name: str, df: DataFrame) -> DataFrame:
    """Rows, null cells and distinct values of the first column, as delivered."""
    first = df.columns[0]
    nulls = sum((F.count_if(F.col(c).isNull()) for c in df.columns), F.lit(0))
    return df.agg(F.lit(name).alias("table_name"),
                  F.count(F.lit(1)).alias("n_rows"),
                  nulls.cast("long").alias("n_null_cells"),
                  F.count_distinct(first).alias("n_distinct_first"))


def side_table_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write typed copies of the side and dimension tables and profile them."""
    root = work_path(spark, "side_tables")
    parts = []
    for name in SIDE_TABLES:
        df = read_table(spark, tables_dir, name)
        df.write.mode("errorifexists").parquet(f"{root}/{name}")
        parts.append(table_profile(name, spark.read.schema(df.schema).parquet(f"{root}/{name}")))
    return reduce(DataFrame.unionByName, parts)


def compact_sales(sales: DataFrame, dictionary: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(compact rows, quarantined rows with a reason) from raw deliveries."""
    latest = latest_per_key(by_day_keys(sales.select("id", "store_nbr", "item_nbr", "date",
                                                     "unit_sales", "onpromotion")))
    coded = latest.join(dictionary.withColumnRenamed("code", "item_code"), "item_nbr", "left")
    reason = (F.when(F.col("item_code").isNull(), F.lit("unlisted_item"))
              .when(F.col("unit_sales").isNull(), F.lit("null_unit_sales")))
    # Both outputs read the deduplicated rows: checkpoint them so the fact table
    # is shuffled once, not once per output.
    coded = materialize(coded.withColumn("reason", reason))
    quarantine = coded.where(F.col("reason").isNotNull())
    good = coded.where(F.col("reason").isNull()).select(
        "id", "date", F.col("store_nbr").cast("smallint").alias("store_nbr"),
        F.col("item_code").cast("int").alias("item_code"),
        F.col("unit_sales").cast("float").alias("unit_sales"),
        F.coalesce("onpromotion", F.lit(False)).alias("onpromotion"))
    return good, quarantine


def ingest_compact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate, deduplicate, encode and narrow the sales deliveries into a compact table.

    Writes, under a fresh work folder: the repeated-key report, the item
    dictionary, the quarantined rows with their reason, and the compact fact
    table partitioned by month; returns the compact table read back.
    """
    root = work_path(spark, "compact_sales")
    sales = read_table(spark, tables_dir, "sales_history")
    repeated_sales_keys(sales).write.mode("errorifexists").parquet(f"{root}/repeated_keys")
    dense_codes(read_table(spark, tables_dir, "products"), "item_nbr") \
        .write.mode("errorifexists").parquet(f"{root}/item_dictionary")
    dictionary = spark.read.schema("item_nbr bigint, code int").parquet(f"{root}/item_dictionary")
    good, quarantine = compact_sales(sales, dictionary)
    quarantine.write.mode("errorifexists").parquet(f"{root}/quarantine")
    (good.withColumn("month", F.date_format("date", "yyyy-MM"))
     .write.mode("errorifexists").partitionBy("month").parquet(f"{root}/sales"))
    schema = ("id bigint, date date, store_nbr smallint, item_code int, unit_sales float, "
              "onpromotion boolean, month string")
    return (spark.read.schema(schema).parquet(f"{root}/sales")
            .select("id", "date", "store_nbr", "item_code", "unit_sales", "onpromotion"))
