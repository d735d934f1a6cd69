"""Dictionary jobs: item, family and store-attribute codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.scalars import perishable_weight
from panelcast.operators.dims import bounded_broadcast
from panelcast.operators.encoding import dense_codes, encode, shared_codes, store_codes
from panelcast.plans.calendar import FULL_HISTORY_START, HISTORY_END
from panelcast.session import work_path
from panelcast.sources.tables import read_table


def series_items(sales: DataFrame, start=FULL_HISTORY_START, end=HISTORY_END) -> DataFrame:
    """Distinct items with a sales row in the kept history."""
    return (sales.where(F.col("date").between(F.lit(start), F.lit(end)))
            .select("item_nbr").distinct())


def family_dictionary(products: DataFrame, items: DataFrame) -> DataFrame:
    """Family codes fitted on the listed items that have a series (values as stored)."""
    fitted = products.select("item_nbr", "family").join(items, "item_nbr", "left_semi")
    return dense_codes(fitted, "family")


def family_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The family dictionary of items with a series, with each family's item count."""
    products = read_table(spark, tables_dir, "products")
    items = series_items(read_table(spark, tables_dir, "sales_history"))
    fitted = products.select("item_nbr", "family").join(items, "item_nbr", "left_semi")
    counts = fitted.groupBy("family").agg(F.count(F.lit(1)).alias("n_items"))
    return dense_codes(fitted, "family").join(counts, "family").select("family", "code", "n_items")


def store_attribute_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every store's city, state, type and cluster as 0-based codes."""
    return store_codes(read_table(spark, tables_dir, "stores")).select(
        "store_nbr", "city_code", "state_code", "type_code", "cluster_code")


def write_item_dictionary(spark: SparkSession, products: DataFrame, path: str) -> DataFrame:
    """Fit item codes on the item master, persist them and read the table back."""
    dense_codes(products, "item_nbr").write.mode("errorifexists").parquet(path)
    return spark.read.schema("item_nbr bigint, code int").parquet(path)


def item_code_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The item dictionary, written as a table and read back for later encoding."""
    path = work_path(spark, "item_dictionary")
    return write_item_dictionary(spark, read_table(spark, tables_dir, "products"), path)


def item_code_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many item codes the dictionary assigns, and the smallest and largest."""
    codes = dense_codes(read_table(spark, tables_dir, "products"), "item_nbr")
    return codes.agg(F.count(F.lit(1)).alias("n_codes"), F.min("code").alias("min_code"),
                     F.max("code").alias("max_code"))


def shared_item_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One item dictionary over sales and requests together."""
    out = shared_codes(read_table(spark, tables_dir, "sales_history"),
                       read_table(spark, tables_dir, "forecast_requests"), "item_nbr")
    return out.select("item_nbr", "code", F.col("in_left").alias("in_sales"),
                      F.col("in_right").alias("in_requests"))


def item_attributes(products: DataFrame, items: DataFrame) -> DataFrame:
    """Encoded family, class and perishable of the listed items."""
    fam = family_dictionary(products, items)
    attrs = products.select("item_nbr", "family", "class", "perishable").dropDuplicates(["item_nbr"])
    return encode(attrs, "family", fam, "family_code")


def attach_series_attributes(series: DataFrame, products: DataFrame, stores: DataFrame,
                             items: DataFrame) -> DataFrame:
    """Item attributes, store codes and the training weight for each series row."""
    attrs = item_attributes(products, items)
    out = series.join(attrs, "item_nbr", "left")
    out = out.join(bounded_broadcast(store_codes(stores).drop("city", "state", "type", "cluster")),
                   "store_nbr", "left")
    return out.withColumn("weight", perishable_weight("perishable"))


def series_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoded item and store attributes and the training weight of every series."""
    sales = read_table(spark, tables_dir, "sales_history")
    items = series_items(sales)
    series = (sales.where(F.col("date").between(F.lit(FULL_HISTORY_START), F.lit(HISTORY_END)))
              .select("store_nbr", "item_nbr").distinct())
    out = attach_series_attributes(series, read_table(spark, tables_dir, "products"),
                                   read_table(spark, tables_dir, "stores"), items)
    return out.select("store_nbr", "item_nbr", "family_code", "class", "perishable",
                      "city_code", "state_code", "type_code", "cluster_code", "weight")
