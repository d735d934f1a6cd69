"""Delivery cleaning: repeated ids, corrected keys and key validation.

``sales_history`` may deliver a row twice under one id (identical copies) and
may correct a (store, item, date) key under a new, larger id. Panel building
needs one row per key, so every consumer reads the latest delivery per key.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.dims import bounded_broadcast
from panelcast.session import work_path

SERIES_KEYS = ["store_nbr", "item_nbr"]
DAY_KEYS = ["store_nbr", "item_nbr", "date"]
TASK_ROWS = 2_000_000  # deliveries that one task compares by key


def by_day_keys(sales: DataFrame) -> DataFrame:
    """Deliveries of a key in one part. More deliveries make more parts, not larger ones.

    An aggregate over the keys then needs no tables of keys in the tasks that read the files.
    """
    usual = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sales.repartition(max(usual, -(-sales.count() // TASK_ROWS)), *DAY_KEYS)


def latest_per_key(sales: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per key: the delivery with the largest id, every column as delivered.

    A single aggregate handles both kinds of repeat: copies of an id are
    identical, so ``max_by(column, id)`` returns the same values whichever
    copy wins, and a corrected key keeps its latest id (nulls included).
    The buffers are fixed-width, so this plans as a hash aggregate with a
    map-side partial step: a heavily repeated id collapses before the shuffle.
    """
    keys = keys or DAY_KEYS
    rest = [c for c in sales.columns if c not in keys and c != "id"]
    return sales.groupBy(*keys).agg(
        F.max("id").alias("id"), *[F.max_by(c, "id").alias(c) for c in rest])


def distinct_deliveries(sales: DataFrame) -> DataFrame:
    """Each id once (copies share every column)."""
    return sales.dropDuplicates(["id"])


def in_range(df: DataFrame, start: date | None, end: date | None, col: str = "date") -> DataFrame:
    """Rows with ``start <= col <= end``; literal bounds reach the Parquet scan."""
    if start is not None:
        df = df.where(F.col(col) >= F.lit(start))
    if end is not None:
        df = df.where(F.col(col) <= F.lit(end))
    return df


def repeated_sales_keys(sales: DataFrame) -> DataFrame:
    """Keys delivered under two or more distinct ids, with counts for inspection.

    One aggregate finds the keys whose smallest and largest id differ. They are written, so
    that Spark knows their size, and only their rows are counted in detail.
    """
    path = work_path(sales.sparkSession, "repeated_keys")
    (by_day_keys(sales.select(*DAY_KEYS, "id")).groupBy(*DAY_KEYS).agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
     .where("first_id <> last_id").write.parquet(path))
    repeated = sales.sparkSession.read.parquet(path)
    return (sales.join(repeated, DAY_KEYS).groupBy(*DAY_KEYS)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("id").alias("n_ids"),
                 F.min("first_id").alias("first_id"),
                 F.max("last_id").alias("last_id"),
                 F.countDistinct("unit_sales").alias("n_values")))


def request_problems(requests: DataFrame, stores: DataFrame,
                     period_start: date, period_end: date) -> DataFrame:
    """Requests that break a rule, named by the first rule broken.

    Rules, in order: a repeated (store, item, date) key, a store missing from
    ``stores``, a date outside the forecast period. Unseen items are legal.
    """
    dup = (requests.groupBy(*DAY_KEYS).agg(F.count(F.lit(1)).alias("_n"))
           .where(F.col("_n") > 1).select(*DAY_KEYS, F.lit(True).alias("_dup")))
    known = stores.select("store_nbr", F.lit(True).alias("_known")).dropDuplicates(["store_nbr"])
    checked = (requests.join(dup, DAY_KEYS, "left")
               .join(bounded_broadcast(known), "store_nbr", "left"))
    problem = (F.when(F.col("_dup"), F.lit("repeated_key"))
               .when(F.col("_known").isNull(), F.lit("unknown_store"))
               .when(~F.col("date").between(F.lit(period_start), F.lit(period_end)),
                     F.lit("outside_period")))
    return (checked.select("id", "store_nbr", "item_nbr", "date", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))
