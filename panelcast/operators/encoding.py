"""Dictionary (label) encoding: 0-based codes in ascending order of the value.

Codes are assigned without moving the vocabulary through one task: the
distinct values are range-partitioned and sorted, each partition numbers
its own rows, and a per-partition offset (one row per partition) turns
local positions into global ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.dims import bounded_broadcast
from panelcast.session import materialize


def dense_codes(values: DataFrame, col: str, code_col: str = "code",
                code_type: str = "int") -> DataFrame:
    """``(col, code)`` for every distinct non-null value of ``col``, code = ascending rank."""
    vocab = values.select(col).where(F.col(col).isNotNull()).distinct()
    tagged = materialize(vocab.orderBy(col).select(
        col,
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid")))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("_pid")
               .agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
               .select("_pid", "_first",
                       F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    # One offset row per partition of the vocabulary: bounded by the partition count.
    return (tagged.join(F.broadcast(offsets), "_pid")
            .select(col, (F.col("_offset") + F.col("_mid") - F.col("_first"))
                    .cast(code_type).alias(code_col)))


def encode(df: DataFrame, col: str, dictionary: DataFrame, code_col: str | None = None,
           keep_value: bool = False) -> DataFrame:
    """Replace ``col`` by its code (left join; an unseen value gets null)."""
    code_col = code_col or col
    d = dictionary.select(F.col(col).alias("_value"), F.col("code").alias("_code"))
    out = df.join(bounded_broadcast(d), df[col].eqNullSafe(d["_value"]), "left").drop("_value")
    if not keep_value:
        out = out.drop(col)
    return out.withColumnRenamed("_code", code_col)


def encode_strict(df: DataFrame, col: str, dictionary: DataFrame,
                  code_col: str | None = None) -> DataFrame:
    """Like :func:`encode`, but a value missing from the dictionary fails the job."""
    code_col = code_col or col
    out = encode(df, col, dictionary, "_code_tmp", keep_value=True)
    checked = F.when(F.col("_code_tmp").isNull() & F.col(col).isNotNull(),
                     F.raise_error(F.concat(F.lit(f"{col} missing from dictionary: "),
                                            F.col(col).cast("string"))).cast("int")
                     ).otherwise(F.col("_code_tmp"))
    return out.withColumn(code_col, checked).drop("_code_tmp", *([col] if col != code_col else []))


def store_codes(stores: DataFrame) -> DataFrame:
    """Each store with its city, state, type and cluster as 0-based codes."""
    out = stores.select("store_nbr", "city", "state", "type", "cluster")
    for level in ("city", "state", "type", "cluster"):
        out = encode(out, level, dense_codes(stores, level), f"{level}_code")
    return out


def shared_codes(left: DataFrame, right: DataFrame, col: str) -> DataFrame:
    """One dictionary over the distinct values of two tables, with membership flags."""
    a = left.select(col).distinct().withColumn("_in_left", F.lit(True))
    b = right.select(col).distinct().withColumn("_in_right", F.lit(True))
    vocab = a.join(b, col, "full")
    codes = dense_codes(vocab, col)
    return (vocab.join(codes, col)
            .select(col, "code",
                    F.coalesce("_in_left", F.lit(False)).alias("in_left"),
                    F.coalesce("_in_right", F.lit(False)).alias("in_right")))
