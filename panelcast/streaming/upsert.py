"""Stream sales deliveries into a fact table keyed by (store, item, date).

Each micro-batch is merged by "largest id wins", which is idempotent and
order-free: replaying a delivery, or a whole batch after a restart, changes
nothing. The target is partitioned by month and rewritten copy-on-write,
only in the months a batch touches:

1. the batch is merged with the touched months of the target in one aggregate
   and written, complete, to a staging folder named by the epoch;
2. the staged months replace the target's months (dynamic overwrite).

A restart replays the unfinished epoch: if its staging folder is complete it
is re-applied as is, so a crash between the two steps loses nothing. The
streaming checkpoint records which epochs are done; a run removes what it
staged for an epoch once the next epoch starts.

With a ledger, each epoch also records what it changed: rows delivered, keys inserted
and keys replaced. Staged rows are marked as delivered by the batch, known to the target or
both. The entry is counted from these marks, so a replay neither loses nor repeats one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelcast.operators.clean import DAY_KEYS, TASK_ROWS
from panelcast.sources.tables import SALES

COLUMNS = ["store_nbr", "item_nbr", "date", "id", "unit_sales", "onpromotion"]
CODEC = "zstd"  # months are written again with each delivery that touches them


def _file_system(spark: SparkSession, path: str) -> tuple:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return fs.exists(p)


def _month(col: str = "date"):
    return F.date_format(F.col(col), "yyyy-MM")


# Declared on every read, so the month folders are never type-inferred as dates.
TARGET_SCHEMA = ("store_nbr int, item_nbr bigint, date date, id bigint, unit_sales double, "
                 "onpromotion boolean, month string")


def _read(spark: SparkSession, path: str, schema: str = TARGET_SCHEMA) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_target(spark: SparkSession, target: str) -> DataFrame:
    """The current fact table (one row per key, every column as delivered).

    It is empty before the first delivery that holds a row.
    """
    rows = _read(spark, target) if exists(spark, target) else spark.createDataFrame([], TARGET_SCHEMA)
    return rows.select(*COLUMNS)


LEDGER_SCHEMA = ("first_id long, run int, rows_delivered long, keys_inserted long, "
                 "keys_replaced long, epoch_id long")


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """What each epoch changed, one row per epoch that had rows."""
    return (spark.read.schema(LEDGER_SCHEMA).parquet(ledger) if exists(spark, ledger)
            else spark.createDataFrame([], LEDGER_SCHEMA))


def _merged(rows: DataFrame) -> DataFrame:
    """The latest row per key of a batch and the target, and whether each of them has the key.

    All rows of a key are dealt out once, to parts that grow in number and not in size.
    """
    usual, parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // TASK_ROWS)
    dealt = rows.repartition(parts, *DAY_KEYS) if parts > usual else rows.repartition(*DAY_KEYS)
    return dealt.groupBy(*DAY_KEYS).agg(
        F.max("id").alias("id"), *[F.max_by(c, "id").alias(c) for c in ("unit_sales", "onpromotion")],
        F.max("delivered").alias("delivered"), (~F.min("delivered")).alias("known"))


def _record(staged: DataFrame, first_id: int, delivered: int, path: str, run: int) -> None:
    """Write the ledger entry of an epoch from the marks of its staged rows."""
    replaced = F.count_if("known")
    (staged.where("delivered").agg(
        F.lit(first_id).cast("long").alias("first_id"), F.lit(run).alias("run"),
        F.lit(delivered).cast("long").alias("rows_delivered"),
        (F.count(F.lit(1)) - replaced).alias("keys_inserted"), replaced.alias("keys_replaced"))
     .write.mode("overwrite").parquet(path))


def merge_batch(batch: DataFrame, epoch_id: int, target: str, staging: str,
                ledger: str | None = None, run: int = 1) -> str | None:
    """Merge one micro-batch into ``target`` (see the module docstring).

    Returns the staging folder if this call wrote it.
    """
    spark = batch.sparkSession
    stage = f"{staging}/epoch={epoch_id}"
    staged_before = exists(spark, f"{stage}/_SUCCESS")
    # The touched months are few (bounded by the calendar), so they are
    # brought back as literals for partition pruning of the target.
    found = batch.groupBy(_month().alias("month")).agg(F.count(F.lit(1)), F.min("id")).collect()
    if not found:
        return None
    if not staged_before:
        rows = batch.select(*COLUMNS, F.lit(True).alias("delivered"))
        if exists(spark, target):
            current = _read(spark, target).where(F.col("month").isin([r[0] for r in found]))
            rows = rows.unionByName(current.select(*COLUMNS, F.lit(False).alias("delivered")))
        # Neighbouring ids in a file take less room.
        (_merged(rows).withColumn("month", _month()).sortWithinPartitions("month", "id")
         .write.mode("overwrite").partitionBy("month").parquet(stage, compression=CODEC))
    staged = _read(spark, stage, f"{TARGET_SCHEMA}, delivered boolean, known boolean")
    entry = f"{ledger}/epoch_id={epoch_id}"
    if ledger and not exists(spark, f"{entry}/_SUCCESS"):
        _record(staged, min(r[2] for r in found), sum(r[1] for r in found), entry, run)
    (staged.select(*COLUMNS, "month").sortWithinPartitions("month", "id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(target, compression=CODEC))
    return None if staged_before else stage


def start_upsert(spark: SparkSession, source: str, target: str, checkpoint: str,
                 max_files_per_trigger: int | None = None,
                 available_now: bool = True, ledger: str | None = None,
                 run: int = 1) -> StreamingQuery:
    """Start streaming delivery files matching ``source`` into ``target``.

    Entries of the ``ledger`` carry the number of this ``run``.
    """
    reader = spark.readStream.schema(SALES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    staging = f"{checkpoint.rstrip('/')}/staging"
    staged: list[str] = []

    def merge(batch: DataFrame, epoch: int) -> None:
        # An epoch starts only after its predecessor is recorded as done.
        while staged:
            fs, path = _file_system(spark, staged.pop())
            fs.delete(path, True)
        stage = merge_batch(batch, epoch, target, staging, ledger, run)
        if stage:
            staged.append(stage)

    writer = (stream.writeStream.foreachBatch(merge)
              .option("checkpointLocation", f"{checkpoint.rstrip('/')}/stream"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_upsert(spark: SparkSession, source: str, target: str, checkpoint: str,
               max_files_per_trigger: int | None = None, ledger: str | None = None,
               run: int = 1) -> DataFrame:
    """Process every delivery available now, then return the fact table."""
    q = start_upsert(spark, source, target, checkpoint, max_files_per_trigger, ledger=ledger, run=run)
    q.awaitTermination()
    return read_target(spark, target)
