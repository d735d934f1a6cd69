"""The streaming upsert of sales deliveries as a job over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import work_path
from panelcast.sources.tables import read_table
from panelcast.streaming.upsert import CODEC, exists, read_ledger, read_target, run_upsert


def sales_stream_upsert(spark: SparkSession, tables_dir: str, folder: str | None = None,
                        deliveries: int = 4) -> DataFrame:
    """Stream ``sales_history`` into a keyed fact table and return the table.

    The rows arrive in ``deliveries`` ranges of ascending id. ``folder`` keeps the deliveries,
    the fact table and the stream's progress: a job that was stopped goes on from there when
    it is called with the same folder. Without one, every call starts anew.
    """
    root = (folder or work_path(spark, "sales_upsert")).rstrip("/")
    sales = read_table(spark, tables_dir, "sales_history")
    low, high = (x or 0 for x in sales.agg(F.min("id"), F.max("id")).first())
    width = (high - low) // deliveries + 1
    for first in range(low, high + 1, width):
        wanted = F.col("id").between(first, first + width - 1)
        if first == low:
            wanted = wanted | F.col("id").isNull()
        path = f"{root}/deliveries/ids-{first}-{first + width - 1}"
        if not exists(spark, f"{path}/_SUCCESS"):
            # Rows left by a stopped write may come twice, which the upsert allows.
            sales.where(wanted).write.mode("append").parquet(path, compression=CODEC)
        run_upsert(spark, f"{root}/deliveries/*", f"{root}/table", f"{root}/checkpoint")
    return read_target(spark, f"{root}/table")


def audited_upsert(spark: SparkSession, sales: DataFrame, folder: str, run: int = 1, epochs: int = 8,
                   until: int | None = None) -> DataFrame:
    """Upsert ``sales`` in epochs of ascending id and report what each of them changed.

    The ids are cut into ``epochs`` ranges of equal width. ``until`` stops the job once that
    many epochs are committed; called again with the same folder, it goes on after them.
    """
    first, last = sales.agg(F.min("id"), F.max("id")).first()
    if first is None:
        return _epoch_report(read_ledger(spark, f"{folder}/ledger"), 0, 1, epochs)
    span = last - first + 1
    delivered = [exists(spark, f"{folder}/deliveries/epoch-{k}/_SUCCESS") for k in range(epochs)]
    for epoch in range(until or epochs):
        if any(delivered[epoch + 1:]):
            continue  # a later delivery is only written once this one is committed
        if not delivered[epoch]:
            low, high = (first + -(-span * k // epochs) for k in (epoch, epoch + 1))
            (sales.where((F.col("id") >= low) & (F.col("id") < high))
             .write.mode("overwrite").parquet(f"{folder}/deliveries/epoch-{epoch}", compression=CODEC))
        run_upsert(spark, f"{folder}/deliveries/*", f"{folder}/table", f"{folder}/checkpoint",
                   ledger=f"{folder}/ledger", run=run)
    return _epoch_report(read_ledger(spark, f"{folder}/ledger"), first, span, epochs)


def _epoch_report(ledger: DataFrame, first: int, span: int, epochs: int) -> DataFrame:
    epoch = F.floor((F.col("first_id") - first) * epochs / span).cast("int")
    return ledger.select(epoch.alias("epoch"), "run", "rows_delivered", "keys_inserted", "keys_replaced")


def stream_upsert_restart_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop a streaming upsert halfway, resume it, and report what every epoch changed."""
    sales, folder = read_table(spark, tables_dir, "sales_history"), work_path(spark, "audited_upsert")
    audited_upsert(spark, sales, folder, run=1, until=4)
    return audited_upsert(spark, sales, folder, run=2)
