"""Streaming upsert: restart after a stop gives the batch result (made-up deliveries)."""

import os
import tempfile
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from panelcast.operators.clean import latest_per_key
from panelcast.plans import stream_jobs
from panelcast.sources.tables import SALES
from panelcast.streaming import upsert
from panelcast.streaming.upsert import merge_batch, read_target, run_upsert

# Made-up deliveries in arrival order: a repeat of id 2, a correction of key (1, 1, 08-01)
# under id 5, and a late row dated long before the others.
BATCHES = [
    [(1, date(2017, 8, 1), 1, 1, 2.0, True), (2, date(2017, 8, 2), 1, 1, None, None)],
    [(2, date(2017, 8, 2), 1, 1, None, None), (3, date(2017, 8, 3), 2, 1, -1.0, False)],
    [(5, date(2017, 8, 1), 1, 1, 7.5, False), (6, date(2016, 1, 3), 3, 2, 1.0, None)],
]


def _deliver(spark, folder, k):
    spark.createDataFrame(BATCHES[k], SALES).coalesce(1).write.parquet(f"{folder}/part{k}")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_restart_matches_batch(spark):
    root = tempfile.mkdtemp(prefix="upsert-")
    source, target, ck = f"{root}/in", f"{root}/table", f"{root}/ck"
    os.makedirs(source)
    _deliver(spark, source, 0)
    _deliver(spark, source, 1)
    run_upsert(spark, f"{source}/*", target, ck, max_files_per_trigger=1)
    _deliver(spark, source, 2)
    out = run_upsert(spark, f"{source}/*", target, ck, max_files_per_trigger=1)
    again = run_upsert(spark, f"{source}/*", target, ck, max_files_per_trigger=1)
    allrows = spark.createDataFrame([r for b in BATCHES for r in b], SALES)
    batch = latest_per_key(allrows).select(*read_target(spark, target).columns)
    assert _rows(out) == _rows(batch) == _rows(again)
    assert len(_rows(out)) == 4


def test_replayed_epoch_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="upsert-replay-")
    target, staging = f"{root}/table", f"{root}/staging"
    first = spark.createDataFrame(BATCHES[0], SALES)
    merge_batch(first, 0, target, staging)
    second = spark.createDataFrame(BATCHES[2], SALES)
    merge_batch(second, 1, target, staging)
    before = _rows(read_target(spark, target))
    merge_batch(second, 1, target, staging)
    assert _rows(read_target(spark, target)) == before
    files = [*Path(target).rglob("*.parquet"), *Path(staging).rglob("*.parquet")]
    kinds = {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files}
    assert kinds == {"ZSTD"}


def test_stopped_job_goes_on_from_its_folder(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="upsert-job-")
    sales = spark.createDataFrame([r for b in BATCHES for r in b], SALES)
    sales.write.parquet(f"{root}/sales_history.parquet")
    runs = []

    def stop_at_third(*args):
        runs.append(args)
        if len(runs) == 3:
            raise KeyboardInterrupt
        return run_upsert(*args)

    monkeypatch.setattr(stream_jobs, "run_upsert", stop_at_third)
    with pytest.raises(KeyboardInterrupt):
        stream_jobs.sales_stream_upsert(spark, root, f"{root}/job", deliveries=3)
    part = read_target(spark, f"{root}/job/table")
    assert {r.id for r in part.collect()} == {1, 2, 3}
    out = stream_jobs.sales_stream_upsert(spark, root, f"{root}/job", deliveries=3)
    assert _rows(out) == _rows(latest_per_key(sales).select(*out.columns))
    assert len([x for x in os.listdir(f"{root}/job/checkpoint/staging") if x[0] != "."]) <= 3


def test_job_without_sales_gives_an_empty_table(spark):
    root = tempfile.mkdtemp(prefix="upsert-empty-")
    spark.createDataFrame([], SALES).write.parquet(f"{root}/sales_history.parquet")
    assert stream_jobs.sales_stream_upsert(spark, root).count() == 0


def test_report_of_a_stopped_upsert_equals_the_uninterrupted_one(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="upsert-audit-")
    rows = [(k, date(2017, 7, 1 + k * k % 28), k % 3, 1, float(k), None) for k in range(10, 90)]
    sales = spark.createDataFrame(rows + rows[:7], SALES)
    whole = stream_jobs.audited_upsert(spark, sales, f"{root}/whole")
    calls = []

    def stop_before_commit(*args, **kwargs):
        calls.append(args)
        if len(calls) == 4:
            raise KeyboardInterrupt
        return run_upsert(*args, **kwargs)

    monkeypatch.setattr(stream_jobs, "run_upsert", stop_before_commit)
    with pytest.raises(KeyboardInterrupt):
        stream_jobs.audited_upsert(spark, sales, f"{root}/parts")
    parts = stream_jobs.audited_upsert(spark, sales, f"{root}/parts", run=2)
    assert _rows(parts.drop("run")) == _rows(whole.drop("run"))
    assert {r["epoch"]: r["run"] for r in parts.collect()} == {k: 1 if k < 3 else 2 for k in range(8)}
    total = whole.groupBy().sum("rows_delivered", "keys_inserted").first()
    assert tuple(total) == (87, read_target(spark, f"{root}/whole/table").count())


def test_a_merge_of_more_rows_has_more_parts(spark, monkeypatch):
    # Made-up deliveries: a batch of 40 keys, half of which the target has under smaller ids.
    monkeypatch.setattr(upsert, "TASK_ROWS", 4)
    old, new = (spark.range(k, k + 40).selectExpr(
        "1 AS store_nbr", f"id - {k} + {k // 2} AS item_nbr", "DATE'2017-08-01' AS date", "id",
        "1D AS unit_sales", "true AS onpromotion", f"{k > 0} AS delivered") for k in (0, 40))
    merged = upsert._merged(old.unionByName(new))
    assert merged.rdd.getNumPartitions() == 20
    rows = {r.item_nbr: r for r in merged.collect()}
    assert len(rows) == 60 and all(rows[k].id == 20 + k for k in range(20, 60))
    assert {k for k, r in rows.items() if r.known and r.delivered} == set(range(20, 40))
