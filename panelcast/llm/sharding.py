"""Spread rows over shards with a consistent-hash ring and bounded loads."""

from __future__ import annotations

from collections import deque

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.session import work_path

VIRTUAL_NODES = 64


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the virtual nodes in clockwise order, and the shard of each."""
    places = np.array([xxhash.xxh64_intdigest(f"{s}/{v}") for s in range(shards)
                       for v in range(virtual_nodes)], dtype=np.uint64).view(np.int64)
    order = np.argsort(places, kind="stable")
    return places[order], np.repeat(np.arange(shards), virtual_nodes)[order]


def fill_shards(loads: np.ndarray, owners: np.ndarray, shards: int) -> list[tuple]:
    """Runs ``(first row, rows, shard, first slot)`` that place all rows on the ring.

    ``loads`` counts the rows of each arc in clockwise order; the last arc lies behind the
    last virtual node and belongs to the first. No shard takes more than its even share of
    the rows. What a full shard can't take continues clockwise to the next virtual node
    whose shard has room.
    """
    total = int(loads.sum())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    taken, runs, over, first = [0] * shards, [], deque(), 0

    def take(start: int, rows: int, shard: int) -> int:
        rows = min(rows, room[shard] - taken[shard])
        if rows:
            runs.append((start, rows, shard, taken[shard]))
            taken[shard] += rows
        return rows

    rest = {}
    for arc, load in enumerate(loads.tolist()):
        fits = take(first, load, int(owners[arc % len(owners)]))
        if fits < load:
            rest[arc % len(owners)] = rest.get(arc % len(owners), []) + [(first + fits, load - fits)]
        first += load
    for turn in range(2 * len(owners)):
        node = turn % len(owners)
        while over and taken[owners[node]] < room[owners[node]]:
            start, rows = over.popleft()
            fits = take(start, rows, int(owners[node]))
            if fits < rows:
                over.appendleft((start + fits, rows - fits))
        over.extend(rest.pop(node, []))
    return sorted(runs)


def assign_shards(rows: DataFrame, key: Column, tie: Column, shards: int) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    ``key`` places a row on the ring, so rows of equal key stay together as far as the
    shards have room; ``tie`` orders them. Numbers of rows differ by one at most between
    shards. Null keys are keys like any other, and existing columns named ``shard`` or
    ``slot`` are replaced.

    The rows are sorted along the ring and written once with their place in it. Only a
    count for each virtual node and each partition goes to the driver.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot")
    kept = [F.col(f"`{c}`") for c in rows.columns]
    placed = rows.select(F.struct(*kept).alias("row"), F.xxhash64(key).alias("position"),
                         tie.alias("tie"))
    path = work_path(spark, "ring")
    (placed.orderBy("position", "tie")
     .select("row", "position", F.spark_partition_id().alias("part"),
             F.monotonically_increasing_id().alias("at")).write.parquet(path))
    ordered = spark.read.parquet(path)
    places, owners = ring(shards)

    @F.pandas_udf("int")
    def arc_of(position: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(places, position.to_numpy()))

    loads = np.zeros(len(places) + 1, dtype=np.int64)
    for r in ordered.groupBy(arc_of(F.col("position")).alias("arc")).count().collect():
        loads[r["arc"]] = r["count"]
    parts = sorted(ordered.groupBy("part").agg(F.min("at"), F.count(F.lit(1))).collect())
    sizes = np.array([0] + [p[2] for p in parts], dtype=np.int64).cumsum()
    runs = np.array(fill_shards(loads, owners, shards) or [(0, 0, 0, 0)], dtype=np.int64)
    shift = {p[0]: int(sizes[k]) - p[1] for k, p in enumerate(parts)}

    @F.pandas_udf("shard int, slot long")
    def shard_of(part: pd.Series, at: pd.Series) -> pd.DataFrame:
        index = at.to_numpy() + part.map(shift).to_numpy()
        run = runs[np.searchsorted(runs[:, 0], index, side="right") - 1]
        return pd.DataFrame({"shard": run[:, 2], "slot": run[:, 3] + index - run[:, 0]})

    return (ordered.select("row", shard_of("part", "at").alias("to"))
            .select("row.*", "to.shard", "to.slot"))
