"""Connected components of a link table, and of one small block of rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (columns ``a``, ``b``, both long).

    ``component`` is the smallest node reachable. Each round points the larger
    neighbours of a node, then its smaller ones, at the smallest node next to it;
    the links shrink to one star per component. A node with very many neighbours
    only meets a minimum (combined before the shuffle) and a join that Spark may
    split, because both of its sides are read from written tables.
    """
    stars = materialize(_oriented(links, "a", "b"))
    mark = _fingerprint(stars)
    while mark[0]:
        swapped = stars.select(F.col("small").alias("node"), F.col("large").alias("near"))
        every = swapped.unionByName(stars.select(F.col("large").alias("node"),
                                                 F.col("small").alias("near")))
        stars = _point_at_lowest(every, F.col("near") > F.col("node"))
        down = stars.select(F.col("large").alias("node"), F.col("small").alias("near"))
        stars = _point_at_lowest(down, F.lit(True), with_node=True)
        before, mark = mark, _fingerprint(stars)
        if mark == before:
            break
    roots = stars.select(F.col("small").alias("node"), F.col("small").alias("component"))
    return roots.distinct().unionByName(
        stars.select(F.col("large").alias("node"), F.col("small").alias("component")))


def _oriented(df: DataFrame, a: str, b: str) -> DataFrame:
    return (df.where(F.col(a) != F.col(b))
            .select(F.greatest(a, b).alias("large"), F.least(a, b).alias("small")).distinct())


def _point_at_lowest(near: DataFrame, moved, with_node: bool = False) -> DataFrame:
    lowest = materialize(near.groupBy("node").agg(F.min("near").alias("_low"))
                         .select("node", F.least("node", "_low").alias("lowest")))
    out = near.join(lowest, "node").where(moved).select(F.col("near").alias("a"),
                                                        F.col("lowest").alias("b"))
    if with_node:
        out = out.unionByName(lowest.select(F.col("node").alias("a"), F.col("lowest").alias("b")))
    return materialize(_oriented(out, "a", "b"))


def _fingerprint(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("large", "small"))).first())


def meeting_blocks(rows: DataFrame, key: str, identity: str, most: int) -> DataFrame:
    """Copies of ``rows`` in which every two rows of one ``key`` share a ``block``.

    Keys with a single row are left out. A key of more than ``most`` rows is cut into parts,
    and every two parts form a block, so a block has about ``2 * most`` rows at the most and
    no pair is lost.
    """
    shared = materialize(rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                         .select(key, F.ceil(F.col("n") / most).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64(identity), F.col("parts")).cast("int")
    return (rows.join(shared, key).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("block", F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other")))
            .drop("parts", "own", "other"))


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no value of their first column is torn apart."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        keys = table.column(0).to_numpy()
        last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if last:
            yield table.slice(0, last)
        rest = table.slice(last)
    if rest is not None and rest.num_rows:
        yield rest


def block_labels(linked: np.ndarray) -> np.ndarray:
    """Per row of a square boolean link matrix, the first row of its component."""
    n = len(linked)
    labels = np.arange(n)
    linked = linked | linked.T | np.eye(n, dtype=bool)
    while True:
        lower = np.where(linked, labels, n).min(axis=1)
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower
