"""Near-duplicate vectors: spherical k-means cells and blocked cosine products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components
from panelcast.session import materialize

SAMPLE_ROWS = 20_000  # vectors from which the cells are learned
CELL_ROWS = 16_384  # vectors for each cell
BLOCK_ROWS = 2_048  # vectors of a cell that one task compares with as many others


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length one, in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_kmeans(rows: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Centres of length one; every round assigns by cosine and averages."""
    centres = rows[np.linspace(0, len(rows) - 1, min(cells, len(rows))).astype(int)]
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return np.unique(centres, axis=0)


def cells_of(rows: np.ndarray, centres: np.ndarray, threshold: float) -> np.ndarray:
    """Boolean matrix of the cells in which each row must be met; its own comes with it.

    A partner within the angle of ``threshold`` can lie in another cell only if the plane
    between the two centres is within that angle, so no link is lost at cell borders.
    """
    cosines = rows @ centres.T
    home = cosines.argmax(axis=1)
    apart = np.linalg.norm(centres[home][:, None, :] - centres[None, :, :], axis=2)
    gap = cosines[np.arange(len(rows)), home][:, None] - cosines
    return gap <= apart * np.sqrt(1 - threshold ** 2) + 1e-9


def link_block(homes: np.ndarray, others: np.ndarray, home_ids: np.ndarray,
               other_ids: np.ndarray, copies: np.ndarray, threshold: float) -> tuple:
    """Number of vectors linked to each home, and links that join what is connected."""
    linked = (homes @ others.T >= threshold) & (home_ids[:, None] != other_ids[None, :])
    counts = linked @ copies
    left, right = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    part, labels = linked[np.ix_(left, right)], np.arange(len(left))
    while len(left):
        across = np.where(part, labels[:, None], len(left)).min(axis=0)
        lower = np.where(part, across[None, :], len(left)).min(axis=1)
        if (lower == labels).all():
            break
        labels = lower
    else:
        across = labels
    roots = home_ids[left]
    return counts, np.r_[roots, other_ids[right]], np.r_[roots[labels], roots[across]]


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", threshold: float = 0.93) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``, one row per row of ``vectors``.

    Vectors of one label and length link at a cosine of ``threshold`` or more. ``n_links``
    counts the other vectors linked directly, ``component_id`` is the smallest id reachable,
    and a vector is kept if that is its own. Null or zero vectors, those with a component
    that is null or not finite, and those without a label link with nothing.

    Equal vectors are compared once and counted as often as they occur. Large cells are
    compared in blocks, each in a group of its own.
    """
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = (finite & F.exists(vector_col, lambda x: x != 0) & F.col(label_col).isNotNull()
              & F.col(id_col).isNotNull())
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).alias("vector"),
                          F.coalesce(usable, F.lit(False)).alias("usable"))
    different = materialize(
        rows.where("usable").groupBy("label", "vector")
        .agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"))
        .withColumn("length", F.size("vector")))
    centres = {r["length"]: _centres(different, r["length"], r["count"])
               for r in different.groupBy("length").count().collect()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(0).to_numpy()
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                unit = unit_rows(part.column(1))
                row, cell = np.nonzero(cells_of(unit, centres[int(length)], threshold))
                home = (unit @ centres[int(length)].T).argmax(axis=1)[row] == cell
                yield pa.record_batch(
                    [part.column(2).take(pa.array(row)), pa.array(cell.astype(np.int32)),
                     pa.array(home)], names=["node", "cell", "home"])

    placed = different.select("length", "vector", "node").mapInArrow(
        place, "node long, cell int, home boolean")
    placed = materialize(placed.join(different, "node"))
    group = ["label", "length", "cell"]
    blocks = F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int")
    sizes = placed.groupBy(*group).agg(blocks.alias("blocks"))
    cut = placed.join(sizes, group).withColumn(
        "own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    asked = cut.where("home").withColumn("asked", F.lit(True)).withColumn("to", F.explode(every))
    met = cut.withColumn("asked", F.lit(False)).withColumn("from", F.explode(every))
    meets = asked.withColumnRenamed("own", "from").unionByName(met.withColumnRenamed("own", "to"))

    def compare(table: pa.Table) -> pa.Table:
        unit = unit_rows(table.column("vector").combine_chunks())
        asks = table.column("asked").to_numpy()
        nodes, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
        counts, a, b = link_block(unit[asks], unit[~asks], nodes[asks], nodes[~asks],
                                  copies[~asks], threshold)
        some = counts > 0
        return pa.table({"a": np.r_[nodes[asks][some], a], "b": np.r_[nodes[asks][some], b],
                         "links": np.r_[counts[some], np.zeros(len(a), dtype=np.int64)]})

    found = materialize(meets.groupBy(*group, "from", "to")
                        .applyInArrow(compare, "a long, b long, links long"))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("a", "b"))
    named = materialize(different.join(links, "node", "left").join(groups, "node", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id")))
    linked = rows.where("usable").join(named, ["label", "vector"]).select("id", "n_links",
                                                                         "component_id")
    alone = rows.where("not usable").select("id", F.lit(0).cast("long").alias("n_links"),
                                            F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def _centres(different: DataFrame, length: int, count: int) -> np.ndarray:
    rank = F.pmod(F.xxhash64("vector"), F.lit(1_000_000)) / 1_000_000
    sample = (different.where((F.col("length") == length) & (rank < 0.9 * SAMPLE_ROWS / count))
              .select("vector").limit(SAMPLE_ROWS).toArrow().column(0).combine_chunks())
    if not len(sample):
        sample = different.where(F.col("length") == length).select("vector").limit(1) \
            .toArrow().column(0).combine_chunks()
    return spherical_kmeans(unit_rows(sample), -(-count // CELL_ROWS))
