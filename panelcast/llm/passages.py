"""Find passages that repeat across documents, to the word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.blocks import MIX, coded_blocks, corpus_size, key_parts, names_of, pack, read_keys, unpack
from panelcast.llm.components import connected_components
from panelcast.session import materialize, work_path

PARAGRAPH = 18  # words in a row that two documents must share
SHINGLE = 5  # words of the runs whose Jaccard similarity tells near copies
BAND_ROWS = 2  # MinHash values that must agree before paragraphs are compared
BAND = "part int, block long, keys binary, several binary"
COLLIDING = "part int, block long, keys binary"
ASKED = "part int, block long, keys binary, docs binary, starts binary, several binary"
ANSWER = "part int, block long, keys binary, docs binary, starts binary"
SPAN = "doc long, start long, length long, kept long, kept_start long"


def _paragraphs(row: dict) -> tuple[np.ndarray, ...]:
    """Word hashes of a block; first place, document id and first word's number of each paragraph."""
    lengths, tokens = unpack(row["lengths"], np.int32), unpack(row["tokens"], np.int32)
    ids = pa.ipc.open_stream(row["ids"]).read_all().column(0).to_numpy()
    begins = np.cumsum(lengths) - lengths
    fits = np.maximum(lengths - PARAGRAPH, 0)  # the end token belongs to no paragraph
    first = np.arange(fits.sum()) - np.repeat(np.cumsum(fits) - fits, fits)
    return unpack(row["words"], np.uint64)[tokens], np.repeat(begins, fits) + first, np.repeat(ids, fits), first


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words."""
    runs = np.zeros(max(len(words) - size + 1, 0), dtype=np.uint64)
    for k in range(size):
        runs = (runs ^ (runs >> np.uint64(31))) * MIX + words[k:k + len(runs)]
    # Seven bytes tell runs apart; the eighth would only be shuffled.
    return (runs ^ (runs >> np.uint64(29))) * MIX & ~np.uint64(0xFF)


def paragraph_bands(words: np.ndarray) -> np.ndarray:
    """The MinHash band of every paragraph, from the hashes of its words.

    Each of ``BAND_ROWS`` rows is the least hash of the paragraph's shingles under an order of its
    own. Neighbours mostly have the same least shingles, so a text has few different bands.
    """
    if len(words) < PARAGRAPH:
        return np.zeros(0, dtype=np.uint64)
    hashes, span = _runs(words, SHINGLE), PARAGRAPH - SHINGLE + 1
    band = np.zeros(len(words) - PARAGRAPH + 1, dtype=np.uint64)
    for _ in range(BAND_ROWS):
        hashes = (hashes ^ (hashes >> np.uint64(32))) * MIX
        least, width = hashes, 1
        while 2 * width <= span:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        least = np.minimum(least[:len(band)], least[span - width:])
        band = (band ^ (band >> np.uint64(31))) * MIX + least
    return (band ^ (band >> np.uint64(29))) * MIX & ~np.uint64(0xFF)


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each different key stands first and last, in the order of the keys."""
    order = np.argsort(keys, kind="stable")
    edge = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]) != 0)
    return order[edge], order[np.r_[edge[1:], len(order)][:len(edge)] - 1]


def _rows(schema: str, rows: list[tuple]) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    return pa.table([pa.array([r[k] for r in rows], kinds[c.split()[1]])
                     for k, c in enumerate(schema.split(", "))], names=names_of(schema))


def _ask_bands(parts: int):
    """Each different band of a block, and whether more of its documents have it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            words, at, docs, _ = _paragraphs(row)
            bands = paragraph_bands(words)[at]
            new = np.ones(len(at), dtype=bool)
            new[1:] = (bands[1:] != bands[:-1]) | (docs[1:] != docs[:-1])
            bands, docs = bands[new], docs[new]
            first, last = _distinct(bands)
            several = docs[first] != docs[last]
            yield from _rows(BAND, [(part, row["block"], coded, pack(several[own])) for part, own, coded
                                    in key_parts(bands[first], parts)]).to_batches()

    return run


def _meet(asked: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Keys of each block; the order of all keys, where new ones begin in it, and each one's number."""
    keys = [read_keys(k.as_py()) for k in asked["keys"]]
    every = np.concatenate(keys)
    order = np.argsort(every, kind="stable")
    new = np.diff(every[order], prepend=~every[order[:1]]) != 0
    group = np.empty(len(order), dtype=np.int64)
    group[order] = np.cumsum(new) - 1
    return keys, order, np.flatnonzero(new), group


def _joined(asked: pa.Table, name: str, kind) -> np.ndarray:
    return np.concatenate([unpack(x.as_py(), kind) for x in asked[name]])


def _colliding(asked: pa.Table) -> pa.Table:
    """Tell every block which of its bands occur in other documents or other blocks."""
    keys, order, edge, group = _meet(asked)
    several = np.logical_or.reduceat(_joined(asked, "several", bool)[order], edge)
    shared = (several | (np.diff(np.r_[edge, len(order)]) > 1))[group]
    hits = np.split(shared, np.cumsum([len(k) for k in keys])[:-1])
    return _rows(COLLIDING, [(asked["part"][0].as_py(), block, pack(np.diff(own[hit], prepend=np.uint64(0))))
                             for block, own, hit in zip(asked["block"].to_pylist(), keys, hits) if hit.any()])


def _told(answers: pa.Table) -> tuple[np.ndarray, list[dict]]:
    """All keys that a block was told, in order, and the answers that they stand in."""
    rows = sorted(answers.to_pylist(), key=lambda r: r["part"])
    return np.concatenate([read_keys(r["keys"]) for r in rows]), rows


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are among the ordered ``keys``, and where."""
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    at = np.flatnonzero(keys[place] == wanted)
    return at, place[at]


def _ask_paragraphs(parts: int):
    """Each different paragraph whose band collides, with its first place in the block."""
    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        if not answers.num_rows or not block.num_rows:
            return _rows(ASKED, [])
        row = block.to_pylist()[0]
        words, at, docs, starts = _paragraphs(row)
        hit, _ = _find(_told(answers)[0], paragraph_bands(words)[at])
        keys, docs, starts = _runs(words, PARAGRAPH)[at[hit]], docs[hit], starts[hit]
        first, last = _distinct(keys)
        values = docs[first], starts[first].astype(np.int32), docs[first] != docs[last]
        return _rows(ASKED, [(part, row["block"], coded, *(pack(x[own]) for x in values))
                             for part, own, coded in key_parts(keys[first], parts)])

    return run


def _first_places(asked: pa.Table) -> pa.Table:
    """Tell every block which of its paragraphs other documents have, and the first place of each."""
    keys, order, edge, group = _meet(asked)
    docs, starts = _joined(asked, "docs", np.int64), _joined(asked, "starts", np.int32)
    kept = np.minimum.reduceat(docs[order], edge)
    in_kept = np.where(docs == kept[group], starts, np.iinfo(np.int32).max)
    start = np.minimum.reduceat(in_kept[order], edge)
    other = _joined(asked, "several", bool) | (docs != kept[group])
    shared = np.logical_or.reduceat(other[order], edge)
    rows, part = [], asked["part"][0].as_py()
    for block, own, groups in zip(asked["block"].to_pylist(), keys,
                                  np.split(group, np.cumsum([len(k) for k in keys])[:-1])):
        hit = shared[groups]
        if hit.any():
            at = groups[hit]
            rows.append((part, block, pack(np.diff(own[hit], prepend=np.uint64(0))), pack(kept[at]), pack(start[at])))
    return _rows(ANSWER, rows)


def join_near(spans: list[tuple], similarity: float) -> list[tuple]:
    """Join spans around changed words while the whole is similar enough in both documents.

    Spans are ``(doc, start, length, kept, kept_start)`` in order. What lies between two of
    them counts as different, so the true Jaccard similarity is at least the one used here.
    """
    out, equal, kept_end = [], 0, 0
    for doc, start, length, kept, kept_start in spans:
        own = length - SHINGLE + 1
        if out and out[-1][0] == doc and out[-1][3] == kept and kept_start > out[-1][4]:
            _, first, before, _, kept_first = out[-1]
            twice = max(0, first + before - start, kept_end - kept_start)
            both = equal + own - twice
            end = max(first + before, start + length)
            last = max(kept_end, kept_start + length)
            every = end - first + last - kept_first - 2 * (SHINGLE - 1) - both
            if both >= similarity * every:
                out[-1] = (doc, first, end - first, kept, kept_first)
                equal, kept_end = both, last
                continue
        out.append((doc, start, length, kept, kept_start))
        equal, kept_end = own, kept_start + length
    return out


def join_loops(spans: list[tuple]) -> list[tuple]:
    """Join spans without a break between their paragraphs if one document keeps both.

    A text that repeats itself is kept at its first turn, so each turn begins a new span.
    """
    out = []
    for doc, start, length, kept, kept_start in spans:
        if out and (out[-1][0], out[-1][3]) == (doc, kept):
            _, first, before, _, kept_first = out[-1]
            if start <= first + before - PARAGRAPH + 1:
                out[-1] = (doc, first, max(before, start + length - first), kept, kept_first)
                continue
        out.append((doc, start, length, kept, kept_start))
    return out


def _spans(similarity: float):
    """Runs of shared paragraphs that also follow each other in the document that keeps them."""
    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        return _rows(SPAN, join_loops(join_near(_exact_spans(block, answers), similarity)))

    return run


def _exact_spans(block: pa.Table, answers: pa.Table) -> list[tuple]:
    if not answers.num_rows or not block.num_rows:
        return []
    keys, rows = _told(answers)
    words, at, docs, starts = _paragraphs(block.to_pylist()[0])
    hit, place = _find(keys, _runs(words, PARAGRAPH)[at])
    kept = np.concatenate([unpack(r["docs"], np.int64) for r in rows])[place]
    kept_start = np.concatenate([unpack(r["starts"], np.int32) for r in rows]).astype(np.int64)[place]
    docs, starts = docs[hit], starts[hit]
    new = np.ones(len(hit), dtype=bool)
    new[1:] = ((np.diff(hit) != 1) | (np.diff(starts) != 1) | (np.diff(docs) != 0)
               | (np.diff(kept) != 0) | (np.diff(kept_start) != 1))
    first = np.flatnonzero(new)
    length = np.diff(np.r_[first, len(hit)]) + PARAGRAPH - 1
    return list(zip(*(x.tolist() for x in (docs[first], starts[first], length, kept[first], kept_start[first]))))


def _place(doc: str, start: str) -> Column:
    return F.xxhash64(F.col(doc), F.col(start))


def passage_groups(spans: DataFrame) -> DataFrame:
    """``(node, component)`` of passages that are copies of each other or overlap in a document.

    A passage is linked with the place of its first copy, and every place with the passage that
    covers it in its document. Equal places are merged before a document's places meet.
    """
    copies = spans.select(_place("doc", "start").alias("a"), _place("kept", "kept_start").alias("b"))
    places = (spans.select("doc", "start", (F.col("start") + F.col("length")).alias("end"))
              .union(spans.select("kept", "kept_start", F.lit(None).cast("long")))
              .groupBy("doc", "start").agg(F.max("end").alias("end")))
    before = Window.partitionBy("doc").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    covered = (places.withColumn("cover", F.last(F.expr("if(end is null, null, start)"), True).over(before))
               .withColumn("reach", F.max("end").over(before)).where("start < reach")
               .select(_place("doc", "start").alias("a"), _place("doc", "cover").alias("b")))
    return connected_components(copies.union(covered))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      similarity: float = 0.8) -> DataFrame:
    """``(doc_id, n_repeated, n_removed, passages)`` for documents that share a passage.

    Every ``PARAGRAPH`` words in a row are a paragraph. Those whose MinHash bands collide across
    documents are compared word for word, and shared ones that follow each other are joined to
    passages, whatever their line breaks, from the first shared word to the last. Near copies are
    one passage, changed words included, if the Jaccard similarity of their five-word shingles is
    ``similarity`` or more. From 49 words on such copies always share a paragraph, and equal
    paragraphs have equal bands, so one band misses none.

    Each passage has its first word's number and its ``length`` in words, whether it is to be
    removed, and its group: passages are in one group if a chain of copies and overlaps connects
    them. What is shared stays in the document with the smallest id that has it. Where parts of a
    passage are kept in different documents, it is told in overlapping pieces.

    Null and short texts have no passages. What repeats within one document only is left
    alone, so repeated rows of one id do not count. Documents without an id are left out.
    """
    spark = docs.sparkSession
    blocks = coded_blocks(docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long"), F.col(text_col).cast("binary"), F.lit(False)))
    _, _, parts = corpus_size(blocks)
    blocks = blocks.select("block", "ids", "lengths", "tokens", "words")

    def written(answers: DataFrame, name: str) -> DataFrame:
        path = work_path(spark, name)
        answers.write.parquet(path)
        return spark.read.parquet(path).groupBy("block")

    colliding = written(blocks.mapInArrow(_ask_bands(parts), BAND).groupBy("part")
                        .applyInArrow(_colliding, COLLIDING), "colliding-bands")
    shared = written(blocks.groupBy("block").cogroup(colliding).applyInArrow(_ask_paragraphs(parts), ASKED)
                     .groupBy("part").applyInArrow(_first_places, ANSWER), "shared-paragraphs")
    spans = materialize(blocks.groupBy("block").cogroup(shared).applyInArrow(_spans(similarity), SPAN))
    passage = F.struct("start", F.col("component").alias("passage"),
                       (F.col("kept") != F.col("doc")).alias("removed"), "length")
    return (spans.withColumn("node", _place("doc", "start")).join(passage_groups(spans), "node")
            .groupBy("doc").agg(F.array_sort(F.collect_set(passage)).alias("passages"))
            .select(F.col("doc").alias(id_col), F.size("passages").alias("n_repeated"),
                    F.size(F.filter("passages", lambda p: p["removed"])).alias("n_removed"), "passages"))
