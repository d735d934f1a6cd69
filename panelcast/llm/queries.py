"""Corpus jobs: each applies one operator to its whole table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.chat import canonical_turns, format_chats, read_loss, read_turns
from panelcast.llm.codes import digest, encode_vectors, fit_codebooks
from panelcast.llm.decontaminate import find_leaks
from panelcast.llm.embeddings import near_vectors
from panelcast.llm.language import fit_languages, identify_languages
from panelcast.llm.language_model import score_texts
from panelcast.llm.mixing import mix_sources, repetition_rates
from panelcast.llm.passages import repeated_passages
from panelcast.llm.quality import fit_quality, score_quality
from panelcast.llm.runs import periodic_runs
from panelcast.llm.secrets import find_secrets, train_filter
from panelcast.llm.sharding import assign_shards
from panelcast.llm.simhash import near_duplicates
from panelcast.session import materialize

SHARDS = 40
GOOD = 0.3  # least quality score of a text that is worth keeping
SALTS = 64  # groups that the rows of one label are dealt into


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def fold(id_col: str, folds: int) -> Column:
    """Fold of a row, from its id alone."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the share of equal words."""
    return find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    model = fit_languages(docs, ~held_out)
    found = identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All sources mixed to weights that grow with the root of their size, shuffled."""
    docs = table(spark, tables_dir, "documents")
    return mix_sources(docs, repetition_rates(docs))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size and checksum.

    Copies of a text share a place on the ring, so they stay together while there is room.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64("text").alias("key"))
    return (assign_shards(docs, F.col("key"), F.col("doc_id"), SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding; one vector of each group is kept."""
    return near_vectors(table(spark, tables_dir, "embeddings"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations, and digest what is read back from the result.

    ``turns_sha256`` covers the roles and texts of all turns, ``loss_sha256`` the text that
    a model would be trained to write.
    """
    record = F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"})
    # The parser gives up on records of some hundred MB; those are read from their columns.
    plain = F.array(F.struct(*[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]))
    turns = (canonical_turns(conversations.select("conv_id", "turn", "role", "text", record.alias("record")))
             .select("conv_id", "turn", F.inline(F.coalesce("turns", plain))))
    chats = format_chats(turns, "conv_id", ["turn"])
    read = chats.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
                        read_turns(F.col("formatted")).alias("turns"),
                        read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them."""
    held_out = F.coalesce(fold("doc_id", 7) == 2, F.lit(False))
    docs = table(spark, tables_dir, "documents")
    scored = score_texts(docs.select(F.col("doc_id").alias("id"), "text", (~held_out).alias("train")))
    return scored.select(F.col("id").alias("doc_id"), (~F.col("train")).alias("held_out"), "n_tokens",
                         "n_known", "train_tokens", "base_score", "score")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that documents share, and which of them to remove."""
    return repeated_passages(table(spark, tables_dir, "documents"))


def document_secrets(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Secrets and dismissed candidates of all documents, by a forest trained on ``findings``."""
    model, habits = train_filter(findings)
    return find_secrets(docs, model, habits).withColumnRenamed("id", "doc_id")


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of each document, its most repeated one, and what is left.

    The most repeated run has the most periods, partial ones included; of equal ones the
    first counts. ``runs_sha256`` covers all runs, ``collapsed_sha256`` the text after each
    run is cut to one period.
    """
    found = periodic_runs(docs)
    top = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, x: F.when(
        x["length"] * best["period"] > best["length"] * x["period"], x).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[
        r[k].cast("string") for k in ("start", "length", "period")]), F.lit("\n")))
    return (found.select("id", "runs", "collapsed", top.alias("top"), lines.alias("lines"))
            .select(F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"),
                    "top.start", "top.length", "top.period",
                    F.expr("top.length * 1000 div top.period").alias("exponent_milli"),
                    F.sha2(F.array_join("lines", "").cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every usable embedding, with the summed error of its label."""
    vectors = table(spark, tables_dir, "embeddings")
    books = fit_codebooks(vectors)
    coded = materialize(encode_vectors(vectors, books)).withColumn(
        "salt", F.pmod(F.hash("id"), F.lit(SALTS)))
    sums = (coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    joined = coded.join(sums, coded["label"].eqNullSafe(sums["of"]) & (F.col("salt") == F.col("part")))
    return joined.select(F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
                         F.lit(digest(books)).alias("codebooks_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    labels = table(spark, tables_dir, "labels")
    scored = score_quality(docs, fit_quality(docs, labels.where(fold("doc_id", 5) != 0)))
    return scored.select(F.col("id").alias("doc_id"),
                         F.coalesce(fold("id", 5) == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))
