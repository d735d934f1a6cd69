"""From raw documents to training shards: five stages, each over all its predecessor kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.decontaminate import find_leaks
from panelcast.llm.language import UNKNOWN, fit_languages, language_of
from panelcast.llm.mixing import mix_sources, repetition_rates
from panelcast.llm.queries import SHARDS, table
from panelcast.llm.sharding import assign_shards
from panelcast.llm.simhash import near_duplicates
from panelcast.session import work_path

KEY = "_document_key"


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents are told apart by id and text, since an id can be missing or repeated."""
    return docs.withColumn(KEY, F.xxhash64("doc_id", "text"))


def _columns(docs: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`") for c in docs.columns]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be found: null texts and texts without a letter."""
    model = fit_languages(docs, F.lit(True))
    if not model.languages:  # no text is labelled, so none can be told apart
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_of(F.col("text"), model)["lang_pred"] != UNKNOWN)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, once."""
    keyed = _keyed(docs)
    groups = near_duplicates(keyed, id_col=KEY).select(KEY, "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", KEY)
    first = (keyed.select(KEY, "doc_id").join(groups, KEY).groupBy("component_id")
             .agg(F.min_by(KEY, order).alias(KEY)).select(KEY))
    return keyed.join(first, KEY).dropDuplicates([KEY]).select(*_columns(docs))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    keyed = _keyed(docs)
    leaks = find_leaks(keyed, table(spark, sf_dir, "benchmark"), id_col=KEY)
    return keyed.join(leaks.select(KEY).distinct(), KEY, "left_anti").select(*_columns(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents so that small sources gain weight, and shuffle them."""
    own = docs.withColumnRenamed("copy", "_own_copy")  # the mix numbers its copies there
    mixed = mix_sources(own, repetition_rates(docs)).drop("copy")
    return mixed.withColumnRenamed("_own_copy", "copy").select(*_columns(docs))


def spread_over_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the training shard of each document and its slot there."""
    return assign_shards(docs, F.col("text"), F.col("doc_id"), SHARDS)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_to_weights),
    ("shards", spread_over_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
