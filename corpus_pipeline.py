"""Prepares a corpus for training: each stage reads what the stage before it kept."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontamination, jaccard, mixing, quality, sharding
from quarry.llm.common import stored, table, text_of

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Documents that score below this are taken for junk.
LEAST_QUALITY = 0.5


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects; without labels of both classes, none."""
    labels = table(spark, tables_dir, "labels")
    if len(quality.class_counts(labels)) < 2:
        return docs
    scored = quality.scored(docs, quality.train(docs, labels), "_quality_of_text")
    return scored.where(F.col("_quality_of_text") >= LEAST_QUALITY).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near-duplicates, and one of equal rows."""
    groups = jaccard.near_duplicates(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(groups, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi").dropDuplicates(["doc_id", "text"])


def no_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that hold a benchmark item."""
    found = decontamination.leaks(docs, table(spark, tables_dir, "benchmark")).select(F.col("doc_id").alias("_id"), "text_hash").distinct()
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64(text_of("text")) == F.col("text_hash")), "left_anti")


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds each document's place in a mix that holds the sources at their target weights: ``mix_slot`` and ``mix_offset``."""
    return mixing.in_mix_order(mixing.mixed(docs, mixing.tempered_weights(docs), ["doc_id"]).drop("mix_block"))


def sharded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The shard and slot of every document that is left; the slots of a shard follow the mix."""
    return sharding.shard_by_size(docs, shards=16, order=["mix_slot", "mix_offset"] if "mix_offset" in docs.columns else [])


STAGES: list[tuple[str, Stage]] = [
    ("quality", good_quality),
    ("near-duplicates", one_of_each),
    ("benchmark", no_benchmark),
    ("mix", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of a tables folder."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, tables_dir)
