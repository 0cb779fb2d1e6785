"""From a raw corpus to training shards.

Each stage takes the session, the documents that the stage before kept, and
the folder of the other tables.  Every stage's result is written as Parquet to
the session's shared folder and read again, so a lost executor costs no more
than the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import decontamination, mixing, quality_rules, sharding, similar_texts
from marquee.llm.columns import text_of, word_count
from marquee.sources.storage import new_path, publish


def drop_rejected(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their host."""
    return quality_rules.clean_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word
    sequences."""
    return similar_texts.one_of_each_group(docs, 5, 80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.without_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mixing.mix_documents(docs, word_count("text"))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their shard and slot, in eight shards of near equal
    bytes."""
    size = (F.octet_length(text_of("text")) + 1).cast("long")
    return sharding.shard_documents(docs, 8, size, sharding.place_key(F.col("text"), "doc_id"))


STAGES = [
    ("quality rules", drop_rejected),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, on the folder's ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = publish(stage(spark, docs, sf_dir), new_path(spark, "corpus-" + name.replace(" ", "-")))
    return docs
