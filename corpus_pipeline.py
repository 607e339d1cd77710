"""From raw documents to training shards: filter, deduplicate, decontaminate, mix, shard.

Every stage is a function of (spark, docs, base_dir) and returns a DataFrame that is
written as Parquet and read again as the next stage's documents. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrail.llm import contamination, mixing, sharding, simhash, toxicity
from payrail.session import scratch_path


def ordinary(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents that score as toxic; labels teach the score."""
    return toxicity.keep_ordinary(docs, docs, spark.read.parquet(f"{base_dir}/labels.parquet"))


def distinct(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents of which a twentieth or more is benchmark text."""
    benchmark = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    rows = docs.select(F.struct("*").alias("row"), "text")  # its own columns may have any name
    return contamination.find_contamination(rows, benchmark).where("NOT contaminated").select("row.*")


def mixed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take every source as far as its weight asks, some of them twice."""
    return mixing.mixed_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Give every document its shard and its slot there."""
    return sharding.shard_documents(docs)


STAGES = [("toxicity", ordinary), ("near duplicates", distinct), ("decontamination", uncontaminated),
          ("source mix", mixed), ("shards", sharded)]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` of a table folder; returns the sharded documents.

    Each stage's result stays in its own new folder below the shared checkpoint folder.
    """
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    out = scratch_path(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
