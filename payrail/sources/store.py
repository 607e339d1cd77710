"""Atomic, rerun-safe commits of several record types.

A job that must write several outputs "together or not at all" (transactions
with their outbox rows, batches with their state changes and events) writes them
as ONE dataset with a ``record_type`` column, into a folder named by the commit
id. The Hadoop output committer makes the folder visible only when the job
succeeds (``_SUCCESS``), and a commit id that already finished is skipped, so a
rerun or a replayed micro-batch writes nothing twice. Each table is a view of
the committed folders filtered on ``record_type``.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def committed(spark: SparkSession, store_dir: str, commit_id: str) -> bool:
    return _fs_exists(spark, os.path.join(store_dir, f"commit={commit_id}", "_SUCCESS"))


def write_commit(records: DataFrame, store_dir: str, commit_id: str) -> bool:
    """Write all record types of one commit; returns False if it was already committed."""
    spark = records.sparkSession
    if committed(spark, store_dir, commit_id):
        return False
    records.write.mode("overwrite").partitionBy("record_type").parquet(
        os.path.join(store_dir, f"commit={commit_id}"))
    return True


def commit_new(store_dir: str, commit_id: str, keys: dict[str, Sequence[str]], **parts: DataFrame) -> bool:
    """Commit rows of several record types, without those whose ``keys`` an earlier commit holds.

    So a run over the same input, or over input that has grown, adds only what is new.
    """
    records = None
    for kind, rows in parts.items():
        key = list(keys[kind])
        known = read_records(rows.sparkSession, store_dir, kind, rows.select(*key).schema)
        new = rows if known is None else rows.join(known, key, "left_anti")
        tagged = new.withColumn("record_type", F.lit(kind))
        records = tagged if records is None else records.unionByName(tagged, allowMissingColumns=True)
    return write_commit(records, store_dir, commit_id)


def committed_paths(spark: SparkSession, store_dir: str) -> list[str]:
    """Folders of the commits that finished (those holding ``_SUCCESS``)."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(os.path.join(store_dir, "commit=*", "_SUCCESS"))
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern) or []
    return sorted(str(st.getPath().getParent().toString()) for st in found)


def read_records(spark: SparkSession, store_dir: str, record_type: str, schema) -> DataFrame | None:
    """All committed rows of one record type, or None before the first commit."""
    paths = committed_paths(spark, store_dir)
    if not paths:
        return None
    # The schema is given, as a commit without rows has no files to infer it from.
    declared = StructType([*schema.fields, StructField("record_type", StringType())])
    df = spark.read.schema(declared).option("basePath", store_dir).parquet(*paths)
    return df.where(F.col("record_type") == record_type).select(*schema.fieldNames())
