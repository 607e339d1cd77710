"""Typed table readers. Every read carries an explicit schema; nothing is inferred."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from payrail import schemas


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of a table folder with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))


def check_columns(spark: SparkSession, path: str, declared: StructType) -> None:
    """Fail unless the Parquet files below ``path`` hold exactly the declared columns and types.

    Spark would read a missing or renamed column as nulls. All footers are merged in one
    Spark job; files that disagree on a type fail there. A column that only some of the
    files lack goes unnoticed.
    """
    found = {f.name: f.dataType for f in spark.read.option("mergeSchema", "true").parquet(path).schema}
    wanted = {f.name: f.dataType for f in declared}
    wrong = sorted(name for name in found.keys() | wanted.keys() if found.get(name) != wanted.get(name))
    if wrong:
        raise ValueError(f"{path}: missing, unknown or wrongly typed columns: {', '.join(wrong)}")


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Load payment submissions from all rails as typed rows (batch).

    Values are returned as stored: nothing is trimmed, recased, filled or dropped.
    Files whose columns do not match the schema fail the read.
    """
    check_columns(spark, path, schemas.PAYMENT_REQUESTS)
    return spark.read.schema(schemas.PAYMENT_REQUESTS).parquet(path)


def read_table_stream(spark: SparkSession, base_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """One table of a table folder as a file stream, with its declared schema.

    The table may be one file or a folder of part files. A missing table fails, and so
    do files whose columns do not match when the stream starts.
    """
    check_columns(spark, table_path(base_dir, name), schemas.TABLES[name])
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    path = hadoop.Path(table_path(base_dir, name))
    is_folder = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory()
    reader = spark.readStream.schema(schemas.TABLES[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_folder:
        return reader.load(table_path(base_dir, name))
    return reader.option("pathGlobFilter", f"{name}.parquet").load(base_dir)
