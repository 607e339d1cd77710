"""The event log as files: publish keyed records in order, and read a topic at one's own pace."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrail import schemas
from payrail.operators.ordered import ordered_scan
from payrail.sources import store


def read_topic_stream(spark: SparkSession, path: str, topic: str = schemas.TOPIC_RECEIVED,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic of the file event log as a stream (earliest first, at least once).

    Each consumer keeps its own progress in its own checkpoint folder.
    """
    reader = spark.readStream.schema(schemas.TOPIC_RECORDS).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).where(F.col("topic") == topic)


def consume(spark: SparkSession, log_dir: str, state_dir: str, group: str, topic: str = schemas.TOPIC_RECEIVED,
            max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in what the consumer ``group`` hasn't read of a topic; returns all it has read so far.

    Every group has its own progress and its own records below ``state_dir``. Spark's file
    sink commits both together, so a restart neither skips nor repeats a record.
    """
    home = f"{state_dir}/{group}/{topic}"
    records = read_topic_stream(spark, log_dir, topic, max_files_per_trigger)
    (records.writeStream.format("parquet").option("checkpointLocation", f"{home}/checkpoint")
     .option("path", f"{home}/records").trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(schemas.TOPIC_RECORDS).parquet(f"{home}/records")


def publish(records: DataFrame, log_dir: str) -> None:
    """Append records (topic, key, value, and ``position``, their order) to the file event log.

    All records of a key land in one partition, in order. Their ``seq`` continues from that of
    earlier calls, as it starts at the clock's microseconds.
    """
    now = dt.datetime.now(dt.timezone.utc)
    start = int(now.timestamp() * 1_000_000)
    placed = ordered_scan(records.select("topic", "key", "value", "position"), [], ["position"], position="_rank")
    numbered = placed.select("topic", "key", "value", (F.col("_rank") + start).alias("seq"),
                             F.timestamp_micros(F.lit(start)).alias("published_at"))
    (numbered.repartition("topic", "key").sortWithinPartitions("topic", "key", "seq")
     .write.mode("append").partitionBy("topic").parquet(log_dir))


def publish_once(records: DataFrame, publish_log: str, send: Callable[[DataFrame], None]) -> int:
    """Send the records whose ``record_id`` isn't in the publish log, then add them to it.

    ``send`` gets all of them as one DataFrame and returns when the sink has stored them. A run
    that stops before the log is written sends them again next time: at least once, and
    none is lost. Returns how many were sent.
    """
    spark = records.sparkSession
    sent = store.read_records(spark, publish_log, "published", records.select("record_id").schema)
    pending = (records if sent is None else records.join(sent, "record_id", "left_anti")).checkpoint()
    count = pending.count()
    if count:
        send(pending)
        logged = pending.select("record_id", F.current_timestamp().alias("published_at"), F.lit("published").alias("record_type"))
        store.write_commit(logged, publish_log, uuid.uuid4().hex)
    return count
