"""Balanced shards by sampled splitters, in DataFrame functions only.

A size-weighted sample of the keys gives quantile boundaries; every record falls
into the range of its key by binary search. Ranges that turn out overfull (one key
may hold a third of all rows) are subdivided by a second key. Runs of neighbouring
ranges then form the shards.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrail.session import ensure_checkpoint_dir


def _array(values: list[int]) -> Column:
    """A constant bigint array, written as one literal."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def range_of(key: Column, splitters: list[int]) -> Column:
    """How many of the sorted splitters are at most ``key``, by binary search."""
    if not splitters:
        return F.lit(0)
    bounds = _array(splitters)
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(splitters).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda low, step: F.when(
        F.get(bounds, low + step - 1) <= key, low + step).otherwise(low))


def shard_records(df: DataFrame, shards: int, key: Column, size: Column, tie: Column,
                  ranges_per_shard: int = 128, samples_per_range: int = 16) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    Shards get nearly equal sums of ``size``. ``key`` (bigint, not null) decides the
    order of records, so records with one key share a shard, unless they fill more
    than two ranges or a boundary falls between the parts of such a key. ``tie``
    (bigint, not null) orders and subdivides the records of a key. Both must be
    functions of the row's values, so that a repeated run gives the same shards.
    Columns named ``shard`` or ``slot`` are replaced; all rows stay, repeated ones
    too. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(df.sparkSession)
    kept = [F.col(f"`{c}`") for c in df.columns if c not in ("shard", "slot")]
    rows = df.select(F.struct(*kept).alias("row"), key.alias("key"), tie.alias("tie"), size.cast("bigint").alias("size"))
    slim = rows.select("key", "tie", "size").checkpoint()
    total = slim.agg(F.count("*").alias("n"), F.sum("size").alias("size")).first()
    n, size_sum = total["n"], max(total["size"] or 0, 1)
    if not n:
        return df.select(*kept, F.lit(0).alias("shard"), F.lit(0).cast("bigint").alias("slot"))

    # Half of a record's weight is its size, half its count: ranges stay small in both.
    ranges = shards * ranges_per_shard
    chance = ranges * samples_per_range / 2 * (F.col("size") / size_sum + 1 / n)
    drawn = F.shiftrightunsigned(F.xxhash64("key", "tie", F.lit("sample")), 11) / float(1 << 53) < chance
    quantiles = [i / ranges for i in range(1, ranges)]
    found = slim.where(drawn).agg(F.percentile_approx("key", quantiles, 50 * ranges)).first()[0]
    splitters = sorted(set(found or []))

    # Exact loads; a range above two fair shares is cut into parts by ``tie``.
    in_range = slim.withColumn("range", range_of(F.col("key"), splitters))
    loads = {r["range"]: max(r["size"] / size_sum, r["n"] / n) for r in
             in_range.groupBy("range").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    parts = [ceil(x * ranges / 2) if (x := loads.get(i, 0)) * ranges > 2 else 1 for i in range(len(splitters) + 1)]
    first = [0]
    for p in parts:
        first.append(first[-1] + p)

    def with_cell(frame: DataFrame) -> DataFrame:
        frame = frame.withColumn("range", range_of(F.col("key"), splitters))
        part = F.pmod(F.xxhash64("tie", F.lit("part")), F.get(_array(parts), F.col("range")))
        return frame.withColumn("cell", F.get(_array(first), F.col("range")) + part)

    cells = with_cell(slim).groupBy("cell").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    shard_of, slot_of = [0] * first[-1], [0] * first[-1]
    before, filled = 0, [0] * shards
    for cell in sorted(cells, key=lambda r: r["cell"]):
        shard = min(shards - 1, int((before + cell["size"] / 2) * shards / size_sum))
        shard_of[cell["cell"]], slot_of[cell["cell"]] = shard, filled[shard]
        before += cell["size"]
        filled[shard] += cell["n"]
    order = Window.partitionBy("cell").orderBy("key", "tie")
    return with_cell(rows).select(
        "row.*", F.get(_array(shard_of), F.col("cell")).cast("int").alias("shard"),
        (F.get(_array(slot_of), F.col("cell")) + F.row_number().over(order) - 1).alias("slot"))


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Documents with their shard and slot; shards have nearly equal bytes.

    A document weighs the UTF-8 bytes of its text plus one; a null text weighs as an
    empty one. Equal texts lie together as far as the balance allows.
    """
    text = F.coalesce("text", F.lit(""))
    return shard_records(docs, shards, key=F.xxhash64(text), size=F.octet_length(text) + 1,
                         tie=F.xxhash64("doc_id", F.lit("tie")))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document goes when the corpus is cut into 16 shards of equal bytes."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    slim = docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    placed = shard_records(slim, 16, key=F.col("text_hash"), size=F.col("size"), tie=F.xxhash64("doc_id", F.lit("tie")))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
