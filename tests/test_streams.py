"""Streams give the batch results however the input is cut into arrivals."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F
from payrail.sources.tables import read_requests, read_table, read_table_stream


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def arrivals(spark, sf_dir, folder, table, part, n=2):
    """The table as ``n`` files by ``part``, read as one micro-batch each, in that order."""
    source = read_table(spark, sf_dir, table)
    for i in range(n):
        source.where(part == i).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")
    return read_table_stream(spark, folder, table, max_files_per_trigger=1)


def test_claims_go_on_from_earlier_winners(spark, tmp_path):
    def at(second):
        return dt.datetime(2024, 1, 1) + dt.timedelta(seconds=second)

    schema = "request_id bigint, effective_key string, received_at timestamp"
    winners = spark.createDataFrame([(1, "k", at(100))], schema)
    new = spark.createDataFrame([(2, "k", at(50)), (3, "k", at(399)), (4, "k", at(400)), (5, "other", at(0))], schema)
    from payrail.operators.intake import continue_claims
    got = continue_claims(new, winners, 300).select("request_id", "claimed", "winner_request_id")
    assert rows(got) == [(2, False, 1), (3, False, 1), (4, True, 4), (5, True, 5)]


@pytest.mark.parametrize("change", [
    lambda df: df.drop("currency"),
    lambda df: df.withColumnRenamed("account_id", "account"),
    lambda df: df.withColumn("amount_minor", F.col("amount_minor").cast("string")),
])
def test_requests_with_other_columns_fail_the_read(spark, sf_dir, tmp_path, change):
    change(read_table(spark, sf_dir, "payment_requests")).write.parquet(f"{tmp_path}/payment_requests.parquet")
    with pytest.raises(ValueError):
        read_requests(spark, f"{tmp_path}/payment_requests.parquet")
    with pytest.raises(ValueError):
        read_table_stream(spark, str(tmp_path), "payment_requests")
