"""The corpus pipeline keeps rows and columns as they are, whatever the columns are called."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from payrail.llm import mixing

CLASHING = ("ratio", "score", "n_words", "n_hit", "item_ids", "spans", "contaminated", "row", "fingerprint", "size", "tie")


@pytest.fixture(scope="module")
def documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    return docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id")) for name in CLASHING})


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stages_keep_columns_with_clashing_names(spark, data_root, documents, name, stage):
    found = stage(spark, documents, os.path.join(data_root, "sf0.001"))
    if name == "shards":
        assert {"shard", "slot"} <= set(found.columns)
        return
    assert found.columns == documents.columns
    rows = found.collect()
    assert rows and all(r[c] == f"{c}{r['doc_id']}" for r in rows for c in CLASHING)


def test_one_text_in_two_sources(spark):
    """Rows that only differ in their source belong to the sizes and targets of their own."""
    rows = [(1, "a", "one two three"), (1, "b", "one two three"), (2, "b", "four " * 50)]
    pieces, sizes = mixing.mix_sources(spark.createDataFrame(rows, "doc_id bigint, source string, text string"))
    taken = mixing._taken_words(pieces, sizes).collect()
    assert sorted((r["doc_id"], r["source_size"]) for r in taken) == [(1, 3), (1, 53), (2, 53)]
