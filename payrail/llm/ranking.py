"""Ranked lexical search: the best documents for each query, scored by matrix products.

Queries come in blocks of bounded text, and every block is held against all documents. A
task turns its documents into tiles of term impacts and multiplies them with tiles of query
weights. All numbers are whole and every partial sum stays below 2^53, so 64-bit floating
point adds them exactly, in any order, and equal scores are equal.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrail.functions.shipping import ship_by_value

TOP = 50
QUERY_BYTES = 4 << 20  # query text per block, which travels to every task
TILE_DOCS, TILE_QUERIES, TILE_TERMS = 2048, 256, 2048
MAX_WEIGHT = 2**53 // (1_000_000 * TILE_TERMS)  # impacts are at most a million

# Letters, digits and everything beyond ASCII make terms; A to Z become lower case.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, repeats included."""
    return (text or b"").translate(_TERM_BYTES).split()


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch.column("text").cast(pa.binary()).to_pylist()


def _count(batches: Iterator[pa.RecordBatch], numbers: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """How many documents hold each query term; entry 0 counts documents and all their terms."""
    holding, all_terms = np.zeros(len(numbers) + 1, np.int64), 0
    for batch in batches:
        for text in _texts(batch):
            terms = terms_of(text)
            if terms:
                found = np.fromiter(filter(None, map(numbers.get, set(terms))), np.int64)
                holding[found] += 1
                holding[0] += 1
                all_terms += len(terms)
    seen = np.flatnonzero(holding)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(holding[seen]), pa.array(
        np.where(seen == 0, all_terms, 0))], ["term", "documents", "terms"])


def _impacts(texts: list[bytes | None], numbers: dict[bytes, int], n_docs: int, all_terms: int):
    """Arrays (document, term, impact) of the query terms in some documents."""
    rows, found, lengths = [np.empty(0, np.int64)], [np.empty(0, np.int64)], np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        terms = terms_of(text)
        lengths[i] = len(terms)
        known = np.fromiter(filter(None, map(numbers.get, terms)), np.int64)
        found.append(known)
        rows.append(np.full(len(known), i))
    width = len(numbers) + 1
    cells, times = np.unique(np.concatenate(rows) * width + np.concatenate(found), return_counts=True)
    docs, terms = np.divmod(cells, width)
    # Python's integers: the product may leave 64 bits.
    norm = np.array([50 + 50 * int(n) * n_docs // all_terms for n in lengths], np.int64)
    return docs, terms, 1_000_000_000 * times // (1000 * times + 20 * norm[docs])


def _scores(queries: tuple[np.ndarray, np.ndarray], weights: np.ndarray, tile: tuple, n_docs: int,
            n_queries: int) -> np.ndarray:
    """Scores (query, document) of one tile: the products of its slices of common terms, added up."""
    docs, terms, impacts = tile
    asked, wanted = queries
    common = np.intersect1d(wanted, terms)
    total = np.zeros((n_queries, n_docs), np.int64)
    for at in range(0, len(common), TILE_TERMS):
        columns = common[at:at + TILE_TERMS]
        left, right = np.zeros((n_queries, len(columns))), np.zeros((len(columns), n_docs))
        use = np.isin(wanted, columns)
        left[asked[use], np.searchsorted(columns, wanted[use])] = weights[wanted[use]]
        use = np.isin(terms, columns)
        right[np.searchsorted(columns, terms[use]), docs[use]] = impacts[use]
        total += (left @ right).astype(np.int64)
    return total


def _best(scores: np.ndarray, lowest: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (query, document) of the ``top`` scores of each query, first documents among equals.

    Scores below ``lowest``, which earlier documents have reached ``top`` times, are left out.
    """
    order = np.argsort(-scores, axis=1, kind="stable")[:, :top]
    reached = np.take_along_axis(scores, order, axis=1)
    query, place = np.nonzero((reached > 0) & (reached >= lowest[:, None]))
    return query, order[query, place]


def _search(batches: Iterator[pa.RecordBatch], block: dict, top: int) -> Iterator[pa.RecordBatch]:
    asked, wanted, weights = block["queries"], block["terms"], block["weights"]
    reached = np.zeros((block["n_queries"], top), np.int64)  # the best scores so far
    for whole in batches:
        for at in range(0, len(whole), TILE_DOCS):
            batch = whole.slice(at, TILE_DOCS)
            batch = batch.take(pc.sort_indices(batch.column("doc_id")))  # nulls last
            tile = _impacts(_texts(batch), block["numbers"], block["n_docs"], block["all_terms"])
            for first in range(0, block["n_queries"], TILE_QUERIES):
                n = min(TILE_QUERIES, block["n_queries"] - first)
                mine = slice(*np.searchsorted(asked, [first, first + n]))
                scores = _scores((asked[mine] - first, wanted[mine]), weights, tile, len(batch), n)
                query, doc = _best(scores, reached[first:first + n].min(axis=1), top)
                reached[first:first + n] = -np.partition(
                    -np.hstack([reached[first:first + n], scores]), top - 1, axis=1)[:, :top]
                yield pa.RecordBatch.from_arrays([
                    pa.array(query + first), batch.column("doc_id").take(pa.array(doc)), pa.array(scores[query, doc])],
                    ["query", "doc_id", "score"])


def _top(found: DataFrame, top: int, *keys: str) -> DataFrame:
    """Numbers each group's rows by score in ``rank`` and keeps the first ``top``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _search_block(queries: DataFrame, docs: DataFrame, top: int) -> DataFrame:
    """The best documents for a block of queries, which the driver can hold."""
    spark = docs.sparkSession
    terms: dict = {}
    for row in queries.orderBy("item_id").collect():
        terms.setdefault(row["item_id"], set()).update(terms_of((row["text"] or "").encode()))
    numbers = {term: i for i, term in enumerate(sorted(set().union(*terms.values())), 1)}
    counted = {r["term"]: r for r in docs.select("text").mapInArrow(
        lambda batches: _count(batches, numbers), "term bigint, documents bigint, terms bigint").groupBy("term").agg(
        F.sum("documents").alias("documents"), F.sum("terms").alias("terms")).collect()}
    n_docs, all_terms = (counted[0]["documents"], counted[0]["terms"]) if 0 in counted else (0, 1)
    weights = np.zeros(len(numbers) + 1, np.int64)
    for i in range(1, len(numbers) + 1):
        holding = counted[i]["documents"] if i in counted else 0
        weights[i] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))
    if weights.max() > MAX_WEIGHT:
        raise OverflowError("term weights are too large to add exactly")
    pairs = sorted((q, numbers[t]) for q, own in enumerate(terms.values()) for t in own)
    asked, wanted = np.array(pairs, np.int64).reshape(-1, 2).T
    block = {"queries": asked, "terms": wanted, "weights": weights, "numbers": numbers, "n_docs": n_docs,
             "all_terms": all_terms, "n_queries": len(terms)}
    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(
        lambda batches: _search(batches, block, top), f"query bigint, doc_id {id_type}, score bigint")
    # First within parts of the documents: the number of tasks must not load a query's last task.
    some = _top(found.withColumn("_part", F.pmod(F.xxhash64("doc_id"), F.lit(64))), top, "query", "_part")
    names = spark.createDataFrame(list(enumerate(terms)), f"query bigint, item_id {queries.schema['item_id'].dataType.simpleString()}")
    return _top(some.drop("_part", "rank"), top, "query").join(names, "query").select("item_id", "rank", "doc_id", "score")


def search(queries: DataFrame, docs: DataFrame, top: int = TOP, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """Rows (item_id, rank, doc_id, score): the ``top`` documents for each query (item_id, text).

    Only scores above zero count; equal scores rank by doc_id, nulls last. Rows with one
    item_id make one query, and repeated documents rank one by one. Null texts have no terms.
    A query with no match has no row. Each block of queries reads the documents twice.
    """
    total = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = total // query_bytes + 1
    found = None
    for i in range(n):
        block = queries if n == 1 else queries.where(F.pmod(F.xxhash64("item_id"), F.lit(n)) == i)
        part = _search_block(block.select("item_id", "text"), docs, top)
        found = part if found is None else found.unionByName(part)
    return found


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search(spark.read.parquet(f"{base_dir}/benchmark.parquet"), spark.read.parquet(f"{base_dir}/documents.parquet"))


ship_by_value(sys.modules[__name__])
