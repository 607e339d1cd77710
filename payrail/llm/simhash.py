"""Near-duplicate groups of documents: SimHash fingerprints joined by anchor points.

Two 64-bit fingerprints that differ in at most three bits differ in at most one bit of
one half. The words of the Hamming code of length 31 are the anchors of a half: every
half lies within one bit of an anchor (the covering radius). A fingerprint goes to every
anchor within radius plus one bits, so each close pair meets at an anchor.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from payrail.functions.shipping import ship_by_value
from payrail.llm.components import connected_components
from payrail.session import ensure_checkpoint_dir

MAX_BITS = 3  # what the anchors of two halves guarantee to find

# The i-th bit of a half (1 to 31) belongs to check k if i has bit k set.
_CHECKS = [sum(1 << (i - 1) for i in range(1, 32) if i >> k & 1) for k in range(5)]


def simhash(text: str | None, shingle: int) -> int:
    """Signed 64-bit fingerprint; zero without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    spans = map(slice, starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.fromiter(map(xxh64_intdigest, map(joined.__getitem__, spans), repeat(42)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprint_documents(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Add ``fingerprint`` (bigint) of the column ``text``."""

    @F.pandas_udf("bigint")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", fingerprints("text"))


def _at_anchors(prints: DataFrame) -> DataFrame:
    """Every fingerprint once for each anchor near one of its halves.

    With s the number of the bit that leads to the nearest anchor (0: it is one), the
    anchors two bits away flip the pairs i, j with i xor j = s.
    """
    half = F.explode(F.array(*[F.struct(F.lit(k).alias("half"), F.expr(
        f"shiftrightunsigned(fingerprint, {32 * k}) & {2**31 - 1}L").alias("bits")) for k in (0, 1)])).alias("h")
    halves = prints.select("fingerprint", half).select("fingerprint", "h.*")
    check = " + ".join(f"{1 << k} * (bit_count(bits & {mask}L) & 1)" for k, mask in enumerate(_CHECKS))
    return halves.withColumn("s", F.expr(f"int({check})")).select("fingerprint", F.expr(f"""
        explode(transform(
            concat(array(0), if(s = 0, array(), filter(sequence(1, 31), i -> (i ^ s) > i))),
            i -> struct(i = 0 AS home, half * {2**31}L + (bits ^ CASE
                WHEN i = 0 AND s = 0 THEN 0L
                WHEN i = 0 THEN shiftleft(1L, s - 1)
                ELSE shiftleft(1L, i - 1) | shiftleft(1L, (i ^ s) - 1) END) AS anchor)))
        """).alias("a")).select("fingerprint", "a.anchor", "a.home")


def _links_at(prints: np.ndarray, home: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join what is close at one anchor: each print to one of every group it meets.

    Only pairs with a print whose nearest anchor this is need a look. Prints that are
    found close to a print already linked aren't listed pair by pair.
    """
    order = np.argsort(~home, kind="stable")
    prints, n_home = prints[order], int(home.sum())
    group = np.arange(len(prints))
    links = []
    for i in range(n_home):
        close = np.flatnonzero(np.bitwise_count((prints[i] ^ prints).view(np.uint64)) <= max_bits)
        others = np.unique(group[close])
        for g in others[others != group[i]].tolist():
            links.append((int(prints[i]), int(prints[close[group[close] == g][0]])))
        group[np.isin(group, others)] = group[i]
    return links


def _compare(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links within each anchor's run of rows; a run may go on in the next batch."""
    rest = None
    for batch in batches:
        if batch.empty:
            continue
        batch = batch if rest is None else pd.concat([rest, batch])
        last = batch["anchor"].to_numpy() == batch["anchor"].iat[-1]
        rest, done = batch[last], batch[~last]
        yield _compare_runs(done, max_bits)
    if rest is not None:
        yield _compare_runs(rest, max_bits)


def _compare_runs(rows: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    anchor, home = rows["anchor"].to_numpy(), rows["home"].to_numpy().astype(bool)
    prints = rows["fingerprint"].to_numpy()
    starts = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1]))) if len(rows) else np.array([], int)
    ends = np.append(starts[1:], len(rows))
    busy = np.flatnonzero((ends - starts > 1) & (np.add.reduceat(home, starts) > 0)) if len(rows) else []
    links = [x for i in busy for x in _links_at(prints[starts[i]:ends[i]], home[starts[i]:ends[i]], max_bits)]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints with at most ``max_bits`` differing bits.

    ``prints`` has distinct values of ``fingerprint``. Close prints are connected by
    links, not listed as pairs.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")
    near = _at_anchors(prints)
    return (near.repartition("anchor").sortWithinPartitions("anchor")
            .mapInPandas(lambda batches: _compare(batches, max_bits), "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """Rows (doc_id, fingerprint, component_id) of all documents.

    ``component_id`` is the smallest doc_id reachable over links of close fingerprints,
    the document's own included. A null doc_id is never the smallest, unless a group has
    no other. Null, empty and blank texts have fingerprint zero and are linked like any
    others. Equal fingerprints are compared once, however many documents share them.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprint_documents(docs.select("doc_id", "text"), shingle).select("doc_id", "fingerprint").checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    components = connected_components(link_fingerprints(distinct, max_bits))
    grouped = distinct.join(components, distinct["fingerprint"] == components["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each near-duplicate group (that with the smallest doc_id), columns unchanged.

    Of repeated rows (one doc_id, one text) one stays.
    """
    groups = near_duplicates(docs, shingle, max_bits)
    first = groups.where("doc_id <=> component_id").select(F.col("doc_id").alias("_first")).distinct()
    kept = docs.join(first, docs["doc_id"].eqNullSafe(first["_first"]), "left_semi")
    same = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    return kept.withColumn("_copy", F.row_number().over(same)).where("_copy = 1").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by SimHash of 3-word shingles."""
    groups = near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


ship_by_value(sys.modules[__name__])
