"""Near-duplicate documents by word shingles: an LSH forest proposes, full sets decide.

Every distinct shingle set gets a MinHash signature. The forest sorts the sets by several
orders of the signature's values. Sets that agree on a long prefix of an order lie side by
side in it; such neighbours are linked, and the links' components are the regions in which
close sets are looked for. A region too large to compare in one task is taken apart again
by longer prefixes, so depth follows density. Inside a region the full sets are compared.
That connects most of a dense region; then all its sets that aren't connected yet and are of
like size are compared block by block, so that no link inside a region is lost.

With ``ORDERS`` = 48, two sets of similarity 0.85 fall into different regions with a chance
below one in a million. A set that is close to several others has as many chances.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from payrail.functions.shipping import ship_by_value
from payrail.llm.components import connected_components
from payrail.session import ensure_checkpoint_dir

SHINGLE = 3
MIN_PERCENT = 85  # of shared among all shingles of two documents
VALUES = 128  # in a signature, one byte each
ORDERS = 48
DEPTHS = (8, 10, 12, 14, 16)  # agreeing values that make neighbours, from sparse to dense regions
REGION_SHINGLES = 2_000_000  # compared in one task: 16 MB of hashes
CROWD_ORDERS = 4  # in which a region too dense for any depth is first compared, piece by piece

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(1, 2**63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = np.stack([_RANDOM.permutation(VALUES)[:DEPTHS[-1]] for _ in range(ORDERS)])


def shingle_hashes(text: str | None, shingle: int = SHINGLE) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the shingles; one of all words if they are too few."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    size = min(shingle, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ codes[i:i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(hashes: np.ndarray) -> bytes:
    """One byte of the smallest product with each factor."""
    lowest = np.full(VALUES, 2**64 - 1, np.uint64)
    for at in range(0, len(hashes), 4096):
        np.minimum(lowest, (hashes[at:at + 4096, None] * _FACTORS).min(axis=0), out=lowest)
    lowest *= np.uint64(0x9E3779B97F4A7C15)
    return (lowest >> np.uint64(56)).astype(np.uint8).tobytes()


def _describe(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_hashes(t, shingle) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
            pa.array([xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
            pa.array([signature(s) if len(s) else None for s in sets], pa.binary()),
        ], ["doc_id", "n_shingles", "set_key", "signature"])


def _sorted_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each set once for every order: the order's number and its first values as bytes."""
    width = DEPTHS[-1] + 1
    for batch in batches:
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8).reshape(-1, VALUES)
        paths = np.empty((len(values), ORDERS, width), np.uint8)
        paths[:, :, 0] = np.arange(ORDERS)
        paths[:, :, 1:] = values[:, _PLACES]
        n = len(values) * ORDERS
        offsets = pa.py_buffer(np.arange(n + 1, dtype=np.int32) * width)
        yield pa.RecordBatch.from_arrays([
            pa.Array.from_buffers(pa.binary(), n, [None, offsets, pa.py_buffer(paths.tobytes())]),
            pa.array(np.repeat(batch.column("node").to_numpy(), ORDERS))], ["path", "node"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sets side by side in an order whose common prefix reaches the first depth."""
    width, last = DEPTHS[-1] + 1, None
    for batch in batches:
        paths = np.frombuffer(b"".join(batch.column("path").to_pylist()), np.uint8).reshape(-1, width)
        nodes = batch.column("node").to_numpy()
        if last is not None:
            paths, nodes = np.vstack([last[0], paths]), np.append(last[1], nodes)
        if not len(nodes):
            continue
        last = paths[-1:].copy(), nodes[-1:].copy()
        differs = paths[1:] != paths[:-1]
        common = np.where(differs.any(axis=1), differs.argmax(axis=1), width) - 1
        near = common >= DEPTHS[0]
        yield pa.RecordBatch.from_arrays([pa.array(nodes[:-1][near]), pa.array(nodes[1:][near]),
                                          pa.array(common[near].astype(np.int32))], ["a", "b", "depth"])


def neighbour_links(sets: DataFrame) -> DataFrame:
    """Links (a, b, depth) of the forest over ``sets`` (node, signature).

    The orders are cut into ranges of equal size, so a dense region spreads over many tasks.
    A cut parts two neighbours in one order; the other orders join them.
    """
    paths = sets.select("node", "signature").mapInArrow(_sorted_paths, "path binary, node bigint")
    return (paths.repartitionByRange("path", "node").sortWithinPartitions("path", "node")
            .mapInArrow(_neighbours, "a bigint, b bigint, depth int"))


def _pieces(sets: DataFrame, order: int) -> DataFrame:
    """Sets of dense regions, cut along one order into pieces that fit into a task."""
    places = F.concat(*[F.substring("signature", int(p) + 1, 1) for p in _PLACES[order]])
    total = sets.agg(F.sum("n_shingles")).first()[0]
    n = int(total // (REGION_SHINGLES // 2)) + 1
    cut = sets.withColumn("_path", places).repartitionByRange(n, "region", "_path", "node")
    return cut.select("node", F.concat_ws("-", F.lit(order), F.spark_partition_id(), "region").alias("region"))


def find_regions(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows (node, region) of all sets that have neighbours, and the sets of regions that had to be taken apart.

    A dense set may be in several regions. The second table has the regions as they were before.
    """
    links = neighbour_links(sets).distinct().checkpoint()
    weights, done, open_sets, crowds = sets.select("node", "n_shingles", "signature"), [], None, None
    for depth in DEPTHS:
        near = links.where(F.col("depth") >= depth)
        if open_sets is not None:  # only links inside what is still too large
            near = near.join(open_sets.select(F.col("node").alias("a")), "a", "left_semi")
        grouped = connected_components(near.select("a", "b")).join(weights, "node").withColumnRenamed("component", "region")
        sizes = grouped.groupBy("region").agg(F.sum("n_shingles").alias("_size"))
        sized = grouped.join(sizes, "region").checkpoint()
        done.append(sized.where(F.col("_size") <= REGION_SHINGLES).select("node", F.col("region").cast("string")))
        open_sets = sized.where(F.col("_size") > REGION_SHINGLES).drop("_size")
        crowds = crowds or open_sets
        if open_sets.isEmpty():
            break
    else:
        done += [_pieces(open_sets, order) for order in range(CROWD_ORDERS)]
    regions = done[0]
    for more in done[1:]:
        regions = regions.unionByName(more)
    return regions, crowds


def block_pairs(crowds: DataFrame, components: DataFrame, min_percent: int) -> DataFrame:
    """Rows (node, region, component) in which all sets of a crowd meet that may be close and aren't connected.

    Sets are dealt to blocks of like size, and two blocks make a region. A component that would
    fill a block has blocks of its own, which needn't meet each other.
    """
    room = REGION_SHINGLES // 2
    step = math.log(100 / min_percent) + 1e-9  # close sets are at most one step apart in size
    sets = crowds.join(components, "node", "left").select(
        F.col("region").alias("crowd"), "node", "n_shingles", F.coalesce("component", "node").alias("component"),
        F.floor(F.log("n_shingles") / step).alias("size"))
    filling = sets.groupBy("crowd", "component").agg(F.sum("n_shingles").alias("_sum")).where(F.col("_sum") > room)
    sets = sets.join(filling.select("crowd", "component", F.col("component").alias("home")), ["crowd", "component"], "left")
    sets = sets.fillna(-1, "home")
    cells = sets.groupBy("crowd", "home", "size").agg(F.ceil(F.sum("n_shingles") / room).alias("blocks")).checkpoint()
    blocks = cells.select("crowd", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("number"), "home", "size").select(
        "crowd", F.struct("size", "home", "number").alias("block"))
    one, other = F.col("one.block"), F.col("other.block")
    pairs = blocks.alias("one").join(blocks.alias("other"), (F.col("one.crowd") == F.col("other.crowd")) & (one <= other) & (
        other["size"] - one["size"] <= 1) & ((one["home"] != other["home"]) | (one["home"] == -1)))
    members = pairs.select("one.crowd", F.to_json(F.array(one, other)).alias("region"),
                           F.explode(F.array_distinct(F.array(one, other))).alias("block"))
    dealt = sets.join(cells, ["crowd", "home", "size"]).withColumn("number", F.pmod(F.xxhash64("node"), "blocks")).select(
        "crowd", F.struct("size", "home", "number").alias("block"), "node", "component")
    return dealt.join(members, ["crowd", "block"]).select("node", F.concat_ws("-", "crowd", "region").alias("region"), "component")


def close_sets(sets: list[np.ndarray], min_percent: int, components: np.ndarray) -> list[tuple[int, int]]:
    """Links (i, j) that connect all sets with that share in common; sets already connected aren't compared."""
    group = np.unique(components, return_inverse=True)[1]
    sizes = np.array([len(s) for s in sets])
    codes, columns = np.unique(np.concatenate(sets), return_inverse=True)
    rows = np.repeat(np.arange(len(sets)), sizes)
    by_code = np.argsort(columns, kind="stable")
    holders, starts = rows[by_code], np.searchsorted(columns[by_code], np.arange(len(codes) + 1))
    ends = np.cumsum(sizes)
    links = []
    for i in range(1, len(sets)):
        other = np.flatnonzero((group[:i] != group[i]) & (100 * np.minimum(sizes[:i], sizes[i])
                                                          >= min_percent * np.maximum(sizes[:i], sizes[i])))
        if not len(other):
            continue
        mine = columns[ends[i] - sizes[i]:ends[i]]
        # A close set lacks so few of these shingles that it has one of the rarest.
        rarest = mine[np.argsort(starts[mine + 1] - starts[mine])][:len(mine) * (100 - min_percent) // 100 + 1]
        near = np.zeros(len(sets), bool)
        near[np.concatenate([holders[starts[c]:starts[c + 1]] for c in rarest])] = True
        other = other[near[other]]
        if not len(other):
            continue
        if len(other) < 8:
            shared = np.array([len(np.intersect1d(mine, columns[ends[j] - sizes[j]:ends[j]], assume_unique=True))
                               for j in other])
        else:
            shared = np.bincount(np.concatenate([holders[starts[c]:starts[c + 1]] for c in mine]), minlength=len(sets))[other]
        for j in other[100 * shared >= min_percent * (sizes[other] + sizes[i] - shared)]:
            if group[j] != group[i]:
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
    return links


def link_sets(regions: DataFrame, docs: DataFrame, shingle: int, min_percent: int) -> DataFrame:
    """Links (a, b) of close sets; ``regions`` has node, region, component, doc_id and set_key, ``docs`` the texts."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [shingle_hashes(t, shingle) for t in rows["text"]]
        # A doc_id may come with several texts: only the one that the set was made of counts.
        keep = [i for i, (s, key) in enumerate(zip(sets, rows["set_key"])) if xxh3_128_digest(s.tobytes()) == bytes(key)]
        nodes = rows["node"].to_numpy()[keep]
        known = rows["component"].to_numpy()[keep]
        links = close_sets([sets[i] for i in keep], min_percent, known) if len(keep) > 1 else []
        return pd.DataFrame([(nodes[i], nodes[j]) for i, j in links], columns=["a", "b"], dtype="int64")

    texts = docs.select(F.col("doc_id").alias("_id"), "text")
    rows = regions.join(texts, regions["doc_id"].eqNullSafe(texts["_id"])).select(
        "region", "node", "component", "set_key", "text")
    return rows.groupBy("region").applyInPandas(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id) of all documents (doc_id: bigint, text).

    Documents are linked if ``min_percent`` of all their distinct shingles are shared.
    ``component_id`` is the smallest doc_id reachable, the document's own included; a null
    doc_id only if a group has no other. Null, empty and blank texts have no shingles and are
    linked with nothing. Equal sets are compared once, however many documents have them.
    Repeated rows all stay.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    described = docs.mapInArrow(lambda batches: _describe(batches, shingle),
                                "doc_id bigint, n_shingles bigint, set_key binary, signature binary").checkpoint()
    sets = (described.where("n_shingles > 0").groupBy("set_key", "n_shingles", "signature")
            .agg(F.min("doc_id").alias("doc_id")).withColumn("node", F.monotonically_increasing_id()).checkpoint())
    regions, crowds = find_regions(sets)
    sources = sets.select("node", "doc_id", "set_key")
    components = connected_components(link_sets(
        regions.withColumn("component", F.col("node")).join(sources, "node"), docs, shingle, min_percent))
    if not crowds.isEmpty():
        more = link_sets(block_pairs(crowds, components, min_percent).join(sources, "node"), docs, shingle, min_percent)
        components = connected_components(components.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))
    grouped = sets.join(components, "node", "left").select(
        "set_key", "doc_id", F.coalesce("component", "node").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("set_key", "component_id")
    with_words = described.where("n_shingles > 0").join(named, "set_key").select("doc_id", "n_shingles", "component_id")
    return with_words.unionByName(described.where("n_shingles = 0").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of documents that share most of their 3-word shingles, and whether a document stays."""
    groups = near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


ship_by_value(sys.modules[__name__])
