"""Sources mixed to target weights, in blocks of fixed length.

The words of a source, document after document, are packed into blocks. Each output
shard draws how many blocks it takes of every source. The draws of a source are numbered
through all shards and mapped through a pseudorandom permutation of its block numbers,
one permutation for each pass over the source; a join then finds the blocks.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrail.functions.shipping import ship_by_value
from payrail.session import ensure_checkpoint_dir

BLOCK_WORDS = 128
MAX_PASSES = 2.0
SHARE = 1.5
WEIGHTS = (3.0, 1.0, 2.0)


def count_words(text: str = "text") -> Column:
    """Number of words between ASCII white space; null texts have none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def target_sizes(sizes: list[int], weights: list[float], total: float, max_passes: float = MAX_PASSES) -> list[float]:
    """Targets in proportion to the weights, none above ``max_passes`` times its size.

    What a source can't give is shared out again by weight among the others.
    """
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        left = total - sum(t for i, t in enumerate(targets) if i not in open_)
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / weight >= max_passes * sizes[i]}
        for i in full or open_:
            targets[i] = max_passes * sizes[i] if full else left * weights[i] / weight
        open_ = open_ - full if full else set()
    return targets


@dataclass(frozen=True)
class SourcePlan:
    """What the mix takes of one source: so many blocks, the last cut to ``last_words``."""

    source_no: int
    size: int
    blocks: int
    draws: int
    last_words: int


def _plan(no: int, size: int, target: float, block: int) -> SourcePlan:
    """Whole passes, then blocks up to the target. The short last block ends each pass."""
    passes, rest = divmod(round(target), size) if size else (0, 0)
    draws, last = -(-rest // block), rest % block or block
    if not rest:
        last = size % block or block
    return SourcePlan(no, size, -(-size // block), passes * -(-size // block) + draws, last)


def _draw_counts(plans: list[SourcePlan], shards: int, seed: int) -> np.ndarray:
    """Blocks by (shard, source): multinomial draws, repeated where a source runs out."""
    rng = np.random.default_rng(seed)
    left = np.array([p.draws for p in plans], np.int64)
    counts = np.zeros((shards, len(plans)), np.int64)
    for shard in range(shards):
        want = int(left.sum()) // (shards - shard)
        while want:
            drawn = np.minimum(rng.multinomial(want, left / left.sum()), left)
            counts[shard] += drawn
            left -= drawn
            want -= int(drawn.sum())
    return counts


def _mix64(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of 0..size-1 for each key, computed number by number.

    A Feistel network permutes the next even power of two; numbers that fall outside are
    sent through it again until they fall inside.
    """
    out, size, key = index.astype(np.uint64), size.astype(np.uint64), key.astype(np.uint64)
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2).astype(float) + 1) / 2))).astype(np.uint64)
    low = (np.uint64(1) << half) - np.uint64(1)
    todo = np.arange(len(out))
    while len(todo):
        x, h, m = out[todo], half[todo], low[todo]
        left, right = x >> h, x & m
        for turn in range(4):
            left, right = right, left ^ (_mix64(right + _mix64(key[todo] * np.uint64(4) + np.uint64(turn))) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= size[todo]]
    return out.astype(np.int64)


def _place_documents(docs: DataFrame, segments: int) -> DataFrame:
    """Adds ``start``: how many words of the source come before the document.

    A source may hold a third of all rows, so its documents are summed in segments.
    """
    part = docs.withColumn("segment", F.pmod(F.xxhash64("doc_id", F.lit("segment")), F.lit(segments)))
    sums = part.groupBy("source_no", "segment").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source_no").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("source_no", "segment", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("source_no", "segment").orderBy("doc_id", "tie").rowsBetween(Window.unboundedPreceding, -1)
    return (part.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(offsets, ["source_no", "segment"])
            .withColumn("start", F.col("offset") + F.col("within")).drop("segment", "offset", "within"))


def _tie() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")), "source")


def mix_sources(docs: DataFrame, shards: int = 64, block_words: int = BLOCK_WORDS, seed: int = 7,
                rows_per_segment: int = 20_000) -> tuple[DataFrame, DataFrame]:
    """Mix (doc_id, source, text) rows; returns the pieces taken and the documents' sizes.

    Sources in order of code points, null last, weigh 3, 1, 2 and again; together the
    targets are 150% of all words, and none is above twice its source. The first result
    has a row for each piece of a document in a taken block: ``doc_id, tie, shard, draw,
    pass_no, first_word, n_words``. The second has every row's ``doc_id, tie, size,
    source_size, target``. ``tie`` is a hash of text and source that tells apart
    rows that share a doc_id; repeated rows are read as words of their own. Blocks, sources
    without words and empty tables give no pieces. Reruns agree.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    sized = docs.select("doc_id", "source", count_words().alias("size"),
                        _tie().alias("tie")).checkpoint()
    # One row for each source, like the weights themselves.
    sources = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sources.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in sources]
    targets = target_sizes(sizes, [WEIGHTS[i % 3] for i in range(len(sizes))], SHARE * sum(sizes))
    plans = [_plan(i, s, t, block_words) for i, (s, t) in enumerate(zip(sizes, targets))]
    table = spark.createDataFrame(
        [(r["source"], p.source_no, p.size, t, p.blocks) for r, p, t in zip(sources, plans, targets)],
        "source string, source_no int, source_size bigint, target double, blocks bigint")
    known = sized.join(F.broadcast(table), sized["source"].eqNullSafe(table["source"])).drop("source")

    segments = max(1, sum(r["n"] for r in sources) // rows_per_segment)
    placed = _place_documents(known.where("size > 0"), segments)
    blocks = F.explode(F.sequence(F.expr(f"start div {block_words}"),
                                  F.expr(f"(start + size - 1) div {block_words}"))).alias("block")
    held = placed.select("doc_id", "tie", "source_no", "start", "size", blocks)

    counts = _draw_counts(plans, shards, seed)
    first = np.cumsum(counts, axis=0) - counts
    drawn = [(p.source_no, p.blocks, p.size, p.draws, p.last_words, s, int(first[s, i]), int(counts[s, i]))
             for s in range(shards) for i, p in enumerate(plans) if counts[s, i]]
    ranges = spark.createDataFrame(drawn, "source_no int, blocks bigint, words bigint, draws bigint, last_words bigint, "
                                          "shard int, first bigint, n bigint").repartition(shards)
    slots = ranges.select("*", F.explode(F.expr("sequence(first, first + n - 1)")).alias("draw"))

    @F.pandas_udf("bigint")
    def block_of(draw: pd.Series, blocks: pd.Series, words: pd.Series, source_no: pd.Series) -> pd.Series:
        at, n, full = draw.to_numpy(), blocks.to_numpy(), words.to_numpy() // block_words
        passes, index = at // n, at % n
        inside = index < full  # the short last block keeps its place at the end of a pass
        key = (seed * 1_000_003 + source_no.to_numpy()) * 1_000_003 + passes
        out = index.copy()
        out[inside] = permute(index[inside], full[inside], key[inside])
        return pd.Series(out)

    taken = slots.select("source_no", "shard", "draw", F.expr("draw div blocks").alias("pass_no"),
                         block_of("draw", "blocks", "words", "source_no").alias("block"),
                         F.expr(f"if(draw = draws - 1, last_words, {block_words}L)").alias("limit"))
    low, high = F.greatest(F.col("start"), F.col("block") * block_words), F.least(
        F.col("start") + F.col("size"), F.col("block") * block_words + F.col("limit"))
    # Both sides grow with the corpus, though adaptive execution sees few rows before they are exploded.
    pieces = (taken.join(held.hint("merge"), ["source_no", "block"]).where(high > low)
              .select("doc_id", "tie", "shard", "draw", "pass_no", (low - F.col("start")).alias("first_word"),
                      (high - low).alias("n_words")))
    return pieces, known.select("doc_id", "tie", "size", "source_size", "target")


def _taken_words(pieces: DataFrame, sizes: DataFrame) -> DataFrame:
    """Adds ``taken``, the words that the mix takes of each row, repeats counted."""
    sums = pieces.groupBy("doc_id", "tie").agg(F.sum("n_words").alias("words"))
    copies = sizes.groupBy("doc_id", "tie").agg(F.count("*").alias("copies"), F.first("size").alias("size"),
                                                F.first("source_size").alias("source_size"), F.first("target").alias("target"))
    return copies.join(sums, copies["doc_id"].eqNullSafe(sums["doc_id"]) & (copies["tie"] == sums["tie"]), "left").select(
        copies["doc_id"], copies["tie"], "size", "source_size", "target", "copies", F.coalesce("words", F.lit(0)).alias("words"))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    pieces, sizes = mix_sources(spark.read.parquet(f"{base_dir}/documents.parquet"))
    # Repeated rows share what they give together: the first ones take what is left over.
    row = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")
    return _taken_words(pieces, sizes).select("*", row).select(
        "doc_id", "size", "source_size", "target",
        F.expr("words div copies + if(copy <= words % copies, 1, 0)").cast("bigint").alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents: a row for each pass over a document, with the words it takes.

    A document taken whole keeps its text as it is; else the taken words are joined by
    spaces, in order, and ``n_chars`` (where there is one) counts the new text. Documents
    that the mix leaves out have no row. Columns are those of ``docs``.
    """
    pieces, sizes = mix_sources(docs)
    spans = pieces.groupBy("doc_id", "tie", "pass_no").agg(
        F.sort_array(F.collect_set(F.struct("first_word", "n_words"))).alias("_spans")).select(
        F.col("doc_id").alias("_id"), F.col("tie").alias("_tie"), "_spans")
    keyed = docs.withColumn("_hash", _tie())
    joined = keyed.join(spans, keyed["doc_id"].eqNullSafe(spans["_id"]) & (F.col("_hash") == F.col("_tie")))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, taken in zip(texts, spans):
            words = text.encode().split()
            some = [w for s in taken for w in words[s["first_word"]:s["first_word"] + s["n_words"]]]
            out.append(text if len(some) == len(words) else b" ".join(some).decode())
        return pd.Series(out, dtype="object")

    mixed = joined.withColumn("text", cut("text", "_spans"))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(*docs.columns)


ship_by_value(sys.modules[__name__])
