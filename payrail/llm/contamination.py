"""Benchmark passages in documents, found by one Aho-Corasick scan.

Questions and answers are normalised to words and cut into windows. One automaton
holds all windows; every document is normalised and scanned once, and each match is
mapped back to its place in the original text.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrail.functions.shipping import ship_by_value

WINDOW = 13

# Bytes that separate words become spaces and A-Z become a-z; digits, letters and
# all bytes of non-ASCII characters stay, so offsets in UTF-8 bytes stay as well.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                for b in range(256))

FOUND = ("struct<n_words: bigint, n_hit: bigint, item_ids: array<string>, "
         "spans: array<struct<start: bigint, end: bigint>>>")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW, max_bytes: int = 64 << 20) -> dict[str, list[str]]:
    """Every window of the benchmark with the ids of its items.

    An item of fewer words is one window; null texts and texts without words have
    none. The benchmark is a test set of fixed size: beyond ``max_bytes`` of text the
    call fails rather than ship it to every task.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > max_bytes:
        raise ValueError(f"the benchmark has {size} bytes of text; at most {max_bytes} fit into one automaton")
    windows: dict[str, set[str]] = {}
    for item_id, text in items.collect():
        words = text.encode().translate(_NORMAL).decode("latin-1").split(" ")
        words = [w for w in words if w]
        for i in range(max(1, len(words) - window + 1) if words else 0):
            windows.setdefault(" ".join(words[i:i + window]), set()).add(item_id)
    return {w: sorted(i for i in ids if i is not None) for w, ids in windows.items()}


def _automaton(windows: dict[str, list[str]]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for w, ids in windows.items():
        found.add_word(f" {w} ", (w.count(" ") + 1, ids))
    found.make_automaton()
    return found


def _scan(text: str | None, automaton: ahocorasick.Automaton) -> tuple[int, int, list[str], list[dict]]:
    """Words, hit words, items and hit spans (code points of the original text)."""
    raw = (text or "").encode()
    plain = raw.translate(_NORMAL)
    words = plain.split()
    joined = f" {b' '.join(words).decode('latin-1')} "
    matches = list(automaton.iter(joined)) if len(automaton) else []
    if not matches:
        return len(words), 0, [], []
    hit = np.zeros(len(words) + 1, np.int64)
    gaps = np.flatnonzero(np.frombuffer(joined.encode("latin-1"), np.uint8) == 32)
    ids: set[str] = set()
    for end, (n, items) in matches:
        last = int(np.searchsorted(gaps, end))
        hit[last - n] += 1
        hit[last] -= 1
        ids.update(items)
    covered = np.cumsum(hit[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.concatenate(([0], covered.view(np.int8), [0]))))
    is_word = np.frombuffer(plain, np.uint8) != 32
    bounds = np.flatnonzero(np.diff(np.concatenate(([0], is_word.view(np.int8), [0]))))
    starts, ends = bounds[::2], bounds[1::2]
    chars = np.concatenate(([0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)))
    spans = [{"start": int(chars[starts[a]]), "end": int(chars[ends[b - 1]])} for a, b in edges.reshape(-1, 2)]
    return len(words), int(covered.sum()), sorted(ids), spans


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add what each document shares with the benchmark.

    Adds ``n_words``, ``n_hit`` (words inside any occurrence of a window), ``item_ids``
    (sorted as strings; items with a null id have none), ``spans`` (maximal runs of hit
    words as code points of the text) and ``contaminated``: some words are hit, and at
    least one in twenty. A null text has no words. Columns of these names are replaced;
    all rows stay.
    """
    windows = docs.sparkSession.sparkContext.broadcast(benchmark_windows(benchmark, window))
    added = ["n_words", "n_hit", "item_ids", "spans"]
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in [*added, "contaminated"]])

    @F.pandas_udf(FOUND)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = _automaton(windows.value)
        for texts in batches:
            yield pd.DataFrame([_scan(t, automaton) for t in texts], columns=added)

    found = kept.withColumn("_found", scan("text"))
    found = found.select(*[F.col(f"`{c}`") for c in kept.columns], "_found.*")
    return found.withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated")


ship_by_value(sys.modules[__name__])
