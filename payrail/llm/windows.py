"""Repeated word windows, counted exactly in super-k-mer buckets.

Consecutive windows that share a minimiser travel as one packed string to the bucket of
that minimiser. There, sorting ranks all windows: first words, then pairs of ranks for
runs of twice the length, until whole windows are ranked. No hash decides equality.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrail.functions.shipping import ship_by_value
from payrail.llm.repeats import CROWD, Unit, covered, flagged_spans, with_repeats

WINDOW = 35


def split_words(raw: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Words between ASCII white space, joined by single spaces, with their places."""
    words = raw.split()
    ends = np.cumsum(np.fromiter((len(w) + 1 for w in words), np.int64, len(words))) - 1
    return b" ".join(words), np.concatenate(([0], ends[:-1] + 1)) if words else ends, ends


def window_ranks(ids: np.ndarray, window: int) -> np.ndarray:
    """Equal numbers for equal windows of ``ids``, by sorting pairs of shorter runs' ranks."""
    ranks, have = ids.astype(np.int64), 1
    while have < window:
        step = min(have, window - have)
        pairs = ranks[:-step] * (int(ranks.max()) + 1) + ranks[step:]
        ranks = np.unique(pairs, return_inverse=True)[1]
        have += step
    return ranks


def count_windows(rows: pd.DataFrame, window: int) -> pd.DataFrame:
    """Spans of words under windows that occur twice or more in the packed runs."""
    words = [p.split(b" ") for p in rows["packed"]]
    ids = pd.factorize(np.array([w for run in words for w in run], dtype=object))[0]
    lengths = np.array([len(w) for w in words])
    ranks = window_ranks(ids, window)
    n = rows["n"].to_numpy()
    row = np.repeat(np.arange(len(rows)), n)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    ranks = ranks[(np.cumsum(lengths) - lengths)[row] + offset]
    return flagged_spans(rows, np.bincount(ranks)[ranks] > 1, row, offset, window)


def remove_repeated_windows(docs: DataFrame, window: int = WINDOW, gram: int = 8, crowd: int = CROWD) -> DataFrame:
    """Rows (doc_id, n_words, n_removed, kept) for (doc_id, text) rows.

    A word goes if a window over it occurs anywhere else, in the same text too; ``kept``
    has the other words joined by one space. Texts with fewer words than a window, null
    and empty ones lose nothing. All rows stay; repeated rows are copies of each other.
    """
    unit = Unit(window, min(gram, window), split_words)

    @F.pandas_udf("struct<n_words: bigint, n_removed: bigint, kept: string>")
    def keep(texts: pd.Series, copies: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, n, found in zip(texts, copies, spans):
            words = (text or "").encode().split()
            gone = covered(len(words), found, n, window)
            out.append((len(words), int(gone.sum()), b" ".join([w for w, g in zip(words, gone.tolist()) if not g]).decode()))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])

    found = with_repeats(docs.select("doc_id", "text"), unit, lambda rows: count_windows(rows, window), crowd)
    return found.select("doc_id", keep("text", "copies", "spans").alias("k")).select("doc_id", "k.*")


def document_repeated_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without 35-word passages that occur elsewhere."""
    kept = remove_repeated_windows(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


ship_by_value(sys.modules[__name__])
