"""Repeated byte strings, found by deep-shallow suffix sorting.

The suffixes that start at anchors are sorted: multikey quicksort down to a shallow
depth, then a blind trie for each group that still shares its prefix. The same sort of
the reversed text before the anchors tells how far matches reach to the left. Two
windows are equal if both orders put them together at the depths that they need.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrail.functions.shipping import ship_by_value
from payrail.llm.repeats import CROWD, Unit, covered, flagged_spans, with_repeats

LENGTH = 400
SHALLOW = 32


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differing = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differing.bit_length() + 7) // 8


def _byte(s: bytes, at: int) -> int:
    return s[at] if at < len(s) else -1


def _blind_trie(strings: list[bytes], group: list[int]) -> list[int]:
    """The group in order. Nodes are (depth, branches by the byte there), leaves lists of equal strings."""
    top: dict = {0: [group[0]]}
    for i in group[1:]:
        s, at = strings[i], top[0]
        while isinstance(at, tuple):  # blind: only the branching bytes are compared
            at = at[1].get(_byte(s, at[0])) or next(iter(at[1].values()))
        other = strings[at[0]]
        if s == other:
            at.append(i)
            continue
        depth = common_prefix(s, other)
        branches, key = top, 0
        while isinstance(node := branches[key], tuple) and node[0] < depth:
            branches, key = node[1], _byte(s, node[0])
        if isinstance(node, tuple) and node[0] == depth:
            node[1][_byte(s, depth)] = [i]
        else:
            branches[key] = (depth, {_byte(other, depth): node, _byte(s, depth): [i]})
    out: list[int] = []
    todo = [top[0]]
    while todo:
        at = todo.pop()
        if isinstance(at, tuple):
            todo += [at[1][b] for b in sorted(at[1], reverse=True)]
        else:
            out += at
    return out


def deep_shallow_sort(strings: list[bytes], shallow: int = SHALLOW) -> list[int]:
    """Indices of the strings in byte order."""
    out: list[int] = []
    todo = [(list(range(len(strings))), 0)]
    while todo:
        group, depth = todo.pop()
        if len(group) < 2:
            out += group
        elif depth >= shallow:
            out += _blind_trie(strings, group)
        else:
            keys = [strings[i][depth:depth + 8] for i in group]
            pivot = keys[len(keys) // 2]
            less = [i for i, k in zip(group, keys) if k < pivot]
            same = [i for i, k in zip(group, keys) if k == pivot]
            more = [i for i, k in zip(group, keys) if k > pivot]
            # A pivot that ends here leaves nothing to compare.
            todo += [(more, depth), (same, depth + 8 if len(pivot) == 8 else shallow), (less, depth)]
    return out


class _Order:
    """Sorted strings that can tell which of them share a prefix of any length."""

    def __init__(self, strings: list[bytes]):
        order = deep_shallow_sort(strings)
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))
        self.shared = np.array([-1] + [common_prefix(strings[a], strings[b]) for a, b in zip(order, order[1:])])

    def classes(self, depth: int) -> np.ndarray:
        return np.cumsum(self.shared < depth)[self.place]


def match_strings(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Spans of bytes under strings of ``length`` that start twice or more in the packed runs."""
    at, n = rows["at"].to_numpy(), rows["n"].to_numpy()
    after = _Order([p[a:a + length] for p, a in zip(rows["packed"], at)])
    before = _Order([p[:a][::-1] for p, a in zip(rows["packed"], at)])
    row, offset = [], []
    for left in range(int(at.max()) + 1):  # a window starts so many bytes before its anchor
        here = np.flatnonzero((at >= left) & (at - left < n))
        both = before.classes(left)[here] * (len(rows) + 1) + after.classes(length - left)[here]
        _, group, count = np.unique(both, return_inverse=True, return_counts=True)
        found = here[count[group] > 1]
        row.append(found)
        offset.append(at[found] - left)
    rows_found, offsets = np.concatenate(row), np.concatenate(offset)
    order = np.lexsort((offsets, rows_found))
    return flagged_spans(rows, np.ones(len(order), bool), rows_found[order], offsets[order], length)


def split_bytes(raw: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
    places = np.arange(len(raw) + 1)
    return raw, places[:-1], places[1:]


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, gram: int = 100, crowd: int = CROWD) -> DataFrame:
    """Rows (doc_id, n_bytes, n_removed, n_spans, kept) for (doc_id, text) rows.

    A byte of the UTF-8 text goes if a string of ``length`` bytes over it also starts
    anywhere else, in the same text too. ``kept`` (binary) has the other bytes; a cut may
    fall inside a character. Shorter, null and empty texts lose nothing. All rows stay;
    repeated rows are copies of each other.
    """
    unit = Unit(length, min(gram, length), split_bytes)

    @F.pandas_udf("struct<n_bytes: bigint, n_removed: bigint, n_spans: bigint, kept: binary>")
    def keep(texts: pd.Series, copies: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, n, found in zip(texts, copies, spans):
            raw = np.frombuffer((text or "").encode(), np.uint8)
            gone = covered(len(raw), found, n, length)
            runs = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
            out.append((len(raw), int(gone.sum()), runs, raw[~gone].tobytes()))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    found = with_repeats(docs.select("doc_id", "text"), unit, lambda rows: match_strings(rows, length), crowd)
    return found.select("doc_id", keep("text", "copies", "spans").alias("k")).select("doc_id", "k.*")


def document_repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without 400-byte strings that occur elsewhere."""
    kept = remove_repeated_strings(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


ship_by_value(sys.modules[__name__])
