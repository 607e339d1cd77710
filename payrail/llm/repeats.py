"""Windows of text that occur more than once: the frame shared by words and bytes.

Every window of a text has an anchor: the gram inside it with the smallest hash. Equal
windows have equal anchors, so only neighbouring windows around an anchor that occurs
again need a look. They travel as one packed string to the task of their anchor.

A common phrase may be the anchor of runs in a third of all texts. Such runs are cut into
pieces of windows that have the anchor at nearly the same place. What all windows of a
piece share is longer than the phrase, and its hash spreads the pieces over the tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from payrail.functions.shipping import ship_by_value
from payrail.session import ensure_checkpoint_dir

_FACTOR, _BLOCK = 0x9E3779B97F4A7C15, 1 << 22
_INVERSE = pow(_FACTOR, -1, 1 << 64)
CROWD = 10_000  # runs around one anchor that one task compares


def _powers(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each span, from one running sum."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_FACTOR, len(values)), out=sums[1:])
    return _mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, len(values) + 1)[starts])


def anchor_runs(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, last window and anchor of each run of windows with one anchor.

    Window i holds the grams i to i + width - 1; of equal hashes the leftmost counts.
    """
    firsts, anchors = [], []
    total = len(hashes) - width + 1
    for at in range(0, total, _BLOCK):
        part = hashes[at:at + _BLOCK + width - 1]
        low = (part & ~np.uint64((1 << 24) - 1)) | np.arange(len(part), dtype=np.uint64)
        have = 1
        while have < width:
            step = min(have, width - have)
            low = np.minimum(low[:-step], low[step:])
            have += step
        anchor = (low & np.uint64((1 << 24) - 1)).astype(np.int64) + at
        new = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
        firsts.append(new + at)
        anchors.append(anchor[new])
    if not firsts:
        return (np.zeros(0, np.int64),) * 3
    first = np.concatenate(firsts)
    return first, np.append(first[1:], total) - 1, np.concatenate(anchors)


@dataclass(frozen=True)
class Unit:
    """What a window counts: ``split`` gives a text's bytes and each unit's start and end there."""

    window: int
    gram: int
    split: Callable[[bytes], tuple[bytes, np.ndarray, np.ndarray]]


def _runs(text: str | None, unit: Unit) -> tuple:
    """Bytes, starts, ends, then the runs of the text with their anchors' hashes."""
    raw, starts, ends = unit.split((text or "").encode())
    n = len(starts) - unit.gram + 1
    if len(starts) < unit.window:
        return raw, starts, ends, *[np.zeros(0, np.int64)] * 4
    hashes = span_hashes(np.frombuffer(raw, np.uint8).astype(np.uint64) + np.uint64(1), starts[:n], ends[-n:])
    first, last, anchor = anchor_runs(hashes, unit.window - unit.gram + 1)
    return raw, starts, ends, first, last, anchor, hashes[anchor].view(np.int64)


def _pieces(first: int, last: int, anchor: int, window: int) -> Iterator[tuple[int, int, int, int]]:
    """Cut the windows first to last by the anchor's place in them.

    Yields each piece's first and last window and the start and end of what all windows
    with the anchor at these places share. Equal windows fall into equal pieces.
    """
    width = max(1, window // 4)
    for place in range((anchor - last) // width * width, anchor - first + 1, width):
        yield (max(first, anchor - place - width + 1), min(last, anchor - place),
               anchor - place, anchor - place - width + 1 + window)


def repeated_spans(docs: DataFrame, unit: Unit, compare: Callable[[pd.DataFrame], pd.DataFrame],
                   crowd: int = CROWD) -> DataFrame:
    """Rows (key, copies, spans) of the distinct texts in ``docs`` (doc_id, text, key).

    ``key`` is a hash of the text. ``compare`` gets packed runs (anchor, key, first, n, at,
    packed) with whole anchors and returns spans (key, start, end) that repeated windows
    cover. Of equal texts only one takes part; ``copies`` tells how many there are. Runs
    around an anchor with more than ``crowd`` of them are compared piece by piece.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    @F.pandas_udf("array<bigint>")
    def anchors(texts: pd.Series) -> pd.Series:
        return pd.Series([_runs(t, unit)[6] for t in texts])

    marked = docs.select("key", "doc_id", anchors("text").alias("anchors")).groupBy("key").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_id"), F.first("anchors").alias("anchors")).checkpoint()
    places = marked.select("key", F.posexplode("anchors").alias("run", "anchor"))
    # Spark splits a common key's rows only if both sides are shuffled for the join. Counts are not, as
    # they lie by anchor already; a join by the inverted anchor makes sure that they are.
    shared = places.groupBy("anchor").count().where("count > 1").select(F.bitwise_not("anchor").alias("inverted"), "count")
    crowded = F.collect_list(F.when(F.col("count") > crowd, F.col("run")))  # leaves out nulls
    chosen = (places.join(shared, F.bitwise_not("anchor") == F.col("inverted"))
              .groupBy("key").agg(F.collect_list("run").alias("runs"), crowded.alias("crowded"))
              .join(marked.select("key", "first_id"), "key"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text, runs, split in zip(batch["key"], batch["text"], batch["runs"], batch["crowded"]):
                raw, starts, ends, first, last, anchor, marks = _runs(text, unit)

                def packed(mark: int, a: int, b: int, at: int) -> tuple:
                    return mark, key, a, b - a + 1, at - a, raw[starts[a]:ends[b + unit.window - 1]]

                rows += [packed(marks[r], first[r], last[r], anchor[r]) for r in np.setdiff1d(runs, split)]
                for r in np.sort(split):
                    for a, b, start, end in _pieces(int(first[r]), int(last[r]), int(anchor[r]), unit.window):
                        mark = xxh64_intdigest(raw[starts[start]:ends[end - 1]]) - (1 << 63)
                        rows.append(packed(mark, a, b, int(anchor[r])))
            found = pd.DataFrame(rows, columns=["anchor", "key", "first", "n", "at", "packed"])
            # Equal runs are known to be repeated; one of them goes on to meet those of other batches.
            known = found[found.duplicated("packed", keep=False)]
            yield known.assign(anchor=known["key"], packed=None)
            yield found.drop_duplicates("packed")

    def compare_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [b for b in batches if len(b)]
        if rows:
            rows = pd.concat(rows, ignore_index=True)
            known = rows["packed"].isna()
            # Repeated rows of the table pack the same run twice.
            known, rows = rows[known], rows[~known].drop_duplicates(["key", "first"])
            # All windows of a run that occurs again are repeated; the others meet one of its kind.
            again = pd.concat([known, rows[rows.duplicated("packed", keep=False)]])
            yield pd.DataFrame({"key": again["key"], "start": again["first"],
                                "end": again["first"] + again["n"] + unit.window - 1})
            if len(rows):
                yield compare(rows.drop_duplicates("packed", ignore_index=True))

    texts = docs.join(chosen, "key").where("doc_id <=> first_id").select("key", "text", "runs", "crowded")
    packed = texts.mapInPandas(pack, "anchor bigint, key bigint, first bigint, n bigint, at bigint, packed binary")
    spans = packed.repartition("anchor").mapInPandas(compare_all, "key bigint, start bigint, end bigint")
    found = spans.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return marked.select("key", "copies").join(found, "key", "left").where("copies > 1 OR spans IS NOT NULL")


def flagged_spans(rows: pd.DataFrame, repeated: np.ndarray, row: np.ndarray, offset: np.ndarray, window: int) -> pd.DataFrame:
    """Spans under the repeated windows; ``row`` and ``offset`` tell each window's run and place in it, in order."""
    row, start = row[repeated], offset[repeated] + rows["first"].to_numpy()[row[repeated]]
    new = np.flatnonzero(np.concatenate(([True], (np.diff(row) != 0) | (np.diff(start) != 1)))) if len(row) else np.zeros(0, int)
    last = np.append(new[1:], len(row)) - 1 if len(row) else new
    return pd.DataFrame({"key": rows["key"].to_numpy()[row[new]], "start": start[new], "end": start[last] + window})


def covered(n: int, spans: np.ndarray | None, copies: float, window: int) -> np.ndarray:
    """Which of n units lie in a span; all of them if the text has copies and a window."""
    if copies > 1 and n >= window:
        return np.ones(n, bool)
    edges = np.zeros(n + 1, np.int64)
    for s in spans if spans is not None else ():
        edges[s["start"]] += 1
        edges[s["end"]] -= 1
    return np.cumsum(edges[:-1]) > 0


def with_repeats(docs: DataFrame, unit: Unit, compare: Callable[[pd.DataFrame], pd.DataFrame],
                 crowd: int = CROWD) -> DataFrame:
    """``docs`` (doc_id, text) with ``copies`` and ``spans``; both null where nothing repeats."""
    keyed = docs.withColumn("key", F.xxhash64(F.coalesce("text", F.lit(""))))
    return keyed.join(repeated_spans(keyed, unit, compare, crowd), "key", "left").drop("key")


ship_by_value(sys.modules[__name__])
