"""How likely texts are under a probabilistic suffix tree of words.

The root holds the counts of every word. Longer contexts are sequences of words; one is
retained if its next-word distribution tells enough that the distribution of its longest
retained suffix doesn't. A word is scored in the state of the longest retained context
before it; what that state hasn't seen falls back to shorter ones.

The tree grows with the corpus, so it is never in one place. Texts are kept in chunks.
For the root and for contexts too common for one task, each chunk asks for sums over all
chunks: how often its own words and sequences occur, and how much its own contexts tell.
Every other occurrence of a word travels once, to the place of the context before it, where
the whole branch below that context is grown and the occurrence is scored. This is done for
one share of the contexts after the other, so that only a share of the words is on disk at once.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import count, repeat
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from payrail.functions.shipping import ship_by_value
from payrail.session import ensure_checkpoint_dir, shuffles_removed

END = b""  # one after every text; also what comes before its first word
MIN_CONTEXT = 10  # times a context occurs at least: fewer give no distribution to test
MIN_NEXT = 2  # times a word follows a context at least; the others share what is left
COMMON = 1 << 19  # times a context occurs at most for its branch to be grown in one task
REACH = 2  # words by which a branch grows beyond its first context
DISCOUNT = 0.5
SPARE_BITS = 14  # of a sequence's key beside those that count the corpus: one key in 16,000 is shared
CHUNK_BYTES = 9 << 20
SHARES = 3  # of the contexts, whose branches are grown one share at a time
_NEXT, _BEFORE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)  # odd factors: a key times one, plus a word's
_LOG_STEPS = 4096  # a log10 probability travels in steps of one in so many, rounded down

Table = tuple[np.ndarray, np.ndarray]  # sorted distinct keys; rows of values, a column for each key

_TEXTS = "chunk bigint, doc_id array<string>, learned array<boolean>, lengths binary, ids binary"
_CUT, _CHUNK = f"{_TEXTS}, words binary, n_learned bigint", f"{_TEXTS}, times binary, numbers binary, distinct bigint"
_ASKED = "chunk bigint, part int, bucket int, keys binary, sums binary"
_ANSWER = "chunk bigint, part int, bucket int, sums binary, distinct bigint"
_SENT = "chunk bigint, bucket int, keys binary, sizes binary, values binary, logs binary"
_GAINS = "chunk bigint, bucket int, part int, sums binary"
_SCORES = ("doc_id string, learned boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
           "base_score double, score double")


def _tokens(text: str | None) -> list[bytes]:
    """A-Z lower-cased, words (UTF-8) between ASCII white space, then the end."""
    return [*(text or "").encode().lower().split(), END]


def _rounded(values: np.ndarray) -> np.ndarray:
    """Counts (the first row) as they are, other sums to seven digits: their last bytes pack to nothing."""
    return np.concatenate([values[:1], values[1:].astype(np.float32)])


def _pack(values: np.ndarray) -> bytes:
    """Compressed, first bytes first: they are mostly alike."""
    planes = np.ascontiguousarray(values).reshape(-1).view(np.uint8).reshape(-1, values.itemsize).T
    return values.size.to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    n, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], n * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).reshape(-1).view(kind)


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Chunks of texts as numbers of their words, the most frequent first, equally frequent ones by hash: they pack better."""
    number = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for _, rows in batch.groupby(batch["size"].cumsum() // CHUNK_BYTES):
            known: defaultdict[bytes, int] = defaultdict(count().__next__)
            texts = [np.fromiter(map(known.__getitem__, t), np.int32, len(t)) for t in map(_tokens, rows["text"])]
            ids, words = np.concatenate(texts), np.fromiter(map(xxh64_intdigest, known, repeat(42)), np.uint64, len(known))
            order = np.lexsort((words, -np.bincount(ids)))
            rank = np.empty(len(order), np.int32)
            rank[order] = np.arange(len(order), dtype=np.int32)
            yield pd.DataFrame({"chunk": [next(number)], "doc_id": [rows["doc_id"].tolist()], "learned": [rows["learned"].tolist()],
                                "lengths": [_pack(np.array([len(t) for t in texts]))], "words": [_pack(words[order])],
                                "ids": [_pack(rank[ids])], "n_learned": [sum(len(t) for t, use in zip(texts, rows["learned"]) if use)]})


def _retained(n: np.ndarray, n_seen: np.ndarray, different: np.ndarray, covered: np.ndarray, gain: np.ndarray,
              ) -> tuple[np.ndarray, np.ndarray]:
    """Which contexts are worth their parameters, and what each leaves to the shorter one (natural log).

    ``n``: times the context occurs; of its next words seen often enough: ``n_seen`` times
    in all, ``different`` ones, with ``covered`` of the shorter context's probability.
    """
    backoff = np.log((1 - (n_seen - DISCOUNT * different) / n) / np.maximum(1 - covered, 1e-9))
    return gain + (n - n_seen) * backoff > different * np.log(n) / 2, backoff


@dataclass
class _Chunk:
    """A chunk's words as far as the answers so far tell; one value for each word of its texts."""

    asked: list[Table]
    lengths: np.ndarray
    known: np.ndarray | None = None
    base: np.ndarray | None = None
    logs: np.ndarray | None = None
    times: np.ndarray | None = None
    numbers: np.ndarray | None = None
    place: np.ndarray | None = None  # in its text
    travels: list[tuple[int, np.ndarray, np.ndarray]] = field(default_factory=list)  # context's length, words, keys


def _received(answers: pd.DataFrame, turn: int, part: int, height: int) -> np.ndarray:
    """All sums for one table of one turn, in the order of its keys."""
    got = answers[(answers["turn"] == turn) & (answers["part"] == part)].sort_values("bucket")
    return np.concatenate([np.empty((height, 0)), *(_unpack(s, np.float64).reshape(height, -1) for s in got["sums"])], axis=1)


def _count_words(chunk: pd.Series) -> list[Table]:
    words, ids = _unpack(chunk["words"], np.uint64), _unpack(chunk["ids"], np.int32)
    order = np.argsort(words)
    learned = np.repeat(np.array(chunk["learned"], float), _unpack(chunk["lengths"], np.int64))
    return [(words[order], np.bincount(ids, learned, len(words))[order][None])]


def _number_words(rows: pd.DataFrame, answer: pd.DataFrame) -> pd.DataFrame:
    """A chunk with its words' counts and numbers in the corpus in place of the words."""
    order = np.argsort(_unpack(rows["words"].iat[0], np.uint64))
    values = np.empty((2, len(order)))
    values[:, order] = _received(answer.assign(turn=0), 0, 0, 2)
    return rows.drop(columns=["words", "n_learned"]).assign(
        times=[_pack(values[0].astype(np.int64))], numbers=[_pack(values[1].astype(np.int32))], distinct=answer["distinct"].sum())


def _go_on(chunk: pd.Series, answers: pd.DataFrame, turns: int, total: int, distinct: int, common: int) -> _Chunk:
    """What is known, and asked next, after the answers of ``turns`` turns."""
    ids, lengths = _unpack(chunk["ids"], np.int32), _unpack(chunk["lengths"], np.int64)
    times, numbers = _unpack(chunk["times"], np.int64), _unpack(chunk["numbers"], np.int32)
    learned = np.repeat(np.array(chunk["learned"], float), lengths)
    unused = max(64 - SPARE_BITS - total.bit_length(), 0)
    exact = np.uint64((1 << 64) - (1 << unused))  # fewer bits travel in fewer bytes

    def table(keys: np.ndarray, at: np.ndarray) -> tuple[Table, np.ndarray]:
        found, of = np.unique(keys & exact, return_inverse=True)
        return (found, np.bincount(of, learned[at], len(found))[None]), of

    keys = numbers.astype(np.uint64) * _NEXT
    last = ((keys ^ keys >> np.uint64(32)) * _BEFORE)[ids]
    base = (np.log10(times + 1) - np.log10(total + distinct + 1))[ids]
    logs = base.copy()
    place = np.arange(len(ids)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    state = _Chunk([], lengths, times[ids] > 0, base, logs, times[ids], numbers[ids], place)
    # Before a text's first word comes an end: that of the text before, or the chunk's last.
    context, n_context, turn, length = np.roll(last, 1), np.roll(state.times, 1), 0, 1
    while True:
        few = np.flatnonzero((n_context >= MIN_CONTEXT) & (n_context <= common))
        state.travels.append((length, few, context[few] & exact))
        many = np.flatnonzero(n_context > common)
        reaches = place[many] >= length  # no context reaches back over the end of a text
        further = many[reaches]
        longer = context * _BEFORE + np.roll(last, length + 1)
        pairs, pair = table((context * _NEXT + last)[many], many)
        contexts, of_longer = table(longer[further], further)
        state.asked = [pairs, contexts]
        if turn == turns:
            return state
        seen, n_longer = _received(answers, turn, 0, 1)[0][pair], _received(answers, turn, 1, 1)[0][of_longer]
        # What each context tells. A sequence's share in this chunk adds its share of the sum.
        found, of = np.unique(context[many] & exact, return_inverse=True)
        known = seen >= MIN_NEXT
        own, shorter = np.where(known, learned[many], 0.0), 10 ** logs[many]
        inner = np.where(known, (seen - DISCOUNT) / n_context[many], 1.0)
        state.asked = [(found, np.stack([np.bincount(of, x, len(found)) for x in (
            own, own / np.maximum(seen, 1), own / np.maximum(seen, 1) * shorter, own * np.log(inner / shorter))]))]
        if turn + 1 == turns:
            return state
        in_all = np.ones(len(found))
        in_all[of] = n_context[many]
        retained, backoff = _retained(in_all, *_received(answers, turn + 1, 0, 4))
        logs[many] = np.where(retained[of], np.where(known, np.log10(inner), logs[many] + backoff[of] / np.log(10)), logs[many])
        n_context = np.zeros(len(ids))
        n_context[further] = np.where(retained[of][reaches], n_longer, 0)
        context, turn, length = longer, turn + 2, length + 1


def _cuts(keys: np.ndarray, buckets: int) -> list[tuple[int, int, int]]:
    """(bucket, from, to) of sorted keys cut into equal ranges; empty ones are left out."""
    edges = np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)
    cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
    return [(b, i, j) for b, (i, j) in enumerate(zip(cuts, cuts[1:])) if i < j]


def _deal(chunk: int, asked: list[Table], buckets: int) -> pd.DataFrame:
    rows = [(chunk, part, b, _pack(keys[i:j]), _pack(_rounded(values[:, i:j])))
            for part, (keys, values) in enumerate(asked) for b, i, j in _cuts(keys, buckets)]
    return pd.DataFrame(rows, columns=["chunk", "part", "bucket", "keys", "sums"])


def _add_up(buckets: int, numbered: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Sums over all chunks for one range of keys, sent back to each chunk in its order.

    ``numbered``: with a number for each key, from 1, small for frequent ones. The rarest of over two billion share one.
    """
    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        keys = [_unpack(k, np.uint64) for k in rows["keys"]]
        values = np.concatenate([_unpack(s, np.float64).reshape(-1, len(k)) for s, k in zip(rows["sums"], keys)], axis=1)
        found, at = np.unique(np.concatenate(keys), return_inverse=True)
        sums = _rounded(np.stack([np.bincount(at, v, len(found)) for v in values]))
        if numbered:
            numbers = np.empty(len(found))
            numbers[np.argsort(-sums[0], kind="stable")] = np.arange(len(found)) * buckets + rows["bucket"].iat[0] + 1
            sums = np.stack([sums[0], np.minimum(numbers, (1 << 31) - 1)])
        own = np.split(at, np.cumsum([len(k) for k in keys])[:-1])
        first = np.arange(len(rows)) == 0
        return rows[["chunk", "part", "bucket"]].assign(sums=[_pack(sums[:, i]) for i in own],
                                                        distinct=first * int((sums[0] > 0).sum()))

    return add_up


def _send(chunk: pd.Series, state: _Chunk, buckets: int, share: int) -> pd.DataFrame:
    """Each word with a context of this share that is not too common, on its way to that context's place."""
    at, keys = (np.concatenate(x) for x in zip(*[t[1:] for t in state.travels]))
    length = np.repeat([t[0] for t in state.travels], [len(t[1]) for t in state.travels])
    now = (keys >> np.uint64(32)) * np.uint64(SHARES) >> np.uint64(32) == share
    at, keys, length = at[now], keys[now], length[now]
    word = np.where(state.times >= MIN_NEXT, state.numbers, 0)  # 0: too rare to tell apart
    order = np.lexsort((word[at], keys))
    at, keys, length = at[order], keys[order], length[order]
    text = np.repeat(np.arange(len(state.lengths)) * 2 + np.array(chunk["learned"], int), state.lengths)
    values, reaches = [text[at], word[at]], np.ones(len(at), bool)
    for k in range(REACH):  # back to the end before the text, or to a word too rare for any context
        before = at - length - k - 1
        reaches &= (state.place[at] >= length + k) & (state.times[before] >= MIN_CONTEXT)
        values.append(np.where(reaches, state.numbers[before], 0))
    values = np.stack(values).astype(np.int32)
    logs = np.minimum(np.ceil(-state.logs[at] * _LOG_STEPS), (1 << 16) - 1).astype(np.uint16)
    rows = []
    for b, i, j in _cuts(keys, buckets):
        found, sizes = np.unique(keys[i:j], return_counts=True)
        rows.append((chunk["chunk"], b, _pack(found), _pack(sizes), _pack(values[:, i:j]), _pack(logs[i:j])))
    return pd.DataFrame(rows, columns=["chunk", "bucket", "keys", "sizes", "values", "logs"])


def _grow(rows: pd.DataFrame) -> pd.DataFrame:
    """Grow the branches of all contexts of one range; what each text gains in them goes back to its chunk."""
    keys = np.concatenate([np.repeat(_unpack(k, np.uint64), _unpack(s, np.int64)) for k, s in zip(rows["keys"], rows["sizes"])])
    values = [_unpack(v, np.int32).reshape(REACH + 2, -1) for v in rows["values"]]
    ends = np.cumsum([v.shape[1] for v in values])[:-1]
    text, word, *before = np.concatenate(values, axis=1)
    shorter = np.concatenate([_unpack(x, np.uint16) for x in rows["logs"]]) * (-np.log(10) / _LOG_STEPS)
    logs, at = shorter.copy(), np.arange(len(keys))
    for back in [*before, None]:
        _, of = np.unique(keys, return_inverse=True)
        times = np.bincount(of, text[at] & 1)
        enough = times[of] >= MIN_CONTEXT
        at, of = at[enough], of[enough]
        if not len(at):
            break
        _, first, pair = np.unique(of << 32 | word[at], return_index=True, return_inverse=True)
        seen = np.bincount(pair, text[at] & 1)
        known, context, n = (seen >= MIN_NEXT) & (word[at[first]] > 0), of[first], np.maximum(times[of[first]], 1)
        inner = np.log(np.where(known, seen - DISCOUNT, 1) / n)
        told = [np.bincount(context, np.where(known, x, 0), len(times)) for x in (
            seen, 1, np.exp(logs[at[first]]), seen * (inner - logs[at[first]]))]
        retained, backoff = _retained(np.maximum(times, 1), *told)
        grown = retained[of]
        at, of, pair = at[grown], of[grown], pair[grown]
        logs[at] = np.where(known[pair], inner[pair], logs[at] + backoff[of])
        if back is not None:
            reaches = back[at] > 0
            at = at[reaches]
            keys = of[reaches] << 32 | back[at]
    gains = zip(np.split(text >> 1, ends), np.split((logs - shorter) / np.log(10), ends))
    return rows[["chunk", "bucket"]].assign(part=0, sums=[_pack(np.bincount(t, g).astype(np.float32)) for t, g in gains])


def _add_gains(rows: pd.DataFrame) -> pd.DataFrame:
    """What each text of a chunk gains in all places; texts after the last that gains are left out."""
    gains = [_unpack(s, np.float32) for s in rows["sums"]]
    total = np.zeros(max(map(len, gains)))
    for gain in gains:
        total[:len(gain)] += gain
    return rows[["chunk", "bucket"]][:1].assign(part=0, sums=[_pack(total)])


def _scores(chunk: pd.Series, state: _Chunk, gains: pd.Series, total: int) -> pd.DataFrame:
    starts = np.cumsum(state.lengths) - state.lengths
    known, base, logs = (np.add.reduceat(x, starts, dtype=float) for x in (state.known, state.base, state.logs))
    for packed in gains:
        gain = _unpack(packed, np.float64)
        logs[:len(gain)] += gain
    return pd.DataFrame({"doc_id": chunk["doc_id"], "learned": chunk["learned"], "n_tokens": state.lengths,
                         "n_known": known.astype(int), "train_tokens": total, "base_score": base, "score": logs})


def _store(chunks: DataFrame, parts: int) -> tuple[str, DataFrame]:
    """Chunks as a new table dealt by their number, so that they never travel to their answers."""
    name = f"text_chunks_{uuid4().hex}"
    chunks.write.bucketBy(parts, "chunk").saveAsTable(name)
    return name, chunks.sparkSession.table(name)


def score_texts(docs: DataFrame, learn: Column, common: int = COMMON) -> DataFrame:
    """Learn from the rows where ``learn`` holds and score all (doc_id, text) rows.

    Returns doc_id, learned, n_tokens, n_known (words that occur in what was learned),
    train_tokens, base_score (root counts plus one alone) and score, both log10
    probabilities of the whole text. Null texts are empty: only their end is scored.
    Repeated rows are learned and scored one by one. Contexts grow by a word at a time while they
    are retained: those that occur over ``common`` times to any length, others by ``REACH`` words more.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    with shuffles_removed(spark):
        texts = docs.select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"),
                            F.coalesce(learn, F.lit(True)).alias("learned")).withColumn("size", F.octet_length("text"))
        parts = 2 * ((texts.agg(F.sum("size")).first()[0] or 0) // CHUNK_BYTES) + 8
        name, cut = _store(texts.mapInPandas(_cut, _CUT), parts)
        n_chunks, total = cut.agg(F.count("*"), F.coalesce(F.sum("n_learned"), F.lit(0))).first()
        buckets, places = n_chunks // 8 + 1, 2 * n_chunks + 1

        def begin(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for _, chunk in batch.iterrows():
                    yield _deal(chunk["chunk"], _count_words(chunk), buckets)

        counted = cut.mapInPandas(begin, _ASKED).groupBy("part", "bucket").applyInPandas(_add_up(buckets, numbered=True), _ANSWER)
        answers_name, counted = _store(counted.repartition(parts, "chunk"), parts)  # what was asked leaves the disk
        _, chunks = _store(cut.groupBy("chunk").cogroup(counted.groupBy("chunk")).applyInPandas(_number_words, _CHUNK), parts)
        distinct = chunks.agg(F.sum("distinct")).first()[0] or 0
        for table in (name, answers_name):
            spark.sql(f"DROP TABLE {table}")  # made above, and replaced

        def answered(then: Callable[[pd.Series, _Chunk, pd.DataFrame], pd.DataFrame], schema: str, *gains: DataFrame) -> DataFrame:
            turns = len(answers)
            so_far = reduce(DataFrame.union, [a.select("chunk", F.lit(t).alias("turn"), "part", "bucket", "sums")
                                              for t, a in enumerate([*answers, *gains])], nothing)

            def go_on(rows: pd.DataFrame, got: pd.DataFrame) -> pd.DataFrame:
                return then(rows.iloc[0], _go_on(rows.iloc[0], got, turns, total, distinct, common), got[got["turn"] == turns])

            return chunks.groupBy("chunk").cogroup(so_far.groupBy("chunk")).applyInPandas(go_on, schema)

        answers: list[DataFrame] = []
        nothing = spark.createDataFrame([], "chunk bigint, turn int, part int, bucket int, sums binary")
        while True:
            asked = answered(lambda chunk, state, _: _deal(chunk["chunk"], state.asked, buckets), _ASKED)
            answer = asked.groupBy("part", "bucket").applyInPandas(_add_up(buckets, numbered=False), _ANSWER).checkpoint()
            if answer.isEmpty():
                break
            answers.append(answer)
        gains = f"text_gains_{uuid4().hex}"
        for share in range(SHARES):
            sent = answered(lambda chunk, state, _: _send(chunk, state, places, share), _SENT)
            grown = sent.groupBy("bucket").applyInPandas(_grow, _GAINS).groupBy("chunk").applyInPandas(_add_gains, _GAINS)
            grown.write.mode("append").saveAsTable(gains)
    scored = answered(lambda chunk, state, got: _scores(chunk, state, got["sums"], total), _SCORES, spark.table(gains))
    return scored.withColumn("doc_id", F.col("doc_id").cast("bigint"))


def document_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document; a seventh of them is held out from learning."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    scored = score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 != 2)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


ship_by_value(sys.modules[__name__])
