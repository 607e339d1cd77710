"""Toxicity scores from class-conditional Kneser-Ney models.

Two bigram models, one of toxic and one of ordinary documents, share the counts that
they back off to, so an expression that neither class shows often enough speaks for
neither. A document's score compares the two log-likelihoods per word.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from payrail.functions.shipping import ship_by_value

DEVIATIONS = 3.0
THRESHOLD = 0.3
_WORD = re.compile(r"[^\W\d_]+")


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


@dataclass
class ToxicityModel:
    """Log ratios of the toxic to the ordinary model, and what maps them to 0..1.

    ``pairs`` holds seen word pairs, ``contexts`` the backoff weight after a word and
    ``words`` the single words; ``unseen`` stands for every other word.
    """

    pairs: dict[str, float]
    contexts: dict[str, float]
    words: dict[str, float]
    unseen: float
    slope: float = 1.0
    offset: float = 0.0

    def ratio(self, text: str | None) -> float:
        """Difference of the log-likelihoods per word; 0 without words."""
        words = _words(text)
        if not words:
            return 0.0
        pairs, contexts, single, unseen = self.pairs, self.contexts, self.words, self.unseen
        total, before = 0.0, ""
        for w in words:
            pair = pairs.get(f"{before} {w}")
            total += contexts.get(before, 0.0) + single.get(w, unseen) if pair is None else pair
            before = w
        return total / len(words)

    def score(self, ratios: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * ratios + self.offset, -30, 30)))


def _find_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every word with the word before it and a hash of the three words before it."""
    for batch in batches:
        for toxic, texts in batch.groupby("toxic")["text"]:
            found: set[tuple[int, str, str]] = set()
            for text in texts:
                w = _words(text)
                keys = (xxh64_intdigest(" ".join(k)) >> 1 for k in zip(["", "", "", *w], ["", "", *w], ["", *w]))
                found.update(zip(keys, ["", *w], w))
            yield pd.DataFrame(list(found), columns=["context", "before", "word"]).assign(
                t=int(toxic), o=int(not toxic))


def _fit_ratios(labelled: DataFrame) -> ToxicityModel | None:
    """Both models from (text, toxic) rows, or None if a class has no words.

    Words and word pairs count once for each different context of three words before
    them, so copies of a document and repeated lines weigh no more than one.

    A class keeps of a count what exceeds the count to expect from the shared ones by
    ``DEVIATIONS`` standard deviations. The rest is the discount: its weight goes to the
    shared backoff, the continuation counts of both classes.
    """
    counts = (labelled.mapInPandas(_find_contexts, "context bigint, before string, word string, t int, o int")
              .groupBy("context", "before", "word").agg(F.max("t").alias("t"), F.max("o").alias("o"))
              .groupBy("before", "word").agg(F.sum("t").alias("t"), F.sum("o").alias("o"))
              .checkpoint())
    total = counts.agg(F.sum("t").alias("t"), F.sum("o").alias("o"), F.sum(F.col("t") + F.col("o")).alias("all")).first()
    if not total["t"] or not total["o"]:
        return None

    def kept(count: str, all_t: Column, all_o: Column) -> Column:
        """The share of the class's words that it keeps for a word (pair)."""
        own = all_t if count == "t" else all_o
        expected = (F.col("t") + F.col("o")) * own / (all_t + all_o)
        return F.greatest(F.col(count) - expected - DEVIATIONS * F.sqrt(expected + 1), F.lit(0.0)) / own

    n_t, n_o = F.lit(float(total["t"])), F.lit(float(total["o"]))
    words = (counts.groupBy("word").agg(F.sum("t").alias("t"), F.sum("o").alias("o"))
             .select("word", ((F.col("t") + F.col("o")) / total["all"]).alias("shared"),
                     kept("t", n_t, n_o).alias("p_t"), kept("o", n_t, n_o).alias("p_o"))
             .where("p_t + p_o > 0").collect())
    free_t, free_o = 1 - sum(r["p_t"] for r in words), 1 - sum(r["p_o"] for r in words)
    single = {r["word"]: log((r["p_t"] + free_t * r["shared"]) / (r["p_o"] + free_o * r["shared"])) for r in words}
    unseen = log(free_t / free_o)

    after = counts.groupBy("before").agg(F.sum("t").alias("v_t"), F.sum("o").alias("v_o")).where("v_t > 0 and v_o > 0")
    pairs = (counts.join(after, "before")
             .select("before", "word", kept("t", F.col("v_t"), F.col("v_o")).alias("p_t"),
                     kept("o", F.col("v_t"), F.col("v_o")).alias("p_o"),
                     ((F.col("t") + F.col("o")) / (F.col("v_t") + F.col("v_o"))).alias("shared"))
             .where("p_t + p_o > 0").collect())
    free: dict[str, list[float]] = {}
    for r in pairs:
        left = free.setdefault(r["before"], [1.0, 1.0])
        left[0] -= r["p_t"]
        left[1] -= r["p_o"]
    seen = {}
    for r in pairs:
        (f_t, f_o), w = free[r["before"]], exp(single.get(r["word"], unseen))
        seen[f"{r['before']} {r['word']}"] = log((r["p_t"] + f_t * r["shared"] * w) / (r["p_o"] + f_o * r["shared"]))
    return ToxicityModel(seen, {v: log(t / o) for v, (t, o) in free.items()}, single, unseen)


def _calibrate(ratios: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps that never raise the damped loss."""
    centre, scale = float(np.mean(ratios)), max(float(np.std(ratios)), 1e-9)
    x, damp = np.column_stack(((ratios - centre) / scale, np.ones(len(ratios)))), np.diag([1e-2, 1e-2])

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float(np.sum(np.logaddexp(0, z) - toxic * z) + w @ damp @ w / 2)

    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + damp, x.T @ (p - toxic) + damp @ w)
        while np.abs(step).max() > 1e-6 and loss(w - step) > loss(w):
            step = step / 2
        w = w - step
    return float(w[0] / scale), float(w[1] - w[0] * centre / scale)


def fit_toxicity(labelled: DataFrame, max_documents: int = 15_000) -> ToxicityModel:
    """Fit on (doc_id, text, toxic) rows, from at most about ``max_documents`` of them.

    The sample is drawn by a hash of doc_id, so reruns agree. Two thirds train the models,
    the rest maps ratios to probabilities. Rows without a label are left out. If the
    sample lacks a class, every document gets the share of toxic rows as its score.
    """
    labelled = labelled.where("toxic is not null").select(
        F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"),
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("sample")), 11).alias("draw"))
    n = labelled.count()
    sample = labelled.where(F.col("draw") < int((1 << 53) * min(1.0, max_documents / max(n, 1))))
    model = _fit_ratios(sample.where("draw % 3 != 0").select("text", "toxic"))
    held = sample.where("draw % 3 = 0").select("text", "toxic")
    share = sample.agg(F.avg("toxic")).first()[0] or 0.0
    prior = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    if model is None:
        return ToxicityModel({}, {}, {}, 0.0, 0.0, prior)
    pairs = np.array([(r["ratio"], r["toxic"]) for r in _with_ratio(held, model).select("ratio", "toxic").collect()])
    if len(pairs) and 0 < pairs[:, 1].mean() < 1:
        model.slope, model.offset = _calibrate(pairs[:, 0], pairs[:, 1])
    else:
        model.slope, model.offset = 10.0, prior
    return model


def _with_ratio(df: DataFrame, model: ToxicityModel) -> DataFrame:
    # Plain values: a broadcast object of this module's class would need the package on executors.
    shared = df.sparkSession.sparkContext.broadcast(vars(model))

    @F.pandas_udf("double")
    def ratio(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = ToxicityModel(**shared.value)
        for texts in batches:
            yield pd.Series([known.ratio(t) for t in texts], dtype="float64")

    return df.withColumn("ratio", ratio("text"))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher: likelier toxic); null and empty texts get one too.

    All rows stay; a column named ``score`` or ``ratio`` is replaced.
    """
    scored = _with_ratio(docs.drop("score", "ratio"), model)
    z = F.greatest(F.lit(-30.0), F.least(F.lit(30.0), F.col("ratio") * model.slope + model.offset))
    return scored.withColumn("score", 1 / (1 + F.exp(-z))).drop("ratio")


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def _labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled documents outside the held-out quarter."""
    known = labels.where(~_held_out()).select("doc_id", "toxic")
    return docs.select("doc_id", "text").join(known, "doc_id")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    model = fit_toxicity(_labelled(docs, spark.read.parquet(f"{base_dir}/labels.parquet")))
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def keep_ordinary(docs: DataFrame, labelled_docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below the threshold, with their columns unchanged."""
    model = fit_toxicity(_labelled(labelled_docs, labels))
    rows = docs.select(F.struct("*").alias("row"), "text")  # its own columns may have any name
    return score_toxicity(rows, model).where(F.col("score") < THRESHOLD).select("row.*")


ship_by_value(sys.modules[__name__])
