"""Spelling variants: rare words grouped with the common word one edit away.

Near words are found through pivotal bigrams. Of each word's bigrams the rarest three make
its prefix, and two of them that don't overlap are its pivots. One edit spoils at most one
pivot, so two near words share a pivot of the one whose prefix ends earlier in the order of
rarity, and it lies in the other's prefix. All text on one side of that bigram is equal in
both words, and so is one half of the rest: this limits the bigram's position and keeps the
entries of the index short.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrail.functions.shipping import ship_by_value
from payrail.session import ensure_checkpoint_dir

LETTERS = r"([A-Za-zÀ-ÿ]+)"
MIN_LENGTH = 5  # gives at least four bigrams
MIN_COUNT = 3
RATIO = 2  # a word's form is at least this many times as frequent


def letter_runs(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, word): every run of Latin letters, A to Z in lower case. Null texts have none."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(LETTERS))).alias("word"))


def count_words(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Rows (word, n) of the words that are long and frequent enough."""
    if min_length < 4:
        raise ValueError("min_length must be 4 or more: a word needs three bigrams")
    return (words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


def pivots(costs: list[int], places: list[int]) -> tuple[int, int]:
    """The two cheapest bigrams of ``places`` (ascending) that don't overlap.

    ``first`` is the cheapest one that ends before the current place begins.
    """
    best, first, ahead = None, None, 0
    for place in places:
        while places[ahead] <= place - 2:
            if first is None or costs[places[ahead]] < costs[first]:
                first = places[ahead]
            ahead += 1
        if first is not None:
            total = costs[first] + costs[place]
            if best is None or total < best[0]:
                best = total, first, place
    return best[1], best[2]


def side_keys(word: str, end: int, length: int) -> list[str]:
    """What ``word`` shares with a near word of ``length`` whose edit comes after the first ``end`` letters.

    If these are less than half of the word, either the first or the last half of the rest is
    shared, too.
    """
    if 2 * end >= length:
        return [f"{end} {word[:end]}"]
    half = (length - end) // 2
    return [f"{end} {word[:end + half]}", f"{end} {word[:end]} {word[end + half - length:]}"]


def index_keys(word: str, rank: dict[str, int]) -> set[tuple[bool, str]]:
    """Entries (is_pivot, key) of a word; pivots ask for a word of any length, prefixes answer."""
    n = len(word)
    costs = [rank[word[i:i + 2]] for i in range(n - 1)]
    limit = sorted(costs)[2]
    prefix = [i for i, cost in enumerate(costs) if cost <= limit]
    entries = set()
    for text, ends, sign in ((word, lambda i: i + 2, "<"), (word[::-1], lambda i: n - i, ">")):
        entries |= {(True, sign + key) for i in pivots(costs, prefix) for key in side_keys(text, ends(i), n)}
        entries |= {(False, sign + key) for i in prefix for other in (n - 1, n, n + 1)
                    for key in side_keys(text, ends(i), other)}
    return entries


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (a, b), each once, of distinct ``words`` that differ by exactly one edited code point."""
    # At most 90 x 90 bigrams of Latin letters, however many words there are.
    grams = F.explode(F.transform(F.sequence(F.lit(1), F.char_length("word") - 1), lambda i: F.substr("word", i, F.lit(2))))
    counted = words.select(grams.alias("gram")).groupBy("gram").count().orderBy("count", "gram").collect()
    rank = {row["gram"]: i for i, row in enumerate(counted)}

    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(word, *entry) for word in batch["word"] for entry in index_keys(word, rank)],
                               columns=["word", "is_pivot", "key"])

    index = words.select("word").mapInPandas(entries, "word string, is_pivot boolean, key string").select(
        "word", "is_pivot", F.xxhash64("key").alias("key"))  # keys that collide meet, but don't pass the test
    left = index.where("is_pivot").select("key", F.col("word").alias("a"))
    right = index.where("NOT is_pivot").select("key", F.col("word").alias("b"))
    close = left.join(right, "key").where(
        (F.col("a") != F.col("b")) & (F.abs(F.char_length("a") - F.char_length("b")) <= 1)
        & (F.levenshtein("a", "b", 1) == 1))
    return close.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _follow(forms: DataFrame, largest: int, ratio: int) -> DataFrame:
    """Rows (word, root): the last form of each word that has one.

    Frequencies grow by ``ratio`` with each form, which bounds the chain; each turn doubles
    the distance covered.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    steps = int(math.log(max(largest, 2), ratio)) + 1
    for _ in range(math.ceil(math.log2(steps)) + 1):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root")).checkpoint()
    return roots


def variant_forms(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """The form and root of every word of ``words`` (word, n; distinct).

    A word's form is the most frequent near word (the first in code-point order among equals),
    if it is at least ``ratio`` times as frequent as the word. ``root`` follows forms to the last.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more")
    ensure_checkpoint_dir(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    near = near_words(words).checkpoint()
    both = near.select(F.col("a").alias("word"), F.col("b").alias("near")).unionByName(
        near.select(F.col("b").alias("word"), F.col("a").alias("near")))
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = both.join(counts, "near").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("_best"))
    is_form = -F.col("_best.order") >= ratio * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("_best.near")).alias("form"),
        F.when(is_form, -F.col("_best.order")).alias("form_n")).checkpoint()
    largest = found.agg(F.max("n")).first()[0] or 1
    roots = _follow(found.where("form IS NOT NULL"), largest, ratio)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forms and roots of the words in all documents."""
    return variant_forms(count_words(letter_runs(spark.read.parquet(f"{base_dir}/documents.parquet"))))


ship_by_value(sys.modules[__name__])
