"""Corpus operators against brute-force versions on small made-up rows, odd ones included."""

import functools
import math
import random
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from payrail.llm import (chat, contamination, mixing, sharding, simhash, suffix_tree, suffixes, toxicity,
                         windows, winnowing)
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, source string, shard int, n_words string"


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["der", "the", "Naïve", "x", "über", "long" * 8, "a,b", "<|end|>"]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 5, 30, 80]))) for _ in range(40)]
    passage = " ".join(rng.choices(words, k=25))
    texts += [f"{t} {passage}\n{t}" for t in texts[:8]] + texts[:4] * 2
    return [None, None, "", " \t ", "x " * 3000, *texts]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "a", "b", "é"][i % 4], 9, "clash") for i, t in enumerate(made_up_texts())]
    rows += [rows[7], (None, "the x", None, None, None)]  # a repeated row and one without values
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def words_of(text):
    return (text or "").encode().split()


def without_repeats(sequences, size):
    """How many elements of each sequence lie under a run that starts anywhere else too."""
    seen = Counter(tuple(s[i:i + size]) for s in sequences for i in range(len(s) - size + 1))
    return [len({k for i in range(len(s) - size + 1) if seen[tuple(s[i:i + size])] > 1 for k in range(i, i + size)})
            for s in sequences]


def test_shards_are_balanced_gapless_and_keep_all_rows(docs, nothing):
    rows = sharding.shard_documents(docs, 4).collect()
    assert len(rows) == docs.count() and rows[0].__fields__.count("shard") == 1
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(nothing, 4).count() == 0


def test_hot_key_is_subdivided(spark):
    same = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.col("id").cast("string"))
                                    .otherwise(F.lit("same")).alias("text"))
    sizes = Counter(r["shard"] for r in sharding.shard_documents(same, 8).collect())
    assert max(sizes.values()) < 1.15 * 4000 / 8


def test_near_duplicates_equal_brute_force(docs, nothing):
    rows = docs.select("doc_id", "text").collect()

    def print_of(text):
        w = (text or "").encode().lower().split()
        hashes = [xxh64_intdigest(b" ".join(w[i:i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [print_of(r["text"]) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints):
            if (a ^ b).bit_count() <= 3 and group[i] != group[j]:
                group = [group[i] if g == group[j] else g for g in group]
    smallest = {g: min((r["doc_id"] for r, k in zip(rows, group) if k == g and r["doc_id"] is not None), default=None)
                for g in set(group)}
    want = Counter((r["doc_id"], p if p < 1 << 63 else p - (1 << 64), smallest[g]) for r, p, g in zip(rows, prints, group))
    assert Counter(map(tuple, simhash.near_duplicates(docs).collect())) == want
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert simhash.near_duplicates(nothing).count() == 0


def test_anchors_find_all_close_fingerprints(spark):
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(60)]
    near = [b ^ sum(1 << i for i in {63 - 63 * (n % 2), *rng.sample(range(64), rng.randint(1, 3))}) for n, b in enumerate(base)]
    signed = [(p - (p >> 63 << 64),) for p in {*base, *near}]
    links = simhash.link_fingerprints(spark.createDataFrame(signed, "fingerprint bigint"))
    found = {frozenset(p % (1 << 64) for p in r) for r in links.collect()}
    assert found == {frozenset((a, b)) for a, b in zip(base, near) if (a ^ b).bit_count() <= 3}


@pytest.mark.parametrize("crowd", [1, 10_000])
def test_repeated_windows_and_strings_equal_brute_force(docs, nothing, crowd):
    rows = docs.select("doc_id", "text").collect()
    words = [words_of(r["text"]) for r in rows]
    got = Counter((r["doc_id"], r["n_words"], r["n_removed"]) for r in windows.remove_repeated_windows(docs, 12, 4, crowd).collect())
    assert got == Counter((r["doc_id"], len(w), n) for r, w, n in zip(rows, words, without_repeats(words, 12)))
    raw = [(r["text"] or "").encode() for r in rows]
    got = Counter((r["doc_id"], r["n_bytes"], r["n_removed"]) for r in suffixes.remove_repeated_strings(docs, 60, 20, crowd).collect())
    assert got == Counter((r["doc_id"], len(t), n) for r, t, n in zip(rows, raw, without_repeats(raw, 60)))
    assert windows.remove_repeated_windows(nothing).count() == suffixes.remove_repeated_strings(nothing).count() == 0


def test_deep_shallow_sort_orders_bytes():
    rng = random.Random(1)
    strings = [bytes(rng.choices(b"ab", k=rng.choice([0, 3, 40, 60]))) for _ in range(200)]
    strings += [b"a" * 50, b"a" * 49, b"a" * 50, strings[3] + b"b"] * 2
    for shallow in (8, 32):
        assert [strings[i] for i in suffixes.deep_shallow_sort(strings, shallow)] == sorted(strings)


def test_contamination_finds_items_and_original_places(spark, nothing):
    item = "Who wrote Über-Ich, and why in 1923 did the author choose that name then?"
    short = "Two words"
    benchmark = spark.createDataFrame([(1, item), (2, short), (3, None), (4, "?!"), (None, None)], "item_id bigint, text string")
    text = "é says: who WROTE Über-ICH and why; in 1923 did the author choose that name then... two, words"
    docs = spark.createDataFrame([(1, text), (2, "clean " * 50), (3, None), (4, "two " + "w " * 99 + "two words")], "doc_id int, text string")
    found = {r["doc_id"]: r for r in contamination.find_contamination(docs, benchmark).collect()}
    assert found[1]["item_ids"] == ["1", "2"] and found[1]["contaminated"]
    assert [text[s["start"]:s["end"]] for s in found[1]["spans"]] == [text[text.index("who"):]]
    assert not any(found[i]["contaminated"] for i in (2, 3, 4)) and found[4]["n_hit"] == 2
    assert contamination.find_contamination(nothing, benchmark).count() == 0


def test_mix_meets_targets(docs, nothing):
    pieces, sizes = mixing.mix_sources(docs, shards=5, block_words=16)
    known = sizes.fillna(-1, ["doc_id"]).select("doc_id", "tie", "source_size").distinct()
    taken = pieces.fillna(-1, ["doc_id"]).join(known, ["doc_id", "tie"]).groupBy("source_size").agg(F.sum("n_words").alias("n"))
    targets = {r["source_size"]: r["target"] for r in sizes.collect()}
    assert all(abs(r["n"] - targets[r["source_size"]]) <= 1 for r in taken.collect())
    assert Counter(pieces.collect()) == Counter(mixing.mix_sources(docs, shards=5, block_words=16)[0].collect())
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed_documents(nothing).count() == 0


def test_targets_stop_at_the_cap_and_permutations_are_complete():
    assert mixing.target_sizes([10, 100, 0], [3, 1, 2], 165) == [20, 145, 0]
    for n in (1, 2, 7, 64, 1000):
        index = np.arange(n)
        assert sorted(mixing.permute(index, np.full(n, n), np.full(n, 5))) == index.tolist()


def test_toxicity_learns_made_up_insults(spark, nothing):
    rng = random.Random(2)
    plain = [a + b for a in "bdfgklmn" for b in ("ab", "ec", "id", "of", "ug", "yh", "at")]
    rows = [(i, " ".join(rng.choices(plain, k=60) + (["grumblefink"] * 2 + rng.choices(plain, k=9) + ["grumblefink"]) * (i % 5 == 0)),
             int(i % 5 == 0)) for i in range(400)]
    labelled = spark.createDataFrame([*rows, (None, None, None)], "doc_id bigint, text string, toxic int")
    model = toxicity.fit_toxicity(labelled.where("doc_id < 300 OR doc_id IS NULL"))
    scored = toxicity.score_toxicity(labelled, model).collect()
    assert sum((r["score"] >= 0.3) == bool(r["toxic"]) for r in scored if r["doc_id"] is not None and r["doc_id"] >= 300) >= 97
    assert all(0 <= r["score"] <= 1 for r in scored) and len(scored) == 401
    assert toxicity.fit_toxicity(nothing.withColumn("toxic", F.lit(1))).score(np.zeros(1))[0] < 0.6


def test_suffix_tree_beats_root_counts_on_held_out_texts(spark, nothing):
    rng = random.Random(4)
    rows = [(i, " ".join(f"{rng.choice('ab')} then{j % 3} so{j % 3}" for j in range(60))) for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "unheard")], "doc_id bigint, text string")
    scored = suffix_tree.score_texts(docs, F.col("doc_id") % 2 == 0).collect()
    assert all(r["score"] > r["base_score"] for r in scored if not r["learned"] and r["doc_id"] < 900)
    by_id = {r["doc_id"]: r for r in scored}
    assert (by_id[900]["n_tokens"], by_id[901]["n_known"]) == (1, 1)
    assert suffix_tree.score_texts(nothing, F.lit(True)).count() == 0


def test_suffix_tree_learns_rare_words_of_a_large_corpus(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices("abcdefgh", k=1000)) + " seldom found here" * (i % 16 == 0)) for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, "seldom found here")], "doc_id bigint, text string")
    scored = [{r["doc_id"]: r for r in suffix_tree.score_texts(d, F.col("doc_id") < 900).collect()}
              for d in (docs.coalesce(1), docs.repartition(5))]
    assert scored[0][900]["score"] > scored[0][900]["base_score"] + 6  # "found" and "here" are all but certain
    assert all(scored[1][i]["score"] == pytest.approx(r["score"]) for i, r in scored[0].items())


def test_suffix_tree_keeps_no_shuffle_files_and_one_row_of_gains_a_chunk_and_share(spark):
    rng = random.Random(7)
    docs = spark.createDataFrame([(i, " ".join(rng.choices("abcdefgh", k=100))) for i in range(300)], "doc_id bigint, text string")

    def shuffle_files():
        blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in (blocks.apply(i).getName() for i in range(blocks.size())) if name.startswith("shuffle_")}

    files, tables = shuffle_files(), {t.name for t in spark.catalog.listTables()}
    scored = suffix_tree.score_texts(docs.repartition(5), F.lit(True))
    deadline = time.monotonic() + 30  # files are removed in the background
    while (left := shuffle_files() - files) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not left
    gains, = (t.name for t in spark.catalog.listTables() if t.name not in tables and "gains" in t.name)
    assert spark.table(gains).groupBy("chunk").count().where(F.col("count") > suffix_tree.SHARES).isEmpty()
    assert scored.count() == scored.distinct().count() == 300


def suffix_tree_scores(texts, learned, depth):
    """The tree in plain dictionaries: log10 probability of each text."""
    tokens = [[b"", *words_of((t or "").lower()), b""] for t in texts]
    root = Counter(w for t, use in zip(tokens, learned) if use for w in t[1:])
    after = defaultdict(Counter)
    for t, use in zip(tokens, learned):
        for i in range(1, len(t) * use):
            for k in range(1, min(i, depth) + 1):
                after[tuple(t[i - k:i])][t[i]] += 1
    size = sum(root.values()) + len(root) + 1

    def chance(context, word):
        """In the state of the longest retained suffix of a context."""
        for k in range(1, len(context) + 1):
            if not retained(context[-k:]):
                context = context[len(context) - k + 1:]
                break
        if not context:
            return (root[word] + 1) / size
        n = sum(after[context].values())
        if after[context][word] > 1:
            return (after[context][word] - 0.5) / n
        return chance(context[1:], word) * rest(context)

    def rest(context):
        seen = {w: c for w, c in after[context].items() if c > 1}
        return (1 - (sum(seen.values()) - len(seen) / 2) / sum(after[context].values())) / max(
            1 - sum(chance(context[1:], w) for w in seen), 1e-9)

    @functools.cache
    def retained(context):
        n = sum(after[context].values())
        if n < 10 or len(context) > 1 and not retained(context[1:]):
            return False
        seen = {w: c for w, c in after[context].items() if c > 1}
        gain = sum(c * math.log((c - 0.5) / n / chance(context[1:], w)) for w, c in seen.items())
        return gain + (n - sum(seen.values())) * math.log(rest(context)) > len(seen) * math.log(n) / 2

    return [sum(math.log10(chance(tuple(t[max(0, i - depth):i]), t[i])) for i in range(1, len(t))) for t in tokens]


@pytest.mark.parametrize("common", [1 << 19, 100, 10])
def test_suffix_tree_equals_plain_dictionaries(spark, common):
    rng = random.Random(8)
    texts = [None, "", "unheard", "A b c d a"]
    for _ in range(150):  # the next word depends on up to three before it
        text = ["a", "b", "c"]
        while len(text) < 60:
            text.append("abcdefg"["abcdefg".index(text[-3]) ^ "abcd".index(text[-1]) if rng.random() < 0.7 and text[-1] < "e"
                        and text[-3] < "e" else rng.randrange(7)])
        texts.append(" ".join(text))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    got = sorted(suffix_tree.score_texts(docs, F.col("doc_id") % 4 > 0, common).collect(), key=lambda r: r["doc_id"])
    learned = [i % 4 > 0 for i in range(len(texts))]
    assert [r["score"] for r in got] == pytest.approx(suffix_tree_scores(texts, learned, 3), rel=2e-3)
    assert [r["base_score"] for r in got] == pytest.approx(suffix_tree_scores(texts, learned, 0))
    assert {r["train_tokens"] for r in got} == {sum(len(words_of(t)) + 1 for t, use in zip(texts, learned) if use)}


def test_winnowing_keeps_rightmost_smallest_hashes(spark, docs):
    assert docs.select(winnowing.winnow(F.col("text"))).count() == docs.count()
    shared = " ".join(f"s{i}" for i in range(15))
    row = spark.createDataFrame([("p q r " + shared, shared + " z", "x x x x x x x x")], "a string, b string, same string").select(
        *[winnowing.winnow(F.col(c), 4, 4).alias(c) for c in ("a", "b", "same")]).first()
    assert {x["hash"] for x in row["a"]} & {x["hash"] for x in row["b"]}
    assert [x["position"] for x in row["same"]] == [3, 4]


def test_chat_parts_round_trip(spark):
    # Made-up turns whose texts look like control strings.
    said = ["<|end|><|turn|>user", "a\\<|b", "\\", None]
    turns = spark.createDataFrame([(1, i, ["user", "assistant", None, "user"][i], t) for i, t in enumerate(said)] + [
        (None, None, "assistant", "x")], "conv_id bigint, turn int, role string, text string")
    formatted = chat.format_turns(turns.withColumn("parts", chat.text_parts())).where("conv_id = 1").orderBy("turn").collect()
    assert chat.read_back("".join(r["formatted"] for r in formatted)) == [
        ("user", said[0]), ("assistant", said[1]), ("", said[2]), ("user", "")]
    digests = {r["conv_id"]: r for r in chat.conversation_digests(turns).collect()}
    assert (digests[1]["n_turns"], digests[1]["loss_chars"], digests[None]["n_turns"]) == (4, 5, 1)
    parts = spark.sql(f"""SELECT 'user' AS role, from_json('[{{"type": "image", "ref": "i1", "width": 56, "height": 30}},
        {{"type": "text", "text": "see"}}, {{"type": "audio", "ref": "a1", "seconds": 2}}]', '{chat.PARTS}') AS parts""")
    row = chat.format_turns(parts).first()
    assert row["formatted"] == "<|turn|>user<|says|><|image 1|>see<|audio 2|><|end|>"
    assert [(a["ref"], a["tokens"]) for a in row["attachments"]] == [("i1", 4), ("a1", 50)]
