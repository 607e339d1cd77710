"""MinHash near duplicates, spelling variants and ranked search against plain versions of them."""

import math
import random
import re
from collections import Counter

import pytest

from payrail.llm import minhash, ranking, spelling

DOCS = "doc_id bigint, text string, region string, node string, score double"  # extra columns with clashing names


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", 0.5) for i, t in texts], DOCS)


def made_up_texts(seed=3):
    """Texts with copies that have ever more changed words, and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice((8, 60, 200)))]
        for changed in (0, 0, 1, 2, 4, 8):
            copy = list(base)
            for _ in range(changed):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [None, "", " \t\n", "one", "ONE", "one two", "two one", " one two three", "many words " * 5000]
    rows = list(enumerate(texts, 10))
    return rows + [rows[0], (11, "another text of one number"), (None, texts[0]), (None, None)]


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def plain_groups(rows):
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and group[i] != group[j] and 100 * len(a & b) >= 85 * len(a | b):
                group = [group[i] if g == group[j] else g for g in group]
    known = [[i for (i, _), g in zip(rows, group) if g == own and i is not None] for own in group]
    return [(i, len(s), min(k, default=None)) for (i, _), s, k in zip(rows, sets, known)]


def as_text(rows):
    return sorted(map(str, map(tuple, rows)))


def test_near_duplicates_equal_all_pairs(spark):
    rows = made_up_texts()
    assert as_text(minhash.near_duplicates(documents(spark, rows)).collect()) == as_text(plain_groups(rows))


def test_dense_regions_are_taken_apart(spark, monkeypatch):
    """With room for a few sets in a task, regions go to the last depth and are cut into pieces."""
    monkeypatch.setattr(minhash, "REGION_SHINGLES", 2_000)
    rng = random.Random(5)
    base = [f"v{rng.randrange(300)}" for _ in range(150)]
    rows = []
    for i in range(120):
        copy = list(base)
        copy[rng.randrange(150)] = f"u{i}"
        rows.append((i, " ".join(copy)))
    found = minhash.near_duplicates(documents(spark, rows)).collect()
    assert len(found) == 120 and {r["component_id"] for r in found} == {0}


def test_dense_regions_lose_no_link(spark, monkeypatch):
    """Texts made up from one form: most are too different to link, some have a partner just close enough."""
    monkeypatch.setattr(minhash, "REGION_SHINGLES", 1_000)
    rng = random.Random(8)
    form = [f"v{i}" for i in range(160)]
    rows = []
    for i in range(60):
        filled = form + [f"f{i}x{k}" for k in range(30)]
        partner = list(filled)
        for at in rng.sample(range(0, 190, 6), 4):
            partner[at] = f"p{i}x{at}"
        rows += [(i, " ".join(filled)), (100 + i, " ".join(partner))]
    want = plain_groups(rows)
    assert len({component for *_, component in want}) > 20
    assert as_text(minhash.near_duplicates(documents(spark, rows)).collect()) == as_text(want)


def test_no_documents(spark):
    empty = documents(spark, [])
    assert minhash.near_duplicates(empty).count() == 0
    assert spelling.variant_forms(spelling.count_words(spelling.letter_runs(empty))).count() == 0
    queries = spark.createDataFrame([("a", "word")], "item_id string, text string")
    assert ranking.search(queries, empty).count() == 0
    assert ranking.search(queries.where("false"), documents(spark, made_up_texts())).count() == 0


# ------------------------------------------------------------ spelling

def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]


def plain_forms(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, own in near.items():
        best = min(own, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    rows = []
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return rows


def test_variants_equal_all_pairs(spark):
    rng = random.Random(1)
    counts = {"aaaaa": 9, "aaaaaa": 3, "aaaaaaa": 40, "abababab": 3, "bababab": 8, "étésÿ": 4, "Étésÿ": 8}
    for _ in range(60):
        word = "".join(rng.choice("abcé") for _ in range(rng.randint(5, 9)))
        for _ in range(6):
            counts.setdefault(word, rng.randint(3, 60))
            i = rng.randrange(len(word))
            word = rng.choice([word[:i] + word[i + 1:] + "b" * (len(word) < 6), word[:i] + "c" + word[i:], word[:i] + "b" + word[i + 1:]])
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    assert as_text(spelling.variant_forms(words).collect()) == as_text(plain_forms(counts))


def test_forms_are_followed_to_the_last(spark):
    chain = [("a" * n, 3 * 2 ** (n - 5)) for n in range(5, 20)]
    found = spelling.variant_forms(spark.createDataFrame(chain, "word string, n bigint")).collect()
    assert {r["root"] for r in found} == {"a" * 19}


def test_letter_runs(spark):
    rows = spelling.letter_runs(documents(spark, [(1, "ÉTÉ-one2TWO"), (2, None), (3, "12"), (4, "Ābc")])).collect()
    assert sorted(map(tuple, rows)) == [(1, "one"), (1, "two"), (1, "ÉtÉ"), (4, "bc")]


# ------------------------------------------------------------ search

def plain_search(queries, rows, top):
    find = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+").findall
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    docs = [(i, Counter(find((t or "").translate(lower)))) for i, t in rows]
    n_docs, total = sum(bool(c) for _, c in docs), sum(c.total() for _, c in docs)
    out = []
    for item in {q for q, _ in queries}:
        wanted = {t for q, text in queries if q == item for t in find((text or "").translate(lower))}
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for _, c in docs) + 1))) for t in wanted}
        scored = []
        for i, c in docs:
            norm = 50 + 50 * c.total() * n_docs // total
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 20 * norm)) for t in wanted)
            if score > 0:
                scored.append((-score, i is None, i))
        out += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scored, key=lambda s: (s[0], s[1], s[2] or 0))[:top], 1)]
    return out


@pytest.mark.parametrize("query_bytes", [ranking.QUERY_BYTES, 40])
def test_search_equals_plain_scores(spark, monkeypatch, query_bytes):
    """Also in many blocks of queries and many tiles."""
    if query_bytes == 40:
        for name in ("TILE_DOCS", "TILE_QUERIES", "TILE_TERMS"):
            monkeypatch.setattr(ranking, name, 7)
    rows = made_up_texts() + [(200 + i, "W1, w2; café") for i in range(9)]
    rng = random.Random(2)
    queries = [(f"q{i}", " ".join(f"w{rng.randrange(400)}" for _ in range(12))) for i in range(15)]
    queries += [("same", "w1 W1"), ("same", "café"), ("none", None), ("unknown", "zzz"), (None, "w2")]
    items = spark.createDataFrame(queries, "item_id string, text string")
    found = ranking.search(items, documents(spark, rows), top=5, query_bytes=query_bytes).collect()
    assert as_text(found) == as_text(plain_search(queries, rows, 5))
