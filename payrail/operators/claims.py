"""Idempotency claims with a time-to-live anchored at the winner.

Within one key, ordered by (time, id), the first request wins. A claim won at
time w is live for requests with time < w + ttl; those are duplicates of the
winner and do not extend the claim. The first request at or after w + ttl wins
again. So the winners of a key are the orbit of its first request under
``next(v)`` = the first request of the key at or after ``t(v) + ttl``.

The orbit is found without a per-key fold, which would put a hot key in one
task: ``next`` comes from a skew-safe ordered scan, then pointer doubling
(``next``, ``next^2``, ``next^4``, ...) marks every orbit member in a number of
rounds logarithmic in the number of winners per key. Each round joins on
unique request ids and is checkpointed to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrail.operators.ordered import first_per_key, ordered_scan
from payrail.session import ensure_checkpoint_dir

DEFAULT_TTL_SECONDS = 300

# Keys with at most this many requests are decided by an in-row fold over their
# sorted requests (a bounded array); larger keys go through pointer doubling.
SMALL_KEY_LIMIT = 64


def _next_pointers(nodes: DataFrame, ttl_us: int) -> DataFrame:
    """(id, nxt): the first node of the same key at or after t + ttl, null if none."""
    real = nodes.select("key", F.col("t"), F.lit(1).alias("kind"), F.col("id").alias("tb"),
                        F.col("id").alias("real_id"), F.lit(None).cast("long").alias("probe_of"))
    probes = nodes.select("key", (F.col("t") + F.lit(ttl_us)).alias("t"), F.lit(0).alias("kind"),
                          F.col("id").alias("tb"), F.lit(None).cast("long").alias("real_id"),
                          F.col("id").alias("probe_of"))
    # Scan backwards in time: reals before probes at equal time, smallest id seen last.
    both = real.unionByName(probes).select(
        "*", (-F.col("t")).alias("nt"), (-F.col("kind")).alias("nk"), (-F.col("tb")).alias("ntb"))
    scanned = ordered_scan(both, ["key"], ["nt", "nk", "ntb"],
                           fills={"nxt": ("real_id", True)}, position=None)
    return scanned.where(F.col("probe_of").isNotNull()).select(
        F.col("probe_of").alias("id"), F.col("nxt"))


def _fold_small_keys(nodes: DataFrame, ttl_us: int) -> DataFrame:
    """Exact claims for keys with few requests: fold over the key's sorted requests."""
    folded = nodes.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("t", "id"))).alias("rs"))
    init = F.struct(F.lit(None).cast("long").alias("wt"), F.lit(None).cast("long").alias("wid"),
                    F.array().cast("array<struct<id:bigint,claimed:boolean,winner_id:bigint>>").alias("out"))

    def step(acc, r):
        wins = acc["wt"].isNull() | (r["t"] >= acc["wt"] + F.lit(ttl_us))
        return F.struct(
            F.when(wins, r["t"]).otherwise(acc["wt"]).alias("wt"),
            F.when(wins, r["id"]).otherwise(acc["wid"]).alias("wid"),
            F.array_append(acc["out"], F.struct(
                r["id"].alias("id"), wins.alias("claimed"),
                F.when(wins, r["id"]).otherwise(acc["wid"]).alias("winner_id"))).alias("out"))

    res = folded.select("key", F.explode(F.aggregate("rs", init, step)["out"]).alias("o"))
    return res.select(F.col("o.id").alias("id"), "key", F.col("o.claimed").alias("claimed"),
                      F.col("o.winner_id").alias("winner_id"))


def claim_winners(nodes: DataFrame, ttl_seconds: int = DEFAULT_TTL_SECONDS,
                  small_key_limit: int = SMALL_KEY_LIMIT) -> DataFrame:
    """Mark TTL claim winners.

    ``nodes`` has columns ``id`` (unique bigint), ``key`` (string, compared exactly)
    and ``t`` (bigint microseconds). Returns ``id, key, t, claimed, winner_id``
    where ``winner_id`` is the node's own id if claimed, else the live winner's id.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    ttl_us = int(ttl_seconds) * 1_000_000
    nodes = nodes.select(F.col("id").cast("long"), F.col("key"), F.col("t").cast("long")).checkpoint()
    sizes = nodes.groupBy("key").agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    largest = sizes.agg(F.max("_n")).first()[0] or 0
    if largest <= small_key_limit:
        return _fold_small_keys(nodes, ttl_us).join(nodes.select("id", "t"), "id").select(
            "id", "key", "t", "claimed", "winner_id")
    sized = nodes.join(sizes, "key")
    small = _fold_small_keys(sized.where(F.col("_n") <= small_key_limit).drop("_n"), ttl_us)
    large = sized.where(F.col("_n") > small_key_limit).drop("_n").checkpoint()
    decided = _doubling(large, ttl_us)
    return (small.join(nodes.select("id", "t"), "id").select("id", "key", "t", "claimed", "winner_id")
            .unionByName(decided))


def _doubling(nodes: DataFrame, ttl_us: int, max_rounds: int = 64) -> DataFrame:
    """Exact claims for large keys by pointer doubling over ``next``."""
    jump = _next_pointers(nodes, ttl_us).checkpoint()
    heads = first_per_key(nodes, ["key"], ["t", "id"]).select("id")
    members = heads.checkpoint()
    frontier = members
    for _ in range(max_rounds):
        reached = (frontier.join(jump, "id").where(F.col("nxt").isNotNull())
                   .select(F.col("nxt").alias("id")).checkpoint())
        if reached.isEmpty():
            break
        members = members.unionByName(reached).checkpoint()
        frontier = members
        jump = (jump.alias("a").join(jump.alias("b"), F.col("a.nxt") == F.col("b.id"), "left")
                .select(F.col("a.id").alias("id"), F.col("b.nxt").alias("nxt")).checkpoint())
    else:
        raise RuntimeError("claim orbit did not close within the round limit")

    marked = nodes.join(members.withColumn("claimed", F.lit(True)), "id", "left").select(
        "id", "key", "t", F.coalesce(F.col("claimed"), F.lit(False)).alias("claimed"))
    marked = marked.withColumn("_won", F.when(F.col("claimed"), F.col("id")))
    scanned = ordered_scan(marked, ["key"], ["t", "id"], fills={"winner_id": ("_won", True)},
                           position=None)
    return scanned.select("id", "key", "t", "claimed", "winner_id")
