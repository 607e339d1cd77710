"""Payment lifecycle: legality checks, compare-and-set commands, audit and lookups.

Commands apply per payment in seq order as compare-and-set: an applied command
moves the payment along a legal edge. The state graph is acyclic with at most
``MAX_APPLIED_MOVES`` moves on any path, so a payment has at most that many
applied commands. They are found in that many rounds: each round joins every
legal command to the payments' current (state, position) frontier and keeps the
first command per payment, a map-side combinable minimum. No per-payment fold
or per-payment window is needed, so a payment with many commands does not load
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrail.functions.states import MAX_APPLIED_MOVES, is_legal, transition_error


def check_transitions(commands: DataFrame) -> DataFrame:
    """Flag illegal moves with the standard error message."""
    legal = is_legal(F.col("from_state"), F.col("to_state"))
    return commands.select("seq", legal.alias("legal"),
                           F.when(~legal, transition_error(F.col("from_state"), F.col("to_state"))).alias("error"))


def applied_commands(commands: DataFrame, payments: DataFrame) -> DataFrame:
    """The commands that apply: payment_id, seq, from_state, to_state, command_at, step."""
    current = payments.select("payment_id", F.col("state").alias("s"),
                              F.lit(None).cast("long").alias("pos"))
    cands = commands.where(is_legal(F.col("from_state"), F.col("to_state"))).select(
        "payment_id", "seq", "from_state", "to_state", "command_at")
    frontier = current.join(cands.select("payment_id").distinct(), "payment_id", "left_semi").checkpoint()
    rounds = []
    for step in range(1, MAX_APPLIED_MOVES + 1):
        nxt = (cands.join(frontier, (cands["payment_id"] == frontier["payment_id"])
                          & (cands["from_state"] == frontier["s"])
                          & (frontier["pos"].isNull() | (cands["seq"] > frontier["pos"])))
               .groupBy(cands["payment_id"]).agg(F.min(F.struct("seq", "from_state", "to_state", "command_at")).alias("c"))
               .select("payment_id", "c.seq", "c.from_state", "c.to_state", "c.command_at", F.lit(step).alias("step"))
               .checkpoint())
        if nxt.isEmpty():
            break
        rounds.append(nxt)
        frontier = nxt.select("payment_id", F.col("to_state").alias("s"), F.col("seq").alias("pos"))
    if not rounds:
        return cands.limit(0).select("payment_id", "seq", "from_state", "to_state", "command_at",
                                     F.lit(0).alias("step"))
    out = rounds[0]
    for r in rounds[1:]:
        out = out.unionByName(r)
    return out


def apply_transitions(commands: DataFrame, payments: DataFrame) -> DataFrame:
    """Outcome of every command: illegal, not_found, stale or applied, and the state after it."""
    applied = applied_commands(commands, payments)
    history = applied.groupBy("payment_id").agg(
        F.array_sort(F.collect_list(F.struct("seq", "to_state"))).alias("moves"))  # at most MAX_APPLIED_MOVES
    stored = payments.select("payment_id", F.col("state").alias("stored_state"), F.lit(True).alias("found"))
    c = (commands.join(stored, "payment_id", "left").join(history, "payment_id", "left")
         .join(applied.select("payment_id", "seq", F.lit(True).alias("was_applied")), ["payment_id", "seq"], "left"))
    before = F.filter(F.coalesce(F.col("moves"), F.array().cast("array<struct<seq:bigint,to_state:string>>")),
                      lambda m: m["seq"] <= F.col("seq"))
    state_after = F.when(F.size(before) > 0, F.element_at(before, -1)["to_state"]).otherwise(F.col("stored_state"))
    outcome = (F.when(~is_legal(F.col("from_state"), F.col("to_state")), F.lit("illegal"))
               .when(F.col("found").isNull(), F.lit("not_found"))
               .when(F.coalesce(F.col("was_applied"), F.lit(False)), F.lit("applied"))
               .otherwise(F.lit("stale")))
    return c.select("seq", "payment_id", outcome.alias("outcome"),
                    F.when(F.col("found").isNotNull(), state_after).alias("state_after"),
                    "from_state", "to_state", "command_at")


def transition_audit(commands: DataFrame, payments: DataFrame) -> DataFrame:
    """One audit row per applied change."""
    return applied_commands(commands, payments).select(
        "seq", "payment_id", "from_state", "to_state", F.col("command_at").alias("created_at"))


def current_state(commands: DataFrame, payments: DataFrame) -> DataFrame:
    """Every payment's state after the applied commands, its last update and count."""
    applied = applied_commands(commands, payments)
    last = applied.groupBy("payment_id").agg(
        F.max(F.struct("seq", "to_state", "command_at")).alias("l"), F.count(F.lit(1)).alias("applied_count"))
    p = payments.join(last, "payment_id", "left")
    return p.select(
        "payment_id", F.coalesce(F.col("l.to_state"), F.col("state")).alias("state"),
        F.coalesce(F.col("l.command_at"), F.col("updated_at")).alias("updated_at"),
        F.coalesce(F.col("applied_count"), F.lit(0)).cast("bigint").alias("applied_count"),
        "currency", "amount_minor", "account_id", "created_at")


def state_counts(commands: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments and money per (state, currency) after the transition log."""
    return current_state(commands, payments).groupBy("state", "currency").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount_minor").alias("amount_minor"))


def lookup_payments(ids: DataFrame, payments: DataFrame, on: str, columns: list[str]) -> DataFrame:
    """Left-join a list of lookup values to the stored rows, with a ``found`` flag."""
    stored = payments.select(F.col(on).alias("_v"), *[F.col(c) for c in columns if c != on],
                             F.lit(True).alias("_found"))
    j = ids.join(stored, ids[on] == stored["_v"], "left")
    return j.select(on, F.coalesce(F.col("_found"), F.lit(False)).alias("found"),
                    *[c for c in columns if c != on])
