"""The payment state graph."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Legal (from, to) moves of the payment lifecycle. FAILED and RECONCILED are terminal.
LEGAL_EDGES = (
    ("RECEIVED", "VALIDATED"),
    ("RECEIVED", "FAILED"),
    ("VALIDATED", "AUTHORIZED"),
    ("VALIDATED", "CAPTURED"),
    ("VALIDATED", "FAILED"),
    ("AUTHORIZED", "CAPTURED"),
    ("AUTHORIZED", "FAILED"),
    ("CAPTURED", "SETTLED"),
    ("CAPTURED", "FAILED"),
    ("SETTLED", "RECONCILED"),
)


def longest_path(edges=LEGAL_EDGES) -> int:
    """Length of the longest chain of legal moves (the graph is acyclic)."""
    succ: dict[str, list[str]] = {}
    for a, b in edges:
        succ.setdefault(a, []).append(b)
    memo: dict[str, int] = {}

    def depth(s: str) -> int:
        if s not in memo:
            memo[s] = max((1 + depth(t) for t in succ.get(s, [])), default=0)
        return memo[s]

    return max(depth(s) for s in succ)


MAX_APPLIED_MOVES = longest_path()


def is_legal(from_state: Column, to_state: Column) -> Column:
    """True when (from, to) is a legal edge; states compare exactly, null is illegal."""
    pair = F.concat_ws("\u0001", F.coalesce(from_state, F.lit("\u0002")),
                       F.coalesce(to_state, F.lit("\u0002")))
    return pair.isin([f"{a}\u0001{b}" for a, b in LEGAL_EDGES])


def transition_error(from_state: Column, to_state: Column) -> Column:
    """'illegal state transition: A -> B' with nulls written as ''."""
    return F.concat(F.lit("illegal state transition: "), F.coalesce(from_state, F.lit("")),
                    F.lit(" -> "), F.coalesce(to_state, F.lit("")))
