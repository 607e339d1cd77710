"""Document fingerprints by winnowing, in DataFrame functions only.

Hashes of k words in a row are taken at every word; of each window of neighbouring
hashes the smallest is kept, the rightmost of equal ones. Texts that share a run of at
least ``window + k - 1`` words are sure to share a kept hash. Positions stay with the
hashes, so a shared hash leads back to the shared passage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 4
WINDOW = 12
_LAST = (1 << 31) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, though the body uses it for each element."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def winnow(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """Kept hashes of a text as array<struct<hash: bigint, position: bigint>>, by position.

    Words are lower-cased. A text of fewer words than ``gram`` has one hash of them all;
    one with fewer hashes than ``window`` keeps the smallest. Null texts and texts without
    words keep none.
    """
    found = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"([^\x20\x09-\x0D]+)"))

    def grams(words: Column) -> Column:
        # Smaller hash first, then larger position: the order in which a window chooses.
        return F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(words) - gram + 1)), lambda i: (
            F.shiftleft(F.shiftrightunsigned(F.xxhash64(F.slice(words, i, gram)), 33), 31) + (_LAST - i + 1)))

    def chosen(hashes: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(hashes) - window + 1))
        return F.array_distinct(F.transform(places, lambda i: F.array_min(F.slice(hashes, i, window))))

    kept = _let(found, lambda words: F.when(F.size(words) > 0, _let(grams(words), chosen)))
    split = F.transform(kept, lambda x: F.struct(
        F.shiftrightunsigned(x, 31).alias("hash"), (_LAST - x.bitwiseAND(F.lit(_LAST))).alias("position")))
    return F.coalesce(split, F.array().cast("array<struct<hash: bigint, position: bigint>>"))


def likeness(a: Column, b: Column) -> Column:
    """Share of common hashes among all of two fingerprints; 1 if both are empty."""
    a, b = F.transform(a, lambda x: x["hash"]), F.transform(b, lambda x: x["hash"])
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(
        F.size(F.array_intersect(a, b)) / F.greatest(F.lit(1), F.size(F.array_union(a, b)))).cast("double")


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as ``hash@position`` entries in hexadecimal digits, joined by spaces."""
    return F.array_join(F.transform(fingerprint, lambda x: F.concat(
        F.lower(F.hex(x["hash"])), F.lit("@"), F.lower(F.hex(x["position"])))), " ")


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprints of (doc_id, text, edited, other) rows and how alike they are.

    ``edited`` is a later version of ``text``, ``other`` a text to tell it from. Null texts
    count as empty; all rows stay.
    """
    prints = versions.select("doc_id", F.char_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_chars"),
                             F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"),
                             *[winnow(F.col(c)).alias(c) for c in ("text", "edited", "other")])
    return prints.select("doc_id", "n_chars", "edited_sha256", as_text(F.col("text")).alias("fingerprint"),
                         as_text(F.col("edited")).alias("edited_fingerprint"),
                         likeness(F.col("text"), F.col("edited")).alias("near_edited"),
                         likeness(F.col("text"), F.col("other")).alias("near_next"))
