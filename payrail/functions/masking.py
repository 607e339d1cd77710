"""Card number masking."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MASK_CHAR = "*"


def card_last4(card_number: Column) -> Column:
    """Last four characters of a non-empty card number (the whole text if shorter)."""
    return F.when(F.coalesce(F.length(card_number), F.lit(0)) > 0, F.substring(card_number, -4, 4))


def mask_card(card_number: Column) -> Column:
    """Replace every character but the last four with '*'."""
    n = F.length(card_number)
    return F.when(n > 4, F.concat(F.repeat(F.lit(MASK_CHAR), n - 4), F.substring(card_number, -4, 4))
                  ).otherwise(card_number)


def mask_card_in_map(metadata: Column) -> Column:
    """The metadata map with its card_number masked; other entries and null maps unchanged."""
    return F.transform_values(
        metadata, lambda k, v: F.when(k == "card_number", mask_card(v)).otherwise(v))
