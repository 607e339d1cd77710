"""Effective idempotency keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from payrail.functions.text import map_text, or_empty

DERIVED_PREFIX = "derived:"


def effective_key(idempotency_key: Column, source: Column, external: Column,
                  account_id: Column, amount_minor: Column, currency: Column) -> Column:
    """The client key when non-empty (used exactly as given), else a derived key.

    The derived key is 'derived:' + lowercase hex SHA-256 of
    ``source|external|account_id|amount_minor|currency`` with nulls read as ''
    (a null amount as 0). Nulls are filled first because ``concat_ws`` skips them.
    """
    text = F.concat_ws(
        "|", or_empty(source), or_empty(external), or_empty(account_id),
        F.coalesce(amount_minor, F.lit(0)).cast("string"), or_empty(currency))
    derived = F.concat(F.lit(DERIVED_PREFIX), F.sha2(text, 256))
    return F.when(or_empty(idempotency_key) != "", idempotency_key).otherwise(derived)


def request_external_id(source: Column, external_txn_id: Column, metadata: Column) -> Column:
    """The identifying external id of a submission: the UPI transaction id for UPI."""
    return F.when(source == "UPI", map_text(metadata, "upi_trx_id")).otherwise(external_txn_id)
