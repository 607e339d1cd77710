"""Strict decoding of JSON event payloads.

Consumers decode a payments.received payload the way a strict typed decoder
does: exactly one JSON object (white space around it allowed, nothing else),
field names matched regardless of case with the last match winning, text
fields must be strings, integer fields must be integers within 64 bits,
metadata must be an object of strings, and created_at must be RFC 3339 text.
A JSON null leaves a field at its zero value.

Decoding runs as an Arrow-batched pandas UDF: one ``json.loads`` per payload,
partitioned by Spark like any other column expression. Everything after the
decode (reasons, joins, dedup) stays in the JVM.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from payrail.functions.shipping import ship_by_value

# Fields of a payments.received event, by how they are decoded.
EVENT_TEXT_FIELDS = ("event_id", "event_type", "payment_id", "idempotency_key", "source",
                     "external_txn_id", "account_id", "currency", "state")
EVENT_INT_FIELDS = ("schema_version", "amount_minor")

# RFC 3339 date-time: date 'T' time, optional fraction, then 'Z' or a numeric offset.
_RFC3339 = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$")
_INT32, _INT64 = 2 ** 31, 2 ** 63

DECODED_SCHEMA = ("bad boolean, payment_id string, account_id string, amount_minor bigint, currency string, "
                  "created_at string, idempotency_key string, source string, external_txn_id string, state string, "
                  "metadata string")
SETTLED_SCHEMA = ("bad boolean, batch_id string, account_id string, currency string, window_start string, "
                  "total_minor bigint, txn_count int")


def _reject_constant(name: str):
    raise ValueError(f"non-standard JSON constant {name}")


def _decode(text: str | None, texts: Sequence[str], integers: Mapping[str, int], time: str) -> dict | None:
    """The named fields of a JSON object and all others it has; None when it isn't a well-typed one.

    ``integers`` gives the bound of each integer field.
    """
    if text is None:
        return None
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    if not isinstance(obj, dict):
        return None
    out = {k.lower(): v for k, v in obj.items()}
    for n in texts:
        v = out.get(n)
        if v is not None and not isinstance(v, str):
            return None
        out[n] = v or ""
    for n, bound in integers.items():
        v = out.get(n)
        if v is not None and (isinstance(v, bool) or not isinstance(v, int) or not -bound <= v < bound):
            return None
        out[n] = v or 0
    at = out.setdefault(time, None)
    if at is not None and not (isinstance(at, str) and _RFC3339.match(at)):
        return None
    return out


def decode_event(text: str | None) -> dict | None:
    """Decode one payments.received payload; None when it is not a well-typed event object."""
    out = _decode(text, EVENT_TEXT_FIELDS, dict.fromkeys(EVENT_INT_FIELDS, _INT64), "created_at")
    if out is None:
        return None
    meta = out.get("metadata")
    if meta is not None and (not isinstance(meta, dict) or any(x is not None and not isinstance(x, str) for x in meta.values())):
        return None
    out["metadata"] = json.dumps(meta) if meta else None
    return out


def decode_settled(text: str | None) -> dict | None:
    """Decode one payments.settled payload; None when it is not a well-typed report of a batch."""
    return _decode(text, ("batch_id", "account_id", "currency"), {"total_minor": _INT64, "txn_count": _INT32}, "window_start")


_UDF: dict[str, Callable[[Column], Column]] = {}


def _decoder(decode: Callable[[str | None], dict | None], schema: str) -> Callable[[Column], Column]:
    """A column function for ``decode``: a struct of the schema's fields, ``bad`` first."""
    if schema not in _UDF:
        ship_by_value(sys.modules[__name__])
        columns = [field.split()[0] for field in schema.split(", ")]
        integers = {field.split()[0]: "Int64" for field in schema.split(", ") if field.endswith("int")}

        def decode_batch(values: pd.Series) -> pd.DataFrame:
            found = map(decode, values)
            rows = [(True, *[None] * (len(columns) - 1)) if d is None else (False, *[d[c] for c in columns[1:]]) for d in found]
            return pd.DataFrame(rows, columns=columns).astype(integers)

        _UDF[schema] = F.pandas_udf(decode_batch, schema)
    return _UDF[schema]


def decoded(value: Column) -> Column:
    """Struct of the decoded event fields plus ``bad`` (true when not a well-typed object)."""
    return _decoder(decode_event, DECODED_SCHEMA)(value)


def decoded_settled(value: Column) -> Column:
    """The same for a settled batch."""
    return _decoder(decode_settled, SETTLED_SCHEMA)(value)
