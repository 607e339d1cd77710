"""Conversations as training text, with typed content parts.

A turn is a list of parts: text, image, audio or document. A visitor flattens them in
order; attachments become numbered placeholders, recorded with their references and the
tokens that a model expands them to. Control strings all begin with ``<|``; inside texts
that start is escaped, so no text can open or close a turn, and texts can be read back.
"""

from __future__ import annotations

import hashlib
import re
import sys
from collections.abc import Iterator
from math import ceil

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrail.functions.shipping import ship_by_value

PARTS = ("array<struct<type: string, text: string, ref: string, width: int, height: int, "
         "seconds: double, pages: int>>")
FORMATTED = ("struct<formatted: string, attachments: array<struct<placeholder: string, type: string, ref: string, "
             "tokens: bigint>>>")
# Tokens that an attachment expands to: a square of pixels, a second of sound, a page.
PIXELS_PER_TOKEN, TOKENS_PER_SECOND, TOKENS_PER_PAGE = 28, 25, 1500
_TURN = re.compile(r"<\|turn\|>(.*?)<\|says\|>(.*?)<\|end\|>", re.S)


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


class PartVisitor:
    """Collects the text of one turn and what is attached to it."""

    def __init__(self) -> None:
        self.text: list[str] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        kind = part["type"] or "text"
        visit = getattr(self, f"visit_{kind}", None)
        if visit is None:
            raise ValueError(f"unknown content part: {kind}")
        visit(part)

    def visit_text(self, part: dict) -> None:
        self.text.append(escape(part["text"] or ""))

    def visit_image(self, part: dict) -> None:
        self._attach(part, ceil((part["width"] or 0) / PIXELS_PER_TOKEN) * ceil((part["height"] or 0) / PIXELS_PER_TOKEN))

    def visit_audio(self, part: dict) -> None:
        self._attach(part, ceil((part["seconds"] or 0) * TOKENS_PER_SECOND))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part["pages"] or 0) * TOKENS_PER_PAGE)

    def _attach(self, part: dict, tokens: int) -> None:
        placeholder = f"<|{part['type']} {len(self.attachments) + 1}|>"
        self.text.append(placeholder)
        self.attachments.append({"placeholder": placeholder, "type": part["type"], "ref": part["ref"], "tokens": tokens})


def format_turns(turns: DataFrame) -> DataFrame:
    """Add ``formatted`` and ``attachments`` to turns with columns ``role`` and ``parts``.

    A conversation's text is its turns' ``formatted`` in order, with nothing between.
    Null roles and texts are empty, null parts none. All rows stay; columns of the two
    names are replaced.
    """
    kept = [F.col(f"`{c}`") for c in turns.columns if c not in ("formatted", "attachments")]

    @F.pandas_udf(FORMATTED)
    def flatten(roles: pd.Series, parts: pd.Series) -> pd.DataFrame:
        out = []
        for role, content in zip(roles, parts):
            visitor = PartVisitor()
            for part in content if content is not None else ():
                visitor.visit(part)
            out.append((f"<|turn|>{escape(role or '')}<|says|>{''.join(visitor.text)}<|end|>", visitor.attachments))
        return pd.DataFrame(out, columns=["formatted", "attachments"])

    return turns.select(*kept, flatten("role", F.col("parts").cast(PARTS)).alias("_f")).select(*kept, "_f.*")


def text_parts(text: str = "text") -> Column:
    """A plain text column as a list of one text part."""
    return F.array(F.struct(F.lit("text").alias("type"), F.col(text).alias("text"), *[
        F.lit(None).cast(kind).alias(name) for name, kind in (
            ("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))]))


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a formatted text; placeholders stay as they are."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


class _Digest:
    """What one conversation's formatted turns say when read back, one turn at a time."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.n_turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str) -> None:
        self.chars += len(formatted)
        for role, text in read_back(formatted):
            self.n_turns += 1
            self.turns.update(f"{role}\n{text}\n".encode())
            if role == "assistant":  # the loss covers what the assistant says, without marks
                self.loss_chars += len(text)
                self.loss.update(text.encode())

    def row(self) -> tuple:
        return (self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars)


def _digest_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    current = None
    for batch in batches:
        done = []
        for conv_id, known, formatted in zip(batch["conv_id"], batch["known"], batch["formatted"]):
            conv_id = int(conv_id) if known else None
            if current is None or current.conv_id != conv_id:
                done += [current.row()] if current else []
                current = _Digest(conv_id)
            current.add(formatted)
        yield pd.DataFrame(done, columns=names).astype({"conv_id": "Int64"})
    if current:
        yield pd.DataFrame([current.row()], columns=names).astype({"conv_id": "Int64"})


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format (conv_id, turn, role, text) rows and report each conversation as read back.

    Turns are read in order, one after the other, so a conversation may have any number.
    Rows that share a turn are ordered by role and text. Rows without a conv_id form one
    conversation.
    """
    formatted = format_turns(turns.withColumn("parts", text_parts()))
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select(F.coalesce("conv_id", F.lit(0)).cast("bigint").alias("conv_id"),
                          F.col("conv_id").isNotNull().alias("known"), "formatted").mapInPandas(
        _digest_sorted, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                        "loss_sha256 string, formatted_chars bigint")


ship_by_value(sys.modules[__name__])
