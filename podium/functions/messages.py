"""Conversions between table rows and topic messages (binary key and value)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.schema import PAYLOAD_SCHEMA

# Key text that reads as a fallback id: decimal digits only.
DIGITS_PATTERN = r"^[0-9]+$"


def encode_json(fields: Sequence[str | Column]) -> Column:
    """Compact JSON object of ``fields`` in the given order; NULL fields are left out."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})


def composite_key(parts: Sequence[str | Column], separator: str, null_token: str | None = None) -> Column:
    """Join ``parts`` with ``separator`` without escaping.

    The key is NULL when any part is NULL, unless ``null_token`` replaces NULL parts.
    """
    cols: list[Column] = []
    for i, p in enumerate(parts):
        c = F.col(p) if isinstance(p, str) else p
        if null_token is not None:
            c = F.coalesce(c.cast("string"), F.lit(null_token))
        if i:
            cols.append(F.lit(separator))
        cols.append(c)
    return F.concat(*cols)


def key_as_id(key_text: Column) -> Column:
    """Read message key text as a 64-bit id; any non-digit or overflow gives NULL."""
    return F.when(key_text.rlike(DIGITS_PATTERN), key_text.try_cast("bigint"))


def decode_payload(value: Column, schema: T.StructType = PAYLOAD_SCHEMA) -> Column:
    """Parse UTF-8 JSON bytes or text into a struct, permissively.

    Fields of the wrong JSON type or out of range become NULL, extra fields are
    ignored and an unreadable or NULL value gives NULL fields.
    """
    text = value.cast("string")
    return F.from_json(text, schema, {"mode": "PERMISSIVE"})


def is_json_object(value: Column) -> Column:
    """True when the text is one readable JSON object (not an array, scalar or broken text)."""
    return F.json_object_keys(value.cast("string")).isNotNull()
