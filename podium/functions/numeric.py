"""Reading numbers out of dirty text columns without ever raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number after trimming: optional sign, digits with an
# optional fraction, or a bare fraction. Exponents, suffixes, commas and
# ranges do not read.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trimmed(col: Column | str) -> Column:
    """Text without white space at either end; ``trim`` alone only takes spaces."""
    return F.regexp_replace(_as_col(col), r"^\s+|\s+$", "")


def reads_as_number(col: Column | str) -> Column:
    """True when the trimmed text is a plain decimal number or 'nan' (any case).

    NULL text gives NULL.
    """
    t = trimmed(col)
    return t.rlike(DECIMAL_PATTERN) | (F.lower(t) == F.lit("nan"))


def read_number(col: Column | str, data_type: str = "float") -> Column:
    """Read trimmed text as ``data_type``; text that does not read gives NULL.

    'nan' in any case gives NaN. Uses ``try_cast`` so an ANSI session never
    fails on bad input.
    """
    c = _as_col(col)
    t = trimmed(c)
    return F.when(reads_as_number(c), t.try_cast(data_type))


def read_as(col: Column | str, data_type: str) -> Column:
    """Read text as ``data_type``; text that does not fit the type gives NULL.

    Text is taken as it is. Integers are decimal digits with an optional sign, floating numbers read as
    :func:`read_number` says, other types as Spark casts them; all of these are trimmed first.
    """
    c = _as_col(col)
    if data_type == "string":
        return c
    if data_type in ("float", "double"):
        return read_number(c, data_type)
    t = trimmed(c)
    if data_type in ("tinyint", "smallint", "int", "bigint"):
        return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast(data_type))
    return t.try_cast(data_type)
