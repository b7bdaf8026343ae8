"""Preparation of the athlete dimension and the result facts, and string cleaning."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.functions.numeric import read_number, reads_as_number
from podium.functions.text import clean_text
from podium.schema import DIMENSION_COLUMNS, FACT_COLUMNS, MEASURES


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep rows where every named column is non-NULL (NaN counts as a value)."""
    cond = None
    for c in columns:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df if cond is None else df.where(cond)


def coerce_numeric(df: DataFrame, columns: Iterable[str], data_type: str = "float") -> DataFrame:
    """Read text columns as numbers in place; unreadable text becomes NULL."""
    return df.withColumns({c: read_number(F.col(c), data_type) for c in columns})


def prepare_dimension(
    bio: DataFrame,
    measure_type: str = "float",
    require_id: bool = False,
    columns: Sequence[str] = DIMENSION_COLUMNS,
) -> DataFrame:
    """Athlete rows ready for enrichment.

    Keeps ``columns``, reads height and weight as ``measure_type`` and drops rows
    where either does not read. Copies and repeated ids are kept; with
    ``require_id`` rows without an athlete id are dropped too.
    """
    dim = coerce_numeric(bio.select(*columns), MEASURES, measure_type)
    required = list(MEASURES) + (["athlete_id"] if require_id else [])
    return require_columns(dim, required)


def prepare_facts(facts: DataFrame, require_id: bool = False) -> DataFrame:
    """The five result columns the statistics need; every row kept unless ``require_id``."""
    out = facts.select(*FACT_COLUMNS)
    return require_columns(out, ["athlete_id"]) if require_id else out


def measure_quarantine(bio: DataFrame) -> DataFrame:
    """Athlete rows that dimension preparation drops, with the reason.

    ``missing`` when height or weight is NULL, otherwise ``invalid``. Raw values
    are returned so they can be fixed at the source.
    """
    h, w = F.col("height"), F.col("weight")
    readable = F.coalesce(reads_as_number(h), F.lit(False)) & F.coalesce(reads_as_number(w), F.lit(False))
    reason = F.when(h.isNull() | w.isNull(), F.lit("missing")).otherwise(F.lit("invalid"))
    return bio.where(~readable).select("athlete_id", "height", "weight", reason.alias("reason"))


def map_strings(
    df: DataFrame,
    fn: Callable[[Column], Column],
    exclude: Iterable[str] = (),
) -> DataFrame:
    """Rewrite every top-level string column with ``fn`` in one projection.

    Other columns, the column order and the names are left as they are.
    ``fn`` may be any Column -> Column function, including a pandas UDF.
    """
    skip = set(exclude)
    exprs = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StringType) and field.name not in skip:
            exprs.append(fn(F.col(field.name)).alias(field.name))
        else:
            exprs.append(F.col(field.name))
    return df.select(*exprs)


def clean_string_columns(df: DataFrame, exclude: Iterable[str] = (), null_token: str | None = None) -> DataFrame:
    """Apply :func:`clean_text` to every string column except ``exclude``."""
    return map_strings(df, lambda c: clean_text(c, null_token), exclude)
