"""Row <-> message transforms for topics: encoding facts and statistics, decoding records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.messages import composite_key, decode_payload, encode_json, is_json_object, key_as_id
from podium.schema import BASIC_STATS_FIELDS, EXTENDED_STATS_FIELDS, FACT_COLUMNS, GROUP_KEYS


def facts_to_messages(facts: DataFrame, binary: bool = False) -> DataFrame:
    """One message per fact row: key is ``result_id`` as decimal text, value the five-field JSON."""
    key = F.col("result_id").cast("string")
    value = encode_json(list(FACT_COLUMNS))
    if binary:
        key, value = key.cast("binary"), value.cast("binary")
    return facts.select(key.alias("key"), value.alias("value"))


def stats_to_messages(
    stats: DataFrame,
    fields: Sequence[str],
    separator: str | None,
    binary: bool = False,
    null_token: str | None = None,
) -> DataFrame:
    """One message per statistics row.

    The key joins the four group values with ``separator`` (NULL if any is
    NULL); ``separator=None`` gives value-only messages. The value is a JSON
    object of ``fields`` in order, NULL fields left out.
    """
    value = encode_json(list(fields))
    if binary:
        value = value.cast("binary")
    if separator is None:
        return stats.select(value.alias("value"))
    key = composite_key(list(GROUP_KEYS), separator, null_token)
    if binary:
        key = key.cast("binary")
    return stats.select(key.alias("key"), value.alias("value"))


def basic_stats_messages(stats: DataFrame, binary: bool = False) -> DataFrame:
    """Basic statistics keyed by the group values joined with '_'."""
    return stats_to_messages(stats, BASIC_STATS_FIELDS, "_", binary)


def extended_stats_messages(stats: DataFrame, binary: bool = False) -> DataFrame:
    """Extended statistics keyed by the group values joined with '|'."""
    return stats_to_messages(stats, EXTENDED_STATS_FIELDS, "|", binary)


def unkeyed_stats_messages(stats: DataFrame, binary: bool = False) -> DataFrame:
    """Basic statistics as value-only messages."""
    return stats_to_messages(stats, BASIC_STATS_FIELDS, None, binary)


def rows_to_random_key_messages(df: DataFrame, binary: bool = False) -> DataFrame:
    """Any rows as messages: a fresh version-4 UUID key and all columns as a JSON value."""
    key = F.expr("uuid()")
    value = encode_json(df.columns)
    if binary:
        key, value = key.cast("binary"), value.cast("binary")
    return df.select(key.alias("key"), value.alias("value"))


def decode_records(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode topic records into result fields, never failing on damage.

    ``result_id`` is the payload's 32-bit integer, else the key read as a
    64-bit integer; ``athlete_id`` must be a 32-bit JSON integer. ``valid``
    marks records with both ``athlete_id`` and ``sport``. Columns in ``keep``
    (for example ``partition``, ``offset``) are carried through.
    """
    p = decode_payload(F.col("value")).alias("_p")
    key_text = F.col("key").cast("string")
    out = records.select(*keep, p, key_text.alias("_key"))
    return out.select(
        *keep,
        F.coalesce(F.col("_p.result_id").cast("bigint"), key_as_id(F.col("_key"))).alias("result_id"),
        F.col("_p.athlete_id").alias("athlete_id"),
        F.col("_p.sport").alias("sport"),
        F.col("_p.medal").alias("medal"),
        F.col("_p.country_noc").alias("country_noc"),
        (F.col("_p.athlete_id").isNotNull() & F.col("_p.sport").isNotNull()).alias("valid"),
    )


def held_results(records: DataFrame) -> DataFrame:
    """The result that each record states exactly, encoded like :func:`facts_to_messages` values.

    Ids must be JSON integers and texts JSON strings; a record with another type in one of the
    fields, or without a readable object, states no result. A missing result id is read from the key.
    """
    # The parsed value keeps JSON types apart, which a declared schema would convert.
    payload = F.try_parse_json(F.try_validate_utf8(F.col("value").cast("string")))
    parsed = records.select(key_as_id(F.col("key").cast("string")).alias("_key_id"), payload.alias("_p"))
    exact = F.schema_of_variant("_p").startswith("OBJECT")
    fields = {}
    for name in FACT_COLUMNS:
        json_type, column_type = ("BIGINT", "bigint") if name.endswith("_id") else ("STRING", "string")
        found = F.schema_of_variant(F.try_variant_get("_p", f"$.{name}", "variant"))
        exact = exact & F.coalesce(found, F.lit("VOID")).isin("VOID", json_type)
        fields[name] = F.try_variant_get("_p", f"$.{name}", column_type)
    fields["result_id"] = F.coalesce(fields["result_id"], "_key_id")
    return parsed.where(exact).select(encode_json([c.alias(n) for n, c in fields.items()]).alias("value"))


def invalid_reason(value_col: str = "value"):
    """Reason a raw record cannot be used, or NULL when it can.

    First that applies: ``unreadable`` (NULL value or not a JSON object),
    ``no_athlete_id``, ``no_sport``.
    """
    p = decode_payload(F.col(value_col))
    return (
        F.when(F.col(value_col).isNull() | ~is_json_object(F.col(value_col)), F.lit("unreadable"))
        .when(p["athlete_id"].isNull(), F.lit("no_athlete_id"))
        .when(p["sport"].isNull(), F.lit("no_sport"))
    )


def split_bad_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid raw records unchanged, dead-letter rows with ``reason``)."""
    tagged = records.withColumn("_reason", invalid_reason())
    good = tagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return good, bad
