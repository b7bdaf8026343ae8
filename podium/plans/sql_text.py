"""Building blocks of the DuckDB reference SQL used to test the jobs."""

from __future__ import annotations


def duck_number(col: str, data_type: str = "FLOAT") -> str:
    """DuckDB expression reading trimmed text as a number; non-decimal text gives NULL."""
    t = f"trim({col})"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"OR lower({t}) = 'nan' THEN CAST({t} AS {data_type}) END"
    )


def duck_clean(col: str) -> str:
    """DuckDB expression removing every character outside the allowed cleaning set."""
    return f"regexp_replace({col}, '[^A-Za-z0-9,.\\\\\"'']', '', 'g')"


# The prepared athlete dimension: rows whose height and weight both read as 32-bit floats.
DIMENSION_CTE = f"""dim AS (
    SELECT athlete_id, name, sex, height, weight, country_noc FROM (
        SELECT athlete_id, name, sex,
               {duck_number('height')} AS height,
               {duck_number('weight')} AS weight,
               country_noc
        FROM athlete_bio)
    WHERE height IS NOT NULL AND weight IS NOT NULL)"""
