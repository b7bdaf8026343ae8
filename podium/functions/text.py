"""Text cleaning as a native column expression (no Python UDF)."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that survive cleaning: ASCII letters, digits, comma, period,
# backslash, double quote and single quote. Everything else is removed.
DISALLOWED_CHARACTERS = r"""[^A-Za-z0-9,.\\"']"""
DISALLOWED_ASCII = "".join(c for c in map(chr, range(128)) if re.match(DISALLOWED_CHARACTERS, c))


def clean_text(col: Column | str, null_token: str | None = None) -> Column:
    """Remove every character outside the allowed set, keeping case and order.

    NULL stays NULL unless ``null_token`` is given, in which case NULL becomes
    that text (``"None"`` reproduces cleaning done with Python's ``str()``).
    """
    c = F.col(col) if isinstance(col, str) else col
    # Nearly all text is done after the first step, which costs a sixth of the pattern's time.
    left = F.translate(c, DISALLOWED_ASCII, "")
    cleaned = F.when(F.octet_length(left) == F.length(left), left).otherwise(F.regexp_replace(left, DISALLOWED_CHARACTERS, ""))
    if null_token is None:
        return cleaned
    return F.coalesce(cleaned, F.lit(null_token))
