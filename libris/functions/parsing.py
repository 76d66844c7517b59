"""Text-to-value parsing as JVM-side column expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A plain decimal number: optional sign, ASCII digits, optional fraction.
# Anything else ('NaN', '7d', full-width digits, exponents, '') is not a number.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Field texts that legacy exports use for a missing value.
NULL_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"]


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space (tabs and Unicode spaces too)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def plain_decimal(col: Column | str) -> Column:
    """Parse trimmed text as a plain decimal number; null when it is not one."""
    text = strip_ws(col)
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def null_tokens(col: Column | str) -> Column:
    """Turn the usual missing-value spellings into null, keep other text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(NULL_TOKENS), c)
