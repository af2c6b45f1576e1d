"""Column expressions with the exact arithmetic and matching rules of the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII letters only: accented capitals keep their case when folding.
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"
_FOLD = str.maketrans(ASCII_UPPER, ASCII_LOWER)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(numerator: Column | str, denominator: Column | str) -> Column:
    """Integer quotient truncated toward zero; NULL when the divisor is 0 or NULL."""
    return F.call_function("div", _col(numerator), F.nullif(_col(denominator), F.lit(0)))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """64-bit floating quotient; NULL when the divisor is 0 or NULL or the numerator is NULL."""
    return _col(numerator).cast("double") / F.nullif(_col(denominator), F.lit(0)).cast("double")


def ascii_lower(c: Column | str) -> Column:
    """Lower-cases the ASCII letters A-Z and leaves every other character as is."""
    return F.translate(_col(c), ASCII_UPPER, ASCII_LOWER)


def ascii_like(c: Column | str, pattern: str) -> Column:
    """Whole-value LIKE match that ignores the case of ASCII letters only.

    ``%`` matches any run of characters and ``_`` exactly one character. There is
    no escape character, so a backslash in ``pattern`` is matched literally. The
    pattern travels as a literal value, never as SQL text.
    """
    folded = pattern.translate(_FOLD).replace("\\", "\\\\")
    return ascii_lower(c).like(folded)
