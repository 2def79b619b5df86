"""Lenient reading of head-count text.

Yearly population files carry counts as text: padded, with leading zeros, with a
fractional part, withheld (``..``), blank, or simply wrong. The audit jobs read
them the way a non-ANSI SQL cast does: the whole part of a plain decimal number,
truncated toward zero, and NULL for anything else or for values outside the
32-bit range. Everything here is a built-in column expression, so it stays inside
whole-stage code generation and never depends on the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then digits with an optional fractional part, or a bare
# fractional part ("." alone counts as zero); surrounding white space allowed.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d*)\s*$"
# Sign and whole-part digits of a text that matches NUMBER_PATTERN.
WHOLE_PART_PATTERN = r"^\s*([+-]?)(\d*)"
# Optional sign and digits only: the shape of an out-of-range integer.
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"
# Digits only, and too few to leave the 32-bit range: the shape of nearly all counts.
PLAIN_PATTERN = r"^\d{1,9}\z"
# Empty text or white space only.
BLANK_PATTERN = r"^\s*$"

QUARANTINE_REASONS = ("null", "blank", "range", "malformed")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: str | Column) -> Column:
    """Head-count text as a 32-bit integer, or NULL.

    ``' 12 '`` -> 12, ``'+3'`` -> 3, ``'010'`` -> 10, ``'1.234'`` -> 1,
    ``'-7.9'`` -> -7, ``'5.'`` -> 5, ``'.5'`` and ``'.'`` -> 0; ``''``, ``'..'``,
    ``'-'``, ``'1,5'``, ``'1e3'``, ``'1.234.567'`` and out-of-range values -> NULL.
    """
    c = _col(c)
    # Tried first, since taking other numbers apart costs three patterns.
    plain = F.when(c.rlike(PLAIN_PATTERN), c.try_cast("int"))
    sign = F.regexp_extract(c, WHOLE_PART_PATTERN, 1)
    digits = F.regexp_extract(c, WHOLE_PART_PATTERN, 2)
    # A leading zero makes "" and "+" readable as 0; try_cast rejects overflow.
    return plain.when(c.rlike(NUMBER_PATTERN), F.concat(sign, F.lit("0"), digits).try_cast("int"))


def unparsable_reason(c: str | Column) -> Column:
    """Why a head count does not read as an integer; NULL when it does.

    ``null`` for a missing value, ``blank`` for empty or white-space text,
    ``range`` for a plain integer outside 32 bits and ``malformed`` otherwise.
    """
    c = _col(c)
    return (
        F.when(lenient_int(c).isNotNull(), F.lit(None).cast("string"))
        .when(c.isNull(), F.lit("null"))
        .when(c.rlike(BLANK_PATTERN), F.lit("blank"))
        .when(c.rlike(INTEGER_PATTERN), F.lit("range"))
        .otherwise(F.lit("malformed"))
    )
