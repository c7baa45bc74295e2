"""Typed parsing of raw text columns, with failures turned into NULL.

Everything is a ``try_`` cast or a regular expression, so ANSI mode never
raises on bad input and the whole expression stays inside code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkwrangle.functions.text import strip_whitespace

INT32_MIN = -2147483648
INT32_MAX = 2147483647

# Number text: optional sign, digits, optional fraction, optional exponent.
NUMBER_TEXT = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"
# The same without an exponent: sign, whole digits, fraction digits.
PLAIN_NUMBER_TEXT = r"^([+-]?)([0-9]+)(\.([0-9]*))?$"
# Date text: yyyy-MM-dd or yyyy/MM/dd (one separator throughout), optionally
# followed by 'T' and a time of day.
DATE_TEXT = r"^([0-9]{4})([-/])([0-9]{2})\2([0-9]{2})(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(c: str | Column) -> Column:
    """True when the trimmed text is a plain decimal number (NULL for NULL)."""
    return strip_whitespace(c).rlike(NUMBER_TEXT)


def parse_number_text(c: str | Column, scale: int = 0, stripped: bool = False) -> Column:
    """Parse number text and round half away from zero; anything else is NULL.

    The result is a DOUBLE holding the rounded value. For plain decimal text
    and ``scale`` 0 the rounding is exact, from the digits themselves (the
    first fraction digit decides), so '0.49999999999999999' gives 0. Text
    with an exponent is rounded as a DECIMAL(38, 18), and magnitudes too
    large for that as a DOUBLE; both only differ from exact rounding far
    beyond any 32-bit clamp or at the 18th decimal. Pass ``stripped=True``
    for text already stripped (see :func:`strip_columns`).
    """
    text = _col(c) if stripped else strip_whitespace(c)
    exact = F.round(text.try_cast("decimal(38,18)"), scale).cast("double")
    approx = F.round(text.try_cast("double"), scale)
    value = F.coalesce(exact, approx)
    if scale == 0:
        whole = F.regexp_extract(text, PLAIN_NUMBER_TEXT, 2).try_cast("decimal(38,0)")
        round_up = F.substring(F.regexp_extract(text, PLAIN_NUMBER_TEXT, 4), 1, 1) >= F.lit("5")
        magnitude = whole + F.when(round_up, F.lit(1)).otherwise(F.lit(0))
        signed = F.when(F.regexp_extract(text, PLAIN_NUMBER_TEXT, 1) == "-", -magnitude).otherwise(magnitude)
        value = F.when(text.rlike(PLAIN_NUMBER_TEXT), F.coalesce(signed.cast("double"), approx)) \
            .otherwise(value)
    return F.when(text.rlike(NUMBER_TEXT), value)


def parse_date_text(c: str | Column, stripped: bool = False) -> Column:
    """Parse 'yyyy-MM-dd' or 'yyyy/MM/dd' text, optionally with a 'T' time, to DATE.

    The text is trimmed first. Impossible dates such as 2021-02-30, other
    layouts such as 'dd.MM.yyyy', and empty text give NULL.
    """
    text = _col(c) if stripped else strip_whitespace(c)
    ymd = F.concat_ws(
        "-",
        F.regexp_extract(text, DATE_TEXT, 1),
        F.regexp_extract(text, DATE_TEXT, 3),
        F.regexp_extract(text, DATE_TEXT, 4),
    )
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(ymd, "yyyy-MM-dd"))


def strip_columns(df, columns, suffix: str = "__text"):
    """Add a stripped copy of each text column in its own projection.

    Parsing refers to its text many times, partly inside conditional
    branches that Spark's common-subexpression elimination does not share;
    a separate, already-stripped column makes the white-space regex run once
    per value.
    """
    return df.select("*", *[strip_whitespace(c).alias(f"{c}{suffix}") for c in columns])


def clamp(c: str | Column, lo, hi) -> Column:
    """Saturate to [lo, hi], keeping NULL as NULL (unlike least/greatest)."""
    x = _col(c)
    return F.when(x > F.lit(hi), F.lit(hi)).when(x < F.lit(lo), F.lit(lo)).otherwise(x)


def clamp_to_int32(c: str | Column, as_type: str = "int") -> Column:
    """Saturate a number to the 32-bit integer range, then cast to ``as_type``."""
    return clamp(c, INT32_MIN, INT32_MAX).cast(as_type)
