"""Lenient parsers: unreadable text becomes null instead of failing the job.

Spark runs with ANSI casts, where a bad value raises.  Each parser extracts
the accepted shape with one regular expression (surrounding white space
allowed) and then uses ``try_cast``, so a row never fails the job and values
such as ``2024`` or ``1d``, which Spark's own cast would accept, stay null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property): tab to carriage return,
# space, next line, no-break space, ogham space, en quad to hair space, line
# and paragraph separators, narrow no-break, medium mathematical and
# ideographic spaces.
WHITE = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# yyyy-MM-dd, then 'T' or one space, then HH:mm, optionally :ss.
TIMESTAMP_PATTERN = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2})?"
# Optional sign, digits with an optional fraction or a fraction alone, then an
# optional exponent.
NUMBER_PATTERN = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"


def _core(c: Column, pattern: str) -> Column:
    """The text matching ``pattern`` once white space at both ends is removed;
    empty when it does not match."""
    return F.regexp_extract(c, f"^{WHITE}*({pattern}){WHITE}*$", 1)


def strip_white_space(c: Column) -> Column:
    """Remove Unicode white space at both ends."""
    return F.regexp_extract(c, f"^{WHITE}*(.*?){WHITE}*$", 1)


def timestamp_core(c: Column) -> Column:
    """The ISO-like timestamp text of ``c`` without surrounding white space;
    empty when the text has another shape."""
    return _core(c, TIMESTAMP_PATTERN)


def timestamp_from_core(core: Column) -> Column:
    """Zone-less timestamp from ``timestamp_core`` text; impossible calendar
    times (month 13, 31 June) give null."""
    return F.nullif(core, F.lit("")).try_cast("timestamp_ntz")


def parse_timestamp(c: Column) -> Column:
    """Zone-less timestamp from ISO-like text; other shapes give null."""
    return timestamp_from_core(timestamp_core(c))


def finite(c: Column) -> Column:
    """Null for NaN and infinities, the value otherwise."""
    return F.when(~F.isnan(c) & (F.abs(c) != float("inf")), c)


def number_core(c: Column) -> Column:
    """The decimal text of ``c`` without surrounding white space; empty when
    the text is not a decimal number."""
    return _core(c, NUMBER_PATTERN)


def number_from_core(core: Column) -> Column:
    """Double from ``number_core`` text; an overflow to infinity gives null."""
    value = F.nullif(core, F.lit("")).try_cast("double")
    return F.when(F.abs(value) != float("inf"), value)


def parse_number(c: Column) -> Column:
    """Double from decimal text; NaN, infinity, commas and words give null.

    When many columns are parsed at once, select ``number_core`` first and
    ``number_from_core`` in a second projection, so each regular expression
    runs once per value (see ``parse_readings``).
    """
    return number_from_core(number_core(c))
