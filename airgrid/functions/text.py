"""Text clean-up expressions for place names and column headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any run of Unicode white space (tabs and no-break spaces included).
_WHITE_RUN = r"(?U)\s+"
# Zero-width point where a letter follows a non-letter: each piece after a
# split there starts a new word for title-casing.
_WORD_START = r"(?<=\P{L})(?=\p{L})"


def collapse_white_space(c: Column) -> Column:
    """Trim Unicode white space at both ends and turn inner runs into one space."""
    return F.trim(F.regexp_replace(c, _WHITE_RUN, " "))


def title_case(c: Column) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter.

    Spark's ``initcap`` only starts words after spaces, so the text is cut
    wherever a letter follows a non-letter and each piece is capitalised.
    """
    pieces = F.split(c, _WORD_START)
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def normalize_text(c: Column) -> Column:
    """Canonical spelling of a name: white space collapsed, title-cased.

    Empty or blank text gives null.
    """
    collapsed = collapse_white_space(c.cast("string"))
    return F.when(collapsed != "", title_case(collapsed))


def normalize_header(name: str) -> str:
    """Snake-case a delivered column header: trim, lower-case, each space to '_'."""
    return name.strip().lower().replace(" ", "_")
