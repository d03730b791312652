"""Text rules of the catalogue.

Text that is equal ignoring case and trailing blanks is one value, while
accents and leading or inner blanks still count.  Grouping uses a folded key
and shows the smallest spelling by code point, so results do not depend on
which copy of a value a task happens to see first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_key(col: Column | str) -> Column:
    """Folded comparison key: trailing blanks removed, case folded.

    Lower, upper and lower again applies the full Unicode case mappings, so ``ß``,
    ``ẞ`` and ``SS`` meet.  The trims between them keep the optimizer from taking
    two case changes for one.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(F.upper(F.rtrim(F.lower(c)))))


def flag_is(col: Column | str, value: str) -> Column:
    """A code column equals ``value`` ignoring case and trailing blanks."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.rtrim(c)) == F.lit(value.upper())


def class_is(col: Column | str, value: str) -> Column:
    """A size-class label equals ``value`` ignoring case and all outer blanks."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c)) == F.lit(value.upper())


def listed_flag(range_col: Column | str = "range") -> Column:
    """An assortment row lists its product: flag ``R`` or empty (default ``R``)."""
    c = F.col(range_col) if isinstance(range_col, str) else range_col
    return c.isNull() | flag_is(c, "R")


def hungarian(col: Column | str) -> Column:
    """Hungarian alphabetical order, ignoring case (ICU collation ``hu_CI``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.collate(c, "hu_CI")
