"""Validation and lenient typing of text fields, as JVM-side column expressions.

Spark runs ANSI mode by default, where a bad cast fails the whole job.  These
helpers give NULL for text that does not convert instead, without changing the
session, and without a Python worker.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s: space, tab, line feed, vertical tab, form feed, carriage return.
_EDGE_SPACE = r"^\s+|\s+$"

INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"

# Contact email syntax: local part, at-sign, one label, a dot, then the tail.
EMAIL_PATTERN = r"^[A-Za-z0-9_.+\-]+@[A-Za-z0-9\-]+\.[A-Za-z0-9.\-]+\z"

# Accepted spellings of each gender code; the lookup is case-sensitive.
GENDER_SPELLINGS = {
    "M": ["Male", "M", "male", "m", "MALE"],
    "F": ["Female", "F", "f", "female", "feMale", "FEMALE"],
}
GENDER_UNKNOWN = "N"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove surrounding white space (Java's ``\\s`` class)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def lenient_integer(c: Column | str, dtype: str = "int", strip: bool = True) -> Column:
    """Whole-number text as ``dtype``; NULL for anything else or on overflow.

    ``08B`` gives NULL, ``0723`` gives 723 and `` 12 `` gives 12 when ``strip``.
    """
    text = strip_space(c) if strip else _col(c)
    return F.when(text.rlike(INT_PATTERN), text.try_cast(dtype))


def lenient_double(c: Column | str, strip: bool = True) -> Column:
    """Plain decimal text as DOUBLE; NULL otherwise (``null``, empty, words)."""
    text = strip_space(c) if strip else _col(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def lenient_cast(c: Column | str, dtype: str) -> Column:
    """Cast that yields NULL instead of failing; booleans become 1 or 0."""
    col = _col(c)
    if dtype in ("int", "integer", "bigint", "long", "smallint"):
        return lenient_integer(col, dtype)
    if dtype in ("double", "float"):
        return lenient_double(col)
    return col.try_cast(dtype)


def flag_case_when(c: Column | str, true_text: str = "true",
                   yes: str = "Y", no: str = "N", ignore_case: bool = True) -> Column:
    """``yes`` when the text equals ``true_text``; ``no`` otherwise, NULL included."""
    col = _col(c)
    test = F.lower(col) == true_text.lower() if ignore_case else col == true_text
    return F.when(test, F.lit(yes)).otherwise(F.lit(no))


def boolean_text_to_int(c: Column | str) -> Column:
    """1 for ``true``, 0 for ``false`` (any case); NULL for other text."""
    low = F.lower(_col(c))
    return F.when(low == "true", F.lit(1)).when(low == "false", F.lit(0))


def is_valid_email(c: Column | str, pattern: str = EMAIL_PATTERN) -> Column:
    """Whole-value email syntax check; NULL gives false."""
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))


def normalize_category(c: Column | str, mapping: Mapping[str, list[str]],
                       default: str | None) -> Column:
    """Exact (case-sensitive) lookup of spellings into codes."""
    col = _col(c)
    out = None
    for code, spellings in mapping.items():
        cond = col.isin(list(spellings))
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return out.otherwise(F.lit(default))


def parse_gender(c: Column | str) -> Column:
    return normalize_category(c, GENDER_SPELLINGS, GENDER_UNKNOWN)


def is_blank(c: Column | str) -> Column:
    """True for text made only of characters up to U+0020 (as CSV readers skip)."""
    return _col(c).rlike(r"^[\x00-\x20]*$")
