"""Text predicates and cleaning expressions (all JVM-side)."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spaces, tabs and line breaks; Spark's trim() removes spaces only.
_WS = r"^[ \t\r\n]+|[ \t\r\n]+$"


def trim_ws(c: Column) -> Column:
    """Trim spaces, tabs and line breaks from both ends."""
    return F.regexp_replace(c, _WS, "")


def is_blank(c: Column) -> Column:
    """NULL or only white space; never NULL itself."""
    return c.isNull() | (trim_ws(c) == F.lit(""))


def not_blank(c: Column) -> Column:
    return ~is_blank(c)


def is_true_text(c: Column) -> Column:
    """Text 'true' in any letter case, ignoring surrounding white space."""
    return F.coalesce(F.lower(trim_ws(c)) == F.lit("true"), F.lit(False))


def contains_any(c: Column, needles: Iterable[str], ignore_case: bool = False) -> Column:
    """OR-fold of substring tests; NULL input gives NULL."""
    needles = list(needles)
    if not needles:
        return F.lit(False)
    target = F.lower(c) if ignore_case else c
    tests = [target.contains(n.lower() if ignore_case else n) for n in needles]
    return reduce(lambda a, b: a | b, tests)


def is_digits(c: Column) -> Column:
    """Trimmed value is a non-empty run of ASCII digits; NULL gives false."""
    return F.coalesce(trim_ws(c).rlike(r"^[0-9]+$"), F.lit(False))
