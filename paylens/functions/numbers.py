"""Reading numbers typed as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylens.functions.text import col_of

# An optionally signed decimal number: digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"
# An unsigned decimal number.
UNSIGNED_PATTERN = r"^([0-9]+[.]?[0-9]*|[.][0-9]+)\z"


def number_text(c: str | Column) -> Column:
    """Text prepared for reading as a number: ordinary and no-break spaces
    removed, decimal commas turned into points."""
    no_spaces = F.replace(F.replace(col_of(c), F.lit(" "), F.lit("")), F.lit("\u00a0"), F.lit(""))
    return F.replace(no_spaces, F.lit(","), F.lit("."))


def parse_number(c: str | Column, pattern: str = DECIMAL_PATTERN) -> Column:
    """The text as a double, or null when it is not a plain decimal number.

    ``100 000`` and ``0,15`` are read; ``15%``, ``1e5``, ``inf`` and words are null.
    A column that holds numbers already keeps them, but for negative ones where the pattern is unsigned.
    """
    c, t = col_of(c), number_text(c)
    typed = c.try_cast("double")
    allowed = typed >= 0 if pattern == UNSIGNED_PATTERN else F.lit(True)
    return (F.when(F.typeof(c) != "string", F.when(allowed, typed))
            .when(t.rlike(pattern), t.try_cast("double")))


def is_whole(x: Column) -> Column:
    return x == F.floor(x)
