"""Text helpers: trimming, blank tests and title cleaning."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that mean "no value", compared after trimming and lower-casing.
# Narrow set: empty text and the spellings of a missing value.
BLANK_NARROW = ("", "nan", "none", "null")
# General set: the narrow set plus "not applicable" and dash placeholders.
BLANK_GENERAL = BLANK_NARROW + ("n/a", "na", "-", "--")
# Title set: the narrow set plus the placeholders seen in job-title cells.
BLANK_TITLE = BLANK_NARROW + ("na", "n/a", "nil", "undefined", "<na>")

# Answers that mean yes / no in eligibility and expatriate fields.
YES_TOKENS = ("да", "д", "yes", "y")
NO_TOKENS = ("нет", "н", "no", "n")
YES_LABEL = "Да"
NO_LABEL = "Нет"
# Every white-space character of Unicode.
WHITE_SPACE = ("\t\n\x0b\f\r \x85\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs, no-break spaces)."""
    return F.btrim(col_of(c), F.lit(WHITE_SPACE))


def norm_token(c: str | Column) -> Column:
    """Trimmed, lower-cased text, for comparing against token lists."""
    return F.lower(strip(c))


def is_blank(c: str | Column, tokens: Iterable[str] = BLANK_GENERAL) -> Column:
    """True when the value is null or one of ``tokens`` after trim and lower-case.

    Never null, so it can be used directly in filters and flags.
    """
    c = col_of(c)
    return c.isNull() | norm_token(c).isin(list(tokens))


def blank_to_null(c: str | Column, tokens: Iterable[str] = BLANK_GENERAL) -> Column:
    """Trimmed text, or null when it is blank."""
    return F.when(~is_blank(c, tokens), strip(c))


def is_empty(c: str | Column) -> Column:
    """Null or the empty string (white space is not empty)."""
    c = col_of(c)
    return c.isNull() | (c == "")


def is_yes(c: str | Column) -> Column:
    """True for the yes answers; false otherwise, including null."""
    return F.coalesce(norm_token(c).isin(list(YES_TOKENS)), F.lit(False))


def yes_or_null(c: str | Column) -> Column:
    """Like ``is_yes`` but null when the answer itself is null."""
    c = col_of(c)
    return F.when(c.isNotNull(), is_yes(c))


def norm_code(c: str | Column, tokens: Iterable[str] = BLANK_NARROW) -> Column:
    """Job code as compared everywhere: trimmed and upper-cased; blank is null."""
    return F.when(~is_blank(c, tokens), F.upper(strip(c)))


def clean_title(c: str | Column) -> Column:
    """Lower-cased title with every character other than Latin or Cyrillic
    letters, digits and white space turned into a space, spaces collapsed and
    trimmed. Null gives the empty string."""
    lowered = F.lower(F.coalesce(col_of(c), F.lit("")))
    spaced = F.regexp_replace(lowered, r"[^\p{IsLatin}\p{IsCyrillic}0-9\s]", " ")
    return strip(F.regexp_replace(spaced, r"(?U)\s+", " "))


def word_normalize(c: str | Column) -> Column:
    """Lower-case, turn punctuation (anything but word characters and spaces)
    into spaces, collapse spaces and trim; null gives ''."""
    lowered = F.lower(F.coalesce(col_of(c), F.lit("")))
    spaced = F.regexp_replace(lowered, r"(?U)[^\w\s]", " ")
    return strip(F.regexp_replace(spaced, r"(?U)\s+", " "))


def has_cyrillic(c: str | Column) -> Column:
    return F.coalesce(col_of(c).rlike("[Ѐ-ӿ]"), F.lit(False))


def title_language(c: str | Column) -> Column:
    """'ru' when the title contains a Cyrillic letter, otherwise 'en'."""
    return F.when(has_cyrillic(c), F.lit("ru")).otherwise(F.lit("en"))
