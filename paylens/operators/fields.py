"""Per-row field rules as Column expressions.

Each function takes column names (or Columns) and returns expressions, so a job
can apply dozens of rules in one ``withColumns`` projection that stays inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylens.functions.dates import parse_day_first_date
from paylens.functions.numbers import UNSIGNED_PATTERN, is_whole, number_text, parse_number
from paylens.functions.text import (BLANK_GENERAL, NO_LABEL, NO_TOKENS, YES_LABEL, YES_TOKENS,
                                    col_of, is_blank, norm_token, strip)

# Survey grades run from 7 to 30.
GRADE_MIN, GRADE_MAX = 7, 30
# Accepted birth years and hire years, inclusive.
BIRTH_YEAR_RANGE = (1936, 2020)
HIRE_YEAR_RANGE = (1940, 2026)
# Default as-of date for "hired less than a year ago".
DEFAULT_AS_OF = dt.date(2025, 12, 31)
# Tenure answer meaning "less than a year", compared lower-cased.
LESS_THAN_A_YEAR = "меньше года"
# Full-time fraction must stay below this.
FTE_LIMIT = 1.5
# Salaries per year: default and inclusive range.
SALARIES_DEFAULT, SALARIES_RANGE = 12.0, (12.0, 15.0)
# Allowed grant payment frequencies (per year).
LTI_FREQUENCIES = (0.25, 0.5, 1.0, 2.0, 3.0, 4.0)
# Grant target fraction range, inclusive.
LTI_TARGET_RANGE = (0.01, 3.0)
# Target bonus fraction bounds, both strict.
STI_TARGET_BOUNDS = (0.02, 3.0)
# Tolerance when comparing an LTI total with the sum of its grants.
LTI_SUM_TOLERANCE = 1e-6


def grade_parsed(c: str | Column) -> Column:
    return parse_number(c)


def grade_value(c: str | Column) -> Column:
    """Survey grade as an int: a whole number from 7 to 30, else null."""
    g = parse_number(c)
    return F.when(g.isNotNull() & is_whole(g) & g.between(GRADE_MIN, GRADE_MAX), g.cast("int"))


def grade_ok(c: str | Column) -> Column:
    """False only for a number that is not a whole grade from 7 to 30; text
    that is no number is nulled without a violation."""
    g = parse_number(c)
    return g.isNull() | (is_whole(g) & g.between(GRADE_MIN, GRADE_MAX))


def fte_value(c: str | Column) -> Column:
    """Full-time fraction; missing or zero means full time (1)."""
    v = parse_number(c)
    return F.when(v.isNull() | (v == 0), F.lit(1.0)).otherwise(v)


def fte_ok(c: str | Column) -> Column:
    v = fte_value(c)
    return ~((v < 0) | (v >= FTE_LIMIT))


def salaries_value(c: str | Column) -> Column:
    return F.coalesce(parse_number(c), F.lit(SALARIES_DEFAULT))


def salaries_ok(c: str | Column) -> Column:
    return salaries_value(c).between(*SALARIES_RANGE)


def non_negative_ok(c: str | Column) -> Column:
    """False only for a parsed value below zero; null passes."""
    return F.coalesce(parse_number(c) >= 0, F.lit(True))


def birth_year(c: str | Column) -> tuple[Column, Column]:
    """(year, ok) for a free-text birth year.

    Blank gives (null, true). Otherwise the year of a dd.mm.yyyy date, else the
    whole part of a number, else the first standalone 19xx or 20xx; a missing
    or out-of-range year gives (null, false).
    """
    t = strip(c)
    as_date = F.when(t.rlike(r"^[0-9]{2}[.][0-9]{2}[.][0-9]{4}$"),
                     F.year(F.try_to_date(t, "dd.MM.yyyy")))
    as_number = F.floor(parse_number(t)).cast("long")
    found = F.regexp_extract(t, r"(?<![0-9])(19[0-9]{2}|20[0-9]{2})(?![0-9])", 1)
    as_text = F.when(found != "", found.cast("long"))
    year = F.coalesce(as_date.cast("long"), as_number, as_text)
    blank = is_blank(c, BLANK_GENERAL)
    in_range = F.coalesce(year.between(*BIRTH_YEAR_RANGE), F.lit(False))
    return (F.when(~blank & in_range, year.cast("int")), blank | in_range)


def hire_date(c: str | Column) -> tuple[Column, Column]:
    """(hire date, ok). Blank gives (null, true); unreadable text or a year
    outside 1940-2026 gives (null, false)."""
    d = parse_day_first_date(c)
    blank = is_blank(c, BLANK_GENERAL)
    good = d.isNotNull() & F.year(d).between(*HIRE_YEAR_RANGE)
    return (F.when(good, d), blank | good)


def is_new_hire(hire: Column, tenure: str | Column, as_of: dt.date = DEFAULT_AS_OF) -> Column:
    """True when hired less than 365 days before ``as_of`` (future dates too),
    false when earlier; without a date, true if the tenure answer says
    "less than a year", else null."""
    days = F.datediff(F.lit(as_of), hire)
    by_tenure = F.when(norm_token(tenure) == LESS_THAN_A_YEAR, F.lit(True))
    return F.when(hire.isNotNull(), days < 365).otherwise(by_tenure)


def yes_no_label(c: str | Column) -> Column:
    """'Да' for the yes answers, 'Нет' for the no answers, null otherwise."""
    t = norm_token(c)
    return (F.when(t.isin(list(YES_TOKENS)), F.lit(YES_LABEL))
            .when(t.isin(list(NO_TOKENS)), F.lit(NO_LABEL)))


def sti_eligible_label(c: str | Column) -> Column:
    """'Да' for a yes answer, otherwise 'Нет' (missing included)."""
    t = norm_token(c)
    return F.when(F.coalesce(t.isin(list(YES_TOKENS)), F.lit(False)), F.lit(YES_LABEL)).otherwise(F.lit(NO_LABEL))


def unsigned_fraction(c: str | Column) -> Column:
    """Text with spaces removed and a comma read as a point, as a double when it
    is an unsigned decimal; null otherwise."""
    return parse_number(c, UNSIGNED_PATTERN)


def sti_target_ok(c: str | Column) -> Column:
    """Blank, or an unsigned decimal strictly between 0.02 and 3."""
    v = unsigned_fraction(c)
    lo, hi = STI_TARGET_BOUNDS
    return is_blank(c, BLANK_GENERAL) | F.coalesce((v > lo) & (v < hi), F.lit(False))


def actual_sti_ok(eligible_label: Column, actual: str | Column) -> Column:
    """A non-zero bonus with eligibility 'Нет' is a violation."""
    a = parse_number(actual)
    return ~((eligible_label == NO_LABEL) & a.isNotNull() & (a != 0))


def lti_target_ok(c: str | Column) -> Column:
    v = unsigned_fraction(c)
    return is_blank(c, BLANK_GENERAL) | F.coalesce(v.between(*LTI_TARGET_RANGE), F.lit(False))


def lti_frequency_ok(c: str | Column) -> Column:
    v = unsigned_fraction(c)
    return is_blank(c, BLANK_GENERAL) | F.coalesce(v.isin(list(LTI_FREQUENCIES)), F.lit(False))


def lti_sum_ok(total: str | Column, parts: list[str], nulls_as_zero_total: bool) -> Column:
    """Total equals the sum of its parts within the tolerance; null parts count
    as zero. A null total passes unless ``nulls_as_zero_total`` compares it as 0."""
    part_sum = sum((F.coalesce(parse_number(p), F.lit(0.0)) for p in parts), F.lit(0.0))
    t = parse_number(total)
    if nulls_as_zero_total:
        return F.abs(F.coalesce(t, F.lit(0.0)) - part_sum) <= LTI_SUM_TOLERANCE
    return t.isNull() | (F.abs(t - part_sum) <= LTI_SUM_TOLERANCE)


def reporting_level(c: str | Column) -> Column:
    """'N-k' from the first one or two digits of the first digit run, for k in
    1..20; null otherwise (a bare 'N' too)."""
    digits = F.regexp_extract(col_of(c), r"([0-9]{1,2})", 1)
    k = F.when(digits != "", digits.cast("int"))
    return F.when(k.between(1, 20), F.concat(F.lit("N-"), k.cast("string")))


def lti_eligibility(eligible: str | Column, grant_columns: list[str]) -> Column:
    """An explicit yes or no wins; otherwise 'Да' if any grant field is filled
    (zero counts); otherwise blank gives 'Нет' and other text is kept."""
    t = norm_token(eligible)
    any_filled = F.lit(False)
    for g in grant_columns:
        any_filled = any_filled | ~is_blank(g, BLANK_GENERAL)
    return (F.when(t == "да", F.lit(YES_LABEL))
            .when(t == "нет", F.lit(NO_LABEL))
            .when(any_filled, F.lit(YES_LABEL))
            .when(is_blank(eligible, BLANK_GENERAL), F.lit(NO_LABEL))
            .otherwise(col_of(eligible)))


def placeholder_department(c: str | Column) -> Column:
    return F.when(is_blank(c, BLANK_GENERAL), F.lit("-")).otherwise(col_of(c))


def placeholder_title(c: str | Column) -> Column:
    c = col_of(c)
    return F.when(c.isNull() | (strip(c) == ""), F.lit("-")).otherwise(c)


def money_text(c: str | Column) -> Column:
    return number_text(c)
