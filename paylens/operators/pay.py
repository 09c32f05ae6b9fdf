"""Compensation elements and plausibility flags.

All elements are annual amounts normalised to full time, except ``ti`` and
``tltip``, which are fractions of base pay. Inputs are the raw text columns of
``survey_rows``; parsing happens here, so the whole chain is one projection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions.numbers import parse_number
from paylens.functions.text import is_yes, yes_or_null
from paylens.operators.fields import (DEFAULT_AS_OF, fte_value, grade_value, hire_date,
                                      is_new_hire, lti_sum_ok, salaries_value)

# A bonus or LTI counts as variable pay only above this share of base pay.
VARIABLE_PAY_THRESHOLD = 0.05
# Annual statutory minimum wage used by the minimum-wage flags.
ANNUAL_MINIMUM_WAGE = 268800.0
# A target incentive fraction at or above this is implausible.
TARGET_INCENTIVE_LIMIT = 3.0

PAY_ELEMENTS = ("ap", "bp", "vp", "ti", "tc", "ttc", "ltip", "tltip", "tdc", "ttdc")


def with_pay_inputs(rows: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Add parsed inputs: salary, fte, salary count, extras, eligibility and
    the new-hire mark. Column names start with ``in_``."""
    hire, _ = hire_date("hire_date")
    # The date is parsed once into its own column; the new-hire test reads it twice.
    rows = rows.withColumn("in_hire", hire)
    return rows.withColumns({
        "in_salary": parse_number("monthly_salary"),
        "in_fte": fte_value("fte"),
        "in_n": salaries_value("salaries_per_year"),
        "in_fixed": parse_number("fixed_pay"),
        "in_allowance": parse_number("region_allowance"),
        "in_actual_sti": parse_number("actual_sti"),
        "in_target_sti": parse_number("target_sti"),
        "in_actual_lti": parse_number("actual_lti"),
        "in_target_lti": parse_number("target_lti"),
        "in_s": is_yes("sti_eligible"),
        "in_l": is_yes("lti_eligible"),
        "in_s_known": yes_or_null("sti_eligible"),
        "in_l_known": yes_or_null("lti_eligible"),
        "in_new": F.coalesce(is_new_hire(F.col("in_hire"), "tenure", as_of), F.lit(False)),
    })


def is_paid() -> Column:
    """A monthly salary that is present and non-zero."""
    s = parse_number("monthly_salary")
    return s.isNotNull() & (s != 0)


def paid(rows: DataFrame) -> DataFrame:
    """Rows with a monthly salary that is present and non-zero."""
    return rows.where(is_paid())


def with_pay_elements(rows: DataFrame, as_of: dt.date = DEFAULT_AS_OF, keep_inputs: bool = False,
                      only_paid: bool = True) -> DataFrame:
    """Add the ten compensation elements to paid rows.

    Unpaid rows are dropped, or with ``only_paid=False`` kept with null
    elements, so a report over all rows needs no join back to them.
    Elements build on each other, so they are added in a few projections;
    Catalyst collapses them into one.
    """
    df = with_pay_inputs(paid(rows) if only_paid else rows, as_of)
    sal, fte, n = F.col("in_salary"), F.col("in_fte"), F.col("in_n")
    ap = F.try_divide(sal, fte) * n
    bp = (ap + F.try_divide(F.coalesce(F.col("in_fixed"), F.lit(0.0)), fte)
          + F.try_divide(F.coalesce(F.col("in_allowance"), F.lit(0.0)) * n, fte))
    df = df.withColumns({"ap": ap, "bp": bp})
    later = _elements_from_bp()
    df = df.withColumns({k: later[k] for k in ("vp", "ti", "tc", "ltip", "tltip", "tdc", "ttdc")})
    df = df.withColumns({"ttc": later["ttc"]})
    if not only_paid:
        df = df.withColumn("__paid", is_paid())
        df = df.withColumns({e: F.when(F.col("__paid"), F.col(e)) for e in PAY_ELEMENTS}).drop("__paid")
    if not keep_inputs:
        df = df.drop(*[c for c in df.columns if c.startswith("in_")])
    return df


def _elements_from_bp() -> dict[str, Column]:
    """The elements that follow base pay, reading ``bp`` and ``ti`` as columns."""
    bp = F.col("bp")
    s, l, new = F.col("in_s"), F.col("in_l"), F.col("in_new")
    a_sti, t_sti = F.col("in_actual_sti"), F.col("in_target_sti")
    a_lti, t_lti = F.col("in_actual_lti"), F.col("in_target_lti")

    def above(amount: Column) -> Column:
        return F.coalesce(F.try_divide(amount, bp) > VARIABLE_PAY_THRESHOLD, F.lit(False))

    ti = F.when(s & t_sti.isNotNull() & (t_sti != 0), t_sti)
    s_k, l_k = F.col("in_s_known"), F.col("in_l_known")
    tdc_null = (s_k.isNull() | l_k.isNull() | (new & (s_k | l_k))
                | (s_k & a_sti.isNull()) | (l_k & a_lti.isNull()))
    ttdc_null = (s & (t_sti.isNull() | (t_sti == 0))) | (l & (t_lti.isNull() | (t_lti == 0)))
    return {
        "vp": F.when(s & ~new & a_sti.isNotNull() & above(a_sti), a_sti),
        "ti": ti,
        "tc": F.when(~s, bp).when(~new & a_sti.isNotNull(), bp + a_sti),
        "ttc": F.when(~s, bp).when(F.col("ti").isNotNull(), bp * (F.lit(1.0) + F.col("ti"))),
        "ltip": F.when(l & ~new & a_lti.isNotNull() & above(a_lti), a_lti),
        "tltip": F.when(l & t_lti.isNotNull() & (t_lti != 0), t_lti),
        "tdc": F.when(~tdc_null, bp + F.when(s_k, a_sti).otherwise(0.0) + F.when(l_k, a_lti).otherwise(0.0)),
        "ttdc": F.when(~ttdc_null, bp + bp * F.when(s, t_sti).otherwise(0.0) + bp * F.when(l, t_lti).otherwise(0.0)),
    }


def with_plausibility_flags(df: DataFrame) -> DataFrame:
    """Add the pass/fail flags (true = plausible) to a table with pay elements
    and the submitted ``actual_lti`` text."""
    a_lti = parse_number("actual_lti")
    tc, ttc, ti, tltip, bp = (F.col(c) for c in ("tc", "ttc", "ti", "tltip", "bp"))
    return df.withColumns({
        "ok_lti_below_tc": F.coalesce(a_lti < tc, F.lit(True)),
        "ok_target_lti_below_ttc": tltip.isNull() | ttc.isNull() | F.coalesce(tltip * bp < ttc, F.lit(False)),
        "ok_min_wage_tc": F.coalesce(tc > ANNUAL_MINIMUM_WAGE, F.lit(True)),
        "ok_min_wage_ttc": F.coalesce(ttc > ANNUAL_MINIMUM_WAGE, F.lit(True)),
        "ok_ti": F.coalesce(ti < TARGET_INCENTIVE_LIMIT, F.lit(True)),
    })


def with_grade_flags(df: DataFrame) -> DataFrame:
    """Grade-versus-job flags (true = consistent); a null grade passes all."""
    g = grade_value("grade")
    sub = F.upper(F.regexp_replace(F.col("subfunction_code"), r"(?U)^\s+|\s+$", ""))
    a_lti = parse_number("actual_lti")
    return df.withColumns({
        "ok_lti_grade": g.isNull() | (g >= 13) | a_lti.isNull(),
        "ok_executive": ~F.coalesce((sub == "EMA") & (g < 17), F.lit(False)),
        "ok_worker": ~F.coalesce((sub == "PRB") & (g > 14), F.lit(False)),
        "ok_head": ~F.coalesce((F.substring(sub, 3, 1) == "Z") & (g < 14), F.lit(False)),
    })


def with_lti_parts_flags(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "ok_actual": lti_sum_ok("actual_lti", ["actual_lti_1", "actual_lti_2", "actual_lti_3"], False),
        "ok_target": lti_sum_ok("target_lti", ["target_lti_1", "target_lti_2", "target_lti_3"], False),
    })


def with_grade(df: DataFrame, name: str = "grade_value") -> DataFrame:
    return df.withColumn(name, grade_value("grade"))
