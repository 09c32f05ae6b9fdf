"""Row-level rule reports over ``survey_rows``: one output row per employee row
(or per row and grant), with the normalised value and a pass flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.numbers import parse_number
from paylens.functions.text import BLANK_GENERAL, BLANK_TITLE, is_blank, is_empty, is_yes, strip
from paylens.operators import fields as R
from paylens.operators.joins import bounded_broadcast
from paylens.operators.ranking import rank_within
from paylens.plans import sqltext as q
from paylens.sources.tables import DEPARTMENTS, MONEY_COLUMNS, read_table


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "survey_rows")


def parse_money_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The nine money and ratio columns read as numbers; non-numbers are null."""
    rows = _rows(spark, folder)
    return rows.select("row_id", *[parse_number(c).alias(c) for c in MONEY_COLUMNS])


def fte_check(spark: SparkSession, folder: str) -> DataFrame:
    """Full-time fraction defaulted to 1, flagged when negative or 1.5 and above."""
    return _rows(spark, folder).select("row_id", R.fte_value("fte").alias("fte_value"), R.fte_ok("fte").alias("ok"))


def salary_count_check(spark: SparkSession, folder: str) -> DataFrame:
    """Salaries per year defaulted to 12, flagged outside 12 to 15."""
    return _rows(spark, folder).select("row_id", R.salaries_value("salaries_per_year").alias("n"),
                                       R.salaries_ok("salaries_per_year").alias("ok"))


def fixed_pay_check(spark: SparkSession, folder: str) -> DataFrame:
    """Annual fixed payments, flagged when negative."""
    return _rows(spark, folder).select("row_id", parse_number("fixed_pay").alias("fixed_pay"),
                                       R.non_negative_ok("fixed_pay").alias("ok"))


def grade_check(spark: SparkSession, folder: str) -> DataFrame:
    """Survey grade: blank, or a whole number from 7 to 30."""
    return _rows(spark, folder).select("row_id", R.grade_value("grade").alias("grade"), R.grade_ok("grade").alias("ok"))


def birth_year_check(spark: SparkSession, folder: str) -> DataFrame:
    """Birth year read from free text, flagged when unreadable or outside 1936-2020."""
    year, ok = R.birth_year("birth_year")
    return _rows(spark, folder).select("row_id", year.alias("year"), ok.alias("ok"))


def hire_date_and_tenure(spark: SparkSession, folder: str, as_of=R.DEFAULT_AS_OF) -> DataFrame:
    """Hire date read day-first, its validity, and the under-one-year mark."""
    hire, ok = R.hire_date("hire_date")
    rows = _rows(spark, folder).select("row_id", "tenure", hire.alias("hire"), ok.alias("ok"))
    return rows.select("row_id", "hire", "ok", R.is_new_hire(F.col("hire"), "tenure", as_of).alias("is_new"))


def expat_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Expatriate answer as 'Да' / 'Нет'; anything else is emptied (null)."""
    return _rows(spark, folder).select("row_id", R.yes_no_label("expat").alias("expat"))


def sti_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Bonus eligibility label and checks of the actual bonus and target percentage."""
    elig = R.sti_eligible_label("sti_eligible")
    return _rows(spark, folder).select("row_id", elig.alias("eligible"),
                                       R.actual_sti_ok(elig, "actual_sti").alias("actual_ok"),
                                       R.sti_target_ok("target_sti").alias("target_ok"))


def lti_total_check(spark: SparkSession, folder: str) -> DataFrame:
    """For LTI-eligible rows: totals equal the sum of their three grants."""
    rows = _rows(spark, folder).where(is_yes("lti_eligible"))
    return rows.select(
        "row_id",
        R.lti_sum_ok("actual_lti", [f"actual_lti_{i}" for i in (1, 2, 3)], True).alias("actual_ok"),
        R.lti_sum_ok("target_lti", [f"target_lti_{i}" for i in (1, 2, 3)], True).alias("target_ok"))


def lti_grant_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Per row and grant: target fraction in 0.01-3 and an allowed payment frequency."""
    rows = _rows(spark, folder)
    grants = F.array(*[F.struct(F.lit(i).alias("grant"),
                                R.lti_target_ok(f"target_lti_{i}").alias("target_ok"),
                                R.lti_frequency_ok(f"lti_frequency_{i}").alias("frequency_ok"))
                       for i in (1, 2, 3)])
    return rows.select("row_id", F.inline(grants))


LTI_GRANT_FIELDS = ["actual_lti", "target_lti"] + [f"{f}_{i}" for i in (1, 2, 3)
                                                   for f in ("lti_type", "actual_lti", "target_lti", "lti_frequency")]


def lti_eligibility_inference(spark: SparkSession, folder: str) -> DataFrame:
    """LTI eligibility from the explicit answer, else from any filled grant field."""
    return _rows(spark, folder).select("row_id", R.lti_eligibility("lti_eligible", LTI_GRANT_FIELDS).alias("lti_eligible"))


def reporting_level_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting level from the chief executive as 'N-k'."""
    return _rows(spark, folder).select("row_id", R.reporting_level("reporting_level").alias("level"))


def fill_placeholders(spark: SparkSession, folder: str) -> DataFrame:
    """'-' for empty first-level departments and empty titles."""
    return _rows(spark, folder).select("row_id", R.placeholder_department("dep_1").alias("dep_1"),
                                       R.placeholder_title("job_title").alias("job_title"))


def drop_blank_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows left after removing lines with neither company nor title."""
    rows = _rows(spark, folder)
    return rows.where(~(is_empty("company") & is_empty("job_title"))).select("row_id", "submission_id")


def untitled_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per submission: rows kept, rows dropped for an unusable title, and their ids."""
    rows = _rows(spark, folder).withColumn("__bad", is_blank("job_title", BLANK_TITLE))
    return rows.groupBy("submission_id").agg(
        F.count_if(~F.col("__bad")).alias("kept"),
        F.count_if(F.col("__bad")).alias("dropped"),
        F.array_sort(F.collect_list(F.when(F.col("__bad"), F.col("row_id")))).alias("dropped_rows"))


def unpaid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows set aside because they carry no monthly salary."""
    s = parse_number("monthly_salary")
    rows = _rows(spark, folder).where(s.isNull() | (s == 0))
    return rows.select("row_id", "submission_id", F.col("monthly_salary").alias("raw_salary"))


def employee_id_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct whole-number employee ids per workbook; the first use of a valid
    id keeps it, every other row gets the next unused number in row order."""
    return repair_employee_ids(_rows(spark, folder)).select(
        "row_id", "submission_id", "original", "employee_id", "replaced")


def id_number(c: str) -> Column:
    """A whole number typed as an id (``12`` or ``12.0``), else null."""
    digits = F.regexp_extract(strip(c), r"^([0-9]+)(\.0)?$", 1)
    return F.when(digits != "", digits.try_cast("long"))


def repair_employee_ids(rows: DataFrame, scope: str = "submission_id") -> DataFrame:
    """Add ``original``, ``employee_id`` (long) and ``replaced`` to ``rows``.

    The repair is worked out on a narrow (scope, row_id, id) projection and
    joined back to the full rows once. Everything is aggregation or a
    distributed rank, so a workbook with a third of all rows is still spread
    over the cluster.
    """
    ids = rows.select(scope, "row_id", id_number("employee_id").alias("__id"))
    first_use = ids.where(F.col("__id").isNotNull()).groupBy(scope, "__id").agg(F.min("row_id").alias("__first"))
    ids = ids.join(first_use, [scope, "__id"], "left")
    ids = ids.withColumn("replaced", F.col("__first").isNull() | (F.col("__first") != F.col("row_id")))
    top = ids.where(~F.col("replaced")).groupBy(scope).agg(F.max("__id").alias("__top"))
    bad = rank_within(ids.where(F.col("replaced")).select(scope, "row_id"), [scope], ["row_id"], rank_col="__k")
    fixed = ids.join(bad, [scope, "row_id"], "left").join(top, scope, "left")
    new_id = F.when(F.col("replaced"), F.coalesce(F.col("__top"), F.lit(0)) + F.col("__k")).otherwise(F.col("__id"))
    fixed = fixed.select(scope, "row_id", "replaced", new_id.alias("__new_id"))
    out = rows.withColumn("original", F.col("employee_id")).join(fixed, [scope, "row_id"], "left")
    return out.withColumn("employee_id", F.col("__new_id")).drop("__new_id")


def region_allowance_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in a canonical region: allowance required versus present."""
    rows = _rows(spark, folder)
    regions = bounded_broadcast(read_table(spark, folder, "region_list").select("region", "has_allowance"))
    a = parse_number("region_allowance")
    df = rows.join(regions, "region")
    return df.select("row_id", "region", F.col("has_allowance").alias("required"),
                     (a.isNotNull() & (a != 0)).alias("present")).withColumn(
        "ok", F.col("required") == F.col("present"))


def macroregion_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Macroregion of rows whose region is already a canonical name."""
    rows = _rows(spark, folder).select("row_id", "region")
    regions = bounded_broadcast(read_table(spark, folder, "region_list").select("region", "macroregion"))
    return rows.join(regions, "region", "left").select("row_id", "region", "macroregion")


ERROR_REPORT_CHECKS = ("fte", "salaries_per_year", "fixed_pay", "grade", "birth_year", "hire_date", "region_allowance")


def row_check_failures(rows: DataFrame, regions: DataFrame) -> DataFrame:
    """Each row with ``failed``: the sorted names of the columns whose check fails."""
    _, birth_ok = R.birth_year("birth_year")
    _, hire_ok = R.hire_date("hire_date")
    a = parse_number("region_allowance")
    df = rows.join(regions.select("region", "has_allowance"), "region", "left")
    allowance_ok = F.col("has_allowance").isNull() | (F.col("has_allowance") == (a.isNotNull() & (a != 0)))
    oks = {"fte": R.fte_ok("fte"), "salaries_per_year": R.salaries_ok("salaries_per_year"),
           "fixed_pay": R.non_negative_ok("fixed_pay"), "grade": R.grade_ok("grade"),
           "birth_year": birth_ok, "hire_date": hire_ok, "region_allowance": allowance_ok}
    failed = F.array_compact(F.array(*[F.when(~ok, F.lit(name)) for name, ok in sorted(oks.items())]))
    return df.withColumn("failed", failed)


def failure_summary(rows: DataFrame, regions: DataFrame) -> DataFrame:
    """Per submission of ``rows``: failing rows, the distinct failing columns, and whether it is clean."""
    df = row_check_failures(rows.select("submission_id", "region", *ERROR_REPORT_CHECKS), bounded_broadcast(regions))
    # One aggregation: the row count and, per checked column, whether any row
    # fails it. The set of columns is fixed, so nothing grows with the rows.
    anyfail = {c: F.max(F.array_contains("failed", c)).alias(f"__any_{c}") for c in ERROR_REPORT_CHECKS}
    out = df.groupBy("submission_id").agg(F.count_if(F.size("failed") > 0).alias("failing_rows"), *anyfail.values())
    columns = F.array_sort(F.array_compact(F.array(*[F.when(F.col(f"__any_{c}"), F.lit(c))
                                                     for c in ERROR_REPORT_CHECKS])))
    return out.select("submission_id", "failing_rows", columns.alias("columns"),
                      (F.col("failing_rows") == 0).alias("clean"))


def company_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per submission: failing rows, the distinct failing columns, and whether it is clean."""
    return failure_summary(_rows(spark, folder), read_table(spark, folder, "region_list"))


DUPLICATE_FIELDS = ("company",) + DEPARTMENTS + ("job_title", "grade", "monthly_salary", "fte", "hire_date")


def duplicate_employee_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of lines of one workbook equal in every position and pay field."""
    rows = _rows(spark, folder)
    groups = rows.groupBy("submission_id", *DUPLICATE_FIELDS).agg(
        F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("__n"),
        F.array_sort(F.collect_list("row_id")).alias("__ids"))
    groups = groups.where(F.col("__n") >= 2)
    return groups.select("submission_id", "first_row_id", F.slice("__ids", 2, F.col("__n") - 1).alias("copies"))


# Reference SQL (DuckDB) for the reports above, over the same tables.
_G = q.BLANK_GENERAL


def _bl(x: str) -> str:
    return q.blank(x, _G)


PARSE_MONEY_COLUMNS_SQL = ("SELECT row_id, " + ", ".join(f"{q.num(c)} AS {c}" for c in MONEY_COLUMNS)
                           + " FROM survey_rows")

_FTE = f"CASE WHEN {q.num('fte')} IS NULL OR {q.num('fte')} = 0 THEN 1.0 ELSE {q.num('fte')} END"
FTE_CHECK_SQL = f"SELECT row_id, {_FTE} AS fte_value, NOT ({_FTE} < 0 OR {_FTE} >= 1.5) AS ok FROM survey_rows"

_N = f"coalesce({q.num('salaries_per_year')}, 12.0)"
SALARY_COUNT_CHECK_SQL = f"SELECT row_id, {_N} AS n, {_N} BETWEEN 12 AND 15 AS ok FROM survey_rows"

FIXED_PAY_CHECK_SQL = (f"SELECT row_id, {q.num('fixed_pay')} AS fixed_pay, "
                       f"coalesce({q.num('fixed_pay')} >= 0, true) AS ok FROM survey_rows")

_GN = q.num("grade")
GRADE_CHECK_SQL = (f"SELECT row_id, {q.grade('grade')} AS grade, "
                   f"({_GN} IS NULL OR ({_GN} = floor({_GN}) AND {_GN} BETWEEN 7 AND 30)) AS ok FROM survey_rows")

_BT = q.strip("birth_year")
_BY = (f"coalesce(CASE WHEN regexp_full_match({_BT}, '[0-9]{{2}}[.][0-9]{{2}}[.][0-9]{{4}}') "
       f"THEN year(try_strptime({_BT}, '%d.%m.%Y')) END, CAST(floor({q.num(_BT)}) AS BIGINT), "
       f"CAST(nullif(regexp_extract({_BT}, '(^|[^0-9])(19[0-9]{{2}}|20[0-9]{{2}})([^0-9]|$)', 2), '') AS BIGINT))")
BIRTH_YEAR_CHECK_SQL = f"""
SELECT row_id,
  CASE WHEN NOT {_bl('birth_year')} AND {_BY} BETWEEN 1936 AND 2020 THEN CAST({_BY} AS INTEGER) END AS year,
  ({_bl('birth_year')} OR coalesce({_BY} BETWEEN 1936 AND 2020, false)) AS ok
FROM survey_rows"""

HIRE_DATE_AND_TENURE_SQL = f"""
SELECT row_id, {q.hire('hire_date')} AS hire,
  ({_bl('hire_date')} OR {q.hire('hire_date')} IS NOT NULL) AS ok,
  CASE WHEN {q.hire('hire_date')} IS NOT NULL THEN date_diff('day', {q.hire('hire_date')}, DATE '2025-12-31') < 365
       WHEN {q.token('tenure')} = 'меньше года' THEN true END AS is_new
FROM survey_rows"""

EXPAT_NORMALIZATION_SQL = f"""
SELECT row_id, CASE WHEN {q.token('expat')} IN ('да', 'д', 'yes', 'y') THEN 'Да'
                    WHEN {q.token('expat')} IN ('нет', 'н', 'no', 'n') THEN 'Нет' END AS expat
FROM survey_rows"""

_TS = q.num("target_sti", signed=False)
STI_CHECKS_SQL = f"""
SELECT row_id, CASE WHEN {q.yes('sti_eligible')} THEN 'Да' ELSE 'Нет' END AS eligible,
  NOT (NOT {q.yes('sti_eligible')} AND {q.num('actual_sti')} IS NOT NULL AND {q.num('actual_sti')} <> 0) AS actual_ok,
  ({_bl('target_sti')} OR coalesce({_TS} > 0.02 AND {_TS} < 3, false)) AS target_ok
FROM survey_rows"""


def _parts_sum(prefix: str) -> str:
    return " + ".join(f"coalesce({q.num(f'{prefix}_{i}')}, 0)" for i in (1, 2, 3))


LTI_TOTAL_CHECK_SQL = f"""
SELECT row_id,
  abs(coalesce({q.num('actual_lti')}, 0) - ({_parts_sum('actual_lti')})) <= 1e-6 AS actual_ok,
  abs(coalesce({q.num('target_lti')}, 0) - ({_parts_sum('target_lti')})) <= 1e-6 AS target_ok
FROM survey_rows WHERE {q.yes('lti_eligible')}"""

LTI_GRANT_CHECKS_SQL = " UNION ALL ".join(f"""
SELECT row_id, {i} AS "grant",
  ({_bl(f'target_lti_{i}')} OR coalesce({q.num(f'target_lti_{i}', signed=False)} BETWEEN 0.01 AND 3, false)) AS target_ok,
  ({_bl(f'lti_frequency_{i}')} OR coalesce({q.num(f'lti_frequency_{i}')} IN (0.25, 0.5, 1, 2, 3, 4), false)) AS frequency_ok
FROM survey_rows""" for i in (1, 2, 3))

LTI_ELIGIBILITY_INFERENCE_SQL = f"""
SELECT row_id, CASE WHEN {q.token('lti_eligible')} = 'да' THEN 'Да'
                    WHEN {q.token('lti_eligible')} = 'нет' THEN 'Нет'
                    WHEN {' OR '.join('NOT ' + _bl(c) for c in LTI_GRANT_FIELDS)} THEN 'Да'
                    WHEN {_bl('lti_eligible')} THEN 'Нет'
                    ELSE lti_eligible END AS lti_eligible
FROM survey_rows"""

_RL = "CAST(nullif(regexp_extract(reporting_level, '([0-9]{1,2})', 1), '') AS INTEGER)"
REPORTING_LEVEL_NORMALIZATION_SQL = f"""
SELECT row_id, CASE WHEN {_RL} BETWEEN 1 AND 20 THEN 'N-' || CAST({_RL} AS VARCHAR) END AS level
FROM survey_rows"""

FILL_PLACEHOLDERS_SQL = f"""
SELECT row_id, CASE WHEN {_bl('dep_1')} THEN '-' ELSE dep_1 END AS dep_1,
  CASE WHEN job_title IS NULL OR {q.strip('job_title')} = '' THEN '-' ELSE job_title END AS job_title
FROM survey_rows"""

DROP_BLANK_ROWS_SQL = """
SELECT row_id, submission_id FROM survey_rows
WHERE NOT ((company IS NULL OR company = '') AND (job_title IS NULL OR job_title = ''))"""

_UT = q.blank("job_title", q.BLANK_NARROW + ("na", "n/a", "nil", "undefined", "<na>"))
UNTITLED_ROWS_SQL = f"""
SELECT submission_id, count(*) FILTER (WHERE NOT {_UT}) AS kept, count(*) FILTER (WHERE {_UT}) AS dropped,
  coalesce(list_sort(list(row_id) FILTER (WHERE {_UT})), []) AS dropped_rows
FROM survey_rows GROUP BY submission_id"""

UNPAID_ROWS_SQL = f"""
SELECT row_id, submission_id, monthly_salary AS raw_salary FROM survey_rows
WHERE {q.num('monthly_salary')} IS NULL OR {q.num('monthly_salary')} = 0"""

EMPLOYEE_ID_REPAIR_SQL = f"""
WITH t AS (
  SELECT row_id, submission_id, employee_id AS original,
    CAST(nullif(regexp_extract({q.strip('employee_id')}, '^([0-9]+)([.]0)?$', 1), '') AS BIGINT) AS id
  FROM survey_rows),
f AS (SELECT *, id IS NULL OR row_number() OVER (PARTITION BY submission_id, id ORDER BY row_id) > 1 AS replaced FROM t),
m AS (SELECT submission_id, max(id) FILTER (WHERE NOT replaced) AS top FROM f GROUP BY submission_id),
k AS (SELECT f.*, CASE WHEN replaced THEN row_number() OVER (PARTITION BY submission_id, replaced ORDER BY row_id) END AS k
      FROM f)
SELECT row_id, k.submission_id, original,
  CASE WHEN replaced THEN coalesce(m.top, 0) + k ELSE id END AS employee_id, replaced
FROM k JOIN m USING (submission_id)"""

REGION_ALLOWANCE_CHECK_SQL = f"""
SELECT row_id, r.region, l.has_allowance AS required,
  coalesce({q.num('region_allowance')} <> 0, false) AS present,
  l.has_allowance = coalesce({q.num('region_allowance')} <> 0, false) AS ok
FROM survey_rows r JOIN region_list l ON r.region = l.region"""

MACROREGION_LOOKUP_SQL = """
SELECT row_id, r.region, l.macroregion FROM survey_rows r LEFT JOIN region_list l ON r.region = l.region"""

COMPANY_ERROR_REPORT_SQL = f"""
WITH f AS (
  SELECT r.submission_id, r.row_id, list_sort(list_filter([
    CASE WHEN NOT ({_BY} BETWEEN 1936 AND 2020 OR {_bl('birth_year')}) OR ({_BY} IS NULL AND NOT {_bl('birth_year')}) THEN 'birth_year' END,
    CASE WHEN ({_FTE} < 0 OR {_FTE} >= 1.5) THEN 'fte' END,
    CASE WHEN {q.num('fixed_pay')} < 0 THEN 'fixed_pay' END,
    CASE WHEN {_GN} IS NOT NULL AND NOT ({_GN} = floor({_GN}) AND {_GN} BETWEEN 7 AND 30) THEN 'grade' END,
    CASE WHEN NOT ({_bl('hire_date')} OR {q.hire('hire_date')} IS NOT NULL) THEN 'hire_date' END,
    CASE WHEN l.has_allowance IS NOT NULL
          AND l.has_allowance <> coalesce({q.num('region_allowance')} <> 0, false) THEN 'region_allowance' END,
    CASE WHEN NOT ({_N} BETWEEN 12 AND 15) THEN 'salaries_per_year' END], lambda x: x IS NOT NULL)) AS failed
  FROM survey_rows r LEFT JOIN region_list l ON r.region = l.region)
SELECT submission_id, count(*) FILTER (WHERE len(failed) > 0) AS failing_rows,
  list_sort(list_distinct(flatten(list(failed)))) AS columns,
  count(*) FILTER (WHERE len(failed) > 0) = 0 AS clean
FROM f GROUP BY submission_id"""

_DUP = ", ".join(DUPLICATE_FIELDS)
DUPLICATE_EMPLOYEE_LINES_SQL = f"""
SELECT submission_id, min(row_id) AS first_row_id, list_sort(list(row_id))[2:] AS copies
FROM survey_rows GROUP BY submission_id, {_DUP} HAVING count(*) >= 2"""
