"""Job codes and grades: catalogue checks, last year's values, review queues
and analyst corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.text import BLANK_NARROW, is_blank, norm_code, strip
from paylens.operators import catalogue as C
from paylens.operators import corrections as K
from paylens.operators.fields import grade_value
from paylens.operators.history import CODES, companies_with_history, with_prior_match
from paylens.operators.joins import null_safe_join
from paylens.operators.pay import PAY_ELEMENTS, with_pay_elements
from paylens.operators.peers import group_median
from paylens.operators.ranking import rank_within
from paylens.plans import sqltext as q
from paylens.plans.profiles import with_profile
from paylens.session import cut_lineage
from paylens.sources.tables import DEPARTMENTS, POSITION_KEY, read_table

OLD_CODES = {"function_code": "old_function", "subfunction_code": "old_subfunction",
             "specialization_code": "old_specialization"}
# Pay compared with its group median: at least this ratio is "More", at most
# the lower one is "Less", anything else "Average".
MEDIAN_HIGH, MEDIAN_LOW = 2.0, 0.5


def code_hierarchy_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's codes against the catalogue: cleared when unknown, with names
    and hierarchy flags."""
    rows = read_table(spark, folder, "survey_rows").select("row_id", *CODES)
    df = C.with_catalogue_check(rows, read_table(spark, folder, "job_catalogue"))
    df = C.clear_codes(df, F.col("in_catalogue"))
    return df.select("row_id", *CODES, "function_name", "subfunction_name", "specialization_name",
                     F.col("in_catalogue").alias("known"), "sub_ok", "spec_ok")


def code_hierarchy_recheck(spark: SparkSession, folder: str) -> DataFrame:
    """Corrected codes re-checked: invalid ones cleared, with the three flags."""
    fixes = read_table(spark, folder, "code_fixes").select("row_id", "queue", *CODES)
    df = C.with_catalogue_check(fixes, read_table(spark, folder, "job_catalogue"))
    valid = F.col("in_catalogue") & F.col("sub_ok") & F.col("spec_ok")
    df = C.clear_codes(df, valid, with_names=False)
    return df.select("row_id", "queue", *CODES, "in_catalogue", "sub_ok", "spec_ok")


def rows_with_history(spark: SparkSession, folder: str, carry: dict[str, str]) -> DataFrame:
    """Survey rows with the profile company and their first matching prior row."""
    rows = read_table(spark, folder, "survey_rows")
    rows = with_profile(rows, read_table(spark, folder, "survey_profiles"), ["company"])
    return with_prior_match(rows, read_table(spark, folder, "prior_rows"), carry)


def filled_codes(df: DataFrame) -> DataFrame:
    """Each code is the row's own when non-blank, else last year's; plus
    ``unchanged`` (no old function, or the same as this year's)."""
    fills = {c: F.when(~is_blank(c, BLANK_NARROW), F.col(c)).otherwise(F.col(o)) for c, o in OLD_CODES.items()}
    unchanged = F.col("old_function").isNull() | F.coalesce(F.col("old_function") == F.col("function_code"), F.lit(False))
    return df.withColumn("unchanged", unchanged).withColumn(
        "was_empty", is_blank("function_code", BLANK_NARROW)).withColumns(fills)


def prior_year_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes carried forward from last year's matching position, with change flags."""
    df = filled_codes(rows_with_history(spark, folder, OLD_CODES))
    return df.select("row_id", *OLD_CODES.values(), *CODES, "unchanged")


def filled_grades(df: DataFrame) -> DataFrame:
    cur = grade_value("grade")
    return df.withColumn("__cur", cur).withColumns({
        "grade": F.coalesce(F.col("__cur"), F.col("grade_old")),
        "origin": F.when(F.col("__cur").isNotNull(), "client").when(F.col("grade_old").isNotNull(), "history")
                   .otherwise("model"),
        "unchanged": F.col("grade_old").isNull() | F.coalesce(F.col("grade_old") == F.col("__cur"), F.lit(False)),
    }).drop("__cur")


def prior_year_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Grades carried forward from last year's matching position, with origin and change flag."""
    df = filled_grades(rows_with_history(spark, folder, {"grade": "grade_old"}))
    return df.select("row_id", "grade_old", "grade", "origin", "unchanged")


def fill_counts(df: DataFrame, prior: DataFrame, empty: Column, filled: Column) -> DataFrame:
    """Per submission: rows, rows ``empty`` at first, those that last year ``filled``, those left for the
    model, and whether the company (ignoring case) has last year's rows at all."""
    hist = companies_with_history(prior).withColumn("has_history", F.lit(True))
    df = df.withColumn("company_key", F.lower("company")).join(hist, "company_key", "left")
    return df.groupBy("submission_id").agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(empty).alias("empty_count"),
        F.count_if(empty & filled).alias("count_past_year"),
        F.count_if(empty & ~filled).alias("count_model"),
        F.coalesce(F.max("has_history"), F.lit(False)).alias("has_history"))


def fill_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Per submission: rows, rows lacking a function code, filled from history, left for the model."""
    df = filled_codes(rows_with_history(spark, folder, OLD_CODES))
    return fill_counts(df, read_table(spark, folder, "prior_rows"), F.col("was_empty"), F.col("function_code").isNotNull())


def grade_fill_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Per submission: rows, rows lacking a grade, filled from history, left for the models."""
    df = filled_grades(rows_with_history(spark, folder, {"grade": "grade_old"}))
    return fill_counts(df, read_table(spark, folder, "prior_rows"), F.col("origin") != "client", F.col("origin") == "history")


QUEUE_KEY = ("submission_id",) + POSITION_KEY


def first_per_queue(df: DataFrame, key, carry) -> DataFrame:
    """One row per (queue, key): the one with the smallest row_id."""
    best = F.min(F.struct("row_id", *carry))
    return df.groupBy("queue", *key).agg(best.alias("__f")).select(
        "queue", *key, F.col("__f.row_id").alias("row_id"), *[F.col(f"__f.{c}").alias(c) for c in carry])


def code_review_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Analyst queue of distinct positions: filled ones ('prefill') and ones needing a suggestion ('model')."""
    df = filled_codes(rows_with_history(spark, folder, OLD_CODES))
    df = df.withColumn("queue", F.when(F.col("function_code").isNotNull(), "prefill").otherwise("model"))
    carry = [*CODES, "old_function", "unchanged"]
    out = first_per_queue(df, QUEUE_KEY, carry)
    return out.select("queue", "submission_id", "row_id", *CODES, "old_function", "unchanged")


def code_corrections_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Codes after analyst corrections (model queue over prefill over the row), and whether they changed."""
    rows = read_table(spark, folder, "survey_rows").select("row_id", *QUEUE_KEY, *CODES)
    fixes = read_table(spark, folder, "code_fixes")
    winners = K.winning_corrections(fixes, QUEUE_KEY, CODES)
    df = K.with_queue_corrections(rows, winners, QUEUE_KEY, CODES)
    new = {c: norm_code(K.corrected(c, F.col(c)), BLANK_NARROW) for c in CODES}
    changed = F.lit(False)
    for c in CODES:
        changed = changed | ~new[c].eqNullSafe(norm_code(c, BLANK_NARROW))
    return df.select("row_id", *[new[c].alias(c) for c in CODES], changed.alias("changed"))


def _trimmed_key(df: DataFrame) -> DataFrame:
    return df.withColumns({k: F.coalesce(strip(k), F.lit("")) for k in QUEUE_KEY})


def corrected_grades(rows: DataFrame, fixes: DataFrame) -> DataFrame:
    """(row_id, model_grade, prefill_grade, row_grade) of all ``rows``: the analysts' grades by queue and the row's own."""
    rows = _trimmed_key(rows.select("row_id", *QUEUE_KEY, grade_value("grade").alias("row_grade")))
    winners = K.winning_corrections(_trimmed_key(fixes), QUEUE_KEY, ["grade"], ("row_id", "edited_at", "grade"))
    return K.with_queue_corrections(rows, winners, QUEUE_KEY, ["grade"]).drop(*QUEUE_KEY)


def grade_corrections_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Grades after analyst corrections, and which source each came from."""
    df = corrected_grades(read_table(spark, folder, "survey_rows"), read_table(spark, folder, "grade_fixes"))
    source = (F.when(F.col("model_grade").isNotNull(), "model")
              .when(F.col("prefill_grade").isNotNull(), "prefill").otherwise("row"))
    return df.select("row_id", K.corrected("grade", F.col("row_grade")).cast("int").alias("grade"),
                     source.alias("source"))


MEDIAN_GROUP = ("submission_id", "company", "job_title", "region") + CODES


def with_median_class(rows: DataFrame) -> DataFrame:
    """Add ``bp``, the group ``median``, ``class`` and ``group_id`` to every row.

    Groups are identical positions (workbook, company, title, region, codes;
    nulls are a value). Medians are exact and distributed; group numbers
    count groups by their first row within each (workbook, company).
    """
    df = with_pay_elements(rows, only_paid=False).drop(*[e for e in PAY_ELEMENTS if e != "bp"])
    # Sizes, medians and first rows each pass over the pay values; they read
    # one narrow written copy, so the pay text is not parsed again for each.
    keyed = cut_lineage(df.select("row_id", *MEDIAN_GROUP, "bp"))
    med = group_median(keyed, MEDIAN_GROUP, "bp")
    firsts = keyed.groupBy(*MEDIAN_GROUP).agg(F.min("row_id").alias("__first"))
    numbered = rank_within(firsts, ["submission_id", "company"], ["__first"], rank_col="group_id")
    # Both per-group tables have one row per group: combine them first so the
    # rows are joined once.
    per_group = null_safe_join(numbered.drop("__first"), med, MEDIAN_GROUP, "left", prefix="__m_")
    df = null_safe_join(df, per_group, MEDIAN_GROUP, "left", prefix="__g_")
    ratio = F.try_divide(F.col("bp"), F.col("median"))
    cls = F.when(ratio >= MEDIAN_HIGH, "More").when(ratio <= MEDIAN_LOW, "Less").otherwise("Average")
    return df.withColumns({"class": cls, "group_id": F.col("group_id").cast("int")})


def median_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's base pay against the median of identical positions, with group numbers."""
    rows = read_table(spark, folder, "survey_rows")
    rows = with_profile(rows, read_table(spark, folder, "survey_profiles"), ["company"])
    return with_median_class(rows).select("row_id", "median", "class", "group_id")


GRADE_QUEUE_KEY = QUEUE_KEY + ("sector", "grade", "class")


def grade_review_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Analyst queue of distinct (position, sector, grade, median class) rows."""
    df = filled_grades(rows_with_history(spark, folder, {"grade": "grade_old"}))
    return grade_queue(with_profile(df, read_table(spark, folder, "survey_profiles"), ["sector"]))


def grade_queue(df: DataFrame) -> DataFrame:
    """The grade queue of rows that carry ``grade``, ``grade_old``, ``unchanged`` and the company's sector."""
    df = with_median_class(df)
    df = df.withColumn("queue", F.when(F.col("grade").isNotNull(), "prefill").otherwise("model"))
    carry = ["bp", "median", "group_id", "grade_old", "unchanged"]
    out = first_per_queue(df, GRADE_QUEUE_KEY, carry)
    return out.select("queue", "row_id", "grade", "class", "bp", "median", "group_id", "grade_old", "unchanged")


# Reference SQL (DuckDB) for the reports above, over the same tables.
def _catalogue_check_sql(source: str, extra: str) -> str:
    levels = (("function_code", "function_name"), ("subfunction_code", "subfunction_name"),
              ("specialization_code", "specialization_name"))
    names = ",\n".join(
        f"n_{c} AS (SELECT {q.code(c)} AS k, arg_min({n}, ordinal) FILTER (WHERE {n} IS NOT NULL) AS name "
        f"FROM job_catalogue WHERE {q.code(c)} IS NOT NULL GROUP BY 1)" for c, n in levels)
    return f"""
WITH {names},
src AS (SELECT {extra}, {q.code('function_code')} AS f, {q.code('subfunction_code')} AS s,
               {q.code('specialization_code')} AS p FROM {source}),
chk AS (
  SELECT src.*, nf.name AS fname, ns.name AS sname, np.name AS pname,
    (nf.k IS NOT NULL AND ns.k IS NOT NULL AND (p IS NULL OR np.k IS NOT NULL)) AS in_catalogue,
    coalesce(starts_with(s, f), false) AS sub_ok,
    (p IS NULL OR coalesce(starts_with(p, s), false)) AS spec_ok
  FROM src LEFT JOIN n_function_code nf ON nf.k = f LEFT JOIN n_subfunction_code ns ON ns.k = s
  LEFT JOIN n_specialization_code np ON np.k = p)"""


CODE_HIERARCHY_CHECK_SQL = _catalogue_check_sql("survey_rows", "row_id") + """
SELECT row_id,
  CASE WHEN in_catalogue THEN f END AS function_code, CASE WHEN in_catalogue THEN s END AS subfunction_code,
  CASE WHEN in_catalogue THEN p END AS specialization_code, CASE WHEN in_catalogue THEN fname END AS function_name,
  CASE WHEN in_catalogue THEN sname END AS subfunction_name,
  CASE WHEN in_catalogue THEN pname END AS specialization_name,
  in_catalogue AS known, sub_ok, spec_ok
FROM chk"""

CODE_HIERARCHY_RECHECK_SQL = _catalogue_check_sql("code_fixes", "row_id, queue") + """
SELECT row_id, queue,
  CASE WHEN in_catalogue AND sub_ok AND spec_ok THEN f END AS function_code,
  CASE WHEN in_catalogue AND sub_ok AND spec_ok THEN s END AS subfunction_code,
  CASE WHEN in_catalogue AND sub_ok AND spec_ok THEN p END AS specialization_code,
  in_catalogue, sub_ok, spec_ok
FROM chk"""

_FILLED = f"""
WITH {q.prior_match_cte()},
rows_c AS ({q.rows_with_company()}),
matched AS (
  SELECT r.*, h.function_code AS old_function, h.subfunction_code AS old_subfunction,
    h.specialization_code AS old_specialization, h.grade AS grade_old
  FROM rows_c r LEFT JOIN hist_first h ON {q.same('r', 'h')}),
filled AS (
  SELECT row_id, submission_id, company, dep_1, dep_2, dep_3, dep_4, dep_5, dep_6, job_title, region,
    {q.blank('function_code', q.BLANK_NARROW)} AS was_empty,
    old_function, old_subfunction, old_specialization, grade_old,
    CASE WHEN {q.blank('function_code', q.BLANK_NARROW)} THEN old_function ELSE function_code END AS function_code,
    CASE WHEN {q.blank('subfunction_code', q.BLANK_NARROW)} THEN old_subfunction ELSE subfunction_code END
      AS subfunction_code,
    CASE WHEN {q.blank('specialization_code', q.BLANK_NARROW)} THEN old_specialization ELSE specialization_code END
      AS specialization_code,
    (old_function IS NULL OR coalesce(old_function = function_code, false)) AS unchanged,
    {q.grade('grade')} AS grade_now
  FROM matched)"""

PRIOR_YEAR_CODES_SQL = _FILLED + """
SELECT row_id, old_function, old_subfunction, old_specialization, function_code, subfunction_code,
  specialization_code, unchanged FROM filled"""

PRIOR_YEAR_GRADES_SQL = _FILLED + """
SELECT row_id, grade_old, coalesce(grade_now, grade_old) AS grade,
  CASE WHEN grade_now IS NOT NULL THEN 'client' WHEN grade_old IS NOT NULL THEN 'history' ELSE 'model' END AS origin,
  (grade_old IS NULL OR coalesce(grade_old = grade_now, false)) AS unchanged
FROM filled"""

FILL_STATISTICS_SQL = _FILLED + """
SELECT submission_id, count(*) AS total_count, count_if(was_empty) AS empty_count,
  count_if(was_empty AND function_code IS NOT NULL) AS count_past_year,
  count_if(was_empty AND function_code IS NULL) AS count_model,
  coalesce(bool_or(lower(company) IN (SELECT lower(company) FROM prior_rows)), false) AS has_history
FROM filled GROUP BY submission_id"""

GRADE_FILL_STATISTICS_SQL = _FILLED + """
SELECT submission_id, count(*) AS total_count, count_if(grade_now IS NULL) AS empty_count,
  count_if(grade_now IS NULL AND grade_old IS NOT NULL) AS count_past_year,
  count_if(grade_now IS NULL AND grade_old IS NULL) AS count_model,
  coalesce(bool_or(lower(company) IN (SELECT lower(company) FROM prior_rows)), false) AS has_history
FROM filled GROUP BY submission_id"""

_QUEUE_KEY = ("submission_id",) + q.POSITION

CODE_REVIEW_QUEUE_SQL = _FILLED + f"""
SELECT CASE WHEN function_code IS NOT NULL THEN 'prefill' ELSE 'model' END AS queue, submission_id, row_id,
  function_code, subfunction_code, specialization_code, old_function, unchanged
FROM filled
QUALIFY row_number() OVER (PARTITION BY (function_code IS NOT NULL), {', '.join(_QUEUE_KEY)} ORDER BY row_id) = 1"""


def _winners_sql(table: str, carry: str, order: str, key_expr) -> str:
    key = ", ".join(f"{key_expr(k)} AS {k}" for k in _QUEUE_KEY)
    return f"""
SELECT * FROM (SELECT queue, {key}, {carry}, row_id AS fix_row, edited_at FROM {table})
QUALIFY row_number() OVER (PARTITION BY queue, {', '.join(_QUEUE_KEY)} ORDER BY {order}) = 1"""


_CODES = ("function_code", "subfunction_code", "specialization_code")

CODE_CORRECTIONS_APPLY_SQL = f"""
WITH w AS ({_winners_sql('code_fixes', ', '.join(_CODES), 'fix_row, edited_at', lambda k: k)}),
j AS (
  SELECT r.row_id, {', '.join(f'coalesce(m.{c}, pf.{c}, r.{c}) AS new_{c}, r.{c} AS old_{c}' for c in _CODES)}
  FROM survey_rows r
  LEFT JOIN (SELECT * FROM w WHERE queue = 'model') m ON {q.same('r', 'm', _QUEUE_KEY)}
  LEFT JOIN (SELECT * FROM w WHERE queue = 'prefill') pf ON {q.same('r', 'pf', _QUEUE_KEY)})
SELECT row_id, {', '.join(f'{q.code("new_" + c)} AS {c}' for c in _CODES)},
  ({' OR '.join(f'{q.code("new_" + c)} IS DISTINCT FROM {q.code("old_" + c)}' for c in _CODES)}) AS changed
FROM j"""


def _trim_key(k: str) -> str:
    return f"coalesce({q.strip(k)}, '')"


GRADE_CORRECTIONS_APPLY_SQL = f"""
WITH w AS ({_winners_sql('grade_fixes', 'grade', 'fix_row, edited_at, grade', _trim_key)}),
r AS (SELECT row_id, {', '.join(f'{_trim_key(k)} AS {k}' for k in _QUEUE_KEY)}, {q.grade('grade')} AS g
      FROM survey_rows)
SELECT r.row_id, CAST(coalesce(m.grade, pf.grade, r.g) AS INTEGER) AS grade,
  CASE WHEN m.grade IS NOT NULL THEN 'model' WHEN pf.grade IS NOT NULL THEN 'prefill' ELSE 'row' END AS source
FROM r
LEFT JOIN (SELECT * FROM w WHERE queue = 'model') m ON {q.same('r', 'm', _QUEUE_KEY)}
LEFT JOIN (SELECT * FROM w WHERE queue = 'prefill') pf ON {q.same('r', 'pf', _QUEUE_KEY)}"""

_MEDIAN_KEY = "submission_id, company, job_title, region, function_code, subfunction_code, specialization_code"


def _median_sql(source: str) -> str:
    return f"""
med_in AS (SELECT s.*, pay.bp FROM ({source}) s LEFT JOIN (SELECT row_id, bp FROM pay) pay USING (row_id)),
med AS (
  SELECT *, median(bp) OVER (PARTITION BY {_MEDIAN_KEY}) AS median,
    min(row_id) OVER (PARTITION BY {_MEDIAN_KEY}) AS first_row FROM med_in),
classed AS (
  SELECT *, CASE WHEN median <> 0 AND bp / median >= 2 THEN 'More'
                 WHEN median <> 0 AND bp / median <= 0.5 THEN 'Less' ELSE 'Average' END AS class,
    CAST(dense_rank() OVER (PARTITION BY submission_id, company ORDER BY first_row) AS INTEGER) AS group_id
  FROM med)"""


MEDIAN_COMPARISON_SQL = "WITH " + q.pay_elements_cte() + "," + _median_sql(q.rows_with_company()) + """
SELECT row_id, median, class, group_id FROM classed"""

GRADE_REVIEW_QUEUE_SQL = _FILLED + "," + q.pay_elements_cte() + "," + _median_sql(
    "SELECT f.* EXCLUDE (function_code, subfunction_code, specialization_code, unchanged), r.function_code, "
    "r.subfunction_code, r.specialization_code, p.sector, coalesce(f.grade_now, f.grade_old) AS grade, "
    "(f.grade_old IS NULL OR coalesce(f.grade_old = f.grade_now, false)) AS unchanged "
    "FROM filled f JOIN survey_rows r USING (row_id) LEFT JOIN survey_profiles p ON p.submission_id = f.submission_id"
) + f"""
SELECT CASE WHEN grade IS NOT NULL THEN 'prefill' ELSE 'model' END AS queue, row_id, grade, class, bp, median,
  group_id, grade_old, unchanged
FROM classed
QUALIFY row_number() OVER (PARTITION BY (grade IS NOT NULL), {', '.join(_QUEUE_KEY)}, sector, grade, class
                           ORDER BY row_id) = 1"""
