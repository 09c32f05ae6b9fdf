"""Workbook and company-profile reports over ``survey_profiles``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.text import BLANK_GENERAL, is_blank, strip
from paylens.operators.answers import EMPLOYEE_ANSWERS, translate_answers, unlisted_answers
from paylens.plans import sqltext as q
from paylens.sources.tables import read_table
from paylens.sources.workbooks import SHEETS, WORKBOOK_EXTENSIONS
# Company-sheet fields that must be filled, and the profile fields exported.
REQUIRED_PROFILE_FIELDS = ("company", "sector", "origin", "headcount_band")
PROFILE_FIELDS = ("sector", "origin", "headcount_band", "revenue_band")
# A company name may hold only these characters.
COMPANY_NAME_PATTERN = r"^[A-Za-z0-9_]*\z"


def profile_columns(profiles: DataFrame) -> DataFrame:
    """The profile fields joined onto employee rows, keyed by submission."""
    return profiles.select("submission_id", "company", *PROFILE_FIELDS, "lang")


def with_profile(rows: DataFrame, profiles: DataFrame, fields=("company",)) -> DataFrame:
    """Replace the typed company (and add other profile fields) from the workbook's profile.

    Profiles are one row per workbook, much smaller than the rows; adaptive
    execution broadcasts them when small and splits a hot workbook otherwise.
    """
    fields = list(fields)
    prof = profiles.select("submission_id", *fields)
    return rows.drop(*[f for f in fields if f in rows.columns]).join(prof, "submission_id", "left")


def employees_with_company(spark: SparkSession, folder: str) -> DataFrame:
    """Every employee row with its workbook's company profile; the profile name wins."""
    rows = read_table(spark, folder, "survey_rows").select("row_id", "submission_id")
    prof = profile_columns(read_table(spark, folder, "survey_profiles"))
    return rows.join(prof, "submission_id", "left").select(
        "row_id", "submission_id", "company", *PROFILE_FIELDS, "lang")


def company_profile_check(spark: SparkSession, folder: str) -> DataFrame:
    """Submission-level errors for missing or malformed company-sheet fields."""
    prof = read_table(spark, folder, "survey_profiles")
    checks = [F.struct(F.lit(f).alias("field"), F.lit("missing").alias("rule"),
                       is_blank(f, BLANK_GENERAL).alias("failed")) for f in REQUIRED_PROFILE_FIELDS]
    bad_name = ~is_blank("company", BLANK_GENERAL) & ~F.col("company").rlike(COMPANY_NAME_PATTERN)
    checks.append(F.struct(F.lit("company").alias("field"), F.lit("bad_name").alias("rule"), bad_name.alias("failed")))
    out = prof.select("submission_id", F.inline(F.array(*checks)))
    return out.where("failed").select("submission_id", "field", "rule")


def profile_vocabulary_check(spark: SparkSession, folder: str) -> DataFrame:
    """Profile answers for sector, origin, headcount and revenue that the survey form doesn't offer."""
    return unlisted_answers(read_table(spark, folder, "survey_profiles"))


def translated_answers(spark: SparkSession, folder: str) -> DataFrame:
    """The fixed answers of every row, those of English workbooks in Russian."""
    rows = with_profile(read_table(spark, folder, "survey_rows"), read_table(spark, folder, "survey_profiles"), ["lang"])
    return translate_answers(rows.select("row_id", "lang", *EMPLOYEE_ANSWERS)).drop("lang")


def company_profile_values(spark: SparkSession, folder: str) -> DataFrame:
    """Per company, the first non-null value of each profile field, by submission id."""
    prof = read_table(spark, folder, "survey_profiles").withColumn("company", strip("company"))
    prof = prof.where(F.col("company").isNotNull())
    firsts = [F.min(F.when(F.col(f).isNotNull(), F.struct("submission_id", f)))[f].alias(f) for f in PROFILE_FIELDS]
    return prof.groupBy("company").agg(*firsts)


def submission_language(spark: SparkSession, folder: str) -> DataFrame:
    """Layout language from the sheet names, the sheets it implies, and whether both exist."""
    prof = read_table(spark, folder, "survey_profiles")
    en = F.coalesce(F.array_contains("sheet_names", SHEETS["en"][0]), F.lit(False))
    lang = F.when(en, F.lit("en")).otherwise(F.lit("ru"))
    emp = F.when(en, F.lit(SHEETS["en"][0])).otherwise(F.lit(SHEETS["ru"][0]))
    comp = F.when(en, F.lit(SHEETS["en"][1])).otherwise(F.lit(SHEETS["ru"][1]))
    out = prof.select("submission_id", "sheet_names", lang.alias("lang_detected"),
                      emp.alias("employee_sheet"), comp.alias("company_sheet"))
    has = (F.coalesce(F.array_contains("sheet_names", F.col("employee_sheet")), F.lit(False))
           & F.coalesce(F.array_contains("sheet_names", F.col("company_sheet")), F.lit(False)))
    return out.select("submission_id", "lang_detected", "employee_sheet", "company_sheet", has.alias("has_sheets"))


def readable_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each workbook's file extension is one the intake reads."""
    prof = read_table(spark, folder, "survey_profiles")
    ext = F.when(F.col("file_name").contains("."), F.lower(F.substring_index("file_name", ".", -1)))
    accepted = F.coalesce(F.lower("file_name").rlike(r"\.(" + "|".join(WORKBOOK_EXTENSIONS) + ")$"), F.lit(False))
    return prof.select("submission_id", "file_name", ext.alias("extension"), accepted.alias("accepted"))


def company_key(c: str = "company") -> F.Column:
    """Company identity across workbooks: trimmed and compared ignoring case."""
    return F.lower(strip(c))


def latest_submissions(profiles: DataFrame) -> DataFrame:
    """Per company, the latest received workbook (ties to the greater id), how
    many it sent, and the ids it replaces."""
    prof = profiles.where(~is_blank("company", BLANK_GENERAL)).withColumn("__key", company_key())
    per = prof.groupBy("__key").agg(
        F.max(F.struct("received_at", "submission_id", strip("company").alias("company"))).alias("__pick"),
        F.count(F.lit(1)).alias("n_submissions"),
        F.collect_list("submission_id").alias("__all"))
    return per.select(
        F.col("__key").alias("company_key"),
        F.col("__pick.company").alias("company"), F.col("__pick.submission_id").alias("submission_id"),
        F.col("__pick.received_at").alias("received_at"), "n_submissions",
        F.array_sort(F.array_remove("__all", F.col("__pick.submission_id"))).alias("replaced"))


def latest_submission_per_company(spark: SparkSession, folder: str) -> DataFrame:
    """The workbook that counts for every company, the copies it replaces and its row count."""
    latest = latest_submissions(read_table(spark, folder, "survey_profiles"))
    counts = read_table(spark, folder, "survey_rows").groupBy("submission_id").agg(F.count(F.lit(1)).alias("rows"))
    out = latest.join(counts, "submission_id", "left")
    return out.select("company", "submission_id", "received_at", "n_submissions", "replaced",
                      F.coalesce(F.col("rows"), F.lit(0)).alias("rows"))


# Reference SQL (DuckDB) for the reports above, over the same tables.
EMPLOYEES_WITH_COMPANY_SQL = """
SELECT r.row_id, r.submission_id, p.company, p.sector, p.origin, p.headcount_band, p.revenue_band, p.lang
FROM survey_rows r LEFT JOIN survey_profiles p USING (submission_id)"""

COMPANY_PROFILE_CHECK_SQL = " UNION ALL ".join(
    [f"SELECT submission_id, '{f}' AS field, 'missing' AS rule FROM survey_profiles WHERE {q.blank(f, q.BLANK_GENERAL)}"
     for f in REQUIRED_PROFILE_FIELDS]
    + [f"SELECT submission_id, 'company', 'bad_name' FROM survey_profiles "
       f"WHERE NOT {q.blank('company', q.BLANK_GENERAL)} AND NOT regexp_full_match(company, '[A-Za-z0-9_]*')"])

COMPANY_PROFILE_VALUES_SQL = "SELECT company, " + ", ".join(
    f"arg_min({f}, submission_id) FILTER (WHERE {f} IS NOT NULL) AS {f}" for f in PROFILE_FIELDS) + f"""
FROM (SELECT * REPLACE ({q.strip('company')} AS company) FROM survey_profiles) WHERE company IS NOT NULL
GROUP BY company"""

SUBMISSION_LANGUAGE_SQL = """
WITH t AS (SELECT submission_id, sheet_names,
  CASE WHEN coalesce(list_contains(sheet_names, 'Salary Data'), false) THEN 'en' ELSE 'ru' END AS lang_detected
  FROM survey_profiles)
SELECT submission_id, lang_detected,
  CASE lang_detected WHEN 'en' THEN 'Salary Data' ELSE 'Данные' END AS employee_sheet,
  CASE lang_detected WHEN 'en' THEN 'General Information' ELSE 'Общая информация' END AS company_sheet,
  coalesce(list_contains(sheet_names, CASE lang_detected WHEN 'en' THEN 'Salary Data' ELSE 'Данные' END)
    AND list_contains(sheet_names, CASE lang_detected WHEN 'en' THEN 'General Information' ELSE 'Общая информация' END),
    false) AS has_sheets
FROM t"""

READABLE_WORKBOOKS_SQL = """
SELECT submission_id, file_name,
  CASE WHEN contains(file_name, '.') THEN lower(string_split(file_name, '.')[-1]) END AS extension,
  coalesce(regexp_matches(lower(file_name), '\\.(xlsx|xlsm|xls)$'), false) AS accepted
FROM survey_profiles"""

LATEST_SUBMISSION_PER_COMPANY_SQL = f"""
WITH p AS (SELECT *, lower({q.strip('company')}) AS k FROM survey_profiles
           WHERE NOT {q.blank('company', q.BLANK_GENERAL)}),
pick AS (SELECT k, arg_max(submission_id, (received_at, submission_id)) AS submission_id,
  arg_max({q.strip('company')}, (received_at, submission_id)) AS company,
  max(received_at) AS received_at, count(*) AS n_submissions, list(submission_id) AS ids
  FROM p GROUP BY k),
c AS (SELECT submission_id, count(*) AS n FROM survey_rows GROUP BY submission_id)
SELECT company, pick.submission_id, received_at, n_submissions,
  list_sort(list_filter(ids, lambda x: x <> pick.submission_id)) AS replaced, coalesce(c.n, 0) AS rows
FROM pick LEFT JOIN c USING (submission_id)"""


def profile_violations(profiles: DataFrame, fields=REQUIRED_PROFILE_FIELDS) -> DataFrame:
    """Submission-level violations of the company sheet, in the violations layout."""
    checks = [F.struct(F.lit(f).alias("column"), F.lit("profile_missing").alias("rule"),
                       is_blank(f, BLANK_GENERAL).alias("failed"), F.col(f).alias("raw_value")) for f in fields]
    bad_name = ~is_blank("company", BLANK_GENERAL) & ~F.col("company").rlike(COMPANY_NAME_PATTERN)
    checks.append(F.struct(F.lit("company").alias("column"), F.lit("profile_bad_name").alias("rule"),
                           bad_name.alias("failed"), F.col("company").alias("raw_value")))
    out = profiles.select("submission_id", F.inline(F.array(*checks))).where("failed")
    return out.select("submission_id", F.lit(None).cast("long").alias("row_id"), "rule",
                      F.lit(0).alias("rule_order"), "column", "raw_value")
