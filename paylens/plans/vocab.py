"""Free-text answers normalised to fixed vocabularies, and region resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.operators import vocab as V
from paylens.operators.regions import resolve_regions
from paylens.plans.profiles import with_profile
from paylens.sources.tables import read_table


def region_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's region (or city) text resolved to a canonical region, with a flag."""
    rows = read_table(spark, folder, "survey_rows").select("row_id", "submission_id", "region", "city")
    rows = with_profile(rows, read_table(spark, folder, "survey_profiles"), ["lang"])
    out = resolve_regions(rows, read_table(spark, folder, "place_aliases"), read_table(spark, folder, "region_list"))
    return out.select("row_id", "source_text", "resolved", "ok")


def _normalized(spark: SparkSession, folder: str, col: str, kind: str, keep: bool, raises: bool, out: str) -> DataFrame:
    rows = read_table(spark, folder, "survey_rows").select("row_id", col)
    df = V.keyword_normalization(rows, col, kind, keep, raises)
    return df.select("row_id", F.col(col).alias("raw"), F.col("__value").alias(out), F.col("__ok").alias("ok"))


def role_type_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Manager / specialist answer as 'Руководитель' or 'Специалист'; unmatched text
    is kept lower-cased and flagged."""
    return _normalized(spark, folder, "role_type", "role", True, True, "role_type")


def performance_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Performance rating as one of three Russian ratings; unmatched text becomes null."""
    return _normalized(spark, folder, "performance", "performance", False, False, "performance")


def gender_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Gender as 'Ж' or 'М' from the first matching word; otherwise null."""
    return _normalized(spark, folder, "gender", "gender", False, False, "gender")


def lti_type_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Each grant's plan type as one of seven plan labels; unmatched text is kept and flagged."""
    rows = read_table(spark, folder, "survey_rows")
    grants = rows.select("row_id", F.inline(F.array(*[
        F.struct(F.lit(i).alias("grant"), F.col(f"lti_type_{i}").alias("lti_type")) for i in (1, 2, 3)])))
    df = V.keyword_normalization(grants, "lti_type", "lti_type", True, True)
    return df.select("row_id", "grant", F.col("lti_type").alias("raw"), F.col("__value").alias("lti_type"),
                     F.col("__ok").alias("ok"))
