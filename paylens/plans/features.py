"""Title and structure features used to route and grade rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.codes import role_code
from paylens.operators import features as X
from paylens.operators.fields import grade_value, reporting_level
from paylens.plans.peers import department_depth_columns
from paylens.plans.profiles import with_profile
from paylens.sources.tables import read_table


def is_leader(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's model route: leader (keywords, leader codes, Z functions) or specialist."""
    rows = read_table(spark, folder, "survey_rows")
    return rows.select("row_id", grade_value("grade").isNull().alias("ungraded"), X.is_leader().alias("is_leader"))


def specialist_seniority(spark: SparkSession, folder: str) -> DataFrame:
    """Specialist seniority class from title word prefixes and the function code."""
    rows = read_table(spark, folder, "survey_rows")
    return rows.select("row_id", X.specialist_seniority().alias("seniority"))


def reporting_level_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting level as given (N to N-4) or inferred from codes, titles, seniority and department depth."""
    rows = read_table(spark, folder, "survey_rows")
    rows = with_profile(rows, read_table(spark, folder, "survey_profiles"), ["company"])
    df = department_depth_columns(rows)
    seniority = X.leader_seniority("job_title", "function_code", "specialization_code")
    level = X.infer_reporting_level(reporting_level("reporting_level"), role_code(), F.col("job_title"), seniority,
                                    F.col("company_levels"), F.col("row_depth"))
    return df.select("row_id", reporting_level("reporting_level").alias("given"), seniority.alias("leader_seniority"),
                     level.alias("reporting_level"))
