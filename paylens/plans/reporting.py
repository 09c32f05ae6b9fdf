"""Who reports to whom, worked out from the typed manager ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.operators.fields import reporting_level
from paylens.operators.hierarchy import follow_parents
from paylens.plans.checks import id_number
from paylens.sources.tables import read_table


def manager_rows(rows: DataFrame) -> DataFrame:
    """(row_id, manager_row): the row of the same workbook that a row's manager id belongs to, else null.

    An id belongs to the first row that uses it. An employee is never their own manager.
    """
    ids = rows.select("submission_id", "row_id", id_number("employee_id").alias("id"), id_number("manager_id").alias("manager"))
    owners = ids.where("id is not null").groupBy("submission_id", F.col("id").alias("manager")).agg(F.min("row_id").alias("owner"))
    managed = ids.where("manager is not null").join(owners, ["submission_id", "manager"]).where("owner <> row_id")
    return rows.select("row_id").join(managed.select("row_id", F.col("owner").alias("manager_row")), "row_id", "left")


def reporting_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each employee's manager, topmost manager, level and team, and whether the employer stated the same level."""
    rows = read_table(spark, folder, "survey_rows").select("row_id", "submission_id", "employee_id", "manager_id", "reporting_level")
    lines = follow_parents(manager_rows(rows).withColumnsRenamed({"row_id": "node", "manager_row": "parent"}))
    level_ok = reporting_level("reporting_level") == F.concat(F.lit("N-"), F.col("level").cast("string"))
    return rows.join(lines.withColumnRenamed("node", "row_id"), "row_id").select(
        "row_id", "submission_id", F.col("parent").alias("manager_row"), F.col("top").alias("top_row"), "level", "in_loop",
        F.col("children").alias("reports"), F.col("below").alias("staff"), level_ok.alias("level_ok"))
