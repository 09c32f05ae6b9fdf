"""Workbook files into cells, employee rows, and clean or held submissions."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.operators.joins import bounded_broadcast
from paylens.plans.checks import failure_summary, row_check_failures
from paylens.plans.profiles import profile_violations
from paylens.session import cut_lineage
from paylens.sources import workbooks as W
from paylens.sources.returned import mark_errors, write_files
from paylens.sources.tables import read_table
from paylens.streaming.intake import new_run_folder


def workbook_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell with a value of every workbook, and one row with ``ok`` false for each unreadable file."""
    cells = W.read_cells(read_table(spark, folder, "workbooks"))
    return cells.where("not ok or row > 0")


def employee_sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The employees of every workbook that has all expected columns, each value as typed."""
    cells = cut_lineage(W.read_cells(read_table(spark, folder, "workbooks")))
    return W.employee_rows(cells, read_table(spark, folder, "sheet_columns"))


@dataclass
class WorkbookIntake:
    decisions: DataFrame
    clean: DataFrame
    held: DataFrame


def workbook_decisions(files: DataFrame, expected: DataFrame, regions: DataFrame, cells: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(decisions, employee rows): for each file whether it is clean, else why it is held back.

    Missing headings are reported alone, since without them nothing below can be judged. One
    error of a row or of the company sheet holds the whole submission back. ``cells`` are those of
    ``files`` if already read.
    """
    cells = cut_lineage(W.read_cells(files)) if cells is None else cells
    rows = cut_lineage(W.employee_rows(cells, expected))
    failures = failure_summary(rows, regions).withColumnsRenamed({"columns": "failing_columns"})
    counts = rows.groupBy("submission_id").agg(F.count("*").alias("n_rows"))
    sorted_set = lambda c, name: F.array_sort(F.collect_set(c)).alias(name)
    missing = W.missing_headings(cells, expected).groupBy("submission_id").agg(sorted_set("field", "missing"))
    profile = profile_violations(W.company_profiles(cells)).groupBy("submission_id").agg(sorted_set("column", "profile_errors"))
    readable = cells.groupBy("submission_id").agg(F.every("ok").alias("readable"))
    df = readable
    for part in (missing, profile, counts, failures.select("submission_id", "failing_rows", "failing_columns")):
        df = df.join(part, "submission_id", "left")
    none = F.array().cast("array<string>")
    df = df.withColumn("missing", F.coalesce("missing", none)).withColumns({
        "profile_errors": F.when(F.size("missing") == 0, F.col("profile_errors"))}).withColumns({
            "profile_errors": F.coalesce("profile_errors", none), "failing_columns": F.coalesce("failing_columns", none),
            "n_rows": F.coalesce("n_rows", F.lit(0)), "failing_rows": F.coalesce("failing_rows", F.lit(0))})
    problems = F.size("missing") + F.size("profile_errors") + F.size("failing_columns")
    return df.select("submission_id", "readable", "missing", "profile_errors", "n_rows", "failing_rows", "failing_columns",
                     (F.col("readable") & (problems == 0)).alias("clean")), rows


def take_in_workbooks(files: DataFrame, expected: DataFrame, regions: DataFrame, out_path: str) -> WorkbookIntake:
    """Decide on every file and write its employee rows to ``clean`` or, with their submission's errors, to ``held``.

    Held submissions without rows are in ``decisions``, which is written too.
    """
    spark = files.sparkSession
    decisions, rows = workbook_decisions(files, expected, regions)
    path = lambda name: os.path.join(out_path, name)
    decisions.write.mode("overwrite").parquet(path("decisions"))
    decisions = spark.read.parquet(path("decisions"))
    rows.join(decisions.where("clean"), "submission_id", "left_semi").write.mode("overwrite").parquet(path("clean"))
    errors = decisions.where("not clean").select("submission_id", "profile_errors", "failing_columns")
    rows.join(errors, "submission_id").write.mode("overwrite").parquet(path("held"))
    return WorkbookIntake(decisions, spark.read.parquet(path("clean")), spark.read.parquet(path("held")))


def workbook_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Which workbooks are clean, and what holds the others back; their rows are written to two tables."""
    tables = [read_table(spark, folder, name) for name in ("workbooks", "sheet_columns", "region_list")]
    return take_in_workbooks(*tables, new_run_folder(spark, "workbook_intake")).decisions


def return_workbooks(files: DataFrame, expected: DataFrame, regions: DataFrame, out_path: str) -> DataFrame:
    """Every readable workbook that is held back, as its employer gets it: errors listed, failing cells coloured.

    The files are written to ``out_path``, one folder per submission, so that equal names don't collide.
    """
    cells = cut_lineage(W.read_cells(files))
    decisions, rows = workbook_decisions(files, expected, regions, cells)
    held = cut_lineage(decisions.where("readable and not clean"))
    failed = row_check_failures(rows.join(held, "submission_id", "left_semi"), bounded_broadcast(regions)).select(
        "submission_id", F.col("sheet_row").alias("row"), F.explode("failed").alias("field"))
    marks = failed.join(W.sheet_headings(cells, expected), ["submission_id", "field"]).groupBy("submission_id").agg(
        F.collect_list(F.struct("row", "column")).alias("marks"))
    layout = W.workbook_layout(cells).select("submission_id", "lang", F.col("employee_sheet").alias("sheet"))
    heading = F.when(F.col("lang") == "en", F.col("header_en")).otherwise(F.col("header_ru"))
    named = held.select("submission_id", F.explode("failing_columns").alias("field")).join(layout, "submission_id").join(expected, "field")
    named = named.groupBy("submission_id").agg(F.array_sort(F.collect_list(F.struct("position", heading.alias("heading")))).alias("named"))
    extension = F.regexp_extract("file_name", r"(?s)^.*(\.[^.]*)$", 1)
    name = F.concat(F.expr("left(file_name, length(file_name) - length(extension))"), F.lit("_unprocessed_"), "extension")
    df = held.join(files.select("submission_id", "file_name", "content"), "submission_id").join(layout, "submission_id")
    df = df.join(marks, "submission_id", "left").join(named, "submission_id", "left").withColumn("extension", extension)
    returned = cut_lineage(mark_errors(df.select(
        "submission_id", name.alias("file_name"), "content", "sheet", F.concat("missing", "profile_errors").alias("info_errors"),
        F.coalesce("named.heading", F.array().cast("array<string>")).alias("data_errors"),
        F.coalesce("marks", F.array().cast("array<struct<row int, column int>>")).alias("marks"))))
    write_files(returned, out_path)
    return returned


def returned_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """The held workbooks, written as files that show their employers what to correct."""
    tables = [read_table(spark, folder, name) for name in ("workbooks", "sheet_columns", "region_list")]
    return return_workbooks(*tables, new_run_folder(spark, "returned_workbooks"))
