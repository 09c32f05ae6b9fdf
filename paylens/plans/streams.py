"""Streaming reports: arrivals by day and the company-level clean table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.sources.tables import read_table, stream_table
from paylens.streaming import intake as S


def late_arrivals_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Workbooks and employee rows per arrival day, with late days marked, from a profile stream."""
    run = S.new_run_folder(spark, "late_arrivals")
    counts_path = os.path.join(run, "row_counts")
    rows = read_table(spark, folder, "survey_rows")
    rows.groupBy("submission_id").agg(F.count(F.lit(1)).alias("rows")).write.parquet(counts_path)
    out = os.path.join(run, "by_day")
    S.run_arrivals(stream_table(spark, folder, "survey_profiles"), spark.read.parquet(counts_path), out,
                   os.path.join(run, "checkpoint"))
    return spark.read.parquet(out).select("day", "workbooks", "rows", "late")


def streaming_intake_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows kept current per company as workbooks stream in; re-sent workbooks replace earlier ones."""
    run = S.new_run_folder(spark, "company_upsert")
    table, state = os.path.join(run, "clean_rows"), os.path.join(run, "latest")
    rows = read_table(spark, folder, "survey_rows")
    S.run_company_upsert(stream_table(spark, folder, "survey_profiles"), rows, table, state,
                         os.path.join(run, "checkpoint"))
    return S.read_clean_table(spark, table)
