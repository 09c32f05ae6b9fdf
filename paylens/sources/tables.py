"""Read the survey's Parquet tables by name from a folder.

Every table is one Parquet dataset ``<folder>/<name>.parquet``. Readers return
lazy DataFrames, so filters and column choices made later are pushed into the
scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.session import is_folder, keep_methods_compilable, ship_library

# Tables that grow with the number of workbooks.
GROWING_TABLES = ("survey_rows", "survey_profiles", "prior_rows", "code_fixes", "grade_fixes")
# Small, fixed reference tables (catalogues, bands, regions).
REFERENCE_TABLES = ("job_catalogue", "grade_bands", "region_list", "place_aliases",
                    "code_texts", "title_examples")

# Department levels of the position key, top to bottom.
DEPARTMENTS = ("dep_1", "dep_2", "dep_3", "dep_4", "dep_5", "dep_6")
# The position key: employer, six department levels and the job title.
POSITION_KEY = ("company",) + DEPARTMENTS + ("job_title",)

# Text columns that hold money or ratios.
MONEY_COLUMNS = ("fte", "monthly_salary", "region_allowance", "salaries_per_year", "fixed_pay",
                 "actual_sti", "target_sti", "actual_lti", "target_lti")
# The three repeated long-term-incentive grant groups.
GRANTS = (1, 2, 3)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that has fewer splits than the cluster has cores.

    A growing table written as one file with one row group is read by a
    single task, and every row-level parse after it would run on one core. A
    round-robin exchange then spreads the rows; filters and column pruning
    still reach the scan below it. A large table already has many splits
    and is returned unchanged, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table. Timestamps without a zone are taken as UTC instants;
    growing tables with too few splits are spread over the cores."""
    ship_library(spark)
    keep_methods_compilable(spark)
    df = spark.read.parquet(table_path(folder, name))
    ntz = [f.name for f in df.schema.fields if f.dataType.typeName() == "timestamp_ntz"]
    if ntz:
        df = df.withColumns({c: F.col(c).cast("timestamp") for c in ntz})
    if name in GROWING_TABLES:
        df = spread(df)
    return df


def combine_tables(frames: list[DataFrame]) -> DataFrame:
    """Stack tables from several submissions or stages, aligned by column
    name; a column missing from one of them is null there. Rows are kept as
    they are (a union, not a distinct)."""
    if not frames:
        raise ValueError("no tables to combine")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


class Tables:
    """Lazy access to all tables of one folder: ``Tables(spark, folder).survey_rows``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read one table as a stream of its files (new files are picked up as they land).

    A table stored as a folder is watched itself; a table of one file is watched by its name.
    """
    ship_library(spark)
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if is_folder(spark, path):
        folder = path
    else:
        reader = reader.option("pathGlobFilter", f"{name}.parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    df = reader.parquet(folder)
    ntz = [f.name for f in schema.fields if f.dataType.typeName() == "timestamp_ntz"]
    if ntz:
        df = df.withColumns({c: F.col(c).cast("timestamp") for c in ntz})
    return df
