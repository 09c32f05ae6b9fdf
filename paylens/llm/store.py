"""Folders for tables that a job writes between its steps."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.session import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder of the session."""
    return os.path.join(checkpoint_dir(spark), name, uuid.uuid4().hex)


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back, so that later steps neither repeat
    its work nor depend on the executors that did it."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def blocks_for(docs: DataFrame, block_bytes: int, least: int = 1) -> int:
    """How many blocks of about ``block_bytes`` the texts of ``docs`` make, ``least`` or more."""
    total = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return max(least, 1 + total // block_bytes)
