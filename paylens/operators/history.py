"""Last year's rows: matching positions and carrying codes and grades forward."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.operators.joins import null_safe_join
from paylens.sources.tables import POSITION_KEY

CODES = ("function_code", "subfunction_code", "specialization_code")


def company_history(prior: DataFrame) -> DataFrame:
    """The prior rows that count: per company (ignoring case), only those of
    its smallest last-year submission id."""
    keyed = prior.withColumn("__ckey", F.lower("company"))
    pick = keyed.groupBy("__ckey").agg(F.min("submission_id").alias("submission_id"))
    return keyed.join(pick, ["__ckey", "submission_id"], "left_semi").drop("__ckey")


def first_match_per_key(history: DataFrame, carry: Sequence[str], key: Sequence[str] = POSITION_KEY) -> DataFrame:
    """One history row per position key (nulls are a value): the smallest row_id.

    A plain aggregation, so repeated keys are combined map-side before the
    shuffle, however often one position repeats.
    """
    best = F.min(F.struct("row_id", *carry))
    return history.groupBy(*key).agg(best.alias("__m")).select(
        *key, *[F.col(f"__m.{c}").alias(c) for c in carry])


def with_prior_match(rows: DataFrame, prior: DataFrame, carry: dict[str, str],
                     key: Sequence[str] = POSITION_KEY) -> DataFrame:
    """Left-join each row to its position's first history row; ``carry`` maps
    history columns to the names they get on the row."""
    firsts = first_match_per_key(company_history(prior), list(carry), key)
    firsts = firsts.withColumnsRenamed(carry)
    return null_safe_join(rows, firsts, list(key), "left")


def companies_with_history(prior: DataFrame) -> DataFrame:
    return prior.select(F.lower("company").alias("company_key")).distinct()
