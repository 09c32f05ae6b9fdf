"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest estimated size (bytes) of a side that is shipped to every executor.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (an upper bound without
    cost-based statistics), read from the plan without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Hint ``df`` for a broadcast join only after checking it is small.

    Reference tables (catalogues, bands, regions) are small by nature, but a
    caller may pass a bigger one; beyond ``max_bytes`` the join is left to the
    planner (shuffle join, or adaptive execution's own size-checked broadcast).
    """
    if estimated_bytes(df) <= max_bytes:
        return F.broadcast(df)
    return df


def null_safe_condition(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    """``left.a <=> right.b AND ...`` for each (a, b): nulls match nulls."""
    cond = F.lit(True)
    for a, b in pairs:
        cond = cond & left[a].eqNullSafe(right[b])
    return cond


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left",
                   prefix: str = "__r_") -> DataFrame:
    """Join on ``keys`` with nulls equal; the right side's key copies are dropped."""
    renamed = right.withColumnsRenamed({k: prefix + k for k in keys})
    cond = null_safe_condition(left, renamed, [(k, prefix + k) for k in keys])
    return left.join(renamed, cond, how).drop(*[prefix + k for k in keys])
