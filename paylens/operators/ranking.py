"""Exact ranks and percentiles that do not put a large group in one task.

Groups are first sized with one aggregation. A group of at most
``SMALL_GROUP_ROWS`` rows is ranked by a window or summarised by Spark's exact
``percentile`` aggregate: one task holds at most that many rows of it.

A larger group would be sorted by a single core under ``partitionBy(group)``;
a group holding a third of the data must not be. Those rows are
range-partitioned on ``(group, order)`` instead, so the group is spread over
many partitions. Each partition counts its rows per group, a small table of
those counts gives every (partition, group) segment its starting offset, and
a row's rank is that offset plus its position in the segment. The segment
table has at most (#large groups + #partitions) rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.operators.joins import bounded_broadcast

# Largest group ranked or summarised inside one task.
SMALL_GROUP_ROWS = 1_000_000

_POS = "__pos"
_PID = "__pid"


def split_by_size(df: DataFrame, keys: Sequence[str], limit: int = SMALL_GROUP_ROWS
                  ) -> tuple[DataFrame | None, DataFrame | None]:
    """(rows of groups with at most ``limit`` rows, rows of larger groups);
    either side is None when it has no rows. Null keys form their own group.

    The large-group keys number at most (rows / limit), so after a size check
    they are broadcast for the split.
    """
    keys = list(keys)
    if not keys:
        n = df.count()
        return (df, None) if n <= limit else (None, df)
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__size"))
    large_keys = sizes.where(F.col("__size") > limit).drop("__size")
    if large_keys.isEmpty():
        return df, None
    renamed = bounded_broadcast(large_keys.withColumnsRenamed({k: f"__lk{i}" for i, k in enumerate(keys)}))
    cond = F.lit(True)
    for i, k in enumerate(keys):
        cond = cond & df[k].eqNullSafe(renamed[f"__lk{i}"])
    return df.join(renamed, cond, "left_anti"), df.join(renamed, cond, "left_semi")


def _union(parts: list[DataFrame | None]) -> DataFrame:
    kept = [p for p in parts if p is not None]
    out = kept[0]
    for p in kept[1:]:
        out = out.unionByName(p)
    return out


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = left[_PID] == right["__seg_pid"]
    for i, k in enumerate(keys):
        cond = cond & left[k].eqNullSafe(right[f"__seg_k{i}"])
    return cond


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                rank_col: str = "rank", count_col: str | None = None,
                partitions: int | None = None, small_group_rows: int = SMALL_GROUP_ROWS) -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row inside its ``keys``
    group when sorted by ``order`` (ascending unless a Column says otherwise).

    Ranks are distinct within a group (``row_number`` semantics); give ``order``
    a unique tie-breaker such as ``row_id`` when rows can tie. ``count_col``
    optionally adds the group size. Null keys form their own group.
    """
    keys = list(keys)
    small, large = split_by_size(df, keys, small_group_rows)
    parts = []
    if small is not None:
        sort_cols = [o if isinstance(o, Column) else F.col(o).asc_nulls_first() for o in order]
        w = Window.partitionBy(*keys) if keys else Window.partitionBy()
        ranked = small.withColumn(rank_col, F.row_number().over(w.orderBy(*sort_cols)).cast("long"))
        if count_col:
            ranked = ranked.withColumn(count_col, F.count(F.lit(1)).over(w))
        parts.append(ranked)
    if large is not None:
        parts.append(_rank_spread(large, keys, order, rank_col, count_col, partitions))
    return _union(parts)


def _rank_spread(df: DataFrame, keys: list[str], order: Sequence[str | Column], rank_col: str,
                 count_col: str | None, partitions: int | None) -> DataFrame:
    """``rank_within`` for large groups: range partitioning spreads each
    group over many tasks."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(k).asc_nulls_first() for k in keys] + [
        o if isinstance(o, Column) else F.col(o).asc_nulls_first() for o in order]
    placed = (df.repartitionByRange(n, *sort_cols)
              .sortWithinPartitions(*sort_cols)
              .withColumn(_POS, F.monotonically_increasing_id()))
    placed = placed.withColumn(_PID, F.shiftright(F.col(_POS), 33))
    # Both consumers below must see the same partition layout and row order.
    placed = placed.persist(StorageLevel.MEMORY_AND_DISK)

    segments = placed.groupBy(_PID, *keys).agg(F.min(_POS).alias("__start"),
                                                F.count(F.lit(1)).alias("__cnt"))
    by_group = Window.partitionBy(*keys)
    earlier = by_group.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    segments = segments.withColumn("__offset", F.coalesce(F.sum("__cnt").over(earlier), F.lit(0)))
    if count_col:
        segments = segments.withColumn(count_col, F.sum("__cnt").over(by_group))
    # Renamed copies of the keys keep the self-join unambiguous.
    renamed = {_PID: "__seg_pid", **{k: f"__seg_k{i}" for i, k in enumerate(keys)}}
    segments = segments.withColumnsRenamed(renamed)
    joined = placed.join(segments, _null_safe_on(placed, segments, keys), "inner")
    out = joined.drop(*renamed.values())
    out = out.withColumn(rank_col, (F.col("__offset") + F.col(_POS) - F.col("__start") + 1).cast("long"))
    return out.drop(_POS, _PID, "__start", "__offset", "__cnt")


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str,
                      probs: dict[str, float], count_col: str = "n",
                      small_group_rows: int = SMALL_GROUP_ROWS) -> DataFrame:
    """Linearly interpolated percentiles of non-null ``value`` per ``keys`` group.

    ``probs`` maps output column names to fractions, e.g. ``{"q1": 0.25}``.
    Matches Spark's and DuckDB's exact ``percentile``/``quantile_cont``; a
    large group never has its values brought together in one task.
    Returns one row per group with a non-null value: keys, ``count_col`` and one
    column per percentile.
    """
    keys = list(keys)
    values = df.select(*keys, value).where(F.col(value).isNotNull())
    small, large = split_by_size(values, keys, small_group_rows)
    parts = []
    if small is not None:
        # Spark's exact percentile interpolates linearly between closest ranks.
        pct = F.percentile(F.col(value).cast("double"), [float(q) for q in probs.values()])
        agg = small.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col), pct.alias("__p"))
        parts.append(agg.select(*keys, count_col, *[F.col("__p")[i].alias(name) for i, name in enumerate(probs)]))
    if large is not None:
        parts.append(_percentiles_spread(large, keys, value, probs, count_col))
    return _union(parts)


def _percentiles_spread(values: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                        count_col: str) -> DataFrame:
    """``exact_percentiles`` for large groups: only the two rows around each
    requested rank are brought together."""
    ranked = _rank_spread(values, keys, [value], "__rank", "__n", None)
    r, n = F.col("__rank"), F.col("__n")
    wanted = F.lit(False)
    picks = []
    for name, q in probs.items():
        pos = (n - 1) * F.lit(float(q)) + 1
        lo, hi = F.floor(pos), F.ceil(pos)
        wanted = wanted | (r == lo) | (r == hi)
        picks += [F.max(F.when(r == lo, F.col(value))).alias(f"__lo_{name}"),
                  F.max(F.when(r == hi, F.col(value))).alias(f"__hi_{name}")]
    near = ranked.where(wanted)
    agg = near.groupBy(*keys).agg(F.max("__n").alias(count_col), *picks)
    outs = []
    for name, q in probs.items():
        pos = (F.col(count_col) - 1) * F.lit(float(q)) + 1
        frac = pos - F.floor(pos)
        lo_v, hi_v = F.col(f"__lo_{name}"), F.col(f"__hi_{name}")
        outs.append((lo_v + frac * (hi_v - lo_v)).alias(name))
    return agg.select(*keys, F.col(count_col), *outs)
