"""Exact ranks and percentiles on both paths (groups ranked in one task and
groups spread over many), against brute force in Python."""

import random

import numpy as np
import pytest

from paylens.operators.ranking import exact_percentiles, rank_within


@pytest.fixture(scope="module")
def values(spark):
    rng = random.Random(7)
    rows = []
    rid = 0
    # One hot group, a few small ones, a null key, tied values and null values.
    for key, n in (("hot", 60), ("a", 4), ("b", 1), (None, 5), ("c", 9)):
        for _ in range(n):
            rid += 1
            v = None if rid % 13 == 0 else float(rng.choice([1, 2, 2, 3, 5, 8, 13, 21]) * 1000 + rid % 3)
            rows.append((rid, key, v))
    return spark.createDataFrame(rows, "id long, g string, v double")


@pytest.mark.parametrize("limit", [1_000_000, 5])
def test_rank_within_matches_sorting(values, limit):
    got = {r.id: (r.rank, r.n) for r in rank_within(values, ["g"], ["v", "id"], count_col="n",
                                                   small_group_rows=limit).collect()}
    rows = values.collect()
    for key in {r.g for r in rows}:
        members = sorted((r for r in rows if r.g == key),
                         key=lambda r: (r.v is not None, r.v if r.v is not None else 0, r.id))
        for i, r in enumerate(members, 1):
            assert got[r.id] == (i, len(members))


@pytest.mark.parametrize("limit", [1_000_000, 5])
def test_percentiles_match_numpy(values, limit):
    probs = {"p25": 0.25, "p50": 0.5, "p90": 0.9}
    got = {r.g: r for r in exact_percentiles(values, ["g"], "v", probs, small_group_rows=limit).collect()}
    rows = values.collect()
    for key in {r.g for r in rows}:
        vals = [r.v for r in rows if r.g == key and r.v is not None]
        if not vals:
            assert key not in got
            continue
        assert got[key].n == len(vals)
        for name, q in probs.items():
            assert got[key][name] == pytest.approx(float(np.percentile(vals, q * 100)), rel=1e-12)


def test_global_rank_without_keys(values):
    got = [r.id for r in rank_within(values, [], ["id"], small_group_rows=10).orderBy("rank").collect()]
    assert got == sorted(r.id for r in values.collect())
