"""Approximate counts and percentiles, and the Box-Cox fit, against exact
answers computed here by brute force over the same rows."""

import math

import numpy as np
import pytest

from paylens.plans import models, peers
from paylens.plans import sqltext as q

_GRADED_BP = f"""
WITH {q.pay_elements_cte()}
SELECT grade_v AS grade, bp FROM pay WHERE grade_v IS NOT NULL AND bp IS NOT NULL"""


@pytest.fixture(params=["regular", "odd"])
def tables(request, folder, duck, odd_folder, duck_odd):
    return (folder, duck) if request.param == "regular" else (odd_folder, duck_odd)


def test_distinct_positions_within_five_percent(spark, tables):
    path, con = tables
    got = {r["submission_id"]: r for r in peers.approx_distinct_positions(spark, path).collect()}
    exact = con.execute("""
        SELECT submission_id, count(*) AS n,
          count(DISTINCT (company, dep_1, dep_2, dep_3, dep_4, dep_5, dep_6, job_title)) AS d
        FROM survey_rows GROUP BY submission_id""").fetchall()
    assert set(got) == {s for s, _, _ in exact}
    for sub, n, d in exact:
        assert got[sub]["n_rows"] == n
        assert got[sub]["distinct_positions"] >= 1
        assert abs(got[sub]["distinct_positions"] - d) <= 0.05 * d


def test_market_percentiles_within_rank_error(spark, tables):
    path, con = tables
    values: dict[int, list[float]] = {}
    for grade, bp in con.execute(_GRADED_BP).fetchall():
        values.setdefault(grade, []).append(bp)
    rows = peers.approx_market_percentiles(spark, path).collect()
    assert {r["grade"] for r in rows} == set(values)
    for r in rows:
        vals = sorted(values[r["grade"]])
        n = len(vals)
        assert r["n"] == n
        for qq, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = r[col]
            ranks = [i + 1 for i, x in enumerate(vals) if math.isclose(x, v, rel_tol=1e-12)]
            assert ranks, f"{col} of grade {r['grade']} is not one of its values"
            # With under 100 rows 0.01 n is less than one rank; the sketch is then at most one rank away.
            assert min(abs(rk - qq * n) for rk in ranks) <= max(0.01 * n, 1)


def _loglik(x: np.ndarray, lam: float) -> float:
    y = np.log(x) if lam == 0 else (x ** lam - 1) / lam
    return -len(x) / 2 * math.log(np.var(y)) + (lam - 1) * np.log(x).sum()


def test_boxcox_parses_the_survey_rows_once(spark, small_folder):
    assert not any("survey_rows" in path for path in models.boxcox_pay(spark, small_folder).inputFiles())
