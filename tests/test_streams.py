"""Streaming reports against batch reference results."""

import os

import pytest

from paylens.plans import profiles, streams
from paylens.sources.tables import read_table
from tests.conftest import assert_same_rows

LATE_SQL = """
WITH p AS (SELECT DISTINCT submission_id, received_at FROM survey_profiles),
c AS (SELECT submission_id, count(*) AS n FROM survey_rows GROUP BY submission_id)
SELECT CAST(received_at AS DATE) AS day, count(*) AS workbooks, coalesce(sum(n), 0) AS rows,
  CAST(received_at AS DATE) > DATE '2026-05-31' AS late
FROM p LEFT JOIN c USING (submission_id) GROUP BY ALL"""


@pytest.fixture(params=["regular", "odd"])
def tables(request, folder, duck, odd_folder, duck_odd):
    return (folder, duck) if request.param == "regular" else (odd_folder, duck_odd)


def test_late_arrivals(spark, tables):
    path, con = tables
    assert_same_rows(streams.late_arrivals_stream(spark, path), con, LATE_SQL)


def test_upsert_keeps_latest_submission_rows(spark, tables):
    folder, _ = tables
    got = streams.streaming_intake_upsert(spark, folder)
    latest = profiles.latest_submission_per_company(spark, folder).select("submission_id", "company")
    rows = read_table(spark, folder, "survey_rows").select("row_id", "submission_id")
    want = rows.join(latest, "submission_id")
    assert sorted(map(tuple, got.select("row_id", "submission_id", "company").collect())) == \
        sorted(map(tuple, want.select("row_id", "submission_id", "company").collect()))
