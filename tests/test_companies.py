"""Returning employers, workbooks sent twice, reporting lines, title conflicts and the gender pay gap."""

import difflib
import random
import statistics
from collections import defaultdict

import pytest

from paylens.operators import hierarchy
from paylens.operators.hierarchy import follow_parents
from paylens.plans import reporting, returns
from paylens.plans.checks import GRADE_CHECK_SQL
from paylens.plans.profiles import latest_submission_per_company
from paylens.sources.tables import read_table


def test_companies_match_by_spelling(spark):
    # Employers made up for this test.
    names = lambda *values: spark.createDataFrame([(v,) for v in values], "company string")
    found = returns.match_companies(names("Northern Timber ", "northern timber", "Southern Gravel Ltd", "Brand New", "", None),
                                    names("NORTHERN TIMBER", "Southern Gravel Ltd.", "Long Gone", " "))
    assert {tuple(r) for r in found.collect()} == {
        ("northern timber", "northern timber", 1.0, "returned"), ("southern gravel ltd", "southern gravel ltd.", 38 / 39, "returned"),
        ("brand new", None, None, "new"), (None, "long gone", None, "lost")}


def walk(parents):
    """Level, top, loop membership, children and team of every node, by walking each chain."""
    team, children, out = defaultdict(set), defaultdict(int), {}
    for node, parent in parents.items():
        seen, at = [], parent
        while at is not None and at not in seen:
            seen.append(at)
            at = parents[at]
        for above in seen:
            team[above].add(node)
        children[parent] += 1
        out[node] = (None if at is not None else len(seen), None if at is not None else (seen or [node])[-1], node in seen)
    return {n: (*o, children[n], len(team[n] - {n})) for n, o in out.items()}


def test_chains_of_parents_equal_walking_them(spark):
    rng = random.Random(3)
    parents = {n: rng.choice([None, *range(max(0, n - 5), n)]) if n else None for n in range(300)}
    parents |= {n: n - 1 if n > 300 else None for n in range(300, 370)}  # one long chain
    for start, length in ((1000, 2), (1100, 7), (1200, 12)):  # loops with branches that lead into them
        parents |= {start + i: start + (i + 1) % length for i in range(length)}
        parents |= {start + 50 + i: start + (49 + i if i % 3 else i % length) for i in range(20)}
    found = follow_parents(spark.createDataFrame(list(parents.items()), "node long, parent long"))
    assert {r.node: (r.level, r.top, r.in_loop, r.children, r.below) for r in found.collect()} == walk(parents)
    assert follow_parents(spark.createDataFrame([], "node long, parent long")).count() == 0


def test_finished_chains_do_not_meet_in_one_task(spark, monkeypatch):
    """Nodes at their top have no key to go on from, so no step may join them by it."""
    plans = []
    cut = hierarchy.cut_lineage
    monkeypatch.setattr(hierarchy, "cut_lineage", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or cut(df))
    monkeypatch.setattr(hierarchy, "ROWS_PER_TASK", 2)  # many more tasks than the session's own number
    nodes = spark.createDataFrame([(i, i - 1 if i % 10 else None) for i in range(50)], "node long, parent long")
    assert {r.node: (r.level, r.top, r.below) for r in follow_parents(nodes).collect()} == {
        i: (i % 10, i - i % 10, 9 - i % 10) for i in range(50)}
    assert plans and not any("Join LeftOuter, (up#" in plan for plan in plans)
    assert any("RepartitionByExpression [node#" in plan and ", 25" in plan for plan in plans)


def test_managers_are_found_by_their_first_id(spark):
    rows = spark.createDataFrame([(1, "a", "7", "7"), (2, "a", "8.0", " 7 "), (3, "a", "7", "8"), (4, "a", None, "9"), (5, "b", "9", "x7")],
                                 "row_id long, submission_id string, employee_id string, manager_id string")
    assert dict(map(tuple, reporting.manager_rows(rows).collect())) == {1: None, 2: 1, 3: 2, 4: None, 5: None}


def test_reporting_lines_equal_walking_them(spark, small_folder):
    rows = reporting.reporting_lines(spark, small_folder).collect()
    want = walk({r.row_id: r.manager_row for r in rows})
    assert {r.row_id: (r.level, r.top_row, r.in_loop, r.reports, r.staff) for r in rows} == want
    assert len(rows) == read_table(spark, small_folder, "survey_rows").count()


def test_workbooks_with_the_same_lines(spark):
    """Lines that all workbooks have don't pair them; copies count as often as both have them."""
    books = {"a": ["x", "x", "y", "z"], "b": ["x", "y", "y", "w"], "c": ["x", "q"], "d": ["x", "x", "y", "z", None], "e": ["x", "r", "s"], "f": [None]}
    rows = [(f"{b}{i}", b, i, f"firm {b}", line) for b, lines in books.items() for i, line in enumerate(lines)]
    found = returns.shared_lines(spark.createDataFrame(rows, "row_id string, submission_id string, sheet_row int, company string, job_title string"))
    assert {(r.submission_a, r.submission_b, r.shared, r.share) for r in found.collect()} == {
        ("a", "b", 2, 0.5), ("a", "d", 4, 0.8)}
