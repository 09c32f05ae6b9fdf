"""Profile, workbook and title reports against their reference SQL."""

import pytest

from paylens.plans import profiles
from tests.conftest import assert_same_rows

CASES = [(profiles, n) for n in ("employees_with_company", "company_profile_check", "company_profile_values",
                                  "submission_language", "readable_workbooks", "latest_submission_per_company")]


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, folder, duck, module, name):
    assert_same_rows(getattr(module, name)(spark, folder), duck, getattr(module, name.upper() + "_SQL"))


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_folder, duck_odd, module, name):
    assert_same_rows(getattr(module, name)(spark, odd_folder), duck_odd, getattr(module, name.upper() + "_SQL"))


def test_developer_code_examples(spark):
    from paylens.functions.codes import developer_code
    df = spark.createDataFrame([("Python backend developer",), ("JavaScript developer",), ("C# / .NET dev",),
                                ("Разработчик C++",), ("Go-разработчик",), (None,)], "t string")
    got = [r[0] for r in df.select(developer_code("t")).collect()]
    assert got == ["ITA-S", "ITA", "ITA-H", "ITA-L", "ITA-M", "ITA"]
