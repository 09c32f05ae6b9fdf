"""Row-level rule reports against their reference SQL."""

import pytest

from paylens.plans import checks
from tests.conftest import assert_same_rows

NAMES = ["parse_money_columns", "fte_check", "salary_count_check", "fixed_pay_check", "grade_check",
         "birth_year_check", "hire_date_and_tenure", "expat_normalization", "sti_checks", "lti_total_check",
         "lti_grant_checks", "lti_eligibility_inference", "reporting_level_normalization", "fill_placeholders",
         "drop_blank_rows", "untitled_rows", "unpaid_rows", "employee_id_repair", "region_allowance_check",
         "macroregion_lookup", "company_error_report", "duplicate_employee_lines"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, folder, duck, name):
    query = getattr(checks, name)
    sql = getattr(checks, name.upper() + "_SQL")
    assert_same_rows(query(spark, folder), duck, sql)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd_folder, duck_odd, name):
    query = getattr(checks, name)
    sql = getattr(checks, name.upper() + "_SQL")
    assert_same_rows(query(spark, odd_folder), duck_odd, sql)
