"""Building blocks for the DuckDB reference SQL kept beside each query.

The reference SQL states what a query returns in plain SQL over the same
tables; tests run it in DuckDB and compare with the Spark result.
"""

from __future__ import annotations


def strip(x: str) -> str:
    ws = "[\\s\\x{00A0}\\x{2007}\\x{202F}\\x{2028}\\x{2029}\\x{3000}\\x{1680}\\x{2000}-\\x{200A}\\x{205F}\\x{0085}]"
    return f"regexp_replace({x}, '^{ws}+|{ws}+$', '', 'g')"


def token(x: str) -> str:
    return f"lower({strip(x)})"


def blank(x: str, tokens: tuple[str, ...]) -> str:
    listed = ", ".join("'" + t.replace("'", "''") + "'" for t in tokens)
    return f"({x} IS NULL OR {token(x)} IN ({listed}))"


def num(x: str, signed: bool = True) -> str:
    t = f"replace(regexp_replace({x}, '[ \\x{{00A0}}]', '', 'g'), ',', '.')"
    sign = "[+-]?" if signed else ""
    return (f"(CASE WHEN regexp_full_match({t}, '{sign}([0-9]+[.]?[0-9]*|[.][0-9]+)') "
            f"THEN CAST({t} AS DOUBLE) END)")


def grade(x: str) -> str:
    g = num(x)
    return f"(CASE WHEN {g} = floor({g}) AND {g} BETWEEN 7 AND 30 THEN CAST({g} AS INTEGER) END)"


def hire(x: str) -> str:
    t = strip(x)
    d = (f"(CASE WHEN regexp_full_match({t}, '[0-9]{{2}}[.][0-9]{{2}}[.][0-9]{{4}}') "
         f"THEN CAST(try_strptime({t}, '%d.%m.%Y') AS DATE) "
         f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
         f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END)")
    return f"(CASE WHEN year({d}) BETWEEN 1940 AND 2026 THEN {d} END)"


def is_new(hire_x: str, tenure_x: str, as_of: str = "2025-12-31") -> str:
    h = hire(hire_x)
    return (f"coalesce(CASE WHEN {h} IS NOT NULL THEN date_diff('day', {h}, DATE '{as_of}') < 365 "
            f"WHEN {token(tenure_x)} = 'меньше года' THEN true END, false)")


def yes(x: str) -> str:
    return f"coalesce({token(x)} IN ('да', 'д', 'yes', 'y'), false)"


YES = ("да", "д", "yes", "y")
BLANK_GENERAL = ("", "nan", "none", "null", "n/a", "na", "-", "--")
BLANK_NARROW = ("", "nan", "none", "null")


def pay_elements_cte(source: str = "survey_rows") -> str:
    """CTEs ``pay_in`` and ``pay`` with the ten elements of every paid row."""
    return f"""
pay_in AS (
  SELECT *,
    {num('monthly_salary')} AS i_sal,
    CASE WHEN {num('fte')} IS NULL OR {num('fte')} = 0 THEN 1.0 ELSE {num('fte')} END AS i_fte,
    coalesce({num('salaries_per_year')}, 12.0) AS i_n,
    coalesce({num('fixed_pay')}, 0.0) AS i_fixed,
    coalesce({num('region_allowance')}, 0.0) AS i_allow,
    {num('actual_sti')} AS i_asti, {num('target_sti')} AS i_tsti,
    {num('actual_lti')} AS i_alti, {num('target_lti')} AS i_tlti,
    {yes('sti_eligible')} AS i_s, {yes('lti_eligible')} AS i_l,
    CASE WHEN sti_eligible IS NOT NULL THEN {yes('sti_eligible')} END AS i_sk,
    CASE WHEN lti_eligible IS NOT NULL THEN {yes('lti_eligible')} END AS i_lk,
    {is_new('hire_date', 'tenure')} AS i_new,
    {grade('grade')} AS grade_v
  FROM {source}
  WHERE {num('monthly_salary')} IS NOT NULL AND {num('monthly_salary')} <> 0),
pay_bp AS (
  SELECT *, i_sal / i_fte * i_n AS ap,
    i_sal / i_fte * i_n + i_fixed / i_fte + i_allow * i_n / i_fte AS bp
  FROM pay_in),
pay AS (
  SELECT *,
    CASE WHEN i_s AND NOT i_new AND i_asti IS NOT NULL AND bp <> 0 AND i_asti / bp > 0.05 THEN i_asti END AS vp,
    CASE WHEN i_s AND i_tsti IS NOT NULL AND i_tsti <> 0 THEN i_tsti END AS ti,
    CASE WHEN NOT i_s THEN bp WHEN NOT i_new AND i_asti IS NOT NULL THEN bp + i_asti END AS tc,
    CASE WHEN NOT i_s THEN bp WHEN i_tsti IS NOT NULL AND i_tsti <> 0 THEN bp * (1 + i_tsti) END AS ttc,
    CASE WHEN i_l AND NOT i_new AND i_alti IS NOT NULL AND bp <> 0 AND i_alti / bp > 0.05 THEN i_alti END AS ltip,
    CASE WHEN i_l AND i_tlti IS NOT NULL AND i_tlti <> 0 THEN i_tlti END AS tltip,
    CASE WHEN i_sk IS NULL OR i_lk IS NULL OR (i_new AND (i_sk OR i_lk))
              OR (i_sk AND i_asti IS NULL) OR (i_lk AND i_alti IS NULL) THEN NULL
         ELSE bp + CASE WHEN i_sk THEN i_asti ELSE 0 END + CASE WHEN i_lk THEN i_alti ELSE 0 END END AS tdc,
    CASE WHEN (i_s AND (i_tsti IS NULL OR i_tsti = 0)) OR (i_l AND (i_tlti IS NULL OR i_tlti = 0)) THEN NULL
         ELSE bp + bp * CASE WHEN i_s THEN i_tsti ELSE 0 END + bp * CASE WHEN i_l THEN i_tlti ELSE 0 END END AS ttdc
  FROM pay_bp)"""


def code(x: str) -> str:
    """Job code as compared everywhere: trimmed, upper-cased, blank is null."""
    return f"(CASE WHEN NOT {blank(x, BLANK_NARROW)} THEN upper({strip(x)}) END)"


def role(spec: str = "specialization_code", sub: str = "subfunction_code") -> str:
    """The grading code: the specialization when filled, else the subfunction."""
    return f"coalesce({code(spec)}, {code(sub)})"


POSITION = ("company", "dep_1", "dep_2", "dep_3", "dep_4", "dep_5", "dep_6", "job_title")


def same(left: str, right: str, cols=POSITION) -> str:
    """Null-safe equality of ``cols`` between two aliases."""
    return " AND ".join(f"{left}.{c} IS NOT DISTINCT FROM {right}.{c}" for c in cols)


def rows_with_company(columns: str = "r.*") -> str:
    """Survey rows whose company is the workbook profile's company."""
    return (f"SELECT {columns} EXCLUDE (company), p.company FROM survey_rows r "
            f"LEFT JOIN survey_profiles p USING (submission_id)")


def prior_match_cte() -> str:
    """CTE ``hist_first``: per position key, last year's row with the smallest
    row_id, taken only from each company's smallest prior submission."""
    key = ", ".join(POSITION)
    return f"""
hist AS (
  SELECT * FROM prior_rows
  WHERE (lower(company), submission_id) IN (SELECT lower(company), min(submission_id) FROM prior_rows GROUP BY 1)),
hist_first AS (
  SELECT * FROM hist QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY row_id) = 1)"""
