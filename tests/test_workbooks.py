"""The workbook reader: files written here round-trip exactly into cells,
employee rows and company profiles; unreadable files become error rows."""

import os
import zipfile

import pytest

from paylens.plans.workbooks import take_in_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _ref(row: int, col: int) -> str:
    letters = ""
    while col:
        col, rem = divmod(col - 1, 26)
        letters = chr(65 + rem) + letters
    return f"{letters}{row}"


def _esc(s: str) -> str:
    return s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def write_workbook(path: str, sheets: dict[str, dict[tuple[int, int], object]]) -> None:
    """A minimal Office Open XML workbook. Text goes to the shared-string
    table, except text starting with '~', which is written inline in two runs;
    numbers are numeric cells, truth values boolean ones."""
    shared: list[str] = []
    parts = {}
    for i, (name, cells) in enumerate(sheets.items(), 1):
        rows: dict[int, list[str]] = {}
        for (r, c), v in sorted(cells.items()):
            if isinstance(v, str) and v.startswith("~"):
                xml = f'<c r="{_ref(r, c)}" t="inlineStr"><is><r><t>{_esc(v[1:3])}</t></r><r><t>{_esc(v[3:])}</t></r></is></c>'
            elif isinstance(v, str):
                shared.append(v)
                xml = f'<c r="{_ref(r, c)}" t="s"><v>{len(shared) - 1}</v></c>'
            elif isinstance(v, bool):
                xml = f'<c r="{_ref(r, c)}" t="b"><v>{int(v)}</v></c>'
            else:
                xml = f'<c r="{_ref(r, c)}"><v>{v}</v></c>'
            rows.setdefault(r, []).append(xml)
        data = "".join(f'<row r="{r}">{"".join(x)}</row>' for r, x in sorted(rows.items()))
        parts[f"xl/worksheets/sheet{i}.xml"] = f'<worksheet xmlns="{MAIN}"><sheetData>{data}</sheetData></worksheet>'
    book = "".join(f'<sheet name="{_esc(n)}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, 1))
    rels = "".join(f'<Relationship Id="rId{i}" Type="{REL}/worksheet" Target="worksheets/sheet{i}.xml"/>'
                   for i in range(1, len(sheets) + 1))
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{book}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">{rels}</Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">'
                   + "".join(f"<si><t>{_esc(s)}</t></si>" for s in shared) + "</sst>")
        for name, xml in parts.items():
            z.writestr(name, xml)


FIELDS = ("company", "job_title", "monthly_salary", "hire_date")
HEADINGS = {"en": ("Company", "Job title", "Monthly salary", "Hire date"), "ru": ("Компания", "Должность", "Оклад", "Дата приема")}

# Made-up employers and employees for the test. Columns stand in any order; a second "Job title" and the notes don't count.
EN_EMPLOYEES = {(7, 1): "Hire\n date ", (7, 2): "Job title", (7, 3): "Company", (7, 5): "Notes", (7, 6): "Job title", (7, 7): "Monthly  salary",
                (8, 1): 45292, (8, 2): "Analyst", (8, 3): "Acme", (8, 5): "extra", (8, 6): "Zebra", (8, 7): 150000.5,
                (9, 1): "01.02.2020", (9, 2): "~Lead & Co", (9, 3): True, (9, 7): "200 000,5",
                (10, 5): "only a note", (11, 2): " Clerk "}
EN_COMPANY = {(3, 4): "Acme", (4, 4): "Retail", (5, 4): "Local", (6, 4): "100-500", (11, 4): "hr@example.test"}
RU_EMPLOYEES = {(7, 1): "Компания", (7, 2): "должность", (7, 3): "Оклад", (8, 1): "Бета", (8, 2): "Инженер"}
RU_COMPANY = {(3, 4): "Бета"}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("workbooks"))
    acme = os.path.join(folder, "acme.xlsx")
    write_workbook(acme, {"General Information": EN_COMPANY, "Salary Data": EN_EMPLOYEES, "Empty": {}})
    write_workbook(os.path.join(folder, "beta.XLSM"), {"Общая информация": RU_COMPANY, "Данные": RU_EMPLOYEES})
    write_workbook(os.path.join(folder, "gamma.xlsx"), {"Other": {(1, 1): "x"}})
    for name, content in (("old.xls", b"\xd0\xcf\x11\xe0 legacy"), ("broken.xlsx", b"not a zip"), ("readme.txt", b"not a workbook")):
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(content)
    with open(acme, "rb") as whole, open(os.path.join(folder, "cut.xlsx"), "wb") as cut:
        cut.write(whole.read()[:-100])
    return folder


@pytest.fixture(scope="module")
def expected(spark):
    rows = [(f, i + 1, en, ru) for i, (f, en, ru) in enumerate(zip(FIELDS, HEADINGS["en"], HEADINGS["ru"]))]
    return spark.createDataFrame(rows, "field string, position int, header_en string, header_ru string")


ACME_ROWS = {8: ("Acme", "Analyst", "150000.5", "45292"), 9: ("TRUE", "Lead & Co", "200 000,5", "01.02.2020"), 11: (None, " Clerk ", None, None)}


def test_one_bad_file_holds_back_only_itself(spark, folder, tmp_path):
    """The form's columns are those that the checks read; all files but one have something wrong."""
    fields = ("job_title", "region", "fte", "salaries_per_year", "fixed_pay", "grade", "birth_year", "hire_date", "region_allowance")
    expected = spark.createDataFrame([(f, i, f, f"{f} ru") for i, f in enumerate(fields)], "field string, position int, header_en string, header_ru string")
    regions = spark.createDataFrame([("North", "N", True)], "region string, macroregion string, has_allowance boolean")
    head = {(7, i + 1): f for i, f in enumerate(fields)}
    good = {(8, 1): "Clerk", (8, 2): "North", (8, 9): 10, (9, 1): "Cook"}
    books = {"good": (EN_COMPANY, head | good), "row": (EN_COMPANY, head | good | {(9, 3): -1, (9, 2): "North"}),
             "profile": (EN_COMPANY | {(3, 4): "A C", (5, 4): " - "}, head | good), "heading": ({}, {k: v for k, v in head.items() if v != "fte"} | good)}
    rows = []
    for name, (company, employees) in books.items():
        path = str(tmp_path / f"{name}.xlsx")
        write_workbook(path, {"General Information": company, "Salary Data": employees})
        with open(path, "rb") as fh:
            rows.append((name, fh.read()))
    files = spark.createDataFrame([*rows, ("damaged", rows[0][1][:500])], "submission_id string, content binary")
    result = take_in_workbooks(files, expected, regions, str(tmp_path / "out"))
    assert {r[0]: tuple(r)[1:] for r in result.decisions.collect()} == {
        "good": (True, [], [], 2, 0, [], True), "row": (True, [], [], 2, 1, ["fte", "region_allowance"], False),
        "profile": (True, [], ["company", "origin"], 2, 0, [], False), "heading": (True, ["fte"], [], 0, 0, [], False),
        "damaged": (False, [], [], 0, 0, [], False)}
    assert [(r.submission_id, r.sheet_row) for r in result.clean.orderBy("sheet_row").collect()] == [("good", 8), ("good", 9)]
    assert {(r.submission_id, r.sheet_row, *r.profile_errors, *r.failing_columns) for r in result.held.collect()} == {
        ("row", 8, "fte", "region_allowance"), ("row", 9, "fte", "region_allowance"), ("profile", 8, "company", "origin"), ("profile", 9, "company", "origin")}


def test_combine_tables_aligns_by_name(spark):
    from paylens.sources.tables import combine_tables
    a = spark.createDataFrame([(1, "x", "1.0")], "row_id long, job_title string, fte string")
    b = spark.createDataFrame([("y", 2), ("y", 2)], "job_title string, row_id long")
    got = sorted(tuple(r) for r in combine_tables([a, b]).select("row_id", "job_title", "fte").collect())
    assert got == [(1, "x", "1.0"), (2, "y", None), (2, "y", None)]
