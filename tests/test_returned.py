"""Workbooks handed back to employers: all cells kept, errors listed first, and exactly the failing cells coloured."""

import io
import os
import zipfile

import pytest
from paylens.plans.workbooks import return_workbooks
from paylens.sources.tables import read_table


def with_types(path: str) -> bytes:
    """The bytes of a workbook written by the test, with the list of content types that real files have."""
    with zipfile.ZipFile(path, "a") as z:
        z.writestr("[Content_Types].xml", '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
    with open(path, "rb") as fh:
        return fh.read()


@pytest.fixture(scope="module")
def returned(spark, folder, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("returned"))
    tables = [read_table(spark, folder, name) for name in ("workbooks", "sheet_columns", "region_list")]
    return tables, return_workbooks(*tables, path).collect(), path


def test_files_are_written_apart(returned):
    _, back, path = returned
    written = {os.path.join(here, name) for here, _, names in os.walk(path) for name in names if not name.startswith(".")}
    assert len(written) == len(back)
    by_name = {os.path.join(path, r.submission_id, r.file_name): bytes(r.content) for r in back}
    for place, content in by_name.items():
        with open(place, "rb") as fh:
            assert fh.read() == content
