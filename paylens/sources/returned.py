"""Workbook files as handed back to employers: failing cells coloured, errors listed on a sheet of their own.

The sheet with employees is copied as a stream, so a large one never lies in memory as a whole; everything
else in the file stays as it is.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import quote
from xml.dom import minidom
from xml.sax import parse as parse_sax
from xml.sax.saxutils import XMLGenerator, escape

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame

from paylens.session import ship_library
from paylens.sources.workbooks import CELL_REFERENCE, DOCUMENT_RELATIONS, SPREADSHEET, column_number, sheet_parts

ERROR_SHEET = "Errors"
ERROR_FILL = "FFC000"

_SHEET_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"
_STYLES_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml.styles+xml"
_TYPES, _BOOK, _RELATIONS, _STYLES = "[Content_Types].xml", "xl/workbook.xml", "xl/_rels/workbook.xml.rels", "xl/styles.xml"
_PLAIN_STYLES = (f'<styleSheet xmlns="{SPREADSHEET}"><fonts count="1"><font/></fonts><fills count="2"><fill><patternFill patternType="none"/></fill>'
                 '<fill><patternFill patternType="gray125"/></fill></fills><borders count="1"><border/></borders>'
                 '<cellStyleXfs count="1"><xf/></cellStyleXfs><cellXfs count="1"><xf/></cellXfs></styleSheet>')


def column_letters(column: int) -> str:
    letters = ""
    while column:
        column, rest = divmod(column - 1, 26)
        letters = chr(ord("A") + rest) + letters
    return letters


class _Marker(XMLGenerator):
    """Copies a sheet and gives the cells in ``marks`` (row to columns) the style that ``styles`` has for their own."""

    def __init__(self, out: io.BufferedIOBase, marks: Mapping[int, Sequence[int]], styles: _Styles):
        super().__init__(out, "utf-8", short_empty_elements=True)
        self.marks, self.styles = marks, styles
        self.row = self.column = 0
        self.open: list[int] = []

    def _add_cells(self, prefix: str, before: int | None = None) -> None:
        """Write the marked cells that the file leaves out, up to column ``before``."""
        while self.open and (before is None or self.open[0] < before):
            name = f"{column_letters(self.open.pop(0))}{self.row}"
            super().startElement(f"{prefix}c", {"r": name, "s": self.styles.marked(0)})
            super().endElement(f"{prefix}c")

    def startElement(self, name, attrs):
        prefix, colon, local = name.rpartition(":")
        if local == "row":
            self.row, self.column = int(attrs.get("r") or self.row + 1), 0
            self.open = sorted(self.marks.get(self.row, ()))
        elif local == "c":
            place = CELL_REFERENCE.match(attrs.get("r", ""))
            self.column = column_number(place[1]) if place else self.column + 1
            self._add_cells(prefix + colon, self.column)
            if self.open and self.open[0] == self.column:
                self.open.pop(0)
                attrs = dict(attrs.items()) | {"s": self.styles.marked(int(attrs.get("s", 0)))}
        super().startElement(name, attrs)

    def endElement(self, name):
        prefix, colon, local = name.rpartition(":")
        if local == "row":
            self._add_cells(prefix + colon)
        super().endElement(name)


def _found(node: minidom.Node, name: str) -> list[minidom.Element]:
    return list(node.getElementsByTagNameNS("*", name))


def _add(parent: minidom.Element, name: str, /, **attributes: str) -> minidom.Element:
    """A new last child in its parent's namespace."""
    prefix = f"{parent.prefix}:" if parent.prefix else ""
    child = parent.ownerDocument.createElement(prefix + name)
    child.prefix = parent.prefix
    for key, value in attributes.items():
        child.setAttribute(key, value)
    return parent.appendChild(child)


class _Styles:
    """The cell styles of a workbook, and for each one in use on a failing cell a coloured copy."""

    def __init__(self, xml: bytes):
        self.document = minidom.parseString(xml)
        self.formats = _found(self.document, "cellXfs")[0]
        self.known = _found(self.formats, "xf")
        self.fills = _found(self.document, "fills")[0]
        self.copies: dict[int, int] = {}

    def marked(self, style: int) -> str:
        return str(self.copies.setdefault(style, len(self.known) + len(self.copies)))

    def xml(self) -> bytes:
        if self.copies:
            fill = str(len(_found(self.fills, "fill")))
            pattern = _add(_add(self.fills, "fill"), "patternFill", patternType="solid")
            _add(pattern, "fgColor", rgb=f"FF{ERROR_FILL}")
            self.fills.setAttribute("count", str(int(fill) + 1))
            for style in self.copies:
                copy = self.formats.appendChild(self.known[style].cloneNode(True))
                copy.setAttribute("fillId", fill)
                copy.setAttribute("applyFill", "1")
            self.formats.setAttribute("count", str(len(self.known) + len(self.copies)))
        return self.document.toxml("utf-8")


def _error_sheet(info_errors: Sequence[str], data_errors: Sequence[str]) -> bytes:
    lists = [["info_errors", *info_errors], ["data_errors", *data_errors]]
    rows = []
    for i in range(max(map(len, lists))):
        cells = "".join(f'<c r="{letter}{i + 1}" t="inlineStr"><is><t xml:space="preserve">{escape(entries[i])}</t></is></c>'
                        for letter, entries in zip("AB", lists) if i < len(entries))
        rows.append(f'<row r="{i + 1}">{cells}</row>')
    return f'<worksheet xmlns="{SPREADSHEET}"><sheetData>{"".join(rows)}</sheetData></worksheet>'.encode()


def returned_workbook(data: bytes, sheet: str, marks: Mapping[int, Sequence[int]], info_errors: Sequence[str], data_errors: Sequence[str]) -> bytes:
    """The workbook ``data`` with the cells ``marks`` of ``sheet`` coloured and a first sheet that lists the errors.

    An older sheet of errors is replaced. All other cells keep their values and formats.
    """
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(data)) as old, zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as new:
        names = set(old.namelist())
        parts = dict(sheet_parts(old))
        types, book, relations = (minidom.parseString(old.read(name)) for name in (_TYPES, _BOOK, _RELATIONS))
        dropped = {part for name, part in parts.items() if name.lower() == ERROR_SHEET.lower()}
        dropped |= {part.replace("worksheets/", "worksheets/_rels/") + ".rels" for part in dropped}
        if dropped:  # the order of calculation may name cells of the dropped sheet; spreadsheet programs work it out anew
            dropped.add("xl/calcChain.xml")

        def add_part(wanted: str, kind: str, content_type: str) -> tuple[str, str]:
            stem, number = wanted, 1
            while wanted in names - dropped:
                number += 1
                wanted = stem.replace(".xml", f"{number}.xml")
            used = {r.getAttribute("Id") for r in _found(relations, "Relationship")}
            key = next(f"rId{i}" for i in range(1, len(used) + 2) if f"rId{i}" not in used)
            _add(relations.documentElement, "Relationship", Id=key, Type=f"{DOCUMENT_RELATIONS}/{kind}", Target=f"/{wanted}")
            _add(types.documentElement, "Override", PartName=f"/{wanted}", ContentType=content_type)
            return wanted, key

        for override in _found(types, "Override"):
            if override.getAttribute("PartName").lstrip("/") in dropped:
                override.parentNode.removeChild(override)
        for relation in _found(relations, "Relationship"):
            target = relation.getAttribute("Target")
            if (target.lstrip("/") if target.startswith("/") else f"xl/{target}") in dropped:
                relation.parentNode.removeChild(relation)
        sheets = _found(book, "sheets")[0]
        number = 1 + max(int(s.getAttribute("sheetId")) for s in _found(sheets, "sheet"))
        places: dict[int, int] = {}
        for i, entry in enumerate(_found(sheets, "sheet")):
            if entry.getAttribute("name").lower() == ERROR_SHEET.lower():
                sheets.removeChild(entry)
            else:
                places[i] = len(places) + 1
        for defined in _found(book, "definedName"):
            if defined.hasAttribute("localSheetId"):
                place = places.get(int(defined.getAttribute("localSheetId")))
                if place is None:
                    defined.parentNode.removeChild(defined)
                else:
                    defined.setAttribute("localSheetId", str(place))
        for view in _found(book, "workbookView"):
            view.setAttribute("activeTab", "0")
            view.setAttribute("firstSheet", "0")
        error_part, key = add_part("xl/worksheets/errors.xml", "worksheet", _SHEET_TYPE)
        entry = _add(sheets, "sheet", name=ERROR_SHEET, sheetId=str(number))
        entry.setAttribute("xmlns:r", DOCUMENT_RELATIONS)
        entry.setAttribute("r:id", key)
        sheets.insertBefore(entry, sheets.firstChild)

        styles = _Styles(old.read(_STYLES) if _STYLES in names else _PLAIN_STYLES.encode())
        if _STYLES not in names:
            add_part(_STYLES, "styles", _STYLES_TYPE)
        marked = parts[sheet] if marks else None
        if marked:
            with old.open(marked) as source, new.open(marked, "w") as target:
                parse_sax(source, _Marker(target, marks, styles))
        new.writestr(error_part, _error_sheet(info_errors, data_errors))
        changed = {_TYPES: types.toxml("utf-8"), _BOOK: book.toxml("utf-8"), _RELATIONS: relations.toxml("utf-8"), _STYLES: styles.xml()}
        for name, content in changed.items():
            new.writestr(name, content)
        for item in old.infolist():
            if item.filename not in {marked, error_part, *changed, *dropped}:
                new.writestr(item, old.read(item))
    return out.getvalue()


def mark_errors(held: DataFrame) -> DataFrame:
    """Replace ``content`` by the returned file. ``held`` has submission_id, file_name, content, sheet, info_errors, data_errors
    and ``marks``, an array of (row, column)."""
    ship_library(held.sparkSession)

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.iloc[i]
                marks: dict[int, list[int]] = {}
                for cell in row["marks"]:
                    marks.setdefault(cell["row"], []).append(cell["column"])
                content = returned_workbook(row["content"], row["sheet"], marks, row["info_errors"], row["data_errors"])
                yield pd.DataFrame({"submission_id": [row["submission_id"]], "file_name": [row["file_name"]], "info_errors": [row["info_errors"]],
                                    "data_errors": [row["data_errors"]], "marked": [len(row["marks"])], "content": [content]})

    return held.mapInPandas(mark, "submission_id string, file_name string, info_errors array<string>, data_errors array<string>, marked long, content binary")


def write_files(files: DataFrame, folder: str) -> None:
    """Write each file's content to ``folder``/submission/file name. A repeated task writes the same files again.

    ``folder`` is a path that all workers share, or the address of a store that they reach.
    """
    ship_library(files.sparkSession)

    def write(rows: Iterator) -> None:
        store, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        for row in rows:
            place = f"{root}/{quote(row.submission_id, safe='')}"
            store.create_dir(place, recursive=True)
            with store.open_output_stream(f"{place}/{row.file_name.replace('/', '_')}") as out:
                out.write(row.content)

    files.select("submission_id", "file_name", "content").foreachPartition(write)
