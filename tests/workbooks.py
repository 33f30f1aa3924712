"""Builders for small .xlsx test files, and a simple reference decoder to read them back."""

import io
import zipfile
from collections.abc import Sequence
from datetime import date, timedelta
from xml.dom import minidom
from xml.sax.saxutils import escape, quoteattr

from pandas.io.parsers.readers import STR_NA_VALUES

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def _build_relationships_xml(relationships: dict[str, tuple[str, str]]) -> str:
    entries = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in relationships.items()
    )
    return f"<Relationships>{entries}</Relationships>"


def build_text_rows_xml(rows: Sequence[Sequence[str | None]]) -> str:
    """Return row XML with inline string cells, omitting cells whose value is None."""
    return "".join(
        f'<row r="{row_no}">'
        + "".join(
            f'<c r="{chr(ord("A") + col_idx)}{row_no}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'
            for col_idx, text in enumerate(row)
            if text is not None
        )
        + "</row>"
        for row_no, row in enumerate(rows, start=1)
    )


def build_workbook(
    sheets: Sequence[tuple[str, str]],
    shared_strings: str = "",
    styles: str = "",
    date1904: bool = False,
) -> bytes:
    """Build an .xlsx file from (sheet name, row XML) pairs, archiving sheets in reverse order."""
    relationships = {
        f"s{i}": ("worksheet", f"sheets/{len(sheets) - i}.xml")
        for i in range(len(sheets))
    }
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="s{i}"/>'
        for i, (name, _) in enumerate(sheets)
    )
    parts = {
        f"xl/{target}": f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        for (_, rows_xml), (_, target) in zip(
            sheets, relationships.values(), strict=True
        )
    }
    relationships |= {
        "strings": ("sharedStrings", "/xl/strings.xml"),
        "look": ("styles", "styles.xml"),
    }
    parts |= {
        "_rels/.rels": _build_relationships_xml(
            {"main": ("officeDocument", "xl/workbook.xml")}
        ),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(relationships),
        "xl/workbook.xml": (
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{date1904:d}"/>'
            f"<sheets>{sheets_xml}</sheets></workbook>"
        ),
        "xl/strings.xml": f"<sst {_MAIN_XMLNS}>{shared_strings}</sst>",
        "xl/styles.xml": f"<styleSheet {_MAIN_XMLNS}>{styles}</styleSheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name in sorted(parts):
            archive.writestr(name, parts[name])
    return buffer.getvalue()


def build_text_workbook(sheets: dict[str, Sequence[Sequence[str | None]]]) -> bytes:
    """Build an .xlsx file from a mapping of sheet names to rows of strings."""
    return build_workbook(
        [(name, build_text_rows_xml(rows)) for name, rows in sheets.items()]
    )


def corrupt_workbook(content: bytes, compression: int, sheet_no: int = 1) -> bytes:
    """Recompress a workbook with the given method and corrupt one sheet's compressed bytes."""
    source = zipfile.ZipFile(io.BytesIO(content))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name in source.namelist():
            archive.writestr(name, source.read(name))
        member = archive.getinfo(f"xl/sheets/{sheet_no}.xml")
    offset = member.header_offset + len(member.FileHeader()) + 12
    return buffer.getvalue()[:offset] + b"\xff" * 20 + buffer.getvalue()[offset + 20 :]


def reference_decode_cells(
    content: bytes,
) -> list[tuple[str, dict[tuple[int, int], tuple[str, str]]]]:
    """Return each sheet's name and cells, assuming the standard layout and at most 26 columns.

    Shares no code with the library's decoder, so the two can be cross-checked.
    """
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return []
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        if f"xl/{part}" not in archive.namelist():
            return []
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    def get_text(element, tag: str) -> str:
        matches = element.getElementsByTagName(tag)
        return "".join(node.data for parent in matches for node in parent.childNodes)

    def get_attribute_map(
        part: str, tag: str, key_attr: str, value_attr: str
    ) -> dict[str, str]:
        return {
            e.getAttribute(key_attr): e.getAttribute(value_attr)
            for e in find_elements(part, tag)
        }

    shared_strings = [
        get_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    number_formats = {"14": "mm-dd-yy"} | get_attribute_map(
        "styles.xml", "numFmt", "numFmtId", "formatCode"
    )
    styles = find_elements("styles.xml", "cellXfs")[0].childNodes
    date1904 = (
        find_elements("workbook.xml", "workbookPr")[0].getAttribute("date1904") == "1"
    )
    epoch = date(1904, 1, 1) if date1904 else date(1899, 12, 30)

    def decode_cell(cell) -> tuple[str, str]:
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        if cell_type == "b":
            return "boolean", ["FALSE", "TRUE"][int(raw_value)]
        if cell_type == "s":
            return "text", shared_strings[int(raw_value)]
        if cell_type or not raw_value:
            return "text", {"inlineStr": get_text(cell, "t"), "str": raw_value}.get(
                cell_type, ""
            )
        style = styles[int(cell.getAttribute("s") or 0)]
        if "yy" in number_formats.get(style.getAttribute("numFmtId"), ""):
            return "date", f"{epoch + timedelta(int(float(raw_value))):%d/%m/%Y}"
        return "number", raw_value

    def decode_sheet(part: str) -> dict:
        values = {
            cell.getAttribute("r"): decode_cell(cell)
            for cell in find_elements(part, "c")
        }
        return {
            (int(address[1:]) - 1, ord(address[0]) - ord("A")): value
            for address, value in values.items()
            if value[1] not in STR_NA_VALUES
        }

    part_paths = get_attribute_map(
        "_rels/workbook.xml.rels", "Relationship", "Id", "Target"
    )
    sheet_names = get_attribute_map("workbook.xml", "sheet", "r:id", "name")
    return [
        (name, decode_sheet(part_paths[rel_id])) for rel_id, name in sheet_names.items()
    ]


def reference_decode_sheet_rows(workbooks: list[dict]) -> list[dict]:
    """Decode archived workbooks into bronze rows using `reference_decode_cells`."""
    bronze_rows = []
    for workbook in workbooks:
        for sheet_index, (name, cells) in enumerate(
            reference_decode_cells(workbook["content"])
        ):
            num_columns = max((column + 1 for _, column in cells), default=0)
            grid = [
                [None] * num_columns
                for _ in range(max((row + 1 for row, _ in cells), default=1))
            ]
            for (row, column), (_, text) in cells.items():
                grid[row][column] = text
            headers = [
                text or f"Unnamed: {col_idx}" for col_idx, text in enumerate(grid[0])
            ]
            sheet = workbook | {
                "sheet_index": sheet_index,
                "sheet_name": name,
                "headers": headers,
            }
            grid[0] = []
            bronze_rows += [
                sheet | {"row_no": row_no, "cells": row}
                for row_no, row in enumerate(grid)
            ]
    return bronze_rows
