"""Helpers to build small xlsx files in the variants spreadsheet programs produce, plus a reference parser."""

import html
import io
import re
import zipfile
from typing import NamedTuple
from xml.sax.saxutils import escape

from cardiosift import CARDIAC

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# File names that Spark's built-in file sources skip or fail on.
EDGE_CASE_FILENAMES = (
    "_march.xlsx",
    ".hidden.xlsx",
    "export 09:30.xlsx",
    "100% [final] #2?.xlsx",
)


class RawCell(NamedTuple):
    """A cell specified by its type attribute and raw XML content."""

    cell_type: str
    xml: str


def record_rows(exams):
    return [
        CARDIAC.record,
        *([exam[name] for name in CARDIAC.record] for exam in exams),
    ]


def workbook(rows, texts="shared", addresses=True, damage=lambda sheet_xml: sheet_xml):
    """Return xlsx bytes with `rows` in the first worksheet, stored as sheet2.xml. None omits a row or cell."""
    shared_strings = []

    def to_raw_cell(value):
        if isinstance(value, RawCell):
            return value
        if not isinstance(value, str):
            return (
                RawCell("b", f"<v>{value:d}</v>")
                if isinstance(value, bool)
                else RawCell("n", f"<v>{value!r}</v>")
            )
        if texts == "inline":
            return RawCell("inlineStr", f"<is><t>{escape(value)}</t></is>")
        runs = "".join(
            f"<r><rPr><b/></rPr><t>{escape(part)}</t></r>"
            for part in (value[:2], value[2:])
        )
        shared_strings.append(
            f"{runs}<rPh><t>hint</t></rPh>"
            if texts == "rich"
            else f"<t>{escape(value)}</t>"
        )
        return RawCell("s", f"<v>{len(shared_strings) - 1}</v>")

    def format_ref_attr(address):
        return f' r="{address}"' if addresses else ""

    def build_row_xml(row_no, row):
        cells = (
            (_column_letters(column), to_raw_cell(value))
            for column, value in enumerate(row)
            if value is not None
        )
        cells_xml = "".join(
            f'<c{format_ref_attr(f"{letters}{row_no}")} t="{cell_type}">{xml}</c>'
            for letters, (cell_type, xml) in cells
        )
        return f"<row{format_ref_attr(row_no)}>{cells_xml}</row>"

    rows_xml = "".join(
        build_row_xml(row_no, row)
        for row_no, row in enumerate(rows, start=1)
        if row is not None
    )
    parts = {
        "_rels/.rels": _relationships_xml(officeDocument=["xl/workbook.xml"]),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"><sheets><sheet name="first" sheetId="2" r:id="worksheet1"/>'
            '<sheet name="other" sheetId="1" r:id="worksheet0"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _relationships_xml(
            worksheet=["worksheets/sheet1.xml", "/xl/worksheets/sheet2.xml"],
            sharedStrings=["texts.xml"],
        ),
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": damage(
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        ),
        "xl/texts.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(f"<si>{item}</si>" for item in shared_strings)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def parse_xlsx_with_regex(content):
    """Return the first worksheet's values by (row number, column), or None for non-ZIP input. Supports simple XML only."""
    if not zipfile.is_zipfile(io.BytesIO(content or b"")):
        return None
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {
            name.removeprefix("xl/"): archive.read(name).decode()
            for name in archive.namelist()
        }

    def extract_text(xml):
        return html.unescape(re.sub("<[^>]*>", "", re.sub("<f>.*?</f>", "", xml)))

    rel_id = re.search('r:id="(.*?)"', parts["workbook.xml"])[1]
    sheet_xml = parts[
        re.search(
            f'Id="{rel_id}".*?Target="(?:/xl/)?(.*?)"', parts["_rels/workbook.xml.rels"]
        )[1]
    ]
    shared_strings = [
        extract_text(item)
        for item in re.findall(
            "<si>(.*?)</si>", parts.get("sharedStrings.xml", ""), re.DOTALL
        )
    ]
    parsers = {
        "": float,
        "s": lambda index: shared_strings[int(index)],
        "inlineStr": str,
        "b": lambda bit: bit == "1",
    }
    column_indices = {_column_letters(column): column for column in range(100)}
    cells = re.findall(
        r'<c r="([A-Z]+)(\d+)"(?: t="(\w+)")?>(.*?)</c>', sheet_xml, re.DOTALL
    )
    values = {
        (int(row_no), column_indices[letters]): parsers[cell_type](extract_text(xml))
        for letters, row_no, cell_type, xml in cells
        if cell_type != "e" and extract_text(xml)
    }
    return {address: value for address, value in values.items() if value != ""}


def _relationships_xml(**targets):
    relationships = (
        f'<Relationship Id="{rel_type}{index}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for rel_type, paths in targets.items()
        for index, target in enumerate(paths)
    )
    return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{"".join(relationships)}</Relationships>'


def _column_letters(column):
    return (_column_letters(column // 26 - 1) if column >= 26 else "") + chr(
        ord("A") + column % 26
    )


def with_corrupt_lzma(content):
    """Recompress the workbook with LZMA and deliberately corrupt each entry's compressed stream."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as source, zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_LZMA
    ) as target:
        for name in source.namelist():
            target.writestr(name, source.read(name))
    corrupted = bytearray(buffer.getvalue())
    for entry in target.infolist():
        stream_start = entry.header_offset + 30 + len(entry.filename) + 9
        corrupted[stream_start : stream_start + 8] = b"\xff" * 8
    return bytes(corrupted)
