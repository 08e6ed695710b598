"""Minimal XLSX writer and reference reader that share no code with the library under test."""

import html
import io
import re
import zipfile
from collections.abc import Mapping, Sequence

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)

type Grid = dict[tuple[int, int], str]


def build_zip_archive(members: Mapping[str, str]) -> bytes:
    """Build a ZIP archive from a mapping of member names to text content."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def _build_relationships_xml(targets: Sequence[tuple[str, str]]) -> str:
    elements = "".join(
        f'<Relationship Id="rId{index}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(targets)
    )
    return (
        f'<Relationships xmlns="{PACKAGE_RELATIONSHIPS_NS}">{elements}</Relationships>'
    )


def build_package_parts(
    sheets: Mapping[str, str], shared_strings: str = ""
) -> dict[str, str]:
    """Build XLSX package parts from each sheet's row XML. Files are numbered in reverse tab order."""
    files = [
        f"worksheets/sheet{len(sheets) - index}.xml" for index in range(len(sheets))
    ]
    sheets_xml = "".join(
        f'<sheet name="{html.escape(name)}" sheetId="{index + 1}" r:id="rId{index}"/>'
        for index, name in enumerate(sheets)
    )
    targets = [
        *(("worksheet", file) for file in files),
        ("sharedStrings", "/xl/strings.xml"),
    ]
    workbook_xml = f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
    return {
        "_rels/.rels": _build_relationships_xml(
            [("officeDocument", "xl/workbook.xml")]
        ),
        "xl/workbook.xml": workbook_xml,
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(targets),
        "xl/strings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>',
    } | {
        f"xl/{file}": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        for file, rows_xml in zip(files, sheets.values(), strict=True)
    }


def _to_column_letters(col_no: int) -> str:
    return (
        _to_column_letters((col_no - 1) // 26) + chr(ord("A") + (col_no - 1) % 26)
        if col_no
        else ""
    )


def build_workbook(sheets: Mapping[str, Grid]) -> bytes:
    """Serialize grids of cell text as an XLSX workbook."""

    def build_rows_xml(grid: Grid) -> str:
        return "".join(
            f'<row r="{row_no}"><c r="{_to_column_letters(col_no)}{row_no}" t="inlineStr">'
            f"<is><t>{html.escape(text)}</t></is></c></row>"
            for (row_no, col_no), text in sorted(grid.items())
        )

    return build_zip_archive(
        build_package_parts(
            {name: build_rows_xml(grid) for name, grid in sheets.items()}
        )
    )


def _text(xml: str) -> str:
    return html.unescape("".join(re.findall(r"<t(?: [^>]*)?>(.*?)</t>", xml, re.S)))


def read_workbook(content: bytes) -> dict[str, Grid] | None:
    """Parse a sample workbook with regular expressions. Return None if it is not a ZIP archive."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))
    members = {name: archive.read(name).decode() for name in archive.namelist()}
    shared_strings = re.findall(
        r"<si>(.*?)</si>", members.get("xl/sharedStrings.xml", ""), re.S
    )
    rels_xml = members["xl/_rels/workbook.xml.rels"]
    targets = dict(re.findall(r'Id="(\w+)"[^>]*Target="(?:/xl/)?([^"]+)"', rels_xml))
    column_numbers = {_to_column_letters(col_no): col_no for col_no in range(1, 1000)}
    sheets = {}
    for name, rel_id in re.findall(
        r'name="(.*?)".*?r:id="(\w+)"', members["xl/workbook.xml"]
    ):
        grid = sheets[html.unescape(name)] = {}
        cell_pattern = r'<c r="([A-Z]+)(\d+)"(?: t="(\w+)")?>(.*?)</c>'
        for letters, row_no, cell_type, body in re.findall(
            cell_pattern, members[f"xl/{targets[rel_id]}"], re.S
        ):
            raw_value = html.unescape("".join(re.findall(r"<v>(.*?)</v>", body, re.S)))
            if text := (
                _text(shared_strings[int(raw_value)])
                if cell_type == "s"
                else raw_value or _text(body)
            ):
                grid[int(row_no), column_numbers[letters]] = text
    return sheets
