"""XLSX file builders and a minimal reference reader for tests."""

import io
import zipfile
from xml.dom import minidom
from xml.sax.saxutils import escape

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def build_workbook(sheets: dict[str, str], shared_strings: str | None = None) -> bytes:
    """Build an XLSX file from each sheet's row XML and optional shared strings XML."""
    sheets_xml, rels_xml, parts = "", "", {}
    for sheet_id, (name, rows_xml) in enumerate(sheets.items(), 1):
        part = f"worksheets/sheet{sheet_id}.xml"
        sheets_xml += (
            f'<sheet name="{name}" sheetId="{sheet_id}" r:id="rId{sheet_id}"/>'
        )
        rels_xml += f'<Relationship Id="rId{sheet_id}" Type="{_DOCUMENT_RELS_NS}/worksheet" Target="{part}"/>'
        parts[part] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    if shared_strings is not None:
        rels_xml += f'<Relationship Id="s" Type="{_DOCUMENT_RELS_NS}/sharedStrings" Target="/xl/strings.xml"/>'
        parts["strings.xml"] = f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>'
    namespaces = f'xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"'
    parts["workbook.xml"] = (
        f"<workbook {namespaces}><sheets>{sheets_xml}</sheets></workbook>"
    )
    parts["_rels/workbook.xml.rels"] = (
        f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{rels_xml}</Relationships>'
    )

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)
    return buffer.getvalue()


def workbook(sheet: str, rows) -> bytes:
    """Build a single-sheet XLSX file with a header and rows of string, numeric or empty cells."""

    def render_cell(address, value):
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_row(row_no, values):
        cells = (
            render_cell(f"{'ABCDEF'[index]}{row_no}", value)
            for index, value in enumerate(values)
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    return build_workbook(
        {
            sheet: "".join(
                render_row(*indexed_row)
                for indexed_row in enumerate([["head"], *rows], 1)
            )
        }
    )


def read_sheet(content: bytes, sheet: str) -> dict[int, dict[str, tuple[str, bool]]]:
    """Return (text, is_number) for each non-empty cell, keyed by row number and column letter."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return {}
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        part_exists = part in archive.namelist()
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part_exists
            else []
        )

    def get_text(node, tag):
        return "".join(
            c.data
            for element in node.getElementsByTagName(tag)
            for c in element.childNodes
        )

    rel_ids = {
        s.getAttribute("name"): s.getAttribute("r:id")
        for s in find_elements("xl/workbook.xml", "sheet")
    }
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    rows = {}
    for cell in find_elements(f"xl/{targets.get(rel_ids.get(sheet))}", "c"):
        cell_type = cell.getAttribute("t")
        address = cell.getAttribute("r")
        value = (
            shared_strings[int(get_text(cell, "v"))]
            if cell_type == "s"
            else get_text(cell, "t") or get_text(cell, "v")
        )
        if value:
            rows.setdefault(int(address[1:]), {})[address[0]] = (
                value,
                cell_type in ("", "n"),
            )
    return rows
