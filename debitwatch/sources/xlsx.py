"""Read the cells of one sheet from each of many XLSX files, inside Spark tasks.

This module is pickled by value for the executors, so it imports nothing else from the package.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from xml.etree import ElementTree

import pyarrow as pa

CELLS_DDL = "file_path string, row_no bigint, cells array<string>, is_number array<boolean>, reason string"
_CELLS_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "row_no": pa.int64(),
        "cells": pa.list_(pa.string()),
        "is_number": pa.list_(pa.bool_()),
        "reason": pa.string(),
    }
)
# Exceptions raised by zipfile, zlib and ElementTree for corrupt, encrypted or non-XLSX content.
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
_ROWS_PER_BATCH = 10_000
# Excel encodes control characters, and any underscore that would start an escape, as _xHHHH_.
_ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-F]|005F)_")


class MissingSheetError(Exception):
    """Raised when a workbook opens but has no sheet with the requested name."""


def scan_sheets(
    batches: Iterable[pa.RecordBatch], sheet: str, width: int
) -> Iterator[pa.RecordBatch]:
    """Parse batches of ``file_path`` and ``content`` into batches with the ``CELLS_DDL`` schema.

    Each workbook yields either all its rows with a value in the first ``width`` columns, or a
    single error row with the failure ``reason``. XLSX limits a sheet to about a million rows.
    """
    records = []
    for batch in batches:
        for path, content in zip(
            batch["file_path"].to_pylist(), batch["content"], strict=True
        ):
            try:
                rows = list(_iter_sheet_rows(content.as_py(), sheet, width))
            except MissingSheetError:
                rows = [{"reason": "no_sheet"}]
            except _DAMAGE:
                rows = [{"reason": "unreadable"}]
            records.extend({"file_path": path, **row} for row in rows)
            if len(records) >= _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(records, _CELLS_SCHEMA)
                records = []
    if records:
        yield pa.RecordBatch.from_pylist(records, _CELLS_SCHEMA)


def _iter_sheet_rows(content: bytes, sheet: str, width: int) -> Iterator[dict]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet_part, strings_part = _locate_parts(archive, sheet)
        has_strings = strings_part in archive.namelist()
        shared_strings = (
            [_extract_text(s) for s in _iter_elements(archive, strings_part, "si")]
            if has_strings
            else []
        )
        row_no = 0
        for row in _iter_elements(archive, sheet_part, "row"):
            row_no = int(row.get("r", row_no + 1))
            cells, is_number, col_index = [None] * width, [False] * width, -1
            for cell in row:
                col_index = (
                    _column_index(cell.get("r"))
                    if "r" in cell.attrib
                    else col_index + 1
                )
                if 0 <= col_index < width:
                    cells[col_index] = _cell_value(cell, shared_strings) or None
                    is_number[col_index] = cell.get("t", "n") == "n"
            if any(cells):
                yield {"row_no": row_no, "cells": cells, "is_number": is_number}


def _locate_parts(archive: zipfile.ZipFile, sheet: str) -> tuple[str, str]:
    """Return the archive paths of the given sheet and the shared strings table."""
    parts_by_id = {}
    strings_part = "xl/sharedStrings.xml"
    for relationship in _iter_elements(
        archive, "xl/_rels/workbook.xml.rels", "Relationship"
    ):
        part = posixpath.normpath(
            posixpath.join("/xl", relationship.attrib["Target"])
        ).lstrip("/")
        parts_by_id[relationship.attrib["Id"]] = part
        if relationship.get("Type", "").endswith("/sharedStrings"):
            strings_part = part
    for sheet_element in _iter_elements(archive, "xl/workbook.xml", "sheet"):
        attributes = {_local_name(name): value for name, value in sheet_element.items()}
        if attributes["name"] == sheet:
            return parts_by_id[attributes["id"]], strings_part
    raise MissingSheetError(sheet)


def _iter_elements(
    archive: zipfile.ZipFile, part: str, name: str
) -> Iterator[ElementTree.Element]:
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if _local_name(element.tag) == name:
                yield element
                element.clear()


def _cell_value(cell: ElementTree.Element, shared_strings: list[str]) -> str | None:
    for child in cell:
        if _local_name(child.tag) == "is":
            return _extract_text(child)
        if _local_name(child.tag) == "v" and child.text:
            return (
                shared_strings[int(child.text)] if cell.get("t") == "s" else child.text
            )
    return None


def _extract_text(element: ElementTree.Element) -> str:
    """Concatenate an element's plain text and rich text runs, excluding phonetic hints."""
    runs = (child for child in element if _local_name(child.tag) in ("t", "r"))
    text = "".join(
        e.text or "" for run in runs for e in run.iter() if _local_name(e.tag) == "t"
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _column_index(cell_ref: str) -> int:
    col_number = 0
    for letter in cell_ref.rstrip("0123456789"):
        col_number = col_number * 26 + ord(letter) - ord("A") + 1
    return col_number - 1


def _local_name(qualified_name: str) -> str:
    return qualified_name.rpartition("}")[2]
