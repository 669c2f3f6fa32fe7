"""Tests for reading the terminal and blacklist workbooks. The corrupt files are synthetic."""

import random
import re
from collections import Counter
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from debitwatch.plans import ingest
from debitwatch.sources.xlsx import scan_sheets
from debitwatch.warehouse.store import Warehouse
from debitwatch.warehouse.tables import INBOX_BAD_TERMINALS
from tests.compare import collect_rows
from tests.tables import deliver
from tests.workbook_files import build_workbook, read_sheet, workbook


def inbox(folder, file_prefix, **content_by_office):
    files = [
        {"file_path": f"{office}/{file_prefix}_08032024.xlsx", "content": content}
        for office, content in content_by_office.items()
    ]
    return deliver(folder, workbooks=files)


def test_maps_all_cell_types_by_column_position(spark, tmp_path):
    shared_strings_xml = (
        "<si><t> a &amp; b\n</t></si>"
        "<si><r><rPr><b/></rPr><t>Аз</t></r><r><t>ов</t></r><rPh><t>hint</t></rPh></si>"
        "<si><t/></si>"
        "<si><t>a_x000D_b_x005F_x000D_</t></si>"
    )
    rows_xml = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
        '<row r="3"><c r="A3"><v>0071</v></c><c r="C3" t="s"><v>1</v></c>'
        '<c r="D3" t="s"><v>0</v></c><c r="AA3"><v>9</v></c></row>'
        '<row r="4"><c r="A4" t="s"><v>2</v></c><c r="B4"/><c r="E4"><v>9</v></c></row>'
        '<row><c/><c t="str"><f>A1</f><v>sum</v></c><c t="s"><v>3</v></c></row>'
    )
    content = build_workbook(
        {"notes": '<row r="2"><c><v>1</v></c></row>', "terminals": rows_xml},
        shared_strings_xml,
    )
    terminals_df = ingest.read_terminal_workbooks(
        spark, inbox(tmp_path, "terminals", north=content)
    )
    assert collect_rows(terminals_df.drop("file_path", "batch_date")) == Counter(
        [(3, "0071", None, "Азов", " a & b\n"), (5, None, "sum", "a\rb_x000D_", None)]
    )


def test_parses_dates_from_serial_numbers_or_strict_text_formats(spark, tmp_path):
    expected_dates = {
        45359: date(2024, 3, 8),
        45359.99: date(2024, 3, 8),
        "2024-03-08": date(2024, 3, 8),
        "2024-03-08 23:59:59": date(2024, 3, 8),
        None: None,
        1e30: None,
        3_000_000: None,
        "45359": None,
        "08.03.2024": None,
        "2024-02-30": None,
        "2024-03-08 25:00:00": None,
    }
    content = workbook("blacklist", [[raw_value, 12] for raw_value in expected_dates])
    data_dir = inbox(tmp_path, "passport_blacklist", north=content)
    entries = (
        ingest.read_blacklist_workbooks(spark, data_dir).orderBy("row_no").collect()
    )
    assert [(row.passport_num, row.entry_dt, row.bad_date) for row in entries] == [
        ("12", expected, raw_value is not None and expected is None)
        for raw_value, expected in expected_dates.items()
    ]


def test_unreadable_workbooks_are_skipped_and_recorded(spark, tmp_path):
    valid_content = workbook("terminals", [["T1"]])
    data_dir = inbox(
        tmp_path / "data",
        "terminals",
        good=valid_content,
        cut=valid_content[:200],
        blank=b"",
        torn=build_workbook(
            {"terminals": '<row r="2"><c r="A2"><v>1</v></c></row><row'}
        ),
        misnamed=workbook("Terminals", [["T2"]]),
    )
    warehouse = Warehouse(spark)
    terminals_df = ingest.read_terminal_workbooks(spark, data_dir, warehouse.folder)
    rejected_files = warehouse.read(INBOX_BAD_TERMINALS).collect()
    assert collect_rows(terminals_df, "terminal_id") == Counter([("T1",)])
    assert {row.file_path.split("/")[0]: row.reason for row in rejected_files} == {
        "cut": "unreadable",
        "blank": "unreadable",
        "torn": "unreadable",
        "misnamed": "no_sheet",
    }


def test_single_byte_corruption_does_not_fail_scan_or_alter_values():
    rng = random.Random(1)
    valid_content = workbook("terminals", [["T1"]])
    corrupt_files = [
        valid_content[:offset]
        + bytes([rng.randrange(256)])
        + valid_content[offset + 1 :]
        for offset in range(len(valid_content))
        for _ in range(5)
    ]
    batch = pa.record_batch(
        {"file_path": ["x"] * len(corrupt_files), "content": corrupt_files}
    )
    rows = pa.Table.from_batches(scan_sheets([batch], "terminals", 1)).to_pylist()
    assert all(row["reason"] or row["cells"] in (["head"], ["T1"]) for row in rows)


def read_expected_workbook_rows(data_dir, file_prefix, sheet):
    for file in pq.read_table(f"{data_dir}/inbox_workbooks.parquet").to_pylist():
        if path_match := re.fullmatch(
            rf".*/{file_prefix}_(\d{{8}})\.xlsx", file["file_path"]
        ):
            batch_date = datetime.strptime(path_match[1], "%d%m%Y").date()
            for row_no, cells in read_sheet(file["content"], sheet).items():
                if row_no > 1:
                    yield (file["file_path"], row_no, batch_date), cells


def test_sample_terminals_match_reference_reader(spark, large_sample_dir):
    expected = Counter(
        (*lineage, *(cells.get(letter, [None])[0] for letter in "ABCD"))
        for lineage, cells in read_expected_workbook_rows(
            large_sample_dir, "terminals", "terminals"
        )
    )
    assert expected
    assert (
        collect_rows(ingest.read_terminal_workbooks(spark, large_sample_dir))
        == expected
    )


def test_sample_blacklists_match_reference_reader(spark, large_sample_dir):
    def parse_entry_date(text, is_number):
        if is_number:
            return date(1899, 12, 30) + timedelta(days=int(float(text)))
        for date_format in ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S"):
            try:
                return datetime.strptime(text or "", date_format).date()
            except ValueError:
                continue
        return None

    expected = Counter()
    for lineage, cells in read_expected_workbook_rows(
        large_sample_dir, "passport_blacklist", "blacklist"
    ):
        entry_dt = parse_entry_date(*cells.get("A", (None, False)))
        expected[
            *lineage, cells.get("B", [None])[0], entry_dt, "A" in cells and not entry_dt
        ] += 1
    assert expected
    assert (
        collect_rows(ingest.read_blacklist_workbooks(spark, large_sample_dir))
        == expected
    )
