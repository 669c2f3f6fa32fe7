"""Tests for parsing the daily transaction files. The malformed lines are synthetic."""

from collections import Counter
from datetime import date
from decimal import Decimal

from debitwatch.schemas import LINES_SCHEMA
from debitwatch.sources.inbox import Inbox
from debitwatch.sources.transaction_files import bad_lines, good_lines, parse_lines
from tests.compare import collect_rows, settings
from tests.tables import make_timestamp, day

PATH = "office/transactions_08032024.txt"

EXPECTED_LINE_STATUSES = {
    ";;;;;;": "good",
    '"";"";"";"";"";"";""\r': "good",
    ";;-1234567890123456,7;;;;": "good",
    f"{'я' * 20};;;;;;": "good",
    "": "skipped",
    "\r": "skipped",
    "\r\r": "fields",
    ";;;;;": "fields",
    ";;;;;;;": "fields",
    '"open;;;;;;': "fields",
    '"closed"late;;;;;;': "fields",
    'stray";;;;;;': "fields",
    '"a";' * 200_000: "fields",
    "id;transaction_date;amount;card;type;result;terminal": "time",
    ";2024-02-30 00:00:00;bad;;;;": "time",
    ";2024-03-08 24:00:00;;;;;": "time",
    ";2024-03-08 23:59:60;;;;;": "time",
    ";2024-03-08T10:00:00;;;;;": "time",
    ";2024-3-8 10:00:00;;;;;": "time",
    ";2024-03-08 10:00:00 ;;;;;": "time",
    ";;1.5;;;;": "amount",
    ";;1,505;;;;": "amount",
    ";;,5;;;;": "amount",
    ";;+1;;;;": "amount",
    ";;١;;;;": "amount",
    f";;{'9' * 17};;;;": "amount",
    f";;;;;{'x' * 11};": "length",
    '"' + '""' * 200_000 + '";;;;;;': "length",
}


def parse_text_lines(spark, *lines, path=PATH):
    rows = [
        (path, line_no, text)
        for line_no, text in enumerate(["\ufeffheader", *lines], 1)
    ]
    return parse_lines(spark.createDataFrame(rows, LINES_SCHEMA))


def test_assigns_first_matching_status_to_each_line(spark):
    statuses = [
        row.verdict
        for row in parse_text_lines(spark, *EXPECTED_LINE_STATUSES)
        .orderBy("line_no")
        .collect()
    ]
    assert statuses == ["skipped", *EXPECTED_LINE_STATUSES.values()]


def test_maps_fields_by_position_and_preserves_text(spark):
    parsed_df = parse_text_lines(
        spark, '007;2024-03-10 02:30:00;1046,40; 12 ;"a""b";"REJECT;51";\r'
    )
    expected_fields = (
        "007",
        make_timestamp(3, "02:30:00"),
        " 12 ",
        'a"b',
        Decimal("1046.40"),
        "REJECT;51",
        None,
    )
    assert collect_rows(good_lines(parsed_df)) == Counter(
        [(PATH, 2, day(1), *expected_fields)]
    )


def test_preserves_raw_text_of_malformed_line(spark):
    rejected_rows = collect_rows(
        bad_lines(parse_text_lines(spark, "cut;off\r")),
        "line_no",
        "reason",
        "line_text",
    )
    assert rejected_rows == Counter([(2, "fields", "cut;off\r")])


def test_reads_only_files_with_exact_name_pattern_and_valid_date(spark):
    file_names = [
        "transactions_29022024.txt",
        "transactions_29022023.txt",
        "transactions_2902202.txt",
        "transactions_29022024.txt.backup",
        "transactions_29022024.txt\n",
        "Transactions_29022024.txt",
        "old_transactions_29022024.txt",
    ]
    lines_df = spark.createDataFrame(
        [(f"a/b/{name}", 2, ";;;;;;") for name in file_names], LINES_SCHEMA
    )
    assert collect_rows(parse_lines(lines_df), "file_path", "batch_date") == Counter(
        [(f"a/b/{file_names[0]}", date(2024, 2, 29))]
    )


def test_numbers_lines_in_order_across_input_splits(spark, tmp_path):
    for office, line_count in (("north", 3000), ("south", 2)):
        (tmp_path / office).mkdir()
        text = "".join(f"{line_no}\r\n" for line_no in range(1, line_count + 1))
        (tmp_path / office / "transactions_08032024.txt").write_bytes(text.encode())
    (tmp_path / "north" / "transactions_07032024.txt").write_text("another day\n")
    (tmp_path / "north" / "old.txt.gz").write_text(
        "made up so that opening it would fail"
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = Inbox.of_folder(spark, str(tmp_path)).lines_of([day(1)]).collect()
    assert len(lines) == 3002
    assert all(line.line_text == f"{line.line_no}\r" for line in lines)
