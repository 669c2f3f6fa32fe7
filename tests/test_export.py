"""Tests for exporting the report to CSV."""

import csv
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from debitwatch.operators.marks import DailyBatch
from debitwatch.schemas import REPORT_SCHEMA
from debitwatch.warehouse.export import export_report, read_export
from tests.compare import settings
from tests.tables import make_timestamp, day

HEADER = ",event_dt,passport,fio,phone,event_type,report_dt\n"
TODAY = DailyBatch(day(1), make_timestamp(1, "23:59:56"), None, {})


def create_report_df(spark, *clients):
    rows = [
        (make_timestamp(3, "02:30:00"), passport, fio, None, "1", None)
        for passport, fio in clients
    ]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def read_csv_parts(export_dir):
    return [
        path.read_bytes().decode() for path in sorted(Path(export_dir).glob("*.csv"))
    ]


def test_export_directory_name_and_csv_content(spark, tmp_path):
    report_df = create_report_df(spark, (None, "Тестов Тест "), ("1", 'Т, "мл."'))
    export_dir = export_report(report_df, str(tmp_path), TODAY)
    assert Path(export_dir).name == "report_2024-03-08_23-59-56"
    assert read_csv_parts(export_dir) == [
        f'{HEADER}0,2024-03-10 02:30:00,1,"Т, ""мл.""",,1,\n'
        "1,2024-03-10 02:30:00,,Тестов Тест ,,1,\n"
    ]


def test_empty_report_writes_header_only(spark, tmp_path):
    export_dir = export_report(create_report_df(spark), str(tmp_path), TODAY)
    assert read_csv_parts(export_dir) == [HEADER]
    assert read_export(spark, export_dir).isEmpty()


def test_special_characters_round_trip(spark, tmp_path):
    names = [
        "  ",
        " a ",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        '"',
        '""',
        "a\\",
        '\\"',
        "#",
        "\t",
        "\0",
    ]
    clients = [(f"{i:02}", name) for i, name in enumerate(names)]
    export_dir = export_report(create_report_df(spark, *clients), str(tmp_path), TODAY)
    assert [
        row.fio for row in read_export(spark, export_dir).orderBy("row_no").collect()
    ] == names


def test_rows_are_sorted_and_numbered_across_part_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("debitwatch.warehouse.export.LINES_PER_TASK", 100)
    clients = [(f"{i * 37 % 500:03}", "x") for i in range(500)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        parts = read_csv_parts(
            export_report(create_report_df(spark, *clients), str(tmp_path), TODAY)
        )
    records = [
        record for text in parts for record in list(csv.reader(text.splitlines()))[1:]
    ]
    assert len(parts) > 1
    assert [(int(r[0]), int(r[2])) for r in records] == [(i, i) for i in range(500)]


def test_export_does_not_overwrite_other_days_with_same_timestamp(spark, tmp_path):
    resent_batch = DailyBatch(day(2), TODAY.batch_max, TODAY.new_mark, {})
    first_export_dir = export_report(
        create_report_df(spark, ("1", "x")), str(tmp_path), TODAY
    )
    export_report(create_report_df(spark), str(tmp_path), resent_batch)
    assert read_export(spark, first_export_dir).count() == 1


def test_export_raises_on_write_failure(spark, tmp_path):
    (tmp_path / "archive").write_text("a file where the folder should be")
    with pytest.raises(Py4JJavaError):
        export_report(
            create_report_df(spark, ("1", "x")), str(tmp_path / "archive"), TODAY
        )
