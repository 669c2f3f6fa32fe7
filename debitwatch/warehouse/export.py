"""Export reports to the archive as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debitwatch.fraud.report import REPORT_KEY
from debitwatch.operators.marks import DailyBatch
from debitwatch.operators.numbering import with_row_numbers
from debitwatch.schemas import COUNT, REPORT_SCHEMA, columns
from debitwatch.storage import make_dir, glob_paths

EXPORT_SCHEMA = columns(columns(row_no=COUNT), REPORT_SCHEMA)
LINES_PER_TASK = 500_000
SUPERSEDED_MARKER = "_SUPERSEDED"

# RFC 4180 quoting. Leading and trailing whitespace and embedded line breaks are preserved.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_path(archive_dir: str, batch: DailyBatch) -> str:
    """Build the path from the batch date and latest transaction time, which two days can share."""
    return f"{archive_dir}/{batch.batch_date}/report_{batch.stamp:%Y-%m-%d_%H-%M-%S}"


def export_report(
    report: DataFrame, archive_dir: str, batch: DailyBatch, row_count: int | None = None
) -> str:
    """Write a daily report as sorted CSV, with a zero-based row number in an unnamed first column.

    Returns the export directory. Row order follows part file name order, and each file has a
    header; an empty report produces only the header. If a replay changes the export's name, the
    previous export stays in the archive, marked as superseded.
    """
    sort_columns = [F.asc_nulls_last(name) for name in REPORT_KEY]
    df = report.select(*REPORT_SCHEMA.names)
    if (df.count() if row_count is None else row_count) <= LINES_PER_TASK:
        sorted_df = df.coalesce(1).sortWithinPartitions(*sort_columns)
        numbered_df = sorted_df.select(
            F.monotonically_increasing_id().alias("row_no"), "*"
        )
    else:
        numbered_df = with_row_numbers(df, sort_columns, start=0).orderBy("row_no")
    spark = report.sparkSession
    export_dir = export_path(archive_dir, batch)
    for previous_dir in glob_paths(spark, f"{archive_dir}/{batch.batch_date}/report_*"):
        make_dir(spark, f"{previous_dir}/{SUPERSEDED_MARKER}")
    writer = numbered_df.withColumnRenamed("row_no", "").write.mode("overwrite")
    writer.options(emptyValue="", **_CSV_DIALECT).csv(export_dir)
    return export_dir


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read an exported report. Nulls and empty strings are both read as null."""
    reader = spark.read.schema(EXPORT_SCHEMA).options(multiLine=True, mode="FAILFAST")
    return reader.options(**_CSV_DIALECT).csv(export_dir)
