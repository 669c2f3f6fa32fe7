"""Parser for daily transaction files: a header, then seven semicolon-delimited fields per line.

Spark's CSV reader silently accepts malformed quotes and misparses decimal commas, so lines are
split and cast with built-in expressions, and every invalid line gets a rejection reason.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debitwatch.functions.general import prevent_inlining
from debitwatch.functions.times import parse_event_time
from debitwatch.schemas import MONEY, TRANSACTIONS
from debitwatch.sources.inbox import daily_files

GOOD = "good"
SKIPPED = "skipped"

_FIELD_NAMES = TRANSACTIONS.source_schema.names
# Matches one RFC 4180 field. Possessive quantifiers prevent backtracking on long lines.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^";]*+'
_RECORD = rf"\A(?:{_FIELD})(?:;(?:{_FIELD})){{{len(_FIELD_NAMES) - 1}}}\z"
_AMOUNT = r"\A-?[0-9]{1,16}(?:,[0-9]{1,2})?\z"


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse and validate each line of the daily transaction files. Supports streaming input.

    Adds ``batch_date``, the seven typed fields and a ``verdict``: ``good``, ``skipped`` (header
    and empty lines), or the first failed check among ``fields``, ``time``, ``amount`` and
    ``length``. ``line_text`` is set to null for valid lines, where it is no longer needed.
    """
    line_text = F.col("line_text")
    record = F.when(
        line_text.endswith("\r"), F.left(line_text, F.length(line_text) - 1)
    ).otherwise(line_text)
    string_columns = {
        name: _unquote(F.get("fields", index))
        for index, name in enumerate(_FIELD_NAMES)
    }
    typed_columns = {
        "trans_date": parse_event_time(F.col("trans_date")),
        "amt": _parse_amount(F.col("amt")),
    }
    not_null_flags = {f"has_{name}": F.col(name).isNotNull() for name in typed_columns}

    def is_unparseable(name: str) -> Column:
        return F.col(f"has_{name}") & F.col(name).isNull()

    length_violations = (
        F.length(name) > limit for name, limit in TRANSACTIONS.max_lengths.items()
    )
    validation_status = (
        F.when((F.col("line_no") == 1) | (F.col("record") == ""), SKIPPED)
        .when(~F.array_size("fields").eqNullSafe(len(_FIELD_NAMES)), "fields")
        .when(is_unparseable("trans_date"), "time")
        .when(is_unparseable("amt"), "amount")
        .when(reduce(or_, length_violations), "length")
        .otherwise(GOOD)
    )
    return (
        daily_files(lines_df, TRANSACTIONS)
        .withColumn("record", record)
        .withColumn("fields", _split_fields(F.col("record")))
        .withColumns(string_columns)
        .withColumns(typed_columns | not_null_flags)
        .withColumn("verdict", prevent_inlining(validation_status))
        .withColumn("line_text", F.when(F.col("verdict") != GOOD, line_text))
        .drop("record", "fields", *not_null_flags)
    )


def good_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the valid transactions with their source file, line number and batch date."""
    lineage_columns = ("file_path", "line_no", "batch_date")
    return parsed_df.where(F.col("verdict") == GOOD).select(
        *lineage_columns, *TRANSACTIONS.schema.names
    )


def bad_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their raw text and rejection reason."""
    return parsed_df.where(~F.col("verdict").isin(GOOD, SKIPPED)).select(
        "file_path",
        "line_no",
        "batch_date",
        F.col("verdict").alias("reason"),
        "line_text",
    )


def _split_fields(record: Column) -> Column:
    """Split a record into raw fields, returning null if it contains quotes and is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(";")), F.lit(f"({_FIELD});")
    )
    return F.when(~record.contains('"'), F.split(record, ";")).when(
        record.rlike(_RECORD), quoted_fields
    )


def _unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape inner ones, returning null if it is empty."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _parse_amount(text: Column) -> Column:
    return F.when(
        text.rlike(_AMOUNT), F.replace(text, F.lit(","), F.lit(".")).try_cast(MONEY)
    )
