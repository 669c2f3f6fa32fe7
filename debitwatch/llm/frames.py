"""DataFrame helpers for reading operator input columns and appending result columns."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_text(name: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def row_key(id_column: str, text_column: str) -> Column:
    """Build a non-null composite join key that distinguishes different texts with the same id."""
    return F.struct(
        F.col(id_column).cast("long").alias("id"),
        F.xxhash64(whole_text(text_column)).alias("text_hash"),
    )


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with input columns."""
    return f"tmp_{uuid4().int}"


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Append the fields of a struct as columns, replacing existing columns with the same names.

    The struct is wrapped in a generator (``explode``), so it is evaluated once per row regardless
    of how many downstream filters and projections use its fields.
    """
    temp_column = temp_column_name()
    extended_df = df.withColumn(temp_column, F.explode(F.array(struct_expr)))
    field_names = extended_df.schema[temp_column].dataType.names
    return (
        extended_df.drop(*field_names).select("*", f"{temp_column}.*").drop(temp_column)
    )


def aggregate_label_range(
    labels: DataFrame, id_column: str, label_column: str
) -> DataFrame:
    """Return the ``least`` and ``greatest`` label per ``id``, ignoring null ids and labels."""
    typed_labels = labels.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(label_column).cast("int").alias("label"),
    )
    return (
        typed_labels.dropna()
        .groupBy("id")
        .agg(F.min("label").alias("least"), F.max("label").alias("greatest"))
    )


def sample_ids(df: DataFrame, limit: int) -> DataFrame:
    """Return a deterministic sample of at most ``limit`` rows, selected by the hash of ``id``."""
    return df.orderBy(F.xxhash64("id"), "id").limit(limit)
