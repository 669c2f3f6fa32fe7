"""General-purpose column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def prevent_inlining(expr: Column) -> Column:
    """Prevent the optimizer from inlining and recomputing a costly expression in later filters."""
    return F.explode(F.array(expr))
