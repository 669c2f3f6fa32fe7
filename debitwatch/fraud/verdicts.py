"""Analyst review verdicts for individual debits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debitwatch.operators.joins import skew_join


def filter_confirmed_frauds(debits: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the debits whose id was labelled as fraud in at least one review."""
    fraud_ids = reviews.where("is_fraud").select("trans_id").distinct()
    return skew_join(debits, fraud_ids, "trans_id", "left_semi")


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_fraud`` verdict for each transaction id."""
    verdicts = reviews.where(F.col("is_fraud").isNotNull())
    return verdicts.groupBy("trans_id").agg(
        F.max_by("is_fraud", "review_id").alias("is_fraud")
    )
