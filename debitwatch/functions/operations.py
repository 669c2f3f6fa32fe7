"""Predicates on card operation codes, and amount aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from debitwatch.schemas import MONEY_SUM

# Operation type and result codes used by the processing system.
PAYMENT = "PAYMENT"
WITHDRAW = "WITHDRAW"
DEPOSIT = "DEPOSIT"
SUCCESS = "SUCCESS"
REJECT = "REJECT"


def is_debit() -> Column:
    """Check whether the operation is a payment or a withdrawal."""
    return F.col("oper_type").isin(PAYMENT, WITHDRAW)


def is_rejected() -> Column:
    """Check whether the result is any kind of rejection, such as REJECT or PIN_REJECT."""
    return F.col("oper_result").contains(REJECT)


def is_successful() -> Column:
    """Check whether the operation succeeded."""
    return F.col("oper_result") == SUCCESS


def total(amount_column: str = "amt", where: Column | None = None) -> Column:
    """Sum an amount column over the rows matching ``where``, returning 0 instead of null."""
    amount = (
        F.col(amount_column) if where is None else F.when(where, F.col(amount_column))
    )
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_SUM)
