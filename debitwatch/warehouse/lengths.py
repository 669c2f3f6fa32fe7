"""Load policies for strings that exceed their warehouse column's maximum length."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from enum import Enum
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from debitwatch.operators.joins import union_all
from debitwatch.operators.marks import BatchCalendar
from debitwatch.operators.validation import (
    is_overlong,
    find_overlong_rows,
    find_overlong_values,
)
from debitwatch.schemas import Feed, FeedRows
from debitwatch.storage import materialize
from debitwatch.warehouse.pending import LoadRefusedError
from debitwatch.warehouse.store import LoadTransaction
from debitwatch.warehouse.tables import OVERLONG_ROWS, OVERLONG_VALUES


class OverlongValueError(LoadRefusedError):
    """A value exceeds its column's maximum length under the ``FAIL`` policy."""


class OverlongPolicy(Enum):
    """How a load handles overlong values. No policy truncates them."""

    RECORD = "record"
    """Load the row and record the value so it can be fixed upstream."""

    REJECT = "reject"
    """Quarantine the row and treat it as never delivered, so it does not advance the watermark."""

    FAIL = "fail"
    """Fail the load before anything is written."""

    def admits(self, feed: Feed) -> Column:
        """Return a predicate for the source rows that this policy allows into the load."""
        return ~is_overlong(feed) if self is OverlongPolicy.REJECT else F.lit(True)

    def check(
        self,
        load: LoadTransaction,
        days: Mapping[Feed, BatchCalendar],
        deliveries: FeedRows,
        accepted: FeedRows,
    ) -> list[Callable]:
        """Validate lengths for each feed's load days and return callables that write violations."""
        if self is OverlongPolicy.REJECT:
            rejected = {
                f: find_overlong_rows(deliveries[f].where(days[f].covers()), f)
                for f in days
            }
            return [
                partial(load.write, OVERLONG_ROWS[f], rejected[f], days[f])
                for f in days
            ]
        if not days:
            return []
        violations = union_all(
            find_overlong_values(accepted[feed], feed) for feed in days
        )
        if self is OverlongPolicy.FAIL and (violation := violations.first()):
            raise OverlongValueError(
                f"{violation.table_name}.{violation.column_name} of {violation.batch_date} "
                f"holds text of more than {violation.max_length} characters"
            )
        if set(load.calendar.dates) & set(
            load.warehouse.completed_dates([OVERLONG_VALUES])
        ):
            reload_filters = (
                (F.col("table_name") == f.source) & days[f].covers() for f in days
            )
            should_retain = load.calendar.covers() & ~reduce(or_, reload_filters)
            retained_df = materialize(
                load.read(OVERLONG_VALUES).where(should_retain), "overlong"
            )
            violations = violations.unionByName(retained_df)
        return [partial(load.write, OVERLONG_VALUES, violations, load.calendar)]
