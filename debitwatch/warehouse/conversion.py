"""Bootstrap SCD Type 1 dimensions from the warehouse's insert-only dimensions."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import functions as F

from debitwatch.functions.times import day_start
from debitwatch.operators.slowly_changing import to_scd1
from debitwatch.operators.snapshots import deduplicate_snapshots, find_discarded_rows
from debitwatch.session import run_concurrently
from debitwatch.storage import materialize
from debitwatch.warehouse.store import LoadTransaction, Warehouse
from debitwatch.warehouse.tables import INSERT_ONLY_DIMENSIONS, QUARANTINED_ROWS, Table


def convert_dimensions(
    warehouse: Warehouse, first_merge_dates: Mapping[Table, date]
) -> None:
    """Seed each empty dimension with the insert-only rows loaded before its first merge.

    Deduplication keeps the row that sorts highest for each key. The other rows, and rows with a
    null key, are quarantined. Each dimension inherits the insert-only table's batch dates and is
    marked complete once converted.
    """
    loads = {
        table: LoadTransaction(warehouse, days)
        for table, merge_date in first_merge_dates.items()
        if not warehouse.completed(table)
        if (
            days := warehouse.calendar(INSERT_ONLY_DIMENSIONS[table.feed]).before(
                merge_date
            )
        )
    }
    run_concurrently(
        warehouse.spark, (partial(_convert_dimension, *args) for args in loads.items())
    )
    for load in loads.values():
        load.commit()


def _convert_dimension(table: Table, load: LoadTransaction) -> None:
    feed = table.feed
    source = INSERT_ONLY_DIMENSIONS[table.feed]
    source_df = load.read(source)
    create_dt = (
        day_start("batch_date") if source.schema == feed.schema else F.col("create_dt")
    )
    deduped = deduplicate_snapshots(
        source_df, feed, F.min(create_dt).alias("create_dt")
    )
    deduped = materialize(deduped, f"inherited-{feed.name}")
    load.write_snapshot(table, to_scd1(deduped, table.schema))
    load.write(
        QUARANTINED_ROWS[feed],
        find_discarded_rows(source_df, deduped, feed),
        load.calendar,
    )
