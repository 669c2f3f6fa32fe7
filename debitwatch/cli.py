"""Load a bank's card warehouse and report suspected fraud."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from debitwatch.plans.catalog import JOBS, STREAMS
from debitwatch.session import build_session
from debitwatch.sources.database import URL_VARIABLE, Database, read_master_tables
from debitwatch.sources.deliveries import read_current_masters
from debitwatch.sources.inbox import Inbox
from debitwatch.streaming.site import Site
from debitwatch.warehouse.compaction import compact_months
from debitwatch.warehouse.inbox_load import load_inbox, replay_inbox
from debitwatch.warehouse.lengths import OverlongPolicy
from debitwatch.warehouse.loader import INSERT_ONLY, SCD1, UPSERT, Loader
from debitwatch.warehouse.pending import LoadRefusedError
from debitwatch.warehouse.store import Warehouse

MODES = {"insert-only": INSERT_ONLY, "upsert": UPSERT, "scd1": SCD1}


class UsageError(Exception):
    """Raised for an invalid combination of command-line options."""


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("debitwatch").setLevel(logging.INFO)
    try:
        options.command(options)
    except UsageError as error:
        parser.error(str(error))
    except LoadRefusedError as error:
        parser.exit(1, f"{error}\n")


def _list_jobs(_options: argparse.Namespace) -> None:
    for title, jobs in (("run", JOBS), ("stream", STREAMS)):
        print(f"{title}:")
        for name, job in jobs.items():
            print(f"  {name:34}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    job_kwargs = {"warehouse_dir": options.warehouse} if options.warehouse else {}
    if not job_kwargs.keys() <= inspect.signature(job).parameters.keys():
        raise UsageError(f"{options.job} takes no --warehouse")
    _write_or_show(job(build_session(), options.data, **job_kwargs), options)


def _run_nightly(options: argparse.Namespace) -> None:
    if not options.masters and URL_VARIABLE not in os.environ:
        raise UsageError(
            f"give --masters, or name the bank's database in {URL_VARIABLE}"
        )
    if options.all_rules and MODES[options.mode] is not INSERT_ONLY:
        raise UsageError("--all-rules needs insert-only dimensions")
    spark = build_session()
    warehouse = Warehouse(spark, options.warehouse)
    loader = Loader(
        warehouse,
        mode=MODES[options.mode],
        overlong=OverlongPolicy(options.overlong),
        all_rules=options.all_rules,
    )
    if options.masters:
        masters = read_current_masters(spark, options.masters)
    else:
        masters = read_master_tables(
            spark, Database.from_environment(options.database_schema)
        )
    inbox = Inbox.of_folder(spark, options.inbox)
    if options.replay_late or options.replay_from:
        replay_inbox(loader, inbox, options.replay_from)
    load_inbox(loader, inbox, masters)
    _write_or_show(warehouse.read(loader.reports[-1]), options)


def _run_compaction(options: argparse.Namespace) -> None:
    for obsolete_dir in compact_months(Warehouse(build_session(), options.warehouse)):
        print(obsolete_dir)


def _run_stream(options: argparse.Namespace) -> None:
    context = Site(
        build_session(), options.arrivals or options.data, options.data, options.store
    )
    _write_or_show(STREAMS[options.job](context), options)


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="debitwatch", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="name and describe all jobs").set_defaults(
        command=_list_jobs
    )

    nightly = commands.add_parser(
        "nightly", help="load the waiting days from an inbox and report"
    )
    nightly.add_argument(
        "--inbox", required=True, help="the folder above the offices' folders"
    )
    nightly.add_argument("--warehouse", required=True, help="the warehouse's folder")
    nightly.add_argument(
        "--mode", choices=MODES, default="insert-only", help="for dimensions"
    )
    nightly.add_argument(
        "--masters", help="a folder of Parquet extracts, in place of the database"
    )
    nightly.add_argument(
        "--database-schema", help="the schema that holds the bank's tables"
    )
    nightly.add_argument(
        "--replay-from", type=date.fromisoformat, help="load again from this day"
    )
    nightly.add_argument(
        "--replay-late", action="store_true", help="take in late offices first"
    )
    nightly.add_argument(
        "--all-rules", action="store_true", help="report all four event types"
    )
    nightly.add_argument(
        "--overlong",
        choices=[o.value for o in OverlongPolicy],
        default="record",
        help="for long text",
    )
    nightly.set_defaults(command=_run_nightly)

    compact = commands.add_parser(
        "compact", help="consolidate closed months; list spare folders"
    )
    compact.add_argument("--warehouse", required=True, help="the warehouse's folder")
    compact.set_defaults(command=_run_compaction)

    run = commands.add_parser("run", help="run a job on a folder of input tables")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--data", required=True, help="the folder of input tables")
    run.add_argument(
        "--warehouse", help="where to store tables; by default a new folder"
    )
    run.set_defaults(command=_run_job)

    stream = commands.add_parser(
        "stream", help="work off newly arrived files with a streaming job"
    )
    stream.add_argument("job", choices=STREAMS, metavar="JOB")
    stream.add_argument("--data", required=True, help="the folder of input tables")
    stream.add_argument(
        "--arrivals", help="where the streamed tables grow, if not in --data"
    )
    stream.add_argument(
        "--store", required=True, help="the job's checkpoint and tables"
    )
    stream.set_defaults(command=_run_stream)

    for command in (nightly, run, stream):
        command.add_argument(
            "--output", help="a new folder for the result; else it is shown"
        )
    return parser
