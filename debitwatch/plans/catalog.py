"""Registry of built-in jobs by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame

from debitwatch.plans import (
    activity,
    audits,
    dimensions,
    estimates,
    evidence,
    facts,
    ingest,
    investigation,
    loads,
    models,
    networks,
    recovery,
    reports,
    streams,
    upkeep,
)
from debitwatch.streaming import alerts, arrivals, bursts


def _public_functions(
    modules: Iterable[ModuleType],
) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and inspect.getmodule(member) is module
        if not name.startswith("_")
    }


JOBS = _public_functions(
    [
        reports,
        loads,
        recovery,
        upkeep,
        ingest,
        facts,
        dimensions,
        audits,
        evidence,
        investigation,
        activity,
        networks,
        estimates,
        models,
        streams,
    ]
)
STREAMS = _public_functions([arrivals, alerts, bursts])
