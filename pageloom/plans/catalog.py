"""Registry of jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from pageloom.plans import (
    enrichment,
    extraction,
    governance,
    guardrails,
    ingest,
    learning,
    markup,
    reports,
    staging,
    streams,
    tables,
)

JOB_MODULES = (
    ingest,
    extraction,
    markup,
    staging,
    tables,
    reports,
    enrichment,
    guardrails,
    governance,
    streams,
    learning,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the job modules by name, in pipeline order."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
