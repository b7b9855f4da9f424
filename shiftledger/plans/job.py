"""Shared job infrastructure: transaction handling, status reporting and idempotent retries."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame

from shiftledger.scaling.scratch import scratch_scope
from shiftledger.sources.warehouse import Snapshot, Transaction, Warehouse

SUCCEEDED = "succeeded"
SKIPPED = "skipped"
FAILED = "failed"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobStatus:
    """The outcome of a job. A failed job changes no tables; a skipped job has already succeeded."""

    job: str
    state: str
    output: DataFrame | None = None
    error: Exception | None = None

    def result(self) -> DataFrame | None:
        """Return the job's output, if any, or raise its error if it failed."""
        if self.error is not None:
            raise self.error
        return self.output

    def __str__(self) -> str:
        return f"{self.job} {self.state}" + (f": {self.error}" if self.error else "")


def job(body: Callable[..., DataFrame | None]) -> Callable[..., JobStatus]:
    """Wrap `body(transaction, ...)` as an entry point `(warehouse, ..., run_id=None) -> JobStatus`.

    With a `run_id`, the success state is committed atomically with the tables, and later calls with the
    same id are skipped. This makes retries safe even for loads, which would otherwise duplicate open sessions.
    """
    job_name = body.__name__

    @wraps(body)
    def run(
        warehouse: Warehouse, *args: Any, run_id: str | None = None, **kwargs: Any
    ) -> JobStatus:
        try:
            with scratch_scope(warehouse.spark), warehouse.transaction() as tables:
                if get_job_states(tables, run_id).get(job_name) == SUCCEEDED:
                    return JobStatus(job_name, SKIPPED)
                output = body(tables, *args, **kwargs)
                _record_state(tables, run_id, job_name, SUCCEEDED)
            return JobStatus(job_name, SUCCEEDED, output)
        except Exception as error:
            _log.exception("%s failed", job_name)
            _record_failure(warehouse, run_id, job_name, error)
            return JobStatus(job_name, FAILED, error=error)

    return run


def get_job_states(snapshot: Snapshot, run_id: str | None) -> dict[str, str]:
    """Return the final state of each job in a run, keyed by job name."""
    return snapshot.marks.get("runs", {}).get(run_id, {})


def _record_state(
    tables: Transaction, run_id: str | None, job_name: str, state: str
) -> None:
    if run_id is not None and get_job_states(tables, run_id).get(job_name) != SUCCEEDED:
        tables.marks.setdefault("runs", {}).setdefault(run_id, {})[job_name] = state


def _record_failure(
    warehouse: Warehouse, run_id: str | None, job_name: str, error: Exception
) -> None:
    """Record a failure on a best-effort basis, so that a storage error cannot mask the job's own error."""
    try:
        with warehouse.transaction() as tables:
            _record_state(tables, run_id, job_name, f"{FAILED}: {type(error).__name__}")
    except Exception:
        _log.exception("the failure of %s could not be recorded", job_name)
