"""Log the counts, duration and outcome of each job phase. Row contents are never logged."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from rowfold.errors import sanitize_error_message

LOG = logging.getLogger(__name__)


class PhaseLog:
    """Stores one record and logs one line for each phase a job runs."""

    def __init__(self, job: str):
        self.job = job
        self.records: list[dict[str, Any]] = []
        self._job_started = time.monotonic()

    @contextmanager
    def phase(self, name: str) -> Iterator[dict[str, int]]:
        """Time the block as a phase, yielding a dictionary for it to fill with counts."""
        counts: dict[str, int] = {}
        start_time = time.monotonic()
        try:
            yield counts
        except Exception as error:
            self._record(
                logging.ERROR,
                name,
                start_time,
                outcome="failed",
                error=sanitize_error_message(error),
            )
            raise
        self._record(logging.INFO, name, start_time, outcome="success", **counts)

    def finish(self) -> None:
        """Record a successful run as a final `job` phase with the total duration."""
        self._record(logging.INFO, "job", self._job_started, outcome="success")

    def _record(self, level: int, phase: str, start_time: float, **fields: Any) -> None:
        record = {
            "phase": phase,
            **fields,
            "duration_seconds": round(time.monotonic() - start_time, 3),
        }
        self.records.append(record)
        LOG.log(
            level,
            "job=%s %s",
            self.job,
            " ".join(f"{k}={v}" for k, v in record.items()),
        )
