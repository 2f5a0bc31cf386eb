"""Job status tracking for a run, persisted in the warehouse so that it survives process restarts."""

import logging
from collections.abc import Callable
from datetime import datetime

from bestiary.functions.times import as_utc
from bestiary.sources.files import SharedPath
from bestiary.sources.scratch import temporary_results
from bestiary.sources.warehouse import Warehouse

FINISHED = "finished"

logger = logging.getLogger(__name__)


class RunLog:
    """Track each job's status in a small file at `LOCATION/_runs/RUN_TIME/JOB`."""

    def __init__(self, warehouse: Warehouse, run_time: datetime):
        self._spark = warehouse.spark
        self._run = f"{as_utc(run_time):%Y%m%dT%H%M%S.%f}"
        self._folder = f"{warehouse.location}/_runs/{self._run}"

    def status(self, job_name: str) -> str:
        """Return 'finished', 'failed: ' followed by the error, or '' if the job has not ended."""
        return self._file(job_name).read_text()

    def run_once(self, job_name: str, job: Callable[[], object]) -> bool:
        """Run `job` unless it has already finished, and return whether it ran. Failures are recorded and re-raised."""
        if self.status(job_name) == FINISHED:
            logger.info("Run %s: %s has finished before.", self._run, job_name)
            return False
        logger.info("Run %s: starting %s.", self._run, job_name)
        try:
            with temporary_results():
                job()
        except Exception as error:
            logger.error("Run %s: %s failed: %s", self._run, job_name, error)
            self._file(job_name).write_text(f"failed: {error}")
            raise
        self._file(job_name).write_text(FINISHED)
        return True

    def _file(self, job_name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._folder}/{job_name}")
