"""Run a job's independent writes in parallel and retry failed steps."""

import logging
import time
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)
Result = TypeVar("Result")

MAX_PARALLEL_WRITES = 8


class StepFailedError(RuntimeError):
    """A step failed on every attempt."""


@dataclass(frozen=True)
class Retry:
    """The number of retries for a failed step and the delay between attempts."""

    retries: int = 2
    delay_seconds: float = 60

    def run(self, step_name: str, action: Callable[[], Result]) -> Result:
        for attempt in range(1, self.retries + 1):
            try:
                return action()
            except Exception as error:
                log.warning(
                    "%s failed on attempt %d and will be tried again: %s",
                    step_name,
                    attempt,
                    error,
                )
                time.sleep(self.delay_seconds)
        try:
            return action()
        except Exception as error:
            raise StepFailedError(
                f"{step_name} failed after {self.retries + 1} attempt(s): {error}"
            ) from error


NO_RETRY = Retry(retries=0)


def run_in_parallel(
    spark: SparkSession, names: Iterable[str], action: Callable[[str], Result]
) -> list[Result]:
    """Apply `action` to each name concurrently, so one write's straggler tasks do not leave executors idle.

    Results are returned in the order of `names`. An error is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_WRITES) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), name)
            for name in names
        ]
    return [future.result() for future in futures]
