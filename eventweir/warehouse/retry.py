"""Bounded retries for entire write operations. Spark itself retries individual tasks."""

import logging
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any, NamedTuple

log = logging.getLogger(__name__)


class RetryResult(NamedTuple):
    """The number of attempts made, with the result on success or the last error if all attempts failed."""

    made: int
    error: Exception | None = None
    result: Any = None


@dataclass(frozen=True)
class RetryPolicy:
    """Retry settings: at most ``max_attempts`` in total, with ``growth`` as the exponential backoff multiplier."""

    max_attempts: int = 12
    wait_seconds: float = 10.0
    growth: float = 1.0

    def __post_init__(self) -> None:
        if self.max_attempts < 1 or self.wait_seconds < 0 or self.growth < 1:
            raise ValueError(
                f"needs at least one attempt, and waits that neither are negative nor shrink: {self}"
            )

    def attempts(self) -> Iterator[int]:
        """Yield attempt numbers starting at 1, sleeping before each retry."""
        for attempt in range(1, self.max_attempts + 1):
            if attempt > 1:
                time.sleep(self.wait_seconds * self.growth ** (attempt - 2))
            yield attempt

    def run(self, action: Callable[[], object], label: str) -> RetryResult:
        """Call ``action`` until it succeeds or attempts are exhausted, logging each failure with ``label``.

        Only storage errors are retried. Any other error would recur, so it is raised immediately.
        """
        last_error = None
        for attempt in self.attempts():
            try:
                return RetryResult(attempt, result=action())
            except Exception as error:
                if not _is_storage_error(error):
                    raise
                log.warning(
                    "attempt %d of %d to %s failed: %s",
                    attempt,
                    self.max_attempts,
                    label,
                    error,
                )
                last_error = error
        return RetryResult(self.max_attempts, last_error)


def java_causes(error: Exception) -> Iterator[Any]:
    """Yield each exception in an error's JVM cause chain, if it has one."""
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    while cause is not None:
        yield cause
        cause = cause.getCause()


def _is_storage_error(error: Exception) -> bool:
    class_names = set()
    for cause in java_causes(error):
        java_class = cause.getClass()
        while java_class is not None:
            class_names.add(java_class.getSimpleName())
            java_class = java_class.getSuperclass()
    # Exclude Jackson's JSON parsing errors, which also extend IOException.
    return isinstance(error, OSError) or (
        "IOException" in class_names and "JacksonException" not in class_names
    )


DEFAULT_RETRY = RetryPolicy()
