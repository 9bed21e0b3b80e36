"""What a job tells its caller."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import wraps
from typing import Self, TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from orderloom.sources.scratch import scratch_scope

SUCCESS = "success"
WARNING = "warning"
ERROR = "error"

# What a job reports as its error: data that cannot be found, read, computed or written, and arguments that it refuses.
JOB_ERRORS = (PySparkException, Py4JJavaError, OSError, ValueError)

log = logging.getLogger("orderloom")
_LOG_LEVELS = {SUCCESS: logging.INFO, WARNING: logging.WARNING, ERROR: logging.ERROR}


@dataclass(frozen=True, kw_only=True)
class Outcome:
    """Status of one job.

    An error with a ``cause`` is a failure. One without is a condition of the data, such as too little history.
    """

    status: str
    message: str
    rows: int = 0
    warnings: list[str] = field(default_factory=list)
    cause: Exception | None = None

    @classmethod
    def failure(cls, what: str, cause: Exception, **details: object) -> Self:
        return cls(
            status=ERROR,
            message=f"{what} failed: {summarize_error(cause)}",
            cause=cause,
            **details,
        )

    def raise_on_failure(self) -> Self:
        """Raise the cause of a failure; return any other outcome as it is."""
        if self.cause is not None:
            raise self.cause
        return self


_Job = TypeVar("_Job", bound=Callable[..., Outcome])


def job(what: str, outcome_type: type[Outcome] = Outcome) -> Callable[[_Job], _Job]:
    """Make a function a job: it returns its failure as an outcome, logs every outcome, and leaves no scratch data."""

    def decorate(function: _Job) -> _Job:
        @wraps(function)
        def run(*arguments: object, **options: object) -> Outcome:
            try:
                with scratch_scope():
                    outcome = function(*arguments, **options)
            except JOB_ERRORS as error:
                outcome = outcome_type.failure(what, error)
            for warning in outcome.warnings:
                log.warning("%s: %s", function.__name__, warning)
            unexpected = (
                None if isinstance(outcome.cause, ValueError) else outcome.cause
            )
            log.log(
                _LOG_LEVELS[outcome.status],
                "%s: %s",
                function.__name__,
                outcome.message,
                exc_info=unexpected,
            )
            return outcome

        return run

    return decorate


def summarize_error(error: Exception) -> str:
    """The first line of an error's message, for a status record."""
    text = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return (text.strip().splitlines() or [type(error).__name__])[0]
