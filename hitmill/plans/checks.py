"""Metrics and validation checks for job inputs and outputs."""

from collections.abc import Callable
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, Observation

from hitmill.session import session_settings

Result = TypeVar("Result")

# Adaptive query execution would otherwise prune empty stages from the plan, losing their metrics.
_KEEP_EMPTY_STAGES = {
    "spark.sql.adaptive.optimizer.excludedRules": (
        "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
    )
}


class RowCountError(RuntimeError):
    """Raised when a job's output row count does not match its input row count."""


def require_equal_counts(label: str, actual: int, expected: int) -> None:
    """Raise a `RowCountError` prefixed with `label` if the counts differ."""
    if actual != expected:
        raise RowCountError(f"{label}: found {actual}, expected {expected}")


def run_and_observe(
    action: Callable[[DataFrame], Result], df: DataFrame, aggregate: Column
) -> tuple[Result, Any]:
    """Run `action` on `df` and compute `aggregate` over it in the same pass.

    Rows that Spark recomputes after an executor loss are observed twice. That is acceptable for
    sets and logged metrics, but makes this unsuitable for exact counts.
    """
    observation = Observation()
    with session_settings(df.sparkSession, _KEEP_EMPTY_STAGES):
        result = action(df.observe(observation, aggregate.alias("value")))
    return result, observation.get["value"]
