"""SQL expressions that define failures, valid timings and identified receivers for all reports."""

from __future__ import annotations

IS_FAILURE = "(tune_status <=> 'FAILURE')"
IS_SUCCESS = "(tune_status = 'SUCCESS')"
HAS_STARTED = "(tune_success = 1)"

HAS_RECEIVER = "(receiver_id <> '')"
N_RECEIVERS = "count(DISTINCT nullif(receiver_id, ''))"
N_FAILURES = f"count_if({IS_FAILURE})"


def null_if_negative(column: str) -> str:
    """Return SQL that nulls out negative timings, the set-top box's sentinel for missing values."""
    return f"if({column} >= 0, {column}, NULL)"


def partial_mean_aggregates(column: str) -> dict[str, str]:
    """Return sum and count expressions that pre-aggregate a timing for `merge_partial_means`."""
    return {
        f"{column}_sum": f"sum(double({null_if_negative(column)}))",
        f"{column}_count": f"count({null_if_negative(column)})",
    }


def merge_partial_means(column: str) -> str:
    """Return SQL that merges `partial_mean_aggregates` into a mean; null if no timing is valid."""
    return f"try_divide(sum({column}_sum), sum({column}_count))"
