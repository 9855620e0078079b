"""Column expressions that turn an (actual, expected) pair into a verdict and its explanation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ABOVE = "% above the threshold"
BELOW = "% below the threshold"
MET_EXACTLY = "Threshold was met exactly"
NOT_AVAILABLE = "n/a"

FAILURE_HEADING = "The following checks failed:"
RUN_FAILED_MESSAGE = "The query did not complete, so its results could not be checked."
SUBJECT_PREFIX = "Check failed for "


def is_acceptable(actual: Column, expected: Column) -> Column:
    """The check passes only when the total is strictly above the threshold."""
    return actual > expected


def percentage_change(actual: Column, expected: Column) -> Column:
    """``actual / expected - 1`` in doubles, rounded half-up to two places; NULL when expected is 0.

    Spark's ``round`` on a double rounds the double's shortest decimal form, so 1005/1000 gives
    0.00 and 995/1000 gives -0.01. The verdict never depends on this rounded value.
    """
    ratio = F.try_divide(actual.cast("double"), expected.cast("double"))
    return F.round(ratio - F.lit(1.0), 2).cast("decimal(22,2)")


def describe_change(change: Column) -> Column:
    """``N% above/below the threshold`` with N grouped by thousands, or met exactly, or n/a."""
    percent = F.format_number(F.abs(change) * F.lit(100), 0)
    return (
        F.when(change.isNull(), F.lit(NOT_AVAILABLE))
        .when(change > 0, F.concat(percent, F.lit(ABOVE)))
        .when(change < 0, F.concat(percent, F.lit(BELOW)))
        .otherwise(F.lit(MET_EXACTLY))
    )


def result_information(actual: Column, expected: Column, change: Column) -> Column:
    return F.concat(
        F.lit("Actual impressions: "),
        actual.cast("string"),
        F.lit(" | Expected impressions: "),
        expected.cast("string"),
        F.lit(" | Percentage: "),
        describe_change(change),
    )


def summary_line(check_name: Column, information: Column) -> Column:
    return F.concat(check_name, F.lit(": "), information)


def route_target(platform_id: Column, stage: str) -> Column:
    """Alerts reach the platform's own list only in the ``PROD`` stage (exact match)."""
    return platform_id if stage == "PROD" else F.lit("testing-alerts")


def result_ref(report_date: Column, feature_id: Column, platform_id: Column) -> Column:
    return F.concat_ws("/", report_date.cast("string"), feature_id, platform_id)
