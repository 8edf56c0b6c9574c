"""A common schema for reporting capture errors and warnings."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct

from shelfline.functions.status import is_error

CAPTURE_COLUMNS = ["capture_id", "run_ts", "marketplace", "url", "status"]


class Issue(NamedTuple):
    """A data quality check on a capture. ``found`` is a boolean condition or an occurrence count."""

    name: str
    found: Column
    severity: str = "error"


def failed_request() -> Issue:
    """Return a check that flags any status other than success or 422, which only means no products."""
    return Issue("failed_request", is_error())


def list_issues(captures: DataFrame, *issues: Issue) -> DataFrame:
    """Return one row per capture and detected issue, with ``severity`` and ``occurrences``."""
    checks = [
        struct(
            lit(issue.severity).alias("severity"),
            lit(issue.name).alias("issue"),
            issue.found.cast("int").alias("occurrences"),
        )
        for issue in issues
    ]
    check_results = captures.select(*CAPTURE_COLUMNS, inline(array(*checks)))
    return check_results.where("occurrences > 0").distinct()
