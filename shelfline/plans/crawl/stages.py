"""Run the stages of a long job sequentially and persist their progress."""

import json
import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct

from shelfline.sources.store import Table

log = logging.getLogger(__name__)

_REPORT_TYPES = {
    "attempt": "string",
    "scope": "string",
    "stage": "string",
    "rows": "bigint",
    "error": "string",
}


class StageFailedError(RuntimeError):
    """Raised when a stage fails. The cause is chained, and earlier stages keep their output."""

    def __init__(self, stage: str):
        super().__init__(f"stage {stage} failed")
        self.stage = stage


class Stages:
    """Context manager that runs stages and reports their row counts or errors on exit.

    A stage is skipped if the report shows it completed with the same ``attempt`` and ``scope``.
    ``scope`` holds every argument that affects the stages' output.
    """

    def __init__(self, report: Table, attempt: str | None = None, **scope: object):
        self._report = report
        self._attempt = attempt
        self._key = attempt, json.dumps(scope, sort_keys=True, default=str)
        self._entries: list[tuple] = []
        previous_entries = (
            report.read().collect() if attempt and report.exists() else []
        )
        self._finished = {
            e.stage: e.rows
            for e in previous_entries
            if e[:2] == self._key and not e.error
        }

    def __enter__(self) -> "Stages":
        return self

    def __exit__(self, *_) -> None:
        self._save()

    def run(self, stage: str, action: Callable[[], DataFrame]) -> None:
        """Run a stage unless already completed. ``action`` must write its output and return it."""
        if stage in self._finished:
            log.info("stage %s: finished earlier", stage)
            self._entries.append((*self._key, stage, self._finished[stage], None))
            return
        try:
            row_count = action().count()
        except Exception as error:
            self._entries.append(
                (*self._key, stage, None, f"{type(error).__name__}: {error}")
            )
            raise StageFailedError(stage) from error
        log.info("stage %s: %d rows", stage, row_count)
        self._entries.append((*self._key, stage, row_count, None))
        if self._attempt:
            # Save progress after each stage, because __exit__ never runs if the process is killed.
            self._save()

    def _save(self) -> None:
        def to_struct(entry: tuple) -> Column:
            fields = zip(entry, _REPORT_TYPES.items(), strict=True)
            columns = [
                lit(value).cast(dtype).alias(name) for value, (name, dtype) in fields
            ]
            return struct(*columns)

        if self._entries:
            entries = inline(array(*map(to_struct, self._entries)))
            self._report.replace(
                self._report.spark.range(1, numPartitions=1).select(entries)
            )
