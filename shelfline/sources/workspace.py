"""The output folder of a job."""

import logging
import re
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from shelfline.schemas import QUEUE_SCHEMAS
from shelfline.sources.scratch import new_scratch_path
from shelfline.sources.store import KeyedTable, Table

log = logging.getLogger(__name__)


class Workspace:
    """Provides access to the tables, queues, reports and models under one root folder.

    The root defaults to a new folder under the session's checkpoint directory. A job rerun with
    the same root resumes from the state stored there.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "job")
        log.info("output folder: %s", self.root)

    def table(
        self,
        name: str,
        schema: StructType | str | None = None,
        partition_by: Sequence[str] = (),
    ) -> Table:
        """Return a Parquet table."""
        return Table(
            self.spark, f"{self.root}/tables/{name}", schema, partition_by=partition_by
        )

    def keyed_table(
        self, name: str, schema: StructType | str, keys: Sequence[str]
    ) -> KeyedTable:
        """Return a Parquet table that supports upserts by key."""
        return KeyedTable(self.spark, f"{self.root}/tables/{name}", schema, keys)

    def queue(self, name: str, like: str | None = None) -> Table:
        """Return a message queue stored as JSON Lines.

        Its schema is looked up in :data:`shelfline.schemas.QUEUE_SCHEMAS` by ``like`` if given,
        otherwise by ``name``.
        """
        if not re.fullmatch(r"\w+(:\w+)*", name):
            raise ValueError(f"a queue is named by words and colons: {name!r}")
        path = f"{self.root}/queues/{name.replace(':', '/')}"
        return Table(self.spark, path, QUEUE_SCHEMAS[like or name], "json")

    def report(self, name: str) -> Table:
        """Return a table of counts, warnings and errors for monitoring the job."""
        return Table(self.spark, f"{self.root}/reports/{name}")

    def quarantine(self, name: str, schema: StructType | str | None = None) -> Table:
        """Return a table that holds rejected input for inspection."""
        return Table(self.spark, f"{self.root}/quarantine/{name}", schema)

    def model(self, name: str) -> Table:
        """Return a table that holds the parameters of a trained model."""
        return Table(self.spark, f"{self.root}/models/{name}")
