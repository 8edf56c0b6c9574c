"""Register a :class:`RunPartitionedTable` in the Spark catalog so that plain SQL can query it.

The entry is an ordinary external Parquet table, partitioned by ``run_ts`` and then by ``load``, the
commit number. Each partition points to one commit's folder for one run and is added only after the
commit completes. Readers therefore do not need this library and never see a partial write, and
filters on ``run_ts`` prune partitions. No data is copied, either on load or when the table is
registered in another session or metastore.

A catalog cannot atomically replace several partitions with one, so after a rewrite the entry is
rebuilt under a staging name and then swapped in. A query that starts during the swap finds no
table, but no query ever sees duplicate or missing rows.
"""

import logging
import re
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract

from shelfline.session import unless_set
from shelfline.sources.files import FileSystem
from shelfline.sources.run_table import BUCKET_KEY, RunPartition, RunPartitionedTable
from shelfline.tuning import HOT_BUCKET_BYTES

log = logging.getLogger(__name__)

_FOLDER_PROPERTY = "shelfline.folder"
_REWRITE_PROPERTY = "shelfline.rewrite"
# Without this, Spark converts partition timestamps to the session time zone and drops the zone.
_PRESERVE_TIMEZONE_SETTINGS = {
    "spark.sql.legacy.skipTypeValidationOnAlterPartition": "true"
}
# A bucket must exceed this multiple of the mean bucket size to be considered hot.
_HOT_BUCKET_FACTOR = 3


class CatalogEntry:
    """Exposes selected ``columns`` of a table under an optionally database-qualified ``name``."""

    def __init__(self, table: RunPartitionedTable, name: str, columns: Sequence[str]):
        if not re.fullmatch(r"(\w+\.)?\w+", name, re.ASCII):
            raise ValueError(f"a table is named 'table' or 'database.table': {name!r}")
        self.name = ".".join(f"`{part}`" for part in name.split("."))
        self._spark = table.spark
        self._table = table
        self._columns = list(columns)
        self._folder = FileSystem(table.spark, table.path).qualified(table.path)
        self._next_load: int | None = None
        self._last_rewrite = 0

    def publish(self) -> None:
        """Create the catalog entry if needed and register partitions for any new commits.

        If the name belongs to another table, leaves it untouched and raises ``ValueError``.
        """
        if self._next_load is None or self._last_rewrite < self._table.last_rewrite():
            self._open()
        for commit in self._table.commits():
            if commit.number >= self._next_load:
                self._add_partitions(self.name, self._table.run_folders(commit))
                self._next_load = commit.number + 1

    def read(self) -> DataFrame:
        """Publish any new commits and read the table through the catalog."""
        self.publish()
        return self._spark.table(self.name)

    def has_hot_bucket(self) -> bool:
        """Return whether a bucket is skewed enough to make the task reading it a straggler."""
        files = self._table.live_files()
        sizes = files.groupBy(regexp_extract("path", r"_(\d+)\.[^/]*$", 1)).sum(
            "length"
        )
        max_bytes, total_bytes = sizes.agg(
            F.max("sum(length)"), F.sum("sum(length)")
        ).first()
        skew_threshold = _HOT_BUCKET_FACTOR * (total_bytes or 0) / self._table.buckets
        return (max_bytes or 0) > max(skew_threshold, HOT_BUCKET_BYTES.of(self._spark))

    def _open(self) -> None:
        """Ensure the entry exists and reflects all rewrites; find the first load it may lack."""
        properties = self._properties(self.name)
        rewrite = self._table.last_rewrite()
        if int(properties.get(_REWRITE_PROPERTY, 0)) < rewrite:
            self._rebuild()
        elif not properties:
            self._create(self.name)
        partitions = self._spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        self._next_load = max(
            [rewrite, *(int(spec.rpartition("=")[2]) for (spec,) in partitions)]
        )
        self._last_rewrite = rewrite

    def _properties(self, name: str) -> dict[str, str]:
        """Return the entry's properties, or ``{}`` if absent. Raise if it is another table's."""
        if not self._spark.catalog.tableExists(name):
            return {}
        properties = dict(self._spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
        if properties.get(_FOLDER_PROPERTY) != self._folder:
            raise ValueError(
                f"{name} already names another table than the one in {self._folder}"
            )
        return properties

    def _rebuild(self) -> None:
        """Swap in a rebuilt entry. Both tables are external, so no data files are touched."""
        staging_name = f"{self.name.removesuffix('`')}__next`"
        if self._properties(staging_name):
            self._spark.sql(f"DROP TABLE {staging_name}")
        self._create(staging_name)
        self._add_partitions(staging_name, self._table.live_folders())
        self._spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self._take_name(staging_name)

    def _take_name(self, staging_name: str) -> None:
        self._spark.sql(f"ALTER TABLE {staging_name} RENAME TO {self.name}")

    def _create(self, name: str) -> None:
        log.info("naming %s as %s", self._folder, name)
        database = name.rpartition(".")[0]
        buckets = self._table.buckets
        if database:
            self._spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        fields = (self._table.schema[column] for column in self._columns)
        columns = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in fields
        )
        bucket_spec = f"CLUSTERED BY ({BUCKET_KEY}) SORTED BY ({BUCKET_KEY}) INTO {buckets} BUCKETS"
        self._spark.sql(
            f"""CREATE TABLE {name} ({columns}, load int) USING parquet
                PARTITIONED BY (run_ts, load) {bucket_spec if buckets else ""}
                LOCATION {_quote_sql_string(self._folder)}
                TBLPROPERTIES (
                    {_quote_sql_string(_FOLDER_PROPERTY)} = {_quote_sql_string(self._folder)},
                    {_quote_sql_string(_REWRITE_PROPERTY)} = {self._table.last_rewrite()})"""
        )

    def _add_partitions(self, name: str, partitions: Iterable[RunPartition]) -> None:
        specs = [
            f"PARTITION (run_ts = {_timestamp_literal(run)}, load = {commit.number}) LOCATION {_quote_sql_string(path)}"
            for commit, run, path in partitions
        ]
        if specs:
            with unless_set(self._spark, _PRESERVE_TIMEZONE_SETTINGS):
                self._spark.sql(
                    f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(specs)}"
                )


def _timestamp_literal(micros: int | None) -> str:
    if micros is None:
        return "NULL"
    return _quote_sql_string(
        f"{datetime(1970, 1, 1) + timedelta(microseconds=micros)}Z"
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
