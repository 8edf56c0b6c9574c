"""Storage for raw messages in named queues that can be overwritten individually."""

from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shelfline.sources.files import FileSystem
from shelfline.sources.store import Table
from shelfline.sources.workspace import Workspace

_SCHEMA = "queue_name string, message_id bigint, payload string"


class QueueStore:
    """Messages by queue. A replaced queue gets its own table, which supersedes its old messages."""

    def __init__(self, workspace: Workspace):
        self._spark = workspace.spark
        self._folder = f"{workspace.root}/queues/store"
        self._initial = Table(self._spark, f"{self._folder}/initial", _SCHEMA)

    def start_from(self, messages: DataFrame) -> None:
        """Seed a new store with messages. This is a no-op if it is already seeded."""
        if not self._initial.exists():
            self._initial.replace(messages)

    def replace(self, queue_name: str, messages: DataFrame) -> None:
        """Overwrite ``queue_name`` and truncate every other queue with that name as a prefix."""
        messages = messages.withColumn("queue_name", lit(queue_name))
        for other_name in self._replaced_queues():
            if other_name != queue_name and other_name.startswith(queue_name):
                self._replacement(other_name).replace(messages.limit(0))
        self._replacement(queue_name).replace(messages)

    def read(self) -> DataFrame:
        """Return the ``queue_name``, ``message_id`` and ``payload`` of every message."""
        messages = self._initial.read()
        replaced_queues = self._replaced_queues()
        for name in replaced_queues:
            messages = messages.where(~col("queue_name").startswith(name))
        for name in replaced_queues:
            messages = messages.unionByName(self._replacement(name).read())
        return messages

    def _replacement(self, queue_name: str) -> Table:
        return Table(
            self._spark,
            f"{self._folder}/replaced/{quote(queue_name, safe='')}",
            _SCHEMA,
        )

    def _replaced_queues(self) -> list[str]:
        folders = FileSystem(self._spark, self._folder).glob(
            f"{self._folder}/replaced/*"
        )
        names = [unquote(folder.rpartition("/")[2]) for folder in folders]
        return [name for name in names if self._replacement(name).exists()]
