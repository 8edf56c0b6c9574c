"""Stream deduplication, with either unbounded state or state bounded by an event-time watermark."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    lit,
    pmod,
    unix_millis,
    xxhash64,
)

from shelfline.sources.workspace import Workspace

# Salt buckets per key in the first deduplication pass. Checkpointed state depends on this value.
_NUM_SALTS = 64


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], *id_cols: str
) -> DataFrame:
    """Emit each key once, in its first batch, with the minimum of each of ``id_cols``.

    Use with update mode. This implements ``dropDuplicates`` as an aggregation, so duplicates of a
    hot key are combined before the shuffle. In a stream, ``current_timestamp`` is the recorded
    batch timestamp, so a key is new if and only if all its rows have the same timestamp.
    """
    return (
        stream.withColumn("_batch", current_timestamp())
        .groupBy(*keys)
        .agg(
            expr("min(_batch) = max(_batch) AS _is_new"),
            *[F.min(c).alias(c) for c in id_cols],
        )
        .where("_is_new")
        .drop("_is_new")
    )


class WindowedDeduplicator:
    """Deduplicator that may evict a key once event time is ``seconds`` past its first occurrence.

    State holds only the keys from the last two such windows, however long the stream runs. Every
    key is emitted at least once, and at most once per batch. On-time duplicates no more than
    ``seconds`` apart are never both emitted.

    A row is late if its event time is null, or is ``seconds`` or more behind an earlier batch.
    Spark would drop it, possibly losing a new key. It is emitted here because fetching a page twice
    costs less than losing it. The ``<name>_clock`` table tracks the latest event time to detect
    late rows.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        keys: Sequence[str],
        row_id: str,
        event_time: str,
        seconds: int,
    ):
        if seconds < 1:
            raise ValueError(
                f"a key must be remembered for at least a second: {seconds}"
            )
        self._clock = workspace.table(f"{name}_clock", "latest bigint")
        self._keys = list(keys)
        self._id = row_id
        self._time = event_time
        self._seconds = seconds

    def mark(self, stream: DataFrame) -> DataFrame:
        """Return all rows, plus a copy flagged ``_is_first`` of each row kept by deduplication."""
        events = stream.select(*self._keys, self._id, self._time)
        deduplicated = (
            events.where(col(self._time).isNotNull())
            .withWatermark(self._time, f"{self._seconds} seconds")
            .withColumn("_salt", pmod(xxhash64(self._id), lit(_NUM_SALTS)))
            .dropDuplicatesWithinWatermark([*self._keys, "_salt"])
            .dropDuplicatesWithinWatermark(self._keys)
        )
        columns = [*self._keys, self._id, unix_millis(self._time).alias("_millis")]
        marked = deduplicated.select(*columns, lit(True).alias("_is_first"))
        return marked.union(events.select(*columns, lit(False)))

    def passing(self, marked: DataFrame, label: str) -> DataFrame:
        """Return the first-seen and late keys in a :meth:`mark` batch, each with its minimum ID."""
        previous_commits = [
            commit for commit in self._clock.commits() if commit.label != label
        ][-1:]
        previous_clock = self._clock.read_commits(previous_commits)
        event_times = previous_clock.union(marked.select("_millis"))
        self._clock.replace(event_times.agg(F.max("latest").alias("latest")), label)
        watermark = previous_clock.agg(F.max("latest")).scalar() - 1000 * self._seconds
        is_late = col("_millis").isNull() | (col("_millis") <= watermark)
        accepted = marked.where(col("_is_first") | is_late)
        return accepted.groupBy(*self._keys).agg(F.min(self._id).alias(self._id))
