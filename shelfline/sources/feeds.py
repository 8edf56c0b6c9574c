"""JSON Lines product feeds, stored under ``feeds/<marketplace>_products/<run stamp>/``.

Each write to a feed is an *edition*. Its files are named with the edition id and become visible
once an empty commit marker with that id is created::

    edition-5f0c2a91c41b77e0-00000.json
    edition-5f0c2a91c41b77e0-00001.json
    _00000001.replace.5f0c2a91c41b77e0

A feed consists of its latest ``replace`` edition and any later ``append`` editions. Creating an
empty file is atomic on every storage system, so readers see either the complete old feed or the
complete new one, even if a job is interrupted. No folders are renamed. Files written directly by a
crawler are always visible.
"""

import re
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, lower, regexp_extract, substring_index
from pyspark.sql.types import StructType

from shelfline.functions.stamps import run_stamp
from shelfline.schemas import PRODUCT_FIELDS, PRODUCT_SCHEMA
from shelfline.sources.files import (
    JSON_TIMESTAMP_FORMAT,
    FileSystem,
    decode_folder_name,
    escape_glob,
    source_file_path,
    encode_folder_name,
)

_EDITION_FILE_PATTERN = r"(?:^|/)edition-([0-9a-f]{16})-\d+\.json$"
_COMMIT_MARKER_PATTERN = re.compile(r".*/_(\d+)\.(append|replace)\.([0-9a-f]{16})")


class Feed:
    """The feed folder for one marketplace and run. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._files = FileSystem(spark, folder)

    def editions(self) -> list[str]:
        """Return the ids of the feed's active editions."""
        active = []
        for _, mode, edition in self._markers():
            active = [edition] if mode == "replace" else [*active, edition]
        return active

    def replaced_editions(self) -> set[str]:
        """Return the ids of committed editions that have since been superseded."""
        return {edition for _, _, edition in self._markers()} - set(self.editions())

    def publish(self, staged_files: Sequence[str], mode: str, edition: str) -> None:
        """Move staged files into the feed folder, in any order, then write the commit marker."""
        names = (
            f"edition-{edition}-{number:05d}.json"
            for number in range(len(staged_files))
        )
        self._files.move_files(
            dict(zip(staged_files, (f"{self.folder}/{n}" for n in names)))
        )
        commit_number = max((number for number, _, _ in self._markers()), default=0) + 1
        self._files.touch(f"{self.folder}/_{commit_number:08d}.{mode}.{edition}")

    def set_aside_unpublished(self, archive_dir: str) -> None:
        """Move superseded and uncommitted editions to ``archive_dir``.

        This is needed only for tools that read every file and ignore the commit markers.
        """
        active, moves = self.editions(), {}
        for path in self._files.glob(f"{escape_glob(self.folder)}/edition-*"):
            if (match := re.search(_EDITION_FILE_PATTERN, path)) and match[
                1
            ] not in active:
                moves[path] = f"{archive_dir}/{path.rpartition('/')[2]}"
        self._files.move_files(moves)

    def _markers(self) -> list[tuple[int, str, str]]:
        matches = map(
            _COMMIT_MARKER_PATTERN.fullmatch,
            self._files.glob(f"{escape_glob(self.folder)}/_*"),
        )
        return [(int(match[1]), match[2], match[3]) for match in matches if match]


def write_feeds(
    records: DataFrame,
    root: str,
    fields: Sequence[str] = PRODUCT_FIELDS,
    files: int | None = None,
) -> list[str]:
    """Overwrite the feed of each marketplace and run in ``records`` with the selected ``fields``.

    All feeds are written in one pass. Previous editions are archived under ``_superseded``; feeds
    for other runs are untouched. ``files`` sets the number of files per feed. If it is omitted,
    there is no shuffle and each task writes its own files. Returns the feed folders.
    """
    return _write_edition(records, root, fields, files, "replace")


def append_to_feeds(
    records: DataFrame, root: str, keys: Sequence[str], files: int | None = None
) -> list[str]:
    """Append, as new files, the records whose ``keys`` are not already in the target feeds.

    This combines several partial crawls of a run into one feed without duplicating records. Returns
    the folders of all target feeds, including those that received no new records.
    """
    spark, keys = records.sparkSession, list(keys)
    names = records.select(_feed_folder_column()).distinct().collect()
    folders = sorted(f"{root}/feeds/{name}" for (name,) in names)
    existing_folders = list(filter(FileSystem(spark, root).exists, folders))
    if existing_folders:
        existing = read_feeds(
            spark, existing_folders, records.select(*keys).schema, "PERMISSIVE"
        )
        records = records.join(existing, keys, "left_anti").select(records.columns)
    _write_edition(records, root, records.columns, files, "append")
    return folders


def read_feeds(
    spark: SparkSession,
    folders: Sequence[str],
    schema: StructType | str = PRODUCT_SCHEMA,
    mode: str = "FAILFAST",
    editions_only: bool = False,
) -> DataFrame:
    """Read the given feeds, prepending a ``folder`` column relative to the feeds' root.

    A line that does not match the schema fails the read unless ``mode`` is ``PERMISSIVE``. Files
    from unpublished editions are pruned by name and never opened. With ``editions_only``, files not
    written by this library are pruned too.
    """
    records = spark.read.json(
        [escape_glob(folder) for folder in folders], schema, mode=mode
    )
    published = records.where(is_published(spark, "_metadata.file_name", folders))
    if editions_only:
        published = published.where(extract_edition_id("_metadata.file_name") != "")
    feed_path = substring_index(substring_index(source_file_path(), "/", -4), "/", 3)
    folder = concat(decode_folder_name(feed_path), lit("/"))
    return published.select(folder.alias("folder"), "*")


def extract_edition_id(file_path: Column | str) -> Column:
    """Extract a file's edition id, or an empty string if this library did not write the file."""
    return regexp_extract(file_path, _EDITION_FILE_PATTERN, 1)


def is_published(
    spark: SparkSession, file_path: Column | str, folders: Sequence[str]
) -> Column:
    """Return whether a file in ``folders`` is in an active edition or was written externally."""
    active = {
        edition for folder in folders for edition in Feed(spark, folder).editions()
    }
    return extract_edition_id(file_path).isin("", *sorted(active))


def _feed_folder_column() -> Column:
    marketplace = encode_folder_name(lower("marketplace"))
    return concat(marketplace, lit("_products/"), run_stamp("run_ts"))


def _write_edition(
    records: DataFrame, root: str, fields: Sequence[str], files: int | None, mode: str
) -> list[str]:
    spark = records.sparkSession
    edition = uuid.uuid4().hex[-16:]
    file_system = FileSystem(spark, root)
    staging_dir = f"{root}/_staging/{edition}"
    lines = records.select(*fields, _feed_folder_column().alias("feed"))
    if files is not None:
        lines = lines.repartition(files)
    lines.write.partitionBy("feed").json(
        staging_dir,
        encoding="UTF-8",
        ignoreNullFields=False,
        timestampFormat=JSON_TIMESTAMP_FORMAT,
    )

    folders = []
    for partition_dir in file_system.glob(f"{escape_glob(staging_dir)}/feed=*"):
        name = unquote(partition_dir.rpartition("feed=")[2])
        feed = Feed(spark, f"{root}/feeds/{name}")
        feed.publish(
            file_system.glob(f"{escape_glob(partition_dir)}/part-*"), mode, edition
        )
        feed.set_aside_unpublished(f"{root}/_superseded/{name}")
        folders.append(feed.folder)
    return folders
