"""File system operations that the DataFrame API lacks, for any storage that Spark can read."""

import re
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, url_decode, url_encode

# The default JSON format truncates timestamps to milliseconds.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_MAX_CONCURRENT_MOVES = 16


def source_file_path() -> Column:
    """Return the URI-decoded path of each row's source file."""
    return url_decode(expr("replace(_metadata.file_path, '+', '%2B')"))


def encode_folder_name(text: Column | str) -> Column:
    """URL-encode text as a single ASCII path segment."""
    return url_encode(text)


def decode_folder_name(name: Column | str) -> Column:
    """Reverse :func:`encode_folder_name`. Spark reads an empty partition value as null."""
    return url_decode(coalesce(name, lit("")))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystem:
    """Wrapper around the Hadoop file system for a path. It never deletes data."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def scheme(self) -> str:
        return self._fs.getScheme()

    def absolute(self, path: str) -> str:
        """Return the absolute path, without scheme or host."""
        return self._fs.makeQualified(self._path(path)).toUri().getPath()

    def qualified(self, path: str) -> str:
        """Return the path with its scheme and host, so it resolves identically in any session."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.getFileStatus(self._path(path)).isDirectory()

    def usage(self, path: str) -> tuple[int, int]:
        """Return the total size in bytes and the file count at or under a path."""
        summary = self._fs.getContentSummary(self._path(path))
        return summary.getLength(), summary.getFileCount()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        statuses = self._fs.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def touch(self, path: str) -> None:
        """Create an empty file if it does not exist. This is atomic on every storage backend."""
        self._fs.createNewFile(self._path(path))

    def write_note(self, folder: str, key: str, value: int) -> None:
        """Store integer metadata in the name of an empty marker file, which Spark readers skip."""
        self.touch(f"{folder}/_{key}.{value}")

    def read_note(self, folder: str, key: str) -> int | None:
        """Return the value stored by :meth:`write_note`, or ``None`` if there is none."""
        markers = self.glob(f"{escape_glob(folder)}/_{key}.*")
        return int(markers[0].rpartition(".")[2]) if markers else None

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist yet."""
        destination = self._path(target)
        self._fs.mkdirs(destination.getParent())
        if self._fs.exists(destination) or not self._fs.rename(
            self._path(source), destination
        ):
            raise OSError(f"cannot move {source} to {target}")

    def move_files(self, targets: Mapping[str, str]) -> None:
        """:meth:`move` files concurrently, since each rename is a copy on an object store."""
        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            list(pool.map(self.move, targets.keys(), targets.values()))
