"""File utilities built on the Hadoop FileSystem API, so they work on any file system that Spark supports."""

import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from itertools import chain
from typing import NamedTuple

from pyspark.sql import SparkSession

_MAX_CONCURRENT_MOVES = 16


class FileEntry(NamedTuple):
    path: str
    size: int

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


def join(base: str, *parts: str) -> str:
    """Join parts of a path or URI with single slashes."""
    return "/".join([str(base).rstrip("/"), *[part.strip("/") for part in parts]])


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def total_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def _list_visible_entries(spark: SparkSession, folder: str) -> Iterator[FileEntry]:
    fs, hadoop_path = _resolve_path(spark, folder)
    for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
        entry = FileEntry(status.getPath().toString(), status.getLen())
        if not entry.name.startswith(("_", ".")):
            yield entry


def children(spark: SparkSession, folder: str) -> list[FileEntry]:
    """List a folder's direct children sorted by name, excluding the hidden entries that Spark ignores."""
    return sorted(_list_visible_entries(spark, folder))


def is_empty(spark: SparkSession, folder: str) -> bool:
    """Check whether a folder is missing or has no visible entries."""
    return next(_list_visible_entries(spark, folder), None) is None


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising `OSError` if the target exists or the rename fails."""
    fs, source_path = _resolve_path(spark, source)
    if exists(spark, target) or not fs.rename(
        source_path, _resolve_path(spark, target)[1]
    ):
        raise OSError(f"could not move {source} to {target}")


def move_contents(spark: SparkSession, folders: Mapping[str, str]) -> None:
    """Move each folder's files to its target concurrently, using a single rename if the target does not exist.

    Object stores rename by copying, so an interrupted move can leave a file in both locations. Such files are skipped.
    """

    def plan_moves(source: str, target: str) -> list[tuple[str, str]]:
        if not exists(spark, target):
            make_folder(spark, target.rsplit("/", 1)[0])
            return [(source, target)]
        path_pairs = [
            (file.path, join(target, file.name)) for file in children(spark, source)
        ]
        return [
            (source_path, target_path)
            for source_path, target_path in path_pairs
            if not exists(spark, target_path)
        ]

    with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
        pending_moves = list(
            chain.from_iterable(pool.map(plan_moves, folders, folders.values()))
        )
        list(pool.map(lambda paths: move(spark, *paths), pending_moves))


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a small file, overwriting it if it exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class ManagedFolder:
    """A newly created, uniquely named folder. These are the only folders that this library deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        self.spark = spark
        self.path = join(parent, uuid.uuid4().hex)
        self._system, self._folder = _resolve_path(spark, self.path)
        self._system.mkdirs(self._folder)

    def move(self, source: str, target: str) -> None:
        """Rename a file or subfolder. Both paths are relative to this folder."""
        move(self.spark, join(self.path, source), join(self.path, target))

    def remove(self) -> None:
        self._system.delete(self._folder, True)
