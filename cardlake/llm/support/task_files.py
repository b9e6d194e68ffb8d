"""Stream custom-format files from within Spark tasks, on any filesystem that Arrow supports."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from cardlake.errors import CardlakeError
from cardlake.sources import files

_URI = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<authority>[^/]*))?(?P<path>/.*)", re.DOTALL
)
_ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "gs": "gs",
}
BUFFER_BYTES = 1 << 20


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder for task output and return its fully qualified URI. Raise if it already contains files."""
    if not files.is_empty(spark, folder):
        raise CardlakeError(f"{folder} already holds files")
    files.make_folder(spark, folder)
    return files.qualify_path(spark, folder)


def can_stream(address: str) -> bool:
    return _URI.fullmatch(address)["scheme"] in _ARROW_SCHEMES


def _resolve_uri(address: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, path = _URI.fullmatch(address).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    filesystem, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return filesystem, root.rstrip("/") + path


def open_input_file(address: str) -> pa.NativeFile:
    filesystem, path = _resolve_uri(address)
    return filesystem.open_input_file(path)


@contextmanager
def published(address: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so a failed task never exposes a partial file."""
    filesystem, path = _resolve_uri(address)
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.partial")
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)
