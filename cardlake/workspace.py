"""Scratch tables, stored in the shared folder so that they survive executor loss."""

import atexit
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager, suppress
from typing import TypeVar

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from cardlake.errors import CardlakeError
from cardlake.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# A scan buffers thousands of rows at once, capped by the row group size, so very large rows need small row groups.
_SHORT_ROW_GROUPS = {"parquet.block.row.count.limit": "32"}

Result = TypeVar("Result")

_scratch: dict[str, files.ManagedFolder] = {}
_scratch_lock = threading.Lock()
_release_steps: list[Callable[[], object]] = []


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. The setting is optional only in local mode."""
    sc = spark.sparkContext
    configured_folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_folder or _local_temp_folder(sc.master))
    return configured_folder or sc.getCheckpointDir()


def _local_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise CardlakeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    folder = tempfile.TemporaryDirectory(prefix="cardlake-", ignore_cleanup_errors=True)
    atexit.register(folder.cleanup)
    return folder.name


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, valid until `release_scratch` is called or the process exits."""
    shared_path = shared_folder(spark)
    with _scratch_lock:
        if shared_path not in _scratch:
            _scratch[shared_path] = files.ManagedFolder(spark, shared_path)
        return files.join(_scratch[shared_path].path, f"{prefix}-{uuid.uuid4().hex}")


def register_cleanup(callback: Callable[[], object]) -> None:
    """Register a callback (e.g. to drop a scratch database) for `release_scratch` to run if the session is active."""
    _release_steps.append(callback)


@atexit.register
def release_scratch() -> None:
    """Remove the scratch folders and databases created by this process. DataFrames that read them become invalid."""
    while _release_steps:
        with suppress(Py4JError, PySparkException, ConnectionError):
            _release_steps.pop()()
    with _scratch_lock, suppress(Py4JError, ConnectionError):
        while _scratch:
            _scratch.popitem()[1].remove()


def materialise(rows: DataFrame, large_rows: bool = False) -> DataFrame:
    """Write `rows` to a scratch table and read it back, truncating the lineage.

    Unlike a checkpoint, the table is compressed, supports column pruning, and gives the planner
    accurate size statistics for choosing between a broadcast join and a shuffle join.
    """
    return _materialise_to_parquet(
        rows,
        scratch_folder(rows.sparkSession, "step"),
        **(_SHORT_ROW_GROUPS if large_rows else {}),
    )


@contextmanager
def materialised(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialise `rows` and delete the table on exit, so that long-running jobs do not accumulate scratch files."""
    folder = files.ManagedFolder(rows.sparkSession, shared_folder(rows.sparkSession))
    try:
        yield _materialise_to_parquet(rows, files.join(folder.path, "rows"))
    finally:
        folder.remove()


@contextmanager
def latest_only() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `materialise` variant for loops. Each table is deleted once the next is written, and the last on exit."""
    with ExitStack() as stack:

        def materialise_next(rows: DataFrame) -> DataFrame:
            with stack.pop_all():
                return stack.enter_context(materialised(rows))

        yield materialise_next


def _materialise_to_parquet(rows: DataFrame, folder: str, **options: str) -> DataFrame:
    rows.write.options(**options).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(*frames: DataFrame) -> Iterator[None]:
    """Persist the DataFrames for the duration of the block. Lost partitions are recomputed from lineage."""
    try:
        for df in frames:
            df.persist()
        yield
    finally:
        for df in frames:
            df.unpersist()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small jobs use the cores that large jobs leave idle."""
    shared_folder(spark)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
