"""Helpers for running this library's Python code in Spark tasks."""

import atexit
import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import suppress
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

import cardlake
from cardlake.llm.support.arrays import CHUNK_BYTES, slice_texts
from cardlake.sources import files
from cardlake.workspace import shared_folder

Kept = TypeVar("Kept")

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_step_cache: dict[str, dict] = {}
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_shipping_lock = threading.Lock()


def _prepare_session(spark: SparkSession) -> None:
    """Limit the Arrow batch size, unless already configured, and ship the library to executors.

    Batches are kept small because both the JVM and Python hold several copies of each.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, 2 * CHUNK_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Zip and distribute the library so executors need not install it. Skipped if it was loaded via --py-files."""
    package_dir = Path(cardlake.__file__).parent
    with _shipping_lock:
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        folder = files.ManagedFolder(spark, shared_folder(spark))
        atexit.register(_remove_folder_quietly, folder)
        path = files.qualify_path(spark, files.join(folder.path, "cardlake-tasks.zip"))
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)


def _remove_folder_quietly(folder: files.ManagedFolder) -> None:
    with suppress(Py4JError, ConnectionError):
        folder.remove()


def get_or_create_for_step(name: str, factory: Callable[[], Kept]) -> Kept:
    """Get or create an expensive object, cached on the worker for the current step only. Call from within a task."""
    (cache,) = _step_cache.values()
    if name not in cache:
        cache[name] = factory()
    return cache[name]


def _enter_step(step_id: str) -> None:
    """Evict objects cached by other steps and release unused memory.

    Workers are reused, so each would otherwise retain the peak memory of any earlier step.
    """
    if step_id not in _step_cache:
        _step_cache.clear()
        _step_cache[step_id] = {}
    _release_unused_memory()


def _release_unused_memory() -> None:
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    df: DataFrame,
    function: Callable[..., Iterator[pa.RecordBatch]],
    schema: str,
    **settings
) -> DataFrame:
    """Apply `function` with `mapInArrow`, passing `settings` as keyword arguments."""
    step_id = uuid.uuid4().hex

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _enter_step(step_id)
        yield from function(batches, **settings)
        _release_unused_memory()

    _prepare_session(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def apply_text_udf(
    spark: SparkSession,
    text: Column,
    function: Callable[..., pa.Array],
    return_type: str,
    *extra_cols: Column,
    **settings
) -> Column:
    """Apply `function` as an Arrow UDF to chunks of `text` and `extra_cols`. `text` must not contain nulls.

    Only these columns are sent to Python. The UDF is marked nondeterministic so that Spark does not
    re-evaluate it for a filter.
    """
    step_id = uuid.uuid4().hex

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        _enter_step(step_id)
        chunks = (
            [column[row_slice] for column in columns]
            for row_slice in slice_texts(columns[0])
        )
        return pa.concat_arrays([function(*chunk, **settings) for chunk in chunks])

    _prepare_session(spark)
    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()(
        text, *extra_cols
    )
