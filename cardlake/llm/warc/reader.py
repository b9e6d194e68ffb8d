"""Read a folder of WARC files. Each task streams its files sequentially, one record at a time."""

from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from cardlake.llm.support import task_files
from cardlake.llm.support.arrays import CHUNK_BYTES
from cardlake.llm.support.tasks import map_batches
from cardlake.llm.warc.records import (
    Record,
    WarcError,
    read_records,
    sha1_digest,
    parse_int64,
)
from cardlake.llm.warc.writer import PAGE_ID, REFERRED_PAGE_ID, SUFFIX
from cardlake.operators.joins import join_dimension
from cardlake.sources import files

_HEADER_BYTES = 1000
_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "size": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to_record": pa.string(),
        "refers_to_page": pa.int64(),
        "content_type": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "problem": pa.string(),
    }
)


def read_warc(spark: SparkSession, folder: str, strict: bool = True) -> DataFrame:
    """Read the `*.warc.gz` files under a folder into one row per record, verifying block and payload digests.

    `offset` and `size` locate the record in its `file`. Missing headers are null. A revisit record has a
    null `payload`, but the `payload_bytes` and `payload_digest` (as `sha1:...`) of the original. Corrupt data
    fails the job if `strict` is set, and otherwise produces a row with the error in `problem`. The result is
    empty if there are no files. On storage that only Spark can access, files are loaded whole, not streamed.
    """
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    content = (
        lit(None).cast("binary")
        if task_files.can_stream(files.qualify_path(spark, folder))
        else col("content")
    )
    paths = files_df.select(
        col("_metadata.file_path").alias("path"), content.alias("content")
    )
    return map_batches(
        paths, _read_files, from_arrow_schema(_RECORDS_SCHEMA).toDDL(), strict=strict
    )


def with_revisited_payloads(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from the response it references, if that response is in `records`."""
    responses = records.where("record_type = 'response'").dropDuplicates(["record_id"])
    originals = responses.selectExpr(
        "record_id AS refers_to_record", "payload AS _full"
    )
    joined = join_dimension(records, originals, ["refers_to_record"])
    return joined.withColumn("payload", coalesce("payload", "_full")).select(
        *records.columns
    )


def _read_files(
    batches: Iterator[pa.RecordBatch], strict: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path, content in (file for batch in batches for file in zip(*batch.columns)):
        file_path = unquote(path.as_py())
        with (
            pa.BufferReader(content.as_buffer())
            if content.is_valid
            else task_files.open_input_file(file_path)
        ) as stream:
            for record in read_records(stream):
                if strict and record.problem:
                    raise WarcError(
                        f"{file_path} at byte {record.offset}: {record.problem}"
                    )
                rows.append(_record_to_row(file_path, record))
                buffered_bytes += len(record.payload) + _HEADER_BYTES
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _record_to_row(file_path: str, record: Record) -> dict:
    row = {
        "file": file_path,
        "offset": record.offset,
        "size": record.size,
        "problem": record.problem,
    }
    if not (headers := record.headers):
        return row
    is_revisit = headers.get("warc-type") == "revisit"
    return row | {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "date": headers.get("warc-date"),
        "url": headers.get("warc-target-uri"),
        "page_id": parse_int64(headers.get(PAGE_ID.lower())),
        "refers_to_record": headers.get("warc-refers-to"),
        "refers_to_page": parse_int64(headers.get(REFERRED_PAGE_ID.lower())),
        "content_type": (record.http_headers or headers).get("content-type"),
        "payload": None if is_revisit else record.payload,
        "payload_bytes": (
            parse_int64(record.http_headers.get("content-length"))
            if is_revisit
            else len(record.payload)
        ),
        "payload_digest": headers.get("warc-payload-digest")
        or (None if is_revisit else sha1_digest(record.payload)),
    }
