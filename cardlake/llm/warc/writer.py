"""Write pages to WARC files, deduplicating identical payloads."""

import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length, sha1, sha2, unhex

from cardlake.llm.support import task_files
from cardlake.llm.support.arrays import rechunk_batches
from cardlake.llm.support.steps import stored, sanitize_text
from cardlake.llm.support.tasks import map_batches
from cardlake.llm.warc.records import BLANK_LINE, build_gzip_member, format_sha1
from cardlake.operators.dedup import keep_least
from cardlake.operators.joins import join_dimension

PAGE_ID = "WARC-Page-ID"
REFERRED_PAGE_ID = "WARC-Refers-To-Page-ID"
SUFFIX = ".warc.gz"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    level: int = 4,
) -> DataFrame:
    """Write one record per (page_id, url, html) row to a new folder, and return each file with its n_records.

    The payload is the UTF-8 encoded html, or empty if null. Identical payloads of at least `min_revisit_bytes`
    are deduplicated: the first row by page_id and then url (nulls last) becomes a response, and the rest,
    including exact duplicate rows, become revisits of it. A null id or url omits that header, and spaces and
    control characters in a url are percent-encoded. Other columns are ignored, and empty input writes no files.
    `level` is the gzip compression level.
    """
    folder = task_files.create_output_folder(pages.sparkSession, folder)
    payload = sanitize_text("html").cast("binary")
    captures = pages.select(
        col("page_id").cast("bigint"),
        "url",
        unhex(sha2(payload, 256)).alias("identity"),
        unhex(sha1(payload)).alias("sha1"),
        octet_length(payload).alias("size"),
        payload.alias("payload"),
    )
    dedup_candidates = captures.filter(col("size") >= min_revisit_bytes)
    responses = _select_originals(dedup_candidates).union(
        captures.filter(col("size") < min_revisit_bytes)
    )
    records = responses.withColumn("is_revisit", lit(False)).unionByName(
        _select_revisits(stored(dedup_candidates.drop("payload"))),
        allowMissingColumns=True,
    )
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    settings = {
        "folder": folder,
        "date": date,
        "level": level,
        "min_revisit_bytes": min_revisit_bytes,
    }
    return stored(
        map_batches(
            records.drop("identity"),
            _write_file,
            "file string, n_records bigint",
            **settings,
        )
    )


def _select_originals(captures: DataFrame) -> DataFrame:
    return keep_least(captures, ["identity"], ["page_id NULLS LAST", "url NULLS LAST"])


def _select_revisits(captures: DataFrame) -> DataFrame:
    """Return all but the original capture of each payload. Duplicates are shuffled without their payloads."""
    originals = _select_originals(captures)
    targets = originals.selectExpr(
        "identity", "page_id AS original_id", "url AS original_url"
    )
    revisits = join_dimension(captures.exceptAll(originals), targets, ["identity"])
    return revisits.withColumns({"payload": lit(b""), "is_revisit": lit(True)})


def _write_file(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    level: int,
    min_revisit_bytes: int,
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(
        chunk.to_pylist() for chunk in rechunk_batches(batches, "payload")
    )
    if (first_row := next(rows, None)) is None:
        return
    # Task retries are idempotent: they write the same rows to the same path.
    file_path = f"{folder}/pages-{TaskContext.get().partitionId():06d}{SUFFIX}"
    with task_files.published(file_path) as stream:
        for count, row in enumerate(chain([first_row], rows), 1):
            can_be_revisited = (
                not row["is_revisit"] and row["size"] >= min_revisit_bytes
            )
            id_parts = (
                (folder, row["sha1"], row["page_id"])
                if can_be_revisited
                else (file_path, count)
            )
            stream.write(
                _serialize_record(row, _record_id(date, *id_parts), folder, date, level)
            )
    yield pa.record_batch({"file": [file_path], "n_records": [count]})


def _serialize_record(
    row: dict, record_id: str, folder: str, date: str, level: int
) -> bytes:
    headers = {
        "WARC-Type": "revisit" if row["is_revisit"] else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(row["url"]),
        PAGE_ID: row["page_id"],
        "WARC-Payload-Digest": format_sha1(row["sha1"]),
        "Content-Type": "application/http; msgtype=response",
    }
    if row["is_revisit"]:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(date, folder, row["sha1"], row["original_id"]),
            "WARC-Refers-To-Target-URI": _escape_uri(row["original_url"]),
            "WARC-Refers-To-Date": date,
            REFERRED_PAGE_ID: row["original_id"],
        }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % row["size"]
    )
    return build_gzip_member(headers, http_headers + BLANK_LINE + row["payload"], level)


def _record_id(*id_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(id_parts))}>"


def _escape_uri(url: str | None) -> str | None:
    return url and _UNSAFE_IN_HEADER.sub(lambda match: f"%{ord(match[0]):02X}", url)
