"""Validate and read transaction files individually, for a feed with unreliable headers.

Spark's CSV source applies one header to a whole folder. Here each file is parsed with its own header, so
reordered and extra columns are tolerated, and a file with a missing column is rejected without affecting the others.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    explode,
    get,
    inline,
    lit,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from cardlake.dataset import open_dataset
from cardlake.functions.csv_text import field_value, split_fields, split_lines
from cardlake.functions.text import ascii_lower
from cardlake.layers.transactions import FIELDS
from cardlake.operators.fields import source_columns
from cardlake.sources.tables import Table

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = source_columns(FIELDS)

_MAX_NAMES_LOGGED = 5
_REJECTED_SCHEMA = "file_name string, status string, missing_columns string"


def _inspect_files(csv_files: DataFrame) -> DataFrame:
    """Return each file's column names (`header`), data lines (`records`) and header validation result."""
    header = col("header")
    required = lit(list(REQUIRED_COLUMNS))
    header_names = transform(
        split_fields(get("lines", 0)), lambda field: ascii_lower(field_value(field))
    )
    known_columns = F.filter(header, lambda name: name.isin(*REQUIRED_COLUMNS))
    status = (
        when(header.isNull(), "EMPTY")
        .when(size("missing") > 0, "MISSING_COLUMNS")
        .when(size(known_columns) > len(REQUIRED_COLUMNS), "REPEATED_COLUMNS")
        .when(size(header) > len(REQUIRED_COLUMNS), "EXTRA_COLUMNS")
        .when(header != required, "REORDERED")
        .otherwise("OK")
    )
    return (
        csv_files.select("file_name", split_lines(col("file_text")).alias("lines"))
        .select(
            "file_name",
            header_names.alias("header"),
            F.slice("lines", 2, size("lines")).alias("records"),
        )
        .withColumn("missing", coalesce(array_except(required, header), required))
        .withColumn("status", status)
        .withColumn("loadable", col("status").isin("EXTRA_COLUMNS", "REORDERED", "OK"))
    )


def check_headers(csv_files: DataFrame) -> DataFrame:
    """Validate the header in each `file_text` and report its status, missing columns and record count."""
    return _inspect_files(csv_files).select(
        "file_name",
        "status",
        "loadable",
        array_join("missing", ",").alias("missing_columns"),
        size("records").cast("bigint").alias("record_count"),
    )


def read_records(csv_files: DataFrame) -> DataFrame:
    """Read the records of loadable files as raw strings. Short records are padded and extra fields are dropped."""
    column_positions = array(
        *[array_position("header", name).cast("int") for name in REQUIRED_COLUMNS]
    )
    lines = (
        _inspect_files(csv_files)
        .withColumn("places", column_positions)
        .select(
            "file_name",
            "places",
            explode(when(col("loadable"), col("records"))).alias("line"),
        )
    )
    values = [
        field_value(try_element_at("fields", col("places")[index])).alias(name)
        for index, name in enumerate(REQUIRED_COLUMNS)
    ]
    return lines.withColumn("fields", split_fields(col("line"))).select(
        "file_name", *values
    )


def report_rejected_files(csv_files: DataFrame, folder: str) -> None:
    """Write the name and rejection reason of each unloadable file to a table, and log the table's location."""
    report = Table(csv_files.sparkSession, folder, _REJECTED_SCHEMA)
    rejection = when(
        ~col("loadable"), array(struct("file_name", "status", "missing_columns"))
    )
    report.overwrite(check_headers(csv_files).select(inline(rejection)))
    if rejected_count := report.read().count():
        sample_names = ", ".join(
            row.file_name for row in report.read().take(_MAX_NAMES_LOGGED)
        )
        log.warning(
            "refused %d transaction files, such as %s; all are listed in %s",
            rejected_count,
            sample_names,
            folder,
        )


def csv_header_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the header of every delivered transaction file."""
    return check_headers(open_dataset(spark, folder).transaction_files())


def csv_transaction_read(
    spark: SparkSession, folder: str, rejected_folder: str | None = None
) -> DataFrame:
    """Read the raw records of the delivered transaction files and list rejected files in an audit table."""
    dataset = open_dataset(spark, folder)
    csv_files = dataset.transaction_files()
    report_rejected_files(
        csv_files, rejected_folder or dataset.new_version("audit", "refused_files")
    )
    return read_records(csv_files)
