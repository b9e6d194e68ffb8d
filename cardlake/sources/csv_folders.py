"""Read and write folders of CSV files with headers, treating data columns as strings."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import bool_or, concat_ws

from cardlake.errors import HeaderError

# Files have one record per line to keep them splittable. Records with embedded line breaks are therefore
# written to separate files with this extension and these escape sequences. Other files are not escaped.
ESCAPED_EXTENSION = "esc"
_ESCAPES = (("%", "%25"), ("\n", "%0A"), ("\r", "%0D"))

# Embedded quotes are escaped by doubling. Without the second option, NUL would also act as an escape character.
_QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# Disabling both enforceSchema and columnPruning validates each file's full header against the folder's schema.
READ_OPTIONS = {
    "header": "true",
    **_QUOTING,
    "enforceSchema": "false",
    "columnPruning": "false",
}

# Gzip files are not splittable, so limit the number of records per file.
_COMPRESSION_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "200000",
}


def read_csv(
    spark: SparkSession, folder: str, required_cols: Sequence[str] = ()
) -> DataFrame:
    """Read CSV files using their header names, since an explicit schema would bind columns by position.

    A file with a mismatched header fails the scan; see `reporting_header_errors`.
    """
    df = spark.read.options(**READ_OPTIONS).csv(folder)
    actual_cols = {name.lower() for name in df.columns}
    missing_cols = [name for name in required_cols if name not in actual_cols]
    if missing_cols:
        raise HeaderError(
            f"{folder} lacks the required columns {', '.join(missing_cols)}"
        )
    return _unescape_strings(df)


def stream_csv(
    spark: SparkSession, folder: str, required_cols: Sequence[str] = ()
) -> DataFrame:
    """Stream CSV files from a folder. New files must have the same header as the existing ones."""
    schema = read_csv(spark, folder, required_cols).schema
    return _unescape_strings(
        spark.readStream.options(**READ_OPTIONS).schema(schema).csv(folder)
    )


def _unescape_strings(scan_df: DataFrame) -> DataFrame:
    replacements = [(escape, char) for char, escape in reversed(_ESCAPES)]
    return _replace_in_strings(
        scan_df, replacements, f"endswith(_metadata.file_name, '.{ESCAPED_EXTENSION}')"
    )


def _replace_in_strings(
    df: DataFrame, replacements: Sequence[tuple[str, str]], condition: str = "true"
) -> DataFrame:
    def build_replace_expr(column: str) -> str:
        replaced = reduce(
            lambda expr, pair: "replace({}, '{}', '{}')".format(expr, *pair),
            replacements,
            column,
        )
        return f"if({condition}, {replaced}, {column}) AS {column}"

    quoted_cols = [
        ("`" + name.replace("`", "``") + "`", dtype) for name, dtype in df.dtypes
    ]
    return df.selectExpr(
        *[
            build_replace_expr(column) if dtype == "string" else column
            for column, dtype in quoted_cols
        ]
    )


@contextmanager
def reporting_header_errors(source: str) -> Iterator[None]:
    """Re-raise task failures caused by a CSV header mismatch as `HeaderError`."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        if "CSV header" not in str(error):
            raise
        raise HeaderError(f"the files of {source} have different headers") from error


def write_csv(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    compressed: bool = False,
) -> None:
    """Write string columns as CSV to a new folder so that they round-trip through `read_csv`."""
    options = {
        "header": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        **_QUOTING,
    }
    record = concat_ws("", *[name for name in rows.columns if name not in partition_by])
    observation = Observation()
    flagged_df = rows.withColumn(
        "_breaks", record.contains("\n") | record.contains("\r")
    )
    single_line_df = (
        flagged_df.observe(observation, bool_or("_breaks").alias("breaks"))
        .filter("NOT _breaks")
        .drop("_breaks")
    )
    single_line_df.write.partitionBy(*partition_by).options(
        **options, **(_COMPRESSION_OPTIONS if compressed else {})
    ).csv(folder)
    if observation.get["breaks"]:
        escaped_df = _replace_in_strings(
            flagged_df.filter("_breaks").drop("_breaks"), _ESCAPES
        )
        escaped_df.write.partitionBy(*partition_by).options(
            **options, extension=ESCAPED_EXTENSION
        ).csv(folder, "append")
