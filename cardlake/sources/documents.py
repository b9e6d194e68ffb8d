"""Read and write folders of text files, with one row per file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from cardlake.functions.dates import utc_date
from cardlake.sources.literals import create_local_df

# On a local file system Hadoop would write a checksum file per document, doubling the work for small files.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def with_delivery_date(scan_df: DataFrame) -> DataFrame:
    """Add `delivery_date` from the file modification time, unless a `delivery_date=` partition provides it."""
    if "delivery_date" in scan_df.columns:
        return scan_df
    return scan_df.withColumn(
        "delivery_date", utc_date("_metadata.file_modification_time")
    )


def read_documents(
    spark: SparkSession, folder: str, max_bytes: int | None = None
) -> DataFrame:
    """Read each file as `file_name`, `delivery_date` and `file_text`, skipping files over `max_bytes` if set."""
    scan_df = spark.read.text(folder, wholetext=True)
    if max_bytes is not None:
        scan_df = scan_df.filter(col("_metadata.file_size") <= max_bytes)
    return with_delivery_date(scan_df).selectExpr(
        "_metadata.file_path AS file_name", "delivery_date", "value AS file_text"
    )


def list_empty_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return zero-byte files, which Spark lists but never scans, as documents with a null date and empty text."""
    scan_df = spark.read.format("binaryFile").load(folder)
    # Reuse Spark's file listing, and fetch it as a single string to avoid one Py4J call per path.
    paths = spark._jvm.org.apache.hadoop.util.StringUtils.join(
        " ", scan_df._jdf.inputFiles()
    ).split(" ")
    paths_df = create_local_df(spark, zip(filter(None, paths)), "path string")
    all_files, non_empty_files = (
        df.select(regexp_replace(path_col, "^([^:/]+):///", "$1:/").alias("file_name"))
        for df, path_col in ((paths_df, "path"), (scan_df, "_metadata.file_path"))
    )
    return all_files.subtract(non_empty_files).selectExpr(
        "*", "date(NULL) AS delivery_date", "'' AS file_text"
    )


def write_documents(
    documents: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Write each `file_text` value to a separate file in a new folder."""
    writer = documents.select("file_text", *partition_by).write.partitionBy(
        *partition_by
    )
    writer.options(maxRecordsPerFile=1, **_NO_CHECKSUM_FILES).text(folder)
