"""Register folders as external tables and keep their catalog metadata in sync without modifying their files."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import takewhile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, lit

from cardlake.errors import CardlakeError
from cardlake.sources import files
from cardlake.sources.csv_folders import READ_OPTIONS, read_csv
from cardlake.sources.tables import Table

log = logging.getLogger(__name__)

ADDED = "ADDED"
UNCHANGED = "UNCHANGED"
RETYPED = "RETYPED"
SOURCE_MISSING = "SOURCE_MISSING"


@dataclass(frozen=True)
class TableMetadata:
    """Catalog metadata for a table. `columns` maps column names to data types, in schema order."""

    columns: dict[str, str]
    partition_by: tuple[str, ...]
    location: str
    external: bool = True


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _columns_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(
        f"{_quote_identifier(name)} {data_type}" for name, data_type in columns.items()
    )


class Catalog:
    """A database in the session catalog, created at `location` if it does not exist."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        quoted_location = _quote_literal(files.qualify_path(spark, location))
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {quoted_location}"
        )

    def full_name(self, name: str) -> str:
        return f"{_quote_identifier(self.database)}.{_quote_identifier(name)}"

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.full_name(name))

    def listing(self, name: str) -> TableMetadata | None:
        """Return the table's metadata without reading its files, or None if it is not registered."""
        if not self.spark.catalog.tableExists(self.full_name(name)):
            return None
        rows = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.full_name(name)}"
        ).collect()
        lines = [(row.col_name, row.data_type) for row in rows]

        def parse_section(start: int) -> dict[str, str]:
            return dict(takewhile(lambda line: line[1], lines[start:]))

        partition_header = ("# col_name", "data_type")
        partition_by = (
            tuple(parse_section(lines.index(partition_header) + 1))
            if partition_header in lines
            else ()
        )
        details = dict(lines[lines.index(("# Detailed Table Information", "")) :])
        return TableMetadata(
            parse_section(0),
            partition_by,
            details.get("Location", ""),
            details["Type"] == "EXTERNAL",
        )

    def partitions(self, name: str) -> set[tuple[int, ...]]:
        """Return the table's partition values as registered in the catalog."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.full_name(name)}").collect()
        return {
            tuple(int(part.split("=")[1]) for part in row.partition.split("/"))
            for row in rows
        }

    def register_csv(self, name: str, folder: str) -> dict[str, str]:
        """Register or refresh a CSV table using the column names in its header, and return each column's status."""
        if not files.exists(self.spark, folder):
            return self._keep_entry(name, folder)
        columns = dict(read_csv(self.spark, folder).dtypes)
        # CSV data columns are read as strings, so any other type indicates a partition column.
        partition_by = tuple(
            column for column, data_type in columns.items() if data_type != "string"
        )
        inferred = TableMetadata(
            columns, partition_by, files.qualify_path(self.spark, folder)
        )
        return self._register(name, inferred, "csv", READ_OPTIONS)

    def register_table(self, name: str, table: Table) -> dict[str, str]:
        """Register or refresh a Parquet table using the schema of its files, and return each column's status."""
        if not table.exists():
            return self._keep_entry(name, table.path)
        # A derived partition column only controls file layout, so omit it from the catalog entry.
        lookup_options = (
            {"recursiveFileLookup": "true"} if table.partition_value else {}
        )
        try:
            df = self.spark.read.options(**lookup_options).parquet(table.path)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            # An empty partitioned table has no files to infer the schema from.
            df = table.read().select(*table.columns)
        partition_by = () if lookup_options else table.partition_by
        inferred = TableMetadata(
            dict(df.dtypes), partition_by, files.qualify_path(self.spark, table.path)
        )
        return self._register(
            name, inferred, "parquet", {"compression": "snappy", **lookup_options}
        )

    def publish(self, name: str, df: DataFrame, location: str) -> None:
        """Create or replace a table from a DataFrame, stored as Snappy Parquet at `location`."""
        writer = df.write.options(
            path=files.qualify_path(self.spark, location), compression="snappy"
        )
        writer.saveAsTable(self.full_name(name), format="parquet", mode="overwrite")

    def _keep_entry(self, name: str, folder: str) -> dict[str, str]:
        log.warning(
            "%s is missing; the catalog entry of %s is left as it is", folder, name
        )
        existing = self.listing(name)
        return dict.fromkeys(existing.columns if existing else (), SOURCE_MISSING)

    def _register(
        self,
        name: str,
        inferred: TableMetadata,
        file_format: str,
        options: Mapping[str, str],
    ) -> dict[str, str]:
        existing = self.listing(name)
        table = self.full_name(name)
        existing_cols = existing.columns if existing else {}
        new_cols = {
            column: data_type
            for column, data_type in inferred.columns.items()
            if column not in existing_cols
        }
        if existing and not existing.external:
            raise CardlakeError(
                f"{table} is no external table, so redefining it could delete its data"
            )
        if not (
            existing
            and _is_entry_compatible(
                existing, inferred, by_name=file_format == "parquet"
            )
        ):
            self._define(table, inferred, file_format, options)
        elif new_cols:
            self.spark.sql(
                f"ALTER TABLE {table} ADD COLUMNS ({_columns_ddl(new_cols)})"
            )
        if inferred.partition_by:
            self.spark.sql(f"MSCK REPAIR TABLE {table} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(table)
        return {
            column: (
                ADDED
                if column in new_cols
                else UNCHANGED if existing_cols[column] == data_type else RETYPED
            )
            for column, data_type in inferred.columns.items()
        }

    def _define(
        self,
        table: str,
        metadata: TableMetadata,
        file_format: str,
        options: Mapping[str, str],
    ) -> None:
        options_ddl = ", ".join(
            f"{_quote_literal(key)} = {_quote_literal(value)}"
            for key, value in options.items()
        )
        partition_clause = f"PARTITIONED BY ({', '.join(map(_quote_identifier, metadata.partition_by))})"
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.spark.sql(
            f"CREATE TABLE {table} ({_columns_ddl(metadata.columns)}) USING {file_format} OPTIONS ({options_ddl}) "
            f"{partition_clause if metadata.partition_by else ''} LOCATION {_quote_literal(metadata.location)}"
        )


def _is_entry_compatible(
    existing: TableMetadata, inferred: TableMetadata, by_name: bool
) -> bool:
    """Check whether a catalog entry matches the files. New columns are allowed if columns are resolved by name."""
    if (existing.location, existing.partition_by) != (
        inferred.location,
        inferred.partition_by,
    ):
        return False
    if by_name:
        return existing.columns.items() <= inferred.columns.items()
    return list(existing.columns.items()) == list(inferred.columns.items())


def profile_tables(catalog: Catalog, table_names: list[str]) -> DataFrame:
    """Return metadata, row count and non-null count per table column, scanning each table once via the catalog."""

    def profile_table(name: str) -> DataFrame:
        metadata = catalog.listing(name)
        column_stats = [
            expr(f"""struct(
                    {_quote_literal(column)} AS column_name, {ordinal} AS ordinal, '{data_type}' AS data_type,
                    {column in metadata.partition_by} AS is_partition,
                    count(*) AS row_count, count({_quote_identifier(column)}) AS non_null_count
                )""")
            for ordinal, (column, data_type) in enumerate(
                metadata.columns.items(), start=1
            )
        ]
        stats_df = catalog.read(name).agg(array(*column_stats).alias("columns"))
        return stats_df.select(lit(name).alias("table_name"), inline("columns"))

    return reduce(DataFrame.union, map(profile_table, table_names))
