"""Audit the fraud label feed for files and entries that the load would silently drop."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from cardlake.dataset import open_dataset
from cardlake.layers import labels
from cardlake.operators.json_members import explode_entries

_STATUS_SQL = """CASE
    WHEN blank THEN 'EMPTY' WHEN NOT well_formed THEN 'MALFORMED' WHEN entries IS NULL THEN 'NO_TARGET'
END"""


def audit_label_files(parsed_df: DataFrame) -> DataFrame:
    """Return each parsed file's structural status and its counts of unparseable, yes, no and duplicate entries."""
    entries = explode_entries(
        parsed_df.selectExpr("file_name", f"{_STATUS_SQL} AS fault", "entries"),
        outer=True,
    )
    counts_by_id = (
        labels.clean(entries, keep=["file_name", "fault", "key"])
        .groupBy("file_name", "fault", "transaction_id")
        .agg(
            count("key").alias("entries"),
            count_if("is_fraud").alias("yes"),
            count_if(~col("is_fraud")).alias("no"),
        )
    )

    def sum_if(count_expr: str, where: str = "transaction_id IS NOT NULL") -> Column:
        return expr(f"sum(if({where}, {count_expr}, 0))")

    counts_by_file = counts_by_id.groupBy("file_name", "fault").agg(
        expr("coalesce(fault, if(sum(entries) = 0, 'NO_ENTRIES', 'OK'))").alias(
            "status"
        ),
        F.sum("entries").alias("entry_count"),
        sum_if("entries", where="transaction_id IS NULL").alias("bad_id_count"),
        sum_if("yes").alias("yes_count"),
        sum_if("no").alias("no_count"),
        sum_if("entries - yes - no").alias("unknown_count"),
        sum_if("entries - 1").alias("repeated_count"),
    )
    return counts_by_file.drop("fault")


def fraud_label_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Check each label file for malformed structure, unparseable ids and values, and duplicate keys."""
    return audit_label_files(open_dataset(spark, folder).parsed_label_files())
