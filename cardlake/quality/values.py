"""Value-level audits: type conversion failures and validation rule violations."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    expr,
    inline,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from cardlake.dataset import open_dataset
from cardlake.layers import transactions
from cardlake.layers.feeds import CSV_FEEDS, TRANSACTIONS, Feed
from cardlake.operators.fields import Field
from cardlake.sources.literals import create_local_df

_OUTCOMES_SCHEMA = (
    "table_name string, column_name string, lost_text string, row_count bigint"
)


def _count_parse_outcomes(
    table_name: str, raw_df: DataFrame, fields: Sequence[Field]
) -> DataFrame:
    """Count rows per column and unparseable value. `lost_text` is null for parsed values and empty for missing ones."""
    typed_fields = [field for field in fields if field.fallible]
    unparsed_values = [
        when(isnull(field.value()), coalesce(field.source, lit(""))).alias(field.source)
        for field in typed_fields
    ]
    # Aggregate before unpivoting: nearly all rows parse cleanly and collapse into a single group.
    counts = (
        raw_df.groupBy(*unparsed_values)
        .count()
        .unpivot(
            "count",
            [field.source for field in typed_fields],
            "column_name",
            "lost_text",
        )
        .groupBy(lit(table_name).alias("table_name"), "column_name", "lost_text")
        .agg(F.sum("count").alias("row_count"))
    )
    zero_counts = create_local_df(
        raw_df.sparkSession,
        [(table_name, field.source, None, 0) for field in typed_fields],
        _OUTCOMES_SCHEMA,
    )
    return counts.union(zero_counts)


def audit_types(raw_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count missing, unparseable and parsed values per typed column, and find its most frequent unparseable value."""
    outcomes = [
        _count_parse_outcomes(f"bronze_{feed.name}", df, feed.csv_fields)
        for feed, df in raw_by_feed.items()
    ]
    unparsed_text = col("lost_text")
    count = col("row_count")
    most_frequent = F.min(when(unparsed_text != "", struct(-count, unparsed_text)))
    return (
        reduce(DataFrame.union, outcomes)
        .groupBy("table_name", "column_name")
        .agg(
            F.sum(when(unparsed_text == "", count).otherwise(0)).alias("missing_count"),
            F.sum(when(unparsed_text != "", count).otherwise(0)).alias(
                "unreadable_count"
            ),
            F.sum(when(unparsed_text.isNull(), count).otherwise(0)).alias(
                "readable_count"
            ),
            most_frequent["lost_text"].alias("top_unreadable"),
        )
    )


def count_rule_violations(cleaned_df: DataFrame) -> DataFrame:
    """For each rule, count all violating rows, and the rows for which it is the first or the only violation."""
    violation_count_expr = " + ".join(
        f"int({rule.broken})" for rule in transactions.VALIDATION_RULES
    )
    metrics = [expr(f"""struct(
                '{rule.reason}' AS rule_name,
                {order} AS rule_order,
                count_if({rule.broken}) AS violating_rows,
                count_if(rejection_reason = '{rule.reason}') AS first_reason_rows,
                count_if({rule.broken} AND broken_rules = 1) AS only_reason_rows
            )""") for order, rule in enumerate(transactions.VALIDATION_RULES, start=1)]
    rejected = cleaned_df.filter("rejection_reason IS NOT NULL").withColumn(
        "broken_rules", expr(violation_count_expr)
    )
    return rejected.agg(array(*metrics).alias("rules")).select(inline("rules"))


def top_rejected_values(raw_df: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` most frequent raw values per rejection reason. The quarantine shows these only as nulls."""
    source_by_field = {field.name: field.source for field in transactions.FIELDS}
    raw_value_exprs = [
        f"nullif({source_by_field[rule.field]}, '') AS {rule.reason}"
        for rule in transactions.VALIDATION_RULES
    ]
    when_clauses = " ".join(
        f"WHEN '{rule.reason}' THEN texts.{rule.reason}"
        for rule in transactions.VALIDATION_RULES
    )
    with_raw_values = raw_df.selectExpr(
        "*", f"struct({', '.join(raw_value_exprs)}) AS texts"
    )
    rank_window = Window.partitionBy("rejection_reason").orderBy(
        desc("row_count"), "raw_value"
    )
    return (
        transactions.clean(with_raw_values, keep=["texts", "delivery_date"])
        .filter("rejection_reason IS NOT NULL")
        .groupBy(
            "rejection_reason",
            expr(f"CASE rejection_reason {when_clauses} END AS raw_value"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.min("delivery_date").alias("first_delivery"),
            F.max("delivery_date").alias("last_delivery"),
        )
        .withColumn("value_rank", row_number().over(rank_window))
        .filter(col("value_rank") <= top_n)
    )


def type_standardisation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values in each raw column that are missing or fail type conversion."""
    dataset = open_dataset(spark, folder)
    return audit_types({feed: dataset.raw(feed) for feed in CSV_FEEDS})


def mandatory_field_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations of each transaction rule, including rows already rejected by an earlier rule."""
    return count_rule_violations(
        transactions.clean(open_dataset(spark, folder).raw(TRANSACTIONS))
    )


def rejected_value_report(
    spark: SparkSession, folder: str, top_n: int = 10
) -> DataFrame:
    """Report the raw values that cause the most rejections and when they arrived, so they can be fixed upstream."""
    return top_rejected_values(open_dataset(spark, folder).raw(TRANSACTIONS), top_n)
