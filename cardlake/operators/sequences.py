"""Skew-resistant ordered calculations that do not need all rows of a key in one task.

A window partitioned by card sorts that card's entire history on a single core. These operators split the sorted
rows into slices of roughly equal size, run the window per slice, and carry only a summary across slice boundaries.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    spark_partition_id,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from cardlake.functions.dates import to_micros, whole_seconds
from cardlake.operators.sieve import mark_candidates, find_duplicate_keys
from cardlake.workspace import cached, materialise

SLICE_ID = "_slice"


def with_even_slices(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition by `order` into slices of roughly equal size and add an ascending `SLICE_ID`.

    Ties share a slice. The boundaries are sampled, so materialise the result to keep them stable downstream.
    """
    return df.repartitionByRange(*order).withColumn(SLICE_ID, spark_partition_id())


def _last_before_each_slice(sliced: DataFrame, row_struct: Column) -> DataFrame:
    """For each slice, return the fields of the maximum `row_struct` in the preceding slices, if any.

    The unpartitioned window processes only one row per slice.
    """
    preceding_window = Window.orderBy(SLICE_ID).rowsBetween(
        Window.unboundedPreceding, -1
    )
    last_rows = (
        sliced.groupBy(SLICE_ID)
        .agg(F.max(row_struct).alias("last"))
        .withColumn("last", F.max("last").over(preceding_window))
    )
    return last_rows.filter("last IS NOT NULL").select(SLICE_ID, "last.*")


def _filter_neighbour_candidates(
    df: DataFrame, keys: Sequence[str], time_col: str, max_gap: timedelta
) -> DataFrame:
    """Keep all rows within `max_gap` of another row with the same key, plus some false positives.

    Each row is assigned to the time buckets of its timestamp and of its timestamp plus `max_gap`, so two nearby
    rows always share a bucket. Only hashes of the key and bucket are shuffled.
    """
    bucket_micros = max(8 * to_micros(max_gap), 1)
    start_bucket, end_bucket = (
        xxhash64(
            *keys, expr(f"(unix_micros({time_col}) + {offset}) div {bucket_micros}")
        )
        for offset in (0, to_micros(max_gap))
    )
    buckets = df.select(
        explode(array_distinct(array(start_bucket, end_bucket))).alias("_stretch")
    )
    shared_buckets = materialise(find_duplicate_keys(buckets, ["_stretch"]))
    flagged = df
    for flag_col, bucket in (("_own", start_bucket), ("_reached", end_bucket)):
        flagged = mark_candidates(
            flagged.withColumn("_stretch", bucket),
            shared_buckets,
            ["_stretch"],
            flag_col,
        )
    return flagged.filter("_own OR _reached").select(*df.columns)


def filter_by_preceding_gap(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreak_col: str,
    max_gap: timedelta,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Keep the rows that occur at most `max_gap` after the previous row with the same key.

    Adds `gap_seconds` and a `previous` struct with the previous row's `time_col`, `tiebreak_col` and `carry` columns.
    """
    with cached(df):
        sliced = materialise(
            with_even_slices(
                _filter_neighbour_candidates(df, keys, time_col, max_gap),
                [*keys, time_col, tiebreak_col],
            )
        )
    # A row carried over from an earlier slice sorts first, so its gap is null and it is filtered out.
    boundary_rows = _last_before_each_slice(
        sliced, struct(*keys, time_col, tiebreak_col, *carry)
    )
    slice_window = Window.partitionBy(*keys, SLICE_ID).orderBy(time_col, tiebreak_col)
    gap_micros = unix_micros(time_col) - unix_micros(f"previous.{time_col}")
    return (
        sliced.unionByName(boundary_rows, allowMissingColumns=True)
        .withColumn(
            "previous", lag(struct(time_col, tiebreak_col, *carry)).over(slice_window)
        )
        .filter(gap_micros <= to_micros(max_gap))
        .select(*df.columns, "previous", whole_seconds(gap_micros).alias("gap_seconds"))
    )


def asof_join(
    left_df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
) -> DataFrame:
    """Join each row of `left_df` to the latest event with the same key at or before its timestamp.

    The event is added as a struct of `time_col` and its other non-key columns; ties resolve to the greatest
    struct. Only `left_df` may have null keys.
    """
    event_struct = struct(
        time_col,
        *[column for column in events.columns if column not in (*keys, time_col)],
    )
    timeline = left_df.unionByName(
        events.select(*keys, time_col, event_struct.alias("_event")),
        allowMissingColumns=True,
    )
    # Events sort first within a timestamp, so even rows with the same timestamp can be split across slices.
    sliced = materialise(
        with_even_slices(
            timeline, [*keys, time_col, isnull("_event"), xxhash64(*timeline.columns)]
        )
    )
    boundary_rows = _last_before_each_slice(
        sliced, when(isnotnull("_event"), struct(*keys, time_col, "_event"))
    )
    return (
        sliced.unionByName(boundary_rows, allowMissingColumns=True)
        .withColumn(
            output_col,
            F.max("_event").over(Window.partitionBy(*keys, SLICE_ID).orderBy(time_col)),
        )
        .filter("_event IS NULL")
        .select(*left_df.columns, output_col)
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_expr: Column,
    value_col: str,
) -> DataFrame:
    """Add `running_total`, the inclusive cumulative sum of `value_col` per key, and the key's `grand_total`.

    Keys must not be null, `order` must be unique within a key, and `slice_expr` must be non-decreasing in `order`.
    """
    sliced = df.withColumn(SLICE_ID, slice_expr)
    key_window = Window.partitionBy(*keys)
    offsets = (
        sliced.groupBy(*keys, SLICE_ID)
        .agg(F.sum(value_col).alias("_sum"))
        .select(
            *keys,
            SLICE_ID,
            (F.sum("_sum").over(key_window.orderBy(SLICE_ID)) - col("_sum")).alias(
                "_before"
            ),
            F.sum("_sum").over(key_window).alias("grand_total"),
        )
    )
    slice_window = (
        Window.partitionBy(*keys, SLICE_ID)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced.withColumn("_in_slice", F.sum(value_col).over(slice_window))
        .join(offsets, [*keys, SLICE_ID], "left")
        .select(
            *df.columns,
            (col("_before") + col("_in_slice")).alias("running_total"),
            "grand_total",
        )
    )
