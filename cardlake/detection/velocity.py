"""Velocity features that measure a card's recent activity before each transaction."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from cardlake.dataset import open_dataset
from cardlake.functions.dates import DAY, HOUR, to_micros, period_number, whole_seconds
from cardlake.functions.measures import MONEY_TOTAL_TYPE
from cardlake.operators.joins import join_dimension
from cardlake.operators.sequences import SLICE_ID, with_even_slices
from cardlake.workspace import materialise

FEATURES = (
    "count_1h",
    "count_24h",
    "value_24h",
    "seconds_since_previous",
    "new_merchant",
)
HIGH_VELOCITY_MIN_EVENTS = 5
SLIDE_INTERVAL = HOUR / 4

_TIME = "transaction_timestamp"
_ZERO_LOOKBACK = timedelta(0)
# Running measures over a card's prior transactions, mapped to the aggregate that combines their partial values.
_RUNNING_AGGREGATES = {"_uses": F.sum, "_value": F.sum, "_last_use": F.max}


def with_velocity_features(
    transactions: DataFrame, skewed_card_ids: Sequence[int]
) -> DataFrame:
    """Add the `FEATURES` columns, computed from the same card's strictly earlier transactions.

    Most cards use a single window partition. Cards in `skewed_card_ids` are split into buckets of equal row count,
    regardless of how their rows are distributed in time. The choice of ids affects performance only, not the result.
    """
    events = transactions.withColumn("_at", unix_micros(_TIME))
    if skewed_card_ids:
        is_skewed = col("card_id").isin(*skewed_card_ids).eqNullSafe(True)
        features_df = _compute_velocity_single_window(events.filter(~is_skewed)).select(
            *transactions.columns, *FEATURES
        )
        return features_df.union(
            _compute_velocity_bucketed(materialise(events.filter(is_skewed))).select(
                *features_df.columns
            )
        )
    return _compute_velocity_single_window(events).select(
        *transactions.columns, *FEATURES
    )


def _velocity_features(
    aggregate_before: Callable[[str, timedelta], Column],
) -> dict[str, Column]:
    """Build features as differences of running totals, since Spark recomputes a sliding frame for every row."""

    def sum_over_lookback(measure: str, lookback: timedelta) -> Column:
        return zeroifnull(aggregate_before(measure, _ZERO_LOOKBACK)) - zeroifnull(
            aggregate_before(measure, lookback)
        )

    return {
        "count_1h": sum_over_lookback("_uses", HOUR),
        "count_24h": sum_over_lookback("_uses", DAY),
        "value_24h": sum_over_lookback("_value", DAY).cast(MONEY_TOTAL_TYPE),
        "seconds_since_previous": whole_seconds(
            col("_at") - aggregate_before("_last_use", _ZERO_LOOKBACK)
        ),
    }


def _with_event_measures(events: DataFrame) -> DataFrame:
    return events.withColumns(
        {"_uses": lit(1), "_value": F.abs("amount"), "_last_use": col("_at")}
    )


def _is_new_merchant(first_visit: Column) -> Column:
    return when(col("merchant_id").isNotNull(), col("_at") == first_visit)


def _compute_velocity_single_window(events: DataFrame) -> DataFrame:
    def aggregate_before(measure: str, lookback: timedelta) -> Column:
        window = (
            Window.partitionBy("card_id")
            .orderBy("_at")
            .rangeBetween(Window.unboundedPreceding, -to_micros(lookback) - 1)
        )
        return _RUNNING_AGGREGATES[measure](measure).over(window)

    first_visit = F.min("_at").over(Window.partitionBy("card_id", "merchant_id"))
    return _with_event_measures(events).withColumns(
        {
            **_velocity_features(aggregate_before),
            "new_merchant": _is_new_merchant(first_visit),
        }
    )


def _compute_velocity_bucketed(events: DataFrame) -> DataFrame:
    """Compute features from one marker row per distinct timestamp and lookback, carrying totals across buckets."""
    agg_exprs = [
        agg_func(name).alias(name) for name, agg_func in _RUNNING_AGGREGATES.items()
    ]
    timestamp_totals = (
        _with_event_measures(events).groupBy("card_id", "_at").agg(*agg_exprs)
    )
    exploded = timestamp_totals.withColumn(
        "_age",
        explode(lit([to_micros(lookback) for lookback in (_ZERO_LOOKBACK, HOUR, DAY)])),
    )
    markers = exploded.withColumns(
        {name: when(col("_age") == 0, col(name)) for name in _RUNNING_AGGREGATES}
    )
    bucketed = materialise(
        with_even_slices(
            markers.withColumn("_mark", expr("_at - _age")), ["card_id", "_mark"]
        )
    )

    def aggregate_preceding_rows(
        df: DataFrame, partition_keys: Sequence[str], *order_by: Column | str
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return df.withColumns(
            {
                name: agg_func(name).over(window)
                for name, agg_func in _RUNNING_AGGREGATES.items()
            }
        )

    # A bucket's offset row has a null `_mark`, so it sorts first. Within one `_mark`, the event's own row sorts last.
    bucket_offsets = aggregate_preceding_rows(
        bucketed.groupBy("card_id", SLICE_ID).agg(*agg_exprs), ["card_id"], SLICE_ID
    )
    running_totals = aggregate_preceding_rows(
        bucketed.unionByName(bucket_offsets, allowMissingColumns=True),
        ["card_id", SLICE_ID],
        "_mark",
        desc("_age"),
    )
    feature_exprs = _velocity_features(
        lambda measure, lookback: F.max(
            when(col("_age") == to_micros(lookback), col(measure))
        )
    )
    timestamp_features = running_totals.groupBy("card_id", "_at").agg(
        *[column.alias(name) for name, column in feature_exprs.items()]
    )
    first_visits = events.groupBy("card_id", "merchant_id").agg(
        F.min("_at").alias("_first_visit")
    )
    features_df = join_dimension(
        join_dimension(events, timestamp_features, ["card_id", "_at"]),
        first_visits,
        ["card_id", "merchant_id"],
    )
    return features_df.withColumn("new_merchant", _is_new_merchant(col("_first_visit")))


def find_high_velocity_windows(
    events: DataFrame, min_events: int = HIGH_VELOCITY_MIN_EVENTS
) -> DataFrame:
    """Return the one-hour windows, sliding every 15 minutes, in which a card has at least `min_events` distinct rows.

    Few 15-minute intervals have enough nearby events to qualify, so only those are expanded into their four windows.
    Events are pre-aggregated to one row per card and interval, so the date range bounds the window partition size.
    """
    nearby_window = Window.partitionBy("card_id").orderBy("quarter").rangeBetween(-3, 3)
    return (
        events.distinct()
        .groupBy("card_id", period_number(_TIME, SLIDE_INTERVAL).alias("quarter"))
        .count()
        .withColumn("nearby", F.sum("count").over(nearby_window))
        .filter(f"nearby >= {min_events}")
        .groupBy(
            "card_id",
            F.window(
                timestamp_micros(col("quarter") * to_micros(SLIDE_INTERVAL)),
                "1 hour",
                "15 minutes",
            ),
        )
        .agg(F.sum("count").alias("event_count"))
        .filter(f"event_count >= {min_events}")
        .selectExpr(
            "card_id",
            "window.start AS window_start",
            "window.end AS window_end",
            "event_count",
        )
    )


def card_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction's card velocity features for the preceding hour and day."""
    dataset = open_dataset(spark, folder)
    transactions = dataset.transactions(
        "transaction_id", "card_id", _TIME, "amount", "merchant_id"
    )
    return with_velocity_features(transactions, dataset.busy_cards()).select(
        "transaction_id", "card_id", *FEATURES
    )
