"""Track card changes from weekly extracts: latest-state upserts, SCD Type 2 history and point-in-time joins."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, row_number, struct

from cardlake.dataset import open_dataset
from cardlake.incremental.batches import split_by_delivery_date
from cardlake.incremental.merge import merge
from cardlake.lake import Lake
from cardlake.layers.feeds import CARDS
from cardlake.layers.runs import AUDIT_COLUMNS, Run
from cardlake.operators.dedup import keep_least
from cardlake.operators.joins import join_dimension
from cardlake.schemas import column_names
from cardlake.sources.tables import Table
from cardlake.workspace import scratch_folder

_TRACKED_SCHEMA = "card_type string, credit_limit decimal(18,2), expiry_date date, card_on_dark_web boolean"
TRACKED_COLUMNS = column_names(_TRACKED_SCHEMA)

HISTORY_SCHEMA = (
    f"card_id bigint, version int, valid_from date, valid_to date, {_TRACKED_SCHEMA}"
)

# Prefer updates over the full extract, then the latest update. Break same-day ties by the lowest-sorting row.
_LATEST_STATE_ORDER = (
    "last_update_date IS NULL",
    "-unix_date(last_update_date)",
    *CARDS.columns[1:],
)


def _clean_updates(raw_updates: DataFrame) -> DataFrame:
    return CARDS.clean(raw_updates, keep=["delivery_date"]).filter(
        "card_id IS NOT NULL"
    )


def initialize_card_table(table: Table, cards: DataFrame) -> None:
    """Overwrite `current_cards` with the silver cards that have a non-null id."""
    default_columns = {"last_update_date": lit(None).cast("date"), "is_new": lit(False)}
    table.overwrite(
        Run().stamp(cards.filter("card_id IS NOT NULL").withColumns(default_columns))
    )


def apply_card_updates(table: Table, raw_updates: DataFrame) -> None:
    """Upsert raw weekly extracts. Each card's latest record replaces the whole row, and cards are never deleted."""
    table.prepare()
    updates = _clean_updates(raw_updates).withColumnRenamed(
        "delivery_date", "last_update_date"
    )
    batch = join_dimension(
        updates, table.read().select("card_id", "is_new"), ["card_id"]
    ).fillna({"is_new": True})
    merge(table, Run().stamp(batch), ["card_id"], _LATEST_STATE_ORDER)


def build_scd2_history(cards: DataFrame, raw_updates: DataFrame) -> DataFrame:
    """Build SCD Type 2 history, with one row per card and period in which its `TRACKED_COLUMNS` were unchanged.

    The full extract provides the initial version, with a null `valid_from`. A card has at most one state per day,
    so the date range bounds the window partition size.
    """
    daily_updates = keep_least(
        _clean_updates(raw_updates), ["card_id", "delivery_date"]
    )
    states = cards.filter("card_id IS NOT NULL").unionByName(
        daily_updates, allowMissingColumns=True
    )
    card_window = Window.partitionBy("card_id").orderBy("delivery_date")
    tracked_struct = struct(*TRACKED_COLUMNS)
    return (
        states.withColumn(
            "unchanged",
            tracked_struct.eqNullSafe(lag(tracked_struct).over(card_window)),
        )
        .filter("NOT unchanged")
        .select(
            "card_id",
            row_number().over(card_window).alias("version"),
            col("delivery_date").alias("valid_from"),
            lead("delivery_date").over(card_window).alias("valid_to"),
            *TRACKED_COLUMNS,
        )
    )


def with_card_version(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Add the card version effective on each transaction date, or nulls if none existed yet.

    The version is resolved once per card and date, using a window over the union of versions and transaction
    dates. A range join would pair every transaction with every version of its card.
    """
    join_keys = ["card_id", "transaction_date"]
    versions = history.select(
        "card_id",
        col("valid_from").alias("transaction_date"),
        struct("version", *TRACKED_COLUMNS).alias("state"),
    )
    timeline = (
        transactions.select(*join_keys)
        .distinct()
        .unionByName(versions, allowMissingColumns=True)
    )
    effective_versions = (
        timeline.withColumn(
            "latest",
            F.max("state").over(
                Window.partitionBy("card_id").orderBy("transaction_date")
            ),
        )
        .filter("state IS NULL")
        .select(*join_keys, "latest.*")
    )
    return join_dimension(transactions, effective_versions, join_keys).select(
        *transactions.columns, "version", *TRACKED_COLUMNS
    )


def card_update_upsert(spark: SparkSession, folder: str, batches: int = 2) -> DataFrame:
    """Upsert all weekly extracts into the card table and return the result."""
    dataset = open_dataset(spark, folder)
    table = Lake.scratch(spark).current_cards
    initialize_card_table(table, dataset.silver(CARDS))
    for batch in split_by_delivery_date(dataset.raw_card_updates(), batches):
        apply_card_updates(table, batch.rows)
    return table.read().drop(*AUDIT_COLUMNS)


def card_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and read back the SCD Type 2 history of each card's type, limit, expiry and dark web flag."""
    dataset = open_dataset(spark, folder)
    table = Table(spark, scratch_folder(spark, "card-history"), HISTORY_SCHEMA)
    table.overwrite(
        build_scd2_history(dataset.silver(CARDS), dataset.raw_card_updates())
    )
    return table.read()


def gold_point_in_time_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction with its card's attributes as of the transaction date."""
    dataset = open_dataset(spark, folder)
    history = build_scd2_history(dataset.silver(CARDS), dataset.raw_card_updates())
    return with_card_version(
        dataset.transactions("transaction_id", "card_id", "transaction_date", "amount"),
        history,
    )
