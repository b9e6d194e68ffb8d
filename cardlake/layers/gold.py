"""Gold layer: transactions enriched with label, category, card and client attributes.

Every enrichment is a left join to a table with a unique join key, so no transaction is dropped or duplicated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    explode_outer,
    expr,
    lit,
    pmod,
    sequence,
    when,
)

from cardlake.functions.parsing import read_id
from cardlake.layers.cards import ATTRIBUTE_SCHEMA
from cardlake.layers.feeds import CARDS, CATEGORIES, LABELS, TRANSACTIONS
from cardlake.layers.transactions import (
    FIELD_NAMES,
    MONTH,
    select_unvalidated_columns,
    get_valid_records,
)
from cardlake.operators.dedup import keep_least
from cardlake.operators.joins import join_dimension, broadcast_if_small
from cardlake.operators.sieve import mark_candidates
from cardlake.operators.skew import find_skewed_keys
from cardlake.schemas import column_names

# The silver inputs to `enrich`, in argument order.
INPUTS = (TRANSACTIONS, LABELS, CATEGORIES, CARDS)

SCHEMA = f"{TRANSACTIONS.schema}, is_fraud boolean, mcc_description string, {ATTRIBUTE_SCHEMA}"
COLUMNS = column_names(SCHEMA)

_CLIENT_SCHEMA = """
    gender string, age_group string, credit_score_band string,
    yearly_income decimal(18,2), debt_to_income_ratio decimal(23,4)
"""
CUSTOMER_SCHEMA = f"""
    transaction_id bigint, transaction_year int, transaction_month int, client_id bigint, card_id bigint,
    amount decimal(18,2), is_fraud boolean, mcc_description string, card_brand string, card_type string,
    client_known boolean, {_CLIENT_SCHEMA}
"""
CUSTOMER_COLUMNS = column_names(CUSTOMER_SCHEMA)


def with_labels(transactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `is_fraud`, which is null for unlabelled rows. The join key is unique on both sides, so there is no skew."""
    # Force a sort-merge join: labels grow with transactions, but Spark would plan from their tiny compressed size.
    return transactions.join(
        labels.select("transaction_id", "is_fraud").hint("merge"),
        "transaction_id",
        "left",
    )


def enrich(
    transactions: DataFrame, labels: DataFrame, categories: DataFrame, cards: DataFrame
) -> DataFrame:
    """Add the fraud flag, category and card attributes, preserving the transaction's client id and audit columns."""
    return _with_card(
        _with_category(with_labels(transactions, labels), categories), cards
    )


def enrich_by_card(
    transactions: DataFrame, labels: DataFrame, categories: DataFrame, cards: DataFrame
) -> DataFrame:
    """Return the same rows as `enrich`, laid out so each task of the card join writes one file per month.

    Card attributes more than double the row size, so they are added after the last shuffle. Rows are
    then clustered by card, so each month stores a card's attributes only once.
    """
    category_count = categories.count()
    labelled_df = with_labels(transactions, labels)
    df = _with_category(
        _with_card(labelled_df, cards.hint("shuffle_hash")),
        broadcast_if_small(categories, category_count),
    )
    return sort_for_write(df)


def enrich_stored(
    transactions: DataFrame, labels: DataFrame, categories: DataFrame, cards: DataFrame
) -> DataFrame:
    """Like `enrich_by_card`, but for transactions that are cheap to rescan. Full rows are shuffled only once.

    Only the key columns are joined to the labels; each flag is then co-located with its transaction by card.
    Skewed card ids are salted to spread their transactions across all tasks.
    """
    key_cols = ("transaction_id", "card_id")
    keys_df = keep_least(
        transactions.select(*key_cols).repartition("transaction_id"), key_cols, key_cols
    )
    flags_df = keys_df.join(
        labels.selectExpr("transaction_id", "struct(is_fraud) AS _label").hint("merge"),
        "transaction_id",
    )
    salt_buckets = _salt_buckets_per_card(
        transactions, find_skewed_keys(transactions, "card_id")
    )
    labelled_df = (
        _repartition_by_salted_card(transactions, flags_df, salt_buckets)
        .withColumn(
            "_labels",
            expr(
                "collect_list(_label) OVER (PARTITION BY transaction_id, card_id, _part)"
            ),
        )
        .filter("_label IS NULL")
        .withColumn("is_fraud", explode_outer("_labels.is_fraud"))
    )
    return _join_dimensions_and_sort(
        labelled_df.drop("_label", "_labels"), categories, cards, salt_buckets
    )


def enrich_raw(
    raw_df: DataFrame,
    labels: DataFrame,
    categories: DataFrame,
    cards: DataFrame,
    skewed_card_ids: Sequence[int],
) -> DataFrame:
    """Like `enrich_stored`, but for raw transactions, which are also validated and deduplicated.

    One shuffle of the keys serves both duplicate detection and the label join. Full rows are shuffled by id only
    when they may need deduplication; the rest are partitioned directly by card and co-located with their flags.

    Each flag also carries its month, so the window sort that matches it to its transaction is already the file
    sort order. This avoids a second sort or spill after the card attributes have widened the rows.
    """
    key = TRANSACTIONS.key
    layout_cols = (*MONTH, "card_id")
    keys_df = select_unvalidated_columns(raw_df, [key, *layout_cols]).filter(
        f"{key} IS NOT NULL"
    )
    id_stats_df = keys_df.groupBy(key).agg(
        count("*").alias("_rows"), *[F.min(name).alias(name) for name in layout_cols]
    )
    # This predicate makes both uses of `id_stats_df` read all its columns, so Spark can reuse the shuffle.
    is_unambiguous = expr(
        " AND ".join(["_rows = 1", *[f"{name} IS NOT NULL" for name in layout_cols]])
    )
    flags_df = with_labels(id_stats_df.filter(is_unambiguous), labels).selectExpr(
        key, *layout_cols, "is_fraud AS _label"
    )

    marked_df = mark_candidates(
        raw_df.withColumn(key, read_id("id")),
        id_stats_df.filter(~is_unambiguous),
        [key],
        "_contested",
    )
    deduped_df = with_labels(
        TRANSACTIONS.silver(marked_df.filter("_contested")), labels
    )
    valid_df = get_valid_records(marked_df.filter("NOT _contested")).unionByName(
        deduped_df, allowMissingColumns=True
    )

    salt_buckets = _salt_buckets_per_card(raw_df, skewed_card_ids)
    label_expr = (
        f"max(_label) OVER (PARTITION BY {', '.join(layout_cols)}, {key}, _part)"
    )
    labelled_df = (
        _repartition_by_salted_card(
            valid_df.select(*FIELD_NAMES, *MONTH, "is_fraud"),
            flags_df.filter("_label IS NOT NULL"),
            salt_buckets,
        )
        .withColumn("is_fraud", expr(f"coalesce(is_fraud, {label_expr})"))
        .filter("_label IS NULL")
    )
    return _join_dimensions_and_sort(
        TRANSACTIONS.derive(labelled_df.drop("_label")), categories, cards, salt_buckets
    )


def _salt_buckets_per_card(df: DataFrame, skewed_card_ids: Sequence[int]) -> Column:
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return when(col("card_id").isin(*skewed_card_ids), shuffle_partitions).otherwise(1)


def _repartition_by_salted_card(
    transactions: DataFrame, flags_df: DataFrame, salt_buckets: Column
) -> DataFrame:
    df = transactions.unionByName(flags_df, allowMissingColumns=True)
    return df.withColumn(
        "_part", pmod(F.hash("transaction_id"), salt_buckets)
    ).repartition("card_id", "_part")


def _join_dimensions_and_sort(
    labelled_df: DataFrame,
    categories: DataFrame,
    cards: DataFrame,
    salt_buckets: Column,
) -> DataFrame:
    salt = explode(sequence(lit(0), salt_buckets - 1)).alias("_part")
    salted_cards_df = cards.select(
        "card_id", salt, *column_names(ATTRIBUTE_SCHEMA)
    ).hint("shuffle_hash")
    joined_df = labelled_df.join(salted_cards_df, ["card_id", "_part"], "left").drop(
        "_part"
    )
    return sort_for_write(
        _with_category(joined_df, broadcast_if_small(categories, categories.count()))
    )


def sort_for_write(df: DataFrame) -> DataFrame:
    """Sort gold rows within each Spark partition by month, card and transaction id."""
    return df.sortWithinPartitions(*MONTH, "card_id", "transaction_id")


def _with_category(df: DataFrame, categories: DataFrame) -> DataFrame:
    return join_dimension(df, categories.select("mcc", "mcc_description"), ["mcc"])


def _with_card(df: DataFrame, cards: DataFrame) -> DataFrame:
    return join_dimension(
        df, cards.selectExpr("card_id", *column_names(ATTRIBUTE_SCHEMA)), ["card_id"]
    )


def with_clients(gold_df: DataFrame, users: DataFrame) -> DataFrame:
    """Add the attributes of the client who made the transaction, who is not necessarily the cardholder."""
    clients = users.select(
        "client_id", lit(True).alias("client_known"), *column_names(_CLIENT_SCHEMA)
    )
    return join_dimension(gold_df, clients, ["client_id"]).fillna(
        {"client_known": False}
    )
