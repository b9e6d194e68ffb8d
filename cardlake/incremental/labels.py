"""Apply fraud labels that arrive weeks after their transactions."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64

from cardlake.dataset import open_dataset
from cardlake.incremental.batches import DEFAULT_CUTOFF, split_at_cutoff
from cardlake.incremental.merge import merge, overlap
from cardlake.lake import Lake
from cardlake.layers import gold
from cardlake.layers.feeds import CARDS, CATEGORIES, LABELS, TRANSACTIONS
from cardlake.layers.runs import Run
from cardlake.layers.transactions import MONTH
from cardlake.operators.dedup import keep_least
from cardlake.operators.sieve import mark_candidates, find_duplicate_keys
from cardlake.sources.tables import Table
from cardlake.workspace import materialise

_CARD_MONTH = ("card_id", *MONTH)
_LONGEST_LIST = 256


def apply_labels(
    labels_table: Table, gold_table: Table, entries: DataFrame
) -> DataFrame:
    """Upsert raw label entries into silver, propagate them to gold, and return the changed gold flags.

    Gold is compared with the merged labels for every id in the batch, not just those that changed in
    silver. A job that fails between the two table writes therefore recovers when it is rerun.
    """
    keys, flag_cols = [LABELS.key], ["is_fraud"]
    batch_df = materialise(
        keep_least(LABELS.accepted(LABELS.clean(entries)), keys, flag_cols)
    )
    labels_table.prepare()
    with overlap(labels_table, batch_df, keys, flag_cols) as batch_overlap:
        merge(labels_table, Run().stamp(batch_df), keys, flag_cols, known=batch_overlap)
        merged_df = LABELS.survivors(
            batch_df.union(batch_overlap.found.select(*batch_df.columns))
        )
        return update_flags(gold_table, merged_df, batch_overlap.near)


def update_flags(
    gold_table: Table, labels: DataFrame, range_filter: Column | str = "true"
) -> DataFrame:
    """Update gold fraud flags from `labels`, rewriting only the months in which a flag changes.

    `range_filter` enables data skipping on the gold scan and must match every id in `labels`.
    """
    gold_table.prepare()
    existing_df = gold_table.read()
    changes_df = materialise(
        existing_df.filter(range_filter)
        .selectExpr("transaction_id", *_CARD_MONTH, "is_fraud AS old_is_fraud")
        .join(
            labels.selectExpr("transaction_id", "is_fraud AS new_is_fraud").hint(
                "merge"
            ),
            "transaction_id",
        )
        .filter("old_is_fraud IS DISTINCT FROM new_is_fraud")
    )
    affected_partitions = gold_table.partitions_of(changes_df)
    if affected_partitions:
        updated_df = _update_fraud_flags(
            existing_df.filter(gold_table.within(affected_partitions)), changes_df
        )
        gold_table.add(gold.sort_for_write(updated_df), replacing=affected_partitions)
    return changes_df.drop("card_id")


def _update_fraud_flags(df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Apply flag changes in a single shuffle that also co-locates each card-month for writing.

    Changes are joined as one array per card-month, or per transaction where that array would be too large.
    """
    skewed_keys = find_duplicate_keys(changes_df, _CARD_MONTH, _LONGEST_LIST)
    join_key = xxhash64(*_CARD_MONTH, expr("if(_crowded, transaction_id, NULL)"))
    grouped = mark_candidates(changes_df, skewed_keys, _CARD_MONTH, "_crowded").groupBy(
        join_key.alias("_group")
    )
    change_arrays_df = grouped.agg(
        expr("collect_list((transaction_id, new_is_fraud)) AS _changes")
    )
    return (
        mark_candidates(df, skewed_keys, _CARD_MONTH, "_crowded")
        .join(change_arrays_df.hint("shuffle_hash"), join_key == col("_group"), "left")
        .withColumn(
            "_change",
            expr(
                "get(filter(_changes, one -> one.transaction_id = transaction_id), 0)"
            ),
        )
        .withColumn(
            "is_fraud", expr("if(_change IS NULL, is_fraud, _change.new_is_fraud)")
        )
        .select(*df.columns)
    )


def gold_label_upsert(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Build gold with the labels known at the cutoff, apply late-arriving labels, and return the changed flags."""
    dataset = open_dataset(spark, folder)
    lake = Lake.scratch(spark)
    labels_table = lake.silver(LABELS)
    initial_df, late_df = split_at_cutoff(dataset.raw(LABELS), cutoff)
    lake.store({LABELS: LABELS.silver(initial_df)})
    with dataset.transactions_by_month() as transactions:
        df = gold.enrich_stored(
            transactions,
            labels_table.read(),
            dataset.silver(CATEGORIES),
            dataset.silver(CARDS),
        )
        lake.gold.overwrite(Run().stamp(df.selectExpr(*gold.COLUMNS)), arranged=True)
    return apply_labels(labels_table, lake.gold, late_df)
