"""Update the card report incrementally by adding each quarter's deliveries and retracting superseded rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cardlake.dataset import open_dataset
from cardlake.layers.feeds import LABELS, TRANSACTIONS
from cardlake.layers.gold import with_labels
from cardlake.operators.dedup import keep_least
from cardlake.operators.joins import join_dimension
from cardlake.operators.sieve import filter_candidates, find_duplicate_keys
from cardlake.reports.card_totals import (
    GROUP,
    TOTALS_SCHEMA,
    add_to_totals,
    contributions,
    report_of,
)
from cardlake.schemas import column_names
from cardlake.sources import files
from cardlake.sources.batch_log import BatchLog
from cardlake.workspace import materialised, scratch_folder

# The leading silver columns: enough of the deduplication order to determine the kept row's contribution to the report.
_VERSION_SCHEMA = """
    transaction_id bigint, transaction_timestamp timestamp, client_id bigint, card_id bigint,
    amount decimal(18,2), transaction_method string
"""
_STAGED_SCHEMA = (
    f"{_VERSION_SCHEMA}, is_fraud boolean, card_brand string, card_type string"
)


@dataclass(frozen=True)
class QuarterlyCardReport:
    """Stores, for each delivery quarter, the lowest-sorting version of each transaction and the cumulative totals.

    A quarter's batch id is its start date in days since the epoch.
    """

    spark: SparkSession
    folder: str

    @property
    def _versions(self) -> BatchLog:
        return BatchLog(self.spark, files.join(self.folder, "versions"), _STAGED_SCHEMA)

    @property
    def _totals(self) -> BatchLog:
        return BatchLog(
            self.spark,
            files.join(self.folder, "totals"),
            f"{TOTALS_SCHEMA}, quarter_start date",
        )

    def apply(self, raw_df: DataFrame, labels: DataFrame, cards: DataFrame) -> None:
        """Apply all raw rows delivered in the next quarters. Applying a quarter is idempotent.

        The rows are cleaned in a single job, then the totals are updated one quarter at a time.
        """
        raw_df = raw_df.selectExpr(
            "*", "unix_date(trunc(delivery_date, 'quarter')) AS batch"
        )
        self._versions.write_batches(_deduplicate_and_enrich(raw_df, labels, cards))
        # Only ids seen in multiple quarters can supersede a row. Find them once to avoid shuffling all history per quarter.
        with materialised(
            find_duplicate_keys(self._versions.read(), ["transaction_id"])
        ) as duplicate_keys:
            for (batch_id,) in sorted(raw_df.select("batch").distinct().collect()):
                deltas = _compute_deltas(
                    self._versions.read_batch(batch_id),
                    self._versions.read(before=batch_id),
                    duplicate_keys,
                )
                totals = add_to_totals(
                    self._totals.previous(batch_id).drop("quarter_start"), deltas
                )
                self._totals.write(
                    batch_id,
                    totals.selectExpr(
                        "*", f"date_from_unix_date({batch_id}) AS quarter_start"
                    ),
                )

    def snapshots(self) -> DataFrame:
        """Return a snapshot of the report as of the end of each quarter."""
        return report_of(self._totals.read(), "quarter_start", *GROUP)


def _deduplicate_and_enrich(
    raw_df: DataFrame, labels: DataFrame, cards: DataFrame
) -> DataFrame:
    valid_df = TRANSACTIONS.accepted(TRANSACTIONS.clean(raw_df, keep=["batch"]))
    deduplicated_df = keep_least(
        valid_df.selectExpr(*column_names(_VERSION_SCHEMA), "batch"),
        ["transaction_id", "batch"],
    )
    return join_dimension(
        with_labels(deduplicated_df, labels),
        cards.select("card_id", *GROUP).hint("shuffle_hash"),
        ["card_id"],
    )


def _compute_deltas(
    incoming_df: DataFrame, existing_df: DataFrame, duplicate_keys: DataFrame
) -> DataFrame:
    """Add every incoming row and, for ids already counted, retract the higher-sorting of the old and new versions."""
    version_struct = f"struct({', '.join(incoming_df.columns)})"
    old_candidates, new_candidates = (
        filter_candidates(df, duplicate_keys, ["transaction_id"])
        for df in (existing_df, incoming_df)
    )
    retractions = (
        old_candidates.selectExpr("transaction_id", f"{version_struct} AS old")
        .join(
            new_candidates.selectExpr(
                "transaction_id", f"{version_struct} AS new"
            ).hint("merge"),
            "transaction_id",
        )
        .groupBy("transaction_id")
        .agg(expr("greatest(min(old), min(new)) AS loser"))
        .select("loser.*")
    )
    return contributions(incoming_df).union(contributions(retractions, sign=-1))


def card_report_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Return a snapshot of the card brand and type report after each quarter's deliveries."""
    dataset = open_dataset(spark, folder)
    report = QuarterlyCardReport(spark, scratch_folder(spark, "card-report"))
    report.apply(
        dataset.raw(TRANSACTIONS), dataset.silver(LABELS), dataset.cards(*GROUP)
    )
    return report.snapshots()
