"""Score incoming transactions with a saved fraud model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from cardlake.dataset import open_dataset
from cardlake.incremental.batches import DEFAULT_CUTOFF
from cardlake.layers.feeds import CARDS, USERS
from cardlake.models.features import ROW_FEATURES, TRANSACTION_COLUMNS, with_context
from cardlake.models.scorecard import Scorecard, train_scorecard
from cardlake.schemas import column_names
from cardlake.sources.tables import Table
from cardlake.streaming.runner import Replay, run_replay
from cardlake.workspace import materialise, scratch_folder, run_concurrently

SCORE_SCHEMA = "transaction_id bigint, card_id bigint, fraud_score double"


def scoring_job(
    transactions: DataFrame,
    model_folder: str,
    cards: DataFrame,
    users: DataFrame,
    scores: Table,
) -> DataStreamWriter:
    """Append each transaction's score once. With only `ROW_FEATURES`, scores are independent of batch boundaries."""
    scored_df = Scorecard.load(scores.spark, model_folder).score(
        with_context(transactions, cards, users)
    )
    return scores.appender(scored_df.select(*column_names(SCORE_SCHEMA)))


def stream_fraud_scoring(
    spark: SparkSession,
    folder: str,
    cutoff: date = DEFAULT_CUTOFF,
    model_folder: str | None = None,
) -> DataFrame:
    """Train and save a model on transactions before `cutoff`, then score the remaining transactions as a stream."""
    dataset = open_dataset(spark, folder)
    model_folder = model_folder or dataset.new_version("models", "streaming_fraud")
    labelled, lookups = run_concurrently(
        spark,
        lambda: materialise(dataset.labelled(*TRANSACTION_COLUMNS)),
        lambda: dataset.stored(CARDS, USERS),
    )
    cards = lookups.silver(CARDS).read()
    users = lookups.silver(USERS).read()
    is_train = col("transaction_date") < cutoff
    replay, _ = run_concurrently(
        spark,
        lambda: Replay(labelled.filter(~is_train).drop("is_fraud"), "transaction_date"),
        lambda: train_scorecard(
            with_context(labelled.filter(is_train), cards, users),
            list(ROW_FEATURES),
            model_folder,
        ),
    )
    scores = Table(spark, scratch_folder(spark, "scores"), SCORE_SCHEMA)
    run_replay([replay], scoring_job(replay.stream, model_folder, cards, users, scores))
    return scores.read()
