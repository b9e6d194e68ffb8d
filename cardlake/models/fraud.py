"""Train a fraud model on historical transactions, score later ones, and evaluate and explain the scores."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, desc, expr, inline, lit, struct

from cardlake.dataset import Dataset, open_dataset
from cardlake.detection.velocity import with_velocity_features
from cardlake.errors import CardlakeError
from cardlake.functions.dates import month_start
from cardlake.functions.measures import ratio
from cardlake.incremental.batches import DEFAULT_CUTOFF
from cardlake.layers.feeds import CARDS, USERS
from cardlake.models.features import FEATURES, TRANSACTION_COLUMNS, with_context
from cardlake.models.scorecard import Scorecard, train_scorecard
from cardlake.operators.ranking import ceil_percent, with_rank
from cardlake.operators.sequences import with_running_total
from cardlake.sources import files
from cardlake.workspace import materialise, scratch_folder

SAVED_MODELS = ("models", "fraud")
REVIEW_PERCENTS = (1, 2, 5, 10, 20, 50, 100)


def _prepare_features(dataset: Dataset) -> DataFrame:
    transactions = with_velocity_features(
        dataset.labelled(*TRANSACTION_COLUMNS), dataset.busy_cards()
    )
    return with_context(transactions, dataset.silver(CARDS), dataset.silver(USERS))


def train_and_score(
    dataset: Dataset, cutoff: date, model_folder: str, labelled_only: bool = False
) -> tuple[Scorecard, DataFrame]:
    """Train on labelled transactions before the cutoff, save the model, and score transactions from the cutoff on.

    With `labelled_only`, unlabelled transactions still contribute to history features but are not returned.
    """
    features = _prepare_features(dataset)
    features = materialise(
        features.filter("is_fraud IS NOT NULL") if labelled_only else features
    )
    is_before_cutoff = col("transaction_date") < cutoff
    train_scorecard(features.filter(is_before_cutoff), list(FEATURES), model_folder)
    model = Scorecard.load(features.sparkSession, model_folder)
    return model, model.score(features.filter(~is_before_cutoff))


def score_with_saved_model(
    spark: SparkSession,
    folder: str,
    model: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Score all transactions, or those from `since` on. `model` is a model folder and defaults to the latest saved."""
    dataset = open_dataset(spark, folder)
    if not model:
        versions = [
            version.path
            for version in files.children(spark, dataset.lasting_folder(*SAVED_MODELS))
        ]
        model = max(
            (version for version in versions if Scorecard.is_saved(spark, version)),
            default=None,
        )
    if not (model and Scorecard.is_saved(spark, model)):
        raise CardlakeError(
            "there is no saved model; the query fraud_model_scores trains one"
        )
    scored = Scorecard.load(spark, model).score(_prepare_features(dataset))
    recent = scored.filter(col("transaction_date") >= since) if since else scored
    return recent.select(
        "transaction_id", "card_id", "transaction_date", "amount", "fraud_score"
    )


def _rank_by_score(scored: DataFrame) -> tuple[DataFrame, int]:
    return with_rank(scored, [desc("fraud_score"), "transaction_id"])


def review_curve(
    scored: DataFrame, percents: Sequence[int] = REVIEW_PERCENTS
) -> DataFrame:
    """Compute precision and recall at each review budget, a top percentage of labelled transactions by score."""
    labelled = scored.filter("is_fraud IS NOT NULL").select(
        "transaction_id", "is_fraud", "fraud_score"
    )
    ranked, count = _rank_by_score(labelled)
    budgets = [
        struct(
            lit(percent).alias("review_percent"),
            lit(ceil_percent(count, percent)).cast("bigint").alias("reviewed_count"),
            F.count("*").alias("fraud_total"),
            count_if(col("rank") <= ceil_percent(count, percent)).alias("fraud_caught"),
        )
        for percent in percents
    ]
    curve = (
        ranked.filter("is_fraud")
        .agg(array(*budgets).alias("budgets"))
        .select(inline("budgets"))
    )
    return curve.withColumns(
        {
            "review_precision": ratio("fraud_caught", "reviewed_count"),
            "review_recall": ratio("fraud_caught", "fraud_total"),
        }
    )


def explain_top_scores(
    model: Scorecard, scored: DataFrame, percent: int = 1, max_reasons: int = 3
) -> DataFrame:
    """Return the largest feature contributions for each transaction in the top `percent` by score."""
    ranked, count = _rank_by_score(scored.select("transaction_id", "fraud_score"))
    flagged = ranked.filter(col("rank") <= ceil_percent(count, percent)).selectExpr(
        "transaction_id", "rank AS score_rank"
    )
    return model.explain(scored.join(flagged, "transaction_id"), max_reasons).select(
        *("transaction_id", "card_id", "amount", "fraud_score", "score_rank"),
        *(
            "reason_rank",
            "feature",
            "meaning",
            "feature_value",
            "typical_value",
            "log_odds_added",
        ),
    )


def monthly_performance(scored: DataFrame) -> DataFrame:
    """Compute the mean score, fraud rate and ROC AUC of the labelled rows per month.

    The AUC is exact, with ties counting half. It is computed from a running total over the distinct scores.
    """
    month = month_start("transaction_date").alias("month_start")
    histogram = (
        scored.filter("is_fraud IS NOT NULL")
        .groupBy(month, "fraud_score")
        .agg(
            count_if("is_fraud").alias("frauds"),
            count_if(~col("is_fraud")).alias("others"),
        )
    )
    # Scores are concentrated near 0, so bucket them on a log scale.
    score_bucket = expr("floor(100 * ln(greatest(fraud_score, 1e-12)))")
    labelled_count = expr("sum(frauds + others)")
    fraud_count = F.sum("frauds")
    mann_whitney_u = expr("sum(frauds * (running_total - others / 2))")
    return (
        with_running_total(
            histogram, ["month_start"], ["fraud_score"], score_bucket, "others"
        )
        .groupBy("month_start")
        .agg(
            labelled_count.alias("labelled_count"),
            fraud_count.alias("fraud_count"),
            ratio(fraud_count, labelled_count).alias("fraud_rate"),
            ratio(expr("sum(fraud_score * (frauds + others))"), labelled_count).alias(
                "average_score"
            ),
            ratio(ratio(mann_whitney_u, fraud_count), F.sum("others")).alias(
                "roc_area"
            ),
        )
    )


def _train_and_score_folder(
    spark: SparkSession, folder: str, cutoff: date
) -> tuple[Scorecard, DataFrame]:
    return train_and_score(
        open_dataset(spark, folder), cutoff, scratch_folder(spark, "fraud-model")
    )


def fraud_model_scores(
    spark: SparkSession,
    folder: str,
    cutoff: date = DEFAULT_CUTOFF,
    model_folder: str | None = None,
) -> DataFrame:
    """Train a model, save it in `model_folder`, and return the fraud score of every transaction from the cutoff on."""
    dataset = open_dataset(spark, folder)
    _, scored = train_and_score(
        dataset, cutoff, model_folder or dataset.new_version(*SAVED_MODELS)
    )
    return scored.select("transaction_id", "is_fraud", "fraud_score")


def fraud_review_budget_curve(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Report how much fraud the model catches when analysts can review only the top-scoring transactions."""
    dataset = open_dataset(spark, folder)
    model_folder = scratch_folder(spark, "fraud-model")
    _, scored = train_and_score(dataset, cutoff, model_folder, labelled_only=True)
    return review_curve(scored)


def fraud_score_explanations(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return up to three reasons for each transaction in the top 1% by fraud score."""
    return explain_top_scores(*_train_and_score_folder(spark, folder, cutoff))


def fraud_model_monitoring(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Report the fraud model's ROC AUC and calibration for each month after training, to show when to retrain."""
    _, scored = _train_and_score_folder(spark, folder, cutoff)
    return monthly_performance(scored)
