"""Tests for model accuracy on held-out data, with metrics checked against brute-force calculations."""

import math
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest

from cardlake.dataset import Snapshot
from cardlake.incremental.batches import DEFAULT_CUTOFF
from cardlake.layers.feeds import CARDS, USERS
from cardlake.models import fraud
from cardlake.models.anomalies import transaction_anomaly_scores
from cardlake.models.features import FEATURES, TRANSACTION_COLUMNS, with_context
from cardlake.models.forecast import (
    backtest_forecast,
    daily_counts,
    daily_volume_forecast,
)
from cardlake.models.scorecard import Scorecard
from cardlake.models.segments import cluster_clients, customer_spend_clusters
from cardlake.queries import QUERIES
from cardlake.sources.literals import create_local_df
from cardlake.streaming.scoring import stream_fraud_scoring
from cardlake.workspace import scratch_folder
from tests.samples import documents, label_text, transaction, write_snapshot
from tests.support import (
    collect_rows,
    run_queries_concurrently,
    sample_folder,
    run_reference_statement,
    collect_values,
)


def roc_area(df: pd.DataFrame, score_column: str) -> float:
    labelled = df.dropna(subset="is_fraud")
    fraud_ranks = labelled[score_column].rank()[labelled.is_fraud.astype(bool)]
    return (fraud_ranks.mean() - (len(fraud_ranks) + 1) / 2) / (
        len(labelled) - len(fraud_ranks)
    )


@pytest.fixture(scope="module")
def sample():
    return sample_folder("sf0.01")


@pytest.fixture(scope="module")
def truth(sample):
    return run_reference_statement(sample, "labelled_transactions").to_pandas()


@pytest.fixture(scope="module")
def trained(spark, sample):
    return fraud.train_and_score(
        Snapshot(spark, sample), DEFAULT_CUTOFF, scratch_folder(spark, "model")
    )


def test_fraud_model_meets_auc_and_recall_thresholds_on_holdout(trained, truth):
    _, scored_df = trained
    scores = (
        scored_df.select("transaction_id", "is_fraud", "fraud_score")
        .toArrow()
        .to_pandas()
    )
    assert sorted(scores.transaction_id) == sorted(
        truth.transaction_id[truth.transaction_date >= DEFAULT_CUTOFF]
    )
    assert scores.fraud_score.between(0, 1).all()
    assert roc_area(scores, "fraud_score") >= 0.8
    assert (
        dict(
            collect_rows(
                fraud.review_curve(scored_df), "review_percent", "review_recall"
            )
        )[20]
        >= 0.5
    )


def test_explanations_rank_feature_contributions_for_top_scores(trained):
    model, scored_df = trained
    scores = collect_values(scored_df, "fraud_score")
    reasons = (
        fraud.explain_top_scores(model, scored_df)
        .toArrow()
        .to_pandas()
        .sort_values(["score_rank", "reason_rank"])
    )
    assert (
        list(reasons.fraud_score[reasons.reason_rank == 1])
        == scores[::-1][: math.ceil(len(scores) / 100)]
    )
    assert set(reasons.feature) <= set(FEATURES)
    contributions = reasons.feature.map(model.weights) * (
        reasons.feature_value - reasons.typical_value
    )
    assert list(reasons.log_odds_added) == pytest.approx(list(contributions))
    assert reasons.groupby(
        "transaction_id"
    ).log_odds_added.is_monotonic_decreasing.all()


def test_independent_training_runs_are_consistent_on_edge_case_data(
    spark, odd_snapshot, odd_transactions
):
    query_names = (
        "fraud_model_scores",
        "fraud_review_budget_curve",
        "fraud_score_explanations",
        "fraud_model_monitoring",
    )
    results = run_queries_concurrently(
        spark, odd_snapshot, {name: QUERIES[name] for name in query_names}
    )
    scores, curve, reasons, monthly_metrics = (
        results[name].result().to_pandas() for name in query_names
    )
    assert len(scores) == sum(
        row["transaction_date"] >= DEFAULT_CUTOFF for row in odd_transactions
    )
    assert scores.fraud_score.between(0, 1).all()

    ranked = scores.sort_values(
        ["fraud_score", "transaction_id"], ascending=[False, True]
    )
    labels = list(ranked.is_fraud.dropna())
    assert list(curve.fraud_caught) == [
        sum(labels[:count]) for count in curve.reviewed_count
    ]
    assert set(reasons.transaction_id) == set(
        ranked.transaction_id[: math.ceil(len(ranked) / 100)]
    )
    assert (
        monthly_metrics.labelled_count.sum(),
        monthly_metrics.fraud_count.sum(),
    ) == (len(labels), sum(labels))


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path_factory):
    rows = [
        transaction(
            id=str(n), date=f"2023-{1 + n // 4}", amount=str(n % 4 * 90), card_id="5"
        )
        for n in range(40)
    ]

    def compute_scores(holdout_label: str) -> list[tuple]:
        labels = {
            n: holdout_label if n >= 24 else "Yes" if n % 4 == 3 else "No"
            for n in range(40)
        }
        folder = tmp_path_factory.mktemp("labels")
        snapshot = write_snapshot(
            folder, transactions=rows, label_files=documents(label_text(labels))
        )
        return collect_rows(
            fraud.fraud_model_scores(spark, snapshot), "transaction_id", "fraud_score"
        )

    assert len({score for _, score in compute_scores("No")}) > 1
    assert compute_scores("No") == compute_scores("Yes")


def test_single_class_training_produces_constant_scores(spark, tmp_path):
    rows = [
        transaction(id=str(n), date=f"2023-{n}", amount=str(n), mcc=str(n % 3))
        for n in range(1, 13)
    ]
    snapshot = write_snapshot(
        tmp_path,
        transactions=rows,
        label_files=documents(label_text({1: "No", 2: "No"})),
    )
    [score] = set(
        collect_values(fraud.fraud_model_scores(spark, snapshot), "fraud_score")
    )
    assert 0 < score < 1


def test_review_curve_and_monthly_auc_with_tied_scores(spark):
    rng = random.Random(6)
    rows = [
        (
            n,
            date(2023, 1 + n % 2, 5),
            rng.choice([True, False, None]),
            rng.randrange(9) / 8,
        )
        for n in range(333)
    ]
    schema = "transaction_id bigint, transaction_date date, is_fraud boolean, fraud_score double"
    scored_df = create_local_df(spark, rows, schema)
    labels = [
        label
        for *_, label, _ in sorted(rows, key=lambda row: (-row[3], row[0]))
        if label is not None
    ]
    budgets = [
        (percent, math.ceil(len(labels) * percent / 100))
        for percent in fraud.REVIEW_PERCENTS
    ]
    assert [row[:4] for row in collect_rows(fraud.review_curve(scored_df))] == [
        (percent, count, sum(labels), sum(labels[:count])) for percent, count in budgets
    ]
    monthly_groups = scored_df.toArrow().to_pandas().groupby("transaction_date")
    assert collect_rows(
        fraud.monthly_performance(scored_df), "month_start", "roc_area"
    ) == [
        (day.replace(day=1), pytest.approx(roc_area(group, "fraud_score")))
        for day, group in monthly_groups
    ]


def test_streaming_scores_match_batch_scores_from_saved_model(spark, sample, tmp_path):
    streamed_df = stream_fraud_scoring(spark, sample, model_folder=str(tmp_path))
    snapshot = Snapshot(spark, sample)
    holdout_df = snapshot.labelled(*TRANSACTION_COLUMNS).where(
        f"transaction_date >= '{DEFAULT_CUTOFF}'"
    )
    scored_df = Scorecard.load(spark, str(tmp_path)).score(
        with_context(holdout_df, snapshot.silver(CARDS), snapshot.silver(USERS))
    )
    batch_scores = scored_df.toArrow().to_pandas()
    expected = sorted(
        zip(batch_scores.transaction_id, batch_scores.card_id, batch_scores.fraud_score)
    )
    assert collect_rows(streamed_df) == expected
    assert roc_area(batch_scores, "fraud_score") >= 0.7


def test_anomaly_scores_detect_fraud_without_labels(spark, sample, truth):
    scores = transaction_anomaly_scores(spark, sample).toArrow().to_pandas()
    assert roc_area(scores.merge(truth, on="transaction_id"), "anomaly_score") >= 0.7


def test_anomaly_model_scores_all_edge_case_rows_and_flags_top_one_percent(
    spark, odd_snapshot, odd_transactions
):
    scores = collect_rows(
        transaction_anomaly_scores(spark, odd_snapshot),
        "-anomaly_score",
        "transaction_id",
        "flagged",
    )
    num_flagged = math.ceil(len(odd_transactions) / 100)
    assert [flagged for *_, flagged in scores] == [
        rank < num_flagged for rank in range(len(odd_transactions))
    ]
    assert all(math.isfinite(score) for score, *_ in scores)


def test_clusters_are_compact_and_assign_clients_to_nearest_centroid(
    spark, sample, truth
):
    clients = (
        customer_spend_clusters(spark, sample)
        .toArrow()
        .to_pandas()
        .sort_values("client_id")
    )
    by_client = truth.assign(
        value=truth.amount.abs().astype(float), online=~truth.is_card_present
    ).groupby("client_id")
    features = np.column_stack(
        [by_client.size(), by_client.value.mean(), by_client.online.mean()]
    )
    assert clients[
        ["transaction_count", "average_value", "online_share"]
    ].to_numpy() == pytest.approx(features)

    points = np.column_stack([np.log1p(features[:, :2]), features[:, 2]])
    points, cluster_ids = (points - points.mean(axis=0)) / points.std(
        axis=0
    ), clients.cluster_id.to_numpy()
    centroids = np.array(
        [points[cluster_ids == cluster].mean(axis=0) for cluster in range(5)]
    )
    nearest_cluster_ids = (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (nearest_cluster_ids == cluster_ids).mean() >= 0.95
    assert ((points - centroids[cluster_ids]) ** 2).sum() <= 0.55 * (points**2).sum()


def test_identical_clients_share_one_cluster(spark):
    features_df = spark.range(3).selectExpr(
        "id", "2 AS transaction_count", "0.1D AS average_value", "0D AS online_share"
    )
    assert collect_values(cluster_clients(features_df), "cluster_id") == [0, 0, 0]


def test_forecast_outperforms_mean_baseline_on_holdout(spark, sample, truth):
    forecast = daily_volume_forecast(spark, sample).toArrow().to_pandas()
    counts = truth.groupby(["transaction_method", "transaction_date"]).size()
    forecast_keys = list(zip(forecast.transaction_method, forecast.forecast_date))
    assert len(set(forecast_keys)) == 3 * 28
    assert list(forecast.actual_count) == [counts.get(key, 0) for key in forecast_keys]
    errors = (
        forecast[["forecast_count", "baseline_count"]]
        .sub(forecast.actual_count, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_count <= 0.95 * errors.baseline_count


def test_forecast_ignores_holdout_counts_and_treats_missing_days_as_zero(spark):
    def run_backtest(*day_offsets: int) -> list[tuple]:
        rows = [("any", date.fromordinal(738_000 + offset)) for offset in day_offsets]
        counts_df = daily_counts(
            create_local_df(
                spark, rows, "transaction_method string, transaction_date date"
            )
        )
        return collect_rows(
            backtest_forecast(counts_df),
            "forecast_date",
            "baseline_count",
            "forecast_count",
        )

    sparse_holdout_forecast = run_backtest(0, 0, 3, 37)
    assert sparse_holdout_forecast == run_backtest(0, 0, 3, 10, 10, 20, 37)
    assert [baseline for _, baseline, _ in sparse_holdout_forecast] == [0.3] * 28
