"""Registry of queries by name. Each takes a SparkSession and a lake or snapshot folder, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardlake.detection.backtest import detection_rule_backtest
from cardlake.detection.breaches import common_purchase_points
from cardlake.detection.card_use import card_use_exceptions, rapid_location_change
from cardlake.detection.charges import (
    recurring_payments,
    refund_matching,
    repeated_charges,
)
from cardlake.detection.outliers import client_amount_outliers
from cardlake.detection.takeover import (
    card_testing_attacks,
    dormant_card_reactivation,
    fraud_episodes,
)
from cardlake.detection.velocity import card_velocity
from cardlake.graph.communities import card_merchant_communities
from cardlake.graph.exposure import fraud_exposure_distance
from cardlake.graph.groups import fraud_ring_components, linked_client_groups
from cardlake.graph.risk import merchant_risk_propagation
from cardlake.incremental.card_report import card_report_incremental
from cardlake.incremental.cards import (
    card_update_upsert,
    card_version_history,
    gold_point_in_time_cards,
)
from cardlake.incremental.gold import gold_month_refresh
from cardlake.incremental.labels import gold_label_upsert
from cardlake.incremental.transactions import (
    late_delivery_backfill,
    transaction_delivery_upsert,
)
from cardlake.models.anomalies import transaction_anomaly_scores
from cardlake.models.forecast import daily_volume_forecast
from cardlake.models.fraud import (
    fraud_model_monitoring,
    fraud_model_scores,
    fraud_review_budget_curve,
    fraud_score_explanations,
)
from cardlake.models.segments import customer_spend_clusters
from cardlake.plans.masking import salted_identifier_masking
from cardlake.quality.csv_files import csv_header_validation, csv_transaction_read
from cardlake.quality.expectations import silver_expectation_report
from cardlake.quality.keys import (
    duplicate_key_report,
    orphan_key_report,
    transaction_correction_report,
)
from cardlake.quality.label_files import fraud_label_validation
from cardlake.quality.monitoring import (
    delivery_volume_alerts,
    label_maturity_report,
    monthly_feed_drift,
)
from cardlake.quality.values import (
    mandatory_field_validation,
    rejected_value_report,
    type_standardisation_audit,
)
from cardlake.reports.cards import (
    card_cohort_activity,
    card_monthly_utilisation,
    card_security_exposure,
)
from cardlake.reports.customers import customer_segment_report, customer_spend_profile
from cardlake.reports.merchants import (
    merchant_category_fraud,
    merchant_directory,
    merchant_fraud_ranking,
    merchant_location_report,
)
from cardlake.reports.methods import monthly_fraud_trend, transaction_error_breakdown
from cardlake.sketches.distinct import (
    approx_merchant_reach,
    approx_rolling_active_clients,
)
from cardlake.sketches.frequent import approx_heavy_merchants
from cardlake.sketches.quantiles import approx_amount_quantiles
from cardlake.streaming.bursts import stream_card_bursts
from cardlake.streaming.daily_totals import stream_daily_totals
from cardlake.streaming.label_matching import stream_label_matching
from cardlake.streaming.layers import (
    stream_card_report,
    stream_gold_enrichment,
    stream_raw_to_silver,
)
from cardlake.streaming.limit_alerts import stream_credit_limit_alerts
from cardlake.streaming.scoring import stream_fraud_scoring
from cardlake.streaming.velocity_alerts import stream_velocity_alerts

Query = Callable[[SparkSession, str], DataFrame]

AREAS: dict[str, tuple[Query, ...]] = {
    "Incremental updates": (
        transaction_delivery_upsert,
        late_delivery_backfill,
        gold_label_upsert,
        card_report_incremental,
        card_update_upsert,
        card_version_history,
        gold_point_in_time_cards,
        gold_month_refresh,
    ),
    "Detection rules": (
        card_use_exceptions,
        card_velocity,
        rapid_location_change,
        repeated_charges,
        refund_matching,
        recurring_payments,
        client_amount_outliers,
        common_purchase_points,
        card_testing_attacks,
        dormant_card_reactivation,
        fraud_episodes,
        detection_rule_backtest,
    ),
    "Streams": (
        stream_raw_to_silver,
        stream_gold_enrichment,
        stream_card_report,
        stream_label_matching,
        stream_daily_totals,
        stream_velocity_alerts,
        stream_card_bursts,
        stream_credit_limit_alerts,
        stream_fraud_scoring,
    ),
    "Networks": (
        fraud_ring_components,
        linked_client_groups,
        fraud_exposure_distance,
        merchant_risk_propagation,
        card_merchant_communities,
    ),
    "Estimates": (
        approx_merchant_reach,
        approx_amount_quantiles,
        approx_heavy_merchants,
        approx_rolling_active_clients,
    ),
    "Models": (
        fraud_model_scores,
        fraud_review_budget_curve,
        transaction_anomaly_scores,
        customer_spend_clusters,
        daily_volume_forecast,
        fraud_score_explanations,
        fraud_model_monitoring,
    ),
}

QUERIES: dict[str, Query] = {
    query.__name__: query for area in AREAS.values() for query in area
}
