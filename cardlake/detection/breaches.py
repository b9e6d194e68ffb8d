"""Common point of purchase analysis to find merchants where card data may have been stolen."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_micros, when

from cardlake.dataset import open_dataset
from cardlake.functions.dates import to_micros, utc_date
from cardlake.functions.measures import ratio
from cardlake.operators.joins import join_dimension

_TIME = "transaction_timestamp"


def find_common_purchase_points(
    transactions: DataFrame,
    lookback: timedelta = timedelta(days=30),
    min_victim_cards: int = 2,
) -> DataFrame:
    """Find merchants where at least `min_victim_cards` cards were used within `lookback` before their first fraud."""
    first_frauds = (
        transactions.filter("is_fraud")
        .groupBy("card_id")
        .agg(F.min(_TIME).alias("first_fraud"))
    )
    lead_time_micros = unix_micros("first_fraud") - unix_micros(_TIME)
    exposure_date = when(
        lead_time_micros.between(1, to_micros(lookback)), utc_date(_TIME)
    )
    return (
        join_dimension(
            transactions.filter("merchant_id IS NOT NULL"), first_frauds, ["card_id"]
        )
        .groupBy("merchant_id", "card_id")
        .agg(
            F.min(exposure_date).alias("first_exposure"),
            F.max(exposure_date).alias("last_exposure"),
        )
        .groupBy("merchant_id")
        .agg(
            count("first_exposure").alias("victim_cards"),
            count("*").alias("all_cards"),
            ratio(count("first_exposure"), count("*")).alias("victim_share"),
            F.min("first_exposure").alias("first_exposure_date"),
            F.max("last_exposure").alias("last_exposure_date"),
        )
        .filter(col("victim_cards") >= min_victim_cards)
    )


def common_purchase_points(spark: SparkSession, folder: str) -> DataFrame:
    """Report merchants where multiple cards were used shortly before their first fraud, a sign of a data breach."""
    return find_common_purchase_points(
        open_dataset(spark, folder).labelled("card_id", _TIME, "merchant_id")
    )
