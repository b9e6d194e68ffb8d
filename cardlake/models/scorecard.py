"""A logistic regression fraud model stored as a scorecard: an intercept, feature weights and a category table.

Spark ML fits the weights. Scoring is a plain SQL expression, so it runs unchanged on a stream, and
each feature's contribution to a score can be computed exactly.
"""

import json
import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    lit,
    log,
    posexplode,
    sort_array,
    struct,
)

from cardlake.models.features import FEATURES, feature_sql
from cardlake.operators.joins import join_dimension
from cardlake.sources import files
from cardlake.sources.tables import Table
from cardlake.workspace import materialised

# Pseudo-count of transactions used to smooth each category's fraud rate towards the overall rate.
_CATEGORY_PRIOR = 500
_REGULARISATION = 0.001
# Each iteration is a pass over the training data, and a tighter tolerance does not improve the ranking.
_TOLERANCE = 1e-3


def _category_table(spark: SparkSession, folder: str) -> Table:
    return Table(
        spark, files.join(folder, "categories"), "mcc int, category_log_odds double"
    )


def _weights_file(folder: str) -> str:
    return files.join(folder, "scorecard.json")


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


@dataclass(frozen=True)
class Scorecard:
    """A trained model. `means` holds the training-set feature means, the baseline for feature contributions."""

    categories: DataFrame
    intercept: float
    weights: dict[str, float]
    means: dict[str, float]

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        """Return whether `folder` holds a complete model. The weights file is written last."""
        return files.exists(spark, _weights_file(folder))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Scorecard":
        return cls(
            _category_table(spark, folder).read(),
            **json.loads(files.read_text(spark, _weights_file(folder))),
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add a non-null `fraud_score` between 0 and 1. Input must be prepared the same way as the training data."""
        terms = [
            f"{self.intercept}D",
            *[
                f"{weight}D * {feature_sql(name)}"
                for name, weight in self.weights.items()
            ],
        ]
        score = expr(f"1 / (1 + exp(-({' + '.join(terms)})))")
        return join_dimension(df, self.categories, ["mcc"]).withColumn(
            "fraud_score", score
        )

    def explain(self, scored: DataFrame, max_reasons: int) -> DataFrame:
        """Explode each scored row into its top feature contributions, in log-odds relative to the training means."""
        contributions = [
            struct(
                expr(
                    f"{weight}D * ({feature_sql(name)} - {self.means[name]}D) AS log_odds_added"
                ),
                expr(f"'{name}' AS feature"),
                lit(FEATURES[name].meaning).alias("meaning"),
                expr(f"{feature_sql(name)} AS feature_value"),
                expr(f"{self.means[name]}D AS typical_value"),
            )
            for name, weight in self.weights.items()
        ]
        top_contributions = F.slice(
            sort_array(array(*contributions), asc=False), 1, max_reasons
        )
        return (
            scored.select("*", posexplode(top_contributions).alias("_place", "_part"))
            .filter("_place = 0 OR _part.log_odds_added > 0")
            .select(
                *scored.columns, (col("_place") + 1).alias("reason_rank"), "_part.*"
            )
        )


def train_scorecard(labelled: DataFrame, features: Sequence[str], folder: str) -> None:
    """Fit a model on rows with a non-null `is_fraud` and save it. Single-class data produces a constant score."""
    spark = labelled.sparkSession
    train_df = labelled.filter("is_fraud IS NOT NULL")
    [(row_count, fraud_count)] = train_df.agg(
        count("*"), count_if("is_fraud")
    ).collect()
    base_rate = (fraud_count + 1) / (row_count + 2)

    smoothed_rate = (count_if("is_fraud") + _CATEGORY_PRIOR * base_rate) / (
        count("*") + _CATEGORY_PRIOR
    )
    categories = _category_table(spark, folder)
    log_odds = log(smoothed_rate / (1 - smoothed_rate)) - _logit(base_rate)
    categories.overwrite(
        train_df.groupBy("mcc").agg(log_odds.alias("category_log_odds"))
    )

    intercept, weights, means = (
        _logit(base_rate),
        [0.0] * len(features),
        [0.0] * len(features),
    )
    if 0 < fraud_count < row_count:
        intercept, weights, means = _fit(
            join_dimension(train_df, categories.read(), ["mcc"]), features
        )
    # Round off floating-point noise, which depends on the order in which partitions are summed.
    model_params = {
        "intercept": round(intercept, 6),
        "weights": {
            name: round(float(weight), 6) for name, weight in zip(features, weights)
        },
        "means": {name: round(mean, 6) for name, mean in zip(features, means)},
    }
    files.write_text(spark, _weights_file(folder), json.dumps(model_params, indent=2))
    logging.getLogger(__name__).info("saved the model in %s", folder)


def _fit(
    train_df: DataFrame, features: Sequence[str]
) -> tuple[float, Sequence[float], Sequence[float]]:
    feature_exprs = [f"{feature_sql(name)} AS {name}" for name in features]
    with materialised(
        train_df.selectExpr(*feature_exprs, "double(is_fraud) AS label")
    ) as features_df:
        [means] = features_df.selectExpr(
            *[f"avg({name})" for name in features]
        ).collect()
        vectors = features_df.select(
            array_to_vector(expr(f"array({', '.join(features)})")).alias("features"),
            "label",
        )
        model = LogisticRegression(regParam=_REGULARISATION, tol=_TOLERANCE).fit(
            vectors
        )
    return model.intercept, model.coefficients.toArray(), means
