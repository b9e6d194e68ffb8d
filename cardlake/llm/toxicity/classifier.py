"""Train a linear toxicity classifier on probabilistic labels from weak supervision, and score texts with it.

1. Lexicons mined from labelled documents, if any, are added to the hand-written labelling functions (LFs).
2. Every LF is applied to every document, and the label model is fitted to the counts of each vote pattern.
3. A logistic regression learns the label model's posteriors from term counts, generalising beyond the LFs.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, xxhash64

from cardlake.llm.support.arrays import to_list_array
from cardlake.llm.support.steps import row_key, stored, sanitize_text
from cardlake.llm.support.tasks import apply_text_udf
from cardlake.llm.toxicity.label_model import LabelModel
from cardlake.llm.toxicity.terms import count_terms, select_toxic_terms
from cardlake.llm.toxicity.voters import (
    LEXICONS,
    PATTERNS,
    LabellingFunctions,
    mine_lexicons,
)
from cardlake.operators.joins import join_dimension

_MIN_LIFT = 4
_REGULARISATION = 0.5


@dataclass
class Features:
    """Log-scaled text features: word count, match count per lexicon, and frequency of each term."""

    voters: LabellingFunctions
    terms: pa.Array

    def matrix(self, texts: pa.Array) -> np.ndarray:
        term_counts = count_terms(texts, self.terms)
        term_features = np.zeros((len(texts), len(self.terms)), np.float32)
        term_features[term_counts.text, term_counts.term] = np.log1p(term_counts.uses)
        totals = np.log1p(
            np.column_stack(
                [term_counts.n_words, self.voters.lexicon_uses(term_counts)]
            ),
            dtype=np.float32,
        )
        return np.column_stack([totals, term_features])

    def column(self, texts: pa.Array) -> pa.Array:
        matrix = self.matrix(texts)
        return to_list_array(matrix.ravel(), np.full(*matrix.shape))


@dataclass
class ToxicityModel:
    """A trained classifier and the label model that generated its training labels."""

    features: Features
    weights: np.ndarray
    intercept: float
    label_model: LabelModel

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and a toxicity `score` in [0, 1] for each row.

        The score depends only on the row's full text. Null text is treated as empty.
        """
        return docs.select(
            "doc_id",
            apply_text_udf(
                docs.sparkSession, sanitize_text(), self._scores, "double"
            ).alias("score"),
        )

    def _scores(self, texts: pa.Array) -> pa.Array:
        margins = (
            np.einsum("tf,f->t", self.features.matrix(texts), self.weights)
            + self.intercept
        )
        return pa.array(np.exp(-np.logaddexp(0, -margins)))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    lexicons: Mapping[str, Sequence[str]] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    examples_per_class: int = 5000,
    n_terms: int = 1000,
) -> ToxicityModel:
    """Train on `docs` (doc_id, text) and `labels` (doc_id, toxic). Labels may be sparse or empty.

    The lexicons and the regression are each fitted on at most `examples_per_class` documents per class, sampled
    by hash, and use at most `n_terms` learned terms. The label model is fitted on all documents. Null labels and
    labels without an id are ignored, and conflicting labels resolve to toxic. Null text is treated as empty,
    training examples are deduplicated, and other columns are ignored. If `docs` is empty, all scores are 0.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", row_key().alias("key"), sanitize_text().alias("text"))
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("double").alias("toxic")
    ).dropna()
    gold_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    gold_labels = stored(
        gold_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    mined_lexicons = mine_lexicons(
        _sample_examples(texts, gold_labels, "doc_id", examples_per_class), n_terms
    )
    lfs = LabellingFunctions({**lexicons, **mined_lexicons}, patterns)

    votes = texts.select(
        "doc_id",
        "key",
        apply_text_udf(spark, col("text"), lfs.ballots, "bigint").alias("ballot"),
    )
    votes = stored(join_dimension(votes, gold_labels, ["doc_id"]))
    label_model = _fit_label_model(votes, len(lfs.names))
    soft_labels = votes.select(
        "key", coalesce("toxic", _posterior(label_model, col("ballot"))).alias("toxic")
    )
    examples = _sample_examples(
        texts, stored(soft_labels.distinct()), "key", examples_per_class
    )

    terms = dict.fromkeys(
        [*lfs.terms, *select_toxic_terms(examples, _MIN_LIFT, n_terms)]
    )
    features = Features(lfs, pa.array(list(terms), pa.string()))
    return ToxicityModel(features, *_fit_regression(examples, features), label_model)


def _sample_examples(
    texts: DataFrame, labels: DataFrame, key: str, max_per_class: int
) -> DataFrame:
    """Sample up to `max_per_class` labels per class (split at 0.5) and return (text, toxic), deduplicated by text."""
    toxic, clean = (
        labels.filter(condition).orderBy(xxhash64(key), key).limit(max_per_class)
        for condition in ("toxic >= 0.5", "toxic < 0.5")
    )
    sampled = texts.join(broadcast(stored(toxic.union(clean))), key)
    deduplicated = sampled.groupBy(key).agg(
        F.min("text").alias("text"), F.max("toxic").alias("toxic")
    )
    return stored(deduplicated.groupBy("text").agg(F.max("toxic").alias("toxic")))


def _unpack_votes(vote_masks: np.ndarray, n_lfs: int) -> np.ndarray:
    return vote_masks[:, None] >> np.arange(n_lfs) & 1


def _fit_label_model(votes: DataFrame, n_lfs: int) -> LabelModel:
    """Fit the label model on the counts of each vote pattern.

    Only distinct patterns are collected to the driver. Their number is bounded by the LFs, not the corpus size.
    """
    pattern_counts = votes.groupBy("ballot", "toxic").count().toArrow()
    pattern_counts = pattern_counts.sort_by(
        [("ballot", "ascending"), ("toxic", "ascending")]
    )
    vote_masks, labels, counts = (
        column.to_numpy() for column in pattern_counts.columns
    )
    return LabelModel.fit(_unpack_votes(vote_masks, n_lfs), counts, labels)


def _posterior(model: LabelModel, vote_mask: Column) -> Column:
    def posterior(vote_masks: pa.Array) -> pa.Array:
        return pa.array(
            model.posterior(_unpack_votes(vote_masks.to_numpy(), len(model.parents)))
        )

    return arrow_udf(posterior, "double")(vote_mask)


def _fit_regression(
    examples: DataFrame, features: Features
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression and return its weights and intercept.

    Each soft label is expanded into a toxic row and a clean row, weighted by their probabilities.
    """
    if not (n_examples := examples.count()):
        return np.zeros(features.matrix(pa.array([""])).shape[1]), -np.inf
    features_col = apply_text_udf(
        examples.sparkSession, col("text"), features.column, "array<float>"
    )
    feature_rows = stored(examples.select("toxic", features_col.alias("values")))
    weighted_rows = feature_rows.select(
        array_to_vector("values").alias("features"), "toxic"
    ).selectExpr("features", "stack(2, 1d, toxic, 0d, 1 - toxic) AS (label, weight)")
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=_REGULARISATION / n_examples,
        standardization=False,
        tol=1e-4,
    )
    model = estimator.fit(weighted_rows)
    return model.coefficients.toArray(), model.intercept
