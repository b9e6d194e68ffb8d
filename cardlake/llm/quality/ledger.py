"""Record every rule's result for every document in a ledger, then use it to apply and compare policies.

The text is read only once, to build the ledger. Changing a policy or measuring a rule's impact then needs
only bitwise operations on one integer column. This module uses only built-in Spark functions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bitwise_not,
    col,
    concat_ws,
    count,
    explode,
    inline,
    lit,
    struct,
    when,
)

from cardlake.llm.quality.measures import compute_text_metrics
from cardlake.llm.quality.rules import (
    RULE_BITS,
    POLICIES,
    STANDARD,
    QualityPolicy,
    failure_bits,
)
from cardlake.llm.support.expressions import let
from cardlake.llm.support.steps import sanitize_text


def build_rule_ledger(docs: DataFrame) -> DataFrame:
    """Return doc_id, the text metrics and `failures` (a bitmask of failed rules) per document.

    Persist the result for reuse. Null and empty text both have all-zero metrics and fail `too_few_words`.
    Each input row produces one output row regardless of its id. Other columns are ignored, and empty input
    returns no rows.
    """
    metrics = docs.select(
        "doc_id",
        explode(array(compute_text_metrics(sanitize_text()))).alias("measured"),
    )
    return metrics.select(
        "doc_id", "measured.*", failure_bits(col("measured")).alias("failures")
    )


def apply_policy(ledger: DataFrame, policy: QualityPolicy = STANDARD) -> DataFrame:
    """Add `kept`, `policy_version` and `failed_rules` (comma-separated rule names) to a ledger."""
    failures = col("failures")
    return ledger.withColumns(
        {
            "kept": policy.keeps(failures),
            "policy_version": lit(policy.version),
            "failed_rules": _failed_rule_names(failures),
        }
    )


def drop_low_quality(docs: DataFrame, policy: QualityPolicy = STANDARD) -> DataFrame:
    """Filter `docs` to the rows that pass the policy, preserving all columns. Requires no shuffle."""
    return docs.filter(
        let(let(compute_text_metrics(sanitize_text()), failure_bits), policy.keeps)
    )


def rule_ablations(
    ledger: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Measure the effect of removing each rule from each policy. An empty ledger returns no rows.

    Columns: policy_version, rule, n_failed, n_recovered and words_recovered (the additional documents and words
    the policy would keep without the rule), and implied_rules (other rules that fail whenever this one does).
    """
    mask_counts = ledger.groupBy("failures").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    failures, bit = col("failures"), col("bit")
    rules = array(
        *[
            struct(lit(name).alias("rule"), lit(value).alias("bit"))
            for name, value in RULE_BITS.items()
        ]
    )
    other_failures = failures.bitwiseAND(bitwise_not(bit))

    def evaluate_ablation(policy: QualityPolicy) -> Column:
        is_recovered = policy.keeps(other_failures) & ~policy.keeps(failures)
        return struct(
            lit(policy.version).alias("policy_version"), is_recovered.alias("back")
        )

    outcomes = mask_counts.select("*", inline(rules)).select(
        "*", inline(array(*map(evaluate_ablation, policies)))
    )
    failed = failures.bitwiseAND(bit) != 0
    return outcomes.groupBy("policy_version", "rule").agg(
        F.sum(when(failed, col("documents")).otherwise(0)).alias("n_failed"),
        F.sum(when(col("back"), col("documents")).otherwise(0)).alias("n_recovered"),
        F.sum(when(col("back"), col("words")).otherwise(0)).alias("words_recovered"),
        _failed_rule_names(bit_and(when(failed, other_failures))).alias(
            "implied_rules"
        ),
    )


def _failed_rule_names(failures: Column) -> Column:
    return concat_ws(
        ",",
        *[when(failures.bitwiseAND(bit) != 0, name) for name, bit in RULE_BITS.items()]
    )
