"""Quality rules, their bits in the ledger's failure bitmask, and the policies that filter on that bitmask."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, when

# Failure predicates over the text metrics. A rule's index is its bit in persisted ledgers, so add new rules at the end.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_few_words": lambda metrics: metrics.n_words < 10,
    "repeated_phrases": lambda metrics: 100 * metrics.n_repeat_words
    > 20 * metrics.n_words,
    "echoed_words": lambda metrics: 100 * metrics.n_echo_words > 40 * metrics.n_words,
    "repeated_lines": lambda metrics: 100 * metrics.n_dup_lines > 50 * metrics.n_lines,
    "symbols": lambda metrics: (100 * metrics.n_symbols > 10 * metrics.n_words)
    & (metrics.n_symbols > 3),
    "shouting": lambda metrics: 100 * metrics.n_capitals
    > 50 * (metrics.word_chars - metrics.n_non_letters),
    "exclamations": lambda metrics: 100 * metrics.n_exclamations > 40 * metrics.n_words,
    "broken_encoding": lambda metrics: 100 * metrics.n_broken_chars
    > 2 * metrics.word_chars,
    "hardly_letters": lambda metrics: 100 * metrics.n_non_letters
    > 75 * metrics.word_chars,
    "short_words": lambda metrics: metrics.word_chars < 2 * metrics.n_words,
    "long_words": lambda metrics: metrics.word_chars > 15 * metrics.n_words,
    "endless_word": lambda metrics: metrics.longest_word > 1000,
    "digits": lambda metrics: 100 * metrics.n_digits > 40 * metrics.word_chars,
    "braces": lambda metrics: 100 * metrics.n_braces > 5 * metrics.n_words,
    "bullet_list": lambda metrics: 100 * metrics.n_bullet_lines > 90 * metrics.n_lines,
    "teasers": lambda metrics: 100 * metrics.n_ellipsis_lines > 30 * metrics.n_lines,
    "short_lines": lambda metrics: metrics.n_words < 3 * metrics.n_lines,
}
RULE_BITS = {name: 1 << i for i, name in enumerate(RULES)}


def failure_bits(measured: Column) -> Column:
    """Evaluate each rule once and return a bitmask of the failed rules."""
    return sum(
        when(predicate(measured), RULE_BITS[name]).otherwise(0).cast("bigint")
        for name, predicate in RULES.items()
    )


def rule_mask(names: Iterable[str]) -> int:
    return sum(RULE_BITS[name] for name in set(names))


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects a document that fails any `fatal` rule or more than `tolerance` of the `suspect` rules."""

    version: int
    fatal: tuple[str, ...]
    suspect: tuple[str, ...] = ()
    tolerance: int = 0

    def keeps(self, failures: Column) -> Column:
        n_suspect_failures = bit_count(failures.bitwiseAND(rule_mask(self.suspect)))
        return (failures.bitwiseAND(rule_mask(self.fatal)) == 0) & (
            n_suspect_failures <= self.tolerance
        )


_JUNK_RULES = (
    "echoed_words",
    "repeated_lines",
    "symbols",
    "shouting",
    "exclamations",
    "broken_encoding",
    "hardly_letters",
)
_SUSPECT_RULES = (
    "short_words",
    "long_words",
    "endless_word",
    "digits",
    "braces",
    "bullet_list",
    "teasers",
    "short_lines",
)

BASE = QualityPolicy(1, ("too_few_words", "repeated_phrases"))
STANDARD = QualityPolicy(2, BASE.fatal + _JUNK_RULES, _SUSPECT_RULES, tolerance=1)
STRICT = QualityPolicy(3, STANDARD.fatal + _SUSPECT_RULES)
POLICIES = (BASE, STANDARD, STRICT)
