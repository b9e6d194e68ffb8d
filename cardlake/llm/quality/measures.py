"""Text metrics for the quality rules, computed in a single expression with built-in Spark functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    coalesce,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from cardlake.llm.support.expressions import let

REPEAT_WINDOW = 5

# Counted after removing lowercase letters and whitespace, which leaves little to scan in typical prose.
_CHAR_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"[^\p{L}\p{M}]",
    "n_digits": r"\p{Nd}",
    "n_exclamations": "!",
    "n_braces": "[{}]",
    "n_broken_chars": r"[\p{Cc}\p{Co}\ufffd]",
}
_LINE_PATTERNS = {
    "n_bullet_lines": r"\A\s*+[-*•‣◦▪●]\s",
    "n_ellipsis_lines": r"(?:\.\.\.|…)\s*+\z",
}


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of text metrics. Words are split on ASCII whitespace, and blank lines are ignored."""
    words = regexp_extract_all(text, lit(r"\S+"), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    non_lowercase_chars = regexp_replace(
        regexp_replace(text, "[a-z ]+", ""), r"[\p{Ll}\s]+", ""
    )
    return let(
        words,
        lambda w: let(
            lines, lambda ln: let(non_lowercase_chars, lambda c: _counts(w, ln, c))
        ),
    )


def _counts(words: Column, lines: Column, non_lowercase_chars: Column) -> Column:
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "longest_word": coalesce(
            array_max(transform(words, lambda word: length(word))), lit(0)
        ),
        "n_echo_words": size(
            F.filter(words, lambda word, i: word == get(words, i - 1))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        **{
            name: _count_matching_lines(lines, pattern)
            for name, pattern in _LINE_PATTERNS.items()
        },
        **{
            name: regexp_count(non_lowercase_chars, lit(pattern))
            for name, pattern in _CHAR_PATTERNS.items()
        },
    }
    return struct(*[count.cast("bigint").alias(name) for name, count in counts.items()])


def _count_matching_lines(lines: Column, pattern: str) -> Column:
    return size(F.filter(lines, lambda line: line.rlike(pattern)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams of `REPEAT_WINDOW` words that occur at least twice in the text."""
    first_words = F.slice(words, 1, greatest(size(words) - REPEAT_WINDOW + 1, lit(0)))
    ngrams = transform(
        first_words,
        lambda _, i: concat_ws(
            " ", *[words[i + offset] for offset in range(REPEAT_WINDOW)]
        ),
    )

    def compute_coverage(ngrams: Column) -> Column:
        sorted_ngrams = sort_array(
            transform(
                ngrams, lambda ngram, i: struct(ngram.alias("words"), i.alias("at"))
            )
        )
        has_duplicates = size(array_distinct(ngrams)) < size(ngrams)
        return when(
            has_duplicates,
            let(let(sorted_ngrams, _repeated_window_starts), _count_covered_words),
        ).otherwise(0)

    return let(ngrams, compute_coverage)


def _repeated_window_starts(ordered: Column) -> Column:
    def is_duplicate(ngram: Column, i: Column) -> Column:
        return ngram["words"].isin(
            get(ordered, i - 1)["words"], get(ordered, i + 1)["words"]
        )

    return sort_array(F.filter(ordered, is_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    newly_covered = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW))
    )
    return aggregate(newly_covered, lit(0), lambda acc, count: acc + count)
