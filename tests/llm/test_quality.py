"""Test the quality ledger against reference metrics computed in plain Python."""

import re
from collections import Counter

from pyspark.sql.functions import col

from cardlake.llm.quality.ledger import (
    apply_policy,
    drop_low_quality,
    rule_ablations,
    build_rule_ledger,
)
from cardlake.llm.quality.rules import (
    BASE,
    RULE_BITS,
    RULES,
    STANDARD,
    STRICT,
    QualityPolicy,
)
from cardlake.sources.literals import create_local_df
from tests.llm.corpus import (
    make_documents,
    sorted_rows,
    check_and_collect_rows,
    plain_words,
    generate_text,
    with_edge_case_rows,
)
from tests.support import final_plan, collect_rows

WORDS = generate_text("clean", 60).split()
# One failing text per rule; the junk content and corrupt characters are synthetic test data.
FAILING_TEXTS = {
    "too_few_words": " ".join(WORDS[:9]),
    "repeated_phrases": " ".join(WORDS + WORDS[:8]),
    "echoed_words": " ".join(word for word in WORDS[:8] for _ in range(5)),
    "repeated_lines": " ".join(WORDS) + "\nend of it" * 4,
    "symbols": " | ".join(WORDS),
    "shouting": " ".join(WORDS).upper(),
    "exclamations": "! ".join(WORDS),
    "broken_encoding": "\ufffd ".join(WORDS),
    "hardly_letters": " ".join(f"({number}.5)" for number in range(30)),
    "short_words": " ".join("abcdefghijklmnop"),
    "long_words": " ".join(word * 4 for word in WORDS),
    "endless_word": generate_text("clean", 600) + " " + "x" * 1001,
    "digits": " ".join(f"{word[:5]}{number:07d}" for number, word in enumerate(WORDS)),
    "braces": "{} ".join(WORDS),
    "bullet_list": "\n".join(f"- {generate_text(line, 6)}" for line in range(12)),
    "teasers": "\n".join(f"{generate_text(line, 6)}... " for line in range(12)),
    "short_lines": "\n".join(WORDS),
}


def base_counts(text):
    words = plain_words(text)
    lines = [line for line in (text or "").split("\n") if plain_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_counts(spark):
    texts = [
        *FAILING_TEXTS.values(),
        *(generate_text(i, i, vocabulary=2) for i in range(40)),
    ]
    rows = with_edge_case_rows(
        [
            *texts,
            "a\n\n \n \na\na \r\na \r",
            "echo " * 50_000,
            generate_text("long", 50_000, vocabulary=12),
        ]
    )
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words".split()
    ledger_df = build_rule_ledger(make_documents(spark, rows)).select(*columns)
    assert sorted_rows(ledger_df.collect()) == sorted_rows(
        (doc_id, *base_counts(text)) for doc_id, text in rows
    )


def test_each_rule_sets_its_own_bit(spark):
    rows = [(RULE_BITS[name], FAILING_TEXTS[name]) for name in RULES] + [
        (0, " ".join(WORDS))
    ]
    for row in apply_policy(
        build_rule_ledger(make_documents(spark, rows)), STRICT
    ).collect():
        assert row.failures & row.doc_id == row.doc_id and row.kept == (row.doc_id == 0)
        assert row.failed_rules == ",".join(
            name for name, bit in RULE_BITS.items() if row.failures & bit
        )


def test_base_thresholds_are_exclusive(spark):
    word_lists = [WORDS[:9], WORDS[:10], WORDS[:45] + WORDS[:5], WORDS[:44] + WORDS[:5]]
    ledger_df = build_rule_ledger(
        make_documents(
            spark,
            [(doc_id, " ".join(words)) for doc_id, words in enumerate(word_lists)],
        )
    )
    assert collect_rows(apply_policy(ledger_df, BASE), "doc_id", "kept") == [
        (0, False),
        (1, True),
        (2, True),
        (3, False),
    ]


def test_standard_policy_tolerates_at_most_one_soft_rule_failure(spark):
    valid_rows = [
        (1, " ".join(WORDS)),
        (1, " ".join(WORDS)),
        (None, FAILING_TEXTS["braces"]),
    ]
    invalid_rows = [
        (2, "{}\n".join(WORDS)),
        (3, FAILING_TEXTS["shouting"]),
        (4, None),
        (5, ""),
    ]
    assert check_and_collect_rows(
        drop_low_quality(make_documents(spark, valid_rows + invalid_rows), STANDARD)
    ) == sorted_rows(valid_rows)


def test_ablations_count_marginal_rejections_per_rule(spark):
    few_words_bit, symbols_bit, digits_bit, braces_bit = (
        RULE_BITS[name] for name in ("too_few_words", "symbols", "digits", "braces")
    )
    rows = [
        (0, 50),
        (few_words_bit, 3),
        (few_words_bit, 4),
        (few_words_bit | symbols_bit, 5),
        (digits_bit, 20),
        (digits_bit | braces_bit, 30),
    ]
    policy = QualityPolicy(
        7, ("too_few_words", "symbols"), ("digits", "braces"), tolerance=1
    )
    ablations_df = rule_ablations(
        create_local_df(spark, rows, "failures bigint, n_words bigint"), [policy]
    )
    assert ablations_df.count() == len(RULES)
    assert collect_rows(ablations_df.filter("n_failed > 0")) == [
        (7, "braces", 1, 1, 30, "digits"),
        (7, "digits", 2, 1, 30, ""),
        (7, "symbols", 1, 0, 0, "too_few_words"),
        (7, "too_few_words", 3, 2, 7, ""),
    ]


def test_metrics_are_computed_once_without_python_udf_or_shuffle(spark):
    docs = spark.range(3).select(
        col("id").alias("doc_id"), col("id").cast("string").alias("text")
    )
    for plan in (
        final_plan(apply_policy(build_rule_ledger(docs)).filter("kept")),
        final_plan(drop_low_quality(docs)),
    ):
        assert plan.count("sort_array(transform(") == 1
        assert not re.search("Python|Arrow|Exchange", plan)


def test_empty_input_returns_no_rows(spark):
    assert rule_ablations(build_rule_ledger(make_documents(spark, []))).collect() == []
