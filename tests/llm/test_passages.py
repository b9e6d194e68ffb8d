"""Test repeated passage detection against a brute-force count of every word n-gram."""

import random
from collections import Counter
from itertools import groupby

import pytest

from cardlake.llm.dedup.passages import drop_repeated_passages, repeated_passages
from tests.llm.corpus import (
    make_documents,
    sorted_rows,
    check_and_collect_rows,
    plain_words,
    generate_text,
    with_edge_case_rows,
)
from tests.support import collect_rows


def brute_force(rows, window):
    words_per_doc = [plain_words(text) for _, text in rows]
    ngrams_per_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in words_per_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, words_per_doc, ngrams_per_doc):
        removed_positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        spans = [
            list(span)
            for is_removed, span in groupby(
                range(len(words)), removed_positions.__contains__
            )
            if is_removed
        ]
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), [
            (span[0], len(span)) for span in spans
        ], remaining_words


def found(spark, rows, window):
    result = repeated_passages(
        make_documents(spark, rows, partitions=5), window
    ).collect()
    return sorted_rows(
        (*row[:3], [tuple(span) for span in row.spans], plain_words(row.text))
        for row in result
    )


def test_detects_passages_near_window_length_at_every_alignment(spark):
    texts = [generate_text("first", 40)]
    for offset in range(19):
        for length in (34, 35, 36, 60):
            passage = generate_text((offset, length), length)
            texts += [
                f"{generate_text((n, offset, length), prefix_length)} {passage} end{n}"
                for n, prefix_length in enumerate((offset, 7))
            ]
    repeated_text = generate_text("twice", 40)
    texts += [
        f"{repeated_text} between {repeated_text}",
        "echo " * 36,
        "once " * 35,
        generate_text("long", 60_000) + " " + repeated_text.upper(),
    ]
    rows = with_edge_case_rows(texts)
    assert found(spark, rows, 35) == sorted_rows(brute_force(rows, 35))


@pytest.mark.parametrize("window", [1, 8, 9])
def test_detects_overlapping_repeats_with_small_vocabulary(spark, window):
    rng = random.Random(window)
    rows = with_edge_case_rows(
        generate_text(i, rng.randrange(80), vocabulary=3) for i in range(80)
    )
    assert found(spark, rows, window) == sorted_rows(brute_force(rows, window))


@pytest.mark.parametrize("fan_out", [4096, 10], ids=["straight", "through regions"])
def test_handles_skew_from_frequent_passage(spark, monkeypatch, fan_out):
    monkeypatch.setattr("cardlake.llm.dedup.passages.BUCKET_TEXT_BYTES", 1000)
    monkeypatch.setattr("cardlake.llm.support.parcels.FAN_OUT", fan_out)
    frequent_passage = generate_text("hot", 50)
    rows = [
        (
            n,
            f"{generate_text(n, n % 23)} {frequent_passage if n % 3 == 0 else ''} {generate_text(-n, 20)}",
        )
        for n in range(1, 900)
    ]
    assert found(spark, rows, 35) == sorted_rows(brute_force(rows, 35))


def test_removal_preserves_remaining_whitespace_and_drops_emptied_documents(spark):
    rows = [
        (1, " Title\n\na b c\nrest  here\n"),
        (2, "intro\ta b  c\n"),
        (3, "a b c tail"),
        (4, "a\nb\nc"),
        (5, "  untouched\n\ntext "),
        (6, None),
        (None, ""),
    ]
    expected = [(1, " Title\n\nrest  here\n"), (2, "intro"), (3, "tail"), *rows[4:]]
    assert check_and_collect_rows(
        drop_repeated_passages(make_documents(spark, rows), window=3)
    ) == sorted_rows(expected)


def test_recomputes_n_chars_only_for_modified_texts(spark):
    docs = make_documents(
        spark, [(1, "a b c rést"), (2, "a b c d"), (3, "other")]
    ).selectExpr("*", "0 AS n_chars")
    assert collect_rows(
        drop_repeated_passages(docs, window=3), "doc_id", "n_chars"
    ) == [(1, 4), (2, 1), (3, 0)]


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_passages(make_documents(spark, [])).collect() == []
