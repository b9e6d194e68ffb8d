"""Test benchmark overlap against a brute-force comparison of every document offset with every item offset."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardlake.llm.decontamination.leaks import benchmark_overlap, drop_contaminated
from cardlake.llm.decontamination.suffix_array import END_OF_DOCUMENT, sorted_suffixes
from cardlake.sources.literals import create_local_df
from tests.llm.corpus import (
    make_documents,
    folded_words,
    sorted_rows,
    check_and_collect_rows,
    generate_text,
    with_edge_case_rows,
)
from tests.support import final_plan


def common_prefix_length(left, right):
    return next(
        (i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]),
        min(len(left), len(right)),
    )


def brute_force(rows, items, window):
    for doc_id, text in rows:
        words, matched_positions, longest_matches = folded_words(text), set(), []
        for item_id, item_text in dict.fromkeys(items):
            item_words = folded_words(item_text)
            min_length = min(window, len(item_words))
            matches = [
                (-length, start, item_start)
                for start in range(len(words))
                if words[start] in item_words
                for item_start in range(len(item_words))
                if (
                    length := common_prefix_length(
                        words[start : start + len(item_words)], item_words[item_start:]
                    )
                )
                >= min_length
            ]
            matched_positions.update(
                i
                for neg_length, start, _ in matches
                for i in range(start, start - neg_length)
            )
            if matches:
                neg_length, start, item_start = min(matches)
                longest_matches.append(
                    (
                        None if item_id is None else str(item_id),
                        item_start,
                        start,
                        -neg_length,
                    )
                )
        yield doc_id, len(words), len(matched_positions), sorted(
            {match[0] for match in longest_matches} - {None}
        ), sorted_rows(longest_matches)


def make_benchmark(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string")


def found(spark, rows, items, **options):
    result = benchmark_overlap(
        make_documents(spark, rows), make_benchmark(spark, items), **options
    ).collect()
    return sorted_rows((*row[:4], sorted_rows(row.matches)) for row in result)


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([END_OF_DOCUMENT, 1, 1, 1, 1, 2, 1 << 25]), max_size=200)
)
def test_suffixes_are_sorted_up_to_document_boundary(tokens):
    tokens = [*tokens, END_OF_DOCUMENT]
    sort_keys = [
        (token, i * (token == END_OF_DOCUMENT)) for i, token in enumerate(tokens)
    ]
    assert sorted_suffixes(np.array(tokens)).tolist() == sorted(
        range(len(tokens)), key=lambda i: sort_keys[i:]
    )


def test_overlap_ignores_case_and_punctuation(spark):
    question = generate_text("question", 30).replace("é", "e")
    words = question.split()
    items = [
        (10, question),
        (9, "Short item!"),
        (9, "one"),
        (3, None),
        (4, "?!"),
        (None, generate_text("no id", 12)),
    ]
    texts = [
        f"{generate_text(1, 20)} {', '.join(words[5:20]).upper()}. {generate_text(2, 9)} {' '.join(words[:10])}",
        " ".join(words[:9]),
        " ".join(words[9:18]),
        "a SHORT-item and a short thing " + question,
        generate_text("long", 50_000) + " " + " ".join(words[20:]),
    ]
    rows = with_edge_case_rows(texts)
    assert found(spark, rows, [*items, items[0]]) == sorted_rows(
        brute_force(rows, items, 10)
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_dense_overlaps_match_brute_force_across_block_sizes(spark, block_bytes):
    items = [
        (i, generate_text(f"item {i}", 3 + i, vocabulary=3)) for i in range(15)
    ] + [(20, "ka " * 20)]
    rows = with_edge_case_rows(
        [*(generate_text(i, 2 * i, vocabulary=3) for i in range(40)), "ka " * 300]
    )
    assert found(spark, rows, items, window=6, block_bytes=block_bytes) == sorted_rows(
        brute_force(rows, items, 6)
    )


def test_drops_only_contaminated_rows_without_shuffle(spark):
    item_text = generate_text("item", 15)
    clean_rows = with_edge_case_rows([generate_text(1, 40)])
    docs = make_documents(spark, [*clean_rows, (99, f"So: {item_text}?")])
    benchmark_df = make_benchmark(spark, [(1, item_text)])
    assert check_and_collect_rows(drop_contaminated(docs, benchmark_df)) == sorted_rows(
        clean_rows
    )
    plan = final_plan(
        drop_contaminated(
            spark.range(5).selectExpr("id AS doc_id", "string(id) AS text"),
            benchmark_df,
        )
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_empty_tables(spark):
    assert found(spark, [(1, "a b")], []) == [(1, 2, 0, [], [])]
    assert found(spark, [], [(1, "a b")]) == []
