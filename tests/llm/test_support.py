"""Tests for word splitting, tokenization and the helpers for materialized pipeline steps."""

import json
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from cardlake.llm.support.arrays import slice_by_size
from cardlake.llm.support.expressions import prefix_scan
from cardlake.llm.support.steps import row_key, stored, sanitize_text, with_offsets
from cardlake.llm.support.tokenizing import (
    CachingEncoder,
    supports_piecewise_encoding,
    get_tokenizer_path,
)
from cardlake.llm.support.words import ALPHANUMERIC, VERBATIM, Words, rolling_hashes
from cardlake.sources.literals import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, folded_words, plain_words, generate_text
from tests.support import collect_rows

FRAGMENTS = [*" \n\t.,'sA1é!\x00\x1c\x7f\x85\xa0\u0301\u1680\u2028\u3000\ufeffΣ語"]
FRAGMENTS += [*"ÉßÿЯ×#)", ".\n", "\nB", "  ", "'ll", "word", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=5,
)
TOKENIZERS = ("byte_bpe_50k.json", "word_bpe_49k.json")


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_splitting_matches_reference_regexes(texts):
    for mode, split in ((VERBATIM, plain_words), (ALPHANUMERIC, folded_words)):
        words = Words.of(pa.array(["cut off", *texts])[1:], mode)
        word_ids, vocabulary = words.numbered()
        expected = [word for text in texts for word in split(text)]
        assert vocabulary.take(word_ids).to_pylist() == expected
        assert words.counts.tolist() == [len(split(text)) for text in texts]
        assert (
            len(set(zip(words.hashes().tolist(), expected)))
            == len(set(words.hashes()))
            == len(set(expected))
        )


def test_long_word_hash_depends_on_every_character():
    variants = ["x" * i + "y" + "x" * (99 - i) for i in range(100)] + [
        "x" * length for length in range(1, 100)
    ]
    assert len(set(Words.of(pa.array(variants), VERBATIM).hashes())) == len(variants)


@pytest.mark.parametrize("length", [1, 2, 5, 18, 35])
def test_rolling_hashes_match_iff_windows_match(length):
    values = (np.random.default_rng(0).random(3000) < 0.08).astype(np.uint64)
    windows = [
        tuple(values[start : start + length])
        for start in range(len(values) - length + 1)
    ]
    hashes = rolling_hashes(values, length).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_slice_by_size_keeps_all_items_and_splits_after_oversized_item():
    assert list(slice_by_size(np.array([3, 3, 3, 100, 1, 1]), 6)) == [
        slice(0, 2),
        slice(2, 4),
        slice(4, 6),
    ]
    assert list(slice_by_size(np.array([], int), 6)) == []


@pytest.mark.parametrize("name", TOKENIZERS)
def test_cached_piecewise_encoding_matches_full_text_encoding(name):
    definition = Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    assert supports_piecewise_encoding(json.loads(definition))
    tokenizer = Tokenizer.from_str(definition)
    encoder = CachingEncoder(definition, cache_bytes=3000)

    @settings(deadline=None, database=None, max_examples=400)
    @given(
        TEXTS
        | st.just(
            [
                *filter(None, EDGE_CASE_TEXTS),
                generate_text(1, 500),
                " ".join(map(chr, range(0x500))),
            ]
        )
    )
    def assert_encodings_match(texts):
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        ids, counts = encoder.encode(pa.array(texts), 7)
        assert [
            part.tolist() for part in np.split(ids, counts.cumsum()[:-1])
        ] == expected

    assert_encodings_match()


def test_falls_back_to_full_text_encoding_if_tokenizer_may_merge_across_words():
    definition = json.loads(
        Path(get_tokenizer_path(TOKENIZERS[0])).read_text(encoding="utf-8")
    )
    definition["pre_tokenizer"]["add_prefix_space"] = True
    text = "One, two.Three"
    expected = Tokenizer.from_str(json.dumps(definition)).encode(text).ids
    assert CachingEncoder(json.dumps(definition)).encode(pa.array([text]), 0)[
        0
    ].tolist() == [*expected, 0]


def test_offsets_accumulate_across_range_partitions(spark):
    sizes = [i % 7 for i in range(200)]
    df = create_local_df(
        spark, list(enumerate(sizes)), "n int, size bigint"
    ).repartition(5)
    assert collect_rows(with_offsets(df, ["n"], "size", "at"), "n", "at") == list(
        enumerate([0, *accumulate(sizes[:-1])])
    )


def test_prefix_scan_computes_cumulative_sums_for_varying_lengths(spark):
    arrays = [list(range(1, length + 1)) for length in range(40)]
    sums_df = create_local_df(spark, zip(arrays), "a array<int>").select(
        prefix_scan(col("a"), lambda x, y: x + y)
    )
    assert [row[0] for row in sums_df.collect()] == [
        list(accumulate(array)) for array in arrays
    ]


def test_row_key_is_unique_per_id_and_text(spark):
    rows = [(doc_id, text) for doc_id in (None, 0, 1) for text in (None, "", "a")]
    assert (
        create_local_df(spark, rows * 2, "doc_id bigint, text string")
        .select(row_key())
        .distinct()
        .count()
        == 9
    )


def test_sanitize_text_replaces_nulls_and_invalid_utf8(spark):
    df = create_local_df(spark, [(None,), (b"a\xffb",)], "raw binary").select(
        col("raw").cast("string").alias("text")
    )
    assert collect_rows(df.select(sanitize_text())) == [("",), ("a\ufffdb",)]


def test_materializing_step_leaves_session_config_unchanged(spark):
    original_value = spark.conf.get(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    )
    assert stored(spark.range(10).repartition(3)).count() == 10
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == original_value
    )
