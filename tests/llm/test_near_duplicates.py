"""Test near-duplicate clustering against brute-force, all-pairs weighted Jaccard similarity."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from cardlake.llm.dedup import classes
from cardlake.llm.dedup.components import connected_components
from cardlake.llm.dedup.dart_minhash import compute_signatures
from cardlake.llm.dedup.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_classes,
)
from cardlake.llm.support.arrays import splitmix64
from cardlake.sources.literals import create_local_df
from tests.llm.corpus import (
    make_documents,
    sorted_rows,
    check_and_collect_rows,
    plain_words,
    generate_text,
    with_edge_case_rows,
)
from tests.support import collect_rows


def shingles(text):
    words = plain_words((text or "").encode().lower().decode())
    counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
    return {
        (shingle, occurrence)
        for shingle, count in counts.items()
        for occurrence in range(count)
    }


def brute_force(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if clusters[a] is not clusters[b] and 9 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b])):
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    for (doc_id, _), cluster in zip(rows, clusters):
        yield doc_id, min(
            (rows[i][0] for i in cluster if rows[i][0] is not None), default=None
        ), len(cluster)


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


@pytest.mark.parametrize("n_elements", [1, 7, 300, 20_000])
def test_signature_match_rate_approximates_weighted_jaccard(n_elements):
    rng = np.random.default_rng(n_elements)
    weights = rng.choice([0.5, 1, 2, 3, 9, 40], (2, n_elements))
    weights[1, 0] = weights[0, 0] * 1.5
    elements = np.tile(splitmix64(np.arange(n_elements, dtype=np.uint64)), 2)
    left, right = compute_signatures(
        elements, weights.ravel(), np.array([n_elements] * 2), 4096
    )
    assert (left == right).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )


def test_signature_is_independent_of_other_sets_in_batch():
    counts = np.arange(1, 200)
    elements = splitmix64(np.arange(counts.sum(), dtype=np.uint64))
    batch_signatures = compute_signatures(elements, np.ones(len(elements)), counts, 64)
    assert np.isfinite(batch_signatures).all()
    assert np.array_equal(
        batch_signatures[-1:],
        compute_signatures(elements[-199:], np.ones(199), counts[-1:], 64),
    )


def test_clusters_match_brute_force(spark):
    words = generate_text("sliding", 400).split()
    long_text = generate_text("long", 30_000)
    texts = [
        apply_random_edits(generate_text(seed, 120), n_edits, seed + n_edits)
        for seed in range(25)
        for n_edits in range(6)
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [generate_text("at the threshold", length) for length in (84, 104)]
    texts += [generate_text("just under it", length) for length in (83, 104)]
    texts += ["echo " * count for count in (20, 22, 90)] + [
        long_text,
        apply_random_edits(long_text, 300, 0),
        "ONE",
        "one two",
    ]
    rows = with_edge_case_rows(texts)
    assert sorted_rows(
        near_duplicate_classes(make_documents(spark, rows)).collect()
    ) == sorted_rows(brute_force(rows))


def test_multi_block_pools_prune_candidates_without_losing_edges(spark, monkeypatch):
    base_text = generate_text("family", 150)
    passage = generate_text("passage", 100)
    texts = [base_text] * 100 + [
        apply_random_edits(base_text, 1 + i % 5, i) for i in range(300)
    ]
    texts_with_passage = [f"{passage} {generate_text(i, 25)}" for i in range(300)]
    texts += [
        *texts_with_passage,
        *[f"{text} more" for text in texts_with_passage[:10]],
    ]
    texts += [
        apply_random_edits(text, 2, -i) for i, text in enumerate(texts[100:130], 1)
    ]
    rows = list(enumerate(texts))
    search_stats = []
    original_fn = classes._meetings

    def record_search_stats(pools_df):
        unmatched_df = pools_df.filter("class != centre")
        search_stats.append(
            unmatched_df.selectExpr(
                "count(DISTINCT node) AS nodes", "max(outsider_blocks) AS blocks"
            ).first()
        )
        return original_fn(pools_df)

    monkeypatch.setattr(classes, "BLOCK_ELEMENTS", 1000)
    monkeypatch.setattr(classes, "_meetings", record_search_stats)
    assert sorted_rows(
        near_duplicate_classes(make_documents(spark, rows)).collect()
    ) == sorted_rows(brute_force(rows))
    single_block_stats, all_blocks_stats = search_stats
    assert (
        all_blocks_stats.nodes < min(single_block_stats.nodes, len(rows) / 2)
        and all_blocks_stats.blocks > 1
    )


def test_components_are_merged_across_tasks(spark):
    edges = [(node, node + 1) for node in range(60) if node % 20 != 19]
    components_df = connected_components(
        create_local_df(spark, edges, "a bigint, b bigint"), links_per_task=25
    )
    assert collect_rows(components_df, "node", "class") == [
        (node, node // 20 * 20) for node in range(60)
    ]


def test_keeps_one_row_per_cluster(spark):
    text = generate_text("kept", 100)
    other_text = generate_text("other", 100)
    rows = [
        (None, text),
        (7, text + " x"),
        (7, text + " x"),
        (8, text),
        (7, other_text),
        (3, None),
        (2, " "),
        (None, "a"),
    ]
    assert check_and_collect_rows(
        drop_near_duplicates(make_documents(spark, rows))
    ) == sorted_rows([rows[1], rows[4], *rows[6:]])


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(make_documents(spark, [])).collect() == []
