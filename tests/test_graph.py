"""Tests comparing the graph algorithms with brute-force reference implementations."""

import random
from collections import Counter, defaultdict

import pytest

from cardlake.graph.communities import card_merchant_communities, find_communities
from cardlake.graph.exposure import exposure_distances, fraud_exposure_distance
from cardlake.graph.groups import fraud_ring_components
from cardlake.graph.links import card_merchant_links
from cardlake.graph.risk import merchant_risk_propagation
from cardlake.operators.components import linked_groups
from cardlake.sources.literals import create_local_df
from tests.support import collect_rows


def neighbours(edges: list[tuple]) -> dict[int, set[int]]:
    """Map each node to itself and all nodes that share a non-null value with it."""
    nodes_by_value = defaultdict(set)
    adjacency = defaultdict(set)
    for node, value in edges:
        nodes_by_value[value].add(node)
    for node, value in edges:
        adjacency[node] |= {node} if value is None else nodes_by_value[value]
    return adjacency


def expected_components(edges: list[tuple]) -> dict[int, int]:
    adjacency, components = neighbours(edges), {}
    for root in sorted(adjacency):
        frontier = {root} - components.keys()
        while frontier:
            components.update(dict.fromkeys(frontier, root))
            frontier = {
                neighbour for node in frontier for neighbour in adjacency[node]
            } - components.keys()
    return components


@pytest.fixture(scope="module")
def trades(odd_transactions):
    return [
        (("card", row["card_id"]), ("merchant", row["merchant_id"]), row["is_fraud"])
        for row in odd_transactions
        if row["merchant_id"] is not None
    ]


def test_connected_components_separate_long_chain_hub_and_isolated_nodes(spark):
    chain = random.Random(4).sample(range(-150, 150), 300)
    edges = [(node, i + offset) for i, node in enumerate(chain) for offset in (0, 1)]
    edges += [
        *[(node, -5) for node in range(1000, 1200)],
        (2000, None),
        (2001, None),
        (2002, -7),
        (2002, -7),
    ]
    components_df = linked_groups(
        create_local_df(spark, edges, "member bigint, value int"), "member", ["value"]
    )
    assert collect_rows(components_df) == sorted(expected_components(edges).items())


def test_fraud_rings(spark, odd_snapshot, odd_transactions):
    fraud_rows = [
        row
        for row in odd_transactions
        if row["is_fraud"] and row["merchant_id"] is not None
    ]
    ring_by_card = expected_components(
        [(row["card_id"], row["merchant_id"]) for row in fraud_rows]
    )
    expected = []
    for card, ring in sorted(ring_by_card.items()):
        ring_rows = [row for row in fraud_rows if ring_by_card[row["card_id"]] == ring]
        sizes = [
            len({row[key] for row in ring_rows}) for key in ("card_id", "merchant_id")
        ]
        expected.append(
            (card, ring, *sizes, sum(abs(row["amount"]) for row in ring_rows))
        )
    assert collect_rows(fraud_ring_components(spark, odd_snapshot)) == expected


def test_exposure_distances(spark, odd_snapshot, odd_transactions):
    card_present_rows = [
        row
        for row in odd_transactions
        if row["is_card_present"] and row["merchant_id"] is not None
    ]
    adjacency = neighbours(
        [
            (row["card_id"], (row["merchant_id"], row["transaction_date"]))
            for row in card_present_rows
        ]
    )
    distances = defaultdict(list)
    for source in {row["card_id"] for row in odd_transactions if row["is_fraud"]}:
        visited, frontier, distance = set(), {source}, 0
        while frontier:
            for card in frontier:
                distances[card].append((distance, source))
            visited |= frontier
            frontier, distance = {
                neighbour for card in frontier for neighbour in adjacency[card]
            } - visited, distance + 1
    cards = sorted({row["card_id"] for row in odd_transactions})
    expected = [(card, *min(distances[card], default=(None, None))) for card in cards]
    assert collect_rows(fraud_exposure_distance(spark, odd_snapshot)) == expected


def test_exposure_propagates_along_chain_and_breaks_ties_by_lowest_source_id(spark):
    visits = [
        (card, card + offset, True, card in (0, 6))
        for card in range(7)
        for offset in (0, 1)
    ]
    schema = (
        "card_id bigint, merchant_id bigint, is_card_present boolean, is_fraud boolean"
    )
    df = create_local_df(spark, [*visits, (7, 1, False, None)], schema).selectExpr(
        "*", "date'2023' AS transaction_date"
    )
    expected = [(0, 0), (1, 0), (2, 0), (3, 0), (2, 6), (1, 6), (0, 6), (None, None)]
    assert [row[1:] for row in collect_rows(exposure_distances(df))] == expected


def test_risk_matches_personalised_pagerank_after_ten_iterations(
    spark, odd_snapshot, trades
):
    edges = [
        edge
        for card, merchant, _ in trades
        for edge in ((card, merchant), (merchant, card))
    ]
    out_degree = Counter(source for source, _ in edges)
    fraud_cards = {card for card, _, is_fraud in trades if is_fraud}
    scores = initial_scores = {
        node: (node in fraud_cards) / len(fraud_cards) for node in out_degree
    }
    for _ in range(10):
        previous_scores, scores = scores, {
            node: 0.15 * weight for node, weight in initial_scores.items()
        }
        for source, target in edges:
            scores[target] += 0.85 * previous_scores[source] / out_degree[source]
    actual = collect_rows(merchant_risk_propagation(spark, odd_snapshot))
    assert actual == [
        (*node, pytest.approx(score, rel=1e-9))
        for node, score in sorted(scores.items())
    ]


def test_detects_planted_communities_despite_hub_merchant(spark):
    rng = random.Random(5)
    visits = [
        (card, card // 20 * 10 + rng.randrange(6), None)
        for card in range(80)
        for _ in range(12)
    ]
    visits += [(card, 999, None) for card in range(80) for _ in range(6)]
    edges_df = card_merchant_links(
        create_local_df(
            spark, visits, "card_id bigint, merchant_id bigint, is_fraud boolean"
        )
    )
    cards_df = find_communities(edges_df).filter("node_type = 'card'")
    assignments = set(collect_rows(cards_df, "node_id div 20", "community_id"))
    assert len(assignments) == len({community for _, community in assignments}) == 4


def test_communities_cover_all_nodes_with_high_modularity(spark, odd_snapshot, trades):
    members = card_merchant_communities(spark, odd_snapshot).toArrow().to_pylist()
    community_by_node = {
        (row["node_type"], row["node_id"]): row["community_id"] for row in members
    }
    assert (
        len(members)
        == len(community_by_node)
        == len({node for trade in trades for node in trade[:2]})
    )

    sizes = Counter(
        (community, node_type)
        for (node_type, _), community in community_by_node.items()
    )
    community_edges = [
        (community_by_node[card], community_by_node[merchant], is_fraud)
        for card, merchant, is_fraud in trades
    ]
    out_degree = Counter(src for src, _, _ in community_edges)
    in_degree = Counter(dst for _, dst, _ in community_edges)
    label_counts = Counter((src, is_fraud) for src, _, is_fraud in community_edges)
    for row in members:
        community_id = row["community_id"]
        assert (row["card_count"], row["merchant_count"]) == (
            sizes[community_id, "card"],
            sizes[community_id, "merchant"],
        )
        assert (row["transaction_count"], row["fraud_count"]) == (
            out_degree[community_id],
            label_counts[community_id, True],
        )
        assert (
            row["labelled_count"]
            == label_counts[community_id, True] + label_counts[community_id, False]
        )
    internal_fraction = sum(src == dst for src, dst, _ in community_edges) / len(
        community_edges
    )
    expected_fraction = (
        sum(out_degree[community] * in_degree[community] for community in out_degree)
        / len(community_edges) ** 2
    )
    assert internal_fraction - expected_fraction > 0.5
