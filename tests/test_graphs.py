"""Test graph and overlap jobs against plain Python references on small graphs with hubs, chains and dangling nodes."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from aislerank.operators import graphs, overlap
from aislerank.operators.pagerank import browsing_links, pagerank
from aislerank.plans import behaviour
from aislerank.sources.schemas import CLICKSTREAM
from tests.comparing import assert_rows_equal, collect_rows
from tests.odd_shop import generate_edge_case_tables


def compute_k_core(pairs, k):
    while True:
        user_degrees, product_degrees = Counter(user for user, _ in pairs), Counter(
            product for _, product in pairs
        )
        remaining = {
            (user, product)
            for user, product in pairs
            if min(user_degrees[user], product_degrees[product]) >= k
        }
        if remaining == pairs:
            return pairs
        pairs = remaining


def test_k_core_prunes_entire_chain(table):
    cycle = {(user, product) for user in (0, -1) for product in (0, -1)}
    chain = {(n, n) for n in range(9)} | {(n, n + 1) for n in range(9)}
    assert_rows_equal(
        graphs.activity_core(
            table("user_id int, product_id int", list(cycle | chain)), 2
        ),
        list(cycle),
    )


def test_activity_core_matches_reference_on_edge_cases(spark, odd_shop):
    pairs = {
        row[1:3]
        for row in generate_edge_case_tables()["shop_events"][1]
        if None not in row[1:3]
    }
    expected = [
        (*pair, pair in compute_k_core(pairs, 5)) for pair in compute_k_core(pairs, 3)
    ]
    assert expected
    assert_rows_equal(behaviour.activity_core(spark, odd_shop), expected)


def test_connected_components_of_chain_star_and_isolated_edge(table, like_a_cluster):
    chain = [
        (visitor, item) for visitor in range(150) for item in (visitor, visitor + 1)
    ]
    star = [(-5, item) for item in range(500, 560)] + [
        (visitor, 500) for visitor in range(1000, 1040)
    ] * 2
    components = graphs.interaction_components(
        table("visitorid bigint, itemid bigint", [*chain, *star, (500, -5)])
    )
    expected = [(item, 0, 151, 150) for item in range(151)] + [
        (item, 500, 60, 41) for item in range(500, 560)
    ]
    assert_rows_equal(components, [*expected, (-5, -5, 1, 1)])


def test_browsing_links_require_distinct_items_within_30_minutes(table):
    views = [
        (0, 2),
        (0, 1),
        (0, 1),
        (1_800_000, 3),
        (3_600_001, 4),
        (3_600_002, 4),
        (3_600_003, 1),
        (3_600_004, 2),
    ]
    clicks = table(
        CLICKSTREAM.ddl, [(time, 1, "view", item, None) for time, item in views]
    )
    assert_rows_equal(browsing_links(clicks), [(1, 2, 2), (2, 3, 1), (4, 1, 1)])


def test_pagerank_converges_to_stationary_distribution(spark, table, like_a_cluster):
    rng, num_nodes = Random(5), 60
    weights = np.zeros((num_nodes, num_nodes))
    for _ in range(90):
        weights[rng.choice([0, rng.randrange(40)]), rng.randrange(52)] += 1
    weights[50, 51] = weights[51, 50] = 1
    rows = [
        (int(src), int(dst), int(weights[src, dst]))
        for src, dst in zip(*weights.nonzero())
    ]
    links = table("source bigint, target bigint, weight bigint", rows)
    scores = dict(collect_rows(pagerank(spark.range(num_nodes), links, piece_links=5)))

    out_weights = weights.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_weights > 0,
        0.85 * weights / np.maximum(out_weights, 1) + 0.15 / num_nodes,
        1 / num_nodes,
    )
    assert scores == pytest.approx(
        dict(enumerate(np.linalg.matrix_power(transitions, 500)[0])), rel=1e-3
    )
    assert sum(scores.values()) == pytest.approx(1)


def test_pagerank_without_links_is_uniform(spark, table):
    scores = pagerank(
        spark.range(4), table("source bigint, target bigint, weight bigint", [])
    )
    assert_rows_equal(scores, [(node, 0.25) for node in range(4)])


@pytest.mark.parametrize(
    "query",
    [
        behaviour.activity_core,
        behaviour.interaction_components,
        behaviour.item_pagerank,
    ],
)
def test_graph_queries_return_no_rows_for_empty_input(spark, empty_shop, query):
    assert query(spark, empty_shop).isEmpty()


@pytest.fixture(scope="module")
def groups_of():
    """Map each item to its group IDs. Most groups are small, but two contain most of the items."""
    rng = Random(6)
    return {
        item: {rng.randrange(30) for _ in range(rng.randrange(4))}
        | {100}
        | ({101} if item % 3 else set())
        for item in range(45)
    } | {99: {200}}


@pytest.mark.parametrize("piece_items", [7, 1000])
def test_product_neighbours_are_exact_with_high_degree_users(
    table, groups_of, piece_items
):
    rows = [
        (user, product) for product, users in groups_of.items() for user in users
    ] + [(None, 1), (100, 1)]
    expected = []
    for product, users in groups_of.items():
        overlap_counts = {
            other: len(users & other_users) for other, other_users in groups_of.items()
        }
        candidates = [
            (other, count, count / len(users | groups_of[other]))
            for other, count in overlap_counts.items()
        ]
        ranked = sorted(
            (row for row in candidates if row[0] != product and row[1]),
            key=lambda row: (-row[2], row[0]),
        )
        expected += [(product, rank, *row) for rank, row in enumerate(ranked[:5], 1)]
    assert_rows_equal(
        overlap.product_neighbours(
            table("user_id bigint, product_id bigint", rows), 5, piece_items
        ),
        expected,
    )


def test_bought_together_is_exact_with_large_baskets(table, groups_of):
    rows = [
        (0, 1, "transaction", item, basket)
        for item, baskets in groups_of.items()
        for basket in baskets
    ]
    num_baskets = len(set().union(*groups_of.values()))
    expected = [
        (
            a,
            b,
            len(txns_a & txns_b),
            len(txns_a),
            len(txns_b),
            len(txns_a & txns_b) * num_baskets / len(txns_a) / len(txns_b),
        )
        for (a, txns_a), (b, txns_b) in combinations(groups_of.items(), 2)
        if len(txns_a & txns_b) >= 2
    ]
    assert_rows_equal(
        overlap.bought_together(table(CLICKSTREAM.ddl, rows), piece_items=7), expected
    )


def test_overlaps_avoid_pair_explosion_for_single_large_group(spark):
    members = (
        spark.range(20_000)
        .selectExpr("-1L", "id")
        .union(spark.range(3).selectExpr("5L", "id"))
    )
    assert overlap.Memberships(members).overlaps().count() == 6
