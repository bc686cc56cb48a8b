"""Compare the graph and nearest-neighbour operators against Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from unittest import mock

import numpy as np
import pytest

from gleanery.operators import communities, neighbours, pagerank
from gleanery.operators.communities import find_communities
from gleanery.operators.components import connected_components, shortest_hops
from gleanery.operators.graphs import add_reverse_links, with_group_stats
from gleanery.operators.pagerank import page_rank
from gleanery.plans.tweets.hashtag_network import (
    hashtag_communities,
    build_tag_edges,
    extract_tweet_tags,
)
from gleanery.plans.tweets.interests import similar_users_approx
from gleanery.plans.tweets.mentions import compute_influence_scores
from gleanery.sources.tables import load_table
from gleanery.workspace import materialize
from tests.support import (
    assert_rows,
    create_dataframe,
    physical_plan,
    run_duckdb_query,
    collect_rows,
    tweet,
)

EDGE_SCHEMA = "node int, other_node int, weight bigint"


def create_undirected_edges(spark, edges):
    return materialize(add_reverse_links(create_dataframe(spark, edges, EDGE_SCHEMA)))


def reference_shortest_distances(edges, start) -> dict:
    adjacency = defaultdict(list)
    for a, b, _ in edges:
        adjacency[a].append(b)
        adjacency[b].append(a)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency[node]:
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def test_connected_components_on_chain_star_and_small_subgraphs(spark, either_plan):
    chain = random.Random(1).sample(range(150), 150)
    star_edges = [(1000, leaf) for leaf in range(1001, 1400)]
    edges = [
        (a, b, 1)
        for a, b in [
            *pairwise(chain),
            *star_edges,
            (2000, 2001),
            (2002, 2002),
            (2003, 2004),
            (2004, 2005),
        ]
    ]
    components = {
        node: reference_shortest_distances(edges, node)
        for edge in edges
        for node in edge[:2]
    }
    actual = with_group_stats(
        connected_components(create_undirected_edges(spark, edges))
    )
    assert_rows(
        actual,
        [
            (node, min(component), len(component))
            for node, component in components.items()
        ],
    )


def test_shortest_hops_breaks_ties_by_lowest_node_id(spark):
    edges = [
        (a, b, 1) for a, b in [(0, 2), (0, 1), (1, 2), (1, 3), (2, 3), (3, 4), (8, 9)]
    ]
    actual = shortest_hops(
        create_undirected_edges(spark, edges),
        create_dataframe(spark, [(0,)], "node int"),
    )
    assert_rows(actual, [(0, 0, None), (1, 1, 0), (2, 1, 0), (3, 2, 1), (4, 3, 3)])


def reference_page_rank(edges) -> list[tuple]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        adjacency[nodes.index(b), nodes.index(a)] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(len(nodes), 0.15),
    )
    return list(zip(nodes, scores.tolist()))


def test_page_rank_matches_exact_solution(spark, either_plan):
    rng = random.Random(2)
    node_pairs = {
        (rng.choice([0, rng.randrange(60)]), rng.randrange(80)) for _ in range(300)
    }
    rank_sink = [(5, 100), (100, 101), (101, 100)]
    edges = [(a, b, rng.randint(1, 9)) for a, b in [*node_pairs, *rank_sink] if a != b]
    assert_rows(
        page_rank(materialize(create_dataframe(spark, edges, EDGE_SCHEMA))),
        reference_page_rank(edges),
        rel=1e-7,
    )


def test_large_page_rank_truncates_lineage_every_iteration(spark, as_if_large):
    edges = [(1, 2, 2), (1, 3, 1), (3, 2, 1)]
    with mock.patch.object(
        pagerank, "materialize", wraps=materialize
    ) as materialize_spy:
        assert_rows(
            page_rank(materialize(create_dataframe(spark, edges, EDGE_SCHEMA))),
            reference_page_rank(edges),
            rel=1e-7,
        )
    assert (
        max(
            physical_plan(call.args[0]).count("Join")
            for call in materialize_spy.mock_calls
        )
        == 1
    )


def test_influence_counts_distinct_tweets_and_ignores_null_and_self_mentions(spark):
    tweets = [
        *[tweet(1, user=1, mentions=[2, 2, 1, None])] * 3,
        tweet(2, user=1, mentions=[2, 3]),
        tweet(3, user=3, mentions=[2]),
        tweet(4, user=None, mentions=[9]),
        tweet(5, user=8),
    ]
    scores = dict(reference_page_rank([(1, 2, 2), (1, 3, 1), (3, 2, 1)]))
    expected = [(1, scores[1], 0), (2, scores[2], 2), (3, scores[3], 1)]
    assert_rows(
        compute_influence_scores(create_dataframe(spark, tweets, "tweets")),
        expected,
        rel=1e-7,
    )


def compute_modularity(edges, community: dict) -> float:
    """Return the modularity of a community assignment. Each edge must be listed in both directions."""
    total_weight = sum(weight for *_, weight in edges)
    volumes = Counter()
    for node, _, weight in edges:
        volumes[community[node]] += weight
    internal_weight = sum(
        weight for a, b, weight in edges if community[a] == community[b]
    )
    return internal_weight / total_weight - sum(
        (volume / total_weight) ** 2 for volume in volumes.values()
    )


def reference_louvain(edges) -> dict:
    adjacency = defaultdict(Counter)
    for a, b, weight in edges:
        adjacency[a][b] += weight
    community = {node: node for node in sorted(adjacency)}
    volumes = {node: adjacency[node].total() for node in adjacency}
    total_weight, moved = sum(volumes.values()), True
    while moved:
        moved = False
        for node, old_label in community.items():
            degree, weight_by_label = adjacency[node].total(), Counter(
                {old_label: 1e-9}
            )
            for neighbour in sorted(adjacency[node].keys() - {node}):
                weight_by_label[community[neighbour]] += adjacency[node][neighbour]
            volumes[old_label] -= degree
            _, community[node] = max(
                (weight_by_label[label] - degree * volumes[label] / total_weight, label)
                for label in weight_by_label
            )
            volumes[community[node]] += degree
            moved |= community[node] != old_label
    if len(set(community.values())) == len(community):
        return community
    parent_community = reference_louvain(
        [(community[a], community[b], weight) for a, b, weight in edges]
    )
    return {node: parent_community[label] for node, label in community.items()}


def assert_community_quality(edges, actual) -> None:
    community = {node: min_node for node, min_node, _ in actual}
    assert len(actual) == len(community) and community.keys() == {
        edge[0] for edge in edges
    }
    internal_edges = [
        edge for edge in edges if community[edge[0]] == community[edge[1]]
    ]
    members = {
        min_node: reference_shortest_distances(internal_edges, min_node)
        for min_node in set(community.values())
    }
    for node, min_node, size in actual:
        assert (
            node in members[min_node]
            and min_node <= node
            and size == len(members[min_node])
        )
    assert (
        compute_modularity(edges, community)
        >= 0.9 * compute_modularity(edges, reference_louvain(edges)) - 1e-9
    )


def _generate_test_graphs() -> dict[str, list]:
    rng = random.Random(3)
    planted_edges = [
        (a, b)
        for a, b in combinations(range(90), 2)
        if rng.random() < (0.5 if a % 6 == b % 6 else 0.04)
    ]
    edges_with_hub = planted_edges + [(node, 99) for node in range(90)] + [(200, 201)]
    return {
        "themes around a hub": [(a, b, rng.randint(3, 9)) for a, b in edges_with_hub],
        "no themes": [
            (a, b, rng.randint(3, 30))
            for a, b in combinations(range(40), 2)
            if rng.random() < 0.3
        ],
        "chain": [(a, b, 3) for a, b in pairwise(range(60))],
        "star": [(0, leaf, 3) for leaf in range(1, 30)],
    }


@pytest.mark.parametrize("shape", _generate_test_graphs())
def test_communities_are_connected_and_near_reference_modularity(spark, shape):
    edges_df = create_undirected_edges(spark, _generate_test_graphs()[shape])
    assert_community_quality(
        collect_rows(edges_df),
        collect_rows(with_group_stats(find_communities(edges_df))),
    )


def test_sample_communities_are_independent_of_execution_plan(
    spark, small_dir, request
):
    actual = collect_rows(hashtag_communities(spark, small_dir))
    assert_community_quality(
        collect_rows(
            build_tag_edges(extract_tweet_tags(load_table(spark, small_dir, "tweets")))
        ),
        actual,
    )
    request.getfixturevalue("as_if_large")
    assert_rows(hashtag_communities(spark, small_dir), actual)


def test_community_iterations_reuse_cached_edges(spark, as_if_large, monkeypatch):
    plans, original_assess = [], communities._assess
    monkeypatch.setattr(
        communities,
        "_assess",
        lambda moves: plans.append(physical_plan(moves)) or original_assess(moves),
    )
    edges_df = create_undirected_edges(spark, [(0, 1, 5), (1, 2, 1), (2, 3, 5)])
    singletons_df = create_dataframe(
        spark,
        [(0, 0, 5), (1, 1, 6), (2, 2, 6), (3, 3, 5)],
        "node bigint, label bigint, volume bigint",
    )
    communities._move_nodes(edges_df, materialize(singletons_df), 22.0)
    assert len(plans) > 1 and all("InMemoryTableScan" in plan for plan in plans)


def test_find_communities_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(communities, "MAX_SWEEPS", 0)
    with pytest.raises(RuntimeError, match="did not settle"):
        find_communities(materialize(create_dataframe(spark, [(1, 1, 1)], EDGE_SCHEMA)))


def assert_neighbour_quality(sets: dict, actual) -> None:
    sets = {owner: members for owner, members in sets.items() if len(members) >= 5}

    def jaccard(a, b) -> float:
        intersection_size = len(sets[a] & sets[b])
        return intersection_size / (len(sets[a]) + len(sets[b]) - intersection_size)

    assert all(
        a != b and 0.3 <= score == pytest.approx(jaccard(a, b))
        for a, b, score in actual
    )
    assert (
        len({row[:2] for row in actual}) == len(actual)
        and max(Counter(row[0] for row in actual).values()) <= 3
    )
    top_scores = (sorted(jaccard(a, b) for b in sets if a != b)[-3:] for a in sets)
    assert sum(row[2] for row in actual) >= 0.9 * sum(
        score for scores in top_scores for score in scores if score >= 0.3
    )


def test_nearest_sets_handles_duplicate_and_multi_shard_sets(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_MEMBERS", 64)
    rng = random.Random(4)
    sets = {
        owner: {0, *(owner % 10 * 20 + rng.randrange(14) for _ in range(7))}
        for owner in range(300)
    }
    sets |= {owner: {0, 1, 2, 3, 4} for owner in range(300, 500)}
    sets |= {500: set(range(1000, 1600)), 501: set(range(1000, 1250)), 502: {1, 2}}
    rows = [
        (owner, member) for owner, members in sets.items() for member in members
    ] * 2
    actual = collect_rows(
        neighbours.find_nearest_sets(
            create_dataframe(spark, rows, "owner int, member int"), 5, 0.3, 3
        )
    )
    assert_neighbour_quality(sets, actual)
    assert (500, 501, 250 / 600) in actual


def generate_skewed_sets() -> dict:
    """Generate sets that mix frequent and rare members, so each has many moderately similar neighbours."""
    rng = random.Random(5)
    return {
        owner: {*rng.sample(range(30), 5), *rng.sample(range(30, 300), owner % 4)}
        for owner in range(900)
    }


def collect_nearest_sets(spark, sets: dict) -> list[tuple]:
    rows = [(owner, member) for owner, members in sets.items() for member in members]
    return collect_rows(
        neighbours.find_nearest_sets(
            create_dataframe(spark, rows, "owner int, member int"), 5, 0.3, 3
        )
    )


def test_minimum_size_forest_finds_exact_neighbours_for_skewed_sets(spark):
    sets, expected = generate_skewed_sets(), []
    for a in sets:
        ranked = sorted(
            (-len(sets[a] & sets[b]) / len(sets[a] | sets[b]), b)
            for b in sets
            if a != b
        )
        expected += [
            (a, b, -neg_score) for neg_score, b in ranked[:3] if -neg_score >= 0.3
        ]
    with mock.patch.object(
        neighbours, "top_rows", wraps=neighbours.top_rows
    ) as top_rows_spy:
        actual = collect_nearest_sets(spark, sets)
    assert top_rows_spy.call_count == 2
    assert_rows(actual, expected)


def test_tree_sections_are_independent_of_partitioning(spark, large_spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SECTION_MEMBERS", 1024)
    sets = generate_skewed_sets()
    actual = collect_nearest_sets(spark, sets)
    assert_neighbour_quality(sets, actual)
    assert_rows(collect_nearest_sets(large_spark, sets), actual)


def test_similar_users_are_independent_of_partitioning(spark, large_spark, small_dir):
    assert_rows(
        similar_users_approx(spark, small_dir),
        similar_users_approx(large_spark, small_dir),
    )


def test_similar_users_quality_on_sample_data(spark, medium_dir):
    user_tags_query = """
        SELECT id, list(lower(tag.text)) FROM (SELECT author.id, unnest(hashtags) AS tag FROM tweets)
        WHERE id IS NOT NULL AND tag.text IS NOT NULL GROUP BY id
    """
    sets = {
        user: set(members)
        for user, members in run_duckdb_query(medium_dir, user_tags_query).fetchall()
    }
    assert_neighbour_quality(
        sets, collect_rows(similar_users_approx(spark, medium_dir))
    )
