"""Tests for the graph algorithms, using topologies that are rare in real viewing data."""

import numpy as np
import pytest

from tests.support import collect_task_metrics, create_df, collect_rows
from watchmill.operators import binge_graph


def create_transitions_df(spark, *transitions):
    return create_df(
        spark, "movie_id bigint, next_movie_id bigint, step_count bigint", transitions
    )


def test_pagerank_matches_dense_power_iteration(spark):
    transitions = [(0, 1, 3), (0, 2, 1), (1, 0, 2), (3, 2, 1)]
    adjacency = np.zeros((4, 4))
    for source, target, count in transitions:
        adjacency[source, target] = count
    adjacency[2] = 1
    expected = np.full(4, 1 / 4)
    for _ in range(5):
        expected = 0.15 / 4 + 0.85 * expected @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )

    actual = collect_rows(
        binge_graph.compute_pagerank(
            create_transitions_df(spark, *transitions), iterations=5
        )
    )
    assert [row[:3] for row in actual] == [(0, 2, 4), (1, 3, 2), (2, 2, 0), (3, 0, 1)]
    assert [row[3] for row in actual] == pytest.approx(expected)


def test_pagerank_does_not_collect_scores_to_driver(spark):
    def measure_driver_bytes(movie_count: int) -> int:
        transitions_df = spark.range(movie_count).selectExpr(
            "xxhash64(id) movie_id", "id next_movie_id", "id + 1 step_count"
        )
        return collect_task_metrics(
            spark, lambda: binge_graph.compute_pagerank(transitions_df, iterations=2)
        ).driver_bytes

    assert measure_driver_bytes(50_000) < measure_driver_bytes(500) + 500_000


def test_frequent_edge_requires_3_transitions_and_20_percent_of_outgoing(spark):
    transitions_df = create_transitions_df(
        spark, (1, 2, 3), (1, 3, 12), (4, 5, 3), (4, 6, 13), (7, 8, 2)
    )
    assert collect_rows(binge_graph.filter_frequent_edges(transitions_df)) == [
        (1, 2),
        (1, 3),
        (4, 6),
    ]


def test_long_chain_and_star_each_form_one_component(spark):
    chain = [(n + 1, n, 1) for n in range(500)]
    star = [(n, 2_000, 1) for n in range(1_000, 1_300)]
    components_df = binge_graph.find_connected_components(
        create_transitions_df(spark, *chain, *star)
    )
    assert collect_rows(components_df.groupBy("group_id", "group_size").count()) == [
        (0, 501, 501),
        (1_000, 301, 301),
    ]


def test_reach_follows_directed_edges_to_any_depth_and_breaks_ties_by_min_id(spark):
    diamond = [(1, 3, 1), (1, 2, 1), (3, 4, 1), (2, 4, 1), (4, 1, 1), (99, 1, 1)]
    tail = [(n, n + 1, 1) for n in range(4, 14)]
    reachable_df = binge_graph.reach(
        create_transitions_df(spark, *diamond, *tail),
        create_df(spark, "movie_id bigint", [(1,)]),
    )
    expected_tail = [(n, n - 2, n - 1) for n in range(5, 15)]
    assert collect_rows(reachable_df) == [
        (1, 0, None),
        (2, 1, 1),
        (3, 1, 1),
        (4, 2, 2),
        *expected_tail,
    ]
