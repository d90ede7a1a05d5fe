"""Tests for graph algorithms on worst-case topologies: long paths, cycles, hubs and dangling nodes."""

from itertools import pairwise
from random import Random

import numpy as np
import pytest

from capturelake.operators.graphs import resolve_chains, connected_components, page_rank
from capturelake.queries.links import site_link_rank
from tests.support.brute_force.content import site_link_graph
from tests.support.rows import assert_same_rows, create_df, collect_tuples


def assert_valid_pagerank(
    ranks: list[tuple], edges: list[tuple], damping: float = 0.85
):
    nodes = sorted({node for edge in edges for node in edge})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target in edges:
        adjacency[nodes.index(target), nodes.index(source)] = 1
    out_degrees = adjacency.sum(axis=0)
    transition_matrix = np.where(
        out_degrees > 0, adjacency / np.maximum(out_degrees, 1), 1 / len(nodes)
    )
    expected = np.linalg.solve(
        np.eye(len(nodes)) - damping * transition_matrix,
        np.full(len(nodes), (1 - damping) / len(nodes)),
    )

    assert [row[:3] for row in sorted(ranks)] == list(
        zip(nodes, adjacency.sum(axis=1), out_degrees)
    )
    assert [row[3] for row in sorted(ranks)] == pytest.approx(expected, rel=1e-3)
    assert sum(row[3] for row in ranks) == pytest.approx(1)


def test_site_pagerank(spark, sample_dir):
    edges = [row[:2] for row in site_link_graph(sample_dir)]
    assert_valid_pagerank(collect_tuples(site_link_rank(spark, sample_dir)), edges)


def test_pagerank_with_hub_closed_cycle_and_dangling_node(spark, cluster_like):
    edges = [(source, 0) for source in range(10, 60)] + [(0, 1), (0, 3), (1, 2), (2, 1)]
    ranks_df = page_rank(create_df(spark, edges, "source int, target int"), damping=0.5)
    assert_valid_pagerank(collect_tuples(ranks_df), edges, damping=0.5)


def test_resolve_chains_handles_long_paths_and_cycles(spark):
    path_edges = [(node, node + 1) for node in range(70)]
    cycle_edges = [(100, 100), (101, 102), (102, 103), (103, 104), (104, 102)]
    resolved_df = resolve_chains(
        create_df(
            spark,
            [*path_edges, *cycle_edges, (200, 201), (201, None)],
            "node int, target int",
        )
    )
    expected = [(node, 70, 70 - node) for node, _ in path_edges] + [
        (node, None, None) for node, _ in cycle_edges
    ]
    assert_same_rows(resolved_df, [*expected, (200, None, 2), (201, None, 1)])


def test_connected_components_on_long_paths_and_star_graph(spark):
    shuffled_path = Random(2).sample(range(150), 150)
    ordered_path = range(200, 240)
    star = range(300, 350)
    edges = [
        *pairwise(shuffled_path),
        *pairwise(ordered_path),
        *((star[-1], leaf) for leaf in star),
        (400, 400),
    ]
    components_df = connected_components(
        create_df(spark, edges, "source int, target int")
    )
    assert_same_rows(
        components_df,
        [
            (node, min(nodes))
            for nodes in (shuffled_path, ordered_path, star)
            for node in nodes
        ],
    )
