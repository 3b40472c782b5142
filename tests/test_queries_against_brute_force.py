"""Validate traversal, approximate and ML queries against brute-force Python on the same crawl."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from linkrank.plans import (
    common_sql,
    graph_tables,
    graph_tables_sql,
    rankings,
    structure,
)
from tests.brute_force import (
    SmallGraph,
    component_rows,
    select,
    verdict_ids,
)
from tests.comparison import (
    assert_rows_equal,
    collect_by_id,
    parametrize_query,
    collect_by_key,
    run_sql,
    collect_tuples,
)


def sample_pages(pages, graph):
    """Sample pages to verify individually: all for a small graph, fewer as the edge count grows."""
    pages = sorted(pages)
    max_samples = 40_000_000 // max(len(graph.edges), 1)
    return random.Random(1).sample(pages, min(len(pages), max_samples))


def meets_pass_rate(checks, min_pass_rate=0.95):
    checks = list(checks)
    return sum(checks) >= min_pass_rate * len(checks)


def is_within_tolerance(estimate, expected, rel_tol, abs_tol=0):
    return abs(estimate - expected) <= max(rel_tol * expected, abs_tol)


@parametrize_query(structure.weak_components)
def test_weak_components(result, data_dir):
    assert_rows_equal(
        result, component_rows(SmallGraph.load(data_dir).weak_components())
    )


@parametrize_query(structure.strong_components)
def test_strong_components(result, data_dir):
    assert_rows_equal(
        result, component_rows(SmallGraph.load(data_dir).strong_components())
    )


@parametrize_query(structure.bow_tie_regions)
def test_bow_tie_regions(result, data_dir):
    graph = SmallGraph.load(data_dir)
    regions = dict.fromkeys(graph.ids, "disconnected")
    if graph.ids:
        core = min(
            graph.strong_components(),
            key=lambda component: (-len(component), min(component)),
        )
        adjacency_by_region = {
            "tendril": graph.neighbors,
            "in": graph.sources,
            "out": graph.targets,
        }
        for region, adjacency in adjacency_by_region.items():
            regions |= dict.fromkeys(graph.distances(min(core), adjacency), region)
        regions |= dict.fromkeys(core, "core")
    assert collect_by_id(result, "region") == regions


@parametrize_query(structure.rank_sinks)
def test_rank_sinks(result, data_dir):
    graph = SmallGraph.load(data_dir, common_sql.LINK_GRAPH)
    ranks = graph.pagerank(10)
    edge_counts = Counter(graph.edges)
    sinks = []
    for component in graph.strong_components():
        if set().union(*(graph.targets[page] for page in component)) == component:
            n_incoming = sum(
                edge_counts[src, page]
                for page in component
                for src in graph.sources[page] - component
            )
            sinks.append(
                (
                    min(component),
                    len(component),
                    n_incoming,
                    sum(ranks[page] for page in component),
                )
            )
    assert_rows_equal(result, sinks)


@parametrize_query(structure.trusted_click_distance)
def test_trusted_click_distance(result, data_dir):
    graph = SmallGraph.load(data_dir)
    nearest = graph.nearest(
        verdict_ids(data_dir, "trusted") & set(graph.ids), graph.targets
    )
    assert_rows_equal(
        result, [(page, *nearest.get(page, (None, None))) for page in graph.ids]
    )


@parametrize_query(structure.prune_dead_ends)
def test_prune_dead_ends(result, data_dir):
    assert (
        collect_by_id(result, "removed_in_round")
        == SmallGraph.load(data_dir).dead_end_layers()
    )


@parametrize_query(structure.core_numbers)
def test_core_numbers(result, data_dir):
    graph = SmallGraph.load(data_dir, common_sql.SIMPLE_GRAPH)
    core_numbers = graph.core_numbers()
    assert_rows_equal(
        result,
        [(page, len(graph.neighbors[page]), core_numbers[page]) for page in graph.ids],
    )


@parametrize_query(rankings.pagerank_converged)
def test_pagerank_converged(result, data_dir):
    assert collect_by_id(result, "rank") == pytest.approx(
        SmallGraph.load(data_dir).pagerank(), rel=1e-4
    )


@parametrize_query(rankings.pagerank_incremental)
def test_pagerank_incremental(result, data_dir):
    old_graph = SmallGraph.load(data_dir)
    new_graph = SmallGraph(
        select(data_dir, common_sql.UPDATED_EDGES, "FROM edges"), old_graph.ids
    )
    old_graph = SmallGraph(old_graph.edges, new_graph.ids)
    assert collect_by_id(result, "old_rank") == pytest.approx(
        old_graph.pagerank(), rel=1e-3
    )
    assert collect_by_id(result, "new_rank") == pytest.approx(
        new_graph.pagerank(), rel=1e-3
    )


@parametrize_query(rankings.approx_personalized_pagerank)
def test_personalized_pagerank(result, data_dir):
    graph = SmallGraph.load(data_dir, common_sql.LINK_GRAPH)
    estimates = defaultdict(dict)
    for (start_id, page), score in collect_by_key(
        result, ["start_id", "id"], "score"
    ).items():
        estimates[start_id][page] = score
    assert set(estimates) == {src for src, _ in graph.edges}
    for start_id in sample_pages(estimates, graph):
        actual, expected = estimates[start_id], graph.walk({start_id: 0.15}, 120)
        assert start_id in actual
        assert all(
            0.01 <= score <= expected[page] + 1e-6 for page, score in actual.items()
        )
        assert (
            max(score - actual.get(page, 0) for page, score in expected.items()) <= 0.03
        )


@parametrize_query(graph_tables.approx_heavy_pages)
def test_heavy_pages(result, data_dir):
    edges = SmallGraph.load(data_dir).edges
    expected = Counter(
        endpoint for src, dst in edges for endpoint in (("out", src), ("in", dst))
    )
    actual = collect_by_key(result, ["direction", "id"], "degree")
    assert {
        key for key, degree in expected.items() if degree >= 0.001 * len(edges)
    } <= actual.keys()
    for key, degree in actual.items():
        assert expected[key] >= 0.0005 * len(edges) >= abs(degree - expected[key])


@parametrize_query(graph_tables.approx_host_referrers)
def test_host_referrers(result, data_dir):
    expected = dict(
        collect_tuples(run_sql(data_dir, graph_tables_sql.EXACT_HOST_REFERRERS))
    )
    actual = collect_by_key(result, "host", "referrers")
    assert actual.keys() == expected.keys()
    assert all(
        is_within_tolerance(actual[host], count, 0.05, 2)
        for host, count in expected.items()
    )


@parametrize_query(graph_tables.sample_subgraph)
def test_sample_subgraph(result, data_dir):
    graph = SmallGraph.load(data_dir)
    sample = collect_by_id(result, "targets")
    assert sample.keys() <= set(graph.ids)
    assert (
        abs(len(sample) - 0.1 * len(graph.ids)) <= 1.5 * math.sqrt(len(graph.ids)) + 1
    )
    expected_targets = {page: [] for page in sample}
    for src, dst in sorted(graph.edges):
        if src in sample and dst in sample:
            expected_targets[src].append(dst)
    assert sample == expected_targets


@parametrize_query(structure.approx_supporters)
def test_supporters(result, data_dir):
    graph = SmallGraph.load(data_dir, common_sql.SIMPLE_GRAPH)
    actual = collect_by_key(result, ["id", "hops"], "supporters")
    linked_pages = {dst for _, dst in graph.edges}
    assert actual.keys() == {
        (page, hops) for page in linked_pages for hops in (1, 2, 3, 4)
    }
    assert all(
        actual.get((page, hops - 1), 0) <= n for (page, hops), n in actual.items()
    )
    counts_by_hop = graph.supporters_by_hop()
    for hops in (1, 2, 3, 4):
        expected = counts_by_hop[: hops + 1][-1]
        assert meets_pass_rate(
            is_within_tolerance(actual[page, hops], expected[page], 0.2, 2)
            for page in linked_pages
        )


@parametrize_query(structure.approx_reach_curve)
def test_reach_curve(result, data_dir):
    graph = SmallGraph.load(data_dir, common_sql.SIMPLE_GRAPH)
    counts_by_hop = graph.supporters_by_hop()
    curve = collect_by_key(result, "hops", "reachable_pairs")
    assert list(curve) == list(range(1, 21))
    assert list(curve.values()) == sorted(curve.values())
    for hops, estimate in curve.items():
        assert is_within_tolerance(
            estimate, sum(counts_by_hop[: hops + 1][-1].values()), 0.2, 2
        )
    diameter = min(
        hops for hops, estimate in curve.items() if estimate >= 0.9 * curve[20]
    )
    assert set(result["effective_diameter"].to_pylist()) == {diameter}


@parametrize_query(structure.approx_harmonic_centrality)
def test_harmonic_centrality(result, data_dir):
    graph = SmallGraph.load(data_dir)
    actual = collect_by_id(result, "centrality")
    reachable_pages = {dst for src, dst in graph.edges if src != dst}
    assert sorted(actual) == graph.ids
    assert all(actual[page] == 0 for page in set(graph.ids) - reachable_pages)
    consecutive_counts = list(enumerate(pairwise(graph.supporters_by_hop()), 1))
    expected = {
        page: sum(
            (after[page] - before[page]) / hops
            for hops, (before, after) in consecutive_counts
        )
        for page in reachable_pages
    }
    assert meets_pass_rate(
        is_within_tolerance(actual[page], value, 0.2)
        for page, value in expected.items()
    )
