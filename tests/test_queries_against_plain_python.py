"""Validate scores and reports against Python reference implementations, independent of their SQL."""

import math
import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest

from linkrank.plans import common_sql, graph_tables, rankings, structure
from tests.brute_force import SmallGraph, verdict_ids
from tests.comparison import (
    assert_rows_equal,
    collect_by_id,
    parametrize_query,
    collect_tuples,
)


def read_table_rows(data_dir, table_name):
    return collect_tuples(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def load_simple_graph(data_dir):
    return SmallGraph.load(data_dir, common_sql.SIMPLE_GRAPH)


def load_page_hosts(data_dir):
    named_pages = sorted(
        row for row in read_table_rows(data_dir, "web_pages") if row[1] is not None
    )[::-1]
    url_matches = {
        page: re.match("https?://([^ /:?#]+)", name, re.I) for page, name in named_pages
    }
    return {page: match[1].lower() for page, match in url_matches.items() if match}


def propagate_values(values, edges, shared):
    """Sum source values over each page's in-edges, dividing by source out-degree if ``shared``."""
    out_degrees = Counter(src for src, _ in edges)
    inflow = dict.fromkeys(values, 0.0)
    for src, dst in edges:
        inflow[dst] += values[src] / (out_degrees[src] if shared else 1)
    return inflow


def reverse_edges(edges):
    return [(dst, src) for src, dst in edges]


def mutual_hits(graph, iterations):
    def l2_normalize(values):
        norm = math.hypot(*values.values()) or 1
        return {page: value / norm for page, value in values.items()}

    hub = dict.fromkeys(graph.ids, 1.0)
    for _ in range(iterations):
        authority = l2_normalize(propagate_values(hub, graph.edges, shared=False))
        hub = l2_normalize(
            propagate_values(authority, reverse_edges(graph.edges), shared=False)
        )
    return [(page, authority[page], hub[page]) for page in graph.ids]


def personalized_pagerank(graph, seeds, iterations):
    seeds = set(seeds) & set(graph.ids)
    return graph.walk({page: 0.15 / len(seeds) for page in seeds}, iterations, 1 / 0.15)


def degrees(graph):
    for direction, endpoint_index in (("out", 0), ("in", 1)):
        degree_by_page = Counter(edge[endpoint_index] for edge in graph.edges)
        yield direction, [degree_by_page[page] for page in graph.ids]


@parametrize_query(rankings.hits_mutual)
def test_mutual_hits(result, data_dir):
    assert_rows_equal(result, mutual_hits(SmallGraph.load(data_dir), 20))


@parametrize_query(rankings.topic_hits)
def test_topic_hits(result, data_dir):
    links = load_simple_graph(data_dir).edges
    roots = set(read_table_rows(data_dir, "topic_roots"))
    expected = []
    for topic in {topic for topic, _ in roots}:
        incident_links = (
            link
            for link in links
            if any((topic, endpoint) in roots for endpoint in link)
        )
        base_set = {endpoint for link in incident_links for endpoint in link}
        subgraph = SmallGraph(link for link in links if base_set.issuperset(link))
        expected += [(topic, *row) for row in mutual_hits(subgraph, 10)]
    assert_rows_equal(result, expected)


@parametrize_query(rankings.salsa_scores)
def test_salsa(result, data_dir):
    graph = load_simple_graph(data_dir)
    linked_pages = {dst for _, dst in graph.edges}
    authority = {page: (page in linked_pages) / len(linked_pages) for page in graph.ids}
    for _ in range(10):
        hub = propagate_values(authority, reverse_edges(graph.edges), shared=True)
        authority = propagate_values(hub, graph.edges, shared=True)
    assert_rows_equal(
        result, [(page, authority[page], hub[page]) for page in graph.ids]
    )


@parametrize_query(rankings.topic_pagerank)
def test_topic_pagerank(result, data_dir):
    graph = SmallGraph.load(data_dir)
    roots = read_table_rows(data_dir, "topic_roots")
    expected = []
    for topic in {topic for topic, _ in roots}:
        scores = personalized_pagerank(
            graph, [page for root_topic, page in roots if root_topic == topic], 10
        )
        expected += [(topic, page, score) for page, score in scores.items() if score]
    assert_rows_equal(result, expected)


@parametrize_query(rankings.trustrank_from_reviews)
def test_trustrank_from_reviews(result, data_dir):
    trusted_ids = verdict_ids(data_dir, "trusted")
    trust_scores = personalized_pagerank(SmallGraph.load(data_dir), trusted_ids, 20)
    assert_rows_equal(
        result,
        [(page, page in trusted_ids, score) for page, score in trust_scores.items()],
    )


@parametrize_query(rankings.distrust_rank)
def test_distrust_rank(result, data_dir):
    graph = SmallGraph.load(data_dir)
    reversed_graph = SmallGraph(reverse_edges(graph.edges), graph.ids)
    assert_rows_equal(
        result,
        personalized_pagerank(
            reversed_graph, verdict_ids(data_dir, "spam"), 20
        ).items(),
    )


@parametrize_query(rankings.spam_mass)
def test_spam_mass(result, data_dir):
    graph = SmallGraph.load(data_dir)
    ranks = graph.pagerank(10)
    spam_mass = graph.walk(
        dict.fromkeys(set(graph.ids) - verdict_ids(data_dir, "trusted"), 0.15), 10
    )
    assert_rows_equal(
        result,
        [(p, ranks[p], spam_mass[p], spam_mass[p] / ranks[p]) for p in graph.ids],
    )


@parametrize_query(rankings.review_candidates)
def test_review_candidates(result, data_dir):
    graph = SmallGraph.load(data_dir)
    actual = collect_by_id(result, "score")
    scores = SmallGraph(reverse_edges(graph.edges), graph.ids).pagerank(10)
    unreviewed = scores.keys() - {
        review[1] for review in read_table_rows(data_dir, "page_reviews")
    }
    assert actual == pytest.approx(
        {page: scores[page] for page in actual.keys() & unreviewed}
    )
    assert sorted(actual.values()) == pytest.approx(
        sorted(map(scores.get, unreviewed))[-100:]
    )


@parametrize_query(rankings.pagerank_normalized)
def test_normalized_pagerank(result, data_dir):
    graph = SmallGraph.load(data_dir)
    ranks = {page: 1 / len(graph.ids) for page in graph.ids}
    for _ in range(30):
        dangling_mass = sum(
            rank for page, rank in ranks.items() if not graph.targets[page]
        )
        inflow = propagate_values(ranks, graph.edges, shared=True)
        ranks = {
            p: (0.15 + 0.85 * dangling_mass) / len(ranks) + 0.85 * inflow[p]
            for p in ranks
        }
    assert_rows_equal(result, ranks.items())


@parametrize_query(rankings.pagerank_reset_sweep)
def test_reset_sweep(result, data_dir):
    graph, expected = SmallGraph.load(data_dir), []
    for percent in (5, 15, 30, 50):
        reset_prob = percent / 100
        ranks = dict.fromkeys(graph.ids, reset_prob)
        for _ in range(10):
            inflow = propagate_values(ranks, graph.edges, shared=True)
            ranks = {
                page: reset_prob + (1 - reset_prob) * inflow[page] for page in ranks
            }
        expected += [(percent, *row) for row in ranks.items()]
    assert_rows_equal(result, expected)


@parametrize_query(rankings.pagerank_convergence_trace)
def test_convergence_trace(result, data_dir):
    graph, expected = SmallGraph.load(data_dir), []
    for iteration, (old_ranks, new_ranks) in enumerate(
        pairwise(map(graph.pagerank, range(31))), 1
    ):
        deltas = [0.0, *(abs(new_ranks[page] - old_ranks[page]) for page in new_ranks)]
        dangling_mass = math.fsum(
            rank for page, rank in new_ranks.items() if not graph.targets[page]
        )
        expected.append(
            (
                iteration,
                math.fsum(new_ranks.values()),
                dangling_mass,
                sum(deltas),
                max(deltas),
            )
        )
    assert_rows_equal(result, expected, margin=1e-9)


@parametrize_query(rankings.host_pagerank)
def test_host_pagerank(result, data_dir):
    page_hosts = load_page_hosts(data_dir)
    edges = [
        (page_hosts.get(src), page_hosts.get(dst))
        for src, dst, _ in read_table_rows(data_dir, "web_links")
    ]
    host_graph = SmallGraph(
        [(a, b) for a, b in edges if a and b and a != b], page_hosts.values()
    )
    ranks = dict.fromkeys(host_graph.ids, 0.15)
    for _ in range(10):
        ranks = {
            h: 0.15 + 0.85 * x
            for h, x in propagate_values(ranks, host_graph.edges, shared=True).items()
        }
    assert_rows_equal(result, ranks.items())


@parametrize_query(graph_tables.map_vertex_hosts)
def test_vertex_hosts(result, data_dir):
    page_hosts = load_page_hosts(data_dir)
    assert_rows_equal(
        result, [(page, page_hosts.get(page)) for page in SmallGraph.load(data_dir).ids]
    )


@parametrize_query(graph_tables.map_edge_labels)
def test_edge_labels(result, data_dir):
    links = [
        link for link in read_table_rows(data_dir, "web_links") if None not in link[:2]
    ]
    labeled_links = [
        (src, dst, "link" if label is None else label) for src, dst, label in links
    ]
    assert_rows_equal(
        result,
        [
            (src, dst, "self" if src == dst else label)
            for src, dst, label in labeled_links
        ],
    )


@parametrize_query(graph_tables.host_graph)
def test_host_graph(result, data_dir):
    page_hosts = load_page_hosts(data_dir)
    host_pair_edges = defaultdict(list)
    for src, dst, _ in read_table_rows(data_dir, "web_links"):
        if src in page_hosts and dst in page_hosts:
            host_pair_edges[page_hosts[src], page_hosts[dst]].append((src, dst))
    distinct_counts = {
        pair: map(len, map(set, zip(*edges))) for pair, edges in host_pair_edges.items()
    }
    assert_rows_equal(
        result,
        [
            (*pair, len(host_pair_edges[pair]), *distinct_counts[pair])
            for pair in host_pair_edges
        ],
    )


@parametrize_query(graph_tables.degree_distributions)
def test_degree_distributions(result, data_dir):
    expected = [
        (
            direction,
            degree,
            page_degrees.count(degree),
            sum(d >= degree for d in page_degrees) / len(page_degrees),
        )
        for direction, page_degrees in degrees(SmallGraph.load(data_dir))
        for degree in set(page_degrees)
    ]
    assert_rows_equal(result, expected)


@parametrize_query(graph_tables.degree_power_law_fit)
def test_power_law_fit(result, data_dir):
    expected = []
    for direction, page_degrees in degrees(SmallGraph.load(data_dir)):
        points = np.log10(
            list(Counter(degree for degree in page_degrees if degree).items())
        )
        coefficients = (
            np.polyfit(*points.T, 1).tolist() if len(points) > 1 else [None, None]
        )
        tail = [math.log(degree / 9.5) for degree in page_degrees if degree >= 10]
        expected.append(
            (
                direction,
                *coefficients,
                len(tail),
                1 + len(tail) / sum(tail) if tail else None,
            )
        )
    assert_rows_equal(result, expected, margin=1e-9)


@parametrize_query(graph_tables.link_history_job)
def test_link_history(result, data_dir):
    periods = defaultdict(
        list, {edge: [[None, None]] for edge in SmallGraph.load(data_dir).edges}
    )
    events = sorted(
        read_table_rows(data_dir, "link_events"), key=lambda event: (event[4], event[0])
    )
    valid_events = (
        e for e in events if None not in e[1:3] and e[3] in ("add", "remove")
    )
    for (src, dst, ts), event_type in {
        (s, d, ts): event_type for _, s, d, event_type, ts, _ in valid_events
    }.items():
        history = periods[src, dst]
        is_active = history and history[-1][1] is None
        if event_type == "add" and not is_active:
            history.append([ts, None])
        elif event_type == "remove" and is_active:
            history[-1][1] = ts
    numbered_periods = (
        (link, enumerate(history, 1)) for link, history in periods.items()
    )
    assert_rows_equal(
        result,
        [
            (*link, n, *period)
            for link, history in numbered_periods
            for n, period in history
        ],
    )


@parametrize_query(structure.link_reciprocity)
def test_reciprocity(result, data_dir):
    graph = load_simple_graph(data_dir)
    counts = [
        (p, len(targets), len(targets & graph.sources[p]))
        for p, targets in graph.targets.items()
    ]
    assert_rows_equal(
        result,
        [(page, n, n_reciprocal, n_reciprocal / n) for page, n, n_reciprocal in counts],
    )


@parametrize_query(structure.link_clustering)
def test_clustering_coefficient(result, data_dir):
    adjacency = load_simple_graph(data_dir).neighbors
    expected = []
    for page, neighbors in adjacency.items():
        triangles = (
            sum(len(neighbors & adjacency[neighbor]) for neighbor in neighbors) // 2
        )
        expected.append(
            (
                page,
                len(neighbors),
                triangles,
                triangles / max(math.comb(len(neighbors), 2), 1),
            )
        )
    assert_rows_equal(result, expected)


@parametrize_query(structure.mirror_groups)
def test_mirror_groups(result, data_dir):
    groups = defaultdict(list)
    for page, targets in load_simple_graph(data_dir).targets.items():
        groups[frozenset(targets)].append(page)
    mirrors = [
        (pages, len(dst_ids))
        for dst_ids, pages in groups.items()
        if len(dst_ids) >= 5 and len(pages) > 1
    ]
    assert_rows_equal(
        result, [(p, min(pages), len(pages), n) for pages, n in mirrors for p in pages]
    )
