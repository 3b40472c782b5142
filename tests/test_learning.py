"""Evaluate learned models on synthetic graphs with known ground truth or on held-out links."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from linkrank.learning.suggestions import (
    LINK_BACK,
    OUT_OF_THE_BLUE,
    LinkTables,
    count_routes,
)
from linkrank.operators.communities import find_communities
from linkrank.operators.hosts import page_hosts
from linkrank.operators.link_farms import detect_link_farms
from linkrank.operators.trust import review_labels
from linkrank.sources.crawl import Crawl
from tests.brute_force import SmallGraph
from tests.comparison import assert_rows_equal, collect_by_id
from tests.graphs import clustered_edges, make_graph, random_edges, table

LABELS_SCHEMA = "id long, is_spam boolean"


def build_graph_with_directories():
    edges = random_edges(6, 80, 200) + [
        (hub, p) for hub in (1, 2) for p in range(hub, 80, hub)
    ]
    edges += [(page, 1) for page in range(2, 80, 3)]
    return SmallGraph({(src, dst) for src, dst in edges if src != dst})


def all_routes(graph):
    """Yield ``(src, dst, via)`` for every route to an eligible target."""
    for src in {src for src, _ in graph.edges}:
        for dst in set(graph.ids) - graph.targets[src] - {src}:
            via_values = [
                len(graph.targets[page])
                for page in graph.targets[src] & graph.sources[dst]
            ]
            via_values += [OUT_OF_THE_BLUE] + [LINK_BACK] * (src in graph.targets[dst])
            yield from ((src, dst, via) for via in via_values)


def test_route_counts_match_brute_force_enumeration(spark):
    graph = build_graph_with_directories()
    positive_edges = {
        (src, dst) for src, dst in random_edges(7, 80, 150) if src != dst
    } - set(graph.edges)
    route_counts = Counter()
    positive_counts = Counter()
    for src, dst, via in all_routes(graph):
        route_counts[via, len(graph.sources[dst])] += 1
        positive_counts[via, len(graph.sources[dst])] += (src, dst) in positive_edges
    known_links = LinkTables.of(make_graph(spark, graph.edges))
    counts_df = count_routes(known_links, make_graph(spark, positive_edges).edges)
    expected = [
        (*key, float(n), float(positive_counts[key])) for key, n in route_counts.items()
    ]
    assert_rows_equal(counts_df.where("routes != 0"), expected)


def test_detects_planted_communities_despite_hub_page(spark):
    edges = clustered_edges(n_clusters=6, size=20, degree=8) + [
        (p, 0) for p in range(0, 120, 2)
    ]
    communities = find_communities(make_graph(spark, edges))
    graph = SmallGraph(edges)
    assert communities.modularity == pytest.approx(
        graph.modularity(collect_by_id(communities.members, "community"))
    )
    assert communities.modularity >= 0.95 * graph.modularity(
        {page: page // 20 for page in graph.ids}
    )


def test_isolated_pairs_merge_instead_of_swapping_communities(spark):
    communities = find_communities(
        make_graph(spark, [(page, page + 1) for page in range(0, 80, 2)])
    )
    assert collect_by_id(communities.members, "community") == {
        page: page - page % 2 for page in range(80)
    }


def test_detects_planted_link_farms_without_false_positives(spark):
    rng = random.Random(9)
    sites = ["allied", "partner", "reported", "cleared", "honest", "small"]
    homepages = dict(zip(sites, range(1000, 1600, 100)))
    reciprocal_links = [(1000, 1100), (1100, 1000), (1100, 1300), (1300, 1100)]
    edges = random_edges(9, 200, 900) + reciprocal_links
    hosts = []
    for host, homepage in homepages.items():
        hosts += [(page, host) for page in range(homepage, homepage + 9)]
        for page in range(homepage + 1, homepage + 9):
            edges += [(page, homepage), (homepage, page), (page, rng.randrange(5))]
            if host in ("reported", "honest"):
                edges += [(rng.randrange(200), page) for _ in range(3)]
    labels_df = table(spark, LABELS_SCHEMA, [(1203, True), (1204, True), (1300, False)])
    hosts = table(spark, "id long, host string", hosts)

    farms = detect_link_farms(make_graph(spark, edges), hosts, labels_df).toArrow()
    assert collect_by_id(farms, "target") == {
        t + n: t for t in (1000, 1100, 1200) for n in range(9)
    }
    assert Counter(collect_by_id(farms, "alliance").values()) == {1000: 18, 1200: 9}


def test_link_farm_recall_and_false_positive_rate_on_held_out_labels(
    spark, crawl_folder
):
    crawl = Crawl(spark, crawl_folder("sf0.01"))
    labels_df = review_labels(crawl.table("page_reviews"))
    hosts_df = page_hosts(crawl.table("web_pages"))
    farms = collect_by_id(
        detect_link_farms(crawl.link_graph(), hosts_df, labels_df.where("id % 5 != 0")),
        "target",
    )
    held_out = collect_by_id(labels_df.where("id % 5 = 0"), "is_spam")
    assert (
        np.mean([page in farms for page, is_spam in held_out.items() if is_spam]) > 0.75
    )
    assert (
        np.mean([page in farms for page, is_spam in held_out.items() if not is_spam])
        < 0.02
    )
