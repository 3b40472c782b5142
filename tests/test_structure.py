"""Tests for graph traversals and similarity joins on worst-case graph topologies."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from linkrank import Graph
from linkrank.operators import cocitation, reachability
from linkrank.operators.components import strong_components, weak_components
from linkrank.operators.cores import core_numbers
from linkrank.operators.link_sets import find_similar_link_sets
from linkrank.operators.web_structure import bow_tie
from linkrank.scratch import stage
from tests.brute_force import SmallGraph, component_rows
from tests.comparison import assert_rows_equal, collect_by_id
from tests.graphs import make_graph, make_ids_df, random_edges

LONG_CHAIN = random.Random(0).sample(range(1000, 10**6), 5000)


def test_weak_components_of_long_sorted_chain(spark):
    edges = [*pairwise(range(3000)), (5000, 5001)]
    expected = component_rows(SmallGraph(edges).weak_components())
    assert_rows_equal(weak_components(make_graph(spark, edges)), expected)


def test_strong_components_without_giant_component(spark):
    rings = [
        (3 * ring + i, 3 * ring + (i + 1) % 3)
        for ring in range(100, 108)
        for i in range(3)
    ]
    edges = random_edges(5, 150, 200) + rings + list(pairwise(range(300, 324, 3)))
    expected = component_rows(SmallGraph(edges).strong_components())
    assert_rows_equal(strong_components(make_graph(spark, edges)), expected)


def test_strong_components_of_long_ring_requiring_shortcuts(spark):
    edges = [*pairwise([*range(3000), 0]), *pairwise(range(2999, 3080))]
    expected = component_rows(SmallGraph(edges).strong_components())
    assert_rows_equal(strong_components(make_graph(spark, edges)), expected)


def test_bow_tie_with_disconnected_components_of_equal_size(spark):
    regions = collect_by_id(
        bow_tie(make_graph(spark, [(4, 3), (3, 4), (2, 9), (9, 2)])), "region"
    )
    assert regions == {2: "core", 9: "core", 3: "disconnected", 4: "disconnected"}


@pytest.fixture
def stages_run(spark, request):
    """Yield a function that counts the Spark stages the test has run so far."""
    context = spark.sparkContext
    job_group = request.node.nodeid
    context.setJobGroup(job_group, "counted")
    tracker = context.statusTracker()

    def count_stages():
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stages = map(
            tracker.getStageInfo,
            {stage_id for job in jobs for stage_id in job.stageIds},
        )
        return sum(stage_info.numCompletedTasks > 0 for stage_info in stages)

    yield count_stages
    context.setLocalProperty("spark.jobGroup.id", None)


def assert_nearest(spark, edges, *seed_ids):
    graph = SmallGraph(edges)
    expected = graph.nearest(set(seed_ids) & set(graph.ids), graph.targets)
    actual = reachability.click_distances(
        make_graph(spark, edges), make_ids_df(spark, *seed_ids)
    )
    assert_rows_equal(actual, [(page, *values) for page, values in expected.items()])


def test_distances_overestimated_by_shortcuts_are_corrected(spark, salting):
    paths = [
        [9, *range(100, 140), 3],
        [112, 300, 125],
        [4, *range(400, 419), 130],
        [200, 110],
    ]
    edges = random_edges(2, 60, 200) + [
        edge for path in paths for edge in pairwise(path)
    ]
    assert_nearest(spark, edges, 9, 4, 9, 999)


def test_click_distances_on_long_chain_with_leaves_use_few_stages(spark, stages_run):
    bidirectional = [*pairwise(LONG_CHAIN), *pairwise(reversed(LONG_CHAIN))]
    assert_nearest(
        spark, bidirectional + [(page, -page) for page in LONG_CHAIN], LONG_CHAIN[40]
    )
    assert stages_run() < len(LONG_CHAIN) / 20


def test_dead_end_layers_on_long_chain_use_few_stages(spark, stages_run):
    edges = [*pairwise(LONG_CHAIN), *((page, -1) for page in LONG_CHAIN)]
    layers = collect_by_id(
        reachability.dead_end_layers(make_graph(spark, edges)), "layer"
    )
    assert layers == {
        page: layer for layer, page in enumerate([-1, *reversed(LONG_CHAIN)], 1)
    }
    assert stages_run() < len(LONG_CHAIN) / 20


def test_bow_tie_on_long_chain_uses_few_stages(spark, stages_run):
    edges = [*pairwise(LONG_CHAIN), (LONG_CHAIN[2001], LONG_CHAIN[2000])]
    regions = collect_by_id(bow_tie(make_graph(spark, edges)), "region")
    assert [regions[page] for page in LONG_CHAIN] == ["in"] * 2000 + ["core"] * 2 + [
        "out"
    ] * 2998
    assert stages_run() < len(LONG_CHAIN) / 5


def test_dead_end_layers_with_branching_chains_and_cycles(spark):
    paths = [
        [1, 2, 1, *range(100, 180)],
        [20, 21, 22, 20, 112],
        [30, 113],
        [30, 1],
        [31, 31, 114],
    ]
    paths += [[130, *range(200, 250), 150], [40, 177], [40, 111], [40, 111]]
    edges = [edge for path in paths for edge in pairwise(path)]
    layers = reachability.dead_end_layers(make_graph(spark, edges))
    assert collect_by_id(layers, "layer") == SmallGraph(edges).dead_end_layers()


def test_core_numbers_of_long_chain_ring_and_random_graph(spark, stages_run):
    ring = pairwise([*range(-200, -100), -200])
    edges = [*pairwise([0, *LONG_CHAIN]), *ring, *random_edges(1, 60, 300)]
    actual = collect_by_id(core_numbers(make_graph(spark, edges)), "core_number")
    assert actual == SmallGraph(edges).core_numbers()
    assert stages_run() < len(LONG_CHAIN) / 20


def test_remove_dead_ends_keeps_edges_between_remaining_vertices(spark):
    retained_edges = [(1, 2), (1, 2), (2, 1), (0, 1), (7, 7)]
    graph = make_graph(spark, retained_edges + [(2, 3), (3, 4), (3, 4), (3, 5), (4, 5)])
    layers = reachability.dead_end_layers(graph)
    assert collect_by_id(layers.dropna(), "layer") == {5: 1, 4: 2, 3: 3}
    assert_rows_equal(
        reachability.remove_dead_ends(graph, layers).edges, retained_edges
    )


@pytest.mark.parametrize(("hub_degree", "listed_hubs"), [(0, 32), (6, 32), (0, 3)])
def test_cocitation_is_exact_regardless_of_hub_selection(
    spark, hub_degree, listed_hubs
):
    hub_edges = [
        (100 + step, page) for step in (1, 2, 3) for page in range(0, 90, step)
    ]
    graph = SmallGraph(random_edges(3, 50, 280) + hub_edges)
    expected = []
    for page in graph.ids:
        sources = graph.sources[page] - {page}
        shared_counts = Counter(
            dst for src in sources for dst in graph.targets[src] - {src, page}
        )
        top_k = sorted((-n, other) for other, n in shared_counts.items() if n >= 2)[:3]
        expected += [
            (page, other, -n, position) for position, (n, other) in enumerate(top_k, 1)
        ]
    related = cocitation.cocited_pages(
        make_graph(spark, graph.edges), 3, hub_degree, listed_hubs
    )
    assert_rows_equal(related, expected)


def test_many_randomly_overlapping_hubs_produce_few_candidate_pairs(spark):
    n_hubs, degree = 5000, 80
    links = spark.range(n_hubs * degree)
    links = links.selectExpr(
        f"id div {degree} AS src", "pmod(xxhash64(id), 200000) AS id"
    )
    members = stage(
        cocitation.class_members(cocitation.hub_lists(links.distinct(), 64, 32))
    )
    assert cocitation.pair_classes(members, members, k=5).count() < 2 * n_hubs * degree


def test_cocitation_avoids_all_pairs_join_for_identical_hubs(spark):
    links = spark.range(300_000).selectExpr("-1 - id % 3 AS src", "id div 3 AS dst")
    related = cocitation.cocited_pages(Graph.from_edges(links), k=2)
    counts = related.groupBy("related_id", "shared_sources").count()
    assert_rows_equal(counts, [(0, 3, 99_999), (1, 3, 99_999), (2, 3, 2)])


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_similar_link_sets_match_brute_force_jaccard(spark, salting, threshold):
    edges = [(100 + src, dst % (6 + src % 9)) for src, dst in random_edges(4, 70, 900)]
    link_sets = {
        page: links
        for page, links in SmallGraph(edges).targets.items()
        if len(links) > 2
    }
    pairs = [
        (a, b, len(link_sets[a] & link_sets[b]) / len(link_sets[a] | link_sets[b]))
        for a, b in combinations(sorted(link_sets), 2)
    ]
    actual = find_similar_link_sets(make_graph(spark, edges), threshold, min_targets=3)
    assert_rows_equal(actual, [pair for pair in pairs if pair[2] >= threshold])


def test_pages_sharing_only_template_links_are_not_paired(spark):
    template_dst_expr = (
        "-1 - if(id % 8 = 0, id, id % 8) AS dst"  # 1 unique, 7 shared per page
    )
    links = spark.range(400_000).selectExpr("id div 8 AS src", template_dst_expr)
    assert find_similar_link_sets(Graph.from_edges(links)).isEmpty()
