"""Tests for graph construction, joins and aggregations."""

import pytest
from pyspark.sql.functions import col, concat, lit

from linkrank import Graph
from linkrank.operators.degree_reports import graph_counts, in_degree_distribution
from linkrank.operators.sampling import sample_vertices
from linkrank.operators.updates import apply_link_states, link_states, upsert_pages
from linkrank.sources.crawl import Crawl
from tests.comparison import assert_rows_equal, collect_by_id, collect_tuples
from tests.graphs import (
    MIXED_EDGES,
    MIXED_PAGES,
    make_graph,
    make_mixed_graph,
    random_edges,
    table,
)


@pytest.fixture
def mixed(spark):
    return make_mixed_graph(spark)


def test_undeclared_endpoints_become_vertices_with_null_names(mixed):
    assert_rows_equal(
        mixed.vertices, [(*page, True) for page in MIXED_PAGES] + [(7, None, False)]
    )


def test_duplicate_id_keeps_min_name_by_code_point(spark):
    pages = [
        (1, "\U0001f600"),
        (1, "Ａ"),
        (1, None),
        (2, "a"),
        (2, "B"),
        (None, "no id"),
    ]
    links_df = table(spark, "src long, dst long", [(1, 2), (3, None), (None, 4)])
    graph = Graph.from_tables(table(spark, "id long, name string", pages), links_df)
    assert collect_by_id(graph.vertices, "name") == {1: "Ａ", 2: "B"}


def test_vertices_from_edges_get_default_name(spark):
    vertices_df = make_graph(spark, MIXED_EDGES).vertices
    assert collect_by_id(vertices_df, "name") == dict.fromkeys(
        [1, 2, 3, 4, 5, 7], "defaultProperty"
    )


def test_degrees_count_parallel_edges_and_self_loops(mixed):
    assert collect_by_id(mixed.out_degrees(), "out_degree") == {1: 3, 2: 2, 3: 2, 4: 2}
    assert collect_by_id(mixed.linked_vertices(), "in_degree") == {
        1: 1,
        2: 2,
        3: 4,
        5: 1,
        7: 1,
    }
    assert collect_tuples(graph_counts(mixed)) == [(7, 9, 8, 1, 1, 2, 1)]


def test_collapsed_edges_preserve_multiplicity(mixed):
    collapsed = Graph(mixed.vertices, mixed.pairs())
    assert_rows_equal(collapsed.degrees(), collect_tuples(mixed.degrees()))
    assert collect_tuples(graph_counts(collapsed)) == collect_tuples(
        graph_counts(mixed)
    )
    messages = {"total": col("id")}
    assert_rows_equal(
        collapsed.aggregate_neighbors(messages),
        collect_tuples(mixed.aggregate_neighbors(messages)),
    )


def test_in_degree_distribution_is_sorted_by_degree(mixed):
    points = collect_tuples(
        in_degree_distribution(mixed.in_degrees()).select("log_degree", "log_count")
    )
    expected = [(0, 0.477121), (0.301030, 0), (0.602060, 0)]
    assert points == [pytest.approx(point, abs=1e-6) for point in expected]


def test_transition_weights_sum_to_one_per_source(mixed):
    totals_df = mixed.transition_weights().groupBy("src").sum("weight")
    assert_rows_equal(totals_df, [(source, 1.0) for source in (1, 2, 3, 4)])


def test_outer_join_applies_defaults_only_to_unmatched_vertices(spark, mixed):
    scores_df = table(spark, "id long, score double", [(1, 0.5), (2, None), (99, 0.1)])
    joined = mixed.outer_join_vertices(scores_df, {"score": -1.0})
    assert collect_by_id(joined.vertices, "score") == {
        1: 0.5,
        2: None,
        **dict.fromkeys(range(3, 8), -1.0),
    }


def test_update_preserves_unmatched_vertices(spark, mixed):
    suffixes_df = table(
        spark, "id long, name string", [(5, "hole"), (6, None), (99, "x")]
    )
    updated = mixed.update_vertices(suffixes_df, name=concat("name", "update.name"))
    assert collect_by_id(updated.vertices, "name") == dict(MIXED_PAGES) | {
        5: "sink hole",
        6: None,
        7: None,
    }


def test_mapping_cannot_change_topology(mixed):
    with pytest.raises(ValueError, match="ids"):
        mixed.map_vertices(id=lit(1))
    with pytest.raises(ValueError, match="ends"):
        mixed.map_edges(dst=lit(1))


def test_triplets_include_src_and_dst_attributes(mixed, salting):
    names = dict(MIXED_PAGES)
    expected = [(src, dst, names[src], names.get(dst)) for src, dst in MIXED_EDGES]
    assert_rows_equal(
        mixed.triplets().select("src", "dst", "src_name", "dst_name"), expected
    )


def test_aggregate_neighbors_omits_vertices_without_messages(mixed):
    sums_df = mixed.aggregate_neighbors({"sources": col("id")}, {"targets": col("id")})
    expected = [
        (1, 3, 7),
        (2, 2, 8),
        (3, 10, 4),
        (4, None, 10),
        (5, 2, None),
        (7, 4, None),
    ]
    assert_rows_equal(sums_df, expected)


def test_sample_depends_on_seed_but_not_on_partitioning(spark):
    graph = make_graph(spark, random_edges(1, 300, 900))
    repartitioned = Graph.from_edges(graph.edges.repartition(5))
    sample = sorted(collect_tuples(sample_vertices(graph, 0.3, seed=1).edges))
    assert sample == sorted(
        collect_tuples(sample_vertices(repartitioned, 0.3, seed=1).edges)
    )
    assert sample != sorted(collect_tuples(sample_vertices(graph, 0.3, seed=2).edges))


def test_applying_change_feed_is_idempotent(spark, crawl_folder):
    crawl = Crawl(spark, crawl_folder("tricky"))
    updates_df = crawl.table("page_updates")
    states_df = link_states(crawl.table("link_events"))
    pages_df = upsert_pages(crawl.table("web_pages"), updates_df).drop("status")
    assert_rows_equal(
        upsert_pages(pages_df, updates_df).drop("status"), collect_tuples(pages_df)
    )
    pairs_df = apply_link_states(crawl.graph().pairs(), states_df)
    assert_rows_equal(apply_link_states(pairs_df, states_df), collect_tuples(pairs_df))
