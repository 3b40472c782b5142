"""Shuffle volume tests: iterative operators shuffle arrays per block, not rows per page or link."""

import pickle
from itertools import pairwise

import numpy as np
import pytest
from pyspark import RDD

from linkrank import Graph
from linkrank.operators.communities import find_communities
from linkrank.operators.cores import core_numbers
from linkrank.operators.hits import (
    mutual_hits,
    build_square_root_iterations,
    square_root_hits,
)
from linkrank.operators.pagerank import (
    converged_pagerank,
    convergence_trace,
    normalized_pagerank,
    pagerank,
    resumable_pagerank,
    topic_pagerank,
)
from linkrank.operators.routes import Direction
from linkrank.operators.score_table import build_score_table
from linkrank.operators.skew import HOT_KEY_SETTING
from linkrank.operators.tiles import (
    Iteration,
    TileSide,
    constant_columns,
    select_columns,
    open_tiles,
    decode_messages,
)
from linkrank.operators.trust import rank_and_trust, trustrank
from linkrank.operators.updates import apply_link_states
from linkrank.operators.web_structure import rank_sinks
from linkrank.session import temporary_settings
from tests.brute_force import SmallGraph
from tests.comparison import assert_rows_equal, collect_by_id
from tests.graphs import clustered_edges, make_graph, make_ids_df, random_edges, table

N_PAGES = 2000
EDGES = random_edges(5, N_PAGES, 8 * N_PAGES)


def track_shuffle_metrics(spark, monkeypatch, metric, row_size_fn):
    """Return a list that records each pre-checkpoint shuffle's ``metric`` and shuffled RDD sizes."""
    dataframe_cls = type(spark.range(0))
    measurements = []
    original_checkpoint = dataframe_cls.checkpoint
    original_partition_by = RDD.partitionBy

    def record_exchange_metrics(node):
        if node.nodeName() == "Exchange":
            measurements.append(node.metrics().apply(metric).value())
        for child_index in range(node.children().size()):
            record_exchange_metrics(node.children().apply(child_index))

    def checkpoint_with_metrics(df):
        checkpointed_df = original_checkpoint(df)
        record_exchange_metrics(df._jdf.queryExecution().executedPlan())
        return checkpointed_df

    def partition_by_with_metrics(rdd, *args):
        measurements.append(rdd.map(row_size_fn).sum())
        return original_partition_by(rdd, *args)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_with_metrics)
    monkeypatch.setattr(RDD, "partitionBy", partition_by_with_metrics)
    return measurements


@pytest.fixture
def shuffle_sizes(spark, monkeypatch):
    """Record the number of rows in each shuffle of an iterative operator."""
    return track_shuffle_metrics(
        spark, monkeypatch, "shuffleRecordsWritten", lambda _: 1
    )


@pytest.fixture
def shuffle_bytes(spark, monkeypatch):
    """Record the number of bytes in each shuffle of an iterative operator."""
    return track_shuffle_metrics(
        spark, monkeypatch, "dataSize", lambda row: len(pickle.dumps(row))
    )


@pytest.fixture
def rows_shuffled(shuffle_sizes):
    """Provide a callable that returns the row count of the largest recorded shuffle."""
    return lambda: max(shuffle_sizes)


def test_tiles_avoid_reshuffling_and_balance_high_degree_vertex_edges(spark, plan_of):
    inbound_df = spark.range(1, 3000).selectExpr("id AS src", "0L AS dst")
    links_df = inbound_df.union(inbound_df.select("dst", "src"))
    step = Iteration(lambda _, received: {"x": received["x"]}, select_columns("x"))
    with open_tiles(Graph.from_edges(links_df)) as tiles:
        plan = plan_of(tiles.chain([step] * 2, None, constant_columns(x=1)))
        sums = collect_by_id(
            tiles.table(tiles.run([step], start=constant_columns(x=1)), "x double"), "x"
        )
        first_block = tiles.layout.where("block = 0").toArrow()
    tile_sides = decode_messages(first_block, Direction.FORWARD, Direction.BACKWARD)
    n_edges = sum(len(side.members) for *_, side in tile_sides)
    assert n_edges == pytest.approx(tiles.n_edges / tiles.n_blocks, rel=0.1)
    assert sums == {0: 2999, **dict.fromkeys(range(1, 3000), 1)}
    assert "ENSURE_REQUIREMENTS" not in plan


def test_core_numbers_avoids_per_link_shuffle(spark, rows_shuffled):
    edges = [
        (page, (page + offset) % N_PAGES)
        for page in range(N_PAGES)
        for offset in (1, 2, 3)
    ]
    actual = collect_by_id(
        core_numbers(make_graph(spark, [*edges, (0, -1)])), "core_number"
    )
    assert actual == {-1: 1, **dict.fromkeys(range(N_PAGES), 6)}
    assert rows_shuffled() < N_PAGES / 10


def test_warm_start_pagerank_avoids_per_page_shuffle(spark, rows_shuffled):
    expected = SmallGraph(EDGES).pagerank()
    initial_ranks_df = table(spark, "id long, rank double", expected.items())
    ranks_df = converged_pagerank(make_graph(spark, EDGES), start_from=initial_ranks_df)
    assert collect_by_id(ranks_df, "rank") == pytest.approx(expected, rel=1e-4)
    assert rows_shuffled() < N_PAGES / 10


def test_topic_pagerank_shuffles_topics_in_column_batches(
    spark, rows_shuffled, monkeypatch
):
    monkeypatch.setattr("linkrank.operators.tiles.MAX_COLUMNS", 2)
    seeds = [("a", 1), ("b", 2), ("c", 3)]
    graph = SmallGraph(EDGES)
    seeds_df = table(spark, "topic string, id long", [*seeds, ("a", 1), ("d", -1)])
    topic_ranks = {
        topic: graph.walk({seed: 0.15}, 3, 1 / 0.15) for topic, seed in seeds
    }
    expected = [
        (t, page, rank)
        for t, ranks in topic_ranks.items()
        for page, rank in ranks.items()
        if rank > 0
    ]
    assert_rows_equal(topic_pagerank(make_graph(spark, EDGES), seeds_df, 3), expected)
    assert rows_shuffled() < N_PAGES / 10


def test_trustrank_avoids_per_page_shuffle(spark, rows_shuffled):
    assert trustrank(make_graph(spark, EDGES), 2).count() == N_PAGES
    assert rows_shuffled() < N_PAGES / 10


def test_pagerank_avoids_per_page_shuffle(spark, rows_shuffled):
    assert_rows_equal(
        pagerank(make_graph(spark, EDGES), 2), SmallGraph(EDGES).pagerank(2).items()
    )
    assert rows_shuffled() < N_PAGES / 10


def test_square_root_hits_avoids_per_page_shuffle(spark, rows_shuffled):
    assert square_root_hits(make_graph(spark, EDGES), 2).count() == N_PAGES
    assert rows_shuffled() < N_PAGES / 10


def test_mutual_hits_avoids_per_page_shuffle(spark, rows_shuffled):
    hubs = collect_by_id(mutual_hits(make_graph(spark, EDGES), 1), "hub")
    assert np.linalg.norm(list(hubs.values())) == pytest.approx(1)
    assert rows_shuffled() < N_PAGES / 10


def test_build_score_table_avoids_per_page_shuffle(spark, rows_shuffled):
    ranks_df = build_score_table(make_graph(spark, EDGES), iterations=2).select(
        "id", "rank"
    )
    assert_rows_equal(ranks_df, SmallGraph(EDGES).pagerank(2).items())
    assert rows_shuffled() < N_PAGES / 10


def test_convergence_trace_avoids_per_page_shuffle(spark, rows_shuffled):
    (row,) = convergence_trace(make_graph(spark, EDGES), 1).collect()
    assert row.total_rank == pytest.approx(sum(SmallGraph(EDGES).pagerank(1).values()))
    assert rows_shuffled() < N_PAGES / 10


def test_resumable_pagerank_avoids_per_page_shuffle(spark, rows_shuffled, tmp_path):
    ranks_df = resumable_pagerank(make_graph(spark, EDGES), str(tmp_path), 2)
    assert_rows_equal(ranks_df, SmallGraph(EDGES).pagerank(2).items())
    assert rows_shuffled() < N_PAGES / 10


def test_normalized_pagerank_avoids_per_page_shuffle(spark, rows_shuffled):
    ranks = collect_by_id(
        normalized_pagerank(make_graph(spark, [*EDGES, (0, -1), (1, -2)]), 2), "rank"
    )
    assert sum(ranks.values()) == pytest.approx(1, rel=1e-12)
    assert rows_shuffled() < N_PAGES / 10


def test_rank_and_trust_avoids_per_page_shuffle(spark, rows_shuffled):
    scores_df = rank_and_trust(
        make_graph(spark, EDGES), make_ids_df(spark, 1, 1, -1), 2
    )
    expected_trust = SmallGraph(EDGES).walk({1: 0.15}, 2, 1 / 0.15)
    assert_rows_equal(scores_df.select("id", "trustrank"), expected_trust.items())
    assert rows_shuffled() < N_PAGES / 10


def test_rank_sinks_skips_label_propagation_in_giant_component(spark, rows_shuffled):
    long_path_edges = pairwise([1, *range(-40, -20), 2])
    sink_candidate_edges = [
        (0, -1),
        (0, -1),
        (-1, -2),
        (-2, -1),
        (-3, -3),
        (3, -4),
        (-5, -5),
        (-5, -4),
    ]
    edges = [*EDGES, *long_path_edges, *sink_candidate_edges]
    ranks_df = table(
        spark, "id long, rank double", [(page, 0.5) for page in SmallGraph(edges).ids]
    )
    assert_rows_equal(
        rank_sinks(make_graph(spark, edges), ranks_df),
        [(-2, 2, 2, 1.0), (-3, 1, 0, 0.5)],
    )
    assert rows_shuffled() < N_PAGES / 10


def test_apply_link_states_materializes_join_result(spark, plan_of):
    pairs_df = make_graph(
        spark, [(1, 2), (1, 2), (2, 3), (2, 3), (3, 4), (3, 4)]
    ).pairs()
    states = [(1, 2, True), (2, 3, False), (5, 6, True), (6, 7, False)]
    updated_df = apply_link_states(
        pairs_df, table(spark, "src long, dst long, live boolean", states)
    )
    assert "Join" not in plan_of(updated_df)
    assert_rows_equal(updated_df, [(1, 2, 2), (3, 4, 2), (5, 6, 1)])


def test_community_sweep_uses_single_per_link_shuffle(spark, shuffle_sizes):
    result = find_communities(make_graph(spark, EDGES), sweeps=1, min_gain=1)
    communities = collect_by_id(result.members, "community")
    assert result.modularity == pytest.approx(SmallGraph(EDGES).modularity(communities))
    assert sum(n_rows > 2 * N_PAGES for n_rows in shuffle_sizes) == 1
    with temporary_settings(spark, {HOT_KEY_SETTING: "15"}):
        salted_result = find_communities(make_graph(spark, EDGES), sweeps=1, min_gain=1)
    assert collect_by_id(salted_result.members, "community") == communities


def test_square_root_hits_compresses_early_iterations_and_preserves_scores():
    src, dst = np.array(sorted(EDGES)).T
    hubs, out_degrees = np.unique(src, return_counts=True)
    empty = src[:0]
    pages = {"id": np.arange(N_PAGES), "out_degree": np.bincount(src)}
    sender = TileSide(empty, dst, out_degrees, np.ones(len(dst)))
    receiver = TileSide(hubs, empty, empty, empty)
    actual = np.ones(N_PAGES)
    expected = np.ones(N_PAGES)
    n_bytes = 0
    for iteration, step in enumerate(
        build_square_root_iterations(len(EDGES), 100, with_hubs=False), 1
    ):
        message = step.pack(sender, actual)
        n_bytes += len(pickle.dumps(message))
        received = step.merge(pages, [(receiver, "authority", message)])
        actual = step.update(pages, received)["authority"]
        sums = np.where(pages["out_degree"] > 0, np.bincount(src, expected[dst]), 1)
        expected = np.sqrt(sums / (len(EDGES) + iteration))
    assert np.allclose(actual, expected, rtol=2e-15, atol=0)
    assert n_bytes < 99 * N_PAGES * 8 / 2


def test_trustrank_does_not_shuffle_intra_block_contributions(spark, shuffle_bytes):
    graph = make_graph(spark, [(page, page) for page in range(N_PAGES)])
    priors_df = graph.vertices.selectExpr("id", f"id / {N_PAGES} AS prior")
    expected = {
        page: 0.15 * 0.85**3 + page / N_PAGES * (1 - 0.85**3) for page in range(N_PAGES)
    }
    assert_rows_equal(
        trustrank(graph, 3, priors_df).select("id", "trust"), expected.items()
    )
    assert max(shuffle_bytes[-3:]) < N_PAGES


def test_converged_pagerank_shuffles_reduced_precision_values(spark, shuffle_bytes):
    fan_out_edges = [(0, -page) for page in range(1, 1100)]
    ranks = collect_by_id(
        converged_pagerank(make_graph(spark, EDGES + fan_out_edges)), "rank"
    )
    assert ranks == pytest.approx(
        SmallGraph(EDGES + fan_out_edges).pagerank(), rel=1e-4
    )
    assert np.median(shuffle_bytes) < 4 * len(ranks)


def test_trustrank_predictive_encoding_reduces_bytes_and_preserves_precision(
    spark, shuffle_bytes
):
    chain_edges = pairwise([0, *range(-200, -100)])
    decaying_trust_edges = [(-1, -2), (-2, -1), (-3, -3), (-3, -4), (-3, 5)]
    edges = [
        *EDGES,
        *chain_edges,
        *decaying_trust_edges,
        *((1, page) for page in range(N_PAGES)),
    ]
    ids, endpoint_indices = np.unique(edges, return_inverse=True)
    src, dst = endpoint_indices.reshape(-1, 2).T
    prior = np.where(ids >= 0, np.random.default_rng(1).random(len(ids)), 0.0)
    expected = np.full(len(ids), 0.15)
    has_in_links = np.bincount(dst, minlength=len(ids)) > 0
    for _ in range(100):
        incoming_trust = np.bincount(
            dst, expected[src] / np.bincount(src)[src], len(ids)
        )
        expected = 0.15 * prior + np.where(
            has_in_links, 0.85 * incoming_trust, expected
        )

    priors_df = table(spark, "id long, prior double", zip(ids.tolist(), prior.tolist()))
    trust = collect_by_id(trustrank(make_graph(spark, edges), 100, priors_df), "trust")
    actual = np.array([trust[page] for page in ids])
    assert np.allclose(actual, expected, rtol=1e-10, atol=0)
    assert np.allclose(actual[ids > -100], expected[ids > -100], rtol=1e-13, atol=0)
    assert np.median(shuffle_bytes) < 3 * N_PAGES


def test_trustrank_preserves_exact_values_at_bucket_boundaries(spark):
    edges = [(1, 3), (2, 3), (3, 4), (5, 6), (5, 7), (5, 8)]
    priors_df = table(spark, "id long, prior double", [(1, 0.0)])
    trust = collect_by_id(trustrank(make_graph(spark, edges), 5, priors_df), "trust")
    split_trust = 0.85 * (0.15 * (1 / 3))
    source_trust = dict.fromkeys([1, 2, 5], 0.15)
    assert trust == {
        **source_trust,
        3: 0.85 * 0.3,
        4: 0.85 * (0.85 * 0.3),
        6: split_trust,
        7: split_trust,
        8: split_trust,
    }


def build_named_graph(spark, names, edges, id_type="long"):
    pages_df = table(spark, "id long, name string", names)
    links_df = table(spark, "src long, dst long", edges)
    return Graph.from_tables(
        pages_df.withColumn("id", pages_df.id.cast(id_type)),
        links_df.select(links_df.src.cast(id_type), links_df.dst.cast(id_type)),
    )


def reference_trust_scores(pages, edges, priors, iterations):
    ids = np.unique([*pages, *(endpoint for edge in edges for endpoint in edge)])
    src, dst = np.searchsorted(ids, edges).T
    prior = np.array([priors.get(page, 0.0) for page in ids])
    trust = np.full(len(ids), 0.15)
    has_in_links = np.bincount(dst, minlength=len(ids)) > 0
    for _ in range(iterations):
        incoming_trust = np.bincount(dst, trust[src] / np.bincount(src)[src], len(ids))
        trust = 0.15 * prior + np.where(has_in_links, 0.85 * incoming_trust, trust)
    return dict(zip(ids.tolist(), trust.tolist()))


def test_trustrank_does_not_shuffle_intra_site_contributions(spark, shuffle_bytes):
    n_sites, site_size = 800, 25
    ids = np.random.default_rng(2).permutation(n_sites * site_size).tolist()
    names = [
        (page, f"http://site{n // site_size}.example/{n}") for n, page in enumerate(ids)
    ]
    edges = [
        (ids[src], ids[dst]) for src, dst in clustered_edges(n_sites, site_size, 4)
    ]
    priors = {page: page / len(ids) for page in ids}
    priors_df = table(spark, "id long, prior double", priors.items())
    trust = collect_by_id(
        trustrank(build_named_graph(spark, names, edges), 4, priors_df), "trust"
    )
    assert trust == pytest.approx(
        reference_trust_scores(ids, edges, priors, 4), rel=1e-12, abs=0
    )
    assert max(shuffle_bytes[-3:]) < 2 * len(ids)
