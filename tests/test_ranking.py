"""Tests for the ranking algorithms on graphs small enough to verify by hand."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from linkrank import Graph
from linkrank.operators.hits import mutual_hits, square_root_authority, square_root_hits
from linkrank.operators.pagerank import (
    NotConvergedWarning,
    converged_pagerank,
    cumulative_pagerank,
    gated_pagerank,
    normalized_pagerank,
    pagerank,
    resumable_pagerank,
)
from linkrank.operators.score_reports import rank_correlations, score_distribution
from linkrank.operators.score_table import build_score_table
from linkrank.operators.trust import random_scores, seeded_trustrank, trustrank
from linkrank.sources.snapshots import SnapshotTable
from tests.brute_force import SmallGraph
from tests.comparison import (
    assert_rows_equal,
    collect_by_id,
    collect_by_key,
    collect_tuples,
)
from tests.graphs import MIXED_EDGES, make_graph, make_ids_df, make_mixed_graph, table

CYCLE = [(1, 2), (2, 3), (3, 1)]
CHAIN = [(1, 2), (2, 3)]

# Expected scores for pages 1 to 7 of the mixed graph after three iterations.
MIXED_SCORES = {
    "plain": [0.378344531, 0.327419792, 0.646032552, 0.15, 0.265228125, 0.15, 0.21375],
    "cumulative": [1.409064063, 1.139339583, 2.841190104, 0.3, 0.92995625, 0.3, 0.6825],
    "gated": [1.354876563, 1.139339583, 2.532002604, 0.3, 0.92995625, 0.3, 0.4275],
    "trust": [0.152660156, 0.105632292, 0.366941927, 0.33, 0.106715625, 0.42, 0.21975],
    "authority": [0.262621216, 0.224027215, 0.232734686, 0.224027215]
    + [0.288675135] * 3,
    "hub": [0.181319725, 0.199909624, 0.312996239, 0.288675135]
    + [0.141357451, 0.288675135, 0.158511657],
}


def assert_scores(df, column, expected):
    assert collect_by_id(df, column) == pytest.approx(
        dict(enumerate(expected, 1)), abs=1e-9
    )


def build_priors(graph):
    return graph.vertices.select("id", (col("id") / 10).alias("prior"))


@pytest.mark.parametrize(
    ("scorer", "form"),
    [
        (pagerank, "plain"),
        (cumulative_pagerank, "cumulative"),
        (gated_pagerank, "gated"),
    ],
)
def test_pagerank_variants_on_mixed_graph(spark, scorer, form):
    assert_scores(scorer(make_mixed_graph(spark), 3), "rank", MIXED_SCORES[form])


def test_trustrank_accumulates_for_pages_without_in_links(spark):
    graph = make_mixed_graph(spark)
    assert_scores(
        trustrank(graph, 3, build_priors(graph)), "trust", MIXED_SCORES["trust"]
    )


def test_square_root_hits_on_mixed_graph(spark):
    scores = square_root_hits(make_mixed_graph(spark), iteration_limit=4)
    assert_scores(scores, "authority", MIXED_SCORES["authority"])
    assert_scores(scores, "hub", MIXED_SCORES["hub"])


def test_authority_on_reversed_graph_equals_hub_score(spark, salting):
    scores = square_root_authority(
        make_mixed_graph(spark).reversed(), iteration_limit=4
    )
    assert_scores(scores, "authority", MIXED_SCORES["hub"])


def test_cycle_ranks_match_closed_form_across_checkpoints(spark):
    cycle = make_graph(spark, CYCLE)
    assert_scores(pagerank(cycle, 11, reset_prob=0.2), "rank", [1 - 0.8**12] * 3)
    assert_scores(gated_pagerank(cycle, 11), "rank", [0.3 * 1.85**11] * 3)


@pytest.mark.parametrize(
    ("threshold", "ranks"), [(0.1, [0.3, 0.555, 1.02675]), (0.3, [0.3] * 3)]
)
def test_gated_pagerank_stops_when_no_vertex_is_active(spark, threshold, ranks):
    scores = gated_pagerank(make_graph(spark, CHAIN), 1_000_000, threshold=threshold)
    assert_scores(scores, "rank", ranks)


def test_zero_iterations_return_initial_scores(spark):
    chain = make_graph(spark, CHAIN)
    assert_scores(pagerank(chain, 0), "rank", [0.15] * 3)
    assert_scores(square_root_hits(chain, iteration_limit=1), "hub", [1.0] * 3)


def test_graph_without_edges(spark):
    graph = Graph.from_tables(
        make_ids_df(spark, 1, 2), table(spark, "src long, dst long", [])
    )
    assert_scores(normalized_pagerank(graph, 2), "rank", [0.5, 0.5])
    assert_scores(mutual_hits(graph, 1), "authority", [0.0, 0.0])
    assert_scores(
        seeded_trustrank(graph, make_ids_df(spark, 99), 1), "trust", [0.0, 0.0]
    )


@pytest.mark.parametrize(
    "arguments", [{"iterations": -1}, {"reset_prob": 1}, {"reset_prob": -0.1}]
)
def test_pagerank_rejects_invalid_parameters(spark, arguments):
    with pytest.raises(ValueError):
        pagerank(make_graph(spark, CHAIN), **arguments)


def test_random_priors_are_deterministic_per_seed_and_id(spark):
    ids = make_ids_df(spark, 1, 2)
    assert_scores(
        random_scores(ids.repartition(2), 42), "score", [0.347867112, 0.468102446]
    )
    assert collect_by_id(random_scores(ids, 43), "score") != collect_by_id(
        random_scores(ids, 42), "score"
    )


def test_rank_equal_to_reset_probability_falls_in_lower_bucket(spark):
    ranks = table(spark, "id long, rank double", enumerate(MIXED_SCORES["plain"]))
    histogram = collect_by_key(
        score_distribution(ranks, "rank", 0.001), "bucket_no", "fraction"
    )
    assert histogram == {149: 2 / 7, **dict.fromkeys([213, 265, 327, 378, 646], 1 / 7)}


def test_rank_correlation_with_ties_and_constant_score(spark):
    rows = [
        (1, 1.0, 10.0, 5.0),
        (2, 2.0, 10.0, 5.0),
        (3, 3.0, 30.0, 5.0),
        (4, 3.0, 20.0, 5.0),
    ]
    scores = table(spark, "id long, a double, b double, flat double", rows)
    expected = [("a", "b", 8 / 9), ("a", "flat", None), ("b", "flat", None)]
    assert_rows_equal(rank_correlations(scores, ["flat", "b", "a"]), expected)


def test_constant_score_has_null_correlation_despite_partition_rounding(spark):
    sources = np.random.default_rng(1).integers(0, 26_078, 26_078).tolist()
    scores = build_score_table(
        make_graph(spark, zip(sources, range(26_078))), iterations=10
    )
    actual = collect_tuples(
        rank_correlations(scores, ["in_degree", "rank", "authority", "hub"])
    )
    assert [value for *pair, value in actual if "in_degree" in pair] == [None] * 3


def test_warns_when_max_iterations_reached_before_convergence(spark):
    with pytest.warns(NotConvergedWarning, match="3 iterations"):
        ranks = converged_pagerank(make_graph(spark, CYCLE), max_iterations=3)
    assert_scores(ranks, "rank", [1 - 0.85**4] * 3)


@pytest.mark.filterwarnings("error::linkrank.operators.pagerank.NotConvergedWarning")
def test_warm_start_on_unchanged_graph_converges_immediately(spark):
    stored = make_ids_df(spark, 1, 2, 3, 99).withColumn("rank", lit(1.0))
    ranks = converged_pagerank(
        make_graph(spark, CYCLE), start_from=stored, max_iterations=2
    )
    assert_scores(ranks, "rank", [1.0] * 3)


def test_resumed_run_ignores_uncommitted_snapshot(spark, tmp_path):
    graph = make_graph(spark, MIXED_EDGES)
    assert resumable_pagerank(graph, str(tmp_path), 5, stop_after=2) is None
    (progress_dir,) = tmp_path.iterdir()
    # Simulate a snapshot write that failed before it was committed.
    uncommitted_dir = progress_dir / "version-0000000005-dead"
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_text("torn")

    ranks = resumable_pagerank(graph, str(tmp_path), 5)
    assert_rows_equal(ranks, SmallGraph(MIXED_EDGES).pagerank(5).items())


def test_resumed_run_reuses_saved_ranks_only_for_same_graph(spark, tmp_path):
    def run_pagerank(edges, **options):
        return resumable_pagerank(make_graph(spark, edges), str(tmp_path), 3, **options)

    run_pagerank(CYCLE, stop_after=1)
    (progress_dir,) = tmp_path.iterdir()
    sentinel_ranks = make_ids_df(spark, 1, 2, 3).withColumn("rank", lit(3.0))
    SnapshotTable(spark, str(progress_dir)).publish(sentinel_ranks, version=2)
    assert_scores(run_pagerank(reversed(CYCLE)), "rank", [2.7] * 3)
    assert_scores(run_pagerank(edge[::-1] for edge in CYCLE), "rank", [1 - 0.85**4] * 3)
