"""Batch jobs that turn text files into scores, reports and tables. Each job returns its result."""

import sys
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from linkrank.graph import DEFAULT_NAME, Graph
from linkrank.operators.degree_reports import in_degree_distribution
from linkrank.operators.hits import square_root_authority, square_root_hits
from linkrank.operators.ordering import with_positions
from linkrank.operators.pagerank import RESET_PROB, converged_pagerank, pagerank
from linkrank.operators.score_reports import (
    AUTHORITY_BUCKET_WIDTH,
    RANK_BUCKET_WIDTH,
    rank_by_score,
    score_distribution,
    top_scores,
    label_counts_by_tier,
)
from linkrank.operators.skew import join_both_endpoints
from linkrank.operators.trust import DEFAULT_SEED, rank_and_trust, trustrank
from linkrank.operators.updates import apply_link_states, link_states
from linkrank.scratch import checkpoint, stage
from linkrank.sources.graph_store import GraphStore
from linkrank.sources.reports import append_metrics, append_report
from linkrank.sources.snapshots import SnapshotTable
from linkrank.sources.text import (
    TextInput,
    edge_list_lines,
    load_edge_list_graph,
    read_tagged,
    tagged_lines,
)


@contextmanager
def timed(
    spark: SparkSession, task: str, report_path: str | None = None
) -> Iterator[None]:
    """Print a block's elapsed time to stderr and optionally append it to a report.

    Scorers evaluate eagerly, so the timing covers their full computation.
    """
    start_time = time.perf_counter()
    yield
    seconds = time.perf_counter() - start_time
    print(f"{task} took {seconds:.3f} s", file=sys.stderr)
    if report_path is not None:
        append_metrics(spark, report_path, **{f"{task}_seconds": seconds})


def score_edge_list_hits(
    spark: SparkSession,
    source: TextInput,
    iteration_limit: int = 100,
    timings: str | None = None,
) -> DataFrame:
    """Run square-root HITS on an edge list and return ``id, name, authority, hub``.

    ``iteration_limit`` is exclusive: a limit of 100 runs 99 iterations.
    """
    graph = load_edge_list_graph(spark, source)
    with timed(spark, "hits", timings):
        scores = square_root_hits(graph, iteration_limit)
    return scores.select("id", lit(DEFAULT_NAME).alias("name"), "authority", "hub")


def score_edge_list_pagerank(
    spark: SparkSession,
    source: TextInput,
    iterations: int = 10,
    reset_prob: float = RESET_PROB,
    timings: str | None = None,
) -> DataFrame:
    """Run PageRank on an edge list and return ``id, rank``."""
    graph = load_edge_list_graph(spark, source)
    with timed(spark, "pagerank", timings):
        return pagerank(graph, iterations, reset_prob)


def score_edge_list_trustrank(
    spark: SparkSession,
    source: TextInput,
    iterations: int = 100,
    seed: int = DEFAULT_SEED,
    timings: str | None = None,
) -> DataFrame:
    """Run TrustRank with random priors on an edge list and return ``id, prior, trust``."""
    graph = load_edge_list_graph(spark, source)
    with timed(spark, "trustrank", timings):
        return trustrank(graph, iterations, seed=seed)


def compare_spam_demotion(
    graph: Graph, labels: DataFrame, is_held_out: Column, timings: str | None = None
) -> DataFrame:
    """Compare PageRank and TrustRank using ``label_counts_by_tier`` on the held-out labels.

    The non-spam pages in the remaining ``labels`` (``id, is_spam``) form the TrustRank seed set.
    """
    with timed(graph.edges.sparkSession, "scoring", timings):
        scores = rank_and_trust(graph, labels.where(~is_held_out & ~col("is_spam")))
    return label_counts_by_tier(
        scores, ["pagerank", "trustrank"], labels.where(is_held_out)
    )


def named_hits(graph: Graph, iteration_limit: int = 10) -> DataFrame:
    """Run square-root HITS and return ``id, name, authority, hub``.

    Names are joined last to avoid shuffling them in every iteration.
    """
    names = graph.vertices.select("id", "name")
    return names.join(square_root_hits(graph, iteration_limit), "id")


def rank_by_authority(graph: Graph, iteration_limit: int = 20) -> DataFrame:
    """Rank all pages by descending square-root authority: ``id, name, authority, hub, position``."""
    return rank_by_score(named_hits(graph, iteration_limit), "authority")


def report_in_degrees(graph: Graph, report_path: str) -> DataFrame:
    """Append ``log_degree, log_count`` to a report, sorted by ascending in-degree."""
    distribution = checkpoint(in_degree_distribution(graph.in_degrees()))
    append_report(distribution.select("log_degree", "log_count"), report_path)
    return distribution


def report_pagerank(graph: Graph, report_path: str, iterations: int = 100) -> DataFrame:
    """Append the PageRank histogram (``bucket, fraction``) to a report."""
    return _report_histogram(
        pagerank(graph, iterations), "rank", RANK_BUCKET_WIDTH, report_path
    )


def report_trustrank(
    graph: Graph,
    report_path: str,
    iterations: int = 100,
    priors: DataFrame | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Append the TrustRank histogram (``bucket, fraction``) to a report."""
    scores = trustrank(graph, iterations, priors, seed)
    return _report_histogram(scores, "trust", RANK_BUCKET_WIDTH, report_path)


def report_authority(
    graph: Graph, report_path: str, iteration_limit: int = 10
) -> DataFrame:
    """Append the square-root authority histogram (``bucket, fraction``) to a report."""
    scores = square_root_authority(graph, iteration_limit)
    return _report_histogram(scores, "authority", AUTHORITY_BUCKET_WIDTH, report_path)


def report_top_pages(
    graph: Graph, report_path: str, iterations: int = 30, k: int = 10
) -> DataFrame:
    """Append ``id, rank`` for the top ``k`` pages by PageRank to a report, highest first."""
    top_pages = checkpoint(top_scores(pagerank(graph, iterations), "rank", k))
    append_report(top_pages.select("id", "rank"), report_path)
    return top_pages


def _report_histogram(
    scores: DataFrame, column: str, bucket_width: float, path: str
) -> DataFrame:
    histogram = score_distribution(scores, column, bucket_width)
    append_report(histogram.select("bucket", "fraction"), path)
    return histogram


def refresh_ranks(
    graph: Graph, events: DataFrame, ranks_table: SnapshotTable, tolerance: float = 1e-3
) -> DataFrame:
    """Apply link ``events`` to ``graph``, run PageRank to convergence and publish ``id, rank``.

    Warm-starts from the latest version of ``ranks_table``, keeping all of its pages as vertices.
    """
    previous_ranks = ranks_table.read()
    edges = apply_link_states(graph.pairs(), link_states(events))
    updated_graph = Graph.from_tables(previous_ranks.select("id"), edges)
    return ranks_table.publish(
        converged_pagerank(updated_graph, tolerance, start_from=previous_ranks)
    )


def publish_graph(graph: Graph, path: str) -> Graph:
    """Publish the ``vertices`` and ``edges`` tables under ``path`` and return the stored graph."""
    spark = graph.edges.sparkSession
    return Graph(
        SnapshotTable(spark, f"{path}/vertices").publish(
            graph.vertices.select("id", "name")
        ),
        SnapshotTable(spark, f"{path}/edges").publish(graph.edges),
    )


def write_graph_files(graph: Graph, path: str) -> DataFrame:
    """Publish the graph in both text formats and read the tagged output back as a ``line`` column.

    Pages are numbered from 0 by ascending id. Under ``path``, the tables ``tagged``, ``edge_list``
    and ``numbers`` (``id, number``) each get a new version, all with the same version number.
    """
    spark = graph.edges.sparkSession
    pages = with_positions(graph.vertices.select("id", "name"), ["id"])
    pages = pages.withColumn("number", col("position") - 1)
    numbers_table, tagged_table, edge_list_table = (
        SnapshotTable(spark, f"{path}/{name}")
        for name in ("numbers", "tagged", "edge_list")
    )
    id_mapping = numbers_table.publish(pages.select("id", "number"))
    version = max(numbers_table.versions())
    edges = join_both_endpoints(graph.edges.select("src", "dst"), id_mapping)
    edges = stage(edges.select("src_number", "dst_number").toDF("src", "dst"))
    edge_list_table.publish_files(edge_list_lines(edges), "text", version)
    lines = tagged_lines(pages.select("number", "name").toDF("id", "name"), edges)
    return spark.read.text(tagged_table.publish_files(lines, "text", version)).toDF(
        "line"
    )


def export_tagged_files(
    spark: SparkSession, source: TextInput, store_path: str
) -> GraphStore:
    """Merge tagged files into a graph store: all nodes first, then the links between them.

    The merge is idempotent: a rerun, even after an interruption, only adds missing records. Links
    with an undeclared endpoint fail in strict mode and otherwise go to the store's
    ``rejected_links``.
    """
    pages, links = read_tagged(spark, source)
    store = GraphStore(spark, store_path)
    store.merge_nodes(pages)
    store.merge_links(links, strict=source.strict)
    return store
