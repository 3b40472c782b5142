"""Queries that analyze the link structure of a crawl."""

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import (
    cocitation,
    components,
    cores,
    link_sets,
    local_structure,
    neighborhoods,
    reachability,
    web_structure,
)
from linkrank.operators.pagerank import pagerank
from linkrank.operators.trust import trusted_pages
from linkrank.scratch import resolve_output_folder
from linkrank.sources.crawl import Crawl
from linkrank.sources.snapshots import SnapshotTable


def weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components, between which no rank can propagate."""
    return components.weak_components(Crawl(spark, data_dir).graph())


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components."""
    return components.strong_components(Crawl(spark, data_dir).graph())


def bow_tie_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each page a bow-tie region relative to the largest strongly connected component."""
    return web_structure.bow_tie(Crawl(spark, data_dir).graph())


def rank_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rank sinks (closed groups of pages) and their PageRank after 10 iterations."""
    graph = Crawl(spark, data_dir).link_graph()
    return web_structure.rank_sinks(graph, pagerank(graph, iterations=10))


def trusted_click_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's click distance from the nearest trusted page; null if unreachable."""
    crawl = Crawl(spark, data_dir)
    graph = crawl.graph()
    reachable = reachability.click_distances(
        graph, trusted_pages(crawl.table("page_reviews"))
    )
    distances = graph.vertices.select("id").join(reachable, "id", "left")
    return distances.withColumnRenamed("origin", "nearest_trusted")


def prune_dead_ends(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Iteratively remove dead ends (dangling nodes) and publish the remaining edges."""
    graph = Crawl(spark, data_dir).graph()
    layers = reachability.dead_end_layers(graph)
    pruned_graph = reachability.remove_dead_ends(graph, layers)
    SnapshotTable(spark, resolve_output_folder(spark, out, "edges")).publish(
        pruned_graph.edges
    )
    return layers.withColumnRenamed("layer", "removed_in_round")


def link_reciprocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many of each page's outgoing links are reciprocated."""
    return local_structure.reciprocity(Crawl(spark, data_dir).link_graph())


def link_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's triangle count and local clustering coefficient."""
    return local_structure.clustering(Crawl(spark, data_dir).link_graph())


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's k-core number, which is robust to links from low-degree spam pages."""
    return cores.core_numbers(Crawl(spark, data_dir).link_graph())


def cocited_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's top five related pages by co-citation count."""
    return cocitation.cocited_pages(Crawl(spark, data_dir).link_graph(), k=5)


def approx_similar_link_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find page pairs whose link targets have a Jaccard similarity of at least 0.8."""
    graph = Crawl(spark, data_dir).link_graph()
    return link_sets.find_similar_link_sets(graph, threshold=0.8, min_targets=5)


def mirror_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of pages with identical sets of five or more link targets."""
    return link_sets.find_mirror_groups(
        Crawl(spark, data_dir).link_graph(), min_targets=5
    )


def approx_supporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many pages can reach each page within one to four hops."""
    return neighborhoods.supporters(Crawl(spark, data_dir).link_graph(), max_hops=4)


def approx_reach_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of page pairs within 1 to 20 hops, and the effective diameter."""
    return neighborhoods.reach_curve(Crawl(spark, data_dir).link_graph(), max_hops=20)


def approx_harmonic_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each page's harmonic centrality."""
    return neighborhoods.harmonic_centrality(Crawl(spark, data_dir).graph())
