"""Host-level link analysis. ``hosts`` is always a DataFrame returned by ``page_hosts``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    try_divide,
)

from linkrank.functions.text import extract_host
from linkrank.graph import Graph
from linkrank.operators.ordering import top_per_group
from linkrank.operators.pagerank import pagerank
from linkrank.operators.skew import join_both_endpoints
from linkrank.operators.updates import page_names
from linkrank.scratch import stage

# 2^14 HyperLogLog registers give a standard error of 0.8%. Sketches of small hosts stay small
# and exact.
REFERRER_SKETCH_BITS = 14


def page_hosts(pages: DataFrame) -> DataFrame:
    """Return ``id, host`` for pages named by an http(s) URL, staged so URLs are parsed once."""
    return stage(
        page_names(pages).select("id", extract_host("name").alias("host"))
    ).dropna()


def host_links(graph: Graph, hosts: DataFrame) -> DataFrame:
    """Aggregate edges by host pair, including intra-host edges.

    Returns ``src_host, dst_host, n_edges, n_src_pages, n_dst_pages``.
    """
    return (
        edges_with_hosts(graph, hosts)
        .groupBy("src_host", "dst_host")
        .agg(
            F.sum("copies").alias("n_edges"),
            count_distinct("src").alias("n_src_pages"),
            count_distinct("dst").alias("n_dst_pages"),
        )
    )


def host_pagerank(graph: Graph, hosts: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute PageRank on the host graph as ``host, rank``, ignoring intra-host links."""
    cross_host_edges = (
        edges_with_hosts(graph, hosts)
        .where(col("src_host") != col("dst_host"))
        .groupBy(col("src_host").alias("src"), col("dst_host").alias("dst"))
        .agg(F.sum("copies").alias("copies"))
    )
    host_graph = Graph.from_tables(
        hosts.select(col("host").alias("id")), stage(cross_host_edges)
    )
    return pagerank(host_graph, iterations).withColumnRenamed("id", "host")


def top_pages_per_host(ranks: DataFrame, hosts: DataFrame, k: int = 3) -> DataFrame:
    """Return each host's top ``k`` pages by rank as ``host, position, id, rank, host_share``."""
    pages = hosts.join(ranks, "id")
    host_totals = pages.groupBy("host").agg(F.sum("rank").alias("host_rank"))
    top_pages = top_per_group(pages, ["host"], [desc("rank"), "id"], k).join(
        host_totals, "host"
    )
    host_share = try_divide("rank", "host_rank")
    return top_pages.select(
        "host", "position", "id", "rank", host_share.alias("host_share")
    )


def host_referrers(graph: Graph, hosts: DataFrame) -> DataFrame:
    """Estimate how many distinct external pages link to each host, as ``host, referrers``."""
    is_external = col("dst_host").isNotNull() & ~col("dst_host").eqNullSafe(
        col("src_host")
    )
    estimate = hll_sketch_estimate(hll_sketch_agg("src", REFERRER_SKETCH_BITS))
    return (
        edges_with_hosts(graph, hosts, "left")
        .where(is_external)
        .groupBy(col("dst_host").alias("host"))
        .agg(estimate.alias("referrers"))
    )


def edges_with_hosts(graph: Graph, hosts: DataFrame, how: str = "inner") -> DataFrame:
    """Join each edge to its source and destination hosts.

    Parallel edges are collapsed first because salting cannot distribute duplicate edges evenly.
    """
    return join_both_endpoints(stage(graph.pairs()), hosts, how)
