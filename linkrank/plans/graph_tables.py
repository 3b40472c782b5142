"""Queries that build, describe and update the vertex and edge tables of a crawl."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from linkrank import jobs
from linkrank.functions.columns import fill_null
from linkrank.functions.text import extract_host
from linkrank.graph import DEFAULT_LABEL
from linkrank.operators import degree_reports, hosts, sampling, updates
from linkrank.operators.trust import get_valid_priors
from linkrank.scratch import resolve_output_folder, stage
from linkrank.sources.crawl import Crawl
from linkrank.sources.graph_store import GraphStore
from linkrank.sources.reports import append_report, read_report
from linkrank.sources.snapshots import SnapshotTable


def graph_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices for all pages and link endpoints, deduplicated by id."""
    return Crawl(spark, data_dir).graph().vertices


def graph_from_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices derived from link endpoints only."""
    return Crawl(spark, data_dir).link_graph().vertices


def map_vertex_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex with the host of its URL."""
    graph = Crawl(spark, data_dir).graph().map_vertices(host=extract_host("name"))
    return graph.vertices.select("id", "host")


def map_edge_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all edges, with null labels set to the default and self-loops marked."""
    label = when(col("src") == col("dst"), "self").otherwise(
        fill_null("label", DEFAULT_LABEL)
    )
    return Crawl(spark, data_dir).link_graph().map_edges(label=label).edges


def transition_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge with its random-walk transition probability."""
    return Crawl(spark, data_dir).link_graph().transition_weights()


def attach_trust_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each vertex to its stored trust prior, defaulting to 0 if missing or invalid."""
    crawl = Crawl(spark, data_dir)
    priors = get_valid_priors(crawl.table("trust_priors")).withColumn(
        "defaulted", lit(False)
    )
    graph = crawl.graph().outer_join_vertices(priors, {"prior": 0.0, "defaulted": True})
    return graph.vertices.select("id", "prior", "defaulted")


def update_vertex_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest name update to each vertex; unmatched vertices keep their name."""
    crawl = Crawl(spark, data_dir)
    renames = updates.get_latest_page_updates(
        crawl.table("page_updates").where(~col("gone"))
    )
    graph = crawl.graph().map_vertices(matched=lit(False))
    graph = graph.update_vertices(renames, name=col("update.name"), matched=lit(True))
    return graph.vertices.select("id", "name", "matched")


def linked_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and in-degree of each page with at least one inbound link."""
    return (
        Crawl(spark, data_dir)
        .graph()
        .linked_vertices()
        .select("id", "name", "in_degree")
    )


def graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vertices and edges by type, and link rows dropped for a null endpoint."""
    crawl = Crawl(spark, data_dir)
    invalid_links = crawl.table("web_links").where(
        col("src").isNull() | col("dst").isNull()
    )
    dropped_count = invalid_links.agg(count("*").alias("n_dropped_rows"))
    return degree_reports.merge_counts(
        degree_reports.graph_counts(crawl.graph()), dropped_count
    )


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-degree of each page with at least one outbound link."""
    return Crawl(spark, data_dir).link_graph().out_degrees()


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-degree of each page with at least one inbound link."""
    return Crawl(spark, data_dir).link_graph().in_degrees()


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-degree and out-degree of every vertex."""
    return Crawl(spark, data_dir).graph().degrees()


def aggregate_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum neighbor trust priors separately over each page's inbound and outbound links."""
    crawl = Crawl(spark, data_dir)
    priors = get_valid_priors(crawl.table("trust_priors"))
    graph = crawl.link_graph().outer_join_vertices(priors, {"prior": 0.0})
    prior = col("prior")
    sums = graph.aggregate_neighbors(
        to_dst={"in_sum": prior}, to_src={"out_sum": prior}
    )
    return sums.fillna(0.0, ["in_sum", "out_sum"])


def upsert_pages(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply a recrawl's renames, inserts and deletes, and publish the vertex table."""
    crawl = Crawl(spark, data_dir)
    merged = stage(
        updates.upsert_pages(crawl.table("web_pages"), crawl.table("page_updates"))
    )
    SnapshotTable(spark, resolve_output_folder(spark, out, "pages")).publish(
        merged.select("id", "name")
    )
    return merged


def apply_link_events(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply all link add and remove events, and publish the edge table."""
    crawl = Crawl(spark, data_dir)
    states = updates.link_states(crawl.table("link_events"))
    merged = updates.apply_link_states(crawl.link_graph().pairs(), states)
    return SnapshotTable(spark, resolve_output_folder(spark, out, "edges")).publish(
        merged
    )


def link_history_job(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish each link's validity intervals (SCD Type 2) for point-in-time graph queries."""
    crawl = Crawl(spark, data_dir)
    history = updates.link_history(crawl.table("web_links"), crawl.table("link_events"))
    return SnapshotTable(spark, resolve_output_folder(spark, out, "history")).publish(
        history
    )


def export_nodes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the fetched pages to a graph store and return its nodes."""
    store = GraphStore(spark, resolve_output_folder(spark, out, "store"))
    store.merge_nodes(Crawl(spark, data_dir).table("web_pages"))
    return store.nodes()


def export_links(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the fetched pages and the links between them to a graph store; return its links."""
    crawl = Crawl(spark, data_dir)
    store = GraphStore(spark, resolve_output_folder(spark, out, "store"))
    store.merge_nodes(crawl.table("web_pages"))
    store.merge_links(crawl.table("web_links"))
    return store.links()


def in_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log-log distribution of in-degrees."""
    return degree_reports.in_degree_distribution(in_degrees(spark, data_dir))


def append_report_runs(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Append the in-degree report to a folder twice and read back all runs."""
    path = resolve_output_folder(spark, out, "report")
    report = jobs.report_in_degrees(Crawl(spark, data_dir).link_graph(), path)
    report = report.select("log_degree", "log_count")
    append_report(report, path)
    return read_report(spark, path, report.schema)


def degree_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree and out-degree distributions with their tail fractions (CCDF)."""
    return degree_reports.degree_distributions(Crawl(spark, data_dir).graph())


def degree_power_law_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit power laws to the in-degree and out-degree distributions."""
    return degree_reports.power_law_fit(
        Crawl(spark, data_dir).link_graph(), tail_start=10
    )


def approx_heavy_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate heavy hitters: sources or destinations of at least 0.1% of all links."""
    return degree_reports.find_heavy_hitters(
        Crawl(spark, data_dir).link_graph().edges, share=0.001
    )


def host_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the page graph into a weighted host graph."""
    crawl = Crawl(spark, data_dir)
    return hosts.host_links(
        crawl.link_graph(), hosts.page_hosts(crawl.table("web_pages"))
    )


def approx_host_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct external pages that link to each host."""
    crawl = Crawl(spark, data_dir)
    return hosts.host_referrers(
        crawl.link_graph(), hosts.page_hosts(crawl.table("web_pages"))
    )


def sample_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adjacency lists for the subgraph induced by a deterministic 10% page sample."""
    return sampling.build_target_lists(
        sampling.sample_vertices(Crawl(spark, data_dir).graph(), 0.1)
    )
