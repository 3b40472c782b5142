"""Queries that run the text-file jobs on a crawl's archived lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linkrank import jobs
from linkrank.graph import Graph
from linkrank.scratch import resolve_output_folder, new_scratch_path
from linkrank.sources import text
from linkrank.sources.archive import restore_text
from linkrank.sources.audit import audit_lines
from linkrank.sources.crawl import Crawl
from linkrank.sources.graph_store import GraphStore
from linkrank.sources.snapshots import SnapshotTable
from linkrank.sources.text import TextInput


def _restore_text_input(
    spark: SparkSession, data_dir: str, table: str, out: str | None
) -> TextInput:
    folder = new_scratch_path(spark, table)
    restore_text(Crawl(spark, data_dir).table(table), folder)
    return TextInput(folder, quarantine=resolve_output_folder(spark, out, "quarantine"))


def _restore_edge_lists(
    spark: SparkSession, data_dir: str, out: str | None
) -> TextInput:
    return _restore_text_input(spark, data_dir, "edge_list_lines", out)


def _restore_tagged_files(
    spark: SparkSession, data_dir: str, out: str | None
) -> TextInput:
    return _restore_text_input(spark, data_dir, "tagged_lines", out)


def _load_edge_list_graph(spark: SparkSession, data_dir: str, out: str | None) -> Graph:
    return text.load_edge_list_graph(spark, _restore_edge_lists(spark, data_dir, out))


def read_edge_list(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Read the links from the edge lists."""
    return text.read_edge_list(spark, _restore_edge_lists(spark, data_dir, out))


def read_tagged_vertices(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Read the page declarations from the tagged files."""
    pages, _ = text.read_tagged(spark, _restore_tagged_files(spark, data_dir, out))
    return pages


def read_tagged_edges(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Read the links from the tagged files."""
    _, links = text.read_tagged(spark, _restore_tagged_files(spark, data_dir, out))
    return links


def audit_input_lines(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Count valid, skipped and malformed lines per file, with each status's first line number."""
    crawl = Crawl(spark, data_dir)
    inputs = {
        "edge_list": crawl.table("edge_list_lines"),
        "tagged": crawl.table("tagged_lines"),
    }
    return audit_lines(
        inputs, SnapshotTable(spark, resolve_output_folder(spark, out, "malformed"))
    )


def edge_list_hits_job(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute square-root authority and hub scores on the edge lists with 99 iterations."""
    source = _restore_edge_lists(spark, data_dir, out)
    timings_path = resolve_output_folder(spark, out, "timings")
    return jobs.score_edge_list_hits(
        spark, source, iteration_limit=100, timings=timings_path
    )


def edge_list_pagerank_job(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute PageRank on the edge lists with 10 iterations."""
    source = _restore_edge_lists(spark, data_dir, out)
    timings_path = resolve_output_folder(spark, out, "timings")
    return jobs.score_edge_list_pagerank(
        spark, source, iterations=10, timings=timings_path
    )


def edge_list_trustrank_job(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute TrustRank on the edge lists with 100 iterations, starting from random priors."""
    source = _restore_edge_lists(spark, data_dir, out)
    timings_path = resolve_output_folder(spark, out, "timings")
    return jobs.score_edge_list_trustrank(
        spark, source, iterations=100, timings=timings_path
    )


def in_degree_report_job(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Report the log-log distribution of the edge lists' in-degrees."""
    graph = _load_edge_list_graph(spark, data_dir, out)
    return jobs.report_in_degrees(
        graph, resolve_output_folder(spark, out, "report")
    ).drop("n_vertices")


def pagerank_report_job(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Report the histogram of the edge lists' PageRank after 100 iterations."""
    graph = _load_edge_list_graph(spark, data_dir, out)
    return jobs.report_pagerank(
        graph, resolve_output_folder(spark, out, "report"), iterations=100
    )


def hits_report_job(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Report the histogram of the edge lists' square-root authority after 9 iterations."""
    graph = _load_edge_list_graph(spark, data_dir, out)
    return jobs.report_authority(
        graph, resolve_output_folder(spark, out, "report"), iteration_limit=10
    )


def pagerank_top_ten_job(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Report the edge lists' top ten pages by PageRank after 30 iterations."""
    graph = _load_edge_list_graph(spark, data_dir, out)
    return jobs.report_top_pages(
        graph, resolve_output_folder(spark, out, "report"), iterations=30, k=10
    )


def hits_ranking_job(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Rank the tagged files' pages by descending square-root authority after 19 iterations."""
    graph = text.load_tagged_graph(spark, _restore_tagged_files(spark, data_dir, out))
    return jobs.rank_by_authority(graph, iteration_limit=20)


def tagged_graph_load_job(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the tagged files as vertex and edge tables; return vertices with their degrees."""
    graph = text.load_tagged_graph(spark, _restore_tagged_files(spark, data_dir, out))
    published_graph = jobs.publish_graph(
        graph, resolve_output_folder(spark, out, "graph")
    )
    return published_graph.vertices.join(published_graph.degrees(), "id")


def write_graph_files_job(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the page and link tables in both text formats, with pages numbered from 0."""
    graph = Crawl(spark, data_dir).graph()
    return jobs.write_graph_files(
        graph, resolve_output_folder(spark, out, "graph_files")
    )


def graph_export_job(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the tagged files to a graph store and return its contents."""
    source = _restore_tagged_files(spark, data_dir, out)
    return jobs.export_tagged_files(
        spark, source, resolve_output_folder(spark, out, "store")
    ).contents()


def merge_store_nodes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge the tagged pages into the existing store and flag the inserted nodes."""
    crawl = Crawl(spark, data_dir)
    store = GraphStore(spark, resolve_output_folder(spark, out, "store"))
    existing_nodes = crawl.table("store_nodes")
    store.restore(existing_nodes)
    store.merge_nodes(read_tagged_vertices(spark, data_dir, out))
    existing_flags = existing_nodes.select("id", "title", lit(False).alias("inserted"))
    return (
        store.nodes()
        .join(existing_flags, ["id", "title"], "left")
        .fillna({"inserted": True})
    )


def merge_store_links(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge the tagged links into the existing store; label each as kept, inserted or rejected."""
    crawl = Crawl(spark, data_dir)
    store = GraphStore(spark, resolve_output_folder(spark, out, "store"))
    existing_links = crawl.table("store_links")
    pages, links = text.read_tagged(spark, _restore_tagged_files(spark, data_dir, out))
    store.restore(crawl.table("store_nodes"), existing_links)
    store.merge_nodes(pages)
    rejected_links = store.merge_links(links)
    existing_statuses = existing_links.select("src", "dst", lit("kept").alias("status"))
    merged_links = (
        store.links()
        .select("src", "dst")
        .join(existing_statuses, ["src", "dst"], "left")
    )
    return merged_links.fillna({"status": "inserted"}).unionByName(
        rejected_links.withColumn("status", lit("rejected"))
    )
