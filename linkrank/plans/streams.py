"""Queries that backfill a streaming job from a crawl's archive.

The archive is replayed in batches. For each batch the job restarts from its checkpoint, processes
the available input and stops, as it would under a scheduler. The job's tables, quarantine and
checkpoint persist under ``out``, so a rerun only processes the remaining input.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from linkrank.graph import Graph
from linkrank.scratch import resolve_output_folder
from linkrank.sources.archive import INBOX, replay_events, replay_text
from linkrank.sources.crawl import Crawl
from linkrank.streaming import ingest, live_graph, monitors
from linkrank.streaming.base import StreamJob

REPLAY_BATCHES = 3

JobFactory = Callable[[SparkSession, str], StreamJob]


def _backfill(
    crawl: Crawl, table_name: str, job_factory: JobFactory, out: str | None
) -> DataFrame:
    spark = crawl.spark
    replay = replay_events if table_name == "link_events" else replay_text
    path = resolve_output_folder(spark, out, "stream")
    for _ in replay(crawl.table(table_name), path, REPLAY_BATCHES):
        job = job_factory(spark, path)
        job.catch_up(job.source(spark, f"{path}/{INBOX}"))
    return job_factory(spark, path).result()


def stream_edge_list_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Ingest edge lists as they arrive and count the occurrences of each stored link."""
    edges = _backfill(
        Crawl(spark, data_dir), "edge_list_lines", ingest.EdgeListIngest, out
    )
    return Graph.from_edges(edges).pairs()


def stream_graph_export(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream tagged files into a graph store and return each link's status (stored or waiting)."""
    return _backfill(Crawl(spark, data_dir), "tagged_lines", ingest.GraphExport, out)


def stream_link_state(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the latest state of each link in the event stream."""
    return _backfill(Crawl(spark, data_dir), "link_events", live_graph.LinkState, out)


def stream_in_degree_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update the in-degree distribution as links are added and removed."""
    crawl = Crawl(spark, data_dir)
    job_factory = partial(live_graph.InDegreeReport, links=crawl.table("web_links"))
    return _backfill(crawl, "link_events", job_factory, out)


def stream_pagerank_refresh(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Refresh PageRank (10 iterations) as links are added and removed."""
    crawl = Crawl(spark, data_dir)
    links = crawl.table("web_links")
    pages = crawl.table("web_pages")
    job_factory = partial(
        live_graph.PageRankRefresh, links=links, pages=pages, iterations=10
    )
    return _backfill(crawl, "link_events", job_factory, out)


def stream_link_churn(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Count link additions, removals and late-arriving events per hour."""
    return _backfill(Crawl(spark, data_dir), "link_events", monitors.LinkChurn, out)


def stream_link_bursts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Find pages that gained links from ten or more sources in a one-hour sliding window."""
    return _backfill(Crawl(spark, data_dir), "link_events", monitors.LinkBursts, out)


def stream_link_exchanges(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Find pairs of pages that added reciprocal links within a day."""
    return _backfill(Crawl(spark, data_dir), "link_events", monitors.LinkExchanges, out)


def stream_new_pages(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the unfetched pages discovered in the link event stream."""
    crawl = Crawl(spark, data_dir)
    job_factory = partial(monitors.NewPages, pages=crawl.table("web_pages"))
    return _backfill(crawl, "link_events", job_factory, out)


def stream_trust_leak_alerts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the events in which a trusted page added a link to known spam."""
    crawl = Crawl(spark, data_dir)
    job_factory = partial(monitors.TrustLeakAlerts, reviews=crawl.table("page_reviews"))
    return _backfill(crawl, "link_events", job_factory, out)
