"""Schemas and reader for the Parquet tables in a crawl folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from linkrank.graph import Graph

LINE_ARCHIVE_SCHEMA = "file_name string, line_no long, line string"

SCHEMAS = {
    "web_links": "src long, dst long, label string",
    "web_pages": "id long, name string",
    "trust_priors": "id long, score double",
    "link_events": (
        "event_id long, src long, dst long, kind string, seen_at timestamp, received_at timestamp"
    ),
    "page_updates": "update_id long, id long, name string, gone boolean, changed_at timestamp",
    "page_reviews": "review_id long, id long, verdict string, reviewed_at timestamp",
    "topic_roots": "topic string, id long",
    "edge_list_lines": LINE_ARCHIVE_SCHEMA,
    "tagged_lines": LINE_ARCHIVE_SCHEMA,
    "store_nodes": "id string, title string, label string",
    "store_links": "src string, dst string, link_type string",
}


@dataclass(frozen=True)
class Crawl:
    """A folder with one Parquet file or directory ``<name>.parquet`` per table."""

    spark: SparkSession
    path: str

    def table(self, name: str) -> DataFrame:
        """Read one of the raw tables defined in ``SCHEMAS``."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.path}/{name}.parquet"
        )

    def graph(self) -> Graph:
        """Build a graph whose vertices are all fetched pages and all link endpoints."""
        return Graph.from_tables(self.table("web_pages"), self.table("web_links"))

    def link_graph(self) -> Graph:
        """Build a graph from only the links and their endpoints."""
        return Graph.from_edges(self.table("web_links"))
