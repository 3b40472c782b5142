"""Ingestion jobs that consume text lines from ``stream_lines``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from linkrank.operators.skew import join_both_endpoints
from linkrank.scratch import checkpoint, stage
from linkrank.sources.graph_store import GraphStore, with_string_ids
from linkrank.sources.snapshots import SnapshotTable
from linkrank.sources.text import (
    declared_links,
    declared_pages,
    malformed_lines,
    parse_edge_list,
    parse_tagged,
)
from linkrank.streaming.base import StreamJob, stream_lines
from linkrank.streaming.sinks import AppendTable

QUARANTINE_SCHEMA = "file_name string, line string"


class EdgeListIngest(StreamJob):
    """Appends links from incoming edge lists to ``edges``, writing each line exactly once."""

    source = staticmethod(stream_lines)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.edges = AppendTable(
            spark, f"{path}/edges", "src long, dst long, label string"
        )
        self.quarantine = AppendTable(spark, f"{path}/quarantine", QUARANTINE_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        return parse_edge_list(stream)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.edges.append(declared_links(batch), batch_id)
        self.quarantine.append(malformed_lines(batch), batch_id)

    def result(self) -> DataFrame:
        """Return ``src, dst, label`` for all ingested links."""
        return self.edges.read()


class GraphExport(StreamJob):
    """Loads incoming tagged files into a ``GraphStore``.

    A link stays pending until both endpoints are declared, which may happen in a much later file.
    It is retried only in batches that declare one of its endpoints.
    """

    source = staticmethod(stream_lines)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.store = GraphStore(spark, f"{path}/store")
        self.waiting = SnapshotTable(spark, f"{path}/waiting")
        self.quarantine = AppendTable(spark, f"{path}/quarantine", QUARANTINE_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        return parse_tagged(stream)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        parsed = checkpoint(batch)
        self.quarantine.append(malformed_lines(parsed), batch_id)
        # Merging modifies the session config, so run it in the stream's cloned session.
        store = GraphStore(batch.sparkSession, self.store.path)
        pages = declared_pages(parsed)
        store.merge_nodes(pages)
        links = with_string_ids(declared_links(parsed))
        if batch_id == 0:
            self.waiting.publish(store.insert_links(links), batch_id)
            return
        declared_ids = stage(
            pages.selectExpr("string(id) AS id", "true AS new").distinct()
        )
        pending = join_both_endpoints(
            self.waiting.read(batch_id - 1), declared_ids, "left"
        )
        should_retry = coalesce("src_new", "dst_new", lit(False))
        rejected = store.insert_links(
            links.union(pending.where(should_retry).select("src", "dst"))
        )
        deferred = pending.where(~should_retry).join(
            rejected, ["src", "dst"], "left_anti"
        )
        self.waiting.publish(rejected.union(deferred.select("src", "dst")), batch_id)

    def result(self) -> DataFrame:
        """Return ``src, dst, status`` per distinct link; status is ``stored`` or ``waiting``."""
        stored = self.store.links().select("src", "dst", lit("stored").alias("status"))
        if not self.waiting.versions():
            return stored
        return stored.unionByName(
            self.waiting.read().withColumn("status", lit("waiting"))
        )
