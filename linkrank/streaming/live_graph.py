"""Jobs that maintain graph state and metrics from the changes in ``stream_link_events``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from linkrank.functions.columns import fill_null, union_by_name
from linkrank.graph import Graph
from linkrank.operators.degree_reports import in_degree_distribution
from linkrank.operators.pagerank import pagerank
from linkrank.operators.updates import (
    apply_link_states,
    copies_after_change,
    latest_link_event,
    filter_link_changes,
    link_states,
)
from linkrank.scratch import stage
from linkrank.sources.snapshots import SnapshotTable
from linkrank.streaming.base import StreamJob
from linkrank.streaming.sinks import UpsertTable

LINK = ["src", "dst"]


class LinkState(StreamJob):
    """Tracks the latest state of each reported link. A late event never overwrites a newer one."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = "src long, dst long, live boolean, changed_at timestamp, n_events long"
        self.links = UpsertTable(spark, f"{path}/links", schema, LINK)

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            filter_link_changes(stream)
            .dropDuplicates(["event_id"])
            .groupBy(*LINK)
            .agg(latest_link_event().alias("last"), count("*").alias("n_events"))
            .select(
                *LINK, "last.live", col("last.seen_at").alias("changed_at"), "n_events"
            )
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.links.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        """Return ``src, dst, live, changed_at, n_events`` for each link."""
        return self.links.read()


class _IncrementalGraphJob(StreamJob):
    """Applies the latest state of each reported link to a base graph.

    The first batch aggregates the base edges by ``src, dst`` and stores them for later batches.
    """

    def __init__(self, spark: SparkSession, path: str, links: DataFrame):
        super().__init__(spark, path)
        self._links = links

    def transform(self, stream: DataFrame) -> DataFrame:
        return link_states(stream)

    def _stored_once(self, spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
        return SnapshotTable(spark, f"{self.path}/{name}").publish(df, version=0)

    def _base_pairs(self, spark: SparkSession) -> DataFrame:
        return self._stored_once(
            spark, "base_pairs", Graph.from_edges(self._links).pairs()
        )


class InDegreeReport(_IncrementalGraphJob):
    """Publishes the in-degree distribution after every batch.

    Each batch looks up only the affected links and targets, and updates the previous report by
    moving those targets from their old degree bucket to the new one. A target's in-degree is its
    stored base degree plus the deltas of its reported links.
    """

    def __init__(self, spark: SparkSession, path: str, links: DataFrame):
        super().__init__(spark, path, links)
        schema = "src long, dst long, change long"
        self._changes = UpsertTable(spark, f"{path}/degree_changes", schema, LINK)
        self.report = SnapshotTable(spark, f"{path}/report")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        pairs = self._base_pairs(self.spark)
        states = stage(batch)
        # Staging gives Spark size statistics, so it can broadcast a small batch to avoid a shuffle.
        matched = pairs.join(states, LINK, "left_semi")
        delta = (copies_after_change() - fill_null("copies", 0)).alias("change")
        self._changes.upsert(
            states.join(matched, LINK, "left").select(*LINK, delta), batch_id
        )

        affected_targets = stage(states.select("dst").distinct())
        base = self._stored_once(
            self.spark, "base_degrees", Graph.from_edges(pairs).in_degrees()
        )
        prev_report = (
            self.report.read(batch_id - 1) if batch_id else in_degree_distribution(base)
        )
        base = base.toDF("dst", "change").join(affected_targets, "dst", "left_semi")

        def compute_histogram_delta(changes: DataFrame, sign: int) -> DataFrame:
            in_degree = F.sum("change").alias("in_degree")
            degrees = union_by_name([base, changes]).groupBy("dst").agg(in_degree)
            return degrees.withColumn("n_vertices", lit(sign))

        histogram_parts = [
            prev_report,
            compute_histogram_delta(self._changes.read(batch_id, affected_targets), -1),
            compute_histogram_delta(self._changes.read(among=affected_targets), 1),
        ]
        report = in_degree_distribution(
            union_by_name(histogram_parts), weight=col("n_vertices")
        )
        self.report.publish(report, batch_id)

    def result(self) -> DataFrame:
        """Return the latest distribution as ``in_degree, n_vertices, log_degree, log_count``."""
        return self.report.read()


class PageRankRefresh(_IncrementalGraphJob):
    """Publishes PageRank for all ``pages`` and current link endpoints after every batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        links: DataFrame,
        pages: DataFrame,
        iterations: int = 10,
    ):
        super().__init__(spark, path, links)
        self._pages = pages
        self._iterations = iterations
        self._states = UpsertTable(
            spark, f"{path}/links", "src long, dst long, live boolean", LINK
        )
        self.ranks = SnapshotTable(spark, f"{path}/ranks")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._states.upsert(batch, batch_id)
        # PageRank modifies the session config, so use the stream's clone, not the caller's session.
        base = self._base_pairs(batch.sparkSession)
        graph = Graph.from_tables(
            self._pages, apply_link_states(base, stage(self._states.read()))
        )
        self.ranks.publish(pagerank(graph, self._iterations), batch_id)

    def result(self) -> DataFrame:
        """Return the latest PageRank scores as ``id, rank``."""
        return self.ranks.read()
