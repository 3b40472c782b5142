"""Node and link tables formatted for bulk import into graph databases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from linkrank.graph import drop_incomplete_links
from linkrank.operators.skew import join_both_endpoints
from linkrank.scratch import stage
from linkrank.sources.crawl import SCHEMAS
from linkrank.sources.segments import SegmentedTable
from linkrank.sources.snapshots import SnapshotTable

# The label of every node and the type of every relationship.
NODE_LABEL = "Page"
LINK_TYPE = "LINK"

NODE_KEY = ["id", "title"]
LINK_KEY = ["src", "dst"]


class UnknownNodeError(ValueError):
    """Raised when a strict merge finds a link endpoint that is not in the node table."""


def with_string_ids(links: DataFrame) -> DataFrame:
    """Select ``src, dst`` as decimal strings to match the store's schema."""
    return links.select(col("src").cast("string"), col("dst").cast("string"))


class GraphStore:
    """The ``nodes`` and ``links`` tables under ``path``, with ids stored as strings.

    Merges are insert-only: new rows are appended as a segment that becomes visible once committed,
    and existing rows are never updated or deleted. Merges are therefore idempotent, and an
    interrupted merge can be completed by rerunning it. Both tables are bucketed, so a merge
    shuffles only the incoming rows. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self.path = path
        self._nodes, self._links = (
            SegmentedTable(
                spark,
                f"{path}/{table}",
                SCHEMAS[f"store_{table}"],
                bucket_cols,
                buckets,
            )
            for table, bucket_cols in (("nodes", ["id"]), ("links", LINK_KEY))
        )

    def nodes(self) -> DataFrame:
        """Read the nodes as ``id, title, label``."""
        return self._nodes.read()

    def links(self) -> DataFrame:
        """Read the links as ``src, dst, link_type``."""
        return self._links.read()

    def rejected_links(self) -> SnapshotTable:
        """Return the table of links (``src, dst``) rejected by each ``merge_links`` call."""
        return SnapshotTable(self.spark, f"{self.path}/rejected_links")

    def restore(self, nodes: DataFrame, links: DataFrame | None = None) -> None:
        """Import an existing store's rows unchanged, skipping keys that are already present."""
        _append_missing(self._nodes, nodes, NODE_KEY)
        if links is not None:
            _append_missing(self._links, links, LINK_KEY)

    def merge_nodes(self, pages: DataFrame) -> None:
        """Insert pages (``id, name``). An existing id with a new title becomes a separate node.

        A page gets an empty title only if neither ``pages`` nor the store has a name for it.
        """
        pages = pages.select(col("id").cast("string"), col("name").alias("title"))
        titled_pages = pages.dropna()
        with self._nodes.bucketed() as existing_nodes:
            untitled_pages = (
                pages.where(col("title").isNull()).dropna(subset="id").distinct()
            )
            untitled_pages = untitled_pages.join(existing_nodes, "id", "left_anti")
            untitled_pages = untitled_pages.join(
                titled_pages.select("id").distinct(), "id", "left_anti"
            )
            incoming_nodes = titled_pages.union(untitled_pages.fillna("")).distinct()
            new_nodes = incoming_nodes.join(existing_nodes, NODE_KEY, "left_anti")
            self._nodes.append(new_nodes.withColumn("label", lit(NODE_LABEL)))

    def merge_links(self, links: DataFrame, strict: bool = False) -> DataFrame:
        """Run ``insert_links`` and publish the rejected rows to ``rejected_links``."""
        return self.rejected_links().publish(self.insert_links(links, strict))

    def insert_links(self, links: DataFrame, strict: bool = False) -> DataFrame:
        """Insert distinct new links between known nodes; return rejected links as ``src, dst``.

        With ``strict``, an unknown endpoint fails the merge before anything is inserted.
        """
        incoming_links = with_string_ids(drop_incomplete_links(links)).distinct()
        with self._links.bucketed() as existing_links:
            new_links = stage(
                incoming_links.join(existing_links, LINK_KEY, "left_anti")
            )
        endpoints_exist = col("src_known").isNotNull() & col("dst_known").isNotNull()
        with self._nodes.bucketed() as nodes:
            node_ids = nodes.select("id").distinct().withColumn("known", lit(True))
            flagged_links = stage(
                join_both_endpoints(new_links, node_ids, "left").withColumn(
                    "known", endpoints_exist
                )
            )

        rejected_links = flagged_links.where(~col("known")).select("src", "dst")
        if strict and (example := rejected_links.first()):
            raise UnknownNodeError(
                f"the link {example.src} -> {example.dst} has an unknown end"
            )
        valid_links = flagged_links.where("known").select(
            "src", "dst", lit(LINK_TYPE).alias("link_type")
        )
        self._links.append(valid_links)
        return rejected_links

    def compact(self) -> list[str]:
        """Compact each table into a single segment and return the superseded folders."""
        return self._nodes.compact() + self._links.compact()

    def contents(self) -> DataFrame:
        """Union nodes and links as ``kind, id, title, dst``; a link's ``id`` is its source."""
        nodes = self.nodes().select(col("label").alias("kind"), "id", "title")
        links = self.links().withColumnsRenamed({"link_type": "kind", "src": "id"})
        return nodes.unionByName(links, allowMissingColumns=True)


def _append_missing(table: SegmentedTable, df: DataFrame, join_keys: list[str]) -> None:
    with table.bucketed() as existing_df:
        table.append(df.join(existing_df, join_keys, "left_anti"))
