"""A directed multigraph backed by a vertex DataFrame and an edge DataFrame."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from linkrank.functions.columns import (
    explode_rows,
    alias_columns,
    fill_null,
    union_by_name,
)
from linkrank.functions.text import extract_host
from linkrank.operators.skew import join_both_endpoints, salted_join
from linkrank.scratch import stage

# Defaults used when the input files provide no vertex name or edge label.
DEFAULT_NAME = "defaultProperty"
DEFAULT_LABEL = "link"


@dataclass(frozen=True)
class Graph:
    """An immutable directed graph that preserves parallel edges and self-loops.

    Attributes:
        vertices: One row per ``id``, plus any attribute columns. Includes every edge endpoint.
        edges: ``src``, ``dst`` and any attribute columns. An optional ``copies`` column holds
            the number of parallel edges that each row represents.
        listed_ids: Optional ids that, together with the endpoints, make up the full vertex set.
            Lets algorithms that need no vertex attributes skip computing ``vertices``.
        sites: Optional ``id, site`` partitioning hints for co-locating vertices. They only affect
            data placement in long iterative jobs; ids may be missing, unknown or duplicated.
    """

    vertices: DataFrame
    edges: DataFrame
    listed_ids: DataFrame | None = None
    sites: DataFrame | None = None

    @classmethod
    def from_tables(cls, pages: DataFrame, links: DataFrame) -> "Graph":
        """Build a graph from raw tables.

        Links with a null endpoint are dropped. Pages are deduplicated by id, keeping the minimum
        non-null value of each column. Endpoints missing from ``pages`` get null attributes and
        ``declared`` set to false.
        """
        edges = drop_incomplete_links(links)
        pages = pages.drop("declared").where(col("id").isNotNull())
        agg_exprs = [F.min(name).alias(name) for name in pages.columns if name != "id"]
        vertex_rows = union_by_name(
            [pages.withColumn("_listed", lit(True)), get_endpoint_ids(edges)]
        )
        vertices = vertex_rows.groupBy("id").agg(
            *agg_exprs, (count("_listed") > 0).alias("declared")
        )
        return cls(vertices, edges, pages.select("id"), _get_page_sites(pages))

    @classmethod
    def from_edges(cls, links: DataFrame, default_name: str = DEFAULT_NAME) -> "Graph":
        """Build a graph whose vertices are the endpoints of ``links``, all with the same name."""
        edges = drop_incomplete_links(links)
        ids = get_endpoint_ids(edges)
        return cls(ids.withColumn("name", lit(default_name)), edges, ids.limit(0))

    @property
    def copies(self) -> Column:
        """The number of parallel edges that a row of ``edges`` represents."""
        return (col("copies") if "copies" in self.edges.columns else lit(1)).cast(
            "long"
        )

    def reversed(self) -> "Graph":
        """Return the graph with every edge reversed."""
        reversed_edges = self.edges.withColumns({"src": col("dst"), "dst": col("src")})
        return replace(self, edges=reversed_edges)

    def pairs(self) -> DataFrame:
        """Aggregate parallel edges into one ``src, dst, copies`` row per pair."""
        return self.edges.groupBy("src", "dst").agg(F.sum(self.copies).alias("copies"))

    def simple_links(self) -> DataFrame:
        """Return the distinct ``src, dst`` edges, excluding self-loops."""
        return (
            self.edges.where(col("src") != col("dst")).select("src", "dst").distinct()
        )

    def neighbor_pairs(self) -> DataFrame:
        """Return the distinct undirected edges as ``src, dst`` with ``src < dst``."""
        canonical_edges = self.edges.select(
            least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
        )
        return replace(self, edges=canonical_edges).simple_links()

    def undirected_links(self) -> DataFrame:
        """Return ``neighbor_pairs`` as ``src, dst``, once in each direction."""
        src, dst = col("src"), col("dst")
        both_directions = explode_rows(
            {"src": src, "dst": dst}, {"src": dst, "dst": src}
        )
        return self.neighbor_pairs().select(both_directions)

    def triplets(self) -> DataFrame:
        """Join the edges with the attributes of both endpoints, as ``src_*`` and ``dst_*``."""
        return join_both_endpoints(self.edges, self.vertices)

    def map_vertices(self, **columns: Column) -> "Graph":
        """Add or recompute vertex columns."""
        if "id" in columns:
            raise ValueError("vertex ids cannot be changed")
        return replace(self, vertices=self.vertices.withColumns(columns))

    def map_edges(self, **columns: Column) -> "Graph":
        """Add or recompute edge columns."""
        if columns.keys() & {"src", "dst"}:
            raise ValueError("the ends of an edge cannot be changed")
        return replace(self, edges=self.edges.withColumns(columns))

    def outer_join_vertices(
        self, df: DataFrame, defaults: Mapping[str, object] | None = None
    ) -> "Graph":
        """Left join the vertices to ``df`` (one row per ``id``); unmatched ones get ``defaults``."""
        joined = self.vertices.join(df.withColumn("_matched", lit(True)), "id", "left")
        filled_columns = {
            name: when(col("_matched"), col(name)).otherwise(default)
            for name, default in (defaults or {}).items()
        }
        return replace(
            self, vertices=joined.withColumns(filled_columns).drop("_matched")
        )

    def update_vertices(self, df: DataFrame, **columns: Column) -> "Graph":
        """Recompute columns for vertices with a match in ``df``, leaving the others unchanged.

        ``df`` must have one row per ``id``. Expressions reference its columns as ``update.<name>``.
        """
        updates = df.select("id", struct(*df.columns).alias("update"))
        updated_columns = {
            name: when(col("update").isNotNull(), value).otherwise(col(name))
            for name, value in columns.items()
        }
        joined = self.vertices.join(updates, "id", "left")
        return replace(
            self, vertices=joined.withColumns(updated_columns).drop("update")
        )

    def out_degrees(self) -> DataFrame:
        """Return ``id, out_degree`` for vertices with at least one outgoing edge."""
        by_source = self.edges.groupBy(col("src").alias("id"))
        return by_source.agg(F.sum(self.copies).alias("out_degree"))

    def in_degrees(self) -> DataFrame:
        """Return ``id, in_degree`` for vertices with at least one incoming edge."""
        by_target = self.edges.groupBy(col("dst").alias("id"))
        return by_target.agg(F.sum(self.copies).alias("in_degree"))

    def degrees(self) -> DataFrame:
        """Return ``id, out_degree, in_degree`` for all vertices, in one scan and one shuffle."""
        endpoints = self.edges.select(
            explode_rows(
                {"id": col("src"), "out_degree": self.copies, "in_degree": 0},
                {"id": col("dst"), "out_degree": 0, "in_degree": self.copies},
            )
        )
        ids = self.vertices.select("id") if self.listed_ids is None else self.listed_ids
        sums = [
            fill_null(F.sum(name), 0).alias(name)
            for name in ("out_degree", "in_degree")
        ]
        return union_by_name([endpoints, ids]).groupBy("id").agg(*sums)

    def fingerprint(self) -> str:
        """Return a hex checksum of the vertex ids and edges that is independent of row order."""
        id_hashes = self.vertices.select(
            xxhash64("id").cast("decimal(20)").alias("part")
        )
        edge_hash = xxhash64("src", "dst").cast("decimal(20)")
        hashes = id_hashes.union(self.edges.select(edge_hash * self.copies))
        return f"{int(hashes.agg(F.sum('part')).first()[0] or 0) % 2**64:016x}"

    def linked_vertices(self) -> DataFrame:
        """Return the vertices that have incoming edges, with their ``in_degree``."""
        return self.vertices.join(self.in_degrees(), "id")

    def transition_weights(self) -> DataFrame:
        """Return ``src, dst, weight``: the random-walk transition probability of each edge row."""
        degrees = self.out_degrees().withColumnRenamed("id", "src")
        edges = self.edges.select("src", "dst", self.copies.alias("copies"))
        weight = col("copies") / col("out_degree")
        return salted_join(edges, degrees, "src").select(
            "src", "dst", weight.alias("weight")
        )

    def aggregate_neighbors(
        self,
        to_dst: Mapping[str, Column] | None = None,
        to_src: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Send messages along edges to the destinations, sources or both, and sum them per vertex.

        Expressions can reference columns of the edge and of the sending vertex. The result has
        ``id`` and one sum per message name, null if the vertex received no message of that name.
        Vertices that receive no messages are omitted.
        """
        if not to_dst and not to_src:
            raise ValueError("give at least one value to send")
        directions = ((to_dst, "src", "dst"), (to_src, "dst", "src"))
        grouped_edges = self.edges.groupBy(*self.edges.drop("copies").columns)
        graph = replace(
            self, edges=stage(grouped_edges.agg(F.sum(self.copies).alias("copies")))
        )
        messages = union_by_name(
            graph._messages(*direction) for direction in directions if direction[0]
        )
        return messages.groupBy("id").agg(
            *(F.sum(c).alias(c) for c in messages.columns[1:])
        )

    def _messages(
        self, exprs: Mapping[str, Column], sender: str, receiver: str
    ) -> DataFrame:
        joined = salted_join(
            self.edges.withColumn("id", col(sender)), self.vertices, "id"
        )
        weighted_exprs = {name: expr * self.copies for name, expr in exprs.items()}
        return joined.select(col(receiver).alias("id"), *alias_columns(weighted_exprs))


def drop_incomplete_links(links: DataFrame) -> DataFrame:
    """Drop links with a null ``src`` or ``dst``."""
    return links.where(col("src").isNotNull() & col("dst").isNotNull())


def get_endpoint_ids(edges: DataFrame) -> DataFrame:
    """Return the distinct endpoints of ``edges`` as an ``id`` column."""
    return edges.select(explode(array("src", "dst")).alias("id")).distinct()


def _get_page_sites(pages: DataFrame) -> DataFrame | None:
    """Return ``id, site`` for pages whose name is a URL, where ``site`` is a hash of the host."""
    if ("name", "string") not in pages.dtypes:
        return None
    host = extract_host("name")
    return pages.where(host.isNotNull()).select("id", F.hash(host).alias("site"))
