"""Web graph structure analysis based on strongly connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, broadcast, col, count, desc, lit

from linkrank.functions.columns import fill_null, union_by_name
from linkrank.graph import Graph
from linkrank.operators.components import strong_components, weak_components
from linkrank.operators.reachability import click_distances
from linkrank.operators.skew import (
    Salting,
    prefix_for_endpoint,
    join_both_endpoints,
    salted_join,
)
from linkrank.scratch import stage


def bow_tie(graph: Graph) -> DataFrame:
    """Return ``id, region`` according to the bow-tie model of Broder et al. (2000).

    The ``core`` is the largest strongly connected component. ``in`` vertices can reach it, ``out``
    vertices are reachable from it, and ``tendril`` vertices are otherwise weakly connected to it.
    The rest are ``disconnected``.
    """
    vertex_components = stage(strong_components(graph))
    core = stage(
        vertex_components.orderBy(desc("component_size"), "component").limit(1)
    )
    condensed = _edges_with_components(graph, vertex_components).select(
        col("src_component").alias("src"), col("dst_component").alias("dst")
    )
    core = core.select(col("component").alias("id"))
    condensed = Graph.from_tables(
        core, stage(Graph.from_edges(condensed).simple_links())
    )
    wcc_labels = stage(weak_components(condensed))
    core_wcc = wcc_labels.join(broadcast(core), "id").select("component")
    regions = {
        "core": core,
        "in": click_distances(condensed.reversed(), core),
        "out": click_distances(condensed, core),
        "tendril": wcc_labels.join(broadcast(core_wcc), "component"),
    }
    # Region names sort in the precedence order above, so the minimum is the first matching region.
    candidate_regions = union_by_name(
        ids.select("id", lit(name).alias("region")) for name, ids in regions.items()
    )
    component_regions = (
        candidate_regions.groupBy("id").agg(F.min("region")).toDF("component", "region")
    )
    pages = salted_join(vertex_components, component_regions, "component", "left")
    return pages.select("id", fill_null("region", "disconnected").alias("region"))


def rank_sinks(graph: Graph, ranks: DataFrame) -> DataFrame:
    """Return ``sink, n_vertices, n_entering_edges, total_rank`` for each rank sink.

    A sink is a strongly connected component with at least one internal edge and no edges leaving
    it. Since all its out-edges are internal, the number of entering edges is its total in-degree
    minus its total out-degree.
    """
    vertex_components = stage(strong_components(graph).select("id", "component"))
    degrees = stage(graph.degrees())
    dst_salting = Salting.from_sizes(
        prefix_for_endpoint(degrees, "dst"), ["dst"], col("dst_in_degree")
    )
    dst_component_bounds = (
        dst_salting.join(
            graph.edges.select("src", "dst"),
            prefix_for_endpoint(vertex_components, "dst"),
        )
        .groupBy(col("src").alias("id"))
        .agg(
            F.min("dst_component").alias("lowest"),
            F.max("dst_component").alias("highest"),
        )
    )
    # Null for a vertex without out-edges, which is a singleton component and not a sink.
    all_edges_internal = (col("lowest") == col("component")) & (
        col("highest") == col("component")
    )
    components = (
        vertex_components.join(degrees, "id")
        .join(dst_component_bounds, "id", "left")
        .join(ranks.select("id", "rank", lit(True).alias("ranked")), "id", "left")
        .groupBy(col("component").alias("sink"))
        .agg(
            count("ranked").alias("n_vertices"),
            F.sum(col("in_degree") - col("out_degree")).alias("n_entering_edges"),
            F.sum("rank").alias("total_rank"),
            bool_and(all_edges_internal).alias("closed"),
        )
    )
    return components.where("closed AND n_vertices > 0").drop("closed")


def _edges_with_components(graph: Graph, vertex_components: DataFrame) -> DataFrame:
    return join_both_endpoints(
        stage(graph.pairs()), vertex_components.select("id", "component")
    )
