"""Graph sampling for small-scale experiments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    flatten,
    sort_array,
    struct,
    transform,
)

from linkrank.functions.numeric import fast_uniform
from linkrank.graph import Graph


def sample_vertices(graph: Graph, fraction: float, seed: int = 42) -> Graph:
    """Sample each vertex with probability ``fraction`` and return the induced subgraph.

    Sampling uses a hash of the id, so edges are filtered during the scan, without a join.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie in [0, 1], got {fraction}")

    def is_sampled(column: str) -> Column:
        return fast_uniform(column, seed=seed) < fraction

    return Graph(
        graph.vertices.where(is_sampled("id")),
        graph.edges.where(is_sampled("src") & is_sampled("dst")),
    )


def build_target_lists(graph: Graph) -> DataFrame:
    """Return ``id, targets`` for every vertex, with targets sorted ascending and duplicates kept.

    Row size grows with out-degree, so this format is intended for small sampled graphs. Parallel
    edges are shuffled as a single count and expanded only in the output row.
    """
    target_counts = sort_array(collect_list(struct("dst", "copies")))
    repeated_targets = transform(
        target_counts, lambda t: array_repeat(t["dst"], t["copies"].cast("int"))
    )
    by_source = graph.pairs().groupBy(col("src").alias("id"))
    target_lists = by_source.agg(flatten(repeated_targets).alias("targets"))
    joined = graph.vertices.select("id").join(target_lists, "id", "left")
    return joined.withColumn("targets", coalesce("targets", array()))
