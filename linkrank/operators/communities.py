"""Detect communities of pages that link mostly among themselves.

This is the Louvain method (Blondel et al., 2008) with simultaneous moves: vertices join the
neighbouring community that raises modularity most, then communities become the vertices of the
next level. Edge direction, duplicate edges and self-loops are ignored.

The volume of a vertex or community is its total degree in the undirected graph. The edges of a
level are ``src, dst, copies``, where ``copies`` counts the original edges represented. They are
partitioned once per level, so a sweep shuffles only the candidate communities sent to neighbours.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, when

from linkrank.functions.columns import fill_null, union_by_name
from linkrank.functions.numeric import fast_uniform
from linkrank.graph import Graph
from linkrank.operators.routes import AdjacencyLists, open_routes
from linkrank.operators.skew import Salting, prefix_for_endpoint, salted_join
from linkrank.scratch import checkpoint, stage, stage_with_count, stage_with_metrics

MOVE_PROBABILITY = 0.7

# A candidate message costs about as much as this many scalar messages.
CANDIDATE_LOAD_FACTOR = 4

# Tie-breaking term for gains, which are measured in edges. Prefer staying, else decide by hash.
TIE_BREAK = 1e-6


class Communities(NamedTuple):
    """``id, community`` rows and their modularity. Each community is labelled by its smallest id."""

    members: DataFrame
    modularity: float


def find_communities(
    graph: Graph, sweeps: int = 4, min_gain: float = 0.01, seed: int = 42
) -> Communities:
    """Assign each page that has at least one neighbour to a community.

    Each level runs ``sweeps`` passes of local moves. Stops once a level improves modularity by
    less than ``min_gain``.
    """
    if sweeps < 1 or min_gain <= 0:
        raise ValueError(
            "communities need at least one sweep and a positive minimum gain"
        )
    undirected_edges, total_volume = stage_with_count(graph.undirected_links())
    volumes, metrics = stage_with_metrics(
        undirected_edges.groupBy(col("src").alias("id")).agg(
            count("*").alias("volume")
        ),
        by_chance=fill_null(F.sum((col("volume") / max(total_volume, 1)) ** 2), 0.0),
    )
    edges, vertices = undirected_edges, volumes

    levels = []
    modularity = 0.0 - metrics["by_chance"]
    cut_weight = total_volume
    gain = min_gain
    while cut_weight and gain >= min_gain:
        with open_routes(Graph.from_edges(edges), load=CANDIDATE_LOAD_FACTOR) as routes:
            level_seed = seed + sweeps * len(levels)
            assignments, expected_fraction = _assign_communities(
                routes, vertices, total_volume, sweeps, level_seed
            )
            edges, new_cut_weight = _aggregate_community_edges(routes, assignments)
        vertices = (
            assignments.select("community", "total").distinct().toDF("id", "volume")
        )
        gain = (cut_weight - new_cut_weight) / total_volume - expected_fraction
        cut_weight = new_cut_weight
        if gain > 0:
            levels.append(assignments.select("id", "community"))
            modularity += gain

    singletons = volumes.select("id", col("id").alias("community"))
    return Communities(_top_level_members(levels or [singletons]), modularity)


def _assign_communities(
    routes: AdjacencyLists,
    vertices: DataFrame,
    total_volume: int,
    sweeps: int,
    seed: int,
) -> tuple[DataFrame, float]:
    """Move the ``vertices`` that have edges from singletons into communities.

    Returns ``id, volume, community`` with the community's ``total`` volume, and the expected
    fraction of edges that these moves make intra-community under the null model.
    """
    salting = routes.receivers()
    volume = col("volume")
    vertices = stage(vertices.join(routes.ids, "id"))
    assignments = vertices.withColumns({"community": col("id"), "total": volume})
    for sweep in range(sweeps):
        candidates = routes.out_edges(assignments.drop("volume")).where(
            _can_join_community(sweep, seed + sweep)
        )
        updated = checkpoint(
            _best_communities(
                candidates, salting, assignments, total_volume, seed + sweep
            )
        )
        totals = updated.groupBy("community").agg(F.sum("volume").alias("total"))
        assignments, metrics = stage_with_metrics(
            salted_join(updated, totals, "community", max_rows=routes.n_vertices),
            by_chance=F.sum(
                volume / total_volume * (col("total") - volume) / total_volume
            ),
        )
    return assignments, metrics["by_chance"]


def _can_join_community(sweep: int, seed: int) -> Column:
    """Return whether an edge's ``dst`` may join the community of its ``src`` in this sweep.

    Unrestricted moves would make neighbours keep swapping communities. The first sweep allows
    moves in only one direction per edge; later sweeps allow a random sample of vertices to move.
    """
    dst_rand = fast_uniform("dst", seed=seed)
    return (
        dst_rand > fast_uniform("src", seed=seed)
        if sweep == 0
        else dst_rand < MOVE_PROBABILITY
    )


def _best_communities(
    candidates: DataFrame,
    salting: Salting,
    assignments: DataFrame,
    total_volume: int,
    seed: int,
) -> DataFrame:
    keys = ["dst", "community", "total"]
    weight_sum = F.sum("pairs").alias("pairs")
    candidates = candidates.select("dst", "src_community", "src_total", "copies").toDF(
        *keys, "pairs"
    )
    if salting.n_keys:
        # Hot vertices are salted by candidate community, so pre-aggregate duplicate candidates.
        candidates = union_by_name(
            [
                salting.cold(candidates),
                salting.hot(candidates).groupBy(*keys).agg(weight_sum),
            ]
        )
    stay_candidates = assignments.select("id", "community", "total", lit(0)).toDF(
        *keys, "pairs"
    )
    salted_assignments = salting.replicate(
        prefix_for_endpoint(assignments.drop("total"), "dst")
    )
    moves = (
        salting.split(union_by_name([candidates, stay_candidates]), "community")
        .repartition(*salting.join_keys)
        .groupBy(*salting.join_keys, "community", "total")
        .agg(weight_sum)
        .join(salted_assignments.hint("shuffle_hash"), salting.join_keys)
        .withColumnsRenamed({"dst": "id", "dst_volume": "volume"})
    )
    volume = col("volume")
    is_current = col("community") == col("dst_community")
    other_volume = col("total") - when(is_current, volume).otherwise(0.0)
    tie_breaker = when(is_current, 1.0).otherwise(fast_uniform("community", seed=seed))
    gain = col("pairs") - volume * other_volume / total_volume + TIE_BREAK * tie_breaker
    return moves.groupBy("id", "volume").agg(
        max_by("community", gain).alias("community")
    )


def _aggregate_community_edges(
    routes: AdjacencyLists, assignments: DataFrame
) -> tuple[DataFrame, int]:
    """Return the inter-community edges for the next level and the sum of their ``copies``."""
    cut_edges = (
        routes.triplets(assignments.select("id", "community"))
        .where(col("src_community") != col("dst_community"))
        .groupBy("src_community", "dst_community")
        .sum("copies")
        .toDF("src", "dst", "copies")
    )
    staged, metrics = stage_with_metrics(cut_edges, pairs=fill_null(F.sum("copies"), 0))
    return staged, metrics["pairs"]


def _top_level_members(levels: list[DataFrame]) -> DataFrame:
    members = levels[-1]
    for level in reversed(levels[:-1]):
        # A community with no edges to other communities is absent from later levels.
        joined = salted_join(
            level, members.toDF("community", "parent"), "community", "left"
        )
        members = joined.select(
            "id", coalesce("parent", "community").alias("community")
        )
    members = stage(members)
    labels = members.groupBy("community").agg(F.min("id").alias("name"))
    return salted_join(members, labels, "community").select(
        "id", col("name").alias("community")
    )
