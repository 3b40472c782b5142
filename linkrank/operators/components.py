"""Connected components by repeated contraction.

Each phase propagates the minimum hashed label for a few iterations, merges the vertices that this
proves to be in the same component, and passes the much smaller contracted graph to the next phase.
Labels are rehashed in every phase, so sorted ids along a chain cannot slow convergence. Vertex ids
must be integers.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    max_by,
    when,
    xxhash64,
)

from linkrank.functions.columns import fill_null, union_by_name
from linkrank.graph import Graph
from linkrank.operators.giant import contract_giant
from linkrank.operators.reachability import dead_end_layers, remove_dead_ends
from linkrank.operators.routes import (
    AdjacencyLists,
    Direction,
    chunk_iterations,
    has_direction,
    iterate,
    open_routes,
    previous_value,
    chain_steps,
)
from linkrank.operators.skew import Salting, salted_join
from linkrank.scratch import checkpoint_with_metrics, stage, stage_with_count

WEAK_HOPS_PER_PHASE = 6
STRONG_HOPS_PER_PHASE = 30
STRONG_HOPS_PER_CHECKPOINT = 5

# A phase stops early once it would eliminate more than this fraction of its vertices.
CONVERGED_FRACTION = 0.8

MIN_LONG = -(2**63)


class _PhaseResult(NamedTuple):
    """The result of one contraction phase.

    Attributes:
        groups: ``id, group`` and the columns that ``matters`` needs.
        matters: Predicate on edge triplets that keeps the edges that can still merge two groups.
        stalled: Whether labels were still propagating along long one-way paths.
        trimming: Whether long acyclic chains were still being trimmed from their ends.
    """

    groups: DataFrame
    matters: Column
    stalled: bool = False
    trimming: bool = False


def weak_components(graph: Graph) -> DataFrame:
    """Return the weakly connected components as ``id, component, component_size``.

    ``component`` is the smallest member id. The number of phases is logarithmic in the length of
    the longest path.
    """
    return _find_components(graph, _run_weak_phase)


def strong_components(graph: Graph) -> DataFrame:
    """Return the strongly connected components as ``id, component, component_size``."""
    giant = contract_giant(graph)
    if giant is None:
        return _find_components(graph, _run_strong_phase)
    return _find_components(
        giant.graph, _run_strong_phase, [(giant.groups, giant.n_vertices)]
    )


def _hash_label(vertex: Column) -> Column:
    """Hash a vertex id. xxHash64 permutes the 64-bit integers, so labels never collide."""
    return xxhash64(vertex.cast("long"))


def _run_weak_phase(routes: AdjacencyLists) -> _PhaseResult:
    initial_state = routes.ids.withColumn("group", _hash_label(col("id")))
    step = routes.step(F.min("group").alias("group"))
    return _PhaseResult(iterate(initial_state, step, WEAK_HOPS_PER_PHASE), lit(True))


def _run_strong_phase(routes: AdjacencyLists) -> _PhaseResult:
    """Propagate labels in both directions while trimming vertices that lie on no cycle.

    A vertex with equal ``upstream`` and ``downstream`` labels is on a cycle with the label's
    source vertex and can be merged at any time. Once the labels converge they are the same
    throughout a component, so edges between different labels can be dropped.
    """
    label = _degree_priority_label(routes.degrees)
    upstream = F.min(when(~has_direction(Direction.BACKWARD), col("upstream")))
    downstream = F.min(when(~has_direction(Direction.FORWARD), col("downstream")))
    is_active = (
        previous_value("alive")
        & bool_or(has_direction(Direction.FORWARD))
        & bool_or(has_direction(Direction.BACKWARD))
    )
    label_changed = (upstream != previous_value("upstream")) | (
        downstream != previous_value("downstream")
    )
    step = routes.step(
        upstream.alias("upstream"),
        downstream.alias("downstream"),
        is_active.alias("alive"),
        (previous_value("alive") & label_changed).alias("relabelled"),
        (previous_value("alive") & ~is_active).alias("trimmed"),
        sending=col("alive"),
    )

    can_merge = col("upstream") == col("downstream")
    state = routes.ids.withColumns(
        {"upstream": label, "downstream": label, "alive": lit(True)}
    )
    for hops in chunk_iterations(STRONG_HOPS_PER_PHASE, STRONG_HOPS_PER_CHECKPOINT):
        state, metrics = checkpoint_with_metrics(
            chain_steps(state, step, hops),
            relabelled=count_if("relabelled"),
            trimmed=count_if("trimmed"),
            leaving=count_if(~col("alive") | (can_merge & (col("upstream") != label))),
        )
        converged = not metrics["relabelled"]
        stop_early = metrics["leaving"] > CONVERGED_FRACTION * routes.n_vertices
        if stop_early or (converged and not metrics["trimmed"]):
            break

    edge_filter = col("src_alive") & col("dst_alive")
    if converged:
        for direction in ("upstream", "downstream"):
            edge_filter &= col(f"src_{direction}") == col(f"dst_{direction}")
    groups = state.withColumn(
        "group", when(can_merge, col("upstream")).otherwise(label)
    )
    if stop_early:
        return _PhaseResult(groups, edge_filter)
    return _PhaseResult(
        groups, edge_filter, stalled=not converged, trimming=metrics["trimmed"] > 0
    )


def _degree_priority_label(degrees: DataFrame) -> Column:
    """Build labels that give the minimum to the vertex most likely to be in the giant component."""
    pivot = degrees.agg(
        max_by(_hash_label(col("id")), least("out_degree", "in_degree"))
    ).first()
    mask = (pivot[0] or 0) ^ MIN_LONG
    return _hash_label(col("id")).bitwiseXOR(lit(mask).cast("long"))


def _find_components(
    graph: Graph,
    run_phase: Callable[[AdjacencyLists], _PhaseResult],
    initial_merges: Sequence[tuple[DataFrame, int]] = (),
) -> DataFrame:
    merges = list(initial_merges)
    while True:
        with open_routes(graph, both_ways=True) as routes:
            groups, edge_filter, stalled, trimming = run_phase(routes)
            triplets = routes.triplets(groups).where(edge_filter)
            endpoints = [
                col(f"{endpoint}_group").alias(endpoint) for endpoint in ("src", "dst")
            ]
            edges, n_edges = stage_with_count(
                Graph.from_edges(triplets.select(*endpoints)).simple_links()
            )
        merges.append((groups.select("id", "group"), routes.n_vertices))
        if trimming and n_edges:
            edges, n_edges = stage_with_count(_trim_dead_ends(Graph.from_edges(edges)))
        if not n_edges:
            return _name_by_smallest_member(_final_groups(merges))
        n_sources = min(routes.n_vertices, n_edges)
        graph = Graph.from_edges(
            _with_shortcut_edges(edges, n_sources) if stalled else edges
        )


def _trim_dead_ends(graph: Graph) -> DataFrame:
    """Remove dead ends in both directions and return the remaining edges."""
    for _ in range(2):
        remaining = remove_dead_ends(graph, dead_end_layers(graph))
        graph = Graph.from_edges(stage(remaining.edges)).reversed()
    return graph.edges


def _with_shortcut_edges(edges: DataFrame, n_vertices: int) -> DataFrame:
    """Add shortcuts of 2, 4, 8, ... hops along one path from each vertex (pointer jumping).

    Reachability is unchanged, but a chain or cycle is traversed in logarithmically many hops.
    """
    jumps = [edges.groupBy("src").agg(F.min("dst").alias("dst"))]
    for _ in range(math.ceil(math.log2(n_vertices))):
        first = jumps[-1].toDF("src", "via")
        second = jumps[-1].toDF("via", "dst")
        jumps.append(
            stage(salted_join(first, second, "via", max_rows=n_vertices).drop("via"))
        )
    return stage(Graph.from_edges(union_by_name([edges, *jumps[1:]])).simple_links())


def _final_groups(merges: list[tuple[DataFrame, int]]) -> DataFrame:
    """Resolve the final ``phase, group`` of each ``id``, joining the smaller late phases first."""
    *earlier_merges, (last_groups, _) = merges
    resolved = last_groups.withColumn("phase", lit(len(earlier_merges)))
    for phase, (groups, n_vertices) in reversed(list(enumerate(earlier_merges))):
        later_groups = resolved.toDF("group", "later_group", "later_phase")
        resolved = salted_join(
            groups, later_groups, "group", "left", max_rows=n_vertices
        ).select(
            "id",
            coalesce("later_group", "group").alias("group"),
            fill_null("later_phase", phase).alias("phase"),
        )
    return stage(resolved)


def _name_by_smallest_member(members: DataFrame) -> DataFrame:
    keys = ["phase", "group"]
    labels = members.groupBy(*keys).agg(
        F.min("id").alias("component"), count("*").alias("component_size")
    )
    labelled = Salting.from_sizes(labels, keys, col("component_size")).join(
        members, labels
    )
    return labelled.select("id", "component", "component_size")
