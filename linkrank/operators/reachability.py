"""Graph traversals over paths of unbounded length.

Most of a web graph is reachable within a few hops, followed by a tail of long chains. Traversals
therefore start one hop at a time, then switch to the unresolved subgraph and cross the chains by
path doubling, using shortcut edges that double in length each iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    struct,
    when,
)

from linkrank.functions.columns import alias_columns, fill_null, union_by_name
from linkrank.graph import Graph, get_endpoint_ids
from linkrank.operators.local_structure import marked_mutual
from linkrank.operators.ordering import top_per_group
from linkrank.operators.routes import (
    Direction,
    has_direction,
    iterate_while,
    neighbor_sum,
    open_routes,
    previous_value,
    chain_steps,
)
from linkrank.operators.skew import find_hot_keys, join_both_endpoints, salted_join
from linkrank.scratch import (
    checkpoint_with_metrics,
    stage,
    stage_with_count,
    stage_with_metrics,
)

HOPS_PER_CHECKPOINT = 6
PASSES_BETWEEN_SHORTCUTS = 10

# Switch to the unvisited subgraph once the frontier is at most this fraction of visited vertices.
SPARSE_FRONTIER_THRESHOLD = 0.1

# Two shortcuts per vertex cover both directions of a chain.
SHORTCUTS_PER_VERTEX = 2


def click_distances(graph: Graph, origins: DataFrame) -> DataFrame:
    """Return ``id, distance, origin`` for every vertex reachable from ``origins``.

    ``origin`` is the nearest origin, with ties broken by smallest id. This is a multi-source
    breadth-first search in which only frontier vertices send messages.
    """
    initial_columns = {"distance": lit(0), "origin": col("id"), "fresh": lit(True)}
    with open_routes(graph) as adjacency:
        step = adjacency.step(
            F.min(
                col("distance") + when(has_direction(Direction.STAY), 0).otherwise(1)
            ).alias("distance"),
            coalesce(previous_value("origin"), F.min("origin")).alias("origin"),
            previous_value("distance").isNull().alias("fresh"),
            sending=col("fresh"),
        )
        visited = (
            origins.select("id")
            .distinct()
            .join(adjacency.ids, "id")
            .withColumns(initial_columns)
        )
        while True:
            visited, metrics = checkpoint_with_metrics(
                chain_steps(visited, step, HOPS_PER_CHECKPOINT),
                vertices=count("*"),
                fresh=count_if("fresh"),
            )
            if metrics["fresh"] <= SPARSE_FRONTIER_THRESHOLD * metrics["vertices"]:
                break
    if not metrics["fresh"]:
        return visited.drop("fresh")
    visited_ids = visited.select(col("id").alias("dst"))
    remaining_edges = salted_join(
        graph.edges.select("src", "dst"), visited_ids, "dst", "left_anti"
    )
    tail_distances = _search_with_shortcuts(
        Graph.from_edges(remaining_edges).simple_links(), visited.where("fresh")
    )
    return union_by_name([visited.where(~col("fresh")), tail_distances]).drop("fresh")


def _search_with_shortcuts(links: DataFrame, frontier: DataFrame) -> DataFrame:
    """Relax distances over all links and over shortcuts of 2, 4, 8, ... hops until convergence.

    A shortcut is a real path but not necessarily a shortest one. Relaxing the links corrects any
    overestimate, so shortcuts affect only the speed of convergence.
    """
    links, n_links = stage_with_count(links)
    src_salting = find_hot_keys(links, "src")
    out_degrees = links.groupBy("src").count().toDF("dst", "n_onward")
    initial_shortcuts = stage(
        _select_top_shortcuts(salted_join(links, out_degrees, "dst", max_rows=n_links))
    )

    distances = stage(frontier)
    shortcuts = initial_shortcuts
    length = 1
    while True:
        src_distances = distances.withColumnRenamed("id", "src")
        candidates = [
            distances.withColumn("fresh", lit(False)),
            _candidate_distances(
                src_salting.join(links, src_distances.where("fresh")), 1
            ),
            _candidate_distances(shortcuts.join(src_distances, "src"), length),
        ]
        nearest = F.min(struct("distance", "origin", "fresh")).alias("nearest")
        distances, metrics = stage_with_metrics(
            union_by_name(candidates)
            .groupBy("id")
            .agg(nearest)
            .select("id", "nearest.*"),
            fresh=count_if("fresh"),
        )
        if not metrics["fresh"]:
            return distances
        first = shortcuts.selectExpr("src", "dst AS via")
        second = shortcuts.withColumnRenamed("src", "via")
        doubled = (
            salted_join(first, second, "via", max_rows=n_links).drop("via").distinct()
        )
        shortcuts, n_shortcuts = stage_with_count(
            _select_top_shortcuts(doubled.where("src != dst"))
        )
        length *= 2
        if not n_shortcuts or length > min(n_links, 2**24):
            shortcuts, length = initial_shortcuts, 1


def _select_top_shortcuts(shortcuts: DataFrame) -> DataFrame:
    """Keep each source's shortcuts to the targets of highest out-degree, avoiding side branches."""
    order = [desc("n_onward"), "dst"]
    return top_per_group(shortcuts, ["src"], order, SHORTCUTS_PER_VERTEX).select(
        "src", "dst", "n_onward"
    )


def _candidate_distances(messages: DataFrame, length: int) -> DataFrame:
    distance = (col("distance") + length).alias("distance")
    return messages.select(
        col("dst").alias("id"), distance, "origin", lit(True).alias("fresh")
    )


def dead_end_layers(graph: Graph) -> DataFrame:
    """Return ``id, layer``, the 1-based pass in which dead-end pruning removes each vertex.

    ``layer`` is null for vertices that are never removed, i.e. those that reach a cycle. If long
    chains delay convergence, vertices that reach a self-loop or a mutual link are excluded from
    later passes. They can never be removed, and they make up most of a web graph.
    """
    state, converged = _prune_dead_ends(graph)
    if converged:
        return state.select("id", "layer")
    self_loops = graph.edges.where(col("src") == col("dst"))
    cycle_vertices = get_endpoint_ids(
        union_by_name([self_loops, marked_mutual(graph).where("mutual")])
    )
    resolved = [stage(click_distances(graph.reversed(), cycle_vertices).select("id"))]
    state = state.join(resolved[0], "id", "left_anti")
    edges = graph.pairs()

    is_active = col("layer").isNull() | col("fresh")
    while not converged:
        state = stage(state)
        resolved.append(state.where(~is_active))
        state = state.where(is_active)
        edges = stage(join_both_endpoints(edges, state.select("id"), "left_semi"))
        state, converged = _prune_dead_ends(
            Graph(state, edges), _remove_chains(state, edges)
        )
    return union_by_name([state, *resolved]).select("id", "layer")


def _prune_dead_ends(
    graph: Graph, initial_state: DataFrame | None = None
) -> tuple[DataFrame, bool]:
    """Run a bounded number of pruning passes and return the state and whether it converged.

    Each vertex messages its in-neighbors once, when it is newly removed (``fresh``). They decrement
    their remaining out-degree (``exits``) and track the maximum layer received (``deepest``).
    """
    out_degree = previous_value("exits") - fill_null(neighbor_sum(lit(1)), 0)
    max_layer = greatest(previous_value("deepest"), F.max("layer"))
    newly_removed = previous_value("layer").isNull() & (out_degree == 0)
    layer = when(newly_removed, max_layer + 1).otherwise(previous_value("layer"))
    with open_routes(graph.reversed()) as adjacency:
        if initial_state is None:
            is_dead_end = col("exits") == 0
            initial_state = adjacency.degrees.select(
                "id", col("in_degree").alias("exits")
            ).withColumns(
                {"deepest": lit(0), "layer": when(is_dead_end, 1), "fresh": is_dead_end}
            )
        aggregates = alias_columns(
            {
                "exits": out_degree,
                "deepest": max_layer,
                "layer": layer,
                "fresh": newly_removed,
            }
        )
        step = adjacency.step(*aggregates, sending=col("fresh"))
        return iterate_while(
            initial_state, step, col("fresh"), PASSES_BETWEEN_SHORTCUTS
        )


def _remove_chains(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Remove all vertices whose only outgoing path leads to a newly removed vertex.

    Such a vertex has layer ``max(floor, layer of next + length)``. Pointer jumping substitutes the
    same recurrence for ``next``, doubling the length until ``next`` is null and ``floor`` is final.
    """
    successors = edges.groupBy("src").agg(F.min("dst"), count("*"))
    successors = successors.toDF("id", "next", "n_targets")
    min_layer = coalesce("layer", col("deepest") + 1).alias("floor")
    pointers = state.join(successors, "id", "left").where(
        col("fresh") | (col("n_targets") == 1)
    )
    pointers = pointers.select("id", "next", lit(1).alias("length"), min_layer)
    n_solved = None
    while True:
        solved_count = count_if(col("next").isNull())
        pointers, metrics = stage_with_metrics(
            pointers, size=count("*"), solved=solved_count
        )
        if metrics["solved"] == n_solved:
            break
        n_solved = metrics["solved"]
        next_pointers = pointers.toDF(
            "next", "further", "further_length", "further_floor"
        )
        doubled = salted_join(
            pointers.dropna(), next_pointers, "next", max_rows=metrics["size"]
        ).select(
            "id",
            col("further").alias("next"),
            (col("length") + col("further_length")).alias("length"),
            greatest("floor", col("further_floor") + col("length")).alias("floor"),
        )
        pointers = doubled.union(pointers.where(col("next").isNull()))
    layers = pointers.where(col("next").isNull()).select(
        "id", col("floor").alias("layer")
    )
    updated_state = state.drop("layer").join(layers, "id", "left")
    return stage(updated_state.withColumn("fresh", col("layer").isNotNull()))


def remove_dead_ends(graph: Graph, layers: DataFrame) -> Graph:
    """Return the subgraph that ``dead_end_layers`` leaves unpruned, which leaks no rank."""
    retained_ids = layers.where(col("layer").isNull()).select("id")
    edges = join_both_endpoints(graph.edges, retained_ids, "left_semi").select(
        *graph.edges.columns
    )
    return Graph(graph.vertices.join(retained_ids, "id"), edges, retained_ids)
