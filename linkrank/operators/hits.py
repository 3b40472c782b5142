"""Hub and authority scores."""

import math
from collections.abc import Callable, Iterable
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, sqrt, struct, when

from linkrank.functions.arrays import Compressed
from linkrank.functions.columns import explode_rows, fill_null
from linkrank.graph import Graph
from linkrank.operators.routes import (
    AdjacencyLists,
    Step,
    Direction,
    chunk_iterations,
    has_direction,
    inflow,
    iterate,
    neighbor_sum,
    open_routes,
    previous_value,
    chain_steps,
)
from linkrank.operators.skew import salted_join
from linkrank.operators.tiles import (
    Iteration,
    VertexColumns,
    TileSide,
    collect_scalars,
    constant_columns,
    select_columns,
    open_tiles,
    partial_sums,
    total_sums,
)
from linkrank.scratch import checkpoint, stage

# Normalization commutes with the HITS sums, so it can be deferred to the next checkpoint. Scores
# grow by at most E^2 per iteration; after five their squares still fit a double for E up to 10^14.
ITERATIONS_BETWEEN_SCALINGS = 5

# Number of sign and exponent bits in a double.
EXPONENT_BITS = 12

# Truncation in one iteration adds a relative error below 2^-64 to a final score.
EXACT_BITS = 64


def build_square_root_iterations(
    n_edges: int, iteration_limit: int, with_hubs: bool = True
) -> list[Iteration]:
    """Build the iterations for ``square_root_hits``.

    Summing positive scores preserves relative error, and each square root halves it. The low-order
    bits of early scores therefore cannot affect the result, so only significant bytes are shuffled.
    """
    degree_cols = {
        "authority": "out_degree",
        **({"hub": "in_degree"} if with_hubs else {}),
    }

    def update(
        divisor: float, vertices: VertexColumns, received: VertexColumns
    ) -> VertexColumns:
        return {
            score_col: np.sqrt(
                np.where(vertices[degree_col] > 0, received[score_col], 1.0) / divisor
            )
            for score_col, degree_col in degree_cols.items()
        }

    forward = select_columns("hub") if with_hubs else select_columns()
    n_iterations = _iteration_count(iteration_limit)
    return [
        Iteration(
            partial(update, n_edges + 1.0 + i),
            forward,
            select_columns("authority"),
            **_get_packing_options(roots_ahead=n_iterations - i),
        )
        for i in range(n_iterations)
    ]


def _get_packing_options(roots_ahead: int) -> dict[str, Callable]:
    """Return ``pack`` and ``merge`` callbacks that shuffle truncated doubles.

    ``roots_ahead`` is the number of square roots remaining. Returns an empty dict if the iteration
    needs full precision.
    """
    n_bytes = math.ceil((EXPONENT_BITS + max(EXACT_BITS - roots_ahead, 0)) / 8)
    if n_bytes >= 8:
        return {}

    def encode_doubles(values: np.ndarray) -> list[Compressed]:
        byte_matrix = values.astype("<f8", copy=False).view(np.uint8).reshape(-1, 8)
        return [Compressed.of(column) for column in byte_matrix.T[-n_bytes:]]

    def decode_doubles(columns: list[Compressed]) -> np.ndarray:
        byte_matrix = np.zeros((*columns[0].shape, 8), np.uint8)
        for byte_index, column in enumerate(columns, 8 - n_bytes):
            byte_matrix[:, byte_index] = column.array()
        return byte_matrix.ravel().view("<f8")

    def pack(side: TileSide, values: np.ndarray) -> list[list[Compressed]]:
        return [encode_doubles(sums) for sums in partial_sums(side, values)]

    def merge(
        vertices: VertexColumns, messages: Iterable[tuple[TileSide, str, list]]
    ) -> VertexColumns:
        return total_sums(
            vertices,
            (
                (side, name, map(decode_doubles, payload))
                for side, name, payload in messages
            ),
        )

    return {"pack": pack, "merge": merge}


def square_root_hits(graph: Graph, iteration_limit: int = 10) -> DataFrame:
    """Compute two independent, square-root-damped scores as ``id, authority, hub``.

    Both start at 1. For ``i`` from 1 up to but excluding ``iteration_limit``, with ``E`` edges::

        authority = sqrt(sum of the authority of the pages it links to / (E + i))
        hub       = sqrt(sum of the hub of the pages that link to it / (E + i))

    An empty sum counts as 1. For Kleinberg's algorithm see ``mutual_hits``.
    """
    with open_tiles(graph) as tiles:
        steps = build_square_root_iterations(tiles.n_edges, iteration_limit)
        state = tiles.run(steps, start=constant_columns(authority=1, hub=1))
        return tiles.table(state, "authority double, hub double")


def square_root_authority(graph: Graph, iteration_limit: int = 10) -> DataFrame:
    """Compute only the ``id, authority`` columns of ``square_root_hits``, at half the cost."""
    with open_tiles(graph) as tiles:
        steps = build_square_root_iterations(
            tiles.n_edges, iteration_limit, with_hubs=False
        )
        return tiles.table(
            tiles.run(steps, start=constant_columns(authority=1)), "authority double"
        )


def _iteration_count(iteration_limit: int) -> int:
    if iteration_limit < 0:
        raise ValueError(
            f"the iteration limit must not be negative, got {iteration_limit}"
        )
    return max(iteration_limit - 1, 0)


def mutual_hits(graph: Graph, iterations: int = 20) -> DataFrame:
    """Compute standard HITS scores (Kleinberg, 1999) as ``id, authority, hub``.

    A page's authority is the sum of its in-neighbors' hub scores, and its hub score is the sum of
    its out-neighbors' updated authorities. Both vectors are L2-normalized.
    """
    authority_step = Iteration(
        lambda _, received: {"authority": received["hub"]},
        forward=select_columns("hub"),
    )
    hub_step = Iteration(
        lambda _, received: {"hub": received["authority"]},
        backward=select_columns("authority"),
    )

    def update_with_squared_norms(
        vertices: VertexColumns, received: VertexColumns
    ) -> VertexColumns:
        scores = {"authority": vertices["authority"], "hub": received["authority"]}
        return {
            **scores,
            **{f"{name}_squares": np.sum(x * x) for name, x in scores.items()},
        }

    def normalize(norms: dict[str, float], vertices: VertexColumns) -> VertexColumns:
        return {score: vertices[score] / (norm or 1.0) for score, norm in norms.items()}

    final_step = replace(
        hub_step, update=update_with_squared_norms, stay=select_columns("authority")
    )
    with open_tiles(graph) as tiles:
        state, init_scores = tiles.run([]), constant_columns(authority=1, hub=1)
        for chunk_size in chunk_iterations(iterations, ITERATIONS_BETWEEN_SCALINGS):
            state = tiles.run(
                [authority_step, hub_step] * (chunk_size - 1)
                + [authority_step, final_step],
                state,
                start=init_scores,
            )
            scalars = collect_scalars(state)
            norms = {
                s: math.sqrt(sum(scalars[f"{s}_squares"])) for s in ("authority", "hub")
            }
            init_scores = partial(normalize, norms)
        return tiles.table(state, "authority double, hub double", init_scores)


def topic_hits(graph: Graph, roots: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute ``mutual_hits`` scores on each topic's base set as ``topic, id, authority, hub``.

    A base set contains the topic's ``roots`` (``topic, id``) and their neighbors; only distinct
    links within it count. All topics run together as disjoint subgraphs of one graph.
    """
    with open_routes(
        _base_set_graph(graph, roots), both_ways=True, load=3
    ) as adjacency:
        step = _alternating_step(
            adjacency, neighbor_sum, "authority", "hub", Direction.FORWARD
        )
        scores = adjacency.ids.withColumns({"authority": lit(1.0), "hub": lit(1.0)})
        for chunk_size in chunk_iterations(iterations, ITERATIONS_BETWEEN_SCALINGS):
            raw_scores = checkpoint(chain_steps(scores, step, chunk_size)).withColumn(
                "topic", col("id.topic")
            )
            norms = raw_scores.groupBy("topic").agg(
                *(n.alias(f"{s}_norm") for s, n in _norms().items())
            )
            normalized_cols = [(col(s) / col(f"{s}_norm")).alias(s) for s in _norms()]
            with_norms = salted_join(
                raw_scores, norms, "topic", max_rows=adjacency.n_vertices
            )
            scores = with_norms.select("id", *normalized_cols)
    return scores.select("id.topic", col("id.page").alias("id"), "authority", "hub")


def _base_set_graph(graph: Graph, roots: DataFrame) -> Graph:
    """Build the graph of links within each topic's base set, with ``(topic, page)`` vertex ids."""
    links = stage(graph.simple_links())
    endpoints = array("src", "dst")
    incident_links = links.select(
        explode_rows(*({"id": col(side), "ends": endpoints} for side in ("src", "dst")))
    )
    root_links = salted_join(
        incident_links, roots.select("topic", "id").distinct(), "id"
    )
    base_sets = stage(
        root_links.select("topic", explode("ends").alias("id")).distinct()
    )

    outgoing_links = salted_join(links, base_sets.withColumnRenamed("id", "src"), "src")
    internal_links = salted_join(
        outgoing_links, base_sets.withColumnRenamed("id", "dst"), ["topic", "dst"]
    )
    endpoint_cols = [
        struct("topic", col(side).alias("page")).alias(side) for side in ("src", "dst")
    ]
    return Graph.from_edges(stage(internal_links).select(*endpoint_cols))


def salsa(graph: Graph, iterations: int = 10) -> DataFrame:
    """Compute SALSA scores (Lempel and Moran, 2000) as ``id, authority, hub``.

    The random walk alternates backward and forward steps over distinct links. Each score column
    sums to 1; pages with no such link are omitted.
    """
    with open_routes(
        Graph.from_edges(stage(graph.simple_links())), both_ways=True
    ) as adjacency:
        has_in_edges = col("in_degree") > 0
        initial_authority = 1.0 / max(adjacency.degrees.where(has_in_edges).count(), 1)
        initial_scores = adjacency.degrees.select(
            "id",
            when(has_in_edges, initial_authority).otherwise(0.0).alias("authority"),
            lit(0.0).alias("hub"),
        )
        step = _alternating_step(
            adjacency, inflow, "hub", "authority", Direction.BACKWARD
        )
        return iterate(initial_scores, step, iterations).select(
            "id", "authority", "hub"
        )


def _alternating_step(
    adjacency: AdjacencyLists,
    aggregate: Callable[[str, Direction], Column],
    first_col: str,
    second_col: str,
    direction: Direction,
) -> Step:
    """Build a step that updates two scores in turn.

    It aggregates ``second_col`` along ``direction`` into ``first_col``, then the updated
    ``first_col`` in the reverse direction into ``second_col``.
    """
    reverse = Direction(-direction)
    first_step = adjacency.step(
        fill_null(aggregate(second_col, direction), 0.0).alias(first_col),
        sending=has_direction(direction),
    )
    second_step = adjacency.step(
        previous_value(first_col).alias(first_col),
        fill_null(aggregate(first_col, reverse), 0.0).alias(second_col),
        sending=has_direction(reverse),
    )
    return lambda scores: second_step(first_step(scores))


def _norms() -> dict[str, Column]:
    return {
        score: sqrt(F.sum(col(score) * col(score))) for score in ("authority", "hub")
    }
