"""Contract the giant strongly connected component of a web graph to a single vertex.

Vertices reachable both forward and backward from a high-degree pivot are in the pivot's component
(Fleischer, Hendrickson and Pinar, 2000). Both searches run over cached tiles and send single bits,
so most of the graph is merged before label propagation has to send a row per edge.
"""

from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, when

from linkrank.functions.arrays import lengths_to_starts
from linkrank.functions.columns import union_by_name
from linkrank.graph import Graph
from linkrank.operators.skew import prefix_for_endpoint, salted_join
from linkrank.operators.tiles import (
    Iteration,
    VertexColumns,
    TileSide,
    collect_scalars,
    select_columns,
    open_tiles,
    repeat_iteration,
)
from linkrank.scratch import stage

HOPS_PER_CHECKPOINT = 8

# The searches continue while they merge more than this fraction of the vertices per checkpoint.
MIN_CONTRACTION_FRACTION = 0.01


class Contraction(NamedTuple):
    """The ``id, group`` mapping of all ``n_vertices``, and a cycle-preserving contracted graph."""

    groups: DataFrame
    n_vertices: int
    graph: Graph


def contract_giant(graph: Graph) -> Contraction | None:
    """Merge the vertices on short cycles through the pivot. Returns None if there are too few."""
    with open_tiles(graph) as tiles:
        degrees = tiles.table(tiles.run([]), "out_degree long, in_degree long")
        pivot_row = degrees.agg(
            F.max(struct(least("out_degree", "in_degree"), "id"))
        ).first()[0]
        if pivot_row is None:
            return None
        pivot = pivot_row["id"]

        def mark_pivot(pages: VertexColumns) -> VertexColumns:
            return dict.fromkeys(("reached", "reaching"), pages["id"] == pivot)

        state, init_state, n_merged, threshold = (
            None,
            mark_pivot,
            0,
            MIN_CONTRACTION_FRACTION * tiles.n_vertices,
        )
        while True:
            state, init_state = (
                tiles.run(
                    repeat_iteration(_build_search_iteration(), HOPS_PER_CHECKPOINT),
                    state,
                    init_state,
                ),
                None,
            )
            prev_n_merged, n_merged = n_merged, sum(collect_scalars(state)["n_merged"])
            if n_merged - prev_n_merged <= threshold:
                break
        if n_merged <= threshold:
            return None
        flags_schema = "reached boolean, reaching boolean, merged boolean"
        vertices = tiles.table(
            state, f"out_degree long, in_degree long, {flags_schema}"
        )

    vertex_id = col("id").cast("long")
    giant_id = lit(pivot).cast("long")
    groups = vertices.select(
        "id", when(col("merged"), giant_id).otherwise(vertex_id).alias("group")
    )
    unmerged = vertices.where("NOT merged AND out_degree > 0 AND in_degree > 0")
    unmerged_edges = graph.edges.select("src", "dst")
    for endpoint in ("src", "dst"):
        ids = prefix_for_endpoint(unmerged.select("id"), endpoint)
        unmerged_edges = stage(salted_join(unmerged_edges, ids, endpoint, "left_semi"))
    edges = [
        unmerged_edges,
        unmerged.where("reached").select(giant_id, vertex_id).toDF("src", "dst"),
        unmerged.where("reaching").select(vertex_id, giant_id).toDF("src", "dst"),
    ]
    return Contraction(groups, tiles.n_vertices, Graph.from_edges(union_by_name(edges)))


def _build_search_iteration() -> Iteration:
    """Build one BFS step. Merging lags by one hop, so neighbours of merged vertices are marked."""

    def update(pages: VertexColumns, received: VertexColumns) -> VertexColumns:
        is_merged = pages["reached"] & pages["reaching"]
        marks = {name: pages[name] | received[name] for name in ("reached", "reaching")}
        return marks | {"merged": is_merged, "n_merged": is_merged.sum()}

    select_marks = select_columns("reached", "reaching")
    return Iteration(
        update,
        select_columns("reached"),
        select_columns("reaching"),
        select_marks,
        pack=_pack_marks,
        merge=_marked,
    )


def _pack_marks(end: TileSide, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    has_marked_member = np.logical_or.reduceat(
        marks[end.members], lengths_to_starts(end.lengths)
    )
    return np.packbits(marks[end.hubs]), np.packbits(has_marked_member)


def _marked(
    pages: VertexColumns, arrivals: Iterable[tuple[TileSide, str, tuple]]
) -> VertexColumns:
    marks = defaultdict(lambda: np.zeros(len(pages["id"]), bool))
    for end, name, (remote_hub_mask, local_hub_mask) in arrivals:
        remote_hub_mask = np.unpackbits(remote_hub_mask)[: len(end.lengths)].view(bool)
        local_hub_mask = np.unpackbits(local_hub_mask)[: len(end.hubs)].view(bool)
        marks[name][end.members[np.repeat(remote_hub_mask, end.lengths)]] = True
        marks[name][end.hubs[local_hub_mask]] = True
    return marks
