"""Compute all standard scores of a graph from a single partitioning of its edges."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from linkrank.graph import Graph
from linkrank.operators.hits import build_square_root_iterations
from linkrank.operators.pagerank import RESET_PROB, rank_iteration
from linkrank.operators.tiles import (
    Iteration,
    VertexColumns,
    constant_columns,
    select_columns,
    open_tiles,
)
from linkrank.operators.trust import known_priors, trust_iteration


def build_score_table(
    graph: Graph, priors: DataFrame | None = None, iterations: int = 10
) -> DataFrame:
    """Return ``id, in_degree, rank, authority, hub``, plus ``prior, trust`` if ``priors`` is given.

    The scores match ``pagerank``, ``square_root_hits`` and ``trustrank`` for the same
    ``iterations``, but all of them share one shuffle per iteration.
    """
    if iterations < 1:
        raise ValueError("a score table needs at least one iteration")
    forward_steps = [rank_iteration()]
    schema = "rank double"
    finalize = select_columns()
    if priors is not None:
        forward_steps.append(trust_iteration())
        schema = f"{schema}, prior double, trust double"
        finalize = known_priors
        priors = priors.select("id", "prior")
    with open_tiles(graph, priors) as tiles:
        steps = [
            _combine_iterations([*forward_steps, step])
            for step in build_square_root_iterations(tiles.n_edges, iterations)
        ]
        # HITS runs one fewer iteration, so the last one passes authority and hub through unchanged.
        select_hits = select_columns("authority", "hub")
        hits_passthrough = Iteration(
            lambda pages, _: select_hits(pages), stay=select_hits
        )
        initial_values = constant_columns(
            rank=RESET_PROB, trust=RESET_PROB, authority=1, hub=1
        )
        state = tiles.run(
            [*steps, _combine_iterations([*forward_steps, hits_passthrough])],
            start=initial_values,
        )
        schema += ", in_degree long, authority double, hub double"
        return tiles.table(state, schema, finalize)


def _combine_iterations(iterations: Sequence[Iteration]) -> Iteration:
    """Combine iterations that operate on disjoint columns into a single iteration."""

    def merge_callbacks(field: str) -> Callable[..., VertexColumns]:
        callbacks = [getattr(iteration, field) for iteration in iterations]
        return lambda *args: {
            name: x for f in callbacks for name, x in f(*args).items()
        }

    return Iteration(*map(merge_callbacks, ("update", "forward", "backward", "stay")))
