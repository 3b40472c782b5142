"""K-core decomposition of the link graph."""

import math
from collections.abc import Iterable
from functools import partial
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, least

from linkrank.functions.arrays import narrow, find_run_starts, lengths_to_starts
from linkrank.graph import Graph
from linkrank.operators.components import weak_components
from linkrank.operators.routes import CHECKPOINT_INTERVAL, chunk_iterations
from linkrank.operators.skew import join_both_endpoints, salted_join
from linkrank.operators.tiles import (
    Iteration,
    VertexColumns,
    TileSide,
    collect_scalars,
    open_tiles,
    repeat_iteration,
)
from linkrank.scratch import stage, stage_with_metrics

ITERATIONS_BETWEEN_COLLAPSES = 30


def core_numbers(graph: Graph) -> DataFrame:
    """Return ``id, n_neighbors, core_number`` for pages with a neighbour in either direction.

    The k-core is the largest set in which every page has k distinct neighbours, and a page's core
    number is the largest such k that includes it. Estimates start at the number of neighbours and
    decrease to the largest k for which k neighbours have an estimate of k or more (Montresor, De
    Pellegrini and Miorandi, 2013). Chains that converge slowly are lowered in a single step.
    """
    neighbor_graph = Graph.from_edges(stage(graph.neighbor_pairs()))
    with open_tiles(neighbor_graph) as tiles:
        # A k-core has more than k * k / 2 edges.
        init_state = partial(_initial_estimates, math.isqrt(2 * tiles.n_edges))
        state, collapse_interval = (
            tiles.run([], start=init_state),
            ITERATIONS_BETWEEN_COLLAPSES,
        )
        while True:
            for n_iterations in chunk_iterations(
                collapse_interval, CHECKPOINT_INTERVAL
            ):
                state = tiles.run(
                    repeat_iteration(_build_estimate_iteration(), n_iterations), state
                )
                metrics = collect_scalars(state)
                if not any(metrics["falling"]):
                    return tiles.table(
                        state,
                        "n_neighbors long, core_number int",
                        _extract_core_numbers,
                    )
            estimates = tiles.table(state, "estimate long, previous long, support long")
            new_estimates, n_lowered = _collapse_groups(estimates, neighbor_graph.edges)
            state = tiles.load(new_estimates)
            # A collapse joins all edges, so back off while the iterations lower more estimates.
            was_effective = n_lowered >= sum(metrics["fallen"])
            collapse_interval = (
                ITERATIONS_BETWEEN_COLLAPSES if was_effective else 4 * collapse_interval
            )


def _initial_estimates(ceiling: int, pages: VertexColumns) -> VertexColumns:
    return {"estimate": np.minimum(pages["out_degree"] + pages["in_degree"], ceiling)}


def _extract_core_numbers(pages: VertexColumns) -> VertexColumns:
    n_neighbors = pages["out_degree"] + pages["in_degree"]
    return {"n_neighbors": n_neighbors, "core_number": pages["estimate"]}


def _build_estimate_iteration() -> Iteration:
    """Build the iteration that updates ``estimate``, recording ``previous`` and its ``support``.

    ``falling`` counts the estimates lowered in this iteration; ``fallen`` is the running total.
    """

    def get_estimates(pages: VertexColumns) -> VertexColumns:
        return {"estimate": narrow(pages["estimate"].astype(np.int64))}

    def update(pages: VertexColumns, received: VertexColumns) -> VertexColumns:
        n_lowered = np.sum(received["estimate"] < pages["estimate"])
        counts = {"falling": n_lowered, "fallen": pages.get("fallen", 0) + n_lowered}
        return {**received, "previous": pages["estimate"], **counts}

    return Iteration(
        update,
        get_estimates,
        get_estimates,
        get_estimates,
        pack=_count_by_estimate,
        merge=_lower_estimates,
    )


def _count_by_estimate(end: TileSide, estimates: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the local hubs' estimates and a histogram of member estimates for each remote hub.

    M edges allow only about sqrt(2M) distinct estimates, which bounds the size of every histogram.
    """
    bits = int(estimates.max(initial=0)).bit_length()
    keys = (
        np.repeat(np.arange(len(end.lengths)) << bits, end.lengths)
        | estimates[end.members]
    )
    keys = np.sort(narrow(keys)).astype(np.int64)
    starts = find_run_starts(keys)
    counts = np.diff(starts, append=len(keys))
    keys = keys[starts]
    histograms = np.bincount(keys >> bits), keys & ((1 << bits) - 1), counts
    return estimates[end.hubs], *map(narrow, histograms)


def _lower_estimates(
    pages: VertexColumns, arrivals: Iterable[tuple[TileSide, str, Any]]
) -> VertexColumns:
    """Compute the h-index of each page's neighbour estimates, capped at its current estimate."""
    current = pages["estimate"]
    n_bins = current.astype(np.int64) + 1
    starts = lengths_to_starts(n_bins)
    counts = np.zeros(n_bins.sum() + 1, np.int64)
    for end, _, (hub_estimates, histogram_sizes, bin_values, bin_counts) in arrivals:
        for receivers, estimates, n in (
            (end.members, np.repeat(hub_estimates, end.lengths), 1),
            (
                np.repeat(end.hubs, histogram_sizes),
                bin_values,
                bin_counts.astype(np.int64),
            ),
        ):
            np.add.at(
                counts,
                starts[receivers] + np.minimum(estimates, current[receivers]) + 1,
                n,
            )
    prefix_sums = np.cumsum(counts, out=counts)
    support = np.repeat(prefix_sums[starts + n_bins], n_bins) - prefix_sums[:-1]
    is_supported = support >= np.arange(len(support)) - np.repeat(starts, n_bins)
    estimate = np.add.reduceat(is_supported, starts, dtype=np.int64) - 1
    return {"estimate": narrow(estimate), "support": narrow(support[starts + current])}


def _collapse_groups(state: DataFrame, edges: DataFrame) -> tuple[DataFrame, int]:
    """Lower the estimates of connected pages that had the same estimate and no excess support.

    A decrease at any one page would cascade through its group, so the group is lowered at once.
    Returns ``id, estimate`` and the number of estimates lowered.
    """
    critical = state.where(col("support") <= col("previous"))
    critical_edges = join_both_endpoints(edges, critical.select("id", "previous"))
    critical_edges = stage(
        critical_edges.where("src_previous = dst_previous").select("src", "dst")
    )
    groups = stage(
        weak_components(Graph.from_edges(critical_edges)).join(critical, "id")
    )
    affected_groups = groups.where("estimate < previous").select("component").distinct()
    affected_pages = salted_join(groups, affected_groups, "component", "left_semi")
    upper_bounds = affected_pages.select("id", (col("previous") - 1).alias("ceiling"))
    new_estimate = least("estimate", "ceiling").alias("estimate")
    is_lowered = (col("ceiling") < col("estimate")).alias("fell")
    joined = state.join(upper_bounds, "id", "left").select(
        "id", new_estimate, is_lowered
    )
    staged, metrics = stage_with_metrics(joined, lowered=count_if("fell"))
    return staged.drop("fell"), metrics["lowered"]
