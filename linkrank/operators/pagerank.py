"""PageRank and its variants.

Below, ``p`` is the reset probability and ``in(x)`` is the sum, over a vertex's in-edges, of the
source's ``x`` divided by its out-degree. Each iteration reads only the previous one's values.
Unless stated otherwise, ranks are not normalized and the rank of dangling vertices (those with no
out-edges) is not redistributed.
"""

import math
import warnings
from collections.abc import Mapping
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, when

from linkrank.functions.columns import (
    explode_rows,
    alias_columns,
    fill_null,
    union_by_name,
)
from linkrank.graph import Graph
from linkrank.operators.messages import whole_sums, whole_totals
from linkrank.operators.ordering import with_positions
from linkrank.operators.resident import open_loop
from linkrank.operators.routes import (
    CHECKPOINT_INTERVAL,
    chunk_iterations,
    inflow,
    iterate,
    iterate_while,
    open_routes,
    previous_value,
)
from linkrank.operators.skew import salted_join
from linkrank.operators.tiles import (
    VertexTransform,
    Iteration,
    VertexColumns,
    TiledGraph,
    collect_scalars,
    constant_columns,
    select_columns,
    open_tiles,
    repeat_iteration,
)
from linkrank.scratch import stage, stage_with_count
from linkrank.sources.snapshots import SnapshotTable

RESET_PROB = 0.15

# Minimum number of quantization units in the smallest delta that prevents convergence.
UNITS_PER_SLACK = 2**26


class NotConvergedWarning(RuntimeWarning):
    """A run reached its iteration limit before converging to the requested tolerance."""


def damping_factor(reset_prob: float) -> float:
    """Return the probability that the random surfer follows a link."""
    if not 0 <= reset_prob < 1:
        raise ValueError(f"the reset probability must lie in [0, 1), got {reset_prob}")
    return 1.0 - reset_prob


def damped_inflow(value: Column | str, reset_prob: float) -> Column:
    """Return the aggregate expression ``(1 - p) * in(value)``, which is 0 without in-edges."""
    return damping_factor(reset_prob) * fill_null(inflow(value), 0.0)


def next_rank(reset_prob: float = RESET_PROB, column: str = "rank") -> Column:
    """Return the aggregate expression ``p + (1 - p) * in(rank)``."""
    return (reset_prob + damped_inflow(column, reset_prob)).alias(column)


def divide_by_out_degree(*columns: str) -> VertexTransform:
    """Return a transform that divides each vertex's values by its out-degree."""

    def divide(vertices: VertexColumns) -> VertexColumns:
        inverse_degree = 1.0 / np.maximum(vertices["out_degree"], 1)
        return {column: vertices[column] * inverse_degree for column in columns}

    return divide


def rank_iteration(reset_prob: float = RESET_PROB) -> Iteration:
    """Build an iteration that updates ``rank`` to ``p + (1 - p) * in(rank)``."""
    damping = damping_factor(reset_prob)
    return Iteration(
        lambda _, received: {"rank": reset_prob + damping * received["rank"]},
        divide_by_out_degree("rank"),
    )


def pagerank(
    graph: Graph, iterations: int = 10, reset_prob: float = RESET_PROB
) -> DataFrame:
    """Run PageRank for a fixed number of iterations and return ``id, rank``.

    Ranks start at ``p`` and are updated to ``p + (1 - p) * in(rank)``.
    """
    steps = repeat_iteration(rank_iteration(reset_prob), iterations)
    with open_tiles(graph) as tiles:
        return tiles.table(
            tiles.run(steps, start=constant_columns(rank=reset_prob)), "rank double"
        )


def cumulative_pagerank(
    graph: Graph, iterations: int = 10, reset_prob: float = RESET_PROB
) -> DataFrame:
    """Run PageRank, accumulating contributions across iterations, and return ``id, rank``.

    Ranks start at ``2p`` and grow by ``(1 - p) * in(rank)``. Every iteration sends full ranks
    rather than deltas, so ranks on a cycle grow without bound.
    """
    update = (previous_value("rank") + damped_inflow("rank", reset_prob)).alias("rank")
    with open_routes(graph) as adjacency:
        initial_state = adjacency.ids.withColumn("rank", lit(2.0 * reset_prob))
        return iterate(initial_state, adjacency.step(update), iterations)


def gated_pagerank(
    graph: Graph,
    iterations: int = 10,
    reset_prob: float = RESET_PROB,
    threshold: float = 0.1,
) -> DataFrame:
    """Run cumulative PageRank in which only active vertices send rank, and return ``id, rank``.

    All vertices start active; after that, a vertex is active only if it received rank in the
    previous iteration. A rank must also exceed ``threshold`` to be sent. The run stops early once
    no vertex sends.
    """
    update = (previous_value("rank") + damped_inflow("rank", reset_prob)).alias("rank")
    should_send = col("active") & (col("rank") > threshold)
    with open_routes(graph) as adjacency:
        initial_state = adjacency.ids.withColumns(
            {"rank": lit(2.0 * reset_prob), "active": lit(True)}
        )
        step = adjacency.step(
            update, inflow("rank").isNotNull().alias("active"), sending=should_send
        )
        state, _ = iterate_while(initial_state, step, should_send, iterations)
    return state.select("id", "rank")


def converged_pagerank(
    graph: Graph,
    tolerance: float = 1e-4,
    reset_prob: float = RESET_PROB,
    start_from: DataFrame | None = None,
    max_iterations: int = 1000,
) -> DataFrame:
    """Run PageRank to within a relative ``tolerance`` of its fixed point and return ``id, rank``.

    Only deltas are propagated, and a vertex accumulates its delta until it exceeds a threshold, so
    converged parts of the graph send only zeros. Pass ``start_from`` (``id, rank``) to warm-start
    from an earlier version of the graph. Warns if ``max_iterations`` is reached before convergence.
    """
    if tolerance <= 0 or reset_prob <= 0:
        raise ValueError("convergence needs a positive tolerance and reset probability")
    damping = damping_factor(reset_prob)

    def init_ranks(vertices: VertexColumns) -> VertexColumns:
        stored = vertices.get("stored", np.full(len(vertices["id"]), np.nan))
        return {"rank": np.where(np.isnan(stored), reset_prob, stored)}

    def first_update(vertices: VertexColumns, received: VertexColumns) -> VertexColumns:
        rank = reset_prob + damping * received["rank"]
        return {"rank": rank, "unsent": rank - vertices["rank"]}

    stored_ranks = (
        None
        if start_from is None
        else start_from.select("id", col("rank").alias("stored"))
    )
    with open_loop(graph, stored_ranks) as loop:
        residual_tolerance = (
            tolerance
            / (1 + tolerance)
            / _error_amplification(loop.n_vertices, reset_prob)
        )
        loop.run(
            [
                Iteration(
                    first_update,
                    divide_by_out_degree("rank"),
                    stay=select_columns("rank"),
                )
            ],
            start=init_ranks,
        )
        for chunk_size in chunk_iterations(max_iterations - 1, CHECKPOINT_INTERVAL):
            loop.run(
                repeat_iteration(
                    _delta_iteration(reset_prob, residual_tolerance), chunk_size
                )
            )
            if not loop.total("too_large"):
                break
        else:
            message = (
                f"PageRank is not within {tolerance} after {max_iterations} iterations"
            )
            warnings.warn(message, NotConvergedWarning, stacklevel=2)
        return loop.table("rank double")


def _delta_iteration(reset_prob: float, residual_tolerance: float) -> Iteration:
    """Build an iteration that propagates significant residuals (``unsent``).

    Contributions are quantized to integer multiples of a small unit, and the rounding error stays
    in ``unsent``. ``too_large`` counts the residuals that still exceed the tolerance.
    """
    damping = damping_factor(reset_prob)
    unit = 2.0 ** math.floor(
        math.log2(residual_tolerance * reset_prob / UNITS_PER_SLACK)
    )

    def quantize_deltas(vertices: VertexColumns) -> VertexColumns:
        # Send before the tolerance is reached, so that small late deltas do not cause a cascade
        # of vertices exceeding it.
        should_send = (
            np.abs(vertices["unsent"]) > residual_tolerance / 4 * vertices["rank"]
        )
        degree = np.maximum(vertices["out_degree"], 1)
        units_per_edge = np.where(should_send, vertices["unsent"], 0.0) / (
            degree * unit
        )
        # Skip rounding at very high out-degrees, where the error could prevent convergence.
        sent = np.where(
            degree <= UNITS_PER_SLACK / 16, np.rint(units_per_edge), units_per_edge
        )
        return {"sent": sent, "unsent": vertices["unsent"] - sent * (degree * unit)}

    def update(vertices: VertexColumns, received: VertexColumns) -> VertexColumns:
        delta = damping * unit * received["sent"]
        rank = vertices["rank"] + delta
        residual = vertices["unsent"] + delta
        return {
            "rank": rank,
            "unsent": residual,
            "too_large": np.sum(np.abs(residual) > residual_tolerance * rank),
        }

    select_state = select_columns("rank", "unsent")
    return Iteration(
        update,
        select_columns("sent"),
        stay=select_state,
        pack=whole_sums,
        merge=whole_totals,
        begin=quantize_deltas,
    )


def _error_amplification(n_vertices: int, reset_prob: float) -> float:
    """Return a bound on the ratio of a rank's relative error to the largest relative residual.

    Errors accumulate along a path, so the factor is the mean length of the paths that contribute to
    a vertex's rank. Paths of ``k`` or more edges contribute at most a fraction
    ``N * (1 - p)^k / p`` of that rank.
    """
    cutoff_length = math.log(max(n_vertices, 1) / reset_prob) / -math.log(
        damping_factor(reset_prob)
    )
    return cutoff_length + 1 / reset_prob


def normalized_pagerank(
    graph: Graph, iterations: int = 30, reset_prob: float = RESET_PROB
) -> DataFrame:
    """Run PageRank and return ``id, rank`` with ranks that sum to 1.

    The rank of dangling vertices is redistributed uniformly across all vertices.
    """
    damping = damping_factor(reset_prob)

    def with_dangling_mass(vertices: VertexColumns, rank: np.ndarray) -> VertexColumns:
        return {"rank": rank, "stranded": rank[vertices["out_degree"] == 0].sum()}

    with open_tiles(graph) as tiles:
        n = max(tiles.n_vertices, 1)

        def init_ranks(vertices: VertexColumns) -> VertexColumns:
            return with_dangling_mass(vertices, np.full(len(vertices["id"]), 1 / n))

        def update(vertices: VertexColumns, received: VertexColumns) -> VertexColumns:
            base_rank = (reset_prob + damping * vertices["stranded"]) / n
            return with_dangling_mass(vertices, base_rank + damping * received["rank"])

        steps = repeat_iteration(
            Iteration(update, divide_by_out_degree("rank"), pooled=["stranded"]),
            iterations,
        )
        return tiles.table(tiles.run(steps, start=init_ranks), "rank double")


def pagerank_sweep(
    graph: Graph, reset_probs: Mapping[object, float], iterations: int = 10
) -> DataFrame:
    """Compute ``setting, id, rank`` for several labelled reset probabilities in a single run."""
    rank_cols = {setting: f"rank_{i}" for i, setting in enumerate(reset_probs)}
    probs_by_col = {rank_cols[setting]: float(p) for setting, p in reset_probs.items()}
    updates = [next_rank(p, column) for column, p in probs_by_col.items()]
    with open_routes(graph) as adjacency:
        initial_state = adjacency.ids.withColumns(
            {column: lit(p) for column, p in probs_by_col.items()}
        )
        ranks = iterate(initial_state, adjacency.step(*updates), iterations)
    rows = [
        {"setting": s, "id": col("id"), "rank": col(c)} for s, c in rank_cols.items()
    ]
    return ranks.select(explode_rows(*rows))


def convergence_trace(
    graph: Graph, iterations: int = 30, reset_prob: float = RESET_PROB
) -> DataFrame:
    """Return one row of convergence metrics per PageRank iteration, to help choose how many to run.

    Columns: ``round_no``, ``total_rank``, ``dead_end_rank``, and the sum and the maximum of the
    absolute changes as ``total_change`` and ``max_change``.
    """
    if iterations < 1:
        raise ValueError("a trace needs at least one iteration")
    damping = damping_factor(reset_prob)
    round_numbers = range(1, iterations + 1)

    def update(
        round_no: int, vertices: VertexColumns, received: VertexColumns
    ) -> VertexColumns:
        rank = reset_prob + damping * received["rank"]
        change = np.abs(rank - vertices["rank"])
        return {
            "rank": rank,
            f"total_rank_{round_no}": rank.sum(),
            f"dead_end_rank_{round_no}": rank[vertices["out_degree"] == 0].sum(),
            f"total_change_{round_no}": change.sum(),
            f"max_change_{round_no}": change.max(initial=0.0),
        }

    steps = [
        Iteration(
            partial(update, n),
            divide_by_out_degree("rank"),
            stay=select_columns("rank"),
        )
        for n in round_numbers
    ]
    with open_tiles(graph) as tiles:
        scalars = collect_scalars(
            tiles.run(steps, start=constant_columns(rank=reset_prob))
        )
    aggregators = {
        "total_rank": sum,
        "dead_end_rank": sum,
        "total_change": sum,
        "max_change": max,
    }
    trace = [
        {
            "round_no": n,
            **{
                name: aggregate([0.0, *scalars[f"{name}_{n}"]])
                for name, aggregate in aggregators.items()
            },
        }
        for n in round_numbers
    ]
    return graph.edges.sparkSession.range(1).select(explode_rows(*trace))


def resumable_pagerank(
    graph: Graph,
    progress_path: str,
    iterations: int,
    reset_prob: float = RESET_PROB,
    stop_after: int | None = None,
) -> DataFrame | None:
    """Run a resumable version of ``pagerank`` and return ``id, rank``.

    Ranks are saved under ``progress_path`` every few iterations, versioned by iteration number. A
    new run resumes from the latest complete snapshot for the same graph and reset probability.
    ``stop_after`` ends the run at that iteration; an unfinished run returns None.
    """
    step = rank_iteration(reset_prob)
    snapshot_path = f"{progress_path}/graph-{graph.fingerprint()}-reset-{reset_prob}"
    snapshots = SnapshotTable(graph.edges.sparkSession, snapshot_path)
    target_iteration = iterations if stop_after is None else min(stop_after, iterations)
    n_completed = max(
        (version for version in snapshots.versions() if version <= target_iteration),
        default=0,
    )
    with open_tiles(graph) as tiles:
        ranks = snapshots.read(n_completed) if n_completed else None
        state = (
            tiles.load(ranks)
            if n_completed
            else tiles.run([], start=constant_columns(rank=reset_prob))
        )
        for chunk_size in chunk_iterations(
            target_iteration - n_completed, CHECKPOINT_INTERVAL
        ):
            n_completed += chunk_size
            state = tiles.run(repeat_iteration(step, chunk_size), state)
            ranks = snapshots.publish(
                tiles.table(state, "rank double"), version=n_completed
            )
        if ranks is None:
            ranks = tiles.table(state, "rank double")
    return ranks if n_completed == iterations else None


def topic_pagerank(
    graph: Graph, roots: DataFrame, iterations: int = 10, reset_prob: float = RESET_PROB
) -> DataFrame:
    """Run personalized PageRank for each topic and return ``topic, id, score``.

    Each topic restarts at its ``roots`` (``topic, id``); roots that are not vertices are ignored.
    Topics run in batches, with one score column per topic. Only positive scores are returned.
    """
    damping = damping_factor(reset_prob)
    with open_tiles(graph) as tiles:
        vertex_ids = tiles.table(tiles.run([]), "out_degree long").select("id")
        valid_roots = stage(
            roots.select("topic", "id").dropna().distinct().join(vertex_ids, "id")
        )
        topics = valid_roots.groupBy("topic").agg((1.0 / count("*")).alias("restart"))
        topics, n_topics = stage_with_count(with_positions(topics, ["topic"]))
        restarts = stage(salted_join(valid_roots, topics, "topic"))
        results = [
            restarts.select("topic", "id", col("restart").alias("score")).limit(0)
        ]
        for batch_start in range(1, n_topics + 1, tiles.width):
            topic_positions = range(
                batch_start, min(batch_start + tiles.width, n_topics + 1)
            )
            in_batch = col("position").between(topic_positions[0], topic_positions[-1])
            step = _restart_iteration(topic_positions, reset_prob, damping)
            scores = _topic_scores(
                tiles, restarts.where(in_batch), topic_positions, step, iterations
            )
            named_scores = scores.join(broadcast(topics.where(in_batch)), "position")
            results.append(named_scores.select("topic", "id", "score"))
    return union_by_name(results)


def _restart_iteration(
    topic_positions: range, reset_prob: float, damping: float
) -> Iteration:
    """Build an iteration that sets each topic's score to ``p * restart + (1 - p) * in(score)``."""
    select_restarts = select_columns(*(f"restart_{n}" for n in topic_positions))

    def update(vertices: VertexColumns, received: VertexColumns) -> VertexColumns:
        return select_restarts(vertices) | {
            f"score_{n}": reset_prob * vertices[f"restart_{n}"]
            + damping * received[f"score_{n}"]
            for n in topic_positions
        }

    return Iteration(
        update,
        divide_by_out_degree(*(f"score_{n}" for n in topic_positions)),
        stay=select_restarts,
    )


def _topic_scores(
    tiles: TiledGraph,
    restarts: DataFrame,
    topic_positions: range,
    step: Iteration,
    iterations: int,
) -> DataFrame:
    """Compute ``id, position, score`` for the batch of topics at ``topic_positions``."""

    def init_scores(vertices: VertexColumns) -> VertexColumns:
        restart_vectors = {
            n: np.nan_to_num(vertices[f"restart_{n}"]) for n in topic_positions
        }
        return {
            f"{name}_{n}": restart_vectors[n]
            for n in topic_positions
            for name in ("restart", "score")
        }

    restart = col("restart")
    position = col("position")
    restart_cols = {
        f"restart_{n}": F.max(when(position == n, restart)) for n in topic_positions
    }
    state = tiles.load(restarts.groupBy("id").agg(*alias_columns(restart_cols)))
    # Checkpointing frees shuffle files, so checkpoint more often when more columns are shuffled.
    checkpoint_interval = min(
        CHECKPOINT_INTERVAL, 2 * tiles.width // len(topic_positions)
    )
    state = tiles.run(
        repeat_iteration(step, iterations), state, init_scores, checkpoint_interval
    )
    wide_scores = tiles.table(
        state, ", ".join(f"score_{n} double" for n in topic_positions)
    )
    rows = ({"position": n, "score": col(f"score_{n}")} for n in topic_positions)
    return wide_scores.select("id", explode_rows(*rows)).where(col("score") > 0)
