"""Cached, pre-partitioned adjacency lists for iterative graph algorithms.

Each iteration joins the vertex state to the lists and groups by receiver. The lists are
hash-partitioned by sender and the aggregation leaves the state co-partitioned with them, so an
iteration shuffles only partial aggregates, never the edges. Partial aggregation also handles skew
from high in-degree targets. High-degree senders are salted into several lists, which adds one
shuffle of the vertex state.

Every vertex also has a list containing only itself. Its previous values therefore arrive in the
same aggregation as its neighbors' messages, and an iteration reads the state only once. This
allows several iterations to run as a single job between checkpoints.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from enum import IntEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    try_divide,
    when,
)

from linkrank.functions.columns import fill_null, union_by_name
from linkrank.graph import Graph
from linkrank.operators.skew import Salting, prefix_for_endpoint, get_hot_key_threshold
from linkrank.scratch import checkpoint, checkpoint_with_metrics, stage
from linkrank.session import SHUFFLE_CLEANUP_SETTINGS, temporary_settings

CHECKPOINT_INTERVAL = 10

TASK_SIZE_SETTING = "spark.linkrank.maxMessagesPerTask"
DEFAULT_MAX_MESSAGES_PER_TASK = 8_000_000
MIN_MESSAGES_PER_TASK = 50_000

LOOP_SETTINGS = {
    # AQE plans lose their partitioning at a checkpoint, which would reshuffle the edges.
    "spark.sql.adaptive.enabled": "false",
    # Size estimates are unreliable after a few iterations, so disable optimizations that use them.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
    # Free shuffle files at each checkpoint instead of accumulating them until garbage collection.
    **SHUFFLE_CLEANUP_SETTINGS,
    # Let all iterations share one generated class, compiled and warmed up once.
    "spark.sql.codegen.useIdInClassName": "false",
    # There are no filters to infer, and constraint propagation slows planning of chained steps.
    "spark.sql.constraintPropagation.enabled": "false",
}

Step = Callable[[DataFrame], DataFrame]


class Direction(IntEnum):
    """Message direction: along the edges, against them, or from a vertex to itself."""

    FORWARD = 1
    BACKWARD = -1
    STAY = 0


def has_direction(way: Direction) -> Column:
    """Return a predicate matching messages sent in the given direction."""
    return col("way") == way.value


def previous_value(value: Column | str) -> Column:
    """Return an aggregate that selects the receiving vertex's own previous value."""
    return F.max(when(has_direction(Direction.STAY), _to_column(value)))


def neighbor_sum(value: Column | str, way: Direction = Direction.FORWARD) -> Column:
    """Return an aggregate that sums the values received over all edges, or null if none arrive."""
    return F.sum(when(has_direction(way), _to_column(value) * col("copies")))


def inflow(value: Column | str, way: Direction = Direction.FORWARD) -> Column:
    """Return a ``neighbor_sum`` with each sender's value divided evenly among its edges."""
    degree = col("out_degree" if way is Direction.FORWARD else "in_degree")
    return neighbor_sum(_to_column(value) * try_divide(lit(1.0), degree), way)


@dataclass(frozen=True)
class AdjacencyLists:
    """The adjacency lists of a graph, created by ``open_routes``.

    Attributes:
        lists: ``id, way, copies, targets`` and the sender's ``out_degree`` and ``in_degree``.
    """

    lists: DataFrame
    senders: Salting
    n_vertices: int
    n_edges: int
    max_in_degree: int

    @property
    def degrees(self) -> DataFrame:
        """``id, out_degree, in_degree`` of all vertices."""
        return self.lists.where(has_direction(Direction.STAY)).select(
            "id", "out_degree", "in_degree"
        )

    @property
    def ids(self) -> DataFrame:
        """``id`` of all vertices."""
        return self.degrees.select("id")

    def step(
        self,
        *aggregates: Column,
        sending: Column | None = None,
        extra_keys: Sequence[str] = (),
    ) -> Step:
        """Build a function that advances the vertex state by one iteration.

        Args:
            aggregates: Named aggregates over a vertex's incoming messages that form the new state.
            sending: Predicate restricting which vertices send messages, or in which direction.
            extra_keys: Additional grouping keys, for a state with several rows per vertex.
        """
        receiver = explode("targets")
        keys = [col(name) for name in ("id", *extra_keys)]
        message_filter = (
            None if sending is None else has_direction(Direction.STAY) | sending
        )
        # Partitions are sized so that one row per vertex fits in a hash table. Larger states need
        # a sort-merge join, which can spill.
        join_hint = "merge" if extra_keys else "shuffle_hash"

        def advance_state(state: DataFrame) -> DataFrame:
            messages = self._attach(state, join_hint)
            if message_filter is not None:
                messages = messages.where(message_filter)
            return messages.withColumn("id", receiver).groupBy(*keys).agg(*aggregates)

        return advance_state

    def triplets(self, state: DataFrame) -> DataFrame:
        """Return edges between vertices of ``state``, with its columns as ``src_*`` and ``dst_*``."""
        return self.receivers().join(
            self.out_edges(state), prefix_for_endpoint(state, "dst")
        )

    def out_edges(self, state: DataFrame) -> DataFrame:
        """Return the outgoing edges of the vertices in ``state``, with its columns as ``src_*``."""
        return (
            self._attach(state, "shuffle_hash")
            .where(has_direction(Direction.FORWARD))
            .select(*state.columns, "copies", explode("targets"))
            .toDF(*prefix_for_endpoint(state, "src").columns, "copies", "dst")
        )

    def receivers(self) -> Salting:
        """Build a salting plan for hot ``dst`` keys."""
        if self.max_in_degree <= get_hot_key_threshold(self.lists.sparkSession):
            return Salting(("dst",))
        dst_degrees = self.degrees.withColumnRenamed("id", "dst")
        return Salting.from_sizes(dst_degrees, ["dst"], col("in_degree"))

    def _attach(self, rows: DataFrame, join_hint: str) -> DataFrame:
        return self.lists.join(
            self.senders.replicate(rows).hint(join_hint), self.senders.join_keys
        )


@contextmanager
def open_routes(
    graph: Graph, both_ways: bool = False, load: float = 1
) -> Iterator[AdjacencyLists]:
    """Cache the graph's adjacency lists and tune the session for iteration within the context.

    Args:
        both_ways: Also build adjacency lists for the reversed edges.
        load: Message volume per edge and iteration, relative to sending a single number.
    """
    spark = graph.edges.sparkSession
    directions = (
        (Direction.FORWARD, Direction.BACKWARD) if both_ways else (Direction.FORWARD,)
    )
    n_sent = col("out_degree") + col("in_degree") if both_ways else col("out_degree")
    degrees, metrics = checkpoint_with_metrics(
        graph.degrees(),
        vertices=count("*"),
        edges=fill_null(F.sum("out_degree"), 0),
        max_in_degree=fill_null(F.max("in_degree"), 0),
        max_sent=fill_null(F.max(n_sent), 0),
    )
    salting = Salting(("id",))
    if metrics["max_sent"] > get_hot_key_threshold(spark):
        salting = Salting.from_sizes(degrees, ["id"], n_sent)

    n_messages = (metrics["vertices"] + metrics["edges"] * len(directions)) * load
    lists = _build_adjacency_lists(graph, degrees, directions, salting)
    with laid_out(lists, salting.join_keys, n_messages) as lists:
        yield AdjacencyLists(
            lists,
            salting,
            metrics["vertices"],
            metrics["edges"],
            metrics["max_in_degree"],
        )


@contextmanager
def laid_out(
    rows: DataFrame, keys: Sequence[str], n_messages: float
) -> Iterator[DataFrame]:
    """Partition and cache ``rows`` so that joins on ``keys`` in the context do not reshuffle them.

    ``n_messages``, the message volume per iteration, determines the number of partitions.
    """
    spark = rows.sparkSession
    n_partitions = choose_partition_count(spark, n_messages)
    settings = {**LOOP_SETTINGS, "spark.sql.shuffle.partitions": str(n_partitions)}
    with temporary_settings(spark, settings):
        # Lost cache blocks are recomputed from the staged table. A checkpoint would not work here:
        # Spark fails to match a partitioned checkpoint to its cache when a plan uses it repeatedly.
        cached = stage(rows).repartition(*keys).sortWithinPartitions(*keys).persist()
        try:
            yield cached
        finally:
            cached.unpersist()


def chain_steps(state: DataFrame, step: Step, n_steps: int) -> DataFrame:
    """Chain ``n_steps`` steps into one query plan without executing it."""
    for _ in range(n_steps):
        state = step(state)
    return state


def iterate(state: DataFrame, step: Step, iterations: int) -> DataFrame:
    """Run ``step`` a fixed number of times, checkpointing periodically and at the end."""
    for n_steps in chunk_iterations(iterations, CHECKPOINT_INTERVAL):
        state = checkpoint(chain_steps(state, step, n_steps))
    return state


def iterate_while(
    state: DataFrame, step: Step, is_active: Column, max_iterations: int | None = None
) -> tuple[DataFrame, bool]:
    """Run ``step`` until no row matches ``is_active``; return the state and whether it converged.

    Convergence is checked only at checkpoints, so extra steps after convergence must be safe.
    """
    for n_steps in chunk_iterations(max_iterations, CHECKPOINT_INTERVAL):
        state, metrics = checkpoint_with_metrics(
            chain_steps(state, step, n_steps), busy=count_if(is_active)
        )
        if not metrics["busy"]:
            return state, True
    return state, False


def chunk_iterations(iterations: int | None, chunk_size: int) -> Iterator[int]:
    """Split an iteration count into chunks of at most ``chunk_size``; ``None`` means unbounded."""
    remaining = math.inf if iterations is None else iterations
    if remaining < 0:
        raise ValueError(
            f"the number of iterations must not be negative, got {iterations}"
        )
    while remaining > 0:
        yield min(chunk_size, remaining)
        remaining -= chunk_size


def max_messages_per_task(spark: SparkSession) -> int:
    """Return the maximum number of messages that one task should handle per iteration."""
    return int(spark.conf.get(TASK_SIZE_SETTING, str(DEFAULT_MAX_MESSAGES_PER_TASK)))


def choose_partition_count(spark: SparkSession, n_messages: float) -> int:
    """Choose up to one partition per core as message volume allows, or more to fit in memory."""
    useful_parallelism = min(
        spark.sparkContext.defaultParallelism, n_messages / MIN_MESSAGES_PER_TASK
    )
    return math.ceil(
        max(2, useful_parallelism, n_messages / max_messages_per_task(spark))
    )


def _build_adjacency_lists(
    graph: Graph, degrees: DataFrame, directions: Sequence[Direction], salting: Salting
) -> DataFrame:
    self_loop_columns = {"copies": lit(1), "targets": array("id")}
    lists = {
        Direction.STAY: salting.split(degrees, "id").withColumns(self_loop_columns)
    }
    for direction in directions:
        edges = (graph if direction is Direction.FORWARD else graph.reversed()).edges
        weighted_edges = edges.select("src", "dst", graph.copies).toDF(
            "id", "to", "copies"
        )
        lists[direction] = _build_neighbor_lists(weighted_edges, degrees, salting)
    return union_by_name(
        df.withColumn("way", lit(direction.value)) for direction, df in lists.items()
    )


def _build_neighbor_lists(
    edges: DataFrame, degrees: DataFrame, salting: Salting
) -> DataFrame:
    def collect_targets(rows: DataFrame, *keys: str) -> DataFrame:
        grouped = rows.repartition(*keys).groupBy(*keys, "copies")
        return grouped.agg(collect_list("to").alias("targets"))

    if salting.hot_keys is None:
        return collect_targets(edges, "id").join(degrees, "id")
    cold_lists = collect_targets(salting.cold(edges), "id").join(degrees, "id")
    # Duplicate edges would all hash to the same shard, so aggregate them first.
    hot_edges = (
        salting.hot(edges).groupBy("id", "to").agg(F.sum("copies").alias("copies"))
    )
    hot_lists = collect_targets(salting.split(hot_edges, "to"), *salting.join_keys)
    hot_lists = hot_lists.join(
        salting.replicate(salting.hot(degrees)), salting.join_keys
    )
    return salting.split(cold_lists, "id").unionByName(hot_lists)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
