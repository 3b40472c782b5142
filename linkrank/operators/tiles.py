"""Block-partitioned adjacency matrix for algorithms that use every edge in every iteration.

Vertices are hash-partitioned into blocks, and a tile holds the edges from one block to another.
Tiles are cached by block. Each iteration cogroups them with the arrays exchanged between blocks,
so it shuffles only values, without ids, and aggregates them by index rather than in a hash table.

Within a tile, edges are grouped by their higher-degree endpoint, the hub. All edges of a hub share
one shuffled value: the hub's own value when it sends, or a partial sum when it receives. Each edge
is stored with its other endpoint, so high-degree vertices do not cause skew.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructField, StructType

from linkrank.functions.arrays import (
    Compressed,
    to_numpy_arrays,
    find_in_sorted,
    narrow,
    positions_by_key,
    find_run_starts,
    lengths_to_starts,
)
from linkrank.functions.columns import fill_null, union_by_name
from linkrank.graph import Graph
from linkrank.operators.routes import (
    CHECKPOINT_INTERVAL,
    LOOP_SETTINGS,
    Direction,
    max_messages_per_task,
    choose_partition_count,
)
from linkrank.scratch import checkpoint, stage, stage_with_metrics
from linkrank.session import temporary_settings
from linkrank.shipping import ship_package

# ``block`` is the message's destination. The payload is arrays in ``data`` or a scalar in ``figure``.
MESSAGE_SCHEMA = "block int, peer int, way int, name string, data binary, figure double"
_MESSAGE_ARROW_TYPES = [
    pa.int32(),
    pa.int32(),
    pa.int32(),
    pa.string(),
    pa.binary(),
    pa.float64(),
]

# Number of values per edge that a maximum-size block exchanges in one iteration. Smaller blocks
# exchange more columns while using less memory.
COLUMNS_PER_FULL_BLOCK = 8
MAX_COLUMNS = 64

EDGES_PER_BATCH = 500_000
ROWS_PER_RESULT_BATCH = 50_000

# The vertex data of a block: one array per column, plus block-level scalars.
VertexColumns = dict[str, Any]
VertexTransform = Callable[[VertexColumns], VertexColumns]

# Takes a graph, its vertex rows, the id type and the number of blocks. Returns the vertex rows with
# a ``block`` column, and the edges as chunks of the tiles between those blocks.
PartitionStrategy = Callable[
    [Graph, DataFrame, DataType, int], tuple[DataFrame, DataFrame]
]


class TileSide(NamedTuple):
    """The source or destination side of a tile, stored as indices into that side's block.

    Attributes:
        hubs: The hubs on this side.
        members: The neighbors of the opposite side's hubs, concatenated in hub order.
        lengths: The number of members of each of those hubs.
        copies: The number of parallel edges per member.
    """

    hubs: np.ndarray
    members: np.ndarray
    lengths: np.ndarray
    copies: np.ndarray


def partial_sums(end: TileSide, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values of this side's hubs and the partial sums for the opposite side's hubs."""
    weighted = values.take(end.members, axis=0) * end.copies
    return values.take(end.hubs, axis=0), np.add.reduceat(
        weighted, lengths_to_starts(end.lengths)
    )


def total_sums(
    pages: VertexColumns, arrivals: Iterable[tuple[TileSide, str, Any]]
) -> VertexColumns:
    """Sum the incoming messages per vertex for each column name."""
    totals = defaultdict(lambda: np.zeros(len(pages["id"])))
    for side, name, (values, sums) in arrivals:
        np.add.at(
            totals[name], side.members, np.repeat(values, side.lengths) * side.copies
        )
        totals[name][side.hubs] += sums
    return totals


def select_columns(*names: str) -> VertexTransform:
    """Return a transform that selects the named columns."""
    return lambda pages: {name: pages[name] for name in names}


def constant_columns(**values: float) -> VertexTransform:
    """Return a transform that assigns the same values to every vertex."""
    return lambda pages: {
        name: np.full(len(pages["id"]), float(x)) for name, x in values.items()
    }


@dataclass(frozen=True)
class Iteration:
    """One round of message passing.

    The vertex data passed to callbacks includes ``id``, ``out_degree``, ``in_degree`` and the
    constants.

    Attributes:
        update: Computes the new state from the retained state and the merged messages.
        forward: Returns the values to send from source to destination.
        backward: Returns the values to send from destination to source.
        stay: Returns the state columns to retain for ``update``. Scalars are always retained.
        pooled: The names of the scalars to sum across all blocks before ``update``.
        pack: Builds the message for one tile and column.
        merge: Aggregates the incoming messages for ``update``.
        prepare: Converts a column to the input of ``pack``, one column at a time.
        begin: Adds state that both the sent and the retained values depend on.
    """

    update: Callable[[VertexColumns, VertexColumns], VertexColumns]
    forward: VertexTransform = select_columns()
    backward: VertexTransform = select_columns()
    stay: VertexTransform = select_columns()
    pooled: Sequence[str] = ()
    pack: Callable[[TileSide, np.ndarray], Any] = partial_sums
    merge: Callable[
        [VertexColumns, Iterable[tuple[TileSide, str, Any]]], VertexColumns
    ] = total_sums
    prepare: Callable[[Any], Any] | None = None
    begin: VertexTransform = select_columns()


@dataclass(frozen=True)
class TiledGraph:
    """A graph partitioned into tiles. Create one with ``open_tiles``.

    A state DataFrame has one row per block and ``name``, so states can be filtered by name and
    unioned.

    Attributes:
        width: The maximum number of columns to send in one iteration.
    """

    layout: DataFrame
    id_type: DataType
    n_blocks: int
    n_vertices: int
    n_edges: int
    width: int

    def load(self, df: DataFrame) -> DataFrame:
        """Build a state from ``df``, which has one row per ``id``. Missing vertices get NaN."""

        def align_block(layout: pa.Table, given: pa.Table) -> pa.Table:
            if not len(layout):
                return messages_to_table([])
            pages = pickle.loads(layout["data"][0].as_buffer())
            return messages_to_table(
                _encode_local_state(
                    layout["block"][0].as_py(), _align_to_ids(pages["id"], given)
                )
            )

        with_blocks = _with_block(df, self.id_type, self.n_blocks)
        return (
            self._pages()
            .cogroup(group_by_block(with_blocks, self.n_blocks))
            .applyInArrow(align_block, MESSAGE_SCHEMA)
        )

    def run(
        self,
        iterations: Sequence[Iteration],
        state: DataFrame | None = None,
        start: VertexTransform | None = None,
        checkpoint_interval: int = CHECKPOINT_INTERVAL,
    ) -> DataFrame:
        """Run the iterations and return the final state.

        Checkpoints every ``checkpoint_interval`` iterations and at the end. If provided, ``start``
        computes the initial state from the vertex data and any existing ``state``.
        """
        for offset in range(0, max(len(iterations), 1), checkpoint_interval):
            state = checkpoint(
                self.chain(
                    iterations[offset : offset + checkpoint_interval], state, start
                )
            )
            start = None
        return state

    def chain(
        self,
        iterations: Sequence[Iteration],
        state: DataFrame | None,
        start: VertexTransform | None,
    ) -> DataFrame:
        """Build the query plan for a batch of iterations in ``run``.

        Each Spark stage finishes one iteration and starts the next.
        """
        if state is None:
            state = self.layout.where(col("way") == Direction.STAY.value).withColumn(
                "data", lit(None).cast("binary")
            )
        for prev_iteration, next_iteration in zip(
            [None, *iterations], [*iterations, None]
        ):
            task = _make_block_task(
                prev_iteration,
                None if prev_iteration else start,
                next_iteration,
                self.n_blocks,
            )
            cogrouped = self.layout.groupBy("block").cogroup(
                group_by_block(state, self.n_blocks)
            )
            state = cogrouped.applyInArrow(task, MESSAGE_SCHEMA)
        return state

    def table(
        self,
        state: DataFrame,
        columns: str,
        finalize: VertexTransform = select_columns(),
    ) -> DataFrame:
        """Convert a state to a staged table with ``id`` and ``columns`` (a DDL schema).

        Column values come from the state or from the output of ``finalize``.
        """
        schema = StructType(
            [StructField("id", self.id_type), *DataType.fromDDL(columns)]
        )
        arrow_schema = to_arrow_schema(schema)

        def decode_block(layout: pa.Table, messages: pa.Table) -> pa.Table:
            pages = pickle.loads(layout["data"][0].as_buffer()) | _decode_local_state(
                messages
            )
            rows = pa.table(
                select_columns(*schema.names)(pages | finalize(pages)), arrow_schema
            )
            return pa.Table.from_batches(
                rows.to_batches(ROWS_PER_RESULT_BATCH), arrow_schema
            )

        cogrouped = self._pages().cogroup(group_by_block(state, self.n_blocks))
        return stage(cogrouped.applyInArrow(decode_block, schema))

    def _pages(self) -> GroupedData:
        return self.layout.where(col("way") == Direction.STAY.value).groupBy("block")


@contextmanager
def open_tiles(
    graph: Graph, constants: DataFrame | None = None
) -> Iterator[TiledGraph]:
    """Partition a graph into cached tiles and tune the session for the duration of the context.

    Vertex ids must be integers or strings. ``constants`` has at most one row of numeric values per
    ``id``. They are cached with the vertices, and missing values become NaN.
    """
    with (
        staged_tiles(graph, constants) as tiles,
        cached_by_block(tiles.layout, tiles.n_blocks) as layout,
    ):
        yield replace(tiles, layout=layout)


def by_hash(
    graph: Graph, pages: DataFrame, id_type: DataType, n_blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Assign vertices to blocks by hashing their ids. This is the default ``PartitionStrategy``."""
    edge_chunks = build_edge_chunks(
        graph,
        id_type,
        get_block_id("src", n_blocks),
        get_block_id("dst", n_blocks),
        n_blocks,
    )
    return _with_block(pages, id_type, n_blocks), edge_chunks


@contextmanager
def staged_tiles(
    graph: Graph,
    constants: DataFrame | None = None,
    place: PartitionStrategy = by_hash,
    compress: bool = False,
) -> Iterator[TiledGraph]:
    """Like ``open_tiles``, but stage the layout as a scratch table for the caller to cache.

    With ``compress``, its arrays are compressed by ``squeezed`` and the caller must decompress them.
    """
    spark = graph.edges.sparkSession
    ship_package(spark)
    listed_ids = (
        graph.vertices.select("id") if graph.listed_ids is None else graph.listed_ids
    )
    endpoints = graph.edges.select(
        coalesce("src", "dst").alias("id"), graph.copies.alias("copies")
    )
    id_rows = union_by_name([listed_ids, endpoints])
    id_type = id_rows.schema["id"].dataType
    n_rows, n_edges = id_rows.agg(count("*"), fill_null(F.sum("copies"), 0)).first()
    n_blocks = choose_partition_count(spark, n_rows)
    capacity_ratio = max_messages_per_task(spark) * n_blocks / max(n_rows, 1)
    width = min(int(COLUMNS_PER_FULL_BLOCK * math.sqrt(capacity_ratio)), MAX_COLUMNS)

    def build_layout(
        key: tuple[pa.Scalar, ...], messages: pa.Table, rows: pa.Table
    ) -> pa.Table:
        return _build_block_layout(
            key[0].as_py(), messages, rows, squeezed if compress else list
        )

    with temporary_settings(spark, block_settings(n_blocks)):
        pages = with_placement_flags(listed_ids.distinct(), listed=True)
        if constants is not None:
            pages = union_by_name([pages, with_placement_flags(constants, given=True)])
        with_blocks, edge_chunks = place(graph, pages, id_type, n_blocks)
        cogrouped = group_by_block(
            _build_tile_sides(edge_chunks, n_blocks), n_blocks
        ).cogroup(group_by_block(with_blocks, n_blocks))
        layout, metrics = stage_with_metrics(
            cogrouped.applyInArrow(build_layout, MESSAGE_SCHEMA),
            vertices=fill_null(F.sum("figure"), 0.0),
        )
        yield TiledGraph(
            layout, id_type, n_blocks, int(metrics["vertices"]), n_edges, width
        )


def repeat_iteration(iteration: Iteration, times: int) -> list[Iteration]:
    """Return a list that repeats ``iteration`` the given number of times."""
    if times < 0:
        raise ValueError(f"the number of iterations must not be negative, got {times}")
    return [iteration] * times


def collect_scalars(state: DataFrame) -> dict[str, list[float]]:
    """Collect a state's scalars by name, with one value per block."""
    scalars = defaultdict(list)
    scalar_rows = state.where(col("figure").isNotNull()).select(
        "block", "name", "figure"
    )
    for _, name, value in sorted(scalar_rows.collect()):
        scalars[name].append(value)
    return scalars


def block_settings(n_blocks: int) -> dict[str, str]:
    """Return the Spark SQL settings for iterating over ``n_blocks`` blocks."""
    return {
        **LOOP_SETTINGS,
        "spark.sql.shuffle.partitions": str(n_blocks),
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(EDGES_PER_BATCH),
        "spark.sql.execution.arrow.useLargeVarTypes": "false",
    }


def get_block_id(vertex: Column | str, n_blocks: int) -> Column:
    """Return the id of the block that a vertex hashes to."""
    return pmod(xxhash64(vertex), lit(n_blocks)).cast("int")


def group_by_block(df: DataFrame, n_blocks: int) -> GroupedData:
    """Group by ``block`` with one partition per block; hash partitioning would cause collisions."""
    return df.repartitionById(n_blocks, "block").groupBy("block")


@contextmanager
def cached_by_block(staged: DataFrame, n_blocks: int) -> Iterator[DataFrame]:
    """Cache a staged table so that joins and cogroups on ``block`` do not shuffle it."""
    cached = (
        staged.repartitionById(n_blocks, "block")
        .sortWithinPartitions("block")
        .persist()
    )
    try:
        yield cached
    finally:
        cached.unpersist()


def encode_message(
    block: int, peer: int, name: str, value: Any, direction: Direction = Direction.STAY
) -> tuple:
    """Encode a value as a ``MESSAGE_SCHEMA`` row."""
    if np.isscalar(value):
        return block, peer, int(direction), name, None, float(value)
    return (
        block,
        peer,
        int(direction),
        name,
        pickle.dumps(value, pickle.HIGHEST_PROTOCOL),
        None,
    )


def messages_to_table(messages: Iterable[tuple]) -> pa.Table:
    """Convert ``MESSAGE_SCHEMA`` rows to an Arrow table for a task to return."""
    names = [column.split()[0] for column in MESSAGE_SCHEMA.split(",")]
    columns = list(zip(*messages)) or [()] * len(names)
    return pa.table(
        [pa.array(*column) for column in zip(columns, _MESSAGE_ARROW_TYPES)], names
    )


def decode_messages(
    messages: pa.Table, *directions: Direction
) -> Iterator[tuple[int, Direction, str, Any]]:
    """Yield ``peer, direction, name, value``, sorted so that arrival order does not matter."""
    keys = zip(
        *(messages[name].to_pylist() for name in ("peer", "way", "name")),
        range(len(messages)),
    )
    data = messages["data"]
    scalars = messages["figure"].to_pylist()
    for peer, direction, name, row in sorted(keys):
        if not directions or direction in directions:
            value = (
                pickle.loads(data[row].as_buffer())
                if scalars[row] is None
                else scalars[row]
            )
            yield peer, Direction(direction), name, value


def assemble_state(
    state_messages: Iterable[tuple[int, Direction, str, Any]],
) -> VertexColumns:
    """Rebuild a block's state from ``STAY`` messages, summing scalars sent by multiple blocks."""
    state = {}
    for _, _, name, value in state_messages:
        state[name] = state.get(name, 0.0) + value if np.isscalar(value) else value
    return state


def make_block_step(
    prev_iteration: Iteration | None,
    start: VertexTransform | None,
    next_iteration: Iteration | None,
    n_blocks: int,
) -> Callable[..., Iterator[tuple[int, str, Any, Direction]]]:
    """Build the function that processes a block between two shuffles.

    The function yields ``target_block, name, value, direction``.
    """

    def step(
        block: int,
        pages: VertexColumns,
        sides: dict,
        state: VertexColumns,
        messages: Iterable,
    ) -> Iterator:
        if prev_iteration:
            incoming = (
                (sides[peer, -direction], *rest) for peer, direction, *rest in messages
            )
            received = prev_iteration.merge(pages | state, incoming)
            state = _select_scalars(state) | prev_iteration.update(
                pages | state, received
            )
        if start:
            state = start(pages | state)
        if not next_iteration:
            yield from (
                (block, name, value, Direction.STAY) for name, value in state.items()
            )
            return

        state = state | next_iteration.begin(pages | state)
        retained_state = _select_scalars(state) | next_iteration.stay(pages | state)
        yield from (
            (block, name, value, Direction.STAY)
            for name, value in retained_state.items()
        )
        for name in next_iteration.pooled:
            yield from (
                (target_block, name, state[name], Direction.STAY)
                for target_block in range(n_blocks)
                if target_block != block
            )
        for direction, transform in (
            (Direction.FORWARD, next_iteration.forward),
            (Direction.BACKWARD, next_iteration.backward),
        ):
            for name, values in transform(pages | state).items():
                if next_iteration.prepare:
                    values = next_iteration.prepare(values)
                for (peer, side_direction), side in sides.items():
                    if side_direction == direction:
                        yield peer, name, next_iteration.pack(side, values), direction

    return step


def with_placement_flags(
    df: DataFrame, listed: bool = False, given: bool = False
) -> DataFrame:
    """Flag ``PartitionStrategy`` input rows as vertices (``listed``) or constants (``given``)."""
    return df.withColumns({"_listed": lit(listed), "_given": lit(given)})


def build_edge_chunks(
    graph: Graph, id_type: DataType, block: Column, peer: Column, n_blocks: int
) -> DataFrame:
    """Encode edges as chunks keyed by ``block`` and ``peer``, derived from ``src`` and ``dst``."""
    endpoints = (col(endpoint).cast(id_type) for endpoint in ("src", "dst"))
    edges = graph.edges.select(*endpoints, graph.copies).toDF("src", "dst", "copies")

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(
                ["tile", "src", "dst"], use_threads=False
            )
            pairs = grouped.aggregate([("copies", "sum")])
            tile_ids, *columns = to_numpy_arrays(
                pairs, "tile", "src", "dst", "copies_sum"
            )
            yield from split_edges_by_tile(tile_ids, columns, n_blocks).to_batches()

    return edges.withColumn("tile", block.cast("long") * n_blocks + peer).mapInArrow(
        split_batches, MESSAGE_SCHEMA
    )


def split_edges_by_tile(
    tile_ids: np.ndarray, columns: Sequence[np.ndarray], n_blocks: int
) -> pa.Table:
    """Return one message per tile with its edges. A tile's id is ``block * n_blocks + peer``."""
    return messages_to_table(
        encode_message(
            *divmod(tile_id, n_blocks), "edges", squeezed(x[rows] for x in columns)
        )
        for tile_id, rows in positions_by_key(tile_ids)
    )


def concat_chunks(pieces: pa.Table) -> list[np.ndarray]:
    """Decompress the chunks and concatenate each column in ascending peer order."""
    return [
        *map(
            np.concatenate,
            zip(*(decompress_columns(x) for *_, x in decode_messages(pieces))),
        )
    ]


def squeezed(columns: Iterable[np.ndarray]) -> list[np.ndarray | Compressed]:
    """Compress numeric columns, leaving object columns unchanged."""
    return [
        column if column.dtype == object else Compressed.of(column)
        for column in columns
    ]


def decompress_columns(columns: Iterable[np.ndarray | Compressed]) -> list[np.ndarray]:
    """Decompress the columns returned by ``squeezed``."""
    return [
        column.array() if isinstance(column, Compressed) else column
        for column in columns
    ]


def _with_block(df: DataFrame, id_type: DataType, n_blocks: int) -> DataFrame:
    vertex = col("id").cast(id_type)
    return df.where(vertex.isNotNull()).withColumns(
        {"id": vertex, "block": get_block_id(vertex, n_blocks)}
    )


def _build_tile_sides(pieces: DataFrame, n_blocks: int) -> DataFrame:
    """Build both sides of every tile, with vertex ids not yet converted to block indices."""
    # A diagonal has one tile from each row and column, so partitioning by diagonal spreads each
    # vertex's edges across partitions.
    pieces = pieces.withColumn("diagonal", (col("block") + col("peer")) % n_blocks)
    tiles = pieces.repartitionById(n_blocks, "diagonal").groupBy(
        "diagonal", "block", "peer"
    )
    return tiles.applyInArrow(_split_tile, MESSAGE_SCHEMA)


def _split_tile(pieces: pa.Table) -> pa.Table:
    block = pieces["block"][0].as_py()
    peer = pieces["peer"][0].as_py()
    src, dst, copies = concat_chunks(pieces)
    (src_ids, src), (dst_ids, dst) = (
        np.unique(endpoint, return_inverse=True) for endpoint in (src, dst)
    )
    order = np.argsort(src * len(dst_ids) + dst)
    starts = find_run_starts(src[order], dst[order])
    src, dst = src[order[starts]], dst[order[starts]]
    copies = np.add.reduceat(copies[order], starts)
    src_is_hub = np.bincount(src)[src] > np.bincount(dst)[dst]

    def group_by_hub(mask: np.ndarray, hub: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the hubs, their edge and member counts, and the selected rows sorted by hub."""
        rows = np.flatnonzero(mask)
        rows = np.sort(hub[rows] * len(hub) + rows) % len(hub)
        hub_starts = find_run_starts(hub[rows])
        degrees = np.add.reduceat(copies[rows], hub_starts)
        lengths = np.diff(hub_starts, append=len(rows))
        return hub[rows[hub_starts]], narrow(degrees), narrow(lengths), rows

    src_hubs, out_degrees, src_lengths, src_hub_rows = group_by_hub(src_is_hub, src)
    dst_hubs, in_degrees, dst_lengths, dst_hub_rows = group_by_hub(~src_is_hub, dst)
    src_side = TileSide(
        src_ids[src_hubs],
        src_ids[src[dst_hub_rows]],
        dst_lengths,
        narrow(copies[dst_hub_rows]),
    )
    dst_side = TileSide(
        dst_ids[dst_hubs],
        dst_ids[dst[src_hub_rows]],
        src_lengths,
        narrow(copies[src_hub_rows]),
    )
    return messages_to_table(
        [
            encode_message(
                block,
                peer,
                "out_degree",
                squeezed([*src_side, out_degrees]),
                Direction.FORWARD,
            ),
            encode_message(
                peer,
                block,
                "in_degree",
                squeezed([*dst_side, in_degrees]),
                Direction.BACKWARD,
            ),
        ]
    )


def _build_block_layout(
    block: int,
    messages: pa.Table,
    rows: pa.Table,
    encode_columns: Callable[[Iterable[np.ndarray]], list],
) -> pa.Table:
    sides = []
    for *header, columns in decode_messages(messages):
        *side, hub_degrees = decompress_columns(columns)
        sides.append((*header, (TileSide(*side), hub_degrees)))
    ids, is_listed, has_constants = to_numpy_arrays(rows, "id", "_listed", "_given")
    id_arrays = [
        ids[is_listed],
        *(
            side_ids
            for *_, (side, _) in sides
            for side_ids in (side.hubs, side.members)
        ),
    ]
    ids = pa.chunked_array(id_arrays, rows["id"].type).unique()
    ids = np.sort(ids.to_numpy(zero_copy_only=False))
    degrees = {
        name: np.zeros(len(ids), np.int64) for name in ("out_degree", "in_degree")
    }
    layout = []
    for peer, direction, name, (side, hub_degrees) in sides:
        hubs, members = (
            narrow(np.searchsorted(ids, side_ids))
            for side_ids in (side.hubs, side.members)
        )
        degrees[name][hubs] += hub_degrees
        np.add.at(degrees[name], members, side.copies.astype(np.int64))
        side = TileSide(*encode_columns(side._replace(hubs=hubs, members=members)))
        layout.append(encode_message(block, peer, "end", side, direction))
    constants = rows.filter(has_constants).drop_columns(["_listed", "_given"])
    pages = {"id": ids, **degrees, **_align_to_ids(ids, constants)}
    *row, _ = encode_message(
        block, block, "n_pages", dict(zip(pages, encode_columns(pages.values())))
    )
    return messages_to_table([*layout, (*row, float(len(ids)))])


def _align_to_ids(ids: np.ndarray, rows: pa.Table) -> VertexColumns:
    """Align the value columns of ``rows`` to ``ids``, filling missing values with NaN."""
    indices, matched = find_in_sorted(ids, *to_numpy_arrays(rows, "id"))
    names = rows.drop_columns(["id", "block"]).column_names
    columns = {name: np.full(len(ids), np.nan) for name in names}
    for name, values in zip(names, to_numpy_arrays(rows, *names)):
        columns[name][indices] = values[matched]
    return columns


def _encode_local_state(block: int, state: VertexColumns) -> list[tuple]:
    return [encode_message(block, block, name, value) for name, value in state.items()]


def _decode_local_state(messages: pa.Table) -> VertexColumns:
    return assemble_state(decode_messages(messages, Direction.STAY))


def _select_scalars(state: VertexColumns) -> VertexColumns:
    return {name: value for name, value in state.items() if np.isscalar(value)}


def _make_block_task(
    prev_iteration: Iteration | None,
    start: VertexTransform | None,
    next_iteration: Iteration | None,
    n_blocks: int,
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    step = make_block_step(prev_iteration, start, next_iteration, n_blocks)

    def process_block(layout: pa.Table, messages: pa.Table) -> pa.Table:
        if not len(layout):
            return messages_to_table([])
        block = layout["block"][0].as_py()
        directions = (Direction.FORWARD, Direction.BACKWARD)
        vertex_row = layout["way"].to_pylist().index(Direction.STAY)
        pages = pickle.loads(layout["data"][vertex_row].as_buffer())
        sides = {
            (peer, direction): side
            for peer, direction, _, side in decode_messages(layout, *directions)
        }
        outgoing = step(
            block,
            pages,
            sides,
            _decode_local_state(messages),
            decode_messages(messages, *directions),
        )
        return messages_to_table(
            encode_message(target_block, block, *rest)
            for target_block, *rest in outgoing
        )

    return process_block
