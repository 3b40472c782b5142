"""Connected components by union-find, first within each task and then across the cluster."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from linkrank.llm.batches import map_batches, to_numpy_columns
from linkrank.operators.skew import salted_join
from linkrank.scratch import stage_with_count, stage_with_metrics

LINKS_SCHEMA = "node long, parent long"

LINKS_PER_BATCH = 1 << 20


def find_local_roots(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return ``node, parent`` rows mapping each non-root id to the smallest id in its component."""
    ids, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, compressed := parents[parents]):
            parents = compressed
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_roots = np.flatnonzero(parents != np.arange(len(ids)))
    return pa.record_batch({"node": ids[non_roots], "parent": ids[parents[non_roots]]})


def find_roots(links: DataFrame) -> DataFrame:
    """Run a distributed ``find_local_roots`` over ``node, parent`` links with ``parent < node``.

    Each iteration partitions the links by node, runs union-find locally, and halves all paths with
    a self-join. Links are never grouped by parent, so large components stay distributed.
    """
    while True:
        # Deduplicate first: every task that sees a high-degree node emits the same link for it.
        by_node = links.distinct().repartition("node").sortWithinPartitions("node")
        forest, n_links = stage_with_count(
            map_batches(by_node, _find_roots_in_batches, LINKS_SCHEMA)
        )
        grandparents = (
            forest.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        grandparents, n_nodes = stage_with_count(grandparents)
        links, metrics = stage_with_metrics(
            salted_join(forest, grandparents, "parent", "left", max_rows=n_links),
            shortened=count("grandparent"),
        )
        if n_links == n_nodes and not metrics["shortened"]:
            return forest
        links = links.select("node", coalesce("grandparent", "parent").alias("parent"))


def _find_roots_in_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        if sum(map(len, buffer)) >= LINKS_PER_BATCH:
            yield find_local_roots(
                *to_numpy_columns(pa.concat_batches(buffer), "node", "parent")
            )
            buffer = []
        buffer.append(batch)
    if buffer:
        yield find_local_roots(
            *to_numpy_columns(pa.concat_batches(buffer), "node", "parent")
        )
