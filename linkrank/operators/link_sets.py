"""Find pages with duplicate or near-duplicate outgoing links: mirrors, templates and copied hubs.

Link sets are kept as one row per link, so a page's links never have to fit in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    count,
    greatest,
    least,
    lit,
    xxhash64,
)

from linkrank.graph import Graph
from linkrank.operators.ordering import with_group_positions
from linkrank.operators.skew import fanout_join, find_hot_keys, salted_join
from linkrank.scratch import stage

# Rows per join key that one task joins to all matching rows in a fan-out join.
BLOCK_ROWS = 1000


def find_mirror_groups(graph: Graph, min_targets: int = 5) -> DataFrame:
    """Find groups of two or more pages with identical link sets.

    Returns ``id, leader, group_size, n_targets``, where ``leader`` is the group's smallest id.
    """
    return _group_by_targets(graph.simple_links(), min_targets).where(
        col("group_size") > 1
    )


def find_similar_link_sets(
    graph: Graph, threshold: float = 0.8, min_targets: int = 5
) -> DataFrame:
    """Find all page pairs whose link sets have a Jaccard similarity of at least ``threshold``.

    Returns ``low_id, high_id, similarity``. Pages with identical targets are compared only once,
    through their group leader. Expanding the result to all pairs is still quadratic in the group
    size; ``find_mirror_groups`` avoids that cost.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"the threshold must lie in (0, 1], got {threshold}")
    links = stage(graph.simple_links())
    members = stage(_group_by_targets(links, min_targets))
    leaders = members.where(col("id") == col("leader"))
    self_pairs = leaders.where(col("group_size") > 1).select(
        col("id").alias("small"), col("id").alias("large"), lit(1.0).alias("similarity")
    )
    pairs = stage(
        _find_similar_leaders(links, leaders, threshold).unionByName(self_pairs)
    )

    for side in ("small", "large"):
        pages = members.select(col("leader").alias(side), col("id").alias(f"{side}_id"))
        pairs = fanout_join(pages, pairs, side, BLOCK_ROWS)
    is_canonical_pair = (col("small") != col("large")) | (
        col("small_id") < col("large_id")
    )
    return pairs.where(is_canonical_pair).select(
        least("small_id", "large_id").alias("low_id"),
        greatest("small_id", "large_id").alias("high_id"),
        "similarity",
    )


def _group_by_targets(links: DataFrame, min_targets: int) -> DataFrame:
    """Group pages by the size and a 128-bit order-independent fingerprint of their link set."""
    hash_cols = ["first_half", "second_half"]
    fingerprint = [
        bit_xor(xxhash64("dst", lit(name))).alias(name) for name in hash_cols
    ]
    by_source = links.groupBy(col("src").alias("id"))
    signatures = by_source.agg(count("*").alias("n_targets"), *fingerprint)
    signatures = stage(signatures.where(col("n_targets") >= min_targets))
    key_cols = ["n_targets", *hash_cols]
    groups = signatures.groupBy(*key_cols).agg(
        F.min("id").alias("leader"), count("*").alias("group_size")
    )
    return salted_join(signatures, groups, key_cols).select(
        "id", "leader", "group_size", "n_targets"
    )


def _find_similar_leaders(
    links: DataFrame, leaders: DataFrame, threshold: float
) -> DataFrame:
    """Return ``small, large, similarity`` for the leader pairs that meet the Jaccard threshold."""
    sizes = leaders.select(col("id").alias("src"), "n_targets")
    popularity = links.groupBy("dst").agg(count("*").alias("popularity"))
    enriched_links = find_hot_keys(links, "dst").join(
        salted_join(links, sizes, "src"), popularity
    )
    ordered_links = stage(
        with_group_positions(enriched_links, "src", ["popularity", "dst"])
    )

    targets = ordered_links.select("src", "dst")
    candidates = _find_candidate_pairs(ordered_links, threshold)
    probes = fanout_join(targets.toDF("small", "dst"), candidates, "small", BLOCK_ROWS)
    shared_targets = probes.join(targets.toDF("large", "dst"), ["large", "dst"])
    overlap_counts = shared_targets.groupBy("small", "large", "total_size").count()
    similarity = col("count") / (col("total_size") - col("count"))
    scored_pairs = overlap_counts.select(
        "small", "large", similarity.alias("similarity")
    )
    return scored_pairs.where(col("similarity") >= threshold)


def _find_candidate_pairs(ordered_links: DataFrame, threshold: float) -> DataFrame:
    """Generate candidate pairs (``small, large, total_size``) with no false negatives.

    Uses prefix filtering (Xiao et al., 2008): with every set sorted by ascending target frequency,
    similar sets must share a target in their prefixes. Frequent targets sort last, so they do not
    generate candidates on their own.
    """

    def ceil_with_tolerance(bound: Column) -> Column:
        return ceil(bound - 1e-9)

    def select_prefixes(side: str, min_overlap_ratio: float) -> DataFrame:
        remaining = col("n_targets") - col("position") + 1
        return ordered_links.where(
            remaining >= ceil_with_tolerance(min_overlap_ratio * col("n_targets"))
        ).select(
            "dst",
            col("src").alias(side),
            col("n_targets").alias(f"{side}_size"),
            remaining.alias(f"{side}_remaining"),
        )

    overlap_ratio = threshold / (1 + threshold)
    total_size = col("small_size") + col("large_size")
    is_canonical_pair = array("small_size", "small") < array("large_size", "large")
    min_overlap = ceil_with_tolerance(overlap_ratio * total_size)
    passes_positional_filter = (
        least("small_remaining", "large_remaining") >= min_overlap
    )
    prefix_matches = fanout_join(
        select_prefixes("large", threshold),
        select_prefixes("small", 2 * overlap_ratio),
        "dst",
        BLOCK_ROWS,
    )
    pairs = prefix_matches.where(is_canonical_pair & passes_positional_filter)
    return pairs.select("small", "large", total_size.alias("total_size")).distinct()
