"""Link prediction: recommend the links that each page is likely to add.

Candidate targets come from three route types: a random jump, a reciprocal link (the target already
links to the page), or any two-hop path. A logistic model scores each route from its type, the
target's popularity and, for a path, the out-degree of the intermediate page. A target's score is
the maximum over its routes. The model is trained to predict held-out links.

No step builds the cross product of a page's in-links and out-links. Training derives route counts
from degrees. In scoring, routes through the same page differ only in popularity, so its sorted
adjacency list can be truncated without changing any page's top targets.

Paths far outnumber links, so they are not shuffled as individual rows. Each adjacency list is
joined as one array to the pages that link to it, then exploded after partitioning by source.
Row-level joins are used only for pages with too many links for one task, and for long adjacency
lists in training.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bool_or,
    broadcast,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    ln,
    log1p,
    posexplode,
    rint,
    sequence,
    size,
    sort_array,
    struct,
)

from linkrank.functions.columns import alias_columns, fill_null, union_by_name
from linkrank.functions.numeric import fast_uniform
from linkrank.graph import Graph
from linkrank.learning.logistic import LogisticModel
from linkrank.operators.ordering import (
    top_per_group,
    with_group_positions,
    with_positions,
)
from linkrank.operators.routes import choose_partition_count
from linkrank.operators.skew import (
    fanout_join,
    get_hot_key_threshold,
    join_both_endpoints,
    salted_join,
    spread,
)
from linkrank.scratch import stage, stage_with_metrics
from linkrank.session import temporary_settings

HOLDOUT_FRACTION = 0.1

# Maximum number of rows that a task expands from one page's links or one long list.
BLOCK_ROWS = 5000

# In training, adjacency lists up to this length are collected as arrays; longer ones are joined by row.
SHORT_LIST_MAX_LENGTH = 64

# Estimated cost of exploding one link's adjacency list, relative to a scalar message.
LIST_LOAD_FACTOR = 64

# Allows a join on ``src, dst`` to reuse inputs that are co-partitioned by ``src`` alone.
JOIN_BY_SOURCE_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

# Sentinel ``via`` values for random jumps and reciprocal links. Paths use the intermediate out-degree.
OUT_OF_THE_BLUE, LINK_BACK = 0, -1


@dataclass(frozen=True)
class LinkTables:
    """Deduplicated ``links`` without self-loops, and cached tables derived from them."""

    links: DataFrame

    @classmethod
    def of(cls, graph: Graph) -> "LinkTables":
        return cls(stage(graph.simple_links()))

    @cached_property
    def pages(self) -> DataFrame:
        """Page degrees as ``id, out_degree, in_degree``."""
        return stage(Graph.from_edges(self.links).degrees())

    @cached_property
    def described(self) -> DataFrame:
        """Links enriched with the degrees of both endpoints."""
        return stage(join_both_endpoints(self.links, self.pages))

    @cached_property
    def most_popular(self) -> DataFrame:
        """Pages ranked by descending popularity, shared by the baseline and the model."""
        return self.chart(desc("popularity"))

    @cached_property
    def most_links(self) -> int:
        """The maximum out-degree."""
        return self.pages.agg(fill_null(F.max("out_degree"), 0)).first()[0]

    @cached_property
    def n_partitions(self) -> int:
        """The number of partitions used to explode adjacency lists."""
        return choose_partition_count(
            self.links.sparkSession, self.links.count() * LIST_LOAD_FACTOR
        )

    @property
    def task_links(self) -> int:
        """The maximum out-degree for which a single task processes all of a page's routes."""
        return min(BLOCK_ROWS, get_hot_key_threshold(self.links.sparkSession))

    def chart(self, order: Column) -> DataFrame:
        """Rank all pages by ``order`` and return ``dst, popularity, position``."""
        targets = self.pages.select("id", "in_degree").toDF("dst", "popularity")
        return with_positions(targets, [order, "dst"])


def train_link_model(tables: LinkTables, seed: int = 42) -> LogisticModel:
    """Train a logistic model to predict whether a route corresponds to a held-out link."""
    is_holdout = fast_uniform("src", "dst", seed=seed) < HOLDOUT_FRACTION
    routes = count_routes(
        LinkTables(tables.links.where(~is_holdout)), tables.links.where(is_holdout)
    )
    # Round log degrees to the nearest 0.25 to bound feature cardinality.
    features = {name: rint(4 * value) / 4 for name, value in _build_features().items()}
    bin_counts = routes.groupBy(*alias_columns(features)).agg(
        F.sum("routes"), F.sum("taken")
    )
    return LogisticModel.fit_counts(
        bin_counts.toDF(*features, "trials", "successes").toArrow()
    )


def count_routes(train_tables: LinkTables, holdout_links: DataFrame) -> DataFrame:
    """Count routes to new targets and to ``holdout_links`` as ``via, popularity, routes, taken``.

    Totals are derived from degrees. Routes are enumerated only to subtract those that end at the
    source page or an existing target, and to label those that match a held-out link.
    """
    links = train_tables.described
    sources = train_tables.pages.where(col("out_degree") > 0)
    counts_by_type = [
        train_tables.pages.select(
            lit(OUT_OF_THE_BLUE), "in_degree", lit(sources.count())
        ),
        links.where("dst_out_degree > 0").select(
            lit(LINK_BACK), "src_in_degree", lit(1)
        ),
        links.select("src_out_degree", "dst_in_degree", "src_in_degree"),
    ]
    ineligible = union_by_name(
        [train_tables.links, sources.select("id", "id").toDF("src", "dst")]
    )
    pairs = [
        ineligible.withColumns({"routes": lit(-1), "taken": lit(0)}),
        holdout_links.withColumns({"routes": lit(0), "taken": lit(1)}),
    ]
    pairs = stage(
        join_both_endpoints(union_by_name(pairs), train_tables.pages).where(
            "src_out_degree > 0"
        )
    )
    counts = [df.toDF("via", "popularity", "routes") for df in counts_by_type]
    counts = union_by_name([*counts, _routes_between(pairs, train_tables)]).fillna(
        {"taken": 0}
    )
    totals = (
        F.sum(col(name).cast("double")).alias(name) for name in ("routes", "taken")
    )
    with temporary_settings(links.sparkSession, JOIN_BY_SOURCE_CONF):
        return stage(counts.groupBy("via", "popularity").agg(*totals))


def suggest_links(tables: LinkTables, model: LogisticModel, k: int = 10) -> DataFrame:
    """Return the top ``k`` new targets per page with out-links, as ``src, position, dst, score``."""
    descending = desc("popularity")
    ascending = asc("popularity")
    ranking = (
        tables.most_popular
        if model.weights["blue_popularity"] >= 0
        else tables.chart(ascending)
    )
    order = descending if model.weights["path_popularity"] >= 0 else ascending
    links = tables.described
    score = model.probability(_build_features())
    neighbors = links.select("src", "dst", "dst_in_degree", "src_out_degree")
    neighbors = neighbors.toDF("page", "dst", "popularity", "via")
    neighbors = with_group_positions(neighbors, "page", [order, "dst"])
    reciprocal = links.select(
        "dst", "src", "src_in_degree", lit(LINK_BACK), "dst_out_degree"
    )
    reciprocal = reciprocal.toDF("src", "dst", "popularity", "via", "out_degree").where(
        "out_degree > 0"
    )
    is_low_degree = col("out_degree") <= tables.task_links

    candidate_arrays = [
        _popular_candidate_arrays(tables, ranking, k),
        reciprocal.where(is_low_degree).select(
            "src", "via", *_wrap_in_arrays("dst", "popularity")
        ),
        _neighbor_candidate_arrays(tables, neighbors, k),
    ]
    suggestions = _top_new_targets_from_arrays(
        union_by_name(candidate_arrays), score, tables, k
    )
    if tables.most_links <= tables.task_links:
        return suggestions
    routes = [
        _popular_candidate_rows(tables, ranking, k).withColumn(
            "via", lit(OUT_OF_THE_BLUE)
        ),
        reciprocal.where(~is_low_degree).drop("out_degree"),
        _neighbor_candidate_rows(
            links.where(col("src_out_degree") > tables.task_links), neighbors, k
        ),
    ]
    return suggestions.unionByName(
        _top_new_targets(union_by_name(routes), score, tables, k)
    )


def suggest_popular(tables: LinkTables, k: int = 10) -> DataFrame:
    """Return each page's top ``k`` new targets by in-degree, as a baseline for ``suggest_links``."""
    ranking = tables.most_popular
    score = col("popularity").cast("double")
    suggestions = _top_new_targets_from_arrays(
        _popular_candidate_arrays(tables, ranking, k), score, tables, k
    )
    if tables.most_links <= tables.task_links:
        return suggestions
    return suggestions.unionByName(
        _top_new_targets(_popular_candidate_rows(tables, ranking, k), score, tables, k)
    )


def mark_hits(suggestions: DataFrame, added_links: DataFrame) -> tuple[DataFrame, int]:
    """Add a ``hit`` column that flags suggestions found in ``added_links``, and count the hits."""
    ground_truth = (
        added_links.select("src", "dst").distinct().withColumn("hit", lit(True))
    )
    flagged = suggestions.join(ground_truth, ["src", "dst"], "left").fillna(
        {"hit": False}
    )
    flagged, metrics = stage_with_metrics(
        flagged.select(*suggestions.columns, "hit"), n=count_if("hit")
    )
    return flagged, metrics["n"]


def _build_features() -> dict[str, Column]:
    via = col("via")
    log_popularity = log1p("popularity")
    route_types = via == OUT_OF_THE_BLUE, via == LINK_BACK, via > 0
    is_jump, is_reciprocal, is_path = (flag.cast("double") for flag in route_types)
    return {
        "blue_popularity": is_jump * log_popularity,
        "back": is_reciprocal,
        "back_popularity": is_reciprocal * log_popularity,
        "path": is_path,
        "path_popularity": is_path * log_popularity,
        "path_width": ln(greatest(via, lit(1))),
    }


def _routes_between(pairs: DataFrame, tables: LinkTables) -> DataFrame:
    """Return ``via, popularity, routes, taken`` for every route between the given pairs.

    Paths not covered by ``_paths_over_short_lists`` are expanded from the lower-degree endpoint
    and verified with a semi-join on the other endpoint.
    """
    links = tables.described
    max_list_length = min(SHORT_LIST_MAX_LENGTH, tables.task_links)
    value_cols = [col("dst_in_degree").alias("popularity"), "routes", "taken"]
    reversed_links = links.select("dst", "src").toDF("src", "dst")
    reciprocal = pairs.join(reversed_links, ["src", "dst"], "left_semi")
    routes = [
        pairs.select(*value_cols, lit(OUT_OF_THE_BLUE).alias("via")),
        reciprocal.select(*value_cols, lit(LINK_BACK).alias("via")),
        _paths_over_short_lists(pairs, tables, max_list_length).select(
            *value_cols, "via"
        ),
    ]
    if tables.most_links > max_list_length:
        needs_row_join = (col("via") > max_list_length) | (
            col("src_out_degree") > tables.task_links
        )
        first_hops = links.withColumn("via", col("dst_out_degree")).where(
            needs_row_join
        )
        hops = {
            "src": first_hops.select("src", col("dst").alias("page"), "via"),
            "dst": links.select("dst", "src", "src_out_degree").toDF(
                "dst", "page", "via"
            ),
        }
        forward = col("src_out_degree") <= col("dst_in_degree")
        for expand_key, verify_key, condition in (
            ("src", "dst", forward),
            ("dst", "src", ~forward),
        ):
            endpoints = pairs.where(condition).select(
                "src", "dst", "src_out_degree", *value_cols
            )
            candidates = fanout_join(
                endpoints, hops[expand_key], expand_key, BLOCK_ROWS
            ).where(needs_row_join)
            routes.append(
                candidates.join(hops[verify_key], [verify_key, "page"], "left_semi")
            )
    return union_by_name(routes).select("via", "popularity", "routes", "taken")


def _paths_over_short_lists(
    pairs: DataFrame, tables: LinkTables, max_list_length: int
) -> DataFrame:
    """Return each pair with ``via``, once per path through a page of out-degree <= ``max_list_length``."""
    links = tables.described
    is_low_degree = col("src_out_degree") <= tables.task_links
    second_hops = (
        links.where(col("src_out_degree") <= max_list_length)
        .select("src", "dst")
        .toDF("page", "dst")
    )
    adjacency = (
        second_hops.repartition("page")
        .groupBy("page")
        .agg(collect_list("dst").alias("dst"))
    )
    first_hops = links.where(
        is_low_degree & col("dst_out_degree").between(1, max_list_length)
    )
    joined = salted_join(
        first_hops.select("src", col("dst").alias("page")), adjacency, "page"
    )
    paths = joined.repartition(tables.n_partitions, "src").select(
        "src", size("dst").cast("long").alias("via"), explode("dst").alias("dst")
    )
    endpoints = pairs.where(is_low_degree).repartition(tables.n_partitions, "src")
    return paths.join(endpoints.hint("shuffle_hash"), ["src", "dst"])


def _wrap_in_arrays(*names: str) -> list[Column]:
    return [array(name).alias(name) for name in names]


def _neighbor_candidate_arrays(
    tables: LinkTables, neighbors: DataFrame, k: int
) -> DataFrame:
    """Return the top two-hop candidates per link, as ``src, via`` and arrays ``dst, popularity``."""
    top_neighbors = neighbors.where(
        col("position") <= _candidate_limit(lit(tables.task_links), k)
    )
    sorted_candidates = sort_array(
        collect_list(struct("position", "dst", "popularity"))
    ).alias("head")
    adjacency = (
        top_neighbors.repartition("page").groupBy("page", "via").agg(sorted_candidates)
    )
    adjacency = adjacency.select("page", "via", "head.dst", "head.popularity")
    is_low_degree = col("src_out_degree") <= tables.task_links
    first_hops = tables.described.where(is_low_degree & (col("dst_out_degree") > 0))
    first_hops = first_hops.select(
        "src", "dst", _candidate_limit(col("src_out_degree"), k).cast("int")
    )
    joined = salted_join(first_hops.toDF("src", "page", "depth"), adjacency, "page")
    sliced_cols = {
        name: F.slice(name, 1, col("depth")) for name in ("dst", "popularity")
    }
    return joined.select("src", "via", *alias_columns(sliced_cols))


def _popular_candidate_arrays(
    tables: LinkTables, ranking: DataFrame, k: int
) -> DataFrame:
    """Return the top ``ranking`` entries per page, as ``src, via`` and arrays ``dst, popularity``."""
    top_pages = ranking.where(
        col("position") <= _candidate_limit(lit(tables.task_links), k)
    )
    sorted_candidates = sort_array(
        collect_list(struct("position", "dst", "popularity"))
    ).alias("head")
    candidate_arrays = top_pages.agg(sorted_candidates).select(
        "head.dst", "head.popularity"
    )
    sources = tables.pages.where(col("out_degree").between(1, tables.task_links))
    limit = _candidate_limit(col("out_degree"), k).cast("int")
    sliced_cols = {name: F.slice(name, 1, limit) for name in ("dst", "popularity")}
    return sources.crossJoin(broadcast(candidate_arrays)).select(
        col("id").alias("src"),
        lit(OUT_OF_THE_BLUE).alias("via"),
        *alias_columns(sliced_cols)
    )


def _top_new_targets_from_arrays(
    candidates: DataFrame, score: Column, tables: LinkTables, k: int
) -> DataFrame:
    """Like ``_top_new_targets``, but in one shuffle. Existing links are marked by a null ``via``."""
    links = tables.described.where(col("src_out_degree") <= tables.task_links)
    candidates = union_by_name(
        [candidates, links.select("src", *_wrap_in_arrays("dst"))]
    )
    routes = (
        candidates.repartition(tables.n_partitions, "src")
        .select("src", "via", "popularity", posexplode("dst").alias("place", "dst"))
        .withColumn("popularity", get("popularity", "place"))
    )
    targets = routes.where("src != dst").groupBy("src", "dst")
    targets = targets.agg(
        *_best_route_aggregates(score), bool_or(isnull("via")).alias("linked")
    )
    return _top_targets(targets.where(~col("linked")), k)


def _neighbor_candidate_rows(
    links: DataFrame, neighbors: DataFrame, k: int
) -> DataFrame:
    limit = least(_candidate_limit(col("src_out_degree"), k), col("dst_out_degree"))
    first_hops = links.where("dst_out_degree > 0").select("src", "dst", limit)
    lookup_keys = _explode_positions(first_hops.toDF("src", "page", "depth"))
    candidates = salted_join(lookup_keys, neighbors, ["page", "position"])
    return candidates.drop("page", "position")


def _popular_candidate_rows(
    tables: LinkTables, ranking: DataFrame, k: int
) -> DataFrame:
    limit = _candidate_limit(col("out_degree"), k)
    sources = tables.pages.where(col("out_degree") > tables.task_links).select(
        "id", limit
    )
    lookup_keys = _explode_positions(sources.toDF("src", "depth"))
    return salted_join(lookup_keys, ranking, "position").drop("position")


def _explode_positions(df: DataFrame) -> DataFrame:
    """Emit one row per ``position`` from 1 to ``depth``, distributing large ranges across tasks."""
    depth = col("depth")
    block_start = col("first")
    extra_starts = sequence(lit(BLOCK_ROWS + 1), depth, lit(BLOCK_ROWS))
    extra_blocks = df.where(depth > BLOCK_ROWS).withColumn(
        "first", explode(extra_starts)
    )
    blocks = union_by_name(
        [df.withColumn("first", lit(1)), spread(extra_blocks, "src", "first")]
    )
    positions = sequence(block_start, least(depth, block_start + BLOCK_ROWS - 1))
    return blocks.withColumn("position", explode(positions)).drop("depth", "first")


def _candidate_limit(out_degree: Column, k: int) -> Column:
    """Return the candidate count that leaves ``k`` after excluding a page and its existing targets."""
    return out_degree + k + 1


def _top_new_targets(
    routes: DataFrame, score: Column, tables: LinkTables, k: int
) -> DataFrame:
    """Return the top ``k`` new targets for high-degree pages, whose routes span multiple tasks."""
    links = tables.described.where(col("src_out_degree") > tables.task_links)
    targets = (
        routes.where("src != dst")
        .groupBy("src", "dst")
        .agg(*_best_route_aggregates(score))
    )
    return _top_targets(targets.join(links, ["src", "dst"], "left_anti"), k)


def _best_route_aggregates(score: Column) -> list[Column]:
    return [F.max(score).alias("score"), F.max("popularity").alias("popularity")]


def _top_targets(candidates: DataFrame, k: int) -> DataFrame:
    order = [desc("score"), desc("popularity"), "dst"]
    return top_per_group(candidates, ["src"], order, k).select(
        "src", "position", "dst", "score"
    )
