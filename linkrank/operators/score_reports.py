"""Reports that summarise, compare and explain scores."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count_distinct,
    count_if,
    covar_pop,
    desc,
    explode,
    lit,
    percentile_approx,
    rint,
    sequence,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from linkrank.functions.columns import (
    explode_rows,
    alias_columns,
    fill_null,
    union_by_name,
)
from linkrank.functions.numeric import bucket_lower_bound
from linkrank.graph import Graph
from linkrank.operators.ordering import (
    top_per_group,
    top_rows,
    with_positions,
    with_running_totals,
)
from linkrank.operators.pagerank import RESET_PROB, damping_factor
from linkrank.operators.skew import Salting, salted_join
from linkrank.scratch import checkpoint_with_metrics, stage

# Bucket widths of the standard histograms.
RANK_BUCKET_WIDTH = 0.001
AUTHORITY_BUCKET_WIDTH = 0.0000001


def score_distribution(scores: DataFrame, column: str, width: float) -> DataFrame:
    """Return ``bucket_no, bucket, fraction``, the share of rows in each non-empty score bucket."""
    if width <= 0:
        raise ValueError(f"the bucket width must be positive, got {width}")
    counts = scores.groupBy(
        bucket_lower_bound(col(column), width).alias("bucket")
    ).count()
    counts, totals = checkpoint_with_metrics(counts, n_rows=F.sum("count"))
    return counts.select(
        rint(col("bucket") / width).cast("long").alias("bucket_no"),
        "bucket",
        (col("count") / (totals["n_rows"] or 1)).alias("fraction"),
    )


def rank_by_score(scores: DataFrame, column: str) -> DataFrame:
    """Sort rows by descending score and add their ``position``, breaking ties by ``id``."""
    return with_positions(scores, [desc(column), "id"])


def top_scores(scores: DataFrame, column: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` rows by score with their ``position``, breaking ties by ``id``."""
    return top_rows(scores, [desc(column), "id"], k)


def rank_quantiles(
    ranks: DataFrame, permilles: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Return approximate quantiles as ``permille, rank``, with relative error 1 / ``accuracy``."""
    quantiles = percentile_approx(
        "rank", [permille / 1000 for permille in permilles], accuracy
    )
    rows = ({"permille": p, "rank": col("cuts")[i]} for i, p in enumerate(permilles))
    return ranks.agg(quantiles.alias("cuts")).dropna().select(explode_rows(*rows))


def rank_concentration(ranks: DataFrame) -> DataFrame:
    """Return ``top_percent, n_vertices, rank_share, min_rank`` for the top 1% to 100% of vertices."""
    cumulative, totals = with_running_totals(
        ranks, [desc("rank"), "id"], n_vertices=lit(1), held=col("rank")
    )
    position = col("n_vertices")
    n = max(totals["n_vertices"], 1)

    def to_whole_percent(count: Column) -> Column:
        return call_function("div", 100 * count, lit(n)).cast("int")

    # Each row emits the percentage thresholds that it reaches and the previous row does not.
    first_percent = to_whole_percent(position - 1) + 1
    last_percent = to_whole_percent(position)
    share = when(position == n, 1.0).otherwise(col("held") / (totals["held"] or 1.0))
    return cumulative.where(first_percent <= last_percent).select(
        explode(sequence(first_percent, last_percent)).alias("top_percent"),
        "n_vertices",
        share.alias("rank_share"),
        col("rank").alias("min_rank"),
    )


def rank_correlations(scores: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``score_a, score_b, spearman`` for each pair of ``columns``.

    ``scores`` must have one row per ``id``. Tied values get their average rank. The correlation is
    null if either score is constant.
    """
    keys = ["score", "value"]
    unpivoted = scores.unpivot("id", list(columns), *keys)
    tie_groups, _ = with_running_totals(
        unpivoted.groupBy(*keys).count(), keys, last=col("count")
    )
    # All scores are ranked in one sequence; a constant offset does not change a correlation.
    average_ranks = tie_groups.select(
        *keys, (col("last") - (col("count") - 1) / 2).alias("place")
    )
    ranked = Salting.from_sizes(tie_groups, keys, col("count")).join(
        unpivoted, average_ranks
    )
    vertex_ranks = ranked.groupBy("id").agg(
        *(
            F.max(when(col("score") == name, col("place"))).alias(name)
            for name in columns
        )
    )

    pairs = list(combinations(sorted(columns), 2))
    spearman = [_correlation(a, b) for a, b in pairs]
    rows = (
        {"score_a": a, "score_b": b, "spearman": col("spearman")[i]}
        for i, (a, b) in enumerate(pairs)
    )
    return vertex_ranks.agg(array(*spearman).alias("spearman")).select(
        explode_rows(*rows)
    )


def _correlation(a: str, b: str) -> Column:
    """Return a Pearson correlation aggregate that is null if either column is constant.

    Rounding can give a constant column a tiny variance, so the check uses its range instead.
    """
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    return when(both_vary, try_divide(covar_pop(a, b), sqrt(var_pop(a) * var_pop(b))))


def label_counts_by_tier(
    scores: DataFrame, columns: Sequence[str], labels: DataFrame, n_tiers: int = 20
) -> DataFrame:
    """Count pages and labels per score tier as ``ranking, tier, n_vertices, n_spam, n_good``.

    Tier 1 is the highest-scoring of ``n_tiers`` equal-sized buckets. Tied pages all get the best
    tier that any of them qualifies for, so tiers can be empty. Empty tiers still have a row.
    """
    pages = scores.join(labels, "id", "left").unpivot(
        "is_spam", list(columns), "ranking", "score"
    )
    counts = {
        "n_vertices": F.count("*"),
        "n_spam": count_if("is_spam"),
        "n_good": count_if(~col("is_spam")),
    }
    tie_groups = pages.groupBy("ranking", "score").agg(*alias_columns(counts))
    order = ["ranking", desc("score")]
    tie_groups, totals = with_running_totals(
        tie_groups, order, so_far=col("n_vertices")
    )
    # The running total spans all rankings, and each ranking contains every page.
    n_pages = max(totals["so_far"] // len(columns), 1)
    n_higher = (col("so_far") - col("n_vertices")) % n_pages
    tier = 1 + call_function("div", n_tiers * n_higher, lit(n_pages)).cast("int")
    tier_keys = (
        {"ranking": name, "tier": n} for name in columns for n in range(1, n_tiers + 1)
    )
    all_tiers = scores.sparkSession.range(1).select(explode_rows(*tier_keys))
    tiers = union_by_name([tie_groups.withColumn("tier", tier), all_tiers])
    return tiers.groupBy("ranking", "tier").agg(
        *(fill_null(F.sum(c), 0).alias(c) for c in counts)
    )


def top_contributors(
    graph: Graph, ranks: DataFrame, k: int = 3, reset_prob: float = RESET_PROB
) -> DataFrame:
    """Return ``dst, position, src, contribution`` for each page's top ``k`` rank contributors."""
    rank_per_edge = damping_factor(reset_prob) * col("rank") / col("out_degree")
    sources = ranks.join(graph.out_degrees(), "id").select(
        col("id").alias("src"), rank_per_edge.alias("per_edge")
    )
    contribution = (col("per_edge") * col("copies")).alias("contribution")
    contributions = salted_join(stage(graph.pairs()), sources, "src").select(
        "dst", "src", contribution
    )
    top_contributions = top_per_group(
        contributions, ["dst"], [desc("contribution"), "src"], k
    )
    return top_contributions.select("dst", "position", "src", "contribution")


def crawl_frontier(graph: Graph, ranks: DataFrame, fetched: DataFrame) -> DataFrame:
    """Return ``id, rank, referrers`` for pages that have inbound links but are not in ``fetched``."""
    by_target = graph.edges.groupBy(col("dst").alias("id"))
    referrers = by_target.agg(count_distinct("src").alias("referrers"))
    unfetched = referrers.join(fetched.select("id").distinct(), "id", "left_anti")
    return unfetched.join(ranks, "id").select("id", "rank", "referrers")
