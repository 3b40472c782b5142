"""Reports on graph size and degree distributions."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count_if,
    desc,
    inline,
    lit,
    ln,
    log10,
    regr_intercept,
    regr_slope,
    when,
)

from linkrank.functions.columns import (
    explode_rows,
    alias_columns,
    fill_null,
    union_by_name,
)
from linkrank.graph import Graph
from linkrank.session import get_parallelism

DIRECTIONS = ("in", "out")

# The error of the frequent-items sketch is at most this factor times rows / tracked items.
SKETCH_ERROR_FACTOR = 3.5


def graph_counts(graph: Graph) -> DataFrame:
    """Return one row of vertex and edge counts, including the categories that affect ranking."""
    copies = col("copies")
    self_loops = when(col("src") == col("dst"), copies).otherwise(0)
    edge_counts = graph.pairs().agg(
        F.sum(copies).alias("n_edges"),
        F.count("*").alias("n_pairs"),
        F.sum(self_loops).alias("n_self_loops"),
    )
    has_out_edges = col("out_degree") > 0
    has_in_edges = col("in_degree") > 0
    vertex_counts = graph.degrees().agg(
        F.count("*").alias("n_vertices"),
        count_if(has_out_edges & ~has_in_edges).alias("n_sources"),
        count_if(~has_out_edges & has_in_edges).alias("n_dangling"),
        count_if(~has_out_edges & ~has_in_edges).alias("n_isolated"),
    )
    columns = [
        "n_vertices",
        *edge_counts.columns,
        "n_sources",
        "n_dangling",
        "n_isolated",
    ]
    return merge_counts(edge_counts, vertex_counts).select(*columns)


def merge_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Combine two single-row DataFrames of counts into one row, replacing nulls with 0."""
    combined = union_by_name([left, right])
    return combined.agg(
        *(fill_null(F.sum(name), 0).alias(name) for name in combined.columns)
    )


def in_degree_distribution(
    in_degrees: DataFrame, weight: Column | int = 1
) -> DataFrame:
    """Return ``in_degree, n_vertices, log_degree, log_count`` for positive degrees, ascending.

    The logarithms are base 10; a power law appears as a straight line. ``weight`` is each row's
    contribution to the vertex count of its degree, and may be negative.
    """
    nonzero = in_degrees.where(col("in_degree") > 0)
    counts = nonzero.groupBy("in_degree").agg(F.sum(lit(weight)).alias("n_vertices"))
    log_columns = {"log_degree": log10("in_degree"), "log_count": log10("n_vertices")}
    return (
        counts.where(col("n_vertices") > 0)
        .withColumns(log_columns)
        .orderBy("in_degree")
    )


def degree_distributions(graph: Graph) -> DataFrame:
    """Return ``direction, degree, n_vertices, tail_fraction``, including degree 0.

    ``tail_fraction`` is the fraction of vertices with at least that degree. The windows run over
    the histogram, which is small: E edges allow only about sqrt(2E) distinct degrees.
    """
    window = Window.partitionBy("direction")
    tail_count = F.sum("n_vertices").over(window.orderBy(desc("degree")))
    tail_fraction = tail_count / F.sum("n_vertices").over(window)
    return _degree_histogram(graph).withColumn("tail_fraction", tail_fraction)


def power_law_fit(graph: Graph, tail_start: int = 10) -> DataFrame:
    """Return two power-law fits as ``direction, slope, intercept, n_tail, tail_exponent``.

    The line is the least-squares fit to the log-log histogram. The exponent is the estimate of
    Clauset, Shalizi and Newman (2009) from the ``n_tail`` degrees of at least ``tail_start``.
    """
    degree = col("degree")
    count = col("n_vertices")
    x, y = log10(degree), log10(count)
    tail_count = when(degree >= tail_start, count)
    fits = {
        "slope": regr_slope(y, x),
        "intercept": regr_intercept(y, x),
        "n_tail": fill_null(F.sum(tail_count), 0),
        "tail_exponent": 1
        + F.sum(tail_count) / F.sum(tail_count * ln(degree / (tail_start - 0.5))),
    }
    # One placeholder row per direction keeps both output rows when the graph has no edges.
    placeholders = graph.edges.sparkSession.range(1).select(
        explode_rows(*({"direction": direction} for direction in DIRECTIONS))
    )
    points = union_by_name([_degree_histogram(graph).where(degree > 0), placeholders])
    return points.groupBy("direction").agg(*alias_columns(fits))


def find_heavy_hitters(edges: DataFrame, share: float = 0.001) -> DataFrame:
    """Return ``direction, id, degree`` for pages whose degree is at least ``share`` of all edges.

    A frequent-items sketch finds them in one scan, with no shuffle by page. The degree error is
    at most ``share / 4`` of the edge rows, and no page below ``share / 2`` is returned.
    """
    max_items_tracked = math.ceil(SKETCH_ERROR_FACTOR / (share / 4))
    cutoff = 0.75 * share
    sketches = {
        direction: call_function(
            "approx_top_k",
            col(endpoint),
            lit(math.ceil(2 / share)),
            lit(max_items_tracked),
        )
        for direction, endpoint in zip(DIRECTIONS, ("dst", "src"))
    }
    # One sketch per core, not per file split, keeps the final merge small.
    coalesced = edges.coalesce(get_parallelism(edges.sparkSession))
    summary = coalesced.agg(F.count("*").alias("n_edges"), *alias_columns(sketches))
    unpivoted = summary.unpivot("n_edges", list(DIRECTIONS), "direction", "pages")
    pages = unpivoted.select(
        "direction", "n_edges", inline("pages").alias("id", "degree")
    )
    return pages.where(col("degree") >= cutoff * col("n_edges")).drop("n_edges")


def _degree_histogram(graph: Graph) -> DataFrame:
    rows = ({"direction": d, "degree": col(f"{d}_degree")} for d in DIRECTIONS)
    degrees = graph.degrees().select(explode_rows(*rows))
    return degrees.groupBy("direction", "degree").agg(F.count("*").alias("n_vertices"))
