"""Small graphs for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from linkrank import Graph
from tests.crawls import make_arrow_table

# Covers a parallel edge, a self-loop, a cycle, a source (4), a dangling page (5), an isolated page
# (6) and an endpoint missing from the pages table (7).
MIXED_PAGES = [
    (1, "http://a.example/ "),
    (2, "page  two "),
    (3, ""),
    (4, "it's "),
    (5, "sink "),
    (6, "alone "),
]
MIXED_EDGES = [(1, 2), (1, 2), (1, 3), (2, 3), (2, 5), (3, 1), (3, 3), (4, 3), (4, 7)]


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a JVM-backed DataFrame via Arrow, so evaluating it starts no Python worker."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_graph(spark: SparkSession, edges: Iterable[tuple]) -> Graph:
    return Graph.from_edges(table(spark, "src long, dst long", edges))


def make_ids_df(spark: SparkSession, *ids: int) -> DataFrame:
    return table(spark, "id long", [(page_id,) for page_id in ids])


def make_mixed_graph(spark: SparkSession) -> Graph:
    pages = table(spark, "id long, name string", MIXED_PAGES)
    return Graph.from_tables(pages, table(spark, "src long, dst long", MIXED_EDGES))


def random_edges(seed: int, n_pages: int, n_edges: int) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return [(rng.randrange(n_pages), rng.randrange(n_pages)) for _ in range(n_edges)]


def clustered_edges(n_clusters: int, size: int, degree: int) -> list[tuple[int, int]]:
    """Generate edges within clusters (``page // size``); 5% of edges may target any page."""
    rng, n_pages = random.Random(3), n_clusters * size

    def sample_target(page: int) -> int:
        in_cluster = rng.random() < 0.95
        return (
            page // size * size + rng.randrange(size)
            if in_cluster
            else rng.randrange(n_pages)
        )

    return [
        (page, sample_target(page)) for page in range(n_pages) for _ in range(degree)
    ]
