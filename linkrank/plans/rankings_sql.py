"""DuckDB SQL equivalents of the queries in ``rankings``."""

from linkrank.plans.common_sql import (
    DEGREES,
    PAGE_HOSTS,
    PAGE_NAMES,
    RANDOM_PRIORS,
    REVERSED_WEB_GRAPH,
    SIMPLE_GRAPH,
    SIMPLE_LINKS,
    STORED_PRIORS,
    VERDICTS,
    WEB_GRAPH,
    ranks,
    recurrence_cte,
    square_root_hits_cte,
    build_query,
    trustrank_cte,
)

_RESET_PERCENTS = (5, 15, 30, 50)


def _seeded_pagerank_cte(seed_table: str) -> str:
    """Build the CTEs ``restarts(id, is_seed, share)`` and ``spread(id, score)`` (20 iterations)."""
    update_expr = "0.15e0 * share + 0.85e0 * coalesce(inflow, 0)"
    return f"""
restarts AS MATERIALIZED (
    SELECT id, is_seed, if(is_seed, 1 / count_if(is_seed) OVER (), 0) AS share
    FROM (SELECT id, id IN (FROM {seed_table}) AS is_seed FROM vertices)),
{recurrence_cte("spread", "score", "share", update_expr, 20, "restarts")}"""


def _mutual_hits_cte(n: int) -> str:
    """Build the CTE ``mutual(topic, id, authority, hub)`` for ``n`` HITS iterations.

    Reads the vertices from ``members(topic, id)`` and the edges between them from ``links``.
    """
    return f"""
mutual_steps(i, topic, id, authority, hub) AS (
    SELECT 0, topic, id, 1e0, 1e0 FROM members
    UNION ALL (
        WITH authorities AS (
            SELECT l.topic, dst AS id, sum(hub) AS a
            FROM links l JOIN mutual_steps s ON s.topic = l.topic AND s.id = src GROUP BY ALL),
        hubs AS (
            SELECT l.topic, src AS id, sum(a) AS h
            FROM links l JOIN authorities t ON t.topic = l.topic AND t.id = dst GROUP BY ALL)
        SELECT i + 1, topic, id,
               coalesce(a / sqrt(sum(a * a) OVER (PARTITION BY topic)), 0),
               coalesce(h / sqrt(sum(h * h) OVER (PARTITION BY topic)), 0)
        FROM mutual_steps
        LEFT JOIN authorities USING (topic, id) LEFT JOIN hubs USING (topic, id)
        WHERE i < {n})),
mutual AS (SELECT topic, id, authority, hub FROM mutual_steps WHERE i = {n})"""


PAGE_RANKS = build_query(WEB_GRAPH, ranks(10), select="FROM ranks")

PAGERANK_CUMULATIVE = build_query(
    WEB_GRAPH,
    recurrence_cte(
        "ranks",
        "rank",
        "0.3e0",
        "previous + 0.85e0 * coalesce(inflow, 0)",
        10,
        "vertices",
    ),
    select="FROM ranks",
)

PAGERANK_GATED = build_query(
    WEB_GRAPH,
    """
steps(i, id, rank, active) AS (
    SELECT 0, id, 0.3e0, true FROM vertices
    UNION ALL
    SELECT i + 1, id, rank + 0.85e0 * coalesce(inflow, 0), inflow IS NOT NULL
    FROM steps LEFT JOIN (
        SELECT dst AS id, sum(rank / out_degree) AS inflow
        FROM steps s JOIN degrees USING (id) JOIN edges ON src = s.id
        WHERE active AND rank > 0.1e0 GROUP BY dst
    ) USING (id)
    WHERE i < 10)""",
    select="SELECT id, rank FROM steps WHERE i = 10",
)

PAGERANK_NORMALIZED = build_query(
    WEB_GRAPH,
    "sized AS MATERIALIZED (SELECT *, count(*) OVER () AS n FROM degrees)",
    recurrence_cte(
        "ranks",
        "rank",
        "1 / n",
        """0.15e0 / n + 0.85e0 * (
            sum(if(out_degree = 0, previous, 0)) OVER () / n + coalesce(inflow, 0))""",
        30,
        "sized",
    ),
    select="FROM ranks",
)

PAGERANK_RESET_SWEEP = build_query(
    WEB_GRAPH,
    *(ranks(10, f"{percent}e-2", f"ranks_{percent}") for percent in _RESET_PERCENTS),
    select=" UNION ALL ".join(
        f"SELECT {percent} AS reset_percent, * FROM ranks_{percent}"
        for percent in _RESET_PERCENTS
    ),
)

PAGERANK_CONVERGENCE_TRACE = build_query(
    WEB_GRAPH,
    ranks(30),
    """
moves AS (
    SELECT *, abs(x - lag(x) OVER (PARTITION BY id ORDER BY i)) AS change
    FROM ranks_steps JOIN degrees USING (id))""",
    select="""
SELECT i::INT AS round_no, coalesce(sum(x), 0) AS total_rank,
       coalesce(sum(x) FILTER (out_degree = 0), 0) AS dead_end_rank,
       coalesce(sum(change), 0) AS total_change, coalesce(max(change), 0) AS max_change
FROM range(1, 31) numbers(i) LEFT JOIN moves USING (i) GROUP BY i""",
)

TOPIC_PAGERANK = build_query(
    WEB_GRAPH,
    """
restarts AS MATERIALIZED (
    SELECT topic, id, 1 / count(*) OVER (PARTITION BY topic) AS share
    FROM (SELECT DISTINCT topic, id FROM topic_roots SEMI JOIN vertices USING (id))),
steps(i, topic, id, score) AS (
    SELECT 0, * FROM restarts
    UNION ALL
    SELECT i + 1, topic, id, sum(part)
    FROM (SELECT i, topic, id, 0.15e0 * share AS part FROM steps JOIN restarts USING (topic, id)
          UNION ALL
          SELECT i, topic, dst, 0.85e0 * score / out_degree
          FROM steps s JOIN degrees USING (id) JOIN edges ON src = s.id)
    WHERE i < 10 GROUP BY i, topic, id)""",
    select="SELECT topic, id, score FROM steps WHERE i = 10",
)

HOST_PAGERANK = build_query(
    PAGE_HOSTS,
    """
edges AS MATERIALIZED (
    SELECT s.host AS src, d.host AS dst
    FROM web_links l JOIN hosts s ON s.id = l.src JOIN hosts d ON d.id = l.dst
    WHERE s.host <> d.host),
vertices AS MATERIALIZED (SELECT DISTINCT host AS id FROM hosts)""",
    DEGREES,
    ranks(10),
    select="SELECT id AS host, rank FROM ranks",
)

RANDOM_SCORES = build_query(
    WEB_GRAPH, RANDOM_PRIORS, select="SELECT id, prior AS score FROM priors"
)

TRUSTRANK_RANDOM_PRIORS = build_query(
    WEB_GRAPH, RANDOM_PRIORS, trustrank_cte(100), select="FROM trusts"
)

TRUSTRANK_GIVEN_PRIORS = build_query(
    WEB_GRAPH, STORED_PRIORS, trustrank_cte(100), select="FROM trusts"
)

TRUSTRANK_FROM_REVIEWS = build_query(
    WEB_GRAPH,
    VERDICTS,
    _seeded_pagerank_cte("trusted"),
    select="SELECT id, is_seed AS trusted, score AS trust FROM spread JOIN restarts USING (id)",
)

DISTRUST_RANK = build_query(
    REVERSED_WEB_GRAPH,
    VERDICTS,
    _seeded_pagerank_cte("spam"),
    select="SELECT id, score AS distrust FROM spread",
)

SPAM_MASS = build_query(
    WEB_GRAPH,
    VERDICTS,
    ranks(10),
    "bases AS MATERIALIZED (SELECT id, if(id IN (FROM trusted), 0, 0.15e0) AS base FROM vertices)",
    recurrence_cte(
        "outside",
        "untrusted_rank",
        "base",
        "base + 0.85e0 * coalesce(inflow, 0)",
        10,
        "bases",
    ),
    select="SELECT *, untrusted_rank / rank AS spam_mass FROM ranks JOIN outside USING (id)",
)

REVIEW_CANDIDATES = build_query(
    REVERSED_WEB_GRAPH,
    ranks(10),
    select="""
SELECT id, rank AS score FROM ranks ANTI JOIN page_reviews USING (id)
ORDER BY score DESC, id LIMIT 100""",
)

HITS_SCORES = build_query(
    WEB_GRAPH,
    PAGE_NAMES,
    square_root_hits_cte(9),
    select="SELECT id, name, authority, hub FROM roots LEFT JOIN names USING (id)",
)

HITS_MUTUAL = build_query(
    WEB_GRAPH,
    "members AS (SELECT '' AS topic, id FROM vertices)",
    "links AS MATERIALIZED (SELECT '' AS topic, src, dst FROM edges)",
    _mutual_hits_cte(20),
    select="SELECT id, authority, hub FROM mutual",
)

TOPIC_HITS = build_query(
    SIMPLE_LINKS,
    """
members AS MATERIALIZED (
    SELECT DISTINCT topic, unnest([src, dst]) AS id
    FROM edges JOIN topic_roots r ON r.id IN (src, dst)),
links AS MATERIALIZED (
    SELECT s.topic, src, dst
    FROM edges JOIN members s ON s.id = src JOIN members d ON d.id = dst AND d.topic = s.topic)""",
    _mutual_hits_cte(10),
    select="FROM mutual",
)

SALSA_SCORES = build_query(
    SIMPLE_GRAPH,
    """
steps(i, id, authority, hub) AS (
    SELECT 0, id, if(in_degree > 0, 1 / count_if(in_degree > 0) OVER (), 0), 0e0 FROM degrees
    UNION ALL (
        WITH hubs AS (
            SELECT src AS id, sum(authority / in_degree) AS h
            FROM steps s JOIN degrees USING (id) JOIN edges ON dst = s.id GROUP BY src),
        authorities AS (
            SELECT dst AS id, sum(h / out_degree) AS a
            FROM hubs s JOIN degrees USING (id) JOIN edges ON src = s.id GROUP BY dst)
        SELECT i + 1, id, coalesce(a, 0), coalesce(h, 0)
        FROM steps LEFT JOIN authorities USING (id) LEFT JOIN hubs USING (id)
        WHERE i < 10))""",
    select="SELECT id, authority, hub FROM steps WHERE i = 10",
)

PAGE_SCORE_TABLE = build_query(
    WEB_GRAPH,
    STORED_PRIORS,
    ranks(10),
    trustrank_cte(10),
    square_root_hits_cte(9),
    select="FROM ranks JOIN trusts USING (id) JOIN roots USING (id)",
)

PAGERANK_RESUME_AFTER_STOP = build_query(WEB_GRAPH, ranks(30), select="FROM ranks")
