"""DuckDB SQL equivalents of the queries in ``rank_reports``."""

from linkrank.plans.common_sql import (
    AUTHORITY_RANKING,
    LINK_GRAPH,
    PAGE_HOSTS,
    PAGE_NAMES,
    RANDOM_PRIORS,
    STORED_PRIORS,
    TOP_TEN,
    WEB_GRAPH,
    buckets,
    ranks,
    square_root_hits_cte,
    build_query,
    trustrank_cte,
)

PAGERANK_DISTRIBUTION = build_query(
    WEB_GRAPH, ranks(100), select=buckets("ranks", "rank", "1e-3")
)

TRUSTRANK_DISTRIBUTION = build_query(
    WEB_GRAPH,
    RANDOM_PRIORS,
    trustrank_cte(100),
    select=buckets("trusts", "trust", "1e-3"),
)

TRUSTRANK_REPORT_JOB = build_query(
    WEB_GRAPH,
    STORED_PRIORS,
    trustrank_cte(100),
    select=buckets("trusts", "trust", "1e-3"),
)

HITS_DISTRIBUTION = build_query(
    WEB_GRAPH, square_root_hits_cte(9), select=buckets("roots", "authority", "1e-7")
)

HITS_RANKING = build_query(
    WEB_GRAPH, PAGE_NAMES, square_root_hits_cte(19), select=AUTHORITY_RANKING
)

PAGERANK_TOP_K = build_query(WEB_GRAPH, ranks(30), select=TOP_TEN)

RANKING_AGREEMENT = build_query(
    WEB_GRAPH,
    ranks(10),
    square_root_hits_cte(9),
    """
scores AS (
    SELECT id, unnest(['authority', 'hub', 'in_degree', 'rank']) AS score,
           unnest([authority, hub, in_degree, rank]) AS x
    FROM ranks JOIN roots USING (id) JOIN degrees USING (id)),
places AS MATERIALIZED (
    SELECT id, score, rank() OVER (PARTITION BY score ORDER BY x)
                      + (count(*) OVER (PARTITION BY score, x) - 1) / 2 AS place
    FROM scores),
labels AS (SELECT unnest(['authority', 'hub', 'in_degree', 'rank']) AS score)""",
    select="""
SELECT l.score AS score_a, r.score AS score_b,
       (SELECT nullif(corr(a.place, b.place), 'NaN') FROM places a JOIN places b USING (id)
        WHERE a.score = l.score AND b.score = r.score) AS spearman
FROM labels l JOIN labels r ON l.score < r.score""",
)

RANK_CONCENTRATION = build_query(
    WEB_GRAPH,
    ranks(10),
    """
running AS (
    SELECT row_number() OVER best AS n_vertices, count(*) OVER () AS n,
           sum(rank) OVER best / sum(rank) OVER () AS rank_share, rank AS min_rank
    FROM ranks WINDOW best AS (ORDER BY rank DESC, id))""",
    select="""
SELECT p::INT AS top_percent, n_vertices, rank_share, min_rank
FROM range(1, 101) percents(p) JOIN running ON n_vertices = (n * p + 99) // 100""",
)

TOP_RANK_CONTRIBUTORS = build_query(
    LINK_GRAPH,
    ranks(10),
    """
passed AS (
    SELECT dst, src, sum(0.85e0 * rank / out_degree) AS contribution
    FROM edges JOIN ranks r ON r.id = src JOIN degrees USING (id) GROUP BY ALL)""",
    select="""
SELECT dst, row_number() OVER (PARTITION BY dst ORDER BY contribution DESC, src)::INT AS position,
       src, contribution
FROM passed QUALIFY position <= 3""",
)

CRAWL_FRONTIER = build_query(
    WEB_GRAPH,
    ranks(10),
    select="""
SELECT id, rank, count(DISTINCT src) AS referrers
FROM ranks ANTI JOIN web_pages USING (id) JOIN edges ON dst = id GROUP BY ALL""",
)

TOP_PAGES_PER_HOST = build_query(
    WEB_GRAPH,
    PAGE_HOSTS,
    ranks(10),
    select="""
SELECT host, row_number() OVER (PARTITION BY host ORDER BY rank DESC, id)::INT AS position,
       id, rank, rank / sum(rank) OVER (PARTITION BY host) AS host_share
FROM hosts JOIN ranks USING (id) QUALIFY position <= 3""",
)
