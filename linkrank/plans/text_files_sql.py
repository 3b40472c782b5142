"""DuckDB SQL equivalents of the ``text_files`` queries."""

from linkrank.plans.common_sql import (
    AUTHORITY_RANKING,
    EDGE_LIST_GRAPH,
    EDGE_LIST_LINES,
    IN_DEGREE_HISTOGRAM,
    PAGE_NAMES,
    RANDOM_PRIORS,
    TAGGED_GRAPH,
    TOP_TEN,
    WEB_GRAPH,
    buckets,
    ranks,
    square_root_hits_cte,
    build_query,
    trustrank_cte,
)

READ_EDGE_LIST = build_query(
    EDGE_LIST_GRAPH, select="SELECT src, dst, 'link' AS label FROM edges"
)

READ_TAGGED_VERTICES = build_query(TAGGED_GRAPH, select="FROM declared")

READ_TAGGED_EDGES = build_query(
    TAGGED_GRAPH, select="SELECT src, dst, 'link' AS label FROM edges"
)

AUDIT_INPUT_LINES = build_query(
    EDGE_LIST_LINES,
    TAGGED_GRAPH,
    select="""
SELECT format, file_name, status, count(*) AS n_lines, min(line_no) AS first_line_no
FROM (SELECT 'edge_list' AS format, file_name, line_no, status FROM list_lines
      UNION ALL SELECT 'tagged', file_name, line_no, status FROM tag_lines)
GROUP BY ALL""",
)

EDGE_LIST_HITS_JOB = build_query(
    EDGE_LIST_GRAPH,
    square_root_hits_cte(99),
    select="SELECT id, 'defaultProperty' AS name, authority, hub FROM roots",
)

EDGE_LIST_PAGERANK_JOB = build_query(EDGE_LIST_GRAPH, ranks(10), select="FROM ranks")

EDGE_LIST_TRUSTRANK_JOB = build_query(
    EDGE_LIST_GRAPH,
    RANDOM_PRIORS,
    trustrank_cte(100),
    select="FROM priors JOIN trusts USING (id)",
)

IN_DEGREE_REPORT_JOB = build_query(
    EDGE_LIST_GRAPH,
    IN_DEGREE_HISTOGRAM,
    select="SELECT * EXCLUDE n_vertices FROM histogram",
)

PAGERANK_REPORT_JOB = build_query(
    EDGE_LIST_GRAPH, ranks(100), select=buckets("ranks", "rank", "1e-3")
)

HITS_REPORT_JOB = build_query(
    EDGE_LIST_GRAPH,
    square_root_hits_cte(9),
    select=buckets("roots", "authority", "1e-7"),
)

PAGERANK_TOP_TEN_JOB = build_query(EDGE_LIST_GRAPH, ranks(30), select=TOP_TEN)

HITS_RANKING_JOB = build_query(
    TAGGED_GRAPH, square_root_hits_cte(19), select=AUTHORITY_RANKING
)

TAGGED_GRAPH_LOAD_JOB = build_query(
    TAGGED_GRAPH,
    select="SELECT id, name, out_degree, in_degree FROM degrees LEFT JOIN names USING (id)",
)

GRAPH_EXPORT_JOB = build_query(
    TAGGED_GRAPH,
    select="""
SELECT 'Page' AS kind, id::VARCHAR AS id, name AS title, NULL::VARCHAR AS dst FROM declared
UNION
SELECT 'LINK', src::VARCHAR, NULL, dst::VARCHAR FROM edges
WHERE src IN (SELECT id FROM declared) AND dst IN (SELECT id FROM declared)""",
)

MERGE_STORE_NODES = build_query(
    TAGGED_GRAPH,
    select="""
SELECT id, title, label, bool_and(offered) AS inserted
FROM (SELECT id, title, label, false AS offered FROM store_nodes
      UNION ALL SELECT id::VARCHAR, name, 'Page', true FROM declared)
GROUP BY ALL""",
)

MERGE_STORE_LINKS = build_query(
    TAGGED_GRAPH,
    "known AS (SELECT id FROM store_nodes UNION SELECT id::VARCHAR FROM declared)",
    select="""
SELECT src, dst,
       CASE WHEN bool_or(was_stored) THEN 'kept'
            WHEN src IN (FROM known) AND dst IN (FROM known) THEN 'inserted'
            ELSE 'rejected' END AS status
FROM (SELECT src, dst, true AS was_stored FROM store_links
      UNION ALL SELECT src::VARCHAR, dst::VARCHAR, false FROM edges)
GROUP BY src, dst""",
)

WRITE_GRAPH_FILES_JOB = build_query(
    WEB_GRAPH,
    PAGE_NAMES,
    "numbers AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS number FROM vertices)",
    select="""
SELECT concat_ws(' ', 'n', number, nullif(translate(name, chr(13) || chr(10), '  '), '')) AS line
FROM numbers LEFT JOIN names USING (id)
UNION ALL
SELECT concat_ws(' ', 'e', s.number, d.number)
FROM edges JOIN numbers s ON s.id = src JOIN numbers d ON d.id = dst""",
)
