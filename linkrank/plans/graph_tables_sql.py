"""DuckDB SQL equivalents of the queries in ``graph_tables``."""

from linkrank.plans.common_sql import (
    UPDATED_EDGES,
    IN_DEGREE_HISTOGRAM,
    LINK_GRAPH,
    LINK_STATES,
    PAGE_HOSTS,
    PAGE_NAMES,
    STORED_PRIORS,
    WEB_EDGES,
    WEB_GRAPH,
    build_query,
)

_LAST_UPDATE = "QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) = 1"

_DEGREE_COUNTS = """
counts AS (
    SELECT 'in' AS direction, in_degree AS degree, count(*) AS n_vertices FROM degrees GROUP BY ALL
    UNION ALL SELECT 'out', out_degree, count(*) FROM degrees GROUP BY ALL)"""

GRAPH_FROM_TABLES = build_query(
    WEB_GRAPH,
    PAGE_NAMES,
    select="""
SELECT id, name, names.id IS NOT NULL AS declared FROM vertices LEFT JOIN names USING (id)""",
)

GRAPH_FROM_EDGES = build_query(
    LINK_GRAPH, select="SELECT id, 'defaultProperty' AS name FROM vertices"
)

MAP_VERTEX_HOSTS = build_query(
    WEB_GRAPH, PAGE_HOSTS, select="FROM vertices LEFT JOIN hosts USING (id)"
)

MAP_EDGE_LABELS = build_query(
    WEB_EDGES,
    select="SELECT src, dst, if(src = dst, 'self', coalesce(label, 'link')) AS label FROM edges",
)

TRANSITION_WEIGHTS = build_query(
    WEB_EDGES,
    select="SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS weight FROM edges",
)

ATTACH_TRUST_PRIORS = build_query(WEB_GRAPH, STORED_PRIORS, select="FROM priors")

UPDATE_VERTEX_NAMES = build_query(
    WEB_GRAPH,
    PAGE_NAMES,
    f"renames AS (FROM page_updates WHERE NOT gone {_LAST_UPDATE})",
    select="""
SELECT id, if(renames.id IS NULL, names.name, renames.name) AS name,
       renames.id IS NOT NULL AS matched
FROM vertices LEFT JOIN names USING (id) LEFT JOIN renames USING (id)""",
)

LINKED_VERTICES = build_query(
    WEB_GRAPH,
    PAGE_NAMES,
    select="SELECT id, name, in_degree FROM degrees LEFT JOIN names USING (id) WHERE in_degree > 0",
)

GRAPH_COUNTS = build_query(
    WEB_GRAPH,
    select="""
SELECT count(*) AS n_vertices,
       (SELECT count(*) FROM edges) AS n_edges,
       (SELECT count(DISTINCT (src, dst)) FROM edges) AS n_pairs,
       (SELECT count(*) FROM edges WHERE src = dst) AS n_self_loops,
       count(*) FILTER (out_degree > 0 AND in_degree = 0) AS n_sources,
       count(*) FILTER (out_degree = 0 AND in_degree > 0) AS n_dangling,
       count(*) FILTER (out_degree = 0 AND in_degree = 0) AS n_isolated,
       (SELECT count(*) FROM web_links WHERE src IS NULL OR dst IS NULL) AS n_dropped_rows
FROM degrees""",
)

OUT_DEGREES = build_query(
    WEB_EDGES, select="SELECT src AS id, count(*) AS out_degree FROM edges GROUP BY src"
)

IN_DEGREES = build_query(
    WEB_EDGES, select="SELECT dst AS id, count(*) AS in_degree FROM edges GROUP BY dst"
)

VERTEX_DEGREES = build_query(WEB_GRAPH, select="FROM degrees")

AGGREGATE_NEIGHBORS = build_query(
    LINK_GRAPH,
    STORED_PRIORS,
    select="""
SELECT id,
       (SELECT coalesce(sum(prior), 0) FROM edges JOIN priors p ON p.id = src WHERE dst = v.id)
           AS in_sum,
       (SELECT coalesce(sum(prior), 0) FROM edges JOIN priors p ON p.id = dst WHERE src = v.id)
           AS out_sum
FROM vertices v""",
)

UPSERT_PAGES = build_query(
    PAGE_NAMES,
    f"latest AS (FROM page_updates {_LAST_UPDATE})",
    select="""
SELECT id, name, 'kept' AS status FROM names ANTI JOIN latest USING (id)
UNION ALL
SELECT id, name, if(id IN (SELECT id FROM names), 'updated', 'inserted') FROM latest
WHERE NOT gone""",
)

APPLY_LINK_EVENTS = build_query(
    UPDATED_EDGES, select="SELECT src, dst, count(*) AS copies FROM edges GROUP BY ALL"
)

EXPORT_NODES = """
SELECT DISTINCT id::VARCHAR AS id, coalesce(name, '') AS title, 'Page' AS label FROM web_pages
QUALIFY name IS NOT NULL OR count(name) OVER (PARTITION BY id) = 0"""

EXPORT_LINKS = """
SELECT DISTINCT l.src::VARCHAR AS src, l.dst::VARCHAR AS dst, 'LINK' AS link_type FROM web_links l
WHERE l.src IN (SELECT id FROM web_pages) AND l.dst IN (SELECT id FROM web_pages)"""

IN_DEGREE_DISTRIBUTION = build_query(
    WEB_EDGES, IN_DEGREE_HISTOGRAM, select="FROM histogram"
)

APPEND_REPORT_RUNS = build_query(
    WEB_EDGES,
    IN_DEGREE_HISTOGRAM,
    select="SELECT log_degree, log_count FROM (FROM histogram UNION ALL FROM histogram)",
)

DEGREE_DISTRIBUTIONS = build_query(
    WEB_GRAPH,
    _DEGREE_COUNTS,
    select="""
SELECT *, sum(n_vertices) OVER (PARTITION BY direction ORDER BY degree DESC)
          / (SELECT count(*) FROM vertices) AS tail_fraction
FROM counts""",
)

DEGREE_POWER_LAW_FIT = build_query(
    LINK_GRAPH,
    _DEGREE_COUNTS,
    select="""
SELECT direction,
       if(count(*) > 1, regr_slope(log10(n_vertices), log10(degree)), NULL) AS slope,
       if(count(*) > 1, regr_intercept(log10(n_vertices), log10(degree)), NULL) AS intercept,
       coalesce(sum(n_vertices) FILTER (degree >= 10), 0)::BIGINT AS n_tail,
       1 + n_tail / sum(n_vertices * ln(degree / 9.5e0)) FILTER (degree >= 10) AS tail_exponent
FROM (VALUES ('in'), ('out')) directions(direction)
LEFT JOIN (FROM counts WHERE degree > 0) USING (direction)
GROUP BY direction""",
)

HOST_GRAPH = build_query(
    WEB_EDGES,
    PAGE_HOSTS,
    select="""
SELECT s.host AS src_host, d.host AS dst_host, count(*) AS n_edges,
       count(DISTINCT src) AS n_src_pages, count(DISTINCT dst) AS n_dst_pages
FROM edges JOIN hosts s ON s.id = src JOIN hosts d ON d.id = dst GROUP BY ALL""",
)

EXACT_HOST_REFERRERS = build_query(
    WEB_EDGES,
    PAGE_HOSTS,
    select="""
SELECT d.host, count(DISTINCT src) AS referrers
FROM edges JOIN hosts d ON d.id = dst LEFT JOIN hosts s ON s.id = src
WHERE s.host IS DISTINCT FROM d.host GROUP BY ALL""",
)

LINK_HISTORY_JOB = build_query(
    WEB_EDGES,
    LINK_STATES,
    """
timeline AS (
    SELECT DISTINCT src, dst, NULL::TIMESTAMPTZ AS seen_at, true AS live FROM edges
    UNION ALL
    SELECT src, dst, seen_at, arg_max(kind, event_id) = 'add' FROM changes GROUP BY ALL),
switches AS (
    FROM timeline
    WINDOW in_time AS (PARTITION BY src, dst ORDER BY seen_at NULLS FIRST)
    QUALIFY live <> lag(live, 1, false) OVER in_time)""",
    select="""
SELECT src, dst, (count_if(live) OVER in_time)::INT AS period_no,
       seen_at AS valid_from, lead(seen_at) OVER in_time AS valid_to
FROM switches
WINDOW in_time AS (PARTITION BY src, dst ORDER BY seen_at NULLS FIRST)
QUALIFY live""",
)
