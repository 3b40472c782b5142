"""DuckDB SQL equivalents of the ``structure`` queries that need no graph traversal."""

from linkrank.plans.common_sql import SIMPLE_GRAPH, SIMPLE_LINKS, build_query

LINK_RECIPROCITY = build_query(
    SIMPLE_LINKS,
    select="""
SELECT e.src AS id, count(*) AS n_targets, count(back.src) AS n_mutual,
       n_mutual / n_targets AS reciprocity
FROM edges e LEFT JOIN edges back ON back.src = e.dst AND back.dst = e.src GROUP BY e.src""",
)

LINK_CLUSTERING = build_query(
    SIMPLE_LINKS,
    """
neighbors(id, other) AS MATERIALIZED (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
closed AS (
    SELECT a.id, count(*) AS n
    FROM neighbors a JOIN neighbors b ON b.id = a.id AND a.other < b.other
    JOIN neighbors c ON c.id = a.other AND c.other = b.other GROUP BY a.id)""",
    select="""
SELECT id, count(*) AS n_neighbors, coalesce(any_value(n), 0) AS n_triangles,
       if(n_neighbors > 1, 2 * n_triangles / (n_neighbors * (n_neighbors - 1)), 0) AS clustering
FROM neighbors LEFT JOIN closed USING (id) GROUP BY id""",
)

COCITED_PAGES = build_query(
    SIMPLE_LINKS,
    """
related AS (
    SELECT a.dst AS id, b.dst AS related_id, count(*) AS shared_sources
    FROM edges a JOIN edges b ON a.src = b.src AND a.dst <> b.dst
    GROUP BY ALL HAVING shared_sources >= 2)""",
    select="""
SELECT *,
       row_number() OVER (PARTITION BY id ORDER BY shared_sources DESC, related_id)::INT AS position
FROM related QUALIFY position <= 5""",
)

APPROX_SIMILAR_LINK_SETS = build_query(
    SIMPLE_GRAPH,
    """
compared AS MATERIALIZED (
    SELECT src, dst, out_degree AS n FROM edges JOIN degrees ON id = src WHERE out_degree >= 5)""",
    select="""
SELECT a.src AS low_id, b.src AS high_id, count(*) / (a.n + b.n - count(*)) AS similarity
FROM compared a JOIN compared b ON a.dst = b.dst AND a.src < b.src
GROUP BY a.src, b.src, a.n, b.n HAVING similarity >= 0.8e0""",
)

MIRROR_GROUPS = build_query(
    SIMPLE_LINKS,
    """
link_sets AS (
    SELECT src AS id, list(dst ORDER BY dst) AS targets FROM edges
    GROUP BY src HAVING count(*) >= 5)""",
    select="""
SELECT id, min(id) OVER same AS leader, count(*) OVER same AS group_size, len(targets) AS n_targets
FROM link_sets WINDOW same AS (PARTITION BY targets) QUALIFY group_size > 1""",
)
