"""Common table expressions shared by the DuckDB statements in the ``*_sql`` modules."""


def build_query(*ctes: str, select: str) -> str:
    """Build a query from common table expressions and a final ``select``."""
    return f"WITH RECURSIVE {','.join(ctes)}\n{select}"


WEB_EDGES = """
edges AS MATERIALIZED (SELECT * FROM web_links WHERE src IS NOT NULL AND dst IS NOT NULL)"""

SIMPLE_LINKS = """
edges AS MATERIALIZED (SELECT DISTINCT src, dst FROM web_links WHERE src <> dst)"""

ENDPOINT_VERTICES = """
vertices AS MATERIALIZED (SELECT src AS id FROM edges UNION SELECT dst FROM edges)"""

PAGE_AND_ENDPOINT_VERTICES = """
vertices AS MATERIALIZED (
    SELECT src AS id FROM edges UNION SELECT dst FROM edges UNION SELECT id FROM web_pages)"""

DEGREES = """
degrees AS MATERIALIZED (
    SELECT id, coalesce(o.n, 0) AS out_degree, coalesce(i.n, 0) AS in_degree
    FROM vertices
    LEFT JOIN (SELECT src AS id, count(*) AS n FROM edges GROUP BY src) o USING (id)
    LEFT JOIN (SELECT dst AS id, count(*) AS n FROM edges GROUP BY dst) i USING (id))"""

WEB_GRAPH = f"{WEB_EDGES},{PAGE_AND_ENDPOINT_VERTICES},{DEGREES}"
LINK_GRAPH = f"{WEB_EDGES},{ENDPOINT_VERTICES},{DEGREES}"
SIMPLE_GRAPH = f"{SIMPLE_LINKS},{ENDPOINT_VERTICES},{DEGREES}"
REVERSED_WEB_GRAPH = f"""
edges AS MATERIALIZED (
    SELECT l.dst AS src, l.src AS dst FROM web_links l
    WHERE l.src IS NOT NULL AND l.dst IS NOT NULL),{PAGE_AND_ENDPOINT_VERTICES},{DEGREES}"""

PAGE_NAMES = """
names AS (SELECT id, min(name) AS name FROM web_pages GROUP BY id)"""

PAGE_HOSTS = """
hosts AS MATERIALIZED (
    SELECT id, lower(regexp_extract(min(name), '^[hH][tT][tT][pP][sS]?://([^ /:?#]*)', 1)) AS host
    FROM web_pages GROUP BY id HAVING host <> '')"""

STORED_PRIORS = """
priors AS MATERIALIZED (
    SELECT id, coalesce(max(score), 0) AS prior, count(score) = 0 AS defaulted
    FROM vertices LEFT JOIN (FROM trust_priors WHERE score >= 0 AND score < 1) USING (id)
    GROUP BY id)"""

RANDOM_PRIORS = """
priors AS MATERIALIZED (
    SELECT id, ('0x' || substr(md5('42:' || id), 1, 13))::BIGINT / pow(2, 52) AS prior
    FROM vertices)"""

VERDICTS = """
spam AS (SELECT DISTINCT id FROM page_reviews WHERE verdict = 'spam'),
trusted AS (SELECT id FROM page_reviews WHERE verdict = 'good' EXCEPT SELECT id FROM spam)"""

LINK_STATES = """
changes AS (
    SELECT DISTINCT * FROM link_events
    WHERE src IS NOT NULL AND dst IS NOT NULL AND kind IN ('add', 'remove')),
additions AS (FROM changes WHERE kind = 'add'),
states AS (
    SELECT src, dst, kind = 'add' AS live, seen_at AS changed_at,
           count(*) OVER (PARTITION BY src, dst) AS n_events
    FROM changes
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY seen_at DESC, event_id DESC) = 1)"""

UPDATED_EDGES = f"""{LINK_STATES},
edges AS MATERIALIZED (
    SELECT src, dst FROM web_links ANTI JOIN (FROM states WHERE NOT live) USING (src, dst)
    WHERE src IS NOT NULL AND dst IS NOT NULL
    UNION ALL
    SELECT src, dst FROM states ANTI JOIN web_links USING (src, dst) WHERE live)"""

IN_DEGREE_HISTOGRAM = """
histogram AS (
    SELECT in_degree, count(*) AS n_vertices,
           log10(in_degree) AS log_degree, log10(count(*)) AS log_count
    FROM (SELECT count(*) AS in_degree FROM edges GROUP BY dst) GROUP BY in_degree)"""


def _parse_id_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


EDGE_LIST_LINES = f"""
list_lines AS MATERIALIZED (
    SELECT file_name, line_no, {_parse_id_sql("fields[1]")} AS src, {_parse_id_sql("fields[2]")} AS dst,
           CASE WHEN src IS NULL OR dst IS NULL THEN 'malformed' ELSE 'edge' END AS status
    FROM (SELECT *, string_split(line, chr(9)) AS fields FROM edge_list_lines))"""

EDGE_LIST_GRAPH = f"""{EDGE_LIST_LINES},
edges AS MATERIALIZED (SELECT src, dst FROM list_lines WHERE status = 'edge'),
{ENDPOINT_VERTICES},{DEGREES}"""

TAGGED_GRAPH = f"""
tag_lines AS MATERIALIZED (
    SELECT file_name, line_no, {_parse_id_sql("tokens[1]")} AS first_id, {_parse_id_sql("tokens[2]")} AS second_id,
           CASE WHEN len(tokens) > 1 THEN array_to_string(tokens[2:], ' ') || ' ' ELSE '' END
               AS name,
           CASE WHEN left(line, 1) NOT IN ('n', 'e') THEN 'skipped'
                WHEN first_id IS NULL THEN 'malformed'
                WHEN left(line, 1) = 'n' THEN 'vertex'
                WHEN second_id IS NULL THEN 'malformed'
                ELSE 'edge' END AS status
    FROM (SELECT *, string_split(rtrim(substr(line, 3), ' '), ' ') AS tokens FROM tagged_lines)),
declared AS (SELECT first_id AS id, name FROM tag_lines WHERE status = 'vertex'),
names AS (SELECT id, min(name) AS name FROM declared GROUP BY id),
edges AS MATERIALIZED (
    SELECT first_id AS src, second_id AS dst FROM tag_lines WHERE status = 'edge'),
vertices AS MATERIALIZED (
    SELECT src AS id FROM edges UNION SELECT dst FROM edges UNION SELECT id FROM declared),
{DEGREES}"""


def recurrence_cte(
    name: str,
    column: str,
    initial_expr: str,
    update_expr: str,
    n: int,
    vertex_table: str,
) -> str:
    """Build the CTE ``name(id, column)`` with vertex values after ``n`` synchronous updates.

    Both expressions can reference the columns of ``vertex_table``. ``update_expr`` can also
    reference the vertex's ``previous`` value and its ``inflow``, which is null without in-edges.
    """
    return f"""
{name}_steps(i, id, x) AS (
    SELECT 0, id, ({initial_expr})::DOUBLE FROM {vertex_table}
    UNION ALL
    SELECT i + 1, id, {update_expr}
    FROM (SELECT i, id, x AS previous FROM {name}_steps WHERE i < {n})
    JOIN {vertex_table} USING (id)
    LEFT JOIN (
        SELECT dst AS id, sum(x * (1e0 / out_degree)) AS inflow
        FROM {name}_steps s JOIN degrees USING (id) JOIN edges ON src = s.id GROUP BY dst
    ) USING (id)),
{name} AS MATERIALIZED (SELECT id, x AS {column} FROM {name}_steps WHERE i = {n})"""


def ranks(n: int, reset_prob: str = "0.15e0", name: str = "ranks") -> str:
    """Build the CTE ``name(id, rank)`` with PageRank scores after ``n`` iterations."""
    update_expr = f"{reset_prob} + (1 - {reset_prob}) * coalesce(inflow, 0)"
    return recurrence_cte(name, "rank", reset_prob, update_expr, n, "vertices")


def trustrank_cte(n: int) -> str:
    """Build the CTE ``trusts(id, trust)`` for ``n`` TrustRank iterations over ``priors``."""
    update_expr = "coalesce(0.85e0 * inflow, previous) + 0.15e0 * prior"
    return recurrence_cte("trusts", "trust", "0.15e0", update_expr, n, "priors")


def square_root_hits_cte(n: int) -> str:
    """Build the CTE ``roots(id, authority, hub)`` for ``n`` square-root HITS iterations."""
    return f"""
root_steps(i, id, authority, hub) AS (
    SELECT 0, id, 1e0, 1e0 FROM vertices
    UNION ALL
    SELECT i + 1, id,
           sqrt(coalesce(a, 1) / ((SELECT count(*) FROM edges) + i + 1)),
           sqrt(coalesce(h, 1) / ((SELECT count(*) FROM edges) + i + 1))
    FROM root_steps
    LEFT JOIN (SELECT src AS id, sum(authority) AS a
               FROM edges JOIN root_steps s ON s.id = dst GROUP BY src) USING (id)
    LEFT JOIN (SELECT dst AS id, sum(hub) AS h
               FROM edges JOIN root_steps s ON s.id = src GROUP BY dst) USING (id)
    WHERE i < {n}),
roots AS MATERIALIZED (SELECT id, authority, hub FROM root_steps WHERE i = {n})"""


def buckets(table: str, column: str, width: str) -> str:
    """Build the final SELECT of a score histogram."""
    return f"""
SELECT round(bucket / {width})::BIGINT AS bucket_no, bucket,
       count(*) / (SELECT count(*) FROM {table}) AS fraction
FROM (SELECT {column} - {column} % {width} AS bucket FROM {table}) GROUP BY bucket"""


TOP_TEN = """
SELECT id, rank, row_number() OVER (ORDER BY rank DESC, id)::INT AS position
FROM ranks QUALIFY position <= 10"""

AUTHORITY_RANKING = """
SELECT id, name, authority, hub, row_number() OVER (ORDER BY authority DESC, id) AS position
FROM roots LEFT JOIN names USING (id)"""
