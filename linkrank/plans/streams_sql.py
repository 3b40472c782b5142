"""DuckDB SQL for the expected output of the ``streams`` queries after all input is processed."""

from linkrank.plans.common_sql import (
    UPDATED_EDGES,
    DEGREES,
    EDGE_LIST_GRAPH,
    IN_DEGREE_HISTOGRAM,
    LINK_STATES,
    PAGE_AND_ENDPOINT_VERTICES,
    TAGGED_GRAPH,
    VERDICTS,
    ranks,
    build_query,
)

STREAM_EDGE_LIST_INGEST = build_query(
    EDGE_LIST_GRAPH,
    select="SELECT src, dst, count(*) AS copies FROM edges GROUP BY ALL",
)

STREAM_GRAPH_EXPORT = build_query(
    TAGGED_GRAPH,
    select="""
SELECT DISTINCT e.src::VARCHAR AS src, e.dst::VARCHAR AS dst,
       if(e.src IN (SELECT id FROM declared) AND e.dst IN (SELECT id FROM declared),
          'stored', 'waiting') AS status
FROM edges e""",
)

STREAM_LINK_STATE = build_query(LINK_STATES, select="FROM states")

STREAM_IN_DEGREE_REPORT = build_query(
    UPDATED_EDGES, IN_DEGREE_HISTOGRAM, select="FROM histogram"
)

STREAM_PAGERANK_REFRESH = build_query(
    UPDATED_EDGES, PAGE_AND_ENDPOINT_VERTICES, DEGREES, ranks(10), select="FROM ranks"
)

STREAM_LINK_CHURN = build_query(
    LINK_STATES,
    select="""
SELECT to_timestamp(floor(epoch(seen_at) / 3600) * 3600) AS hour_start,
       count(*) FILTER (kind = 'add') AS n_added, count(*) FILTER (kind = 'remove') AS n_removed,
       count(*) FILTER (received_at > seen_at + INTERVAL 1 HOUR) AS n_late
FROM changes GROUP BY ALL""",
)

STREAM_LINK_BURSTS = build_query(
    LINK_STATES,
    select="""
SELECT dst, to_timestamp((floor(epoch(seen_at) / 900) - back) * 900) AS window_start,
       count(DISTINCT src) AS n_sources
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM additions WHERE src <> dst)
GROUP BY ALL HAVING n_sources >= 10""",
)

STREAM_LINK_EXCHANGES = build_query(
    LINK_STATES,
    select="""
SELECT a.src AS low_id, a.dst AS high_id, min(greatest(a.seen_at, b.seen_at)) AS exchanged_at
FROM additions a JOIN additions b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst AND abs(epoch_us(a.seen_at) - epoch_us(b.seen_at)) <= 86400000000
GROUP BY ALL""",
)

STREAM_NEW_PAGES = build_query(
    LINK_STATES,
    select="""
SELECT dst AS id, min(seen_at) AS first_seen_at,
       first(src ORDER BY seen_at, event_id) AS first_src, count(DISTINCT src) AS n_sources
FROM additions WHERE dst NOT IN (SELECT id FROM web_pages) GROUP BY dst""",
)

STREAM_TRUST_LEAK_ALERTS = build_query(
    LINK_STATES,
    VERDICTS,
    select="""
SELECT event_id, src, dst, seen_at FROM additions
WHERE src IN (FROM trusted) AND dst IN (FROM spam)""",
)
