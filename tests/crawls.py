"""Small crawl datasets for tests. All pages, names and malformed lines are synthetic."""

import random
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from linkrank.sources.crawl import SCHEMAS

ARROW_TYPES = {
    "long": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

START_TIME = datetime(2024, 3, 4, tzinfo=timezone.utc)
LOWEST, HIGHEST = -(2**63), 2**63 - 1
PORTAL, DIRECTORY = 0, 1

# Low enough that the PORTAL and DIRECTORY keys in the "tricky" crawl get salted.
TRICKY_HOT_KEY_ROWS = "25"

EDGE_CASE_NAMES = [
    None,
    "",
    " http://padded.example/",
    "HTTPS://Upper.Example:8080/x",
    "http://",
    "http://query.example?to=/x",
    "http://tab\tin.example/",
    "http://line\nbreak.example#x",
    "ftp://other.example/",
    'it\'s "quoted" \\ too ',
    "http://ÜBER.example/\U0001f600",
    "x" * 5000,
]

EDGE_CASE_EDGE_LIST_LINES = [
    "# from\tto",
    "",
    "1 2",
    "3",
    "3\t",
    "\t3",
    " 4\t5",
    "4\t5 ",
    "4.0\t5",
    '"4"\t5',
    "+4\t-005",
    "4\t5\tfurther\tfields",
    "٤\t5",
    "+\t5",
    f"{HIGHEST}\t{LOWEST}",
    f"{HIGHEST + 1}\t1",
    f"{'0' * 30}7\t7",
]

EDGE_CASE_TAGGED_LINES = [
    "# comment",
    "",
    "n",
    "e",
    "n ",
    "n 3",
    "n 3   ",
    "nX7 a  b",
    "n\U0001f600007 second name",
    "n 8  leading",
    'n 9 it\'s "quoted" \\ é\t',
    "node 1 a",
    "N 1 a",
    " n 1 a",
    f"n {HIGHEST} highest",
    f"n {HIGHEST + 1} too high",
    "e 1",
    "e 1  2",
    "e 1\t2",
    "edge 1 2",
    "e +07 -0 ignored",
    "e 7 7 ",
    f"e {HIGHEST} 999",
]


def make_arrow_table(ddl: str, rows: Iterable[tuple]) -> pa.Table:
    """Rows under a schema such as ``"id long, name string"``."""
    fields = (column.split() for column in ddl.split(","))
    schema = pa.schema(
        [(column, ARROW_TYPES[type_name]) for column, type_name in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_crawl(path: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each crawl table as Parquet; tables missing from ``tables`` are written empty."""
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(ddl, tables.get(name, [])), path / f"{name}.parquet"
        )
    return str(path)


def plain_tables(edges: list[tuple[int, int]]) -> dict[str, list[tuple]]:
    """Build a crawl with pages 0 to 2 and the given edges, for testing degenerate graphs."""
    return {
        "web_links": [(*edge, "link") for edge in edges],
        "web_pages": [(page, f"http://site{page}.example/") for page in range(3)],
        "page_reviews": [(1, 1, "good", START_TIME), (2, 2, "spam", START_TIME)],
        "topic_roots": [("a", 2)],
        "link_events": [(1, None, 1, "add", START_TIME, START_TIME)],
        "edge_list_lines": _split_into_files(
            ["# no edge"] + [f"{src}\t{dst}" for src, dst in edges]
        ),
        "tagged_lines": _split_into_files(
            ["n 2 two"] + [f"e {src} {dst}" for src, dst in edges]
        ),
    }


def tricky_tables() -> dict[str, list[tuple]]:
    """Build a crawl with hot keys, extreme ids, nulls, duplicates, cycles, chains and bad lines."""
    rng = random.Random(7)
    edges = _tricky_edges(rng)
    ids = sorted({endpoint for edge in edges for endpoint in edge})
    pages = [(i, f"http://site{max(i % 9, 2)}.example/{i}") for i in ids if i % 11]
    pages += [(rng.choice(ids), name) for name in EDGE_CASE_NAMES]
    pages += list(enumerate(EDGE_CASE_NAMES, 900)) + pages[:5]
    scores = [None, float("nan"), -0.1, 0.0, 1.0, float("inf")] + [
        rng.random() for _ in range(90)
    ]
    verdicts = ["good", "good", "good", "spam", "unsure", "GOOD", None]
    updates = [
        (
            n,
            rng.choice(ids[:20] + [950, 951]),
            rng.choice(EDGE_CASE_NAMES),
            n % 4 == 0,
            timestamp_at(hours=n % 3),
        )
        for n in range(60)
    ]
    tagged = [f"e {src} {dst}" for src, dst in edges] + [
        f"n {i} page {i}" for i in ids if i % 7
    ]
    return {
        "web_links": [(*edge, rng.choice(["link", "other", None])) for edge in edges]
        + [(None, 800, "link"), (801, None, None), (None, None, "link")],
        "web_pages": pages,
        "trust_priors": [(rng.choice(ids + [990]), score) for score in scores * 2],
        "link_events": _tricky_events(rng, edges),
        "page_updates": updates + updates[:7],
        "page_reviews": [
            (n, rng.choice(ids + [991]), rng.choice(verdicts), START_TIME)
            for n in range(90)
        ],
        "topic_roots": [("a", PORTAL)] * 2
        + [("a", 5), ("A", 5), ("b", 200), ("lost", 992)],
        "edge_list_lines": _split_into_files(
            [f"{src}\t{dst}" for src, dst in edges] + EDGE_CASE_EDGE_LIST_LINES * 2
        ),
        "tagged_lines": _split_into_files(tagged + EDGE_CASE_TAGGED_LINES * 2),
        "store_nodes": [
            ("2", "page 2 ", "Page"),
            ("2", "page 2", "Page"),
            ("14", "", "Page"),
        ],
        "store_links": [("2", "14", "LINK"), ("14", "14", "LINK")],
    }


def _tricky_edges(rng: random.Random) -> list[tuple[int, int]]:
    edges = [(rng.randrange(2, 50), rng.randrange(2, 70)) for _ in range(150)]
    edges += (
        [(page, PORTAL) for page in range(2, 60)]
        + [(5, PORTAL)] * 150
        + [(PORTAL, DIRECTORY)]
    )
    edges += [
        (hub, page) for hub in (DIRECTORY, 90, 91) for page in range(2 + hub % 7, 80)
    ]
    edges += [(mirror, page) for mirror in range(92, 96) for page in range(20, 27)]
    chain_out = [3, *range(100, 113)]
    chain_in = [*range(132, 120, -1), 4]
    sink_cycle = [6, *range(200, 205), 200]
    isolated_cycle = [LOWEST, -5, HIGHEST, LOWEST]
    tendril = [125, 300, 301, 300]
    self_loops = [[400, 400], [7, 7, 7], [8, 401, 401]]
    for path in (chain_out, chain_in, sink_cycle, isolated_cycle, tendril, *self_loops):
        edges += pairwise(path)
    return edges


def _tricky_events(rng: random.Random, edges: list[tuple[int, int]]) -> list[tuple]:
    event_types = ["add"] * 6 + ["remove"] * 3 + ["ADD", "probe", None]
    endpoints = [None, *range(12), 700, 701]
    links = [
        (rng.choice(endpoints), rng.choice(endpoints)) for _ in range(250)
    ] + rng.sample(edges, 120)
    payloads = [
        (*link, rng.choice(event_types), timestamp_at(hours=6 * rng.randrange(30)))
        for link in links
    ]
    payloads += [
        (src, 702, "add", timestamp_at(minutes=3 * (src % 25)))
        for src in range(660, 720)
    ]
    payloads += [
        (710, 711, "add", timestamp_at(hours=5)),
        (711, 710, "add", timestamp_at(hours=29)),
        (712, 713, "add", timestamp_at(hours=5)),
        (713, 712, "add", timestamp_at(hours=29, microseconds=1)),
    ]
    delays = [
        timedelta(seconds=seconds) for seconds in (0, 3600, 3600.000001, 9 * 86400)
    ]
    events = [
        (n, *payload, payload[-1] + rng.choice(delays))
        for n, payload in enumerate(payloads)
    ]
    return events + rng.sample(events, 30) + events[-1:] * 100


def _split_into_files(lines: list[str]) -> list[tuple[str, int, str]]:
    return [(f"part-{n // 200}.txt", n % 200 + 1, line) for n, line in enumerate(lines)]


def timestamp_at(**offset: float) -> datetime:
    return START_TIME + timedelta(**offset)
