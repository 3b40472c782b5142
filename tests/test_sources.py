"""Tests for text formats, reports, snapshots and the graph store. Malformed lines are synthetic."""

import re
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkrank import jobs
from linkrank.session import temporary_settings
from linkrank.sources.audit import audit_lines, read_numbered_lines
from linkrank.sources.graph_store import GraphStore, UnknownNodeError
from linkrank.sources.reports import append_report, read_report
from linkrank.sources.segments import SegmentedTable
from linkrank.sources.snapshots import SnapshotTable
from linkrank.sources.text import (
    MalformedInputError,
    TextInput,
    declared_links,
    declared_pages,
    load_tagged_graph,
    parse_tagged,
    read_edge_list,
)
from tests.comparison import assert_rows_equal, collect_by_id, collect_tuples
from tests.crashes import simulate_uncommitted_write
from tests.graphs import MIXED_EDGES, MIXED_PAGES, make_ids_df, make_mixed_graph, table

MIXED_FILE = """# skipped, as is the blank line
n 1 http://a.example/
n 2 page  two
n 3
n 4 it's
n 5 sink
n 6 alone

e 1 2
e 1 2
e 1 3
e 2 3
e 2 5
e 3 1
e 3 3
e 4 3
e 4 7 ignored
"""

STORED_LINKS = [
    (str(src), str(dst), "LINK") for src, dst in set(MIXED_EDGES) - {(4, 7)}
]


@pytest.fixture
def text_file(tmp_path):
    def write(content: str) -> str:
        path = tmp_path / "input.txt"
        path.write_text(content, encoding="utf-8")
        return path.as_uri()

    return write


def read_report_lines(report_dir: Path) -> list[str]:
    part_files = sorted(report_dir.glob("*/*.csv"))
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


def test_tagged_file_loads_as_graph(spark, text_file):
    graph = load_tagged_graph(spark, TextInput(text_file(MIXED_FILE)))
    assert collect_by_id(graph.vertices, "name") == dict(MIXED_PAGES) | {7: None}
    assert_rows_equal(graph.edges, [(*edge, "link") for edge in MIXED_EDGES])


LINE_FRAGMENTS = [
    " ",
    " ",
    " ",
    "1",
    "07",
    "-",
    "+",
    "9" * 19,
    "\t",
    "é",
    "\U0001f600",
    " ",
    "x",
]
LINES = st.builds(
    lambda tag, fragments: tag + "".join(fragments),
    st.sampled_from(["n ", "e ", "n", "e", "n 5 ", "e 5 ", ""]),
    st.lists(st.sampled_from(LINE_FRAGMENTS), max_size=6),
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(lines=st.lists(LINES, min_size=40, max_size=80))
def test_tagged_parser_matches_reference_implementation(spark, lines):
    def is_valid_id(token):
        return re.fullmatch("[+-]?[0-9]+", token) and -(2**63) <= int(token) < 2**63

    expected_pages, expected_links = [], []
    for line in lines:
        first, *rest = line[2:].rstrip(" ").split(" ")
        if line[:1] == "n" and is_valid_id(first):
            expected_pages.append((int(first), "".join(f"{token} " for token in rest)))
        if line[:1] == "e" and is_valid_id(first) and rest and is_valid_id(rest[0]):
            expected_links.append((int(first), int(rest[0]), "link"))
    parsed = parse_tagged(table(spark, "line string", [(line,) for line in lines]))
    assert_rows_equal(declared_pages(parsed), expected_pages)
    assert_rows_equal(declared_links(parsed), expected_links)


def test_malformed_lines_are_quarantined(spark, text_file, tmp_path):
    malformed = ["# heading", "", "1 2", " 1\t2", "1.0\t2", f"{2**63}\t1"]
    valid = ["1\t2\tmore", f"+007\t{2**63 - 1}"]
    source = TextInput(
        text_file("\n".join(malformed + valid)), quarantine=str(tmp_path / "bad")
    )
    assert_rows_equal(
        read_edge_list(spark, source), [(1, 2, "link"), (7, 2**63 - 1, "link")]
    )
    quarantined = collect_tuples(SnapshotTable(spark, source.quarantine).read())
    assert sorted(line for _, line in quarantined) == sorted(malformed)
    assert all(file_name.endswith("input.txt") for file_name, _ in quarantined)


@pytest.mark.parametrize("with_quarantine", [True, False])
def test_strict_load_error_includes_malformed_line(
    spark, text_file, tmp_path, with_quarantine
):
    options = (
        {"quarantine": str(tmp_path / "bad"), "strict": True} if with_quarantine else {}
    )
    with pytest.raises(MalformedInputError, match="'3 4' in .*input.txt"):
        read_edge_list(spark, TextInput(text_file("1\t2\n3 4\n"), **options))


def test_edge_list_supports_comments_and_custom_separator(spark, text_file):
    source = TextInput(text_file("# from|to\r\n1|2\r\n"), separator="|", comment="#")
    assert_rows_equal(read_edge_list(spark, source), [(1, 2, "link")])


def test_audit_numbers_lines_across_splits(spark, text_file, tmp_path):
    lines = [f"{n}\t{n}" if n % 400 else "broken" for n in range(1, 1001)]
    malformed = SnapshotTable(spark, str(tmp_path / "malformed"))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        numbered = read_numbered_lines(spark, text_file("\n".join(lines)))
    assert_rows_equal(numbered.drop("file_name"), enumerate(lines, 1))
    summary = audit_lines({"edge_list": numbered}, malformed).drop(
        "format", "file_name"
    )
    assert_rows_equal(summary, [("edge", 998, 1), ("malformed", 2, 400)])
    assert_rows_equal(
        malformed.read().select("line_no", "line"), [(400, "broken"), (800, "broken")]
    )


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_append_report_preserves_previous_runs_and_precision(
    spark, tmp_path, file_format
):
    rows = [(' a,"b"\n\\ ', 0.1 + 0.2), ("", 5e-324), (None, 1 / 3)]
    report = table(spark, "name string, score double", rows)
    for _ in range(2):
        append_report(report, str(tmp_path), file_format)
    assert_rows_equal(
        read_report(spark, str(tmp_path), report.schema, file_format), rows * 2
    )


def test_reports_are_headerless_and_sorted(spark, tmp_path):
    graph = make_mixed_graph(spark)
    jobs.report_in_degrees(graph, str(tmp_path / "degrees"))
    assert [line[:3] for line in read_report_lines(tmp_path / "degrees")] == [
        "0.0",
        "0.3",
        "0.6",
    ]
    jobs.report_top_pages(graph, str(tmp_path / "top"), iterations=3, k=6)
    assert [line[0] for line in read_report_lines(tmp_path / "top")] == list("312574")


def test_new_snapshot_can_read_and_replace_previous_version(spark, tmp_path):
    snapshots = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        snapshots.read()
    snapshots.publish(make_ids_df(spark, 1, 2))
    snapshots.publish(snapshots.read().where("id > 1"))
    assert collect_tuples(SnapshotTable(spark, str(tmp_path)).read()) == [(2,)]


def test_retention_preserves_snapshots_from_previous_runs(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path)).publish(make_ids_df(spark, 0))
    reopened = SnapshotTable(spark, str(tmp_path), keep=1)
    for version in (1, 2, 3):
        reopened.publish(make_ids_df(spark, version))
    assert list(reopened.versions()) == [0, 3]


def test_export_resumes_after_interruption_and_is_idempotent(
    spark, text_file, tmp_path
):
    source = TextInput(text_file(MIXED_FILE))
    path = str(tmp_path / "store")
    GraphStore(spark, path).merge_nodes(
        table(spark, "id long, name string", MIXED_PAGES[:4])
    )
    for _ in range(2):
        store = jobs.export_tagged_files(spark, source, path)
        assert_rows_equal(
            store.nodes(), [(str(page), name, "Page") for page, name in MIXED_PAGES]
        )
        assert_rows_equal(store.links(), STORED_LINKS)
        assert_rows_equal(store.rejected_links().read(), [("4", "7")])


@pytest.mark.parametrize("killed_in", [["links"], ["nodes", "links"]])
def test_export_is_exactly_once_after_uncommitted_write(
    spark, text_file, tmp_path, killed_in
):
    source = TextInput(text_file(MIXED_FILE))
    path = tmp_path / "store"
    jobs.export_tagged_files(spark, source, str(path))
    for table_name in killed_in:
        simulate_uncommitted_write(*(path / table_name).iterdir())
    store = jobs.export_tagged_files(spark, source, str(path))
    assert_rows_equal(
        store.nodes(), [(str(page), name, "Page") for page, name in MIXED_PAGES]
    )
    assert_rows_equal(store.links(), STORED_LINKS)


def test_uncommitted_report_is_never_published(spark, tmp_path):
    append_report(make_ids_df(spark, 1, 2), str(tmp_path))
    simulate_uncommitted_write(*tmp_path.iterdir())
    append_report(make_ids_df(spark, 1, 2), str(tmp_path))
    assert_rows_equal(read_report(spark, str(tmp_path), "id long"), [(1,), (2,)])


def test_title_defaults_to_empty_only_when_all_names_are_null(spark, tmp_path):
    store = GraphStore(spark, str(tmp_path))
    for pages in (
        [(1, "a"), (1, None), (2, None), (2, None), (None, None)],
        [(1, None)],
    ):
        store.merge_nodes(table(spark, "id long, name string", pages))
    assert_rows_equal(store.nodes().drop("label"), [("1", "a"), ("2", "")])


def test_bucketed_segments_avoid_shuffle_with_extra_join_keys(spark, tmp_path, plan_of):
    schema = "id long, name string"
    segmented_table = SegmentedTable(spark, str(tmp_path), schema, ["id"], buckets=3)
    pages = table(spark, schema, MIXED_PAGES)
    for predicate in ("id < 3", "id > 3"):
        segmented_table.append(pages.where(predicate))
    with segmented_table.bucketed() as existing:
        missing = pages.join(existing.hint("merge"), ["id", "name"], "left_anti")
        assert plan_of(missing).count("Exchange") == 1
        assert collect_tuples(missing) == [(3, "")]


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(spark, tmp_path):
    segmented_table = SegmentedTable(spark, str(tmp_path), "id long", ["id"], buckets=3)
    assert segmented_table.compact() == []
    for page in (1, 2):
        segmented_table.append(make_ids_df(spark, page))
    original_segments = segmented_table.segments()
    segmented_table.compact()
    simulate_uncommitted_write(*tmp_path.glob("segment-g1-*"))
    assert segmented_table.segments() == original_segments

    assert (
        segmented_table.compact() == original_segments
        and segmented_table.compact() == []
    )
    reopened = SegmentedTable(spark, str(tmp_path), "id long", ["id"])
    reopened.append(make_ids_df(spark, 3))
    assert reopened.buckets == 3 and len(reopened.segments()) == 2
    with reopened.bucketed() as actual:
        assert_rows_equal(actual, [(1,), (2,), (3,)])


def test_graph_files_round_trip(spark, tmp_path):
    jobs.write_graph_files(make_mixed_graph(spark), str(tmp_path))
    id_mapping = collect_by_id(
        SnapshotTable(spark, str(tmp_path / "numbers")).read(), "number"
    )
    assert id_mapping == {page: page - 1 for page in range(1, 8)}
    edges = [(id_mapping[src], id_mapping[dst], "link") for src, dst in MIXED_EDGES]
    assert_rows_equal(
        read_edge_list(spark, TextInput(f"{tmp_path}/edge_list/version-*")), edges
    )
    assert_rows_equal(
        load_tagged_graph(spark, TextInput(f"{tmp_path}/tagged/version-*")).edges, edges
    )


def test_strict_export_fails_before_writing_any_link(spark, text_file, tmp_path):
    path = str(tmp_path / "store")
    with pytest.raises(UnknownNodeError, match="4 -> 7"):
        jobs.export_tagged_files(
            spark, TextInput(text_file(MIXED_FILE), strict=True), path
        )
    assert GraphStore(spark, path).links().isEmpty()
