"""Tests for CLI commands, run against the test SparkSession."""

import pytest

from linkrank import cli
from linkrank.scratch import scratch_scope
from linkrank.sources.graph_store import GraphStore
from linkrank.sources.reports import read_report
from linkrank.sources.snapshots import SnapshotTable
from linkrank.streaming.ingest import EdgeListIngest
from tests.comparison import assert_rows_equal
from tests.crawls import write_crawl


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a command on a single-file directory and returns the output path."""

    def run_command(command, content, *options):
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / "graph.txt").write_text(content)
        argv = [*command.split(), str(tmp_path / "in"), str(tmp_path / "out"), *options]
        args = cli.build_parser().parse_args(argv)
        args.run(spark, args)
        return args.output

    return run_command


def test_score_publishes_ranks_and_prints_elapsed_time(spark, run, capsys):
    output_dir = run(
        "score pagerank", "1\t2\n", "--iterations", "1", "--reset-prob", "0.5"
    )
    assert_rows_equal(SnapshotTable(spark, output_dir).read(), [(1, 0.5), (2, 0.75)])
    assert "pagerank took" in capsys.readouterr().err


def test_report_appends(spark, run):
    for _ in range(2):
        output_dir = run(
            "report in-degrees", "# links\n1 2\n", "--comment", "#", "--separator", " "
        )
    assert_rows_equal(
        read_report(spark, output_dir, "x double, y double"), [(0.0, 0.0)] * 2
    )


def test_load_export_and_audit_tagged_files(spark, run):
    content = "n 1 one\ne 1 1\ne 1 2\n"
    output_dir = run("load", content, "--format", "tagged")
    assert_rows_equal(
        SnapshotTable(spark, f"{output_dir}/vertices").read(), [(1, "one "), (2, None)]
    )
    assert_rows_equal(
        GraphStore(spark, run("export", content)).links(), [("1", "1", "LINK")]
    )
    summary_df = SnapshotTable(
        spark, run("audit", content, "--format", "tagged") + "/summary"
    ).read()
    assert_rows_equal(
        summary_df.drop("format", "file_name"), [("vertex", 1, 1), ("edge", 2, 2)]
    )


def test_compact_lists_superseded_segments(spark, tmp_path, capsys):
    store = GraphStore(spark, str(tmp_path))
    for page in (1, 2):
        store.restore(
            spark.createDataFrame([(str(page), "", "Page")], store.nodes().schema)
        )
    args = cli.build_parser().parse_args(["compact", store.path])
    args.run(spark, args)
    assert len(capsys.readouterr().out.splitlines()) == 2
    assert_rows_equal(store.nodes().select("id"), [("1",), ("2",)])


def test_stream_stops_after_processing_available_input(spark, run):
    output_dir = run("stream edge-lists", "1\t2\n")
    assert_rows_equal(EdgeListIngest(spark, output_dir).result(), [(1, 2, "link")])


def test_query_writes_result_and_auxiliary_tables(spark, crawl_folder, tmp_path):
    argv = ["query", "upsert_pages", crawl_folder("tricky"), str(tmp_path)]
    args = cli.build_parser().parse_args(argv)
    args.run(spark, args)
    result_df, pages_df = (
        SnapshotTable(spark, str(tmp_path / name)).read()
        for name in ("result", "pages")
    )
    assert (
        pages_df.columns == ["id", "name"] and pages_df.count() == result_df.count() > 0
    )


def test_stream_query_is_idempotent_and_preserves_quarantine(spark, tmp_path):
    # The second line is intentionally malformed.
    lines = [("a b.tsv", 1, "1\t2"), ("a b.tsv", 2, "oops"), ("c.tsv", 1, "1\t2")]
    data_dir = write_crawl(tmp_path, {"edge_list_lines": lines})
    output_dir = tmp_path / "out"
    args = cli.build_parser().parse_args(
        ["query", "stream_edge_list_ingest", data_dir, str(output_dir)]
    )
    for _ in range(2):
        with scratch_scope(spark):
            args.run(spark, args)
        assert_rows_equal(
            SnapshotTable(spark, f"{output_dir}/result").read(), [(1, 2, 2)]
        )
        assert_rows_equal(
            EdgeListIngest(spark, f"{output_dir}/stream").quarantine.read(),
            [("a b.tsv", "oops")],
        )


def test_rejects_invalid_job_options(run):
    with pytest.raises(cli.UsageError, match="--iteration-limit"):
        run("score hits", "1\t2\n", "--iterations", "3")
    with pytest.raises(cli.UsageError, match="--crawl"):
        run("stream pagerank", "")
