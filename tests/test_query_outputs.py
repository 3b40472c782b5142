"""Tests for the tables and reports that built-in queries write to their ``out`` directory."""

from linkrank.plans import common_sql, rankings, structure, text_files
from linkrank.sources.reports import METRICS_SCHEMA, read_report
from linkrank.sources.snapshots import SnapshotTable
from tests.brute_force import select
from tests.comparison import assert_rows_equal, collect_by_id, collect_tuples
from tests.crawls import plain_tables, write_crawl


def test_report_job_appends_histogram_and_quarantines_malformed_lines(
    spark, crawl_folder, tmp_path
):
    data_dir = crawl_folder("tricky")
    result_dfs = [
        text_files.hits_report_job(spark, data_dir, str(tmp_path)) for _ in range(2)
    ]
    report_df = read_report(
        spark, str(tmp_path / "report"), "bucket double, fraction double"
    )
    assert_rows_equal(
        report_df,
        [row for df in result_dfs for row in collect_tuples(df.drop("bucket_no"))],
    )

    sql = """SELECT line FROM edge_list_lines JOIN list_lines USING (file_name, line_no)
             WHERE status = 'malformed'"""
    quarantine_df = SnapshotTable(spark, str(tmp_path / "quarantine")).read()
    assert_rows_equal(
        quarantine_df.select("line"), select(data_dir, common_sql.EDGE_LIST_LINES, sql)
    )


def test_rerun_overwrites_score_table(spark, crawl_folder, tmp_path):
    for crawl_name in ("ring", "loop"):
        rankings.page_score_table(spark, crawl_folder(crawl_name), str(tmp_path))
    assert collect_by_id(
        SnapshotTable(spark, str(tmp_path / "scores")).read(), "rank"
    ).keys() == {0, 1, 2}


def test_pruning_publishes_remaining_edges(spark, tmp_path):
    data_dir = write_crawl(tmp_path, plain_tables([(1, 2), (2, 2), (2, 2), (2, 3)]))
    structure.prune_dead_ends(spark, data_dir, str(tmp_path))
    edges_df = SnapshotTable(spark, str(tmp_path / "edges")).read()
    assert_rows_equal(edges_df, [(1, 2, "link"), (2, 2, "link"), (2, 2, "link")])


def test_scoring_job_prints_and_records_elapsed_time(spark, tmp_path, capsys):
    data_dir = write_crawl(tmp_path, {"edge_list_lines": [("links.tsv", 1, "1\t2")]})
    text_files.edge_list_pagerank_job(spark, data_dir, str(tmp_path))
    ((metric, seconds),) = collect_tuples(
        read_report(spark, str(tmp_path / "timings"), METRICS_SCHEMA)
    )
    assert metric == "pagerank_seconds"
    assert f"pagerank took {seconds:.3f} s" in capsys.readouterr().err


def test_merge_quarantines_malformed_lines_with_source_file_name(spark, tmp_path):
    # The second line is intentionally malformed.
    data_dir = write_crawl(
        tmp_path, {"tagged_lines": [("g.txt", 1, "n 1"), ("g.txt", 2, "n x")]}
    )
    text_files.merge_store_nodes(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        SnapshotTable(spark, str(tmp_path / "quarantine")).read(), [("g.txt", "n x")]
    )
