"""Tests for streaming jobs with mid-batch failures and out-of-order input."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from linkrank.sources.crawl import SCHEMAS
from linkrank.streaming import ingest, live_graph, monitors
from linkrank.streaming.sinks import UpsertTable
from tests.brute_force import SmallGraph
from tests.comparison import assert_rows_equal, collect_tuples
from tests.crashes import simulate_uncommitted_write
from tests.crawls import make_arrow_table, timestamp_at
from tests.graphs import make_ids_df, table

BASE_LINKS = [(1, 2), (1, 2), (3, 2), (3, 4)]


def event(event_id, src, dst, kind, hour, delay_hours=0):
    return (
        event_id,
        src,
        dst,
        kind,
        timestamp_at(hours=hour),
        timestamp_at(hours=hour + delay_hours),
    )


# The second batch has a duplicate event and several late events that predate the first batch.
EVENT_BATCHES = [
    [
        event(1, 1, 9, "add", 100),
        event(2, 9, 1, "add", 110),
        event(3, 1, 2, "remove", 100),
    ],
    [
        event(1, 1, 9, "add", 100),
        event(4, 1, 9, "remove", 2, 200),
        event(5, 3, 9, "add", 100),
    ]
    + [event(6, 9, 1, "add", 80, 120), event(7, 4, 9, "add", 2, 200)],
    [
        event(8, 1, 2, "add", 110),
        event(9, 3, 4, "remove", 110),
        event(5, 3, 9, "add", 100),
    ],
]


def write_events(inbox, number, events):
    pq.write_table(
        make_arrow_table(SCHEMAS["link_events"], events), inbox / f"{number}.parquet"
    )


def write_lines(inbox, number, lines):
    (inbox / f"{number}.txt").write_text("\n".join(lines))


@pytest.fixture
def run_with_a_crash(spark, tmp_path):
    """Run one file per batch, crash between writing and committing batch 1, then restart."""

    def run_job(
        job_class, batches=EVENT_BATCHES, write_input=write_events, **job_kwargs
    ):
        class CrashingJob(job_class):
            def write_batch(self, batch, batch_id):
                super().write_batch(batch, batch_id)
                if batch_id == 1:
                    raise ConnectionError("made-up outage")

        inbox = tmp_path / "inbox"
        path = str(tmp_path / "job")
        inbox.mkdir()
        stream = job_class.source(spark, str(inbox), files_per_batch=1)
        for batch_number, records in enumerate(batches):
            write_input(inbox, batch_number, records)
            if batch_number == 1:
                with pytest.raises(StreamingQueryException, match="made-up outage"):
                    CrashingJob(spark, path, **job_kwargs).catch_up(stream)
        job = job_class(spark, path, **job_kwargs)
        job.catch_up(stream)
        return job

    return run_job


def test_edge_lists_are_ingested_exactly_once(run_with_a_crash):
    # The lines without a tab are intentionally malformed.
    files = [["1\t2", "1\t2"], ["1\t2", "oops", "2\t2"], ["3 4"]]
    job = run_with_a_crash(ingest.EdgeListIngest, files, write_lines)
    assert_rows_equal(job.result().drop("label"), [(1, 2)] * 3 + [(2, 2)])
    assert_rows_equal(job.quarantine.read().select("line"), [("oops",), ("3 4",)])


def test_links_stay_pending_until_both_endpoints_exist(run_with_a_crash):
    # "e 1" is intentionally malformed.
    files = [
        ["e 1 2", "e 1 3", "e 1 4", "n 1 a"],
        ["n 02 b", "e 2 3", "e 1"],
        ["n 3", "n 1 a"],
    ]
    job = run_with_a_crash(ingest.GraphExport, files, write_lines)
    stored_links = [("1", "2", "stored"), ("1", "3", "stored"), ("2", "3", "stored")]
    assert_rows_equal(job.result(), stored_links + [("1", "4", "waiting")])
    assert_rows_equal(
        job.store.nodes().drop("label"), [("1", "a "), ("2", "b "), ("3", "")]
    )
    assert collect_tuples(job.quarantine.read().select("line")) == [("e 1",)]


def test_export_stores_links_exactly_once_after_mid_write_crash(spark, tmp_path):
    class CrashingExport(ingest.GraphExport):
        def write_batch(self, batch, batch_id):
            super().write_batch(batch, batch_id)
            for table_dir in ("store/links", "waiting"):
                simulate_uncommitted_write(*(tmp_path / "job" / table_dir).iterdir())
            raise ConnectionError("made-up outage")

    (tmp_path / "inbox").mkdir()
    write_lines(tmp_path / "inbox", 0, ["n 1", "n 2", "e 1 2", "e 2 1", "e 2 3"])
    stream = CrashingExport.source(spark, str(tmp_path / "inbox"))
    path = str(tmp_path / "job")
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        CrashingExport(spark, path).catch_up(stream)
    job = ingest.GraphExport(spark, path)
    job.catch_up(stream)
    assert_rows_equal(
        job.result(),
        [("1", "2", "stored"), ("2", "1", "stored"), ("2", "3", "waiting")],
    )


def test_late_event_does_not_override_newer_event(run_with_a_crash):
    states = run_with_a_crash(live_graph.LinkState).result().where("src = 1")
    assert_rows_equal(
        states,
        [
            (1, 9, True, timestamp_at(hours=100), 2),
            (1, 2, True, timestamp_at(hours=110), 2),
        ],
    )


def test_re_added_link_keeps_original_multiplicity(spark, run_with_a_crash):
    links = table(spark, "src long, dst long", BASE_LINKS)
    job = run_with_a_crash(live_graph.InDegreeReport, links=links)
    assert_rows_equal(job.result().select("in_degree", "n_vertices"), [(1, 1), (3, 2)])
    assert list(job.report.versions()) == [0, 1, 2]


def test_ranks_are_published_after_every_batch(spark, run_with_a_crash):
    links = table(spark, "src long, dst long", BASE_LINKS)
    pages = make_ids_df(spark, 1, 50)
    job = run_with_a_crash(
        live_graph.PageRankRefresh, links=links, pages=pages, iterations=2
    )
    expected_graph = SmallGraph(BASE_LINKS[:3] + [(1, 9), (9, 1), (3, 9), (4, 9)], [50])
    assert_rows_equal(job.result(), expected_graph.pagerank(2).items())
    assert list(job.ranks.versions()) == [0, 1, 2]
    assert sorted(os.listdir(job.path)) == [
        "base_pairs",
        "checkpoint",
        "links",
        "ranks",
    ]


def test_churn_counts_events_that_are_days_late(run_with_a_crash):
    expected = [(2, 1, 1, 2), (80, 1, 0, 1), (100, 2, 1, 0), (110, 2, 1, 0)]
    churn = run_with_a_crash(monitors.LinkChurn).result()
    assert_rows_equal(
        churn, [(timestamp_at(hours=hour), *counts) for hour, *counts in expected]
    )


def test_burst_is_detected_across_batches(run_with_a_crash):
    bursts = run_with_a_crash(monitors.LinkBursts, min_sources=2).result()
    assert_rows_equal(
        bursts, [(9, timestamp_at(hours=100, minutes=-15 * i), 2) for i in range(4)]
    )


def test_late_event_backdates_link_exchange(run_with_a_crash):
    assert_rows_equal(
        run_with_a_crash(monitors.LinkExchanges).result(),
        [(1, 9, timestamp_at(hours=100))],
    )


def test_late_event_updates_first_seen_record_for_new_page(spark, run_with_a_crash):
    job = run_with_a_crash(monitors.NewPages, pages=make_ids_df(spark, 1, 2, 2))
    assert_rows_equal(job.result(), [(9, timestamp_at(hours=2), 4, 3)])


def test_alerts_are_deduplicated(spark, run_with_a_crash):
    verdicts = [
        (1, "good"),
        (1, "good"),
        (3, "good"),
        (4, "good"),
        (4, "spam"),
        (9, "spam"),
    ]
    reviews = table(spark, "id long, verdict string", verdicts)
    alerts = run_with_a_crash(monitors.TrustLeakAlerts, reviews=reviews).result()
    assert_rows_equal(
        alerts, [(1, 1, 9, timestamp_at(hours=100)), (5, 3, 9, timestamp_at(hours=100))]
    )


def test_compaction_preserves_upserts(spark, tmp_path):
    schema, expected = "id long, value long", {}
    upsert_table = UpsertTable(spark, str(tmp_path), schema, ["id"], compact_every=2)
    assert upsert_table.read().isEmpty()
    for batch_id in range(5):
        rows = [(0, batch_id), (1 + batch_id % 3, batch_id)]
        upsert_table.upsert(table(spark, schema, rows), batch_id)
        expected |= dict(rows)
        assert_rows_equal(upsert_table.read(), expected.items())
