"""Tests for exact deduplication and the digest index."""

import hashlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from linkrank.llm.digest_index import (
    DigestIndex,
    drop_exact_duplicates,
    flag_exact_duplicates,
)
from tests.comparison import assert_rows_equal
from tests.llm.samples import create_documents_df, edge_case_rows


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex(spark, str(tmp_path / "it's an index"), buckets=3)


def find_exact_duplicates(spark, rows, index, increments=1):
    return flag_exact_duplicates(create_documents_df(spark, rows), index, increments)


@pytest.mark.parametrize("increments", [1, 3])
def test_keeps_largest_id_per_text(spark, salting, index, increments):
    rows = [
        *edge_case_rows(),
        (1, "Été"),
        (2, "été"),
        (3, "éTé"),
        (4, "été "),
        (None, "ÉTé"),
    ]
    rows += [(doc_id, "Common") for doc_id in range(-50, 50, 7)]
    normalized = [(doc_id, (text or "").encode().lower()) for doc_id, text in rows]
    expected = []
    for doc_id, text in normalized:
        group = [other_id for other_id, other_text in normalized if other_text == text]
        keep_id = max(
            (other_id for other_id in group if other_id is not None), default=None
        )
        digest = hashlib.sha256(text).digest()
        expected.append((doc_id, digest, keep_id, len(group), doc_id == keep_id))
    assert_rows_equal(find_exact_duplicates(spark, rows, index, increments), expected)


def test_reopened_index_retains_digests_and_rerun_is_idempotent(spark, index):
    find_exact_duplicates(spark, [(1, "old"), (2, "older")], index)
    reopened = DigestIndex(spark, index.table.path, buckets=7)
    assert reopened.table.buckets == 3
    for _ in range(2):
        actual = find_exact_duplicates(spark, [(8, "OLD"), (9, "new")], reopened)
        assert_rows_equal(
            actual.select("doc_id", "keep_id", "kept"), [(8, 1, False), (9, 9, True)]
        )
    assert_rows_equal(reopened.table.read().select("keep_id"), [(1,), (2,), (9,)])


def test_compaction_preserves_keep_ids(spark, index):
    find_exact_duplicates(spark, [(1, "old"), (2, "older")], index, increments=2)
    assert len(index.compact()) == 2 and len(index.table.segments()) == 1
    actual = find_exact_duplicates(spark, [(7, "older"), (8, "OLD"), (9, "new")], index)
    assert_rows_equal(actual.select("doc_id", "keep_id"), [(7, 2), (8, 1), (9, 9)])


def test_uncommitted_segment_is_ignored(spark, index):
    find_exact_duplicates(spark, [(1, "text")], index)
    next(Path(index.table.path).glob("*/_SUCCESS")).unlink()
    assert_rows_equal(
        find_exact_duplicates(spark, [(2, "text")], index).select("keep_id"), [(2,)]
    )


def test_index_buckets_are_sorted_and_not_shuffled_in_joins(spark, index, plan_of):
    flagged_df = find_exact_duplicates(
        spark, [(doc_id, str(doc_id)) for doc_id in range(60)], index, increments=2
    )
    files = list(Path(index.table.path).glob("*/*.parquet"))
    assert len(files) == 2 * index.table.buckets
    for file in files:
        digests = pq.read_table(file)["digest"].to_pylist()
        assert digests == sorted(digests)
    probe_df = spark.createDataFrame(flagged_df.select("digest").toArrow())
    with index.table.bucketed() as index_df:
        plan = plan_of(probe_df.join(index_df.hint("merge"), "digest", "left_anti"))
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 1


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark, index):
    docs = create_documents_df(spark, edge_case_rows())
    deduped_df = drop_exact_duplicates(docs, index)
    assert deduped_df.columns == docs.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text"), set(edge_case_rows()) - {(-2, "")}
    )


def test_empty_input_returns_no_rows(spark, index):
    assert drop_exact_duplicates(create_documents_df(spark, []), index).isEmpty()
