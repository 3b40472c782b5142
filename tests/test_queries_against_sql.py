"""Validate query results against their reference SQL, where available."""

import pytest

from linkrank.plans import (
    text_files,
)
from tests.comparison import collect_tuples


@pytest.mark.parametrize("query", [text_files.hits_ranking_job])
def test_ranking_is_sorted_by_authority_then_id(result):
    rows = collect_tuples(result.select(["position", "authority", "id"]))
    assert [position for position, _, _ in rows] == list(range(1, len(rows) + 1))
    assert rows == sorted(rows, key=lambda row: (-row[1], row[2]))


@pytest.mark.parametrize("query", [text_files.pagerank_top_ten_job])
def test_top_ten_is_sorted_by_position(result):
    assert result["position"].to_pylist() == list(range(1, len(result) + 1))
