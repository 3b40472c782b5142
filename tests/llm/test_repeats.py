"""Tests for repeated-passage removal against a brute-force sliding-window count."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkrank.llm import prefix_free
from linkrank.llm.ragged import Ragged
from linkrank.llm.repeats import remove_repeats
from tests.comparison import assert_rows_equal
from tests.llm.samples import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    to_ragged,
)

repetitive_texts = st.lists(
    st.text("ab\0", max_size=60).map(str.encode), min_size=1, max_size=5
)


def brute_force_repeats(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(t[i : i + window]) for t in texts for i in range(len(t) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if counts[hash(text[start : start + window])] > 1:
                mask[start : start + window] = b"x" * window
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", mask)
        ]
        yield doc_id, len(text), spans, bytes(
            b for b, repeated in zip(text, mask) if not repeated
        )


def generate_overlapping_rows(seed, window):
    """Generate periodic documents and documents that share excerpts of about ``window`` length."""
    rng = random.Random(seed)
    texts = [generate_text(rng, 30), "xy" * window, "z" * window, "w" * (window + 1)]
    for _ in range(60):
        source = rng.choice(texts)
        start = rng.randrange(len(source))
        excerpt = source[start : start + rng.randint(window * 3 // 4, window * 3)]
        texts.append(
            generate_text(rng, rng.randint(0, 5))
            + excerpt
            + generate_text(rng, rng.randint(0, 5))
        )
    return list(enumerate(texts))


@settings(deadline=None)
@given(repetitive_texts)
def test_suffix_rank_equals_number_of_smaller_suffixes(texts):
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    expected = [sum(other < suffix for other in suffixes) for suffix in suffixes]
    assert prefix_free.suffix_ranks(to_ragged(texts)).tolist() == expected


@settings(deadline=None)
@given(repetitive_texts, st.integers(8, 20))
def test_phrases_cover_all_windows_and_repeated_windows_are_detected(texts, window):
    texts = to_ragged([b"ab" * window, *texts])
    phrases = prefix_free.parse_phrases(texts, window)
    phrase_idx = np.repeat(np.arange(len(phrases.row)), phrases.repeats)
    starts = (texts.offsets[phrases.row] + phrases.start)[phrase_idx]
    contexts = Ragged.from_slices(
        texts.values, starts, phrases.windows[phrase_idx] + window - 1
    )

    def extract_windows(strings):
        return [
            s[i : i + window].tobytes()
            for s in strings
            for i in range(len(s) - window + 1)
        ]

    assert extract_windows(contexts) == extract_windows(texts)
    counts = Counter(extract_windows(texts))
    is_repeated = prefix_free.find_repeated_windows(
        contexts, phrases.reach[phrase_idx], window
    )
    assert is_repeated.values.tolist() == [
        counts[content] > 1 for content in extract_windows(texts)
    ]


@pytest.mark.parametrize(
    "window, hot_anchor_contexts", [(200, None), (200, 2), (8, None), (31, 3)]
)
def test_removes_shared_passages_from_all_documents(
    spark, salting, window, hot_anchor_contexts
):
    rows = generate_overlapping_rows(window, window)
    actual = remove_repeats(
        create_documents_df(spark, rows), window, hot_anchor_contexts
    )
    assert_rows_equal(actual, brute_force_repeats(rows, window))


def test_repeat_requires_full_window_within_one_document(spark):
    passage = random.Random(3).randbytes(100).hex()
    rows = [
        (1, f"<{passage}>"),
        (2, passage[:199]),
        (3, passage[199:]),
        (4, passage[1:]),
    ]
    unchanged_df = remove_repeats(create_documents_df(spark, rows)).select(
        "doc_id", "kept"
    )
    assert_rows_equal(unchanged_df, [(doc_id, text.encode()) for doc_id, text in rows])
    deduped_df = remove_repeats(
        create_documents_df(spark, [rows[0], (5, passage)])
    ).select("doc_id", "kept")
    assert_rows_equal(deduped_df, [(1, b"<>"), (5, b"")])


def test_handles_edge_case_rows(spark):
    rows = edge_case_rows()
    longest_text = max((text or "" for _, text in rows), key=len)
    rows.append((7, longest_text[200_000:]))
    assert_rows_equal(
        remove_repeats(create_documents_df(spark, rows)), brute_force_repeats(rows, 200)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_documents_df(spark, [])).isEmpty()
