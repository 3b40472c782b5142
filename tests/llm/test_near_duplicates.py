"""Tests for SuperMinHash, union-find and near-duplicate groups against naive implementations."""

import random
from itertools import combinations

import numpy as np
import pytest

from linkrank.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from linkrank.llm.ragged import Ragged, matrix_to_ragged
from linkrank.llm.superminhash import Banding, compute_signatures
from linkrank.llm.union_find import LINKS_SCHEMA, find_roots
from linkrank.llm.words import GOLDEN_GAMMA, mix64
from tests.comparison import assert_rows_equal
from tests.llm.samples import create_documents_df, edge_case_rows, random_words


def connected_components(links):
    roots = {node: node for link in links for node in link}
    while any(roots[a] != roots[b] for a, b in links):
        for a, b in links:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def brute_force_near_duplicates(rows, shingle_size):
    def extract_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        return {tuple(words[start : start + shingle_size]) for start in starts}

    shingle_sets = [(doc_id, extract_shingles(text)) for doc_id, text in rows]
    valid = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if doc_id is not None and shingles
    ]
    roots = connected_components(
        [
            (i, j)
            for (i, a), (j, b) in combinations(valid, 2)
            if 5 * len(a & b) >= 4 * len(a | b)
        ]
    )
    return [
        (i, len(shingles), roots.get(i, i), roots.get(i, i) == i)
        for i, shingles in shingle_sets
    ]


def generate_near_duplicate_rows(seed, count):
    """Generate chains of lightly edited copies, with many pairs near the similarity threshold."""
    rng = random.Random(seed)
    texts = [random_words(rng, 70) for _ in range(3)]
    while len(texts) < count:
        variant = list(rng.choice(texts))
        for _ in range(rng.randint(0, 6)):
            variant[rng.randrange(len(variant))] = random_words(rng, 1)[0]
        texts.append(variant)
    return list(zip(rng.sample(range(10**6), count), map(" ".join, texts)))


def test_signatures_match_full_permutation_reference():
    n_slots, rng = 16, np.random.default_rng(0)
    sets = [rng.integers(0, 2**64, size, np.uint64) for size in (1, 0, 2, 9, 200)]
    expected = np.full((len(sets), n_slots), 2**64 - 1, np.uint64)
    for slots, elements in zip(expected, sets):
        for element in elements:
            order = list(range(n_slots))
            draws = mix64(
                element + GOLDEN_GAMMA * np.arange(1, n_slots + 1, dtype=np.uint64)
            )
            for rank, draw in enumerate(draws.tolist()):
                swap_index = rank + ((draw >> 32) * (n_slots - rank) >> 32)
                order[rank], order[swap_index] = order[swap_index], order[rank]
                slots[order[rank]] = min(
                    slots[order[rank]], rank << 32 | draw & 0xFFFFFFFF
                )
    assert (
        compute_signatures(Ragged.from_rows(sets, np.uint64), n_slots) == expected
    ).all()


def test_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(1).integers(0, 2**64, (1500, 40), np.uint64)
    left, right = (
        compute_signatures(matrix_to_ragged(part), 128)
        for part in (unions[:, :30], unions[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.004)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / 128


def test_banding_has_low_false_negative_rate_at_threshold():
    for similarity in (0.5, 0.8, 0.95, 1.0):
        banding = Banding.for_similarity(similarity)
        assert (1 - similarity**banding.rows) ** banding.bands <= 1e-5


def test_find_roots_handles_long_chain_and_star_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ids = random.Random(2).sample(range(5000), 1500)
    links = [*zip(ids[:1000], ids[1:1000]), *((ids[-1], leaf) for leaf in ids[1000:-1])]
    links_df = session.createDataFrame(
        [(max(link), min(link)) for link in links], LINKS_SCHEMA
    )
    groups = ids[:1000], ids[1000:]
    assert_rows_equal(
        find_roots(links_df), [(n, min(g)) for g in groups for n in g if n != min(g)]
    )


@pytest.mark.parametrize("width, block_documents", [(2, 128), (2, 4), (5, 3)])
def test_groups_match_brute_force(spark, salting, width, block_documents):
    rows = generate_near_duplicate_rows(width + block_documents, 150)
    actual = near_duplicate_groups(
        create_documents_df(spark, rows), SimilarityConfig(width), block_documents
    )
    assert_rows_equal(actual, brute_force_near_duplicates(rows, width))


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    rows = [
        *edge_case_rows(),
        *enumerate(["a b c d e f", "A\tb  c\x0bd e", "p q r s t", "p q r s"]),
        *enumerate(["One", "one", "É", "é"], 4),
        (8, "a\xa0b c d e f"),
        (None, "one"),
    ]
    actual = near_duplicate_groups(
        create_documents_df(spark, rows), SimilarityConfig(2)
    )
    assert_rows_equal(actual, brute_force_near_duplicates(rows, 2))
    assert_rows_equal(
        actual.where("NOT kept").select("doc_id", "component_id"), [(1, 0), (5, 4)]
    )


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    longest_text = max((text or "" for _, text in edge_case_rows()), key=len)
    docs = create_documents_df(spark, [*edge_case_rows(), (3, longest_text[20_000:])])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows_equal(deduped_df.select("doc_id", "text"), set(edge_case_rows()))


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
