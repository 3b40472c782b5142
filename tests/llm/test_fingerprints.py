"""Tests that weighted MinHash fingerprints estimate generalised Jaccard similarity."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from linkrank.llm.fingerprints import (
    fingerprint,
    fingerprint_similarity,
    weighted_minhash,
)
from linkrank.llm.ragged import matrix_to_ragged
from tests.comparison import collect_tuples
from tests.llm.samples import create_documents_df, edge_case_rows, generate_text


@pytest.mark.parametrize(
    "weights",
    [
        [[1], [4]],
        [[1, 1, 1, 0], [0, 1, 1, 1]],
        [[9, 1, 2, 0, 40], [3, 5, 2, 7, 30]],
        [[0.25, 0.5], [0.5, 0.1]],
        [[1, 0], [0, 1]],
    ],
)
def test_collision_rate_matches_generalised_jaccard_similarity(weights):
    weights = np.array(weights, float)
    terms = np.random.default_rng(0).integers(0, 2**64, weights.shape[1], np.uint64)
    nonzero_terms = matrix_to_ragged(np.tile(terms, (2, 1))).where(weights.ravel() > 0)
    left, right = weighted_minhash(nonzero_terms, weights[weights > 0], 20_000)
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (left == right).mean() == pytest.approx(similarity, abs=0.012)


def test_fingerprint_depends_only_on_text(spark):
    def collect_fingerprints(rows):
        return set(
            collect_tuples(
                create_documents_df(spark, rows).select("text", fingerprint("text"))
            )
        )

    actual = collect_fingerprints(edge_case_rows())
    assert actual == collect_fingerprints(edge_case_rows()[::-1])
    assert {text for text, value in actual if value == bytes(256)} == {
        None,
        "",
        " \t\n",
    }
    assert len({value for _, value in actual}) == len(actual) - 2


def test_similarity_reflects_overlap_regardless_of_position(spark):
    rng = random.Random(1)
    a, b, c = (generate_text(rng, 2000) for _ in range(3))
    pairs = [
        (a, a),
        (a + b, a + c),
        (b + a, c + a),
        (a, a + a),
        ("x y", "z"),
        ("", None),
    ]
    texts = spark.createDataFrame(pairs, "one string, other string")
    fingerprints = texts.select(
        *(fingerprint(name, 256, 3).alias(name) for name in texts.columns)
    )
    actual = [
        value
        for (value,) in collect_tuples(
            fingerprints.select(fingerprint_similarity("one", "other"))
        )
    ]
    assert actual == pytest.approx([1, 1 / 3, 1 / 3, 1 / 2, 0, 1], abs=0.08)
    assert (
        fingerprints.select(
            fingerprint_similarity("one", lit(None).cast("binary"))
        ).first()[0]
        is None
    )


def test_empty_input_returns_no_rows(spark):
    assert create_documents_df(spark, []).select(fingerprint("text")).isEmpty()
