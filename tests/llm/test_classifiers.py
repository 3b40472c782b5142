"""Tests for the quality and toxicity classifiers on synthetic documents with held-out labels."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from linkrank.llm import abuse_signals, quality, text_statistics, toxicity
from tests.comparison import assert_rows_equal, collect_by_key, collect_tuples
from tests.llm.samples import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    to_ragged,
    random_words,
)

# Synthetic slurs built from two stems; none appear in the built-in word lists.
SLURS = [
    stem + suffix
    for stem in ("zorg", "quax")
    for suffix in ("", "o", "ish", "ette", "ling")
]


def generate_low_quality_text(rng):
    """Generate text that is all caps, repetitive, menu-like or symbol-heavy."""
    words = random_words(rng, rng.randint(20, 200))
    return rng.choice(
        [
            "!! ".join(words).upper(),
            " ".join(words[:3] * 40),
            " | ".join(words),
            "### ".join(words),
        ]
    )


def generate_toxic_text(rng):
    words = generate_text(rng, rng.randint(3, 9)).split(" ")
    for _ in range(3 + len(words) // 50):
        words.insert(rng.randrange(len(words)), rng.choice([*SLURS, "idiot", "1d10t"]))
    return " ".join(words)


def ids(spark, doc_ids):
    return spark.createDataFrame([(doc_id,) for doc_id in doc_ids], "doc_id long")


def test_text_statistics_match_expected_values():
    empty_stats, text_stats = text_statistics.measure(
        to_ragged(["", "Go on!\nGo on!\n# 12"])
    )
    expected = {
        "capitals": 2 / 18,
        "symbols": 1 / 18,
        "capitalized_words": 2 / 6,
        "words_without_leading_letter": 2 / 6,
        "distinct_words": 4 / 6,
        "repeated_word_pairs": 1 / 5,
        "repeated_lines": 1 / 3,
        "log_words": np.log(7),
    }
    actual = dict(zip(text_statistics.NAMES, text_stats, strict=True))
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not empty_stats.any()


@pytest.mark.parametrize("prior", [0.4, 0.85])
def test_quality_model_trains_without_negative_labels(spark, prior):
    rng = random.Random(0)
    n_good = round(1000 * prior)
    rows = [
        (
            n,
            (
                generate_text(rng, rng.randint(3, 30))
                if n < n_good
                else generate_low_quality_text(rng)
            ),
        )
        for n in range(1000)
    ]
    docs = create_documents_df(spark, rows)
    model = quality.fit(
        quality.compute_document_statistics(docs, ids(spark, range(200)))
    )
    assert model.prior == pytest.approx(prior, abs=0.08)
    scores = collect_by_key(docs.withColumn("score", model.score()), "doc_id", "score")
    assert (
        np.mean([(scores[n] >= 0.3) == (n < n_good) for n in range(200, 1000)]) > 0.99
    )


def test_quality_model_scores_edge_case_rows(spark):
    rng = random.Random(1)
    docs = create_documents_df(
        spark, [*edge_case_rows(), *((n, generate_text(rng, 9)) for n in range(30))]
    )
    stats_df = quality.compute_document_statistics(
        docs, ids(spark, [*range(20), 0, None, 777])
    )
    model = quality.fit(stats_df)
    scores = collect_tuples(docs.select("doc_id", model.score()))
    assert_rows_equal(stats_df.select("doc_id", model.score_measured()), scores)
    assert all(0 <= score <= 1 for _, score in scores)
    assert {doc_id for doc_id, score in scores if score == 0} == {-1, -2, -3}


def test_quality_score_is_neutral_without_trusted_documents(spark):
    for rows in ([], [(1, "some text")]):
        docs = create_documents_df(spark, rows)
        model = quality.fit(quality.compute_document_statistics(docs, ids(spark, [])))
        assert_rows_equal(docs.select(model.score()), [(0.5,)] * len(rows))


def test_abuse_features_match_expected_values():
    # Synthetic insults. The second text's "you" must not count as near the first text's last word.
    texts = to_ragged(["a b c 1D10T", "you m0ron, sooo BAD!", ""])
    lexicon = abuse_signals.Lexicon(pd.Index([], dtype=np.int64), np.zeros((0, 1)))
    features = abuse_signals.extract_features(texts, lexicon, np.zeros(3, int))
    actual = dict(zip(abuse_signals.FEATURE_NAMES, features.T.tolist(), strict=True))
    assert actual["strength_damped_density"] == [1 / 200, 1 / 200, 0]
    assert actual["near_second_person_density"] == [0, 1 / 4, 0]
    assert actual["obfuscated_density"] == [0, 2 / 4, 0]
    assert actual["shouted_density"] == [0, 1 / 4, 0]
    assert actual["exclamations"] == [0, 1 / 20, 0]


def test_toxicity_model_trains_on_bounded_sample_and_is_calibrated(spark):
    rng = random.Random(2)
    rows = [
        (
            n,
            (
                generate_toxic_text(rng)
                if n % 5 == 0
                else generate_text(rng, rng.randint(3, 9))
            ),
        )
        for n in range(9000)
    ]
    # Simulate label noise: only 75% of abusive texts are labelled toxic; some labels are invalid.
    labels = [(n, int(n % 5 == 0 and n % 20 != 0)) for n in range(8000)]
    labels += [(1, None), (2, 7), (None, 1), (10**9, 1), labels[5]]
    docs = create_documents_df(spark, [*rows, *edge_case_rows()]).withColumn(
        "score", lit("extra")
    )
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.fit(docs, labels, max_examples_per_class=3000, n_trees=8)

    scored_df = model.with_scores(docs)
    assert scored_df.columns == docs.columns
    actual = collect_tuples(scored_df.select("doc_id", "score"))
    assert len(actual) == len(rows) + len(edge_case_rows())
    scores = dict(actual)
    assert (
        np.mean([(scores[n] >= 0.5) == (n % 5 == 0) for n in range(8000, 9000)]) > 0.97
    )
    assert np.mean([scores[n] for n in range(8000, 9000, 5)]) == pytest.approx(
        0.75, abs=0.07
    )
    assert all(0 <= scores[doc_id] < 0.5 for doc_id, _ in edge_case_rows())


@pytest.mark.parametrize(
    "labels, expected", [([], [0, 0]), ([(2, 0)], [0, 0]), ([(1, 1), (2, 0)], [1, 0])]
)
def test_toxicity_model_handles_few_or_no_labels(spark, labels, expected):
    docs = create_documents_df(spark, [(1, "a made-up idiot"), (2, "a made-up friend")])
    model = toxicity.fit(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int"), n_trees=2
    )
    assert collect_by_key(model.with_scores(docs), "doc_id", "score") == dict(
        enumerate(expected, 1)
    )
    assert model.with_scores(create_documents_df(spark, [])).isEmpty()
