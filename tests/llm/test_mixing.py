"""Tests for source mixing by Poisson resampling."""

import math
from collections import Counter
from itertools import count, pairwise

import pytest
from pyspark.sql.functions import lit, xxhash64

from linkrank.functions.numeric import fast_uniform
from linkrank.llm.mixing import mix, compute_sampling_rates
from tests.comparison import assert_rows_equal, collect_by_key, collect_tuples
from tests.llm.samples import create_documents_df, edge_case_rows


@pytest.fixture
def docs(spark):
    """Create documents with skewed sources: large, medium (with longer texts), tiny and null."""
    return spark.range(6000, numPartitions=3).selectExpr(
        "id AS doc_id",
        "repeat('x', if(id BETWEEN 2 AND 999, 20, 10)) AS text",
        "CASE WHEN id < 2 THEN 'rare' WHEN id < 1000 THEN 'books' WHEN id < 5500 THEN 'web' END"
        " AS source",
    )


def poisson_quantile(rate, probability):
    cdf = 0.0
    for k in count():
        cdf += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
        if cdf > probability:
            return k


def test_sampling_rates_achieve_target_shares(docs):
    rates = compute_sampling_rates(
        docs, {"web": 1, "books": 2, "": 1, "absent": 9}, budget=40_000
    )
    expected = {"web": 10 / 45, "books": 20_000 / 19_960, "": 2, "rare": 0}
    assert collect_by_key(rates, "source", "rate") == pytest.approx(expected)


def test_temperature_flattens_source_distribution(docs):
    baseline_rates = collect_by_key(
        compute_sampling_rates(docs, temperature=1), "source", "rate"
    )
    assert baseline_rates == pytest.approx(dict.fromkeys(baseline_rates, 1))
    scaled_weights = collect_by_key(
        compute_sampling_rates(docs, size=lit(1)), "source", "weight"
    )
    assert scaled_weights["web"] / scaled_weights[""] == pytest.approx(3)


def test_counts_match_poisson_quantiles_even_at_high_rates(docs):
    rates = compute_sampling_rates(docs, {"web": 3, "books": 3, "rare": 4})
    rate_by_source = collect_by_key(rates, "source", "rate")
    assert math.exp(-rate_by_source["rare"]) == 0
    uniform = fast_uniform(xxhash64("doc_id", "text"), seed=5)
    draws = collect_tuples(docs.dropna().select("doc_id", "source", uniform))
    expected = Counter(
        {i: poisson_quantile(rate_by_source[source], u) for i, source, u in draws}
    )

    mixed_rows = collect_tuples(mix(docs, rates, seed=5))
    assert Counter(doc_id for doc_id, _, _ in mixed_rows) == expected
    sizes = Counter(source for _, text, source in mixed_rows for _ in text)
    shares = {source: size / sizes.total() for source, size in sizes.items()}
    assert shares == pytest.approx({"web": 0.3, "books": 0.3, "rare": 0.4}, abs=0.02)


def test_row_order_is_random_and_depends_only_on_seed(docs, plan_of):
    rates = compute_sampling_rates(docs, budget=300_000)
    mixed_df = mix(docs, rates)
    assert "Python" not in plan_of(mixed_df)
    rows = collect_tuples(mixed_df)
    assert rows == collect_tuples(mix(docs.repartition(5), rates))
    assert rows != collect_tuples(mix(docs, rates, seed=1))
    assert sum(a[0] < b[0] for a, b in pairwise(rows)) / len(rows) == pytest.approx(
        0.5, abs=0.02
    )


def test_edge_case_rows_pass_through_unchanged(spark, salting):
    docs = create_documents_df(spark, edge_case_rows()).withColumn(
        "source", lit(None).cast("string")
    )
    mixed_df = mix(
        docs,
        compute_sampling_rates(docs, size=lit(1), budget=12 * len(edge_case_rows())),
    )
    assert mixed_df.columns == docs.columns
    assert_rows_equal(mixed_df.distinct(), set(collect_tuples(docs)))


def test_empty_texts_and_empty_input_return_no_rows(docs):
    for df in (docs.withColumn("text", lit("")), docs.limit(0)):
        assert mix(df, compute_sampling_rates(df)).isEmpty()


def test_rejects_invalid_sampling_arguments(docs):
    for kwargs in ({"weights": {"web": -1}}, {"temperature": 0}, {"budget": math.nan}):
        with pytest.raises(ValueError):
            compute_sampling_rates(docs, **kwargs)
