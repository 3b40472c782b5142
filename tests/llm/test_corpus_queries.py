"""End-to-end tests for the built-in queries and the pipeline on the sample corpus."""

import hashlib
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from linkrank.llm import queries, queries_sql
from linkrank.llm.corpus import read_table
from linkrank.scratch import stage
from tests.comparison import assert_rows_equal, collect_by_key, collect_tuples
from tests.llm import test_near_duplicates, test_repeats
from tests.llm.samples import create_documents_df, edge_case_rows


def sha256(text):
    return hashlib.sha256(
        text if isinstance(text, bytes) else text.encode()
    ).hexdigest()


@pytest.fixture(scope="module")
def texts(corpus):
    return collect_by_key(
        pq.read_table(f"{corpus}/documents.parquet"), "doc_id", "text"
    )


@pytest.mark.parametrize(
    "job, sql",
    [
        (queries.exact_copies, queries_sql.EXACT_DUPLICATES_SQL),
        (queries.near_copies, queries_sql.NEAR_DUPLICATES_SQL),
    ],
    ids=["exact", "near"],
)
def test_duplicate_queries_match_reference_sql(spark, corpus, job, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus}/documents.parquet").create_view("documents")
        expected = pa.table(connection.sql(sql))
    actual = job(spark, corpus).toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows_equal(actual, collect_tuples(expected))


def test_tokens_match_reference_tokenizer(spark, corpus, texts, tokenizer):
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    rows = [
        (doc_id, text, enc.ids) for (doc_id, text), enc in zip(texts.items(), encodings)
    ]
    assert_rows_equal(
        queries.token_counts(spark, corpus),
        [
            (doc_id, len(text.encode()), len(ids), len(ids) > 512)
            for doc_id, text, ids in rows
        ],
    )
    assert_rows_equal(
        queries.bpe_round_trip(spark, corpus),
        [
            (i, len(ids), sha256(",".join(map(str, ids))), sha256(text))
            for i, text, ids in rows
        ],
    )


def test_repeated_passages_match_brute_force(spark, corpus, texts):
    expected = [
        (doc_id, size, size - len(retained), len(spans), sha256(retained))
        for doc_id, size, spans, retained in test_repeats.brute_force_repeats(
            list(texts.items()), 200
        )
    ]
    assert_rows_equal(queries.repeated_passages(spark, corpus), expected)


@pytest.mark.parametrize(
    "job, label, accuracy",
    [
        (queries.quality_scores, "quality", 0.97),
        (queries.toxicity_scores, "toxic", 0.93),
    ],
)
def test_scores_predict_held_out_labels(spark, corpus, texts, job, label, accuracy):
    actual = job(spark, corpus).toArrow()
    held_out = collect_by_key(actual, "doc_id", "held_out")
    assert held_out == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in texts
    }
    predicted = collect_by_key(actual, "doc_id", "predicted")
    labels = collect_by_key(pq.read_table(f"{corpus}/labels.parquet"), "doc_id", label)
    correct = [
        predicted[doc_id] == value
        for doc_id, value in labels.items()
        if held_out[doc_id]
    ]
    assert sum(correct) / len(correct) >= accuracy
    training_ids = collect_tuples(
        queries.training_labels(spark, corpus).select("doc_id")
    )
    assert not any(held_out[doc_id] for (doc_id,) in training_ids)


def test_source_mix_approximately_preserves_corpus_size(spark, corpus, texts):
    mixed_rows = collect_tuples(
        queries.source_mix(spark, corpus).select("doc_id", "text")
    )
    assert all(texts[doc_id] == text for doc_id, text in mixed_rows)
    assert len(mixed_rows) == pytest.approx(len(texts), rel=0.1)


def test_each_pipeline_stage_produces_expected_output(spark, corpus, texts, tokenizer):
    tables = [read_table(spark, corpus, "documents")]
    for _, transform in corpus_pipeline.STAGES:
        assert tables[-1].dtypes == tables[0].dtypes
        tables.append(stage(transform(spark, tables[-1], corpus)))
    filtered, exact_deduped, near_deduped = (
        collect_by_key(table, "doc_id", "text") for table in tables[1:4]
    )

    labels = collect_by_key(
        pq.read_table(f"{corpus}/labels.parquet"), "doc_id", "quality"
    )
    assert sum(
        (doc_id in filtered) == value for doc_id, value in labels.items()
    ) > 0.98 * len(labels)
    assert set(exact_deduped) == set(
        {filtered[i].encode().lower(): i for i in sorted(filtered)}.values()
    )
    groups = test_near_duplicates.brute_force_near_duplicates(exact_deduped.items(), 5)
    assert set(near_deduped) == {component_id for _, _, component_id, _ in groups}
    assert len(texts) > len(filtered) > len(exact_deduped) > len(near_deduped)

    mixed_rows = collect_tuples(tables[4].select("doc_id", "text"))
    assert set(mixed_rows) < set(near_deduped.items())
    encoded = [
        (i, tokenizer.encode(text, add_special_tokens=False).ids, text)
        for i, text in mixed_rows
    ]
    assert_rows_equal(
        tables[5], [(i, ids, len(ids), sha256(text)) for i, ids, text in encoded]
    )


def test_pipeline_stages_handle_edge_case_rows_and_extra_columns(spark, corpus):
    docs = create_documents_df(spark, edge_case_rows()).withColumn(
        "source", lit(None).cast("string")
    )
    columns = docs.columns
    for _, transform in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stage(transform(spark, docs, corpus))
    actual = set(collect_tuples(docs.select("doc_id", "decoded_sha256")))
    assert actual and actual <= {
        (doc_id, sha256(text or "")) for doc_id, text in edge_case_rows()
    }


def test_pipeline_handles_empty_corpus(spark, corpus, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{corpus}/{name}").empty_table(), tmp_path / name
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
