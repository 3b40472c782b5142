"""Validate token counting, encoding and decoding against the tokenizers library."""

import json
import os
import random
import string
from functools import partial
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkrank.llm import tokens
from linkrank.llm.concatenation import Concatenator, split_into_leaves
from linkrank.llm.merging import count_chunk_tokens, encode_chunk
from linkrank.llm.pretokens import CONTEXT_BYTES
from linkrank.llm.queries import VOCABULARY_FILE
from linkrank.llm.vocabulary import Vocabulary
from tests.comparison import assert_rows_equal, collect_tuples
from tests.llm.samples import create_documents_df, edge_case_rows, to_ragged

SPECIAL_TOKEN = "<|endoftext|>"
TEXT_FRAGMENTS = [
    *(
        "'s",
        "'t",
        "'re",
        "'ll",
        "'S",
        "'",
        "a",
        "aa",
        "e",
        "the",
        "1",
        "٣",
        "!",
        "=",
        "é",
        "日本",
    ),
    *(" ", "  ", "\n", "\t", "\xa0", "　", "\x85", "\x1c", "\x00", "́", "😀"),
    *(SPECIAL_TOKEN, SPECIAL_TOKEN[:6], SPECIAL_TOKEN[6:]),
]
edge_case_texts = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=120
).map("".join)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None)
@given(st.lists(edge_case_texts, min_size=1, max_size=4))
def test_bpe_encoding_matches_reference(vocabulary, tokenizer, texts):
    expected = [reference_token_ids(tokenizer, text) for text in texts]
    assert [
        ids.tolist() for ids in encode_chunk(vocabulary, to_ragged(texts))
    ] == expected
    assert count_chunk_tokens(vocabulary, to_ragged(texts)).tolist() == list(
        map(len, expected)
    )


def test_tokens_do_not_cross_document_boundaries(vocabulary, tokenizer):
    texts = [SPECIAL_TOKEN[:6], SPECIAL_TOKEN[6:], "it'", "s ", "", " a", "a"]
    expected = [reference_token_ids(tokenizer, text) for text in texts]
    assert [
        ids.tolist() for ids in encode_chunk(vocabulary, to_ragged(texts))
    ] == expected


def test_long_pretoken_encoding_matches_reference(vocabulary, tokenizer):
    letters = "".join(random.Random(1).choices(string.ascii_lowercase, k=20_000))
    texts = [
        letters,
        "a" * 10_001,
        "ab" * 3001,
        " " * 5003 + "x",
        "=" * 9999,
        "語" * 700,
    ]
    expected = [reference_token_ids(tokenizer, text) for text in texts]
    assert [
        ids.tolist() for ids in encode_chunk(vocabulary, to_ragged(texts))
    ] == expected


@pytest.mark.parametrize("leaf_bytes", [1, 23, 300])
def test_concatenated_leaves_match_full_text_encoding(
    vocabulary, tokenizer, leaf_bytes
):
    rng = random.Random(leaf_bytes)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(20 * leaf_bytes)))
        for _ in range(30)
    ]
    encode = partial(encode_chunk, vocabulary)
    leaves, leaf_counts = split_into_leaves(to_ragged(texts), leaf_bytes)
    assert leaves.lengths.max() <= leaf_bytes
    concatenator = Concatenator(vocabulary, encode, CONTEXT_BYTES + len(SPECIAL_TOKEN))
    concatenated = concatenator.join_trees(encode(leaves), leaf_counts)
    assert [ids.tolist() for ids in concatenated] == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_counts_tokens_for_all_edge_case_rows(spark, vocabulary, tokenizer):
    docs_df = create_documents_df(spark, edge_case_rows()).withColumnRenamed(
        "count", "n_tokens"
    )
    counts_df = tokens.with_token_counts(docs_df, vocabulary)
    assert counts_df.columns == docs_df.columns
    expected = [
        (doc_id, len(reference_token_ids(tokenizer, text)))
        for doc_id, text in edge_case_rows()
    ]
    assert_rows_equal(counts_df.select("doc_id", "n_tokens"), expected)


@pytest.mark.parametrize("sizes", [(), (400,), (400, 100_000)])
def test_edge_case_rows_round_trip(spark, vocabulary, tokenizer, sizes):
    rows = [
        *edge_case_rows(),
        (1, f"é{SPECIAL_TOKEN} 'll" * 300),
        (1, "other text of that id " * 90),
    ]
    encoded_df = tokens.encode(create_documents_df(spark, rows), vocabulary, *sizes)
    decoded_df = encoded_df.withColumn(
        "text", tokens.decode_tokens("token_ids", vocabulary)
    )
    assert_rows_equal(
        decoded_df,
        [
            (doc_id, reference_token_ids(tokenizer, text), text or "")
            for doc_id, text in rows
        ],
    )


def test_decoding_invalid_utf8_and_unknown_ids_matches_reference(
    spark, vocabulary, tokenizer
):
    rng = random.Random(2)
    rows = [rng.choices([*range(94, 256), 50256, 60000], k=12) for _ in range(200)]
    ids_df = spark.createDataFrame(
        [(row,) for row in [*rows, None, [None, 64]]], "ids array<int>"
    )
    expected = [tokenizer.decode(row, skip_special_tokens=False) for row in rows]
    actual = collect_tuples(ids_df.select(tokens.decode_tokens("ids", vocabulary)))
    assert [text for (text,) in actual] == [*expected, "", "a"]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert tokens.with_token_counts(
        create_documents_df(spark, []), vocabulary
    ).isEmpty()
    assert tokens.encode(create_documents_df(spark, []), vocabulary).isEmpty()


def test_rejects_incompatible_vocabularies(tmp_path):
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(tokenizer_dir / "word_bpe_49k.json")
    spec = json.loads((tokenizer_dir / VOCABULARY_FILE).read_text(encoding="utf-8"))
    spec["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="after the merges"):
        Vocabulary.load(tmp_path / "reversed.json")
