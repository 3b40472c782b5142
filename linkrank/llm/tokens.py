"""Token counting, encoding and decoding with a byte-level BPE vocabulary.

Results match the ``tokenizers`` library without BOS/EOS tokens, truncation or padding. Special
token strings in the text are encoded as their special tokens.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from linkrank.llm.batches import chunked_udf, map_batches, map_texts
from linkrank.llm.concatenation import Concatenator, split_into_leaves
from linkrank.llm.corpus import text_or_empty
from linkrank.llm.merging import CHUNK_BYTES, count_chunk_tokens, encode_chunk
from linkrank.llm.pretokens import CONTEXT_BYTES
from linkrank.llm.ragged import Ragged, concat_ranges
from linkrank.llm.vocabulary import Vocabulary

LEAF_BYTES = 16_384


def with_token_counts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace the ``n_tokens`` column without a shuffle.

    Null or empty texts have 0 tokens, and long texts are not truncated. Other columns, nulls and
    duplicate rows are preserved, and empty input returns no rows.
    """
    count_udf = chunked_udf(
        lambda texts: pa.array(count_chunk_tokens(vocabulary, texts)),
        "long",
        CHUNK_BYTES,
    )
    return docs.withColumn("n_tokens", count_udf(text_or_empty()))


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    leaf_bytes: int = LEAF_BYTES,
    spread_above: int | None = None,
) -> DataFrame:
    """Tokenize each row by tree concatenation and return ``doc_id, token_ids``.

    Each text is split in half, at arbitrary byte offsets, until every part fits in ``leaf_bytes``.
    These leaves are encoded in parallel and then concatenated. The token ids do not depend on
    ``leaf_bytes`` or ``spread_above``.

    Null or empty texts produce no tokens. Every input row produces an output row, including
    duplicate rows and rows with null or duplicate ids. Other columns are ignored, and empty input
    returns no rows.

    Args:
        spread_above: Text size in bytes above which leaves are distributed across the cluster.
            Defaults to ``leaf_bytes``. Other rows are not shuffled and keep their order.
    """
    if leaf_bytes < 1:
        raise ValueError("leaf_bytes must be positive")
    margin = CONTEXT_BYTES + max(map(len, vocabulary.special_ids), default=0)
    concatenator = Concatenator(vocabulary, partial(encode_chunk, vocabulary), margin)
    texts = docs.select(col("doc_id").cast("long"), text_or_empty())
    is_small = octet_length("text") <= (
        leaf_bytes if spread_above is None else spread_above
    )
    leaves = _encode_texts(
        _split_and_distribute_leaves(texts.where(~is_small), leaf_bytes),
        concatenator,
        leaf_bytes,
    )
    return _encode_texts(texts.where(is_small), concatenator, leaf_bytes).union(
        _concatenate_leaves(leaves, concatenator)
    )


def decode_tokens(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text, including special tokens.

    Null and unknown ids are skipped, a null array decodes to an empty string, and invalid UTF-8
    is replaced with U+FFFD.
    """
    decode_udf = chunked_udf(
        lambda ids: vocabulary.decode(ids).to_binary(), "binary", 1 << 17
    )
    ids_or_empty = coalesce(token_ids, array().cast("array<int>"))
    return make_valid_utf8(decode_udf(ids_or_empty).cast("string"))


def _encode_texts(
    df: DataFrame, concatenator: Concatenator, leaf_bytes: int
) -> DataFrame:
    """Replace the ``text`` column with ``token_ids``."""

    def encode_rows(chunk: pa.RecordBatch) -> pa.RecordBatch:
        leaves, leaf_counts = split_into_leaves(
            Ragged.from_arrow(chunk["text"]), leaf_bytes
        )
        ids = concatenator.join_trees(concatenator.encode(leaves), leaf_counts)
        return chunk.drop_columns("text").append_column("token_ids", ids.to_lists())

    passthrough_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in df.drop("text").dtypes
    )
    return map_texts(
        df, encode_rows, f"{passthrough_schema}, token_ids array<int>", CHUNK_BYTES
    )


def _split_and_distribute_leaves(texts: DataFrame, leaf_bytes: int) -> DataFrame:
    """Split texts into leaves and shuffle them as ``doc_id, version, leaf, text, copies`` rows.

    ``version`` is a content hash that distinguishes texts with the same id.
    """

    def split_texts(chunk: pa.RecordBatch) -> pa.RecordBatch:
        leaves, leaf_counts = split_into_leaves(
            Ragged.from_arrow(chunk["text"]), leaf_bytes
        )
        doc_keys = chunk.drop_columns("text").take(
            np.repeat(np.arange(len(chunk)), leaf_counts)
        )
        leaf_keys = doc_keys.append_column(
            "leaf", pa.array(concat_ranges(0, leaf_counts))
        )
        return leaf_keys.append_column("text", leaves.to_binary())

    versioned_texts = texts.withColumn("version", xxhash64("text"))
    leaves = map_texts(
        versioned_texts,
        split_texts,
        "doc_id long, version long, leaf long, text binary",
    )
    return leaves.groupBy(*leaves.columns).agg(count("*").alias("copies"))


def _concatenate_leaves(leaves: DataFrame, concatenator: Concatenator) -> DataFrame:
    def concatenate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        trees = batch["leaves"]
        leaf_counts = trees.value_lengths().to_numpy()
        ids = concatenator.join_trees(Ragged.from_arrow(trees.flatten()), leaf_counts)
        return batch.drop_columns("leaves").append_column("token_ids", ids.to_lists())

    sorted_leaves = sort_array(collect_list(struct("leaf", "token_ids")))["token_ids"]
    trees = leaves.groupBy("doc_id", "version", "copies").agg(
        sorted_leaves.alias("leaves")
    )
    concatenated = map_batches(
        trees.drop("version"),
        lambda batches: map(concatenate_batch, batches),
        "doc_id long, copies long, token_ids array<int>",
    )
    exploded = concatenated.withColumn("copies", explode(sequence(lit(1), "copies")))
    return exploded.drop("copies")
