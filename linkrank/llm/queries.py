"""Predefined queries that take ``(spark, data_dir)`` and run on the full tables of a corpus."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    length,
    lower,
    octet_length,
    sha2,
    size,
)

from linkrank.llm import mixing, quality, tokens, toxicity
from linkrank.llm.corpus import held_out, read_table, text_or_empty
from linkrank.llm.digest_index import DigestIndex, flag_exact_duplicates
from linkrank.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from linkrank.llm.repeats import remove_repeats
from linkrank.llm.vocabulary import Vocabulary
from linkrank.scratch import resolve_output_folder

VOCABULARY_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    return Vocabulary.load(os.path.join(folder, VOCABULARY_FILE))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split of the labels, excluding the 20% holdout set."""
    return read_table(spark, data_dir, "labels").where(~held_out())


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``doc_id`` of each training document labeled as high quality."""
    return training_labels(spark, data_dir).where("quality = 1").select("doc_id")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a 512-token context."""
    docs = read_table(spark, data_dir, "documents")
    return tokens.with_token_counts(
        docs, load_default_vocabulary(tokenizer_dir)
    ).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests for auditing both steps."""
    vocabulary = load_default_vocabulary(tokenizer_dir)
    encoded = tokens.encode(read_table(spark, data_dir, "documents"), vocabulary)
    ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2(tokens.decode_tokens("token_ids", vocabulary), 256).alias(
            "decoded_sha256"
        ),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each document's probability of being high quality by positive-unlabeled learning."""
    docs = read_table(spark, data_dir, "documents")
    doc_stats = quality.compute_document_statistics(
        docs, trusted_documents(spark, data_dir)
    )
    scored = doc_stats.withColumn("score", quality.fit(doc_stats).score_measured())
    return _select_predictions(scored, MIN_QUALITY)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calibrated probability that each document is toxic."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit(docs, training_labels(spark, data_dir))
    return _select_predictions(model.with_scores(docs), MIN_TOXICITY)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics from removing all duplicate passages of 200 bytes or more."""
    return remove_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_copies(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Flag the document to keep for each distinct text, using a digest index stored under ``out``.

    The newer half of the ids is loaded first and the older half is checked against it.
    """
    index = DigestIndex(spark, resolve_output_folder(spark, out, "digest_index"))
    flagged = flag_exact_duplicates(
        read_table(spark, data_dir, "documents"), index, increments=2
    )
    text_sha256 = lower(F.hex("digest")).alias("text_sha256")
    return flagged.select("doc_id", "keep_id", "group_size", "kept", text_sha256)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents whose word bigrams have at least 80% Jaccard similarity."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(
        docs, SimilarityConfig(shingle_words=2, min_percent=80)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a shuffled, corpus-sized epoch, weighting sources by the square root of their size."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.mix(docs, mixing.compute_sampling_rates(docs))


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)
