"""Build a shuffled, tokenised training dataset from crawled documents.

Run it as ``spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``. Every stage is written
as Parquet to the shared checkpoint directory before the next one reads it.

All stages except the last preserve extra columns, regardless of name. Every stage handles null
ids, null sources, duplicate rows and texts of any length. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from linkrank import build_session
from linkrank.llm import mixing, quality, tokens
from linkrank.llm.corpus import read_table
from linkrank.llm.digest_index import DigestIndex, drop_exact_duplicates
from linkrank.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from linkrank.llm.queries import MIN_QUALITY, load_default_vocabulary, trusted_documents
from linkrank.scratch import new_scratch_path, scratch_scope, stage
from linkrank.session import eager_shuffle_cleanup

MAX_TEXT_SIZE_PER_TASK = 4 << 20


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier and filter out documents that score below ``MIN_QUALITY``.

    Null and blank texts are always dropped. Without trusted documents, nothing else is dropped.
    """
    model = quality.fit(
        quality.compute_document_statistics(docs, trusted_documents(spark, sf_dir))
    )
    # Recomputing the statistics is cheaper than shuffling the texts to join the stored ones.
    return docs.where(model.score() >= MIN_QUALITY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text using a new, empty digest index, keeping the largest id.

    Null and empty texts are treated as equal. Duplicate rows are reduced to one.
    """
    return drop_exact_duplicates(
        docs, DigestIndex(spark, new_scratch_path(spark, "digest_index"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle similarity), keeping the smallest id per group.

    Rows with no words or a null id never match and are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, min_percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources, weighted by the square root of their size, and shuffle the rows.

    Upsampled rows keep their ``doc_id``. Rows with a null source are treated as one source.
    Sources with no text are excluded.
    """
    return mixing.mix(docs, mixing.compute_sampling_rates(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, token_ids, n_tokens``, plus ``decoded_sha256`` for round-trip validation.

    Emits one row per input row in the same order, except that the longest texts move to the end.
    """
    vocabulary = load_default_vocabulary()
    decoded = tokens.decode_tokens("token_ids", vocabulary)
    return tokens.encode(
        docs, vocabulary, spread_above=MAX_TEXT_SIZE_PER_TASK
    ).withColumns(
        {
            "n_tokens": size("token_ids").cast("long"),
            "decoded_sha256": sha2(decoded, 256),
        }
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in a corpus directory."""
    docs = read_table(spark, sf_dir, "documents")
    with eager_shuffle_cleanup(spark):
        for _, transform in STAGES:
            docs = stage(transform(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
