"""Exact deduplication against a persistent index of previously seen texts.

The index holds one row per distinct text, in Parquet files that are bucketed and sorted by digest.
New documents are checked with a sort-merge anti-join that never shuffles the index, and unseen
digests are appended as a segment. Only digests are shuffled, not the texts.
"""

import string
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, struct, translate, unhex

from linkrank.functions.columns import fill_null
from linkrank.llm.corpus import text_or_empty
from linkrank.operators.skew import Salting
from linkrank.scratch import stage, stage_with_metrics
from linkrank.sources.segments import SegmentedTable


def text_digest() -> Column:
    """Return the SHA-256 of ``text`` in UTF-8, lowercasing A-Z and treating null as empty."""
    normalized = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return unhex(sha2(normalized, 256))


class DigestIndex:
    """A single-writer index at ``path`` that stores ``digest, keep_id`` for each distinct text.

    A segment becomes visible only after Spark marks it complete, so an interrupted job leaves no
    partial data in the index and is safe to rerun.

    Args:
        buckets: Bucket count, fixed when the index is created. Defaults to the number of shuffle
            partitions. Aim for a few million digests per bucket at the expected final size.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.table = SegmentedTable(
            spark, path, "digest binary, keep_id long", ["digest"], buckets
        )

    def add(self, digests: DataFrame) -> None:
        """Insert unseen digests from ``doc_id, digest`` rows, keeping the largest id for each."""
        candidates = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
        with self.table.bucketed() as existing:
            self.table.append(
                candidates.join(existing.hint("merge"), "digest", "left_anti")
            )

    def compact(self) -> list[str]:
        """Merge all segments into one sorted file per bucket and return the obsolete directories."""
        return self.table.compact()

    def with_holders(self, digests: DataFrame) -> DataFrame:
        """Join ``keep_id`` onto rows with distinct digests, dropping those not in the index."""
        with self.table.bucketed() as existing:
            return stage(digests.join(existing.hint("merge"), "digest"))


def flag_exact_duplicates(
    docs: DataFrame, index: DigestIndex, increments: int = 1
) -> DataFrame:
    """Add the documents to the index and flag which ones to keep.

    Texts are duplicates if identical after lowercasing A-Z; null equals empty. An already indexed
    text retains its ``keep_id``. Otherwise the largest ``doc_id`` is kept, with null ids ranked
    lowest. Rows with the same id and text get the same flag, and rerunning on the same documents
    is idempotent. Other columns are ignored. Empty input adds nothing and returns no rows.

    Args:
        increments: Number of id ranges to load the index in, highest first. The result is the
            same, but each shuffle is smaller and a failed backfill retains its completed ranges.

    Returns:
        One row per input row, with ``doc_id``, ``digest``, ``keep_id``, ``group_size`` (the number
        of rows in ``docs`` with that text) and ``kept``.
    """
    if increments < 1:
        raise ValueError("there must be at least one increment")
    digests = docs.select(col("doc_id").cast("long"), text_digest().alias("digest"))
    digests, id_range = stage_with_metrics(
        digests, low=F.min("doc_id"), high=F.max("doc_id")
    )
    min_id = id_range["low"] or 0
    max_id = id_range["high"] or 0
    bounds = {
        min_id + (max_id + 1 - min_id) * step // increments
        for step in range(increments + 1)
    }
    for upper, lower in pairwise(sorted(bounds, reverse=True)):
        index.add(digests.where(fill_null("doc_id", min_id).between(lower, upper - 1)))

    groups = index.with_holders(
        digests.groupBy("digest").agg(count("*").alias("group_size"))
    )
    joined = Salting.from_sizes(groups, ["digest"], col("group_size")).join(
        digests, groups
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id"))
    return joined.select(
        "doc_id", "digest", "keep_id", "group_size", is_kept.alias("kept")
    )


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Deduplicate ``docs``, preserving all columns. Rows with the same id and text collapse to one."""
    kept_keys = flag_exact_duplicates(docs, index).where("kept")
    kept_keys = kept_keys.select(struct("doc_id", "digest").alias("key"))
    join_key = struct(
        col("doc_id").cast("long").alias("doc_id"), text_digest().alias("digest")
    )
    keyed_docs = docs.select(join_key.alias("key"), struct("*").alias("row"))
    return (
        keyed_docs.join(kept_keys, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )
