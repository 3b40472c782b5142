"""Near-duplicate detection using SuperMinHash LSH, exact Jaccard verification and union-find.

1. Documents with identical shingle sets are linked up front and reduced to one representative.
2. The smallest id in each shared bucket is its pivot. Buckets with the same pivot are merged into
   a neighborhood, so documents that collide in forty bands are not compared forty times.
3. Neighborhoods are split into blocks of bounded size. A task verifies a block, plus the pivot,
   with one matrix product and emits at most one link per document.
4. In a multi-block neighborhood, members that step 3 left outside its largest component are
   verified against all blocks. No candidate is skipped, yet the cost of a huge near-duplicate
   group is linear in its size. Candidate pairs are never materialized.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from linkrank.functions.columns import fill_null
from linkrank.llm.batches import map_text_groups, map_texts, to_numpy_columns
from linkrank.llm.corpus import text_or_empty
from linkrank.llm.ragged import Ragged, matrix_to_ragged, run_offsets
from linkrank.llm.superminhash import Banding
from linkrank.llm.union_find import LINKS_SCHEMA, find_roots, find_local_roots
from linkrank.llm.words import shingles, word_hashes
from linkrank.operators.skew import Salting, salted_join
from linkrank.scratch import stage, stage_with_count, stage_with_metrics
from linkrank.session import eager_shuffle_cleanup

DOCUMENTS_PER_BLOCK = 128

# When sizing blocks, a text longer than this counts as multiple documents.
DOCUMENT_BYTES = 8192

MATRIX_CELLS = 1 << 22

TILE_KEY = ["pivot", "block", "other_block"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Word shingle size and minimum Jaccard similarity for linking texts as near-duplicates."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity must be 1 to 100 percent"
            )

    @property
    def banding(self) -> Banding:
        return Banding.for_similarity(self.min_percent / 100)

    def sets(self, texts: pa.Array) -> Ragged:
        """Return the sorted distinct shingles of each text as 64-bit hashes."""
        return shingles(
            word_hashes(Ragged.from_arrow(texts)), self.shingle_words
        ).tally()[0]

    def linked(self, sets: Ragged) -> np.ndarray:
        """Return a boolean matrix of the pairs that meet the threshold. Sets must be non-empty."""
        _, inverse, counts = np.unique(
            sets.values, return_inverse=True, return_counts=True
        )
        shared = counts[inverse] > 1
        rows = sets.row_numbers[shared]
        columns = (np.cumsum(counts > 1) - 1)[inverse[shared]]
        n_columns = np.count_nonzero(counts > 1)
        width = MATRIX_CELLS // len(sets)
        overlap = np.zeros((len(sets), len(sets)))
        for start in range(0, n_columns, width):
            in_slice = (columns >= start) & (columns < start + width)
            incidence = np.zeros((len(sets), min(width, n_columns - start)), np.float32)
            incidence[rows[in_slice], columns[in_slice] - start] = 1
            overlap += incidence @ incidence.T
        return 100 * overlap >= self.min_percent * (
            sets.lengths + sets.lengths[:, None] - overlap
        )


def near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_size: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id, n_shingles, component_id, kept`` for each row.

    The component id is the smallest id in the group. Words are split on ASCII whitespace, and A-Z
    are lowercased. A text shorter than the shingle size has one shingle. Every link is verified on
    the full shingle sets; the LSH false negative rate is below 1e-5 at the threshold, and far
    lower for more similar pairs.

    Rows with no words or a null id are never linked and always kept. Rows that share an id are
    treated as one group member with the links of all their texts. Other columns are ignored, and
    empty input gives an empty result.
    """
    sketches, roots = _cluster_documents(docs, config, block_size)
    grouped = sketches.join(roots, col("doc_id") == col("node"), "left")
    return grouped.select(
        "doc_id",
        "n_shingles",
        coalesce("parent", "doc_id").alias("component_id"),
        col("parent").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` keeps, with all their columns.

    Rows with the same id and text are also deduplicated.
    """
    _, roots = _cluster_documents(docs, config, DOCUMENTS_PER_BLOCK)
    deduplicated = docs.join(roots, docs["doc_id"] == roots["node"], "left_anti")
    return deduplicated.dropDuplicates(["doc_id", "text"])


def _cluster_documents(
    docs: DataFrame, config: SimilarityConfig, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the sketches of all rows, and ``node, parent`` links for non-root documents."""
    texts = docs.select(col("doc_id").cast("long"), text_or_empty())
    with eager_shuffle_cleanup(docs.sparkSession):
        sketches = stage(_compute_sketches(texts, config))
        distinct, exact_links = _deduplicate_sketches(
            sketches.where("n_shingles > 0").dropna()
        )
        members = stage(_find_candidate_neighborhoods(distinct))
        # Candidates grow with the corpus, so they are never broadcast, whatever their size.
        candidates = members.select("doc_id").hint("merge")
        texts = stage(texts.join(candidates, "doc_id", "left_semi").distinct())

        sizes = members.groupBy("pivot").agg(F.sum("size").alias("total"))
        sizes, metrics = stage_with_metrics(sizes, largest=fill_null(F.max("total"), 0))
        salting = Salting.from_sizes(sizes, ["pivot"], col("total"))
        members = salting.join(members, sizes)
        tiles = _blocks_with_pivot(members, block_size)
        # A document is in at most one neighborhood per band, and is paired once with each block.
        max_tiles = config.banding.bands * (metrics["largest"] // block_size + 2)
        roots = find_roots(
            _verify_candidates(tiles, texts, config, max_tiles).union(exact_links)
        )
        if metrics["largest"] <= block_size:
            return sketches, roots

        multi_block_members = members.where(col("total") > block_size)
        tiles = _tiles_for_unmatched(multi_block_members, roots, salting, block_size)
        tiles, n_rows = stage_with_count(tiles)
        if n_rows:
            roots = find_roots(
                _verify_candidates(tiles, texts, config, max_tiles).union(roots)
            )
        return sketches, roots


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    banding = config.banding

    def sketch_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        sets = config.sets(chunk["text"])
        columns = {
            "doc_id": chunk["doc_id"],
            "size": Ragged.from_arrow(chunk["text"]).lengths // DOCUMENT_BYTES + 1,
            "n_shingles": sets.lengths,
            "digest": [xxh3_128_digest(shingle_set) for shingle_set in sets],
            "buckets": matrix_to_ragged(banding.buckets(sets)).to_lists(),
        }
        return pa.record_batch(columns)

    schema = (
        "doc_id long, size long, n_shingles long, digest binary, buckets array<long>"
    )
    return map_texts(texts, sketch_chunk, schema)


def _deduplicate_sketches(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the smallest-id sketch of each shingle set, and links to it from its duplicates."""
    distinct = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        min_by("size", "doc_id").alias("size"),
        first("buckets").alias("buckets"),
        count("*").alias("copies"),
    )
    distinct = stage(distinct)
    parents = distinct.where("copies > 1").select(
        "digest", col("doc_id").alias("parent")
    )
    nodes = sketches.select("digest", col("doc_id").alias("node"))
    links = Salting.from_sizes(distinct, ["digest"], col("copies")).join(nodes, parents)
    return distinct, links.where("node != parent").select("node", "parent")


def _find_candidate_neighborhoods(sketches: DataFrame) -> DataFrame:
    """Return ``pivot, doc_id, size`` for the members of every LSH bucket with a collision."""
    banded = sketches.select("doc_id", "size", explode("buckets").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("n")
    )
    collisions = stage(buckets.where("n > 1"))
    members = Salting.from_sizes(collisions, ["bucket"], col("n")).join(
        banded, collisions
    )
    return members.select("pivot", "doc_id", "size").distinct()


def _blocks_with_pivot(members: DataFrame, block_size: int) -> DataFrame:
    """Assign each member to one block of its neighborhood and replicate the pivot to all blocks."""
    n_blocks = ceil(col("total") / block_size)
    blocks = when(col("doc_id") == col("pivot"), sequence(lit(0), n_blocks - 1))
    block = explode(blocks.otherwise(array(_assign_block(n_blocks))))
    return members.withColumn("block", block).withColumn("other_block", col("block"))


def _tiles_for_unmatched(
    members: DataFrame, roots: DataFrame, salting: Salting, block_size: int
) -> DataFrame:
    """Build tiles (block pairs) that compare each unmatched member with its whole neighborhood.

    Unmatched members, those outside the largest group, fill the first blocks, and that group fills
    the rest. Its blocks are never paired with each other, since they are already connected.
    """
    labeled = members.join(roots, col("doc_id") == col("node"), "left")
    labeled = stage(labeled.withColumn("group", coalesce("parent", "doc_id")))
    groups = labeled.groupBy("pivot", "group").agg(F.sum("size").alias("size"))
    largest = stage(
        groups.groupBy("pivot").agg(F.max(struct("size", "group")).alias("largest"))
    )

    is_matched = col("group") == col("largest.group")
    n_unmatched = ceil((col("total") - col("largest.size")) / block_size)
    n_matched = ceil(col("largest.size") / block_size)
    block = when(is_matched, n_unmatched + _assign_block(n_matched)).otherwise(
        _assign_block(n_unmatched)
    )
    n_partners = when(is_matched, n_unmatched).otherwise(n_unmatched + n_matched)
    return (
        salting.join(labeled, largest)
        .where(n_unmatched > 0)
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .select("pivot", least(block, "partner"), greatest(block, "partner"), "doc_id")
        .toDF(*TILE_KEY, "doc_id")
    )


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("pivot", "doc_id"), n_blocks)


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, config: SimilarityConfig, max_tiles: int
) -> DataFrame:
    """Return ``node, parent`` links that span the groups of similar documents within each tile.

    A document appears in up to ``max_tiles`` tiles. The pivot of a huge neighborhood is in all of
    its blocks, so the join is salted to spread the replication of its text across tasks.
    """

    def verify_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        ids, *tile_keys = to_numpy_columns(chunk, "doc_id", *TILE_KEY)
        sets = config.sets(chunk["text"])
        pairs = [
            start + np.argwhere(np.triu(config.linked(sets.between(start, end)), 1))
            for start, end in pairwise(run_offsets(*tile_keys))
        ]
        return find_local_roots(*ids[np.concatenate(pairs).T])

    tile_texts = salted_join(
        tiles.select(*TILE_KEY, "doc_id"), texts, "doc_id", max_rows=max_tiles
    )
    return map_text_groups(tile_texts, TILE_KEY, verify_chunk, LINKS_SCHEMA)
