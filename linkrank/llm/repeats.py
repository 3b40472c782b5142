"""Exact substring deduplication: remove every passage that occurs more than once in a corpus.

The corpus is parsed into phrases (see ``prefix_free`` for terminology). Suffixes are partitioned
by anchor, so identical windows land in the same task, which suffix-sorts its partition. This step
shuffles text only once per distinct context, and only for anchors that have several contexts, at
least one of which occurs once. The more repetitive the corpus, the less there is to sort.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from linkrank.functions.columns import fill_null, union_by_name
from linkrank.llm import prefix_free
from linkrank.llm.batches import map_text_groups, map_texts, to_numpy_columns
from linkrank.llm.corpus import text_or_empty
from linkrank.llm.ragged import (
    Ragged,
    matrix_to_ragged,
    lengths_to_offsets,
    concat_ranges,
)
from linkrank.operators.skew import Salting
from linkrank.scratch import stage, stage_with_metrics
from linkrank.session import eager_shuffle_cleanup, get_parallelism

# Bounds on the hot anchor threshold, which defaults to the average context count per partition.
HOT_ANCHOR_CONTEXTS = (256, 10_000)

# Rows with the same key have the same text, even if ids are null or duplicated.
TEXT_KEY = ["doc", "version"]
POSITION_KEY = [*TEXT_KEY, "start"]

PHRASES_SCHEMA = (
    "doc long, version long, start long, windows long, reach long, repeats long, anchor long,"
    " context binary"
)
CONTEXTS_SCHEMA = "doc long, version long, start long, anchor long, reach long, copies long, text binary"
SPANS_SCHEMA = "doc long, version long, start long, end long"
RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, hot_anchor_threshold: int | None = None
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that occurs more than once.

    All occurrences are removed, including overlapping ones within a document. Substrings are
    matched against the original input and never cross document boundaries. Whole contexts are
    compared by 128-bit digest.

    Nothing is removed from null, empty or short texts. Duplicate rows count as repeats of each
    other. Rows with a null or duplicate id each produce their own output row. Other columns are
    ignored, and empty input returns no rows.

    Args:
        hot_anchor_threshold: Maximum number of contexts per anchor to sort in one task. Larger
            anchors use a distributed count of their windows instead, with the same result.

    Returns:
        One row per input row with ``doc_id``, ``n_bytes``, ``removed`` (maximal byte ranges,
        ascending, end-exclusive) and ``kept`` (the remaining UTF-8 bytes). Removal may split
        multi-byte characters.
    """
    if min_bytes < prefix_free.TRIGGER_BYTES:
        raise ValueError(f"min_bytes must be at least {prefix_free.TRIGGER_BYTES}")
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().cast("binary"))
    texts = texts.withColumns(
        {"doc": fill_null("doc_id", 0), "version": xxhash64("text")}
    )

    with eager_shuffle_cleanup(docs.sparkSession):
        chunk_size = prefix_free.BLOCK_BYTES // 2
        parsed = stage(
            map_texts(
                texts, partial(_parse_chunk, min_bytes), PHRASES_SCHEMA, chunk_size
            )
        )
        phrases = stage(_filter_shared_anchors(parsed))
        contexts = stage(_distinct_contexts(phrases))
        duplicate_spans = stage(_duplicate_context_spans(phrases, contexts, min_bytes))
        unresolved = stage(_unresolved_contexts(contexts, hot_anchor_threshold))

    cold_contexts = _with_context_text(unresolved.where(~col("hot")), texts, min_bytes)
    spans = [
        duplicate_spans,
        map_text_groups(
            cold_contexts,
            ["anchor"],
            partial(_find_spans_by_suffix_sort, min_bytes),
            SPANS_SCHEMA,
        ),
        _find_spans_by_digest(unresolved.where("hot"), texts, min_bytes),
    ]
    sorted_spans = sort_array(collect_set(struct("start", "end"))).alias("spans")
    texts_with_spans = texts.join(
        union_by_name(spans).groupBy(*TEXT_KEY).agg(sorted_spans), TEXT_KEY, "left"
    )
    return map_texts(texts_with_spans, _remove_spans, RESULT_SCHEMA)


def _parse_chunk(window: int, chunk: pa.RecordBatch) -> pa.RecordBatch:
    columns = prefix_free.parse_phrases(
        Ragged.from_arrow(chunk["text"]), window
    )._asdict()
    rows = columns.pop("row")
    columns["context"] = matrix_to_ragged(columns["context"]).to_binary()
    return pa.record_batch(
        {name: chunk[name].take(rows) for name in TEXT_KEY} | columns
    )


def _filter_shared_anchors(phrases: DataFrame) -> DataFrame:
    """Keep phrases whose anchor occurs more than once. Only these can have a repeated window."""
    count_aggs = count("*").alias("rows"), F.sum("repeats").alias("copies")
    shared_anchors = stage(
        phrases.groupBy("anchor").agg(*count_aggs).where("copies > 1")
    )
    return Salting.from_sizes(shared_anchors, ["anchor"], col("rows")).join(
        phrases, shared_anchors, "left_semi"
    )


def _distinct_contexts(phrases: DataFrame) -> DataFrame:
    """Return each distinct context with its ``copies``, ``rows`` and one source position."""
    contexts = phrases.groupBy("anchor", "context", "windows", "reach").agg(
        F.sum("repeats").alias("copies"),
        count("*").alias("rows"),
        F.min(struct(*POSITION_KEY)).alias("place"),
    )
    return contexts.select("*", "place.*").drop("place")


def _duplicate_context_spans(
    phrases: DataFrame, contexts: DataFrame, window: int
) -> DataFrame:
    """Return the full span of each occurrence of a duplicate context, as all its windows repeat."""
    duplicates = contexts.where("copies > 1")
    salting = Salting.from_sizes(duplicates, ["context"], col("rows"))
    end = col("start") + col("windows") * col("repeats") + window - 1
    return salting.join(phrases, duplicates, "left_semi").select(
        *POSITION_KEY, end.alias("end")
    )


def _unresolved_contexts(contexts: DataFrame, hot_threshold: int | None) -> DataFrame:
    """Return all contexts of anchors with a single-occurrence context, adding a ``hot`` flag."""
    count_aggs = count("*").alias("size"), F.min("copies").alias("rarest")
    anchors = contexts.groupBy("anchor").agg(*count_aggs).where("rarest = 1")
    anchors, metrics = stage_with_metrics(anchors, size=fill_null(F.sum("size"), 0))
    if hot_threshold is None:
        lower, upper = HOT_ANCHOR_CONTEXTS
        hot_threshold = max(
            lower, min(upper, metrics["size"] // get_parallelism(contexts.sparkSession))
        )
    hot_flags = anchors.select("anchor", (col("size") > hot_threshold).alias("hot"))
    salting = Salting.from_sizes(anchors, ["anchor"], col("size"))
    return salting.join(contexts.drop("context", "rows"), hot_flags)


def _with_context_text(contexts: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Add each context's ``text``. All joins to ``texts`` reuse a single shuffle of it."""

    def extract_context_text(chunk: pa.RecordBatch) -> pa.RecordBatch:
        documents = Ragged.from_arrow(chunk["text"])
        requested = pa.RecordBatch.from_struct_array(chunk["wanted"].flatten())
        starts, n_windows = to_numpy_columns(requested, "start", "windows")
        starts = starts + np.repeat(
            documents.offsets[:-1], chunk["wanted"].value_lengths()
        )
        bounds = zip(starts.tolist(), (starts + n_windows + window - 1).tolist())
        content = pa.array(
            (documents.values[start:end].tobytes() for start, end in bounds),
            pa.binary(),
        )
        return requested.drop_columns("windows").append_column("text", content)

    request = struct(*POSITION_KEY, "anchor", "reach", "copies", "windows")
    requests = contexts.groupBy(*TEXT_KEY).agg(collect_list(request).alias("wanted"))
    return map_texts(
        texts.join(requests, TEXT_KEY), extract_context_text, CONTEXTS_SCHEMA
    )


def _find_spans_by_suffix_sort(window: int, chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Return the span from the first to the last repeated window of each single-occurrence context.

    All windows of a phrase overlap, so the span is one contiguous byte range.
    """
    starts, reach, copies = to_numpy_columns(chunk, "start", "reach", "copies")
    is_repeated = prefix_free.find_repeated_windows(
        Ragged.from_arrow(chunk["text"]), reach, window
    )
    positions = Ragged(
        concat_ranges(starts, is_repeated.lengths), is_repeated.offsets
    ).where(is_repeated.values)
    rows = np.flatnonzero((positions.lengths > 0) & (copies == 1))
    first = positions.values[positions.offsets[rows]]
    last = positions.values[positions.offsets[rows + 1] - 1]
    key_columns = {name: chunk[name].take(rows) for name in TEXT_KEY}
    return pa.record_batch(key_columns | {"start": first, "end": last + window})


def _find_spans_by_digest(
    contexts: DataFrame, texts: DataFrame, window: int
) -> DataFrame:
    """Find repeated spans by counting window digests, for anchors too large for one task.

    Returns the same spans as ``_find_spans_by_suffix_sort``.
    """
    window_text = substring("text", col("shift") + 1, window)
    unique_windows = (
        _with_context_text(contexts, texts, window)
        .withColumn("shift", explode(sequence(lit(0), length("text") - window)))
        .groupBy(xxhash64(window_text), xxhash64(lit(1), window_text))
        .agg(
            F.sum("copies").alias("copies"),
            *(F.min(c).alias(c) for c in (*POSITION_KEY, "shift")),
        )
        .where("copies = 1")
        .groupBy(*POSITION_KEY)
        .agg(collect_list(col("shift").cast("long")).alias("unique"))
    )
    offsets = sequence(lit(0), col("windows") - 1)
    repeated_offsets = coalesce(array_except(offsets, "unique"), offsets)
    first, last = (
        col("start") + func(repeated_offsets) for func in (array_min, array_max)
    )
    singletons = contexts.where("copies = 1").join(unique_windows, POSITION_KEY, "left")
    return singletons.select(
        *TEXT_KEY, first.alias("start"), (last + window).alias("end")
    ).dropna()


def _remove_spans(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Merge overlapping or adjacent spans and remove them from each text. Spans must be sorted."""
    texts = Ragged.from_arrow(chunk["text"])
    rows = np.repeat(np.arange(len(texts)), chunk["spans"].value_lengths().fill_null(0))
    spans = pa.RecordBatch.from_struct_array(chunk["spans"].flatten())
    starts, ends = (
        pos + texts.offsets[rows] for pos in to_numpy_columns(spans, "start", "end")
    )
    ends = np.maximum.accumulate(ends)
    is_boundary = np.ones(len(rows) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
    rows, starts, ends = (
        rows[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        ends[is_boundary[1:]],
    )

    edges = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(texts.values)]]
    )
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    bounds = [starts - texts.offsets[rows], ends - texts.offsets[rows]]
    removed = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(rows, minlength=len(texts))).astype(np.int32),
        pa.StructArray.from_arrays(bounds, ["start", "end"]),
    )
    remaining = texts.where(keep_mask).to_binary()
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_bytes": texts.lengths,
            "removed": removed,
            "kept": remaining,
        }
    )
