"""Vectorized byte-pair encoding (BPE) of a chunk of texts using rank-synchronous merging.

The distinct pre-tokens of the chunk are stored in one ragged array. Each iteration applies the
lowest-ranked merge of every pre-token at once; those with no merges left leave the active set.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkrank.llm.concatenation import Concatenator, split_into_leaves
from linkrank.llm.pretokens import pretoken_offsets
from linkrank.llm.ragged import Ragged, lengths_to_offsets, concat_ranges, run_offsets
from linkrank.llm.vocabulary import NO_MERGE, Vocabulary

# Larger chunks have a higher fraction of duplicate pre-tokens, which are merged only once.
CHUNK_BYTES = 3 << 20

# Each distinct merge costs an iteration, so longer pre-tokens are merged in halves and joined.
LONG_PRETOKEN_BYTES = 256


def count_chunk_tokens(vocabulary: Vocabulary, texts: Ragged) -> np.ndarray:
    """Return the number of tokens in each text."""
    pretokens, symbols = _merge_pretokens(vocabulary, texts)
    return pretokens.sums(symbols.lengths[pretokens.values])


def encode_chunk(vocabulary: Vocabulary, texts: Ragged) -> Ragged:
    """Return the token ids of each text."""
    pretokens, symbols = _merge_pretokens(vocabulary, texts)
    token_ids = symbols.take(pretokens.values)
    return Ragged(token_ids.values, token_ids.offsets[pretokens.offsets])


def merge(vocabulary: Vocabulary, sequences: Ragged) -> Ragged:
    """Apply BPE merges to each non-empty byte sequence and return the resulting symbols."""
    result = vocabulary.byte_ids[sequences.values]
    output_mask = np.ones(len(result), bool)

    symbols = result.copy()
    lengths = sequences.lengths
    positions = np.arange(len(result), dtype=np.int32)
    ranks = vocabulary.ranks(symbols, np.roll(symbols, -1))
    while len(lengths):
        offsets = lengths_to_offsets(lengths)
        ranks[offsets[1:] - 1] = NO_MERGE
        min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
        target_ranks = np.repeat(min_ranks, lengths)
        is_active = target_ranks != NO_MERGE
        left = _drop_overlapping_positions(
            np.flatnonzero((ranks == target_ranks) & is_active)
        )

        result[positions[left]] = symbols[left] = vocabulary.merged_ids[ranks[left]]
        output_mask[positions[left + 1]] = is_active[left + 1] = False
        changed = np.zeros(len(symbols), bool)
        changed[left] = changed[left - 1] = True

        lengths = np.add.reduceat(is_active, offsets[:-1])[min_ranks != NO_MERGE]
        active_idx = np.flatnonzero(is_active)
        symbols = symbols[active_idx]
        positions = positions[active_idx]
        ranks = ranks[active_idx]
        stale = np.flatnonzero(changed[active_idx])
        ranks[stale] = vocabulary.ranks(
            symbols[stale], symbols.take(stale + 1, mode="clip")
        )
    return Ragged(result, sequences.offsets).where(output_mask)


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep the first, third and so on in each run of consecutive positions, as in "aaaa"."""
    runs = run_offsets(positions - np.arange(len(positions)))
    return positions[concat_ranges(0, np.diff(runs)) & 1 == 0]


def _merge_pretokens(vocabulary: Vocabulary, texts: Ragged) -> tuple[Ragged, Ragged]:
    """Pre-tokenize the texts and merge each distinct pre-token once.

    Returns each text's pre-tokens as row indices into a symbol lookup table, and that table.
    """
    offsets = pretoken_offsets(texts, vocabulary.special_ids)
    encoded = Ragged(texts.values, offsets).to_binary().dictionary_encode()
    distinct = Ragged.from_arrow(encoded.dictionary)

    specials = pa.array(list(vocabulary.special_ids), pa.binary())
    special_ids = np.array(list(vocabulary.special_ids.values()), np.int32)
    row_idx = pc.index_in(encoded.dictionary, specials).fill_null(-1).to_numpy().copy()
    short = np.flatnonzero((row_idx < 0) & (distinct.lengths <= LONG_PRETOKEN_BYTES))
    long = np.flatnonzero((row_idx < 0) & (distinct.lengths > LONG_PRETOKEN_BYTES))
    row_idx[np.concatenate([short, long])] = len(specials) + np.arange(
        len(short) + len(long)
    )

    merge_fn = partial(merge, vocabulary)
    leaves, n_leaves = split_into_leaves(distinct.take(long), LONG_PRETOKEN_BYTES)
    symbols = [
        Ragged(special_ids, np.arange(len(specials) + 1)),
        merge_fn(distinct.take(short)),
        Concatenator(vocabulary, merge_fn, margin=0).join_trees(
            merge_fn(leaves), n_leaves
        ),
    ]
    pretokens = Ragged(
        row_idx[encoded.indices.to_numpy()], np.searchsorted(offsets, texts.offsets)
    )
    return pretokens, Ragged.stack(symbols)
