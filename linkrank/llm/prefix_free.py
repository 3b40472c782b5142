"""Prefix-free parsing and suffix sorting based on it (Boucher et al., 2019).

A *window* is a fixed-length substring that is checked for duplicates. Its *trigger* is its first
position where the eight-byte rolling hash is below a threshold. If there is none, the position of
the minimum hash is used, which bounds phrase length on any input. Consecutive windows with the
same trigger start in the same *phrase*, which ends with that trigger.

A suffix of the corpus is thus a suffix of a phrase followed by a suffix of the parse. The suffix
array of the phrase dictionary orders the former and that of the parse breaks ties, so identical
windows sort next to each other. Only the first window of each suffix matters, so each phrase is
paired with its *context*: the bytes from its start to the end of its last window.
"""

from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from linkrank.llm.ragged import Ragged, lengths_to_offsets, concat_ranges, run_offsets
from linkrank.llm.words import eight_byte_windows, hash_slices, mix64

TRIGGER_BYTES = 8

# Texts are parsed this many bytes at a time to bound memory use regardless of their length.
BLOCK_BYTES = 1 << 19


class Phrases(NamedTuple):
    """Parsed phrases, run-length encoded where the context repeats, as in periodic text.

    Attributes:
        row: The index of the text that contains the phrase.
        start: The offset of the phrase in that text.
        windows: The number of windows that start in the phrase.
        reach: The offset of the trigger from the start of the phrase.
        repeats: The run length.
        anchor: A hash of the bytes, starting at the trigger, that all windows of the phrase
            contain. Identical windows have the same anchor.
        context: The 16-byte digest of the phrase's context.
    """

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    reach: np.ndarray
    repeats: np.ndarray
    anchor: np.ndarray
    context: np.ndarray


def parse_phrases(texts: Ragged, window_size: int) -> Phrases:
    """Parse texts into phrases for windows of ``window_size`` bytes. No phrase spans two texts."""
    block_starts = range(0, len(texts.values) + 1, BLOCK_BYTES)
    parts = [
        _parse_block(texts, block_start, window_size) for block_start in block_starts
    ]
    return Phrases(*map(np.concatenate, zip(*parts)))


def find_repeated_windows(
    contexts: Ragged, reach: np.ndarray, window_size: int
) -> Ragged:
    """Flag each window that occurs more than once across the given contexts."""
    starts = contexts.offsets[:-1]
    phrases = Ragged.from_slices(contexts.values, starts, reach + TRIGGER_BYTES)
    encoded = phrases.to_binary().dictionary_encode()
    dictionary = Ragged.from_arrow(encoded.dictionary)

    # Phrases are prefix-free, so parse suffixes sort in the same order as their underlying bytes.
    parse_suffixes = Ragged.from_slices(
        contexts.values, starts + reach, contexts.lengths - reach
    )
    parse_order = pc.sort_indices(parse_suffixes.to_binary()).to_numpy()
    parse_lcp = _common_prefix_lengths(parse_suffixes.take(parse_order))

    n_windows = contexts.lengths - window_size + 1
    dictionary_positions = concat_ranges(
        dictionary.offsets[encoded.indices.to_numpy()], n_windows
    )
    phrase_ranks = suffix_ranks(dictionary)[dictionary_positions]
    bytes_to_trigger = np.repeat(reach, n_windows) - concat_ranges(0, n_windows)
    parse_ranks = np.repeat(np.argsort(parse_order), n_windows)

    corpus_order = np.argsort(phrase_ranks * len(contexts) + parse_ranks)
    ties = np.flatnonzero(np.diff(phrase_ranks[corpus_order]) == 0)
    left = corpus_order[ties]
    right = corpus_order[ties + 1]
    lcp = bytes_to_trigger[left] + _range_minima(
        parse_lcp, parse_ranks[left], parse_ranks[right]
    )
    is_repeated = np.zeros(len(phrase_ranks), bool)
    is_repeated[left[lcp >= window_size]] = is_repeated[right[lcp >= window_size]] = (
        True
    )
    return Ragged(is_repeated, lengths_to_offsets(n_windows))


def suffix_ranks(strings: Ragged) -> np.ndarray:
    """Compute the inverse suffix array by prefix doubling. Equal suffixes share a rank."""
    size, depth = len(strings.values), 7
    remaining = np.repeat(strings.offsets[1:], strings.lengths) - np.arange(size)
    prefix_lengths = np.minimum(remaining, depth).astype(np.uint64)
    pad_bits = 64 - 8 * prefix_lengths
    keys = (
        eight_byte_windows(strings.values).byteswap() >> pad_bits << pad_bits
        | prefix_lengths
    )

    ranks = np.zeros(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        old_runs = run_offsets(ranks[tied])
        new_runs = run_offsets(keys[order])
        sizes = np.diff(new_runs)
        ranks[tied] += np.repeat(new_runs[:-1], sizes) - np.repeat(
            old_runs[:-1], np.diff(old_runs)
        )
        tied = tied[np.repeat(sizes > 1, sizes) & (remaining[tied] >= depth)]
        next_ranks = np.where(
            remaining[tied] > depth, ranks.take(tied + depth, mode="clip") + 1, 0
        )
        keys = ranks[tied] * (size + 1) + next_ranks
        depth *= 2
    return ranks


def _parse_block(texts: Ragged, block_start: int, window_size: int) -> Phrases:
    """Parse the phrases of the windows that start in the block at byte offset ``block_start``."""
    data = texts.values[block_start : block_start + BLOCK_BYTES + window_size]
    low = np.clip(texts.offsets[:-1] - block_start, 0, BLOCK_BYTES)
    high = np.clip(texts.offsets[1:] - window_size + 1 - block_start, low, BLOCK_BYTES)
    positions = concat_ranges(low, high - low)

    anchor_bytes = max(TRIGGER_BYTES, window_size // 4)
    triggers = _next_triggers(data, window_size - anchor_bytes)[positions]
    bounds = run_offsets(triggers)
    starts = positions[bounds[:-1]]
    triggers = triggers[bounds[:-1]]
    n_windows = np.diff(bounds)
    rows = np.searchsorted(texts.offsets, block_start + starts, "right") - 1

    buffer = data.tobytes()
    ends = starts + n_windows + window_size - 1
    digests = b"".join(
        xxh3_128_digest(buffer[a:b]) for a, b in zip(starts.tolist(), ends.tolist())
    )
    contexts = np.frombuffer(digests, np.uint64).reshape(-1, 2)
    runs = run_offsets(rows, *contexts.T)
    run_starts = runs[:-1]
    return Phrases(
        rows[run_starts],
        block_start + starts[run_starts] - texts.offsets[rows[run_starts]],
        n_windows[run_starts],
        triggers[run_starts] - starts[run_starts],
        np.diff(runs),
        hash_slices(
            data, triggers[run_starts], np.full(len(run_starts), anchor_bytes)
        ).view(np.int64),
        contexts[run_starts].view(np.uint8),
    )


def _next_triggers(data: np.ndarray, max_offset: int) -> np.ndarray:
    """Return the trigger for each position, at most ``max_offset`` bytes ahead."""
    hashes = mix64(eight_byte_windows(data)) >> 32
    hashes[hashes < 2**33 // (max_offset + 2)] = 0
    min_keys = hashes << 32 | np.arange(len(data), dtype=np.uint64)
    span = 1
    while span <= max_offset:
        step = min(span, max_offset + 1 - span)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        span += step
    return (min_keys & 0xFFFFFFFF).view(np.int64)


def _common_prefix_lengths(strings: Ragged) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each pair of adjacent strings."""
    lengths = strings.lengths
    in_bounds = np.arange(lengths.max() + 1) < lengths[:, None]
    padded = np.zeros(in_bounds.shape, np.uint8)
    padded[in_bounds] = strings.values
    return np.argmin(
        (padded[:-1] == padded[1:]) & in_bounds[:-1] & in_bounds[1:], axis=1
    )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty slice of ``values``."""
    minima = np.empty(len(starts), values.dtype)
    pending, span = np.arange(len(starts)), 1
    while len(pending):
        minima[pending] = np.minimum(
            values[starts[pending]], values[ends[pending] - span]
        )
        pending = pending[ends[pending] - starts[pending] > 2 * span]
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return minima
