"""Platform-independent 64-bit hashes of the words and word shingles in UTF-8 texts.

A word is a maximal run of bytes other than ASCII whitespace. Case is folded for A-Z only, so
nothing depends on a locale or on the Unicode version.
"""

from dataclasses import dataclass

import numpy as np

from linkrank.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def eight_byte_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each position as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each byte slice. Slices must be non-empty."""
    n_blocks = (lengths + 7) >> 3
    block_idx = concat_ranges(0, n_blocks)
    blocks = eight_byte_windows(data)[np.repeat(starts, n_blocks) + 8 * block_idx]
    offsets = lengths_to_offsets(n_blocks)
    # Shift the bytes that lie beyond a slice out of its last block.
    blocks[offsets[1:] - 1] <<= (8 * (-lengths & 7)).astype(np.uint64)
    sums = np.add.reduceat(
        mix64(blocks + block_idx.view(np.uint64) * GOLDEN_GAMMA), offsets[:-1]
    )
    return mix64(sums + lengths.astype(np.uint64))


def fold_case(data: np.ndarray) -> np.ndarray:
    """Convert A-Z to lowercase, leaving all other bytes unchanged."""
    return np.frombuffer(data.tobytes().lower(), np.uint8)


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))


@dataclass(frozen=True)
class Runs:
    """Slices of a batch of texts. The slices of text ``i`` start at index ``offsets[i]``."""

    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Ragged, mask: np.ndarray) -> "Runs":
        """Find the maximal runs where ``mask`` is true. Runs never cross a text boundary."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[texts.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return cls(starts, ends - starts, np.searchsorted(starts, texts.offsets))

    def hashes(self, data: np.ndarray) -> Ragged:
        """Return the hashes of these slices of ``data``, grouped by text."""
        return Ragged(hash_slices(data, self.starts, self.lengths), self.offsets)


def word_runs(texts: Ragged) -> Runs:
    data = texts.values
    return Runs.of(texts, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))


def word_hashes(texts: Ragged) -> Ragged:
    """Hash the case-folded words of each text, preserving their order."""
    return word_runs(texts).hashes(fold_case(texts.values))


def shingles(words: Ragged, width: int) -> Ragged:
    """Hash each window of ``width`` consecutive words, in order.

    A text with fewer than ``width`` words yields one shingle, or none if it has no words.
    """
    n_words = words.lengths
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    starts = concat_ranges(words.offsets[:-1], n_shingles)
    n_available = np.repeat(n_words, n_shingles)
    hashes = np.zeros(len(starts), np.uint64)
    for position in range(width):
        word = words.values.take(starts + position, mode="clip")
        hashes = mix64(hashes + word * (position < n_available))
    return Ragged(hashes, lengths_to_offsets(n_shingles))
