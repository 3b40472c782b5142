"""Weighted MinHash fingerprints using improved consistent weighted sampling (Ioffe, 2010).

A document is a bag of terms weighted by term frequency. Each sample selects one term and a quantized
level of its weight, using gamma variates that depend only on the term. Two documents share a sample
with probability sum(min of the weights) / sum(max of the weights), their generalised Jaccard
similarity. Fingerprints need no corpus statistics, so they remain valid as the corpus changes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, length, lit, sequence, substring

from linkrank.functions.columns import fill_null
from linkrank.llm.batches import chunked_udf
from linkrank.llm.ragged import Ragged, matrix_to_ragged, run_offsets
from linkrank.llm.words import mix64, shingles, word_hashes

SAMPLE_BYTES = 4

# Number of (term, sample) pairs per batch, sized so that their variates fit in the CPU cache.
CELLS_PER_BATCH = 1 << 15


def fingerprint(
    text: Column | str, n_samples: int = 64, shingle_size: int = 2
) -> Column:
    """Compute a fingerprint of the full text, four bytes per sample, without a shuffle.

    Terms are shingles of ``shingle_size`` words, with A-Z lowercased; a shorter text is one term.
    Identical texts have identical fingerprints. Null, empty and blank texts map to all zeros.
    The result does not depend on any other column or row.
    """
    if n_samples < 1 or shingle_size < 1:
        raise ValueError("a fingerprint needs a sample, and a term needs a word")

    def compute_fingerprints(texts: Ragged) -> pa.Array:
        terms, counts = shingles(word_hashes(texts), shingle_size).tally()
        samples = weighted_minhash(terms, counts, n_samples).astype("<u4")
        return matrix_to_ragged(samples.view(np.uint8)).to_binary()

    return chunked_udf(compute_fingerprints, "binary")(fill_null(text, ""))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching samples in two fingerprints, or null if either is null."""
    positions = sequence(lit(1), length(left), lit(SAMPLE_BYTES))

    def add_match(acc: Column, position: Column) -> Column:
        left_sample, right_sample = (
            substring(side, position, SAMPLE_BYTES) for side in (left, right)
        )
        return acc + (left_sample == right_sample).cast("int")

    return aggregate(positions, lit(0), add_match) * SAMPLE_BYTES / length(left)


def weighted_minhash(terms: Ragged, weights: np.ndarray, n_samples: int) -> np.ndarray:
    """Compute the sample hashes for each row of distinct 64-bit terms with positive weights.

    The random bits for a (term, sample) pair are the product of their odd seeds. For a given
    sample this is a bijection on the term seeds, so they remain uniform and independent.
    """
    term_seeds = _random_odd_integers(terms.values)
    sample_seeds = _random_odd_integers(np.arange(n_samples, dtype=np.uint64))
    log_weights = np.log(weights, dtype=np.float32)
    row_ids = terms.row_numbers

    # Positive floats sort like their bit patterns, so pack the cost and term index into one integer key.
    min_keys = np.full((len(terms), n_samples), np.iinfo(np.uint64).max)
    batch_size = max(1, CELLS_PER_BATCH // n_samples)
    for offset in range(0, len(row_ids), batch_size):
        batch = slice(offset, offset + batch_size)
        costs, _ = _draw_samples(
            term_seeds[:, batch], sample_seeds[:, :, None], log_weights[batch]
        )
        packed_keys = costs.view(np.uint32).astype(np.uint64)
        packed_keys <<= 32
        packed_keys |= np.arange(offset, offset + costs.shape[1], dtype=np.uint64)
        starts = run_offsets(row_ids[batch])[:-1]
        rows = row_ids[batch][starts]
        min_keys[rows] = np.minimum(
            min_keys[rows], np.minimum.reduceat(packed_keys, starts, axis=1).T
        )

    samples = np.zeros_like(min_keys)
    selected_idx = min_keys[terms.lengths > 0] & 0xFFFFFFFF
    _, levels = _draw_samples(
        term_seeds[:, selected_idx], sample_seeds, log_weights[selected_idx]
    )
    levels = levels.astype(np.int64).view(np.uint64)
    samples[terms.lengths > 0] = mix64(terms.values[selected_idx] ^ mix64(levels))
    return samples


def _random_odd_integers(keys: np.ndarray) -> np.ndarray:
    """Return five rows of pseudorandom odd 32-bit integers, one per uniform variate of a draw."""
    streams = mix64(np.arange(5, dtype=np.uint64))[:, None]
    return mix64(keys ^ streams).astype(np.uint32) | 1


def _draw_samples(
    term_seeds: np.ndarray, sample_seeds: np.ndarray, log_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cost and level of each (term, sample) pair. A sample selects its lowest-cost term."""
    u1, u2, u3, u4, phase = (
        _bits_to_uniform(term * sample)
        for term, sample in zip(term_seeds, sample_seeds)
    )
    # The negative log of a product of two uniform variates is Gamma(2, 1) distributed.
    spacing = -np.log(u1 * u2)
    scale = -np.log(u3 * u4)
    levels = np.floor(log_weights / spacing + phase)
    return scale * np.exp(spacing * (phase - levels - 1)), levels


def _bits_to_uniform(odd_bits: np.ndarray) -> np.ndarray:
    """Map odd 32-bit integers to the open interval (0, 1), even when float32 rounds up."""
    uniforms = odd_bits.astype(np.float32)
    uniforms *= (1 - 2.0**-23) / 2**32
    return uniforms
