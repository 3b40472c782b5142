"""SuperMinHash set signatures (Ertl, 2017) and locality-sensitive hashing (LSH) banding.

Each element seeds its own random permutation of the slots and generates ``j + uniform`` for its
j-th slot. Each slot keeps the minimum. As with MinHash, the probability that two sets match in a
slot equals their Jaccard similarity. However, an element that sets the minimum of one slot is less
likely to set another, which reduces the variance by up to half. Processing an element can also
stop early, once ``j`` exceeds every slot value.
"""

from dataclasses import dataclass

import numpy as np

from linkrank.llm.ragged import Ragged
from linkrank.llm.words import GOLDEN_GAMMA, mix64

# Slot indices must fit in one byte.
MAX_SLOTS = 256

# Limits the size of the table that stores one permutation per element.
ELEMENTS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class Banding:
    """LSH banding: two sets are a candidate pair if all ``rows`` slots of any band match."""

    bands: int
    rows: int

    @classmethod
    def for_similarity(cls, similarity: float, miss_rate: float = 1e-5) -> "Banding":
        """Return the most selective banding for the given Jaccard similarity.

        The false negative rate for pairs of that similarity is at most ``miss_rate``.
        """
        for rows in range(MAX_SLOTS, 0, -1):
            if (1 - similarity**rows) ** (MAX_SLOTS // rows) <= miss_rate:
                return cls(MAX_SLOTS // rows, rows)
        raise ValueError(
            f"{MAX_SLOTS} slots cannot find pairs of similarity {similarity} reliably"
        )

    def buckets(self, sets: Ragged) -> np.ndarray:
        """Return one bucket hash per band for each set of 64-bit elements."""
        signatures = compute_signatures(sets, self.bands * self.rows).reshape(
            len(sets), self.bands, self.rows
        )
        hashes = mix64(np.arange(self.bands, dtype=np.uint64))
        for row in range(self.rows):
            hashes = mix64(hashes + signatures[:, :, row])
        return hashes.view(np.int64)


def compute_signatures(sets: Ragged, n_slots: int) -> np.ndarray:
    """Return one signature per set. Each slot packs the rank ``j`` above a 32-bit fraction."""
    if not 0 < n_slots <= MAX_SLOTS:
        raise ValueError(f"a signature has 1 to {MAX_SLOTS} slots")
    signatures = np.full((len(sets), n_slots), np.iinfo(np.uint64).max)
    set_ids = sets.row_numbers
    for start in range(0, len(set_ids), ELEMENTS_PER_BATCH):
        batch = slice(start, start + ELEMENTS_PER_BATCH)
        _update_slots(signatures, sets.values[batch], set_ids[batch])
    return signatures


def _update_slots(
    signatures: np.ndarray, rng_states: np.ndarray, set_ids: np.ndarray
) -> None:
    """Update signatures in place with vectorized Fisher-Yates shuffles, one rank per iteration."""
    n_slots = signatures.shape[1]
    permutations = np.tile(np.arange(n_slots, dtype=np.uint8), len(rng_states))
    offsets = np.arange(len(rng_states)) * n_slots
    active_sets = np.unique(set_ids)
    for rank in range(n_slots):
        rng_states = rng_states + GOLDEN_GAMMA
        random_bits = mix64(rng_states)
        swap_indices = (
            offsets
            + rank
            + ((random_bits >> 32) * (n_slots - rank) >> 32).view(np.int64)
        )
        slot_indices = permutations[swap_indices]
        permutations[swap_indices] = permutations[offsets + rank]
        np.minimum.at(
            signatures.ravel(),
            set_ids * n_slots + slot_indices,
            random_bits & 0xFFFFFFFF | rank << 32,
        )

        can_improve = signatures[active_sets].max(axis=1) >> 32 > rank
        if not can_improve.any():
            return
        if not can_improve.all():
            active_sets = active_sets[can_improve]
            is_active = np.isin(set_ids, active_sets, kind="table")
            rng_states = rng_states[is_active]
            set_ids = set_ids[is_active]
            offsets = offsets[is_active]
