"""Tree concatenation: build the BPE encoding of a long text by merging the encodings of its halves.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding
of that pair's text. Two overlapping encodings can therefore be spliced wherever they have the same
token at the same offset. A window around the split boundary is re-encoded, and doubled until it
shares one such token with the left half and another with the right half.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from linkrank.llm.ragged import Ragged, concat_ranges
from linkrank.llm.vocabulary import Vocabulary

INITIAL_CONTEXT_TOKENS = 16


def split_into_leaves(texts: Ragged, leaf_bytes: int) -> tuple[Ragged, np.ndarray]:
    """Bisect each text until its parts fit ``leaf_bytes``; return the leaves and the count per text."""
    leaf_counts = np.ones(len(texts), np.int64)
    while (too_long := texts.lengths > leaf_counts * leaf_bytes).any():
        leaf_counts[too_long] *= 2
    row_ids = np.repeat(np.arange(len(texts)), leaf_counts)
    starts = (
        texts.offsets[row_ids]
        + concat_ranges(0, leaf_counts) * texts.lengths[row_ids] // leaf_counts[row_ids]
    )
    return Ragged(texts.values, np.append(starts, len(texts.values))), leaf_counts


@dataclass(frozen=True)
class Concatenator:
    """Merges outputs of ``encode``, which may be incorrect within ``margin`` bytes of a split."""

    vocabulary: Vocabulary
    encode: Callable[[Ragged], Ragged]
    margin: int

    def join_trees(self, leaves: Ragged, leaf_counts: np.ndarray) -> Ragged:
        """Merge the encoded leaves from ``split_into_leaves`` bottom-up into one encoding per text."""
        nodes = iter(leaves)
        trees = [[next(nodes) for _ in range(count)] for count in leaf_counts]
        while pairs := [pair for tree in trees for pair in zip(tree[::2], tree[1::2])]:
            nodes = iter(self._join(pairs))
            trees = [[next(nodes) for _ in tree[1::2]] or tree for tree in trees]
        return Ragged.from_rows([root for (root,) in trees], np.int32)

    def _join(self, pairs: Sequence[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
        merged = {}
        context_size = INITIAL_CONTEXT_TOKENS
        while pending := [
            (i, *pair) for i, pair in enumerate(pairs) if i not in merged
        ]:
            contexts = [
                np.concatenate([left[-context_size:], right[:context_size]])
                for _, left, right in pending
            ]
            windows = self.encode(
                self.vocabulary.decode(Ragged.from_rows(contexts, np.int32))
            )
            for (pair_idx, left, right), window in zip(pending, windows):
                left_splice = self._handover(left, window, context_size)
                right_splice = left_splice and self._handover(
                    right[::-1], window[::-1], context_size
                )
                if left_splice and right_splice:
                    middle = window[left_splice[1] : len(window) - right_splice[1]]
                    parts = [
                        left[: left_splice[0]],
                        middle,
                        right[len(right) - right_splice[0] :],
                    ]
                    merged[pair_idx] = np.concatenate(parts)
            context_size *= 2
        return [merged[pair_idx] for pair_idx in range(len(pairs))]

    def _handover(
        self, half: np.ndarray, window: np.ndarray, context_size: int
    ) -> tuple[int, int] | None:
        """Find a splice point: the indices of a matching token in ``half`` and ``window``, or None.

        The window starts ``context_size`` tokens before the end of ``half``.
        """
        if context_size >= len(half):
            return 0, 0
        overlap = half[-context_size:]
        overlap_ends = self._ends(overlap)
        window_ends = self._ends(window)
        shared_ends, overlap_idx, window_idx = np.intersect1d(
            overlap_ends, window_ends, True, return_indices=True
        )
        matches = np.flatnonzero(
            (np.diff(overlap_idx) == 1)
            & (np.diff(window_idx) == 1)
            & (shared_ends[:-1] >= self.margin)
            & (shared_ends[1:] <= overlap_ends[-1] - self.margin)
        )
        if not len(matches):
            return None
        return (
            len(half) - context_size + overlap_idx[matches[0] + 1],
            window_idx[matches[0] + 1],
        )

    def _ends(self, token_ids: np.ndarray) -> np.ndarray:
        offsets = self.vocabulary.tokens.offsets
        return np.cumsum(offsets[token_ids + 1] - offsets[token_ids])
