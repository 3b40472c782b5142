"""Language-independent document statistics for separating prose from low-quality text."""

import string

import numpy as np

from linkrank.llm.ragged import Ragged
from linkrank.llm.words import Runs, fold_case, shingles, word_runs

BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "full_stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "quotes_and_dashes": b"'\"()-",
}
SYMBOL_CLASS_INDEX = len(BYTE_CLASSES)

NAMES = (
    *BYTE_CLASSES,
    "symbols",
    "short_words",
    "long_words",
    "capitalized_words",
    "words_without_leading_letter",
    "distinct_words",
    "commonest_word",
    "repeated_word_pairs",
    "repeated_five_words",
    "repeated_lines",
    "log_words",
    "log_word_length",
    "log_line_length",
)


def measure(texts: Ragged) -> np.ndarray:
    """Compute one feature row per text, with columns in ``NAMES`` order.

    Fractions in [0, 1] come first, followed by log-scaled features. Empty texts yield all zeros.
    """
    class_lookup = np.full(256, SYMBOL_CLASS_INDEX, np.uint8)
    for class_index, members in enumerate(BYTE_CLASSES.values()):
        class_lookup[list(members)] = class_index
    byte_classes = class_lookup.take(texts.values)
    bin_indices = (
        np.repeat(
            np.arange(len(texts), dtype=np.int32) * (SYMBOL_CLASS_INDEX + 1),
            texts.lengths,
        )
        + byte_classes
    )
    class_counts = np.bincount(
        bin_indices, minlength=len(texts) * (SYMBOL_CLASS_INDEX + 1)
    ).reshape(len(texts), -1)

    runs = word_runs(texts)
    words = runs.hashes(fold_case(texts.values))
    vocabulary, counts = words.tally()
    first_byte_classes = byte_classes[runs.starts]
    word_counts = [
        words.sums(runs.lengths <= 3),
        words.sums(runs.lengths >= 20),
        words.sums(first_byte_classes == NAMES.index("capitals")),
        words.sums(first_byte_classes > NAMES.index("capitals")),
        vocabulary.lengths,
        vocabulary.reduce(np.maximum, counts - 1),
    ]
    lines = Runs.of(texts, texts.values != ord("\n")).hashes(texts.values)
    return np.column_stack(
        [
            _safe_ratio(class_counts, texts.lengths[:, None]),
            _safe_ratio(np.column_stack(word_counts), words.lengths[:, None]),
            *map(_duplicate_fraction, (shingles(words, 2), shingles(words, 5), lines)),
            np.log1p(words.lengths),
            np.log1p(_safe_ratio(words.sums(runs.lengths), words.lengths)),
            np.log1p(_safe_ratio(texts.lengths, lines.lengths)),
        ]
    ).astype(np.float32)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _duplicate_fraction(items: Ragged) -> np.ndarray:
    return _safe_ratio(items.lengths - items.tally()[0].lengths, items.lengths)
