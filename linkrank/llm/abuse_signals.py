"""Dense document-level abuse features for the tree model in ``toxicity``."""

import string
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa

from linkrank.llm.ragged import Ragged
from linkrank.llm.words import Runs, byte_lookup_table, eight_byte_windows, mix64

# Maps leetspeak characters, used to evade filters, back to the letters they replace.
LEETSPEAK_TABLE = bytes.maketrans(b"013457@$", b"oieastas")

# Second-person pronouns in English, French, German and Spanish.
SECOND_PERSON = "you your yours yourself u ur tu toi ton ta tes vous votre du dich dir dein deine tú usted tus"

# Common English insults, flagged even if they never appear in the labelled data.
INSULTS = (
    "asshole bastard bitch clown disgusting dumb idiot imbecile jerk loser moron pathetic scum"
    " stupid trash worthless"
)

# Prefix lengths in bytes. Prefixes are used as terms alongside whole words to cover unseen inflections.
STEM_BYTES = (4, 5, 6, 7, 8)

# Thresholds for counting words by strength: the probability that a text containing the word is toxic.
STRENGTH_LEVELS = (0.4, 0.6, 0.8, 0.95)

PROXIMITY_WINDOW_WORDS = 5

# Minimum denominator for damped densities, which limits the effect of one word in a short text. Raw
# counts are not used as features: incidental matches accumulate in long texts and cause false positives.
DAMPING_WORDS = 200

WORD_SIGNALS = (
    "strength",
    *(f"strength_{level}" for level in STRENGTH_LEVELS),
    "near_second_person",
    "second_person",
    "shouted",
    "obfuscated",
)
FEATURE_NAMES = (
    *(
        f"{signal}_{kind}"
        for kind in ("density", "damped_density")
        for signal in WORD_SIGNALS
    ),
    "capitals",
    "exclamations",
    "masking_symbols",
)

LETTERS = string.ascii_letters.encode() + bytes(range(0x80, 0x100))
OBFUSCATION_CHARS = string.digits.encode() + b"@$*"


@dataclass(frozen=True)
class Lexicon:
    """Hashed terms and their strengths, with one strength column per lexicon version."""

    terms: pd.Index
    strengths: np.ndarray


@dataclass(frozen=True)
class Words:
    """Tokenized texts, lowercased, with punctuation removed and leetspeak normalized.

    Attributes:
        terms: Term hashes, one row for whole words and one per stem length; 0 if a word is too short.
    """

    runs: Runs
    terms: np.ndarray

    @classmethod
    def of(cls, texts: Ragged) -> "Words":
        runs = Runs.of(
            texts, byte_lookup_table(LETTERS + OBFUSCATION_CHARS).take(texts.values)
        )
        normalized = np.frombuffer(
            texts.values.tobytes().lower().translate(LEETSPEAK_TABLE), np.uint8
        )
        prefixes = eight_byte_windows(normalized)[runs.starts]
        stems = [
            mix64(prefixes << 64 - 8 * n) * (runs.lengths >= n) for n in STEM_BYTES
        ]
        return cls(runs, np.array([runs.hashes(normalized).values, *stems]))

    def densities(self) -> tuple[Ragged, np.ndarray]:
        """Return each text's distinct terms and their frequencies, normalized by word count."""
        terms_by_text = Ragged(
            self.terms.T.ravel(), self.runs.offsets * len(self.terms)
        )
        terms, counts = terms_by_text.where(terms_by_text.values != 0).tally()
        return terms, counts / np.diff(self.runs.offsets)[terms.row_numbers]


def extract_features(
    texts: Ragged, lexicon: Lexicon, versions: np.ndarray
) -> np.ndarray:
    """Compute one row of ``FEATURE_NAMES`` per text, using its lexicon version from ``versions``."""
    words = Words.of(texts)
    tokens = Ragged(words.terms[0], words.runs.offsets)
    row_ids = tokens.row_numbers

    strength = np.isin(tokens.values, _hash_words(INSULTS)).astype(np.float32)
    for terms in words.terms:
        valid_idx = np.flatnonzero(terms)
        lexicon_idx = lexicon.terms.get_indexer(terms[valid_idx].view(np.int64))
        matched_idx = valid_idx[lexicon_idx >= 0]
        learned_strength = lexicon.strengths[
            lexicon_idx[lexicon_idx >= 0], versions[row_ids[matched_idx]]
        ]
        strength[matched_idx] = np.maximum(strength[matched_idx], learned_strength)

    is_second_person = np.isin(tokens.values, _hash_words(SECOND_PERSON))
    is_upper = byte_lookup_table(string.ascii_uppercase.encode()).take(texts.values)
    last_byte_idx = words.runs.starts + words.runs.lengths - 1
    word_signals = [
        strength,
        *(strength >= level for level in STRENGTH_LEVELS),
        _find_near_targets(strength >= STRENGTH_LEVELS[0], is_second_person, row_ids),
        is_second_person,
        is_upper[words.runs.starts]
        & is_upper[last_byte_idx]
        & (words.runs.lengths > 2),
        _find_obfuscated_words(texts.values, words.runs),
    ]
    byte_masks = [
        is_upper,
        *(byte_lookup_table(chars).take(texts.values) for chars in (b"!?", b"#$%&*@")),
    ]
    counts = np.column_stack([tokens.sums(signal) for signal in word_signals])
    byte_counts = np.column_stack(
        [
            np.diff(np.searchsorted(np.flatnonzero(mask), texts.offsets))
            for mask in byte_masks
        ]
    )
    return np.column_stack(
        [
            counts / np.maximum(tokens.lengths, 1)[:, None],
            counts / np.maximum(tokens.lengths, DAMPING_WORDS)[:, None],
            byte_counts / np.maximum(texts.lengths, 1)[:, None],
        ]
    )


@cache
def _hash_words(word_list: str) -> np.ndarray:
    return Words.of(Ragged.from_arrow(pa.array([word_list]))).terms[0]


def _find_near_targets(
    is_flagged: np.ndarray, is_target: np.ndarray, row_ids: np.ndarray
) -> np.ndarray:
    """Return a mask of flagged words within ``PROXIMITY_WINDOW_WORDS`` of a target in the same text."""
    positions = np.flatnonzero(is_flagged)
    windows = np.clip(
        positions[:, None]
        + np.arange(-PROXIMITY_WINDOW_WORDS, PROXIMITY_WINDOW_WORDS + 1),
        0,
        len(row_ids) - 1,
    )
    is_near = np.zeros(len(is_flagged), bool)
    is_near[positions] = (
        is_target[windows] & (row_ids[windows] == row_ids[positions, None])
    ).any(axis=1)
    return is_near


def _find_obfuscated_words(data: np.ndarray, words: Runs) -> np.ndarray:
    """Return a mask of words with an obfuscation character between letters, or a tripled letter."""
    is_letter = byte_lookup_table(LETTERS).take(data)
    is_symbol = byte_lookup_table(OBFUSCATION_CHARS).take(data)
    is_tripled = (data[:-2] == data[1:-1]) & (data[:-2] == data[2:])
    positions = np.flatnonzero(
        is_letter[:-2] & is_letter[2:] & (is_symbol[1:-1] | is_tripled)
    )
    word_idx = np.searchsorted(words.starts, positions, "right") - 1
    is_obfuscated = np.zeros(len(words.starts), bool)
    is_obfuscated[
        word_idx[positions + 2 < words.starts[word_idx] + words.lengths[word_idx]]
    ] = True
    return is_obfuscated
