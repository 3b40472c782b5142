"""A byte-level BPE vocabulary, read from the JSON format of the ``tokenizers`` library."""

import json
from dataclasses import dataclass
from itertools import count
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from linkrank.llm.ragged import Ragged

# Bytes that the file format maps to their own code point. The rest map to U+0100 onwards.
PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}

NO_MERGE = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for encoding and decoding, shipped with the tasks (a few megabytes).

    Attributes:
        tokens: The bytes of each token, indexed by id.
        byte_ids: The token id of each single byte.
        pairs: The two input ids of each merge, packed into one integer and indexed by rank.
        merged_ids: The output id of each merge, indexed by rank.
        special_ids: The ids of special tokens, which always encode as a single token.
    """

    tokens: Ragged
    byte_ids: np.ndarray
    pairs: pd.Index
    merged_ids: np.ndarray
    special_ids: dict[bytes, int]

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a vocabulary from a local file. Raises ValueError for unsupported settings."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(spec)
        vocab = spec["model"]["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        left, right, merged = (
            np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int32)
            .reshape(-1, 3)
            .T
        )
        special_ids = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        _require_no_overlap(list(special_ids))

        code_points = count(0x100)
        char_to_byte = {
            chr(b if b in PRINTABLE_BYTES else next(code_points)): b for b in range(256)
        }
        id_to_bytes = {token_id: text for text, token_id in special_ids.items()}
        for token, token_id in vocab.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(char_to_byte[char] for char in token)
        tokens = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]

        ranks = np.arange(len(merges))
        rank_by_id = np.full(len(tokens), -1)
        rank_by_id[merged] = ranks
        if (np.maximum(rank_by_id[left], rank_by_id[right]) >= ranks).any():
            raise ValueError(
                "every merge must come after the merges that make its two parts"
            )
        return cls(
            Ragged.from_arrow(pa.array(tokens, pa.binary())),
            np.array([vocab[char] for char in char_to_byte], np.int32),
            pd.Index(_pack_pairs(left, right)),
            merged.copy(),
            special_ids,
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of ids, or ``NO_MERGE`` if it has none."""
        return self.pairs.get_indexer(_pack_pairs(left, right)).astype(np.uint32)

    def decode(self, ids: Ragged) -> Ragged:
        """Decode each row of token ids to bytes, skipping unknown ids."""
        valid_ids = ids.where((ids.values >= 0) & (ids.values < len(self.tokens)))
        token_bytes = self.tokens.take(valid_ids.values)
        return Ragged(token_bytes.values, token_bytes.offsets[valid_ids.offsets])


def _pack_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack id pairs into unique keys. The odd multiplier exceeds any id and spreads the hashes."""
    return left.astype(np.int64) * 0x9E3779B1 + right


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or spec.get("normalizer")
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in spec["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE without a normaliser is supported")


def _require_no_overlap(tokens: list[bytes]) -> None:
    """Reject special tokens that can overlap, so that each can be matched without lookbehind."""
    prefixes = {text[:end] for text in tokens for end in range(1, len(text))}
    suffixes = {text[start:] for text in tokens for start in range(1, len(text))}
    if prefixes & suffixes or any(a in b for a in tokens for b in tokens if a != b):
        raise ValueError("added tokens that can overlap each other are not supported")
