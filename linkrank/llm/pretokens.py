r"""Split texts into pre-tokens, whose boundaries BPE merges never cross.

The boundaries match those of the byte-level regex

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

applied between special tokens. Each boundary depends on only a few neighboring characters, so all
boundaries in a chunk are found with vectorized comparisons.
"""

import re
from collections.abc import Collection
from functools import cache

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from linkrank.llm.ragged import Ragged

LETTER, NUMBER, OTHER, SPACE = range(4)

CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Except for special tokens, a boundary depends only on bytes within this distance.
CONTEXT_BYTES = 16


def pretoken_offsets(texts: Ragged, specials: Collection[bytes]) -> np.ndarray:
    """Return the pre-token offsets of all texts. A text may start or end mid-character."""
    data = texts.values
    special_spans = _find_special_tokens(specials, texts)
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[texts.offsets] = is_hard_boundary[special_spans.ravel()] = True

    classes = _classify_bytes(data)
    is_boundary = is_hard_boundary.copy()
    is_boundary[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last character of a whitespace run. A plain space joins the next pre-token.
    last = np.flatnonzero(
        (classes[:-1] == SPACE) & is_boundary[1:-1] & ~is_hard_boundary[1:-1]
    )
    is_boundary[last[data[last] == ord(" ")] + 1] = False
    for _ in range(2):
        last -= _is_continuation_byte(data[last])
    is_boundary[last] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True

    for start, end in special_spans:
        is_boundary[start + 1 : end] = False
    return np.flatnonzero(is_boundary)


def _find_special_tokens(specials: Collection[bytes], texts: Ragged) -> np.ndarray:
    """Return the start and end offsets of each special token that lies within a single text."""
    matches = (
        re.finditer(b"|".join(map(re.escape, specials)), texts.values)
        if specials
        else []
    )
    spans = np.array([match.span() for match in matches], np.int64).reshape(-1, 2)
    text_ends = texts.offsets[np.searchsorted(texts.offsets, spans[:, 0], "right")]
    return spans[spans[:, 1] <= text_ends]


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each byte with the class of the UTF-8 character it belongs to."""
    classes = np.array(
        [_classify_code_point(b) if b < 0x80 else OTHER for b in range(256)], np.uint8
    ).take(data)
    starts = np.flatnonzero(data >= 0xC0)
    lead_bytes = data[starts].astype(np.int32)
    sizes = 2 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
    code_points = lead_bytes & (0x7F >> sizes)
    is_complete = np.ones(len(starts), bool)
    for i in range(1, 4):
        next_bytes = data.take(starts + i, mode="clip")
        is_complete &= (i >= sizes) | (
            _is_continuation_byte(next_bytes) & (starts + i < len(data))
        )
        code_points = np.where(
            i < sizes, code_points << 6 | next_bytes & 0x3F, code_points
        )

    starts = starts[is_complete]
    sizes = sizes[is_complete]
    distinct, inverse = np.unique(code_points[is_complete], return_inverse=True)
    char_classes = np.array(
        [_classify_code_point(cp) for cp in distinct.tolist()], np.uint8
    )[inverse]
    for i in range(4):
        classes[starts[i < sizes] + i] = char_classes[i < sizes]
    return classes


@cache
def _classify_code_point(code_point: int) -> int:
    """Classify a code point with ``tokenizers``, whose Unicode version may differ from Python's."""
    if code_point > 0x10FFFF or 0xD800 <= code_point <= 0xDFFF:
        return OTHER
    pretokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")):
        if len(pretokenizer.pre_tokenize_str(example + chr(code_point))) == 1:
            return char_class
    return SPACE
