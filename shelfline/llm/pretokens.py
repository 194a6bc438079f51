"""Pre-tokenization: split texts into the pre-tokens that byte-pair encoding processes independently."""

import sys
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import regex

from shelfline.llm.batches import split_bytes, flatten_to_bytes

# The split pattern used by common byte-level BPE vocabularies, and the contraction suffixes it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTION_SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

# Maps UTF-8 texts to a flat array of pre-tokens and offsets: the index of each text's first pre-token, then the total.
Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


def make_splitter(pattern: str = SPLIT_PATTERN) -> Splitter:
    """Return a function that splits texts into matches of `pattern`. The default pattern has a vectorized fast path."""
    if pattern == SPLIT_PATTERN:
        return partial(_split_by_classes, _character_classes())
    return partial(_split_by_pattern, pattern)


def _split_by_pattern(pattern: str, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    matches = [
        [match[0] for match in regex.finditer(pattern, text.decode())]
        for text in texts.to_pylist()
    ]
    list_array = pa.array(matches, pa.list_(pa.large_binary()))
    return list_array.values, list_array.offsets.to_numpy()


def _character_classes() -> np.ndarray:
    characters = "".join(map(chr, range(sys.maxunicode + 1)))
    classes = np.full(len(characters), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        for match in regex.finditer(pattern, characters):
            classes[match.start() : match.end()] = char_class
    return classes


def _split_by_classes(
    classes: np.ndarray, texts: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    data, text_offsets = flatten_to_bytes(texts)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    char_classes = classes.take(code_points)

    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[np.searchsorted(char_offsets, text_offsets)] = True
    is_token_start = is_text_start.copy()
    is_token_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a token. If it is a plain space, it becomes that token's prefix.
    is_last_whitespace = (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_text_start[1:-1]
    )
    is_token_start[:-2] |= is_last_whitespace
    is_token_start[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_token_start[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTION_SUFFIXES:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_token_start[matches + 1], is_token_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )

    token_offsets = char_offsets[is_token_start]
    return split_bytes(data, token_offsets), np.searchsorted(
        token_offsets, text_offsets
    )
