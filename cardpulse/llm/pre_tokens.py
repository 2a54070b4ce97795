"""Vectorised pre-tokenization of a batch of texts for a byte-level BPE tokenizer.

A pre-token is an English contraction; a run of letters, of digits or of other symbols, with its leading space; or a run
of whitespace, excluding its last character when other text follows.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from cardpulse.llm.words import sizes_to_offsets, dictionary_encode_words

_LETTER, _DIGIT, _MARK, _SPACE = range(4)
_CHAR_CLASS_PREFIXES = {_LETTER: "a", _DIGIT: "1", _MARK: "!"}
_CONTRACTION = rb"'(?:s|t|re|ve|m|ll|d)"


def _classify_code_points(code_points: Sequence[int]) -> np.ndarray:
    """Classify each code point by probing the tokenizer, so that the classes match its Unicode version."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)

    def classify_char(char: str) -> int:
        matches = (
            char_class
            for char_class, prefix in _CHAR_CLASS_PREFIXES.items()
            if len(pre_tokenizer.pre_tokenize_str(prefix + char)) == 1
        )
        return next(matches, _SPACE)

    return np.array([classify_char(chr(code)) for code in code_points], np.uint8)


def _classify_bytes(data: bytes) -> np.ndarray:
    """Return the character class for each byte of UTF-8 text."""
    raw = np.frombuffer(data, np.uint8)
    char_classes = np.frombuffer(
        bytearray(data).translate(
            _classify_code_points(range(128)).tobytes() + bytes(128)
        ),
        np.uint8,
    )
    non_ascii = np.flatnonzero(raw >= 0x80)
    code_points = np.frombuffer(
        raw[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct, inverse = np.unique(code_points, return_inverse=True)
    char_classes[non_ascii] = _classify_code_points(distinct)[inverse][
        np.cumsum(raw[non_ascii] >= 0xC0) - 1
    ]
    return char_classes


def split_pre_tokens(
    texts: pa.Array, added_tokens: Sequence[str]
) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Split texts into pre-tokens, returning the text index of each and the dictionary-encoded pre-tokens in order.

    An added token, such as the end-of-text marker, is a separate pre-token and terminates the preceding text.
    """
    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = b"".join(encoded)
    text_offsets = sizes_to_offsets([len(text) for text in encoded])
    added_pattern = re.compile(
        "|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True))).encode()
    )
    search_ranges = zip(text_offsets, text_offsets[1:]) if added_tokens else ()
    added_spans = [
        match.span()
        for start, end in search_ranges
        for match in added_pattern.finditer(data, start, end)
    ]

    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[
        [*text_offsets, *(offset for span in added_spans for offset in span)]
    ] = True
    raw = np.frombuffer(data, np.uint8)
    char_classes = _classify_bytes(data)
    is_start = is_hard_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    last_spaces = np.flatnonzero(
        (char_classes[:-1] == _SPACE) & is_start[1:-1] & ~is_hard_boundary[1:-1]
    )
    is_start[last_spaces + 1] = raw[last_spaces] != ord(" ")
    while (is_continuation_byte := raw[last_spaces] & 0xC0 == 0x80).any():
        last_spaces -= is_continuation_byte
    is_start[last_spaces] = True

    for start, end in (match.span() for match in re.finditer(_CONTRACTION, data)):
        if is_start[start] and not is_hard_boundary[start + 1 : end].any():
            is_start[start + 1], is_start[end] = False, True
    for start, end in added_spans:
        is_start[start + 1 : end] = False

    token_offsets = np.flatnonzero(is_start)
    text_indices = np.repeat(
        np.arange(len(encoded)), np.diff(np.searchsorted(token_offsets, text_offsets))
    )
    return text_indices, dictionary_encode_words(data, token_offsets)
