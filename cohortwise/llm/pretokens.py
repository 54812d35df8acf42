"""Vectorised pre-tokenisation for byte-level BPE: splits batches of text into the matches of ``SPLIT_PATTERN``."""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken

from cohortwise.llm import ragged

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Contraction suffixes that the pattern matches together with a leading apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_LETTER, _NUMBER, _SPACE = 1, 2, 3
_SURROGATES = range(0xD800, 0xE000)


@cache
def members_of(character_class: str) -> np.ndarray:
    """Return a boolean mask of the code points that match a regex character class.

    Uses the tokenizer's own regex engine, because Python uses a different Unicode version.
    """
    all_chars = (
        np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
        .tobytes()
        .decode("utf-32-le")
    )
    byte_ranks = {bytes([value]): value for value in range(256)}
    encoding = tiktoken.Encoding(
        "class", pat_str=character_class, mergeable_ranks=byte_ranks, special_tokens={}
    )
    matched = bytes(encoding.encode_ordinary(all_chars)).decode()
    mask = np.zeros(sys.maxunicode + 1, bool)
    mask[np.frombuffer(matched.encode("utf-32-le"), "<u4")] = True
    return mask


class PreTokenizer:
    """Finds pre-token boundaries by comparing adjacent characters, without allocating a Python object per match."""

    def __init__(self) -> None:
        class_masks = [members_of(pattern) for pattern in (r"\p{L}", r"\p{N}", r"\s")]
        self._kinds = np.select(class_masks, [_LETTER, _NUMBER, _SPACE]).astype(
            np.uint8
        )

    def split(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return the UTF-8 pre-tokens of all texts in order, and each text's offset into that array."""
        code_points, text_offsets = ragged.code_points(texts)
        boundaries = np.flatnonzero(self._is_cut(code_points, text_offsets))
        data = ragged.from_binary(texts)[0]
        byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        return ragged.to_binary(data, byte_offsets[boundaries]), np.searchsorted(
            boundaries, text_offsets
        )

    def _is_cut(self, code_points: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the characters that start a pre-token, with one extra entry marking the end."""
        char_classes = self._kinds[code_points]
        is_text_boundary = np.zeros(len(code_points) + 1, bool)
        is_text_boundary[text_offsets] = True
        is_token_boundary = is_text_boundary.copy()
        is_token_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

        # Split off the last whitespace character before a word, and attach it to the word if it is a plain space.
        precedes_word = (
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_text_boundary[1:-1]
        )
        is_token_boundary[:-2] |= precedes_word
        is_token_boundary[1:-1] &= ~(precedes_word & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_token_boundary[:-1])
        for suffix in _CONTRACTIONS:
            starts = apostrophes
            for offset, letter in enumerate(suffix, 1):
                starts = starts[~is_text_boundary[starts + offset]]
                starts = starts[code_points[starts + offset] == ord(letter)]
            is_token_boundary[starts + 1] = False
            is_token_boundary[starts + 1 + len(suffix)] = True
        return is_token_boundary
