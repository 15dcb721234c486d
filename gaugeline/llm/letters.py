"""Normalize a batch of texts into one array of lowercase code points, and hash its n-grams and words."""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from gaugeline.llm.batches import mix64

_WORD_SEPARATOR = 0
_CODE_POINT_LIMIT = 0x20000


@cache
def _code_point_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build case-folding and is-letter lookup tables indexed by code point. Combining marks stay part of their word."""
    codes = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = codes.view("<U1")
    is_letter = np.strings.isalpha(characters)
    folded = np.where(is_letter, codes, _WORD_SEPARATOR)
    uppercase_codes = np.flatnonzero(is_letter & np.strings.istitle(characters))
    folded[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    non_letters = np.flatnonzero(~is_letter[:_CODE_POINT_LIMIT]).tolist()
    combining_marks = [
        code for code in non_letters if unicodedata.category(chr(code)).startswith("M")
    ]
    folded[combining_marks] = combining_marks
    return folded, is_letter


@dataclass(frozen=True)
class NormalizedTexts:
    """Concatenated texts, each reduced to its words with a single separator before, between and after them.

    Attributes:
        codes: The case-folded code points.
        owners: The index of the text that each code point belongs to.
        count: The number of texts.
    """

    codes: np.ndarray
    owners: np.ndarray
    count: int

    @classmethod
    def of(cls, texts: pa.Array) -> NormalizedTexts:
        """Decode and normalize UTF-8 bytes. Nulls are treated as empty, and malformed bytes as separators."""
        padded = [
            f" {(text or b'').decode(errors='replace')} " for text in texts.to_pylist()
        ]
        codes = _code_point_tables()[0][
            np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        ]
        text_indices = np.repeat(
            np.arange(len(padded), dtype=np.int32), list(map(len, padded))
        )
        keep_mask = np.ones(len(codes), bool)
        keep_mask[1:] = (
            (codes[1:] != _WORD_SEPARATOR)
            | (codes[:-1] != _WORD_SEPARATOR)
            | (text_indices[1:] != text_indices[:-1])
        )
        return cls(codes[keep_mask], text_indices[keep_mask], len(padded))

    def has_letter(self) -> np.ndarray:
        starts = np.searchsorted(self.owners, np.arange(self.count, dtype=np.int32))
        return np.logical_or.reduceat(_code_point_tables()[1][self.codes], starts)

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and 64-bit hash of every character n-gram of length ``order`` within a text."""
        num_windows = max(len(self.codes) - order + 1, 0)
        hashes = np.full(num_windows, order, np.uint64)
        for offset in range(order):
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes += self.codes[offset : offset + num_windows]
        in_same_text = self.owners[:num_windows] == self.owners[order - 1 :]
        return self.owners[:num_windows][in_same_text], mix64(hashes[in_same_text])

    def words(
        self, prefix_lengths: tuple[int, ...] = ()
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and 64-bit hash of every word and of its prefixes of the given lengths."""
        boundaries = np.flatnonzero(np.diff(self.codes != _WORD_SEPARATOR)) + 1
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2]
        offsets = np.cumsum(lengths) - lengths
        positions = np.arange(lengths.sum()) - np.repeat(offsets, lengths)
        # A word's hash is the sum of its (position, letter) hashes, so one cumulative sum covers every prefix.
        char_hashes = mix64(
            ((positions << 32) | self.codes[self.codes != _WORD_SEPARATOR]).view(
                np.uint64
            )
        )
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(char_hashes)])
        text_indices = [self.owners[starts]]
        hashes = [prefix_sums[offsets + lengths] - prefix_sums[offsets]]
        for prefix_length in prefix_lengths:
            long_enough = lengths >= prefix_length
            text_indices.append(text_indices[0][long_enough])
            hashes.append(
                ~(
                    prefix_sums[offsets[long_enough] + prefix_length]
                    - prefix_sums[offsets[long_enough]]
                )
            )
        return np.concatenate(text_indices), np.concatenate(hashes)
