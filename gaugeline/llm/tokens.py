"""Text tokenization with a ``tokenizers`` file, caching token IDs so each distinct word is encoded once per task."""

from __future__ import annotations

import json
import os
import re
from itertools import batched, chain
from pathlib import Path
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_STOPS = " ,.\n"
_IS_STOP = np.isin(np.arange(256), list(_STOPS.encode()))
_IS_ALPHANUMERIC = np.isin(np.arange(256), list((ascii_letters + digits).encode()))
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_MAY_BE_IN_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])

# Words the byte-level pre-tokenizer does not split: Latin, Greek or Cyrillic letters with an optional leading space.
_LETTERS_ONLY = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+")
# Byte-to-Unicode mapping for byte-level BPE: visible bytes map to themselves, the rest sequentially from U+0100.
_INVISIBLE = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_SPELLING = "".join(
    chr(256 + _INVISIBLE.index(byte) if byte in _INVISIBLE else byte)
    for byte in range(256)
)

_REMEMBERED_WORDS = 1_000_000
_WORDS_AT_ONCE = 32


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer definition file, defaulting to the byte-level tokenizer in ``TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def _encodes_word_by_word(definition: dict) -> bool:
    """Return whether this is a plain byte-level tokenizer, whose tokens never cross :func:`_word_starts` boundaries."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    added_tokens = definition.get("added_tokens", ())
    return (
        is_byte_level
        and not pre_tokenizer.get("add_prefix_space")
        and definition.get("normalizer") is None
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            token["content"].isalpha() or set(token["content"]) & set(_STOPS)
            for token in added_tokens
        )
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of byte offsets that no token can cross.

    These are a delimiter after an ASCII letter or digit, a space after a non-whitespace character, and an ASCII
    letter or digit after a single newline.
    """
    starts = np.zeros(len(data) + 1, bool)
    before_prev = data[:-2]
    prev = data[1:-1]
    current = data[2:]
    follows_non_space = np.where(
        prev < 0x80, prev > 0x20, ~_MAY_BE_IN_SPACE[before_prev]
    )
    is_alphanumeric = _IS_ALPHANUMERIC[data]
    is_line_start = (
        is_alphanumeric[2:]
        & (prev == 0x0A)
        & (before_prev > 0x20)
        & (before_prev < 0x80)
    )
    starts[2:-1] = (
        (_IS_STOP[current] & is_alphanumeric[1:-1])
        | ((current == 0x20) & follows_non_space)
        | is_line_start
    )
    return starts


class Encoder:
    """Produces the same IDs as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    BPE merging is slow and words repeat, so for plain byte-level tokenizers the IDs are cached per word and only
    cache misses are tokenized. The cache size is bounded.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _encodes_word_by_word(json.loads(definition))
        self._words = pa.array([], pa.large_binary())
        self._ids = self._encode_each(self._words)

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token IDs for each UTF-8 text, or an empty list for a null text."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        if not self._by_word:
            return self._encode_each(texts)
        data = b"".join(texts.to_pylist())
        text_offsets = np.concatenate(
            [[0], np.cumsum(pc.binary_length(texts).to_numpy())]
        )
        starts = _word_starts(np.frombuffer(data, np.uint8))
        starts[text_offsets] = True
        word_offsets = np.flatnonzero(starts)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        return pa.LargeListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, text_offsets)), ids.values
        )

    def _recall(self, words: pa.Array) -> pa.LargeListArray:
        """Look up the token IDs for distinct words, encoding any misses and caching them up to the size limit."""
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(len(words)).to_numpy()
        )
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[input_indices] = np.arange(len(input_indices))
        is_new = cache_indices[:-1] < 0
        new_words = words.filter(is_new)
        cache_indices[:-1][is_new] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        self._words, self._ids = (
            pa.concat_arrays([self._words, new_words])[:_REMEMBERED_WORDS],
            ids[:_REMEMBERED_WORDS],
        )
        return ids.take(cache_indices[:-1])

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode each word. Letter-only words skip pre-tokenization, which costs more than the BPE merges."""
        apply_bpe = self._tokenizer.model.tokenize
        encode_batch = self._tokenizer.encode_batch_fast
        ids, offsets = [], [0]
        for word in words.to_numpy(zero_copy_only=False):
            text = word.decode(errors="replace")
            if _LETTERS_ONLY.fullmatch(text):
                ids += [
                    token.id
                    for token in apply_bpe(word.decode("latin-1").translate(_SPELLING))
                ]
            else:
                ids += encode_batch([text], add_special_tokens=False)[0].ids
            offsets.append(len(ids))
        return pa.LargeListArray.from_arrays(offsets, pa.array(ids, pa.uint32()))

    def _encode_each(self, texts: pa.Array) -> pa.LargeListArray:
        batches = batched(
            (text.decode(errors="replace") for text in texts.to_pylist()),
            _WORDS_AT_ONCE,
        )
        encodings = chain.from_iterable(
            self._tokenizer.encode_batch_fast(b, add_special_tokens=False)
            for b in batches
        )
        return pa.array(
            [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
        )
