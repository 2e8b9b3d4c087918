"""Vectorized tokenization of text batches into lowercase words, with offsets and tagger features."""

import functools
import sys
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from callfirst.llm.batches import to_binary_array, lengths_to_offsets

_ENCODING = "utf-32-le"

FEATURE_SLICES = {
    "word": slice(0, None),
    "first 6": slice(0, 6),
    "first 5": slice(0, 5),
    "first 4": slice(0, 4),
}
"""Word slices used as features, from most to least specific. Prefixes act as stems to cover inflected forms."""


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts.

    Token ``t`` is the word ``distinct[which[t]]`` at code points [``starts[t]``, ``ends[t]``) of its text.
    Text ``i`` contains tokens [``bounds[i]``, ``bounds[i + 1]``). Words are stored as UTF-32.
    """

    distinct: pa.Array
    which: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def features(self) -> list[pa.Array]:
        """Return one array per entry in ``FEATURE_SLICES``, with a value for each distinct word."""
        return [
            (
                self.distinct
                if span.stop is None
                else pc.binary_slice(self.distinct, 4 * span.start, 4 * span.stop)
            )
            for span in FEATURE_SLICES.values()
        ]

    def firsts(self) -> np.ndarray:
        """Return the index of each text's first token, skipping texts with no tokens."""
        return self.bounds[:-1][np.diff(self.bounds) > 0]

    def texts(self) -> np.ndarray:
        """Return the index of the text that contains each token."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_words(texts: list[str]) -> TokenizedTexts:
    """Tokenize ``texts`` into lowercase words, defined as runs of letters, digits and combining marks."""
    text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    code_points = _case_folding_table().take(
        np.frombuffer(" ".join(["", *texts, ""]).encode(_ENCODING), "<u4")
    )
    in_word = code_points != 0
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    words = to_binary_array(
        code_points[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    bounds = np.searchsorted(starts, text_offsets)
    base_offsets = np.repeat(text_offsets[:-1], np.diff(bounds))
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        starts - base_offsets,
        ends - base_offsets,
        bounds,
    )


def decode_strings(values: pa.Array) -> list[str]:
    """Decode UTF-32 words or features into Python strings."""
    return [value.decode(_ENCODING) for value in values.to_pylist()]


def encode_strings(strings: list[str]) -> pa.Array:
    """Encode strings as a UTF-32 binary array. Inverse of ``decode_strings``."""
    return pa.array([string.encode(_ENCODING) for string in strings], pa.large_binary())


@functools.cache
def _case_folding_table() -> np.ndarray:
    """Build a lookup table from each code point to its lowercase form, or to 0 for non-word characters."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else 0
            for c in characters
        ),
        "<u4",
    )
