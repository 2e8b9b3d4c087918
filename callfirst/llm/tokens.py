"""Encode texts as token ids using a ``tokenizers`` vocabulary file.

Byte-level BPE never merges across word boundaries, and most words in a corpus are repeats. Texts are
therefore split into words with vectorised operations, and only uncached words are sent to the tokenizer.
The resulting ids are identical to those from encoding each text whole.
"""

import functools
import itertools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from callfirst.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    get_utf8_buffers,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

REMEMBERED_WORDS = 1_000_000
"""An encoder clears its cache once it exceeds this many words, which limits memory use to about 70 MB."""

_WORDS_PER_CALL = 512
_HASH_FACTORS = np.random.default_rng(0).integers(1 << 64, size=64, dtype=np.uint64)


def _build_byte_lookup(byte_values: bytes | set[int]) -> bytes:
    return bytes(byte in byte_values for byte in range(256))


_ASCII_LETTERS = {byte for byte in range(128) if chr(byte).isalpha()}
_IS_LETTER = _build_byte_lookup(_ASCII_LETTERS)
_ENDS_LETTERS = _build_byte_lookup(set(range(128)) - _ASCII_LETTERS)
# In UTF-8, every non-ASCII whitespace character starts with one of the four excluded bytes.
_STARTS_VISIBLE = _build_byte_lookup(
    {*range(0x21, 0x7F), *range(0xC2, 0xF5)} - {0xC2, 0xE1, 0xE2, 0xE3}
)


def resolve_vocabulary_path(path: str | None = None) -> str:
    """Return ``path`` or the default vocabulary in ``$TOKENIZER_DIR``. It must be readable by every executor."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


@functools.lru_cache(maxsize=1)
def encoder_for(path: str, literal_specials: bool = False) -> "Encoder":
    """Return the cached encoder shared by the tasks in a worker process."""
    return Encoder(path, literal_specials)


class Encoder:
    """A caching text encoder that never adds special tokens, truncates or pads.

    Special tokens in the input map to their ids, unless ``literal_specials`` is set to treat them as plain text.
    """

    def __init__(self, path: str, literal_specials: bool = False):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = literal_specials
        pre_tokenizer = tokenizer.pre_tokenizer
        self._keeps_word_edges = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        self._added = [
            token.content.encode()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._token_bytes = np.array(
            [
                len(tokenizer.id_to_token(token_id) or "")
                for token_id in range(tokenizer.get_vocab_size())
            ]
        )
        self._forget()

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and offsets for non-null ``texts``, appending ``end_id`` to each if given."""
        data, text_offsets = get_utf8_buffers(texts)
        raw = data.tobytes()
        if (
            self._keeps_word_edges
            and raw
            and not any(token in raw for token in self._added)
        ):
            ids, offsets = self._encode_by_word(raw, text_offsets)
        else:
            ids_per_text = [self._ids(text) for text in texts.to_pylist()]
            ids = np.concatenate([np.empty(0, np.uint32), *ids_per_text])
            offsets = lengths_to_offsets([len(text_ids) for text_ids in ids_per_text])
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_by_word(
        self, raw: bytes, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        word_offsets = _find_word_boundaries(raw, text_offsets)
        words = to_binary_array(
            np.frombuffer(raw, np.uint8), word_offsets
        ).dictionary_encode()
        slots = self._slots_of(words.dictionary)
        starts = self._bounds[slots]
        word_indices = words.indices.to_numpy()
        lengths = (self._bounds[slots + 1] - starts).take(word_indices)
        ids = self._known_ids.take(concat_ranges(starts.take(word_indices), lengths))
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _slots_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache slot for each of the distinct ``words``, encoding and caching any misses.

        Each hash bucket points to the last word stored in it. Collisions are detected by comparing bytes.
        """
        if (
            len(self._words) > REMEMBERED_WORDS
            or len(self._known_ids) > 8 * REMEMBERED_WORDS
        ):
            self._forget()
        buckets = _hash_words(words) % len(self._table)
        slots = self._table[buckets]
        cache_misses = np.flatnonzero(pc.not_equal(self._words.take(slots), words))
        if len(cache_misses):
            new_words = words.take(cache_misses)
            slots[cache_misses] = self._table[buckets[cache_misses]] = len(
                self._words
            ) + np.arange(len(new_words))
            word_batches = itertools.batched(
                new_words.cast(pa.large_string()).to_numpy(zero_copy_only=False),
                _WORDS_PER_CALL,
            )
            ids = np.concatenate(
                [self._ids(batch, is_pretokenized=True) for batch in word_batches]
            )
            end_offsets = np.searchsorted(
                np.cumsum(self._token_bytes[ids]),
                get_utf8_buffers(new_words)[1][1:],
                "right",
            )
            self._bounds = np.concatenate(
                [self._bounds, len(self._known_ids) + end_offsets]
            )
            self._known_ids = np.concatenate([self._known_ids, ids])
            self._words = pa.concat_arrays(
                [self._words, new_words], pa.system_memory_pool()
            )
        return slots

    def _ids(
        self, text: str | tuple[str, ...], is_pretokenized: bool = False
    ) -> np.ndarray:
        (encoded,) = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized, add_special_tokens=False
        )
        return np.array(encoded.ids, np.uint32)

    def _forget(self) -> None:
        """Reset the cache. Unused hash buckets point to the empty word, a sentinel that never occurs in a text."""
        self._table, self._words = np.zeros(6 * REMEMBERED_WORDS, np.int32), pa.array(
            [b""], pa.large_binary()
        )
        self._known_ids, self._bounds = np.empty(0, np.uint32), np.zeros(2, np.int64)


def _hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 32-bit multilinear hash of each word. Words must be non-empty."""
    data, offsets = get_utf8_buffers(words)
    factors = _HASH_FACTORS.take(
        concat_ranges(np.zeros(len(words), np.int64), np.diff(offsets))
        % len(_HASH_FACTORS)
    )
    return (np.add.reduceat(factors * data, offsets[:-1]) >> 32).astype(np.intp)


def _find_word_boundaries(raw: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets where the byte-level pre-tokenizer always splits, regardless of context.

    These are text boundaries, spaces that precede a visible character, and the ends of runs of letters.
    """
    lookup_tables = (_IS_LETTER, _ENDS_LETTERS, _STARTS_VISIBLE)
    is_letter, is_non_letter, is_visible = (
        np.frombuffer(raw.translate(table), bool) for table in lookup_tables
    )
    is_boundary = np.zeros(len(raw) + 1, bool)
    is_boundary[:-2] = (np.frombuffer(raw, np.uint8)[:-1] == 0x20) & is_visible[1:]
    # The lookahead from a text's last byte must not cross into the next text.
    is_boundary[text_offsets[1:] - 1] = False
    is_boundary[1:-1] |= is_letter[:-1] & is_non_letter[1:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
