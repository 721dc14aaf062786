"""Vectorised tokenisation of text batches, and hashing of words and word n-grams."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from trialframe.llm.corpus import WHITE_SPACE
from trialframe.llm.tasks import sizes_to_bounds, pack_ragged_array, concat_ranges

SPACES = WHITE_SPACE.encode()
SPACES_AND_PUNCTUATION = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# The constants of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Longer words are rare, and are hashed one at a time.
_SHORT_WORD_BYTES = 48


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers in place."""
    values ^= values >> 30
    values *= _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values in O(log width) passes. The combined spans may overlap."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of the n-gram of ``width`` words starting at each position."""
    return sliding_reduce(
        word_hashes, width, lambda left, right: mix64(left * _GOLDEN + right)
    )


@dataclass(frozen=True)
class WordSpans:
    """The words of a batch of texts, as byte ranges of ``data``. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    separators: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, separators: bytes = SPACES, *, lower: bool = False
    ) -> WordSpans:
        """Split non-null texts on ASCII ``separators``, which must include the space. ``lower`` affects only A-Z."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        # Pad the buffer so that an eight-byte read from the start of any word stays in bounds.
        data = b" ".join([b"", *encoded, b" " * 8])
        data = data.lower() if lower else data
        in_word = np.frombuffer(
            data.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        transitions = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = transitions[0::2] + 1
        ends = transitions[1::2] + 1
        text_starts = sizes_to_bounds([len(text) + 1 for text in encoded]) + 1
        return cls(
            data,
            separators,
            text_starts,
            starts,
            ends,
            np.searchsorted(starts, text_starts),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def window_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices of all ``width``-word windows within a text, and per-text bounds into them."""
        sizes = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], sizes), sizes_to_bounds(sizes)

    def spelled(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        word_bytes = np.frombuffer(self.data.translate(None, self.separators), np.uint8)
        return pack_ragged_array(word_bytes, sizes_to_bounds(self.ends - self.starts))

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word. Different seeds give independent hashes."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts

        def update_hash(
            state: np.ndarray, offsets: np.ndarray, remaining: np.ndarray
        ) -> np.ndarray:
            return mix64(
                state
                ^ (uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            )

        salt = np.uint64(xxhash.xxh3_64_intdigest(b"", seed) | 1)
        hashes = update_hash(lengths.astype(np.uint64) * salt, self.starts, lengths)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = update_hash(
                hashes[pending], self.starts[pending] + offset, remaining
            )
            pending = pending[remaining > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]], seed
            )
        return hashes
