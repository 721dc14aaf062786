"""Byte-level BPE vocabularies and a caching encoder that tokenizes each distinct word roughly once per worker."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from trialframe.llm.tasks import (
    MEGABYTE,
    sizes_to_bounds,
    pack_ragged_array,
    unpack_ragged_array,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Bytes of text to encode at a time. Larger chunks deduplicate more words but use more memory.
CHUNK_BYTES = 2 * MEGABYTE

# Byte-level BPE pre-tokenization pattern. Merges are applied within each pre-token.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to themselves in a vocabulary file. All other bytes map to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# True for UTF-8 leading bytes that can never start a whitespace character.
_IS_WORD_START_BYTE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)
_LONG_PIECE_BYTES = 4096
_REMEMBERED_BYTES = 16 * MEGABYTE


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer in the JSON format of the ``tokenizers`` library."""

    definition: str
    size: int

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a local file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``. Only the driver needs the file."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER
        )
        definition = file.read_text(encoding="utf-8")
        config = json.loads(definition)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        is_byte_bpe = (
            model["type"] == "BPE"
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
        )
        unsupported_options = [
            config["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            *map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            ),
            *(
                token["lstrip"]
                or token["rstrip"]
                or token["single_word"]
                or " " in token["content"]
                for token in added_tokens
            ),
        ]
        if not is_byte_bpe or any(unsupported_options):
            raise ValueError(f"{file} is not a plain byte-level BPE tokenizer.")
        return cls(
            definition,
            1
            + max([*model["vocab"].values(), *(token["id"] for token in added_tokens)]),
        )

    def tables(self) -> tuple[dict[str, int], list[tuple[str, str]], dict[str, int]]:
        """Return the regular token ids, the merges in rank order and the special token ids."""
        config = json.loads(self.definition)
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        regular_tokens = {
            token: token_id
            for token, token_id in config["model"]["vocab"].items()
            if token not in special_tokens
        }
        merges = [
            tuple(pair.split(" ") if isinstance(pair, str) else pair)
            for pair in config["model"]["merges"]
        ]
        return regular_tokens, merges, special_tokens

    @property
    def id_type(self) -> str:
        """The narrowest NumPy dtype that fits every token id."""
        return "<u2" if self.size <= 1 << 16 else "<u4"


@dataclass(frozen=True)
class Pieces:
    """Dictionary-encoded text pieces, split before each word's leading space so that no token crosses a boundary.

    Text ``i`` consists of the ``distinct`` pieces at indices ``codes[bounds[i]:bounds[i + 1]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Pieces:
        data, text_bounds = unpack_ragged_array(texts, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[_find_word_starts(data, np.flatnonzero(data == 0x20))] = True
        is_boundary[text_bounds] = True
        piece_bounds = np.flatnonzero(is_boundary)
        dict_encoded = pack_ragged_array(data, piece_bounds).dictionary_encode()
        return cls(
            dict_encoded.dictionary,
            dict_encoded.indices.to_numpy(),
            np.searchsorted(piece_bounds, text_bounds),
        )


class PieceCache:
    """A per-worker cache that assigns sequential indices to pieces so their results can be stored in arrays."""

    def __init__(self) -> None:
        self._pieces = pa.array([], pa.binary())

    def number(self, distinct_pieces: pa.Array) -> tuple[np.ndarray, int, pa.Array]:
        """Return each piece's cache index, the number of existing entries retained and the newly appended pieces."""
        if self._pieces.nbytes > _REMEMBERED_BYTES:
            # Evict the newer half, since the earliest pieces tend to be the most frequent.
            self._pieces = self._pieces[: len(self._pieces) // 2]
        n_cached = len(self._pieces)
        cache_indices = np.full(len(distinct_pieces) + 1, -1)
        cache_indices[
            pc.index_in(self._pieces, distinct_pieces).fill_null(-1).to_numpy()
        ] = np.arange(n_cached)
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = n_cached + np.arange(len(cache_misses))
        self._pieces = pa.concat_arrays(
            [self._pieces, distinct_pieces.take(cache_misses)]
        )
        # Arrow's memory pool would otherwise retain the increasingly large buffers freed by each concatenation.
        pa.default_memory_pool().release_unused()
        return cache_indices[:-1], n_cached, self._pieces[n_cached:]


class Encoder:
    """A BPE encoder that matches ``tokenizers`` with ``add_special_tokens=False`` but is several times faster."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        regular_tokens, merges, special_tokens = vocabulary.tables()
        non_printable = (byte for byte in range(256) if byte not in _PRINTABLE)
        byte_decoder = {256 + index: byte for index, byte in enumerate(non_printable)}
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): token_id
            for token, token_id in regular_tokens.items()
        }
        self._token_bytes = np.zeros(vocabulary.size, np.int32)
        self._token_bytes[[*ranks.values(), *special_tokens.values()]] = [
            *map(len, [*ranks, *map(str.encode, special_tokens)])
        ]
        # tiktoken is faster, but it uses token ids as merge ranks, so the ids must follow the merge order.
        merged_ids = [regular_tokens[left + right] for left, right in merges]
        self._fast = None
        if merged_ids == sorted(set(merged_ids)) and len(ranks) == 256 + len(
            merged_ids
        ):
            self._fast = tiktoken.Encoding(
                "subwords",
                pat_str=_PRETOKENIZE_PATTERN,
                mergeable_ranks=ranks,
                special_tokens=special_tokens,
            )
        # Cached pieces, with their token ids stored as a ragged array.
        self._known = PieceCache()
        self._ids = np.zeros(0, vocabulary.id_type)
        self._bounds = sizes_to_bounds([])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as a ragged array of token ids. Texts must be non-null, valid UTF-8."""
        return self.encode_pieces(Pieces.of(texts))

    def encode_pieces(self, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
        cache_indices, n_cached, new_pieces = self._known.number(pieces.distinct)
        token_ids, bounds = self._encode_distinct(new_pieces)
        self._ids = np.concatenate([self._ids[: self._bounds[n_cached]], token_ids])
        self._bounds = np.concatenate(
            [self._bounds[:n_cached], self._bounds[n_cached] + bounds]
        )
        token_ids, bounds = unpack_ragged_array(
            pack_ragged_array(self._ids, self._bounds)
            .take(cache_indices)
            .take(pieces.codes),
            self._ids.dtype,
        )
        return token_ids, bounds[pieces.bounds]

    def _encode_distinct(
        self, distinct_pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Batch pieces into one tokenizer call where safe, then recover per-piece bounds from token byte lengths."""
        data, bounds = unpack_ragged_array(distinct_pieces, np.uint8)
        is_long = np.diff(bounds) > _LONG_PIECE_BYTES
        is_boundary = ~np.isin(
            bounds,
            _find_word_starts(data, bounds[:-1][np.diff(bounds) > 1]),
            kind="table",
        )
        is_boundary[0] = True
        is_boundary[:-1] |= is_long
        is_boundary[1:] |= is_long
        id_chunks = [np.zeros(0, np.uint32)]
        for start, end in pairwise(np.flatnonzero(is_boundary)):
            text = data[bounds[start] : bounds[end]].tobytes().decode()
            # A very long run of whitespace overflows the stack in tiktoken's regex engine.
            if self._fast is None or is_long[start]:
                id_chunks.append(
                    np.array(
                        self._library.encode(text, add_special_tokens=False).ids,
                        np.uint32,
                    )
                )
            else:
                id_chunks.append(
                    self._fast.encode_to_numpy(text, allowed_special="all")
                )
        token_ids = np.concatenate(id_chunks).astype(self._vocabulary.id_type)
        return token_ids, np.searchsorted(
            sizes_to_bounds(self._token_bytes[token_ids]), bounds
        )

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._vocabulary.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _find_word_starts(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Filter byte positions to those holding a space followed by a non-whitespace character."""
    positions = positions[positions < len(data) - 1]
    return positions[
        (data[positions] == 0x20) & _IS_WORD_START_BYTE[data[positions + 1]]
    ]
