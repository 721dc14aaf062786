"""Count the BPE tokens in each document without materializing them."""

from __future__ import annotations

import re
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, octet_length
from tokenizers.pre_tokenizers import ByteLevel

from trialframe.llm.corpus import null_to_empty
from trialframe.llm.subwords import CHUNK_BYTES, PieceCache, Pieces, Vocabulary
from trialframe.llm.tasks import WorkerSingleton, chunked_udf, row_sums

# Pieces that differ only in punctuation share a word, so each worker caches counts for the first short words it sees.
_MAX_CACHED_WORDS = 680_000
_MAX_CACHED_WORD_LENGTH = 40


def count_tokens(
    docs: DataFrame, tokenizer: str | None = None, *, limit: int = 512
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 length), ``n_tokens`` and ``over_limit`` (whether ``n_tokens`` exceeds ``limit``).

    Counts match the ``tokenizers`` library for the byte-level BPE file ``tokenizer`` with ``add_special_tokens=False``.
    A special token that appears in the text counts as one token. No shuffle is required.

    Returns one row per input row, computed from that row's full text alone. Null text is treated as empty.
    """
    counter = WorkerSingleton(
        docs.sparkSession, TokenCounter, Vocabulary.load(tokenizer)
    )

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(counter.get().count(texts))

    n_tokens = chunked_udf(count_batch, "long", CHUNK_BYTES)(
        make_valid_utf8(null_to_empty())
    )
    counts_df = docs.withColumns(
        {"n_bytes": octet_length(null_to_empty()).cast("long"), "n_tokens": n_tokens}
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


class TokenCounter:
    """Counts tokens as the number of initial symbols minus the number of BPE merges applied."""

    def __init__(self, vocabulary: Vocabulary):
        _, merges, special_tokens = vocabulary.tables()
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._special = re.compile(
            "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        self._splitter = ByteLevel(add_prefix_space=False)
        self._pieces = PieceCache()
        self._piece_counts = np.zeros(0, np.int64)
        self._word_counts: dict[str, int] = {}

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. Texts must be non-null."""
        pieces = Pieces.of(texts)
        cache_indices, n_cached, new_pieces = self._pieces.number(pieces.distinct)
        counts = np.fromiter(
            map(self._count_piece, new_pieces.view(pa.string()).to_pylist()), np.int64
        )
        self._piece_counts = np.concatenate([self._piece_counts[:n_cached], counts])
        return row_sums(self._piece_counts[cache_indices][pieces.codes], pieces.bounds)

    def count_merges(self, word: str) -> int:
        """Count the BPE merges in ``word``, applied by lowest rank, then leftmost; ``O(n log n)`` for n symbols.

        Symbols are stored in a doubly linked list and candidate pairs in a min-heap. Stale heap entries, whose symbols
        have changed since they were pushed, are detected by a rank mismatch and skipped.
        """
        get_rank = self._ranks.get
        heap = [
            (rank, index)
            for index, rank in enumerate(map(get_rank, pairwise(word)))
            if rank is not None
        ]
        heapify(heap)
        # The trailing empty string is a sentinel that never merges. At index -1 it also precedes the first symbol.
        symbols = [*word, ""]
        prev_indices = list(range(-1, len(word)))
        next_indices = list(range(1, len(word) + 1))
        n_merges = 0
        while heap:
            rank, left = heappop(heap)
            right = next_indices[left]
            if get_rank((symbols[left], symbols[right])) != rank:
                continue
            n_merges += 1
            merged = symbols[left] = symbols[left] + symbols[right]
            symbols[right] = ""
            successor = next_indices[left] = next_indices[right]
            prev_indices[successor] = left
            if (rank := get_rank((symbols[prev_indices[left]], merged))) is not None:
                heappush(heap, (rank, prev_indices[left]))
            if (rank := get_rank((merged, symbols[successor]))) is not None:
                heappush(heap, (rank, left))
        return n_merges

    def _count_piece(self, piece: str) -> int:
        segments = self._special.split(piece)
        total = len(segments) - 1
        for segment in segments:
            for word, _ in self._splitter.pre_tokenize_str(segment):
                total += self._word_counts.get(word) or self._count_word(word)
        return total

    def _count_word(self, word: str) -> int:
        count = len(word) - self.count_merges(word)
        if (
            len(self._word_counts) < _MAX_CACHED_WORDS
            and len(word) <= _MAX_CACHED_WORD_LENGTH
        ):
            self._word_counts[word] = count
        return count
