"""Word shingling, MinHash signatures and exact Jaccard clustering within small groups of texts."""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from trialframe.llm.tasks import sizes_to_bounds, bounds_to_row_indices, find_run_starts
from trialframe.llm.words import WordSpans, mix64, hash_ngrams

SIGNATURE_SIZE = 256

_MULTIPLIERS = (mix64(np.arange(1, SIGNATURE_SIZE + 1, dtype=np.uint64)) | 1).astype(
    np.uint32
)
_SHINGLES_PER_BATCH = 1 << 14


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text shorter than ``width`` words yields one shingle of all its words. A text with no words yields an empty set.
    """
    words = WordSpans.of(texts, lower=True)
    word_hashes = words.hashes()
    ngram_hashes = hash_ngrams(word_hashes, width)
    shingle_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= width:
            sorted_hashes = np.sort(ngram_hashes[start : end - width + 1])
            shingle_sets.append(sorted_hashes[find_run_starts(sorted_hashes)])
        else:
            shingle_sets.append(
                np.array(
                    (
                        [xxhash.xxh3_64_intdigest(word_hashes[start:end])]
                        if end > start
                        else []
                    ),
                    np.uint64,
                )
            )
    return shingle_sets


def compute_minhashes(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return one MinHash signature of ``SIGNATURE_SIZE`` values per set. Empty sets get all zeros.

    Two signatures match at a position with probability equal to the sets' Jaccard similarity (Broder, 1997).
    """
    bounds = sizes_to_bounds([len(shingles) for shingles in shingle_sets])
    is_nonempty = np.diff(bounds) > 0
    values = np.concatenate(shingle_sets).astype(np.uint32)
    starts = bounds[:-1][is_nonempty]
    signatures = np.zeros((len(shingle_sets), SIGNATURE_SIZE), np.uint32)
    signatures[is_nonempty] = np.stack(
        [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in _MULTIPLIERS
        ],
        1,
    )
    return signatures


def cluster_similar_sets(
    shingle_sets: list[np.ndarray], threshold: Fraction
) -> np.ndarray:
    """Label each set with the lowest index in its connected component of the Jaccard similarity graph.

    All pairs are compared exactly, so this is only suitable for small groups.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    overlaps = _count_pairwise_overlaps(shingle_sets, sizes)
    adjacency = (
        overlaps * threshold.denominator
        >= (sizes[:, None] + sizes - overlaps) * threshold.numerator
    )
    adjacency &= overlaps > 0
    np.fill_diagonal(adjacency, True)
    labels = np.arange(len(shingle_sets))
    while not np.array_equal(
        labels, min_labels := np.where(adjacency, labels, len(shingle_sets)).min(axis=1)
    ):
        labels = min_labels[min_labels]
    return labels


def _count_pairwise_overlaps(
    shingle_sets: list[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes as an incidence matrix product. Only off-diagonal entries are valid."""
    _, shingle_ids, doc_frequencies = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_frequencies > 1
    entry_mask = is_shared[shingle_ids]
    rows = bounds_to_row_indices(sizes_to_bounds(sizes))[entry_mask]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[entry_mask]]
    overlaps = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    n_shared = int(is_shared.sum())
    for start in range(0, n_shared, _SHINGLES_PER_BATCH):
        incidence = np.zeros(
            (len(shingle_sets), min(_SHINGLES_PER_BATCH, n_shared - start)), np.float32
        )
        in_batch = (columns >= start) & (columns < start + _SHINGLES_PER_BATCH)
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
