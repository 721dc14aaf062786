"""A positional inverted index over a corpus, with phrase and proximity search.

The index is a table of segments, each holding the postings for a few megabytes of documents. High-frequency terms
such as "the" are therefore spread evenly across segments, and neither indexing nor searching shuffles any postings.
Within a segment, word positions run consecutively across documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, lit, octet_length, pmod, xxhash64

from trialframe.functions import alias_columns
from trialframe.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    select_keyed_text,
    null_to_empty,
)
from trialframe.llm.tasks import (
    MEGABYTE,
    WorkerSingleton,
    sizes_to_bounds,
    split_batches,
    bounds_to_row_indices,
    pack_ragged_array,
    slice_by_size,
    concat_ranges,
    unpack_ragged_array,
)
from trialframe.llm.words import SPACES_AND_PUNCTUATION, WordSpans
from trialframe.operators.joins import union_by_name

_SEGMENT_SCHEMA = (
    "docs array<struct<id: long, version: int, n_words: long>>, terms binary, term_bounds binary, "
    "posting_bounds binary, positions binary"
)
# By default Parquet writes at least 100 rows (segments) per page, which readers would have to hold in memory at once.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 8 * MEGABYTE,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
}
_MATCHES_SCHEMA = f"{KEY_SCHEMA}, item_id string, start int, end int"
_CANDIDATES_PER_BATCH = 1 << 19


def write_index(
    docs: DataFrame, path: str, *, segment_bytes: int = 4 * MEGABYTE
) -> DataFrame:
    """Index every word of every document, write the index to a new Parquet table at ``path``, and return that table.

    Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased. A null text has no words.
    """
    segments = select_keyed_text(docs).mapInArrow(
        partial(_build_segments, segment_bytes=segment_bytes), _SEGMENT_SCHEMA
    )
    segments.write.options(**_LARGE_ROW_PARQUET_OPTIONS).parquet(path)
    return docs.sparkSession.read.schema(_SEGMENT_SCHEMA).parquet(path)


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return the ``KEY_COLUMNS`` and ``n_words`` of every indexed row."""
    return index.select(inline("docs"))


def find_passages(
    index: DataFrame,
    items: DataFrame,
    *,
    width: int = 10,
    slop: int = 0,
    block_bytes: int = 4 * MEGABYTE,
) -> DataFrame:
    """Search the index for every ``width``-word n-gram of the ``items``. Shorter items are matched in full.

    Returns the document's ``id`` (its ``doc_id``, unless that is null) and ``version``, the ``item_id`` as a string,
    and the half-open word range from ``start`` to ``end``. Overlapping matches of an item are merged. With ``slop`` 0
    the words must be consecutive. Otherwise each word's offset from the first word may be off by up to ``slop``.

    Items are broadcast in blocks of about ``block_bytes``, so there is no limit on the number of items.
    """
    items = items.select(
        *alias_columns(item_id=null_to_empty("item_id"), text=null_to_empty())
    )
    n_blocks = max(
        1,
        math.ceil(
            (items.agg(F.sum(octet_length("text"))).first()[0] or 0) / block_bytes
        ),
    )
    block_matches = []
    for block_id in range(n_blocks):
        block = (
            items.filter(pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id)
            .distinct()
            .toArrow()
        )
        phrases = WorkerSingleton(index.sparkSession, _Phrases, block, width)
        block_matches.append(
            index.mapInArrow(
                partial(_search_segments, phrases=phrases, slop=slop), _MATCHES_SCHEMA
            )
        )
    return union_by_name(block_matches)


def _dictionary_encode_words(texts: pa.Array) -> tuple[WordSpans, pa.Array, np.ndarray]:
    """Tokenize the texts and return the word spans, the term dictionary and each word's term id."""
    words = WordSpans.of(texts, SPACES_AND_PUNCTUATION, lower=True)
    encoded = words.spelled().dictionary_encode()
    return words, encoded.dictionary, encoded.indices.to_numpy()


def _build_segments(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, limit=segment_bytes):
        words, terms, term_ids = _dictionary_encode_words(chunk["text"])
        term_bytes, term_bounds = unpack_ragged_array(terms, np.uint8)
        docs = (
            chunk.select(KEY_COLUMNS)
            .append_column("n_words", pa.array(words.counts))
            .to_struct_array()
        )
        index_arrays = {
            "term_bounds": term_bounds,
            "posting_bounds": sizes_to_bounds(np.bincount(term_ids)),
            "positions": np.sort(
                term_ids.astype(np.int64) << 32 | np.arange(len(term_ids))
            ),
        }
        serialized = {
            name: [values.astype("<u4").tobytes()]
            for name, values in index_arrays.items()
        }
        yield pa.record_batch(
            {
                "docs": pa.ListArray.from_arrays([0, len(docs)], docs),
                "terms": [term_bytes.tobytes()],
                **serialized,
            }
        )


class _Phrases:
    """The n-grams of a block of items, stored as rows of indices into ``terms`` and grouped by length."""

    def __init__(self, items: pa.Table, width: int):
        words, self.terms, term_ids = _dictionary_encode_words(
            items["text"].combine_chunks()
        )
        self.item_ids = items["item_id"].combine_chunks()
        lengths = np.minimum(words.counts, width)
        self.groups = []
        for length in np.unique(lengths[lengths > 0]):
            ngram_counts = np.where(lengths == length, words.counts - length + 1, 0)
            starts = concat_ranges(words.bounds[:-1], ngram_counts)
            self.groups.append(
                (
                    bounds_to_row_indices(sizes_to_bounds(ngram_counts)),
                    term_ids[starts[:, None] + np.arange(length)],
                )
            )


class _Segment:
    """One row of the index, deserialized for searching."""

    def __init__(self, row: pa.RecordBatch):
        term_bounds, self._posting_bounds, self._positions = (
            unpack_ragged_array(row[name], "<u4")[0].astype(np.int64)
            for name in ("term_bounds", "posting_bounds", "positions")
        )
        self._docs = row["docs"].flatten()
        self._doc_bounds = sizes_to_bounds(self._docs.field("n_words").to_numpy())
        self._terms = pack_ragged_array(
            unpack_ragged_array(row["terms"], np.uint8)[0], term_bounds
        )
        self._frequencies = np.diff(self._posting_bounds)
        # Store all posting lists in one sorted array, so one binary search can probe a different list for each row.
        self._postings = np.append(
            bounds_to_row_indices(self._posting_bounds) << 32 | self._positions,
            np.iinfo(np.int64).max,
        )

    def search(self, phrases: _Phrases, slop: int) -> Iterator[pa.RecordBatch]:
        segment_term_ids = (
            pc.index_in(phrases.terms, self._terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        for items, query_term_ids in phrases.groups:
            term_ids = segment_term_ids[query_term_ids]
            has_all_terms = (term_ids >= 0).all(axis=1)
            items = items[has_all_terms]
            term_ids = term_ids[has_all_terms]
            for row_slice in slice_by_size(
                self._frequencies[term_ids].min(axis=1) * (2 * slop + 1),
                _CANDIDATES_PER_BATCH,
            ):
                ngram_indices, doc_indices, starts, ends = self._intersect(
                    term_ids[row_slice], slop
                )
                if len(ngram_indices):
                    yield self._joined(
                        phrases.item_ids,
                        items[row_slice][ngram_indices],
                        doc_indices,
                        starts,
                        ends,
                    )

    def _intersect(self, term_ids: np.ndarray, slop: int) -> np.ndarray:
        """Return the n-gram index, document index and word range of every match of the rows of ``term_ids``.

        Candidate start positions are the rarest term's postings minus its offset in the n-gram. Terms are then checked
        in ascending order of frequency, and each one prunes the candidates where it does not occur.
        """
        frequency_order = np.argsort(self._frequencies[term_ids], axis=1)
        rarest_terms = term_ids[np.arange(len(term_ids)), frequency_order[:, 0]]
        ngram_indices = bounds_to_row_indices(
            sizes_to_bounds(self._frequencies[rarest_terms])
        )
        rarest_positions = self._positions[
            concat_ranges(
                self._posting_bounds[rarest_terms], self._frequencies[rarest_terms]
            )
        ]
        doc_indices = np.searchsorted(self._doc_bounds, rarest_positions, "right") - 1
        shifts = np.arange(-slop, slop + 1)
        anchor_positions = (
            (rarest_positions - frequency_order[ngram_indices, 0])[:, None] + shifts
        ).ravel()
        candidates = np.stack(
            [
                ngram_indices.repeat(len(shifts)),
                doc_indices.repeat(len(shifts)),
                anchor_positions,
                anchor_positions + 1,
                anchor_positions,
            ]
        )
        for rank in range(term_ids.shape[1]):
            ngram_indices, doc_indices, starts, ends, anchor_positions = candidates
            offsets = frequency_order[ngram_indices, rank]
            term_prefixes = term_ids[ngram_indices, offsets] << 32
            tolerance = np.where(offsets > 0, slop, 0)
            min_positions = np.maximum(
                anchor_positions + offsets - tolerance, self._doc_bounds[doc_indices]
            )
            max_positions = np.minimum(
                anchor_positions + offsets + tolerance,
                self._doc_bounds[doc_indices + 1] - 1,
            )
            next_positions = (
                self._postings[
                    np.searchsorted(self._postings, term_prefixes + min_positions)
                ]
                - term_prefixes
            )
            starts[:], ends[:] = (
                np.minimum(starts, next_positions),
                np.maximum(ends - 1, np.minimum(next_positions, max_positions)) + 1,
            )
            candidates = candidates[:, next_positions <= max_positions]
        return candidates[:4]

    def _joined(
        self,
        item_ids: pa.Array,
        items: np.ndarray,
        doc_indices: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> pa.RecordBatch:
        """Merge each item's overlapping matches into one row per range, with document-relative word positions."""
        order = np.lexsort((starts, items))
        items, doc_indices, starts, ends = (
            items[order],
            doc_indices[order],
            starts[order],
            ends[order],
        )
        running_max_end = np.maximum.accumulate(items << 32 | ends)
        first_indices = np.flatnonzero(
            np.append(True, (items << 32 | starts)[1:] >= running_max_end[:-1])
        )
        doc_indices, ends = doc_indices[first_indices], np.maximum.reduceat(
            ends, first_indices
        )
        matches = {
            **{name: self._docs.field(name).take(doc_indices) for name in KEY_COLUMNS},
            "item_id": item_ids.take(items[first_indices]),
            "start": (starts[first_indices] - self._doc_bounds[doc_indices]).astype(
                np.int32
            ),
            "end": (ends - self._doc_bounds[doc_indices]).astype(np.int32),
        }
        return pa.record_batch(matches)


def _search_segments(
    batches: Iterator[pa.RecordBatch], phrases: WorkerSingleton[_Phrases], slop: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            yield from _Segment(batch[row_index : row_index + 1]).search(
                phrases.get(), slop
            )
