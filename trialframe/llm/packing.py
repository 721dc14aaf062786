"""Sequence packing: concatenate documents and split them into fixed-length training sequences.

The first pass tokenizes each partition and materializes its documents with partition-local offsets. A prefix sum over
the per-partition token counts converts these to global offsets, and the second pass splits at every multiple of the
sequence length. No tokens are shuffled until sequences are assembled, and only the last sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    rpad,
    struct,
    transform,
)

from trialframe.functions import alias_columns
from trialframe.llm.corpus import null_to_empty
from trialframe.llm.subwords import CHUNK_BYTES, Encoder, Vocabulary
from trialframe.llm.tasks import (
    WorkerSingleton,
    sizes_to_bounds,
    split_batches,
    bounds_to_row_indices,
    pack_ragged_array,
    concat_ranges,
    unpack_ragged_array,
)
from trialframe.runtime import scratch_table

ID_TYPE = np.dtype("<u4")

_ENCODED_SCHEMA = (
    "doc_id long, part int, tokens_before long, doc_tokens long, ids binary"
)
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    *,
    length: int = 1024,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and split them into pieces that fill ``length``-token sequences.

    Each piece holds ``length`` token ``ids`` (little-endian uint32), beginning at position ``start`` of the
    ``doc_tokens`` tokens of ``doc_id``, along with its ``sequence_id`` and its ``offset`` in that sequence. Documents
    keep their stored order. ``tokenizer`` is a byte-level BPE file from the ``tokenizers`` library.

    A null or empty text produces only ``end_id``, and a long text spans as many sequences as needed. Every row is
    packed, including rows with null or duplicate ids. Other columns are ignored, and empty input produces no pieces.
    """
    vocabulary = Vocabulary.load(tokenizer)
    if length < 1 or not 0 <= end_id < vocabulary.size:
        raise ValueError(
            "The length must be positive, and end_id an id of the vocabulary."
        )
    encoder = WorkerSingleton(docs.sparkSession, Encoder, vocabulary)
    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(null_to_empty()).alias("text")
    )
    # Materialize so that the offsets stay stable across task retries.
    encoded = scratch_table(
        texts.mapInArrow(
            partial(_encode, encoder=encoder, end_id=end_id), _ENCODED_SCHEMA
        )
    )
    tokens_per_partition = dict(
        sorted(encoded.groupBy("part").sum("doc_tokens").collect())
    )
    part_starts = dict(
        zip(tokens_per_partition, accumulate(tokens_per_partition.values(), initial=0))
    )
    split_into_pieces = partial(
        _split_at_sequence_boundaries,
        part_starts=part_starts,
        length=length,
        stored_as=vocabulary.id_type,
    )
    return encoded.mapInArrow(split_into_pieces, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, *, length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``ids``, ``n_tokens`` and piece ``boundaries``."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        *alias_columns(pieces=sorted_pieces, n_tokens=F.sum("length"))
    )
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_ids = rpad(
        token_ids, length * ID_TYPE.itemsize, lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    boundaries = transform("pieces", lambda piece: piece.dropFields("ids"))
    return sequences.select(
        "sequence_id", "n_tokens", *alias_columns(ids=padded_ids, boundaries=boundaries)
    )


def _encode(
    batches: Iterator[pa.RecordBatch], encoder: WorkerSingleton[Encoder], end_id: int
) -> Iterator[pa.RecordBatch]:
    token_offset = 0
    for chunk in split_batches(batches, limit=CHUNK_BYTES):
        token_ids, bounds = encoder.get().encode(chunk["text"])
        token_ids = np.insert(token_ids, bounds[1:], end_id)
        bounds = bounds + np.arange(len(bounds))
        columns = {
            "doc_id": chunk["doc_id"],
            "part": np.full(len(chunk), TaskContext.get().partitionId(), np.int32),
            "tokens_before": token_offset + bounds[:-1],
            "doc_tokens": np.diff(bounds),
            "ids": pack_ragged_array(token_ids, bounds),
        }
        yield pa.record_batch(columns)
        token_offset += len(token_ids)


def _split_at_sequence_boundaries(
    batches: Iterator[pa.RecordBatch],
    part_starts: dict[int, int],
    length: int,
    stored_as: str,
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, "ids"):
        token_ids, bounds = unpack_ragged_array(chunk["ids"], stored_as)
        doc_starts = chunk["tokens_before"].to_numpy() + [
            part_starts[partition_id] for partition_id in chunk["part"].to_pylist()
        ]
        n_pieces = (doc_starts % length + np.diff(bounds) - 1) // length + 1
        row_indices = bounds_to_row_indices(sizes_to_bounds(n_pieces))
        sequence_ids = concat_ranges(doc_starts // length, n_pieces)
        global_offsets = np.maximum(sequence_ids * length, doc_starts[row_indices])
        offsets_in_doc = global_offsets - doc_starts[row_indices]
        piece_bounds = np.append(bounds[row_indices] + offsets_in_doc, len(token_ids))
        columns = {
            "doc_id": chunk["doc_id"].take(row_indices),
            "start": offsets_in_doc,
            "length": np.diff(piece_bounds),
            "doc_tokens": chunk["doc_tokens"].take(row_indices),
            "sequence_id": sequence_ids,
            "offset": global_offsets % length,
            "ids": pack_ragged_array(token_ids.astype(ID_TYPE), piece_bounds),
        }
        yield pa.record_batch(columns)
