"""Deduplicate lines shared by many documents, such as banners and footers, keeping them in only one document."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    lit,
    sequence,
    size,
    split,
    transform,
    when,
    zeroifnull,
)

from trialframe.functions import let
from trialframe.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    join_results,
    select_keyed_text,
    null_to_empty,
)
from trialframe.llm.line_index import LineIndex
from trialframe.llm.tasks import split_batches
from trialframe.operators.joins import lookup
from trialframe.runtime import create_scratch_dir, scratch_table

_NULL_ID_SENTINEL = -(2**63)
# Target size of an index bucket. The bucket count is capped at Spark's default limit per table.
_LINES_PER_BUCKET, _MAX_BUCKETS = 500_000, 100_000


def drop_shared_lines(
    docs: DataFrame, *, min_chars: int = 20, min_docs: int = 3, batches: int = 3
) -> DataFrame:
    """Remove lines found in at least ``min_docs`` documents from ``text``, keeping them only in the highest ``doc_id``.

    Lines are split on ``\\n`` and compared after trimming whitespace and lowercasing ASCII letters. Normalized lines
    shorter than ``min_chars`` are always kept. Adds ``n_lines`` (the original line count) and ``n_dropped``.

    The corpus is loaded into a new ``LineIndex`` in ``batches`` descending id ranges; the batch count does not affect
    the result. For incremental loads, maintain an index and call ``compute_line_hashes`` and ``drop_indexed_lines``.

    Returns one row per input row. Null or empty text counts as one empty line, and texts are never truncated. Rows
    with the same id count as one document, as do all rows with a null id, which sort below every other id.
    """
    probabilities = [i / batches for i in range(1, batches)]
    boundaries = (
        docs.select(_doc_id_or_sentinel()).approxQuantile("doc", probabilities, 0.01)
        if probabilities
        else []
    )
    batch_col = sum(
        ((col("doc") < boundary).cast("int") for boundary in boundaries), lit(0)
    )
    lines = scratch_table(
        compute_line_hashes(docs, min_chars).withColumn("batch", batch_col),
        partition_by=["batch"],
    )
    buckets = min(1 + lines.count() // _LINES_PER_BUCKET, _MAX_BUCKETS)
    index = LineIndex(
        docs.sparkSession,
        create_scratch_dir(docs.sparkSession),
        min_docs=min_docs,
        buckets=buckets,
    )
    for batch_id in range(len(boundaries) + 1):
        index.add(batch_id, lines.filter(col("batch") == batch_id))
    return drop_indexed_lines(docs, lines, index)


def compute_line_hashes(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """Return the ``doc``, ``line`` number and 128-bit ``hash`` of each normalized line at least ``min_chars`` long."""
    schema = f"{KEY_SCHEMA}, doc long, line int, hash binary"
    return select_keyed_text(docs, _doc_id_or_sentinel()).mapInArrow(
        partial(_hash_lines, min_chars=min_chars), schema
    )


def drop_indexed_lines(
    docs: DataFrame, lines: DataFrame, index: LineIndex
) -> DataFrame:
    """Deduplicate the lines of ``docs`` that are frequent in ``index``. ``lines`` is ``compute_line_hashes(docs)``."""
    store = partial(scratch_table, about_rows=docs.count())
    frequent = lookup(lines, store(index.frequent()), ["hash"], "inner")
    dropped = (
        frequent.filter(col("doc") != col("keeper"))
        .groupBy(*KEY_COLUMNS)
        .agg(collect_set("line").alias("lines"))
    )
    return join_results(
        docs, store(dropped), lambda result: _line_removal_columns(result["lines"])
    )


def _doc_id_or_sentinel() -> Column:
    return coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL)).alias("doc")


def _hash_lines(
    batches: Iterator[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        row_indices, line_numbers, hashes = [], [], []
        for row_index, text in enumerate(
            chunk["text"].cast(pa.large_binary()).to_pylist()
        ):
            # On bytes, lower() and strip() only affect ASCII letters and ASCII whitespace.
            for line_number, line in enumerate(
                map(bytes.strip, text.lower().split(b"\n"))
            ):
                if len(line.decode(errors="replace")) >= min_chars:
                    row_indices.append(row_index)
                    line_numbers.append(line_number)
                    hashes.append(xxhash.xxh3_128_digest(line))
        lines = chunk.select([*KEY_COLUMNS, "doc"]).take(
            np.array(row_indices, np.int64)
        )
        lines = lines.append_column("line", pa.array(line_numbers, pa.int32()))
        yield lines.append_column("hash", pa.array(hashes, pa.binary()))


def _line_removal_columns(dropped_indices: Column) -> dict[str, Column]:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), dropped_indices
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    lines = split(null_to_empty(), "\n")
    return {
        "text": when(dropped_indices.isNull(), null_to_empty()).otherwise(
            let(lines, join_remaining_lines)
        ),
        "n_lines": size(lines).cast("long"),
        "n_dropped": zeroifnull(array_size(dropped_indices)).cast("long"),
    }
