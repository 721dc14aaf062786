"""Removing passages that occur more than once in a corpus, with a count-min sketch in front of the exact grouping.

1. Every window is counted in a sketch under its *anchor*: the short run of words inside it with the least hash
   (Schleimer, Wilkerson and Aiken, 2003). Equal windows have equal anchors, so the sketch can only overestimate a
   window's count. About a dozen neighbouring windows share an anchor, which makes the sketch that much smaller.
2. Only the windows estimated to repeat, the *suspects*, are grouped exactly, by a 96-bit fingerprint.
3. A suspect that is alone in its group is cleared, and the others are cut out. Asking which are alone needs no list
   of a group's members, so a passage in a third of all documents shuffles as one row per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    inline,
    shiftright,
)

from trialframe.functions import alias_columns
from trialframe.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    select_keyed_text,
    null_to_empty,
    unique_column_name,
    expand_struct,
    with_key,
)
from trialframe.llm.count_min import CountMinSketch
from trialframe.llm.tasks import (
    chunked_udf,
    split_batches,
    bounds_to_row_indices,
    concat_ranges,
    find_run_starts,
)
from trialframe.llm.words import WordSpans, sliding_reduce, hash_ngrams
from trialframe.runtime import scratch_table

# Every field of a shuffled row takes eight bytes, so two small numbers share one. A ``run`` is its first window and
# its size, and a ``place`` is the document's version and the window's position.
_ANCHORS_SCHEMA = f"{KEY_SCHEMA}, runs array<struct<key: long, run: long>>"
_FINGERPRINTS_SCHEMA = "id long, place long, high long, low int"
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: int, end: int>>"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def remove_repeated_passages(
    docs: DataFrame, *, width: int = 35, counters_per_key: float = 8
) -> DataFrame:
    """Cut from ``text`` every word inside a window of ``width`` words that also starts anywhere else in ``docs``.

    All occurrences go, also those within one document, and windows are judged on the input. Words are split at ASCII
    white space and compared unchanged. A cut takes the white space after it along; all other spacing stays. Adds
    ``n_words``, ``n_removed`` and ``removed_spans``, the half-open ranges of word numbers that were cut.
    ``counters_per_key`` trades the sketch's size against the number of suspects, and never changes the result.

    Every row comes back once. A null text counts as empty, and a text shorter than a window is left alone. Texts
    of any length are read whole. Rows count separately whatever their ids, so a repeated row repeats its passages.
    """
    if width < 1:
        raise ValueError("A window needs at least one word.")
    anchors = scratch_table(
        select_keyed_text(docs).mapInArrow(
            partial(_find_anchor_runs, width=width), _ANCHORS_SCHEMA
        )
    )
    runs = anchors.select(*KEY_COLUMNS, inline("runs"))
    suspect_runs = CountMinSketch.sized_for(runs, counters_per_key).estimated_repeated(
        runs
    )

    rows, key = with_key(docs.withColumn("text", null_to_empty()))
    suspects = unique_column_name(docs, "suspects")
    cleared = unique_column_name(docs, "cleared")
    per_document = scratch_table(
        suspect_runs.groupBy(*KEY_COLUMNS).agg(collect_set("run").alias("runs"))
    )
    marked = rows.join(per_document.toDF(*key, suspects).hint("merge"), key, "left")

    # Both uses of the marked rows take all their columns, so that the texts are shuffled only once.
    roles = dict(zip([*key, suspects, "text"], [*KEY_COLUMNS, "suspects", "text"]))
    plain = marked.toDF(
        *(
            roles.get(name, f"other_{place}")
            for place, name in enumerate(marked.columns)
        )
    )
    windows = plain.mapInArrow(
        partial(_compute_fingerprints, width=width), _FINGERPRINTS_SCHEMA
    )
    judged = marked.join(_find_unique_windows(windows).toDF(*key, cleared), key, "left")
    result = chunked_udf(partial(_remove_duplicate_spans, width=width), _RESULT_SCHEMA)(
        "text", suspects, cleared
    )
    return expand_struct(judged, result).drop(*key, suspects, cleared)


def _find_anchor_runs(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Per document, each anchor's hash with the run of consecutive windows that have that anchor."""
    anchor_width = max(1, (width + 1) // 3)
    for chunk in split_batches(batches):
        words = WordSpans.of(chunk["text"])
        hashes = hash_ngrams(words.hashes(), anchor_width)
        # With the position in the low half, the minimum names its own place and the leftmost wins a tie.
        ranked = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        starts, bounds = words.window_starts(width)
        anchors = sliding_reduce(ranked, width - anchor_width + 1, np.minimum)[
            starts
        ].astype(np.uint32)
        firsts = find_run_starts(anchors)
        run_bounds = np.searchsorted(firsts, bounds)
        runs = {
            "key": hashes[anchors[firsts]].view(np.int64),
            "run": (firsts - bounds[bounds_to_row_indices(run_bounds)]) * (width + 1)
            + np.diff(firsts, append=len(anchors)),
        }
        per_document = pa.ListArray.from_arrays(
            run_bounds, pa.record_batch(runs).to_struct_array()
        )
        yield chunk.select(KEY_COLUMNS).append_column("runs", per_document)


def _locate_candidate_windows(
    words: WordSpans, suspects: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The text that each suspect window lies in, and the word of the chunk at which it starts."""
    (firsts, sizes), texts = np.divmod(
        suspects.flatten().to_numpy(), width + 1
    ), _parent_indices(suspects)
    return np.repeat(texts, sizes), concat_ranges(words.bounds[texts] + firsts, sizes)


def _parent_indices(lists: pa.Array) -> np.ndarray:
    return np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )


def _compute_fingerprints(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        chunk = chunk.filter(chunk["suspects"].is_valid())
        words = WordSpans.of(chunk["text"])
        texts, starts = _locate_candidate_windows(words, chunk["suspects"], width)
        high, low = (
            hash_ngrams(words.hashes(seed), width)[starts].view(np.int64)
            for seed in (1, 2)
        )
        ids, versions = (
            chunk[name].to_numpy().astype(np.int64)[texts] for name in KEY_COLUMNS
        )
        places = versions << 32 | starts - words.bounds[texts]
        yield pa.record_batch(
            {"id": ids, "place": places, "high": high, "low": low.astype(np.int32)}
        )


def _find_unique_windows(windows: DataFrame) -> DataFrame:
    """Per document, the positions of the suspects that occur only once after all."""
    groups = windows.groupBy("high", "low").agg(
        *alias_columns(occurrences=count("*"), id=F.min("id"), place=F.min("place"))
    )
    lone = groups.filter(col("occurrences") == 1).withColumn(
        "version", shiftright("place", 32).cast("int")
    )
    return lone.groupBy(*KEY_COLUMNS).agg(
        collect_list(col("place").bitwiseAND(2**32 - 1).cast("int"))
    )


def _remove_duplicate_spans(
    texts: pa.Array, suspects: pa.Array, cleared: pa.Array, width: int
) -> pa.Array:
    words = WordSpans.of(texts)
    repeated = np.zeros(len(words.starts), bool)
    repeated[_locate_candidate_windows(words, suspects, width)[1]] = True
    repeated[words.bounds[_parent_indices(cleared)] + cleared.flatten().to_numpy()] = (
        False
    )

    kept, spans = [], []
    for text, (first, end) in enumerate(zip(words.bounds, words.bounds[1:])):
        spans.append(_merge_window_spans(np.flatnonzero(repeated[first:end]), width))
        byte_of_word = np.append(
            words.starts[first:end], words.text_starts[text + 1] - 1
        )
        cuts = (byte_of_word[edge] for span in spans[-1] for edge in span)
        edges = [words.text_starts[text], *cuts, byte_of_word[-1]]
        kept.append(
            b"".join(
                words.data[start:stop] for start, stop in zip(edges[0::2], edges[1::2])
            )
        )
    result = {
        "text": pa.array(kept, pa.binary()).view(pa.string()),
        "n_words": words.counts,
        "n_removed": pa.array(
            [sum(end - start for start, end in found) for found in spans], pa.int64()
        ),
        "removed_spans": pa.array(spans, _SPANS_TYPE),
    }
    return pa.record_batch(result).to_struct_array()


def _merge_window_spans(starts: np.ndarray, width: int) -> list[tuple[int, int]]:
    """The unbroken ranges of words under the windows at these rising positions."""
    if not len(starts):
        return []
    gaps = np.flatnonzero(np.diff(starts) > width)
    return list(
        zip(
            starts[np.append(0, gaps + 1)].tolist(),
            (starts[np.append(gaps, -1)] + width).tolist(),
        )
    )
