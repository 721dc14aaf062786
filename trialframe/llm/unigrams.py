"""A smoothed word-unigram model with exact counts over a vocabulary of any size.

The number of frequent words is bounded, so their counts are broadcast for a map-side lookup. All other words are joined
with their counts, and none of them is common enough to skew that join. Words are identified by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, log10, size, zeroifnull

from trialframe.functions import alias_columns
from trialframe.llm.corpus import KEY_COLUMNS, KEY_SCHEMA
from trialframe.llm.tasks import (
    WorkerSingleton,
    sizes_to_bounds,
    split_batches,
    coalesce_batches,
    row_sums,
)
from trialframe.llm.words import WordSpans
from trialframe.runtime import scratch_table

_SMOOTHING = 0.5
_WORDS_PER_BATCH = 1 << 22
_PARTIAL_SCORE_SCHEMA = (
    f"{KEY_SCHEMA}, n_words long, frequent_sum double, rare array<long>"
)


def compute_unigram_scores(
    texts: DataFrame, max_broadcast_words: int = 1 << 22
) -> DataFrame:
    """Score each distinct ``KEY_COLUMNS`` value in ``texts`` using word counts from rows that are not ``held_out``.

    Tokens are the ASCII-lowercased words plus an end token. Returns ``n_tokens``, ``n_known`` (seen in training),
    ``train_tokens`` (N) and ``base_score``, the sum over tokens of ``log10((c + 0.5) / (N + 0.5 * (V + 1)))`` for
    token count c and vocabulary size V. ``max_broadcast_words`` bounds memory use and does not affect the result.
    """
    train_texts = texts.where(~col("held_out"))
    counts = train_texts.select("text").mapInArrow(
        _count_words, "word long, count long"
    )
    counts = scratch_table(counts.groupBy("word").agg(F.sum("count").alias("count")))
    n_texts, (n_words, vocab_size) = (
        train_texts.count(),
        counts.agg(zeroifnull(F.sum("count")), count("*")).first(),
    )
    n_tokens = n_words + n_texts
    vocab_size = vocab_size + (n_texts > 0)

    # Fewer than max_broadcast_words words can exceed this threshold, which bounds the broadcast size.
    frequent = counts.where(col("count") > n_words / max_broadcast_words).toArrow()
    log_counts = np.log10(frequent["count"].to_numpy() + _SMOOTHING)
    known = WorkerSingleton(
        texts.sparkSession, pd.Series, log_counts, frequent["word"].to_numpy()
    )
    partial_scores = scratch_table(
        texts.select(*KEY_COLUMNS, "text").mapInArrow(
            partial(_score_frequent_words, known=known), _PARTIAL_SCORE_SCHEMA
        )
    )

    # Divide each key's sums by its row count, so that duplicate rows need no shuffle to deduplicate their words.
    rare = (
        partial_scores.select(*KEY_COLUMNS, explode("rare").alias("word"))
        .join(counts, "word")
        .groupBy(*KEY_COLUMNS)
    )
    rare = rare.agg(
        *alias_columns(
            rare_known=count("*"), rare_gain=F.sum(log10(col("count") / _SMOOTHING + 1))
        )
    )
    per_text_aggs = {
        "n_words": F.max("n_words"),
        "frequent_sum": F.max("frequent_sum"),
        "n_rare": F.max(size("rare")),
    }
    totals = (
        partial_scores.groupBy(*KEY_COLUMNS)
        .agg(*alias_columns(copies=count("*"), **per_text_aggs))
        .join(rare, list(KEY_COLUMNS), "left")
    )
    rare_known, rare_gain = (
        zeroifnull(name) / col("copies") for name in ("rare_known", "rare_gain")
    )
    numerators = col("frequent_sum") + col("n_rare") * np.log10(_SMOOTHING) + rare_gain
    denominators = (col("n_words") + 1) * np.log10(
        n_tokens + _SMOOTHING * (vocab_size + 1)
    )
    scores = alias_columns(
        n_tokens=col("n_words") + 1,
        n_known=col("n_words")
        - col("n_rare")
        + rare_known.cast("long")
        + int(n_texts > 0),
        train_tokens=lit(n_tokens).cast("long"),
        base_score=numerators + np.log10(n_texts + _SMOOTHING) - denominators,
    )
    return totals.select(*KEY_COLUMNS, *scores)


def _hash_words(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    words = WordSpans.of(chunk["text"], lower=True)
    return words.hashes().view(np.int64), words.bounds


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashed = (
        pa.record_batch({"word": _hash_words(chunk)[0]})
        for chunk in split_batches(batches)
    )
    for batch in coalesce_batches(hashed, _WORDS_PER_BATCH):
        yield pa.record_batch(
            list(np.unique(batch["word"].to_numpy(), return_counts=True)),
            ["word", "count"],
        )


def _score_frequent_words(
    batches: Iterator[pa.RecordBatch], known: WorkerSingleton[pd.Series]
) -> Iterator[pa.RecordBatch]:
    # Rare words get index -1, which selects the appended 0 and leaves the sum unchanged.
    frequent_words = known.get().index
    log_counts = np.append(known.get().to_numpy(), 0)
    for chunk in split_batches(batches):
        hashes, bounds = _hash_words(chunk)
        indices = frequent_words.get_indexer(hashes)
        rare = pa.ListArray.from_arrays(
            sizes_to_bounds(indices < 0)[bounds], hashes[indices < 0]
        )
        columns = [
            *chunk.select(KEY_COLUMNS).columns,
            np.diff(bounds),
            row_sums(log_counts[indices], bounds),
            rare,
        ]
        yield pa.record_batch(
            columns, [*KEY_COLUMNS, "n_words", "frequent_sum", "rare"]
        )
