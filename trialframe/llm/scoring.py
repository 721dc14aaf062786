"""Score documents with a language model trained on the corpus itself, alongside a word-unigram baseline.

Training uses local gradient descent with model averaging (McMahan et al., 2017). The training documents are hashed
into a few splits, one per training round. In each round, every task starts from the global weights and trains on its
own partition, and Spark averages the results. Training runs for exactly one epoch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    when,
    xxhash64,
)

from trialframe.functions import alias_columns
from trialframe.llm.attention import Architecture, AttentionModel, Trainer
from trialframe.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    join_results,
    select_keyed_text,
)
from trialframe.llm.subwords import CHUNK_BYTES, Encoder, Pieces, Vocabulary
from trialframe.llm.tasks import (
    WorkerSingleton,
    split_batches,
    pack_ragged_array,
    unpack_ragged_array,
)
from trialframe.llm.unigrams import compute_unigram_scores
from trialframe.llm.words import WordSpans
from trialframe.runtime import scratch_table

# Cumulative upper bound of each training split, in percent. Early splits are small because tasks diverge fastest
# when they start from untrained weights.
_CUMULATIVE_SPLIT_PERCENTS = (4, 16, 50, 100)
_HELD_OUT = -1


def score_documents(
    docs: DataFrame,
    held_out: Column,
    tokenizer: str | None = None,
    architecture: Architecture = Architecture(),
) -> DataFrame:
    """Train on the rows where ``held_out`` is not true and score every row. Low per-token scores indicate outliers.

    Each text is modeled as its ASCII-lowercased words followed by an end-of-text token. Adds ``held_out``, ``score``
    (the attention model's log10 probability of the text), ``n_subwords`` and the columns from
    ``compute_unigram_scores``. Subwords come from the byte-level BPE file ``tokenizer``. The trained weights vary
    slightly with the input partitioning.

    Returns one row per input row and never truncates text. Null text is treated as empty and has only the end-of-text
    token. Duplicate rows each contribute to training and get identical scores. With no training rows, the model is
    uniform.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary.load(tokenizer)
    docs = docs.withColumn("held_out", coalesce(held_out, lit(False)))
    texts_df = select_keyed_text(docs, "held_out")

    hash_bucket = pmod(xxhash64(*KEY_COLUMNS), lit(100))
    split_id = when(col("held_out"), _HELD_OUT).otherwise(
        sum((hash_bucket >= end).cast("int") for end in _CUMULATIVE_SPLIT_PERCENTS)
    )
    encode_fn = partial(_encode, encoder=WorkerSingleton(spark, Encoder, vocabulary))
    encoded_df = texts_df.select(
        *KEY_COLUMNS, *alias_columns(share=split_id, text=make_valid_utf8("text"))
    )
    encoded_df = scratch_table(
        encoded_df.mapInArrow(encode_fn, f"{KEY_SCHEMA}, share int, ids binary"),
        partition_by=["share"],
    )

    counts = _count_subwords(encoded_df.filter(col("share") != _HELD_OUT), vocabulary)
    model = WorkerSingleton(
        spark,
        AttentionModel,
        architecture,
        counts,
        _train(encoded_df, vocabulary, architecture, counts),
    )
    score_fn = partial(_score, model=model, stored_as=vocabulary.id_type)
    scores_df = encoded_df.drop("share").mapInArrow(
        score_fn, f"{KEY_SCHEMA}, n_subwords long, score double"
    )
    results_df = compute_unigram_scores(texts_df).join(
        scores_df.dropDuplicates(KEY_COLUMNS), list(KEY_COLUMNS)
    )
    return join_results(
        docs,
        results_df,
        lambda result: {
            name: result[name] for name in results_df.drop(*KEY_COLUMNS).columns
        },
    )


def _encode(
    batches: Iterator[pa.RecordBatch], encoder: WorkerSingleton[Encoder]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, limit=CHUNK_BYTES):
        words = WordSpans.of(chunk["text"], lower=True)
        dict_encoded = words.spelled().dictionary_encode()
        prefixed_words = pc.binary_join_element_wise(b" ", dict_encoded.dictionary, b"")
        token_ids = pack_ragged_array(
            *encoder.get().encode_pieces(
                Pieces(prefixed_words, dict_encoded.indices.to_numpy(), words.bounds)
            )
        )
        yield chunk.drop_columns("text").append_column("ids", token_ids)


def _count_subwords(encoded_df: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Count the occurrences of each subword. The last entry counts end-of-text tokens, one per text."""
    size = vocabulary.size + 1
    stored_as = vocabulary.id_type

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size)
        for chunk in split_batches(batches, "ids"):
            counts += np.bincount(
                unpack_ragged_array(chunk["ids"], stored_as)[0], minlength=size
            )
            counts[-1] += len(chunk)
        yield _to_sparse_batch(counts)

    return _sum_vectors(
        encoded_df.select("ids").mapInArrow(
            count_partition, "place long, value double"
        ),
        size,
    )


def _train(
    encoded_df: DataFrame,
    vocabulary: Vocabulary,
    architecture: Architecture,
    counts: np.ndarray,
) -> np.ndarray:
    weights = architecture.for_ids(len(counts)).initial_weights()
    steps = 0
    for split_id in range(len(_CUMULATIVE_SPLIT_PERCENTS)):
        model_factory = partial(AttentionModel, architecture, counts, weights)
        train_fn = partial(
            _train_partition,
            start=model_factory,
            steps_before=steps,
            stored_as=vocabulary.id_type,
        )
        updates_df = (
            encoded_df.filter(col("share") == split_id)
            .select("ids")
            .mapInArrow(train_fn, "place long, value double")
        )
        sums = _sum_vectors(updates_df, len(weights) + 2)
        if sums[-1]:
            weights = (weights + sums[:-2] / sums[-1]).astype(np.float32)
            steps = steps + round(sums[-2] / sums[-1])
    return weights


def _train_partition(
    batches: Iterator[pa.RecordBatch],
    start: partial[AttentionModel],
    steps_before: int,
    stored_as: str,
) -> Iterator[pa.RecordBatch]:
    """Train on one partition and yield ``[*weight_deltas, steps, 1]``, scaled by ``steps`` for weighted averaging.

    The update is sparse: embeddings of subwords absent from the partition are unchanged, so they are omitted.
    """
    model = start()
    trainer = Trainer(model, steps_before)
    initial_weights = model.weights.copy()
    for chunk in split_batches(batches, "ids"):
        trainer.learn(*unpack_ragged_array(chunk["ids"], stored_as))
    yield _to_sparse_batch(
        np.append(model.weights - initial_weights, [trainer.steps, 1]) * trainer.steps
    )


def _score(
    batches: Iterator[pa.RecordBatch],
    model: WorkerSingleton[AttentionModel],
    stored_as: str,
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, "ids"):
        token_ids, bounds = unpack_ragged_array(chunk["ids"], stored_as)
        scores = model.get().log_probabilities(token_ids, bounds) / math.log(10)
        yield pa.record_batch(
            [*chunk.select(KEY_COLUMNS).columns, np.diff(bounds) + 1, scores],
            [*KEY_COLUMNS, "n_subwords", "score"],
        )


def _to_sparse_batch(values: np.ndarray) -> pa.RecordBatch:
    indices = np.flatnonzero(values)
    return pa.record_batch({"place": indices, "value": values[indices]})


def _sum_vectors(vectors_df: DataFrame, size: int) -> np.ndarray:
    """Sum the per-task sparse vectors. Spark aggregates them, so the driver collects at most ``size`` values."""
    sums = vectors_df.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size)
    total[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return total
