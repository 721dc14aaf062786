"""Test the attention model against its definition and held-out text, and the unigram baseline against raw counts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    assert_rows,
    documents,
    ascii_lower,
    generate_text,
    run_corpus_sql,
    with_edge_case_rows,
    split_words,
)
from tests.support import assert_same_table
from trialframe.llm.attention import Architecture, AttentionModel, Trainer
from trialframe.llm.corpus import join_results, select_keyed_text
from trialframe.llm.qc_sql import UNIGRAM_SCORES
from trialframe.llm.reports import language_model_report
from trialframe.llm.scoring import score_documents
from trialframe.llm.tasks import sizes_to_bounds
from trialframe.llm.unigrams import compute_unigram_scores

TINY_ARCHITECTURE = Architecture(
    width=4, hidden=5, n_symbols=6, n_classes=4, stride=3, overlap=2
)
COUNTS = np.array([9.0, 0, 4, 1, 30, 2, 7, 3])
END = len(COUNTS) - 1


def to_ragged_array(texts):
    return np.array(
        [token for text in texts for token in text], np.int64
    ), sizes_to_bounds(list(map(len, texts)))


@pytest.fixture
def model():
    return AttentionModel(
        TINY_ARCHITECTURE,
        COUNTS,
        np.random.default_rng(1).normal(
            0, 0.7, len(TINY_ARCHITECTURE.initial_weights())
        ),
    )


def next_token_probabilities(model, context):
    """Return the next-token distribution for a window prefix, derived from the scores of padded windows."""

    def compute_gain(tokens):
        padding = [END + 1] * (
            TINY_ARCHITECTURE.stride + TINY_ARCHITECTURE.overlap + 1 - len(tokens)
        )
        return model.gains(np.array([[*tokens, *padding]]))[0]

    gains = np.array(
        [
            compute_gain([*context, token]) - compute_gain(context)
            for token in range(len(COUNTS))
        ]
    )
    return np.exp(gains) * (COUNTS + 0.5) / (COUNTS + 0.5).sum()


@pytest.mark.parametrize("context", [[END, END, END], [0, 4, 2, 6], [1, 1, 3, 5, 4]])
def test_next_token_probabilities_sum_to_one(model, context):
    assert next_token_probabilities(model, context).sum() == pytest.approx(1)


def test_text_is_scored_autoregressively(model):
    texts = [[], [3], [0, 4, 2], [6, 5, 4, 4, 0, 1, 2, 3]]
    expected = []
    for text in texts:
        stream = [END] * (TINY_ARCHITECTURE.overlap + 1) + text + [END]
        contexts = (
            stream[
                pos
                - pos % TINY_ARCHITECTURE.stride : pos
                + TINY_ARCHITECTURE.overlap
                + 1
            ]
            for pos in range(len(text) + 1)
        )
        token_probs = (
            next_token_probabilities(model, context)[token]
            for context, token in zip(contexts, [*text, END])
        )
        expected.append(sum(map(math.log, token_probs)))
    assert model.log_probabilities(*to_ragged_array(texts)) == pytest.approx(expected)


def test_gradient_matches_finite_differences(model):
    windows, _ = model.windows(*to_ragged_array([[6, 5, 4, 4, 0, 1, 2], [3]]))

    def loss(delta):
        return -AttentionModel(TINY_ARCHITECTURE, COUNTS, model.weights + delta).gains(
            windows
        ).sum() / math.log(2)

    numerical_gradient = [
        (loss(step) - loss(-step)) / 2e-6 for step in 1e-6 * np.eye(len(model.weights))
    ]
    np.testing.assert_allclose(model.gradient(windows), numerical_gradient, atol=1e-6)


def test_attention_learns_dependencies_beyond_previous_token():
    """Each text repeats three random tokens, so only the token three positions back predicts the next."""
    texts = np.tile(np.random.default_rng(0).integers(0, 8, (24_200, 3)), 21).tolist()
    ids, bounds = to_ragged_array(texts[200:])
    architecture = Architecture(n_symbols=16, n_classes=16)
    model = AttentionModel(
        architecture,
        np.append(np.bincount(ids), len(bounds)),
        architecture.initial_weights(),
    )
    Trainer(model).learn(ids, bounds)
    assert -model.log_probabilities(
        *to_ragged_array(texts[:200])
    ).mean() / 64 < 0.4 * math.log(8)


@pytest.mark.parametrize("max_broadcast_words", [1, 40])
def test_unigram_scores_are_independent_of_broadcast_limit(spark, max_broadcast_words):
    rows = with_edge_case_rows(
        [f"The the {generate_text(i % 4, 10 + i)}" for i in range(12)]
    )
    tokenized_docs = [[*split_words(ascii_lower(text)), None] for _, text in rows]
    counts = Counter(
        token
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
        if doc_id not in (1, 11)
        for token in tokens
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    scores = [
        round(sum(math.log10((counts[token] + 0.5) / total) for token in tokens), 6)
        for tokens in tokenized_docs
    ]
    expected = [
        (len(tokens), sum(token in counts for token in tokens), counts.total())
        for tokens in tokenized_docs
    ]

    docs_df = documents(spark, rows)
    held_out = col("doc_id").isin(1, 11).eqNullSafe(True).alias("held_out")
    scored_df = join_results(
        docs_df,
        compute_unigram_scores(
            select_keyed_text(docs_df, held_out), max_broadcast_words
        ),
        lambda result: {"found": result},
    )
    scored_df = scored_df.select("found.*").withColumn(
        "base_score", F.round("base_score", 6)
    )
    assert_rows(
        scored_df,
        "n_tokens n_known train_tokens base_score",
        [(*row, s) for row, s in zip(expected, scores)],
    )


def test_held_out_text_outscores_shuffled_text_and_edge_cases_are_scored(spark):
    rng = random.Random(0)
    slots = [
        ["the", "a"],
        ["old", "young", "tall"],
        ["cat", "man", "dog"],
        ["sees", "likes"],
        ["fish", "rain"],
    ]

    def generate_sentence_words(count):
        return [rng.choice(slot) for _ in range(count) for slot in slots]

    fluent_words = generate_sentence_words(40)
    rows = with_edge_case_rows(
        [" ".join(generate_sentence_words(count)) for count in [400] * 200 + [30_000]]
    )
    rows += [
        (-1, " ".join(fluent_words)),
        (-2, "\n".join(fluent_words).upper()),
        (-3, " ".join(rng.sample(fluent_words, 200))),
    ]
    scored_rows = (
        score_documents(documents(spark, rows, partitions=2), col("doc_id") < 0)
        .drop("text")
        .collect()
    )
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(
        -math.inf < row.score < 0 and row.version == "theirs" for row in scored_rows
    )
    scores = {row.doc_id: row.score for row in scored_rows if row.held_out}
    assert scores[-1] == pytest.approx(scores[-2]) and scores[-1] > scores[-3] / 2


def test_rare_subwords_predict_distinct_next_tokens(spark, tokenizer):
    # Synthetic corpus: 2,000 single-subword words, all more frequent than the two words under test.
    word_start_tokens = (
        token[1:] for token in sorted(tokenizer.get_vocab()) if token.startswith("Ġ")
    )
    words = [
        word
        for word in word_start_tokens
        if len(word) > 3 and word.isascii() and word.isalpha() and word.islower()
    ]
    rare_a, rare_b, *frequent = [
        word for word in words[:2500] if len(tokenizer.encode(f" {word}").ids) == 1
    ][:2002]
    train_texts = [" ".join(frequent + ["the"] * 200 + ["of"] * 200)] * 300 + [
        f"{rare_a} the",
        f"{rare_b} of",
    ] * 250
    held_out_texts = [f"{rare_a} the", f"{rare_b} of", f"{rare_a} of", f"{rare_b} the"]
    rows = list(enumerate([*held_out_texts, *train_texts], -len(held_out_texts)))
    scored_df = score_documents(
        documents(spark, rows, partitions=1), col("doc_id") < 0
    ).filter("held_out")
    scores = [row.score for row in scored_df.orderBy("doc_id").collect()]
    assert sum(scores[:2]) > sum(scores[2:]) + 1


def test_model_is_uniform_without_training_rows(spark, tokenizer):
    (row,) = score_documents(documents(spark, [(1, "a b")]), lit(True)).collect()
    assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, pytest.approx(0))
    assert row.score == pytest.approx(-3 * math.log10(tokenizer.get_vocab_size() + 1))


def test_empty_input_returns_no_rows(spark):
    assert score_documents(documents(spark, []), lit(False)).isEmpty()


def test_report_matches_qc_sql_and_model_generalises(spark, sample_dir, tokenizer):
    report = language_model_report(spark, sample_dir).toArrow()
    docs = pq.read_table(f"{sample_dir}/documents.parquet")
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 5 == 1
        for doc_id in docs["doc_id"].to_pylist()
    ]
    expected = run_corpus_sql(
        sample_dir,
        UNIGRAM_SCORES,
        documents=docs.append_column("held_out", pa.array(held_out)),
    )
    assert_same_table(report.select(expected.column_names), expected)

    # The empirical entropy of the held-out subwords is a lower bound on the loss of any unigram model.
    texts = docs.filter(held_out)["text"].to_pylist()
    normalized_text = "".join(
        f" {word}" for text in texts for word in split_words(ascii_lower(text))
    )
    counts = np.unique(tokenizer.encode(normalized_text).ids, return_counts=True)[1]
    assert sum(
        report.filter(report["held_out"])["score"].to_pylist()
    ) > 0.95 * counts @ np.log10(counts / counts.sum())
