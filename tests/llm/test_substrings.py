"""Test repeated passage removal against a brute-force reference, and the count-min sketch prefilter's guarantees."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import array_remove, col, split, xxhash64

from tests.llm.support import (
    assert_rows,
    documents,
    generate_text,
    run_corpus_sql,
    word_ngrams,
    with_edge_case_rows,
    split_words,
)
from tests.support import assert_same_table
from trialframe.llm.count_min import CountMinSketch
from trialframe.llm.qc_sql import REPEATED_PASSAGE_REPORT
from trialframe.llm.reports import repeated_passage_report
from trialframe.llm.substrings import remove_repeated_passages


def brute_force(rows, width):
    counts = Counter(
        ngram for _, text in rows for ngram in word_ngrams(split_words(text), width)
    )
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            start
            for start, ngram in enumerate(word_ngrams(words, width))
            if counts[ngram] > 1
        ]
        removed = {start + offset for start in starts for offset in range(width)}
        yield doc_id, len(words), len(removed), [
            word for pos, word in enumerate(words) if pos not in removed
        ]


def assert_matches_brute_force(spark, rows, width, **options):
    deduped_df = remove_repeated_passages(
        documents(spark, rows), width=width, **options
    )
    deduped_df = deduped_df.withColumn("words", array_remove(split("text", r"\s"), ""))
    assert_rows(deduped_df, "doc_id n_words n_removed words", brute_force(rows, width))


def test_removes_all_copies_of_passages_repeated_across_and_within_documents(spark):
    passage = generate_text("passage", 50)
    short_passage = generate_text("almost", 34)
    texts = [
        generate_text(0, 80),
        f"{generate_text(1, 10)} {passage} {generate_text(2, 10)}",
        passage.replace(" ", "\n\t"),
        passage.upper(),
        f"{short_passage} {generate_text(3, 20)} {short_passage}",
        f"{generate_text(4, 35)} between {generate_text(4, 35)}",
        "again " * 35,
        "more " * 36,
        f"{generate_text(5, 150_000)} {passage}",
    ]
    assert_matches_brute_force(spark, with_edge_case_rows(texts), 35)


@pytest.mark.parametrize(("width", "counters_per_key"), [(1, 8), (9, 0.001)])
def test_result_is_independent_of_sketch_size(spark, width, counters_per_key):
    rng = random.Random(width)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(80))) for _ in range(60)]
    assert_matches_brute_force(
        spark, with_edge_case_rows(texts), width, counters_per_key=counters_per_key
    )


def test_removal_preserves_remaining_whitespace_and_reports_spans(spark):
    deduped_df = remove_repeated_passages(
        documents(spark, [(1, " a\n\nx y z b\tc x y z")]), width=3
    )
    spans = [{"start": 1, "end": 4}, {"start": 6, "end": 9}]
    assert_rows(deduped_df, "text removed_spans", [(" a\n\nb\tc ", spans)])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_sketch_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(41_000, numPartitions=4).select(
        (col("id") % 40_000).alias("number")
    )
    keys_df = keys_df.withColumn("key", xxhash64("number"))
    candidate_counts = Counter(
        row.number
        for row in CountMinSketch.sized_for(keys_df, 8)
        .estimated_repeated(keys_df)
        .collect()
    )
    assert all(candidate_counts[number] == 2 for number in range(1000))
    assert 1000 < len(candidate_counts) < 1000 + 0.02 * 39_000


def test_report_matches_qc_sql(spark, sample_dir):
    assert_same_table(
        repeated_passage_report(spark, sample_dir),
        run_corpus_sql(sample_dir, REPEATED_PASSAGE_REPORT),
    )
