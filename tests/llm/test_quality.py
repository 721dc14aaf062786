"""Test quality metrics against a brute-force reference, and line rules against examples and labelled documents."""

import random
import re
from collections import Counter

from tests.llm.support import (
    assert_rows,
    documents,
    generate_text,
    run_corpus_sql,
    word_ngrams,
    with_edge_case_rows,
    split_words,
)
from tests.support import assert_same_table, get_physical_plan, to_sorted_tuples
from trialframe.llm.qc_sql import QUALITY_MEASURES
from trialframe.llm.quality import RULES, evaluate_quality
from trialframe.llm.reports import quality_report

METRIC_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed"
)
# Synthetic lines mapped to the rule they violate, or None if they pass.
LINES = {
    "Home | News | Contact us | About.": "navigation",
    "« Previous page": "navigation",
    "This site uses cookies to improve your visit.": "boilerplate",
    "cheap watches cheap bags best price": "punctuation",
    "WIN!!! CASH$$$ NOW!!! ### 100%%% FREE!!!": "punctuation",
    "She paid $5 for fish & chips, and left": "punctuation",
    "She paid $5 for fish & chips. Then she left": None,
    "They went home!": None,
    "If a > b and b > c for all the values that were measured in the second trial, then the order is clear.": None,
    "彼は家に帰った。": None,
    " \t": None,
}


def expected_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = word_ngrams(words, 8)
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "#b\t", "a\n", "\n"], k=rng.randrange(90)))
        for _ in range(60)
    ]
    texts += [
        f"{generate_text(0, 15)} {generate_text(1, n_filler_words)} {generate_text(0, 15)}"
        for n_filler_words in (69, 70, 100_000)
    ]
    rows = with_edge_case_rows(
        [*texts, generate_text(2, 19), generate_text(2, 20), "x " * 8, "x " * 9]
    )
    assert_rows(
        evaluate_quality(documents(spark, rows)),
        METRIC_COLUMNS,
        [expected_metrics(*row) for row in rows],
    )


def test_each_rule_removes_only_violating_lines(spark):
    before = generate_text(0, 40)
    after = generate_text(1, 40)
    rows = [(doc_id, f"{before}\n{line}\n{after}") for doc_id, line in enumerate(LINES)]
    expected = [
        (
            doc_id,
            f"{before}\n{after}" if violated_rule else text,
            {rule: int(rule == violated_rule) for rule in RULES},
            True,
        )
        for (doc_id, text), violated_rule in zip(rows, LINES.values())
    ]
    assert_rows(
        evaluate_quality(documents(spark, rows)),
        "doc_id text removed_lines kept",
        expected,
    )


def test_rejects_document_when_removed_share_exceeds_threshold(spark):
    clean_text = generate_text(0, 90)[:599] + "."
    rows = [(n_chars, f"{clean_text}\n{'x' * n_chars}") for n_chars in (400, 401)]
    assert_rows(
        evaluate_quality(documents(spark, rows)).where("kept"),
        "doc_id removed_share",
        [(400, 0.4)],
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()


def test_report_matches_reference_sql_and_labels_without_python_udfs_or_shuffle(
    spark, sample_dir
):
    report = quality_report(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(report))
    report = report.toArrow()
    assert_same_table(
        report.select(METRIC_COLUMNS.split()),
        run_corpus_sql(sample_dir, QUALITY_MEASURES),
    )
    retention_sql = "SELECT quality, avg(kept::INT) FROM documents JOIN labels USING (doc_id) WHERE NOT base_failed GROUP BY 1"
    (_, low_quality_retention), (_, high_quality_retention) = to_sorted_tuples(
        run_corpus_sql(sample_dir, retention_sql, documents=report)
    )
    assert low_quality_retention < 0.1 and high_quality_retention > 0.99
