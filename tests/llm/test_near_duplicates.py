"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    assert_rows,
    documents,
    ascii_lower,
    generate_text,
    run_corpus_sql,
    word_ngrams,
    with_edge_case_rows,
    split_words,
)
from tests.support import assert_same_table, settings
from trialframe.llm.chosen_paths import Forest
from trialframe.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from trialframe.llm.qc_sql import NEAR_DUPLICATE_REPORT
from trialframe.llm.reports import near_duplicate_report
from trialframe.llm.shingles import compute_minhashes
from trialframe.operators import joins
from trialframe.operators.skew import MAX_GROUP_ROWS_SETTING, HotKeys


def brute_force(rows, percent):
    def get_shingles(text):
        words = split_words(ascii_lower(text))
        return set(word_ngrams(words, min(len(words), 5) or 1))

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        n_shared = len(left & right)
        if (
            100 * n_shared >= percent * (len(left) + len(right) - n_shared)
            and groups[left_id] is not groups[right_id]
        ):
            merged = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingles), min(groups[doc_id]), min(groups[doc_id]) == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def assert_matches_brute_force(spark, rows, percent, **options):
    groups = find_near_duplicate_groups(
        documents(spark, rows), threshold=percent / 100, **options
    )
    assert_rows(
        groups, "doc_id n_shingles component_id kept", brute_force(rows, percent)
    )


def test_groups_exact_duplicates_transitive_matches_and_pairs_at_threshold(spark):
    at_threshold, below_threshold, chain, long_doc = (
        generate_text(seed, n_words).split()
        for seed, n_words in enumerate([104, 104, 400, 100_000])
    )
    texts = [
        generate_text("copied", 50),
        generate_text("copied", 50).upper().replace(" ", " \n"),
        *(
            " ".join(words)
            for words in (
                at_threshold,
                at_threshold[:89],
                below_threshold,
                below_threshold[:88],
                long_doc,
                long_doc[1000:],
            )
        ),
        *(" ".join(chain[start : start + 200]) for start in range(180, -1, -12)),
        "ONE",
        "two words",
        "words two",
    ]
    assert_matches_brute_force(
        spark, [*with_edge_case_rows(texts), (None, texts[0]), (4, None), (5, "")], 85
    )


def test_finds_all_matches_when_cluster_far_exceeds_node_size(spark):
    rng = random.Random(0)
    base_words = generate_text("crowd", 150).split()

    def replace_words(words, n_edits):
        positions = set(rng.sample(range(len(words)), n_edits))
        return [
            f"edit{rng.random()}" if pos in positions else word
            for pos, word in enumerate(words)
        ]

    cluster = [
        replace_words(base_words, rng.choice([1, 1, 2, 3, 5, 9])) for _ in range(500)
    ]
    variants = [replace_words(words, 1) for words in cluster[:60]]
    texts = [" ".join(words) for words in (*variants, *cluster, base_words)]
    assert_matches_brute_force(spark, list(enumerate(texts)), 85, node_size=24)


@pytest.mark.parametrize("percent, n_edits", [(85, 16), (80, 22)])
def test_groups_outliers_with_single_match_in_large_cluster(spark, percent, n_edits):
    # Synthetic data: each outlier's similarity is just above the threshold for one cluster member, below for the rest.
    rng = random.Random(1)
    base_words = generate_text("long crowd", 1000).split()

    def replace_words(words, positions):
        return [
            f"edit{rng.random()}" if pos in positions else word
            for pos, word in enumerate(words)
        ]

    def make_outlier(words, start, count):
        return replace_words(words, rng.sample(range(start, start + 300, 5), count))

    cluster = [replace_words(base_words, [pos]) for pos in range(5, 325)]
    outliers = [make_outlier(words, 350, n_edits) for words in cluster[::16]]
    two_hop_outliers = [make_outlier(words, 660, n_edits) for words in outliers[:5]]
    unmatched = [make_outlier(words, 350, n_edits + 1) for words in cluster[:5]]
    texts = [
        " ".join(words)
        for words in (*cluster, *outliers, *two_hop_outliers, *unmatched)
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, with_edge_case_rows(texts), percent)


@pytest.fixture
def searched_keys(spark, monkeypatch):
    """Disable automatic broadcast joins and record the columns of each DataFrame that a lookup scans for hot keys."""
    scanned_columns = []
    monkeypatch.setattr(
        joins,
        "HotKeys",
        lambda rows, by: scanned_columns.append(set(rows.columns)) or HotKeys(rows, by),
    )
    with settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "-1", MAX_GROUP_ROWS_SETTING: "10"},
    ):
        yield scanned_columns


def make_near_duplicates():
    # Append increasingly long suffixes to one synthetic text, so the last documents have no near-duplicates.
    return [
        (n_words, f"{generate_text('copied', 100)} {generate_text(n_words, n_words)}")
        for n_words in range(1, 30)
    ]


def test_initial_node_members_are_counted_once(spark, searched_keys):
    assert_matches_brute_force(spark, make_near_duplicates(), 85)
    assert searched_keys and not any(
        {"doc_id", "node"} <= columns for columns in searched_keys
    )


def test_deduplication_counts_large_cluster_shingles_once(spark, searched_keys):
    rows = make_near_duplicates()
    deduplicated = drop_near_duplicates(
        documents(spark, rows), threshold=0.8, node_size=20
    )
    assert_rows(
        deduplicated,
        "doc_id",
        [(doc_id,) for doc_id, _, _, is_kept in brute_force(rows, 80) if is_kept],
    )
    assert any("shingle" in columns for columns in searched_keys)
    assert not any({"doc_id", "shingle"} <= columns for columns in searched_keys)


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(0, 100)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (7, None),
        (8, None),
        (None, "alone"),
    ]
    assert_rows(drop_near_duplicates(documents(spark, rows)), "doc_id text", rows[2:])


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("shared", [160, 170])
def test_forest_meets_target_recall_at_threshold(shared):
    forest = Forest(shared / 200, recall=0.999, node_size=256)
    unions = np.random.default_rng(0).integers(0, 2**64, (3000, 200), np.uint64)
    n_exclusive = (200 - shared) // 2
    left = compute_minhashes(list(unions[:, n_exclusive:]))
    right = compute_minhashes(list(unions[:, :-n_exclusive]))
    shares_node = (forest.first_nodes(left) == forest.first_nodes(right)).any(axis=1)
    assert (left == right).mean() == pytest.approx(forest.threshold, abs=0.003)
    assert (
        shares_node & ((left == right).sum(axis=1) >= forest.min_agreement)
    ).mean() >= 0.999


def test_report_matches_reference_sql(spark, sample_dir):
    assert_same_table(
        near_duplicate_report(spark, sample_dir),
        run_corpus_sql(sample_dir, NEAR_DUPLICATE_REPORT),
    )
