"""Tests for fuzzy matching, clustering, counting and autocoding of verbatim terms, using brute-force references."""

import itertools
import random
from collections import Counter, defaultdict

import pytest

from tests.support import (
    LARGE_SCALE_CONF,
    append_input_file,
    assert_same_table,
    query,
    records,
    settings,
    to_sorted_tuples,
    write_inputs,
)
from trialframe.operators.similarity import MIN_BLOCK_LENGTH, fuzzy_join
from trialframe.plans.qc_sql import normalise_sql
from trialframe.plans.safety.wordings import (
    ae_term_autocoder,
    approx_frequent_reported_terms,
    cluster_wordings,
    reported_term_groups,
    suggest_codes,
    with_wording,
)
from trialframe.sources.tables import read_table


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def one_edit_apart(shorter, longer):
    mismatch_pos = next(
        (index for index, (a, b) in enumerate(zip(shorter, longer)) if a != b),
        len(shorter),
    )
    return (
        shorter[mismatch_pos + (len(shorter) == len(longer)) :]
        == longer[mismatch_pos + 1 :]
    )


def brute_force_groups(counts):
    groups = {term: {term} for term in counts}
    for shorter, longer in itertools.combinations(sorted(counts, key=len), 2):
        if (
            len(longer) - len(shorter) <= 1
            and longer not in groups[shorter]
            and one_edit_apart(shorter, longer)
        ):
            merged = groups[shorter] | groups[longer]
            groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (
            term,
            counts[term],
            min(group, key=lambda member: (-counts[member], member)),
            len(group),
        )
        for term, group in groups.items()
    )


def count_verbatim_terms(input_dir, table):
    sql = f"SELECT {normalise_sql('aeterm')} AS wording, count(*) FROM {table} WHERE wording <> '' GROUP BY ALL"
    return dict(to_sorted_tuples(query(input_dir, sql)))


def random_texts(seed, count, max_length):
    """Generate random strings from a small alphabet so that many pairs have a low edit distance."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("AÉ\U0001f912", k=rng.randint(1, max_length)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("max_edits", [0, 1, 3])
def test_fuzzy_join_returns_exactly_the_pairs_within_max_edits(spark, max_edits):
    texts = set(random_texts(1, 150, 11))
    entries = set(random_texts(2, 60, 11))
    left_df, right_df = (
        spark.createDataFrame(list(values), "string") for values in (texts, entries)
    )
    pair_distances = [
        (text, entry, edit_distance(text, entry)) for text in texts for entry in entries
    ]
    matches_df = fuzzy_join(
        left_df.toDF("text"), "text", right_df.toDF("entry"), "entry", max_edits
    )
    assert to_sorted_tuples(matches_df) == sorted(
        pair for pair in pair_distances if pair[2] <= max_edits
    )


def test_term_groups_match_brute_force(spark, input_dir):
    assert to_sorted_tuples(
        reported_term_groups(spark, input_dir)
    ) == brute_force_groups(count_verbatim_terms(input_dir, "sdtm_ae"))


def test_clustering_detects_edits_at_any_position_in_short_and_long_texts(spark):
    # Synthetic notes that differ by one or two edits at the start, middle or end.
    note = "".join(random_texts(3, 900, 9))
    middle = len(note) // 2
    typos = [
        note[:pos] + inserted + note[pos + n_deleted :]
        for pos in (0, middle - 1, middle, middle + 1, len(note) - 1)
        for inserted, n_deleted in (("X", 0), ("X", 1), ("", 1), ("YZ", 2))
    ]
    texts = [*random_texts(4, 500, 9), note, note + "Q", *typos]
    with settings(spark, LARGE_SCALE_CONF):
        clusters_df = cluster_wordings(
            spark.createDataFrame(texts, "string").toDF("aeterm")
        )
        assert to_sorted_tuples(clusters_df) == brute_force_groups(Counter(texts))


def test_clustering_detects_edits_on_both_sides_of_block_boundary(spark):
    # Each edited text has its own random original, so transitive matches cannot mask a missed pair.
    rng, texts = random.Random(5), []
    boundaries = [
        edge + offset
        for edge in (MIN_BLOCK_LENGTH, 2 * MIN_BLOCK_LENGTH)
        for offset in (-2, -1, 0, 1)
    ]
    edits = [("X", 0), ("X", 1), ("", 1), ("XY", 2)]
    for length, pos, (inserted, n_deleted) in itertools.product(
        [*boundaries, 4224, 4225], [0, *boundaries, 4224], edits
    ):
        original = "".join(rng.choices("AÉ\U0001f912", k=length))
        texts += [original, original[:pos] + inserted + original[pos + n_deleted :]]
    clusters_df = cluster_wordings(
        spark.createDataFrame(texts, "string").toDF("aeterm")
    )
    assert to_sorted_tuples(clusters_df) == brute_force_groups(Counter(texts))


def assert_frequent_terms(result_df, counts, min_share):
    total = sum(counts.values())
    estimates = {
        term: (estimate, records_seen)
        for term, estimate, records_seen in to_sorted_tuples(result_df)
    }
    assert {
        term for term, count in counts.items() if count >= min_share * total
    } <= estimates.keys()
    for term, (estimate, records_seen) in estimates.items():
        assert records_seen == total and counts[term] >= min_share * total / 2
        assert abs(estimate - counts[term]) <= min_share * total / 4


def test_sketch_finds_all_frequent_terms(spark, input_dir):
    assert_frequent_terms(
        approx_frequent_reported_terms(spark, input_dir),
        count_verbatim_terms(input_dir, "sdtm_ae"),
        0.002,
    )


def test_sketch_retains_frequent_terms_when_long_tail_exceeds_capacity(spark, tmp_path):
    texts = [f"RARE {index}" for index in range(15_000)] + [
        f"COMMON {n}" for n in range(150, 650, 40) for _ in range(n)
    ]
    random.Random(1).shuffle(texts)
    input_dir = write_inputs(tmp_path)
    for file_index in range(3):
        append_input_file(
            input_dir, "sdtm_ae", records("aeterm", *zip(texts[file_index::3]))
        )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_frequent_terms(
            approx_frequent_reported_terms(spark, input_dir, min_share=0.02),
            Counter(texts),
            0.02,
        )


def get_labels_by_term(input_dir):
    labels = defaultdict(set)
    sql = f"SELECT DISTINCT {normalise_sql('aeterm')} AS wording, aedecod FROM adae WHERE wording <> '' AND aedecod <> ''"
    for term, label in to_sorted_tuples(query(input_dir, sql)):
        labels[term].add(label)
    return labels


def test_autocoder_suggests_a_training_label_for_every_term(spark, input_dir):
    labels = get_labels_by_term(input_dir)
    predictions = ae_term_autocoder(spark, input_dir).collect()
    training_labels = set().union(
        *(
            labels[row.wording]
            for row in predictions
            if row.labelled and not row.held_out
        )
    )
    assert sorted((row.wording, row.n_records) for row in predictions) == sorted(
        count_verbatim_terms(input_dir, "adae").items()
    )
    for row in predictions:
        assert row.labelled == (row.wording in labels) and row.held_out <= row.labelled
        assert row.suggested in training_labels and 0 <= row.confidence <= 1


def test_autocoder_holdout_accuracy_is_high_and_increases_with_confidence(
    spark, sample_dir
):
    labels = get_labels_by_term(sample_dir)
    held_out = (
        ae_term_autocoder(spark, sample_dir)
        .filter("held_out")
        .orderBy("confidence")
        .collect()
    )
    is_correct = [row.suggested in labels[row.wording] for row in held_out]
    tertile_size = len(is_correct) // 3
    assert 0.15 < len(held_out) / len(labels) < 0.25
    assert sum(is_correct) / len(is_correct) > 0.75
    assert (
        sum(is_correct[-tertile_size:]) / tertile_size
        > 0.95
        > sum(is_correct[:tertile_size]) / tertile_size
    )


def test_autocoder_does_not_leak_holdout_labels_into_training(spark, sample_dir):
    events_df = read_table(spark, sample_dir, "adae")
    result_df = suggest_codes(events_df)
    flagged_df = with_wording(events_df).join(
        result_df.select("wording", "held_out"), "wording"
    )
    assert_same_table(
        suggest_codes(
            flagged_df.selectExpr(
                "aeterm", "if(held_out, 'LEAKED', aedecod) AS aedecod"
            )
        ),
        result_df,
    )


def test_autocoder_without_labels_suggests_nothing(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path, adae=records("aeterm aedecod", ("rash", None), (" Rash", ""))
    )
    assert to_sorted_tuples(ae_term_autocoder(spark, input_dir)) == [
        ("RASH", 2, False, False, None, 0.0)
    ]
